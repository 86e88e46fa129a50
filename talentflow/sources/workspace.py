"""Where jobs write their outputs and lineage cuts.

Outputs go under the shared folder named by ``spark.checkpoint.dir``, which a
cluster sets to storage every executor can reach.  Each run takes a new,
uniquely named sub-folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without one gets a fresh temporary folder, which also becomes its
    checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="talentflow-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "talentflow", job, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm, fs = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def finished_folders(spark: SparkSession, parent: str) -> dict[str, str]:
    """``{name: path}`` of the sub-folders of ``parent`` that hold ``_SUCCESS``.

    A folder written again after a stopped run is named ``<name>.retry-<id>``;
    it stands for ``<name>``, and the first finished one of a name is used.
    """
    jvm, fs = _fs(spark, parent)
    root = jvm.org.apache.hadoop.fs.Path(parent)
    if not fs.exists(root):
        return {}
    found: dict[str, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        child = status.getPath()
        name = child.getName().split(".retry-")[0]
        if name not in found and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            found[name] = child.toString()
    return found


def write_once(
    spark: SparkSession, build, parent: str, name: str, partition_by: list[str] | None = None, **options
) -> str:
    """Write ``build()`` as Parquet to ``parent/name`` unless a finished copy exists.

    A half-written folder from a stopped run is left as it is and the data is
    written to a new sibling, so no existing file is ever replaced or removed.
    Returns the path of the finished folder.
    """
    done = finished_folders(spark, parent).get(name)
    if done is not None:
        return done
    path = os.path.join(parent, name)
    jvm, fs = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        path = os.path.join(parent, f"{name}.retry-{uuid.uuid4().hex}")
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return path
