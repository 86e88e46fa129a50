"""Read upload feeds from headerless CSV files.

Two ways in:

* :func:`read_feed_csv` reads one feed's files straight into all-string
  columns by position, with RFC 4180 quoting.  It is the quick path for
  well-formed files.
* :func:`csv_upload` and :func:`csv_upload_tables` turn received files into the
  ``feed_files`` and ``feed_lines`` tables, one row per physical line with
  its exact bytes, so the full loader (validation, quote-aware record
  splitting, reject reasons, the ordered load) runs on them unchanged.
  Lines are split on line feeds only, so a CR stays in the line as it does
  in the raw feed, and bytes that are not UTF-8 are kept for the validator.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.schemas import FEED_FILES, Feed, feed_csv_schema


def read_feed_csv(spark: SparkSession, path: str | list[str], feed: Feed, multiline: bool = False) -> DataFrame:
    """The feed's columns as strings, by position; short rows are padded with nulls.

    ``multiline`` allows quoted line breaks, at the price of reading each
    file in one task.
    """
    return (
        spark.read.schema(feed_csv_schema(feed))
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_path, line_no, raw`` for every physical line of the files."""
    return _numbered(_lines(spark, paths).withColumn("file", F.col("file_path")), "file_path")


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").cast("binary").alias("raw"),
    )


def _numbered(lines: DataFrame, part: str) -> DataFrame:
    """``part, line_no, raw``: lines numbered from 1 per ``part``, in order of ``file``, then of their place in it.

    The text reader splits each file into blocks read by separate tasks.
    Within a task, ``monotonically_increasing_id`` counts a block's lines one by
    one, so a line's number is its distance from the block's first line plus the
    line counts of the earlier blocks.  Only those few totals are ordered; the
    lines themselves are neither sorted nor moved.
    """
    blocks = lines.groupBy(part, "file", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    w_blocks = Window.partitionBy(part).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        part, "file", "block", (F.coalesce(F.sum("n").over(w_blocks), F.lit(0)) - F.col("first") + 1).alias("offset")
    )
    return lines.join(F.broadcast(offsets), [part, "file", "block"]).select(
        part, (F.col("pos") + F.col("offset")).cast("bigint").alias("line_no"), "raw"
    )


def csv_upload(
    spark: SparkSession, paths: dict[str, str], upload_id: int, received_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """``(feed_files, feed_lines)`` of one upload whose feeds lie in CSV files.

    ``paths`` maps form fields to a file, a folder or a pattern.  Files that share a
    form field are one feed, cut between records; they follow each other by name.
    """
    files, lines = [], None
    for number, (form_field, path) in enumerate(sorted(paths.items()), start=1):
        file_id = upload_id * len(paths) + number
        files.append((file_id, upload_id, form_field, path, received_at, None))
        own = _lines(spark, path).withColumn("file_id", F.lit(file_id).cast("bigint"))
        lines = own if lines is None else lines.unionByName(own)
    feed_lines = _numbered(lines.withColumnRenamed("file_path", "file"), "file_id")
    return spark.createDataFrame(files, FEED_FILES), feed_lines


def csv_upload_tables(spark: SparkSession, received: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(feed_files, feed_lines)`` for the CSV files that were received below ``folder``.

    ``received`` has ``file_id, upload_id, form_field, path, received_at``
    and optionally ``file_name`` and ``uploaded_by``; ``path`` is relative to the
    folder.  The scan reads the folder as a whole and its lines find their upload by a
    join, so the number of files doesn't matter; other files in the folder are left out.
    A trailing line feed ends the last line rather than starting an empty one, as in the feeds.
    """
    cols = received.columns
    files = received.select(
        "file_id",
        "upload_id",
        "form_field",
        (F.col("file_name") if "file_name" in cols else F.col("path")).alias("file_name"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        (F.col("uploaded_by") if "uploaded_by" in cols else F.lit(None).cast("string")).alias("uploaded_by"),
    )
    root = _qualified(spark, folder).rstrip("/") + "/"
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    # File paths come percent-encoded; a plus sign in them stands for itself.
    below = F.substring(F.regexp_replace("_metadata.file_path", "^file:/+", "file:/"), len(root) + 1, 1 << 30)
    name = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    lines = text.select(
        name.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").cast("binary").alias("raw"),
    )
    own = lines.join(received.select("file_id", "path"), "path").withColumnRenamed("path", "file")
    return files, _numbered(own, "file_id")


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as the scan's metadata shows it, with its file system and percent-encoded."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", fs.makeQualified(hadoop_path).toUri().toString())
