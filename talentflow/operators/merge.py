"""Keyed merges: keep the last row per key, upsert, check new keys, compare.

A keyed table never holds two rows with the same key.  An upsert overwrites
every column of target rows whose key is in the batch and inserts the other
batch rows; an append adds a batch of new keys and fails as a whole when any
key is already present or repeats in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConflict(ValueError):
    """An append found keys that repeat in the batch or already exist in the target."""


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the highest ``order``.

    ``max_by`` is partially aggregated on every task, so a key repeated many
    times is reduced to one row per task before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return latest.select(key, "_r.*")


def classify_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The batch with ``action``: ``update`` when its key is in the target, else ``insert``."""
    present = target.select(key).distinct().withColumn("_present", F.lit(True))
    return batch.join(present, key, "left").withColumn(
        "action", F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert"))
    ).drop("_present")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    ``batch`` must hold one row per key (see :func:`latest_by_key`).  The
    anti-join shuffles both sides on the key once; running the upsert again
    with the same batch gives the same table.
    """
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def key_conflicts(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch keys that repeat in the batch or exist in the target."""
    repeated = batch.groupBy(key).agg(F.count("*").alias("times_in_batch"))
    # Only keys of the batch are looked for, so the target is filtered before anything else.
    present = target.select(key).join(repeated.select(key), key, "left_semi").distinct()
    joined = repeated.join(present.withColumn("in_target", F.lit(True)), key, "left").withColumn(
        "in_target", F.coalesce(F.col("in_target"), F.lit(False))
    )
    return joined.where((F.col("times_in_batch") > 1) | F.col("in_target"))


def require_new_keys(target: DataFrame, batch: DataFrame, key: str) -> None:
    """Raise :class:`KeyConflict` unless every key of ``batch`` is unique in it and absent from ``target``.

    The check is one aggregation and one join that stop at the first conflict.
    """
    if not key_conflicts(target, batch, key).isEmpty():
        raise KeyConflict(f"batch keys repeat or already exist in the target ({key})")


def differing(rows: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """The rows that ``before`` lacks or holds with other values, with ``change`` 'insert' or 'update'.

    Both hold one row per key.  Only keys of ``rows`` are looked up, and nulls are equal.
    """
    columns = [c for c in rows.columns if c != key]
    old = before.join(rows.select(key), key, "left_semi").select(key, F.struct(*columns).alias("_old"))
    joined = rows.join(old, key, "left")
    return joined.where(~F.struct(*columns).eqNullSafe(F.col("_old"))).select(
        key, F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"), *columns
    )
