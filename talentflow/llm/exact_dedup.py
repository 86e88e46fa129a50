"""Exact duplicates by content sort.

Sampled splitters deal the rows out by content range, each partition is sorted on
disk where needed, and equal texts then lie side by side, where whole texts are
compared.  Only built-in column expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents, stage

#: A text that more than one row in this many share is sorted in several slices.
#: At most this many texts can be that common, which bounds the broadcast list.
HOT_SHARE = 1000
SLICES = 64
HEAD_CHARS = 32


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lambda c: c,
    keep: str = "smallest",
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are duplicates when they are identical after ``normalise``; of each group
    the row with the smallest (or, with ``keep="largest"``, the largest) id stays.
    A null text counts as empty.  Null ids come last in either order.  Of rows that
    repeat the id to keep, exactly one stays.  An empty table gives an empty result.

    The range splitters are a short head of the text and its hash, so that the
    sample sent to the driver stays small for texts of any length.  A text held by
    more than a thousandth of all rows is dealt out in slices by id, which are
    merged afterwards from one row each.
    """
    id_type = docs.schema[doc_id].dataType
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), normalise(F.coalesce(F.col(text), F.lit(""))).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    common = (
        rows.groupBy("text_hash").count().where(F.col("count") > F.lit(rows.count() // HOT_SHARE + 1))
    ).select("text_hash", F.lit(True).alias("hot"))
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    same = ("head", "text_hash", "slice", "text")
    neighbours = Window.partitionBy(*same)
    sorted_rows = (
        rows.join(F.broadcast(common), "text_hash", "left")
        .withColumn("hot", F.coalesce("hot", F.lit(False)))
        .withColumn("slice", F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(0))
        .withColumn("head", F.substring("text", 1, HEAD_CHARS))
        .repartitionByRange("head", "text_hash", "slice")
    )
    compared = stage(
        sorted_rows.select(
            "doc_id",
            "hot",
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.row_number().over(neighbours.orderBy(order)).alias("place"),
            F.first("doc_id").over(neighbours.orderBy(order)).alias("slice_keep"),
            F.count(F.lit(1)).over(neighbours).alias("slice_size"),
        ),
        "exact-duplicates",
    )
    best = F.min("slice_keep") if keep == "smallest" else F.max("slice_keep")
    merged = (
        compared.where("hot AND place = 1")
        .groupBy("text_sha256")
        .agg(best.alias("all_keep"), F.sum("slice_size").alias("all_size"))
    )
    keep_id = F.when(F.col("hot"), F.col("all_keep")).otherwise(F.col("slice_keep")).cast(id_type)
    # Rows without an id share one slice, so the first place is unique there as well.
    return compared.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(F.col("hot"), F.col("all_size")).otherwise(F.col("slice_size")).alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; of each group the largest id stays."""
    return exact_duplicates(read_documents(spark, folder), keep="largest")
