"""Names that people read as the same: other case, outer spaces or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentflow.schemas import DEPARTMENTS_FEED, JOBS_FEED

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def folded_name(name: str) -> str:
    """The name without outer white space, in full case folding and one canonical normal form."""
    decomposed = unicodedata.normalize("NFD", name.strip(WHITE_SPACE))
    return unicodedata.normalize("NFC", decomposed.casefold())


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """:func:`folded_name` of every name.  Spark has neither full case folding nor normal forms of its own."""
    return names.map(folded_name, na_action="ignore")


def name_variants(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """``table_name, id, name, group_id`` of every entry whose name has a variant in its table.

    Variants share a folded name, so they are found by grouping; ``group_id`` is the
    smallest id among them.  Accents, inner spaces and punctuation count.
    """
    names = None
    for feed, table in ((DEPARTMENTS_FEED, departments), (JOBS_FEED, jobs)):
        rows = table.select(F.lit(feed.table).alias("table_name"), "id", F.col(feed.name_column).alias("name"))
        names = rows if names is None else names.unionByName(rows)
    keyed = names.withColumn("key", folded("name"))
    groups = keyed.groupBy("table_name", "key").agg(F.min("id").alias("group_id"), F.max("id").alias("last_id"))
    several = groups.where("group_id < last_id").drop("last_id")
    return keyed.join(several, ["table_name", "key"]).select("table_name", "id", "name", "group_id")


def merge_variants(departments: DataFrame, jobs: DataFrame, hires: DataFrame, variants: DataFrame):
    """``departments, jobs, hires`` with one entry per group of variants, and the hires that this changes.

    The entry with the smallest id stays as it is, and hires that name another of its
    group get that id.  No hire is added, lost or left without its entry.
    """
    dropped = variants.where("id <> group_id")

    def of(feed) -> DataFrame:
        return dropped.where(F.col("table_name") == feed.table).select("id", "group_id")

    moved = hires
    for feed, column in ((DEPARTMENTS_FEED, "department_id"), (JOBS_FEED, "job_id")):
        # Dropped entries are few, so this is a look-up in the scan of the hires.
        moved = moved.join(of(feed).toDF(column, f"new_{column}"), column, "left")
    new = {c: F.coalesce(f"new_{c}", c).alias(c) for c in ("department_id", "job_id")}
    changes = moved.where("new_department_id is not null or new_job_id is not null").select(
        "id",
        F.col("department_id").alias("old_department_id"),
        new["department_id"],
        F.col("job_id").alias("old_job_id"),
        new["job_id"],
    )
    merged = moved.select(*[new.get(c, F.col(c)) for c in hires.columns])
    kept = [
        table.join(of(feed).select("id"), "id", "left_anti")
        for table, feed in ((departments, DEPARTMENTS_FEED), (jobs, JOBS_FEED))
    ]
    return (*kept, merged), changes
