"""Read the stored tables and the raw upload tables from a folder of Parquet files.

A table named ``t`` lives at ``<folder>/t.parquet``.  A folder that loads publish to is
read at its latest version instead.  Readers select the declared columns only, so
Parquet column pruning applies from the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from talentflow.schemas import PUBLISHED_KEYS, PUBLISHED_SCHEMAS, TABLE_SCHEMAS
from talentflow.sources.versions import TableVersions, is_published

STORED_TABLES = ("departments", "jobs", "hired_employees")
RAW_TABLES = ("feed_files", "feed_lines")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Giving the schema up front spares a job that would read Parquet footers
    to infer it, and fixes the column order and types the operators rely on.
    """
    if name in PUBLISHED_SCHEMAS and is_published(spark, folder):
        return published_tables(spark, folder).table(name)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


def published_tables(spark: SparkSession, root: str) -> TableVersions:
    """The versions of the stored tables and upload decisions below ``root``."""
    return TableVersions(spark, root, PUBLISHED_SCHEMAS, PUBLISHED_KEYS)


def read_tables(spark: SparkSession, folder: str, names=STORED_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def read_stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(hired_employees, departments, jobs)``."""
    t = read_tables(spark, folder)
    return t["hired_employees"], t["departments"], t["jobs"]
