"""Named tables in the Spark catalog, published by swapping their location.

Parquet tables cannot be overwritten while they are read, and no table
format with transactions is assumed.  A new version of a table is written to
a new folder, and only then does the catalog entry point to it, so readers
see either the old or the new version and old versions stay untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and make table ``name`` point to it."""
    location = os.path.join(root, f"v-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{location}'")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """``table_name, row_count`` of every table of a database."""
    tables = spark.catalog.listTables(database)
    parts = [
        spark.table(t.name if database is None else f"{database}.{t.name}")
        .groupBy()
        .count()
        .selectExpr(f"'{t.name}' AS table_name", "count AS row_count")
        for t in tables
        if not t.isTemporary
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create the stored tables as empty Parquet tables where they do not exist yet.

    Existing tables are left untouched.  Returns the names of the tables that
    were created.
    """
    from talentflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS

    created = []
    for name, schema in (("departments", DEPARTMENTS), ("jobs", JOBS), ("hired_employees", HIRED_EMPLOYEES)):
        full = name if database is None else f"{database}.{name}"
        if spark.catalog.tableExists(full):
            continue
        publish_table(spark, full, spark.createDataFrame([], schema), os.path.join(root, name))
        created.append(full)
    return created
