"""Integrity checks on the stored tables.

Parquet tables enforce neither primary keys nor NOT NULL, so each declared
constraint becomes a query that returns its violations.  These checks report
only; none of them changes or removes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.schemas import DECLARED_NAME_LENGTH

# Columns of the stored tables and whether the schema requires a value.
REQUIRED_COLUMNS = {
    "departments": (("id", True), ("department", True)),
    "jobs": (("id", True), ("job", True)),
    "hired_employees": (
        ("id", True),
        ("name", True),
        ("hire_datetime", True),
        ("department_id", True),
        ("job_id", False),
    ),
}

NAME_COLUMNS = {"departments": "department", "jobs": "job", "hired_employees": "name"}


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each stored table, flagged with whether it is required.

    One aggregation pass per table (``count_if`` per column, partially
    aggregated map-side), then the single result row is unpivoted.
    """
    parts = []
    for table_name, columns in REQUIRED_COLUMNS.items():
        counts = tables[table_name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c, _ in columns]
        )
        long = counts.unpivot([], [c for c, _ in columns], "column_name", "nulls")
        required = F.create_map(*[x for c, r in columns for x in (F.lit(c), F.lit(r))])
        parts.append(
            long.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.col("nulls").cast("bigint").alias("nulls"),
                required[F.col("column_name")].alias("required"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns that hold nulls."""
    return null_counts(tables).where(F.col("required") & (F.col("nulls") > 0))


def _dimension_flags(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department does not exist, or whose non-null job does not.

    A null job id is allowed.  The dimension sides are tiny, so Spark
    broadcasts them under its size threshold; above it the joins fall back
    to sort-merge with adaptive skew splitting of hot department ids.
    """
    flagged = (
        hires.select("id", "department_id", "job_id")
        .join(_dimension_flags(departments, "department_id", "dept_ok"), "department_id", "left")
        .join(_dimension_flags(jobs, "job_id", "job_ok"), "job_id", "left")
    )
    department_missing = F.col("dept_ok").isNull()
    job_missing = F.col("job_id").isNotNull() & F.col("job_ok").isNull()
    return flagged.where(department_missing | job_missing).select(
        "id",
        "department_id",
        "job_id",
        department_missing.alias("department_missing"),
        job_missing.alias("job_missing"),
    )


def orphan_hires_per_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per year, hires lost by each report to missing departments or jobs.

    Hires are first counted per (year, department id, job id), so the joins
    to the dimensions run on that small aggregate.
    """
    counts = hires.groupBy(F.year("hire_datetime").alias("year"), "department_id", "job_id").agg(
        F.count("*").alias("n")
    )
    flagged = counts.join(
        _dimension_flags(departments, "department_id", "dept_ok"), "department_id", "left"
    ).join(_dimension_flags(jobs, "job_id", "job_ok"), "job_id", "left")
    dept_ok = F.col("dept_ok").isNotNull()
    job_ok = F.col("job_ok").isNotNull()
    job_null = F.col("job_id").isNull()

    def total(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return (
        flagged.groupBy("year")
        .agg(
            F.sum("n").cast("bigint").alias("hires"),
            total(~dept_ok).alias("orphan_department"),
            total(~job_null & ~job_ok).alias("orphan_job"),
            total(job_null).alias("null_job"),
            total(dept_ok & job_ok).alias("in_quarterly"),
            total(dept_ok).alias("in_above_average"),
        )
        .orderBy("year")
    )


def overlong_names(tables: dict[str, DataFrame], limit: int = DECLARED_NAME_LENGTH) -> DataFrame:
    """Rows whose name is longer than ``limit`` code points."""
    parts = []
    for table_name, column in NAME_COLUMNS.items():
        length = F.char_length(F.col(column))
        parts.append(
            tables[table_name]
            .where(length > limit)
            .select(F.lit(table_name).alias("table_name"), "id", length.cast("int").alias("length"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored tables with their row counts."""
    parts = [
        tables[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("departments", "jobs", "hired_employees")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def shared_names_after_merge(
    dims: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Names held by two or more ids once a dimension file is merged into its table.

    ``dims`` are typed dimension records (``file_id, feed, record_no, id,
    name``).  Files with an invalid id are skipped, as their load fails
    earlier.  Each file's last record per id overwrites the stored name of
    that id.  Only names that appear in the file can become shared, since
    the stored names are unique, so the stored table is joined on those
    names alone rather than copied per file.
    """
    from talentflow.operators.cleaning import latest_dimension_per_file

    bad_files = dims.where(F.col("id").isNull()).select("file_id").distinct()
    file_rows = latest_dimension_per_file(dims.join(bad_files, "file_id", "left_anti"))
    stored = departments.select(
        F.lit("departments").alias("feed"), "id", F.col("department").alias("name")
    ).unionByName(jobs.select(F.lit("jobs").alias("feed"), "id", F.col("job").alias("name")))
    names = file_rows.select("file_id", "feed", "name").distinct()
    stored_holders = (
        names.join(stored, ["feed", "name"])
        .join(file_rows.select("file_id", "feed", "id"), ["file_id", "feed", "id"], "left_anti")
    )
    holders = file_rows.select("file_id", "feed", "name", "id").unionByName(
        stored_holders.select("file_id", "feed", "name", "id")
    )
    return (
        holders.groupBy("file_id", "feed", "name")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.size("ids") > 1)
    )
