"""The hiring reports.

Every report first counts hires per department id, job id and calendar
bucket.  That partial aggregation runs map-side, so a hot department (one key
holding a large share of hires) is collapsed before the shuffle, and the
shuffled data is at most one row per (ids, bucket) per task.  Only then are
the small aggregates joined to the dimension tables to get names, so the joins
stay small whatever the size of the hires table and need no skew handling.
The year filter is a half-open range on the raw timestamp so it reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import year_range

QUARTERS = (1, 2, 3, 4)
REPORT_YEAR = 2021


def _quarter_counts(ts: Column) -> list[Column]:
    return [F.count_if(F.quarter(ts) == q).alias(f"Q{q}") for q in QUARTERS]


def _named(counts: DataFrame, departments: DataFrame, jobs: DataFrame | None) -> DataFrame:
    """Attach department (and job) names to counts keyed by ids; orphans drop."""
    named = counts.join(
        departments.select(F.col("id").alias("department_id"), "department"),
        "department_id",
        "inner",
    )
    if jobs is not None:
        named = named.join(jobs.select(F.col("id").alias("job_id"), "job"), "job_id", "inner")
    return named


def hires_in_year(hires: DataFrame, year: int) -> DataFrame:
    """Hires whose ``hire_datetime`` falls in calendar ``year``."""
    return hires.where(year_range(F.col("hire_datetime"), year))


def quarterly_hires(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Hires of ``year`` per (department, job) name pair, split into quarters.

    Columns ``department, job, Q1, Q2, Q3, Q4``; ordered by department, then
    job.  Hires with an orphan or null department or job id drop out.
    """
    counts = (
        hires_in_year(hires, year)
        .groupBy("department_id", "job_id")
        .agg(*_quarter_counts(F.col("hire_datetime")))
    )
    return (
        _named(counts, departments, jobs)
        .groupBy("department", "job")
        .agg(*[F.sum(f"Q{q}").alias(f"Q{q}") for q in QUARTERS])
        .orderBy("department", "job")
    )


def quarterly_hires_pivot(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report built as count-per-quarter, then pivot.

    Counts per (department, job, quarter) are spread into columns Q1-Q4 with
    the pivot values fixed, so all four columns exist even when a quarter has
    no hires at all; gaps are filled with 0.  Same rows and order as
    :func:`quarterly_hires`.
    """
    counts = (
        hires_in_year(hires, year)
        .groupBy("department_id", "job_id", F.quarter("hire_datetime").alias("quarter"))
        .agg(F.count("*").alias("hires"))
    )
    pivoted = (
        _named(counts, departments, jobs)
        .groupBy("department", "job")
        .pivot("quarter", list(QUARTERS))
        .agg(F.sum("hires"))
    )
    return pivoted.select(
        "department",
        "job",
        *[F.coalesce(F.col(str(q)), F.lit(0)).cast("bigint").alias(f"Q{q}") for q in QUARTERS],
    ).orderBy("department", "job")


def quarterly_hires_all_years(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """The quarterly report for every year at once, with a ``year`` column."""
    counts = hires.groupBy(
        F.year("hire_datetime").alias("year"), "department_id", "job_id"
    ).agg(*_quarter_counts(F.col("hire_datetime")))
    return (
        _named(counts, departments, jobs)
        .groupBy("year", "department", "job")
        .agg(*[F.sum(f"Q{q}").alias(f"Q{q}") for q in QUARTERS])
        .orderBy("year", "department", "job")
    )


def quarterly_hires_by_department(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Hires of ``year`` per department split into quarters, any job."""
    counts = (
        hires_in_year(hires, year)
        .groupBy("department_id")
        .agg(*_quarter_counts(F.col("hire_datetime")))
    )
    return (
        _named(counts, departments, None)
        .select(F.col("department_id").alias("id"), "department", "Q1", "Q2", "Q3", "Q4")
        .orderBy("department", "id")
    )


def monthly_hires_by_department(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Hires of ``year`` per department and calendar month, any job."""
    counts = (
        hires_in_year(hires, year)
        .groupBy("department_id", F.month("hire_datetime").alias("month"))
        .agg(F.count("*").alias("hired"))
    )
    return (
        _named(counts, departments, None)
        .select(F.col("department_id").alias("id"), "department", "month", "hired")
        .orderBy("id", "month")
    )


def hires_per_department_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per calendar year and known department, any job."""
    counts = hires.groupBy(F.year("hire_datetime").alias("year"), "department_id").agg(
        F.count("*").alias("hired")
    )
    return (
        _named(counts, departments, None)
        .select("year", F.col("department_id").alias("id"), "department", "hired")
        .orderBy("year", "id")
    )


def hires_per_job_year(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per calendar year and known job, any department."""
    counts = hires.groupBy(F.year("hire_datetime").alias("year"), "job_id").agg(
        F.count("*").alias("hired")
    )
    return (
        counts.join(jobs.select(F.col("id").alias("job_id"), "job"), "job_id", "inner")
        .select("year", F.col("job_id").alias("id"), "job", "hired")
        .orderBy("year", "id")
    )


def _department_counts(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame | None, by_year: bool
) -> DataFrame:
    """Hires per department (and year) with a known department.

    With ``jobs``, only hires whose job id is an id of ``jobs`` count; the
    semi-join runs on counts pre-aggregated by (department, job), not on hires.
    """
    keys = [F.year("hire_datetime").alias("year")] if by_year else []
    counts = hires.groupBy(*keys, "department_id", "job_id").agg(F.count("*").alias("hired"))
    if jobs is not None:
        counts = counts.join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_semi")
    group = ["year"] if by_year else []
    counts = counts.groupBy(*group, "department_id").agg(F.sum("hired").alias("hired"))
    return _named(counts, departments, None).select(
        *group, F.col("department_id").alias("id"), "department", "hired"
    )


def departments_above_average(
    hires: DataFrame,
    departments: DataFrame,
    year: int = REPORT_YEAR,
    jobs: DataFrame | None = None,
) -> DataFrame:
    """Departments that hired more in ``year`` than the mean department.

    The mean is over departments with at least one counted hire, and the
    comparison is strict.  Without ``jobs`` every hire with a known department
    counts; with ``jobs`` only hires whose job exists count, which also moves
    the mean.  Columns ``id, department, hired``; ordered by hired descending,
    then id.  A year with no hires gives an empty result.

    The mean is a scalar subquery over the per-department counts, so it never
    leaves the cluster; Catalyst reuses the counts' exchange for it.
    """
    counts = _department_counts(hires_in_year(hires, year), departments, jobs, by_year=False)
    mean = counts.select(F.avg("hired")).scalar()
    return counts.where(F.col("hired") > mean).orderBy(F.desc("hired"), "id")


def _above_year_mean(counts: DataFrame) -> DataFrame:
    """Rows whose ``hired`` exceeds the mean of their year.

    The per-year means are a grouped aggregate joined back on ``year``; both
    sides are already aggregated, so this is one small shuffle.
    """
    means = counts.groupBy("year").agg(F.avg("hired").alias("mean_hired"))
    return (
        counts.join(means, "year")
        .where(F.col("hired") > F.col("mean_hired"))
        .drop("mean_hired")
    )


def departments_above_average_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-average report for every year, each year against its own mean."""
    counts = _department_counts(hires, departments, None, by_year=True)
    return (
        _above_year_mean(counts)
        .select("year", "id", "department", "hired")
        .orderBy("year", F.desc("hired"), "id")
    )


def above_average_disagreement(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Per year, departments listed by exactly one of the two above-average reports.

    ``in_all_jobs`` is true when only the any-job report lists the department;
    both counts are given so the reason is visible.
    """
    all_jobs = _department_counts(hires, departments, None, by_year=True)
    known = _department_counts(hires, departments, jobs, by_year=True)
    all_means = all_jobs.groupBy("year").agg(F.avg("hired").alias("mean_all"))
    known_means = known.groupBy("year").agg(F.avg("hired").alias("mean_known"))
    merged = (
        all_jobs.withColumnRenamed("hired", "hired_all_jobs")
        .join(
            known.select("year", "id", F.col("hired").alias("hired_known_jobs")),
            ["year", "id"],
            "left",
        )
        .join(all_means, "year", "left")
        .join(known_means, "year", "left")
        .withColumn("hired_known_jobs", F.coalesce("hired_known_jobs", F.lit(0)).cast("bigint"))
        .withColumn("listed_all", F.col("hired_all_jobs") > F.col("mean_all"))
        .withColumn(
            "listed_known",
            F.coalesce(
                (F.col("hired_known_jobs") > 0) & (F.col("hired_known_jobs") > F.col("mean_known")),
                F.lit(False),
            ),
        )
    )
    return (
        merged.where(F.col("listed_all") != F.col("listed_known"))
        .select(
            "year",
            "id",
            "department",
            F.col("listed_all").alias("in_all_jobs"),
            "hired_all_jobs",
            "hired_known_jobs",
        )
        .orderBy("year", "id")
    )


def jobs_above_average(hires: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Job titles hired more in ``year`` than the mean of titles hired that year."""
    counts = (
        hires_in_year(hires, year)
        .groupBy("job_id")
        .agg(F.count("*").alias("hired"))
        .join(jobs.select(F.col("id").alias("job_id"), "job"), "job_id", "inner")
        .select(F.col("job_id").alias("id"), "job", "hired")
    )
    mean = counts.select(F.avg("hired")).scalar()
    return counts.where(F.col("hired") > mean).orderBy(F.desc("hired"), "id")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1.. in ``order``, without sorting everything in one task.

    ``order`` must identify each row.  Rows are range-partitioned by the
    order, numbered per range, and offset by the sizes of earlier ranges.
    """
    from talentflow.operators.prefix import dense_sequence

    return dense_sequence(df, order, name, partitions=16)
