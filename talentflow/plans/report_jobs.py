"""Report and check jobs over the stored tables.

Each function takes a SparkSession and the folder holding the tables
(``departments``, ``jobs``, ``hired_employees`` as Parquet) and returns the
report as a DataFrame.  Jobs whose output is a file also write it to a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentflow.operators import exports, integrity, reports, variants
from talentflow.sources.sinks import write_json_lines, write_text_lines
from talentflow.sources.tables import published_tables, read_stored, read_tables
from talentflow.sources.workspace import new_output_dir

YEAR = reports.REPORT_YEAR


def quarterly_hires_job(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Hires of one year per department and job, split into quarters."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return reports.quarterly_hires(hires, departments, jobs, year)


def quarterly_hires_pivot_job(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """The quarterly report computed as count per quarter, then pivot."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return reports.quarterly_hires_pivot(hires, departments, jobs, year)


def quarterly_hires_all_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarterly report for every year in the data."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return reports.quarterly_hires_all_years(hires, departments, jobs)


def quarterly_hires_by_department_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR
) -> DataFrame:
    """Hires of one year per department split into quarters, any job."""
    hires, departments, _ = read_stored(spark, tables_dir)
    return reports.quarterly_hires_by_department(hires, departments, year)


def monthly_hires_by_department_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR
) -> DataFrame:
    """Hires of one year per department and month."""
    hires, departments, _ = read_stored(spark, tables_dir)
    return reports.monthly_hires_by_department(hires, departments, year)


def hires_per_department_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires per year and department."""
    hires, departments, _ = read_stored(spark, tables_dir)
    return reports.hires_per_department_year(hires, departments)


def hires_per_job_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires per year and job title."""
    hires, _, jobs = read_stored(spark, tables_dir)
    return reports.hires_per_job_year(hires, jobs)


def departments_above_average_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR
) -> DataFrame:
    """Departments hiring above the mean department of the year, any job."""
    hires, departments, _ = read_stored(spark, tables_dir)
    return reports.departments_above_average(hires, departments, year)


def departments_above_average_known_jobs_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR
) -> DataFrame:
    """Departments hiring above the mean, counting only hires with a known job."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return reports.departments_above_average(hires, departments, year, jobs=jobs)


def departments_above_average_all_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments above their year's mean, for every year."""
    hires, departments, _ = read_stored(spark, tables_dir)
    return reports.departments_above_average_all_years(hires, departments)


def above_average_disagreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, departments where the two above-average readings disagree."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return reports.above_average_disagreement(hires, departments, jobs)


def jobs_above_average_job(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Job titles hired above the mean title of the year."""
    hires, _, jobs = read_stored(spark, tables_dir)
    return reports.jobs_above_average(hires, jobs, year)


def quarterly_hires_text_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR, output_dir: str | None = None
) -> DataFrame:
    """The quarterly report as fixed-width text lines, also written to a text file."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    lines = exports.quarterly_text(reports.quarterly_hires_pivot(hires, departments, jobs, year), year)
    write_text_lines(lines, output_dir or new_output_dir(spark, "quarterly_hires_text"))
    return lines


def above_average_text_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR, output_dir: str | None = None
) -> DataFrame:
    """The known-jobs above-average report as fixed-width text lines, also written."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    report = reports.departments_above_average(hires, departments, year, jobs=jobs)
    lines = exports.above_average_text(report, year)
    write_text_lines(lines, output_dir or new_output_dir(spark, "above_average_text"))
    return lines


def quarterly_hires_json_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR, output_dir: str | None = None
) -> DataFrame:
    """The quarterly report as JSON objects, also written as JSON lines."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    objects = exports.quarterly_json(reports.quarterly_hires(hires, departments, jobs, year))
    write_json_lines(objects, output_dir or new_output_dir(spark, "quarterly_hires_json"))
    return objects


def above_average_json_job(
    spark: SparkSession, tables_dir: str, year: int = YEAR, output_dir: str | None = None
) -> DataFrame:
    """The any-job above-average report as JSON objects, also written as JSON lines."""
    hires, departments, _ = read_stored(spark, tables_dir)
    objects = exports.above_average_json(reports.departments_above_average(hires, departments, year))
    write_json_lines(objects, output_dir or new_output_dir(spark, "above_average_json"))
    return objects


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the stored tables, with whether the column is required."""
    return integrity.null_counts(read_tables(spark, tables_dir))


def orphan_hires_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hires pointing at a missing department or job."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return integrity.orphan_hires(hires, departments, jobs)


def orphan_hires_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, hires each report loses to missing dimensions."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    return integrity.orphan_hires_per_year(hires, departments, jobs)


def overlong_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names longer than the declared 255 characters."""
    return integrity.overlong_names(read_tables(spark, tables_dir))


def table_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tables with their row counts."""
    return integrity.table_inventory(read_tables(spark, tables_dir))


def dimension_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments and jobs whose names differ only by case, outer spaces or Unicode form."""
    _, departments, jobs = read_stored(spark, tables_dir)
    return variants.name_variants(departments, jobs)


def merge_name_variants_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hires that move when such departments and jobs become one entry; publishes the merged tables below ``root``."""
    hires, departments, jobs = read_stored(spark, tables_dir)
    merged, changes = variants.merge_variants(departments, jobs, hires, variants.name_variants(departments, jobs))
    tables = published_tables(spark, root or new_output_dir(spark, "merged_variants"))
    names = ("departments", "jobs", "hired_employees")
    tables.publish(tables.latest, replaced=dict(zip(names, merged, strict=True)))
    return changes


def batch_insert_requests_job(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """The stored tables as JSON insert requests of up to ``size`` rows, to move them elsewhere."""
    return exports.insert_requests(*read_stored(spark, tables_dir), size)
