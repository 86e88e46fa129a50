"""Jobs over the raw upload tables: parsing, validation, cleaning, key checks.

Each function takes a SparkSession and the folder holding ``feed_files`` and
``feed_lines`` (and, where named, the stored tables) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.parsing import trim_chars
from talentflow.operators import cleaning, integrity
from talentflow.plans.feeds import Feeds
from talentflow.schemas import HIRES_FEED
from talentflow.sources.sinks import write_table
from talentflow.sources.tables import read_table
from talentflow.sources.workspace import new_output_dir


def parse_feed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received file split into CSV records with their field texts."""
    return Feeds.read(spark, tables_dir, checkpoint=False).records


def validate_feed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every received file: unknown_field, undecodable, empty, too_wide, short or ok."""
    return Feeds.read(spark, tables_dir).status


def clean_dimension_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed department and job records of well-formed dimension files."""
    return Feeds.read(spark, tables_dir).dimension_records().select(
        "file_id", "line_no", "record_no", "feed", "id", "name"
    )


def clean_hire_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hire records with the first reason each bad one fails."""
    return Feeds.read(spark, tables_dir).hire_records().select(
        "file_id",
        "line_no",
        "record_no",
        "id",
        "name",
        "hire_datetime",
        "department_id",
        "job_id",
        "reject_reason",
    )


def hire_rejects_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hire records that cannot be stored, with their reason, written to a quarantine table."""
    rejects = Feeds.read(spark, tables_dir).rejects()
    path = output_dir or new_output_dir(spark, "hire_rejects")
    write_table(rejects, path)
    return spark.read.parquet(path)


def latest_hire_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the last valid record of every hire id."""
    return Feeds.read(spark, tables_dir).latest_hires()


def _datetime_fields(feeds: Feeds) -> DataFrame:
    hires = feeds.hire_records()
    return hires.select("file_id", "record_no", "datetime_text")


def normalize_date_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hire feed's datetime text rewritten as ``YYYY-MM-DD HH:MM:SS``, or ``''``.

    Spaces and commas are stripped from both ends before the strict parse.
    """
    fields = _datetime_fields(Feeds.read(spark, tables_dir)).withColumn("normalized", F.col("datetime_text"))
    return cleaning.clean_date_columns(fields, ["normalized"])


def distinct_feed_datetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed datetime texts of the hire feeds with their record counts."""
    fields = _datetime_fields(Feeds.read(spark, tables_dir))
    return fields.groupBy(trim_chars(F.col("datetime_text")).alias("value")).agg(
        F.count("*").alias("records")
    )


def _stored_matching(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Stored hires whose id is among ``ids``.

    The stored table is the largest one; a semi-join against the incoming
    ids (which Spark broadcasts when they are small) only scans it, where a
    join of the incoming rows against it would shuffle all of it.
    """
    stored = read_table(spark, tables_dir, "hired_employees")
    return stored.join(ids.select("id").distinct(), "id", "left_semi")


def classify_hire_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved hire of a file labelled ``update`` (id stored) or ``insert``."""
    latest = Feeds.read(spark, tables_dir).latest_hires().select("file_id", "id")
    stored = _stored_matching(spark, tables_dir, latest).select("id").withColumn("stored", F.lit(True))
    return latest.join(stored, "id", "left").select(
        "file_id",
        "id",
        F.when(F.col("stored"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
    )


def hire_update_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For corrections of stored hires, which columns each file's record changes."""
    latest = Feeds.read(spark, tables_dir).latest_hires()
    stored = _stored_matching(spark, tables_dir, latest).select(
        "id",
        *[F.col(c).alias(f"s_{c}") for c in ("name", "hire_datetime", "department_id", "job_id")],
    )
    joined = latest.join(stored, "id", "inner")
    return joined.select(
        "file_id",
        "id",
        *[
            (~F.col(c).eqNullSafe(F.col(f"s_{c}"))).alias(f"{c}_changed")
            for c in ("name", "hire_datetime", "department_id", "job_id")
        ],
    )


def check_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire ids repeated in a file or already stored, which turn an append into an upsert."""
    accepted = Feeds.read(spark, tables_dir).hire_records().where(F.col("reject_reason").isNull())
    counts = accepted.groupBy("file_id", "id").agg(F.count("*").alias("times_in_file"))
    stored = _stored_matching(spark, tables_dir, counts).select("id").withColumn("in_table", F.lit(True))
    joined = counts.join(stored, "id", "left").withColumn(
        "in_table", F.coalesce(F.col("in_table"), F.lit(False))
    )
    return joined.where((F.col("times_in_file") > 1) | F.col("in_table")).select(
        "file_id", "id", "times_in_file", "in_table"
    )


def hire_feed_quality_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well-formed hires file: records, empty, accepted, rejected, distinct and repeated ids."""
    feeds = Feeds.read(spark, tables_dir)
    hires = feeds.hire_records(keep_empty=True)
    per_file = hires.groupBy("file_id", "upload_id").agg(
        F.count("*").alias("records"),
        F.count_if("is_empty").alias("empty_records"),
        F.count_if(~F.col("is_empty") & F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(~F.col("is_empty") & F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    per_id = (
        hires.where(~F.col("is_empty") & F.col("reject_reason").isNull())
        .groupBy("file_id", "id")
        .agg(F.count("*").alias("n"))
        .groupBy("file_id")
        .agg(F.count("*").alias("distinct_ids"), F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    files = feeds.ok_files.where(F.col("form_field") == HIRES_FEED.form_field).select("file_id")
    return (
        files.join(per_file, "file_id", "left")
        .join(per_id, "file_id", "left")
        .select(
            "file_id",
            "upload_id",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("records", "empty_records", "accepted", "rejected", "distinct_ids", "repeated_ids")
            ],
        )
    )


def rejects_by_reason_per_upload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected hire records per upload and reason."""
    return (
        Feeds.read(spark, tables_dir)
        .rejects()
        .groupBy("upload_id", "reject_reason")
        .agg(F.count("*").alias("rejects"))
    )


def check_unique_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names two ids would share after merging one dimension file into its stored table."""
    feeds = Feeds.read(spark, tables_dir)
    dims = feeds.dimension_records()
    return integrity.shared_names_after_merge(
        dims,
        read_table(spark, tables_dir, "departments"),
        read_table(spark, tables_dir, "jobs"),
    )
