"""Check each received file before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.schemas import FEED_BY_FORM_FIELD

STATUS_OK = "ok"


def validate_files(feed_files: DataFrame, undecodable: DataFrame, records: DataFrame) -> DataFrame:
    """Status of every received file.

    ``unknown_field`` when the form field names no feed (case-sensitive);
    otherwise the first of ``undecodable`` (not UTF-8), ``empty`` (no
    records), ``too_wide`` (a record wider than the feed), ``short`` (no record
    of exactly the feed's width), else ``ok``.  ``undecodable`` holds the ids
    of files with a line that is not UTF-8 (see :func:`undecodable_files`).
    Records are summarised per (file, width) before meeting the small files
    table, so no record-level join is needed.
    """
    width = F.create_map(
        *[x for ff, feed in FEED_BY_FORM_FIELD.items() for x in (F.lit(ff), F.lit(feed.width))]
    )
    widths = records.groupBy("file_id", "n_fields").agg(F.count("*").alias("n"))
    files = feed_files.select(
        "file_id", "upload_id", "form_field", width[F.col("form_field")].alias("width")
    )
    per_file = (
        widths.join(files.select("file_id", "width"), "file_id")
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.max("n_fields").alias("max_fields"),
            F.sum(F.when(F.col("n_fields") == F.col("width"), F.col("n")).otherwise(0)).alias("n_full"),
        )
    )
    flagged = undecodable.select("file_id").distinct().withColumn("undecodable", F.lit(True))
    joined = files.join(per_file, "file_id", "left").join(flagged, "file_id", "left")
    n_records = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("width").isNull(), F.lit("unknown_field"))
        .when(F.coalesce(F.col("undecodable"), F.lit(False)), F.lit("undecodable"))
        .when(n_records == 0, F.lit("empty"))
        .when(F.col("max_fields") > F.col("width"), F.lit("too_wide"))
        .when(F.col("n_full") == 0, F.lit("short"))
        .otherwise(F.lit(STATUS_OK))
    )
    return joined.select(
        "file_id",
        "upload_id",
        "form_field",
        status.alias("status"),
        F.when(F.coalesce(F.col("undecodable"), F.lit(False)), F.lit(0).cast("bigint"))
        .otherwise(n_records)
        .alias("n_records"),
    )


def undecodable_files(feed_lines: DataFrame) -> DataFrame:
    """``file_id`` of every file with a line that is not valid UTF-8."""
    bad = feed_lines.where(~F.is_valid_utf8(F.col("raw").cast("string")))
    return bad.select("file_id").distinct()


def ok_files(status: DataFrame, form_fields: list[str] | None = None) -> DataFrame:
    """Files whose status is ``ok``, optionally of the given form fields."""
    cond = F.col("status") == STATUS_OK
    if form_fields is not None:
        cond = cond & F.col("form_field").isin(*form_fields)
    return status.where(cond).select("file_id", "upload_id", "form_field")
