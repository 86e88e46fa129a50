"""Typed, validated rows from feed records.

Shared rules for every feed: a field whose whole text is a null token is
null; short records are padded with nulls; a record whose fields are all null
is empty.  Ids are parsed by :func:`talentflow.functions.parse_feed_id`, hire
timestamps strictly by :func:`talentflow.functions.parse_feed_timestamp`.
A hire that cannot be stored keeps its record and gets the first failing
column as ``reject_reason``, so nothing is silently lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.parsing import (
    format_timestamp,
    null_if_token,
    parse_feed_id,
    parse_feed_timestamp,
    trim_chars,
)
from talentflow.schemas import DEPARTMENTS_FEED, HIRES_FEED, JOBS_FEED

REJECT_ORDER = ("hire_datetime", "id", "department_id", "job_id")


def field(i: int) -> Column:
    """Field ``i`` (0-based) after the null-token rule; null when the record is short."""
    return null_if_token(F.get(F.col("fields"), i))


def with_feed_names(records: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``upload_id`` and ``form_field`` of each record's file."""
    return records.join(files.select("file_id", "upload_id", "form_field"), "file_id")


def dimension_records(records: DataFrame, ok_files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed department and job records of well-formed dimension files.

    Columns ``file_id, line_no, record_no, feed, id, name`` (plus ``upload_id``
    and ``is_empty``); ``id`` is null when invalid, ``name`` is ``''`` when
    null.  Empty records are dropped unless ``keep_empty``.
    """
    files = ok_files.where(F.col("form_field").isin(DEPARTMENTS_FEED.form_field, JOBS_FEED.form_field))
    texts = with_feed_names(records, files).select(
        "file_id", "line_no", "record_no", "upload_id", "form_field", *[field(i).alias(f"f{i}") for i in range(2)]
    )
    typed = texts.select(
        "file_id",
        "line_no",
        "record_no",
        "upload_id",
        F.when(F.col("form_field") == DEPARTMENTS_FEED.form_field, F.lit(DEPARTMENTS_FEED.name))
        .otherwise(F.lit(JOBS_FEED.name))
        .alias("feed"),
        parse_feed_id(F.col("f0")).alias("id"),
        F.coalesce(F.col("f1"), F.lit("")).alias("name"),
        F.coalesce(F.col("f0"), F.col("f1")).isNull().alias("is_empty"),
    )
    return typed if keep_empty else typed.where(~F.col("is_empty"))


def hire_records(records: DataFrame, ok_files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed hire records of well-formed hires files, each with its reject reason.

    Columns ``file_id, line_no, record_no, id, name, hire_datetime,
    department_id, job_id, reject_reason`` (plus ``upload_id``,
    ``datetime_text``, the datetime field's text, and ``is_empty``).  ``reject_reason`` is null for a storable record, else the
    first invalid of hire_datetime, id, department_id, job_id.
    """
    files = ok_files.where(F.col("form_field") == HIRES_FEED.form_field)
    texts = with_feed_names(records, files).select(
        "file_id", "line_no", "record_no", "upload_id", *[field(i).alias(f"f{i}") for i in range(5)]
    )
    typed = texts.select(
        "file_id",
        "line_no",
        "record_no",
        "upload_id",
        parse_feed_id(F.col("f0")).alias("id"),
        F.coalesce(F.col("f1"), F.lit("")).alias("name"),
        parse_feed_timestamp(F.col("f2")).alias("hire_datetime"),
        parse_feed_id(F.col("f3")).alias("department_id"),
        parse_feed_id(F.col("f4")).alias("job_id"),
        F.col("f2").alias("datetime_text"),
        F.coalesce(*[F.col(f"f{i}") for i in range(5)]).isNull().alias("is_empty"),
    )
    typed = typed.withColumn("reject_reason", _reject_reason())
    return typed if keep_empty else typed.where(~F.col("is_empty"))


def _reject_reason() -> Column:
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REJECT_ORDER])


def with_hire_times(hires: DataFrame, parse_time: Callable[[Column], Column]) -> DataFrame:
    """Typed hire records with their times read by another rule, and judged anew."""
    return hires.withColumn("hire_datetime", parse_time(F.col("datetime_text"))).withColumn(
        "reject_reason", _reject_reason()
    )


def clean_date_columns(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The feed with each named date column as ``YYYY-MM-DD HH:MM:SS`` text, or ``''`` where it doesn't parse.

    Spaces and commas around a date are ignored.  Names that the feed lacks are skipped,
    and all other columns stay as they are.
    """
    cleaned = {
        c: F.coalesce(format_timestamp(parse_feed_timestamp(trim_chars(F.col(f"`{c}`")))), F.lit(""))
        for c in columns
        if c in feed.columns
    }
    return feed.withColumns(cleaned)


def latest_per_file(hires: DataFrame) -> DataFrame:
    """The last accepted record per (file, id), by record number.

    Rejected records never win.  ``max_by`` is aggregated partially on each
    task before the shuffle, so an id repeated many times costs one row per
    task, not one per repeat.
    """
    accepted = hires.where(F.col("reject_reason").isNull())
    latest = accepted.groupBy("file_id", "id").agg(
        F.max_by(
            F.struct("line_no", "name", "hire_datetime", "department_id", "job_id"),
            F.col("record_no"),
        ).alias("r")
    )
    return latest.select("file_id", "id", "r.*")


def latest_dimension_per_file(dims: DataFrame) -> DataFrame:
    """The last record per (file, id) of dimension records with a valid id."""
    latest = dims.where(F.col("id").isNotNull()).groupBy("file_id", "feed", "id").agg(
        F.max_by(F.struct("record_no", "name"), F.col("record_no")).alias("r")
    )
    return latest.select("file_id", "feed", "id", F.col("r.name").alias("name"))
