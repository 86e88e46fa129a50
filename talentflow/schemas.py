"""Schemas of the stored tables and of the upload feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEPARTMENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("department", T.StringType(), False),
    ]
)

JOBS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("job", T.StringType(), False),
    ]
)

HIRED_EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("hire_datetime", T.TimestampNTZType(), False),
        T.StructField("department_id", T.LongType(), False),
        T.StructField("job_id", T.LongType(), True),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("form_field", T.StringType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("uploaded_by", T.StringType(), True),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("raw", T.BinaryType(), False),
    ]
)

TABLE_SCHEMAS = {
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "hired_employees": HIRED_EMPLOYEES,
    "feed_files": FEED_FILES,
    "feed_lines": FEED_LINES,
}

# What a load decides about each upload; see talentflow.plans.uploads.
UPLOAD_DECISIONS = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), False),
        T.StructField("upload_at", T.TimestampType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)

# The tables that a load publishes together, and their keys.
PUBLISHED_SCHEMAS = {
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "hired_employees": HIRED_EMPLOYEES,
    "upload_decisions": UPLOAD_DECISIONS,
}
PUBLISHED_KEYS = {"departments": "id", "jobs": "id", "hired_employees": "id", "upload_decisions": "upload_id"}

# Longest name the stored schema declares for department, job and hire names.
DECLARED_NAME_LENGTH = 255


@dataclass(frozen=True)
class Feed:
    """One kind of upload file: its form field, its columns and its table."""

    name: str
    form_field: str
    columns: tuple[str, ...]
    table: str
    name_column: str

    @property
    def width(self) -> int:
        return len(self.columns)


DEPARTMENTS_FEED = Feed(
    "departments", "file_departments", ("id", "department"), "departments", "department"
)
JOBS_FEED = Feed("jobs", "file_jobs", ("id", "job"), "jobs", "job")
HIRES_FEED = Feed(
    "hired_employees",
    "file_hired_employees",
    ("id", "name", "datetime", "department_id", "job_id"),
    "hired_employees",
    "name",
)

FEEDS = (DEPARTMENTS_FEED, JOBS_FEED, HIRES_FEED)
DIMENSION_FEEDS = (DEPARTMENTS_FEED, JOBS_FEED)
FEED_BY_FORM_FIELD = {feed.form_field: feed for feed in FEEDS}


def feed_csv_schema(feed: Feed) -> T.StructType:
    """All-string schema for reading a feed CSV by column position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in feed.columns])
