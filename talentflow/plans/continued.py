"""Loads that continue each other.

Every load publishes its tables together with what it decided about each upload.  The
next one starts from there, skips the uploads that are decided, refused ones included,
and writes only the hires that change.  Offering the same uploads again changes nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import reports
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import HIRE_COLUMNS, Load
from talentflow.schemas import DEPARTMENTS_FEED, HIRES_FEED, JOBS_FEED, PUBLISHED_SCHEMAS
from talentflow.sources.csv_files import csv_upload
from talentflow.sources.sinks import write_table
from talentflow.sources.tables import published_tables, read_stored, read_table
from talentflow.sources.workspace import new_output_dir


class ContinuedLoad:
    """The published tables below ``root`` and the loads that bring them forward."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = published_tables(spark, root)
        #: The last load that this object ran, with its rejects and metrics.
        self.load: Load | None = None

    def start(self, **tables: DataFrame) -> int:
        """Publish the stored tables as the first version, empty where not given, unless there is one."""
        if self.tables.latest:
            return self.tables.latest
        given = {name: tables.get(name, self.spark.createDataFrame([], s)) for name, s in PUBLISHED_SCHEMAS.items()}
        return self.tables.publish(0, replaced=given)

    def apply(self, feed_files: DataFrame, feed_lines: DataFrame) -> int:
        """Load the uploads not decided yet, after all that were, and return the version that holds them.

        An upload is decided once: files that arrive for it later don't count.
        """
        base = self.tables.latest
        decided = self.tables.table("upload_decisions", base)
        files = feed_files.join(decided.select("upload_id"), "upload_id", "left_anti")
        if files.isEmpty():
            return base
        # Read back from storage, the planner knows that the list is short and sends it to the lines,
        # instead of gathering all lines of a file in one task.
        files_dir = new_output_dir(self.spark, "new_files")
        files.select(*feed_files.columns).write.parquet(files_dir)
        files = self.spark.read.schema(feed_files.schema).parquet(files_dir)
        lines = feed_lines.join(files.select("file_id"), "file_id", "left_semi")
        stored = {name: self.tables.table(name, base) for name in ("departments", "jobs", "hired_employees")}
        feeds = Feeds(self.spark, files, lines.select(*feed_lines.columns))
        self.load = load = Load(self.spark, feeds, *stored.values())
        before = decided.agg(F.max("seq")).first()[0] or 0
        decisions = load.outcomes.withColumn("seq", F.col("seq") + before)
        load.rejects
        load.metrics
        return self.tables.publish(
            base,
            replaced={"departments": load.departments_table, "jobs": load.jobs_table},
            appended={"upload_decisions": decisions},
            changed={"hired_employees": load.changed_hires.select(*HIRE_COLUMNS)},
        )


def uploads_before(feed_files: DataFrame, moment: datetime) -> DataFrame:
    """The files of uploads whose first file arrived before ``moment``."""
    uploads = feed_files.groupBy("upload_id").agg(F.min("received_at").alias("upload_at"))
    early = uploads.where(F.col("upload_at") < moment)
    return feed_files.join(early.select("upload_id"), "upload_id", "left_semi").select(*feed_files.columns)


def load_new_uploads_job(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    history_before: datetime = datetime(2023, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """The hires that change when uploads new since the last load are loaded.

    Continues the tables published below ``root``.  When there are none yet, the stored
    tables and the uploads that arrived before ``history_before`` are published first.
    """
    continued = ContinuedLoad(spark, root or new_output_dir(spark, "published"))
    files, lines = (read_table(spark, tables_dir, name) for name in ("feed_files", "feed_lines"))
    if not continued.tables.latest:
        names = ("departments", "jobs", "hired_employees")
        continued.start(**{name: read_table(spark, tables_dir, name) for name in names})
        continued.apply(uploads_before(files, history_before), lines)
    continued.load = None
    continued.apply(files, lines)
    if continued.load is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMAS["hired_employees"]).select(
            "id", F.lit("").alias("change"), *HIRE_COLUMNS[1:]
        )
    return continued.load.changed_hires


def load_csv_files(
    spark: SparkSession, root: str, departments: str, jobs: str, hired_employees: str, year: int = reports.REPORT_YEAR
) -> DataFrame:
    """Load three headerless CSV feeds as one upload into the tables below ``root``; returns the hires table.

    Each feed is a file, a folder or a pattern.  The tables are created when they are
    absent.  All three feeds are checked before any table is written; a refused upload
    changes nothing.  The quarterly report of ``year`` is written next to the load's
    rejects and metrics.  Loading the same files again leaves the tables as they are.
    """
    continued = ContinuedLoad(spark, root)
    continued.start()
    last = continued.tables.table("upload_decisions").agg(F.max("upload_id")).first()[0] or 0
    paths = {
        DEPARTMENTS_FEED.form_field: departments,
        JOBS_FEED.form_field: jobs,
        HIRES_FEED.form_field: hired_employees,
    }
    continued.apply(*csv_upload(spark, paths, last + 1, datetime.now(timezone.utc)))
    report = reports.quarterly_hires(*read_stored(spark, root), year)
    write_table(report, os.path.join(continued.load.output_dir, "quarterly_hires"))
    return continued.tables.table("hired_employees")
