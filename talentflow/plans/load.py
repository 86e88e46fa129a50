"""The whole load: apply every accepted upload in arrival order.

Applying uploads one after another is equivalent to a set-based rule, which
is what runs here: every id of a table takes its row from the applied upload
with the highest sequence number that holds it, else keeps its stored row.
That is one ``max_by`` aggregation per table, partially aggregated on every
task, so a hot id costs one row per task before the shuffle and no upload
loop runs on the driver.  Per-upload metrics and the rename log come from
the same assignments with one more ordered scan.

Outputs are written to a run folder; a rerun on the same folder reads the
parts that were finished and computes only the rest, and since every part is
a deterministic function of the inputs a rerun never applies an upload twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import merge, prefix, reports
from talentflow.plans.feeds import Feeds
from talentflow.plans.uploads import Uploads, dimension_assignments, name_changes
from talentflow.schemas import DEPARTMENTS_FEED, HIRES_FEED, JOBS_FEED
from talentflow.sources.tables import read_table
from talentflow.sources.workspace import new_output_dir, write_once

HIRE_COLUMNS = ("id", "name", "hire_datetime", "department_id", "job_id")


class Load:
    """Final tables, metrics and logs of loading every upload of one folder."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        departments: DataFrame,
        jobs: DataFrame,
        hires: DataFrame,
        output_dir: str | None = None,
    ):
        self.spark = spark
        self.feeds = feeds
        self.departments = departments
        self.jobs = jobs
        self.hires = hires
        self.uploads = Uploads(spark, feeds, departments, jobs)
        self.output_dir = output_dir or new_output_dir(spark, "load")

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, output_dir: str | None = None, **kwargs) -> "Load":
        return cls(
            spark,
            Feeds.read(spark, tables_dir),
            read_table(spark, tables_dir, "departments"),
            read_table(spark, tables_dir, "jobs"),
            read_table(spark, tables_dir, "hired_employees"),
            output_dir,
            **kwargs,
        )

    def saved(self, name: str, build) -> DataFrame:
        """Write ``build()`` once under the run folder; later calls read it back."""
        return self.spark.read.parquet(write_once(self.spark, build, self.output_dir, name))

    @property
    def outcomes(self) -> DataFrame:
        return self.saved("upload_outcomes", lambda: self.uploads.outcomes)

    @cached_property
    def applied(self) -> DataFrame:
        return self.outcomes.where(F.col("status") == "applied").select("upload_id", "seq")

    @cached_property
    def assignments(self) -> DataFrame:
        """``feed, seq, id, name``: stored names as seq 0, and what each applied upload writes.

        Taken from the saved outcomes, so a resumed load keeps to its first decisions.
        """
        return self.saved(
            "dimension_assignments",
            lambda: dimension_assignments(self.feeds, self.applied, self.departments, self.jobs),
        )

    def _dimension_table(self, feed) -> DataFrame:
        live = self.assignments.where(F.col("feed") == feed.name)
        final = live.groupBy("id").agg(F.max_by("name", "seq").alias(feed.name_column))
        return final.select("id", feed.name_column)

    @property
    def departments_table(self) -> DataFrame:
        return self.saved("departments", lambda: self._dimension_table(DEPARTMENTS_FEED))

    @property
    def jobs_table(self) -> DataFrame:
        return self.saved("jobs", lambda: self._dimension_table(JOBS_FEED))

    @cached_property
    def upload_hires(self) -> DataFrame:
        """``seq`` plus the hire columns of each applied upload's resolved records."""
        return self.saved("upload_hires", self._upload_hires)

    def _upload_hires(self) -> DataFrame:
        files = self.feeds.files.where(F.col("form_field") == HIRES_FEED.form_field).select(
            "file_id", "upload_id"
        )
        return (
            self.feeds.latest_hires()
            .join(files, "file_id")
            .join(self.applied, "upload_id")
            .select("seq", *HIRE_COLUMNS)
        )

    @property
    def latest_hires(self) -> DataFrame:
        """The row that the applied uploads leave for each hire they hold."""
        latest = self.upload_hires.groupBy("id").agg(F.max_by(F.struct(*HIRE_COLUMNS[1:]), F.col("seq")).alias("r"))
        return latest.select("id", "r.*")

    @property
    def changed_hires(self) -> DataFrame:
        """``id, change`` and the new values of every hire that the load inserts or gives other values."""
        return self.saved("changed_hires", lambda: merge.differing(self.latest_hires, self.hires, "id"))

    def _hires_table(self) -> DataFrame:
        """Stored rows not touched by any applied upload, plus each touched id's latest row.

        Only the updated ids meet the stored table (an anti-join Spark can
        broadcast when the updates are small), so a load does not shuffle the
        whole stored table just to keep most of it as it is.
        """
        return merge.upsert(self.hires.select(*HIRE_COLUMNS), self.latest_hires, "id")

    @property
    def hires_table(self) -> DataFrame:
        return self.saved("hired_employees", self._hires_table)

    @property
    def rejects(self) -> DataFrame:
        return self.saved("hire_rejects", self.feeds.rejects)

    def _metrics(self) -> DataFrame:
        feeds = self.feeds
        files = feeds.files.select("file_id", "upload_id", "form_field").join(self.applied, "upload_id")
        feed_name = (
            F.when(F.col("form_field") == DEPARTMENTS_FEED.form_field, F.lit(DEPARTMENTS_FEED.name))
            .when(F.col("form_field") == JOBS_FEED.form_field, F.lit(JOBS_FEED.name))
            .when(F.col("form_field") == HIRES_FEED.form_field, F.lit(HIRES_FEED.name))
        )
        files = files.withColumn("feed", feed_name).where(F.col("feed").isNotNull())
        dims = feeds.dimension_records(keep_empty=True).select(
            "file_id", "is_empty", F.lit(None).cast("string").alias("reject_reason")
        )
        hires = feeds.hire_records(keep_empty=True).select("file_id", "is_empty", "reject_reason")
        counts = dims.unionByName(hires).groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if("is_empty").alias("empty_records"),
            F.count_if(~F.col("is_empty") & F.col("reject_reason").isNotNull()).alias("rejected"),
        )
        # Kept ids per file and the first sequence number at which each id exists.
        dim_kept = self.assignments
        first_dim = dim_kept.groupBy("feed", "id").agg(F.min("seq").alias("first_seq"))
        dim_kinds = (
            dim_kept.where(F.col("seq") > 0)
            .join(first_dim, ["feed", "id"])
            .groupBy("feed", "seq")
            .agg(
                F.count_if(F.col("first_seq") == F.col("seq")).alias("inserted"),
                F.count_if(F.col("first_seq") < F.col("seq")).alias("updated"),
            )
        )
        # An id is an update when it is stored or came with an earlier applied upload.
        first_upload = self.upload_hires.groupBy("id").agg(F.min("seq").alias("first_upload"))
        stored = self.hires.select("id").join(first_upload.select("id"), "id", "left_semi")
        first_hire = first_upload.join(
            stored.withColumn("stored", F.lit(True)), "id", "left"
        ).select(
            "id",
            F.when(F.col("stored"), F.lit(0)).otherwise(F.col("first_upload")).alias("first_seq"),
        )
        hire_kinds = (
            self.upload_hires.join(first_hire, "id")
            .groupBy("seq")
            .agg(
                F.count_if(F.col("first_seq") == F.col("seq")).alias("inserted"),
                F.count_if(F.col("first_seq") < F.col("seq")).alias("updated"),
            )
            .withColumn("feed", F.lit(HIRES_FEED.name))
        )
        kinds = dim_kinds.unionByName(hire_kinds)
        return (
            files.join(counts, "file_id", "left")
            .join(kinds, ["feed", "seq"], "left")
            .select(
                "upload_id",
                "seq",
                "feed",
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("records", "empty_records", "rejected", "inserted", "updated")
                ],
            )
        )

    @property
    def metrics(self) -> DataFrame:
        return self.saved("load_metrics", self._metrics)

    def _rename_log(self) -> DataFrame:
        changes = name_changes(self.assignments)
        renamed = changes.where(
            (F.col("seq") > 0) & F.col("had_prev") & (F.col("prev_name") != F.col("name"))
        )
        return renamed.join(self.applied, "seq").select(
            "upload_id",
            "seq",
            "feed",
            "id",
            F.col("prev_name").alias("old_name"),
            F.col("name").alias("new_name"),
        )

    @property
    def rename_log(self) -> DataFrame:
        return self.saved("dimension_rename_log", self._rename_log)

    def department_transfers(self) -> DataFrame:
        """Hires that an applied upload moves to another department.

        One row per applied upload and hire id whose department differs from
        the one the id had just before that upload (stored or from an earlier
        applied upload): ``upload_id, seq, id, old_department_id,
        new_department_id``.  Only ids that uploads touch meet the stored
        table, and the per-id history is scanned in seq chunks.
        """
        touched = self.upload_hires.select("id", "seq", "department_id")
        stored = self.hires.select("id", F.lit(0).cast("bigint").alias("seq"), "department_id").join(
            touched.select("id").distinct(), "id", "left_semi"
        )
        history = prefix.previous_value(
            stored.unionByName(touched), ["id"], "seq", "department_id", "old_department_id"
        )
        moved = history.where(
            (F.col("seq") > 0)
            & F.col("old_department_id_found")
            & (F.col("old_department_id") != F.col("department_id"))
        )
        return moved.join(self.applied, "seq").select(
            "upload_id",
            "seq",
            "id",
            "old_department_id",
            F.col("department_id").alias("new_department_id"),
        )

    def uploader_summary(self) -> DataFrame:
        """Per client handle: uploads sent, applied and refused, and hire records accepted and rejected.

        Records are those of the handle's well-formed hires files, whether or
        not their upload was applied.  Uploads without a handle form one group
        with a null handle.
        """
        handles = self.feeds.files.groupBy("upload_id").agg(F.max("uploaded_by").alias("uploaded_by"))
        uploads = self.outcomes.join(handles, "upload_id", "left").groupBy("uploaded_by").agg(
            F.count("*").alias("uploads"),
            F.count_if(F.col("status") == "applied").alias("applied_uploads"),
            F.count_if(F.col("status") == "refused").alias("refused_uploads"),
        )
        records = (
            self.feeds.hire_records()
            .join(handles, "upload_id", "left")
            .groupBy("uploaded_by")
            .agg(
                F.count_if(F.col("reject_reason").isNull()).alias("accepted_records"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_records"),
            )
        )
        return uploads.alias("u").join(
            records.alias("r"), F.col("u.uploaded_by").eqNullSafe(F.col("r.uploaded_by")), "left"
        ).select(
            F.col("u.uploaded_by").alias("uploaded_by"),
            "uploads",
            "applied_uploads",
            "refused_uploads",
            F.coalesce("accepted_records", F.lit(0)).cast("bigint").alias("accepted_records"),
            F.coalesce("rejected_records", F.lit(0)).cast("bigint").alias("rejected_records"),
        )

    def arrival_lag(self) -> DataFrame:
        """How long after the hire date each applied upload's hire records arrived.

        Per applied upload: ``upload_id, seq, hires`` (resolved hire records),
        ``future_hires`` (hire time after the upload), and the lag in days
        (upload time minus hire time, hire times read as UTC) as min, mean
        and max.  Long lags flag late corrections of old hires.
        """
        hire_seconds = (
            F.unix_date(F.to_date("hire_datetime")).cast("bigint") * 86400
            + F.hour("hire_datetime") * 3600
            + F.minute("hire_datetime") * 60
            + F.second("hire_datetime")
        )
        uploads = self.outcomes.where(F.col("status") == "applied").select("seq", "upload_id", "upload_at")
        lag = (F.unix_micros("upload_at") / F.lit(1e6) - hire_seconds) / F.lit(86400.0)
        return (
            self.upload_hires.join(uploads, "seq")
            .withColumn("lag_days", lag)
            .groupBy("upload_id", "seq")
            .agg(
                F.count("*").alias("hires"),
                F.count_if(F.col("lag_days") < 0).alias("future_hires"),
                F.min("lag_days").alias("lag_days_min"),
                F.avg("lag_days").alias("lag_days_mean"),
                F.max("lag_days").alias("lag_days_max"),
            )
        )

    def run(self) -> DataFrame:
        """Write every output of the load; returns the final hires table."""
        self.outcomes
        self.rejects
        self.departments_table
        self.jobs_table
        hires = self.hires_table
        self.metrics
        return hires


def upload_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload with its arrival sequence and whether it is applied or refused, and why."""
    return Load.read(spark, tables_dir).outcomes


def load_departments_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departments table after all uploads are loaded."""
    return Load.read(spark, tables_dir).departments_table


def load_jobs_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs table after all uploads are loaded."""
    return Load.read(spark, tables_dir).jobs_table


def load_hires_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hires table after all uploads are loaded; also writes every other load output."""
    return Load.read(spark, tables_dir).run()


def load_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, empty, rejected, inserted and updated per applied upload and feed."""
    return Load.read(spark, tables_dir).metrics


def dimension_rename_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and job names changed by each applied upload."""
    return Load.read(spark, tables_dir).rename_log


def department_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires moved to another department by an applied upload, with old and new department."""
    return Load.read(spark, tables_dir).department_transfers()


def hires_by_uploader_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client handle: uploads applied and refused, hire records accepted and rejected."""
    return Load.read(spark, tables_dir).uploader_summary()


def upload_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applied upload, how many days after the hire dates its hire records arrived."""
    return Load.read(spark, tables_dir).arrival_lag()


def quarterly_hires_after_load_job(spark: SparkSession, tables_dir: str, year: int = reports.REPORT_YEAR) -> DataFrame:
    """The quarterly report on the tables as they are after the whole load."""
    load = Load.read(spark, tables_dir)
    load.run()
    report = reports.quarterly_hires(load.hires_table, load.departments_table, load.jobs_table, year)
    return load.saved("quarterly_hires", lambda: report).orderBy("department", "job")


def above_average_after_load_job(spark: SparkSession, tables_dir: str, year: int = reports.REPORT_YEAR) -> DataFrame:
    """Departments above the year's mean on the tables as they are after the whole load."""
    load = Load.read(spark, tables_dir)
    load.run()
    report = reports.departments_above_average(load.hires_table, load.departments_table, year)
    return load.saved("departments_above_average", lambda: report).orderBy(F.desc("hired"), "id")
