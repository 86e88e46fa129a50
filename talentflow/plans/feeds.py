"""The raw upload tables as records, statuses and typed rows.

:class:`Feeds` reads ``feed_files`` and ``feed_lines`` once and derives the
records, file statuses and typed records that every feed job shares.  The
records are checkpointed to the shared checkpoint folder the first time they
are needed, so the line scan and quote-state scan run once per job even when
the job reads the records several times, and a lost executor recomputes from
the checkpoint rather than from the raw lines.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import cleaning, records, validation
from talentflow.operators.prefix import DEFAULT_CHUNK
from talentflow.sources.tables import read_table
from talentflow.sources.workspace import new_output_dir


class Feeds:
    """Derived views of one folder's ``feed_files`` and ``feed_lines``."""

    def __init__(
        self,
        spark: SparkSession,
        feed_files: DataFrame,
        feed_lines: DataFrame,
        chunk_size: int = DEFAULT_CHUNK,
        checkpoint: bool = True,
        work_dir: str | None = None,
    ):
        self.spark = spark
        self.files = feed_files
        self.lines = feed_lines
        self.chunk_size = chunk_size
        self.checkpoint = checkpoint
        self._work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or new_output_dir(self.spark, "feeds")

    @classmethod
    def staged(
        cls,
        spark: SparkSession,
        feed_files: DataFrame,
        status: DataFrame,
        dimension_records: DataFrame,
        hire_records: DataFrame,
    ) -> "Feeds":
        """Feeds whose file statuses and typed records were computed earlier.

        Used when the typed records are kept up to date incrementally, as in
        the upload stream; the raw lines are not needed again.
        """
        feeds = cls(spark, feed_files, None, checkpoint=False)
        feeds.__dict__["status"] = status
        feeds.__dict__["_typed_dimensions"] = dimension_records
        feeds.__dict__["_typed_hires"] = hire_records
        return feeds

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, **kwargs) -> "Feeds":
        return cls(
            spark, read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "feed_lines"), **kwargs
        )

    def reparsed(self, parse_time: Callable[[Column], Column]) -> "Feeds":
        """The same feeds with another rule for hire times; only these are parsed again."""
        hires = cleaning.with_hire_times(self._typed_hires, parse_time)
        return Feeds.staged(self.spark, self.files, self.status, self._typed_dimensions, hires)

    def without(self, uploads: DataFrame) -> "Feeds":
        """The same feeds as if ``uploads`` (``upload_id``) had never arrived; nothing is parsed again."""
        drop = lambda df: df.join(uploads, "upload_id", "left_anti")
        return Feeds.staged(
            self.spark, drop(self.files), drop(self.status), drop(self._typed_dimensions), drop(self._typed_hires)
        )

    @cached_property
    def records(self) -> DataFrame:
        """``file_id, line_no, record_no, fields, n_fields`` of every decodable file."""
        if not self.checkpoint:
            return records.feed_records(self.lines, self.chunk_size)
        return records.write_records(
            self.lines,
            os.path.join(self.work_dir, "records"),
            self.chunk_size,
            undecodable_path=os.path.join(self.work_dir, "undecodable_files"),
        )

    @property
    def undecodable(self) -> DataFrame:
        """``file_id`` of the files that are not UTF-8."""
        if not self.checkpoint:
            return validation.undecodable_files(self.lines)
        self.records
        return self.spark.read.parquet(os.path.join(self.work_dir, "undecodable_files"))

    @cached_property
    def status(self) -> DataFrame:
        """``file_id, upload_id, form_field, status, n_records`` per received file."""
        status = validation.validate_files(self.files, self.undecodable, self.records)
        if not self.checkpoint:
            return status
        path = os.path.join(self.work_dir, "file_status")
        status.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def ok_files(self) -> DataFrame:
        return validation.ok_files(self.status)

    def typed_dimensions(self) -> DataFrame:
        """Typed dimension records including empty ones, as staged for this job."""
        return self._typed_dimensions

    def typed_hires(self) -> DataFrame:
        """Typed hire records including empty ones, as staged for this job."""
        return self._typed_hires

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write a typed staging table once, so its parsing runs once per job."""
        if not self.checkpoint:
            return df
        path = os.path.join(self.work_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def _typed_dimensions(self) -> DataFrame:
        return self._staged(
            "dimension_records", cleaning.dimension_records(self.records, self.ok_files, keep_empty=True)
        )

    @cached_property
    def _typed_hires(self) -> DataFrame:
        return self._staged("hire_records", cleaning.hire_records(self.records, self.ok_files, keep_empty=True))

    def dimension_records(self, keep_empty: bool = False) -> DataFrame:
        """Typed department and job records (see :func:`cleaning.dimension_records`)."""
        typed = self._typed_dimensions
        return typed if keep_empty else typed.where(~F.col("is_empty"))

    def hire_records(self, keep_empty: bool = False) -> DataFrame:
        """Typed hire records with reject reasons (see :func:`cleaning.hire_records`)."""
        typed = self._typed_hires
        return typed if keep_empty else typed.where(~F.col("is_empty"))

    def latest_hires(self) -> DataFrame:
        return cleaning.latest_per_file(self.hire_records())

    def rejects(self) -> DataFrame:
        return self.hire_records().where(F.col("reject_reason").isNotNull()).select(
            "file_id", "line_no", "record_no", "upload_id", "reject_reason"
        )
