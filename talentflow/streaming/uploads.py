"""Load uploads continuously as their files and lines arrive.

``feed_files`` and ``feed_lines`` are read as file streams and unioned into
one envelope, so one streaming query (and one checkpoint) tracks both.  Each
micro-batch is handled by ``foreachBatch``:

1. **Landing.**  The batch's lines and file rows are written to a landing
   folder named after the batch id.  A replayed batch (after a restart)
   finds its folder finished and writes nothing, so every delivered row is
   landed exactly once.  Lines delivered twice are removed when the landed
   lines are read (one row per file and line number).
2. **Staging.**  Only the files touched by the batch (new lines or a new
   file row) are parsed, from all their landed lines.  Their statuses and
   typed records are appended to staging tables with the batch id as
   version.  The current view of a staging table is each file's latest
   version, so a file whose lines arrive over several batches ends with
   exactly one copy of each record, and files not touched are never parsed
   again.  The quarantine is a log of changes: a rejected hire record is
   written once, and taken back only if later lines of its file change it.
3. **Load and report.**  Upload order and refusals depend on every earlier
   upload, and uploads may arrive out of order, so all uploads are decided
   again from the staged statuses and dimension records, which are few.  The
   hires table is patched: each loaded hire is kept with the upload that it
   comes from, and only hires of uploads that are new, changed or decided
   otherwise are merged (see :mod:`talentflow.streaming.winners`).  The stored
   table is never rewritten.  Departments, jobs and the quarterly report are
   written to a folder for the batch.

Progress lives in the streaming checkpoint under the job's folder; stopping
and restarting at any point gives the same final tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import merge, reports
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import HIRE_COLUMNS, Load
from talentflow.schemas import FEED_FILES, FEED_LINES, HIRES_FEED
from talentflow.sources.tables import read_table, table_path
from talentflow.sources.workspace import ensure_checkpoint_dir, finished_folders, write_once
from talentflow.streaming import winners

ENVELOPE = (
    "kind string, file_id bigint, line_no bigint, raw binary, upload_id bigint, "
    "form_field string, file_name string, received_at timestamp, uploaded_by string"
)
FILE_COLUMNS = FEED_FILES.fieldNames()
LINE_COLUMNS = FEED_LINES.fieldNames()
REJECT_COLUMNS = ["file_id", "line_no", "record_no", "upload_id", "reject_reason"]
REJECTS = "file_id bigint, line_no bigint, record_no bigint, upload_id bigint, reject_reason string"

# Landed lines are partitioned by file id into this many buckets, so a batch
# reads back only the buckets of the files it touched.
LANDING_BUCKETS = 64
LANDED_LINES = "file_id bigint, line_no bigint, raw binary, batch string, _bucket int"


def _stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source treats a plain path as a folder.  A single Parquet file is
    given as a glob that matches exactly that file name.
    """
    if path.endswith(".parquet") and not any(c in path for c in "*?[{"):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def _bucket(file_id):
    return F.pmod(F.col("file_id") if file_id is None else file_id, F.lit(LANDING_BUCKETS)).cast("int")


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class UploadStream:
    """Stream the raw upload tables into the load's outputs.

    ``files_source`` and ``lines_source`` are paths (files or folders) of
    Parquet data with the ``feed_files`` and ``feed_lines`` schemas.  The
    starting state is the stored ``departments``, ``jobs`` and
    ``hired_employees`` in ``tables_dir``.  Everything the job writes lives
    under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        files_source: str,
        lines_source: str,
        tables_dir: str,
        root: str,
        load: bool = True,
        report_year: int | None = reports.REPORT_YEAR,
        max_files_per_trigger: int | None = None,
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.files_source = files_source
        self.lines_source = lines_source
        self.tables_dir = tables_dir
        self.root = root
        self.with_load = load
        self.report_year = report_year
        self.max_files_per_trigger = max_files_per_trigger
        self.compact_every = compact_every

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _scratch(self, name: str, part: str) -> str:
        """A new work folder for one attempt at one micro-batch."""
        return self._path("work", name, f"{part}-{uuid.uuid4().hex}")

    def _live_paths(self, parent: str) -> list[str]:
        """Finished folders to read: the latest compaction and the batches after it."""
        done = finished_folders(self.spark, parent)
        compactions = {n: p for n, p in done.items() if "compact-" in n}
        if not compactions:
            return list(done.values())
        latest = max(compactions, key=lambda n: int(n[-12:]))
        upto = int(latest[-12:])
        newer = [p for n, p in done.items() if "compact-" not in n and int(n[-12:]) > upto]
        return [compactions[latest], *newer]

    def _source(self, schema, path: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(_stream_path(path))

    def envelope(self) -> DataFrame:
        """Both streams as one, tagged with ``kind``."""
        files = self._source(FEED_FILES, self.files_source).select(
            F.lit("file").alias("kind"),
            "file_id",
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("binary").alias("raw"),
            "upload_id",
            "form_field",
            "file_name",
            "received_at",
            "uploaded_by",
        )
        lines = self._source(FEED_LINES, self.lines_source).select(
            F.lit("line").alias("kind"),
            "file_id",
            "line_no",
            "raw",
            F.lit(None).cast("bigint").alias("upload_id"),
            F.lit(None).cast("string").alias("form_field"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("string").alias("uploaded_by"),
        )
        return files.unionByName(lines)

    def landed_files(self) -> DataFrame:
        paths = self._live_paths(self._path("landing", "files"))
        if not paths:
            return self.spark.createDataFrame([], FEED_FILES)
        return self.spark.read.schema(FEED_FILES).parquet(*paths).dropDuplicates(["file_id"])

    def landed_lines(self, buckets: list[int] | None = None) -> DataFrame:
        """Landed lines, optionally only those in the given file-id buckets.

        Each batch is a ``batch=<id>`` folder partitioned by ``_bucket``; one
        glob over the finished batch folders reads them as a single table.  The
        filter on ``_bucket`` prunes the other buckets, and gives no rows for a
        file whose lines have not arrived yet.
        """
        root = self._path("landing", "lines")
        folders = [os.path.basename(p.rstrip("/")) for p in self._live_paths(root)]
        if not folders or buckets == []:
            return self.spark.createDataFrame([], FEED_LINES)
        pattern = os.path.join(root, "{" + ",".join(sorted(folders)) + "}")
        lines = (
            self.spark.read.schema(LANDED_LINES)
            .option("basePath", root)
            .parquet(pattern)
        )
        if buckets is not None:
            lines = lines.where(F.col("_bucket").isin(*buckets))
        return lines.select(*LINE_COLUMNS)

    def _land(self, batch: DataFrame, name: str) -> DataFrame:
        """Land one micro-batch; returns the file ids it touched."""
        write_once(
            self.spark,
            lambda: batch.where(F.col("kind") == "file").select(*FILE_COLUMNS),
            self._path("landing", "files"),
            name,
        )
        lines = batch.where(F.col("kind") == "line")
        if not lines.isEmpty():
            write_once(
                self.spark,
                lambda: lines.select(*LINE_COLUMNS)
                .dropDuplicates(["file_id", "line_no"])
                .withColumn("_bucket", _bucket(F.col("file_id"))),
                self._path("landing", "lines"),
                name.replace("batch-", "batch=", 1),
                partition_by=["_bucket"],
            )
        return batch.select("file_id").distinct()

    def _stage(self, touched: DataFrame, name: str, batch_id: int) -> None:
        """Parse the touched files; append their versioned statuses and records, and what changes in their rejects."""
        touched = touched.persist()
        try:
            buckets = [r[0] for r in touched.select(_bucket(F.col("file_id"))).distinct().collect()]
            files = self.landed_files().join(touched, "file_id", "left_semi")
            lines = self.landed_lines(buckets).join(touched, "file_id", "left_semi")
            feeds = Feeds(self.spark, files, lines, work_dir=self._scratch(name, "stage"))
            version = F.lit(batch_id).cast("bigint").alias("version")
            outputs = {
                "status": lambda: feeds.status.select("*", version),
                "dimension_records": lambda: feeds.typed_dimensions().select("*", version),
                "hire_records": lambda: feeds.typed_hires().select("*", version),
                "quarantine": lambda: self._changed_rejects(feeds.rejects(), touched).select("*", version),
            }
            for table, build in outputs.items():
                write_once(self.spark, build, self._path("staged", table), name)
        finally:
            touched.unpersist()

    def _rejects(self, upto: int | None = None) -> DataFrame:
        """The rejects that stand after all changes, or after those of the batches up to ``upto``."""
        paths = self._live_paths(self._path("staged", "quarantine"))
        if not paths:
            return self.spark.createDataFrame([], REJECTS)
        changes = self.spark.read.parquet(*paths)
        if upto is not None:
            changes = changes.where(F.col("version") <= upto)
        return changes.groupBy(*REJECT_COLUMNS).agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def _changed_rejects(self, rejects: DataFrame, touched: DataFrame) -> DataFrame:
        """Rejects that are new (``change`` 1) or no longer hold (-1); those that stay are not written again."""
        before = self._rejects().join(touched, "file_id", "left_semi").select(*REJECT_COLUMNS)
        both = rejects.select(*REJECT_COLUMNS, F.lit(1).alias("change")).union(
            before.select("*", F.lit(-1).alias("change"))
        )
        return both.groupBy(*REJECT_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")

    def _latest_versions(self, upto: int | None = None) -> DataFrame:
        """``file_id, upload_id, form_field, version``: each file's latest version, of the batches up to ``upto``."""
        versions = self.spark.read.parquet(*self._live_paths(self._path("staged", "status")))
        if upto is not None:
            versions = versions.where(F.col("version") <= upto)
        return versions.groupBy("file_id", "upload_id", "form_field").agg(F.max("version").alias("version"))

    def _current(self, table: str, keep_version: bool = False, upto: int | None = None) -> DataFrame | None:
        """Rows of a staging table from each file's latest version, of the batches up to ``upto``.

        Every touched file with a file row gets a status row in its version,
        so the status table decides which version of a file is current, also
        for the other tables where a newer version may hold no rows.
        """
        paths = self._live_paths(self._path("staged", table))
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        current = rows.join(self._latest_versions(upto), ["file_id", "version"], "left_semi")
        return current if keep_version else current.drop("version")

    def compact(self, upto: int) -> None:
        """Fold every folder up to batch ``upto`` into one compacted folder per table.

        The staging tables keep each file's current version, the landing
        tables their distinct rows.  Later reads use the latest compaction
        and the batches after it; the folders it covers are left in place
        (and can be expired by the storage's retention rules).
        """
        name = f"compact-{upto:012d}"
        staged = {}
        for table in ("status", "dimension_records", "hire_records"):
            current = self._current(table, keep_version=True, upto=upto)
            if current is not None:
                staged[table] = current
        standing = self._rejects(upto).select("*", F.lit(1).cast("bigint").alias("change"))
        staged["quarantine"] = standing.select("*", F.lit(upto).cast("bigint").alias("version"))
        for table, current in staged.items():
            write_once(self.spark, lambda c=current: c, self._path("staged", table), name)
        if self._merged_batches():
            write_once(self.spark, lambda: self._winners(upto), self._path("winners"), name)
        write_once(self.spark, self.landed_files, self._path("landing", "files"), name)
        write_once(
            self.spark,
            lambda: self.landed_lines()
            .dropDuplicates(["file_id", "line_no"])
            .withColumn("_bucket", _bucket(F.col("file_id"))),
            self._path("landing", "lines"),
            f"batch={name}",
            partition_by=["_bucket"],
        )

    def staged_feeds(self, upto: int | None = None) -> Feeds:
        """The statuses and typed records of every landed file, as of batch ``upto`` or now."""
        return Feeds.staged(
            self.spark,
            self.landed_files().join(self._latest_versions(upto), "file_id", "left_semi"),
            self._current("status", upto=upto),
            self._current("dimension_records", upto=upto),
            self._current("hire_records", upto=upto),
        )

    def _load_of(self, batch_id: int) -> Load:
        return Load(
            self.spark,
            self.staged_feeds(batch_id),
            *(read_table(self.spark, self.tables_dir, name) for name in ("departments", "jobs", "hired_employees")),
            output_dir=self._path("load", _batch_name(batch_id)),
        )

    def _merged_batches(self) -> list[int]:
        """The batches whose hires are merged."""
        return [int(name[-12:]) for name in finished_folders(self.spark, self._path("winners"))]

    def _winners(self, upto: int) -> DataFrame:
        """The winning upload and row of each hire that uploads hold or held, after batch ``upto``."""
        paths = self._live_paths(self._path("winners"))
        if not paths:
            return self.spark.createDataFrame([], winners.WINNERS)
        rows = self.spark.read.schema(winners.WINNERS).parquet(*paths).where(F.col("version") <= upto)
        latest = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), F.col("version")).alias("r"))
        return latest.select("r.*")

    def _hires(self, upto: int) -> DataFrame:
        """The hires table after batch ``upto``: stored rows, and the winners in their place."""
        stored = read_table(self.spark, self.tables_dir, "hired_employees").select(*HIRE_COLUMNS)
        return merge.upsert(stored, self._winners(upto).where(F.col("upload_id").isNotNull()), "id")

    def _changed_winners(self, load: Load, batch_id: int) -> DataFrame:
        """The hires that this batch decides again, with their winners."""
        last = max((n for n in self._merged_batches() if n < batch_id), default=-1)
        before = load.outcomes.limit(0)
        if last >= 0:
            before = self.spark.read.parquet(
                finished_folders(self.spark, self._path("load", _batch_name(last)))["upload_outcomes"]
            )
        hire_files = self._latest_versions(batch_id).where(F.col("form_field") == HIRES_FEED.form_field)
        touched = hire_files.where(F.col("version") > last)
        ensure_checkpoint_dir(self.spark)
        changed = winners.changed_uploads(load.outcomes, before, touched).checkpoint()
        # Folders older than the oldest of these files are skipped by their statistics.
        oldest = hire_files.join(changed, "upload_id", "left_semi").agg(F.min("version")).first()[0]
        records = self._current("hire_records", keep_version=True, upto=batch_id)
        recent = records.where(F.col("version") >= (batch_id if oldest is None else oldest))
        found = winners.changed_winners(recent, records, load.applied, changed, self._winners(last))
        return found.withColumn("version", F.lit(batch_id).cast("bigint"))

    def _load(self, batch_id: int) -> None:
        name = _batch_name(batch_id)
        if name in finished_folders(self.spark, self._path("published")):
            return
        load = self._load_of(batch_id)
        departments, jobs = load.departments_table, load.jobs_table
        write_once(self.spark, lambda: self._changed_winners(load, batch_id), self._path("winners"), name)
        if self.report_year is not None:
            write_once(
                self.spark,
                lambda: reports.quarterly_hires(self._hires(batch_id), departments, jobs, self.report_year),
                self._path("load", name),
                "quarterly_hires",
            )
        write_once(
            self.spark,
            lambda: self.spark.createDataFrame([(name,)], "batch string"),
            self._path("published"),
            name,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` function)."""
        name = _batch_name(batch_id)
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            self._stage(self._land(batch, name), name, batch_id)
        finally:
            batch.unpersist()
        if self.with_load:
            self._load(batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def run(self, available_now: bool = True, timeout: float | None = None):
        """Start the streaming query; with ``available_now`` process what is there and stop."""
        writer = (
            self.envelope()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self._path("checkpoint"))
            .queryName(f"talentflow_uploads_{abs(hash(self.root)) % 10**8}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout)
        return query

    # Current state of the outputs.

    def quarantine(self) -> DataFrame:
        """Rejected hire records, as far as their files have arrived."""
        return self._rejects()

    def published(self) -> str | None:
        """The load folder of the latest finished micro-batch, if any."""
        done = finished_folders(self.spark, self._path("published"))
        if not done:
            return None
        return self._path("load", max(done))

    def _published_folder(self) -> str:
        folder = self.published()
        if folder is None:
            raise RuntimeError("no micro-batch has been loaded yet")
        return folder

    def _published_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(finished_folders(self.spark, self._published_folder())[name])

    def hires_table(self) -> DataFrame:
        return self._hires(int(self._published_folder()[-12:]))

    def metrics(self) -> DataFrame:
        """Records read, rejected, inserted and updated per applied upload and feed; counted when first asked for."""
        return self._load_of(int(self._published_folder()[-12:])).metrics

    def departments_table(self) -> DataFrame:
        return self._published_table("departments")

    def jobs_table(self) -> DataFrame:
        return self._published_table("jobs")

    def quarterly_report(self) -> DataFrame:
        return self._published_table("quarterly_hires").orderBy("department", "job")


def _stream(spark: SparkSession, tables_dir: str, root: str | None, **kwargs) -> UploadStream:
    from talentflow.sources.workspace import new_output_dir

    return UploadStream(
        spark,
        table_path(tables_dir, "feed_files"),
        table_path(tables_dir, "feed_lines"),
        tables_dir,
        root or new_output_dir(spark, "upload_stream"),
        **kwargs,
    )


def stream_hire_rejects_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the feed tables and return the quarantine of rejected hire records."""
    stream = _stream(spark, tables_dir, root, load=False, report_year=None)
    stream.run()
    return stream.quarantine()


def stream_load_uploads_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the feed tables through the load and return the final hires table."""
    stream = _stream(spark, tables_dir, root, report_year=None)
    stream.run()
    return stream.hires_table()


def stream_quarterly_hires_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the feed tables through the load and return the current quarterly report."""
    stream = _stream(spark, tables_dir, root)
    stream.run()
    return stream.quarterly_report()
