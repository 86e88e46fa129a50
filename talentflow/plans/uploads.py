"""Upload decisions: which three-file uploads are applied, in which order.

An upload is an ``upload_id`` with its files.  Uploads are applied in arrival
order (earliest ``received_at``, then ``upload_id``).  An upload is refused,
with the first reason that applies, when a feed file is missing or repeated,
when one of its three files is malformed, when a dimension record has an
invalid id, or when merging its dimension files into the current dimension
state would let two ids share a name.  Refused uploads change nothing.

The first three reasons depend on the upload alone and are decided for all
uploads at once.  The name check depends on which earlier uploads were refused
by it.  Start with none refused and decide all uploads at once on the state
that the others leave; repeat with the refusals found until they no longer
change.  After k rounds the first k uploads are certainly right, so this ends
at the one-by-one answer; refusals that don't depend on each other settle in
the same round.  Holders of a name are running sums of gain and loss events, so
no two ids are ever paired up, and only names that two ids are ever given, with
the ids that hold them, take part.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import cleaning, prefix
from talentflow.plans.feeds import Feeds
from talentflow.schemas import DEPARTMENTS_FEED, FEEDS, JOBS_FEED
from talentflow.sources.workspace import ensure_checkpoint_dir

MISSING_FILE = "missing_file"
BAD_FILE = "bad_file"
BAD_DIMENSION_ID = "bad_dimension_id"
DUPLICATE_NAME = "duplicate_name"


def upload_sequence(feed_files: DataFrame) -> DataFrame:
    """``upload_id, upload_at, seq``: uploads numbered 1.. by arrival."""
    uploads = feed_files.groupBy("upload_id").agg(F.min("received_at").alias("upload_at"))
    return prefix.dense_sequence(uploads, ["upload_at", "upload_id"], "seq")


def independent_refusals(feeds: Feeds, uploads: DataFrame) -> DataFrame:
    """``upload_id, reason``: the first reason an upload fails on its own, or null."""
    forms = [f.form_field for f in FEEDS]
    per_upload = (
        feeds.status.where(F.col("form_field").isin(*forms))
        .groupBy("upload_id")
        .agg(
            *[F.count_if(F.col("form_field") == ff).alias(f"n_{ff}") for ff in forms],
            F.count_if(F.col("status") != "ok").alias("n_bad"),
        )
    )
    dims = feeds.dimension_records()
    bad_ids = (
        dims.where(F.col("id").isNull()).select("upload_id").distinct().withColumn("bad_id", F.lit(True))
    )
    joined = uploads.join(per_upload, "upload_id", "left").join(bad_ids, "upload_id", "left")
    missing = F.lit(False)
    for ff in forms:
        missing = missing | (F.coalesce(F.col(f"n_{ff}"), F.lit(0)) != 1)
    reason = (
        F.when(missing, F.lit(MISSING_FILE))
        .when(F.col("n_bad") > 0, F.lit(BAD_FILE))
        .when(F.coalesce(F.col("bad_id"), F.lit(False)), F.lit(BAD_DIMENSION_ID))
    )
    return joined.select("upload_id", "upload_at", "seq", reason.alias("reason"))


def dimension_assignments(
    feeds: Feeds, candidates: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """``feed, seq, id, name``: what each candidate upload writes, plus the stored rows as seq 0."""
    latest = cleaning.latest_dimension_per_file(feeds.dimension_records())
    files = feeds.files.select("file_id", "upload_id")
    from_uploads = (
        latest.join(files, "file_id")
        .join(candidates.select("upload_id", "seq"), "upload_id")
        .select("feed", "seq", "id", "name")
    )
    stored = departments.select(
        F.lit(DEPARTMENTS_FEED.name).alias("feed"), F.lit(0).cast("bigint").alias("seq"), "id",
        F.col("department").alias("name"),
    ).unionByName(
        jobs.select(
            F.lit(JOBS_FEED.name).alias("feed"), F.lit(0).cast("bigint").alias("seq"), "id",
            F.col("job").alias("name"),
        )
    )
    return stored.unionByName(from_uploads)


def name_changes(assignments: DataFrame) -> DataFrame:
    """Each assignment with the name its id held before it (``prev_name``, ``had_prev``)."""
    return prefix.previous_value(assignments, ["feed", "id"], "seq", "name", "prev_name").withColumnRenamed(
        "prev_name_found", "had_prev"
    )


def name_clashes(disputed: DataFrame, refused: DataFrame) -> DataFrame:
    """``seq`` of the uploads that would leave a name with two holders, if ``refused`` change nothing.

    Refused uploads are decided again like all others, on the state before them.
    """
    marked = disputed.join(refused.withColumn("refused", F.lit(True)), "seq", "left").withColumn(
        "stands", F.col("refused").isNull()
    )
    changes = prefix.previous_value(marked, ["feed", "id"], "seq", "name", "prev_name", where="stands")
    had = F.col("prev_name_found")
    moved = changes.where(~had | (F.col("prev_name") != F.col("name")))
    gains = moved.select("feed", F.col("name").alias("n"), "seq", "stands", F.lit(1).alias("d"))
    losses = moved.where(had).select("feed", F.col("prev_name").alias("n"), "seq", "stands", F.lit(-1).alias("d"))
    events = (
        gains.unionByName(losses)
        .groupBy("feed", "n", "seq", "stands")
        .agg(F.sum("d").alias("d"))
        .withColumn("lasting", F.when(F.col("stands"), F.col("d")).otherwise(0))
    )
    running = prefix.running_count(prefix.with_chunk(events, "seq"), ["feed", "n"], "seq", "lasting", "holders")
    after = F.col("holders") - F.col("lasting") + F.col("d")
    return running.where((F.col("seq") > 0) & (F.col("d") > 0) & (after > 1)).select("seq").distinct()


def contested(assignments: DataFrame) -> DataFrame:
    """The assignments that can matter for a name clash.

    A name can only end up with two holders if two different ids are ever
    given it, so only such names, and the full histories of the ids that
    ever hold one, take part in the clash check.  Everything else is left
    out of the rounds.
    """
    names = (
        assignments.groupBy("feed", "name")
        .agg(F.count_distinct("id").alias("holders"))
        .where(F.col("holders") > 1)
        .select("feed", "name")
    )
    ids = assignments.join(names, ["feed", "name"], "left_semi").select("feed", "id").distinct()
    return assignments.join(ids, ["feed", "id"], "left_semi")


class Uploads:
    """Decide every upload of one folder of raw tables against stored dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        departments: DataFrame,
        jobs: DataFrame,
    ):
        self.spark = spark
        self.feeds = feeds
        self.departments = departments
        self.jobs = jobs

    @cached_property
    def outcomes(self) -> DataFrame:
        """``upload_id, upload_at, seq, status, reason`` of every upload."""
        ensure_checkpoint_dir(self.spark)
        uploads = upload_sequence(self.feeds.files)
        first = independent_refusals(self.feeds, uploads).checkpoint(eager=True)
        candidates = first.where(F.col("reason").isNull()).select("upload_id", "seq")
        assignments = dimension_assignments(
            self.feeds, candidates, self.departments, self.jobs
        ).checkpoint(eager=True)
        disputed = contested(assignments).checkpoint(eager=True)
        refused = self._refused_names(disputed)
        dup = refused.withColumn("dup", F.lit(True))
        return (
            first.join(dup, "seq", "left")
            .withColumn(
                "reason",
                F.coalesce(F.col("reason"), F.when(F.col("dup"), F.lit(DUPLICATE_NAME))),
            )
            .select(
                "upload_id",
                "upload_at",
                "seq",
                F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("refused")).alias("status"),
                "reason",
            )
            .checkpoint(eager=True)
        )

    def _refused_names(self, disputed: DataFrame) -> DataFrame:
        """``seq`` of the uploads refused by the name check (see the module notes)."""
        refused = disputed.select("seq").limit(0)
        self.rounds = 0
        while True:
            self.rounds += 1
            found = name_clashes(disputed, refused).checkpoint(eager=True)
            if found.exceptAll(refused).isEmpty() and refused.exceptAll(found).isEmpty():
                return found
            refused = found
