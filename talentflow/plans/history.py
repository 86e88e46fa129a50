"""What the uploads did to the hires over time, read from a finished load.

Each upload that holds a hire is a step in that hire's history; the stored row is step 0.
Stored rows and steps are brought together by id once, and each step is compared with the
one before it.  A hire has at most one step per upload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.functions.parsing import parse_readable_timestamp
from talentflow.operators import cleaning
from talentflow.plans.load import HIRE_COLUMNS, Load
from talentflow.plans.uploads import independent_refusals
from talentflow.schemas import DEPARTMENTS_FEED, HIRES_FEED, JOBS_FEED

VALUES = HIRE_COLUMNS[1:]


def hire_steps(load: Load) -> DataFrame:
    """``id, seq, row, before, last``: every stored row as seq 0, and every change of a hire's values.

    ``before`` is null where the hire is new; ``last`` is the hire's last upload, 0 without one.
    """
    touched = load.upload_hires.select("id", "seq", F.struct(*VALUES).alias("row"))
    stored = load.hires.select("id", F.lit(0).cast("bigint").alias("seq"), F.struct(*VALUES).alias("row"))
    of_hire = Window.partitionBy("id")
    compared = (
        stored.unionByName(touched)
        .withColumn("before", F.lag("row").over(of_hire.orderBy("seq")))
        .withColumn("last", F.max("seq").over(of_hire))
    )
    # Hires that no upload touches stay as they are.
    return compared.where((F.col("last") == 0) | ~F.col("row").eqNullSafe(F.col("before")))


def hire_history(load: Load) -> DataFrame:
    """Every version of every hire, with the upload that brought it and the time until the next one.

    ``valid_to`` is null for the current version, and the current versions together are
    the loaded table.  Stored rows have no upload and no ``valid_from``.
    """
    uploads = load.outcomes.select("seq", "upload_id", F.col("upload_at").alias("valid_from"))
    in_order = Window.partitionBy("id").orderBy("seq")
    version = F.when(F.col("last") == 0, 1).otherwise(F.row_number().over(in_order))
    return (
        hire_steps(load)
        .join(uploads, "seq", "left")
        .withColumn("version", version.cast("bigint"))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
        .select("id", "version", "row.*", "upload_id", "valid_from", "valid_to")
    )


def quarter_restatements(load: Load) -> DataFrame:
    """How many hires each applied upload adds to and removes from a department and quarter.

    A hire that moves is removed from one place and added to another; other changes don't
    show.  Stored counts plus all added minus all removed are the counts after the load.
    """
    steps = hire_steps(load).where("seq > 0")

    def place(row: str) -> Column:
        quarter = F.to_date(F.date_trunc("quarter", F.col(row)["hire_datetime"]))
        return F.struct(F.col(row)["department_id"].alias("department_id"), quarter.alias("quarter"))

    moves = steps.select(
        "seq", place("row").alias("now"), F.when(F.col("before").isNotNull(), place("before")).alias("then")
    ).where(~F.col("now").eqNullSafe(F.col("then")))
    added = F.struct(F.col("now").alias("place"), F.lit(1).alias("added"), F.lit(0).alias("removed"))
    removed = F.struct(F.col("then").alias("place"), F.lit(0).alias("added"), F.lit(1).alias("removed"))
    return (
        moves.select("seq", F.explode(F.array(added, removed)).alias("move"))
        .where("move.place is not null")
        .groupBy("seq", "move.place.department_id", "move.place.quarter")
        .agg(F.sum("move.added").alias("added"), F.sum("move.removed").alias("removed"))
        .join(load.applied, "seq")
        .select("upload_id", "seq", "department_id", "quarter", "added", "removed")
    )


def missing_hires(load: Load) -> DataFrame:
    """Hires that received files name but the loaded table lacks.

    Per id: its ``records`` in well-formed files, how many of them were ``rejected`` and
    how many lost because their upload was ``refused``, and the last upload naming it.
    """
    records = load.feeds.hire_records().where("id is not null").select("id", "upload_id", "reject_reason")
    return (
        records.join(load.hires_table.select("id"), "id", "left_anti")
        .join(load.outcomes.select("upload_id", "seq"), "upload_id")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("reject_reason").alias("rejected"),
            F.count_if(F.col("reject_reason").isNull()).alias("refused"),
            F.max_by("upload_id", "seq").alias("last_upload_id"),
        )
    )


def replay_check(load: Load) -> DataFrame:
    """How many stored rows each upload would change if it arrived once more after the load.

    Every upload is judged alone on the loaded tables, all of them in the same few joins.
    It would be refused for its own faults or when a name it gives ends up with two ids:
    two of its own, or one of its own and a stored one that it doesn't rename.
    """
    feeds = load.feeds
    uploads = independent_refusals(feeds, load.outcomes.select("upload_id", "upload_at", "seq"))
    fit = uploads.where("reason is null").select("upload_id")
    of_file = feeds.files.select("file_id", "upload_id")
    named = load.saved(
        "replayed_names",
        lambda: cleaning.latest_dimension_per_file(feeds.dimension_records())
        .join(of_file, "file_id")
        .join(fit, "upload_id")
        .select("upload_id", "feed", "id", "name"),
    )
    stored = None
    for feed, table in ((DEPARTMENTS_FEED, load.departments_table), (JOBS_FEED, load.jobs_table)):
        rows = table.select(F.lit(feed.name).alias("feed"), "id", F.col(feed.name_column).alias("stored_name"))
        stored = rows if stored is None else stored.unionByName(rows)
    own = named.groupBy("upload_id", "feed", "name").agg(F.count(F.lit(1)).alias("holders"))
    holder = stored.select("feed", F.col("id"), F.col("stored_name").alias("name"))
    key = ["upload_id", "feed", "id"]
    kept = own.join(holder, ["feed", "name"]).join(named.select(*key), key, "left_anti")
    clashing = own.where("holders > 1").select("upload_id").union(kept.select("upload_id")).distinct()
    applied = fit.join(clashing, "upload_id", "left_anti")

    names = named.join(stored, ["feed", "id"], "left").where(~F.col("name").eqNullSafe(F.col("stored_name")))
    hires = feeds.latest_hires().join(of_file, "file_id").select("upload_id", "id", F.struct(*VALUES).alias("row"))
    current = load.hires_table.join(hires.select("id").distinct(), "id", "left_semi")
    changed = hires.join(current.select("id", F.struct(*VALUES).alias("current")), "id", "left").where(
        ~F.col("row").eqNullSafe(F.col("current"))
    )
    counts = (
        names.select("upload_id", "feed")
        .unionByName(changed.select("upload_id", F.lit(HIRES_FEED.name).alias("feed")))
        .join(applied, "upload_id", "left_semi")
        .groupBy("upload_id")
        .agg(*[F.count_if(F.col("feed") == f.name).alias(f.name) for f in (DEPARTMENTS_FEED, JOBS_FEED, HIRES_FEED)])
    )
    # Only uploads that change something have counts.
    return load.outcomes.select("upload_id").join(counts, "upload_id", "left").select(
        "upload_id",
        F.col(HIRES_FEED.name).isNotNull().alias("changes"),
        F.coalesce(DEPARTMENTS_FEED.name, F.lit(0)).alias("departments"),
        F.coalesce(JOBS_FEED.name, F.lit(0)).alias("jobs"),
        F.coalesce(HIRES_FEED.name, F.lit(0)).alias("hires"),
    )


def sender_conflicts(load: Load) -> DataFrame:
    """Hires on which the last words of two or more clients differ, with every client's word.

    A client's word is the row of its last applied upload that holds the hire; ``loaded``
    tells whether the loaded table holds it.  Files without a client are left out.
    """
    hires_files = load.feeds.files.where(F.col("form_field") == HIRES_FEED.form_field)
    senders = hires_files.where("uploaded_by is not null")
    sent = load.applied.join(senders.select("upload_id", "uploaded_by"), "upload_id")
    words = (
        load.upload_hires.join(sent, "seq")
        .groupBy("id", "uploaded_by")
        .agg(F.max_by(F.struct("upload_id", F.struct(*VALUES).alias("row")), F.col("seq")).alias("word"))
        .select("id", "uploaded_by", "word.*")
    )
    words = load.saved("sender_words", lambda: words)
    disputed = words.groupBy("id").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low <> high")
    in_conflict = words.join(disputed.select("id"), "id", "left_semi")
    loaded = load.hires_table.join(disputed.select("id"), "id", "left_semi")
    current = loaded.select("id", F.struct(*VALUES).alias("current"))
    return in_conflict.join(current, "id").select(
        "id", "uploaded_by", "upload_id", "row.*", F.col("row").eqNullSafe(F.col("current")).alias("loaded")
    )


def changed_between(now: Load, then: Load) -> DataFrame:
    """``id, change`` and the new values of the hires that differ between two loads into the same stored tables.

    ``change`` is 'delete', 'insert' or 'update'; a deleted hire's other columns are null.
    The uploads' rows are compared first; a stored row counts only where one load has no other.
    """
    rows = [
        load.latest_hires.select("id", F.struct(*VALUES).alias(name)) for load, name in ((now, "now"), (then, "then"))
    ]
    differ = ~F.col("now").eqNullSafe(F.col("then"))
    alone = F.col("now").isNull() | F.col("then").isNull()
    stored = then.hires.select(F.col("id").alias("stored_id"), F.struct(*VALUES).alias("stored"))
    change = F.when(F.col("now").isNull(), "delete").when(F.col("then").isNull(), "insert").otherwise("update")
    return (
        rows[0]
        .join(rows[1], "id", "full")
        .where(differ)
        .join(stored, alone & (F.col("id") == F.col("stored_id")), "left")
        .select("id", *[F.coalesce(name, "stored").alias(name) for name in ("now", "then")])
        .where(differ)
        .select("id", change.alias("change"), "now.*")
    )


def withdraw_uploads(load: Load, withdrawn: DataFrame) -> tuple[Load, DataFrame]:
    """The load without the uploads ``withdrawn`` (``upload_id``), and the hires that differ from ``load``.

    The remaining uploads are decided anew.  ``change`` is 'delete', 'insert' or 'update';
    a deleted hire's other columns are null.
    """
    rest = Load(load.spark, load.feeds.without(withdrawn), load.departments, load.jobs, load.hires)
    rest.run()
    return rest, changed_between(rest, load)


def recover_hires(
    load: Load, parse_time: Callable[[Column], Column] = parse_readable_timestamp
) -> tuple[Load, DataFrame]:
    """The load with a wider rule for hire times, and the hires that it inserts or updates.

    Uploads are decided as before, since hire records play no part in that.  A recovered
    record takes its usual place in its file and upload.
    """
    wider = Load(load.spark, load.feeds.reparsed(parse_time), load.departments, load.jobs, load.hires)
    wider.saved("upload_outcomes", lambda: load.outcomes)
    wider.rejects
    wider.hires_table
    return wider, changed_between(wider, load)


def hire_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every hire across all uploads, with its period and source."""
    load = Load.read(spark, tables_dir)
    return load.saved("hire_history", lambda: hire_history(load))


def quarter_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each applied upload changes the number of hires by department and quarter."""
    return quarter_restatements(Load.read(spark, tables_dir))


def missing_hires_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires that received files name but the loaded table lacks."""
    return missing_hires(Load.read(spark, tables_dir))


def upload_replay_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, whether loading it again would change any stored row."""
    return replay_check(Load.read(spark, tables_dir))


def sender_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires on which different clients disagree."""
    return sender_conflicts(Load.read(spark, tables_dir))


def recover_rejected_hires_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hires that come back when their times may be written in any readable form."""
    return recover_hires(Load.read(spark, tables_dir))[1]


def withdraw_uploads_job(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """The hires that change when the uploads received in ``year`` (UTC) are taken back."""
    load = Load.read(spark, tables_dir)
    begin, end = (F.lit(f"{y:04d}-01-01T00:00:00Z").cast("timestamp") for y in (year, year + 1))
    received = (F.col("upload_at") >= begin) & (F.col("upload_at") < end)
    return withdraw_uploads(load, load.outcomes.where(received).select("upload_id"))[1]
