"""Which upload's row stands for each hire, kept up to date from load to load.

Of the applied uploads that hold an id, the last one wins.  The winning row is kept with
its upload.  When uploads arrive, change, are refused after all or move in the order,
only ids that such an upload holds or held are decided again.  Most of them by comparing
the kept winner with the new rows; all uploads are looked through only for ids whose own
winner is among the changed uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUES = ["name", "hire_datetime", "department_id", "job_id"]
#: A null ``upload_id`` means that no applied upload holds the id any more.
WINNERS = (
    "id bigint, upload_id bigint, name string, hire_datetime timestamp_ntz, department_id bigint, job_id bigint, "
    "version bigint"
)


def changed_uploads(outcomes: DataFrame, before: DataFrame, touched: DataFrame) -> DataFrame:
    """``upload_id`` of the ``touched`` uploads and of those with another verdict or arrival time than ``before``."""
    applied = (F.col("status") == "applied").alias("applied")
    now, then = (o.select("upload_id", "upload_at", applied) for o in (outcomes, before))
    return now.subtract(then).select("upload_id").union(touched.select("upload_id")).distinct()


def _accepted(records: DataFrame, applied: DataFrame) -> DataFrame:
    return (
        records.where(F.col("reject_reason").isNull())
        .join(applied.select("upload_id", "seq"), "upload_id")
        .select("id", "upload_id", *VALUES, "seq", "record_no", F.lit(False).alias("stays"))
    )


def changed_winners(
    new_records: DataFrame, all_records: DataFrame, applied: DataFrame, changed: DataFrame, winners: DataFrame
) -> DataFrame:
    """``id, upload_id`` and values of every hire whose winner may differ from ``winners``.

    ``new_records`` holds at least the typed hire records of the ``changed`` uploads, and
    ``all_records`` those of every upload.  ``applied`` gives each applied upload's ``seq``.
    """
    fresh = _accepted(new_records.join(changed, "upload_id", "left_semi"), applied)
    settled = (
        winners.join(changed, "upload_id", "left_anti")
        .join(applied.select("upload_id", "seq"), "upload_id")
        .join(fresh.select("id"), "id", "left_semi")
        .select("id", "upload_id", *VALUES, "seq", F.lit(0).alias("record_no"), F.lit(True).alias("stays"))
    )
    offers = fresh.unionByName(settled)
    reopened = winners.join(changed, "upload_id", "left_semi").select("id")
    if not reopened.isEmpty():
        # Stands for the id if no applied upload holds it any more.
        nobody = reopened.select("id", F.lit(0).alias("seq"), F.lit(0).alias("record_no"), F.lit(False).alias("stays"))
        again = _accepted(all_records.join(reopened, "id", "left_semi"), applied)
        offers = offers.unionByName(again).unionByName(nobody, allowMissingColumns=True)
    last = F.max_by(F.struct("upload_id", *VALUES, "stays"), F.struct("seq", "record_no"))
    return offers.groupBy("id").agg(last.alias("r")).where("not r.stays").select("id", "r.*").drop("stays")
