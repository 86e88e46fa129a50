"""Build small raw-upload tables from feed text for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from talentflow.schemas import DEPARTMENTS, FEED_FILES, FEED_LINES, HIRED_EMPLOYEES, JOBS


def upload_tables(spark: SparkSession, uploads: list[dict[str, bytes | str]]):
    """``(feed_files, feed_lines)`` for uploads given as ``{form_field: content}``.

    Uploads arrive one second apart in list order; file ids count from 1.
    """
    files, lines = [], []
    file_id = 0
    start = dt.datetime(2024, 1, 1, 12, 0, 0)
    for upload_id, upload in enumerate(uploads, start=1):
        for form_field, content in upload.items():
            file_id += 1
            files.append(
                (file_id, upload_id, form_field, f"{form_field}.csv", start + dt.timedelta(seconds=upload_id), "tester")
            )
            data = content.encode("utf-8") if isinstance(content, str) else content
            if data:
                for no, raw in enumerate(data.split(b"\n"), start=1):
                    lines.append((file_id, no, raw))
    return spark.createDataFrame(files, FEED_FILES), spark.createDataFrame(lines, FEED_LINES)


def stored_tables(spark: SparkSession, departments=(), jobs=(), hires=()):
    return (
        spark.createDataFrame(list(departments), DEPARTMENTS),
        spark.createDataFrame(list(jobs), JOBS),
        spark.createDataFrame(list(hires), HIRED_EMPLOYEES),
    )
