"""CSV files on disk through the loader."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentflow.operators import reports
from talentflow.plans import continued
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import Load
from talentflow.schemas import JOBS_FEED
from talentflow.sources.csv_files import csv_upload, csv_upload_tables, file_lines, read_feed_csv
from helpers import stored_tables


def test_csv_files_load(spark, tmp_path):
    # Made-up feed files, written with CR LF ends, a byte-order mark and a
    # quoted line break.
    (tmp_path / "d.csv").write_bytes(b"\xef\xbb\xbf1,Sales\r\n2,Legal\r\n")
    (tmp_path / "j.csv").write_bytes(b'1,Analyst\n2,"Editor, Senior"\n')
    (tmp_path / "h.csv").write_bytes(
        b'1,Ana,2021-01-01T00:00:00Z,1,1\n2,"Bo\nB",2021-05-01T00:00:00Z,2,2\n3,Cy,bad,1,1\n'
    )
    received = spark.createDataFrame(
        [
            (1, 1, "file_departments", "d.csv", dt.datetime(2024, 1, 1)),
            (2, 1, "file_jobs", "j.csv", dt.datetime(2024, 1, 1)),
            (3, 1, "file_hired_employees", "h.csv", dt.datetime(2024, 1, 1)),
        ],
        "file_id long, upload_id long, form_field string, path string, received_at timestamp",
    )
    files, lines = csv_upload_tables(spark, received, str(tmp_path))
    assert sorted((r["file_id"], r["line_no"]) for r in lines.collect()) == [
        (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (3, 4)
    ]
    departments, jobs, hires = stored_tables(spark)
    load = Load(spark, Feeds(spark, files, lines), departments, jobs, hires)
    load.run()
    assert sorted(map(tuple, load.departments_table.collect())) == [(1, "Sales"), (2, "Legal")]
    names = {r["id"]: r["name"] for r in load.hires_table.collect()}
    assert names == {1: "Ana", 2: "Bo\nB"}
    assert [r["reject_reason"] for r in load.rejects.collect()] == ["hire_datetime"]
    report = reports.quarterly_hires(load.hires_table, load.departments_table, load.jobs_table, 2021)
    assert [tuple(r) for r in report.collect()] == [
        ("Legal", "Editor, Senior", 0, 1, 0, 0),
        ("Sales", "Analyst", 1, 0, 0, 0),
    ]


def test_read_feed_csv(spark, tmp_path):
    (tmp_path / "j.csv").write_text('1,Analyst\n2,"Editor, ""Senior"""\n3\n', encoding="utf-8")
    rows = [tuple(r) for r in read_feed_csv(spark, str(tmp_path / "j.csv"), JOBS_FEED).collect()]
    assert rows == [("1", "Analyst"), ("2", 'Editor, "Senior"'), ("3", None)]


def test_line_numbers_over_many_blocks(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_bytes(b"".join(b"%d,name %d\n" % (i, i) for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = file_lines(spark, [str(path)]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], bytes(r["raw"])) for r in lines) == [
        (i, b"%d,name %d" % (i, i)) for i in range(1, 5001)
    ]


def test_lines_of_one_file_stay_spread(spark, tmp_path, monkeypatch):
    class Seen(Exception):
        pass

    def look(spark, feeds, *stored):
        raise Seen(feeds.lines.count(), feeds.lines.select(F.spark_partition_id()).distinct().count())

    monkeypatch.setattr(continued, "Load", look)
    (tmp_path / "hires.csv").write_text("".join(f"{i},name {i}\n" for i in range(5000)))
    load = continued.ContinuedLoad(spark, str(tmp_path / "tables"))
    load.start()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        with pytest.raises(Seen) as seen:
            load.apply(
                *csv_upload(spark, {"file_hired_employees": str(tmp_path / "hires.csv")}, 1, dt.datetime(2024, 1, 1))
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines, tasks = seen.value.args
    assert lines == 5000 and tasks > 10
