"""End to end on a small invented upload: feed text -> load -> reports.

The names, dates and ids below are made up for the test.  They sit on
quarter and year boundaries, include blank, malformed and orphan values, a
repeated id and a quoted name with a comma, and are chosen so that the
any-job and known-job above-average reports differ.
"""

import datetime as dt

import pytest

from helpers import stored_tables, upload_tables
from talentflow.operators import exports, reports
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import Load

DEPARTMENTS = "1,Sales\n2,Legal\n3,Support\n4,Training"
JOBS = '1,Analyst\n2,Engineer\n3,"Editor, Senior"'
HIRES = "\n".join(
    [
        "1,Ana,2021-01-01T00:00:00Z,1,1",
        "2,Bo,2021-03-31T23:59:59Z,1,1",
        "3,,2021-04-01T00:00:00Z,1,2",
        "4,Cy,2021-12-31T23:59:59Z,1,3",
        "5,Di,2021-7-4T9:5:0Z,2,1",
        "6,Ed,2021-08-15T12:00:00Z,2,99",
        "7,Fay,2021-09-15T12:00:00Z,2,99",
        "8,Gus,2021-10-15T12:00:00Z,2,99",
        "9,Hal,2021-05-05T08:00:00Z,3,2",
        "10,Ivy,2020-12-31T23:59:59Z,3,2",
        "11,Jo,2022-01-01T00:00:00Z,4,1",
        "12,Kim,2021-06-01T00:00:00Z,77,1",
        "13,Lu,,1,1",
        "14,Max,2021-02-30T00:00:00Z,1,1",
        "15,Ned,2021-06-01 10:00:00,1,1",
        "16,Oz,2021-06-01T10:00:00Z,,1",
        "17,Pat,2021-06-01T10:00:00Z,1,",
        ",Quin,2021-06-01T10:00:00Z,1,1",
        ",,,,",
        "9,Hal B,2021-11-05T08:00:00Z,3,1",
        "18,NA,2021-02-01T00:00:00Z,3,1",
        "19,Rae,2021-03-14T02:30:00Z,3,2",
    ]
)


@pytest.fixture(scope="module")
def loaded(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    files, lines = upload_tables(
        spark, [{"file_departments": DEPARTMENTS, "file_jobs": JOBS, "file_hired_employees": HIRES}]
    )
    departments, jobs, hires = stored_tables(spark)
    load = Load(spark, Feeds(spark, files, lines), departments, jobs, hires)
    load.run()
    yield load
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_load_counts(loaded):
    metrics = {r["feed"]: r for r in loaded.metrics.collect()}
    hires = metrics["hired_employees"]
    assert (hires["records"], hires["empty_records"], hires["rejected"]) == (22, 1, 6)
    assert hires["inserted"] + hires["updated"] == 14
    assert loaded.hires_table.count() == 14
    rejects = {r["record_no"]: r["reject_reason"] for r in loaded.rejects.collect()}
    assert sorted(rejects.values()) == sorted(
        ["hire_datetime"] * 3 + ["department_id", "job_id", "id"]
    )


def test_stored_values(loaded):
    rows = {r["id"]: r for r in loaded.hires_table.collect()}
    assert rows[9]["name"] == "Hal B"
    assert rows[3]["name"] == "" and rows[18]["name"] == ""
    assert rows[5]["hire_datetime"] == dt.datetime(2021, 7, 4, 9, 5, 0)
    assert rows[19]["hire_datetime"] == dt.datetime(2021, 3, 14, 2, 30, 0)
    assert {d["id"]: d["job"] for d in loaded.jobs_table.collect()}[3] == "Editor, Senior"


def test_quarterly_reports(loaded):
    expect = [
        ("Legal", "Analyst", 0, 0, 1, 0),
        ("Sales", "Analyst", 2, 0, 0, 0),
        ("Sales", "Editor, Senior", 0, 0, 0, 1),
        ("Sales", "Engineer", 0, 1, 0, 0),
        ("Support", "Analyst", 1, 0, 0, 1),
        ("Support", "Engineer", 1, 0, 0, 0),
    ]
    h, d, j = loaded.hires_table, loaded.departments_table, loaded.jobs_table
    assert [tuple(r) for r in reports.quarterly_hires(h, d, j, 2021).collect()] == expect
    assert [tuple(r) for r in reports.quarterly_hires_pivot(h, d, j, 2021).collect()] == expect


def test_above_average_readings(loaded):
    h, d, j = loaded.hires_table, loaded.departments_table, loaded.jobs_table
    assert [tuple(r) for r in reports.departments_above_average(h, d, 2021).collect()] == [
        (1, "Sales", 4),
        (2, "Legal", 4),
    ]
    assert [tuple(r) for r in reports.departments_above_average(h, d, 2021, jobs=j).collect()] == [
        (1, "Sales", 4),
        (3, "Support", 3),
    ]
    assert reports.departments_above_average(h, d, 2020).collect() == []
    assert reports.departments_above_average(h, d, 2019).collect() == []


def test_text_and_json(loaded):
    h, d, j = loaded.hires_table, loaded.departments_table, loaded.jobs_table
    lines = [r["line"] for r in exports.quarterly_text(reports.quarterly_hires_pivot(h, d, j, 2021), 2021).collect()]
    assert lines[0] == "=== Quarterly Hires in 2021 (by department/job) ==="
    assert lines[1] == f"{'Department':<25} {'Job':<30} {'Q1':<5} {'Q2':<5} {'Q3':<5} {'Q4':<5}"
    assert lines[2] == f"{'Legal':<25} {'Analyst':<30} {0:<5} {0:<5} {1:<5} {0:<5}"
    above = exports.above_average_text(reports.departments_above_average(h, d, 2021, jobs=j), 2021).collect()
    assert [r["line"] for r in above] == [
        "",
        "=== Departments Above Average in 2021 ===",
        f"{'ID':<5} {'Department':<25} {'Hired':<5}",
        f"{1:<5} {'Sales':<25} {4:<5}",
        f"{3:<5} {'Support':<25} {3:<5}",
    ]
    import json

    objs = exports.above_average_json(reports.departments_above_average(h, d, 2021)).collect()
    assert [(r["seq"], json.loads(r["json"])) for r in objs] == [
        (1, {"id": 1, "department": "Sales", "hired": 4}),
        (2, {"id": 2, "department": "Legal", "hired": 4}),
    ]


def test_second_load_changes_nothing(spark, loaded):
    files, lines = upload_tables(
        spark, [{"file_departments": DEPARTMENTS, "file_jobs": JOBS, "file_hired_employees": HIRES}]
    )
    again = Load(
        spark, Feeds(spark, files, lines), loaded.departments_table, loaded.jobs_table, loaded.hires_table
    )
    assert sorted(map(tuple, again.hires_table.collect())) == sorted(map(tuple, loaded.hires_table.collect()))
    assert sorted(map(tuple, again.departments_table.collect())) == sorted(
        map(tuple, loaded.departments_table.collect())
    )
