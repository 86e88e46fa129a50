"""Name variants, their merge, date columns and insert requests, on invented rows."""

import datetime as dt
import json

from helpers import stored_tables
from talentflow.functions.parsing import parse_readable_timestamp
from talentflow.operators import cleaning, exports, variants

MOMENT = dt.datetime(2021, 5, 30, 5, 43, 46, 999)
DEPARTMENTS = [
    (1, "STRASSE"), (2, "straße"), (3, " Straße\u3000"), (4, "Caf\u00e9"), (5, "cafe\u0301"), (6, "Cafe"), (7, "a b"), (8, "a  b"), (9, ""),
]
JOBS = [(1, "Straße"), (5, "Analyst"), (2, "analyst "), (3, "\x1fanalyst")]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_variants_and_their_merge(spark):
    hires = [(i, "x", MOMENT, d, j) for i, (d, j) in enumerate([(1, 1), (3, 5), (5, None), (6, 2), (99, 98)])]
    departments, jobs, hires = stored_tables(spark, DEPARTMENTS, JOBS, hires)
    found = variants.name_variants(departments, jobs)
    assert {(r.table_name, r.id, r.group_id) for r in found.collect()} == {
        ("departments", 1, 1), ("departments", 2, 1), ("departments", 3, 1),
        ("departments", 4, 4), ("departments", 5, 4), ("jobs", 5, 2), ("jobs", 2, 2),
    }
    merged, changes = variants.merge_variants(departments, jobs, hires, found)
    assert _rows(changes) == [(1, 3, 1, 5, 2), (2, 5, 4, None, None)]
    assert [r[0] for r in _rows(merged[0])] == [1, 4, 6, 7, 8, 9] and [r[0] for r in _rows(merged[1])] == [1, 2, 3]
    assert [r[3:] for r in _rows(merged[2])] == [(1, 1), (1, 2), (4, None), (6, 2), (99, 98)]
    assert variants.name_variants(*merged[:2]).isEmpty()


def test_date_columns(spark):
    feed = spark.createDataFrame(
        [(" , ", " ,2021-05-30T05:43:46Z, ", "2021-05-30 05:43:46"), (None, None, "2021-02-30T00:00:00Z")],
        "note string, `from.day` string, until string",
    )
    cleaned = cleaning.clean_date_columns(feed, ["from.day", "until", "absent"])
    assert cleaned.columns == feed.columns
    assert list(map(tuple, cleaned.collect())) == [(" , ", "2021-05-30 05:43:46", ""), (None, "", "")]


def test_readable_times(spark):
    texts = {
        "2021-05-30T05:43:46Z": (5, 30, 5, 43), " ,2021-5-30 5:43:46.123, ": (5, 30, 5, 43),
        "2021-05-30t05:43:46+02:00": (5, 30, 3, 43), "2021-05-30 00:10:46.9-23:59": (5, 31, 0, 9),
        "2021-05-30": None, "2021-05-30  05:43:46": None, "2021-05-30T05:43:46+24:00": None, "2021-02-30 05:43:46": None,
        "2021-05-30T05:43:46 Z": None, "2021-05-30T24:00:00": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.at and (r.at.month, r.at.day, r.at.hour, r.at.minute) for r in rows.select("t", parse_readable_timestamp(rows.t).alias("at")).collect()}
    assert found == texts


def test_insert_requests(spark):
    hires = [(i * 3, f'n"{i}\n', MOMENT, 1, None if i % 2 else i) for i in range(7)]
    departments, jobs, hires = stored_tables(spark, DEPARTMENTS, [], hires)
    requests = sorted(exports.insert_requests(hires, departments, jobs, size=4).collect())
    assert [(r.request_no, r.table_name, r.row_count) for r in requests] == [
        (1, "departments", 4), (2, "departments", 4), (3, "departments", 1), (4, "hired_employees", 4), (5, "hired_employees", 3),
    ]
    rows = [row for r in requests for row in json.loads(r.body)]
    assert rows[:9] == [{"id": i, "department": name} for i, name in DEPARTMENTS]
    assert rows[10] == {"id": 3, "name": 'n"1\n', "datetime": "2021-05-30T05:43:46Z", "department_id": 1, "job_id": None}
    assert [r["id"] for r in rows[9:]] == [i * 3 for i in range(7)]
