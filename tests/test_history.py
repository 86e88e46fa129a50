"""Histories, restatements and what-if checks against uploads applied one at a time."""

import collections
import datetime as dt
import os
import re
from types import SimpleNamespace

import pytest

import brute
from talentflow.plans import history
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import Load
from test_load_brute import _read


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = os.path.join(data_dir, "odd")
    names = {"departments": "department", "jobs": "job"}
    return {
        "folder": folder,
        "files": [(f["file_id"], f["upload_id"], f["form_field"], f["received_at"]) for f in _read(folder, "feed_files")],
        "senders": {f["file_id"]: f["uploaded_by"] for f in _read(folder, "feed_files")},
        "lines": [(r["file_id"], r["line_no"], r["raw"]) for r in _read(folder, "feed_lines")],
        "hires": {
            r["id"]: (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
            for r in _read(folder, "hired_employees")
        },
    } | {t: {r["id"]: r[c] for r in _read(folder, t)} for t, c in names.items()}


def simulate(tables, files=None, **state):
    start = {t: state.get(t, tables[t]) for t in ("departments", "jobs", "hires")}
    return brute.sequential_load(tables["files"] if files is None else files, tables["lines"], *start.values())


@pytest.fixture(scope="module")
def expect(tables):
    return simulate(tables)


@pytest.fixture(scope="module")
def load(spark, tables):
    load = Load.read(spark, tables["folder"])
    load.run()
    return load


@pytest.fixture(scope="module")
def steps(tables, expect):
    """``(seq, upload, at, {id: row})`` of every applied upload."""
    hires_file = {u: f for f, u, form, _ in tables["files"] if form == "file_hired_employees"}
    rows = collections.defaultdict(dict)
    for h in expect["hire_records"]:
        if not h["empty"] and h["reject_reason"] is None:
            rows[h["file_id"]][h["id"]] = (h["name"], h["hire_datetime"], h["department_id"], h["job_id"])
    return [(seq, u, at, rows[hires_file[u]]) for u, at, seq, status, _ in expect["outcomes"] if status == "applied"]


def test_history(load, tables, steps):
    versions = {i: [(row, None)] for i, row in tables["hires"].items()}
    for _, upload, _, rows in steps:
        for i, row in rows.items():
            if i not in versions or versions[i][-1][0] != row:
                versions.setdefault(i, []).append((row, upload))
    found = history.hire_history(load).collect()
    assert {(r.id, r.version): (tuple(r)[2:6], r.upload_id) for r in found} == {
        (i, n): v for i, own in versions.items() for n, v in enumerate(own, 1)
    }
    begins = {(r.id, r.version): r.valid_from for r in found}
    assert all(r.valid_to == begins.get((r.id, r.version + 1)) for r in found)
    assert any(len(own) > 2 for own in versions.values())


def test_restatements(load, tables, steps):
    quarter = lambda row: (row[2], row[1].year, (row[1].month - 1) // 3)
    hires, counts = dict(tables["hires"]), collections.Counter()
    for seq, upload, _, rows in steps:
        for i, row in rows.items():
            if i not in hires or quarter(hires[i]) != quarter(row):
                counts[upload, seq, *quarter(row), "added"] += 1
                if i in hires:
                    counts[upload, seq, *quarter(hires[i]), "removed"] += 1
            hires[i] = row
    found = collections.Counter()
    for r in history.quarter_restatements(load).collect():
        assert r.quarter.day == 1 and (r.added or r.removed)
        for kind in ("added", "removed"):
            if r[kind]:
                found[r.upload_id, r.seq, r.department_id, r.quarter.year, (r.quarter.month - 1) // 3, kind] = r[kind]
    assert found == counts and any(key[-1] == "removed" for key in counts)


def test_missing(load, expect):
    order = {u: seq for u, _, seq, *_ in expect["outcomes"]}
    lost = collections.defaultdict(list)
    for h in expect["hire_records"]:
        if not h["empty"] and h["id"] is not None and h["id"] not in expect["hires"]:
            lost[h["id"]].append(h)
    want = {}
    for i, records in lost.items():
        rejected = sum(r["reject_reason"] is not None for r in records)
        last = max((r["upload_id"] for r in records), key=order.get)
        want[i] = (len(records), rejected, len(records) - rejected, last)
    assert want and {r.id: tuple(r)[1:] for r in history.missing_hires(load).collect()} == want


def test_replays(load, tables, expect):
    final = {t: expect[t] for t in ("departments", "jobs", "hires")}
    found = {r.upload_id: tuple(r)[1:] for r in history.replay_check(load).collect()}
    uploads = sorted({u for _, u, *_ in tables["files"]})
    assert set(found) == set(uploads)
    for upload in uploads:
        own = [f for f in tables["files"] if f[1] == upload]
        lines = [line for line in tables["lines"] if line[0] in {f[0] for f in own}]
        after = brute.sequential_load(own, lines, *final.values())
        counts = [sum(v != final[t].get(i, ()) for i, v in after[t].items()) for t in final]
        assert found[upload] == (any(counts), *counts), upload
    assert any(changes for changes, *_ in found.values())


def test_sender_conflicts(load, tables, expect, steps):
    sender = {u: tables["senders"][f] for f, u, form, _ in tables["files"] if form == "file_hired_employees"}
    words = collections.defaultdict(dict)
    for _, upload, _, rows in steps:
        if sender[upload] is not None:
            for i, row in rows.items():
                words[i][sender[upload]] = (upload, *row)
    want = {
        (i, who, *word, expect["hires"][i] == word[1:])
        for i, own in words.items()
        if len({w[1:] for w in own.values()}) > 1
        for who, word in own.items()
    }
    found = history.sender_conflicts(load).collect()
    assert want and len(found) == len(want) and set(map(tuple, found)) == want


def test_withdrawal(load, tables, expect):
    gone = {u for u, at, *_ in expect["outcomes"] if at.year == 2022}
    rest = simulate(tables, [f for f in tables["files"] if f[1] not in gone])
    uploads = load.spark.createDataFrame([(u,) for u in gone], "upload_id long")
    without, changes = history.withdraw_uploads(load, uploads)
    assert {r.id: r.department for r in without.departments_table.collect()} == rest["departments"]
    assert {r.id: r.job for r in without.jobs_table.collect()} == rest["jobs"]
    before, after = expect["hires"], rest["hires"]
    want = {
        i: ("delete", *[None] * 4) if i not in after else ("update" if i in before else "insert", *after[i])
        for i in before.keys() | after.keys()
        if before.get(i) != after.get(i)
    }
    assert want and {r.id: tuple(r)[1:] for r in changes.collect()} == want


def test_recovered_hires(load, tables, expect, monkeypatch):
    strict = brute.parse_ts

    def readable(text):
        match = re.fullmatch(r"(\S+?)[Tt ](\d+:\d+:\d+)(?:\.\d+)?([Zz]|[+-]\d\d:\d\d)?", (text or "").strip(" ,"))
        at = match and strict(f"{match[1]}T{match[2]}Z")
        if at and match[3] and match[3] not in "Zz":
            hours, minutes = map(int, match[3][1:].split(":"))
            ahead = dt.timedelta(hours=hours, minutes=minutes)
            at = at - ahead if match[3][0] == "+" else at + ahead
        return at

    monkeypatch.setattr(brute, "parse_ts", readable)
    after, before = simulate(tables)["hires"], expect["hires"]
    want = {i: ("update" if i in before else "insert", *row) for i, row in after.items() if before.get(i) != row}
    assert want and {r.id: tuple(r)[1:] for r in history.recover_hires(load)[1].collect()} == want


def test_changes_are_found_without_the_loaded_tables(spark):
    def hires(*rows):
        at = dt.datetime(2021, 1, 1)
        return spark.createDataFrame(
            [(i, name, at, 1, None) for i, name in rows],
            "id long, name string, hire_datetime timestamp_ntz, department_id long, job_id long",
        )

    stored = hires((1, "a"), (2, "b"), (3, "c"), (4, "d"))
    then = SimpleNamespace(hires=stored, latest_hires=hires((1, "x"), (2, "b"), (5, "e"), (6, "f"), (7, "g")))
    now = SimpleNamespace(hires=stored, latest_hires=hires((3, "y"), (6, "f"), (7, "h"), (8, "i"), (4, "d")))
    found = {r["id"]: (r["change"], r["name"]) for r in history.changed_between(now, then).collect()}
    assert found == {
        1: ("update", "a"), 3: ("update", "y"), 5: ("delete", None), 7: ("update", "h"), 8: ("insert", "i")
    }


def test_times_are_read_again_without_the_lines(spark):
    typed = spark.createDataFrame(
        [(1, None, "2021-01-02 03:04:05", 1, 1, "hire_datetime"), (2, None, "soon", 1, 1, "hire_datetime")],
        "id long, hire_datetime timestamp_ntz, datetime_text string, department_id long, job_id long, reject_reason string",
    )
    feeds = Feeds.staged(spark, None, None, None, typed).reparsed(history.parse_readable_timestamp)
    found = [(r["id"], r["hire_datetime"], r["reject_reason"]) for r in feeds.typed_hires().orderBy("id").collect()]
    assert found == [(1, dt.datetime(2021, 1, 2, 3, 4, 5), None), (2, None, "hire_datetime")]


def test_history_reads_each_table_once(load):
    plan = history.hire_history(load)._jdf.queryExecution().optimizedPlan().toString()
    # The stored hires, what the uploads hold, and the uploads.
    assert plan.count("Relation [") == 3
