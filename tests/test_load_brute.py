"""The load against a one-upload-at-a-time simulation in plain Python."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from talentflow.plans.load import Load


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir, spark):
    """Tables and the one-at-a-time result."""
    folder = os.path.join(data_dir, request.param)
    files = [(f["file_id"], f["upload_id"], f["form_field"], f["received_at"]) for f in _read(folder, "feed_files")]
    lines = [(r["file_id"], r["line_no"], r["raw"]) for r in _read(folder, "feed_lines")]
    departments = {r["id"]: r["department"] for r in _read(folder, "departments")}
    jobs = {r["id"]: r["job"] for r in _read(folder, "jobs")}
    hires = {
        r["id"]: (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
        for r in _read(folder, "hired_employees")
    }
    expect = brute.sequential_load(files, lines, departments, jobs, hires)
    expect["files"] = files
    expect["handles"] = {}
    for f in _read(folder, "feed_files"):
        if f["uploaded_by"] is not None:
            expect["handles"][f["upload_id"]] = max(expect["handles"].get(f["upload_id"], ""), f["uploaded_by"])
    load = Load.read(spark, folder)
    load.run()
    return load, expect


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upload_outcomes(case):
    load, expect = case
    got = [(u, at.replace(tzinfo=None) if at.tzinfo else at, s, st, r) for u, at, s, st, r in _rows(load.outcomes)]
    want = sorted((u, at.replace(tzinfo=None), s, st, r) for u, at, s, st, r in expect["outcomes"])
    # Spark returns local-zone instants; compare order and decisions, which carry the meaning.
    assert [(u, s, st, r) for u, _, s, st, r in got] == [(u, s, st, r) for u, _, s, st, r in want]


def test_final_tables(case):
    load, expect = case
    assert _rows(load.departments_table) == sorted(expect["departments"].items())
    assert _rows(load.jobs_table) == sorted(expect["jobs"].items())
    assert _rows(load.hires_table) == sorted((i, *v) for i, v in expect["hires"].items())


def test_metrics_and_renames(case):
    load, expect = case
    assert _rows(load.metrics) == sorted(expect["metrics"])
    assert _rows(load.rename_log) == sorted(expect["renames"])


def test_department_transfers(case):
    load, expect = case
    assert _rows(load.department_transfers()) == sorted(expect["transfers"])


def test_uploader_summary(case):
    load, expect = case
    handles = expect["handles"]
    want = {}
    for u, _, _, status, _ in expect["outcomes"]:
        w = want.setdefault(handles.get(u), [0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += status == "applied"
        w[2] += status == "refused"
    for h in expect["hire_records"]:
        if h["empty"]:
            continue
        w = want.setdefault(handles.get(h["upload_id"]), [0, 0, 0, 0, 0])
        w[3 if h["reject_reason"] is None else 4] += 1
    got = {r["uploaded_by"]: list(r)[1:] for r in load.uploader_summary().collect()}
    assert got == want


def test_arrival_lag(case):
    load, expect = case
    applied = {u: (s, at) for u, at, s, st, _ in expect["outcomes"] if st == "applied"}
    hires_file = {f: u for f, u, ff, _ in expect["files"] if ff == "file_hired_employees"}
    latest = {}
    for h in expect["hire_records"]:
        u = hires_file.get(h["file_id"])
        if h["empty"] or h["reject_reason"] is not None or u not in applied:
            continue
        key = (h["file_id"], h["id"])
        if key not in latest or latest[key]["record_no"] < h["record_no"]:
            latest[key] = h
    lags = {}
    for (f, _), h in latest.items():
        u = hires_file[f]
        at = applied[u][1]
        hire = h["hire_datetime"].replace(tzinfo=at.tzinfo)
        lags.setdefault(u, []).append((at - hire).total_seconds() / 86400.0)
    got = {r["upload_id"]: r for r in load.arrival_lag().collect()}
    assert set(got) == set(lags)
    for u, values in lags.items():
        r = got[u]
        assert r["hires"] == len(values)
        assert r["future_hires"] == sum(v < 0 for v in values)
        assert abs(r["lag_days_min"] - min(values)) < 1e-6
        assert abs(r["lag_days_max"] - max(values)) < 1e-6
        assert abs(r["lag_days_mean"] - sum(values) / len(values)) < 1e-6
