"""Feed jobs against the plain-Python rules in ``brute``, on the sf0.01 and odd tables."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from talentflow.plans import feed_jobs


def _load(folder):
    files = pq.read_table(os.path.join(folder, "feed_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist()
    hires = pq.read_table(os.path.join(folder, "hired_employees.parquet")).to_pylist()
    return (
        [(f["file_id"], f["upload_id"], f["form_field"]) for f in files],
        [(r["file_id"], r["line_no"], r["raw"]) for r in lines],
        {h["id"]: h for h in hires},
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    files, lines, stored = _load(folder)
    return folder, brute.feed_outputs(files, lines, set(stored)), stored


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_parse_feed_records(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.parse_feed_records_job(spark, folder))
    assert got == sorted(expect["records"])


def test_validate_feed_files(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.validate_feed_files_job(spark, folder))
    assert got == sorted(expect["status"].values())


def test_clean_dimension_records(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.clean_dimension_records_job(spark, folder))
    want = sorted(
        (d["file_id"], d["line_no"], d["record_no"], d["feed"], d["id"], d["name"])
        for d in expect["dims"]
        if not d["empty"]
    )
    assert got == want


def test_clean_hire_records(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.clean_hire_records_job(spark, folder))
    cols = ("file_id", "line_no", "record_no", "id", "name", "hire_datetime", "department_id", "job_id", "reject_reason")
    want = sorted(tuple(h[c] for c in cols) for h in expect["hires"] if not h["empty"])
    assert got == want


def test_latest_hire_per_file(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.latest_hire_per_file_job(spark, folder))
    want = sorted(
        (f, i, r["line_no"], r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
        for (f, i), r in expect["latest"].items()
    )
    assert got == want


def test_hire_rejects_and_summary(spark, case):
    folder, expect, _ = case
    got = _rows(feed_jobs.hire_rejects_job(spark, folder))
    rejected = [h for h in expect["hires"] if not h["empty"] and h["reject_reason"]]
    want = sorted((h["file_id"], h["line_no"], h["record_no"], h["upload_id"], h["reject_reason"]) for h in rejected)
    assert got == want
    summary = {}
    for h in rejected:
        key = (h["upload_id"], h["reject_reason"])
        summary[key] = summary.get(key, 0) + 1
    got = _rows(feed_jobs.rejects_by_reason_per_upload_job(spark, folder))
    assert got == sorted((u, r, n) for (u, r), n in summary.items())


def test_normalize_and_distinct_datetimes(spark, case):
    folder, expect, _ = case
    hires = [h for h in expect["hires"] if not h["empty"]]
    want = []
    counts = {}
    for h in hires:
        text = h["datetime_text"]
        stripped = None if text is None else text.strip(" ,")
        ts = brute.parse_ts(stripped)
        want.append((h["file_id"], h["record_no"], text, ts.strftime("%Y-%m-%d %H:%M:%S") if ts else ""))
        counts[stripped] = counts.get(stripped, 0) + 1
    assert _rows(feed_jobs.normalize_date_columns_job(spark, folder)) == sorted(want)
    got = feed_jobs.distinct_feed_datetimes_job(spark, folder).collect()
    assert {r["value"]: r["records"] for r in got} == counts


def test_key_checks(spark, case):
    folder, expect, stored = case
    latest = expect["latest"]
    got = _rows(feed_jobs.classify_hire_keys_job(spark, folder))
    assert got == sorted((f, i, "update" if i in stored else "insert") for f, i in latest)
    times = {}
    for h in expect["hires"]:
        if not h["empty"] and h["reject_reason"] is None:
            times[(h["file_id"], h["id"])] = times.get((h["file_id"], h["id"]), 0) + 1
    want = sorted((f, i, n, i in stored) for (f, i), n in times.items() if n > 1 or i in stored)
    assert _rows(feed_jobs.check_primary_key_job(spark, folder)) == want
    audit = []
    for (f, i), r in latest.items():
        if i in stored:
            s = stored[i]
            audit.append(
                (f, i, r["name"] != s["name"], r["hire_datetime"] != s["hire_datetime"],
                 r["department_id"] != s["department_id"], r["job_id"] != s["job_id"])
            )
    assert _rows(feed_jobs.hire_update_audit_job(spark, folder)) == sorted(audit)


def test_hire_feed_quality(spark, case):
    folder, expect, _ = case
    per = {}
    for h in expect["hires"]:
        p = per.setdefault(h["file_id"], {"upload": h["upload_id"], "records": 0, "empty": 0, "acc": 0, "rej": 0, "ids": {}})
        p["records"] += 1
        if h["empty"]:
            p["empty"] += 1
        elif h["reject_reason"] is None:
            p["acc"] += 1
            p["ids"][h["id"]] = p["ids"].get(h["id"], 0) + 1
        else:
            p["rej"] += 1
    want = sorted(
        (f, p["upload"], p["records"], p["empty"], p["acc"], p["rej"], len(p["ids"]), sum(1 for n in p["ids"].values() if n > 1))
        for f, p in per.items()
    )
    got = _rows(feed_jobs.hire_feed_quality_by_file_job(spark, folder))
    assert [g for g in got if g[2] > 0] == want
