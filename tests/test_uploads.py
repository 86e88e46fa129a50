"""Upload decisions and keyed merges on small invented uploads."""

import pytest

from helpers import stored_tables, upload_tables
from talentflow.operators import merge
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import Load

BASE_DEPARTMENTS = [(1, "Sales"), (2, "Legal"), (3, "Support"), (4, "Training")]
JOBS = "1,Analyst"
HIRES = "1,Ana,2021-01-01T00:00:00Z,1,1"


def _load(spark, department_files, extra=None, output_dir=None):
    uploads = []
    for content in department_files:
        upload = {"file_departments": content, "file_jobs": JOBS, "file_hired_employees": HIRES}
        uploads.append(upload)
    if extra:
        uploads.extend(extra)
    files, lines = upload_tables(spark, uploads)
    departments, jobs, hires = stored_tables(spark, BASE_DEPARTMENTS, [(1, "Analyst")])
    return Load(spark, Feeds(spark, files, lines), departments, jobs, hires, output_dir)


def _decisions(load):
    return [(r["seq"], r["status"], r["reason"]) for r in load.outcomes.orderBy("seq").collect()]


def _departments(load):
    return sorted(map(tuple, load.departments_table.collect()))


def test_upserts_in_order(spark):
    load = _load(spark, ["2,Compliance\n5,Finance", "5,Finance\n5,Treasury", "1,Sales\n2,Compliance"])
    assert _decisions(load) == [(1, "applied", None), (2, "applied", None), (3, "applied", None)]
    assert _departments(load) == [(1, "Sales"), (2, "Compliance"), (3, "Support"), (4, "Training"), (5, "Treasury")]
    metrics = {(r["seq"], r["feed"]): (r["inserted"], r["updated"]) for r in load.metrics.collect()}
    assert metrics[(1, "departments")] == (1, 1)
    assert metrics[(2, "departments")] == (0, 1)
    renames = sorted((r["seq"], r["id"], r["old_name"], r["new_name"]) for r in load.rename_log.collect())
    assert renames == [(1, 2, "Legal", "Compliance"), (2, 5, "Finance", "Treasury")]


def test_refusals(spark):
    load = _load(
        spark,
        [
            "5,Sales",  # name already held by id 1
            "1,Legal\n2,Sales",  # swap: allowed, only the final state counts
            "x,Finance",  # invalid id
            "6,Sales ",  # differs by a trailing space: a different name
            "7,Legal",  # id 1 holds Legal after the swap
        ],
        extra=[{"file_departments": "8,Ops", "file_jobs": JOBS}],
    )
    assert _decisions(load) == [
        (1, "refused", "duplicate_name"),
        (2, "applied", None),
        (3, "refused", "bad_dimension_id"),
        (4, "applied", None),
        (5, "refused", "duplicate_name"),
        (6, "refused", "missing_file"),
    ]
    assert _departments(load) == [(1, "Legal"), (2, "Sales"), (3, "Support"), (4, "Training"), (6, "Sales ")]


def test_refusal_frees_a_later_upload(spark):
    # Upload 1 would give id 3 the name Sales and is refused; upload 2 then
    # clashes with the unchanged id 3 unless it renames id 3 as well.
    load = _load(spark, ["3,Sales", "5,Support"])
    assert _decisions(load) == [(1, "refused", "duplicate_name"), (2, "refused", "duplicate_name")]
    load = _load(spark, ["3,Sales", "3,Ops\n5,Support"])
    assert _decisions(load) == [(1, "refused", "duplicate_name"), (2, "applied", None)]


def test_independent_refusals_settle_together(spark):
    load = _load(spark, [f"{id_},{name}" for id_ in range(10, 16) for name in ("Sales", f"Office {id_}")])
    assert [d[1] for d in _decisions(load)] == ["refused", "applied"] * 6
    assert load.uploads.rounds <= 3


def test_resumed_load_keeps_its_decisions(spark, tmp_path):
    # The second upload arrives after the first run has decided and stopped.
    folder = str(tmp_path / "run")
    first = _load(spark, ["5,Finance"], output_dir=folder)
    assert _decisions(first) == [(1, "applied", None)]
    resumed = _load(spark, ["5,Finance", "6,Treasury"], output_dir=folder)
    assert _decisions(resumed) == [(1, "applied", None)]
    assert _departments(resumed) == [*BASE_DEPARTMENTS, (5, "Finance")]


def test_bad_files(spark):
    # Too wide, empty, and not UTF-8 (made-up bytes).
    load = _load(spark, ["1,Sales,extra", "", b"1,\xff\xfe"])
    assert [d[2] for d in _decisions(load)] == ["bad_file", "bad_file", "bad_file"]
    status = {r["file_id"]: r["status"] for r in load.feeds.status.collect()}
    assert [status[1], status[4], status[7]] == ["too_wide", "empty", "undecodable"]


def test_merge_operators(spark):
    target = spark.createDataFrame(BASE_DEPARTMENTS, "id bigint, department string")
    batch = spark.createDataFrame([(2, "Compliance"), (5, "Finance")], "id bigint, department string")
    merged = merge.upsert(target, batch, "id")
    assert sorted(map(tuple, merged.collect())) == [
        (1, "Sales"), (2, "Compliance"), (3, "Support"), (4, "Training"), (5, "Finance")
    ]
    assert sorted(map(tuple, merge.upsert(merged, batch, "id").collect())) == sorted(map(tuple, merged.collect()))
    empty = spark.createDataFrame([], "id bigint, department string")
    assert sorted(map(tuple, merge.upsert(target, empty, "id").collect())) == sorted(BASE_DEPARTMENTS)
    ordered = spark.createDataFrame([(5, "Finance", 1), (5, "Treasury", 2)], "id bigint, department string, o int")
    assert [tuple(r) for r in merge.latest_by_key(ordered, "id", "o").collect()] == [(5, "Treasury")]
    new = spark.createDataFrame([(5, "Finance"), (6, "Ops")], "id bigint, department string")
    for fits in (new, empty):
        merge.require_new_keys(target, fits, "id")
    for clashes in (batch, new.unionByName(new)):
        with pytest.raises(merge.KeyConflict):
            merge.require_new_keys(target, clashes, "id")
