"""Report and check jobs against their SQL oracles, run in DuckDB."""

import math
import os

import duckdb
import pytest

from talentflow.plans import report_jobs, report_sql

CASES = {
    "quarterly_hires": (report_jobs.quarterly_hires_job, report_sql.QUARTERLY_HIRES_SQL, True),
    "quarterly_hires_pivot": (report_jobs.quarterly_hires_pivot_job, report_sql.QUARTERLY_HIRES_SQL, True),
    "quarterly_hires_all_years": (report_jobs.quarterly_hires_all_years_job, report_sql.QUARTERLY_HIRES_ALL_YEARS_SQL, True),
    "quarterly_hires_by_department": (
        report_jobs.quarterly_hires_by_department_job, report_sql.QUARTERLY_HIRES_BY_DEPARTMENT_SQL, True,
    ),
    "monthly_hires_by_department": (
        report_jobs.monthly_hires_by_department_job, report_sql.MONTHLY_HIRES_BY_DEPARTMENT_SQL, False,
    ),
    "hires_per_department_year": (
        report_jobs.hires_per_department_year_job, report_sql.HIRES_PER_DEPARTMENT_YEAR_SQL, False,
    ),
    "hires_per_job_year": (report_jobs.hires_per_job_year_job, report_sql.HIRES_PER_JOB_YEAR_SQL, False),
    "departments_above_average": (
        report_jobs.departments_above_average_job, report_sql.DEPARTMENTS_ABOVE_AVERAGE_SQL, True,
    ),
    "departments_above_average_known_jobs": (
        report_jobs.departments_above_average_known_jobs_job,
        report_sql.DEPARTMENTS_ABOVE_AVERAGE_KNOWN_JOBS_SQL,
        True,
    ),
    "departments_above_average_all_years": (
        report_jobs.departments_above_average_all_years_job,
        report_sql.DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS_SQL,
        True,
    ),
    "above_average_disagreement": (
        report_jobs.above_average_disagreement_job, report_sql.ABOVE_AVERAGE_DISAGREEMENT_SQL, False,
    ),
    "jobs_above_average": (report_jobs.jobs_above_average_job, report_sql.JOBS_ABOVE_AVERAGE_SQL, True),
    "check_not_null": (report_jobs.check_not_null_job, report_sql.CHECK_NOT_NULL_SQL, False),
    "orphan_hires": (report_jobs.orphan_hires_job, report_sql.ORPHAN_HIRES_SQL, False),
    "orphan_hires_per_year": (report_jobs.orphan_hires_per_year_job, report_sql.ORPHAN_HIRES_PER_YEAR_SQL, True),
    "overlong_names": (report_jobs.overlong_names_job, report_sql.OVERLONG_NAMES_SQL, False),
    "table_inventory": (report_jobs.table_inventory_job, report_sql.TABLE_INVENTORY_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("departments", "jobs", "hired_employees"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(rows):
    return [tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r) for r in rows]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql, ordered = CASES[name]
    got = _norm(map(tuple, job(spark, folder).collect()))
    want = _norm(con.sql(sql).fetchall())
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_text_report_file(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "quarterly")
    lines = report_jobs.quarterly_hires_text_job(spark, folder, output_dir=out).collect()
    part = next(f for f in sorted(os.listdir(out)) if f.startswith("part-"))
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        written = fh.read().split("\n")
    assert written[: len(lines)] == [r["line"] for r in lines]
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))


def test_json_report_folder(spark, data_dir, tmp_path):
    import json

    folder = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "above_average")
    objects = report_jobs.above_average_json_job(spark, folder, output_dir=out).collect()
    part = next(f for f in sorted(os.listdir(out)) if f.startswith("part-"))
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        written = [json.loads(line) for line in fh if line.strip()]
    assert written == [json.loads(r["json"]) for r in objects]
    assert [r["seq"] for r in objects] == list(range(1, len(objects) + 1))
    assert all(set(o) == {"id", "department", "hired"} for o in written)
