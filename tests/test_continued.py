"""Published versions and loads that continue each other, on invented uploads."""

import datetime as dt
import os

import pytest

from helpers import stored_tables, upload_tables
from talentflow.__main__ import main
from talentflow.operators import merge, reports
from talentflow.plans.continued import ContinuedLoad, load_csv_files, load_new_uploads_job
from talentflow.plans.load import Load
from talentflow.sources.tables import published_tables, read_stored, read_table
from talentflow.sources.versions import StaleVersion

MOMENT = dt.datetime(2021, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_append_adds_files_and_leaves_the_others(spark, tmp_path):
    tables = published_tables(spark, str(tmp_path))
    schema = tables.schemas["hired_employees"]
    hires = lambda *ids: spark.createDataFrame([(i, "x", MOMENT, 1, None) for i in ids], schema)
    first = tables.publish(0, replaced={"hired_employees": hires(1, 2)})
    before = _files(tmp_path)
    second = tables.publish(first, appended={"hired_employees": hires(3)})
    assert before.items() <= _files(tmp_path).items()
    assert [r[0] for r in _rows(tables.table("hired_employees"))] == [1, 2, 3]
    assert [r[0] for r in _rows(tables.table("hired_employees", first))] == [1, 2]
    before = _files(tmp_path)
    for clash in (hires(3, 4), hires(5, 5)):
        with pytest.raises(merge.KeyConflict):
            tables.publish(second, appended={"hired_employees": clash})
    with pytest.raises(StaleVersion):
        tables.publish(first, appended={"hired_employees": hires(6)})
    assert _files(tmp_path) == before


def test_changes_are_layered_and_folded(spark, tmp_path):
    tables = published_tables(spark, str(tmp_path))
    row = lambda i, name: spark.createDataFrame([(i, name)], tables.schemas["jobs"])
    version = tables.publish(0, replaced={"jobs": row(1, "a")})
    expected = {1: "a"}
    for k in range(11):
        expected[k % 3] = f"name {k}"
        version = tables.publish(version, changed={"jobs": row(k % 3, f"name {k}")})
        assert dict(_rows(tables.table("jobs"))) == expected
    assert len(tables.folders(version)["jobs"]) < 6


def test_refused_uploads_stay_refused(spark, tmp_path):
    hire = "10,Ana,2021-01-01T00:00:00Z,2,1"
    uploads = [
        # Names id 2 like id 1 and is refused; only the next upload would make room for it.
        {"file_departments": "2,Sales", "file_jobs": "1,Analyst", "file_hired_employees": hire},
        {
            "file_departments": "1,Legal",
            "file_jobs": "1,Analyst",
            "file_hired_employees": "11,Bo,2021-02-01T00:00:00Z,1,1",
        },
    ]
    files, lines = upload_tables(spark, uploads)
    departments, jobs, hires = stored_tables(spark, departments=[(1, "Sales")])
    continued = ContinuedLoad(spark, str(tmp_path))
    continued.start(departments=departments, jobs=jobs, hired_employees=hires)
    version = continued.apply(files, lines)
    assert continued.apply(files, lines) == version
    assert _rows(continued.tables.table("departments")) == [(1, "Legal")]
    assert [r[0] for r in _rows(continued.tables.table("hired_employees"))] == [11]
    report = reports.quarterly_hires(*read_stored(spark, str(tmp_path)))
    assert _rows(report) == [("Legal", "Analyst", 1, 0, 0, 0)]


def test_two_loads_equal_one(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    changes = {r.id: r for r in load_new_uploads_job(spark, folder, str(tmp_path)).collect()}
    load, tables = Load.read(spark, folder), published_tables(spark, str(tmp_path))
    load.run()
    final = {r.id: r for r in load.hires_table.collect()}
    assert _rows(tables.table("departments")) == _rows(load.departments_table)
    assert _rows(tables.table("jobs")) == _rows(load.jobs_table)
    assert {r.id: r for r in tables.table("hired_employees").collect()} == final
    between = {r.id: r for r in tables.table("hired_employees", tables.latest - 1).collect()}
    expected = {i: "update" if i in between else "insert" for i, r in final.items() if between.get(i) != r}
    assert {i: r.change for i, r in changes.items()} == expected
    assert all(tuple(r)[2:] == tuple(final[i])[1:] for i, r in changes.items())
    # A third run finds nothing new.
    latest = tables.latest
    assert load_new_uploads_job(spark, folder, str(tmp_path)).count() == 0
    assert tables.latest == latest


def test_csv_files_from_the_command_line(spark, tmp_path, capsys):
    (tmp_path / "d.csv").write_bytes(b"1,Sales\n2,Legal\n")
    (tmp_path / "j.csv").write_bytes(b'1,Analyst\n2,"Editor, Senior"\n')
    parts = tmp_path / "hires one+two"
    parts.mkdir()
    (parts / "a.csv").write_bytes(b'1,Ana,2021-01-01T00:00:00Z,1,1\n2,"Bo\nB",2021-05-01T00:00:00Z,2,2\n')
    (parts / "b.csv").write_bytes(b"3,Cy,bad,1,1\n1,Ann,2021-01-01T00:00:00Z,1,1\n")
    root = str(tmp_path / "tables")
    feeds = ["--departments", str(tmp_path / "d.csv"), "--jobs", str(tmp_path / "j.csv"), "--hires", str(parts)]
    for _ in range(2):
        assert main(["load_csv_files", root, *feeds]) == 0
        assert [r[:2] for r in _rows(read_table(spark, root, "hired_employees"))] == [(1, "Ann"), (2, "Bo\nB")]
    assert main(["quarterly_hires", root, "--output", str(tmp_path / "report")]) == 0
    assert _rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("Legal", "Editor, Senior", 0, 1, 0, 0),
        ("Sales", "Analyst", 1, 0, 0, 0),
    ]


def test_refused_csv_files_leave_empty_tables(spark, tmp_path):
    for name, text in (("d", "1,Sales\n2,Sales\n"), ("j", "1,Analyst\n"), ("h", "1,Ana,2021-01-01T00:00:00Z,1,1\n")):
        (tmp_path / f"{name}.csv").write_text(text)
    paths = [str(tmp_path / f"{name}.csv") for name in "djh"]
    assert load_csv_files(spark, str(tmp_path / "tables"), *paths).count() == 0
