"""The upload stream, fed in pieces and restarted, ends where the batch load ends."""

import os

import pyarrow.parquet as pq
import pytest

from talentflow.plans import feed_jobs
from talentflow.plans.load import Load
from talentflow.streaming.uploads import UploadStream


def _split(table, column, parts):
    values = sorted(set(table.column(column).to_pylist()))
    size = max(1, len(values) // parts + 1)
    groups = [set(values[i : i + size]) for i in range(0, len(values), size)]
    for g in groups:
        mask = [v in g for v in table.column(column).to_pylist()]
        yield table.filter(mask)


@pytest.mark.parametrize("compact_every", [None, 2])
def test_stream_in_pieces_with_restart(spark, data_dir, tmp_path, compact_every):
    source = os.path.join(data_dir, "sf0.001")
    files = pq.read_table(os.path.join(source, "feed_files.parquet"))
    lines = pq.read_table(os.path.join(source, "feed_lines.parquet"))
    files_dir, lines_dir = tmp_path / "files", tmp_path / "lines"
    files_dir.mkdir()
    lines_dir.mkdir()
    file_parts = list(_split(files, "upload_id", 2))
    line_parts = list(_split(lines, "file_id", 3))
    # Lines of later files arrive before their file rows, and a copy of one
    # piece of lines is delivered again.
    pq.write_table(line_parts[0], lines_dir / "a.parquet")
    pq.write_table(line_parts[1], lines_dir / "b.parquet")
    pq.write_table(file_parts[0], files_dir / "a.parquet")
    root = str(tmp_path / "stream")
    options = {"max_files_per_trigger": 1, "compact_every": compact_every}
    stream = UploadStream(spark, str(files_dir), str(lines_dir), source, root, **options)
    stream.run()
    pq.write_table(line_parts[2], lines_dir / "c.parquet")
    pq.write_table(line_parts[1], lines_dir / "d.parquet")
    pq.write_table(file_parts[1], files_dir / "b.parquet")
    restarted = UploadStream(spark, str(files_dir), str(lines_dir), source, root, **options)
    restarted.run()

    batch = Load.read(spark, source)
    assert sorted(map(tuple, restarted.hires_table().collect())) == sorted(map(tuple, batch.hires_table.collect()))
    assert sorted(map(tuple, restarted.departments_table().collect())) == sorted(
        map(tuple, batch.departments_table.collect())
    )
    assert sorted(map(tuple, restarted.quarantine().collect())) == sorted(
        map(tuple, feed_jobs.hire_rejects_job(spark, source).collect())
    )
    if compact_every:
        assert any("compact-" in p for p in restarted._live_paths(os.path.join(root, "staged", "status")))
    else:
        # Files that are delivered again do not write their rejects again.
        log = spark.read.parquet(*restarted._live_paths(os.path.join(root, "staged", "quarantine")))
        assert log.count() == restarted.quarantine().count() + 2 * log.where("change < 0").count()
    # Running again with nothing new changes nothing.
    before = sorted(map(tuple, restarted.quarantine().collect()))
    UploadStream(spark, str(files_dir), str(lines_dir), source, root).run()
    assert sorted(map(tuple, restarted.quarantine().collect())) == before


def test_file_rows_before_any_of_their_lines(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    files = pq.read_table(os.path.join(source, "feed_files.parquet"))
    lines = pq.read_table(os.path.join(source, "feed_lines.parquet"))
    files_dir, lines_dir = tmp_path / "files", tmp_path / "lines"
    files_dir.mkdir()
    lines_dir.mkdir()
    one = lines["file_id"][0].as_py()
    of_one = [i == one for i in lines["file_id"].to_pylist()]
    pq.write_table(lines.filter(of_one), lines_dir / "a.parquet")
    pq.write_table(files, files_dir / "a.parquet")
    args = spark, str(files_dir), str(lines_dir), source, str(tmp_path / "stream")
    UploadStream(*args).run()
    pq.write_table(lines.filter([not x for x in of_one]), lines_dir / "b.parquet")
    stream = UploadStream(*args)
    stream.run()
    assert sorted(map(tuple, stream.quarantine().collect())) == sorted(
        map(tuple, feed_jobs.hire_rejects_job(spark, source).collect())
    )
