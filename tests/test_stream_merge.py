"""The stream merges only the hires that a micro-batch can change, and still equals the batch load."""

import datetime as dt
import random

import pyarrow.parquet as pq

from helpers import stored_tables, upload_tables
from talentflow.plans.feeds import Feeds
from talentflow.plans.load import Load
from talentflow.schemas import DEPARTMENTS_FEED, HIRES_FEED, JOBS_FEED
from talentflow.streaming import winners
from talentflow.streaming.uploads import UploadStream


def _upload(hires: str, departments: str = "1,Sales") -> dict[str, str]:
    return {DEPARTMENTS_FEED.form_field: departments, JOBS_FEED.form_field: "1,Clerk", HIRES_FEED.form_field: hires}


def _hire(hire_id: int, name: str) -> str:
    return f"{hire_id},{name},2021-03-04T05:06:07Z,1,1"


# Made-up feeds.  Files 1 to 3 belong to upload 1, and so on.
UPLOADS = [
    _upload("\n".join([_hire(1, "first"), _hire(2, "first"), _hire(3, "first")])),
    _upload("\n".join([_hire(2, "second"), _hire(4, "second"), _hire(7, "second")])),
    _upload("\n".join([_hire(2, "third"), _hire(5, "third")]), departments="2,Legal"),
    _upload("\n".join([_hire(3, "fourth"), _hire(6, "fourth")]), departments="3,Legal"),
]


class Pieces:
    """A stream that is fed piece by piece and compared with a load of all that has arrived."""

    def __init__(self, spark, folder, **options):
        self.spark, self.folder, self.options = spark, folder, options
        self.files, self.lines = upload_tables(spark, UPLOADS)
        hires = [(i, "stored", dt.datetime(2020, 1, 1), 1, 1) for i in (1, 7, 8, 9)]
        self.stored = stored_tables(spark, [(1, "Sales")], [(1, "Clerk")], hires)
        for name, table in zip(("departments", "jobs", "hired_employees"), self.stored, strict=True):
            table.coalesce(1).write.parquet(str(folder / "tables" / f"{name}.parquet"))
        self.arrived_files, self.arrived_lines = self.files.limit(0), self.lines.limit(0)
        for kind in ("files", "lines"):
            (folder / kind).mkdir()
        self.number = 0

    def feed(self, files, lines) -> UploadStream:
        """Let the rows arrive that two conditions choose, run the stream anew and compare its tables."""
        self.number += 1
        files, lines = self.files.where(files), self.lines.where(lines)
        for kind, rows in (("files", files), ("lines", lines)):
            pq.write_table(rows.toArrow(), self.folder / kind / f"{self.number}.parquet")
        self.arrived_files, self.arrived_lines = self.arrived_files.union(files), self.arrived_lines.union(lines)
        paths = [str(self.folder / kind) for kind in ("files", "lines", "tables", "stream")]
        stream = UploadStream(self.spark, *paths, **self.options)
        stream.run()
        whole = Load(self.spark, Feeds(self.spark, self.arrived_files, self.arrived_lines), *self.stored)
        for ours, theirs in (
            (stream.hires_table(), whole.hires_table),
            (stream.departments_table(), whole.departments_table),
        ):
            assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))
        return stream


def test_late_changed_and_refused_uploads(spark, tmp_path):
    pieces = Pieces(spark, tmp_path, compact_every=1, report_year=None)
    # Of upload 2 a line is still missing.
    pieces.feed("upload_id <> 3", "file_id < 6 or file_id = 6 and line_no < 3 or file_id > 9")
    # Upload 3 arrives late and takes the name Legal first, so upload 4 is refused after all.
    stream = pieces.feed("upload_id = 3", "file_id between 7 and 9 or file_id = 6 and line_no = 3")
    assert {r["id"]: r["name"] for r in stream.hires_table().collect()} == {
        1: "first", 2: "third", 3: "first", 4: "second", 5: "third", 7: "second", 8: "stored", 9: "stored"
    }
    assert {r["upload_id"] for r in stream.metrics().collect()} == {1, 2, 3}


def test_winners_equal_a_full_decision(spark):
    """Random uploads that come, go and move; each step is compared with deciding every id anew."""
    rng = random.Random(5)
    schema = "upload_id bigint, record_no bigint, id bigint, name string, reject_reason string"
    kept: dict[int, tuple] = {}
    held: dict[int, list[int]] = {}
    before: dict[int, tuple] = {}
    for step in range(4):
        touched = rng.sample(range(8), 2)
        held |= {u: [rng.randrange(12) for _ in range(rng.randrange(5))] for u in touched}
        now = {u: before.get(u, (u, True)) for u in held}
        now[rng.choice(list(now))] = (rng.randrange(8), rng.random() < 0.5)
        order = {u: n for n, u in enumerate(sorted(now, key=lambda u: (now[u][0], u)), 1)}
        rows = [
            (u, n, i, f"{u}-{n}", "bad" if (n + i) % 7 == 6 else None) for u, ids in held.items() for n, i in enumerate(ids)
        ]
        records = spark.createDataFrame(rows, schema).selectExpr(
            "*", "timestamp_ntz'2021-01-01 00:00:00' AS hire_datetime", "1L AS department_id", "1L AS job_id"
        )
        outcome = lambda of: spark.createDataFrame(
            [(u, at, "applied" if good else "refused") for u, (at, good) in of.items()],
            "upload_id bigint, upload_at bigint, status string",
        )
        changed = winners.changed_uploads(
            outcome(now), outcome(before), spark.createDataFrame([(u,) for u in touched], "upload_id bigint")
        )
        applied = spark.createDataFrame([(u, order[u]) for u in now if now[u][1]], "upload_id bigint, seq bigint")
        state = spark.createDataFrame([(i, u, name, None, 1, 1, step) for i, (u, name) in kept.items()], winners.WINNERS)
        found = winners.changed_winners(records, records, applied, changed, state).collect()
        assert len({r["id"] for r in found}) == len(found)
        kept |= {r["id"]: (r["upload_id"], r["name"]) for r in found}
        best = {}
        for u, n, i, name, reason in rows:
            if now[u][1] and reason is None:
                best[i] = max(best.get(i, (0,)), (order[u], n, u, name))
        assert {i: w for i, w in kept.items() if w[0] is not None} == {i: b[2:] for i, b in best.items()}
        before = now
