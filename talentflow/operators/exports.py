"""Report renderings: fixed-width text lines and JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.formatting import pad_right
from talentflow.functions.parsing import format_timestamp
from talentflow.operators.prefix import dense_sequence
from talentflow.operators.reports import numbered

QUARTERLY_WIDTHS = (25, 30, 5, 5, 5, 5)
ABOVE_AVERAGE_WIDTHS = (5, 25, 5)


def _fixed_width(values: list[Column], widths: tuple[int, ...]) -> Column:
    return F.concat_ws(" ", *[pad_right(v, w) for v, w in zip(values, widths)])


def _with_preamble(spark: SparkSession, preamble: list[str], body: DataFrame) -> DataFrame:
    """Fixed lines first, then the numbered body lines after them."""
    head = spark.createDataFrame(
        [(i + 1, text) for i, text in enumerate(preamble)], "line_no bigint, line string"
    )
    offset = len(preamble)
    return head.unionByName(
        body.select((F.col("line_no") + F.lit(offset)).alias("line_no"), "line")
    ).orderBy("line_no")


def quarterly_text(report: DataFrame, year: int) -> DataFrame:
    """Render the quarterly report as fixed-width lines ``(line_no, line)``.

    Line 1 is the title, line 2 the header, then one line per report row in
    report order.  Fields are left-aligned in 25/30/5/5/5/5 characters, never
    cut, joined by one space.
    """
    spark = report.sparkSession
    cols = ["department", "job", "Q1", "Q2", "Q3", "Q4"]
    header = ("Department", "Job", "Q1", "Q2", "Q3", "Q4")
    header_line = " ".join(h.ljust(w) for h, w in zip(header, QUARTERLY_WIDTHS))
    body = numbered(report, [F.col("department"), F.col("job")], "line_no").select(
        "line_no", _fixed_width([F.col(c) for c in cols], QUARTERLY_WIDTHS).alias("line")
    )
    title = f"=== Quarterly Hires in {year} (by department/job) ==="
    return _with_preamble(spark, [title, header_line], body)


def above_average_text(report: DataFrame, year: int) -> DataFrame:
    """Render the above-average report as fixed-width lines ``(line_no, line)``.

    Line 1 is empty, line 2 the title, line 3 the header, then one line per
    row in report order (hired descending, then id), fields 5/25/5 wide.
    """
    spark = report.sparkSession
    header_line = " ".join(h.ljust(w) for h, w in zip(("ID", "Department", "Hired"), ABOVE_AVERAGE_WIDTHS))
    body = numbered(report, [F.desc("hired"), F.col("id")], "line_no").select(
        "line_no",
        _fixed_width([F.col("id"), F.col("department"), F.col("hired")], ABOVE_AVERAGE_WIDTHS).alias(
            "line"
        ),
    )
    title = f"=== Departments Above Average in {year} ==="
    return _with_preamble(spark, ["", title, header_line], body)


def as_json_objects(report: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """One JSON object per report row: ``(seq, json)`` with ``seq`` from 1."""
    return (
        numbered(report, order, "seq")
        .select("seq", F.to_json(F.struct(*[F.col(c) for c in columns])).alias("json"))
        .orderBy("seq")
    )


def quarterly_json(report: DataFrame) -> DataFrame:
    return as_json_objects(
        report,
        [F.col("department"), F.col("job")],
        ["department", "job", "Q1", "Q2", "Q3", "Q4"],
    )


def above_average_json(report: DataFrame) -> DataFrame:
    return as_json_objects(report, [F.desc("hired"), F.col("id")], ["id", "department", "hired"])


def insert_requests(hires: DataFrame, departments: DataFrame, jobs: DataFrame, size: int = 1000) -> DataFrame:
    """``request_no, table_name, row_count, body``: the stored tables as requests of up to ``size`` rows.

    Departments come first, then jobs, then hires, each by id; a request holds rows of
    one table.  ``body`` is a JSON array with the columns of the table's upload feed.
    """
    time = F.concat(F.replace(format_timestamp(F.col("hire_datetime")), F.lit(" "), F.lit("T")), F.lit("Z"))
    feeds = {
        "departments": departments.select("id", "department"),
        "jobs": jobs.select("id", "job"),
        "hired_employees": hires.select("id", "name", time.alias("datetime"), "department_id", "job_id"),
    }
    requests, before = None, 0
    for name, rows in feeds.items():
        placed = dense_sequence(rows, ["id"], "n").withColumn("own_no", F.ceil(F.col("n") / size))
        # A request gathers at most ``size`` rows.
        body = F.array_sort(F.collect_list(F.struct(*rows.columns)))
        own = placed.groupBy("own_no").agg(
            F.count(F.lit(1)).alias("row_count"), F.to_json(body, {"ignoreNullFields": "false"}).alias("body")
        )
        number = (F.col("own_no") + before).alias("request_no")
        own = own.select(number, F.lit(name).alias("table_name"), "row_count", "body")
        requests = own if requests is None else requests.unionByName(own)
        before += -(-rows.count() // size)
    return requests
