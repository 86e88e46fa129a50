"""Split raw feed lines into CSV records.

Input is one row per physical line of each received file (``file_id``,
``line_no``, ``raw`` bytes).  A file's content is its distinct lines in
``line_no`` order, each without one final CR, line 1 without a leading
byte-order mark, joined by line feeds.  Records follow RFC 4180: comma
separated; a field that starts with a double quote runs to its closing quote,
a doubled quote inside stands for one quote, and it may span lines; after the
closing quote, text up to the next comma is kept.  Lines that are empty
outside quotes are skipped.  Files with bytes that are not valid UTF-8 give no
records.

Whether a line starts inside a quoted field depends on every earlier line of
its file.  Each line is classified, with regular expressions evaluated in the
JVM, by the quote state it leaves for each possible entry state; the entry
states are then a chunked ordered scan (:mod:`talentflow.operators.prefix`),
so no file is ever gathered into one task.  Only records that really span
lines are grouped to join their lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.operators import prefix

# Regular-expression building blocks for one CSV field.
_QUOTED_BODY = r'(?:[^"]|"")*+'
_CLOSED_FIELD = rf'"{_QUOTED_BODY}"[^,]*+'
_PLAIN_FIELD = r'(?:[^,"][^,]*+)?(?=,|\z)'
_FIELD = rf"(?:{_CLOSED_FIELD}|{_PLAIN_FIELD})"
_OPEN_TAIL = rf'"{_QUOTED_BODY}'

# A line entered outside quotes ends inside one.
_ENDS_OPEN_FROM_OUTSIDE = rf"\A(?:{_FIELD},)*+{_OPEN_TAIL}\z"
# A line entered inside quotes never leaves them ...
_STAYS_OPEN = rf"\A{_QUOTED_BODY}\z"
# ... or closes them and opens a new quoted field before its end.
_REOPENS = rf'\A{_QUOTED_BODY}"[^,]*+(?:,{_FIELD})*+,{_OPEN_TAIL}\z'

# One field of a complete record, after a leading comma.
_RECORD_FIELD = rf'(?s),({_CLOSED_FIELD}|{_OPEN_TAIL}\z|[^,"][^,]*+|)'
_UNQUOTE_BODY = rf'(?s)\A"({_QUOTED_BODY})'
_UNQUOTE_TAIL = rf'(?s)\A"{_QUOTED_BODY}"(.*)\z'


def distinct_lines(feed_lines: DataFrame, chunk_size: int = prefix.DEFAULT_CHUNK) -> DataFrame:
    """One row per (file_id, line_no), with its chunk for the ordered scans.

    Copies of a line are identical, so the first of each run of equal line
    numbers is kept.  The check is a ``lag`` over the same (file, chunk)
    partitioning and line order that the later scans use, so the lines are
    shuffled and sorted once for all of them.
    """
    chunked = prefix.with_chunk(feed_lines.select("file_id", "line_no", "raw"), "line_no", chunk_size)
    w = Window.partitionBy("file_id", prefix.CHUNK).orderBy("line_no")
    previous = F.lag("line_no").over(w)
    return (
        chunked.withColumn("_previous", previous)
        .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("line_no")))
        .drop("_previous")
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid`` (UTF-8) and ``text`` (CR and byte-order mark removed)."""
    text = F.col("raw").cast("string")
    text = F.regexp_replace(text, r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, r"\A\x{FEFF}", "")).otherwise(text)
    return lines.select(
        "file_id",
        prefix.CHUNK,
        "line_no",
        F.is_valid_utf8(F.col("raw").cast("string")).alias("valid"),
        text.alias("text"),
    )


def file_decodable(lines: DataFrame) -> DataFrame:
    """``(file_id, decodable)``: true when every line of the file is valid UTF-8."""
    return lines.groupBy("file_id").agg(F.bool_and("valid").alias("decodable"))


def _classified(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    # A line without a double quote cannot change the quote state, so the
    # patterns only run on the few lines that hold one.
    quoted = F.instr(text, '"') > 0
    return lines.withColumns(
        {
            "_from_out": F.when(quoted, text.rlike(_ENDS_OPEN_FROM_OUTSIDE)).otherwise(F.lit(False)),
            "_from_in": F.when(quoted, text.rlike(_STAYS_OPEN) | text.rlike(_REOPENS)).otherwise(
                F.lit(True)
            ),
            "_blank": text == F.lit(""),
        }
    )


_SCAN_ARGS = (["file_id"], "line_no", "_from_out", "_from_in", "_blank")


def quote_states(lines: DataFrame) -> DataFrame:
    """Add ``entry_state`` (line starts inside a quoted field), ``exit_state`` and ``record_no``."""
    states = prefix.line_scan(_classified(lines), *_SCAN_ARGS)
    return states.drop("_from_out", "_from_in")


def split_fields(record_text):
    """The unquoted field texts of one complete CSV record, as ``array<string>``.

    Records without a double quote are split on commas directly; only quoted
    records go through the field pattern.
    """
    return F.when(
        F.instr(record_text, '"') > 0, _split_quoted(record_text)
    ).otherwise(F.split(record_text, ",", -1))


def _split_quoted(record_text):
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), record_text), F.lit(_RECORD_FIELD), 1)

    def unquote(f):
        body = F.replace(F.regexp_extract(f, _UNQUOTE_BODY, 1), F.lit('""'), F.lit('"'))
        tail = F.regexp_extract(f, _UNQUOTE_TAIL, 1)
        return F.when(F.startswith(f, F.lit('"')), F.concat(body, tail)).otherwise(f)

    return F.transform(raw_fields, unquote)


def _assemble(states: DataFrame, bad: DataFrame) -> DataFrame:
    starts = ~F.col("entry_state") & ~F.col("_blank")
    kept = states.where(starts | F.col("entry_state"))
    one_line = starts & ~F.col("exit_state")
    single = kept.where(one_line).select("file_id", "line_no", "record_no", F.col("text").alias("record"))
    multi = (
        kept.where(~one_line)
        .groupBy("file_id", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
        )
        .select(
            "file_id",
            "line_no",
            "record_no",
            F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
        )
    )
    records = single.unionByName(multi).join(bad, "file_id", "left_anti")
    fields = split_fields(F.col("record"))
    return records.select(
        "file_id",
        "line_no",
        "record_no",
        fields.alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def _scanned(feed_lines: DataFrame, chunk_size: int) -> DataFrame:
    return quote_states(decoded_lines(distinct_lines(feed_lines, chunk_size)))


def _undecodable(states: DataFrame) -> DataFrame:
    return file_decodable(states).where(~F.col("decodable")).select("file_id")


def feed_records(feed_lines: DataFrame, chunk_size: int = prefix.DEFAULT_CHUNK) -> DataFrame:
    """Records of every decodable file.

    Columns ``file_id, line_no`` (first physical line), ``record_no`` (1-based
    within the file), ``fields`` and ``n_fields``.  Lines of files that turn
    out not to be UTF-8 are scanned like the rest and their records dropped
    at the end against the (small) set of such files, so the scan keeps the
    (file, chunk) partitioning of the lines throughout.  Single-line records
    need no grouping; only records that span lines are grouped to join them.
    """
    states = _scanned(feed_lines, chunk_size)
    return _assemble(states, _undecodable(states))


def write_records(
    feed_lines: DataFrame, path: str, chunk_size: int = prefix.DEFAULT_CHUNK, undecodable_path: str | None = None
) -> DataFrame:
    """Write :func:`feed_records` as a Parquet table at ``path`` and read it back.

    The per-chunk pass of the line scan feeds several branches (chunk
    summaries, single-line and multi-line records), so it is persisted while
    the records are written, then released.  The written table cuts the lineage: later jobs
    and retries after a lost executor start from the records, and they read
    only the columns they need.  With ``undecodable_path``, the ids of the
    files that are not UTF-8 are written there too.
    """
    lines = _classified(decoded_lines(distinct_lines(feed_lines, chunk_size)))
    local = prefix.line_scan_local(lines, *_SCAN_ARGS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        states = prefix.line_scan_finish(local, lines.columns, ["file_id"], "line_no")
        bad = _undecodable(states)
        if undecodable_path is not None:
            bad.write.mode("errorifexists").parquet(undecodable_path)
            bad = feed_lines.sparkSession.read.parquet(undecodable_path)
        _assemble(states, bad).write.mode("errorifexists").parquet(path)
    finally:
        local.unpersist()
    return feed_lines.sparkSession.read.parquet(path)
