"""Ordered scans over very long sequences, split so no single task holds one.

A file's lines must be scanned in order (quote state, record numbers), but a
single file may hold a large share of all lines.  A window partitioned by file
alone would put such a file in one task.  Instead every sequence is cut into
fixed-size chunks of its order column: each chunk is scanned by its own window
partition, each chunk is summarised to one row, the short sequence of chunk
summaries is scanned per file, and the chunk offsets are joined back.  Work per
task is bounded by the chunk size whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 18

CHUNK = "_chunk"


def with_chunk(df: DataFrame, order_col: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add the chunk number of each row: ``order_col // chunk_size``."""
    return df.withColumn(CHUNK, F.floor(F.col(order_col) / F.lit(chunk_size)).cast("bigint"))


def _xor(a: Column, b: Column) -> Column:
    return a != b


def _compose(
    df: DataFrame,
    part: list[str],
    order: str,
    toggle: Column,
    is_const: Column,
    const_value: Column,
    start: Column,
    prefix: str,
) -> DataFrame:
    """Entry state of every row when each row maps the state through a function.

    The state is a boolean and each row applies one of four functions:
    identity, toggle (``toggle``), or a constant (``is_const`` with
    ``const_value``).  The state entering a row is the last constant before it,
    flipped once per toggle since then, or ``start`` flipped once per toggle
    from the partition start.  Written as running aggregates, so it is two
    window passes over one sort.
    """
    w_incl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    p_incl = f"{prefix}_p"
    key = f"{prefix}_k"
    out = df.withColumn(p_incl, (F.sum(toggle.cast("int")).over(w_incl) % 2) == 1)
    # Constant rows fix the state; record it relative to the toggle parity so
    # later rows can recover it by one more parity flip.
    out = out.withColumn(
        key,
        F.when(is_const, F.struct(F.col(order).alias("pos"), _xor(const_value, F.col(p_incl)).alias("k"))),
    )
    last_key = F.max(F.col(key)).over(w_excl)["k"]
    p_excl = _xor(F.col(p_incl), toggle)
    entry = F.when(last_key.isNotNull(), _xor(last_key, p_excl)).otherwise(_xor(start, p_excl))
    return out.withColumn(f"{prefix}_entry", entry)


def line_scan(
    df: DataFrame,
    part: list[str],
    order: str,
    from_out: str,
    from_in: str,
    blank: str,
) -> DataFrame:
    """Quote state and record number of every line, scanned in order per ``part``.

    Each line maps the "inside quotes" state through a function given by
    ``from_out`` (state after the line when entered outside quotes) and
    ``from_in`` (when entered inside).  A line starts a record when entered
    outside quotes and not ``blank``.  Adds ``entry_state``, ``exit_state`` and
    ``record_no`` (records started up to and including the line).

    One window pass per chunk computes every value under both possible chunk
    entry states (:func:`line_scan_local`); the short sequence of chunk
    summaries is then scanned per ``part`` to find each chunk's true entry
    state and record offset, and the matching values are picked after one
    join (:func:`line_scan_finish`).  No task ever holds more than one chunk
    of lines.  ``df`` must carry the chunk column from :func:`with_chunk`.
    """
    local = line_scan_local(df, part, order, from_out, from_in, blank)
    return line_scan_finish(local, df.columns, part, order)


def line_scan_local(
    df: DataFrame, part: list[str], order: str, from_out: str, from_in: str, blank: str
) -> DataFrame:
    """The per-chunk pass of :func:`line_scan`: values under both chunk entry states.

    This is the expensive part; a caller that reads the scan several times
    can persist it before :func:`line_scan_finish`.
    """
    cpart = [*part, CHUNK]
    toggle = F.col(from_out) & ~F.col(from_in)
    is_const = F.col(from_out) == F.col(from_in)
    local = _compose(df, cpart, order, toggle, is_const, F.col(from_out), F.lit(False), "h0")
    local = local.withColumn(
        "h1_entry",
        F.when(F.max("h0_k").over(_excl(cpart, order)).isNull(), ~F.col("h0_entry")).otherwise(
            F.col("h0_entry")
        ),
    )
    w_incl = Window.partitionBy(*cpart).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for h in ("h0", "h1"):
        local = local.withColumn(
            f"{h}_exit", F.when(F.col(f"{h}_entry"), F.col(from_in)).otherwise(F.col(from_out))
        ).withColumn(
            f"{h}_starts", (~F.col(f"{h}_entry") & ~F.col(blank)).cast("long")
        ).withColumn(f"{h}_n", F.sum(f"{h}_starts").over(w_incl))
    return local


def line_scan_finish(local: DataFrame, columns: list[str], part: list[str], order: str) -> DataFrame:
    """Chunk summaries, their ordered scan, and the values picked for each line."""
    cpart = [*part, CHUNK]
    summary = local.groupBy(*cpart).agg(
        *[F.max_by(F.col(f"{h}_exit"), F.col(order)).alias(f"{h}_exit") for h in ("h0", "h1")],
        *[F.sum(f"{h}_starts").alias(f"{h}_total") for h in ("h0", "h1")],
    )
    chunk_toggle = F.col("h0_exit") & ~F.col("h1_exit")
    chunk_const = F.col("h0_exit") == F.col("h1_exit")
    chunks = _compose(summary, list(part), CHUNK, chunk_toggle, chunk_const, F.col("h0_exit"), F.lit(False), "c")
    chunk_starts = F.when(F.col("c_entry"), F.col("h1_total")).otherwise(F.col("h0_total"))
    w_chunks = Window.partitionBy(*part).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("c_offset", F.coalesce(F.sum(chunk_starts).over(w_chunks), F.lit(0))).select(
        *cpart, "c_entry", "c_offset"
    )
    joined = local.join(chunks, cpart, "left")
    pick = F.col("c_entry")
    return joined.select(
        *columns,
        F.when(pick, F.col("h1_entry")).otherwise(F.col("h0_entry")).alias("entry_state"),
        F.when(pick, F.col("h1_exit")).otherwise(F.col("h0_exit")).alias("exit_state"),
        (F.col("c_offset") + F.when(pick, F.col("h1_n")).otherwise(F.col("h0_n"))).alias("record_no"),
    )


def _excl(part: list[str], order: str):
    return Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def running_count(
    df: DataFrame, part: list[str], order: str, flag: str, name: str
) -> DataFrame:
    """Add ``name``: how many rows up to and including this one have ``flag``.

    Chunked like :func:`line_scan`: a running count inside each chunk plus
    the total of the earlier chunks of the same sequence.
    """
    cpart = [*part, CHUNK]
    w_local = Window.partitionBy(*cpart).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_n", F.sum(F.col(flag).cast("long")).over(w_local))
    totals = df.groupBy(*cpart).agg(F.sum(F.col(flag).cast("long")).alias("_chunk_n"))
    w_chunks = Window.partitionBy(*part).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*cpart, F.sum("_chunk_n").over(w_chunks).alias("_offset"))
    return (
        local.join(offsets, cpart, "left")
        .withColumn(name, F.col("_local_n") + F.coalesce(F.col("_offset"), F.lit(0)))
        .drop("_local_n", "_offset")
    )


def previous_value(
    df: DataFrame,
    part: list[str],
    order: str,
    value: str,
    name: str,
    chunk_size: int = DEFAULT_CHUNK,
    where: str | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the nearest earlier row (by ``order``) of the same ``part``.

    With ``where``, a boolean column, only rows that have it set are looked back to.

    Chunked like :func:`line_scan`, so a key with a very long history is
    scanned by many tasks: the last value within each chunk, the last value
    of the earlier chunks, and the nearer of the two.
    """
    chunked = with_chunk(df, order, chunk_size)
    cpart = [*part, CHUNK]
    tagged = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    if where:
        tagged = F.when(F.col(where), tagged)
    w_local = Window.partitionBy(*cpart).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_prev_local", F.max(tagged).over(w_local))
    chunk_last = chunked.groupBy(*cpart).agg(F.max(tagged).alias("_chunk_last"))
    w_chunks = Window.partitionBy(*part).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_last.select(*cpart, F.max("_chunk_last").over(w_chunks).alias("_prev_chunks"))
    return (
        local.join(offsets, cpart, "left")
        .withColumn(name, F.greatest(F.col("_prev_local"), F.col("_prev_chunks"))["v"])
        .withColumn(f"{name}_found", F.greatest(F.col("_prev_local"), F.col("_prev_chunks")).isNotNull())
        .drop("_prev_local", "_prev_chunks", CHUNK)
    )


def dense_sequence(df: DataFrame, order: list, name: str, partitions: int = 64) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, numbered without a single-task sort.

    Rows are range-partitioned by ``order`` and numbered within each range;
    the row counts of the earlier ranges are added.  Range boundaries come
    from sampling, which may differ between two evaluations of the same
    plan, so the per-range numbers are checkpointed once and both the counts
    and the numbering read that one copy.  ``order`` must identify each row.
    """
    from talentflow.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id())
    w_local = Window.partitionBy("_range").orderBy(*order)
    local = ranged.withColumn("_local_seq", F.row_number().over(w_local)).checkpoint(eager=True)
    counts = local.groupBy("_range").agg(F.max("_local_seq").alias("_n"))
    w_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(w_ranges), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, "_range")
        .withColumn(name, (F.col("_local_seq") + F.col("_offset")).cast("bigint"))
        .drop("_range", "_local_seq", "_offset")
    )
