"""Remove every byte that lies in a long string which occurs more than once.

The suffixes of all texts are split into buckets and sorted bucket by bucket, never
all at once.  A suffix's bucket is the smallest hashed k-gram among the bytes compared,
so equal strings always meet, and neighbouring suffixes of a bucket travel as one run
of text.  Runs whose text is equal as a whole, which is what long ties are, are settled
by their precomputed names; only the others are sorted suffix by suffix.  The strings of
very large buckets are counted by hash instead, so that no task holds such a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents, row_key, stage
from talentflow.llm.words import EXACT, mix, powers, spans_hash

GRAM = 32
#: Bytes of one text handled at a time; neighbouring parts overlap by one string.
PART = 1 << 22
PLACE_BITS = np.uint64(24)
#: Runs of one bucket sorted in one task; the strings of larger buckets are counted by hash.
BLOCK = 100_000
#: Runs of many small buckets that are sorted together.
GROUP = 10_000


def bucket_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(bucket, name, start, count)`` of the runs of strings that share a bucket.

    Strings ``start`` to ``start + count - 1`` choose the same k-gram, the leftmost
    with the smallest hash.  ``name`` identifies the run's text and the k-gram's place.
    """
    found = []
    width = length - GRAM + 1
    for base in range(0, len(data) - length + 1, PART):
        part = data[base : base + PART + length - 1]
        up, down = powers(1 << max(16, len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(EXACT[part] * up[: len(part)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(part) - GRAM + 1])
        # The place in the low bits breaks ties to the left.
        keys = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        strings = len(part) - length + 1
        lowest = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings])
        place = (lowest & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        count = np.diff(np.append(start, strings))
        text = (sums[start + count + length - 1] - sums[start]) * down[start]
        name = mix(mix(text) + (place[start] - start).astype(np.uint64) * np.uint64(1 << 20) + count.astype(np.uint64))
        found.append((grams[place[start]].view(np.int64), name.view(np.int64), start + base, count))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def remove_repeated_spans(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for every document.

    Texts are taken as UTF-8 bytes.  A byte goes when a string of ``length`` bytes that
    covers it also starts anywhere else, in the same text or another; strings are
    judged on the input and never cross texts.  ``n_spans`` counts the maximal removed
    runs and ``kept`` is what remains, joined.  A null text counts as empty.  Repeated
    rows are copies of each other.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
        row_key(F.col(doc_id), F.col(text)).alias("row"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                runs = [bucket_runs(np.frombuffer(t, np.uint8), length) for t in part.column("text").to_pylist()]
                row = np.repeat(part.column("row").to_numpy(), [len(r[0]) for r in runs])
                bucket, name, start, count = (np.concatenate(x) for x in zip(*runs, strict=True))
                columns = [row, bucket, name, (start << 10) + count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "bucket", "name", "at"])

    runs = stage(rows.select("row", "text").mapInArrow(cut, "row long, bucket long, name long, at long"), "span-runs")
    texts = stage(
        runs.groupBy("bucket", "name").agg(
            F.count(F.lit(1)).alias("copies"), F.first("row").alias("row"), F.first("at").alias("at")
        ),
        "span-names",
    )
    # Runs that occur twice as a whole are repeated from end to end.
    whole = runs.join(texts.where("copies > 1").select("bucket", "name"), ["bucket", "name"]).select("row", "at")
    # Buckets with different runs: one of each is sorted string by string.
    several = texts.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    mixed = texts.join(several, "bucket").select(
        "row", F.struct("bucket", "size", "copies", "at").alias("run")
    )
    mixed = stage(mixed, "span-mixed")
    # Each of these buckets has more than BLOCK runs, so their list is short.
    large = np.array([r[0] for r in mixed.where(F.col("run.size") > BLOCK).select("run.bucket").distinct().collect()])
    small = mixed.where(F.col("run.size") <= BLOCK)
    groups = small.count() // GROUP + 1
    wanted = small.groupBy("row").agg(F.collect_list("run").alias("runs"))
    start, count = F.shiftright("run.at", 10), F.col("run.at").bitwiseAND(F.lit(1023))
    # Both joins with the texts read the same columns, so Spark shuffles the texts once.
    pieces = (
        rows.join(wanted, "row")
        .select("doc_id", "row", "text", F.explode("runs").alias("run"))
        .select(
            "doc_id",
            "row",
            "run.bucket",
            "run.copies",
            "run.at",
            F.substring("text", (start + 1).cast("int"), (count + length - 1).cast("int")).alias("piece"),
        )
    )

    def sort_buckets(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
        size = rows["piece"].map(len).to_numpy()
        counts = size - length + 1
        run = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(size) - size, counts) + offset
        key = spans_hash(data, at, at + length)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
        again = again[rows["copies"].to_numpy()[run[again]] == 1]  # the others are repeated as a whole
        # Neighbouring strings of a run are reported together.
        first = np.append(True, (np.diff(again) > 1) | (np.diff(run[again]) > 0))[: len(again)]
        heads = np.flatnonzero(first)
        start = (rows["at"].to_numpy()[run[again[heads]]] >> 10) + offset[again[heads]]
        many = np.diff(np.append(heads, len(again)))
        return pd.DataFrame({"row": rows["row"].to_numpy()[run[again[heads]]], "at": (start << 10) + many})

    group = F.pmod(F.xxhash64("bucket"), F.lit(groups))
    partly = pieces.groupBy(group.alias("group")).applyInPandas(sort_buckets, "row long, at long")
    if len(large):
        partly = partly.union(_repeated_strings(rows, large, length))
    gone = whole.union(partly).groupBy("row").agg(F.collect_set("at").alias("gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for words, at in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
                at = np.array(at or [], np.int64)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, at >> 10, 1)
                np.add.at(change, (at >> 10) + (at & 1023) + length - 1, -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(words, np.uint8)[~covered].tobytes()
                spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                out.append((len(words), len(words) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *arrays],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(gone, "row", "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(
            remove,
            f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string",
        )
    )


def _repeated_strings(rows: DataFrame, buckets: np.ndarray, length: int) -> DataFrame:
    """``row, at`` of every string of the given buckets that occurs more than once.

    Strings are hashed where their texts are read, and only hashes and places are moved.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = np.frombuffer(text, np.uint8)
                bucket, _, start, count = bucket_runs(data, length)
                mine = np.isin(bucket, buckets)
                start, count = start[mine], count[mine]
                places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                for base in range(0, len(data) if len(places) else 0, PART):
                    at = places[(places >= base) & (places < base + PART)]
                    key = spans_hash(data[base : base + PART + length - 1], at - base, at - base + length)
                    columns = [key.view(np.int64), np.full(len(at), row, np.int64), (at << 10) + 1]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "row", "at"])

    strings = stage(rows.select("row", "text").mapInArrow(cut, "string long, row long, at long"), "span-strings")
    # Written first, so that the join can split a string with very many places.
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return strings.join(stage(again, "span-again"), "string").select("row", "at")


def remove_repeated_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    return remove_repeated_spans(read_documents(spark, folder)).drop("kept")
