"""Pack documents into training sequences that all hold the same mix of sources.

The tokens of each source form a queue.  All queues are cut at the same fractions
of their length, so every slice has the target proportions to the token, and what a
source lacks at the end of one slice is the first it gets in the next.  Inside a
slice, deficit round-robin over the queues fills one window after the other.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents, stage

WINDOW = 2048
#: Tokens packed by one task at a time.
SLICE_TOKENS = 1 << 20
#: Tokens of one document stored in one row, so that no row grows with a document.
ROW_TOKENS = 1 << 15
#: A document is not cut into shorter pieces than this, except at the end of a window.
PIECE_TOKENS = 256

#: The split pattern of this family of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids of a byte-level BPE tokenizer file, by the faster of two equal libraries."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The file writes bytes as characters: visible ones as themselves, others from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.dtype = np.dtype("<u2" if self.encoding.n_vocab <= 1 << 16 else "<u4")
        self.tokenizer_file = tokenizer_file
        #: The bytes of every id.
        self.token_bytes = [b""] * self.encoding.n_vocab
        for token, i in (*ranks.items(), *((t.encode(), i) for t, i in special.items())):
            self.token_bytes[i] = token

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; without ``special``, the strings of special tokens are ordinary text."""
        try:
            return self.encoding.encode_to_numpy(
                text, allowed_special="all" if special else set(), disallowed_special=()
            )
        except ValueError:
            # A run of about a million white-space characters is too long for the fast library's pattern.
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.tokenizer_file)
            whole.encode_special_tokens = not special
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``self.dtype``."""
        return self.ids(text).astype(self.dtype).tobytes()


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    return ByteEncoder(tokenizer_file)


def fill_windows(queues: dict[int, list[int]], window: int, piece: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal queues of rows into windows: yields ``row, start, length, window, offset``.

    ``queues`` maps a source to its rows as ``[row, length]`` pairs in order.  In each
    round a source is owed a window's worth of tokens times its share of what the
    queues held; what it can't use well yet is carried over to later rounds.
    """
    held = {s: sum(n for _, n in rows) for s, rows in queues.items()}
    owed = dict.fromkeys(held, 0.0)
    heads = {s: [0, 0] for s in held}  # row in the queue, tokens of it already dealt
    number = used = 0
    active = [s for s in held if held[s]]
    total = sum(held.values())
    while active:
        for s in active:
            owed[s] += window * held[s] / total
            rows, head = queues[s], heads[s]
            while head[0] < len(rows):
                row, length = rows[head[0]]
                left = length - head[1]
                take = min(left, int(owed[s]))
                if take < min(left, piece):
                    break
                owed[s] -= take
                while take:
                    fits = min(take, window - used)
                    yield row, head[1], fits, number, used
                    head[1] += fits
                    take -= fits
                    used += fits
                    if used == window:
                        number, used = number + 1, 0
                if head[1] == length:
                    head[0], head[1] = head[0] + 1, 0
        if any(heads[s][0] == len(queues[s]) for s in active):
            active = [s for s in active if heads[s][0] < len(queues[s])]
            total = sum(held[s] for s in active)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, its ``source``, ``start`` and ``length`` in
    the document's ids (the text's, then ``end_id``), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids``, the piece as little-endian 32-bit integers.
    Each id is in exactly one piece and only the last sequence of a slice is short.

    A null text counts as empty, leaving the end id alone.  A null source is a source
    of its own.  Repeated rows are separate documents.  An empty table gives an empty
    result.  ``tokenizer_file`` must be readable at the same path on every executor.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        ahead: defaultdict[str | None, int] = defaultdict(int)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                few = batch.slice(k, 500)
                out = []
                for row, (name, words) in enumerate(
                    zip(few.column("source").to_pylist(), few.column("text").to_pylist(), strict=True)
                ):
                    ids = encoder.encode(words or "") + end
                    n = len(ids) // width
                    for start in range(0, n, ROW_TOKENS):
                        cut = ids[start * width : (start + ROW_TOKENS) * width]
                        out.append((row, start, n, ahead[name], len(cut) // width, cut))
                        ahead[name] += len(cut) // width
                row, *columns = zip(*out, strict=True)
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        few.column("doc_id").take(row),
                        few.column("source").take(row),
                        *(pa.array(c, pa.int64()) for c in columns[:-1]),
                        pa.array(columns[-1], pa.binary()),
                        pa.array([part] * len(row), pa.int64()),
                    ],
                    names=["doc_id", "source", "start", "doc_tokens", "ahead", "n", "ids", "part"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = stage(
        rows.mapInArrow(
            encode,
            f"doc_id {id_type}, source string, start long, doc_tokens long, ahead long, n long, ids binary, part long",
        ),
        "packing-tokens",
    )
    # Where each input partition's share of a source's queue begins.
    shares = encoded.groupBy("part", "source").agg(F.sum("n").alias("part_n"))
    by_source = Window.partitionBy("source")
    queue = stage(
        shares.select(
            F.col("part").alias("queue_part"),
            F.col("source").alias("queue_source"),
            (F.sum("part_n").over(by_source.orderBy("part")) - F.col("part_n")).alias("before"),
            F.sum("part_n").over(by_source).alias("queue_n"),
        ),
        "packing-queues",
    )
    total = shares.agg(F.sum("part_n")).first()[0] or 0
    slices = total // SLICE_TOKENS + 1
    width_sql = F.when(F.col("n") > 0, F.octet_length("ids") / F.col("n")).cast("int")
    first, last = F.col("at"), F.col("at") + F.col("n") - 1
    slice_of = lambda position: F.floor(position * F.lit(slices) / F.col("queue_n"))
    begin = lambda number: F.ceil(number * F.col("queue_n") / F.lit(slices))
    placed = (
        encoded.join(
            queue,
            (F.col("part") == F.col("queue_part")) & F.col("source").eqNullSafe(F.col("queue_source")),
        )
        .withColumn("at", F.col("before") + F.col("ahead"))
        .withColumn("width", width_sql)
        .withColumn("slice", F.explode(F.sequence(slice_of(first), slice_of(last))))
        .withColumn("skip", F.greatest(begin(F.col("slice")) - F.col("at"), F.lit(0)))
        .withColumn("kept_n", F.least(begin(F.col("slice") + 1) - F.col("at"), F.col("n")) - F.col("skip"))
        .where("kept_n > 0")
        .select(
            "slice",
            "doc_id",
            "source",
            "doc_tokens",
            (F.col("at") + F.col("skip")).alias("at"),
            (F.col("start") + F.col("skip")).alias("start"),
            F.col("kept_n").alias("n"),
            F.expr("substring(ids, int(skip * width + 1), int(kept_n * width))").alias("ids"),
        )
    )

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "at"], kind="stable", ignore_index=True)
        queues: dict[int, list] = defaultdict(list)
        for i, (s, n) in enumerate(zip(pd.factorize(rows["source"])[0].tolist(), rows["n"].tolist(), strict=True)):
            queues[s].append((i, n))
        dealt = np.array(list(fill_windows(queues, window, PIECE_TOKENS)), np.int64)
        row, start, length, number, offset = dealt.T
        width = [len(b) // n for b, n in zip(rows["ids"], rows["n"], strict=True)]
        cut = [
            np.frombuffer(rows["ids"].iat[r], f"<u{width[r]}", n, s * width[r]).astype("<u4").tobytes()
            for r, s, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)
        ]
        out = rows[["doc_id", "source", "doc_tokens"]].take(row).reset_index(drop=True)
        return out.assign(
            start=rows["start"].to_numpy()[row] + start,
            length=length,
            sequence_id=(int(key[0]) << 32) + number,
            offset=offset,
            ids=cut,
        )

    return placed.groupBy("slice").applyInPandas(
        deal,
        f"doc_id {id_type}, source string, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def pack_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_documents(spark, folder), tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
