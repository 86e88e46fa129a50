"""Phrases whose words occur together far more often than apart.

Counting every run of words exactly would need a counter for each of them, and most
occur once.  A first pass over the texts therefore sums runs by hash, splits the hashes
into partitions and keeps a Misra-Gries summary of each.  A summary with more counters
than its partition has runs per required occurrence never loses a frequent one.  The
survivors mark bits in a filter of fixed size, and a second pass counts exactly, as
text, the runs that the filter lets through.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents, stage
from talentflow.llm.words import mix, spans_hash

#: Bytes of text hashed at once.  Longer texts are cut where a piece ends.
BLOCK_BYTES = 1 << 20
#: Runs summed in one task before they are sent on.
BUFFER = 1 << 21
#: Counters that a summary has room for on average; more text makes more partitions.
SUMMARY = 1 << 20
PARTITIONS = 256
#: Bits of the filter that marks frequent runs: 16 MB, however long the texts are.
FILTER_BITS = 1 << 27
#: Phrases that one task counts before it sends them on.
COUNTED = 300_000

#: A-Z become a-z, a tab becomes a space, and all that ends a piece becomes a line feed.
CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)
SPACES = re.compile(b"  +")


def blocks(texts: list[str | None], langs: list[str]) -> Iterator[tuple[str, bytes]]:
    """``lang, data``: cleaned texts of one language, each ended by a line feed, in bounded blocks."""
    by_lang: defaultdict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for text, lang in zip(texts, langs, strict=True):
        data = SPACES.sub(b" ", (text or "").encode().translate(CLEAN)) + b"\n"
        begin = 0
        while begin < len(data):
            end = data.find(b"\n", begin + BLOCK_BYTES) + 1 or len(data)
            by_lang[lang].append(data[begin:end])
            sizes[lang] += end - begin
            begin = end
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, b"".join(by_lang.pop(lang))
                sizes[lang] = 0
    for lang, parts in by_lang.items():
        yield lang, b"".join(parts)


def batch_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The blocks of a batch of texts, a few hundred texts at a time."""
    for k in range(0, batch.num_rows, 500):
        few = batch.slice(k, 500)
        yield from blocks(few.column("text").to_pylist(), few.column("lang").to_pylist())


class Runs:
    """The words of a block and the keys of all runs of up to ``longest`` words within pieces."""

    def __init__(self, lang: str, data: bytes):
        codes = np.frombuffer(b"\n" + data, np.uint8)
        gap = (codes == 32) | (codes == 10)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(codes == 10)[self.starts]
        own = np.frombuffer(lang.encode() or b"\0", np.uint8)
        seed = spans_hash(own, np.array([0]), np.array([len(own)]))
        self.words = mix(spans_hash(codes, self.starts, self.ends) ^ seed)
        # Places in the data itself, without the line feed put before it.
        self.starts, self.ends = self.starts - 1, self.ends - 1

    def keys(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``size, keys, first``: the runs of each size and the word that each begins with."""
        key = self.words
        for size in range(1, longest + 1):
            if size > 1:
                key = mix(key[:-1] * np.uint64(3) + self.words[size - 1 :])
            inside = np.flatnonzero(self.piece[: len(key)] == self.piece[size - 1 :])
            yield size, key[inside], inside


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` keys, none of them counted too high.

    No count is short by more than ``lost``, which stays below all that was added
    divided by the capacity, however the additions are split up.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.lost = 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, *keys]), np.concatenate([self.counts, *counts]))
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            stays = self.counts > cut
            self.keys, self.counts = self.keys[stays], self.counts[stays] - cut
            self.lost += cut

    def possible(self, least: int) -> np.ndarray:
        """Every key added ``least`` times or more, and few others."""
        return self.keys[self.counts + self.lost >= least]


def places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a partition's share of the filter that mark each key."""
    spread = mix(keys.astype(np.uint64) + np.uint64(1))
    return spread & np.uint64(bits - 1), (spread >> np.uint64(32)) & np.uint64(bits - 1)


def frequent_filter(rows: DataFrame, longest: int, least: int, parts: int) -> np.ndarray:
    """The filter's bytes: set for all runs that occur ``least`` times or more."""
    shift = np.uint64(64 - parts.bit_length() + 1)
    own_bits = FILTER_BITS // parts

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(waiting))
            waiting.clear()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
            counts = np.diff(np.append(first, len(keys))).astype("<u4")
            bounds = np.searchsorted(keys[first] >> shift, np.arange(parts + 1, dtype=np.uint64))
            keys = (keys[first] >> (shift - np.uint64(32))).astype("<u4")
            cuts = [slice(i, j) for i, j in zip(bounds, bounds[1:])]
            # How many runs a summary must deal with has to be known before it is made.
            rare = np.where(counts < least, counts, 0)
            mass = [int(rare[cut].sum(dtype=np.int64)) for cut in cuts]
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([*range(parts)] * 2, pa.int32()),
                    "mass": pa.array(mass + [None] * parts, pa.int64()),
                    "keys": pa.array([None] * parts + [keys[cut].tobytes() for cut in cuts], pa.binary()),
                    "counts": pa.array([None] * parts + [counts[cut].tobytes() for cut in cuts], pa.binary()),
                }
            )

        held = 0
        for batch in batches:
            for lang, data in batch_blocks(batch):
                for _, keys, _ in Runs(lang, data).keys(longest):
                    waiting.append(keys)
                    held += len(keys)
                if held >= BUFFER:
                    yield sent()
                    held = 0
        if held:
            yield sent()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        bits = np.zeros(own_bits, bool)
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def mark_keys(keys: np.ndarray) -> None:
            for place in places(keys, own_bits):
                bits[place] = True

        def marked() -> pa.RecordBatch:
            summary.add(keys, counts)
            mark_keys(summary.possible(least))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]}
            )

        for batch in batches:
            for own, more, own_keys, own_counts in zip(*(batch.column(i) for i in range(4)), strict=True):
                if own.as_py() != part:
                    if summary is not None:
                        yield marked()
                    part, mass, summary = own.as_py(), 0, None
                    keys, counts = [], []
                    bits[:] = False
                if more.is_valid:
                    mass += more.as_py()
                    continue
                summary = summary or Summary(mass // least + 1)
                new_keys = np.frombuffer(own_keys.as_buffer(), "<u4")
                new_counts = np.frombuffer(own_counts.as_buffer(), "<u4").astype(np.int64)
                # What one task alone found often enough needs no counter, so common words take no room.
                often = new_counts >= least
                mark_keys(new_keys[often])
                keys.append(new_keys[~often])
                counts.append(new_counts[~often])
                if sum(map(len, keys)) > max(summary.capacity, 1 << 18):
                    summary.add(keys, counts)
                    keys, counts = [], []
        if summary is not None:
            yield marked()

    summaries = rows.mapInArrow(summarise, "part int, mass long, keys binary, counts binary")
    in_order = summaries.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    found = np.zeros((parts, own_bits // 8), np.uint8)
    # One row per partition, which together are as long as the filter.
    for row in in_order.mapInArrow(mark, "part int, bits binary").toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def count_frequent(rows: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n`` for runs of up to ``longest`` words that occur ``least`` times; '' counts all words."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A text has at most a word, and so a run of each size, for every two bytes.
    parts = PARTITIONS
    while parts * SUMMARY * least < size * longest / 2 and parts < FILTER_BITS // 64:
        parts *= 2
    bits = rows.sparkSession.sparkContext.broadcast(frequent_filter(rows, longest, least, parts))
    shift = np.uint64(64 - parts.bit_length() + 1)
    own_bits = FILTER_BITS // parts

    def passes(keys: np.ndarray) -> np.ndarray:
        good = np.arange(len(keys))
        low = (keys >> (shift - np.uint64(32))).astype(np.uint32)
        begin = (keys >> shift) * np.uint64(own_bits)
        for place in places(low, own_bits):
            at = (begin + place)[good]
            good = good[(bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return good

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

        def sent() -> Iterator[pa.RecordBatch]:
            """What was counted so far, a row for each language and part of its phrases."""
            for lang, own in counts.items():
                dealt: defaultdict[int, list[bytes]] = defaultdict(list)
                for phrase in own:
                    dealt[crc32(phrase) % parts].append(phrase)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(dealt), pa.string()),
                        "part": pa.array(dealt, pa.int32()),
                        "phrases": pa.array(map(b"\n".join, dealt.values()), pa.binary()),
                        "n": [np.array([own[p] for p in some], "<i8").tobytes() for some in dealt.values()],
                    }
                )
            counts.clear()

        for batch in batches:
            for lang, data in batch_blocks(batch):
                runs = Runs(lang, data)
                counts[lang][b""] += len(runs.words)
                for size, keys, first in runs.keys(longest):
                    first = first[passes(keys)]
                    spans = zip(runs.starts[first].tolist(), runs.ends[first + size - 1].tolist(), strict=True)
                    counts[lang].update([data[i:j] for i, j in spans])
                if sum(map(len, counts.values())) > COUNTED:
                    yield from sent()
        yield from sent()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Counter[bytes] = Counter()
        key = None

        def frequent() -> pa.RecordBatch:
            kept = {p: n for p, n in own.items() if n >= least or not p}
            phrases = pa.array(list(kept), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([key[0]] * len(kept), pa.string()),
                    "phrase": phrases,
                    "n": pa.array(kept.values(), pa.int64()),
                }
            )

        for batch in batches:
            for lang, part, phrases, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (lang, part):
                    if key:
                        yield frequent()
                    own, key = Counter(), (lang, part)
                for phrase, times in zip(phrases.split(b"\n"), np.frombuffer(n, "<i8").tolist(), strict=True):
                    own[phrase] += times
        if key:
            yield frequent()

    # Phrases travel packed by part: as rows of their own, each task would send one for nearly every phrase.
    packed = rows.mapInArrow(count, "lang string, part int, phrases binary, n binary")
    together = packed.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return stage(together.mapInArrow(total, "lang string, phrase string, n long"), "phrase-counts")


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    cover_percent: int = 80,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language, best first.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line ends;
    a phrase is 2 to ``longest`` words of one piece that occur ``least`` times or more.
    Its score compares how often it occurs, ``a``, with how often the two parts of its
    weakest cut do, ``l`` and ``r``: ``floor(2000000 * a / (l + r))``.  A phrase goes if
    ``cover_percent`` of its occurrences or more are inside one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` the words of the
    language.  A null language is 'und'; null and empty texts have no words; repeated
    rows count repeatedly; equal scores are ordered by ``a``, then by the phrase's bytes.
    Long texts are read whole, in blocks.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = count_frequent(rows, longest, least)
    words = F.split("phrase", " ")
    phrases = (
        counts.where("phrase <> ''")
        .select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
        .where(F.size("words") > 1)
    )

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _joined(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = (
        cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )

    inner = [
        F.when(
            (F.size("words") > size) & (F.size("words") >= start + size - 1), _joined(F.col("words"), start, size)
        )
        for size in range(2, longest)
        for start in range(1, longest - size + 2)
    ]
    covered = (
        phrases.select("lang", F.col("a").alias("longer"), F.explode(F.array(*inner, F.lit(None))).alias("phrase"))
        .where("phrase is not null")
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    inside = F.expr(f"cast(100 as decimal(38, 0)) * longer >= cast({int(cover_percent)} as decimal(38, 0)) * a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("phrase = ''").select(F.col("lang").alias("of"), F.col("n"))
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(~F.coalesce(inside, F.lit(False)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(total, F.col("lang") == F.col("of"))
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def mine_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, folder))
