"""Near-duplicate texts by MinHash with sequential Bayesian verification.

Texts with equal shingle sets are one node from the start.  Nodes that agree on a band
of their MinHash signature are candidates.  Signatures are compared batch by batch,
and a pair is dropped as soon as the posterior probability that it is similar enough
falls below a chosen miss probability; survivors are decided on their full sets.
Within a band's bucket every node is first compared with one leader, which links most
copies at once; only nodes still apart after that are compared with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from talentflow.llm.common import read_documents, row_key, stage
from talentflow.llm.words import mix, word_hashes

#: 31 bands of 5 hashes miss a pair of similarity 0.8 with a probability of 1 in 220,000.
BANDS, ROWS = 31, 5
HASHES = BANDS * ROWS
BAND_BITS = 5
BATCH = 31
MISS = 1e-5
#: Nodes of a bucket compared with each other in one task; larger buckets are split.
BLOCK = 4096

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
ADDENDS = _random.integers(0, 1 << 32, HASHES, np.uint32)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words; A-Z count as a-z.

    A text with fewer words is one shingle, and one without words has none.
    """
    words, text = word_hashes(texts)
    ends = np.searchsorted(text, np.arange(len(texts)), "right")
    out = []
    for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        own = words[begin:end]
        width = min(size, len(own))
        key = np.full(max(len(own) - width + 1, 0) if width else 0, width, np.uint64)
        for k in range(width):
            key = mix(key * np.uint64(3) + own[k : len(own) - width + 1 + k])
        out.append(np.unique(key))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of the hash functions' values over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(HASHES, np.uint32(0xFFFFFFFF))
    for k in range(0, len(x), 4096):
        lowest = np.minimum(lowest, (x[k : k + 4096] * FACTORS + ADDENDS).min(0))
    return lowest


def signature_bytes(lowest: np.ndarray) -> np.ndarray:
    """One byte of each hash.  A smallest value's upper bits are mostly zero, so all are mixed first."""
    return ((lowest * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


@lru_cache
def least_matches(threshold: float, miss: float) -> list[int]:
    """For each number of batches compared, the fewest equal bytes that keep a pair.

    With fewer, the posterior probability of a similarity of ``threshold`` or more,
    from a uniform prior, is below ``miss``.  Unequal hashes share a byte 1 in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    equal = grid + (1 - grid) / 256
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log1p(-equal)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                least.append(m)
                break
    return least


def possible(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two arrays of signature bytes may belong to similar sets."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, least in enumerate(least_matches(threshold, MISS)):
        cut = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (a[alive, cut] == b[alive, cut]).sum(1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def similar(own: np.ndarray, others: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each of the other sets has a similarity of ``threshold`` or more to ``own``."""
    sizes = np.array([len(s) for s in others])
    flat = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
    common = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= round(100 * threshold) * (len(own) + sizes - common)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Compressed texts: a third of the size of their shingle sets, which are cut again where needed."""
    return texts.map(lambda text: zlib.compress(text.encode(), 1))


def packed_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The shingle sets of compressed texts."""
    parts = (texts[k : k + 500] for k in range(0, len(texts), 500))
    return [s for part in parts for s in shingle_sets([zlib.decompress(t).decode() for t in part], size)]


def _bytes(column: pa.Array | list) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def connected(edges: DataFrame) -> DataFrame:
    """``id, root``: the smallest id each id of the edges ``a, b`` is connected to."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(edges.select(F.explode(ways).alias("way")).select("way.*").distinct(), "near-edges")
    roots = stage(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "near-roots")
    while True:
        near = (
            both.join(roots.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("beyond"))
        moved = stage(
            lower.join(jump, "root", "left").select("id", "old", F.least("root", "beyond").alias("root")), "near-roots"
        )
        if moved.where("root < old").isEmpty():
            return moved.select("id", "root")
        roots = moved.select("id", "root")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, row, n_shingles, component, component_id, kept`` for every document.

    Texts are linked when the Jaccard similarity of their shingle sets is at least
    ``threshold``, and ``component_id`` is the smallest id that links lead to; that
    document is kept.  Texts without words, null ones included, are linked with
    nothing.  ``component`` numbers the groups of linked texts whatever their ids, and is
    null for texts without words.  ``row`` is the :func:`row_key`; rows that repeat an id share its
    verdict.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        row_key(F.col(doc_id), F.col(text)).alias("row"),
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                sets = shingle_sets([t or "" for t in part.column("text").to_pylist()], shingle_words)
                signs = [signature_bytes(signature(s)) for s in sets]
                digest = [(mix(s).sum(), mix(s + np.uint64(1)).sum()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("row"),
                        pa.array(map(len, sets), pa.int64()),
                        *(pa.array(np.array([d[i] for d in digest], np.uint64).view(np.int64)) for i in (0, 1)),
                        pa.array([s.tobytes() for s in signs], pa.binary()),
                    ],
                    names=["doc_id", "row", "n", "d1", "d2", "signs"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = stage(
        rows.mapInArrow(
            sign, f"doc_id {id_type}, row long, n long, d1 long, d2 long, signs binary"
        ),
        "near-signatures",
    )
    nodes = stage(
        signed.where("n > 0")
        .groupBy("n", "d1", "d2")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.first("row").alias("row"),
            F.first("signs").alias("signs"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        "near-nodes",
    )
    # A bucket is a hash of the band's bytes over the band's number, which takes the lowest bits.
    bands = nodes.select("id", "signs", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    key = F.xxhash64(F.substring("signs", F.col("band") * ROWS + 1, F.lit(ROWS)))
    bucket = F.shiftleft(key, BAND_BITS).bitwiseOR(F.col("band").cast("long"))
    # The first node of a bucket leads it.  A running window finds it in one shuffle and holds no bucket in memory.
    in_bucket = Window.partitionBy("bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    members = bands.select("id", bucket.alias("bucket")).withColumn("leader", F.first("id").over(in_bucket))
    shared = stage(members.where("id <> leader"), "near-buckets")
    with_leader = shared.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    signs = nodes.select("id", "signs")
    # Texts are compressed before they are moved, and moved once for both rounds of comparisons.
    wanted = shared.select(F.explode(F.array("id", "leader")).alias("id")).distinct()
    small = rows.where("text is not null").select("row", packed("text").alias("text"))
    found = small.join(wanted.join(nodes.select("id", "row"), "id"), "row")
    texts = stage(found.select("id", "text").dropDuplicates(["id"]), "near-texts")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_bytes(batch.column(c).to_pylist()) for c in ("signs_a", "signs_b"))
                yield batch.select(["a", "b"]).take(pa.array(possible(a, b, threshold)))

    survivors = (
        with_leader.join(signs.toDF("b", "signs_b"), "b")
        .join(signs.toDF("a", "signs_a"), "a")
        .mapInArrow(prune, "a long, b long")
    )
    survivors = stage(survivors, "near-pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders = batch.column("text_a").dictionary_encode()
            own = packed_sets(leaders.dictionary.to_pylist(), shingle_words)
            sets = packed_sets(batch.column("text_b").to_pylist(), shingle_words)
            good = [bool(similar(own[k], [s], threshold)[0]) for k, s in zip(leaders.indices.to_pylist(), sets)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    linked = stage(
        survivors.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .mapInArrow(verify, "a long, b long"),
        "near-links",
    )
    roots = connected(linked)

    # Buckets whose nodes are still in more than one component.
    placed = shared.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    apart = (
        placed.groupBy("bucket")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low < high")
        .select("bucket", "size")
    )
    open_nodes = stage(placed.join(apart, "bucket"), "near-open")
    spread = (
        open_nodes.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("bucket", "low", "high", "own", "id", "root")
    )

    def in_turn(rows: pd.DataFrame) -> pd.DataFrame:
        # The nodes of the largest component come last: they need no turn of their own.
        many = rows.groupby("root")["id"].transform("size")
        return rows.assign(many=many).sort_values(["many", "root", "id"], ignore_index=True).drop(columns="many")

    def candidates(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each row's later rows of other components that may be similar to it."""
        signs = _bytes(rows["signs"].tolist())
        root, block = rows["root"].to_numpy(), rows["own"].to_numpy()
        crossing = rows["low"].iat[0] != rows["high"].iat[0]
        band = rows["bucket"].iat[0] & ((1 << BAND_BITS) - 1)
        for k in range(int((root != root[-1]).sum())):
            other = np.arange(k + 1, len(rows))
            other = other[(root[other] != root[k]) & ((block[other] != block[k]) == crossing)]
            other = other[possible(np.broadcast_to(signs[k], (len(other), HASHES)), signs[other], threshold)]
            # A pair that shares several buckets is compared in the first of them.
            shared_bands = (signs[other] == signs[k]).reshape(len(other), BANDS, ROWS).all(2)
            other = other[shared_bands.argmax(1) == band]
            if len(other):
                yield k, other

    def hopeful(rows: pd.DataFrame) -> pd.DataFrame:
        rows = in_turn(rows)
        keep = np.zeros(len(rows), bool)
        for k, other in candidates(rows):
            keep[k] = keep[other] = True
        return rows[keep]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = in_turn(rows)
        root, ids = rows["root"].to_numpy(), rows["id"].to_numpy()
        sets = packed_sets(rows["text"].tolist(), shingle_words)
        found = []
        for k, other in candidates(rows):
            good = similar(sets[k], [sets[j] for j in other], threshold)
            # One link to each component joins all of it.
            other = other[good]
            other = other[np.unique(root[other], return_index=True)[1]]
            found += [(ids[k], ids[j]) for j in other]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Signatures alone tell which nodes have a possible partner; only those carry their texts.
    partnered = stage(
        spread.join(signs, "id")
        .groupBy("bucket", "low", "high")
        .applyInPandas(
            hopeful, "bucket long, low int, high int, own int, id long, root long, signs binary"
        ),
        "near-partnered",
    )
    rest = (
        partnered.join(texts, "id")
        .groupBy("bucket", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )
    roots = connected(linked.union(rest))

    component = nodes.select("n", "d1", "d2", "id", "least_id").join(roots, "id", "left")
    component = component.withColumn("root", F.coalesce("root", "id"))
    least = component.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_set = component.join(least, "root").select("n", "d1", "d2", F.col("root").alias("component"), "component_id")
    found = signed.select("doc_id", "row", "n", "d1", "d2").join(by_set, ["n", "d1", "d2"], "left")
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "row",
        F.col("n").alias("n_shingles"),
        "component",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_documents(spark, folder), shingle_words=2).drop("row", "component")
