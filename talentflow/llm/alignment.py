"""Align the tokens that two tokenizers cut the same text into.

Both token rows cover the same bytes.  Every token points to the overlapping token of
the other row that reaches farthest right, or to itself where both rows end together.
Doubling these pointers leads each token to the last one of its group; groups are the
shortest stretches that both tokenizers begin and end alike.  Two ids are linked when
they occur in one group, and a link counts as much as documents have it.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents, stage
from talentflow.llm.packing import ByteEncoder, byte_encoder

#: Texts aligned at once, in characters; one longer text is aligned alone.
CHARS = 1 << 19
#: Links of different ids, counted per document, that one block of documents holds.
BLOCK_LINKS = 1 << 20
#: A pair of ids is one number: the first tokenizer's id above these bits.
ID_BITS = 32
AFTER_A, AFTER_GROUP_A, AFTER_GROUP = 0, 1, 2
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: A document's link: the place of its pair of ids among its block's pairs, and how often the document has it.
LINK = np.dtype([("place", "<u4"), ("times", "<u8")])


class PieceEncoder:
    """Ids and token bytes of a SentencePiece model."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both rows, the token of the second row that ends its group.

    The rows are given by where their tokens end; both reach equally far.
    """
    n = len(ends_a)
    starts_a, starts_b = (np.concatenate([[0], e[:-1]]) for e in (ends_a, ends_b))
    to_b = n + np.searchsorted(starts_b, ends_a) - 1
    to_a = np.searchsorted(starts_a, ends_b) - 1
    to_a = np.where(ends_a[to_a] > ends_b, to_a, n + np.arange(len(ends_b)))
    successor = np.concatenate([to_b, to_a])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            return successor[:n] - n, successor[n:] - n
        successor = farther


def numbered(last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers from 0, in order, of the tokens of both rows."""
    rank = np.cumsum(last_b == np.arange(len(last_b))) - 1
    return rank[last_a], rank[last_b]


def counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times, first)


def linked_ids(
    group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``group, a, b, times``: every two ids that share a group, with how many token pairs they stand for."""
    sides = []
    for group, ids in ((group_a, ids_a), (group_b, ids_b)):
        key, times = counted((group << ID_BITS) | ids, np.ones(len(ids), np.int64))
        sides.append((key >> ID_BITS, key & ((1 << ID_BITS) - 1), times))
    (own, a, times_a), (other, b, times_b) = sides
    size = np.bincount(other, minlength=int(own[-1]) + 1)
    many = size[own]
    left = np.repeat(np.arange(len(own)), many)
    turn = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many)
    right = turn + np.repeat((np.cumsum(size) - size)[own], many)
    return own[left], a[left], b[right], times_a[left] * times_b[right]


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, first: ByteEncoder, second: PieceEncoder):
        self.first, self.second = first, second
        self.tables = [np.array(e.token_bytes, object) for e in (first, second)]
        self.widths = [np.array([len(t) for t in e.token_bytes], np.int64) for e in (first, second)]
        # Every id as text, followed by a comma, by the mark between the sides or by the mark between groups.
        most = max(map(len, self.tables))
        self.written = np.array([[b"%d%s" % (i, mark) for i in range(most)] for mark in (b",", b"|", b";")], object)

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text under both tokenizers; none where the tokens don't spell a space and the text."""
        none = np.zeros(0, np.int64)
        found = []
        for text, b in zip(texts, self.second.ids([t or "" for t in texts]), strict=True):
            spelled = f" {text}"
            # The first tokenizer keeps all bytes, so only the second one's must be compared.
            if text and b"".join(self.tables[1][b].tolist()) == spelled.encode():
                found.append((self.first.ids(spelled, special=False).astype(np.int64), b))
            else:
                found.append((none, none))
        return found

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """``counts, groups, text, pair, times`` of some texts.

        ``counts`` has a row per text and a column per name in ``COUNTS``; ``groups``
        spells each text's groups; the last three list linked ids per text.
        """
        tokens = self.tokens(texts)
        sizes = np.array([[len(a), len(b)] for a, b in tokens], np.int64)
        bounds = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(sizes, 0)])
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        counts[:, :2] = sizes
        none = np.zeros(0, np.int64)
        if not bounds[-1, 0]:
            return counts, [""] * len(texts), none, none, none
        ids_a, ids_b = (np.concatenate([t[side] for t in tokens]) for side in (0, 1))
        group_a, group_b = numbered(
            *last_tokens(np.cumsum(self.widths[0][ids_a]), np.cumsum(self.widths[1][ids_b]))
        )
        total = int(group_b[-1]) + 1
        in_a, in_b = (np.bincount(g, minlength=total) for g in (group_a, group_b))
        text_of_group = np.zeros(total, np.int64)
        text_of_group[group_b] = np.repeat(np.arange(len(texts)), sizes[:, 1])
        counts[:, 2] = np.bincount(text_of_group, minlength=len(texts))
        np.add.at(counts[:, 3], text_of_group, in_a * in_b)

        # Tokens in writing order: a group's tokens of the first row, then those of the second.
        at_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
        at_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
        words = np.empty(len(ids_a) + len(ids_b), object)
        for at, ids, group, mark in ((at_a, ids_a, group_a, AFTER_GROUP_A), (at_b, ids_b, group_b, AFTER_GROUP)):
            last = np.append(group[1:] != group[:-1], True)
            words[at] = self.written[np.where(last, mark, AFTER_A), ids]
        ends = bounds.sum(1).tolist()
        groups = [b"".join(words[i:j].tolist())[:-1].decode() for i, j in zip(ends, ends[1:])]

        group, a, b, times = linked_ids(group_a, ids_a, group_b, ids_b)
        text = text_of_group[group]
        # Number the texts' ids densely, so that a text and its pair of ids fit one key.
        seen_a, a = np.unique(a, return_inverse=True)
        seen_b, b = np.unique(b, return_inverse=True)
        key, times = counted((text * len(seen_a) + a) * len(seen_b) + b, times)
        key, b = np.divmod(key, len(seen_b))
        text, a = np.divmod(key, len(seen_a))
        return counts, groups, text, (seen_a[a] << ID_BITS) | seen_b[b], times


def batches_of(lengths: list[int | None]) -> Iterator[slice]:
    """Neighbouring texts of about ``CHARS`` characters together, by their lengths."""
    begin = size = 0
    for k, length in enumerate(lengths):
        if size and size + (length or 0) > CHARS:
            yield slice(begin, k)
            begin, size = k, 0
        size += length or 0
    if lengths:
        yield slice(begin, len(lengths))


def align(
    docs: DataFrame,
    tokenizer_file: str,
    model_file: str,
    keep_groups: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Groups of tokens that cover the same bytes of each document, and how common their links are.

    One row per document: its id, ``n_a`` and ``n_b`` tokens under the byte-level
    tokenizer and the SentencePiece model, ``n_groups``, ``n_links`` between tokens of a
    group, ``n_best`` of them whose pair of ids is in as many documents as any pair of
    that first id, ``count_sum`` of these document counts over all links, and
    ``groups_sha256``.  With ``keep_groups`` the groups follow as text, ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that the model doesn't reproduce byte for byte, have
    no tokens: their numbers are 0 and their groups ''.  Repeated rows count as separate
    documents.  A long text is aligned whole, by itself.  Other columns are ignored, and
    an empty table gives an empty result.

    Links are counted per block of documents first, so that what is shuffled grows with
    the vocabulary per block and not with the tokens.  A stored row holds one document or
    one pair of ids, so that memory doesn't depend on how many blocks a task gets.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_encoder(tokenizer_file), piece_encoder(model_file))
        block = TaskContext.get().partitionId() << 32
        held, links = [], []

        def stored() -> list[pa.RecordBatch]:
            """A row for each document seen since the last block, then one for each pair of ids they link."""
            ids, counts, digests, groups, links_of = zip(*held, strict=True)
            pair, times = (np.concatenate([link[i] for link in links]) for i in (0, 1))
            pairs, place = np.unique(pair, return_inverse=True)
            link = np.empty(len(pair), LINK)
            link["place"], link["times"] = place, times
            ends = np.cumsum(np.concatenate(links_of))
            counts = np.concatenate(counts)
            documents = {"block": np.full(len(ends), block), "doc_id": pa.chunked_array(ids)}
            documents |= {name: counts[:, i] for i, name in enumerate(COUNTS)}
            documents |= {
                "groups_sha256": pa.array(sum(digests, []), pa.string()),
                "groups": pa.array(sum(groups, []), pa.string()),
                "links": [zlib.compress(x.tobytes(), 1) for x in np.split(link, ends[:-1])],
            }
            linked = {
                "block": np.full(len(pairs), block),
                "pair": pairs,
                "documents": np.bincount(place, minlength=len(pairs)).astype(np.int64),
            }
            both = pa.concat_tables([pa.table(documents), pa.table(linked)], promote_options="default")
            return both.to_batches(max_chunksize=1 << 16)

        waiting = 0
        for batch in batches:
            texts = batch.column("text")
            for part in batches_of(pc.utf8_length(texts).to_pylist()):
                counts, groups, text_no, pair, times = aligner.align(texts[part.start : part.stop].to_pylist())
                held.append(
                    (
                        batch.column("doc_id")[part.start : part.stop],
                        counts,
                        [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                        groups if keep_groups else [None] * len(groups),
                        np.bincount(text_no, minlength=len(groups)),
                    )
                )
                links.append((pair, times))
                waiting += len(pair)
                if waiting >= BLOCK_LINKS:
                    yield from stored()
                    block, waiting = block + 1, 0
                    held.clear()
                    links.clear()
        if held:
            yield from stored()

    numbers = ", ".join(f"{name} long" for name in COUNTS)
    blocks = stage(
        rows.mapInArrow(
            encode,
            f"block long, doc_id {id_type}, {numbers}, groups_sha256 string, groups string, links binary, "
            "pair long, documents long",
        ),
        "aligned-blocks",
    )
    in_block = blocks.where("pair is not null").select("block", "pair", "documents")
    counts = stage(in_block.groupBy("pair").agg(F.sum("documents").alias("count")), "aligned-counts")
    first_id = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("count").alias("most"))
    best = (F.col("count") == F.col("most")).alias("best")
    judged = counts.withColumn("a", first_id).join(most, "a").select("pair", "count", best)
    of_block = in_block.select(F.col("block").alias("linked_in"), "pair").join(judged, "pair")

    def score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        """The documents of one block, with its pairs judged."""
        order = np.argsort(pairs["pair"].to_numpy())
        count, best = (pairs[name].to_numpy()[order] for name in ("count", "best"))
        links = [np.frombuffer(zlib.decompress(x), LINK) for x in documents["links"].to_pylist()]
        text = np.repeat(np.arange(len(links)), [len(x) for x in links])
        link = np.concatenate(links)
        place, times = link["place"], link["times"].astype(np.int64)
        n_best, count_sum = (np.zeros(len(links), np.int64) for _ in range(2))
        np.add.at(n_best, text, times * best[place])
        np.add.at(count_sum, text, times * count[place])
        columns = {name: documents[name] for name in ("doc_id", *COUNTS)}
        columns |= {"n_best": n_best, "count_sum": count_sum}
        return pa.table(columns | {name: documents[name] for name in ("groups_sha256", "groups")})

    found = (
        blocks.where("pair is null")
        .drop("pair", "documents")
        .groupBy("block")
        .cogroup(of_block.groupBy("linked_in"))
        .applyInArrow(
            score, f"doc_id {id_type}, {numbers}, n_best long, count_sum long, groups_sha256 string, groups string"
        )
    )
    return found if keep_groups else found.drop("groups")


def align_tokenizers_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece-based tokenizer match in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(
        read_documents(spark, folder),
        os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
