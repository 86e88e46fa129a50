"""Count SentencePiece BPE tokens by merging whole batches of words at once.

The words of a batch are held as one ragged array of symbols.  Each round finds the
lowest-ranked neighbouring pair of every word and merges it in all words at once;
when no pair is left, the surviving symbols are the tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.common import read_documents

SPACE = "▁"
#: No vocabulary entry has a space mark after another character, so merges stay inside these.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = np.int64(1 << 40)
#: Word counts that one Python worker remembers.
REMEMBERED = 1_000_000


class PieceCounter:
    """Token counts for a byte-fallback BPE model of the ``sentencepiece`` library."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
            raise ValueError("the vocabulary has pieces that span words")
        symbols = sorted(set(ranks).union(*ranks))
        number = {s: i for i, s in enumerate(symbols)}
        self.size = len(symbols)
        # A character outside the vocabulary becomes one token per UTF-8 byte.
        self.cost = np.array([1 if s in ranks else len(s.encode()) for s in symbols], np.int64)
        merges = {
            number[p[:k]] * self.size + number[p[k:]]: (rank, number[p])
            for p, rank in ranks.items()
            for k in range(1, len(p))
            if p[:k] in number and p[k:] in number
        }
        self.pairs = np.array(sorted(merges), np.int64)
        rank, self.merged = (np.array(x) for x in zip(*(merges[k] for k in self.pairs.tolist()), strict=True))
        order = np.unique(rank, return_inverse=True)[1].astype(np.int64)
        self.rank = order
        # After some merges a pair of lower rank can appear; those are done one at a time.
        best = np.full(self.size, NONE)
        np.minimum.at(best, self.pairs // self.size, order)
        np.minimum.at(best, self.pairs % self.size, order)
        self.careful = np.zeros(len(order) + 1, bool)
        self.careful[order] = best[self.merged] < order
        self.points = np.array([ord(s) if len(s) == 1 else -1 for s in symbols], np.int64)
        self.by_point = np.argsort(self.points, kind="stable")
        self.points = self.points[self.by_point]
        self.known: dict[str, int] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.rank[at], NONE), self.merged[at]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; every word has a character at least."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self.points, codes), self.size - 1)
        symbol = np.where(self.points[at] == codes, self.by_point[at], -1)
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        cost = np.where(symbol >= 0, self.cost[symbol], width)
        word = np.repeat(np.arange(len(words)), lengths)
        counts = np.zeros(len(words), np.int64)
        # A pair belongs to its left symbol; the last symbol of a word has none.
        last = np.append(word[1:] != word[:-1], True)
        rank, merged = self._pair_ranks(symbol, np.where(last, -1, np.roll(symbol, -1)))
        while len(symbol):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            size = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            if (lowest == NONE).any():
                rest = np.repeat(lowest < NONE, size)
                counts += np.bincount(word[~rest], cost[~rest], len(words)).astype(np.int64)
                symbol, cost, word, rank, merged, last = (x[rest] for x in (symbol, cost, word, rank, merged, last))
                size, lowest = size[lowest < NONE], lowest[lowest < NONE]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, size))
            # Of overlapping hits (aaa) every other one counts, from the left.
            place = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) > 1), place, 0))
            hits = hits[(place - run) % 2 == 0]
            first = np.append(True, np.diff(word[hits]) > 0)
            hits = hits[first | ~self.careful[rank[hits]]]
            symbol[hits], cost[hits], last[hits] = merged[hits], 1, last[hits + 1]
            stays = np.ones(len(symbol), bool)
            stays[hits + 1] = False
            at = hits - np.arange(len(hits))
            symbol, cost, word, rank, merged, last = (x[stays] for x in (symbol, cost, word, rank, merged, last))
            # Only the pairs on either side of a merged symbol are new.
            changed = np.concatenate([at, at[at > 0] - 1])
            right = np.where(last[changed], -1, symbol[np.minimum(changed + 1, len(symbol) - 1)])
            rank[changed], merged[changed] = self._pair_ranks(symbol[changed], right)
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added tokens."""
        split = [WORD.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set().union(*split))
        for k in range(0, len(new), 50_000):
            part = new[k : k + 50_000]
            self.known.update(zip(part, self.count_words(part).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a model, built once per Python worker."""
    return PieceCounter(model_file)


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``model_file`` must be readable at the same path on every executor.  Whole texts
    are counted; null counts as empty and has no tokens.  Repeated rows give repeated
    results, and an empty table an empty one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                texts = part.column("text")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(t.encode()) for t in texts.to_pylist()], pa.int64()),
                        pa.array(counter.count(texts.to_pylist()), pa.int64()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the model defaults to the one in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, folder), model_file)
