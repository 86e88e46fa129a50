"""Quality rules: base counts of a text, then content and boilerplate told apart by line.

A linear-chain conditional random field labels the lines of a text; Viterbi decoding
gives the best labelling as a whole, and a text stays when enough of it is content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import crf
from talentflow.llm.common import read_documents, uniform
from talentflow.sources.tables import table_path

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
BOILERPLATE, CONTENT = 0, 1

#: Shares are cut into steps at these values; each step of each measure is a feature.
STEPS = np.array([0.001, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8])
BINS = 12
MEASURES = 9


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _table(test) -> np.ndarray:
    """Which characters below 0x600 pass ``test``; the last entry stands for all others."""
    return np.append([test(chr(c)) for c in range(0x600)], False)


UPPER, DIGIT = _table(str.isupper), _table(str.isdigit)
MARK = _table(lambda c: not (c.isalnum() or c.isspace() or c in ".,;:'\"!?()-"))
SHOUT = _table(lambda c: c in "!?")


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, starts, sizes)`` of all lines: one row of features per line.

    Measured are the shares of capitals, digits, marks and exclamations, the length
    in words, the mean word length, words that repeat the one before, whether an
    earlier line is the same, and how the line ends.
    """
    lines = [line for t in texts for line in t.split("\n")]
    counts = np.array([t.count("\n") + 1 for t in texts])
    starts = np.zeros(len(lines), bool)
    starts[np.append(0, np.cumsum(counts)[:-1])] = True
    sizes = np.array([len(line) for line in lines])
    code = np.minimum(_codes("\n".join(lines) + "\n"), 0x600)
    begin = np.append(0, np.cumsum(sizes + 1)[:-1])
    share = lambda table: np.add.reduceat(table[code].astype(np.int64), begin) / np.maximum(sizes, 1)
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    again = np.array([sum(map(str.__eq__, w, w[1:])) for w in words]) / np.maximum(n_words, 1)
    seen: set[str] = set()
    copies = []
    for line, first in zip(lines, starts.tolist(), strict=True):
        if first:
            seen = set()
        copies.append(line in seen)
        seen.add(line)
    ending = [0 if not w else 1 if w[-1][-1] in ".!?" else 2 if w[-1][-1].isalnum() else 3 for w in words]
    measures = [np.searchsorted(STEPS, share(t), "right") for t in (UPPER, DIGIT, MARK, SHOUT)]
    measures.append(np.minimum(np.log2(n_words + 1).astype(int), BINS - 1))
    measures.append(np.minimum((sizes / np.maximum(n_words, 1)).astype(int) // 2, BINS - 1))
    measures += [np.searchsorted(STEPS, again, "right"), np.array(copies, int), np.array(ending)]
    return np.stack(measures, 1) + np.arange(MEASURES) * BINS, starts, sizes


def _flat(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features.ravel(), np.repeat(np.arange(len(features)), features.shape[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, seed: int = 0) -> crf.ChainModel:
    """Learn from at most ``sample`` labelled texts, half of them of low quality.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad).  Lines take the label of their text: what good texts contain as well
    comes out as content.  Without labels every line counts as content.
    """
    drawn = [
        labels.where(F.col("quality") == q)
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(uniform(F.col("doc_id"), seed=seed), "doc_id")
        .limit(sample // 2)
        for q in (0, 1)
    ]
    chosen = F.broadcast(drawn[0].union(drawn[1]))  # at most ``sample`` small rows
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
    rows = rows.orderBy("doc_id", "text").limit(sample).collect()
    if not rows:
        return crf.ChainModel(np.tile([0.0, 1.0], (MEASURES * BINS, 1)), np.zeros((2, 2)))
    features, starts, _ = line_features([r["text"] for r in rows])
    truth = np.repeat([r["quality"] for r in rows], [r["text"].count("\n") + 1 for r in rows])
    return crf.fit(*_flat(features), np.arange(len(features)), truth, starts, MEASURES * BINS, 2, rounds=60)


def content_shares(model: crf.ChainModel, texts: list[str]) -> np.ndarray:
    """The share of each text's characters that lie in content lines (1 for an empty text)."""
    features, starts, sizes = line_features(texts)
    path = model.best_path(model.scores(*_flat(features), len(features)), starts)
    first = np.flatnonzero(starts)
    total = np.add.reduceat(sizes, first)
    return np.where(total > 0, np.add.reduceat(sizes * (path == CONTENT), first) / np.maximum(total, 1), 1.0)


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, its words in windows of three words that the text has twice or more."""
    lengths = np.array([len(w) for w in words])
    text = np.repeat(np.arange(len(words)), lengths)
    code = np.fromiter((hash(w) for own in words for w in own), np.int64, lengths.sum()).astype(np.uint64)
    if len(code) < 3:
        return np.zeros(len(words), np.int64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    key = ((code[:-2] * mix + code[1:-1]) * mix + code[2:]) * mix + text[:-2].astype(np.uint64)
    whole = np.flatnonzero(text[:-2] == text[2:])
    order = whole[np.argsort(key[whole])]
    same = key[order[1:]] == key[order[:-1]]
    found = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    covered = np.zeros(len(code), bool)
    for k in range(3):
        covered[found + k] = True
    return np.bincount(text[covered], minlength=len(words))


def score_quality(
    docs: DataFrame,
    model: crf.ChainModel,
    min_content: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Counts and verdict for every document, from its whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, content_share, kept``.  A text fails the base rules with fewer than
    50 words, or when more than half of its words repeat; it is kept when it passes
    them and at least ``min_content`` of it is content.  A null text has no words.
    Repeated rows give repeated results, and an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                words = [t.encode().split() for t in texts]  # splits at ASCII white space only
                copies = []
                for t in texts:
                    lines = [line for line in t.split("\n") if line.strip(SPACES)]
                    copies.append(len(lines) - len(set(lines)))
                columns = {
                    "n_words": [len(w) for w in words],
                    "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
                    "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                    "n_dup_lines": copies,
                    "n_repeat_words": repeated_words(words),
                }
                arrays = [pa.array(c, pa.int64()) for c in columns.values()]
                share = pa.array(content_shares(shared.value, texts), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *arrays, share], names=["doc_id", *columns, "content_share"]
                )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(
        measure,
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, content_share double",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)
    )


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with lines learned from the ``labels`` table."""
    docs = read_documents(spark, folder)
    model = train(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_quality(docs, model)
