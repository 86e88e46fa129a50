"""Language identification, word by word, with a linear-chain conditional random field.

Words are scored by affixes, character n-grams and a lexicon of whole words;
learned transitions then let neighbours decide doubtful words, so passages in
another language inside a text are told apart from its main language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm import crf
from talentflow.llm.common import read_documents, stage, uniform

FEATURES = 1 << 17
NGRAMS = (1, 2, 3, 4)
#: Word scores that one Python worker remembers.
REMEMBERED = 500_000
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(features, words)``: hashed n-grams of each marked word, and the whole word.

    The marks at both ends make the n-grams that touch them affixes.
    """
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    key, features, items = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, max(NGRAMS) + 1):
        key = key[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(n)
        whole = word[: len(key)] == word[n - 1 :]
        features.append(key[whole])
        items.append(word[: len(key)][whole])
    # The lexicon entry: a hash of the characters weighted by their place in the word.
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    place = np.arange(len(codes)) - starts[word]
    mixed = codes * (np.uint64(2) * place.astype(np.uint64) + np.uint64(0x9E3779B1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    features.append(np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts))
    items.append(np.arange(len(words)))
    spread = np.concatenate(features) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(items)


@dataclass
class LanguageModel:
    languages: list[str]
    chain: crf.ChainModel | None

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def _word_scores(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(words))
            self.scores = self.scores[:0]
        found = [self.scores]
        for k in range(0, len(new), 50_000):
            part = new[k : k + 50_000]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
            found.append(self.chain.scores(*word_features(part), len(part)))
        self.scores = np.concatenate(found)
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language most words of each text are in, and its share of the text."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        split = [(i, t.lower().split()) for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not split or not self.languages:
            return out
        lengths = np.array([len(w) for _, w in split])
        starts = np.zeros(lengths.sum(), bool)
        first = np.append(0, np.cumsum(lengths)[:-1])
        starts[first] = True
        scores = self._word_scores([w for _, words in split for w in words])
        shares = np.add.reduceat(self.chain.marginals(scores, starts), first) / lengths[:, None]
        for (i, _), best, share in zip(split, shares.argmax(1), shares.max(1), strict=True):
            out[i] = (self.languages[best], min(1.0, float(share)))
        return out


def draw_per_language(labelled: DataFrame, sample: int, seed: int) -> DataFrame:
    """``sample`` rows of ``doc_id, text, lang``, shared evenly among the languages, in random order.

    What rare languages leave of their share goes to the others; each has one row at least.
    """
    placed = labelled.withColumn("place", uniform(F.col("doc_id"), seed=seed))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    # The cut-offs are found from the hashes alone, so that only drawn texts are moved.
    hashes = stage(placed.select("lang", "place"), "language-places")
    # Places are uniform, so about 2 * sample + 60 of each language lie below this bound, however many rows it has.
    bound = F.greatest(F.min("place"), (2 * sample + 60) / F.count(F.lit(1))).alias("bound")
    low = hashes.join(F.broadcast(hashes.groupBy("lang").agg(bound)), "lang").where("place <= bound")
    lowest = low.withColumn("number", number).where(F.col("number") <= sample)
    places = [(r[0], sorted(r[1])) for r in lowest.groupBy("lang").agg(F.collect_list("place")).collect()]
    cuts, left = [], sample
    for k, (lang, own) in enumerate(sorted(places, key=lambda x: (len(x[1]), x[0]))):
        share = min(len(own), max(1, left // (len(places) - k)))
        cuts.append((lang, own[share - 1], share))
        left -= share
    cut = labelled.sparkSession.createDataFrame(cuts, "lang string, last double, share int")
    drawn = placed.join(F.broadcast(cut), "lang").where("place <= last").withColumn("number", number)
    return drawn.where("number <= share").orderBy("place").select("doc_id", "text", "lang")


def train(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Learn from at most ``sample`` labelled texts, or one of each language if those are more.

    The sample is read as one long chain, so that the joints between texts teach how
    rarely the language changes.  Without any labelled text the model knows no language.
    """
    labelled = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = draw_per_language(labelled, sample, seed).collect()
    languages = sorted({r["lang"] for r in drawn})
    if not drawn:
        return LanguageModel([], None)
    number: dict[str, int] = {}
    tokens = [number.setdefault(w, len(number)) for r in drawn for w in r["text"].lower().split()]
    truth = np.repeat(
        [languages.index(r["lang"]) for r in drawn], [len(r["text"].lower().split()) for r in drawn]
    )
    starts = np.zeros(len(tokens), bool)
    starts[0] = True
    features, items = word_features(list(number))
    chain = crf.fit(features, items, np.array(tokens), truth, starts, FEATURES, len(languages))
    return LanguageModel(languages, chain)


def identify_languages(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    ``score`` is the share of the text in that language.  A text that is null or has
    no letter is ``und`` with score 0.  Repeated rows give repeated results, and an
    empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                names, scores = zip(*shared.value.predict(part.column("text").to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_documents(spark, folder)
    model = train(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text") -> DataFrame:
    """The rows, with all their columns, that are mostly in one language the model knows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        found = []
        for k in range(0, len(texts), 500):
            found += shared.value.predict([t if isinstance(t, str) else None for t in texts[k : k + 500]])
        return pd.Series([name != UNKNOWN and score >= min_score for name, score in found], dtype=bool)

    return docs.where(identified(F.col(text)))
