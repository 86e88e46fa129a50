"""Phrase mining against plain counting of all runs of words, on invented texts."""

import collections
import random
import re

import numpy as np
import pytest

from talentflow.llm import collocations


def made_up_texts():
    rng = random.Random(5)
    words = ["New", "york", "city", "hall", "of", "the", "straße", "été", "a|b", "x\x00y", "日本"]
    rows = [(None, "en"), ("", None), (" \t ", "de"), ("...", "en"), ("one", None)]
    for _ in range(300):
        parts = []
        for _ in range(rng.randint(1, 40)):
            parts.append(rng.choice(["new york city", "New\tYork  city hall", "of the", rng.choice(words), rng.choice(words)]))
        rows.append((rng.choice([" ", " ", ", ", "\n", "  "]).join(parts), rng.choice(["en", "en", "en", "de", None])))
    return rows + rows[-20:]


def by_hand(rows, longest=4, least=30, cover=80, top=2000):
    counts, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    counts[lang, tuple(words[k : k + size])] += 1
    found = collections.defaultdict(list)
    frequent = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    longer = collections.Counter()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                key = lang, words[k : k + size]
                longer[key] = max(longer[key], a)
    for (lang, words), a in frequent.items():
        if 100 * longer[lang, words] >= cover * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    ]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(t, lang, "x", 1) for t, lang in texts]
    return spark.createDataFrame(rows, "text string, lang string, phrase string, n int").repartition(4).cache()


@pytest.mark.parametrize("options", [{}, {"longest": 3, "least": 5, "top": 7}, {"longest": 2, "least": 2}])
def test_matches_plain_counting(docs, texts, options):
    expected = by_hand(texts, **options)
    assert len(expected) > 5
    assert sorted(map(tuple, collocations.collocations(docs, **options).collect())) == sorted(expected)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 50_000, 60_000), np.repeat(np.arange(40), 30)]).astype(np.uint32)
    rng.shuffle(keys)
    least = 30
    summary = collocations.Summary(len(keys) // least + 1)
    for part in np.array_split(keys, 37):
        summary.add([part], [np.ones(len(part), np.int64)])
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.lost < least
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= least]) <= set(summary.possible(least))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    text = "New york, " * 40 + "a very long piece without any mark " * 9
    cut = list(collocations.blocks([text, None, text], ["en", "en", "de"]))
    assert len(cut) > 10
    for lang, times in (("en", 1), ("de", 1)):
        joined = b"".join(data for own, data in cut if own == lang)
        assert joined.count(b"new york\n") == 40 * times
        assert sum(b"long piece without any mark a very" in data for own, data in cut if own == lang) == times


def test_very_long_text(spark):
    docs = spark.createDataFrame([("alpha beta. " * 400_000, "en")], "text string, lang string")
    (row,) = collocations.collocations(docs).collect()
    assert tuple(row) == ("en", 1, "alpha beta", 400_000, 400_000, 400_000, 800_000, 1_000_000)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
