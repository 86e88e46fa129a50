"""Corpus operators against brute-force versions, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from talentflow.llm import (
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    repeated_spans,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, row string, key long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented texts: copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abdeghilmnorstuß", k=rng.randint(2, 8))) for _ in range(400)
    ]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    texts = [None, "", " ", "\n\n", "one", "two words", "123 456", "aaaa" * 200, "日本語 " * 80]
    passage = sentence(60)
    for _ in range(25):
        base = sentence(rng.randint(20, 90)).split()
        texts += [" ".join(base)] * 2
        base[rng.randrange(len(base))] = "changed"
        texts.append(" ".join(base))
        texts.append(f"{sentence(9)}\n{passage}\nRepeated line.\nAnd one more.\n{sentence(5)}")
    # The last two columns bear names that the operators use themselves.
    return [
        (i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), "x", 1)
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        found = exact_dedup.exact_duplicates(docs, keep=keep).collect()
        assert len(found) == len(rows)
        for r in found:
            group = groups[rows[r.doc_id][1] or ""]
            assert (r.keep_id, r.group_size, r.kept) == (pick(group), len(group), r.doc_id == pick(group))
            assert r.text_sha256 == hashlib.sha256((rows[r.doc_id][1] or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_one_of_repeated_rows_stays(spark):
    same = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    assert sum(r.kept for r in exact_dedup.exact_duplicates(same).collect()) == 1


def test_mix_meets_targets(docs, rows, empty):
    found = mixing.mix_sources(docs).collect()
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert {r.doc_id: r["size"] for r in found} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
        assert r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert mixing.mix_sources(empty).count() == 0


def test_repeated_spans(docs, rows, empty):
    length = 40
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    count = collections.Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    found = repeated_spans.remove_repeated_spans(docs, length=length).collect()
    assert len(found) == len(rows)
    for r in found:
        t = texts[r.doc_id]
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if count[t[k : k + length]] > 1:
                gone[k : k + length] = True
        assert r.kept == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed) == (len(t), gone.sum())
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_large_buckets_are_never_gathered(docs, rows, monkeypatch):
    tables = {}
    write = repeated_spans.stage
    monkeypatch.setattr(repeated_spans, "stage", lambda df, name: tables.setdefault(name, write(df, name)))
    look = lambda: sorted(map(tuple, repeated_spans.remove_repeated_spans(docs, length=40).collect()), key=str)
    expected = look()
    assert "span-strings" not in tables
    tables.clear()
    monkeypatch.setattr(repeated_spans, "BLOCK", 5)
    assert look() == expected
    # Each string of a large bucket is moved by itself, and once.
    strings = tables["span-strings"]
    assert strings.count() == strings.select("row", "at").distinct().count() > 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_different_texts_with_one_id_stay(spark):
    texts = [(1, "a b c d e f g"), (1, "h i j k l m n"), (2, "a b c d e f g"), (3, ""), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    stays = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, stays), key=str) == sorted((t for t in texts if t[0] != 2), key=str)


@pytest.mark.parametrize("least", [1, 2])
def test_repeated_lines(docs, rows, empty, least):
    seen, expected = set(), {}
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        full = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for k in range(len(full)):
            for n in {least, 1}:
                run = full[k : k + n]
                if len(run) < n or n < least and len(WORD.findall(lines[run[0]])) < 50:
                    continue
                text = tuple(lines[n] for n in run)
                gone |= set(run) if text in seen else set()
                seen.add(text)
        expected[i] = None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = line_dedup.remove_repeated_lines(docs, min_lines=least).select("doc.doc_id", "new_text").collect()
    assert {r.doc_id: r.new_text for r in found} == expected
    assert line_dedup.remove_repeated_lines(empty, min_lines=least).count() == 0


def test_short_line_between_others_is_removed(spark):
    texts = [(1, "one\nShared footer\ntwo"), (2, "three\nShared footer\nfour"), (3, "Shared footer")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc.doc_id: r.new_text for r in found.collect()} == {1: texts[0][1], 2: "three\nfour", 3: ""}


def test_words_of_a_long_line_may_be_split_by_tabs(spark):
    line = "\t".join(f"w{k}" for k in range(50))
    texts = [(1, f"one\n{line}\ntwo"), (2, f"three\n{line}\nfour")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), min_lines=2)
    assert {r.doc.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 1}


def test_token_counts_equal_the_library(docs, rows, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "")) for i, t, *_ in rows}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=512).collect()
    texts, sequences = collections.defaultdict(bytes), collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(texts[p.doc_id]) == 4 * p.start
        texts[p.doc_id] += p.ids
    for i, t, *_ in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert zlib.crc32(texts[i]) == zlib.crc32(np.array(ids, "<u4").tobytes())
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences[p.sequence_id] == p.offset
        sequences[p.sequence_id] += p.length
    assert sum(n != 512 for n in sequences.values()) <= 1 and max(sequences.values()) <= 512
    assert packing.pack(empty, path).count() == 0


def test_languages_held_out(spark, sf001):
    docs = language_id.read_documents(spark, sf001)
    found = language_id.identify_languages_job(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34")], "doc_id long, text string")
    model = language_id.LanguageModel([], None)
    assert {r.lang_pred for r in language_id.identify_languages(odd, model).collect()} == {"und"}


def test_rare_languages_are_learned(spark, empty):
    texts = [(i, "the cat and the dog", "en") for i in range(2000)] + [(2000, "kissa ja koira", "fi")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    drawn = language_id.draw_per_language(docs, 20, 0).collect()
    assert collections.Counter(r.lang for r in drawn) == {"en": 19, "fi": 1}
    # Rows that all repeat one id share their place, and still stand for their language.
    same = spark.createDataFrame([(7, "talo", "fi")] * 300 + texts[:300], docs.schema)
    drawn_same = language_id.draw_per_language(same, 20, 0).collect()
    assert collections.Counter(r.lang for r in drawn_same) == {"en": 10, "fi": 10}
    model = language_id.train(docs, sample=20)
    assert [name for name, _ in model.predict(["kissa ja koira", "the dog"])] == ["fi", "en"]
    assert language_id.train(empty).languages == []


def test_quality(spark, sf001, docs, rows, empty):
    found = quality.score_quality_job(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    judged = found.where("NOT base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.95 * len(judged)
    model = quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    for r in quality.score_quality(docs, model).collect():
        words = WORD.findall(rows[r.doc_id][1] or "")
        grams = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.n_repeat_words, r.kept) == (len(words), len(again), not r.base_failed)


def test_licenses(spark, docs):
    model = license_scan.train(docs)
    notices = [
        (1, "Some words.\nReleased under the MIT License."),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "Nothing to see here"),
        (4, None),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(notices, "doc_id long, text string"), model)
    assert {r.doc_id: r.licenses for r in found.collect()} == {1: ["MIT"], 2: ["GPL"], 3: [], 4: []}


def test_wrapped_licenses(spark, docs):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights"
    )
    header = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version."
    )
    terms = (
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:"
    )
    texts = [(1, f"Some words\n{grant}\nmore words"), (2, header), (3, f"\n\n{terms}"), (4, terms.replace("\n", "\n\n"))]
    model = license_scan.train(docs)
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), model)
    notices = {r.doc_id: [(n.line, n.license) for n in r.notices] for r in found.collect()}
    assert "BSD" not in {name for _, name in notices.pop(4)}
    assert notices == {1: [(1, "MIT")], 2: [(0, "GPL")], 3: [(2, "BSD")]}


def test_licenses_without_known_wording(spark, docs):
    # The licence names in these notices are made up for the test.
    texts = [
        (1, "Some words.\nAll rights reserved."),
        (2, "Distributed under the Quuxware licence."),
        (3, "Released under the Acme Community License."),
        (4, "Licensed under the GNU Lesser General Public License, version 2.1."),
        (5, "Erheed. Titionly."),
    ]
    model = license_scan.train(docs)
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), model)
    assert {r.doc_id: r.licenses for r in found.collect()} == {
        1: ["All-Rights-Reserved"],
        2: ["unknown"],
        3: ["unknown"],
        4: ["LGPL"],
        5: [],
    }


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option", ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", ["BSD", "GPL"]),
        ("# SPDX-License-Identifier: CC-BY-NC-4.0", ["CC-BY-NC"]),
        ("# SPDX-License-Identifier: Quux-1.0", ["unknown"]),
        (
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\n'
            "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,\n"
            "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
            ["MIT"],
        ),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL"]),
        ("This software is not released under the MIT License", []),
        ("It is no longer licensed under the GPL. Released under the MIT License.", ["MIT"]),
        ("The children walked to the river and came home late.", []),
    ],
)
def test_license_statements(license_model, text, licenses):
    lines = text.split("\n")
    found = license_model.classify(lines, np.zeros(len(lines), int))
    assert sorted({family for _, family, _ in found}) == licenses


@pytest.fixture(scope="module")
def license_model(docs):
    return license_scan.train(docs)
