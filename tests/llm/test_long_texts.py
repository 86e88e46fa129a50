"""Texts of several megabytes through the corpus operators."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from talentflow.llm import line_dedup, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packs_very_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    pieces = sorted(packing.pack(docs, FILE).collect(), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
    expected = [*Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids, 1]
    assert zlib.crc32(ids.tobytes()) == zlib.crc32(np.array(expected, "<u4").tobytes())


def test_removes_repeated_lines_of_very_long_texts(spark):
    own = [f"line {k}" for k in range(150_000)]
    texts = [(1, "\n".join(own)), (2, "\n".join(["new", *own[5:], "end"])), (3, "x" * 3_000_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert {i: r.new_text for i, r in found.items()} == {1: texts[0][1], 2: "new\nend", 3: texts[2][1]}
    assert found[2].n_removed == len(own) - 5
