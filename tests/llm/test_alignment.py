"""Token alignment against a plain walk over byte offsets, on invented texts."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from talentflow.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None,
    "",
    " ",
    "one",
    "The quick brown fox, and the quick brown dog.",
    "The quick brown fox, and the quick brown dog.",
    "Unglaubliche Überraschungen: naïve façade 日本語のテキスト 🙂🙂🙂",
    "literal <|endoftext|> and </s> marks",
    "a\tb\n\n  c   d",
    "written ▁ with the model's own space mark",
    "aaaaaaa" * 40 + " 12345678901234567890",
]


def by_hand(texts):
    """Every document's numbers, from token ends and a table of document counts."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    grouped = []
    for text in texts:
        groups = []
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}").ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            end_a = end_b = 0
            left, right = [], []
            while a or b:
                if end_a <= end_b:
                    i, t = a.pop(0)
                    left.append(i)
                    end_a += len(t)
                else:
                    i, t = b.pop(0)
                    right.append(i)
                    end_b += len(t)
                if end_a == end_b:
                    groups.append((left, right))
                    left, right = [], []
        grouped.append(groups)
    documents = collections.Counter(
        pair for groups in grouped for pair in {(a, b) for left, right in groups for a in left for b in right}
    )
    most = collections.Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    out = []
    for groups in grouped:
        links = [(a, b) for left, right in groups for a in left for b in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append(
            (
                sum(len(left) for left, _ in groups),
                sum(len(right) for _, right in groups),
                len(groups),
                len(links),
                sum(documents[p] == most[p[0]] for p in links),
                sum(documents[p] for p in links),
                hashlib.sha256(text.encode()).hexdigest() if text else "",
                text,
            )
        )
    return out


def found(spark, texts, **options):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, pair int").repartition(3)
    return {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, *FILES, keep_groups=True, **options).collect()}


def test_matches_a_walk_by_hand(spark):
    assert found(spark, TEXTS) == dict(enumerate(by_hand(TEXTS)))


def test_no_stored_row_grows_with_a_block(spark, monkeypatch):
    stored = {}

    def kept(df, name):
        stored[name] = stage(df, name)
        return stored[name]

    stage = alignment.stage
    monkeypatch.setattr(alignment, "stage", kept)
    assert found(spark, TEXTS * 3) == dict(enumerate(by_hand(TEXTS * 3)))
    assert stored["aligned-blocks"].where("doc_id is not null").count() == 3 * len(TEXTS)


def test_texts_aligned_in_parts(monkeypatch):
    monkeypatch.setattr(alignment, "CHARS", 30)
    aligner = alignment.Aligner(alignment.byte_encoder(FILES[0]), alignment.piece_encoder(FILES[1]))
    parts = list(alignment.batches_of([t and len(t) for t in TEXTS]))
    assert len(parts) > 3 and sum((TEXTS[p] for p in parts), []) == TEXTS
    whole = aligner.align(TEXTS)
    cut = [aligner.align(TEXTS[p]) for p in parts]
    assert np.array_equal(np.concatenate([c[0] for c in cut]), whole[0])
    assert sum((c[1] for c in cut), []) == whole[1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, *FILES).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000, "word and " * 300_000])
def test_very_long_text(spark, text):
    (row,) = found(spark, [text]).values()
    assert row[0] > 0 and row[1] > 0
    assert row[3] == sum((a.count(",") + 1) * (b.count(",") + 1) for a, b in (g.split("|") for g in row[7].split(";")))
