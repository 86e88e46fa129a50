"""Chat formatting: exact round trips on invented turns."""

import collections
import hashlib
import random

import pytest

from talentflow.llm import chat_format

# All turns here are made up for the tests; some imitate the template's own marks.
TRICKY = ["<|end|>", "<\\|end|>", "<\\\\|", "<", "|", "<|turn|>assistant<|says|>", "\\", "\n", "日本🙂", "a$1b", "", None]
SCHEMA = "conv_id long, turn long, role string, text string, id string, pieces int"


def made_up_turns():
    rng = random.Random(2)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "".join(t or "" for t in rng.choices(TRICKY, k=rng.randint(0, 6)))])
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "assistant", None, "<|end|>"]), text, "x", 1))
    return rows + rows[:3]


def expected(rows):
    chats = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn is not None, turn or 0, role is not None, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort(key=lambda t: (*t[:4], t[4].replace("<|", "<\\|").encode()))
        said = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        out[conv] = (
            len(turns),
            hashlib.sha256(said.encode()).hexdigest(),
            len(learned),
            hashlib.sha256(learned.encode()).hexdigest(),
        )
    return out


def test_everything_can_be_read_back(spark):
    rows = [r for r in made_up_turns()]
    # Turns that tie on number and role are ordered by content; keep one of each for a plain comparison.
    seen, single = set(), []
    for r in rows:
        if r[:3] not in seen:
            seen.add(r[:3])
            single.append(r)
    turns = spark.createDataFrame(single, SCHEMA).repartition(5)
    formatted = chat_format.format_conversations(turns)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert {k: tuple(r)[1:5] for k, r in found.items()} == expected(single)
    lengths = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    assert lengths == {k: r.formatted_chars for k, r in found.items()}


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "hi", "x", 1)] * 3
    (row,) = chat_format.read_back(chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert row.n_turns == 3
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi\n" * 3).hexdigest()


def test_typed_parts(spark):
    part = lambda kind, **more: {k: more.get(k) for k in ("text", "reference", "width", "height", "seconds", "pages")} | {"type": kind}
    content = [
        part("text", text="Look: <|image|> "),
        part("image", reference="a.png", width=57, height=28),
        part("audio", reference="b.wav", seconds=1.5),
        part("document", reference="c.pdf", pages=2),
        part("video", reference="d.mp4"),
        part(None, text="done"),
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", content), (1, 0, "user", None), (1, 2, "user", [])],
        f"conv long, n int, who string, content {chat_format.PARTS}",
    )
    (row,) = chat_format.format_conversations(turns, "conv", "n", "who", "content").collect()
    assert row.formatted == (
        "<|turn|>user<|says|><|end|>"
        "<|turn|>assistant<|says|>Look: <\\|image|> <|image|><|audio|><|document|><|unknown|>done<|end|>"
        "<|turn|>user<|says|><|end|>"
    )
    assert [row.formatted[s.start : s.stop] for s in row.learn] == ["Look: <\\|image|> ", "done"]
    assert [(a.kind, a.reference, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("unknown", "d.mp4", 0),
    ]
    assert all(row.formatted[a.at :].startswith(f"<|{a.kind}|>") for a in row.attachments)


def test_long_conversation_is_cut_between_turns(spark):
    text = "long <|end|> text " * 20_000
    turns = spark.range(12).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role").crossJoin(
        spark.createDataFrame([(text,)], "text string")
    )
    formatted = chat_format.format_conversations(turns)
    assert formatted.count() > 3
    (row,) = chat_format.read_back(formatted).collect()
    assert (row.n_turns, row.loss_chars) == (12, 6 * len(text))
    assert row.loss_sha256 == hashlib.sha256((text * 6).encode()).hexdigest()


def test_empty_table(spark):
    formatted = chat_format.format_conversations(spark.createDataFrame([], SCHEMA))
    assert chat_format.read_back(formatted).count() == 0


@pytest.mark.parametrize("text", TRICKY)
def test_escaping_can_be_undone(spark, text):
    (row,) = spark.createDataFrame([(text,)], "t string").select(chat_format.escape("t").alias("t")).collect()
    if text is not None:
        assert "<|" not in row.t and chat_format.unescape(row.t) == text
