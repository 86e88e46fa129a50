"""Turn conversations into training text with a mask of what to learn.

A message is a list of typed parts.  A visitor turns each part into text or into a
placeholder, and notes which attachment the placeholder stands for and how many tokens
it will take once the attachment is encoded.  Turns are written on their own, in
parallel, and only then brought together in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every control string begins with these two characters, and no escaped text holds them together.
OPENING = "<|"
TURN, BODY, END = "<|turn|>", "<|says|>", "<|end|>"
#: A conversation is cut into rows of about this many characters, between turns.
ROW_CHARS = 1 << 20

PARTS = (
    "array<struct<type: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>>"
)
PIECES = "array<struct<text: string, kind: string, reference: string, tokens: bigint>>"
FORMATTED = (
    "row long, formatted string, learn array<struct<start: long, stop: long>>, "
    "attachments array<struct<at: long, kind: string, reference: string, tokens: long>>, n_turns long"
)

WRITTEN_TURN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into every ``<\\|``, so that it can be undone."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(frozen=True)
class PartVisitor:
    """Writes each type of part; subclass it to add types or to count tokens another way."""

    #: Side of the square that an image encoder reads as one token.
    patch: int = 28
    #: Tokens for a second of sound and for a page of a document.
    second_tokens: float = 25.0
    page_tokens: int = 1024

    def text(self, part: Column) -> Column:
        return self.piece(escape(F.coalesce(part["text"], F.lit(""))))

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(0)) / self.patch) for side in ("width", "height"))
        return self.placeholder("image", part, across * down)

    def audio(self, part: Column) -> Column:
        return self.placeholder("audio", part, F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.second_tokens))

    def document(self, part: Column) -> Column:
        return self.placeholder("document", part, F.coalesce(part["pages"], F.lit(0)) * self.page_tokens)

    def unknown(self, part: Column) -> Column:
        """Parts of any other type keep their place but stand for no tokens."""
        return self.placeholder("unknown", part, F.lit(0))

    def visit(self, part: Column) -> Column:
        """The piece of one part, by its type; a part without a type is text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        piece = self.unknown(part)
        for name in ("document", "audio", "image", "text"):
            piece = F.when(kind == name, getattr(self, name)(part)).otherwise(piece)
        return piece

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        return self.piece(F.lit(f"<|{kind}|>"), F.lit(kind), part["reference"], tokens)

    @staticmethod
    def piece(text: Column, kind: Column | None = None, reference: Column | None = None, tokens: Column | None = None):
        none = F.lit(None)
        return F.struct(
            text.alias("text"),
            (none if kind is None else kind).cast("string").alias("kind"),
            (none if reference is None else reference).cast("string").alias("reference"),
            (none if tokens is None else tokens).cast("bigint").alias("tokens"),
        )


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    names = ("reference", "width", "height", "seconds", "pages")
    return F.array(F.struct(F.lit("text"), text, *(F.lit(None) for _ in names))).cast(PARTS)


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "text",
    learned_role: str = "assistant",
    visitor: PartVisitor = PartVisitor(),
) -> DataFrame:
    """Training text of every conversation, in the order of its turns.

    ``content`` is a text or an array of parts (see ``PARTS``).  A turn is written as
    ``<|turn|>role<|says|>parts<|end|>``; what looks like a control string in a text or
    role is escaped, see :func:`unescape`.

    Returns the conversation's id and per ``row`` of it (from 0, nearly always the only
    one) ``formatted``; ``learn``, the spans of the ``learned_role``'s text parts, in
    characters of ``formatted``; ``attachments`` with the place of their placeholder,
    their kind, reference and tokens; and ``n_turns``.  Rows are cut between turns at
    ``ROW_CHARS``, so a conversation of any length passes through bounded memory; within
    a partition they come in order.

    Null texts, roles and parts count as empty.  Turns with equal numbers are ordered by
    role and content, null ones come first, and repeated rows are repeated turns.  A null
    id is a conversation of its own.  Other columns are ignored, and an empty table gives
    an empty result.
    """
    parts = F.col(content)
    if turns.schema[content].dataType.typeName() != "array":
        parts = text_parts(parts)
    written = turns.select(
        F.col(conversation).alias("id"),
        F.col(turn).alias("turn"),
        F.col(role).alias("role"),
        F.coalesce(F.transform(parts, visitor.visit), F.array()).cast(PIECES).alias("pieces"),
        escape(F.coalesce(F.col(role), F.lit(""))).alias("name"),
    )
    in_order = written.repartition("id").sortWithinPartitions("id", "turn", "role", "pieces")
    id_type = written.schema["id"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        rows: list[dict] = []
        current: dict | None = None
        length = 0

        def closed() -> None:
            rows.append(current | {"formatted": "".join(current["formatted"])})

        for batch in batches:
            schema = schema or pa.schema(
                [
                    pa.field("id", batch.schema.field("id").type),
                    pa.field("row", pa.int64()),
                    pa.field("formatted", pa.string()),
                    pa.field("learn", pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))),
                    pa.field(
                        "attachments",
                        pa.list_(
                            pa.struct(
                                {"at": pa.int64(), "kind": pa.string(), "reference": pa.string(), "tokens": pa.int64()}
                            )
                        ),
                    ),
                    pa.field("n_turns", pa.int64()),
                ]
            )
            for said in batch.to_pylist():
                same = current is not None and said["id"] == current["id"]
                if not same or length >= ROW_CHARS:
                    if current is not None:
                        closed()
                    number = current["row"] + 1 if same else 0
                    current = {"id": said["id"], "row": number, "formatted": [], "learn": [], "attachments": []}
                    current["n_turns"] = length = 0
                current["n_turns"] += 1
                opening = f"{TURN}{said['name']}{BODY}"
                current["formatted"].append(opening)
                length += len(opening)
                for piece in said["pieces"]:
                    text = piece["text"]
                    if piece["kind"]:
                        current["attachments"].append({"at": length} | {k: piece[k] for k in ("kind", "reference", "tokens")})
                    elif said["role"] == learned_role:
                        current["learn"].append({"start": length, "stop": length + len(text)})
                    current["formatted"].append(text)
                    length += len(text)
                current["formatted"].append(END)
                length += len(END)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        if current is not None:
            closed()
            yield pa.RecordBatch.from_pylist(rows, schema)

    return in_order.mapInArrow(join, f"id {id_type}, {FORMATTED}").withColumnRenamed("id", conversation)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of :func:`format_conversations` says, as lengths and digests.

    Takes its rows in the order they come in.  Per conversation: its id, ``n_turns``,
    ``turns_sha256`` over role, line feed, text and line feed of every turn,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text to learn, and
    ``formatted_chars``.  Comparing these with the source shows that nothing was lost.
    """
    name = formatted.columns[0]
    id_type = formatted.schema[name].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        rows: list[dict] = []
        current: dict | None = None

        def closed() -> None:
            rows.append({k: v.hexdigest() if k.endswith("sha256") else v for k, v in current.items()})

        for batch in batches:
            schema = schema or pa.schema(
                [
                    pa.field(name, batch.schema.field(name).type),
                    pa.field("n_turns", pa.int64()),
                    pa.field("turns_sha256", pa.string()),
                    pa.field("loss_chars", pa.int64()),
                    pa.field("loss_sha256", pa.string()),
                    pa.field("formatted_chars", pa.int64()),
                ]
            )
            for part in batch.to_pylist():
                if part["row"] == 0:
                    if current is not None:
                        closed()
                    current = {name: part[name], "n_turns": 0, "turns_sha256": hashlib.sha256()}
                    current |= {"loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                text = part["formatted"]
                current["formatted_chars"] += len(text)
                for role, said in WRITTEN_TURN.findall(text):
                    current["n_turns"] += 1
                    current["turns_sha256"].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for span in part["learn"]:
                    learned = unescape(text[span["start"] : span["stop"]])
                    current["loss_chars"] += len(learned)
                    current["loss_sha256"].update(learned.encode())
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        if current is not None:
            closed()
            yield pa.RecordBatch.from_pylist(rows, schema)

    return formatted.mapInArrow(
        digest,
        f"`{name}` {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )
