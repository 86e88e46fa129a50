"""Find licence notices with a trained paragraph classifier.

Sparse logistic regression over word n-grams scores every line, and every passage of
neighbouring lines that holds most of a known notice, for each licence family and for
"no licence".  Its probabilities are calibrated on examples kept out
of the fit, and a family counts only when one of its known notices or names confirms it.
Machine-readable licence tags are read as they stand.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.common import WORD, draw, read_documents
from talentflow.llm.license_notices import NAMES, NOTICES, OTHER_NOTICES
from talentflow.llm.words import mix, word_hashes

BITS = 16
NONE, UNKNOWN = "none", "unknown"
#: A line has a licence when "no licence" is less likely than this.
MAX_NONE = 0.5
#: The share of a notice's word pairs that a line must contain to confirm its family.
CONFIRMED = 0.7
#: Lines that may state a licence, known or not, are no examples of ordinary text.
LICENSE_LIKE = re.compile(
    r"licen[cs]|lizenz|copyright|copyleft|©|public domain|redistribut|permission|permitted|rights? reserved"
    r"|rechte vorbehalten|derechos reservados|droits réservés",
    re.IGNORECASE,
)
#: A statement that something is not under a licence, up to the end of its sentence.
DENIED = re.compile(
    r"\b(?:not|never|no longer)\s+(?:\w+\s+)?(?:released|licen[cs]ed|distributed|published|available|covered)\b"
    r".*?(?:[.;](?=\s|$)|$)",
    re.IGNORECASE,
)
#: Words that put a work under the licences that a line names.
STATED = re.compile(r"\bunder\b|\blicen[cs]ed\b|\bterms of\b|\bsubject to\b", re.IGNORECASE)
NAMED = {family: re.compile(name, re.IGNORECASE) for family, name in NAMES.items()}
TAG = re.compile(r"SPDX-License-Identifier:\s*([\w.+() -]+)")


def clean(text: str) -> str:
    """The text with blanks for punctuation, which would hide known phrases at the joints of words."""
    for mark in '.,;:()"':
        text = text.replace(mark, " ")
    return text


def paragraph_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lines, pairs, pair_lines)``: hashed 1- to 3-grams and the word pairs."""
    words, line = word_hashes([clean(t) for t in lines])
    two = mix(words[:-1] * np.uint64(3) + words[1:])[line[:-1] == line[1:]]
    at = line[:-1][line[:-1] == line[1:]]
    whole = line[:-2] == line[2:]
    three = mix((words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:])[whole]
    grams = np.concatenate([words, two, three])
    shift = np.uint64(64 - BITS)
    return (grams >> shift).astype(np.int64), np.concatenate([line, at, line[:-2][whole]]), two, at


def tagged(line: str) -> set[str]:
    """The families in a line's licence tag, such as MIT and GPL in ``MIT OR GPL-2.0-only``."""
    families = set()
    for tag in TAG.findall(line):
        for name in re.split(r"[\s()]+(?:OR|AND)[\s()]+", tag.strip(" ()-")):
            name = name.split()[0] if name.split() else ""
            if name.startswith(("CC0", "Unlicense")):
                families.add("Public-Domain")
            elif name:
                families.add(max((f for f in NOTICES if name.startswith(f)), key=len, default=UNKNOWN))
    return families


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LicenseModel:
    families: list[str]  # the first stands for no licence
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notices: list[tuple[str, np.ndarray]]  # family and sorted word pairs of each notice
    words: np.ndarray  # sorted hashes of the words by which licences are stated

    def scores(self, features: np.ndarray, lines: np.ndarray, n: int) -> np.ndarray:
        """Mean weight of a line's n-grams, times the root of their number."""
        size = np.sqrt(np.maximum(np.bincount(lines, minlength=n), 1))
        return np.stack([np.bincount(lines, w[features], n) / size for w in self.weights], 1) + self.bias

    def passages(self, lines: list[str], text: np.ndarray) -> list[tuple[int, int, str]]:
        """``(first line, last line, words)`` where neighbouring lines hold most of a known notice.

        ``text`` numbers the text of each line; passages end with it and at blank lines.
        """
        cleaned = [clean(t) for t in lines]
        words, line = word_hashes(cleaned)
        if len(words) < 2:
            return []
        blank = np.bincount(line, minlength=len(lines)) == 0
        part = np.cumsum(np.append(True, text[1:] != text[:-1]) | blank)[line]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        known = np.unique(np.concatenate([own for _, own in self.notices]))
        near = known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs
        hits = np.flatnonzero(near & (part[1:] == part[:-1]))
        spans = []
        for _, own in self.notices:
            at = hits[np.isin(pairs[hits], own)]
            least = math.ceil(CONFIRMED * len(own))
            first, last = at[: max(len(at) - least + 1, 0)], at[least - 1 :]
            dense = (last - first < 2 * len(own)) & (part[first] == part[last])
            spans += zip(first[dense].tolist(), (last[dense] + 1).tolist(), strict=True)
        joined: list[list[int]] = []
        for first, last in sorted(spans):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        found = []
        for first, last in joined:
            a, b = int(line[first]), int(line[last])
            if a < b:
                before = int(np.searchsorted(line, a))
                own_words = re.findall(WORD, " ".join(cleaned[a : b + 1]))
                found.append((a, b, " ".join(own_words[first - before : last - before + 1])))
        return found

    def classify(self, lines: list[str], text: np.ndarray) -> list[tuple[int, str, float]]:
        """``(line, family, probability)`` of the notices in lines of the texts numbered ``text``.

        A notice over several lines is reported once, at its first line, and a line that
        names several licences once for each.  What a sentence denies is not reported.
        """
        lines = [DENIED.sub("", x) for x in lines]
        judged = self.judge(lines)
        found = {(line, family): chance for line, family, chance, _ in judged}
        parts = {(line, family) for line, family, _, whole in judged if not whole}
        for line, x in enumerate(lines):
            if "SPDX-" in x and (families := tagged(x)):
                found.pop((line, UNKNOWN), None)
                found |= {(line, family): 1.0 for family in families}
        passages = self.passages(lines, text)
        for k, family, chance, _ in self.judge([words for _, _, words in passages]):
            first, last, _ = passages[k]
            for line in range(first, last + 1):
                found.pop((line, UNKNOWN), None)
                if (line, family) in parts:
                    found.pop((line, family), None)
            inside = {f for line in range(first, last + 1) for f in self.families if (line, f) in found}
            if family not in inside and (family != UNKNOWN or not inside):
                found[first, family] = chance
        return sorted((line, family, chance) for (line, family), chance in found.items())

    def judge(self, lines: list[str]) -> list[tuple[int, str, float, bool]]:
        """``(number, family, probability, whole)`` of the lines or passages that state a licence by themselves.

        ``whole`` tells that they hold a known notice, not only a licence's name.
        """
        if not lines:
            return []
        features, at, pairs, pair_line = paragraph_features(lines)
        chance = _softmax(self.scores(features, at, len(lines)) / self.temperature)
        found = []
        for k in np.flatnonzero(chance[:, 0] < MAX_NONE).tolist():
            if not np.isin(word_hashes([clean(lines[k])])[0], self.words).any():
                continue  # not one word that the model knows from a licence: only hashes that collide
            own = np.unique(pairs[np.searchsorted(pair_line, k) : np.searchsorted(pair_line, k, "right")])
            cover = [(np.isin(p, own).mean(), family) for family, p in self.notices]
            likely = self.families[1 + int(chance[k, 1:].argmax())]
            best = max((c for c, family in cover if family == likely), default=0.0)
            whole = {likely} if best >= CONFIRMED else set()
            families = set(whole)
            if STATED.search(lines[k]):
                families |= {family for family, name in NAMED.items() if name.search(lines[k])}
            if families or LICENSE_LIKE.search(lines[k]):
                found += [(k, f, float(1 - chance[k, 0]), f in whole) for f in sorted(families or {UNKNOWN})]
        return found


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 500, seed: int = 0) -> LicenseModel:
    """Fit to variants of the known notices against lines of at most ``sample`` texts.

    Variants leave out words and are set between words of ordinary lines.  Sampled
    lines that hold a known notice are left out.  An empty table gives a model that
    has seen notices only, plus a few plain sentences' worth of their shuffled words.
    """
    rng = random.Random(seed)
    texts = [r[0] for r in draw(docs.where(F.col(text).isNotNull()), sample, F.col(doc_id)).select(text).collect()]
    plain = sorted({x for t in texts for x in t.split("\n") if x.strip() and not LICENSE_LIKE.search(x)})
    known = [(family, n) for family, notices in NOTICES.items() for n in notices]
    notices = [(family, np.unique(paragraph_features([n])[2])) for family, n in known]
    stated = [clean(n.format("")) for n in [*(n for _, n in known), *OTHER_NOTICES]]
    known_words = np.unique(word_hashes(stated)[0])
    features, at, pairs, pair_line = paragraph_features(plain or [""])
    # Words of the notices themselves, out of order, are no licence either.
    words = [w for _, n in known for w in n.split()]
    shuffled = [" ".join(rng.sample(words, rng.randint(1, 25))) for _ in range(300)]
    # Nor are words that no example has, which most texts hold.
    unseen = [" ".join(f"{rng.getrandbits(48):x}" for _ in range(rng.randint(1, 12))) for _ in range(1000)]
    held = np.zeros(len(plain), bool)
    for _, own in notices:
        hits = np.bincount(pair_line[np.isin(pairs, own)], minlength=max(len(plain), 1))
        held |= hits[: len(plain)] >= CONFIRMED * len(own)
    plain = [line for line, h in zip(plain, held, strict=True) if not h]
    rng.shuffle(plain)
    examples = [(NONE, line) for line in plain[:3000] + shuffled + unseen]
    for family, notice in known:
        for _ in range(40):
            kept = [w for w in notice.split() if rng.random() > 0.08]
            around = rng.choice(plain).split()[: rng.randint(0, 12)] if plain and rng.random() < 0.4 else []
            examples.append((family, " ".join(around + kept)))
    for notice in OTHER_NOTICES:
        examples += [(UNKNOWN, notice.format(f"{rng.getrandbits(48):x}")) for _ in range(40)]
    rng.shuffle(examples)
    families = [NONE, *NOTICES, UNKNOWN]
    truth = np.array([families.index(f) for f, _ in examples])
    features, at, _, _ = paragraph_features([line for _, line in examples])
    fitted = len(examples) * 4 // 5
    model = LicenseModel(families, np.zeros((len(families), 1 << BITS)), np.zeros(len(families)), 1.0, notices, known_words)
    used = at < fitted
    features_fit, at_fit = features[used], at[used]
    right = np.eye(len(families))[truth[:fitted]]
    size = np.sqrt(np.maximum(np.bincount(at_fit, minlength=fitted), 1))
    squares = np.full_like(model.weights, 1e-8)
    for _ in range(40):
        miss = (_softmax(model.scores(features_fit, at_fit, fitted)) - right) / size[:, None]
        step = np.stack([np.bincount(features_fit, m[at_fit], 1 << BITS) for m in miss.T]) / fitted
        squares += step**2
        model.weights -= 0.3 * step / np.sqrt(squares)
        model.bias -= 0.3 * (miss * size[:, None]).mean(0)
    # The temperature that makes the held-out examples most likely calibrates the scores.
    scores = model.scores(features, at, len(examples))[fitted:]
    own = np.arange(len(scores)), truth[fitted:]
    loss = {t: -np.log(_softmax(scores / t)[own] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    model.temperature = min(loss, key=loss.get)
    return model


def scan_licenses(docs: DataFrame, model: LicenseModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, licenses, n_notices, notices`` for every document.

    ``notices`` lists the notices that state a licence: number of the first line from 0,
    family (or ``unknown`` when neither a notice nor a name confirms one) and
    probability; ``licenses`` has the distinct families in order.  Every line of the whole text is
    scored.  A null or empty text has none.  Repeated rows give repeated results, and
    an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int64()), ("license", pa.string()), ("probability", pa.float64())]))
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                split = [(t or "").split("\n") for t in part.column("text").to_pylist()]
                first = np.cumsum([0, *map(len, split)])
                found: list[list[dict]] = [[] for _ in split]
                text = np.repeat(np.arange(len(split)), np.diff(first))
                for line, family, chance in shared.value.classify([x for lines in split for x in lines], text):
                    text_no = int(np.searchsorted(first, line, "right")) - 1
                    number = line - int(first[text_no])
                    found[text_no].append({"line": number, "license": family, "probability": chance})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "notices"]
                )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(
        scan, f"doc_id {id_type}, notices array<struct<line: long, license: string, probability: double>>"
    )
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
        F.size("notices").cast("long").alias("n_notices"),
        "notices",
    )


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    docs = read_documents(spark, folder)
    return scan_licenses(docs, train(docs))
