"""Remove repeated lines: first whole runs, found by winnowing over line hashes, then single lines.

Of every few neighbouring lines the one with the smallest hash is a fingerprint, so
two equal runs always share one.  From the fingerprints that occur twice, matches are
extended both ways, and all occurrences of a run but the first are deleted.  Lines
that repeat by themselves, between differing neighbours, are looked up one by one in
what is left.

A line or passage may be in a third of all texts.  So no occurrence ever looks for the
others: the texts are told which places come first, or are the only ones, and find
their later ones by subtraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.common import WORD, read_documents, row_key, stage

#: Number, 128-bit hash and length test of each line that holds a word.
UNITS = r"""transform(
    filter(transform(split(text, '\n'), (l, i) -> struct(i, l)), x -> x.l RLIKE '[^\\x20\\x09-\\x0D]'),
    x -> struct(x.i AS i, xxhash64(x.l) AS h, xxhash64(1, x.l) AS g, {alone} AS alone))"""
#: Positions, from 1, of the smallest hash in every {m} neighbouring lines.
MINIMA = """CASE WHEN size(units) >= {m} THEN array_distinct(transform(sequence(1, size(units) - {m} + 1),
    s -> array_min(transform(slice(units, s, {m}), (u, k) -> struct(u.h, u.g, s + k AS at))).at))
    ELSE CAST(array() AS array<int>) END"""
#: Positions at which runs of {m} lines start that hold one of the lines ``shared``.
STARTS = """array_distinct(flatten(transform(shared,
    at -> sequence(greatest(at - {m} + 1, 1), least(at, size(units) - {m} + 1)))))"""
RUN_HASHES = """transform(starts, s -> struct(s AS at,
    xxhash64(slice(units, s, {m}).h) AS h, xxhash64(1, slice(units, s, {m}).g) AS g))"""
KEY = ["key", "key2"]


def _less(all_places: str, some: str) -> str:
    return f"array_except({all_places}, coalesce({some}, CAST(array() AS array<int>)))"


def _first_places(places: DataFrame) -> DataFrame:
    """Per document, the positions ``first`` whose hash no earlier place has."""
    first = places.groupBy("h", "g").agg(F.min(F.struct("doc_id", *KEY, "at")).alias("place"))
    return first.select("place.*").groupBy(*KEY).agg(F.collect_set("at").alias("first"))


def _without_runs(units: DataFrame, m: int) -> DataFrame:
    """``units`` with the positions ``gone``, which lie in a later occurrence of ``m`` or more lines."""
    minima = units.withColumn("minima", F.expr(MINIMA.format(m=m)))
    prints = minima.select(*KEY, "units", F.explode("minima").alias("at")).select(
        *KEY, "at", F.expr("units[at - 1].h").alias("h"), F.expr("units[at - 1].g").alias("g")
    )
    own = prints.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in (*KEY, "at")])
    unshared = own.where("n = 1").groupBy(*KEY).agg(F.collect_list("at").alias("unshared"))
    runs = (
        minima.join(unshared, KEY, "left")
        .withColumn("shared", F.expr(_less("minima", "unshared")))
        .select("doc_id", *KEY, "units", F.expr(STARTS.format(m=m)).alias("starts"))
    )
    places = runs.select("doc_id", *KEY, F.explode(F.expr(RUN_HASHES.format(m=m))).alias("run"))
    first = _first_places(places.select("doc_id", *KEY, "run.*"))
    later = f"array_distinct(flatten(transform({_less('starts', 'first')}, s -> sequence(s, s + {m} - 1))))"
    return runs.join(first, KEY, "left").select("doc_id", *KEY, "units", F.expr(later).alias("gone"))


def _without_single_lines(units: DataFrame) -> DataFrame:
    """``key, key2, gone``: the line numbers of ``gone`` and of single lines that an earlier place has."""
    rest = units.withColumn(
        "rest",
        F.expr(
            "CASE WHEN size(units) = 0 THEN CAST(array() AS array<int>) ELSE "
            "filter(array_except(sequence(1, size(units)), gone), at -> units[at - 1].alone) END"
        ),
    )
    places = rest.select("doc_id", *KEY, "units", F.explode("rest").alias("at")).select(
        "doc_id", *KEY, "at", F.expr("units[at - 1].h").alias("h"), F.expr("units[at - 1].g").alias("g")
    )
    gone = f"transform(concat(gone, {_less('rest', 'first')}), at -> units[at - 1].i)"
    return rest.join(_first_places(places), KEY, "left").select(*KEY, F.expr(gone).alias("gone"))


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    long_line_words: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 3,
) -> DataFrame:
    """All columns of ``docs`` as ``doc``, with ``new_text``, ``n_lines`` and ``n_removed``.

    A line goes when it lies in a run of ``min_lines`` non-blank lines that also starts
    at an earlier place, in the order of ids and lines, in any text.  By default every
    line is a run of its own; runs of ``window`` lines are then removed first, which
    leaves fewer single lines to look up.  With longer runs, only a line of at least
    ``long_line_words`` words is one of its own.  Runs may overlap.

    A null text stays null, and blank lines stay.  Rows that repeat both id and text
    count as one document.  Texts of any length are read whole.  Columns of ``docs`` may
    bear any name.  An empty table gives an empty result.
    """
    word = WORD.replace("\\", r"\\")
    alone = "true" if min_lines == 1 else f"regexp_count(x.l, '{word}') >= {long_line_words}"
    same = [F.col(doc_id).isNull(), F.col(doc_id), F.col(text).isNull(), F.col(text)]
    keys = [row_key(F.col(doc_id), F.col(text)).alias("key"), F.xxhash64(F.lit(1), *same).alias("key2")]
    units = (
        docs.where(F.col(text).isNotNull())
        .select(F.col(doc_id).alias("doc_id"), *keys, F.col(text).alias("text"))
        .select("doc_id", *KEY, F.expr(UNITS.format(alone=alone)).alias("units"))
        .dropDuplicates(KEY)
    )
    units = stage(units, "line-hashes")
    left = stage(_without_runs(units, window if min_lines == 1 else min_lines), "line-runs")
    gone = _without_single_lines(left).where("size(gone) > 0")
    lines = F.split(F.col("doc")[text], "\n")
    rest = F.expr("array_except(sequence(0, size(lines) - 1), gone)")
    return (
        docs.select(F.struct("*").alias("doc"), *keys)
        .join(gone, KEY, "left")
        .withColumn("lines", lines)
        .select(
            "doc",
            F.when(F.col("gone").isNull(), F.col("doc")[text])
            .otherwise(F.array_join(F.transform(rest, lambda i: F.col("lines")[i]), "\n"))
            .alias("new_text"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        )
    )


def remove_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines, and how many those were."""
    return remove_repeated_lines(read_documents(spark, folder)).select(
        "doc.doc_id", "n_lines", "n_removed", F.col("new_text").alias("text")
    )
