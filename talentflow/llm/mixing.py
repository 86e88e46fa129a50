"""Mix sources to target weights by Pareto order sampling.

Only built-in column expressions are used.  Each source gets a word target.  A
document is first taken as many whole times as its expected number of copies has
units; the rest of the target is filled in the order of random odds divided by
inclusion odds, which gives a sample of fixed size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm.common import WORD, read_documents, stage, uniform

#: Steps into which the sampling order of a source is cut to find where its sample ends.
STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    The sources, in code-point order with null last, take the weights in turn and
    share the sum of all sizes by them.  A target stops at ``max_copies`` times its
    source's size and the excess is shared among the others by weight.  Sorting the
    sources by that limit per weight gives the end of this resharing in one pass.
    """
    # One row per source, already aggregated.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_copies)).alias("most"),
    )
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    stopped = weighed.withColumn("stopped", F.col("most") * left_weight <= F.col("weight") * left)
    free = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("stopped"), F.col("most"))).over(everything), F.lit(0.0)
    )
    free_weight = F.sum(F.when(~F.col("stopped"), F.col("weight"))).over(everything)
    return stopped.select(
        "source",
        "source_size",
        F.when(F.col("stopped"), F.col("most")).otherwise(F.col("weight") * free / free_weight).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every document.

    ``size`` is the number of words (0 for a null text), ``copies`` how often the mix
    takes the document, at most ``max_copies``, and ``taken`` the words that gives.
    The words taken from a source miss its target by half a document at most.
    ``preference`` (a column of numbers above 0; null counts as 1) makes documents
    of a source more or less likely.  The draw depends on ids and ``seed`` only, so
    reruns agree.  A null source is a source of its own, and repeated rows are
    separate documents.  An empty table gives an empty result.

    The end of a source's sample is found from sums over steps of the sampling
    order; only the documents of the one step that holds the end are sorted.
    """
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    measured = stage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            uniform(F.col(doc_id), seed=seed).alias("draw"),
            liking.alias("liking"),
        ),
        "mix-sizes",
    )
    sizes = measured.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked")
    )
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "name")
    plan = stage(
        targets.join(
            sizes.select(F.col("source").alias("liked_name"), "liked"),
            F.col("name").eqNullSafe(F.col("liked_name")),
        ).drop("liked_name"),
        "mix-targets",
    )
    # Copies expected of a document; their fraction is its probability of one copy more.
    expected = F.least(
        F.lit(float(max_copies)), F.coalesce(F.col("target") * F.col("liking") / F.col("liked"), F.lit(0.0))
    )
    chance = F.col("expected") - F.col("whole")
    odds = (F.col("draw") / (1 - F.col("draw"))) / (chance / (1 - chance))
    ranked = (
        measured.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected"))
        .withColumn("open", F.col("whole") < max_copies)
        .withColumn("order", F.when(chance > 0, odds / (1 + odds)).otherwise(1.0))
        .withColumn("step", F.least(F.floor(F.col("order") * STEPS), F.lit(STEPS - 1)))
    )
    steps = ranked.groupBy("name", "step").agg(
        F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).alias("in_step"),
        F.sum(F.col("whole") * F.col("size")).alias("whole_words"),
        F.first("target").alias("target"),
    )
    by_source = Window.partitionBy("name")
    rest = F.col("target") - F.sum("whole_words").over(by_source)
    before = F.sum("in_step").over(by_source.orderBy("step")) - F.col("in_step")
    ends = stage(
        steps.select("name", "step", "in_step", rest.alias("rest"), before.alias("before"))
        .where("before < rest")
        .groupBy(F.col("name").alias("end_name"))
        .agg(
            F.max("step").alias("end_step"),
            F.max("before").alias("before"),
            F.first("rest").alias("rest"),
        ),
        "mix-ends",
    )
    placed = ranked.join(ends, F.col("name").eqNullSafe(F.col("end_name")), "left")
    clear = placed.where(F.coalesce(F.col("step") != F.col("end_step"), F.lit(True))).withColumn(
        "more", F.coalesce(F.col("step") < F.col("end_step"), F.lit(False))
    )
    in_order = Window.partitionBy("name").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).over(in_order)
    last = placed.where(F.col("step") == F.col("end_step")).withColumn(
        "more", reached - F.col("size") / 2 <= F.col("rest")
    )
    copies = F.col("whole") + (F.col("more") & F.col("open")).cast("long")
    return clear.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix weighted 1, 2, 3 by source takes."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
