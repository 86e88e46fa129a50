"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the one before it kept
and returns the columns of ``documents``; the last one returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import language_id, line_dedup, mixing, near_dedup, packing
from talentflow.llm.common import read_documents, row_key, stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a language that most of their words are in."""
    return language_id.keep_identified(docs, language_id.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier place has; drop documents that held nothing else."""
    cut = line_dedup.remove_repeated_lines(docs).where(
        F.col("n_removed").eqNullSafe(0) | F.col("new_text").rlike(r"[^\x20\x09-\x0D]")
    )
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    found = near_dedup.near_duplicates(docs).where("kept")
    alone = F.when(F.col("component").isNull(), F.col("row"))
    stays = found.groupBy("component", alone.alias("alone")).agg(F.min("row").alias("row")).select("row")
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.struct("*").alias("doc"))
    return keyed.join(stays, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.struct("*").alias("doc"))
    mixed = mixing.mix_sources(keyed.select("row", "doc.text", "doc.source"), doc_id="row")
    copies = mixed.groupBy(F.col("doc_id").alias("row")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return keyed.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
