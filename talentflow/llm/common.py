"""What the corpus operators share: reading documents, work tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.sources.tables import table_path
from talentflow.sources.workspace import new_output_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work table in the shared folder and read it back.

    Later steps then start from files that outlive any executor, and the planner
    knows the table's true size when it chooses joins.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row's identity and content, equal for repeated rows only."""
    return F.xxhash64(doc_id.isNull(), doc_id, text.isNull(), text)


def uniform(*columns: Column, seed: int = 0) -> Column:
    """A number in (0, 1) that depends on the columns' values only, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def draw(df: DataFrame, n: int, *by: Column, seed: int = 0) -> DataFrame:
    """``n`` rows, or all if there are fewer, drawn evenly by hashes of the columns ``by``.

    The cut-off is found from the hashes alone, so that only drawn rows are moved.
    """
    place = uniform(*by, seed=seed)
    last = df.select(place.alias("place")).orderBy("place").limit(n).agg(F.max("place")).first()[0]
    return df.where(place <= F.lit(last)).orderBy(place).limit(n)
