"""Writers for report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` values as one text file, in ``line_no`` order.

    Text reports are bounded by the dimension tables, so a single ordered
    file is both cheap and what a reader of the report expects.
    """
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)


def write_json_lines(objects: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON lines, in ``seq`` order."""
    ordered = objects.repartition(1).sortWithinPartitions("seq")
    ordered.select(F.col("json").alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_tables_jdbc(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str], mode: str = "overwrite"
) -> None:
    """Write loaded tables to an external SQL database over JDBC.

    ``tables`` maps table names to DataFrames, for example the
    ``departments``, ``jobs`` and ``hired_employees`` tables of a finished
    load.  Spark writes each table from its partitions in parallel; set
    ``numPartitions`` in ``properties`` to bound the number of connections.
    """
    for name, df in tables.items():
        df.write.jdbc(url=url, table=name, mode=mode, properties=properties)
