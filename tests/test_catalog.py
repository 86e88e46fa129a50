"""Catalog tables: create if absent, publish new versions, list with counts."""

import uuid

from talentflow.operators import merge
from talentflow.sources.catalog import create_tables, list_tables, publish_table, table_location


def test_create_publish_and_list(spark, tmp_path):
    db = f"tf_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    root = str(tmp_path)
    assert sorted(create_tables(spark, root, db)) == sorted(f"{db}.{t}" for t in ("departments", "jobs", "hired_employees"))
    assert create_tables(spark, root, db) == []
    name = f"{db}.departments"
    first = publish_table(spark, name, spark.createDataFrame([(1, "Sales")], "id bigint, department string"), root)
    old_location = table_location(spark, name)
    batch = spark.createDataFrame([(1, "Legal"), (2, "Ops")], "id bigint, department string")
    merged = publish_table(spark, name, merge.upsert(first, batch, "id"), root)
    assert sorted(map(tuple, merged.collect())) == [(1, "Legal"), (2, "Ops")]
    assert table_location(spark, name) != old_location
    counts = {r["table_name"]: r["row_count"] for r in list_tables(spark, db).collect()}
    assert counts == {"departments": 2, "jobs": 0, "hired_employees": 0}
