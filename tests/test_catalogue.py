"""Published tables: replaced whole, read by month, and never in place of a table with files of its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.sinks.catalogue import publish


def test_publishing_again_gives_the_same_rows_and_months_are_pruned(spark, sf_small):
    first, second = (sorted(map(tuple, jobs.publish_clean_tables(spark, sf_small).collect()), key=str) for _ in range(2))
    assert first == second
    month = next(r[1] for r in first if r[0] == "orders")
    files = spark.sql(f"SELECT * FROM orders WHERE order_month = '{month}'").select(F.input_file_name()).distinct().collect()
    assert files and all(f"order_month={month}" in f[0] for f in files)
    plan = spark.sql(f"SELECT count(*) FROM order_items WHERE order_month = '{month}'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_a_table_with_files_of_its_own_is_not_replaced(spark, tmp_path):
    spark.catalog.setCurrentDatabase("default")
    path = tmp_path / "own"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS made_for_test LOCATION '{path}'")
    spark.sql("CREATE TABLE made_for_test.menu USING parquet AS SELECT 1 AS kept")
    spark.catalog.setCurrentDatabase("made_for_test")
    try:
        with pytest.raises(ValueError):
            publish(spark.range(3), "menu", str(tmp_path / "new"))
        assert spark.table("made_for_test.menu").first()["kept"] == 1
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_clean_orders_and_lines_are_joined_without_a_shuffle(spark, sf_small):
    tables, before = jobs.clean_tables(spark, sf_small), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables.order_items.join(tables.orders, "order_id").select("order_id", "line_id", "channel")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == tables.order_items.count()
