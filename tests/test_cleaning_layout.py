"""How the clean tables are laid out and numbered, which results don't show."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest

from tillsight import jobs
from tillsight.operators.cleaning import clean
from tillsight.sinks.tables import bucket_count
from tillsight.sources.raw import load_raw, read_table


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_headers_and_lines_are_joined_without_a_shuffle(spark, sf_small, no_broadcast):
    tables = jobs.clean_tables(spark, sf_small)
    joined = tables.lines_distinct.join(tables.orders_std.select("order_id", "channel"), "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lines_are_numbered_in_the_order_of_their_raw_columns(spark, sf_small):
    raw = load_raw(spark, sf_small)
    stored = clean(raw, out=f"{tempfile.mkdtemp(prefix='layout-test-')}/clean/one", buckets=3)
    key = lambda r: (r.order_id, r.item_id is None, r.item_id, r.level_id is None, r.level_id or 0, r.quantity, r.unit_price)
    for tables in (stored, clean(raw)):
        lines = sorted(tables.order_items.collect(), key=lambda r: r.line_id)
        assert [r.line_id for r in lines] == list(range(1, len(lines) + 1))
        assert list(map(key, lines)) == sorted(map(key, lines))


def test_a_bucket_holds_no_more_when_the_input_grows(spark):
    per_bucket = [size / bucket_count(spark, size) for size in (10**9, 6 * 10**9, 10**11)]
    assert max(per_bucket) <= 8 << 20


def test_a_bucket_holds_no_more_rows_when_files_compress_well(spark, sf_small):
    folder, tasks = tempfile.mkdtemp(prefix="layout-test-"), spark.sparkContext.defaultParallelism
    n = tasks * 600_000
    for table, rows in (("raw_orders", 0), ("raw_order_items", n)):  # one made-up line over and over takes next to no space
        row = spark.read.parquet(f"{sf_small}/{table}.parquet").limit(1).collect()
        one = spark.createDataFrame(row, spark.read.parquet(f"{sf_small}/{table}.parquet").schema)
        spark.range(rows).crossJoin(one).drop("id").write.parquet(f"{folder}/{table}.parquet")
    raw = replace(load_raw(spark, sf_small), orders=read_table(spark, folder, "raw_orders"), order_items=read_table(spark, folder, "raw_order_items"))
    assert n / jobs._buckets(spark, folder, "raw_order", raw) <= 1 << 19
