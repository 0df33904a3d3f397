"""Reports on a few rows made up for the test, against answers worked out by hand."""

from __future__ import annotations

import datetime
import shutil
import tempfile
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from frames import mismatch

from tillsight import jobs
from tillsight.functions.numeric import pct
from tillsight.plans import reports
from pyspark.sql import functions as F

DAY = datetime.date(2025, 1, 7)


def test_prep_time_by_volume_counts_the_orders_of_each_hour(spark):
    rows = [(DAY, "Storefront", 12, 8.0)] * 10 + [(DAY, "Storefront", 13, 16.0)] * 11 + [(DAY, "Vendor Event", 12, 15.0), (DAY, "Vendor Event", 12, None)]
    got = reports.prep_vs_volume(spark.createDataFrame(rows, "order_date date, channel string, hour int, prep_time_minutes double"))
    found = {(r["channel"], r["bucket_order"]): (r["orders"], r["avg_prep_min"], r["pct_orders_over_15min"]) for r in got.collect()}
    assert found == {("Storefront", 1): (10, 8.0, 0.0), ("Storefront", 2): (11, 16.0, 100.0), ("Vendor Event", 1): (1, 15.0, 0.0)}


def test_top_items_keep_ties_and_share_of_all_profit(spark):
    money = lambda x: Decimal(x)
    rows = [(1, "Wings", "Wings", 2, money("20"), money("0"), money("10")), (2, "Fries", "Sides", 1, money("30"), money("10"), money("5")),
            (3, "Cola", "Drinks", 1, money("8"), money("0"), money("5"))]
    schema = "item_id long, item_name string, category string, quantity int, line_revenue decimal(18,4), line_discount decimal(18,4), line_profit decimal(18,4)"
    got = {r["item_name"]: r for r in reports.top_items_by_profit(spark.createDataFrame(rows, schema), 2).collect()}
    assert {n: (r["profit_rank"], r["revenue_rank"], r["margin_pct"], r["pct_of_total_profit"]) for n, r in got.items()} == {
        "Wings": (1, 1, 50.0, 50.0), "Fries": (2, 1, 25.0, 25.0), "Cola": (2, 3, 62.5, 25.0)}


def test_percentages_round_an_exact_half_up(spark):
    assert spark.range(1).select(pct(F.lit(23), F.lit(80), 1)).first()[0] == 28.8


def test_comparison_sees_a_changed_cent():
    frame = lambda *x: pd.DataFrame({"k": range(len(x)), "amount": [Decimal(v) for v in x]})
    assert mismatch(frame("1200.00", "3.25"), frame("1200.00", "3.25")) is None
    assert mismatch(frame("1200.87", "3.25"), frame("1200.00", "3.25")) is not None


def test_replaced_inputs_are_noticed_and_earlier_frames_still_read(spark, sf_small, odd):
    folder = Path(tempfile.mkdtemp(prefix="replaced-inputs-"))
    put = lambda source: [shutil.copyfile(f, folder / f.name) for f in Path(source).glob("*.parquet")]
    put(sf_small)
    before = jobs.clean_orders(spark, str(folder))
    streamed, n = jobs.streaming_channel_day_sales(spark, str(folder)).agg(F.sum("orders")).first()[0], before.count()
    put(odd)
    assert jobs.clean_orders(spark, str(folder)).count() == jobs.clean_orders(spark, odd).count() != n
    assert jobs.streaming_channel_day_sales(spark, str(folder)).agg(F.sum("orders")).first()[0] != streamed
    assert before.count() == n
