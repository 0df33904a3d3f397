"""The refresh of changed months against cleaning everything anew; the changes to the orders are made up for the test."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from frames import mismatch
from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.operators.audit import order_line_enrichment
from tillsight.operators.cleaning import clean
from tillsight.plans import marts, reports
from tillsight.sources.raw import load_raw

OUTPUTS = {"order_line_enrichment": order_line_enrichment, "fact_month_channel": lambda t: marts.fact_month_channel(t.orders),
           "cohort_retention": lambda t: reports.cohort_retention(t.customers, t.orders), "clean_events": lambda t: t.events,
           "category_profitability": lambda t: reports.category_profitability(t.order_items)}
TABLES = {"clean_orders": "orders", "clean_order_items": "order_items", "clean_customers": "customers"}


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return load_raw(spark, sf_small)


def _changes(now, before):
    """Headers that differ between two inputs, as the table of changes lists them; each twice."""
    now, before = now.distinct(), before.distinct()
    gone = before.exceptAll(now).withColumn("change", F.lit("altered"))
    altered = gone.join(now.select("order_id"), "order_id", "left_semi")
    removed = gone.join(now.select("order_id"), "order_id", "left_anti").withColumn("change", F.lit("removed"))
    added = now.join(before.select("order_id"), "order_id", "left_anti").withColumn("change", F.lit("added"))
    rows = altered.unionByName(removed).unionByName(added)
    return rows.unionByName(rows)


def _check(kept, raw):
    want = clean(raw)
    for name in [*TABLES, *OUTPUTS]:
        expected = (getattr(want, TABLES[name]) if name in TABLES else OUTPUTS[name](want)).toPandas()
        found = kept.output(name).toPandas()
        assert list(found.columns) == list(expected.columns)
        columns = [c for c in expected.columns if c != "line_id"]  # which line has which number is open
        assert mismatch(found[columns], expected[columns]) is None, name
    lines = kept.output("clean_order_items").select("line_id", "order_id", "item_name")
    n = lines.count()
    assert {r[0] for r in lines.select("line_id").collect()} == set(range(1, n + 1))
    assert kept.output("order_line_enrichment").join(lines, lines.columns).count() == n


def _folders(run):
    months = {(t, m): v.get("folder") for t, found in run.tables.items() for m, v in found.items()}
    return months | {(n, m): v.get("folder") for n, o in run.outputs.items() for m, v in o.get("months", {"": o}).items()}


@pytest.mark.parametrize("channel, month", [(None, None), ("Storefront", None), (None, "2025-06"), ("Night Market", "2026-01"), ("Storefront", "1999-01")])
def test_headline_figures_from_facts_equal_those_from_orders(spark, sf_small, channel, month):
    orders = jobs.clean_orders(spark, sf_small)
    found = marts.kpis_from_facts(marts.fact_month_channel(orders), marts.fact_customer(orders), channel, month).first()
    assert tuple(found) == pytest.approx(tuple(marts.kpis_selection(orders, channel, month).first()))
