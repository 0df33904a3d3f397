"""Opening hours, the staffing pilot, the stock plan and changed orders against brute force over the clean tables."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.operators.cleaning import clean
from tillsight.sources.raw import read_table

START = datetime.date(2025, 1, 6)  # a Monday
DAY = datetime.timedelta(days=1)


def test_stock_plan(spark, sf_mid):
    tables = jobs.clean_tables(spark, sf_mid)
    booked = {(r.event_name, r.event_date): r.booked_attendance for r in read_table(spark, sf_mid, "event_attendance").collect()}
    sold = {r.order_id: (r.event_name, r.order_date) for r in tables.orders.where("channel = 'Vendor Event'").select("order_id", "event_name", "order_date").collect()}
    last = tables.orders.agg(F.max("order_date")).first()[0]
    past = {d for d in sold.values() if booked.get(d, 0) > 0}
    levels = {r.level_id: r.level_name for r in tables.raw.spice_levels.collect()}
    units = defaultdict(lambda: defaultdict(int))
    for r in tables.order_items.select("order_id", "item_id", "item_name", "level_id", "quantity").collect():
        if sold.get(r.order_id) in past:
            units["item", r.item_id, r.item_name][sold[r.order_id]] += r.quantity
            if r.level_id in levels:
                units["spice", r.level_id, levels[r.level_id]][sold[r.order_id]] += r.quantity
    want = {}
    for thing, by_day in units.items():
        rates = sorted(by_day.get(d, 0) / booked[d] for d in past)
        for (event, date), n in booked.items():
            if date > last:
                want[event, date, *thing] = (n, n * sum(by_day.values()) / sum(booked[d] for d in past), n * rates[math.ceil(9 * len(past) / 10) - 1])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.event_stock_plan(spark, sf_mid).collect()}
    assert found.keys() == want.keys() and len(found) > 100
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_whole_till_run_skips_what_needs_events(spark, sf_small, monkeypatch):
    full = {r.output_name: (r.status, r.notice) for r in jobs.pos_refresh_all(spark, sf_small).collect()}
    assert len(full) == 24 and set(full.values()) == {("written", None)}
    tables = jobs.pos_clean_tables(spark, sf_small)
    monkeypatch.setattr(jobs, "pos_clean_tables", lambda *_: replace(tables, orders=tables.orders.where("channel != 'Vendor Event'")))
    part = {r.output_name: (r.status, r.rows, r.notice) for r in jobs.pos_refresh_all(spark, sf_small).collect()}
    assert part.keys() == full.keys()
    skipped = {name for name, (status, _, _) in part.items() if status == "skipped"}
    assert skipped == {"labor_rate_sensitivity", "attendance_scenarios", "weekday_breakeven", "claim_tests", "scenario_plan"}
    assert all(rows is None and "Vendor Event" in notice for name, (_, rows, notice) in part.items() if name in skipped)
