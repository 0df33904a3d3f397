"""Event, staffing and statistics reports on a few orders made up for the test, against figures worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.calendar import time_parts
from tillsight.plans import  reports, staffing

ORDERS = "order_id string, order_datetime timestamp_ntz, channel string, event_name string, revenue decimal(18,2), gross_profit decimal(18,2), prep_time_minutes double"
EVENTS = "event_name string, start_date date, end_date date, booth_fee int, staff_count int, city string, event_days int"
TUESDAY, FRIDAY = datetime.datetime(2025, 3, 4, 12), datetime.datetime(2025, 3, 7, 12)
WEEK = datetime.timedelta(weeks=1)


def _orders(spark, rows):
    """Orders from (time, channel, event, revenue, profit); each has an id of its own."""
    df = spark.createDataFrame([(f"o{i}", *r[:3], Decimal(r[3]), Decimal(r[4]), 10.0) for i, r in enumerate(rows)], ORDERS)
    return df.select("*", *[v.alias(k) for k, v in time_parts(F.col("order_datetime")).items()])


@pytest.fixture(scope="module")
def events(spark):
    day = TUESDAY.date()
    return spark.createDataFrame([("Fair", day, day, 400, 3, "Ojai", 2), ("Gala", day, day, 100, 1, "Moorpark", 1),
                                  ("Expo", day, day, 280, 1, "Ventura", 1), ("Unsold", day, day, 50, 1, "Oxnard", 1)], EVENTS)


@pytest.fixture(scope="module")
def orders(spark):
    sold = [("Fair", 30, 20)] * 100 + [("Gala", 900, 500)] * 4 + [("Expo", 75, 50)] * 20
    rows = [(TUESDAY, "Vendor Event", *e) for e in sold]
    rows += [(TUESDAY + k * WEEK, "Storefront", None, 900, 600) for k in range(4)]  # Tuesdays that always earn 600
    rows += [(FRIDAY + k * WEEK, "Storefront", None, 1200, p) for k, p in enumerate((700, 900))]
    rows += [(FRIDAY.replace(hour=22), "Storefront", None, 150, 100), (TUESDAY, "Night Market", None, 1000, 800)]
    return _orders(spark, rows)


def test_event_return_after_fee_and_staff(orders, events):
    # Staff cost 22 dollars an hour, ten hours a day: Fair 3 x 2 x 220 = 1320, the others 220.
    found = {r.event_name: r for r in reports.event_roi(orders, events).collect()}
    columns = ("orders", "revenue", "gross_profit", "staff_cost", "net_profit", "roi_pct", "net_profit_per_day", "orders_per_staff_day", "roi_rank", "verdict")
    assert {n: tuple(float(r[c]) if isinstance(r[c], Decimal) else r[c] for c in columns) for n, r in found.items()} == {
        "Fair": (100, 3000.0, 2000.0, 1320.0, 280.0, 16.3, 140.0, 16.7, 3, "REVIEW / DROP"),
        "Gala": (4, 3600.0, 2000.0, 220.0, 1680.0, 525.0, 1680.0, 4.0, 1, "KEEP - priority"),
        "Expo": (20, 1500.0, 1000.0, 220.0, 500.0, 100.0, 500.0, 20.0, 2, "KEEP")}  # exactly twice its cost: kept


def test_improvement_plan(spark, orders, events):
    lines = spark.createDataFrame([("Cola", "Drinks", 10, Decimal(15)), ("Wing Combo", "Combos", 5, Decimal(20)), ("Wings", "Wings", 5, Decimal(30)), ("Fries", "Sides", 9, Decimal(9))],
                                  "item_name string, category string, quantity int, line_profit decimal(18,4)")
    found = {r.lever: (r.worst_case, r.typical_case, r.best_case) for r in staffing.scenario_plan(orders, lines, events).collect()}
    n = 100 + 4 + 20 + 4 + 3 + 1
    # Weak events (Fair 280, Expo 500) give way to two like the strong one (Gala 1680).
    levers = {"events": (-780.0, 2 * 1680 - 780.0, 2 * 1680 - 780.0),
              "staff": (880 - 240.0, 880 - 72.0, 880.0),  # one person less on four Tuesdays; they earned 2400
              "drinks": (0.0, round(n * 0.04 * 1.5), round(n * 0.07 * 1.5)),
              "wings": (round(10 * 0.85 * 6 - 50), round(10 * 0.95 * 6 - 50), 10.0),  # a dollar more on ten units that earn 5
              "late": (55 - 10.0, 55 - 3.0, 55.0)}  # one person less on one late night
    for lever, cases in levers.items():
        assert found[lever] == pytest.approx(cases)
    contribution = 5000 + 2400 + 1700 + 800 - (660 * 6 + 165 * 2) - (780 + 1760) - (3 * 6 * 22 + 85)
    total = 2580 + 808 + n * 0.04 * 1.5 + 7 + 52
    assert found["TOTAL"][1] == round(total)
    assert found["PCT_OF_BASELINE"][1] == pytest.approx(round(100 * round(total) / contribution, 1))
    baseline = staffing.baseline_contribution(orders, events).first()
    assert baseline.baseline_contribution == pytest.approx(contribution)
