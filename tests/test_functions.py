"""Column functions and small operators, checked on rows the tests build.

Each Spark result is compared with a brute-force Python computation of the same
rule over the same rows. The rows include the odd cases the rules exist for:
labels wrapped in tabs, newlines and no-break spaces, empty partitions, ties,
NULLs and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillsight.config import CHANNELS, DAYPARTS
from tillsight.functions.calendar import daypart, month_abbr, time_parts, weekday_name, weekday_num, year_month
from tillsight.functions.labels import label_key, standardize
from tillsight.functions.numeric import erfc, money, pct, significant
from tillsight.operators.cleaning import dedupe_on_key, discount_share, repeat_gaps, zip_is_valid
from tillsight.session import with_contiguous_id


def test_label_key_strips_every_kind_of_space(spark):
    raw = ["  Storefront", "night market\n", "\tVENDOR EVENT\t", " Storefront ", "Night  Market", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in raw], "v string")
           .select(label_key(F.col("v"))).collect()]
    assert got == ["storefront", "night market", "vendor event", "storefront", "night  market", None]


def test_standardize_maps_variants_and_rejects_unknown_labels(spark):
    df = spark.createDataFrame([(" storefront ",), ("NIGHT MARKET\r\n",), (None,)], "v string")
    got = [r[0] for r in df.select(standardize(F.col("v"), CHANNELS, "channel")).collect()]
    assert got == ["Storefront", "Night Market", None]
    bad = spark.createDataFrame([("Kiosk",)], "v string")
    with pytest.raises(PySparkException, match="unknown channel: Kiosk"):
        bad.select(standardize(F.col("v"), CHANNELS, "channel")).collect()


def _daypart_py(hour: int) -> str:
    for upper, label in DAYPARTS:
        if hour <= upper:
            return label
    return DAYPARTS[-1][1]


def test_calendar_parts_match_python(spark):
    stamps = [dt.datetime(2025, 1, 1, 9, 0, 0) + dt.timedelta(hours=7 * i, minutes=13 * i) for i in range(300)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    parts = time_parts(F.col("ts"))
    rows = df.select("ts", *[v.alias(k) for k, v in parts.items()], year_month(F.col("ts")).alias("ym"),
                     month_abbr(F.col("ts")).alias("mon"), weekday_num(F.col("ts")).alias("wd"),
                     weekday_name(F.col("ts")).alias("wn")).collect()
    for r in rows:
        s = r["ts"]
        assert r["order_date"] == s.date()
        assert r["hour"] == s.hour
        assert r["wd"] == s.weekday() and r["day_of_week_num"] == s.weekday()
        assert r["wn"] == s.strftime("%A") == r["day_of_week"]
        assert r["mon"] == s.strftime("%b") == r["month_name"]
        assert r["ym"] == s.strftime("%Y-%m")
        assert r["quarter"] == f"Q{(s.month - 1) // 3 + 1}"
        assert r["is_weekend"] == (s.weekday() >= 5)
        assert r["daypart"] == _daypart_py(s.hour)


def test_daypart_edges(spark):
    df = spark.range(0, 24).select(F.col("id").cast("int").alias("h"))
    got = {r["h"]: r["d"] for r in df.select("h", daypart(F.col("h")).alias("d")).collect()}
    assert got == {h: _daypart_py(h) for h in range(24)}


def test_money_rounds_half_up_to_cents(spark):
    vals = [Decimal("1.005"), Decimal("2.675"), Decimal("-1.005"), Decimal("0.004"), Decimal("12345.994999")]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(18,6)")
    got = [r[0] for r in df.select(money(F.col("v"))).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("-1.01"), Decimal("0.00"), Decimal("12345.99")]


def test_pct_is_null_when_the_base_is_zero(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (None, 2)], "n int, d int")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [33.3, None, None]


def test_erfc_matches_math(spark):
    xs = [i / 20 for i in range(0, 121)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for x, v in df.select("x", erfc(F.col("x"))).collect():
        assert abs(v - math.erfc(x)) <= 1.2e-7 * max(1.0, math.erfc(x)) + 1e-12


def test_significant_digits(spark):
    df = spark.createDataFrame([(0.000123456,), (1.4049e-22,), (0.0451,)], "v double")
    got = [r[0] for r in df.select(significant(F.col("v"), 2)).collect()]
    assert got == [0.00012, 1.4e-22, 0.045]


def test_contiguous_id_numbers_every_row_once(spark):
    rows = [(i, f"k{i % 7}") for i in range(1000)]
    # Twelve partitions for 1000 rows after a filter leave some partitions empty.
    df = spark.createDataFrame(rows, "v int, k string").repartition(12, "k").filter(F.col("v") % 3 != 0)
    out = with_contiguous_id(df, "rid").collect()
    expected = sorted(v for v, _ in rows if v % 3 != 0)
    assert sorted(r["rid"] for r in out) == list(range(1, len(expected) + 1))
    assert sorted(r["v"] for r in out) == expected


def test_zip_validity(spark):
    # Made-up ZIP entries in the shapes a till system produces.
    zips = ["90012", "9001", "90012-1234", "9OO12", " 90012", "90012\n", "", "N/A", None, "93065"]
    df = spark.createDataFrame([(z,) for z in zips], "z string")
    got = [r[0] for r in df.select(zip_is_valid(F.col("z"))).collect()]
    assert got == [True, False, False, False, False, False, False, False, False, True]


def test_dedupe_on_key_collapses_copies_and_rejects_conflicts(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, "x"), ("c", 3, "y")],
                               "k string, v int, s string")
    got = {r["k"]: (r["v"], r["s"], r["_copies"]) for r in dedupe_on_key(df, "k", "k").collect()}
    assert got == {"a": (1, None, 2), "b": (2, "x", 1), "c": (3, "y", 1)}
    clash = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(PySparkException, match="k is repeated with different values: a"):
        dedupe_on_key(clash, "k", "k").collect()


def test_repeat_gaps_match_brute_force(spark):
    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    rows = []
    rng = np.random.default_rng(7)
    for c in range(6):
        for j in range(int(rng.integers(1, 15))):
            ts = base + dt.timedelta(days=int(rng.integers(0, 40)), hours=int(rng.integers(0, 12)))
            rows.append((f"O{c}-{j:03d}", f"C{c}", ts))
    # Two orders of one customer at the same instant: the order id breaks the tie.
    rows += [("O9-001", "C9", base), ("O9-000", "C9", base), ("O9-002", "C9", base + dt.timedelta(days=3))]
    df = (spark.createDataFrame(rows, "order_id string, customer_id string, order_datetime timestamp_ntz")
          .withColumn("order_date", F.to_date("order_datetime")))
    got = {r["order_id"]: r["days_to_repeat_order"] for r in repeat_gaps(df).collect()}
    expected = {}
    for c in {r[1] for r in rows}:
        mine = sorted((r[2], r[0]) for r in rows if r[1] == c)
        for i, (ts, oid) in enumerate(mine):
            expected[oid] = None if i == 0 else (ts.date() - mine[i - 1][0].date()).days
    assert got == expected


def test_discount_share_rounds_the_exact_quotient_once(spark):
    from decimal import ROUND_HALF_UP
    rng = np.random.default_rng(11)
    rows = [(Decimal("2.00"), Decimal("18.25"), Decimal("75.25")), (Decimal("0.00"), Decimal("5.00"), Decimal("9.00")),
            (Decimal("3.00"), Decimal("0.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("1.00"), Decimal("3.00"))]
    for _ in range(400):
        o = Decimal(int(rng.integers(1, 20000))) / 100
        l = Decimal(int(rng.integers(0, int(o * 100) + 1))) / 100
        rows.append((Decimal(int(rng.integers(0, 5000))) / 100, l, o))
    df = spark.createDataFrame(rows, "d decimal(18,2), l decimal(18,2), o decimal(18,2)")
    got = [r[0] for r in df.select(discount_share(F.col("d"), F.col("l"), F.col("o"))).collect()]
    for (d, l, o), g in zip(rows, got):
        want = None if o == 0 else (d * l / o).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert g == want, (d, l, o, g, want)


def test_money_pct_rounds_the_exact_quotient(spark):
    from decimal import ROUND_HALF_UP
    from tillsight.functions.numeric import money_pct
    rows = [(Decimal("33.30"), Decimal("48.00")), (Decimal("-33.30"), Decimal("48.00")), (Decimal("0.00"), Decimal("5.00")),
            (Decimal("1.00"), Decimal("0.00")), (Decimal("2.00"), Decimal("3.00")), (Decimal("-1.00"), Decimal("-8.00"))]
    rng = np.random.default_rng(5)
    for _ in range(300):
        rows.append((Decimal(int(rng.integers(-5000, 20000))) / 100, Decimal(int(rng.integers(1, 20000))) / 100))
    df = spark.createDataFrame(rows, "g decimal(18,2), r decimal(18,2)")
    got = [r[0] for r in df.select(money_pct(F.col("g"), F.col("r"), 2)).collect()]
    for (g, r), v in zip(rows, got):
        want = None if r == 0 else float((100 * g / r).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert v == want, (g, r, v, want)


def test_display_labels(spark):
    from tillsight.functions.labels import dollars, hour_label, percent
    amounts = spark.createDataFrame([(-1234.5, 0.12345), (0.4, 1.0), (1999999.5, -0.005), (-0.2, 0.0), (None, None)], "amount double, share double")
    assert [tuple(r) for r in amounts.coalesce(1).select(dollars(F.col("amount")), percent(F.col("share"))).collect()] == [
        ("-$1,235", "12.3%"), ("$0", "100.0%"), ("$2,000,000", "-0.5%"), ("$0", "0.0%"), (None, None)]
    hours = spark.createDataFrame([(h,) for h in (0, 11, 12, 13, 23, None)], "hour int").coalesce(1)
    assert [r[0] for r in hours.select(hour_label(F.col("hour"))).collect()] == ["12am", "11am", "12pm", "1pm", "11pm", None]
