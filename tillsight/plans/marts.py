"""Dashboard marts, dimension codes, filtered views and pivots.

The marts are additive pre-aggregates (sums and counts, never means), so any
channel/month selection re-aggregates them exactly. The filtered views take an
optional channel and an optional 'yyyy-MM' month; a missing value means "all".
Fixed domains (channels, weekdays, hours, spice levels, menu categories, the month
range of the data) are small DataFrames left-joined to the aggregates so that empty
cells show as zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import CHANNELS, DASHBOARD_HOURS, SPICE_LEVELS, WEEKDAYS
from tillsight.functions.calendar import year_month
from tillsight.functions.numeric import dbl, ratio
from tillsight.session import with_contiguous_id

NOT_SPICED = "Not Applicable"


def _ym() -> Column:
    return year_month(F.col("order_date")).alias("year_month")


def _zero(c: str, typ: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(typ)).alias(c)


def scope(df: DataFrame, channel: str | None = None, month: str | None = None,
          month_col: str = "year_month") -> DataFrame:
    """Optional equality filters on channel and on 'yyyy-MM' month."""
    if channel is not None:
        df = df.filter(F.col("channel") == channel)
    if month is not None:
        if month_col not in df.columns:
            df = df.withColumn(month_col, year_month(F.col("order_date")))
        df = df.filter(F.col(month_col) == month)
    return df


# ---------------------------------------------------------------- facts

def fact_month_channel(orders: DataFrame) -> DataFrame:
    """Orders, revenue, profit, discount and prep sums per month and channel (additive)."""
    return (orders.groupBy(_ym(), "channel")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"),
                 F.sum("gross_profit").alias("gross_profit"),
                 F.sum(F.coalesce(F.col("discount_amount"), F.lit(0))).cast("decimal(28,2)").alias("discount"),
                 F.sum("prep_time_minutes").alias("prep_sum"),
                 F.count("prep_time_minutes").alias("prep_n")))


def fact_hour(orders: DataFrame) -> DataFrame:
    """Orders and prep sums per month, channel and hour."""
    return (orders.groupBy(_ym(), "channel", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("prep_time_minutes").alias("prep_sum"),
                 F.count("prep_time_minutes").alias("prep_n")))


def fact_heat(orders: DataFrame) -> DataFrame:
    """Order counts per month, channel, weekday and hour."""
    return (orders.groupBy(_ym(), "channel", "day_of_week_num", "hour")
            .agg(F.count(F.lit(1)).alias("n")))


def fact_dow(orders: DataFrame) -> DataFrame:
    """Orders, revenue and profit per month, channel and weekday."""
    return (orders.groupBy(_ym(), "channel", "day_of_week_num")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"),
                 F.sum("gross_profit").alias("gross_profit")))


def fact_item(lines: DataFrame) -> DataFrame:
    """Units, net revenue and profit per month, channel and item (from enriched lines)."""
    return (lines.groupBy("year_month", "channel", "item_name")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("net_revenue").cast("decimal(28,4)").alias("net_revenue"),
                 F.sum("line_profit").cast("decimal(28,4)").alias("gross_profit")))


def fact_spice(lines: DataFrame, spice_levels: DataFrame) -> DataFrame:
    """Units of spiced lines per month, channel and spice level."""
    s = spice_levels.select(F.col("level_name").alias("spice_level"), "heat_rank")
    return (lines.filter(F.col("spice_level") != NOT_SPICED)
            .groupBy("year_month", "channel", "spice_level")
            .agg(F.sum("quantity").cast("bigint").alias("units"))
            .join(s, "spice_level", "left")
            .select("year_month", "channel", "spice_level", F.col("heat_rank").cast("int").alias("heat_rank"),
                    "units"))


def customer_codes(orders: DataFrame) -> DataFrame:
    """customer_id -> code 0..k-1 for the known customers of the orders.

    Codes follow customer_id order, so a customer keeps its code across runs. The
    distinct ids are range-sorted and numbered partition by partition, so no single
    task ever sorts all customers.
    """
    ids = (orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
           .orderBy("customer_id"))
    numbered = with_contiguous_id(ids, "_code")
    return numbered.select("customer_id", (F.col("_code") - 1).cast("bigint").alias("customer_code"))


def fact_customer(orders: DataFrame) -> DataFrame:
    """Orders per known customer code per month and channel."""
    g = (orders.filter(F.col("customer_id").isNotNull())
         .groupBy(_ym(), "channel", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (g.join(customer_codes(orders), "customer_id")
            .select("year_month", "channel", "customer_code", "n"))


def dimension_codes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Small integer codes of months, channels, weekdays, items and spice levels."""
    spark = orders.sparkSession
    months = (orders.select(_ym()).distinct()
              .select(F.lit("month").alias("dimension"), F.col("year_month").alias("label"),
                      (F.dense_rank().over(Window.orderBy("year_month")) - 1).cast("int").alias("code")))
    # Code-point order: compare the UTF-8 bytes, not a locale collation.
    items = (lines.select("item_name").filter(F.col("item_name").isNotNull()).distinct()
             .select(F.lit("item").alias("dimension"), F.col("item_name").alias("label"),
                     (F.dense_rank().over(Window.orderBy(F.encode("item_name", "UTF-8"))) - 1)
                     .cast("int").alias("code")))
    fixed = ([("channel", c, i) for i, c in enumerate(CHANNELS)]
             + [("weekday", d, i) for i, d in enumerate(WEEKDAYS)]
             + [("spice", s, i) for i, s in enumerate(SPICE_LEVELS)])
    fixed_df = spark.createDataFrame(fixed, "dimension string, label string, code int")
    return reduce(DataFrame.unionByName, [months, fixed_df, items])


# ---------------------------------------------------------------- domains

def _channels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(CHANNELS)], "channel string, _ord int")


def _weekdays(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, d) for i, d in enumerate(WEEKDAYS)],
                                 "day_of_week_num int, day_of_week string")


def _hours(spark: SparkSession, seen: DataFrame) -> DataFrame:
    fixed = spark.createDataFrame([(h,) for h in DASHBOARD_HOURS], "hour int")
    return fixed.unionByName(seen.select(F.col("hour").cast("int"))).distinct()


# ---------------------------------------------------------------- filtered views

def kpis_selection(orders: DataFrame, channel: str | None = None, month: str | None = None) -> DataFrame:
    """Headline figures of a channel/month selection, incl. distinct customers and repeat rate."""
    sel = scope(orders, channel, month)
    per_cust = (sel.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("_k"))
                .agg(F.count(F.lit(1)).alias("tracked_customers"),
                     F.count_if(F.col("_k") > 1).alias("_repeat")))
    base = sel.agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                   F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
                   F.count(F.lit(1)).alias("orders"), F.avg("prep_time_minutes").alias("avg_prep"),
                   F.sum("discount_amount").cast("decimal(28,2)").alias("discounts"))
    return _kpis(base, per_cust)


def kpis_from_facts(months: DataFrame, customers: DataFrame, channel: str | None = None, month: str | None = None) -> DataFrame:
    """The same headline figures from ``fact_month_channel`` and ``fact_customer``, without reading an order."""
    per_cust = scope(customers, channel, month).groupBy("customer_code").agg(F.sum("n").alias("_k")).agg(
        F.count("*").alias("tracked_customers"), F.count_if(F.col("_k") > 1).alias("_repeat"))
    base = scope(months, channel, month).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), F.try_divide(F.sum("prep_sum"), F.sum("prep_n")).alias("avg_prep"),
        F.sum("discount").cast("decimal(28,2)").alias("discounts"))
    return _kpis(base, per_cust)


def _kpis(base: DataFrame, per_cust: DataFrame) -> DataFrame:
    j = base.crossJoin(per_cust)
    return j.select("revenue", "gross_profit", "orders",
                    (F.lit(100.0) * ratio(F.col("gross_profit"), F.col("revenue"))).alias("margin_pct"),
                    ratio(F.col("revenue"), F.col("orders")).alias("aov"), "avg_prep", "discounts",
                    F.col("tracked_customers").cast("bigint").alias("tracked_customers"),
                    (F.lit(100.0) * ratio(F.col("_repeat"), F.col("tracked_customers"))).alias("repeat_rate_pct"))


def month_range(orders: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month of the orders, as 'yyyy-MM'."""
    b = orders.agg(F.trunc(F.min("order_date"), "month").alias("lo"), F.trunc(F.max("order_date"), "month").alias("hi"))
    return b.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        year_month(F.col("m")).alias("year_month"))


def trend_by_channel(orders: DataFrame, channel: str | None = None) -> DataFrame:
    """Monthly revenue, profit and orders of a channel (or all), zero filled over the data's months."""
    g = (scope(orders, channel).groupBy(_ym())
         .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
              F.count(F.lit(1)).alias("orders")))
    return (month_range(orders).join(g, "year_month", "left")
            .select("year_month", _zero("revenue", "decimal(28,2)"), _zero("gross_profit", "decimal(28,2)"),
                    _zero("orders", "bigint")))


def channel_mix_month(orders: DataFrame, month: str | None = None) -> DataFrame:
    """Revenue, profit, orders and revenue share of the three channels for a month (or all)."""
    g = (scope(orders, None, month).groupBy("channel")
         .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
              F.count(F.lit(1)).alias("orders")))
    j = _channels(orders.sparkSession).join(g, "channel", "left").select(
        "channel", "_ord", _zero("revenue", "decimal(28,2)"), _zero("gross_profit", "decimal(28,2)"),
        _zero("orders", "bigint"))
    return j.select("channel", "revenue", "gross_profit", "orders",
                    (F.lit(100.0) * ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())))
                    .alias("share_pct"))


def top_items_selection(facts: DataFrame, channel: str | None = None, month: str | None = None,
                        k: int = 10) -> DataFrame:
    """The k most profitable items of a selection (ties broken by name), from the item fact."""
    g = (scope(facts, channel, month).groupBy("item_name")
         .agg(F.sum("gross_profit").cast("decimal(28,4)").alias("gross_profit"),
              F.sum("net_revenue").cast("decimal(28,4)").alias("net_revenue"),
              F.sum("units").cast("bigint").alias("units")))
    w = Window.partitionBy().orderBy(F.desc("gross_profit"), F.asc("item_name"))
    return (g.select("*", F.row_number().over(w).cast("int").alias("position"))
            .filter(F.col("position") <= k)
            .select("position", "item_name", "gross_profit", "net_revenue", "units",
                    (F.lit(100.0) * ratio(F.col("gross_profit"), F.col("net_revenue"))).alias("margin_pct")))


def spice_mix_selection(facts: DataFrame, spice_levels: DataFrame, channel: str | None = None,
                        month: str | None = None) -> DataFrame:
    """Units and share of each of the six spice levels in a selection, zero filled."""
    g = (scope(facts, channel, month).groupBy("spice_level")
         .agg(F.sum("units").cast("bigint").alias("units")))
    lv = spice_levels.select(F.col("level_name").alias("spice_level"), F.col("heat_rank").cast("int"))
    j = lv.join(g, "spice_level", "left").select("spice_level", "heat_rank", _zero("units", "bigint"))
    total = F.sum("units").over(Window.partitionBy())
    return j.select("spice_level", "heat_rank", "units",
                    F.coalesce(F.lit(100.0) * ratio(F.col("units"), total), F.lit(0.0)).alias("share_pct"))


def hourly_selection(orders: DataFrame, channel: str | None = None, month: str | None = None) -> DataFrame:
    """Orders, revenue and mean prep per hour of a selection; hours 11-23 always shown."""
    sel = scope(orders, channel, month)
    g = (sel.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
                                 F.avg("prep_time_minutes").alias("avg_prep")))
    return (_hours(orders.sparkSession, g).join(g, "hour", "left")
            .select("hour", _zero("orders", "bigint"), _zero("revenue", "decimal(28,2)"), "avg_prep"))


def dow_selection(orders: DataFrame, channel: str | None = None, month: str | None = None) -> DataFrame:
    """Orders, revenue, profit and order value per weekday of a selection, all seven days."""
    g = (scope(orders, channel, month).groupBy("day_of_week_num")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
              F.sum("gross_profit").alias("gross_profit")))
    j = _weekdays(orders.sparkSession).join(g, "day_of_week_num", "left")
    return j.select("day_of_week_num", "day_of_week", _zero("orders", "bigint"),
                    _zero("revenue", "decimal(28,2)"), _zero("gross_profit", "decimal(28,2)"),
                    ratio(F.col("revenue"), F.col("orders")).alias("aov"))


def heatmap_selection(orders: DataFrame, channel: str | None = None, month: str | None = None) -> DataFrame:
    """Weekday x hour order counts of a selection, zero filled, with intensity vs the busiest cell."""
    g = (scope(orders, channel, month).groupBy("day_of_week_num", "hour")
         .agg(F.count(F.lit(1)).alias("n")))
    spark = orders.sparkSession
    grid = _weekdays(spark).select("day_of_week_num").crossJoin(_hours(spark, g))
    j = grid.join(g, ["day_of_week_num", "hour"], "left").select("day_of_week_num", "hour", _zero("n", "bigint"))
    peak = F.max(F.when(F.col("hour").between(min(DASHBOARD_HOURS), max(DASHBOARD_HOURS)), F.col("n"))) \
        .over(Window.partitionBy())
    return j.select("day_of_week_num", "hour", "n",
                    (dbl("n") / F.greatest(F.lit(1.0), dbl(peak))).alias("intensity"))


def category_profit_selection(lines: DataFrame, menu: DataFrame, channel: str | None = None,
                              month: str | None = None) -> DataFrame:
    """Profit, units and net revenue per menu category of a selection, all categories shown."""
    g = (scope(lines, channel, month).groupBy("category")
         .agg(F.sum("line_profit").alias("gross_profit"), F.sum("quantity").alias("units"),
              F.sum("net_revenue").alias("net_revenue")))
    cats = menu.select("category").distinct()
    return (cats.join(g, "category", "left")
            .select("category", _zero("gross_profit", "decimal(28,4)"), _zero("units", "bigint"),
                    _zero("net_revenue", "decimal(28,4)")))


# ---------------------------------------------------------------- pivots

def channel_month_pivot(orders: DataFrame) -> DataFrame:
    """Revenue per month with one column per channel and a total."""
    g = orders.groupBy(_ym(), F.date_format("order_date", "MMM").alias("month_name")).pivot(
        "channel", CHANNELS).agg(F.sum("revenue"))
    cols = {"Storefront": "storefront", "Night Market": "night_market", "Vendor Event": "vendor_event"}
    out = g.select("year_month", "month_name", *[F.col(f"`{k}`").cast("decimal(28,2)").alias(v) for k, v in cols.items()])
    total = orders.groupBy(_ym()).agg(F.sum("revenue").cast("decimal(28,2)").alias("total"))
    return out.join(total, "year_month")


def channel_margin_pivot(orders: DataFrame) -> DataFrame:
    """Per channel: revenue, profit and the plain mean of order margin percentages."""
    return (orders.groupBy("channel")
            .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                 F.avg("gross_margin_pct").alias("avg_margin_pct")))


def category_item_rollup(items: DataFrame) -> DataFrame:
    """Units, line revenue and profit by category and item with subtotals and a grand total."""
    g = (items.rollup("category", "item_name")
         .agg(F.grouping_id("category", "item_name").alias("_gid"),
              F.sum("quantity").cast("bigint").alias("units"),
              F.sum("line_revenue").cast("decimal(28,4)").alias("line_revenue"),
              F.sum("line_profit").cast("decimal(28,4)").alias("line_profit")))
    level = F.when(F.col("_gid") == 0, "item").when(F.col("_gid") == 1, "category").otherwise("total")
    return g.select(level.alias("level"), "category", "item_name", "units", "line_revenue", "line_profit")


def spice_share_pivot(lines: DataFrame) -> DataFrame:
    """Share of spiced units per level within each channel and over all channels ('All')."""
    s = lines.filter(F.col("spice_level") != NOT_SPICED)
    g = (s.groupingSets([["channel", "spice_level"], ["spice_level"]], "channel", "spice_level")
         .agg(F.grouping("channel").alias("_gid"), F.sum("quantity").cast("bigint").alias("units")))
    ch = F.when(F.col("_gid") == 1, F.lit("All")).otherwise(F.col("channel"))
    g = g.select(ch.alias("channel"), "spice_level", "units")
    return g.select("channel", "spice_level", "units",
                    (F.lit(100.0) * ratio(F.col("units"), F.sum("units").over(Window.partitionBy("channel"))))
                    .alias("pct_of_column"))


def weekday_daypart_counts(orders: DataFrame) -> DataFrame:
    """Order counts, weekdays down and dayparts across, zero filled, with a total."""
    parts = {"Early": "early", "Lunch": "lunch", "Afternoon": "afternoon", "Dinner": "dinner",
             "Late Night": "late_night"}
    g = orders.groupBy("day_of_week_num").pivot("daypart", list(parts)).agg(F.count(F.lit(1)))
    j = _weekdays(orders.sparkSession).join(g, "day_of_week_num", "left")
    cnt = [F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint") for k in parts]
    return j.select("day_of_week_num", "day_of_week", *[c.alias(v) for c, v in zip(cnt, parts.values())],
                    reduce(lambda a, b: a + b, cnt).alias("total"))


def event_totals_pivot(orders: DataFrame) -> DataFrame:
    """Revenue, profit and orders per event name of Vendor Event orders."""
    return (orders.filter(F.col("channel") == "Vendor Event").groupBy("event_name")
            .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                 F.count(F.lit(1)).alias("orders")))


def loyalty_totals_pivot(orders: DataFrame) -> DataFrame:
    """Orders and mean order revenue of loyalty members and non-members (walk-ups left out)."""
    return (orders.filter(F.col("loyalty_member").isNotNull()).groupBy("loyalty_member")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg(dbl("revenue")).alias("avg_revenue")))
