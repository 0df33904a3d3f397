"""Business reports over the clean tables.

Each report is one grouped aggregate (partial aggregation before the shuffle) followed
by windows over the aggregated rows only. Windows never run over raw orders without a
partition key, so no report funnels the fact table through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import (DEFAULT_COSTS, PREP_SLOW_MINUTES, VERDICT_KEEP, VERDICT_PRIORITY,
                              VERDICT_REVIEW, CostAssumptions)
from tillsight.functions.calendar import month_abbr, month_index, volume_bucket_label, volume_bucket_order
from tillsight.functions.numeric import dbl, money, money_mean, pct, ratio


def _rank_desc(value, partition: list[str] | None = None):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.rank().over(w.orderBy(F.desc_nulls_last(value))).cast("int")


def revenue_by_channel_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue, profit, margin and share of the month's revenue per channel and month."""
    g = (orders.groupBy("channel", F.year("order_date").alias("year"), "month")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("_rev"),
              F.sum("gross_profit").alias("_gp"), money_mean("revenue").alias("_aov")))
    month_total = F.sum("_rev").over(Window.partitionBy("year", "month"))
    return g.select(
        "channel", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        month_abbr(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "orders", money(F.col("_rev")).alias("revenue"), money(F.col("_gp")).alias("gross_profit"),
        pct(F.col("_gp"), F.col("_rev"), 2).alias("margin_pct"),
        money(F.col("_aov")).alias("avg_order_value"),
        pct(F.col("_rev"), month_total, 1).alias("pct_of_month_revenue"))


def channel_labor(orders: DataFrame, events: DataFrame, costs: CostAssumptions = DEFAULT_COSTS,
                  wage: float | None = None) -> DataFrame:
    """Per channel with orders: sales aggregates, labor hours and booth fees.

    Storefront crews work a fixed day plus extra hours on Friday and Saturday; the
    night market pays a crew and a booth per night; vendor events pay every
    calendar event's staff and booth, sold or not.
    """
    wage = costs.hourly_wage if wage is None else wage
    g = orders.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("order_date").alias("operating_days"),
        F.countDistinct(F.when(F.col("day_of_week_num").isin(4, 5), F.col("order_date"))).alias("_fri_sat"),
        F.sum("revenue").alias("_rev"), F.sum("gross_profit").alias("_gp"),
        money_mean("revenue").alias("_aov"), F.avg("prep_time_minutes").alias("_prep"))
    ev = events.agg(
        F.sum(F.col("staff_count") * F.col("event_days") * F.lit(costs.event_hours_per_staff_day))
        .cast("double").alias("_ev_hours"),
        F.sum("booth_fee").cast("double").alias("_ev_booth"))
    j = g.crossJoin(F.broadcast(ev))
    days = F.col("operating_days")
    hours = (F.when(F.col("channel") == "Storefront",
                    F.lit(costs.storefront_crew) * (F.lit(costs.storefront_hours_per_day) * days
                                                    + F.lit(costs.storefront_extra_hours_fri_sat) * F.col("_fri_sat")))
             .when(F.col("channel") == "Night Market",
                   F.lit(costs.night_market_crew * costs.night_market_hours) * days)
             .when(F.col("channel") == "Vendor Event", F.coalesce(F.col("_ev_hours"), F.lit(0.0)))
             .otherwise(F.lit(0.0))).cast("double")
    booth = (F.when(F.col("channel") == "Night Market", F.lit(costs.night_market_booth_fee) * days)
             .when(F.col("channel") == "Vendor Event", F.coalesce(F.col("_ev_booth"), F.lit(0.0)))
             .otherwise(F.lit(0.0))).cast("double")
    return j.select("*", hours.alias("_hours"), (hours * F.lit(wage)).alias("_labor"), booth.alias("_booth"))


def channel_scorecard(orders: DataFrame, events: DataFrame,
                      costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Per channel: sales, labor and booth costs, contribution and rank by contribution per labor hour."""
    j = channel_labor(orders, events, costs)
    contribution = dbl("_gp") - F.col("_labor") - F.col("_booth")
    per_hour = F.try_divide(contribution, F.col("_hours"))
    return j.select(
        "channel", "orders", "operating_days", money(F.col("_rev")).alias("revenue"),
        money(F.col("_gp")).alias("gross_profit"), pct(F.col("_gp"), F.col("_rev"), 2).alias("margin_pct"),
        money(F.col("_aov")).alias("avg_order_value"), F.round(F.col("_prep"), 1).alias("avg_prep_min"),
        money(F.col("_labor")).alias("labor_cost"), money(F.col("_booth")).alias("booth_fees"),
        money(contribution).alias("contribution"),
        money(F.try_divide(dbl("_gp"), F.col("_hours"))).alias("gp_per_labor_hour"),
        money(F.try_divide(contribution, F.col("operating_days"))).alias("contribution_per_day"),
        _rank_desc(per_hour).alias("rank"))


def event_figures(orders: DataFrame, events: DataFrame, wage: float = DEFAULT_COSTS.hourly_wage,
                  costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """One row per calendar event with clean Vendor Event sales: sales, costs, net and roi (unrounded)."""
    sales = (orders.filter((F.col("channel") == "Vendor Event") & F.col("event_name").isNotNull())
             .groupBy("event_name")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
                  F.sum("gross_profit").alias("gross_profit")))
    e = events.join(sales, "event_name", "inner")
    staff_cost = (F.col("staff_count") * F.col("event_days") * F.lit(costs.event_hours_per_staff_day)
                  * F.lit(float(wage))).cast("double")
    net = dbl("gross_profit") - F.col("booth_fee") - staff_cost
    return e.select("*", staff_cost.alias("staff_cost"), net.alias("net_profit"),
                    F.try_divide(net, F.col("booth_fee") + staff_cost).alias("roi"))


def verdict(roi, costs: CostAssumptions = DEFAULT_COSTS):
    """Keep or review an event by its return on investment."""
    return (F.when(roi >= costs.roi_priority, VERDICT_PRIORITY)
            .when(roi >= costs.roi_keep, VERDICT_KEEP).otherwise(VERDICT_REVIEW))


def event_roi(orders: DataFrame, events: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Return on each sold vendor event after booth fee and staff cost, ranked, with a verdict."""
    e = event_figures(orders, events, costs.hourly_wage, costs)
    return e.select(
        "event_name", "city", "start_date", "event_days", "staff_count", "orders",
        money(F.col("revenue")).alias("revenue"), money(F.col("gross_profit")).alias("gross_profit"),
        "booth_fee", money(F.col("staff_cost")).alias("staff_cost"),
        money(F.col("net_profit")).alias("net_profit"),
        F.round(F.lit(100.0) * F.col("roi"), 1).alias("roi_pct"),
        money(F.col("net_profit") / F.col("event_days")).alias("net_profit_per_day"),
        F.round(ratio(F.col("orders"), F.col("staff_count") * F.col("event_days")), 1).alias("orders_per_staff_day"),
        _rank_desc(F.col("roi")).alias("roi_rank"),
        verdict(F.col("roi"), costs).alias("verdict"))


def _net_revenue():
    return F.col("line_revenue") - F.col("line_discount")


def top_items_by_profit(items: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable items (ties at the cut kept) with ranks and share of all profit."""
    g = (items.groupBy("item_id", "item_name", "category")
         .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum(_net_revenue()).alias("_rev"),
              F.sum("line_profit").alias("_gp")))
    # One row per menu item is left here, so a window over all of them is small.
    ranked = g.select("*", F.sum("_gp").over(Window.partitionBy()).alias("_total"), _rank_desc(F.col("_gp")).alias("profit_rank"),
                      _rank_desc(F.col("_rev")).alias("revenue_rank"))
    return (ranked.filter(F.col("profit_rank") <= k)
            .select("profit_rank", "item_id", "item_name", "category", "units",
                    money(F.col("_rev")).alias("revenue"), money(F.col("_gp")).alias("gross_profit"),
                    pct(F.col("_gp"), F.col("_rev"), 1).alias("margin_pct"), "revenue_rank",
                    (F.col("revenue_rank") - F.col("profit_rank")).cast("int").alias("rank_gain"),
                    pct(F.col("_gp"), F.col("_total"), 1).alias("pct_of_total_profit")))


def category_profitability(items: DataFrame) -> DataFrame:
    """Units, net revenue, profit, margin and shares per menu category, ranked by profit."""
    g = (items.groupBy("category")
         .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum(_net_revenue()).alias("_rev"),
              F.sum("line_profit").alias("_gp")))
    all_ = Window.partitionBy()
    return g.select(
        "category", "units", money(F.col("_rev")).alias("revenue"), money(F.col("_gp")).alias("gross_profit"),
        pct(F.col("_gp"), F.col("_rev"), 1).alias("margin_pct"),
        pct(F.col("_rev"), F.sum("_rev").over(all_), 1).alias("pct_of_revenue"),
        pct(F.col("_gp"), F.sum("_gp").over(all_), 1).alias("pct_of_profit"),
        _rank_desc(F.col("_gp")).alias("profit_rank"))


def spiced_lines(items: DataFrame, orders: DataFrame, spice_levels: DataFrame) -> DataFrame:
    """Clean lines of clean orders with a known spice level, with the order's channel and daypart."""
    s = spice_levels.select("level_id", F.col("level_name").alias("spice_level_name"), "heat_rank")
    o = orders.select("order_id", "channel", "daypart")
    return (items.select("order_id", "level_id", "quantity")
            .join(s, "level_id", "inner").join(o, "order_id", "inner"))


def spice_by_channel(items: DataFrame, orders: DataFrame, spice_levels: DataFrame) -> DataFrame:
    """Units per spice level within each channel, share of the channel's spiced units and rank."""
    g = (spiced_lines(items, orders, spice_levels)
         .groupBy("channel", F.col("spice_level_name").alias("spice_level"), "heat_rank")
         .agg(F.sum("quantity").cast("bigint").alias("units")))
    return g.select("channel", "spice_level", "heat_rank", "units",
                    pct(F.col("units"), F.sum("units").over(Window.partitionBy("channel")), 1)
                    .alias("pct_of_channel_units"),
                    _rank_desc(F.col("units"), ["channel"]).alias("popularity_rank"))


def spice_by_daypart(items: DataFrame, orders: DataFrame, spice_levels: DataFrame) -> DataFrame:
    """Spice mix per daypart with the daypart's share of Extra Hot and Reaper units."""
    g = (spiced_lines(items, orders, spice_levels)
         .groupBy("daypart", F.col("spice_level_name").alias("spice_level"), "heat_rank")
         .agg(F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("daypart")
    order = (F.when(F.col("daypart") == "Lunch", 1).when(F.col("daypart") == "Afternoon", 2)
             .when(F.col("daypart") == "Dinner", 3).otherwise(4))
    hot = F.sum(F.when(F.col("heat_rank") >= 4, F.col("units")).otherwise(F.lit(0))).over(w)
    return g.select("daypart", order.alias("daypart_order"), "spice_level", "heat_rank", "units",
                    pct(F.col("units"), F.sum("units").over(w), 1).alias("pct_of_daypart_units"),
                    pct(hot, F.sum("units").over(w), 1).alias("extra_hot_plus_share_pct"))


def customer_retention(customers: DataFrame) -> DataFrame:
    """Repeat rate, orders per customer and days to second order: all, by loyalty, by county.

    One pass with grouping sets; the segment label comes from which key is grouped.
    """
    c = customers.select("loyalty_member", "county", "total_orders", "days_to_second_order")
    g = (c.groupingSets([[], ["loyalty_member"], ["county"]], "loyalty_member", "county")
         .agg(F.grouping_id("loyalty_member", "county").alias("gid"),
              F.count(F.lit(1)).alias("customers"),
              F.count_if(F.col("total_orders") > 1).alias("repeat_customers"),
              F.avg("total_orders").alias("avg_orders"),
              F.avg("days_to_second_order").alias("avg_days")))
    seg = (F.when(F.col("gid") == 3, F.lit("All customers"))
           .when(F.col("gid") == 1, F.when(F.col("loyalty_member"), F.lit("Loyalty members"))
                 .otherwise(F.lit("Non-members")))
           .otherwise(F.concat(F.col("county"), F.lit(" County"))))
    return g.select(seg.alias("segment"), F.col("customers").cast("bigint").alias("customers"),
                    F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
                    pct(F.col("repeat_customers"), F.col("customers"), 1).alias("repeat_rate_pct"),
                    F.round(F.col("avg_orders"), 2).alias("avg_orders_per_customer"),
                    F.round(F.col("avg_days"), 1).alias("avg_days_to_second_order"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again n months later."""
    c = customers.select("customer_id", "first_order_month", "first_order_date")
    size = c.groupBy("first_order_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (orders.filter(F.col("customer_id").isNotNull())
           .select("customer_id", month_index(F.col("order_date")).alias("_m"))
           .distinct()
           .join(c, "customer_id", "inner")
           .select("customer_id", "first_order_month",
                   (F.col("_m") - month_index(F.col("first_order_date"))).cast("int").alias("months_since_first"))
           .groupBy("first_order_month", "months_since_first")
           .agg(F.count(F.lit(1)).alias("active_customers")))
    return (act.join(size, "first_order_month")
            .select(F.col("first_order_month").alias("cohort_month"), "cohort_size", "months_since_first",
                    "active_customers", pct(F.col("active_customers"), F.col("cohort_size"), 1).alias("retention_pct")))


def peak_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders and revenue per weekday and hour, average orders per trading day and a global peak rank."""
    g = (orders.groupBy("day_of_week_num", "day_of_week", "hour")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("_rev")))
    days = orders.groupBy("day_of_week_num").agg(F.countDistinct("order_date").alias("_days"))
    j = g.join(days, "day_of_week_num")
    avg = ratio(F.col("orders"), F.col("_days"))
    return j.select("day_of_week_num", "day_of_week", "hour", "orders", money(F.col("_rev")).alias("revenue"),
                    F.round(avg, 2).alias("avg_orders_per_day"), _rank_desc(avg).alias("peak_rank"))


def month_over_month(orders: DataFrame) -> DataFrame:
    """Monthly orders, revenue, profit, growth, year-to-date revenue and a 3-month moving average."""
    g = (orders.groupBy(F.year("order_date").alias("year"), "month")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("_rev"),
              F.sum("gross_profit").alias("_gp")))
    w = Window.partitionBy().orderBy("year", "month")
    prev = F.lag("_rev").over(w)
    ytd = F.sum("_rev").over(Window.partitionBy("year").orderBy("month")
                             .rowsBetween(Window.unboundedPreceding, 0))
    roll = money_mean("_rev").over(w.rowsBetween(-2, 0))
    return g.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        month_abbr(F.make_date("year", "month", F.lit(1))).alias("month_name"), "orders",
        money(F.col("_rev")).alias("revenue"), money(F.col("_gp")).alias("gross_profit"),
        money(prev).alias("prev_month_revenue"),
        F.round(F.lit(100.0) * F.try_divide(dbl(F.col("_rev") - prev), dbl(prev)), 1).alias("mom_growth_pct"),
        money(ytd).alias("ytd_revenue"), money(roll).alias("rolling_3mo_avg_revenue"))


def hour_volume(orders: DataFrame, only_prepped: bool) -> DataFrame:
    """Orders with the number of orders in their (date, channel, hour) slot.

    With ``only_prepped`` only orders that have a prep time exist and count; otherwise
    every order counts toward the volume. The slot counts come from a grouped
    aggregate joined back, not a window, so a busy slot never sits in one task.
    """
    o = orders.filter(F.col("prep_time_minutes").isNotNull()) if only_prepped else orders
    keys = ["order_date", "channel", "hour"]
    vol = o.groupBy(*keys).agg(F.count(F.lit(1)).alias("hour_volume"))
    return o.join(vol, keys)


def prep_vs_volume(orders: DataFrame) -> DataFrame:
    """Prep time by how busy the hour was, per channel: orders, mean prep, share over 15 minutes."""
    # Every order of a slot falls into the slot's bucket, so sums per slot are all that is needed.
    slots = (orders.filter(F.col("prep_time_minutes").isNotNull()).groupBy("order_date", "channel", "hour")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("prep_time_minutes").alias("_minutes"),
                  F.count_if(F.col("prep_time_minutes") > PREP_SLOW_MINUTES).alias("_slow_n")))
    g = (slots.groupBy("channel", volume_bucket_order(F.col("_n")).alias("bucket_order"))
         .agg(F.sum("_n").alias("orders"), (F.sum("_minutes") / F.sum("_n")).alias("_prep"),
              (F.sum("_slow_n") / F.sum("_n")).alias("_slow")))
    return g.select("channel", volume_bucket_label(F.col("bucket_order")).alias("volume_bucket"),
                    F.col("bucket_order").cast("int").alias("bucket_order"), "orders",
                    F.round(F.col("_prep"), 1).alias("avg_prep_min"),
                    F.round(F.lit(100.0) * F.col("_slow"), 1).alias("pct_orders_over_15min"))


def daypart_by_channel(orders: DataFrame) -> DataFrame:
    """Orders, revenue, profit, margin, prep and share of channel revenue per daypart, ranked."""
    g = (orders.groupBy("channel", "daypart")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("_rev"),
              F.sum("gross_profit").alias("_gp"), F.avg("prep_time_minutes").alias("_prep")))
    return g.select("channel", "daypart", "orders", money(F.col("_rev")).alias("revenue"),
                    money(F.col("_gp")).alias("gross_profit"), pct(F.col("_gp"), F.col("_rev"), 1).alias("margin_pct"),
                    F.round(F.col("_prep"), 1).alias("avg_prep_min"),
                    pct(F.col("_rev"), F.sum("_rev").over(Window.partitionBy("channel")), 1)
                    .alias("pct_of_channel_revenue"),
                    _rank_desc(F.col("_rev"), ["channel"]).alias("revenue_rank_in_channel"))


def loyalty_value(orders: DataFrame) -> DataFrame:
    """Customers, orders, order value, discount use and value per customer of three segments."""
    seg = (F.when(F.col("customer_id").isNull(), F.lit("Walk-up (no customer id)"))
           .when(F.col("loyalty_member"), F.lit("Loyalty member"))
           .otherwise(F.lit("Known non-member")))
    g = (orders.groupBy(seg.alias("segment"))
         .agg(F.countDistinct("customer_id").alias("_cust"), F.count(F.lit(1)).alias("orders"),
              money_mean("revenue").alias("_aov"),
              F.avg(F.when(F.col("discount_amount") > 0, 1.0).otherwise(0.0)).alias("_disc"),
              F.sum("revenue").alias("_rev"), F.sum("gross_profit").alias("_gp")))
    known = F.col("segment") != "Walk-up (no customer id)"
    cust = F.when(known, F.col("_cust"))
    return g.select("segment", cust.cast("bigint").alias("customers"), "orders",
                    F.when(known, F.round(ratio(F.col("orders"), cust), 2)).alias("orders_per_customer"),
                    money(F.col("_aov")).alias("avg_order_value"),
                    F.round(F.lit(100.0) * F.col("_disc"), 1).alias("pct_orders_discounted"),
                    F.when(known, money(F.col("_rev") / cust)).alias("revenue_per_customer"),
                    F.when(known, money(F.col("_gp") / cust)).alias("gross_profit_per_customer"))


def day_totals(orders: DataFrame) -> DataFrame:
    """Orders, revenue and profit per (order_date, channel)."""
    return (orders.groupBy("order_date", "channel", "day_of_week_num", "day_of_week")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
                 F.sum("gross_profit").alias("gross_profit")))


def dow_by_channel(orders: DataFrame) -> DataFrame:
    """Average daily orders, revenue and profit per weekday in each channel, ranked and indexed.

    Averages are rounded first; the rounded values are ranked and indexed.
    """
    g = (day_totals(orders).groupBy("channel", "day_of_week_num", "day_of_week")
         .agg(F.count(F.lit(1)).alias("days_operated"), F.avg("orders").alias("_o"),
              money_mean("revenue").alias("_r"), money_mean("gross_profit").alias("_g")))
    r = money(F.col("_r"))
    g = g.select("*", r.alias("avg_revenue_per_day"))
    w = Window.partitionBy("channel")
    return g.select("channel", F.col("day_of_week_num").cast("int").alias("day_of_week_num"), "day_of_week",
                    "days_operated", F.round(F.col("_o"), 1).alias("avg_orders_per_day"),
                    "avg_revenue_per_day", money(F.col("_g")).alias("avg_gross_profit_per_day"),
                    _rank_desc(F.col("avg_revenue_per_day"), ["channel"]).alias("rank_within_channel"),
                    F.round(F.try_divide(dbl("avg_revenue_per_day"),
                                         F.avg(dbl("avg_revenue_per_day")).over(w)), 2).alias("index_vs_channel_avg"))
