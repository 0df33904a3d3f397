"""Change log of the cleaning run, integrity checks and audit lists.

Counts are computed with one aggregate per table (conditional sums over flags set
during cleaning) and stacked into long tables, so the log costs a few scans, not
one job per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import CHANNELS, ORDER_TYPES, PAYMENT_METHODS, PREP_MAX_MINUTES
from tillsight.operators.cleaning import CleanTables

_ITEM_KEY = ["order_id", "item_id", "level_id", "quantity", "unit_price"]


def _n(cond: Column) -> Column:
    return F.count_if(cond)


def _changed(raw: str, clean: str) -> Column:
    return F.col(raw).isNotNull() & ~F.col(raw).eqNullSafe(F.col(clean))


def _long(table: str, counts: DataFrame, issues: list[str], raw_col: str, clean_col: str) -> DataFrame:
    """Unpivot a one-row table of counts into (table_name, issue, rows, raw_rows, clean_rows)."""
    stacked = counts.unpivot([raw_col, clean_col], issues, "issue", "rows")
    return stacked.select(F.lit(table).alias("table_name"), "issue",
                          F.col("rows").cast("bigint").alias("rows"),
                          F.col(raw_col).cast("bigint").alias("raw_rows"),
                          F.col(clean_col).cast("bigint").alias("clean_rows"))


def price_mismatches(ct: CleanTables) -> DataFrame:
    """Kept lines whose unit_price differs from the menu base_price of their item."""
    menu = ct.raw.menu.select("item_id", "base_price")
    return (ct.order_items.join(menu, "item_id", "inner")
            .filter(F.col("unit_price") != F.col("base_price")))


def price_mismatch_lines(ct: CleanTables) -> DataFrame:
    """Audit list of clean lines charged at a price other than the menu base price."""
    return price_mismatches(ct).select(
        "line_id", "order_id", "item_id", "item_name", "unit_price", "base_price",
        (F.col("unit_price") - F.col("base_price")).cast("decimal(18,2)").alias("difference"))


def first_order_date_disagreements(ct: CleanTables) -> DataFrame:
    """Customers whose recorded first order date differs from their clean order history."""
    h = ct.customers_history
    return (h.filter(~F.col("_raw_first").eqNullSafe(F.col("_hist_first")))
            .select("customer_id", F.col("_raw_first").alias("recorded_date"),
                    F.col("_hist_first").alias("history_first_date"),
                    F.datediff(F.col("_raw_first"), F.col("_hist_first")).cast("int").alias("days_off")))


def cleaning_log(ct: CleanTables) -> DataFrame:
    """How many rows each cleaning rule touched, per table, with raw and clean row counts."""
    raw = ct.raw
    od = ct.orders_std
    orders_counts = (
        od.agg(F.sum("_copies").alias("raw_rows"),
               F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
               _n(_changed("_raw_channel", "channel")).alias("channel_changed"),
               _n(_changed("_raw_payment_method", "payment_method")).alias("payment_method_changed"),
               _n(_changed("_raw_order_type", "order_type")).alias("order_type_changed"),
               _n(_changed("_raw_event_name", "event_name")).alias("event_name_changed"),
               _n(F.col("_blank_discount")).alias("blank_discount"),
               _n(F.col("_bad_prep")).alias("bad_prep_time"),
               F.count(F.lit(1)).alias("_distinct"))
        .crossJoin(ct.orders.agg(F.count(F.lit(1)).alias("clean_rows")))
        .withColumn("no_lines", F.col("_distinct") - F.col("clean_rows")))
    orders_log = _long("orders", orders_counts,
                       ["duplicate_rows", "channel_changed", "payment_method_changed", "order_type_changed",
                        "event_name_changed", "blank_discount", "bad_prep_time", "no_lines"],
                       "raw_rows", "clean_rows")

    lines = ct.lines_distinct
    known = od.select("order_id", F.lit(True).alias("_known"))
    tagged = lines.join(known, "order_id", "left")
    item_counts = (
        tagged.agg(F.sum("_copies").alias("raw_rows"),
                   F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
                   _n(F.col("quantity") < 0).alias("negative_quantity"),
                   _n(F.col("_known").isNull()).alias("orphan_lines"))
        .crossJoin(ct.order_items.agg(F.count(F.lit(1)).alias("clean_rows")))
        .crossJoin(price_mismatches(ct).agg(F.count(F.lit(1)).alias("price_mismatch"))))
    items_log = _long("order_items", item_counts,
                      ["duplicate_rows", "negative_quantity", "orphan_lines", "price_mismatch"],
                      "raw_rows", "clean_rows")

    h = ct.customers_history
    cust_counts = h.agg(
        F.sum("_copies").alias("raw_rows"), F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
        _n(F.col("_bad_zip")).alias("bad_zip"),
        _n(~F.col("_raw_first").eqNullSafe(F.col("_hist_first"))).alias("first_date_disagrees"),
        _n(F.col("total_orders").isNull()).alias("no_orders"),
        _n(F.col("total_orders").isNotNull()).alias("clean_rows"))
    cust_log = _long("customers", cust_counts,
                     ["duplicate_rows", "bad_zip", "first_date_disagrees", "no_orders"],
                     "raw_rows", "clean_rows")

    ev_counts = raw.event_calendar.agg(F.count(F.lit(1)).alias("event_days")).select(
        "event_days", F.col("event_days").alias("raw_rows"), F.col("event_days").alias("clean_rows"))
    ev_log = _long("events", ev_counts, ["event_days"], "raw_rows", "clean_rows")
    return reduce(DataFrame.unionByName, [orders_log, items_log, cust_log, ev_log])


def data_quality_checks(ct: CleanTables) -> DataFrame:
    """One pass-or-fail row per integrity check on the clean tables."""
    o, i, c = ct.orders, ct.order_items, ct.customers
    prep = F.col("prep_time_minutes")
    oc = o.agg(
        (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("order_id_unique"),
        _n(~F.col("channel").isin(CHANNELS)).alias("channel_domain"),
        _n(~F.col("payment_method").isin(PAYMENT_METHODS)).alias("payment_domain"),
        _n(~F.col("order_type").isin(ORDER_TYPES)).alias("order_type_domain"),
        _n((F.abs(F.col("revenue") - (F.col("subtotal") - F.col("discount_amount"))) >= 0.011)
           | (F.abs(F.col("gross_profit") - (F.col("revenue") - F.col("food_cost_total"))) >= 0.011))
        .alias("order_arithmetic"),
        _n(F.col("revenue") <= 0).alias("revenue_positive"),
        _n(prep.isNotNull() & ((prep <= 0) | (prep > PREP_MAX_MINUTES))).alias("prep_range"),
        _n(F.col("daypart") == "Early").alias("early_orders"),
        F.sum("gross_profit").alias("_gp"))
    dup_groups = (i.drop("line_id").groupBy(*[x for x in i.columns if x != "line_id"])
                  .agg(F.count(F.lit(1)).alias("_k"))
                  .agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("line_duplicates")))
    ic = (i.agg(_n(F.col("quantity") <= 0).alias("quantity_positive"), F.sum("line_profit").alias("_lp"))
          .crossJoin(dup_groups)
          .crossJoin(i.join(o.select("order_id"), "order_id", "left_anti")
                     .agg(F.count(F.lit(1)).alias("line_order_ref"))))
    cc = (c.agg((F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("customer_id_unique"))
          .crossJoin(o.filter(F.col("customer_id").isNotNull()).select("customer_id")
                     .join(c.select("customer_id"), "customer_id", "left_anti")
                     .agg(F.count(F.lit(1)).alias("order_customer_ref"))))
    allc = (oc.crossJoin(ic).crossJoin(cc)
            .withColumn("profit_totals",
                        F.when(F.abs(F.coalesce(F.col("_lp"), F.lit(0)) - F.coalesce(F.col("_gp"), F.lit(0))) > 2.0, 1)
                        .otherwise(0)))
    checks = [("order_id_unique", "orders"), ("customer_id_unique", "customers"),
              ("line_duplicates", "order_items"), ("quantity_positive", "order_items"),
              ("channel_domain", "orders"), ("payment_domain", "orders"), ("order_type_domain", "orders"),
              ("order_arithmetic", "orders"), ("revenue_positive", "orders"),
              ("line_order_ref", "order_items"), ("order_customer_ref", "orders"),
              ("prep_range", "orders"), ("profit_totals", "order_items"), ("early_orders", "orders")]
    stacked = allc.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                 F.col(name).cast("bigint").alias("failures")) for name, table in checks])).alias("c"))
    return stacked.select("c.check_name", "c.table_name", "c.failures",
                          (F.col("c.failures") == 0).alias("passed"))


def order_line_enrichment(ct: CleanTables) -> DataFrame:
    """Clean lines of clean orders widened with channel, date parts and daypart."""
    if ct.enriched_lines is not None:
        return ct.enriched_lines
    o = ct.orders.select("order_id", "channel", "order_date",
                         F.date_format("order_date", "yyyy-MM").alias("year_month"),
                         "day_of_week_num", "hour", "daypart")
    return (ct.order_items.join(o, "order_id", "inner")
            .select("line_id", "order_id", "item_name", "category", "spice_level", "quantity",
                    (F.col("line_revenue") - F.col("line_discount")).cast("decimal(18,4)").alias("net_revenue"),
                    "line_profit", "channel", "order_date", "year_month", "day_of_week_num", "hour", "daypart"))
