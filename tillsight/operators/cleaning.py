"""Cleaning: raw till tables -> clean orders, order lines, customers and events.

Rules, in the order they apply:

* orders: exact duplicate rows collapse; an order_id that is still repeated fails the
  job; channel, payment method, order type and event name take their official
  spelling (an unknown non-null label fails the job); a blank discount is 0;
  prep times outside (0, 120] become NULL; orders without any clean line are dropped;
  money, margin, time parts, daypart, loyalty flag and days since the customer's
  previous order are added.
* order lines: exact duplicate rows collapse; lines of unknown orders are dropped;
  negative quantities are sign errors; menu and spice names are attached; the order
  discount is spread over the lines in proportion to line value; lines are numbered
  1..n.
* customers: duplicates collapse; invalid ZIP codes become 'Unknown'; county is
  derived from the ZIP; history totals and the first order date are recomputed from
  the clean orders; customers without orders are dropped.
* events: the number of selling days is added.

Scale notes: headers and lines are dealt out by order once, when their copies collapse, and
stay so in every later step. What needs another order of rows (numbering lines, customers
and their days) moves a few columns and comes back by order id. Walk-up
orders (NULL customer) never enter a customer-keyed shuffle, and the days-to-repeat
logic works on one row per (customer, day) instead of a per-customer window.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import CHANNELS, ORDER_TYPES, PAYMENT_METHODS, PREP_MAX_MINUTES, VENTURA_ZIPS
from tillsight.functions.calendar import time_parts, year_month
from tillsight.functions.labels import label_key, standardize
from tillsight.functions.numeric import money_pct
from tillsight.session import materialize, running_total
from tillsight.sinks.tables import write_buckets, write_table
from tillsight.sources.raw import RawTables

ORDER_COLUMNS = [
    "order_id", "order_datetime", "order_date", "channel", "event_name", "payment_method",
    "order_type", "customer_id", "loyalty_member", "discount_amount", "tip_amount",
    "prep_time_minutes", "item_count", "subtotal", "revenue", "food_cost_total", "gross_profit",
    "gross_margin_pct", "hour", "day_of_week", "day_of_week_num", "month", "month_name",
    "quarter", "is_weekend", "daypart", "days_to_repeat_order",
]

ITEM_COLUMNS = [
    "line_id", "order_id", "item_id", "level_id", "quantity", "unit_price", "item_name",
    "category", "unit_food_cost", "spice_level", "line_revenue", "line_food_cost",
    "line_discount", "line_profit",
]

CUSTOMER_COLUMNS = [
    "customer_id", "first_order_date", "zip_code", "loyalty_member", "county", "total_orders",
    "total_revenue", "days_to_second_order", "first_order_month",
]

EVENT_COLUMNS = ["event_name", "start_date", "end_date", "booth_fee", "staff_count", "city", "event_days"]


def dedupe_on_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Collapse exact duplicate rows and fail if ``key`` is still repeated.

    One grouped aggregate: the smallest and largest full record per key must be the
    same record, else the key carries two different rows. Adds ``_copies``, the
    number of raw rows behind each kept row.
    """
    rest = [c for c in df.columns if c != key]
    rec = F.struct(*rest)
    g = df.groupBy(key).agg(F.min(rec).alias("_lo"), F.max(rec).alias("_hi"),
                            F.count(F.lit(1)).alias("_copies"))
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"{what} is repeated with different values: "), F.col(key))),
    ).otherwise(F.col("_lo"))
    return g.select(key, *[checked.getField(c).alias(c) for c in rest], "_copies")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Collapse exact duplicate rows, keeping a ``_copies`` count per kept row."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


# ---------------------------------------------------------------- orders (headers)

def standardize_orders(orders: DataFrame, event_calendar: DataFrame) -> DataFrame:
    """Distinct order headers with official labels, default discount and valid prep.

    Keeps ``_raw_*`` columns and flags so the change log can count each rule.
    """
    od = dedupe_on_key(orders, "order_id", "order_id")
    events = (event_calendar.select(label_key(F.col("event_name")).alias("_ek"),
                                    F.col("event_name").alias("_ev"))
              .groupBy("_ek").agg(F.min("_ev").alias("_ev")))
    od = od.join(events, label_key(F.col("event_name")) == F.col("_ek"), "left")
    prep = F.col("prep_time_minutes")
    return od.select(
        "order_id", "order_datetime",
        standardize(F.col("channel"), CHANNELS, "channel").alias("channel"),
        F.when(F.col("event_name").isNotNull() & F.col("_ev").isNull(),
               F.raise_error(F.concat(F.lit("unknown event_name: "), F.col("event_name"))))
        .otherwise(F.col("_ev")).alias("event_name"),
        standardize(F.col("payment_method"), PAYMENT_METHODS, "payment_method").alias("payment_method"),
        standardize(F.col("order_type"), ORDER_TYPES, "order_type").alias("order_type"),
        "customer_id",
        F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(18,2)")).alias("discount_amount"),
        "tip_amount",
        F.when((prep > 0) & (prep <= PREP_MAX_MINUTES), prep).alias("prep_time_minutes"),
        F.col("channel").alias("_raw_channel"),
        F.col("payment_method").alias("_raw_payment_method"),
        F.col("order_type").alias("_raw_order_type"),
        F.col("event_name").alias("_raw_event_name"),
        F.col("discount_amount").isNull().alias("_blank_discount"),
        (prep.isNotNull() & ((prep <= 0) | (prep > PREP_MAX_MINUTES))).alias("_bad_prep"),
        "_copies",
    )


# ---------------------------------------------------------------- order lines

def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Distinct raw lines with the raw quantity kept for the change log."""
    return dedupe_rows(order_items)


def discount_share(discount: Column, line_value: Column, order_value: Column) -> Column:
    """discount * line_value / order_value, rounded half up to 4 decimals once; NULL when order_value is 0.

    Decimal division in Spark rounds its quotient to 6 decimals before a cast to 4
    rounds again, which can move a share by 0.0001 (0.4850498 -> 0.485050 -> 0.4851).
    The share is computed instead in whole cents and ten-thousandths: all inputs
    are non-negative amounts with 2 decimals, so floor((2*100*d*l + o) / (2*o))
    over their cent values is the share rounded half up, exactly.
    """
    d, l, o = [(c * F.lit(100)).cast("bigint") for c in (discount, line_value, order_value)]
    num = F.lit(200) * d * l + o
    den = F.lit(2) * o
    units = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(o != 0, (units.cast("decimal(38,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)"))


def price_lines(lines: DataFrame, order_discounts: DataFrame, menu: DataFrame,
                spice_levels: DataFrame) -> DataFrame:
    """Lines of known orders with names, line money and the allocated discount.

    ``order_discounts`` has one row per known order: order_id, discount_amount.
    The order's line total comes from a window, for which the lines are already in place
    after the join on order_id, so they are read and priced once.
    """
    kept = lines.join(order_discounts, "order_id", "inner")
    m = menu.select("item_id", "item_name", "category", F.col("food_cost").alias("unit_food_cost"))
    s = spice_levels.select("level_id", F.col("level_name").alias("_level_name"))
    q = F.abs(F.col("quantity"))
    priced = (kept.join(m, "item_id", "left").join(s, "level_id", "left")
              .select("order_id", "item_id", "level_id", q.alias("quantity"), "unit_price",
                      "item_name", "category", "unit_food_cost",
                      F.coalesce(F.col("_level_name"), F.lit("Not Applicable")).alias("spice_level"),
                      (q * F.col("unit_price")).alias("_rev"),
                      (q * F.col("unit_food_cost")).alias("_food"),
                      "discount_amount"))
    alloc = discount_share(F.col("discount_amount"), F.col("_rev"), F.col("_order_rev"))
    return (priced.withColumn("_order_rev", F.sum("_rev").over(Window.partitionBy("order_id")))
            .select("order_id", "item_id", "level_id", F.col("quantity").cast("int").alias("quantity"),
                    "unit_price", "item_name", "category", "unit_food_cost", "spice_level",
                    F.col("_rev").cast("decimal(18,4)").alias("line_revenue"),
                    F.col("_food").cast("decimal(18,4)").alias("line_food_cost"),
                    alloc.alias("line_discount"),
                    (F.col("_rev") - alloc - F.col("_food")).cast("decimal(18,4)").alias("line_profit")))


# ---------------------------------------------------------------- customers

def zip_is_valid(z: Column) -> Column:
    """Exactly five ASCII digits, nothing before or after (not even a newline)."""
    return F.coalesce(z.rlike(r"\A[0-9]{5}\z"), F.lit(False))


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Distinct customers with a valid-or-Unknown ZIP, county and a non-null loyalty flag."""
    cu = dedupe_on_key(customers, "customer_id", "customer_id")
    valid = zip_is_valid(F.col("zip_code"))
    z = F.when(valid, F.col("zip_code")).otherwise(F.lit("Unknown"))
    county = (F.when(~valid, "Unknown")
              .when(F.col("zip_code").isin(VENTURA_ZIPS), "Ventura")
              .otherwise("Los Angeles"))
    return cu.select("customer_id", F.col("first_order_date").alias("_raw_first"),
                     z.alias("zip_code"),
                     F.coalesce(F.col("loyalty_member"), F.lit(False)).alias("loyalty_member"),
                     county.alias("county"), (~valid).alias("_bad_zip"), "_copies")


# ---------------------------------------------------------------- repeat gaps

def repeat_gaps(orders: DataFrame) -> DataFrame:
    """``orders`` with days_to_repeat_order, which is NULL without a customer id.

    The previous order of a customer is either an earlier order on the same day
    (gap 0) or the last order on the customer's previous active day. So one row per
    (customer, day) with its first order and the previous active day is enough; a
    customer with millions of orders still has at most one row per day. Only these rows
    are moved to the orders.
    """
    first_key = F.struct("order_datetime", "order_id")
    days = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date")
            .agg(F.min(first_key).alias("_first"))
            .withColumn("_prev_day", F.lag("order_date").over(
                Window.partitionBy("customer_id").orderBy("order_date"))))
    firsts = days.select(F.col("_first.order_id").alias("order_id"), F.lit(True).alias("_is_first"),
                         F.datediff("order_date", "_prev_day").alias("_gap"))
    gap = F.when(F.col("_is_first"), F.col("_gap")).when(F.col("customer_id").isNotNull(), F.lit(0))
    return orders.join(firsts, "order_id", "left").select(*orders.columns, gap.cast("int").alias("days_to_repeat_order"))


# ---------------------------------------------------------------- assembly

@dataclass
class CleanTables:
    """Clean tables of one run plus the intermediate frames the change log counts."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    events: DataFrame
    raw: RawTables
    orders_std: DataFrame = field(repr=False, default=None)
    lines_distinct: DataFrame = field(repr=False, default=None)
    customers_history: DataFrame = field(repr=False, default=None)
    enriched_lines: DataFrame = field(repr=False, default=None)  # lines with their orders' columns, where they are stored


def order_money(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders with at least one line, priced from their line totals."""
    o = orders.join(totals, "order_id", "inner")
    revenue = (F.col("subtotal") - F.col("discount_amount")).cast("decimal(18,2)")
    gp = (revenue - F.col("food_cost_total")).cast("decimal(18,2)")
    margin = money_pct(gp, revenue, 2)
    return o.select("*", revenue.alias("revenue"), gp.alias("gross_profit"),
                    margin.alias("gross_margin_pct"))


def priced_orders(od: DataFrame, lines: DataFrame) -> DataFrame:
    """Standardised orders that have lines, with money and time parts."""
    totals = lines.groupBy("order_id").agg(
        F.sum("line_revenue").cast("decimal(18,2)").alias("subtotal"),
        F.sum("line_food_cost").cast("decimal(18,2)").alias("food_cost_total"),
        F.sum("quantity").cast("int").alias("item_count"))
    priced = order_money(od.select(*[c for c in od.columns if not c.startswith("_")]), totals)
    return priced.select("*", *[v.alias(k) for k, v in time_parts(F.col("order_datetime")).items()])


def order_history(orders: DataFrame, cust: DataFrame) -> DataFrame:
    """Standardised customers with what their clean orders tell; NULL for those without orders."""
    hist = (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("_hist_first"),
                 F.count(F.lit(1)).cast("int").alias("total_orders"),
                 F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
                 F.min_by("days_to_repeat_order",
                          F.when(F.col("days_to_repeat_order").isNotNull(),
                                 F.struct("order_datetime", "order_id"))).alias("days_to_second_order")))
    return cust.join(hist, "customer_id", "left")


def customers_with_orders(history: DataFrame) -> DataFrame:
    """The clean customer table."""
    return (history.filter(F.col("total_orders").isNotNull())
            .select("customer_id", F.col("_hist_first").alias("first_order_date"), "zip_code",
                    "loyalty_member", "county", "total_orders", "total_revenue",
                    "days_to_second_order",
                    year_month(F.col("_hist_first")).alias("first_order_month")))


def event_table(event_calendar: DataFrame) -> DataFrame:
    """The event calendar with the number of selling days."""
    return event_calendar.select(*event_calendar.columns,
                                 (F.datediff("end_date", "start_date") + 1).cast("int").alias("event_days"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with line_id = 1..n by order id and, within an order, by the line's other raw columns.

    So a line has the same number on every run over the same input. One short row per order is sorted
    over all tasks; the lines stay where they are.
    """
    before = running_total(lines.groupBy("order_id").agg(F.count("*").alias("_lines")).orderBy("order_id"), "_lines", "_before")
    within = Window.partitionBy("order_id").orderBy(F.col("item_id").asc_nulls_last(), F.col("level_id").asc_nulls_last(), "quantity",
                                                    F.col("unit_price").asc_nulls_last())
    return lines.join(before.select("order_id", "_before"), "order_id").withColumn("line_id", F.col("_before") + F.row_number().over(within))


def clean(raw: RawTables, out: str | None = None, buckets: int = 1) -> CleanTables:
    """Run every cleaning rule and return the clean tables.

    With ``out`` each table is written there once, and so are the distinct orders and lines
    that the change log counts. So every report reads them instead of re-running the
    cleaning plan, and a lost executor re-reads rather than recomputes. Orders
    and lines lie in ``buckets`` by order, so joins of them need no shuffle. Without ``out``
    the session's checkpoint folder takes the intermediate results.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        return materialize(df) if out is None else write_buckets(df, f"{out}/{name}", "order_id", buckets)

    if out is None:
        od, lines = standardize_orders(raw.orders, raw.event_calendar), distinct_lines(raw.order_items)
    else:
        by_order = lambda df: df.repartition(buckets, "order_id")
        od = keep(standardize_orders(by_order(raw.orders), raw.event_calendar), "distinct_orders")
        lines = keep(distinct_lines(by_order(raw.order_items)), "distinct_lines")
    priced = price_lines(lines.drop("_copies"), od.select("order_id", "discount_amount"), raw.menu, raw.spice_levels)
    items = keep(number_lines(priced).select(*ITEM_COLUMNS), "clean_order_items")

    base = priced_orders(od, items)
    cust = standardize_customers(raw.customers)
    loyalty = (base.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
               .join(cust.select("customer_id", "loyalty_member"), "customer_id").select("order_id", "loyalty_member"))
    orders = keep(repeat_gaps(base).join(loyalty, "order_id", "left").select(*ORDER_COLUMNS), "clean_orders")

    history = order_history(orders, cust)
    customers, events = customers_with_orders(history), event_table(raw.event_calendar)
    if out is not None:
        customers = write_table(customers, f"{out}/clean_customers")
        events = write_table(events, f"{out}/clean_events")
    return CleanTables(orders=orders, order_items=items, customers=customers, events=events,
                       raw=raw, orders_std=od, lines_distinct=lines, customers_history=history)
