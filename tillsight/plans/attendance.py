"""What booked attendance says about the orders of an event day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio

MEASURES = ("orders", "revenue", "gross_profit")
VOLUME_BANDS = (10, 20, 40, 60)  # most orders of an hour in each band; a last band lies above


def event_hours(orders: DataFrame, attendance: DataFrame) -> DataFrame:
    """Totals per hour of every event day whose attendance was booked.

    Orders are summed up before the join, so it handles one row per event day and hour.
    """
    hours = (orders.where(F.col("channel") == "Vendor Event").groupBy("event_name", F.col("order_date").alias("event_date"), "hour")
             .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                  F.sum("prep_time_minutes").alias("prep_sum"), F.count("prep_time_minutes").alias("prep_count")))
    return hours.join(attendance.distinct(), ["event_name", "event_date"])


def attendance_response(orders: DataFrame, attendance: DataFrame) -> DataFrame:
    """Line through each measure of the event days over their attendance; figures that are undefined are NULL."""
    days = event_hours(orders, attendance).groupBy("event_name", "event_date", F.col("booked_attendance").cast("double").alias("x")).agg(
        *(F.sum(m).cast("double").alias(m) for m in MEASURES))
    long = days.select("x", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("y")) for m in MEASURES))).alias("m"))
    sums = long.select("x", "m.*").groupBy("measure").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.covar_pop("x", "y").alias("both"),
        F.var_pop("x").alias("var_x"), F.var_pop("y").alias("var_y"))
    names = orders.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    slope = F.try_divide("both", "var_x")
    return names.join(sums, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("event_days"), slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.try_divide(F.col("both") * F.col("both"), F.col("var_x") * F.col("var_y")).alias("r_squared"),
        F.try_divide(slope * F.col("mean_x"), F.col("mean_y")).alias("elasticity"))


def _band(volume: Column) -> Column:
    return sum(((volume > most).cast("int") for most in VOLUME_BANDS), F.lit(0))


def event_prep_forecast(orders: DataFrame, attendance: DataFrame) -> DataFrame:
    """Orders and prep time to expect in each hour of the booked event days after the last day of ``orders``.

    Orders follow attendance as they did on past event days. Prep time is that of past hours as
    busy as the one expected, or else of the next quieter ones, or else of the next busier ones.
    """
    past = event_hours(orders, attendance)
    booked = past.select("event_name", "event_date", "booked_attendance").distinct().agg(F.sum("booked_attendance").alias("_booked"))
    by_hour = past.groupBy("hour").agg(F.sum("orders").alias("_orders"))
    bands = past.where("prep_count > 0").groupBy(_band(F.col("orders")).alias("band")).agg((F.sum("prep_sum") / F.sum("prep_count")).alias("prep"))
    prep = bands.agg(F.map_from_entries(F.collect_list(F.struct("band", "prep"))).alias("_prep"))  # five bands at most
    upcoming = (attendance.distinct().crossJoin(orders.agg(F.max("order_date").alias("_last"))).where(F.col("event_date") > F.col("_last")))
    expected = ratio(F.col("booked_attendance").cast("bigint") * F.col("_orders"), F.col("_booked"))
    # Hours of the day are 24 at most; the other two have one row.
    rows = upcoming.crossJoin(by_hour).crossJoin(booked).crossJoin(prep).withColumn("expected_orders", expected)
    known = F.map_keys("_prep")
    band = F.coalesce(F.array_max(F.filter(known, lambda b: b <= _band(F.col("expected_orders")))), F.array_min(known))
    return rows.select("event_name", "event_date", F.col("hour").cast("int").alias("hour"), "booked_attendance", "expected_orders",
                       F.when(F.col("expected_orders").isNotNull(), F.try_element_at("_prep", band)).alias("expected_prep_min"))


def event_stock_plan(orders: DataFrame, items: DataFrame, spice_levels: DataFrame, attendance: DataFrame) -> DataFrame:
    """Units of each menu item and spice level to expect, and to bring, on each booked event day after the last day of ``orders``.

    What to bring is enough for nine in ten past event days with as many bookings.
    """
    booked = attendance.distinct()
    sold = orders.where(F.col("channel") == "Vendor Event").select("order_id", "event_name", F.col("order_date").alias("event_date"))
    past = booked.where("booked_attendance > 0").join(sold.select("event_name", "event_date").distinct(), ["event_name", "event_date"])
    total = past.agg(F.count("*").alias("_days"), F.sum("booked_attendance").alias("_booked"))

    levels = spice_levels.select("level_id", "level_name")
    lines = items.select("order_id", "item_id", "item_name", "level_id", "quantity").join(sold, "order_id").join(F.broadcast(levels), "level_id", "left")
    stock = F.array(F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("stock_id"), F.col("item_name").alias("stock_name")),
                    F.struct(F.lit("spice").alias("kind"), F.when(F.col("level_name").isNotNull(), F.col("level_id")).alias("stock_id"), F.col("level_name").alias("stock_name")))
    units = (lines.select("event_name", "event_date", "quantity", F.inline(stock)).where("kind = 'item' OR stock_id IS NOT NULL")
             .groupBy("event_name", "event_date", "kind", "stock_id", "stock_name").agg(F.sum("quantity").alias("units")).join(past, ["event_name", "event_date"]))

    # A day without units has a rate of 0; those come before all others.
    thing = ["kind", "stock_id", "stock_name"]
    ranked = units.select(*thing, "units", (F.col("units") / F.col("booked_attendance")).alias("rate")).select(
        "*", F.row_number().over(Window.partitionBy(*thing).orderBy("rate")).alias("nth"), F.count("*").over(Window.partitionBy(*thing)).alias("n")).crossJoin(total)
    enough = F.floor((9 * F.col("_days") + 9) / 10)
    per_thing = ranked.groupBy(*thing, "_booked").agg(
        F.sum("units").alias("_units"), F.coalesce(F.max(F.when(F.col("nth") + F.col("_days") - F.col("n") == enough, F.col("rate"))), F.lit(0.0)).alias("_rate"))
    upcoming = booked.crossJoin(orders.agg(F.max("order_date").alias("_last"))).where(F.col("event_date") > F.col("_last"))
    bookings = F.col("booked_attendance")
    return upcoming.crossJoin(per_thing).select(  # booked days to come and things on the menu: both few
        "event_name", "event_date", *thing, "booked_attendance", (bookings * F.col("_units") / F.col("_booked")).alias("expected_units"),
        (bookings * F.col("_rate")).alias("units_to_bring"))
