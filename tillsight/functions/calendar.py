"""Date and time parts of order timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.config import DAYPARTS, VOLUME_BUCKETS, VOLUME_TOP_BUCKET


def daypart(hour: Column) -> Column:
    """Daypart label of an hour of day (right-closed bins)."""
    expr = None
    for upper, label in DAYPARTS:
        expr = F.when(hour <= upper, label) if expr is None else expr.when(hour <= upper, label)
    return expr.otherwise(DAYPARTS[-1][1])


def weekday_num(c: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(c)


def weekday_name(c: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(c, "EEEE")


def month_abbr(c: Column) -> Column:
    """Three-letter English month name."""
    return F.date_format(c, "MMM")


def year_month(c: Column) -> Column:
    """Calendar month as 'yyyy-MM' text."""
    return F.date_format(c, "yyyy-MM")


def month_index(c: Column) -> Column:
    """Months since year 0, so consecutive months differ by one across year ends."""
    return F.year(c) * 12 + F.month(c)


def time_parts(ts: Column) -> dict[str, Column]:
    """All time parts that the clean order table carries, by column name."""
    return {
        "order_date": F.to_date(ts),
        "hour": F.hour(ts),
        "day_of_week": weekday_name(ts),
        "day_of_week_num": weekday_num(ts),
        "month": F.month(ts),
        "month_name": month_abbr(ts),
        "quarter": F.concat(F.lit("Q"), F.quarter(ts).cast("string")),
        "is_weekend": weekday_num(ts) >= 5,
        "daypart": daypart(F.hour(ts)),
    }


def volume_bucket_order(volume: Column) -> Column:
    """Ordinal 1..5 of an hourly order volume."""
    expr = None
    for upper, order, _ in VOLUME_BUCKETS:
        expr = F.when(volume <= upper, order) if expr is None else expr.when(volume <= upper, order)
    return expr.otherwise(VOLUME_TOP_BUCKET[0])


def volume_bucket_label(order: Column) -> Column:
    """Display label of a volume bucket ordinal."""
    expr = None
    for _, o, label in VOLUME_BUCKETS:
        expr = F.when(order == o, label) if expr is None else expr.when(order == o, label)
    return expr.otherwise(VOLUME_TOP_BUCKET[1])
