"""Readers for the raw till tables and the small dimension tables.

Each table is read from Parquet with an explicit column list and types, so a file
with extra columns or slightly different physical types still yields the canonical
schema, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical column types of every input table, in column order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_orders": [
        ("order_id", "string"), ("order_datetime", "timestamp_ntz"), ("channel", "string"),
        ("event_name", "string"), ("payment_method", "string"), ("order_type", "string"),
        ("customer_id", "string"), ("discount_amount", "decimal(18,2)"),
        ("tip_amount", "decimal(18,2)"), ("prep_time_minutes", "double"),
    ],
    "raw_order_items": [
        ("order_id", "string"), ("item_id", "bigint"), ("level_id", "bigint"),
        ("quantity", "int"), ("unit_price", "decimal(18,2)"),
    ],
    "raw_customers": [
        ("customer_id", "string"), ("first_order_date", "date"), ("zip_code", "string"),
        ("loyalty_member", "boolean"),
    ],
    "menu": [
        ("item_id", "bigint"), ("item_name", "string"), ("category", "string"),
        ("base_price", "decimal(18,2)"), ("food_cost", "decimal(18,2)"), ("is_combo", "boolean"),
    ],
    "spice_levels": [("level_id", "bigint"), ("level_name", "string"), ("heat_rank", "int")],
    "event_calendar": [
        ("event_name", "string"), ("start_date", "date"), ("end_date", "date"),
        ("booth_fee", "int"), ("staff_count", "int"), ("city", "string"),
    ],
    "item_costs": [("item_name", "string"), ("unit_food_cost", "decimal(18,2)")],
    "event_attendance": [("event_name", "string"), ("event_date", "date"), ("booked_attendance", "int")],
    "order_registers": [("order_id", "string"), ("register_id", "string")],
    "register_counts": [
        ("register_id", "string"), ("business_date", "date"), ("opening_float", "decimal(18,2)"),
        ("paid_out", "decimal(18,2)"), ("counted_cash", "decimal(18,2)"),
    ],
}
RAW_SCHEMAS["order_changes"] = [("change", "string"), *RAW_SCHEMAS["raw_orders"]]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``{base}/{name}.parquet`` with its canonical types."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    cols = RAW_SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast an in-memory DataFrame to the canonical schema of ``name``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS[name]])


@dataclass
class RawTables:
    """The raw inputs of one cleaning run."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    menu: DataFrame
    spice_levels: DataFrame
    event_calendar: DataFrame


def load_raw(spark: SparkSession, base: str) -> RawTables:
    """Read the six raw inputs of the cleaning job from a folder of Parquet tables."""
    return RawTables(
        orders=read_table(spark, base, "raw_orders"),
        order_items=read_table(spark, base, "raw_order_items"),
        customers=read_table(spark, base, "raw_customers"),
        menu=read_table(spark, base, "menu"),
        spice_levels=read_table(spark, base, "spice_levels"),
        event_calendar=read_table(spark, base, "event_calendar"),
    )
