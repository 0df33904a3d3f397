"""Cash in the registers against the cash that their orders should have left there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNASSIGNED = "Unassigned"


def register_cash_reconciliation(orders: DataFrame, registers: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per register and day with orders or a count; tips are not in the register."""
    cash = F.col("payment_method") == "Cash"
    sales = (orders.select("order_id", "order_date", "payment_method", "revenue").join(registers, "order_id", "left")
             .groupBy(F.coalesce("register_id", F.lit(UNASSIGNED)).alias("register_id"), F.col("order_date").alias("business_date"))
             .agg(F.count("*").alias("orders"), F.count_if(cash).alias("cash_orders"), F.sum(F.when(cash, F.col("revenue"))).alias("cash_sales")))
    money = lambda c: c.cast("decimal(28,2)")
    sold = F.coalesce("cash_sales", F.lit(0))
    expected = F.col("opening_float") + sold - F.coalesce("paid_out", F.lit(0))
    return sales.join(counts.distinct(), ["register_id", "business_date"], "full").select(
        "register_id", "business_date", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("cash_orders", F.lit(0)).alias("cash_orders"),
        money(sold).alias("cash_sales"), money(expected).alias("expected_cash"), money(F.col("counted_cash")).alias("counted_cash"),
        money(F.col("counted_cash") - expected).alias("difference"))
