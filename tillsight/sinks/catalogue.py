"""Publishing tables in the catalogue, so that analysts can query them in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import year_month
from tillsight.operators.cleaning import CleanTables

MONTH = "order_month"


def publish(df: DataFrame, name: str, path: str, by_month: bool = False) -> DataFrame:
    """Write ``df`` to the new folder ``path``, let ``name`` in the current database stand for it, and read it back.

    What was published under the name before is replaced at once, and its files stay for
    those who still read them. A table that keeps its own files was not published here and
    is never replaced.
    """
    spark = df.sparkSession
    full = f"`{spark.catalog.currentDatabase()}`.`{name}`"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "EXTERNAL":
        raise ValueError(f"{full} is a table of its own; publish to another database")
    # Tasks get whole months, but a month with many rows is split among several.
    out = (df.hint("rebalance", MONTH) if by_month else df).write.mode("overwrite").format("parquet").option("path", path)
    (out.partitionBy(MONTH) if by_month else out).saveAsTable(full)
    return spark.table(full)


def publish_clean_tables(ct: CleanTables, path: str) -> DataFrame:
    """Publish the six clean tables, facts partitioned by month; rows and revenue of each table and month."""
    orders = ct.orders.withColumn(MONTH, year_month(F.col("order_datetime")))
    items = ct.order_items.join(orders.select("order_id", MONTH), "order_id").select(*ct.order_items.columns, MONTH)
    whole = {"menu": ct.raw.menu, "spice_levels": ct.raw.spice_levels, "events": ct.events, "customers": ct.customers}
    totals = [publish(df, name, f"{path}/{name}").agg(F.lit("all").alias(MONTH), F.count("*").alias("row_count"), F.lit(None).alias("amount"))
              .withColumn("table_name", F.lit(name)) for name, df in whole.items()]
    totals += [publish(df, name, f"{path}/{name}", by_month=True).groupBy(MONTH).agg(F.count("*").alias("row_count"), F.sum(amount).alias("amount"))
               .withColumn("table_name", F.lit(name)) for name, df, amount in (("orders", orders, "revenue"), ("order_items", items, "line_revenue"))]
    return reduce(DataFrame.unionByName, [t.select("table_name", F.col(MONTH).cast("string").alias(MONTH), "row_count",
                                                   F.col("amount").cast("decimal(28,2)").alias("amount")) for t in totals])
