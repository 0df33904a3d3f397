"""tillsight: sales and operations analytics for a three-channel restaurant, on Spark.

The library turns raw till exports (order headers, order lines, customers) and small
dimension tables (menu, spice levels, event calendar) into clean tables, business
reports, statistics, staffing and event scenarios, and pre-aggregated dashboard marts.

Every job is a Spark DataFrame plan: reading, cleaning, joining, grouping and windowing
all run on the cluster; only small aggregate rows are ever collected.
"""

from tillsight.sources.raw import RawTables, load_raw
from tillsight.operators.cleaning import CleanTables, clean

__all__ = ["RawTables", "load_raw", "CleanTables", "clean"]
