"""Importing till exports that come file by file and overlap, as one set of tables.

Each file's dated lines are stored under its name, and an order counts as its latest file has it.
So an order that comes again is replaced whole, a file that is imported again changes nothing, and
after a stop it is simply imported again: nothing is ever appended to or taken out of what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.pos_import import kept_and_rejected, normalize_export

FILE = "file"


class TillFiles:
    """Imported files below ``root``; later names replace earlier ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.names = spark, root, []

    def add(self, name: str, export: DataFrame) -> dict[str, int]:
        """Import one file and count its ``lines``, its ``new_orders`` and ``replaced_orders``, and all ``stored_orders`` up to it.

        Lines without a readable time are left out, and so are orders that have no others in this file.
        """
        lines = normalize_export(export)
        kept_and_rejected(lines)[0].select(lines.columns).write.mode("overwrite").parquet(f"{self.root}/{FILE}={name}")
        self.names = sorted({*self.names, name})
        orders = self._lines().where(F.col(FILE) <= name).groupBy("order_id").agg(F.max(F.col(FILE) == name).alias("here"), F.max(F.col(FILE) < name).alias("before"))
        found = orders.agg(F.count_if("here").alias("here"), F.count_if(F.col("here") & F.col("before")).alias("again"), F.count("*").alias("all")).first()
        return {"lines": lines.count(), "new_orders": found["here"] - found["again"], "replaced_orders": found["again"], "stored_orders": found["all"]}

    def _lines(self) -> DataFrame:
        paths = [f"{self.root}/{FILE}={name}" for name in self.names]
        schema = self.spark.read.parquet(paths[0]).schema.add(FILE, "string")
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def export(self) -> DataFrame:
        """All orders as one export, each with the lines of its latest file."""
        lines = self._lines()
        latest = lines.groupBy("order_id").agg(F.max(FILE).alias(FILE))
        return lines.join(latest, ["order_id", FILE]).drop(FILE)
