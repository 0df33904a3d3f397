"""Loading input tables from CSV files, with fixed types and broken lines kept aside.

Files are UTF-8 with a header. Fields with commas, quotes or line breaks are quoted, and
quotes inside them doubled. An empty field is NULL, and "" is empty text.
Lines end in a line feed, with or without a carriage return before it; in files that have them,
quoted line breaks lose theirs too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.raw import RAW_SCHEMAS

_NULL = "\x00"  # what the reader makes of an empty field; no text holds it
_BROKEN = "_broken_line"
OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": True, "nullValue": _NULL, "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _breaks_within_fields(spark: SparkSession, path: str) -> bool:
    """Whether some line at ``path`` has an unpaired quote, as where a quoted field goes on in the next line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of the CSV files at ``path`` with the types of table ``name`` and ``_broken_line``.

    That column holds the full text of a line with too few or too many fields or with a
    value that does not fit its type, else NULL. Columns go by name; further ones are left out.
    A table without fixed types, as an export, is all text. Large files are split among tasks,
    unless fields hold line breaks: then one task reads a file, since only from its beginning on can be told
    which quotes open a field.
    """
    options = OPTIONS | {"multiLine": _breaks_within_fields(spark, path)}
    header = spark.read.options(**options).csv(path).columns
    types = dict(RAW_SCHEMAS.get(name) or [(c, "string") for c in header])
    if missing := [c for c in types if c not in header]:
        raise ValueError(f"{path} lacks columns of {name}: {missing}")
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in header) + f", {_BROKEN} string"
    lines = spark.read.options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=_BROKEN, columnPruning=False).schema(schema).csv(path)
    return lines.select(*types, _BROKEN)


def load_csv_tables(spark: SparkSession, source: str, names: list[str], out: str) -> DataFrame:
    """Load ``{source}/{name}.csv`` for each name into Parquet tables in the new folder ``out``, which cleaning can read.

    Rejected lines go to ``{out}/rejected_lines`` with the name of their table. Returns one
    row per table and column: type, loaded rows and rejected lines of the table, filled
    and different values of the column.
    """
    frames = {name: read_csv(spark, f"{source}/{name}.csv", name) for name in names}  # fails on a missing column before it writes
    for name, lines in frames.items():
        staged = f"{out}/lines/{name}"  # parsed once; the rows that fit and those that don't are both taken from here
        lines.write.parquet(staged)
        lines = spark.read.parquet(staged)
        lines.where(F.col(_BROKEN).isNull()).drop(_BROKEN).write.parquet(f"{out}/{name}.parquet")
        lines.where(F.col(_BROKEN).isNotNull()).select(F.col(_BROKEN).alias("line")).write.parquet(f"{out}/rejected_lines/table_name={name}")
    rejected = spark.read.schema("line string, table_name string").parquet(f"{out}/rejected_lines").groupBy("table_name").agg(F.count("*").alias("rejected_lines"))
    profiles = reduce(DataFrame.unionByName, [profile(spark.read.parquet(f"{out}/{name}.parquet"), name) for name in names])
    return profiles.join(rejected, "table_name", "left").select(
        "table_name", "column_name", "data_type", "loaded_rows", F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"), "filled", "distinct_values")


def profile(table: DataFrame, name: str) -> DataFrame:
    """Type, filled and different values of each column of ``table``."""
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    # Counted per value first, so that a frequent value is one row in the second step. Each column by itself, so a task holds the values of one.
    counts = reduce(DataFrame.unionByName, [
        table.groupBy(F.col(c).cast("string").alias("value")).agg(F.count("*").alias("n")).agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values")).withColumn("column_name", F.lit(c))
        for c in types])
    columns = table.sparkSession.createDataFrame([(name, c, t) for c, t in types.items()], "table_name string, column_name string, data_type string")
    return (columns.crossJoin(table.agg(F.count("*").alias("loaded_rows"))).join(counts, "column_name", "left")
            .select("table_name", "column_name", "data_type", "loaded_rows", F.coalesce("filled", F.lit(0)).alias("filled"),
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))
