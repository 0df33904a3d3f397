"""Reading the input tables and writing the interim tables of the operators in this package."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it back.

    Later steps, and retries after a lost executor, read the written copy. Parquet
    is a few times smaller than the row format of ``checkpoint()``. The files stay
    until the owner of the checkpoint folder clears it, since results are lazy and
    may still read them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tillsight-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column | str) -> list[Column]:
    """Two 64-bit hashes that together identify a text (null counts as empty): columns k1 and k2."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return [F.xxhash64(t).alias("k1"), F.xxhash64(F.lit("second"), t).alias("k2")]
