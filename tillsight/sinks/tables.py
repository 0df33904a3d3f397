"""Writing result sets: each output is replaced whole under its name.

Outputs go to a shared folder every executor can reach. It is taken from the
session: ``spark.tillsight.output.dir`` when set, else a folder under the
session's checkpoint directory. Each source folder gets its own sub-folder (a
digest of its path), so two data sets never overwrite each other's outputs.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import checkpoint_dir, resolved

OUTPUT_DIR_CONF = "spark.tillsight.output.dir"
BUCKET_BYTES = 4 << 20  # of input files; a task sorts the rows of a bucket, which take over thirty times that in memory
BUCKET_ROWS = 1 << 19  # files that compress well hold far more rows, so these are bounded too


def output_root(spark: SparkSession) -> str:
    """The shared folder outputs are written to."""
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tillsight-outputs"


def output_folder(spark: SparkSession, source: str, kind: str) -> str:
    """Folder of the outputs of ``kind`` computed from the data folder ``source``."""
    digest = hashlib.sha1(resolved(source).encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/{kind}/{digest}"


def build_folder(spark: SparkSession, source: str, kind: str) -> str:
    """A new folder for one build of ``kind``, so that a rebuild never replaces files that a frame still reads."""
    return f"{output_folder(spark, source, kind)}/{uuid.uuid4().hex}"


def bucket_count(spark: SparkSession, size: int, rows: int = 0) -> int:
    """How many buckets hold ``size`` bytes and ``rows`` rows well.

    As many as tasks run at once, and more where one would exceed ``BUCKET_BYTES`` or ``BUCKET_ROWS``.
    """
    return max(spark.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES), -(-rows // BUCKET_ROWS))


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in ``buckets`` files by ``key`` and read it back.

    Tables with the same key and number of buckets are joined and grouped by the key without a
    shuffle. Spark keeps the layout with a table's name, so the table is entered in the current
    database. Its name comes from the folder that ``path`` is in and stands for the latest build there;
    frames of earlier builds keep reading their own files.
    """
    folder, _, table = path.rpartition("/")
    name = f"tillsight_{hashlib.sha1(folder.rpartition('/')[0].encode()).hexdigest()[:12]}_{table}"
    df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a reader of the written copy.

    Overwrite mode replaces the whole table, so a rerun (or a run restarted after a
    failure) leaves exactly one copy of the rows, never an appended second one.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
