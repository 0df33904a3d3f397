"""Session-level helpers: lineage cuts, contiguous ids and a per-session table cache."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

T = TypeVar("T")

CONCURRENT_JOBS_CONF = "spark.tillsight.concurrentJobs"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster is configured with.

    Jobs that cut lineage write there, so the folder must be on storage every
    executor can reach. It is taken from the session (``spark.checkpoint.dir``).
    Only a local-mode session without the setting gets a fresh folder of its own
    on the local disk; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillsight jobs")
    return sc.getCheckpointDir()


def resolved(path: str) -> str:
    """``path`` as a name that holds from any working directory; a path with a scheme already does."""
    return path if "://" in path or path.startswith("file:") else os.path.abspath(path)


def input_files(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Size and modification time of every file below ``folder``, on whatever storage it lies."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    found = {}
    while files.hasNext():
        f = files.next()
        found[f.getPath().toString()] = (f.getLen(), f.getModificationTime())
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    This cuts the lineage: later jobs (and retries after a lost executor) read the
    written copy instead of recomputing the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_contiguous_id(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..n without gaps, computed in parallel.

    The input is checkpointed so its partitions are stable; each row gets its
    position inside its partition, and a small table of per-partition row counts
    (one row per partition) turns positions into global numbers. No task ever sees
    more than its own partition.
    """
    stable = materialize(df)
    mid = F.monotonically_increasing_id()
    tagged = stable.select(
        "*",
        F.shiftright(mid, _LOCAL_BITS).alias("_pid"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_pos"),
    )
    counts = tagged.groupBy("_pid").agg((F.max("_pos") + 1).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition: a size bound that holds at any data volume.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.select(
        (F.col("_off") + F.col("_pos") + 1).cast("bigint").alias(name),
        *[c for c in stable.columns],
    )


def running_total(ordered: DataFrame, size: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``size`` over all rows before, to rows that are sorted over all tasks.

    Each partition is summed up by itself, and a small table of per-partition sums
    (one row per partition) tells where it starts.
    """
    mid = F.monotonically_increasing_id()
    placed = materialize(ordered).select("*", F.shiftright(mid, _LOCAL_BITS).alias("_pid"), mid.alias("_at"))
    before = lambda c, w: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = placed.groupBy("_pid").agg(F.sum(size).alias("_sum"))
    starts = sums.select("_pid", before("_sum", Window.orderBy("_pid")).alias("_start"))
    return (placed.withColumn("_within", before(size, Window.partitionBy("_pid").orderBy("_at")))
            .join(F.broadcast(starts), "_pid")
            .select(*ordered.columns, (F.col("_start") + F.col("_within")).alias(name)))


def concurrent_jobs(spark: SparkSession) -> int:
    """How many independent Spark jobs a batch of outputs may run at once.

    ``spark.tillsight.concurrentJobs`` when set; else the default parallelism,
    between 2 and 16. Small outputs each use a few tasks, so running several at
    once keeps the executors busy instead of waiting on one job's tail.
    """
    conf = spark.conf.get(CONCURRENT_JOBS_CONF, None)
    if conf:
        return max(1, int(conf))
    return max(2, min(16, spark.sparkContext.defaultParallelism))


def run_concurrently(spark: SparkSession, thunks: list[Callable[[], T]]) -> list[tuple[T | None, BaseException | None]]:
    """Run independent Spark actions from a pool of threads; (result, error) per thunk, in order.

    Every thunk runs to its end even when another one fails, so the caller can
    name the first failure in declared order.
    """
    def guarded(fn: Callable[[], T]) -> tuple[T | None, BaseException | None]:
        try:
            return fn(), None
        except Exception as e:
            return None, e

    if not thunks:
        return []
    with ThreadPoolExecutor(max_workers=min(len(thunks), concurrent_jobs(spark))) as pool:
        return list(pool.map(guarded, thunks))
