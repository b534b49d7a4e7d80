"""Session helpers: building a session, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension-like tables at or below this many rows are shipped whole to every
# task instead of shuffling the large side of a join.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(app_name: str = "delivery-audit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session configured for the audit jobs.

    Adaptive execution re-plans joins and partition counts at runtime and
    splits skewed join partitions; timestamps are zone-less, so the session
    clock is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured a private temporary folder is
    registered instead; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="deliveryaudit-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return f"{checkpoint_root(spark)}/deliveryaudit/{purpose}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder where a job publishes unless it is given one: the same for every run, so a later run replaces an earlier one."""
    return f"{work_dir(spark, name).rsplit('/', 1)[0]}/{name}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       size_source: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small.

    The count is taken on ``size_source`` when given (a table that bounds the
    size of ``df``, e.g. the form a set of excused parcels was drawn from),
    otherwise on ``df`` itself. Above the bound the frame is returned as is and
    the join falls back to a shuffle, where adaptive execution may still
    broadcast it from runtime statistics.
    """
    probe = size_source if size_source is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Used where one intermediate result feeds several plans: it is computed
    once, later plans scan it with column pruning and filter push-down, and a
    lost executor never recomputes the lineage behind it.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def few_listing_tasks(spark: SparkSession) -> None:
    """Have the session list folders by one task for each core, unless it has a setting of its own.

    Otherwise each folder has a task, and each task sends the driver some kilobytes
    besides the names of files. A stream lists by its session's setting as long as it runs, so it stays.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that runs within as soon as it has ended.

    For jobs of several steps that keep their results by ``materialize``; otherwise the
    files stay until the driver collects its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
