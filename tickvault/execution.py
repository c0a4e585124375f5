"""Spark execution helpers for checkpointing, broadcasting, partitioning and concurrent actions.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, octet_length, struct

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 8
_BATCH_BYTES_PER_CORE = 2**30


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickvault-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/tickvault/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage, so that all downstream actions see the same data."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def lookup(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its estimated size is at most ``max_bytes``.

    Broadcasting avoids shuffling the larger side. Above the threshold, the join falls back to a shuffle join and
    adaptive query execution handles skewed keys.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        rows.columns
    )
    observation = Observation()
    rows = materialize(rows.observe(observation, F.sum(row_bytes).alias("bytes")))
    return broadcast(rows) if (observation.get["bytes"] or 0) <= max_bytes else rows


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelize JSON parsing.

    JSON is expensive to parse but compresses well, so the scan has few splits and often even fewer row groups.
    Large scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the size limit for a streaming micro-batch, in bytes."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row. Otherwise Catalyst would inline it into every filter that references it."""
    return explode(array(expr))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
