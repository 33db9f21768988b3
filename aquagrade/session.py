"""SparkSession setup and sizing helpers. The jobs also run on any other session."""

import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_SPLITS = 20_000
_SPLITS_PER_PARTITION = 8

# Static settings that Spark only reads at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A run generates several hundred classes, and every micro-batch reuses the same ones.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
QUERY_DEFAULTS = {
    # Unsalted joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the build side has small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parquet is far smaller on disk than in memory, which would let large tables be broadcast.
    "spark.sql.sources.fileCompressionFactor": "8",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for these jobs; `settings` take precedence."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("aquagrade").config(map=conf).getOrCreate()
    apply_default_settings(spark, QUERY_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply the defaults that are not already set on the session, and return their names."""
    unset = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, defaults[name])
    return unset


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the row count above which a group may be split across tasks."""
    return int(spark.conf.get("spark.aquagrade.hotGroupRows", "50000"))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size: roughly the bytes read to look up one key in a stored table."""
    return int(spark.conf.get("spark.aquagrade.bucketBytes", str(16 * 2**20)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def get_rows_per_split(spark: SparkSession, n_rows: int) -> int:
    """Return the number of rows per split for skewed groups in a dataset of `n_rows` rows.

    The size grows with the data, giving a few splits per partition and at most MAX_SPLITS.
    """
    n_splits = min(_SPLITS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SPLITS)
    return max(get_skew_threshold_rows(spark), math.ceil(n_rows / n_splits))
