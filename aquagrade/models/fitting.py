"""Helpers for reliable Spark ML training: deterministic partitioning and convergence checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aquagrade.session import get_rows_per_split

log = logging.getLogger(__name__)

# Spark ML requires an iteration limit. A fit that reaches it is treated as an error.
MAX_ITERATIONS = 5000

MAX_PARTITION_ROWS = 2_000_000


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit before converging."""


def require_convergence(
    model_name: str, n_iterations: int, max_iterations: int
) -> None:
    if n_iterations >= max_iterations:
        raise ConvergenceError(
            f"{model_name} has not converged after {n_iterations} iterations"
        )
    log.info("%s converged after %d iterations", model_name, n_iterations)


def repartition_deterministically(
    df: DataFrame, n_rows: int, keys: Sequence[str], min_rows_per_split: int = 0
) -> DataFrame:
    """Repartition and sort by the unique `keys`, so the layout does not depend on input order.

    In every training iteration, each partition sends an aggregate as large as the model. The
    partition count is therefore capped at the number of cores, unless partitions would then exceed
    MAX_PARTITION_ROWS. For large models, `min_rows_per_split` sets the minimum number of rows
    required for each additional partition.
    """
    spark = df.sparkSession
    n_splits = n_rows // max(get_rows_per_split(spark, n_rows), min_rows_per_split) + 1
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // MAX_PARTITION_ROWS + 1
    )
    n_partitions = min(n_splits, max_partitions)
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
