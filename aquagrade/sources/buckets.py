"""Hash-bucketed Parquet folders that support key lookups without a full scan.

A folder larger than one bucket also holds a hash-bucketed copy of its rows for each lookup key.
The number of buckets grows with the folder, so the bytes read per key stay constant. The copies are
stored in hidden subfolders, which standard Parquet readers ignore.
"""

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aquagrade.operators.relational import with_sql_columns
from aquagrade.session import MAX_SPLITS, get_bucket_bytes
from aquagrade.sources.files import HadoopPath
from aquagrade.sources.scratch import PARQUET_CODEC

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    rows: DataFrame, lookups: Sequence[Sequence[str]], path: str
) -> None:
    """Write `rows` to a new folder that supports lookups by each column list in `lookups`."""
    spark = rows.sparkSession
    rows.write.parquet(path, compression=PARQUET_CODEC)
    n_buckets = (
        math.ceil(HadoopPath(spark, path).n_bytes() / get_bucket_bytes(spark))
        if lookups
        else 1
    )
    if n_buckets < 2:
        return
    written = spark.read.schema(rows.schema).parquet(path)
    for columns in lookups:
        bucketed = with_sql_columns(
            written, _bucket=_bucket_id_sql(columns, n_buckets)
        ).hint("rebalance", "_bucket")
        bucketed.write.partitionBy("_bucket").parquet(
            _bucketed_copy_path(path, columns), compression=PARQUET_CODEC
        )
    layout = {"n_buckets": n_buckets, "lookups": lookups}
    HadoopPath(spark, f"{path}/{_LAYOUT_FILE}").create(json.dumps(layout))


class BucketedFolder:
    """Reader for a folder written by `write_bucketed`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def lookup_within(self, columns: Sequence[str]) -> list[str] | None:
        """Return the first set of bucket keys that is a subset of `columns`, or None."""
        return next(
            (keys for keys in self._layout["lookups"] if set(keys) <= set(columns)),
            None,
        )

    def read_around(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read a superset of the rows that match the materialized `keys_df` on `columns`."""
        if not (bucket_keys := self.lookup_within(columns)):
            return self.read()
        n_buckets = self._layout["n_buckets"]
        max_buckets = min(n_buckets // 2, MAX_SPLITS)
        buckets = (
            keys_df.selectExpr(_bucket_id_sql(bucket_keys, n_buckets))
            .distinct()
            .take(max_buckets + 1)
        )
        if len(buckets) > max_buckets:
            return self.read()
        paths = (
            f"{_bucketed_copy_path(self.path, bucket_keys)}/_bucket={bucket}"
            for (bucket,) in buckets
        )
        existing_paths = [
            path for path in paths if HadoopPath(self.spark, path).exists()
        ]
        return self.spark.read.schema(self.schema).parquet(*existing_paths)

    @cached_property
    def _layout(self) -> dict:
        layout_file = HadoopPath(self.spark, f"{self.path}/{_LAYOUT_FILE}")
        return (
            json.loads(layout_file.read()) if layout_file.exists() else {"lookups": []}
        )


def _bucket_id_sql(columns: Sequence[str], n_buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {n_buckets})"


def _bucketed_copy_path(path: str, columns: Sequence[str]) -> str:
    return f"{path}/_by_{'_'.join(columns)}"
