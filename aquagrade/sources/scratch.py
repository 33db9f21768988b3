"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor, and gives later steps column
pruning, filter pushdown and true sizes to plan their joins with.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aquagrade.session import is_local
from aquagrade.sources.files import HadoopPath

# Used for scratch and stored tables. It compresses ids much better than Spark's default codec.
PARQUET_CODEC = "zstd"

_scoped_folders: ContextVar[list[HadoopPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aquagrade-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/aquagrade/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application ends."""
    path = make_unique_path(spark, "scratch")
    folder = HadoopPath(spark, path)
    folder.create_temporary_folder()
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch folder so it is computed once, and read it back with `spark`."""
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark)
    # Parquet v2 delta-encodes ids, storing only the part that differs from the previous value.
    writer = df.write.option("parquet.writer.version", "v2")
    writer.parquet(path, mode="append", compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Long-running streams need this."""
    folders: list[HadoopPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.delete()
