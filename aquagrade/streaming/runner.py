"""Helpers for reading input tables as streams and writing streams to stored tables."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aquagrade.schemas import get_declared_schema
from aquagrade.session import apply_default_settings, is_local
from aquagrade.sources.files import HadoopPath
from aquagrade.sources.readers import read_table
from aquagrade.sources.scratch import materialize, scratch_scope
from aquagrade.sources.stored_table import StoredTable
from aquagrade.sources.target import Target

# No stream drops late rows, so state never expires and must be stored off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pacing:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch; the rest go to later batches.
        interval: A processing-time interval such as "5 minutes", to poll for new files until the
            job is stopped. If unset, the job processes the files available at startup and ends.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = Pacing()


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    pacing: Pacing,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stream `<folder>/<name>.parquet`, either a single file or a folder that receives files."""
    location = HadoopPath(spark, f"{folder}/{name}.parquet")
    if any(not file.startswith(("_", ".")) for file in location.names()):
        # A stream would read a missing column as null, so validate the existing files' schema.
        read_table(spark, folder, name, columns)
    # The file source accepts a single file only as a glob pattern, so wrap its name in braces.
    path_pattern = f"{{{name}.parquet}}" if location.is_file() else f"{name}.parquet"
    return (
        spark.readStream.schema(get_declared_schema(name, columns))
        .option("maxFilesPerTrigger", pacing.files_per_batch)
        # By default, Spark skips files that are over a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/{path_pattern}")
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, assuming that rows with equal keys are identical.

    Streaming deduplication shuffles all duplicates of a key to one task. To limit skew from hot
    keys, each task first drops duplicates within its own Arrow batches, which needs no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def run(writer: DataStreamWriter, name: str, target: Target, pacing: Pacing) -> None:
    """Run a streaming query until it terminates, checkpointing under `name` in `target`."""
    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{target.path}/checkpoints/{name}")
    with _state_store_settings(target.spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them on start."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        applied_settings = apply_default_settings(spark, defaults)
        try:
            yield
        finally:
            for name in applied_settings:
                spark.conf.unset(name)


def run_foreach_batch(
    table: StoredTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: Target,
    pacing: Pacing,
) -> DataFrame:
    """Call `process_batch` with each batch's new or updated rows and its id, then read `table`.

    A batch may be replayed after a restart. Each batch is materialized first, so its state is
    updated only once and `process_batch` gets a regular DataFrame in the job's session, with
    adaptive query execution. If no file has ever arrived, an empty batch with id -1 creates the
    tables.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(batch_df, target.spark), batch_id)

    name = table.folder.path.rpartition("/")[2]
    run(
        stream.writeStream.outputMode("update").foreachBatch(materialize_and_process),
        name,
        target,
        pacing,
    )
    if not table.exists():
        materialize_and_process(target.spark.createDataFrame([], stream.schema), -1)
    return table.read()
