"""Distributed table of network weights, with row lookup and replica averaging.

Rows are partitioned into pages by id, and each task processes one page. Rows are shuffled in packed
form (PACKED_SCHEMA): all of a task's records for one `key`, which is a page or a shard, are
serialized into a single byte string.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquagrade.llm.frames import store
from aquagrade.llm.texts import (
    Batches,
    from_binary,
    limit_arrow_batch_size,
    pack_by_key,
    run_starts,
)
from aquagrade.llm.window_network import ROW_WIDTH
from aquagrade.operators.relational import with_sql_columns

PACKED_SCHEMA = "key long, records binary"
# Each replica of a row is weighted by its `share` when replicas are averaged.
ROW_DTYPE = np.dtype([("id", "i8"), ("share", "f8"), ("weights", "f4", ROW_WIDTH)])

_REQUEST_DTYPE = np.dtype([("id", "i8"), ("shard", "i8")])
# A stored row is included in the next average, but only matters if it has no other replica.
_STORED_ROW_SHARE = 1e-9


def pack_records(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one PACKED_SCHEMA row per key."""
    order = np.argsort(keys)
    return pack_by_key(keys[order], records.take(order))


def pack_rows(
    row_ids: np.ndarray, weights: np.ndarray, shares: np.ndarray | float, n_pages: int
) -> pa.RecordBatch:
    """Pack row replicas into one PACKED_SCHEMA row per page."""
    rows = np.empty(len(row_ids), ROW_DTYPE)
    rows["id"], rows["share"], rows["weights"] = row_ids, shares, weights
    return pack_records(row_ids % n_pages, rows)


def unpack_rows(records: pa.Array) -> np.ndarray:
    """Deserialize packed records into a ROW_DTYPE array sorted by id."""
    rows, _ = from_binary(records, ROW_DTYPE)
    return rows.take(np.argsort(rows["id"]))


def average_replicas(
    replicas_df: DataFrame,
    n_pages: int,
    finalize: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda _, means: means,
) -> DataFrame:
    """Average each row's replicas, apply `finalize(ids, means)` and store the result by page.

    Replicas are aggregated incrementally, so a page can have any number of them.
    """

    def average_page(batches: Batches) -> Batches:
        ids, shares, sums = np.empty(0, np.int64), np.empty(0), np.empty((0, ROW_WIDTH))
        for batch in batches:
            rows, _ = from_binary(batch["records"], ROW_DTYPE)
            ids, shares = np.append(ids, rows["id"]), np.append(shares, rows["share"])
            sums = np.vstack([sums, rows["weights"] * rows["share"][:, None]])
            order = np.argsort(ids)
            starts = run_starts(ids[order])
            shares, sums = (
                np.add.reduceat(values[order], starts) for values in (shares, sums)
            )
            ids = ids[order[starts]]
        yield pack_rows(
            ids, finalize(ids, sums / shares[:, None]), _STORED_ROW_SHARE, n_pages
        )

    limit_arrow_batch_size(replicas_df.sparkSession)
    return store(
        _partition_by_page(replicas_df, n_pages).mapInArrow(average_page, PACKED_SCHEMA)
    )


def fetch_rows(weights_df: DataFrame, n_pages: int, lookups_df: DataFrame) -> DataFrame:
    """Fetch the row ids that each `shard` of `lookups_df` lists in `rows`, packed by shard."""

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            requests = np.empty(len(ids := batch["rows"].flatten()), _REQUEST_DTYPE)
            requests["id"] = ids
            requests["shard"] = batch["shard"].take(
                batch["rows"].value_parent_indices()
            )
            yield pack_records(requests["id"] % n_pages, requests)

    def serve_requests(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(batches):
            records = batch["records"]
            if batch_index == 0:
                page = unpack_rows(records[:1])
                records = records[1:]
            for packed_requests in records:
                requests = np.frombuffer(packed_requests.as_buffer(), _REQUEST_DTYPE)
                matched_rows = page.take(np.searchsorted(page["id"], requests["id"]))
                yield pack_records(requests["shard"], matched_rows)

    requests_df = with_sql_columns(
        lookups_df.select("shard", "rows").mapInArrow(build_requests, PACKED_SCHEMA),
        is_request="true",
    )
    combined_df = _partition_by_page(
        with_sql_columns(weights_df, is_request="false").unionByName(requests_df),
        n_pages,
    )
    return combined_df.sortWithinPartitions("is_request").mapInArrow(
        serve_requests, PACKED_SCHEMA
    )


def _partition_by_page(packed_df: DataFrame, n_pages: int) -> DataFrame:
    return packed_df.repartitionById(n_pages, col("key").cast("int"))
