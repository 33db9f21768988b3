"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned to the least-loaded shard in descending order of size. Groups of equal size are
interchangeable, so the scheduler only needs the number of groups of each size. It streams those
counts through a min-heap in a single task; a total size of n has under sqrt(2n) + 1 distinct group
sizes. Spark then joins the groups to their shard assignments on size and row number.
"""

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, greatest, lit

from aquagrade.llm.frames import pack_row, store, unpack_row
from aquagrade.operators.ordered import add_row_number
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    repeat_rows,
)
from aquagrade.session import get_shuffle_partitions
from aquagrade.sources.versions import VersionedFolder

_QUOTAS_PER_BATCH = 10_000


def assign_shards(
    df: DataFrame, n_shards: int, size_col: Column, group_col: Column, order_col: Column
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Rows with the same `group_col`, including null, get consecutive slots in one shard, sorted by
    `order_col`. A null or negative `size_col` counts as 0. Duplicate rows are each counted and get
    their own slot. Ties between equally loaded shards go to the lowest shard number. The largest
    shard exceeds the smallest by at most the size of its own smallest group of nonzero size. Rows
    that tie on `group_col` and `order_col` get consecutive slots in arbitrary order.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    load = greatest(size_col.cast("long"), lit(0))
    packed_df = store(pack_row(df, group_key=group_col, load=load, row_order=order_col))
    groups_df = aggregate(packed_df, ["group_key"], group_load="sum(load)")
    groups_df = add_row_number(groups_df, ["group_load"], ["group_key"], "turn")

    size_counts_df = aggregate(groups_df, ["group_load"], n_groups="count(*)")
    schedule_df = repeat_rows(_plan_shard_quotas(size_counts_df, n_shards)).selectExpr(
        "group_load", "turns_before + copy_no AS turn", "int(shard) AS shard"
    )
    assignments_df = groups_df.join(schedule_df, ["group_load", "turn"]).select(
        "group_key", "shard"
    )

    sharded_df = null_safe_join(packed_df, assignments_df, ["group_key"], "inner")
    numbered_df = add_row_number(
        sharded_df, ["shard"], ["group_key", "row_order"], "slot"
    )
    return unpack_row(with_sql_columns(numbered_df, slot="slot - 1"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> str:
    """Publish the output of `assign_shards` as a new version of `path` and return its directory.

    Each non-empty shard is a partition directory of Parquet files sorted by slot. A version only
    becomes visible once it is complete, so an interrupted write is safe to retry.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write = sorted_df.write.partitionBy("shard").parquet
    return VersionedFolder(sharded_df.sparkSession, path).publish(write)


def _plan_shard_quotas(size_counts_df: DataFrame, n_shards: int) -> DataFrame:
    """Return the group count (`copies`) and offset (`turns_before`) per group size and `shard`."""

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(n_shards)]
        quotas = []
        for size_count in (row for batch in batches for row in batch.to_pylist()):
            load, n_assigned = size_count["group_load"], 0
            for shard, quota in sorted(
                distribute_equal_groups(heap, load, size_count["n_groups"]).items()
            ):
                quotas.append(
                    {
                        "group_load": load,
                        "shard": shard,
                        "turns_before": n_assigned,
                        "copies": quota,
                    }
                )
                n_assigned += quota
            if len(quotas) >= _QUOTAS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(quotas)
                quotas = []
        if quotas:
            yield pa.RecordBatch.from_pylist(quotas)

    sorted_df = size_counts_df.repartition(1).sortWithinPartitions(desc("group_load"))
    schema = "group_load long, shard long, turns_before long, copies long"
    quotas_df = sorted_df.mapInArrow(schedule_groups, schema)
    return store(
        quotas_df.repartition(get_shuffle_partitions(size_counts_df.sparkSession))
    )


def distribute_equal_groups(
    heap: list[tuple[int, int]], group_size: int, n_groups: int
) -> Counter[int]:
    """Assign each of `n_groups` to the least-loaded shard and return the group count per shard.

    Updates the min-heap of (load, shard) in place. With more groups than shards, a binary search
    first fills the shards to a common target load in bulk, which gives the same result as
    assigning the groups one at a time.
    """
    if group_size == 0:
        return Counter({heap[0][1]: n_groups})

    def count_groups_needed(target_load: int) -> Counter[int]:
        return Counter(
            {
                shard: -((load - target_load) // group_size)
                for load, shard in heap
                if load < target_load
            }
        )

    assigned: Counter[int] = Counter()
    if n_groups > len(heap):
        low = heap[0][0]
        high = heap[0][0] + n_groups * group_size + 1
        while high - low > 1:
            target_load = (low + high) // 2
            if count_groups_needed(target_load).total() <= n_groups:
                low = target_load
            else:
                high = target_load
        assigned = count_groups_needed(low)
        heap[:] = [(load + assigned[shard] * group_size, shard) for load, shard in heap]
        heapq.heapify(heap)

    for _ in range(n_groups - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        assigned[shard] += 1
    return assigned
