"""Skew-tolerant window functions over groups of any size.

A Spark window sorts each group in one task. Here a group that is much larger than the target
task size is range-partitioned into slices at sampled boundaries. The window runs within each
slice, and a one-row summary per slice propagates sums and lag/lead values across the boundaries.
Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    find_hot_keys,
    null_safe_join,
)
from aquagrade.session import MAX_SPLITS, get_rows_per_split, get_shuffle_partitions
from aquagrade.sources.scratch import materialize

_SAMPLES_PER_SLICE = 8
# Number of narrow rows that one task can count, sort and aggregate without spilling.
_ROWS_PER_TASK = 1_000_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Scan(NamedTuple):
    """SQL templates for a window function that can be computed slice by slice.

    Attributes:
        value: The input expression.
        over: The window function, with `{value}` and `{window}` placeholders.
        summary: The aggregate that reduces a slice to one input for the same window function.
        merge: Combines the result within the slice (`{own}`) with that of the others (`{carried}`).
    """

    value: str
    over: str
    summary: str
    merge: str


def sum_preceding(value: str) -> Scan:
    """Build a scan that sums `value` over the group's preceding rows, or 0 for the first row."""
    over = f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)"
    return Scan(value, over, "sum({value})", "{own} + coalesce({carried}, 0)")


def previous_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null `value` in the group's preceding rows."""
    over = "lag({value}) IGNORE NULLS OVER ({window})"
    summary = "max_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(value, over, summary, "coalesce({own}, {carried})")


def next_non_null(value: str) -> Scan:
    """Build a scan for the nearest non-null `value` in the group's following rows."""
    over = "lead({value}) IGNORE NULLS OVER ({window})"
    summary = "min_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)"
    return Scan(value, over, summary, "coalesce({own}, {carried})")


def group_aggregate(function: str, value: str) -> Scan:
    """Build a scan for the `sum`, `min` or `max` of `value` over the entire group."""
    over = f"{function}({{value}}) OVER ({{window}} {_ALL_ROWS_FRAME})"
    return Scan(value, over, f"{function}({{value}})", "coalesce({carried}, {own})")


def nulls_last(*columns: str) -> list[str]:
    """Return sort expressions that order by `columns` with nulls last."""
    return [
        sort_expr for column in columns for sort_expr in (f"{column} IS NULL", column)
    ]


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column `name`."""
    indexed = scan_groups(rows, keys, order, **{name: sum_preceding("1")})
    return with_sql_columns(indexed, **{name: f"{name} + 1"})


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    dealt_by: Sequence[str] = (),
    **ranks: str,
) -> DataFrame:
    """Return each group's size (`population`) and the exact `value` at each named 1-based rank.

    A rank is a SQL expression over `population`. Equal values are pre-aggregated before sorting.

    Small groups barely shrink from pre-aggregation and would be shuffled three times. For
    materialized input with such groups, pass a subset of the keys as `dealt_by`. The rows are then
    repartitioned once by those columns, and only groups under a hot key (see `find_hot_keys`) are
    pre-aggregated and sliced.
    """
    scans = {
        "_below": sum_preceding("_equal"),
        "population": group_aggregate("sum", "_equal"),
    }
    rank_exprs = {
        name: f"max(if(({rank}) - _below BETWEEN 1 AND _equal, {value}, NULL))"
        for name, rank in ranks.items()
    }

    def compute_ranks(df: DataFrame, scan_fn: Callable[..., DataFrame]) -> DataFrame:
        scanned = scan_fn(
            aggregate(df, [*keys, value], _equal="count(*)"), keys, [value], **scans
        )
        return aggregate(scanned, keys, population="max(population)", **rank_exprs)

    def compute_ranks_unsliced(df: DataFrame) -> DataFrame:
        n_partitions = max(
            get_shuffle_partitions(rows.sparkSession),
            rows.count() // _ROWS_PER_TASK + 1,
        )
        return compute_ranks(
            df.repartition(n_partitions, *dealt_by), _scan_small_groups
        )

    if not dealt_by:
        return compute_ranks(rows, scan_groups)
    if not (hot_keys := find_hot_keys(rows, dealt_by)):
        return compute_ranks_unsliced(rows)
    is_hot = expr(
        f"xxhash64({', '.join(dealt_by)}) IN ({', '.join(f'{key}L' for key in hot_keys)})"
    )
    return compute_ranks_unsliced(rows.filter(~is_hot)).unionByName(
        compute_ranks(rows.filter(is_hot), scan_groups)
    )


def asof_join_bidirectional(
    probes: DataFrame, lookup: DataFrame, keys: Sequence[str], time: str, probe_id: str
) -> DataFrame:
    """As-of join backward and forward, by sorting the union of both sides instead of joining them.

    `lookup` has one row per key and time, with its payload in `mark`. Each probe row gets `before`
    and `after`: the nearest payloads at or before, and at or after, its time. Both are null if the
    probe's time is null.
    """
    # Emit each lookup row before and after probes with the same time, so both scans find it.
    exploded = lookup.selectExpr(*keys, time, "mark", "explode(array(-1, 1)) AS _side")
    combined = with_sql_columns(probes, _side="0").unionByName(
        exploded, allowMissingColumns=True
    )
    scanned = scan_groups(
        combined,
        keys,
        [time, "_side", probe_id],
        before=previous_non_null("mark"),
        after=next_non_null("mark"),
    )
    probe_rows = scanned.filter("_side = 0").drop("_side", "mark")
    return with_sql_columns(probe_rows, after=f"if({time} IS NULL, NULL, after)")


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each named scan, partitioned by `keys`. Empty `keys` means a single group.

    `order` lists SQL sort expressions (ascending, nulls first) that must uniquely identify each
    row within its group.
    """
    rows = materialize(with_sql_columns(rows, _slice="0"))
    key_hash = f"xxhash64({', '.join(keys) or 0})"
    with_sort_key = with_sql_columns(
        rows, _place=f"struct({key_hash} AS key, {', '.join(order)})"
    )
    boundaries = _sample_slice_boundaries(with_sort_key)

    slice_keys = [*keys, "_slice"]
    window = f"PARTITION BY {', '.join(slice_keys)} ORDER BY {', '.join(order)}"
    window_exprs = {
        name: s.over.format(value=s.value, window=window) for name, s in scans.items()
    }
    if boundaries is None:
        return with_sql_columns(rows, **window_exprs).drop("_slice")

    is_sliced = expr(f"{key_hash} IN ({boundaries.key_hashes})")
    sliced = with_sort_key.withColumn(
        "_slice", when(is_sliced, _find_slice_index(boundaries)).otherwise(0)
    )
    # Only sliced groups are summarized, so at most 2 * MAX_SPLITS rows are broadcast.
    carry_over = broadcast(_carry_across_slices(sliced.filter(is_sliced), keys, scans))
    scanned = with_sql_columns(sliced.drop("_place"), **window_exprs)
    merge_exprs = {
        name: s.merge.format(own=name, carried=f"_{name}") for name, s in scans.items()
    }
    merged = with_sql_columns(
        null_safe_join(scanned, carry_over, slice_keys), **merge_exprs
    )
    return merged.drop("_slice", *(f"_{name}" for name in scans))


def _scan_small_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Apply the scans like `scan_groups`, but without slicing, for groups known to be small."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    window_exprs = {
        name: s.over.format(value=s.value, window=window) for name, s in scans.items()
    }
    return with_sql_columns(rows, **window_exprs)


class _SliceBoundaries(NamedTuple):
    places: Column
    count: int
    key_hashes: str


def _sample_slice_boundaries(df: DataFrame) -> _SliceBoundaries | None:
    """Sample up to MAX_SPLITS boundaries in large groups as a sorted constant array, or None."""
    n_rows = df.count()
    rows_per_slice = get_rows_per_split(df.sparkSession, n_rows)
    if n_rows <= rows_per_slice:
        return None

    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.sample(step / rows_per_slice, seed=0)
    is_boundary = (
        f"(place, i) -> i % {step} = 0 AND place.key = get(places, i - {step}).key"
    )
    boundaries_json, count, key_hashes = (
        aggregate(sample, [], places="sort_array(collect_list(_place))")
        .selectExpr(f"slice(filter(places, {is_boundary}), 1, {MAX_SPLITS}) AS cuts")
        .selectExpr(
            "to_json(cuts)", "size(cuts)", "array_join(array_distinct(cuts.key), ', ')"
        )
        .first()
    )
    if count == 0:
        return None
    schema = ArrayType(df.schema["_place"].dataType)
    return _SliceBoundaries(
        sort_array(from_json(lit(boundaries_json), schema)), count, key_hashes
    )


def _find_slice_index(boundaries: _SliceBoundaries) -> Column:
    """Count the boundaries at or before the sort key `_place`, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundaries.places, index + stride - 1) <= col("_place")
        return when(can_advance, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(boundaries.count.bit_length()))]
    return F.aggregate(lit(strides), lit(0), advance)


def _carry_across_slices(
    sliced: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Per slice, compute each scan's carry-over from the group's other slices as `_<name>`."""
    summaries = aggregate(
        sliced,
        [*keys, "_slice"],
        _key="any_value(_place.key)",
        **{
            f"_{name}": s.summary.format(value=f"({s.value})")
            for name, s in scans.items()
        },
    )
    window = f"PARTITION BY {', '.join(['_key', *keys])} ORDER BY _slice"
    carry_exprs = {
        f"_{name}": s.over.format(value=f"_{name}", window=window)
        for name, s in scans.items()
    }
    return with_sql_columns(summaries, **carry_exprs).drop("_key")
