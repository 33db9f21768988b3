"""General-purpose joins and aggregations that stay parallel under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    getbit,
    lit,
    struct,
    when,
)

from aquagrade.session import (
    MAX_SPLITS,
    get_broadcast_threshold,
    get_rows_per_split,
    get_shuffle_partitions,
)
from aquagrade.sources.scratch import materialize

COPIES_PER_CHUNK = 1000
_SAMPLES_PER_SPLIT = 20
_MAX_BITMAP_WORDS = 2**21
_TYPICAL_ROW_BYTES = 64


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
    dealt_by: str | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join that lets Spark split hot keys on the left side.

    Rows are shuffled and sorted by a hash of the join keys, and the keys themselves are compared
    when hashes match. Radix-sorting one number is far faster than sorting ids with long common
    prefixes. Hashing also forces a shuffle on both sides, which adaptive query execution needs to
    split a skewed partition: a side that was just aggregated by the keys would otherwise have none.

    The keys must have the same types on both sides. `where` is an additional SQL join condition.

    `dealt_by` reduces the size of a large shuffle. It is a SQL partitioning expression over some
    or all `{key}` placeholders, whose hash is computed on demand instead of being shuffled with
    each row. Adjacent rows with the same value stay together and compress well, but each is
    compared with every right row that has that value.
    """
    if mismatched_keys := [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]:
        raise TypeError(
            f"keys of different types would hash differently: {', '.join(mismatched_keys)}"
        )
    right_aliases = {key: f"_right_{key}" for key in keys}
    right = right.selectExpr(
        *(
            f"{name} AS {right_aliases[name]}" if name in right_aliases else name
            for name in right.columns
        )
    )
    key_mappings = ({key: key for key in keys}, right_aliases)
    if dealt_by:
        equal_hashes = " = ".join(
            f"xxhash64({dealt_by.format_map(names)})" for names in key_mappings
        )
    else:
        left_hash, right_hash = (
            f"xxhash64({', '.join(names.values())})" for names in key_mappings
        )
        left = left.selectExpr("*", f"{left_hash} AS _hash")
        right = right.selectExpr(f"{right_hash} AS _right_hash", "*")
        equal_hashes = "_hash = _right_hash"
    # least() acts as an AND that the optimizer does not split into additional sort keys.
    equal_keys = ", ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    conditions = [equal_hashes, f"least({equal_keys}, true)"]
    if where:
        conditions.append(f"({where})")
    joined = left.join(right, expr(" AND ".join(conditions)), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop("_hash", "_right_hash", *right_aliases.values())


def keep_matching(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `rows` against the distinct keys of `lookup`."""
    return null_safe_join(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def build_bloom_filter(materialized: DataFrame, keys: Sequence[str]) -> Column:
    """Build a shuffle-free predicate matching all keys in `materialized`, with some false positives.

    Key hashes are set in a bounded-size bitmap that every task reads. Beyond roughly ten million
    keys the bitmap saturates and the false positive rate keeps rising.
    """
    n_words = min(materialized.count() // 2 + 1, _MAX_BITMAP_WORDS)
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * n_words})"
    bit_masks = materialized.selectExpr(
        f"{bit_index} DIV 64 AS place", f"shiftleft(1L, int({bit_index})) AS bits"
    )
    word = get(build_bitmap(bit_masks, n_words), expr(f"int({bit_index} DIV 64)"))
    return getbit(word, expr(f"int({bit_index} % 64)")) == 1


def build_join_prefilter(materialized: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that drops most rows with no match in `materialized` before a join shuffle.

    It is always true if `materialized` is small enough to broadcast, since that needs no shuffle.
    """
    if materialized.count() * _TYPICAL_ROW_BYTES <= get_broadcast_threshold(
        materialized.sparkSession
    ):
        return lit(True)
    return build_bloom_filter(materialized, keys)


def prefiltered_semi_join(
    rows: DataFrame, materialized: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in `materialized`, shuffling few of the unmatched rows."""
    return keep_matching(
        rows.filter(build_join_prefilter(materialized, keys)), materialized, keys
    )


def prefiltered_anti_join(
    rows: DataFrame, materialized: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `materialized`, mostly unshuffled. Reads `rows` twice."""
    prefilter = build_join_prefilter(materialized, keys)
    false_positives = null_safe_join(
        rows.filter(prefilter), materialized.select(*keys), keys, "left_anti"
    )
    return rows.filter(~prefilter).unionByName(false_positives)


def prefiltered_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, prefilter: Column
) -> DataFrame:
    """Left join, shuffling only rows that pass a `build_join_prefilter` check. Reads `rows` twice."""
    joined = rows.filter(prefilter).join(lookup, key, "left")
    return joined.unionByName(rows.filter(~prefilter), allowMissingColumns=True)


def join_low_cardinality(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a `lookup` that contains every key of `rows` and has few distinct non-key values.

    The most frequent combination of values (the mode) is filled in without a shuffle, so the join
    is mostly limited to rows with other values. This pays off for wide rows. Reads `rows` twice.
    """
    value_columns = [name for name in lookup.columns if name != key]
    value_struct = f"struct({', '.join(value_columns)}) AS _partner"
    is_unique_key = f"count({key}) OVER (PARTITION BY {key}) = 1 AS _is_single"
    materialized = materialize(lookup.selectExpr(key, value_struct, is_unique_key))
    mode_row = (
        materialized.groupBy("_partner")
        .count()
        .orderBy(desc("count"), "_partner")
        .first()
    )
    mode = struct(
        *map(lit, mode_row["_partner"] if mode_row else [None] * len(value_columns))
    )
    mode = mode.cast(materialized.schema["_partner"].dataType)

    is_mode = col("_is_single") & col("_partner").eqNullSafe(mode)
    non_mode_rows = materialized.filter(~is_mode).drop("_is_single")
    joined = prefiltered_left_join(
        rows, non_mode_rows, key, build_join_prefilter(non_mode_rows, [key])
    )
    lookup_values = coalesce("_partner", when(col(key).isNotNull(), mode))
    return joined.withColumns(
        {name: lookup_values[name] for name in value_columns}
    ).drop("_partner")


def build_bitmap(bit_masks: DataFrame, n_words: int) -> Column:
    """Build a constant array of `n_words` longs by OR-ing the `bits` at each word index `place`."""
    zeros = bit_masks.sparkSession.range(n_words).selectExpr(
        "id AS place", "0L AS bits"
    )
    words = aggregate(bit_masks.unionByName(zeros), ["place"], bits="bit_or(bits)")
    sorted_words = "sort_array(collect_list(struct(place, bits))).bits AS words"
    return materialize(words.selectExpr(sorted_words)).scalar()


def find_hot_keys(materialized: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each key too large for one task to the number of splits it needs.

    Hot keys are detected from a bounded-size sample, so `materialized` is read more than once.
    """
    n_rows = materialized.count()
    rows_per_split = get_rows_per_split(materialized.sparkSession, n_rows)
    if n_rows <= rows_per_split:
        return {}
    key_hash = f"xxhash64({', '.join(keys)})"
    samples_per_split = min(_SAMPLES_PER_SPLIT, rows_per_split)
    sample = materialized.sample(samples_per_split / rows_per_split, seed=0).selectExpr(
        f"{key_hash} AS key"
    )
    split_counts = aggregate(
        sample, ["key"], pieces=f"ceil(count(*) / {samples_per_split})"
    )
    return dict(
        split_counts.filter("pieces > 1").orderBy(desc("pieces")).take(MAX_SPLITS)
    )


def salt_hot_keys(
    materialized: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Add a `salt` column that splits hot keys evenly and is 0 for all other keys."""
    if not (hot_keys := find_hot_keys(materialized, keys)):
        # Avoid a literal: Spark drops it from grouping keys and would reshuffle rows partitioned by it.
        return with_sql_columns(materialized, salt=f"pmod(hash({keys[0]}), 1)")
    key_hash = f"xxhash64({', '.join(keys)})"
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    n_splits = (
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})[{key_hash}]"
    )
    return with_sql_columns(
        materialized, salt=f"if({is_hot}, pmod(hash({row_id}), {n_splits}), 0)"
    )


def content_digest(rows: DataFrame) -> str:
    """Return a short checksum that depends on every value but not on row order."""
    # xxhash64 skips nulls, so include an explicit null flag for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in rows.columns)
    n_rows, hash_sum = rows.selectExpr(
        "count(*)", f"sum(xxhash64({hash_inputs})::DECIMAL(20))"
    ).first()
    return f"{n_rows} rows, hash sum {hash_sum}"


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute a column for each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def with_sql_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using named SQL expressions, all evaluated against the input rows."""
    existing_exprs = {name: f"`{name}`" for name in rows.columns}
    new_exprs = {name: f"{sql} AS {name}" for name, sql in columns.items()}
    return rows.selectExpr(*(existing_exprs | new_exprs).values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Partial aggregation shrinks hot keys pre-shuffle."""
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    latest = aggregate(
        rows,
        keys,
        _latest=f"max_by(struct({value_columns}), struct({', '.join(order)}))",
    )
    return latest.selectExpr(*keys, "_latest.*")


def full_join_for_merge(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Full outer join on a unique key, returning the target columns, an `edit` struct and `is_new`.

    It is built from two one-sided joins, so that Spark can broadcast a small set of updates and
    leave the target table unshuffled. A larger set shuffles little more than the rows it updates.
    Both tables are read several times.
    """
    packed_updates = updates.selectExpr(key, "struct(*) AS edit")
    prefilter = build_join_prefilter(updates, [key])
    existing = with_sql_columns(
        prefiltered_left_join(target, packed_updates, key, prefilter), is_new="false"
    )
    matched_keys = (
        target.filter(prefilter).select(key).join(packed_updates, key, "left_semi")
    )
    inserts = with_sql_columns(
        packed_updates.join(matched_keys, key, "left_anti"), is_new="true"
    )
    return existing.unionByName(inserts, allowMissingColumns=True)


def compute_delta(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from `old` to `new`: rows to upsert, and deleted keys flagged `_removed`."""
    value_columns = [name for name in new.columns if name not in keys]
    value_struct = f"struct({', '.join(value_columns)})"
    joined = null_safe_join(
        new.selectExpr(*keys, f"{value_struct} AS _new"),
        old.selectExpr(*keys, f"{value_struct} AS _old"),
        keys,
        "full",
    )
    return joined.filter("NOT (_new <=> _old)").selectExpr(
        *keys, "_new.*", "_new IS NULL AS _removed"
    )


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in `copy_no`.

    Rows with many copies are first split into chunks and repartitioned. Reads `rows` twice.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    single_chunk_rows = with_sql_columns(
        rows.filter(f"copies <= {COPIES_PER_CHUNK}"), _start="1L"
    )
    multi_chunk_rows = with_sql_columns(
        rows.filter(f"copies > {COPIES_PER_CHUNK}"),
        _start=f"explode(sequence(1L, copies, {COPIES_PER_CHUNK}))",
    ).repartition(n_partitions)
    return with_sql_columns(
        single_chunk_rows.unionByName(multi_chunk_rows),
        copy_no=f"explode(sequence(_start, least(_start + {COPIES_PER_CHUNK - 1}, copies)))",
    ).drop("_start")
