"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Shingles are hashed into segments, with more segments for larger size bands. Two similar sets differ
in so few shingles that, by the pigeonhole principle, their subsets in some segment are equal or one
deletion apart (Deng et al., 2015). The steps are:

1. Filter out texts with too many unique shingles to match any other, and deduplicate the rest.
2. Build an inverted index of the segment subsets and their one-deletion neighbourhoods, and count
   the entries in each posting list.
3. Allocate each set's required probes to the shortest posting lists.
4. Verify the candidates. Sets are grouped into blocks of bounded size, and a set probes each block
   that contains a candidate of compatible size, so candidate pairs are never materialized as rows.
   A heavily probed block is split into a grid of cells, which bounds each task's input from both
   sides of the join.

In column names, a `resident` is a set on the indexed side and a `visitor` is one on the probe side.

A null text never matches. Rows are distinguished by their text, so rows with a null or duplicate id
are treated like any other document.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, shiftrightunsigned, xxhash64

from aquagrade.llm.frames import (
    pack_row,
    store,
    materialize_result,
    unpack_row,
    text_or_empty,
)
from aquagrade.llm.shingles import (
    SIGNATURES_SCHEMA,
    Similarity,
    shingle_sets,
    compute_signatures,
    verify_candidates,
)
from aquagrade.llm.texts import list_array, map_texts, struct_array
from aquagrade.operators.graph import connected_components
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    build_bloom_filter,
)
from aquagrade.session import get_shuffle_partitions

BLOCK_SHINGLES = 100_000

_LINK_COLUMNS = ("visitor", "resident", "n_shared", "n_union")
_LINKS_PER_BATCH = 10_000
# Indexed sets are held in memory while probe sets are streamed, so a cell can take more probe sets.
_PROBES_PER_INDEXED_SET = 2
# All sets in a band with no shingles in a segment share its empty subset, so avoid probing it.
_EMPTY_SUBSET_COST = 2**40


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id)."""
    rows = _prefilter_rows(docs, ["doc_id"], similarity)
    grouped = _with_components(rows, similarity, block_shingles)
    min_ids = aggregate(grouped, ["component"], component_id="min(doc_id)")
    candidates = null_safe_join(grouped, min_ids, ["component"], "inner")
    isolated = rows.filter("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id component_id"
    )
    return isolated.unionByName(candidates.select(*isolated.columns))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the smallest id (nulls last)."""
    rows = _prefilter_rows(docs, [], similarity)
    representatives = aggregate(
        _with_components(rows, similarity, block_shingles),
        ["component"],
        row="min_by(row, struct(doc_id IS NULL, doc_id, digest))",
    )
    return unpack_row(
        rows.filter("digest IS NULL")
        .select("row")
        .unionByName(representatives.select("row"))
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of distinct texts: `doc_id` < `other_id`, `n_shared` and `n_union`.

    Each text is identified by its smallest id. Unlike the output of `near_duplicate_groups`, the
    result grows quadratically with group size.
    """
    index = _build_index(
        _prefilter_rows(docs, ["doc_id"], similarity), similarity, block_shingles
    )
    links = _probe_index(
        index, index.seats.filter("probing"), None, similarity, spanning=False
    )
    for side in ("visitor", "resident"):
        doc_ids = index.sets.selectExpr(f"set_id AS {side}", f"doc_id AS {side}_id")
        links = null_safe_join(links, doc_ids, [side], "inner")
    pairs = links.selectExpr(
        "least(visitor_id, resident_id) AS doc_id",
        "greatest(visitor_id, resident_id) AS other_id",
        "n_shared",
        "n_union",
    )
    return pairs.distinct()


class _Index(NamedTuple):
    """The inverted index after probe allocation.

    Attributes:
        sets: Distinct texts that passed the prefilter, with `set_id`, `digest`, `n_shingles` and
            the smallest `doc_id`.
        seats: Bucket entries, one for each set that is `probing` or indexed in a probed `bucket`.
            Each has the set's `block`, `n_shingles` and `reach`. `is_pivot` marks the bucket's
            probe set with the lowest fraction of unique shingles.
        homes: Block assignments, with the `block`, `n_shingles` and `text` of each set that has a
            bucket entry.
        cell_shingles: Approximate limit on the total shingles of the indexed sets in one cell.
    """

    sets: DataFrame
    seats: DataFrame
    homes: DataFrame
    cell_shingles: int


def _count_unique_shingles(
    texts: DataFrame, key: str, similarity: Similarity, sample_percent: int
) -> DataFrame:
    """Count each text's shingles that occur in no other row, in `sample_percent` of the hash space.

    Returns `key`, `variant`, `n_shingles` and the count as `n_own`. Texts with none are omitted.
    """

    def sample_shingles(block: pa.Array) -> pa.StructArray:
        sets = shingle_sets(block, similarity)
        sampled = [
            hashes[hashes <= (2**64 - 1) * sample_percent // 100] for hashes in sets
        ]
        return struct_array(
            size=np.array([*map(len, sets)]),
            hashes=list_array(
                np.array([*map(len, sampled)]), np.concatenate(sampled).view(np.int64)
            ),
        )

    sample_col = map_texts(
        texts.sparkSession, sample_shingles, "size long, hashes array<long>"
    )
    # This is the largest shuffle, so pack the size and the variant into a single long.
    shingles = texts.withColumn("found", sample_col).selectExpr(
        key,
        "shiftleft(found.size, 32) + variant AS facts",
        "explode(found.hashes) AS shingle",
    )
    shingle_counts = aggregate(
        shingles, ["shingle"], n="count(*)", id=f"max({key})", facts="max(facts)"
    )
    return aggregate(
        shingle_counts.filter("n = 1"), ["id", "facts"], n_own="count(*)"
    ).selectExpr(
        f"id AS {key}",
        f"facts % {2**32} AS variant",
        f"facts DIV {2**32} AS n_shingles",
        "n_own",
    )


def _is_isolated(similarity: Similarity) -> str:
    """Return a SQL predicate for texts with too many unique shingles to match any other text."""
    return f"100 * n_own > {100 - similarity.min_percent} * n_shingles"


def _prefilter_rows(
    docs: DataFrame, carried: Sequence[str], similarity: Similarity
) -> DataFrame:
    """Return each `row` and `doc_id`, with `text` and `digest` if it may match, else `n_shingles`.

    The unique-shingle count in a sample of the hash space is a lower bound, so no match is lost.
    A sampling rate slightly above the fraction that rules a text out is enough for most texts.
    """
    variant = shiftrightunsigned(xxhash64("text"), 32)
    rows = pack_row(
        docs, *carried, doc_id=col("doc_id"), variant=variant, text=text_or_empty()
    )
    unique_counts = _count_unique_shingles(
        rows, "doc_id", similarity, min(100, 115 - similarity.min_percent)
    )
    isolated = store(unique_counts.filter(_is_isolated(similarity)).drop("n_own"))
    with_sizes = with_sql_columns(
        null_safe_join(rows, isolated, ["doc_id", "variant"]),
        n_shingles=r"if(text RLIKE r'[^\x20\x09-\x0D]', n_shingles, 0)",
    )
    prefiltered = with_sql_columns(
        with_sizes, text="if(n_shingles IS NULL, text, NULL)"
    )
    return store(
        with_sql_columns(prefiltered, digest="unhex(sha2(text, 256))").drop("variant")
    )


def _distinct_sets(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Deduplicate the candidate texts and filter again, nulling any `text` that cannot match.

    `oddness` is a text's fraction of unique shingles. Its remaining shingles bound the overlap with
    any other set, which gives `reach`, the maximum size of a matching set.
    """

    def count_shingles(block: pa.Array) -> pa.Array:
        return pa.array(map(len, shingle_sets(block, similarity)), pa.int64())

    texts = aggregate(
        rows.filter("digest IS NOT NULL"), ["digest", "text"], doc_id="min(doc_id)"
    )
    texts = texts.withColumn(
        "n_shingles", map_texts(rows.sparkSession, count_shingles, "long")
    )
    texts = store(with_sql_columns(texts, set_id="monotonically_increasing_id()"))
    unique_counts = _count_unique_shingles(
        with_sql_columns(texts, variant="0"), "set_id", similarity, 100
    )
    tie_break = "pmod(hash(digest), 1000000) / 1000000"
    percent = similarity.min_percent
    return with_sql_columns(
        texts.join(unique_counts.select("set_id", "n_own"), "set_id", "left"),
        text=f"if({_is_isolated(similarity)}, NULL, text)",
        oddness=f"float((coalesce(n_own, 0) + {tie_break}) / n_shingles)",
        reach=f"{100 + percent} * (n_shingles - coalesce(n_own, 0)) DIV {percent} - n_shingles",
    )


def _matching_signatures(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return signatures shared with another set, with `n_whole` and `n_deleted` counts per key."""
    signatures_col = map_texts(
        sets.sparkSession,
        lambda block: compute_signatures(block, similarity),
        SIGNATURES_SCHEMA,
    )
    entries = sets.withColumn("entries", signatures_col).select(
        "set_id", "oddness", inline("entries")
    )
    entries = store(entries)
    key_counts = aggregate(
        entries, ["key"], n_whole="count_if(NOT deleted)", n_deleted="count_if(deleted)"
    )
    shared_keys = store(key_counts.filter("n_whole > 0 AND n_whole + n_deleted > 1"))
    return entries.filter(build_bloom_filter(shared_keys, ["key"])).join(
        shared_keys, "key"
    )


def _allocate_probes(signatures: DataFrame) -> DataFrame:
    """Return the buckets that each set is `probing` and the buckets that index it.

    Each key has two buckets: the key itself for whole subsets, and its bitwise complement for
    one-deletion subsets. Each set skips its `spare` most expensive probes. The cost of a distance-1
    probe includes that of the distance-0 probe, so it is never selected without it.
    """
    lookups = signatures.filter("segment >= 0").selectExpr(
        "set_id",
        "oddness",
        "segment",
        "spare",
        "empty",
        "inline(if(deleted, "
        "array(struct(1 AS distance, key AS bucket, n_whole AS n_found)), "
        "array(struct(0 AS distance, key AS bucket, n_whole - 1 AS n_found), "
        "struct(1 AS distance, ~key AS bucket, n_deleted AS n_found))))",
    )
    cost = f"sum(n_found + if(empty AND n_found > 0, {_EMPTY_SUBSET_COST}, 0))"
    with_costs = with_sql_columns(
        lookups.repartition("set_id"),
        cost=f"{cost} OVER (PARTITION BY set_id, segment ORDER BY distance)",
    )
    ranked = with_sql_columns(
        with_costs,
        place="dense_rank() OVER (PARTITION BY set_id ORDER BY cost DESC, distance DESC, segment)",
    )
    selected = ranked.filter("place > spare AND n_found > 0")
    probes = selected.selectExpr("set_id", "oddness", "bucket", "true AS probing")
    return probes.union(
        signatures.selectExpr("set_id", "oddness", "if(deleted, ~key, key)", "false")
    )


def _probed_bucket_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the entries of the probed buckets, with each bucket's `pivot` and its `oddness`.

    Near duplicates collide in many buckets, so buckets with identical entries are deduplicated by
    a 128-bit fingerprint.
    """
    spark = sets.sparkSession
    signatures = materialize_result(
        spark, lambda: _matching_signatures(sets, similarity)
    )
    entries = store(_allocate_probes(signatures))
    buckets = aggregate(
        entries,
        ["bucket"],
        pivot="min_by(set_id, oddness) FILTER (WHERE probing)",
        oddness="min(oddness) FILTER (WHERE probing)",
        high="bit_xor(xxhash64(1, set_id, probing))",
        low="bit_xor(xxhash64(2, set_id, probing))",
    )
    probed = buckets.filter("pivot IS NOT NULL")
    distinct_buckets = aggregate(
        probed, ["high", "low", "pivot", "oddness"], bucket="min(bucket)"
    )
    return entries.drop("oddness").join(distinct_buckets.drop("high", "low"), "bucket")


def _build_index(
    rows: DataFrame, similarity: Similarity, block_shingles: int
) -> _Index:
    spark = rows.sparkSession
    sets = materialize_result(spark, lambda: _distinct_sets(rows, similarity))
    entries = materialize_result(
        spark,
        lambda: _probed_bucket_entries(sets.filter("text IS NOT NULL"), similarity),
    )

    # Co-locate sets with the same lowest-`oddness` pivot, since they tend to share candidates.
    anchors = aggregate(entries, ["set_id"], anchor="min_by(pivot, oddness)")
    anchored = store(
        sets.select("set_id", "n_shingles", "reach").join(anchors, "set_id")
    )
    block_counts = aggregate(
        anchored, ["anchor"], n_blocks=f"ceil(sum(n_shingles) / {block_shingles})"
    )
    blocks = with_sql_columns(
        null_safe_join(anchored, block_counts, ["anchor"], "inner"),
        block="xxhash64(anchor, pmod(xxhash64(set_id), n_blocks))",
    )
    blocks = store(blocks.drop("anchor", "n_blocks"))
    entries = with_sql_columns(entries, is_pivot="probing AND set_id = pivot").drop(
        "pivot", "oddness"
    )
    block_texts = sets.select("set_id", "text").join(blocks.drop("reach"), "set_id")
    # Block sizes vary, so split a block only if it far exceeds the target or a task's even share.
    (n_shingles,) = blocks.selectExpr("nvl(sum(n_shingles), 0)").first()
    cell_shingles = min(
        2 * block_shingles, n_shingles // get_shuffle_partitions(spark) + 1
    )
    return _Index(
        sets, store(entries.join(blocks, "set_id")), store(block_texts), cell_shingles
    )


def _probe_index(
    index: _Index,
    probe_entries: DataFrame,
    components: DataFrame | None,
    similarity: Similarity,
    spanning: bool = True,
) -> DataFrame:
    """Return verified links from `probe_entries` to the blocks on their buckets' opposite side."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in batched(
            verify_candidates(batches, similarity, spanning), _LINKS_PER_BATCH
        ):
            yield pa.record_batch(list(np.array(links).T), _LINK_COLUMNS)

    target_blocks = aggregate(
        with_sql_columns(index.seats, probing="NOT probing"),
        ["bucket", "probing", "block"],
        smallest="min(n_shingles)",
        farthest="max(reach)",
    )
    probes = probe_entries.drop("block").join(target_blocks, ["bucket", "probing"])
    probes = probes.filter("reach >= smallest AND n_shingles <= farthest")
    probes = store(probes.select("set_id", "n_shingles", "block").distinct())

    cell_rows = _deal_to_cells(
        _attach_components(index.homes, components), probes, index.cell_shingles
    )
    cell_rows = cell_rows.repartition("cell").sortWithinPartitions("cell", "visiting")
    return store(
        cell_rows.mapInArrow(
            verify, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
    )


def _deal_to_cells(
    homes: DataFrame, visits: DataFrame, cell_shingles: int
) -> DataFrame:
    """Assign indexed sets (`homes`) and probes (`visits`) to the cells of each probed block's grid.

    An indexed set is replicated across one grid row and a probe set down one column, so each pair
    shares exactly one `cell`. `visiting` marks the probe side.
    """

    def n_splits_sql(shingles_per_split: int) -> str:
        return f"least(ceil(sum(n_shingles) / {shingles_per_split}), count(*))"

    widths = aggregate(
        visits, ["block"], width=n_splits_sql(_PROBES_PER_INDEXED_SET * cell_shingles)
    )
    grids = store(
        widths.join(
            aggregate(homes, ["block"], height=n_splits_sql(cell_shingles)), "block"
        )
    )
    indexed_side = with_sql_columns(
        homes.join(grids, "block"),
        row_no="pmod(hash(set_id), height)",
        column_no="explode(sequence(0, width - 1))",
        visiting="false",
    )
    probe_side = with_sql_columns(
        visits.drop("n_shingles").join(grids, "block"),
        row_no="explode(sequence(0, height - 1))",
        column_no="pmod(hash(set_id), width)",
        visiting="true",
    )
    cell_rows = indexed_side.unionByName(probe_side.join(homes.drop("block"), "set_id"))
    cell = "xxhash64(block, row_no, column_no) AS cell"
    return cell_rows.selectExpr(cell, "visiting", "set_id", "component", "text")


def _attach_components(sets: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return with_sql_columns(sets, component="set_id")
    return with_sql_columns(
        sets.join(components, "set_id", "left"), component="coalesce(component, set_id)"
    )


def _compute_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("string(visitor) AS src", "string(resident) AS dst")
    components = connected_components(edges)
    return components.selectExpr(
        "bigint(node) AS set_id", "bigint(component) AS component"
    )


def _with_components(
    rows: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the rows that passed the prefilter, each with its connected `component`.

    Pivots are verified first, which connects most of a large near-duplicate group in linear time.
    Any candidate pair that could still merge two components then includes a set outside its
    bucket's most common component, so only those sets need full verification.
    """
    index = _build_index(rows, similarity, block_shingles)
    pivot_links = _probe_index(index, index.seats.filter("is_pivot"), None, similarity)
    initial_components = _compute_components(pivot_links)

    entries = _attach_components(index.seats, initial_components)
    component_counts = aggregate(entries, ["bucket", "component"], n="count(*)")
    most_common = aggregate(
        component_counts, ["bucket"], commonest="max_by(component, n)"
    )
    unresolved = null_safe_join(
        entries, most_common, ["bucket"], "inner", where="component != commonest"
    )
    links = pivot_links.union(
        _probe_index(index, unresolved, initial_components, similarity)
    )

    text_components = _attach_components(
        index.sets.drop("doc_id", "text"), _compute_components(links)
    )
    candidates = rows.filter("digest IS NOT NULL").drop("text", "n_shingles")
    return store(null_safe_join(candidates, text_components, ["digest"], "inner"))
