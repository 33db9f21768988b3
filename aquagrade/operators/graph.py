"""Connected components and nearest sources in undirected graphs with string `src`, `dst` edges.

Edges are partitioned into blocks of bounded size, splitting even the edges of a single hot node.
Each task traverses its block to completion, and Spark joins the per-block results. A long path
therefore takes a few iterations instead of one per edge. The per-block functions are nested so
that they are serialized with their tasks and executors do not need this package installed.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators.ordered import scan_groups, sum_preceding
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    keep_matching,
)
from aquagrade.session import get_skew_threshold_rows
from aquagrade.sources.scratch import materialize, create_scratch_folder

MAX_BLOCK_EDGES = 2_000_000

_ROOTS_SCHEMA = "node string, root string, position long"
_LABELS_SCHEMA = (
    "block long, node string, distance long, source string, is_news boolean"
)


def _choose_block_size(spark: SparkSession, n_edges: int) -> int:
    """Size blocks for one per core, at least the skew threshold but capped at `MAX_BLOCK_EDGES`."""
    target_size = max(
        get_skew_threshold_rows(spark), n_edges // spark.sparkContext.defaultParallelism
    )
    return min(target_size, MAX_BLOCK_EDGES)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by an arbitrary node within it."""
    *levels, components = _build_contraction_levels(materialize(edges))
    for level in reversed(levels):
        components = materialize(_map_to_parent_component(level, components))
    return components.select("node", "component")


def _map_to_parent_component(
    rows: DataFrame, level: DataFrame, *extra_columns: str
) -> DataFrame:
    parents = level.selectExpr(
        "node AS component", "component AS merged", *extra_columns
    )
    joined = null_safe_join(rows, parents, ["component"])
    return with_sql_columns(joined, component="coalesce(merged, component)").drop(
        "merged"
    )


def _build_contraction_levels(
    edges: DataFrame, ordered: bool = False
) -> list[DataFrame]:
    """Contract materialized edges and return one `node` to `component` mapping per iteration.

    Each iteration contracts the components within each block. A node assigned different roots by
    different blocks links those roots in the next, smaller graph. Roots are chosen by hash, so the
    graph shrinks by a constant factor on average regardless of node ids. If `ordered`, `position`
    is the node's depth-first traversal order within its block.
    """

    def compute_dfs_order(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
        tails = np.concatenate([src, dst])
        heads = np.concatenate([dst, src])[np.argsort(tails)]
        offsets = np.append(0, np.cumsum(np.bincount(tails)))
        position = np.full(n_nodes, -1)
        visit_counter = count()
        stack = list(range(n_nodes))
        while stack:
            if position[node := stack.pop()] < 0:
                position[node] = next(visit_counter)
                stack += heads[offsets[node] : offsets[node + 1]].tolist()
        return position

    def contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        block = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            block["src"].chunks + block["dst"].chunks
        ).dictionary_encode()
        node_hashes = np.empty(len(endpoints.dictionary), np.int64)
        node_hashes[endpoints.indices] = np.concatenate(
            [block["src_draw"], block["dst_draw"]]
        )
        hash_order = np.argsort(node_hashes, kind="stable")
        nodes = endpoints.dictionary.take(hash_order)
        src, dst = np.split(np.argsort(hash_order)[endpoints.indices], 2)

        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        position = (
            compute_dfs_order(src, dst, len(nodes)) if ordered else np.zeros_like(root)
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(root), "position": position}
        )

    levels = []
    n_edges = edges.count()
    while n_edges or not levels:
        n_blocks = n_edges // _choose_block_size(edges.sparkSession, n_edges) + 1
        hashed_edges = with_sql_columns(
            (
                edges.repartitionByRange(n_blocks, "src", "dst")
                if n_blocks > 1
                else edges.coalesce(1)
            ),
            src_draw=f"xxhash64({len(levels)}, src)",
            dst_draw=f"xxhash64({len(levels)}, dst)",
        )
        roots = materialize(hashed_edges.mapInArrow(contract_block, _ROOTS_SCHEMA))
        min_root_aggs = {"component": "min(root)", "position": "min_by(position, root)"}
        levels.append(materialize(aggregate(roots, ["node"], **min_root_aggs)))
        conflicts = null_safe_join(
            roots, levels[-1], ["node"], "inner", where="root != component"
        )
        edges = materialize(
            conflicts.selectExpr("component AS src", "root AS dst").distinct()
        )
        n_edges = edges.count()
    return levels


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge to a `block`, preserving locality regardless of node ids.

    Contraction builds increasingly large connected clusters. Each edge is assigned to the largest
    cluster containing its `src` that fits in a block, which is the whole component unless that is
    very large. A cluster's `route` is its position in each ancestor cluster, so packing clusters in
    that order colocates neighbours. Only the edges of a single very hot node are hash-partitioned.
    """
    edges = materialize(edges)
    n_edges = edges.count()
    block_size = _choose_block_size(edges.sparkSession, n_edges)
    if n_edges <= block_size:
        return with_sql_columns(edges, block="0L")

    empty_route_sql = "CAST(array() AS ARRAY<STRUCT<position: BIGINT, part: STRING>>)"
    nodes = with_sql_columns(
        aggregate(edges, ["src"], degree="count(*)"),
        component="src",
        route=empty_route_sql,
    )
    for level in _build_contraction_levels(edges, ordered=True):
        merged = _map_to_parent_component(
            with_sql_columns(nodes, part="component"), level, "position"
        )
        component_sizes = aggregate(merged, ["component"], n_edges="sum(degree)")
        route_sql = f"if(n_edges <= {block_size}, {empty_route_sql}, array_prepend(route, struct(position, part)))"
        with_route = with_sql_columns(
            null_safe_join(merged, component_sizes, ["component"]), route=route_sql
        )
        nodes = materialize(with_route.select(nodes.columns))

    cluster_keys = ["component", "route"]
    clusters = aggregate(nodes, cluster_keys, n_edges="sum(degree)")
    cluster_offsets = scan_groups(
        clusters, [], cluster_keys, before=sum_preceding("n_edges")
    )
    edges_with_offsets = null_safe_join(
        edges, null_safe_join(nodes, cluster_offsets, cluster_keys), ["src"]
    )
    block_sql = f"(before + if(n_edges > {block_size}, pmod(xxhash64(dst), n_edges), 0)) DIV {block_size}"
    return materialize(
        edges_with_offsets.selectExpr("src", "dst", f"{block_sql} AS block")
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its nearest `source` and `distance`.

    Ties go to the smallest source. In each iteration, blocks with pending updates propagate them
    until convergence and append the labels that improved. Improved labels of nodes shared with
    other blocks become the next updates, so a path takes one iteration per block boundary crossed.
    """

    def relax_block(block: pa.Table, known_labels: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            block["src"].chunks + block["dst"].chunks
        ).dictionary_encode()
        tails = endpoints.indices.to_numpy()
        tail_order = np.argsort(tails)
        heads = np.roll(tails, len(block))[tail_order]
        degree = np.bincount(tails)
        first_edge = np.cumsum(degree) - degree

        # Encode each label as a single integer that sorts by distance, then by source.
        source_ids = pc.unique(known_labels["source"]).sort()
        hop_cost = len(source_ids)
        nodes = pc.index_in(known_labels["node"], endpoints.dictionary).to_numpy()
        encoded = (
            known_labels["distance"].to_numpy() * hop_cost
            + pc.index_in(known_labels["source"], source_ids).to_numpy()
        )
        is_previous = ~known_labels["is_news"].to_numpy()
        previous_labels = np.full(len(degree), np.iinfo(np.int64).max)
        np.minimum.at(previous_labels, nodes[is_previous], encoded[is_previous])
        initial_labels = previous_labels.copy()
        np.minimum.at(initial_labels, nodes, encoded)

        labels = initial_labels.copy()
        frontier = np.flatnonzero(initial_labels < previous_labels)
        while frontier.size:
            fan_out = degree[frontier]
            offsets = np.repeat(
                first_edge[frontier] - (np.cumsum(fan_out) - fan_out), fan_out
            )
            neighbours = heads[offsets + np.arange(fan_out.sum())]
            labels_before = labels[neighbours]
            np.minimum.at(
                labels, neighbours, np.repeat(labels[frontier], fan_out) + hop_cost
            )
            frontier = np.unique(neighbours[labels[neighbours] < labels_before])

        improved_nodes = np.flatnonzero(labels < previous_labels)
        distance, source_rank = np.divmod(labels[improved_nodes], hop_cost)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(improved_nodes)),
                "node": endpoints.dictionary.take(improved_nodes),
                "distance": distance,
                "source": source_ids.take(source_rank),
                "is_news": labels[improved_nodes] < initial_labels[improved_nodes],
            }
        )

    def select_best_labels(labels: DataFrame) -> DataFrame:
        best = aggregate(
            labels, ["node"], best="min(struct(distance, source, block AS found_in))"
        )
        return best.select("node", "best.*")

    spark = edges.sparkSession
    blocks = _partition_edges(edges)
    node_blocks = materialize(
        blocks.selectExpr("block", "explode(array(src, dst)) AS node").distinct()
    )
    shared_nodes = aggregate(node_blocks, ["node"], n_blocks="count(*)").filter(
        "n_blocks > 1"
    )
    boundary_nodes = materialize(node_blocks.join(shared_nodes, "node", "left_semi"))

    source_labels = materialize(
        sources.selectExpr("node", "0L AS distance", "node AS source")
    )
    updates = node_blocks.join(source_labels, "node")
    labels_dir = create_scratch_folder(spark)
    reader = spark.read.schema(_LABELS_SCHEMA).option("recursiveFileLookup", True)
    for iteration in count():
        previous_labels = with_sql_columns(
            keep_matching(reader.parquet(labels_dir), updates, ["block"]),
            is_news="false",
        )
        known_labels = previous_labels.unionByName(
            with_sql_columns(updates, is_news="true")
        )
        active_blocks = keep_matching(blocks, updates, ["block"]).groupBy("block")
        improved_labels = active_blocks.cogroup(
            known_labels.groupBy("block")
        ).applyInArrow(relax_block, _LABELS_SCHEMA)
        improved_labels.write.parquet(f"{labels_dir}/{iteration}")

        new_labels = select_best_labels(
            reader.parquet(f"{labels_dir}/{iteration}").filter("is_news")
        )
        updates = null_safe_join(
            boundary_nodes, new_labels, ["node"], "inner", where="block != found_in"
        )
        if (updates := materialize(updates.drop("found_in"))).isEmpty():
            break
    labels = reader.parquet(labels_dir).unionByName(
        source_labels, allowMissingColumns=True
    )
    return select_best_labels(labels).drop("found_in")
