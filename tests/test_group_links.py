"""Test the graph operators and the jobs that use them against a breadth-first search reference."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

from aquagrade.jobs.diagnostics import failed_duplicate_reach, voiding_samples
from aquagrade.operators import graph, group_links
from aquagrade.operators.graph import connected_components, find_nearest_sources
from aquagrade.operators.relational import keep_matching
from aquagrade.statements import render_statement
from tests.building import TableBuilder
from tests.comparing import collect_as_map, collect_rows, run_sql


def compute_shortest_paths(edges, sources) -> dict[str, tuple[int, str]]:
    """Map each reachable node to (distance, nearest source), breaking ties by smallest source."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for dst in neighbours[node] - visited.keys():
            visited[dst] = (visited[node][0] + 1, visited[node][1])
            queue.append(dst)
    return visited


def test_connected_components_on_chain_star_and_random_graphs(either_spark):
    rng = random.Random(1)
    chain = [f"chain{n}" for n in rng.sample(range(1500), 1500)]
    edges = [
        *pairwise(chain),
        *(("hub", f"spoke{n}") for n in range(500)),
        *((f"x{rng.randrange(300)}", f"x{rng.randrange(300)}") for _ in range(150)),
        ("", "nul\0a"),
        ("💧", "nul\0b"),
    ]
    edges_df = either_spark.createDataFrame(edges, "src string, dst string")
    components = defaultdict(set)
    for node, component in collect_as_map(
        connected_components(edges_df), "node", "component"
    ).items():
        components[component].add(node)
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in components.items():
        assert nodes == compute_shortest_paths(edges, [component]).keys()


def test_nearest_sources_on_long_chain_and_random_graph(either_spark):
    rng = random.Random(2)
    edges = [
        *pairwise(f"chain{n:04d}" for n in range(2000)),
        *((f"x{rng.randrange(200)}", f"x{rng.randrange(200)}") for _ in range(300)),
    ]
    sources = ["chain0000", "chain1000", "alone", *(f"x{n}" for n in range(0, 200, 25))]
    nearest_df = find_nearest_sources(
        either_spark.createDataFrame(edges, "src string, dst string"),
        either_spark.createDataFrame([(node,) for node in sources], "node string"),
    )
    labels = {
        row["node"]: (row["distance"], row["source"])
        for row in collect_rows(nearest_df)
    }
    assert labels == compute_shortest_paths(edges, sources)


def test_iteration_count_is_bounded_for_shuffled_node_ids(spark, monkeypatch):
    session, iterations = spark.newSession(), []
    session.conf.set("spark.aquagrade.hotGroupRows", "500")

    def spy_keep_matching(df, other_df, keys):
        if df.sparkSession is session and "src" in df.columns:
            iterations.append(keys)
            assert len(iterations) <= 7
        return keep_matching(df, other_df, keys)

    monkeypatch.setattr(graph, "keep_matching", spy_keep_matching)
    chain = [f"n{i}" for i in random.Random(3).sample(range(2001), 2001)]
    edges = list(pairwise(chain))
    nearest_df = find_nearest_sources(
        session.createDataFrame(edges, "src string, dst string"),
        session.createDataFrame([(chain[0],)], "node string"),
    )
    assert collect_as_map(nearest_df, "node", "distance") == {
        node: hops for hops, node in enumerate(chain)
    }
    assert len(iterations) > 1


def test_voiding_samples_counts_each_affected_result_once(either_spark, tmp_path):
    tables = TableBuilder()
    many_groups = tuple(f"w{i}" for i in range(7))
    tables.sample(kind=None, groups=("day", "kit"), name="untyped")
    tables.sample(kind="QLQD", groups=("kit", "lab", *many_groups), name="ungraded")
    tables.sample(kind=None, groups=("alone", "alone"), name="lonely")
    for groups in (
        "day kit",
        "day kit lab",
        "day",
        "lab",
        "w0",
        " ".join(many_groups),
        "far",
    ):
        tables.sample(groups=tuple(groups.split()))
    tables.sample("do", groups=("day",))
    ranked_df = voiding_samples(either_spark, tables.write(tmp_path))
    actual_df = ranked_df.select(
        "rank_no", "result_id", "fault", "n_groups", "n_affected"
    )
    assert sorted(tuple(row.values()) for row in collect_rows(actual_df)) == [
        (1, "ungraded", "ungraded_quality_control", 9, 7),
        (2, "untyped", "no_activity_type", 2, 5),
        (3, "lonely", "no_activity_type", 1, 1),
    ]


def test_wide_cohorts_in_hot_groups_avoid_pairwise_join(spark, tmp_path, monkeypatch):
    tables = TableBuilder()
    overlap_counts = []
    find_overlaps = group_links._meetings_in_lesser_groups
    for i in range(3000):
        hot_groups = [f"hot{j}" for j in range(7 if i % 2 else 1)]
        tables.sample(kind=None, groups=(*hot_groups, *(f"{i}.{j}" for j in range(6))))
    tables.sample(groups=("1.5",))

    def spy_find_overlaps(memberships_df):
        overlap_counts.append((overlaps_df := find_overlaps(memberships_df)).count())
        return overlaps_df

    monkeypatch.setattr(group_links, "_meetings_in_lesser_groups", spy_find_overlaps)
    affected_counts = collect_as_map(
        voiding_samples(spark, tables.write(tmp_path)), "result_id", "n_affected"
    )
    assert affected_counts == {f"r{i:06d}": 3000 + (i == 1) for i in range(3000)}
    assert 1 in overlap_counts


def assert_reachability(spark, source_dir: str) -> None:
    keys_by_result = defaultdict(set)
    results_by_key = defaultdict(set)
    sources = set()
    for row in run_sql(source_dir, render_statement("member_rows")):
        if row["group_id"] != "XXXX":
            keys_by_result[row["result_id"]].add(row["actgrp_char"])
            results_by_key[row["actgrp_char"]].add(row["result_id"])
            if row["activity_type"] in ("QFQMR", "QLQD") and row["prec_grade"] in (
                "C",
                "E",
            ):
                sources.add(row["actgrp_char"])
    edges = [pair for keys in keys_by_result.values() for pair in combinations(keys, 2)]
    reachable = compute_shortest_paths(edges, sources)
    expected = [
        (key, *label, len(results_by_key[key])) for key, label in reachable.items()
    ]
    actual = [
        tuple(row.values())
        for row in collect_rows(failed_duplicate_reach(spark, source_dir))
    ]
    assert max(row[1] for row in expected) > 1
    assert sorted(actual) == sorted(expected)
