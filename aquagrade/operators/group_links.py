"""Analyse how groups are connected through shared activities and results.

Throughout this module, `seats` holds one row per cohort and group (see `members`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aquagrade.operators.graph import connected_components, find_nearest_sources
from aquagrade.operators.members import COHORT_KEYS
from aquagrade.operators.ordered import add_row_number
from aquagrade.operators.quality_control import add_qc_indicators
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    union_all,
)
from aquagrade.rules import MIXED, GradingRules
from aquagrade.sources.scratch import materialize

_MAX_MAIN_GROUPS = 5


def find_group_components(memberships: DataFrame) -> DataFrame:
    """Return each group's connected component (`bundle_id`) via shared activities, and its size.

    An activity links each of its groups only to its smallest group id, avoiding pairwise edges.
    """
    links = memberships.filter("activity_id IS NOT NULL AND group_id IS NOT NULL")
    anchors = materialize(aggregate(links, ["activity_id"], anchor="min(group_id)"))
    edges = null_safe_join(
        links, anchors, ["activity_id"], "inner", where="anchor != group_id"
    )
    components = connected_components(
        edges.selectExpr("anchor src", "group_id dst").distinct()
    )

    anchor_flags = links.selectExpr("group_id AS node", "0 AS anchored").union(
        anchors.selectExpr("anchor", "1")
    )
    groups = null_safe_join(
        aggregate(anchor_flags, ["node"], anchored="sum(anchored)"),
        components,
        ["node"],
    )
    groups = materialize(
        with_sql_columns(groups, component="coalesce(component, node)")
    )
    component_stats = aggregate(
        groups,
        ["component"],
        bundle_id="min(node)",
        n_groups="count(*)",
        n_activities="sum(anchored)",
    )
    return null_safe_join(groups, component_stats, ["component"]).selectExpr(
        "node AS group_id", "bundle_id", "n_groups", "n_activities"
    )


def find_nearest_failed_groups(seats: DataFrame, rules: GradingRules) -> DataFrame:
    """Return the nearest failed key and hop count for each group key linked to one by results.

    `seats` must include `n_results` and `has_failed`. Keys are linked through a node for their
    shared group set rather than pairwise, so one hop is two edges.
    """
    seats = materialize(seats.filter(col("group_id") != rules.ungrouped_id))
    key_node_sql = "'key ' || actgrp_char"
    edges = seats.filter("group_count > copies").selectExpr(
        f"{key_node_sql} AS src",
        "concat_ws(' ', 'set', hex(group_set), char_id) AS dst",
    )
    failed_nodes = (
        seats.filter("has_failed").selectExpr(f"{key_node_sql} AS node").distinct()
    )
    reachable_nodes = find_nearest_sources(edges, failed_nodes)
    group_keys = with_sql_columns(
        aggregate(seats, ["actgrp_char"], n_results="sum(n_results)"), node=key_node_sql
    )
    return group_keys.join(reachable_nodes, "node").selectExpr(
        "actgrp_char",
        "CAST(distance DIV 2 AS INT) AS hops",
        "substring(source, length('key ') + 1) AS nearest_source",
        "n_results",
    )


def summarize_shared_groups(cell_grades: DataFrame, seats: DataFrame) -> DataFrame:
    """Summarize the cell grades and result count of each group key with multiple cells."""
    grade_counts = aggregate(
        cell_grades, ["actgrp_char", "group_dql"], cells="count(*)"
    )
    multi_cell_groups = aggregate(
        grade_counts,
        ["actgrp_char"],
        n_cells="sum(cells)",
        n_grades="count(*)",
        n_mixed=f"sum(if(group_dql = '{MIXED}', cells, 0))",
        n_ungraded="sum(if(group_dql IS NULL, cells, 0))",
        best_grade="min(group_dql)",
        worst_grade="max(group_dql)",
    ).filter("n_cells > 1")
    group_sizes = aggregate(seats, ["actgrp_char"], n_results="sum(n_results)")
    return multi_cell_groups.join(group_sizes, "actgrp_char")


def find_nullifying_results(
    enriched_results: DataFrame, seats: DataFrame, rules: GradingRules
) -> DataFrame:
    """Rank results whose missing value nullifies a group aggregate, by `n_affected` descending."""
    invalid_results = with_sql_columns(
        add_qc_indicators(enriched_results, rules),
        fault="""
            CASE WHEN is_qc IS NULL THEN 'no_activity_type'
                 WHEN is_qc AND prec_grade IS NULL THEN 'ungraded_quality_control' END""",
    ).filter("fault IS NOT NULL")
    output_columns = (
        "result_id",
        "activity_id",
        "sub_id",
        "char_id",
        "fault",
        "n_groups",
        "n_affected",
    )
    affected_counts = count_neighbours(
        with_sql_columns(seats, is_asked="n_untyped + n_qc_ungraded > 0")
    )
    with_counts = null_safe_join(invalid_results, affected_counts, COHORT_KEYS).select(
        *output_columns
    )
    ranked = add_row_number(with_counts, [], ["-n_affected", "result_id"], "rank_no")
    return ranked.select("rank_no", *output_columns)


def count_neighbours(seats: DataFrame) -> DataFrame:
    """Count each `is_asked` cohort's groups (`n_groups`) and their distinct results (`n_affected`).

    A cohort's `main` groups are the `_MAX_MAIN_GROUPS` with the most cohorts. Neighbours that share
    a main group are counted in aggregate, using inclusion-exclusion over subsets of those groups.
    Only neighbours that share a non-main group and no main group are enumerated.
    """
    grouping_keys = [*COHORT_KEYS, "n_groups"]
    seats = materialize(_with_main_groups(seats))
    cohorts = seats.filter("actgrp_char = main[0]")
    subset_masks = with_sql_columns(
        cohorts, choice="explode(sequence(1, shiftleft(1, size(main)) - 1))"
    )
    subsets = with_sql_columns(
        subset_masks, subset="filter(main, (key, place) -> getbit(choice, place) = 1)"
    )
    signed_counts = aggregate(
        subsets, ["subset"], n="sum(n_results) * if(size(subset) % 2 = 1, 1, -1)"
    )
    main_terms = null_safe_join(
        subsets.filter("is_asked"), signed_counts, ["subset"], "inner"
    )
    non_main_terms = (
        _meetings_in_lesser_groups(seats)
        .select(*grouping_keys, "other", "n")
        .distinct()
    )
    terms = union_all(
        df.select(*grouping_keys, "n") for df in (main_terms, non_main_terms)
    )
    return aggregate(terms, grouping_keys, n_affected="sum(n)")


def _with_main_groups(seats: DataFrame) -> DataFrame:
    seats = seats.select(*COHORT_KEYS, "actgrp_char", "n_results", "is_asked")
    cohort_counts = aggregate(seats, ["actgrp_char"], n_cohorts="count(*)")
    window_sql = (
        f"PARTITION BY {', '.join(COHORT_KEYS)} ORDER BY n_cohorts DESC, actgrp_char"
    )
    ranked = with_sql_columns(
        null_safe_join(seats, cohort_counts, ["actgrp_char"], "inner"),
        place=f"row_number() OVER ({window_sql})",
    )
    top_groups = ranked.filter(f"place <= {_MAX_MAIN_GROUPS}")
    main_groups = aggregate(
        top_groups, COHORT_KEYS, main="sort_array(collect_list(actgrp_char))"
    )
    with_group_counts = null_safe_join(
        main_groups,
        aggregate(seats, COHORT_KEYS, n_groups="count(*)"),
        COHORT_KEYS,
        "inner",
    )
    return null_safe_join(seats, with_group_counts, COHORT_KEYS, "inner")


def _meetings_in_lesser_groups(seats: DataFrame) -> DataFrame:
    """Pair each `is_asked` row with every `other` cohort in its group that shares no main group.

    `n` is the other cohort's result count. Rows of a group with the same main groups are
    deduplicated before the self-join, so they are compared only once.
    """
    is_non_main_sql = "NOT array_contains(main, actgrp_char)"
    main_group_sets = materialize(
        aggregate(seats, ["actgrp_char", "main"], is_asked="any(is_asked)")
    )
    disjoint_pairs = union_all(
        null_safe_join(
            main_group_sets.filter(f"is_asked AND {left_filter}").drop("is_asked"),
            main_group_sets.filter(right_filter).selectExpr(
                "actgrp_char", "main AS other_main"
            ),
            ["actgrp_char"],
            "inner",
            where="NOT arrays_overlap(main, other_main)",
        )
        for left_filter, right_filter in (
            (is_non_main_sql, "true"),
            (f"NOT {is_non_main_sql}", is_non_main_sql),
        )
    )
    other_cohorts = seats.selectExpr(
        "actgrp_char",
        "main AS other_main",
        f"({', '.join(COHORT_KEYS)}) AS other",
        "n_results AS n",
    )
    requested_cohorts = null_safe_join(
        seats.filter("is_asked"), disjoint_pairs, ["actgrp_char", "main"], "inner"
    )
    return null_safe_join(
        requested_cohorts, other_cohorts, ["actgrp_char", "other_main"], "inner"
    )


def find_heavy_hitters(seats: DataFrame, min_share: float) -> DataFrame:
    """Return the group keys with at least `min_share` of all member rows, using exact counts."""
    group_sizes = materialize(
        aggregate(seats, ["actgrp_char"], approx_rows="sum(n_results * copies)")
    )
    total_rows = group_sizes.agg(F.sum("approx_rows")).scalar()
    return group_sizes.withColumn("total_rows", total_rows).filter(
        f"approx_rows / total_rows >= {min_share}D"
    )
