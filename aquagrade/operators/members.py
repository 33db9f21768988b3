"""Join results to their activities and groups.

An activity's *group set* is the list of its memberships, including repeats. A *cohort* is all
results with the same group set, characteristic and submission: they count towards the same
groups and have the same candidate grades. Grading operates on cohorts, so results are exploded by
group only in outputs that require it. A *member* is a result-group pair, and `cohort_groups`
(also called `seats`) holds cohort-group pairs; `copies` counts repeated memberships in both.

Cohorts that differ only in their characteristic form a *family*. Rows are partitioned by family
because this keeps an activity's results adjacent, which roughly halves the compressed shuffle size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aquagrade.functions.text import NULL_TEXT, composite_key
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    keep_matching,
)
from aquagrade.rules import GradingRules

# Very large cohorts can be split by `salt` to avoid skew in joins on the cohort keys.
UNSALTED_COHORT_KEYS = ("group_set", "char_id", "sub_id")
COHORT_KEYS = (*UNSALTED_COHORT_KEYS, "salt")
UNSALTED_FAMILY_KEYS = ("group_set", "sub_id")
FAMILY_KEYS = (*UNSALTED_FAMILY_KEYS, "salt")

_MAX_GROUPS_FOR_REPARTITION = 1000
_COMPOSITE_KEYS = {
    "actgrp_char": ("group_id", "char_id"),
    "sub_char": ("sub_id", "char_id"),
}


def filter_pending_results(results: DataFrame, rules: GradingRules) -> DataFrame:
    """Return the results whose status marks them for grading."""
    return results.filter(col("rslt_status") == rules.status)


def join_activities(
    results: DataFrame, activities: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each result to its activity; an `inner` join drops results without one."""
    return null_safe_join(
        results, activities, ["activity_id"], how, dealt_by="{activity_id}"
    )


def build_group_sets(memberships: DataFrame) -> DataFrame:
    """Return the `group_set` and membership count (`group_count`) of each grouped activity.

    A set is identified by a 128-bit fingerprint built from sums of hashes. Unlike a collected
    list, a sum has a fixed size and is aggregated map-side, however many groups an activity has.
    """
    hash_sums_sql = ", ".join(
        f"sum(CAST(xxhash64({seed}, group_id) AS DECIMAL(20)))" for seed in (1, 2)
    )
    return aggregate(
        memberships,
        ["activity_id"],
        group_set=f"unhex(md5(concat_ws(' ', {hash_sums_sql})))",
        group_count="count(*)",
    )


def enrich_activities(activities: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add group sets to activities so that the much larger results table needs only one join.

    Unknown and null activity ids that have memberships also get a row, since their results
    still belong to those groups.
    """
    return activities.join(build_group_sets(memberships), "activity_id", "full")


def enrich_results(results: DataFrame, enriched_activities: DataFrame) -> DataFrame:
    """Add the activity and group set to each result. Ungrouped results get a `group_count` of 1."""
    joined = join_activities(results, enriched_activities)
    return with_sql_columns(joined, group_count="coalesce(group_count, 1)", salt="0")


def repartition_by_family(df: DataFrame) -> DataFrame:
    """Repartition salted rows by family so that per-cohort aggregations need no further shuffle."""
    return df.repartition(*FAMILY_KEYS)


def repartition_unless_skewed(df: DataFrame, cohort_groups: DataFrame) -> DataFrame:
    """Apply `repartition_by_family` to rows derived from the materialized `cohort_groups`.

    Skip it if any cohort has too many groups, so that rows are aggregated map-side first.
    """
    skewed_cohorts = cohort_groups.filter(
        f"group_count > {_MAX_GROUPS_FOR_REPARTITION}"
    )
    return repartition_by_family(df) if skewed_cohorts.count() == 0 else df


def join_on_cohort(
    left: DataFrame,
    right: DataFrame,
    how: str = "left",
    where: str | None = None,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a `null_safe_join` on the cohort keys, partitioned by family."""
    partition_template = ", ".join(f"{{{key}}}" for key in FAMILY_KEYS)
    return null_safe_join(
        left,
        right,
        [*COHORT_KEYS, *further_keys],
        how,
        where,
        dealt_by=partition_template,
    )


def join_on_group_key(
    left: DataFrame, per_group: DataFrame, how: str = "left"
) -> DataFrame:
    """Run a `null_safe_join` on the group key, colocating all characteristics of a group.

    `per_group` should have only a few rows for each key.
    """
    key_suffix = "substring_index({actgrp_char}, '-', -1)"
    key_prefix = (
        f"left({{actgrp_char}}, length({{actgrp_char}}) - length({key_suffix}))"
    )
    return null_safe_join(left, per_group, ["actgrp_char"], how, dealt_by=key_prefix)


def aggregate_by_group_set(
    enriched_results: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Aggregate enriched results by group set and `keys`, as input for `join_group_links`.

    All activities in a set have the same groups, so each row keeps the minimum `activity_id`.
    """
    grouping_keys = list(dict.fromkeys(["group_set", *keys]))
    return aggregate(
        enriched_results, grouping_keys, activity_id="min(activity_id)", **aggregations
    )


def build_group_links(memberships: DataFrame, rules: GradingRules) -> DataFrame:
    """Deduplicate memberships, counting `copies`, and add one default link for ungrouped rows."""
    filled_memberships = memberships.fillna({"group_id": rules.ungrouped_id})
    links = aggregate(
        filled_memberships,
        ["activity_id", "group_id"],
        copies="count(*)",
        is_grouped="true",
    )
    ungrouped_link_sql = "SELECT string(NULL), ?, 1L, false"
    return links.union(
        memberships.sparkSession.sql(ungrouped_link_sql, [rules.ungrouped_id])
    )


def join_group_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Expand rows that have a `group_set` column to one row per group link of their activity.

    `links` comes from `build_group_links`. Unlike an outer join, this inner join also lets Spark
    split a skewed activity with very many groups.
    """
    with_join_keys = with_sql_columns(
        df,
        is_grouped="group_set IS NOT NULL",
        member="nvl2(group_set, activity_id, NULL)",
    )
    links = links.withColumnRenamed("activity_id", "member")
    join_keys = ["is_grouped", "member"]
    return null_safe_join(
        with_join_keys, links, join_keys, "inner", dealt_by="{is_grouped}, {member}"
    ).drop(*join_keys)


def add_composite_keys(df: DataFrame) -> DataFrame:
    """Add the group key `actgrp_char` and submission key `sub_char` if their source columns exist."""
    available_columns = set(df.columns)
    key_columns = {
        key: composite_key(*parts)
        for key, parts in _COMPOSITE_KEYS.items()
        if available_columns.issuperset(parts)
    }
    return df.withColumns(key_columns)


def may_have_key_collision(key: str) -> Column:
    """Return a predicate for results whose composite keys may collide with `key`.

    `key` is a characteristic or a composite key that ends in one. Keys are compared as strings, so
    (`a-b`, `c`) collides with (`a`, `b-c`). Colliding parts are only guaranteed to share the suffix
    after the last hyphen.
    """
    suffix = key.rpartition("-")[2]
    char_id = col("char_id")
    matches_suffix = (char_id == suffix) | char_id.endswith(f"-{suffix}")
    return matches_suffix | char_id.isNull() if suffix == NULL_TEXT else matches_suffix


def find_cohorts_in_groups(cohort_groups: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct cohorts that belong to any group key in `groups`."""
    return (
        keep_matching(cohort_groups, groups, ["actgrp_char"])
        .select(*COHORT_KEYS)
        .distinct()
    )
