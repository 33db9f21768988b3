"""Diagnostic jobs that explain grades and find input issues that make them unreliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aquagrade.functions.grades import is_duplicate
from aquagrade.operators import group_links
from aquagrade.operators.anomalies import find_masked_by_unknown_flags
from aquagrade.operators.explanation import explain
from aquagrade.operators.integrity import count_violations, find_violations
from aquagrade.operators.members import (
    build_group_sets,
    aggregate_by_group_set,
    enrich_results,
)
from aquagrade.operators.ordered import nulls_last, add_row_number
from aquagrade.operators.resolution import find_grade_conflicts
from aquagrade.operators.timeline import (
    add_worst_grade_at_same_time,
    duplicate_runs,
    find_longest_timeline_key,
    expand_runs,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import DEFAULT_RULES, POOR_GRADES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def input_integrity_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Count integrity violations that silently change grades, and write them to `quarantine`."""
    tables = {name: read_table(spark, source, name) for name in GRADING_COLUMNS}
    quarantine = Target(spark, target).table("quarantine", ["check_name", "record"])
    return count_violations(
        quarantine.replace(find_violations(tables, rules)), tables, rules
    )


def voiding_samples(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Rank samples whose missing type or grade nullifies their groups' QC data, to triage fixes.

    `n_affected` is the number of distinct results in those groups. `rank_no` orders the samples
    by `n_affected` descending, with result id as the tiebreaker.
    """
    run = GradingRun(spark, source, rules)
    return group_links.find_nullifying_results(run.placed, run.seats, rules)


def inspect_group_timeline(
    spark: SparkSession,
    source: Source,
    *,
    group_key: str | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the duplicate timeline of one mixed group key, defaulting to the longest timeline."""
    run = GradingRun(spark, source, rules)
    if group_key is None:
        selected_key = find_longest_timeline_key(run.mixed_seats)
    else:
        run = run.around(group_key)
        selected_key = lit(group_key)
    group_members = run.mixed_seats.filter(col("actgrp_char") == selected_key)
    runs = materialize(duplicate_runs(run.placed, group_members, rules))
    timeline = expand_runs(add_worst_grade_at_same_time(runs), rules)
    return timeline.select(
        "result_id",
        "start_time",
        "prec_grade",
        "is_latest",
        "applicable_after",
        "latest_time",
        "worst_same_time",
        "position_no",
    ).orderBy("position_no")


def inspect_results(
    spark: SparkSession,
    source: Source,
    *,
    id_pattern: str = "0050-",
    char_id: str = "ec",
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """List candidate grades for one characteristic's matching results, numbered in time order.

    `id_pattern` is a Java regular expression, and may match anywhere in the result id.
    """
    run = GradingRun(spark, source, rules, carry=("result_value",)).around(char_id)
    matching = run.preliminary.filter(
        col("result_id").rlike(id_pattern) & (col("char_id") == char_id)
    )
    columns = ("result_id", "activity_id", "start_time", "result_value")
    candidates = matching.selectExpr(*columns, "explode(candidates) AS candidate_dql")
    order = nulls_last("start_time", "activity_id", "result_id", "candidate_dql")
    return add_row_number(candidates, [], order, "row_no").select(
        "row_no", *columns, "candidate_dql"
    )


def competing_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List results with conflicting candidate grades, and whether a lenient one was selected."""
    return find_grade_conflicts(GradingRun(spark, source, rules).preliminary)


def hidden_anomalies(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find results that skip review only because an unknown flag masks their valid flags."""
    run = GradingRun(spark, source, rules)
    run.check_inputs()
    return find_masked_by_unknown_flags(run.preliminary, run.table("anomalies"))


def explain_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Describe which group, duplicate, other submission and flags determined each grade."""
    run = GradingRun(spark, source, rules, screen_flags=True)
    run.check_inputs()
    run.store("offers")
    return explain(run.graded, run.seats, run.cell_grades, run.offers)


def groups_spanning_submissions(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find the groups through which one submission's quality control affects another's grades."""
    run = GradingRun(spark, source, rules)
    return group_links.summarize_shared_groups(run.cell_grades, run.seats)


def heavy_group_keys(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.005,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find heavy-hitter group keys, where one bad sample could change a large share of grades."""
    run = GradingRun(spark, source, rules)
    enriched = enrich_results(run.pending, build_group_sets(run.table("memberships")))
    group_set_counts = aggregate_by_group_set(
        enriched, ["char_id"], n_results="count(*)"
    )
    return group_links.find_heavy_hitters(run.by_group(group_set_counts), min_share)


def linked_group_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of groups linked by shared activities, to review together."""
    memberships = read_table(
        spark, source, "memberships", GRADING_COLUMNS["memberships"]
    )
    return group_links.find_group_components(memberships)


def failed_duplicate_reach(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Trace how far the impact of a duplicate graded C or E extends through overlapping groups."""
    run = GradingRun(spark, source, rules)
    is_failed = is_duplicate(rules) & col("prec_grade").isin(*POOR_GRADES)
    group_set_stats = aggregate_by_group_set(
        run.place().withColumn("failed", is_failed),
        ["char_id", "group_count"],
        n_results="count(*)",
        has_failed="any(failed)",
    )
    return group_links.find_nearest_failed_groups(run.by_group(group_set_stats), rules)
