"""Row-level listings of the steps in a grading run, for manual auditing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, isnull

from aquagrade.operators.members import COHORT_KEYS, join_group_links
from aquagrade.operators.quality_control import add_qc_indicators
from aquagrade.operators.relational import (
    null_safe_join,
    build_join_prefilter,
    repeat_rows,
)
from aquagrade.operators.reports import count_by_group_set, summarize_groups
from aquagrade.operators.resolution import propagate_group_grades
from aquagrade.operators.timeline import (
    add_worst_grade_at_same_time,
    expand_runs,
    spread_grades_to_results,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.sources.scratch import materialize

_TIMELINE_COLUMNS = (
    "actgrp_char",
    "position_no",
    "result_id",
    "start_time",
    "prec_grade",
)
_RELEASED_COLUMNS = (
    "group_id",
    "result_id",
    "activity_id",
    "char_id",
    "sub_id",
    "start_time",
    "result_value",
    "unit",
    "final_dql",
)


def list_members(run: GradingRun) -> DataFrame:
    """List pending results with their activity, one row per membership."""
    return repeat_rows(materialize(run.by_group(run.place()).drop("group_set")))


def list_graded_members(run: GradingRun) -> DataFrame:
    """List the final grade of each result, one row per membership."""
    columns = ("result_id", "activity_id", "char_id", "sub_id", "group_id", "final_dql")
    return _expand_by_membership(run.by_group(run.graded), columns)


def list_propagated_grades(run: GradingRun) -> DataFrame:
    """List how many times each cell grade is propagated to each result, per group key."""
    propagated = propagate_group_grades(run.placed, run.seats, run.cell_grades)
    return propagated.select("result_id", "actgrp_char", "group_dql", "copies")


def list_mixed_members(run: GradingRun) -> DataFrame:
    """List how many times each result receives the Mixed grade per group, in timeline order."""
    members = null_safe_join(run.placed, run.mixed_seats, COHORT_KEYS, "inner")
    sort_columns = ("actgrp_char", "activity_id", "result_id")
    listing = add_qc_indicators(members, run.rules).selectExpr(
        *sort_columns,
        "start_time",
        "prec_grade",
        "is_duplicate",
        "copies * mixed_cells AS copies"
    )
    return materialize(listing).orderBy(*map(asc_nulls_last, sort_columns))


def list_timeline(run: GradingRun) -> DataFrame:
    """List each mixed group's sequence of QC duplicates. Call `run.store("runs")` first."""
    timeline = expand_runs(add_worst_grade_at_same_time(run.runs), run.rules)
    return timeline.select(
        *_TIMELINE_COLUMNS, "latest_time", "is_latest", "worst_same_time"
    )


def list_applicability(run: GradingRun) -> DataFrame:
    """List the rows of `list_timeline` with the time after which each grade applies."""
    timeline = expand_runs(run.runs, run.rules)
    return timeline.select(*_TIMELINE_COLUMNS, "is_latest", "applicable_after")


def list_spread_grades(run: GradingRun) -> DataFrame:
    """List the grades spread to each result per mixed group.

    `run.carry` must include `result_value`.
    """
    spread_grades = spread_grades_to_results(run.placed, run.seats, run.periods)
    return spread_grades.select(
        "actgrp_char", "result_id", "spread_dql", "start_time", "result_value"
    )


def list_candidates(preliminary: DataFrame) -> DataFrame:
    """List one row per result and candidate grade."""
    return preliminary.selectExpr(
        "result_id", "explode(candidates) AS candidate_dql", "basis"
    )


def list_preliminary_grades(preliminary: DataFrame) -> DataFrame:
    """List the resolved preliminary grade of each result."""
    return preliminary.select(
        "result_id",
        "activity_id",
        "char_id",
        "sub_id",
        "start_time",
        "group_count",
        "prelim_dql",
        "basis",
    )


def list_clean_results(run: GradingRun) -> DataFrame:
    """List one row per result and membership for groups in which no result needs review.

    `run.carry` must include `result_value` and `unit`. Call `run.store("graded")` first to avoid
    recomputation.
    """
    summary = summarize_groups(run.by_group(count_by_group_set(run.graded)))
    clean_links = null_safe_join(
        run.links, summary.filter("is_clean"), ["group_id"], "left_semi"
    )
    clean_links = materialize(clean_links)
    prefiltered = run.graded.filter(
        isnull("group_set") | build_join_prefilter(clean_links, ["activity_id"])
    )
    return _expand_by_membership(
        join_group_links(prefiltered, clean_links), _RELEASED_COLUMNS
    )


def _expand_by_membership(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    return repeat_rows(materialize(members.select(*columns, "copies"))).select(*columns)
