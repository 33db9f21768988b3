"""Order the QC duplicates of mixed groups and compute the periods in which their grades apply.

A group's timeline lists each duplicate once per membership and per mixed cell of the group. For
a group shared by many submissions, both factors are large, so the timeline is run-length encoded
as *runs*: one row per duplicate, with its number of consecutive `copies`.

`placed` holds the enriched results, and `seats` holds one row of counts per cohort and group.
`scenario` lists extra key columns that allow several rule variants to be evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from aquagrade.functions.grades import is_duplicate
from aquagrade.operators.members import COHORT_KEYS, join_on_cohort, join_on_group_key
from aquagrade.operators.ordered import (
    next_non_null,
    nulls_last,
    previous_non_null,
    scan_groups,
    sum_preceding,
    group_aggregate,
)
from aquagrade.operators.quality_control import filter_mixed_cells
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    repeat_rows,
)
from aquagrade.rules import GradingRules


def mixed_seats(
    seats: DataFrame, cell_grades: DataFrame, scenario: Sequence[str] = ()
) -> DataFrame:
    """Filter `seats` to groups with a mixed cell and add each group's `mixed_cells` count."""
    mixed_groups = aggregate(
        filter_mixed_cells(cell_grades),
        ["actgrp_char", *scenario],
        mixed_cells="count(*)",
    )
    cohort_groups = seats.select(*COHORT_KEYS, "actgrp_char", "copies", "n_duplicates")
    return join_on_group_key(cohort_groups, mixed_groups, "inner")


def find_longest_timeline_key(seats: DataFrame) -> Column:
    """Return a scalar subquery for the group key in `mixed_seats` with the most timeline rows.

    Ties are broken by the smallest key.
    """
    lengths = aggregate(
        seats, ["actgrp_char"], n="sum(n_duplicates * copies * mixed_cells)"
    )
    return aggregate(
        lengths, [], longest="min(struct(-n, actgrp_char)).actgrp_char"
    ).scalar()


def duplicate_runs(
    placed: DataFrame,
    seats: DataFrame,
    rules: GradingRules,
    scenario: Sequence[str] = (),
) -> DataFrame:
    """Build runs for the groups in `mixed_seats`, with lag/lead values and the latest time."""
    group_keys = ["actgrp_char", *scenario]
    duplicates = join_on_cohort(
        placed.filter(is_duplicate(rules)), seats.filter("n_duplicates > 0"), "inner"
    )
    runs = duplicates.selectExpr(
        *group_keys,
        "activity_id",
        "result_id",
        "start_time",
        "prec_grade",
        "copies * mixed_cells AS copies",
    )
    time_order = nulls_last("start_time") if rules.chronological else []
    scanned = scan_groups(
        runs,
        group_keys,
        [*time_order, "activity_id", "result_id"],
        rows_before=sum_preceding("copies"),
        run_before=previous_non_null("struct(prec_grade, start_time)"),
        grade_after=next_non_null("prec_grade"),
        last_time=group_aggregate("max", "start_time"),
        any_undated=group_aggregate("max", "start_time IS NULL"),
    )
    with_latest_time = with_sql_columns(
        scanned, latest_time="if(any_undated, NULL, last_time)"
    )
    return with_sql_columns(
        with_latest_time, is_latest="start_time = latest_time"
    ).drop("last_time", "any_undated")


def _add_timeline_positions(expanded_runs: DataFrame, rules: GradingRules) -> DataFrame:
    """Add `position_no`, `is_first` and `applicable_after` to runs that have a `copy_no`."""
    with_adjacent_grades = with_sql_columns(
        expanded_runs,
        position_no="rows_before + copy_no",
        is_first="copy_no = 1 AND run_before IS NULL",
        previous_grade="if(copy_no = 1, run_before.prec_grade, prec_grade)",
        next_grade="if(copy_no = copies, grade_after, prec_grade)",
    )
    return with_sql_columns(
        with_adjacent_grades,
        applicable_after=f"""
            CASE WHEN prec_grade > previous_grade THEN run_before.start_time
                 WHEN prec_grade > next_grade THEN start_time
                 WHEN is_first OR next_grade IS NULL OR latest_time IS NULL THEN NULL
                 WHEN is_latest THEN start_time
                 ELSE start_time + INTERVAL {rules.applicability_delay_seconds} SECONDS END""",
    )


def add_worst_grade_at_same_time(runs: DataFrame) -> DataFrame:
    """Add the worst grade among duplicates with the same group and start time.

    The column is informational only; spreading uses each duplicate's own grade. Reads `runs` twice.
    """
    keys = ["actgrp_char", "start_time"]
    return null_safe_join(
        runs, aggregate(runs, keys, worst_same_time="max(prec_grade)"), keys
    )


def expand_runs(runs: DataFrame, rules: GradingRules) -> DataFrame:
    """Expand to one row per copy, with `position_no` and `applicable_after`. Reads `runs` twice."""
    return _add_timeline_positions(repeat_rows(runs), rules)


def compute_grade_periods(
    runs: DataFrame, rules: GradingRules, scenario: Sequence[str] = ()
) -> DataFrame:
    """Compute the time ranges in which each `spread_dql` applies for each mixed group.

    A duplicate covers two open-ended ranges: up to an upper bound, and after a lower bound.
    Together, the duplicates of one grade cover everything up to `applies_until` (the maximum upper
    bound) and everything after `applies_after` (the minimum lower bound), which avoids joining
    results to individual duplicates. `until_by` and `after_by` identify the duplicates that set
    the bounds. All interior copies of a run are equivalent, so at most three copies are expanded.
    """
    expanded_runs = with_sql_columns(
        runs, copy_no="explode(array_distinct(array(1L, least(2L, copies), copies)))"
    )
    bounds = with_sql_columns(
        _add_timeline_positions(expanded_runs, rules),
        spread_dql="prec_grade",
        upper="if(is_first OR applicable_after IS NULL, start_time, NULL)",
        lower="least(applicable_after, if(is_latest, start_time, NULL))",
    )
    return aggregate(
        bounds,
        ["actgrp_char", *scenario, "spread_dql"],
        applies_until="max(upper)",
        applies_after="min(lower)",
        until_by="max_by(result_id, struct(upper, result_id)) FILTER (WHERE upper IS NOT NULL)",
        after_by="min_by(result_id, struct(lower, result_id)) FILTER (WHERE lower IS NOT NULL)",
    )


def spread_grades_to_results(
    placed: DataFrame, seats: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return one row per group member and applicable grade. Periods may overlap or leave gaps."""
    cohort_periods = join_on_group_key(
        seats.select(*COHORT_KEYS, "actgrp_char"), periods, "inner"
    )
    in_period = "start_time <= applies_until OR start_time > applies_after"
    return join_on_cohort(placed, cohort_periods, "inner", where=in_period)
