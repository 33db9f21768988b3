"""Grading under alternative rules, reusing the standard run's steps that they do not affect."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from aquagrade.functions.grades import final_grade
from aquagrade.operators.anomalies import finalize_grades
from aquagrade.operators.members import (
    COHORT_KEYS,
    find_cohorts_in_groups,
    repartition_by_family,
)
from aquagrade.operators.quality_control import build_cell_metrics, grade_cells
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    compute_delta,
    null_safe_join,
    build_join_prefilter,
)
from aquagrade.operators.resolution import (
    build_cohort_candidates,
    resolve_preliminary_grades,
    build_group_candidates,
)
from aquagrade.operators.timeline import (
    duplicate_runs,
    compute_grade_periods,
    mixed_seats,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize


def _regrade(graded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Regrade from `candidates`, keeping the old grades as `standard_prelim` and `standard_final`."""
    standard = graded.withColumnsRenamed(
        {"prelim_dql": "standard_prelim", "final_dql": "standard_final"}
    )
    return resolve_preliminary_grades(standard, candidates).withColumn(
        "final_dql", final_grade()
    )


def compare_with_time_order(run: GradingRun) -> DataFrame:
    """Return the results whose grade changes when duplicates are ordered by time instead of id.

    Only cohorts in groups whose grade periods differ between the two orderings are graded.
    """
    build_duplicate_runs = partial(duplicate_runs, run.placed, run.mixed_seats)

    def compute_periods(rules: GradingRules) -> DataFrame:
        return materialize(
            compute_grade_periods(build_duplicate_runs(rules), rules).drop(
                "until_by", "after_by"
            )
        )

    standard_periods, chrono_periods = run_in_parallel(
        run.spark,
        lambda: compute_periods(run.rules),
        lambda: compute_periods(replace(run.rules, chronological=True)),
    )
    changed_periods = compute_delta(
        standard_periods, chrono_periods, ["actgrp_char", "spread_dql"]
    )
    cohorts = materialize(find_cohorts_in_groups(run.seats, changed_periods))
    members = null_safe_join(run.placed, cohorts, COHORT_KEYS, "left_semi")
    cohort_groups = null_safe_join(run.seats, cohorts, COHORT_KEYS, "left_semi")
    standard_candidates, chrono_candidates = (
        build_cohort_candidates(
            cohort_groups, build_group_candidates(run.cell_grades, periods)
        )
        for periods in (standard_periods, chrono_periods)
    )
    graded = finalize_grades(
        resolve_preliminary_grades(members, standard_candidates), run.table("anomalies")
    )
    return (
        _regrade(graded, chrono_candidates)
        .filter("NOT (prelim_dql <=> standard_prelim)")
        .selectExpr(
            "result_id",
            "standard_prelim AS prelim_dql",
            "standard_final AS final_dql",
            "prelim_dql AS chrono_prelim_dql",
            "final_dql AS chrono_final_dql",
        )
    )


def sweep_coverage(run: GradingRun, percents: Sequence[int]) -> DataFrame:
    """Count all results and changed results per minimum duplicate percentage and final grade.

    All percentages are graded in one pass, as an extra key column of the cells and candidates.
    """
    rules, scenario_keys = run.rules, ["min_percent"]
    percent_col = explode(lit(sorted({*percents, rules.min_duplicate_percent})))
    cell_metrics = build_cell_metrics(run.seats).withColumn("min_percent", percent_col)
    cells = materialize(grade_cells(cell_metrics, rules, "min_percent"))
    runs = duplicate_runs(
        run.placed, mixed_seats(run.seats, cells, scenario_keys), rules, scenario_keys
    )
    group_candidates = build_group_candidates(
        cells, compute_grade_periods(runs, rules, scenario_keys), scenario_keys
    )
    candidates = materialize(
        build_cohort_candidates(run.seats, group_candidates, scenario_keys)
    )

    standard = candidates.filter(f"min_percent = {rules.min_duplicate_percent}").drop(
        "min_percent"
    )
    flags = run.table("anomalies")
    graded = finalize_grades(
        resolve_preliminary_grades(run.placed, standard),
        flags,
        build_join_prefilter(flags, ["result_id"]),
    )
    # Most cohorts have the same candidates at several percentages; deduplicate to grade them once.
    distinct_candidates = aggregate(
        repartition_by_family(candidates.filter(col("min_percent").isin(*percents))),
        standard.columns,
        percents="sort_array(collect_list(min_percent))",
    )
    counts = aggregate(
        _regrade(graded, distinct_candidates),
        ["percents", "final_dql"],
        n="count(*)",
        moved="count_if(NOT (final_dql <=> standard_final))",
    )
    return aggregate(
        with_sql_columns(counts, min_percent="explode(percents)"),
        ["min_percent", "final_dql"],
        n_results="sum(n)",
        n_moved="sum(moved)",
    )
