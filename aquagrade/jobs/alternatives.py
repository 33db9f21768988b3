"""What-if analyses that compute grades under alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators.brackets import (
    find_bracketing_duplicates,
    get_worst_cell_grades,
)
from aquagrade.operators.relational import with_sql_columns
from aquagrade.operators.resolution import OWN_GRADE_SQL
from aquagrade.plans.grading import GradingRun
from aquagrade.plans.variants import compare_with_time_order, sweep_coverage
from aquagrade.rules import DEFAULT_RULES, GradingRules
from aquagrade.sources.readers import Source


def chronological_regrade(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report which grades change when duplicates are ordered by sampling time instead of by id."""
    run = GradingRun(spark, source, rules)
    run.check_inputs()
    return compare_with_time_order(run)


def coverage_threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (5, 10, 15, 20, 25),
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare final grades and review workload across minimum duplicate rate thresholds."""
    run = GradingRun(spark, source, rules)
    run.check_inputs()
    return sweep_coverage(run, percents)


def bracketing_duplicate_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Grade each sample in a mixed group using the nearest preceding and following duplicates."""
    run = GradingRun(spark, source, rules)
    return find_bracketing_duplicates(run.placed, run.mixed_seats, rules)


def cautious_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each preliminary grade with a stricter one: its worst cell grade, excluding E."""
    run = GradingRun(spark, source, rules)
    brackets = find_bracketing_duplicates(run.placed, run.mixed_seats, rules)
    worst_grades = get_worst_cell_grades(
        run.placed, run.seats, run.cell_grades, brackets
    )
    comparison = run.preliminary.join(worst_grades, "result_id", "left").selectExpr(
        "result_id",
        "prelim_dql",
        f"coalesce({OWN_GRADE_SQL}, worst_offer) AS cautious_dql",
    )
    return with_sql_columns(comparison, differs="NOT (prelim_dql <=> cautious_dql)")
