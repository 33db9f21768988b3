"""Reports on grading outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aquagrade.functions.grades import is_routine
from aquagrade.functions.measurements import is_finalized_and_usable
from aquagrade.operators import reports
from aquagrade.operators.members import join_activities
from aquagrade.operators.screening import join_limits
from aquagrade.plans.grading import GradingRun
from aquagrade.plans.listings import list_clean_results, list_graded_members
from aquagrade.rules import DEFAULT_RULES, USABLE_GRADES, GradingRules
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def final_grades_by_membership(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List each result's final grade for every group that it belongs to."""
    return list_graded_members(GradingRun(spark, source, rules, screen_flags=True))


def group_review_summary(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Count final grades per activity group, and flag the groups that need no review."""
    run = GradingRun(spark, source, rules)
    return reports.summarize_groups(
        run.by_group(reports.count_by_group_set(run.graded))
    )


def submission_review_rate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write a CSV report of each submission's grades and the percentage that needs review."""
    report = materialize(
        reports.summarize_submissions(GradingRun(spark, source, rules).graded)
    )
    Target(spark, target).publish_csv("submission_review_rate", report)
    return report


def clean_group_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish as CSV the results of all groups in which no result is ungraded or needs review."""
    run = GradingRun(
        spark, source, rules, carry=("result_value", "unit"), screen_flags=True
    )
    run.store("graded")
    clean_results = list_clean_results(run)
    Target(spark, target).publish_csv("clean_group_results", clean_results)
    return clean_results


def grade_rollup(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up final grades and the usable share by characteristic and year, with subtotals."""
    return reports.roll_up_grades(GradingRun(spark, source, rules).graded)


def submitter_grade_agreement(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure agreement between submitter-reported and rule-based grades for each submission."""
    run = GradingRun(spark, source, rules, carry=("qc_orig_dql",))
    return reports.compute_grade_agreement(run.preliminary)


def usable_station_summary(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize routine samples graded A or B by station, characteristic and year.

    Includes both results graded in this run and previously finalized results.
    """
    run = GradingRun(spark, source, rules, carry=("result_value", "station_id"))
    limits = read_table(
        spark, source, "char_limits", ("char_id", "standard_low", "standard_high")
    )
    result_columns = (
        "activity_id",
        "char_id",
        "result_value",
        "rslt_status",
        "agency_dql",
    )
    finalized = read_table(spark, source, "results", result_columns).filter(
        is_finalized_and_usable() & (col("rslt_status") != rules.status)
    )
    sample_columns = (
        "station_id",
        "start_time",
        "activity_type",
        "char_id",
        "result_value",
    )
    usable = (
        run.graded.filter(col("final_dql").isin(*USABLE_GRADES))
        .select(*sample_columns)
        .union(
            join_activities(finalized, run.table("activities"), "inner").select(
                *sample_columns
            )
        )
        .filter(is_routine(rules))
        .dropna()
    )
    return reports.summarize_station_years(join_limits(usable, limits))


def audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    one_in: int = 50,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a deterministic audit sample, stratified by characteristic and letter grade."""
    return reports.stratified_sample(GradingRun(spark, source, rules).graded, one_in)
