"""Jobs that expose each stage of the grading pipeline as a table, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators import quality_control
from aquagrade.operators.anomalies import (
    join_flag_counts,
    expand_results_by_flag,
    count_flags,
    zero_counts_if_unknown_flag,
)
from aquagrade.operators.members import filter_pending_results
from aquagrade.operators.reports import summarize_mixed_cells
from aquagrade.plans import listings
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import ANOMALY_COUNTS, DEFAULT_RULES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize


def member_rows(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per pending result and group membership, with group and submission keys."""
    return listings.list_members(GradingRun(spark, source, rules)).select(
        "result_id",
        "activity_id",
        "char_id",
        "prec_grade",
        "sub_id",
        "activity_type",
        "start_time",
        "group_id",
        "actgrp_char",
        "sub_char",
        "group_count",
    )


def qc_samples(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per quality-control (QC) sample and group membership, with its grades."""
    run = GradingRun(spark, source, rules, carry=("qc_orig_dql", "storet_qual"))
    members = quality_control.add_qc_indicators(listings.list_members(run), rules)
    return members.filter("is_qc").select(
        "result_id",
        "char_id",
        "sub_id",
        "group_id",
        "actgrp_char",
        "activity_type",
        "activity_id",
        "start_time",
        "prec_grade",
        "qc_orig_dql",
        "sub_char",
        "storet_qual",
        "is_duplicate",
    )


def _build_group_assignments(
    spark: SparkSession, source: Source, rules: GradingRules
) -> DataFrame:
    run = GradingRun(spark, source, rules)
    return run.seat(run.place())


def group_qc_profile(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize QC sample grades by group and characteristic."""
    return quality_control.build_group_profile(
        _build_group_assignments(spark, source, rules)
    )


def submission_qc_profile(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize duplicate samples and QC grades by submission and characteristic."""
    return quality_control.build_submission_profile(
        _build_group_assignments(spark, source, rules)
    )


def duplicate_coverage(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report which cells have too few duplicate samples, and the shortfall for each."""
    coverage = quality_control.compute_cell_coverage(
        _build_group_assignments(spark, source, rules)
    )
    return quality_control.add_coverage_shortfall(coverage, rules)


def qc_summary(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Combine the coverage, group and submission metrics that determine each cell's grade."""
    return quality_control.build_cell_metrics(
        materialize(_build_group_assignments(spark, source, rules))
    )


def group_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Grade each group from its QC samples, per characteristic and submission."""
    graded = quality_control.grade_cells(qc_summary(spark, source, rules=rules), rules)
    return graded.select(*quality_control.CELL_KEYS, "group_dql")


def mixed_cells(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List the cells whose group has conflicting QC grades, with their size and time range."""
    run = GradingRun(spark, source, rules)
    return summarize_mixed_cells(run.placed, run.seats, run.cell_grades, rules)


def pushed_group_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Propagate group grades to results, including grades computed for other submissions."""
    return listings.list_propagated_grades(GradingRun(spark, source, rules))


def mixed_group_results(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List each mixed group's results that need a spread grade, marking duplicate samples."""
    return listings.list_mixed_members(GradingRun(spark, source, rules))


def duplicate_timeline(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Sequence each mixed group's duplicates, with the latest time and worst grade per time."""
    run = GradingRun(spark, source, rules)
    run.store("runs")
    return listings.list_timeline(run)


def duplicate_applicability(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the time after which each duplicate's grade applies to the rest of its mixed group."""
    run = GradingRun(spark, source, rules)
    run.store("runs")
    return listings.list_applicability(run)


def spread_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Assign duplicate grades to the results of their mixed groups based on sample time."""
    return listings.list_spread_grades(
        GradingRun(spark, source, rules, carry=("result_value",))
    )


def candidate_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List each result's candidate grades: its own, falling back to spread, then group grades."""
    return listings.list_candidates(GradingRun(spark, source, rules).preliminary)


def preliminary_grades(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve own, spread and group grades to one preliminary grade per result."""
    return listings.list_preliminary_grades(
        GradingRun(spark, source, rules).preliminary
    )


def _read_pending_and_flags(
    spark: SparkSession, source: Source, rules: GradingRules
) -> tuple[DataFrame, DataFrame]:
    results = read_table(spark, source, "results", ("result_id", "rslt_status"))
    anomalies = read_table(spark, source, "anomalies", GRADING_COLUMNS["anomalies"])
    return filter_pending_results(results, rules).select("result_id"), anomalies


def classified_anomalies(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List the screening flags of pending results, mapping the 15 anomaly types to 8 codes."""
    return expand_results_by_flag(*_read_pending_and_flags(spark, source, rules))


def anomaly_counts(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the screening flags relevant to review for each pending result."""
    pending, anomalies = _read_pending_and_flags(spark, source, rules)
    with_counts = join_flag_counts(
        pending, zero_counts_if_unknown_flag(count_flags(anomalies))
    )
    return with_counts.select("result_id", *ANOMALY_COUNTS)
