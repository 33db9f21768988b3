"""Jobs that screen measured values and audit the flags and precision grades used in grading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.measurements import is_finite, is_outside
from aquagrade.operators import baselines, precision, screening
from aquagrade.operators.anomalies import finalize_grades, select_review_columns
from aquagrade.operators.members import filter_pending_results
from aquagrade.operators.relational import union_all
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import ANOMALY_COUNTS, DEFAULT_RULES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS, REVIEW_SCHEMA, REVIEW_PASSTHROUGH_COLUMNS
from aquagrade.session import run_in_parallel
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def _read_results(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    base_columns = (
        "result_id",
        "activity_id",
        "char_id",
        "result_value",
        "rslt_status",
    )
    return read_table(spark, source, "results", (*base_columns, *columns))


def _read_activities(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(
        spark, source, "activities", (*GRADING_COLUMNS["activities"], "station_id")
    )


def _read_routine_measurements(
    spark: SparkSession, source: Source, rules: GradingRules, *columns: str
) -> DataFrame:
    results = _read_results(spark, source, *columns)
    return screening.filter_routine_measurements(
        results, _read_activities(spark, source), rules
    )


def _read_pending_with_limits(
    spark: SparkSession, source: Source, rules: GradingRules
) -> DataFrame:
    pending = filter_pending_results(_read_results(spark, source, "loq"), rules)
    return screening.join_limits(pending, read_table(spark, source, "char_limits"))


def submission_percentile_flags(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Flag pending results that are outliers within their submission, or submission and station."""
    pending = filter_pending_results(
        _read_routine_measurements(spark, source, rules), rules
    )
    return screening.flag_within_submissions(pending)


def ambient_percentile_flags(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Flag pending results that are outliers relative to all finalized, usable measurements."""
    measurements = _read_routine_measurements(spark, source, rules, "agency_dql")
    return screening.flag_against_ambient(
        filter_pending_results(measurements, rules), measurements
    )


def limit_flag_audit(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Find missing or spurious range, quantitation and water-standard flags."""
    anomalies = read_table(spark, source, "anomalies", GRADING_COLUMNS["anomalies"])
    return screening.audit_limit_flags(
        _read_pending_with_limits(spark, source, rules), anomalies
    )


def screen_and_grade(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute flags for all pending results into `fresh_flags`, regrade, and write `review`.

    Returns each result's final grade under both the stored and the recomputed flags.
    """
    run = GradingRun(
        spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS, carry_late=True
    )
    run.check_inputs()
    with_limits = _read_pending_with_limits(spark, source, rules)
    review, *flag_dfs = run_in_parallel(
        spark,
        lambda: run.review,
        lambda: screening.flag_against_limits(with_limits),
        lambda: submission_percentile_flags(spark, source, rules=rules).drop(
            "population"
        ),
        lambda: ambient_percentile_flags(spark, source, rules=rules).drop("population"),
    )
    outputs = Target(spark, target)
    flags = outputs.table("fresh_flags", ["result_id", "anomaly_type"]).replace(
        union_all(flag_dfs)
    )

    unflagged = review.drop(*ANOMALY_COUNTS).withColumnRenamed(
        "final_dql", "stored_final_dql"
    )
    regraded = finalize_grades(unflagged, flags)
    comparison = materialize(
        select_review_columns(regraded, "stored_final_dql", "n_flags")
    )
    outputs.publish_csv("review", comparison.select(REVIEW_SCHEMA.names))
    return comparison.selectExpr(
        "result_id",
        "prelim_dql",
        "stored_final_dql AS final_dql",
        "final_dql AS fresh_final_dql",
        "n_flags AS fresh_flags",
    )


def duplicate_pair_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each duplicate with its routine sample and recompute its precision grade."""
    limits = read_table(spark, source, "char_limits")
    finite_results = _read_results(spark, source, "prec_grade").filter(is_finite())
    pairs = precision.pair_duplicates(finite_results, _read_activities(spark, source))
    return precision.grade_pairs(pairs, limits)


def trimmed_station_baselines(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each station's baseline level and range by iteratively trimming outliers."""
    with_station = _read_routine_measurements(spark, source, rules).filter(
        "station_id IS NOT NULL"
    )
    return baselines.trim_outliers(with_station)


def seasonal_baseline_fit(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a yearly seasonal model to the in-range values of each station and characteristic."""
    measurements = _read_routine_measurements(spark, source, rules).dropna(
        subset=["station_id", "start_time"]
    )
    with_limits = screening.join_limits(
        measurements, read_table(spark, source, "char_limits")
    )
    return baselines.fit_yearly_cycle(with_limits.filter(~is_outside("range")))


def approx_ambient_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each characteristic's ambient percentiles with at most 0.1 percent rank error."""
    measurements = _read_routine_measurements(spark, source, rules, "agency_dql")
    return screening.estimate_ambient_cutoffs(measurements, percents)


def approx_flagged_results(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of flagged results by type and year, for review planning."""
    return screening.estimate_flagged_results(read_table(spark, source, "anomalies"))
