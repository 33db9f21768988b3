"""Anomaly flag counts and the final grades derived from them."""

from pyspark.sql import Column, DataFrame

from aquagrade.functions.grades import anomaly_code, final_grade, review_reason
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    prefiltered_left_join,
)
from aquagrade.rules import ANOMALY_COUNTS, NEEDS_REVIEW
from aquagrade.schemas import REVIEW_SCHEMA


def classify_anomalies(anomalies: DataFrame) -> DataFrame:
    """Add `anomaly_code`, which is null for a null or unknown type."""
    return anomalies.withColumn("anomaly_code", anomaly_code())


def expand_results_by_flag(results: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return one row per result and flag with its code. Unflagged results get `flagged` false.

    This is equivalent to a left join, which is avoided because Spark cannot split a skewed key on
    the right side of one.
    """
    flagged = null_safe_join(anomalies, results, ["result_id"], "inner")
    unflagged = results.join(
        anomalies.select("result_id").distinct(), "result_id", "left_anti"
    )
    combined = with_sql_columns(flagged, flagged="true").unionByName(
        with_sql_columns(unflagged, flagged="false"), allowMissingColumns=True
    )
    return classify_anomalies(
        combined.select(*results.columns, "flagged", "anomaly_type")
    )


def count_flags(anomalies: DataFrame) -> DataFrame:
    """Compute `n_flags`, `unknown_flags` and the ANOMALY_COUNTS columns per flagged result.

    Supports both batch and streaming DataFrames.
    """
    return aggregate(
        classify_anomalies(anomalies.filter("result_id IS NOT NULL")),
        ["result_id"],
        n_flags="count(*)",
        unknown_flags="count_if(anomaly_code IS NULL)",
        **{
            name: f"count_if(anomaly_code = '{code}')"
            for name, code in ANOMALY_COUNTS.items()
        },
    )


def zero_counts_if_unknown_flag(flag_counts: DataFrame) -> DataFrame:
    """Zero the ANOMALY_COUNTS columns of results with an unknown flag, masking the known flags."""
    return with_sql_columns(
        flag_counts,
        **{name: f"if(unknown_flags = 0, {name}, 0)" for name in ANOMALY_COUNTS},
    )


def join_flag_counts(
    results: DataFrame, flag_counts: DataFrame, prefilter: Column | None = None
) -> DataFrame:
    """Left join the output of `count_flags` to the results, filling in 0 for unflagged results.

    If `prefilter` is given (`build_join_prefilter` of the flags), most unflagged results skip the
    shuffle.
    """
    count_cols = [name for name in flag_counts.columns if name != "result_id"]
    if prefilter is None:
        return results.join(flag_counts, "result_id", "left").fillna(0, count_cols)
    return prefiltered_left_join(results, flag_counts, "result_id", prefilter).fillna(
        0, count_cols
    )


def finalize_grades(
    preliminary: DataFrame, anomalies: DataFrame, prefilter: Column | None = None
) -> DataFrame:
    """Add the flag counts and `final_dql` to results that already have `prelim_dql`."""
    with_counts = join_flag_counts(
        preliminary, zero_counts_if_unknown_flag(count_flags(anomalies)), prefilter
    )
    return with_counts.withColumn("final_dql", final_grade())


def find_masked_by_unknown_flags(
    preliminary: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return results that would need review if an unknown flag did not mask their known flags."""
    masked_counts = count_flags(anomalies).filter("unknown_flags > 0")
    return (
        preliminary.join(masked_counts, "result_id")
        .filter(f"prelim_dql < 'C' AND prelim_dql != '{NEEDS_REVIEW}'")
        .filter(review_reason().isNotNull())
        .selectExpr(
            "result_id",
            "prelim_dql AS final_dql",
            "unknown_flags",
            *(name for name in ANOMALY_COUNTS if name != "anom_below_loq"),
        )
    )


def select_review_columns(graded: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the review table columns, with an empty comment for reviewers to fill in."""
    return with_sql_columns(graded, dql_cmt="''").selectExpr(
        *REVIEW_SCHEMA.names, *extra_cols
    )
