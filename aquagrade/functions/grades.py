"""Column expressions for activity types and grades."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nvl2

from aquagrade.rules import ANOMALY_CODES, MIXED, NEEDS_REVIEW, GradingRules

# A cell with too few duplicates gets the group grade `QC n%`, where n is its duplicate percentage.
_COVERAGE_PREFIX, _COVERAGE_SUFFIX = "QC ", "%"


def is_routine(rules: GradingRules) -> Column:
    """Check whether activity_type is a routine sample type; null if the type is null."""
    return col("activity_type").isin(*rules.routine_types)


def is_duplicate(rules: GradingRules) -> Column:
    """Check whether activity_type is a duplicate sample type; null if the type is null."""
    return col("activity_type").isin(*rules.duplicate_types)


def coverage_label(min_percent: int | str) -> Column:
    """Return `QC n%` if duplicates are below `min_percent` of non_duplicates, otherwise null.

    `min_percent` is a number or a column name.
    """
    return expr(
        f"""
        CASE WHEN 100 * duplicates < {min_percent} * non_duplicates THEN concat(
            '{_COVERAGE_PREFIX}', 100 * duplicates DIV non_duplicates, '{_COVERAGE_SUFFIX}') END"""
    )


def anomaly_code() -> Column:
    """Map anomaly_type to its code; null if the type is null or unknown."""
    when_clauses = " ".join(
        f"WHEN '{anomaly_type}' THEN '{code}'"
        for code, anomaly_types in ANOMALY_CODES.items()
        for anomaly_type in anomaly_types
    )
    return expr(f"CASE anomaly_type {when_clauses} END")


def review_reason() -> Column:
    """Derive the manual review reason from prelim_dql and the flag counts; null if there is none.

    Values that sort after H are not letter grades. Flags only apply to grades better than C.
    """
    return expr(f"""
        CASE WHEN startswith(prelim_dql, '{_COVERAGE_PREFIX}') THEN 'low_coverage'
             WHEN prelim_dql = '{MIXED}' THEN 'unresolved_mixed'
             WHEN prelim_dql > 'H' THEN 'odd_grade'
             WHEN prelim_dql < 'C' THEN
                 CASE WHEN anom_amb_99 > 0 THEN 'ambient_99'
                      WHEN anom_sub_95 > 0 AND anom_amb_95 > 0 THEN 'submission_and_ambient_95'
                      WHEN anom_wqs > 0 THEN 'standard' END
        END""")


def final_grade() -> Column:
    """Return Anom if the result needs manual review, otherwise its prelim_dql."""
    return nvl2(review_reason(), lit(NEEDS_REVIEW), "prelim_dql")
