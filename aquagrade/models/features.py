"""SQL feature definitions for results joined with their activities.

All features are categorical, and null means that a feature is absent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aquagrade.operators.anomalies import classify_anomalies
from aquagrade.operators.relational import aggregate
from aquagrade.rules import ANOMALY_CODES


def _log2_bin_sql(value: str, min_exponent: int, max_exponent: int) -> str:
    """Return SQL that bins `value` by its rounded base-2 logarithm, with open-ended outer bins."""
    clamped = (
        f"least(greatest({value}, pow(2, {min_exponent})), pow(2, {max_exponent}))"
    )
    return f"if({value} IS NULL, NULL, rint(log2({clamped})) + 0)"


_HOLDING_HOURS_SQL = "bigint(analytical_start_time - start_time) / 3600"

# Sampling and analysis conditions. None of these features leaks the result's precision grade.
SAMPLING_FEATURES = {
    "characteristic": "char_id",
    "method": "method_code",
    "laboratory": "analytical_lab",
    "submission": "sub_id",
    "kind": "activity_type",
    "accuracy": "acc_grade",
    "qualifier": "rslt_qual",
    "remark": "storet_qual",
    "magnitude": f"char_id || ' ' || {_log2_bin_sql('abs(result_value)', -40, 40)}",
    "above_loq": _log2_bin_sql("try_divide(abs(result_value), loq)", -2, 3),
    "hours_held": _log2_bin_sql(_HOLDING_HOURS_SQL, 3, 6),
}

# The information available to a reviewer, excluding the final stored grade.
VERDICT_FEATURES = {
    **SAMPLING_FEATURES,
    "precision": "nullif(prec_grade, '')",
    "claimed_grade": "nullif(qc_orig_dql, '')",
    "value_sign": "coalesce(string(sign(result_value)), 'none')",
    **{f"flag_{code}": f"nullif(has_{code}, false)" for code in ANOMALY_CODES},
}


def columns(features: Mapping[str, str]) -> list[Column]:
    """Convert the feature expressions to named string columns."""
    return [expr(f"CAST({sql} AS STRING) AS {name}") for name, sql in features.items()]


def build_anomaly_features(anomalies: DataFrame) -> DataFrame:
    """Return one row per flagged result, with a `has_<code>` indicator for each anomaly code."""
    indicators = {
        f"has_{code}": f"any(anomaly_code = '{code}')" for code in ANOMALY_CODES
    }
    return aggregate(classify_anomalies(anomalies), ["result_id"], **indicators)
