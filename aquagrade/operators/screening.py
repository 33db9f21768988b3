"""Flag outliers and limit violations in measured values. Units are not converted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from aquagrade.functions.grades import is_routine
from aquagrade.functions.measurements import (
    is_above,
    is_below,
    is_finite,
    is_outside,
    is_finalized_and_usable,
)
from aquagrade.operators.members import join_activities
from aquagrade.operators.ordered import compute_order_statistics
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    union_all,
)
from aquagrade.rules import GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize

# One mapping per population type: percentage -> (high flag type, low flag type). A flag applies
# when a value is above (or below) that percentage of the population.
SUBMISSION_FLAGS = {
    95: ("Highest95%SubmValues", "Lowest5%SubmValues"),
    90: ("Highest90%SubmValues", "Lowest10%SubmValues"),
}
STATION_FLAGS = {95: ("Highest95%SubmStnValues", "Lowest5%SubmStnValues")}
AMBIENT_FLAGS = {
    99: ("Highest99%AmbientValues", "Lowest1%AmbientValues"),
    95: ("Highest95%AmbientValues", "Lowest5%AmbientValues"),
}

# These sketch sizes give a rank error of 0.01% and a distinct count error of about 0.8%.
_PERCENTILE_ACCURACY = 10_000
_HLL_PRECISION_BITS = 14


def filter_routine_measurements(
    results: DataFrame, activities: DataFrame, rules: GradingRules
) -> DataFrame:
    """Return results with a finite value and a characteristic, joined to routine activities."""
    valid_results = results.filter(is_finite() & col("char_id").isNotNull())
    return join_activities(valid_results, activities.filter(is_routine(rules)), "inner")


def _flag_extremes(
    measurements: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    flag_types: Mapping[int, tuple[str, str]],
) -> DataFrame:
    """Flag values above or below a given percentage of the population with the same keys.

    A value is greater than at least r values if and only if it exceeds the r-th smallest, so
    each population can be reduced to a few exact cutoffs.
    """
    rank_exprs, flag_exprs = {}, []
    for percent, (high_type, low_type) in flag_types.items():
        rank = f"(({percent} * population + 99) DIV 100)"
        rank_exprs |= {
            f"high_{percent}": rank,
            f"low_{percent}": f"population + 1 - {rank}",
        }
        flag_exprs += [
            f"if(result_value > high_{percent}, '{high_type}', NULL)",
            f"if(result_value < low_{percent}, '{low_type}', NULL)",
        ]
    cutoffs = materialize(
        compute_order_statistics(population, keys, "result_value", **rank_exprs)
    )
    key_template = ", ".join(f"{{{key}}}" for key in keys)
    return (
        null_safe_join(measurements, cutoffs, keys, "inner", dealt_by=key_template)
        .selectExpr(
            "result_id",
            f"explode(array({', '.join(flag_exprs)})) anomaly_type",
            "population",
        )
        .filter("anomaly_type IS NOT NULL")
    )


def flag_within_submissions(measurements: DataFrame) -> DataFrame:
    """Flag outliers within each submission, and within each submission and station."""
    submission_keys = ["sub_id", "char_id"]
    station_keys = [*submission_keys, "station_id"]
    values = materialize(
        measurements.filter("sub_id IS NOT NULL").select(
            "result_id", "result_value", *station_keys
        )
    )
    station_values = values.filter("station_id IS NOT NULL")
    flags = run_in_parallel(
        values.sparkSession,
        lambda: _flag_extremes(values, values, submission_keys, SUBMISSION_FLAGS),
        lambda: _flag_extremes(
            station_values, station_values, station_keys, STATION_FLAGS
        ),
    )
    return union_all(flags)


def flag_against_ambient(to_screen: DataFrame, measurements: DataFrame) -> DataFrame:
    """Flag outliers relative to the finalized, usable measurements."""
    ambient = measurements.filter(is_finalized_and_usable())
    return _flag_extremes(to_screen, ambient, ["char_id"], AMBIENT_FLAGS)


def estimate_ambient_cutoffs(
    measurements: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Return approximate ambient percentiles, using one sketch per characteristic."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    percentiles = aggregate(
        measurements.filter(is_finalized_and_usable()),
        ["char_id"],
        n_values="count(*)",
        cutoff=f"percentile_approx(result_value, array({fractions}), {_PERCENTILE_ACCURACY})",
    ).withColumn("pct", lit(list(percents)))
    exploded = percentiles.selectExpr(
        "char_id", "n_values", "inline(arrays_zip(pct, cutoff))"
    )
    return exploded.select("char_id", "pct", "n_values", "cutoff")


def _build_limit_checks() -> dict[str, Column]:
    """Map each limit flag type to the condition that triggers it."""
    return {
        "BelowLOQ": is_below("loq"),
        "OutOfRange": is_below("range_low"),
        "OverUpRange": is_above("range_high"),
        "ViolatesWQStandard": is_outside("standard"),
        "ViolatesLessProtectiveWQStandard": is_outside("lenient"),
    }


def join_limits(results: DataFrame, limits: DataFrame) -> DataFrame:
    """Inner join results that have a finite value to the limits for their characteristic."""
    return results.filter(is_finite()).join(limits, "char_id")


def flag_against_limits(results_with_limits: DataFrame) -> DataFrame:
    """Return the limit flags triggered by the output of `join_limits`."""
    flags = array(
        *(
            when(condition, anomaly_type)
            for anomaly_type, condition in _build_limit_checks().items()
        )
    )
    return results_with_limits.select(
        "result_id", explode(flags).alias("anomaly_type")
    ).filter("anomaly_type IS NOT NULL")


def audit_limit_flags(
    results_with_limits: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return limit flags that are expected but missing, or stored but not expected."""
    checks = _build_limit_checks()
    stored_flags = aggregate(
        anomalies.filter(col("anomaly_type").isin(*checks)),
        ["result_id"],
        **{name: f"any(anomaly_type = '{name}')" for name in checks},
    )
    comparisons = (
        struct(
            lit(name).alias("anomaly_type"),
            condition.alias("due"),
            col(name).alias("stored"),
        )
        for name, condition in checks.items()
    )
    return (
        results_with_limits.join(stored_flags, "result_id", "left")
        .select("result_id", "char_id", "result_value", inline(array(*comparisons)))
        .filter("due != (stored IS TRUE)")
        .selectExpr(
            "result_id",
            "anomaly_type",
            "if(due, 'missing', 'unfounded') AS finding",
            "char_id",
            "result_value",
        )
    )


def estimate_flagged_results(anomalies: DataFrame) -> DataFrame:
    """Count flags and estimate distinct flagged results by type and year, with subtotals.

    `grain` identifies the aggregation level. HLL sketches are built once at the finest grain and
    merged for the subtotals.
    """
    keys = ["anomaly_type", "flag_year"]
    sketches = aggregate(
        with_sql_columns(anomalies.dropna(), flag_year="year(flagged_at)"),
        keys,
        n="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(result_id), {_HLL_PRECISION_BITS})",
    )
    return (
        sketches.cube(*keys)
        .agg(
            expr(
                "array('type_year', 'type', 'year', 'all')[int(grouping_id())] AS grain"
            ),
            expr("sum(n) AS n_flags"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_results"),
        )
        .select("grain", *keys, "n_flags", "approx_results")
    )
