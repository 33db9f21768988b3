"""Station baselines: outlier-trimmed statistics and yearly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.session import get_skew_threshold_rows
from aquagrade.sources.scratch import materialize

SERIES_KEYS = ("station_id", "char_id")

# Slightly above 3, so a value at exactly three standard deviations is kept despite rounding errors.
MAX_DEVIATIONS = 3.000001
MIN_MONTHS = 4
DAYS_PER_YEAR = 365.25

# Maps a lower bound on a series' maximum absolute value to the scale factor used to fit it.
_SCALE_FACTORS = {1e100: 2.0**-600, 1e-100: 1.0, 0.0: 2.0**600}

_MAX_BROADCAST_SERIES = 100_000


def _min_max_scale_sql(value: str, low: str, high: str) -> str:
    """Return SQL that scales low..high to 0..1, so sums of squares cannot overflow or underflow."""
    return f"coalesce(try_divide({value} / 2 - {low} / 2, {high} / 2 - {low} / 2), 0)"


def _is_inlier_sql(scaled: str, mean: str, variance: str) -> str:
    return f"abs({scaled} - {mean}) <= {MAX_DEVIATIONS}D * sqrt({variance})"


def trim_outliers(measurements: DataFrame) -> DataFrame:
    """Sigma-clip each series until no outliers remain, and summarize the remaining values.

    A series within the skew threshold is collected into an array and fully trimmed in one row.
    Longer series are never collected: each iteration over them is a distributed aggregation.
    """
    values = materialize(measurements.selectExpr(*SERIES_KEYS, "result_value AS value"))
    series_stats = aggregate(
        values,
        SERIES_KEYS,
        n_values="count(*)",
        low_value="min(value)",
        high_value="max(value)",
    )
    long_series = materialize(
        series_stats.filter(
            f"n_values > {get_skew_threshold_rows(values.sparkSession)}"
        )
    )
    n_long = long_series.count()
    if n_long == 0:
        return _trim_with_arrays(values)
    trimmed_short = _trim_with_arrays(
        null_safe_join(values, long_series, SERIES_KEYS, "left_anti")
    )
    long_values = null_safe_join(values, long_series, SERIES_KEYS, "left_semi")
    return trimmed_short.unionByName(
        _trim_iteratively(long_values, long_series, n_long)
    )


def _trim_with_arrays(values: DataFrame) -> DataFrame:
    scaled = _min_max_scale_sql("x", "state.kept[0]", "element_at(state.kept, -1)")
    is_inlier = _is_inlier_sql(
        scaled, "sums.first", "sums.second - sums.first * sums.first"
    )
    # Transforming a one-element array binds the result of an iteration to a variable.
    trim_step_sql = f"""
        transform(
            array(aggregate(
                transform(state.kept, x -> {scaled}),
                struct(0D AS first, 0D AS second),
                (sums, u) -> struct(sums.first + u / size(state.kept) AS first,
                                    sums.second + u * u / size(state.kept) AS second),
                sums -> filter(state.kept, x -> {is_inlier}))),
            kept -> struct(kept AS kept, state.passes + 1 AS passes,
                           size(kept) = size(state.kept) AS done))[0]"""
    trimmed = with_sql_columns(
        aggregate(values, SERIES_KEYS, sorted="sort_array(collect_list(value))"),
        last=f"""
            aggregate(sorted, struct(sorted AS kept, 0 AS passes, false AS done),
                      (state, unused) -> if(state.done, state, {trim_step_sql}))""",
    )
    return trimmed.selectExpr(
        *SERIES_KEYS,
        "bigint(size(sorted)) AS n_values",
        "bigint(size(last.kept)) AS n_kept",
        "last.passes - 1 AS n_rounds",
        "last.kept[0] AS low_value",
        "element_at(last.kept, -1) AS high_value",
        "aggregate(last.kept, 0D, (mean, x) -> mean + x / size(last.kept)) AS mean_value",
    )


def _trim_iteratively(values: DataFrame, series: DataFrame, n_series: int) -> DataFrame:
    """Trim long series with distributed aggregations.

    Trimming only narrows a series' range, so the range is enough to identify the remaining values.
    """
    value_counts = materialize(aggregate(values, [*SERIES_KEYS, "value"], n="count(*)"))

    def get_values_in_range(ranges: DataFrame) -> DataFrame:
        if n_series <= _MAX_BROADCAST_SERIES:
            ranges = broadcast(ranges)
        in_range = "value BETWEEN low_value AND high_value"
        return null_safe_join(
            value_counts, ranges, SERIES_KEYS, "inner", where=in_range
        )

    scaled = _min_max_scale_sql("value", "low_value", "high_value")
    state = with_sql_columns(
        series, n_kept="n_values", n_rounds="0", mean_value="0D", done="false"
    )
    while not (active := state.filter("NOT done")).isEmpty():
        moments = aggregate(
            get_values_in_range(active),
            active.columns,
            first=f"sum(n * {scaled}) / n_kept",
            second=f"sum(n * pow({scaled}, 2)) / n_kept",
        )
        inliers = get_values_in_range(moments).filter(
            _is_inlier_sql(scaled, "first", "second - first * first")
        )
        updated = aggregate(
            inliers.withColumnsRenamed({"n_kept": "n_before", "n_rounds": "drops"}),
            [*SERIES_KEYS, "n_values", "n_before", "drops"],
            n_kept="sum(n)",
            n_rounds="drops + int(sum(n) < n_before)",
            low_value="min(value)",
            high_value="max(value)",
            mean_value="sum(value * (n / n_before))",
            done="sum(n) = n_before",
        )
        state = materialize(
            state.filter("done").unionByName(updated.drop("n_before", "drops"))
        )
    return state.drop("done")


def fit_yearly_cycle(measurements: DataFrame) -> DataFrame:
    """Fit an intercept, cosine and sine term to each series that covers at least MIN_MONTHS months.

    The least-squares solution is computed in closed form from means and covariances in a single
    aggregation. These are computed at each of the _SCALE_FACTORS, so every series has a scale at
    which its squares neither overflow nor underflow.
    """
    angle = f"2 * pi() * dayofyear(start_time) / {DAYS_PER_YEAR}D"

    def scaled_moments_sql(scale: float) -> str:
        y = f"result_value * {scale}D"
        covariances = f"covar_pop(c, {y}) cy, covar_pop(s, {y}) sy, var_pop({y}) yy"
        return f"struct({scale}D scale, avg({y}) mean_y, {covariances})"

    when_clauses = " ".join(
        f"WHEN max(abs(result_value)) >= {min_magnitude}D THEN {scaled_moments_sql(scale)}"
        for min_magnitude, scale in _SCALE_FACTORS.items()
    )
    moments = aggregate(
        with_sql_columns(measurements, c=f"cos({angle})", s=f"sin({angle})"),
        SERIES_KEYS,
        n_values="count(*)",
        n_months="bit_count(bit_or(shiftleft(1, month(start_time))))",
        **{f"mean_{x}": f"avg({x})" for x in "cs"},
        **{a + b: f"covar_pop({a}, {b})" for a, b in ("cc", "cs", "ss")},
        scaled=f"CASE {when_clauses} END",
    )
    moments = moments.filter(f"n_months >= {MIN_MONTHS}").select("*", "scaled.*")
    # Because of leap years, four months can map to just two distinct days of the year. The system
    # is then singular, so use the minimum-norm solution (the smallest amplitude).
    determinant = "(cc * ss - cs * cs)"
    is_full_rank = f"{determinant} > 1E-13 * pow(cc + ss, 2)"
    coefficients = with_sql_columns(
        moments,
        cos_term=f"if({is_full_rank}, (cy * ss - sy * cs) / {determinant}, cy / (cc + ss))",
        sin_term=f"if({is_full_rank}, (sy * cc - cy * cs) / {determinant}, sy / (cc + ss))",
    )
    return coefficients.selectExpr(
        *SERIES_KEYS,
        "n_values",
        "(mean_y - cos_term * mean_c - sin_term * mean_s) / scale AS base_level",
        "cos_term / scale AS cos_term",
        "sin_term / scale AS sin_term",
        "sqrt(greatest(yy - cos_term * cy - sin_term * sy, 0)) / scale AS rmse",
    )
