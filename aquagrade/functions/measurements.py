"""Predicates on measured values. They guard against Spark ordering NaN above every number."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from aquagrade.rules import SETTLED_STATUS, USABLE_GRADES


def is_finite(value: str = "result_value") -> Column:
    """Check whether a value is neither NaN nor infinite; null if the value is null."""
    return expr(f"abs({value}) < double('Infinity')")


def is_below(limit: str, value: str = "result_value") -> Column:
    """Check whether a finite value is strictly below a limit; false if the limit is null or NaN."""
    return expr(f"({value} < {limit} AND NOT isnan({limit})) IS TRUE")


def is_above(limit: str, value: str = "result_value") -> Column:
    """Check whether a finite value is strictly above a limit; false if the limit is null or NaN."""
    return expr(f"({value} > {limit}) IS TRUE")


def is_outside(prefix: str) -> Column:
    """Check whether result_value is below column `<prefix>_low` or above `<prefix>_high`."""
    return is_below(f"{prefix}_low") | is_above(f"{prefix}_high")


def is_finalized_and_usable() -> Column:
    """Check whether a result is finalized with a usable grade."""
    return (col("rslt_status") == SETTLED_STATUS) & col("agency_dql").isin(
        *USABLE_GRADES
    )
