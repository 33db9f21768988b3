"""Declared schemas of the input tables and of the review table."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aquagrade.rules import ANOMALY_COUNTS

_TEXT = StringType()
_NUMBER = DoubleType()
_INTEGER = LongType()
_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "results": _build_schema(
        result_id=_TEXT,
        activity_id=_TEXT,
        char_id=_TEXT,
        result_value=_NUMBER,
        rslt_qual=_TEXT,
        unit=_TEXT,
        method_code=_TEXT,
        method_speciation=_TEXT,
        rslt_type=_TEXT,
        analytical_lab=_TEXT,
        analytical_start_time=_TIME,
        analytical_start_zone=_TEXT,
        analytical_end_time=_TIME,
        analytical_end_zone=_TEXT,
        lab_comment_code=_TEXT,
        loq=_NUMBER,
        loq_unit=_TEXT,
        qc_orig_acc=_TEXT,
        qc_orig_prec=_TEXT,
        qc_orig_dql=_TEXT,
        acc_grade=_TEXT,
        prec_grade=_TEXT,
        bias_value=_NUMBER,
        precision_value=_NUMBER,
        agency_dql=_TEXT,
        statistical_basis=_TEXT,
        rslt_time_basis=_TEXT,
        storet_qual=_TEXT,
        rslt_status=_TEXT,
        org_comment=_TEXT,
        agency_comment=_TEXT,
    ),
    "activities": _build_schema(
        activity_id=_TEXT,
        sub_id=_TEXT,
        activity_type=_TEXT,
        start_time=_TIME,
        station_id=_INTEGER,
        loaded_at=_TIME,
    ),
    "memberships": _build_schema(
        activity_id=_TEXT, group_id=_TEXT, member_comment=_TEXT
    ),
    "anomalies": _build_schema(result_id=_TEXT, anomaly_type=_TEXT, flagged_at=_TIME),
    "char_limits": _build_schema(
        char_id=_TEXT,
        char_name=_TEXT,
        unit=_TEXT,
        range_low=_NUMBER,
        range_high=_NUMBER,
        standard_low=_NUMBER,
        standard_high=_NUMBER,
        lenient_low=_NUMBER,
        lenient_high=_NUMBER,
        precision_kind=_TEXT,
        limit_a=_NUMBER,
        limit_b=_NUMBER,
    ),
    "result_changes": _build_schema(
        change_id=_INTEGER,
        change_op=_TEXT,
        changed_at=_TIME,
        result_id=_TEXT,
        activity_id=_TEXT,
        char_id=_TEXT,
        result_value=_NUMBER,
        rslt_qual=_TEXT,
        storet_qual=_TEXT,
        unit=_TEXT,
        qc_orig_dql=_TEXT,
        prec_grade=_TEXT,
        rslt_status=_TEXT,
    ),
    "review_returns": _build_schema(
        return_id=_INTEGER,
        result_id=_TEXT,
        reviewer_id=_INTEGER,
        decided_at=_TIME,
        reviewed_dql=_TEXT,
        dql_cmt=_TEXT,
    ),
    "activity_uploads": _build_schema(
        line_id=_INTEGER, file_name=_TEXT, received_at=_TIME, raw_line=_TEXT
    ),
}

# An optional column that readers add to the activities: the sampling time as its original string.
START_TEXT_COLUMN = "start_text"

# The columns that grading requires from each of its four input tables.
GRADING_COLUMNS = {
    "results": ("result_id", "activity_id", "char_id", "prec_grade", "rslt_status"),
    "activities": ("activity_id", "sub_id", "activity_type", "start_time"),
    "memberships": ("activity_id", "group_id"),
    "anomalies": ("result_id", "anomaly_type"),
}

# Additional result columns that are passed through to the review table.
REVIEW_PASSTHROUGH_COLUMNS = (
    "result_value",
    "rslt_qual",
    "storet_qual",
    "unit",
    "qc_orig_dql",
)

REVIEW_SCHEMA = _build_schema(
    result_id=_TEXT,
    activity_id=_TEXT,
    char_id=_TEXT,
    start_time=_TIME,
    result_value=_NUMBER,
    rslt_qual=_TEXT,
    storet_qual=_TEXT,
    unit=_TEXT,
    qc_orig_dql=_TEXT,
    prec_grade=_TEXT,
    prelim_dql=_TEXT,
    final_dql=_TEXT,
    **dict.fromkeys(ANOMALY_COUNTS, _INTEGER),
    dql_cmt=_TEXT,
)


def get_declared_schema(table: str, columns: Sequence[str] | None = None) -> StructType:
    """Return the schema of an input table, projected to `columns` if given."""
    if columns is None:
        return TABLE_SCHEMAS[table]
    full_schema = StructType(
        [*TABLE_SCHEMAS[table], StructField(START_TEXT_COLUMN, _TEXT)]
    )
    return StructType([full_schema[name] for name in columns])


def require_columns(
    table: str, actual_schema: StructType, required_schema: StructType
) -> None:
    """Raise a SchemaError listing every required column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in required_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
