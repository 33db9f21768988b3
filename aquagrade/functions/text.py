"""String expressions for composite keys, date and CSV parsing, and number formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Placeholder for null in keys and files.
NULL_TEXT = "NA"

_MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_FIFTEEN_DIGITS = "0.00000000000000E0"

# A CSV field is either fully quoted with inner quotes doubled, or has no quotes or commas. The
# quantifiers are possessive, so records of any length match in linear time and constant stack.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'


def composite_key(*columns: str) -> Column:
    """Concatenate columns with hyphens, using NA for null.

    Different inputs that produce the same string are treated as the same key.
    """
    parts = ", ".join(f"coalesce({column}, '{NULL_TEXT}')" for column in columns)
    return expr(f"concat_ws('-', {parts})")


def parse_start_time(column: str) -> Column:
    """Parse a leading month/day/year date as a midnight timestamp; null if the date is invalid."""
    month, day, year = (
        f"try_cast(regexp_extract({column}, '{_MONTH_DAY_YEAR}', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return expr(f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)")


def csv_fields(column: str) -> Column:
    """Split a CSV record into raw fields. The last element is empty if the record is malformed.

    Each field keeps its quotes and trailing comma, which `csv_value` strips.
    """
    field_pattern = lit(rf"\G(?:({_CSV_FIELD},)|(?s:.+))")
    return regexp_extract_all(concat(column, lit(",")), field_pattern, 1)


def csv_value(field: str, null_text: str) -> str:
    """Build SQL to decode a `csv_fields` element. Unquoted empty or `null_text` fields are null."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 3), '""', '"')"""
    return f"""
        CASE WHEN startswith({field}, '"') THEN {unescaped}
             WHEN {field} NOT IN (',', string(X'{null_text.encode().hex()}2C'))
                 THEN substring_index({field}, ',', 1) END"""


def plain_decimal(column: str) -> Column:
    """Format a double without scientific notation, keeping enough digits to round-trip."""
    as_string = f"CAST({column} AS STRING)"
    return expr(f"""
        CASE WHEN contains({as_string}, 'E') THEN {_expand_scientific_notation(column, as_string)}
             WHEN endswith({as_string}, '.0') THEN substring_index({as_string}, '.', 1)
             ELSE replace({as_string}, 'Infinity', 'Inf') END""")


def rounded_decimal(column: str) -> Column:
    """Format a double to 15 significant digits without scientific notation; null for NaN."""
    # format_number rounds the exact binary value, except for large integers stored as doubles.
    as_bigint = f"try_cast({column} AS BIGINT)"
    scientific = f"""
        if(abs({column}) < 9.223372036854775E18 AND {as_bigint} = {column},
           format_number({as_bigint}, '{_FIFTEEN_DIGITS}'),
           format_number({column}, '{_FIFTEEN_DIGITS}'))"""
    as_string = f"CAST({column} AS STRING)"
    return expr(f"""
        CASE WHEN isnan({column}) THEN NULL
             WHEN {column} = 0 THEN '0'
             WHEN abs({column}) < {sys.float_info.min}D THEN {_rounded_subnormal(column)}
             WHEN contains({as_string}, 'E') OR length({as_string}) > 16
                 THEN {_expand_scientific_notation(column, scientific)}
             WHEN endswith({as_string}, '.0') THEN substring_index({as_string}, '.', 1)
             ELSE replace({as_string}, 'Infinity', 'Inf') END""")


def _rounded_subnormal(column: str) -> str:
    """Build SQL to format subnormal doubles, which the JVM prints with too few digits.

    Each is an integer multiple of 2^-1074, which has the same digits as 5^1074. The first 42 digits
    are multiplied in two halves to stay within the maximum decimal precision.
    """
    significand = f"bigint(abs({column}) * {2.0**537}D * {2.0**537}D)::DECIMAL(16)"
    digits = str(5**1074)
    product = f"{significand} * {digits[:21]}BD + {significand} * {digits[21:42]}BD DIV {10**21}BD"
    scientific = f"format_number({product}, '{_FIFTEEN_DIGITS}')"
    leading_zeros = (
        f"{1074 - len(digits) + 20} - int(substring_index({scientific}, 'E', -1))"
    )
    rounded = (
        f"trim(TRAILING '0' FROM replace(substring_index({scientific}, 'E', 1), '.'))"
    )
    return f"if({column} < 0, '-0.', '0.') || repeat('0', {leading_zeros}) || {rounded}"


def _expand_scientific_notation(column: str, scientific: str) -> str:
    """Build SQL to expand `scientific`, the non-zero `column` in 1.2E-7 form, to plain notation."""
    digits = f"trim(TRAILING '0' FROM translate(substring_index({scientific}, 'E', 1), '-.', ''))"
    point_pos = f"(CAST(substring_index({scientific}, 'E', -1) AS INT) + 1)"
    return f"""
        if({column} < 0, '-', '') ||
        CASE WHEN {point_pos} <= 0 THEN '0.' || repeat('0', -{point_pos}) || {digits}
             WHEN {point_pos} >= length({digits}) THEN rpad({digits}, {point_pos}, '0')
             ELSE overlay({digits} PLACING '.' FROM {point_pos} + 1 FOR 0) END"""


def import_header(schema: StructType) -> str:
    """Return the CSV header line for `import_record`."""
    return ",".join(f'"{name}"' for name in schema.names)


def import_record(schema: StructType) -> Column:
    """Serialize a row as CSV for the review database, quoting only non-null strings."""
    fields = (coalesce(_import_field(field), lit(NULL_TEXT)) for field in schema)
    return concat_ws(",", *fields)


def _import_field(field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return expr(f"""'"' || replace({field.name}, '"', '""') || '"'""")
        case DoubleType():
            return rounded_decimal(field.name)
        case TimestampNTZType():
            return expr(f"substring_index(CAST({field.name} AS STRING), '.', 1)")
        case _:
            return expr(f"CAST({field.name} AS STRING)")
