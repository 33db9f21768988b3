"""External catalog tables for job outputs, with validation before a table's location is changed."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aquagrade.schemas import SchemaError

# The table property that marks a table as an output of this library.
OUTPUT_PROPERTY = "aquagrade.output"

# The DESCRIBE TABLE headings that indicate a partitioned or bucketed table.
_LAYOUT_HEADINGS = {"# Partition Information", "# Partitioning", "Num Buckets"}


def require_replaceable(spark: SparkSession, name: str, schema: StructType) -> None:
    """Raise a SchemaError unless `name` is unused or a plain Parquet output table with `schema`.

    Any other table either holds someone else's data or, after a location change, would keep
    reading its old files or find none.
    """
    if not spark.catalog.tableExists(name):
        return
    describe_rows = (
        spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]).toArrow().to_pylist()
    )
    metadata = {row["col_name"]: row["data_type"] for row in describe_rows}
    properties = (
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [name])
        .toArrow()["key"]
        .to_pylist()
    )
    expected_schema = schema.simpleString()
    checks = {
        f"has other columns than {expected_schema}": spark.table(
            name
        ).schema.simpleString()
        != expected_schema,
        "is a view or a managed table": metadata.get("Type") != "EXTERNAL",
        "is not stored as Parquet": metadata.get("Provider", "").lower() != "parquet",
        "is partitioned or bucketed": not _LAYOUT_HEADINGS.isdisjoint(metadata),
        f"lacks the property {OUTPUT_PROPERTY}": OUTPUT_PROPERTY not in properties,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise SchemaError(f"{name} is left as it is, because it {' and '.join(errors)}")


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Point table `name` at the Parquet files in the absolute `path`, creating it if needed.

    The name must have passed `require_replaceable`.
    """
    if spark.catalog.tableExists(name):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, path])
    else:
        properties_sql = f"TBLPROPERTIES ('{OUTPUT_PROPERTY}' = 'true')"
        spark.sql(
            f"CREATE TABLE IDENTIFIER(?) USING parquet LOCATION ? {properties_sql}",
            [name, path],
        )
    spark.catalog.refreshTable(name)
