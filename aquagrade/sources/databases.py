"""Partitioned JDBC reads, with one task per key range."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aquagrade.session import MAX_SPLITS

# Text that is safe to use unescaped in a single-quoted literal in any SQL dialect.
_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:/+-]+", re.ASCII)


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source with predicate pushdown and column pruning.

    Tables with more than `rows_per_slice` rows are range-partitioned by id. The database computes
    the bounds with NTILE, so partitions are balanced however the ids are distributed and follow
    the database's collation.

    `slices` overrides this per table with SQL predicates that must cover each row exactly once.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rows_per_slice: int = 1_000_000
    has_types = True

    def __post_init__(self) -> None:
        if self.rows_per_slice < 1:
            raise ValueError("rows_per_slice must be at least 1")

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        predicates = self.slices.get(name) or self._key_ranges(
            spark, name, schema.names[0]
        )
        return self._read(spark, name, predicates)

    def _read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=[*predicates] or None, properties=properties
        )

    def _key_ranges(self, spark: SparkSession, table: str, key: str) -> list[str]:
        key_matches = [
            col
            for col in self._read(spark, table).columns
            if col.lower() == key.lower()
        ]
        (n_rows,) = self._read(
            spark, f"(SELECT COUNT(*) AS n_rows FROM {table}) counted"
        ).first()
        n_partitions = min(math.ceil(n_rows / self.rows_per_slice), MAX_SPLITS)
        if n_partitions < 2 or not key_matches:
            return []
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        key = dialect.quoteIdentifier(key_matches[0])
        ntile_query = (
            f"SELECT {key} AS id, NTILE({n_partitions}) OVER (ORDER BY {key}) AS tile "
            f"FROM {table} WHERE {key} IS NOT NULL"
        )
        bounds_query = f"(SELECT tile, MIN(id) AS low FROM ({ntile_query}) tiles GROUP BY tile) bounds"
        _, *boundary_rows = sorted(
            self._read(spark, bounds_query).take(n_partitions)
        ) or [None]
        return build_range_predicates(key, [low for _, low in boundary_rows])


def build_range_predicates(key: str, bounds: Sequence[object]) -> list[str]:
    """Build SQL predicates that split `key` at the ascending `bounds` and cover each row once.

    Duplicate bounds and bounds that need escaping are skipped, which only merges adjacent ranges.
    """
    literals = [
        repr(bound)
        for bound in dict.fromkeys(bounds)
        if isinstance(bound, int | str) and _SAFE_LITERAL_PATTERN.fullmatch(str(bound))
    ]
    if not literals:
        return []
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {literals[-1]}",
    ]
