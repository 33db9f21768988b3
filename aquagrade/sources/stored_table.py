"""A keyed, merge-on-read Parquet table that supports upserts and deletes without full rewrites."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField, StructType

from aquagrade.operators.relational import (
    with_sql_columns,
    compute_delta,
    prefiltered_anti_join,
    null_safe_join,
    prefiltered_semi_join,
    keep_matching,
    get_latest_per_key,
    union_all,
)
from aquagrade.session import get_bucket_bytes
from aquagrade.sources.buckets import BucketedFolder, write_bucketed
from aquagrade.sources.scratch import materialize
from aquagrade.sources.versions import Version, VersionedFolder

MAX_DELTAS = 12
MAX_DELTA_SHARE = 0.25


class StoredTable:
    """A table stored as a base version plus later deltas. All writes are atomic and idempotent.

    A delta writes only the changed rows, which keeps micro-batches cheap against a large table.
    Once there are MAX_DELTAS deltas they are compacted into one, or into a new base version if
    their total size has reached MAX_DELTA_SHARE of the base.

    Args:
        lookups: The column lists used as lookup keys. Large versions, base or delta, are
            bucketed by each list, so that `matching` reads only the relevant buckets.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        keys: Sequence[str],
        lookups: Sequence[Sequence[str]] = (),
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self._lookups = lookups
        self._schema_by_path: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self.folder.current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        base, *deltas = (part.read() for part in self._parts())
        if not deltas:
            return base
        unchanged = prefiltered_anti_join(base, union_all(deltas), self.keys)
        upserted = self._latest_edits(deltas).filter("NOT _removed")
        return unchanged.unionByName(upserted.select(base.columns))

    def keys_edited_since(self, base_version: Version | None) -> DataFrame | None:
        """Return keys upserted or deleted since `base_version`; None if not the current base."""
        if self._versions()[0] != base_version:
            return None
        base_keys, *delta_keys = (
            part.read().select(self.keys) for part in self._parts()
        )
        return union_all([base_keys.limit(0), *delta_keys])

    def prepare_lookups(self) -> None:
        """Rewrite the table if any large version is not bucketed for its `lookups`."""
        for version, part in zip(self._versions(), self._parts(), strict=True):
            is_large = version.n_bytes > get_bucket_bytes(self.folder.spark)
            if is_large and not all(map(part.lookup_within, self._lookups)):
                self.replace(self.read())
                return

    def matching(self, lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows that match the materialized `lookup_df` on `columns`."""
        base, *deltas = self._parts()
        pruned_base = base.read_around(lookup_df, columns)
        delta_lookup_df, delta_columns = lookup_df, [
            name for name in columns if name in self.keys
        ]
        if any(
            part.lookup_within(self.keys) and not part.lookup_within(delta_columns)
            for part in deltas
        ):
            # An update may have moved a row out of the matching buckets, so look up deltas by key.
            candidates = [
                pruned_base,
                *(part.read_around(lookup_df, columns) for part in deltas),
            ]
            matched_keys = (
                keep_matching(df, lookup_df, columns).select(self.keys)
                for df in candidates
            )
            delta_lookup_df, delta_columns = (
                materialize(union_all(matched_keys)),
                self.keys,
            )
        merged = self._merge(
            pruned_base,
            *(part.read_around(delta_lookup_df, delta_columns) for part in deltas),
        )
        return keep_matching(merged, lookup_df, columns)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        path = self._publish(rows)
        stored = self.folder.spark.read.schema(rows.schema).parquet(path)
        self._schema_by_path = {path: stored.schema}
        return stored

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows` by key. They must contain at most one row per key."""
        if self.exists():
            self._add_delta(rows.withColumn("_removed", lit(False)))
        else:
            self.replace(rows)

    def replace_within(self, scope: DataFrame, rows: DataFrame) -> None:
        """Replace the part of the table that matches `scope` on all its columns with `rows`.

        Only the delta is written: inserted and updated rows, and tombstones for deleted keys.
        """
        if self.exists():
            self._add_delta(
                compute_delta(self.matching(scope, scope.columns), rows, self.keys)
            )
        else:
            self.replace(rows)

    def amend_to(self, rows: DataFrame, scope_keys: DataFrame | None = None) -> None:
        """Replace the contents of an existing table with `rows`, writing only the delta.

        If the materialized `scope_keys` are given, only rows with those keys are replaced.
        """
        existing = (
            self.read()
            if scope_keys is None
            else prefiltered_semi_join(self.read(), scope_keys, self.keys)
        )
        self._add_delta(compute_delta(existing, rows, self.keys))

    def _versions(self) -> list[Version]:
        if not (versions := self.folder.current()):
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions

    def _parts(self) -> list[BucketedFolder]:
        """Return the base version's folder followed by the delta folders."""
        spark, (base, *deltas) = self.folder.spark, self._versions()
        if base.path not in self._schema_by_path:
            stored_schema = spark.read.parquet(base.path).schema
            public_schema = StructType(
                [f for f in stored_schema if not f.name.startswith("_")]
            )
            self._schema_by_path = {base.path: public_schema}
        schema = self._schema_by_path[base.path]
        delta_schema = StructType([*schema, StructField("_removed", BooleanType())])
        delta_folders = (
            BucketedFolder(spark, delta.path, delta_schema) for delta in deltas
        )
        return [BucketedFolder(spark, base.path, schema), *delta_folders]

    def _merge(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        if not deltas:
            return base
        changes = self._latest_edits(deltas)
        unchanged = null_safe_join(
            base, changes.select(self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            changes.filter("NOT _removed").select(base.columns)
        )

    def _latest_edits(self, deltas: Sequence[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        numbered = (
            with_sql_columns(delta, _delta=str(i)) for i, delta in enumerate(deltas)
        )
        return get_latest_per_key(union_all(numbered), self.keys, ["_delta"]).drop(
            "_delta"
        )

    def _publish(self, rows: DataFrame, amends: int | None = None) -> str:
        return self.folder.publish(
            partial(write_bucketed, rows, self._lookups), amends=amends
        )

    def _add_delta(self, changes: DataFrame) -> None:
        self._publish(changes, amends=self._versions()[-1].number)
        base, *deltas = self._versions()
        if len(deltas) < MAX_DELTAS:
            return
        if sum(delta.n_bytes for delta in deltas) >= MAX_DELTA_SHARE * base.n_bytes:
            self.replace(self.read())
        else:
            compacted = self._latest_edits([part.read() for part in self._parts()[1:]])
            self._publish(compacted, amends=base.number)
