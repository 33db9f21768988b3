"""The folder that a job writes its named outputs to."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aquagrade.rules import GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.catalog import register_external_table, require_replaceable
from aquagrade.sources.csv_files import write_csv
from aquagrade.sources.files import HadoopPath
from aquagrade.sources.scratch import PARQUET_CODEC, make_unique_path
from aquagrade.sources.stored_table import StoredTable
from aquagrade.sources.versions import VersionedFolder


class Target:
    """A job's output location. Defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else make_unique_path(spark, "output")

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def table(
        self, name: str, keys: Sequence[str], lookups: Sequence[Sequence[str]] = ()
    ) -> StoredTable:
        return StoredTable(self.folder(name), keys, lookups)

    def superseded(self) -> list[str]:
        """List all outputs' obsolete version folders, which can be expired once readers finish."""
        names = sorted(HadoopPath(self.spark, self.path).names())
        return [path for name in names for path in self.folder(name).superseded()]

    def publish_csv(self, name: str, df: DataFrame) -> str:
        """Replace the CSV output `name` and return the folder that holds its files."""
        return self.folder(name).publish(partial(write_csv, df))

    def publish_csvs(self, **dfs: DataFrame) -> dict[str, str]:
        """Replace several CSV outputs in parallel and return their folders by name."""
        writes = (partial(self.publish_csv, name, df) for name, df in dfs.items())
        return dict(zip(dfs, run_in_parallel(self.spark, *writes), strict=True))

    def publish_in_catalog(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the output `name`, register it as the catalog table `name`, and return the table.

        The table is switched atomically after all files are written. If the name refers to
        anything other than such an output, it is rejected before writing.
        """
        require_replaceable(self.spark, name, df.schema)
        path = self.folder(name).publish(
            partial(df.write.parquet, compression=PARQUET_CODEC)
        )
        register_external_table(
            self.spark, name, HadoopPath(self.spark, path).in_full()
        )
        return self.spark.table(name)

    def note(self, name: str, metadata: Mapping) -> None:
        """Replace the output `name` with a small JSON marker file containing `metadata`."""
        self.folder(name).publish(
            lambda path: self._note_in(path).create(json.dumps(metadata))
        )

    def has_note(self, name: str, metadata: Mapping) -> bool:
        """Return whether the output `name` is a marker containing exactly `metadata`."""
        contents = [
            self._note_in(version.path).read()
            for version in self.folder(name).current()
        ]
        return contents == [json.dumps(metadata)]

    def ensure(self, name: str, metadata: Mapping, build: Callable[[], object]) -> None:
        """Run `build` and record `metadata`, unless the marker `name` already matches it."""
        if not self.has_note(name, metadata):
            self.retract(name)
            build()
            self.note(name, metadata)

    def retract(self, name: str) -> None:
        """Invalidate the marker `name`, if any. Call this before changing the data it describes."""
        if self.folder(name).current() and not self.has_note(name, {}):
            self.note(name, {})

    def _note_in(self, folder: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{folder}/note.json")

    def insist_on_rules(self, output_name: str, rules: GradingRules) -> None:
        """Record the rules of an output that cannot be recomputed, and raise if they change."""
        marker_name = f"{output_name}_rules"
        if not self.folder(marker_name).current():
            self.note(marker_name, asdict(rules))
        elif not self.has_note(marker_name, asdict(rules)):
            raise ValueError(
                f"{output_name} was begun under the rules in {self.path}/{marker_name}; "
                "go on with those, or use a new target"
            )
