"""Helpers for building small test input tables row by row."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aquagrade.schemas import TABLE_SCHEMAS


def make_date(day_offset: float) -> datetime:
    return datetime(2020, 5, 31) + timedelta(days=day_offset)


def add_parquet_file(base_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table; columns missing from a row are null."""
    path = Path(base_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / ".arriving")
    (path / ".arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


class TableBuilder:
    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}

    def add(self, table: str, **row: object) -> None:
        self.rows[table].append(row)

    def sample(
        self,
        char: str | None = "ec",
        kind: str | None = "FM",
        grade: str | None = None,
        *,
        groups: tuple[str | None, ...] = ("g",),
        sub: str | None = "s",
        time: datetime | None = make_date(1),
        value: float | None = 1.0,
        station: int | None = 1,
        status: str = "Preliminary",
        flags: tuple[str | None, ...] = (),
        name: str | None = None,
    ) -> str:
        """Add a result with its own activity and return its id. Generated ids are sequential."""
        id_suffix = f"{len(self.rows['results']):06d}"
        result_id = name or f"r{id_suffix}"
        activity_id = f"a{id_suffix}"
        self.add(
            "results",
            result_id=result_id,
            activity_id=activity_id,
            char_id=char,
            prec_grade=grade,
            result_value=value,
            rslt_status=status,
        )
        self.add(
            "activities",
            activity_id=activity_id,
            sub_id=sub,
            activity_type=kind,
            start_time=time,
            station_id=station,
        )
        for group in groups:
            self.add("memberships", activity_id=activity_id, group_id=group)
        for flag in flags:
            self.add("anomalies", result_id=result_id, anomaly_type=flag)
        return result_id

    def write(self, base_dir: Path) -> str:
        for table, rows in self.rows.items():
            add_parquet_file(base_dir, table, rows)
        return str(base_dir)
