"""Test helpers for writing small input tables and reading job outputs."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from supplycast.sources import schemas

_ARROW_TYPES = {
    schemas.ID: pa.int64(),
    schemas.NUMBER: pa.float64(),
    schemas.TEXT: pa.string(),
    schemas.DATE: pa.date32(),
}

SCHEMAS = {
    schema.name: schema
    for schema in vars(schemas).values()
    if isinstance(schema, schemas.TableSchema)
}


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the table's export schema. Omitted columns are null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in SCHEMAS[table_name].exported_columns.items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_tables(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to the input directory and return the directory path."""
    for table_name, rows in tables.items():
        write_table(input_dir / f"{table_name}.parquet", table_name, rows)
    return str(input_dir)


def receipt(
    rm_id: int | None, arrival: str | None, weight: float | None, **extra_columns
) -> dict:
    """Build a receivals row. The arrival offset defaults to UTC and its time to midnight."""
    if arrival and len(arrival) in (10, 19):
        arrival = f"{arrival} 00:00:00"[:19] + " +00:00"
    return {
        "rm_id": rm_id,
        "date_arrival": arrival,
        "net_weight": weight,
        **extra_columns,
    }


def read_forecast_file(
    forecast_dir: Path, column: str = "predicted_weight"
) -> dict[int, float]:
    """Return forecast values keyed by ID, checking the header and that IDs are sorted and unique."""
    rows = []
    for part_file in sorted(forecast_dir.glob("part-*")):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["ID", column]
        rows += [(int(task_id), float(value)) for task_id, value in records]
    ids = [task_id for task_id, _ in rows]
    assert ids and ids == sorted(set(ids))
    return dict(rows)


def read_report(output_dir: Path) -> dict:
    """Read a job's JSON report."""
    return json.loads((output_dir / "report.json").read_text())
