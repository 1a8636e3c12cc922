"""Helpers for building small test tables from Python rows."""

import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
FIRST_BATCH_ID = int(NOON.timestamp()) // 2
FIRST_CRAWL_DATE = date(2025, 3, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_file(data_dir: Path, table: str, rows: list[tuple]) -> str:
    """Append a Parquet file with a later mtime than the table's existing files and return the table path."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        file_path,
    )
    os.utime(file_path, (NOON.timestamp() + file_index,) * 2)
    return str(table_dir)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as two files, reordering the rows so that results cannot depend on input order."""
    for table, rows in tables.items():
        add_file(data_dir, table, rows[1::2][::-1])
        add_file(data_dir, table, rows[::2])
    return str(data_dir)


def add_line_ids(rows: list) -> list[tuple]:
    """Prepend a 1-based ``line_id`` to each row or scalar value."""
    return [
        (line_id, *(row if isinstance(row, tuple) else (row,)))
        for line_id, row in enumerate(rows, 1)
    ]


def make_video_row(
    video_id,
    uploader="ann",
    age=100,
    category="Songs",
    length=60,
    views=1000,
    links=(),
    week=0,
) -> tuple:
    """Build the ``(crawl_date, value)`` row for a video crawl line."""
    fields = [video_id, uploader, age, category, length, views, "4.5", 10, 2, *links]
    return FIRST_CRAWL_DATE + timedelta(weeks=week), "\t".join(map(str, fields))


def make_user_line(user_id, reputation, **attributes) -> str:
    xml_attributes = "".join(f' {name}="{value}"' for name, value in attributes.items())
    return f'  <row Id="{user_id}" Reputation="{reputation}"{xml_attributes} />'


def make_message(
    offset: int,
    arrival_seconds: float,
    value: str | None,
    shard: int = 0,
    delay: float | None = 0,
) -> tuple:
    """Build a message that arrives ``arrival_seconds`` after noon and ``delay`` seconds after it was sent."""
    arrived_at = NOON + timedelta(seconds=arrival_seconds)
    return (
        shard,
        offset,
        arrived_at,
        None if delay is None else arrived_at - timedelta(seconds=delay),
        value,
    )
