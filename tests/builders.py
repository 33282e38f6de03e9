"""Builders for small test inputs. All vehicles, stops and messages are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import REPORT_FIELDS, TABLE_SCHEMAS

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# 2024-12-12 21:46:40 UTC.
T0 = 1_734_040_000_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_REPORT_DEFAULTS = {
    "vtype": 3,
    "ltype": 3,
    "lat": 41.7,
    "lng": -36.2,
    "bearing": 90.0,
    "lineid": 7,
    "linename": "7",
    "routeid": 71,
    "course": "00701",
    "lf": "true",
    "delay": 1.0,
    "laststopid": 1,
    "finalstopid": 9,
    "isinactive": "false",
    "globalid": "{G}",
}


def make_timestamp(ms: int, micros: int = 0) -> datetime.datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(
        milliseconds=ms, microseconds=micros
    )


def make_report(vehicle_id: str | None, lastupdate: int | None, **fields) -> dict:
    """Build a report for an active bus, with ``fields`` overriding the defaults."""
    return {"id": vehicle_id, "lastupdate": lastupdate} | _REPORT_DEFAULTS | fields


def with_received_at(reports: Iterable[dict], first_ms: int = T0 + DAY) -> list[dict]:
    """Fill in missing ``received_at`` values with timestamps that increase in input order."""
    return [
        {"received_at": make_timestamp(first_ms + index)} | row
        for index, row in enumerate(reports)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of an input table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "position_reports"
) -> DataFrame:
    """Build a DataFrame with the declared schema of an input table."""
    rows = with_received_at(rows) if table_name == "position_reports" else rows
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_message(row: dict) -> str:
    """Serialize a report in the feed's JSON format."""
    attributes = {
        field: row[field] for field in REPORT_FIELDS if field not in ("lat", "lng")
    }
    geometry = {"x": row["lng"], "y": row["lat"], "spatialReference": {"wkid": 4326}}
    return json.dumps({"geometry": geometry, "attributes": attributes})


def write_message_file(folder: Path, messages: Iterable[dict | str]) -> None:
    """Atomically add a file of reports or raw lines to a message folder."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(folder.iterdir())):06d}.json"
    temp_path = folder / f".{file_name}"
    temp_path.write_text(
        "".join(
            (line if isinstance(line, str) else make_message(line)) + "\n"
            for line in messages
        )
    )
    temp_path.rename(folder / file_name)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, rows.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
