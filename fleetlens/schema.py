"""Explicit schemas for messages, reports, input tables and task results. Schema inference is never used."""

from collections.abc import Mapping

# Position report fields, in order, with their data types in the feed.
REPORT_TYPES = {
    "id": "string",
    "vtype": "int",
    "ltype": "int",
    "lat": "double",
    "lng": "double",
    "bearing": "double",
    "lineid": "int",
    "linename": "string",
    "routeid": "int",
    "course": "string",
    "lf": "string",
    "delay": "double",
    "laststopid": "int",
    "finalstopid": "int",
    "isinactive": "string",
    "lastupdate": "bigint",
    "globalid": "string",
}
REPORT_FIELDS = tuple(REPORT_TYPES)

# Report fields nested under "geometry" in a message. All others are nested under "attributes".
GEOMETRY_KEYS = {"lat": "y", "lng": "x"}

# Stored reports widen these IDs to bigint to match the stop and route reference tables.
STORED_REPORT_TYPES = REPORT_TYPES | dict.fromkeys(
    ("lineid", "routeid", "laststopid", "finalstopid"), "bigint"
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def report_schema(*fields: str) -> str:
    """Build a DDL schema string for the given report fields."""
    return to_ddl({field: REPORT_TYPES[field] for field in fields})


REPORT_SCHEMA = to_ddl(REPORT_TYPES)
STORED_REPORT_SCHEMA = to_ddl(STORED_REPORT_TYPES)

_GEOMETRY_SCHEMA = to_ddl(
    {key: REPORT_TYPES[field] for field, key in GEOMETRY_KEYS.items()}
)
_ATTRIBUTES_SCHEMA = to_ddl(
    {
        field: dtype
        for field, dtype in REPORT_TYPES.items()
        if field not in GEOMETRY_KEYS
    }
)
WIRE_SCHEMA = (
    f"geometry struct<{_GEOMETRY_SCHEMA}>, attributes struct<{_ATTRIBUTES_SCHEMA}>"
)

TABLE_SCHEMAS = {
    "feed_messages": "file_name string, received_at timestamp_ntz, message string",
    "position_reports": f"{STORED_REPORT_SCHEMA}, received_at timestamp_ntz",
    "stops": "stopid bigint, stop_name string, lat double, lng double",
    "route_stops": "routeid bigint, stop_seq int, stopid bigint, lineid bigint",
    "watch_areas": "area_id bigint, area_name string, lat_min double, lat_max double, lng_min double, lng_max double",
}

DELAY_CHANGE_SCHEMA = "id string, improvement double, previous_delay double, current_delay double, lastupdate bigint"
RANKED_IMPROVEMENT_SCHEMA = f"window_start bigint, rank bigint, {DELAY_CHANGE_SCHEMA}"
DELAY_RANGE_SCHEMA = "min_delay double, max_delay double, elements_len bigint"
GAP_RANGE_SCHEMA = (
    "datetime_from bigint, datetime_to bigint, min_interval bigint, max_interval bigint"
)
GAP_EXTREMES_SCHEMA = f"id string, span_start bigint, {GAP_RANGE_SCHEMA}"
