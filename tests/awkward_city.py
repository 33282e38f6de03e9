"""A synthetic city dataset that consists mostly of edge cases.

Gaps fall exactly on, and one millisecond past, every threshold in the library. Tracks span hour
boundaries, midnight, a DST transition and the Unix epoch. Vehicles share timestamps, and every
field is sometimes null. Malformed messages are intentional.
"""

import random

from fleetlens.schema import REPORT_FIELDS
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    make_timestamp,
    make_message,
    make_report,
)

# 2025-03-09 00:00 UTC. On this date, 02:00 does not exist in New York because of the DST transition.
MIDNIGHT = 1_741_478_400_000

_THRESHOLDS = [MINUTE * minutes for minutes in (1, 3, 5, 6, 9, 10, 15, 30, 60)]
_VEHICLES = ["1", "10", "2", "a", "A", "a ", "Ž1", "", "hire-12345"]
_ROUTES = {
    11: [1, 2, 3, 4, 5, 6],
    12: [6, 5, 4, 3, 2, 1],
    21: [3, 7, None, 8, 99, 9, 3],
    31: [10, 11],
    41: [12],
}
_EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (91.0, 181.0),
    (42.5, -36.2),
    (89.9999, 10.0),
    (-12.0, 179.9999),
    (0.0, 5.0),
    (300.0, 0.5),
]


def _stop_position(stop: int) -> tuple[float, float]:
    return round(41.68 + 0.002 * (stop % 7), 5), round(-36.23 + 0.002 * (stop % 5), 5)


def _generate_duty_reports(
    rng: random.Random, vehicle_id: str, time_ms: int
) -> list[dict]:
    rows = []
    route = rng.choice(list(_ROUTES))
    stop_index = 0
    delay = 3.5
    for _ in range(rng.choice([1, 9, 10, 40, 90])):
        if rng.random() < 0.12:
            time_ms += rng.choice(_THRESHOLDS) + rng.choice([0, 0, 1])
        else:
            time_ms += rng.choice(
                [
                    1,
                    5 * SECOND,
                    10 * SECOND,
                    10 * SECOND,
                    10_005,
                    20 * SECOND - time_ms % (10 * SECOND),
                ]
            )
        stop_index += rng.choice([0, 0, 0, 1, 1, 3])
        if stop_index >= len(_ROUTES[route]):
            route, stop_index = rng.choice(list(_ROUTES)), 0
        delay = rng.choice(
            [delay, delay, delay, delay, -1.5, 0.0, 0.5, 3.0, 3.5, 4.0, 6.25, 1440.0]
        )
        stop = _ROUTES[route][stop_index]
        lat, lng = _stop_position(stop or 0)
        lat = round(lat + rng.choice([0, 0, 0.00045, 0.0008, 0.0011]), 5)
        lat, lng = (
            rng.choice(_EDGE_CASE_POSITIONS) if rng.random() < 0.06 else (lat, lng)
        )
        rows.append(
            make_report(
                vehicle_id,
                time_ms,
                vtype=rng.choice([2, 2, 2, 3]),
                lat=lat,
                lng=lng,
                lineid=route // 10,
                linename=rng.choice(["7", "7", "7", "", "  ", 'N8 → "depot"']),
                routeid=route if rng.random() < 0.97 else 0,
                delay=delay,
                laststopid=stop,
                finalstopid=_ROUTES[route][-1],
                isinactive=rng.choice(
                    ["false"] * 20 + ["FALSE", "true", "True", " true", "1", ""]
                ),
            )
        )
    return rows


def _generate_reports(rng: random.Random) -> list[dict]:
    starts = [
        -3 * MINUTE,
        MIDNIGHT - 5 * MINUTE,
        MIDNIGHT + 2 * HOUR - MINUTE,
        MIDNIGHT + DAY - 2 * MINUTE,
    ]
    reports = [
        row
        for vehicle_id in _VEHICLES
        for start in starts
        for row in _generate_duty_reports(rng, vehicle_id, start)
    ]
    corrections = [
        {},
        {},
        {"delay": 0.0},
        {"delay": 9.0},
        {"globalid": "{F}"},
        {"lat": 41.7},
        {"isinactive": "true"},
    ]
    reports += [
        row | rng.choice(corrections)
        for row in rng.choices(reports, k=len(reports) // 6)
    ]
    reports += [
        reports[-1] | {"delay": float(rng.randrange(4)), "globalid": f"{{{n % 7}}}"}
        for n in range(30)
    ]
    rows = []
    for index, row in enumerate(reports):
        latency = rng.choice(
            [
                -SECOND,
                0,
                SECOND,
                SECOND,
                SECOND,
                20 * SECOND,
                20 * SECOND + 1,
                4 * MINUTE,
                DAY,
            ]
        )
        sent_ms = (
            row["lastupdate"]
            if row["lastupdate"] > DAY
            else MIDNIGHT + row["lastupdate"]
        )
        nulls = {field: None for field in REPORT_FIELDS if rng.random() < 0.02}
        rows.append(
            row
            | nulls
            | {"received_at": make_timestamp(sent_ms + latency, index % 1000)}
        )
    rows = list({row["received_at"]: row for row in rows}.values())
    rows += rng.choices(rows, k=40) + [rows[0]] * 25
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, reports: list[dict]) -> list[dict]:
    payloads = [make_message(row) for row in reports]
    payloads += [
        "",
        "  ",
        "no fix",
        "[]",
        "7",
        "null",
        "{}",
        '{"keepalive": 1}',
        payloads[0][:50],
        f"[{payloads[1]}]",
    ]
    payloads += [payloads[2] + " and more", '{"geometry": "no fix"}']
    payloads += ['{"geometry": null, "attributes": {"isinactive": true}}']
    payloads += [
        make_message(reports[3] | invalid)
        for invalid in ({"vtype": "2"}, {"lineid": 1.5}, {"routeid": 2**31}, {"id": 7})
    ]
    rng.shuffle(payloads)
    timestamps = [
        make_timestamp(MIDNIGHT + 2 * HOUR + 60 * SECOND * index, index % 2)
        for index in range(len(payloads))
    ]
    return [
        {
            "file_name": f"{timestamp:%Y%m%d%H%M%S%f}.json",
            "received_at": timestamp,
            "message": payload,
        }
        for timestamp, payload in zip(timestamps, payloads)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    positions = {stop: _stop_position(stop) for stop in range(1, 13)}
    positions |= {
        5: (None, None),
        20: positions[2],
        21: (0.0, 0.0),
        22: (89.9999, -170.0),
        23: (-12.0, -179.9999),
    }
    bounding_boxes = [
        (41.68, 41.684, -36.23, -36.226),
        (41.684, 41.69, -36.23, -36.226),
        (41.684, 41.69, -36.23, -36.226),
        (41.686, 41.686, -37.0, -36.0),
        (41.0, 43.0, -40.0, -30.0),
        (-90.0, 90.0, -180.0, 180.0),
        (90.5, 1e9, -1e9, 1e9),
        (41.7, 41.6, -37.0, -36.0),
        (None, 42.0, -37.0, -36.0),
    ]
    return {
        "position_reports": reports,
        "feed_messages": _generate_messages(rng, reports),
        "stops": [
            {
                "stopid": stop,
                "stop_name": None if stop == 1 else f"Stop {stop} ",
                "lat": lat,
                "lng": lng,
            }
            for stop, (lat, lng) in positions.items()
            if stop != 11
        ],
        "route_stops": [
            {
                "routeid": route,
                "stop_seq": 10 * stop_index + 1,
                "stopid": stop,
                "lineid": route // 10,
            }
            for route, stops in _ROUTES.items()
            for stop_index, stop in enumerate(stops)
        ],
        "watch_areas": [
            {"area_id": area, "area_name": f"Area {area}" if area else None}
            | dict(zip(("lat_min", "lat_max", "lng_min", "lng_max"), box))
            for area, box in enumerate(bounding_boxes)
        ],
    }
