"""Tests for parsing, validating and archiving raw messages. All are synthetic, and some intentionally malformed."""

import datetime
import time

import pytest

from fleetlens.schema import REPORT_FIELDS
from fleetlens.sources import archive, feed
from fleetlens.streaming import runtime
from fleetlens.streaming.runtime import Until
from tests.builders import T0, make_df, make_message, make_report, values

VALID_MESSAGE = make_message(make_report("1", T0))

MALFORMED_MESSAGES = {
    "": "empty",
    " \t ": "empty",
    VALID_MESSAGE[:-1]: "not_object",
    VALID_MESSAGE + "}": "not_object",
    VALID_MESSAGE + VALID_MESSAGE: "not_object",
    f"{VALID_MESSAGE},{VALID_MESSAGE}": "not_object",
    VALID_MESSAGE + '],"length":1}': "not_object",
    f"[{VALID_MESSAGE}]": "not_object",
    "null": "not_object",
    "502 Bad Gateway": "not_object",
    "{'attributes': {}}": "not_object",
    '{"geometry": {"x": NaN}}': "not_object",
    '{"attributes": {"vtype": "2", "id": ': "not_object",
    '{"geometry": "no fix"}': "mistyped",
    '{"attributes": []}': "mistyped",
    '{"attributes": {"vtype": "2"}}': "mistyped",
    '{"attributes": {"vtype": true}}': "mistyped",
    '{"attributes": {"delay": ""}}': "mistyped",
    '{"attributes": {"delay": "NaN"}}': "mistyped",
    '{"attributes": {"lineid": 2.5}}': "mistyped",
    '{"attributes": {"lineid": 2147483648}}': "mistyped",
    '{"attributes": {"lastupdate": 9223372036854775808}}': "mistyped",
}


def make_messages_df(spark, messages):
    return make_df(
        spark,
        [
            {"file_name": f"{n:02d}", "message": message}
            for n, message in enumerate(messages)
        ],
        "feed_messages",
    )


def test_parses_coordinates_from_geometry(spark):
    message = '{"attributes": {"lat": 1, "delay": 3, "id": "\\u017d1 "}, "extra": [1], "geometry": {"y": 41.5, "x": -36}}'
    assert values(
        feed.parse_feed(make_messages_df(spark, [message])), "id", "lat", "lng", "delay"
    ) == [("Ž1 ", 41.5, -36.0, 3.0)]


def test_string_fields_coerce_any_json_value(spark):
    message = (
        '{"attributes": {"id": 7, "isinactive": false, "course": [1,2], "lf": null}}'
    )
    parsed_df = feed.parse_feed(make_messages_df(spark, [message]))
    assert values(parsed_df, "id", "isinactive", "course", "lf") == [
        ("7", "false", "[1,2]", None)
    ]


def test_missing_report_fields_parse_as_null(spark):
    messages = [
        "{}",
        ' {"error": "busy", "length": 3} ',
        '{"geometry": null, "attributes": null}',
    ]
    assert (
        values(feed.parse_feed(make_messages_df(spark, messages)), *REPORT_FIELDS)
        == [(None,) * 17] * 3
    )


def test_reports_reason_for_each_malformed_message(spark):
    invalid_df = feed.find_invalid_messages(
        make_messages_df(spark, [*MALFORMED_MESSAGES, VALID_MESSAGE])
    )
    assert [reason for _, reason in values(invalid_df, "file_name", "reason")] == list(
        MALFORMED_MESSAGES.values()
    )


def test_only_inactive_vehicles_may_omit_required_fields(spark):
    overrides = [
        {"lng": None, "delay": None},
        {"isinactive": None},
        {"id": None, "isinactive": "True"},
        {"bearing": None},
    ]
    invalid_df = feed.find_invalid_messages(
        make_messages_df(
            spark,
            [make_message(make_report("1", T0) | override) for override in overrides],
        )
    )
    assert values(invalid_df, "reason", "missing_fields") == [
        ("missing", "delay,lng"),
        ("missing", "isinactive"),
    ]


def test_strict_parsing_fails_even_if_malformed_row_is_filtered_out(spark):
    with pytest.raises(Exception, match="malformed message in 01"):
        feed.parse_feed(make_messages_df(spark, [VALID_MESSAGE, ""])).filter(
            "vtype = 99"
        ).count()


def test_malformed_messages_are_quarantined_verbatim(spark, tmp_path):
    feed.store_parsed_feed(
        make_messages_df(spark, [VALID_MESSAGE, *MALFORMED_MESSAGES]), f"{tmp_path}/out"
    )
    assert values(
        feed.read_parsed_reports(spark, f"{tmp_path}/out"), "file_name", "id"
    ) == [("00", "1")]
    assert values(feed.read_quarantine(spark, f"{tmp_path}/out"), "message") == sorted(
        MALFORMED_MESSAGES
    )


def test_strict_mode_writes_nothing_on_malformed_message(spark, tmp_path):
    with pytest.raises(Exception, match="malformed message"):
        feed.store_parsed_feed(
            make_messages_df(spark, [VALID_MESSAGE, "{"]),
            f"{tmp_path}/out",
            on_error="fail",
        )
    assert not (tmp_path / "out").exists()


def test_archive_resumes_from_checkpoint_and_replays_single_date(spark, tmp_path):
    landing_dir = tmp_path / "in"
    archive_dir = f"{tmp_path}/archive"
    landing_dir.mkdir()
    first_day_files = {
        "20250309023000000001.json": VALID_MESSAGE,
        "20250309235959999999.json": " {",
    }
    for batch in (first_day_files, {"20250310000000000000.json": "x"}, {}):
        for file_name, message in batch.items():
            (landing_dir / file_name).write_text(message)
        archive.archive_folder(
            spark,
            str(landing_dir),
            archive_dir,
            f"{tmp_path}/checkpoint",
            Until.CAUGHT_UP,
        )
    assert values(
        archive.read_archive(spark, archive_dir), "received_at", "message"
    ) == [
        (datetime.datetime(2025, 3, 9, 2, 30, 0, 1), VALID_MESSAGE),
        (datetime.datetime(2025, 3, 9, 23, 59, 59, 999999), " {"),
        (datetime.datetime(2025, 3, 10), "x"),
    ]
    archive.replay_messages(
        archive.read_archive(spark, archive_dir, datetime.date(2025, 3, 9)),
        f"{tmp_path}/replay",
    )
    assert values(feed.scan_feed(spark, f"{tmp_path}/replay"), "message") == [
        " {",
        VALID_MESSAGE,
    ]


def test_zero_byte_files_are_archived_once_and_reported_as_empty(spark, tmp_path):
    landing_dir = tmp_path / "odd name, 100%"
    archive_dir = f"{tmp_path}/archive"
    (landing_dir / "nested").mkdir(parents=True)
    for batch in (
        {"20250309000000000001.json": "", "good.json": VALID_MESSAGE},
        {"nested/late.json": ""},
        {},
    ):
        for file_name, message in batch.items():
            (landing_dir / file_name).write_text(message)
        archive.archive_folder(
            spark,
            str(landing_dir),
            archive_dir,
            f"{tmp_path}/checkpoint",
            Until.CAUGHT_UP,
        )
    archived_rows = values(
        archive.read_archive(spark, archive_dir), "file_name", "message", "received_at"
    )
    assert [row[:2] for row in archived_rows] == [
        ("20250309000000000001.json", ""),
        ("good.json", VALID_MESSAGE),
        ("late.json", ""),
    ]
    assert archived_rows[0][2] == datetime.datetime(2025, 3, 9, microsecond=1)
    invalid_df = feed.find_invalid_messages(feed.scan_messages(spark, str(landing_dir)))
    assert values(invalid_df, "file_name", "reason") == [
        ("20250309000000000001.json", "empty"),
        ("late.json", "empty"),
    ]


def test_streaming_archive_detects_empty_file_without_other_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "POLL_INTERVAL", "500 milliseconds")
    (tmp_path / "in").mkdir()
    with archive.archive_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/archive", f"{tmp_path}/checkpoint"
    ) as streams:
        (tmp_path / "in" / "empty.json").touch()
        deadline = time.monotonic() + 60
        while (
            not list(tmp_path.glob("checkpoint/empty-files/[!_]*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        streams.queries[0].processAllAvailable()
    assert values(archive.read_archive(spark, f"{tmp_path}/archive"), "file_name") == [
        "empty.json"
    ]
