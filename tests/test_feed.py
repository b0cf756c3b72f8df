"""Test feed validation against Python's JSON parser, using deliberately corrupted lines."""

import json
from collections import defaultdict

import pytest

from stratalog.functions.rows import OPS
from stratalog.jobs.ingest import ingest_feed
from stratalog.plans import storage, streams
from stratalog.plans.catalogue import KEYS, change_schema
from stratalog.sources.store import Store
from stratalog.sources.tables import read_table
from tests.support import assert_rows_equal, read_table_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
CHANGE_KEY_COLUMNS = ("record_id", "_version", "_seq")


def is_integer(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def is_text(value) -> bool:
    return type(value) is str


PAYLOAD_VALIDATORS = {
    "title": is_text,
    "category": is_text,
    "price_cents": is_integer,
    "weight": lambda value: type(value) in (int, float),
    "linked_id": is_integer,
    "tags": lambda value: type(value) is list
    and all(tag is None or is_text(tag) for tag in value),
}


def parse_strict_json_object(line: str | None) -> dict | None:
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        parsed = json.loads(
            line or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return parsed if type(parsed) is dict else None


def reason(fields: dict | None) -> str | None:
    if fields is None:
        return "malformed"
    if not all(is_integer(fields.get(name)) for name in CHANGE_KEY_COLUMNS):
        return "bad_key"
    if fields.get("_op") not in OPS:
        return "bad_op"
    payload = {
        name: value
        for name, value in fields.items()
        if name not in (*CHANGE_KEY_COLUMNS, "_op")
    }
    is_valid = all(
        name in PAYLOAD_VALIDATORS
        and (value is None or PAYLOAD_VALIDATORS[name](value))
        for name, value in payload.items()
    )
    return None if is_valid else "bad_payload"


def classify_feed_lines(data_dir: str) -> tuple[dict[tuple, list[tuple]], list[tuple]]:
    """Return ordered (line_id, content) pairs of valid lines by change key, and rejected lines with their reasons."""
    changes, rejected = defaultdict(list), []
    for row in sorted(
        read_table_rows(data_dir, "feed_lines"), key=lambda row: row["line_id"]
    ):
        fields = parse_strict_json_object(row["line"])
        if reason(fields):
            rejected.append((row["line_id"], row["line"], reason(fields)))
        else:
            fields["weight"] = (
                None if fields.get("weight") is None else float(fields["weight"])
            )
            changes[tuple(map(fields.get, CHANGE_KEY_COLUMNS))].append(
                (row["line_id"], tuple(map(fields.get, ("_op", *PAYLOAD_VALIDATORS))))
            )
    return changes, rejected


def expected_outcomes(data_dir: str) -> list[tuple]:
    changes, rejected = classify_feed_lines(data_dir)
    null_fields = (None,) * 10
    return [
        *(
            (lines[0][0], "accepted", *change_key, *lines[0][1])
            for change_key, lines in changes.items()
        ),
        *(
            (line_id, "repeat", *null_fields)
            for lines in changes.values()
            for line_id, _ in lines[1:]
        ),
        *(
            (line_id, rejection_reason, *null_fields)
            for line_id, _, rejection_reason in rejected
        ),
    ]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_reports_expected_outcome_for_every_line(spark, data_dir):
    assert_rows_equal(
        storage.ingest_change_feed(spark, data_dir), expected_outcomes(data_dir)
    )


def test_overlapping_batches_store_each_line_once(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "feed_lines")
    for batch_df in (
        lines_df.where("line_id < 200"),
        lines_df.where("line_id > 100"),
        lines_df,
    ):
        report_df = ingest_feed(Store(spark, tmp_path), batch_df, change_schema(), KEYS)
    assert_rows_equal(report_df, expected_outcomes(odd_dir))
    store = Store(spark, tmp_path)
    assert (
        store.read("log").count() + store.read("quarantine").count() == lines_df.count()
    )
    assert store.read("quarantine").drop("reason").exceptAll(lines_df).isEmpty()


def test_stream_deduplicates_changes_and_quarantines_invalid_lines(
    spark, data_dir, tmp_path
):
    changes, rejected = classify_feed_lines(data_dir)
    expected = [
        (*change_key, lines[0][0], len(lines), *lines[0][1])
        for change_key, lines in changes.items()
    ]
    assert_rows_equal(
        streams.stream_feed_ingest(spark, data_dir, store_dir=str(tmp_path)), expected
    )
    assert_rows_equal(
        Store(spark, tmp_path).read("quarantine").select("line_id", "line", "reason"),
        rejected,
    )


def test_schema_drift_counts_fields_by_type(spark, data_dir):
    arrival_times = defaultdict(list)
    for row in read_table_rows(data_dir, "feed_lines"):
        for name, value in (parse_strict_json_object(row["line"]) or {}).items():
            arrival_times[row["sender"], name, JSON_TYPES[type(value)]].append(
                row["received_at"]
            )
    allowed_fields = {
        "number": (*CHANGE_KEY_COLUMNS, "price_cents", "weight", "linked_id"),
        "string": ("_op", "title", "category"),
        "array": ("tags",),
        "null": PAYLOAD_VALIDATORS,
    }
    expected = [
        (
            sender,
            name,
            json_type,
            len(times),
            min(times),
            max(times),
            name in allowed_fields.get(json_type, ()),
        )
        for (sender, name, json_type), times in arrival_times.items()
    ]
    assert_rows_equal(storage.feed_schema_drift(spark, data_dir), expected)
