"""Tests for event parsing. The malformed payloads are synthetic test data."""

import json
from datetime import UTC, datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftgauge.functions.payloads import extract_json_fields, parse_json_object
from shiftgauge.operators.execution import literal_frame
from shiftgauge.plans.conform import conform_events, get_latest_events
from shiftgauge.sources.topic import parse_kafka_records
from shiftgauge.tables import EVENTS, FACTS
from tests.support.builders import NOON, make_event, make_df
from tests.support.comparison import collect_sorted_rows

VALID_PAYLOAD = '{"items_handled": 7, "resolution_rate": 0.8, "csat_score": 4}'


def conform(warehouse, events):
    return conform_events(
        make_df(warehouse.spark, EVENTS, events), warehouse.parents(FACTS)
    )


def test_payload_must_be_single_valid_json_object(warehouse):
    payloads = [
        *(
            None,
            "",
            "null",
            "[]",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (" x", "}", "]", VALID_PAYLOAD, f",{VALID_PAYLOAD}")
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in ('],"x":[1', '],"complete":true} garbage', ",{}]} garbage")
        ),
        *(
            VALID_PAYLOAD.replace("7", number)
            for number in ("07", "7.", "+7", "NaN", "7,")
        ),
    ]
    events = [make_event(n, payload=payload) for n, payload in enumerate(payloads)]
    assert collect_sorted_rows(conform(warehouse, events), "reason") == [
        ("bad_payload",)
    ] * len(payloads)


JSON_FRAGMENTS = [
    *'{}[]:,"\\ \n\t-.01e/',
    '"x"',
    '"x":',
    '"a":',
    "null",
    "NaN",
    '],"x":[',
    "]}",
]


@st.composite
def damaged_payloads(draw):
    payload = draw(
        st.sampled_from(
            [VALID_PAYLOAD, '{"a": {"b": [1, "\\"c\\": 2"]}, "x": -1.5e3}', "{}"]
        )
    )
    start = draw(st.integers(0, len(payload)) | st.just(len(payload)))
    insertion = "".join(draw(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4)))
    return payload[:start] + insertion + payload[start + draw(st.integers(0, 2)) :]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(damaged_payloads(), min_size=150, max_size=200))
def test_payload_validation_matches_strict_json_parser(spark, payloads):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    payloads_df = literal_frame(
        spark, [{"text": text} for text in payloads], "text string"
    )
    is_valid = extract_json_fields(
        parse_json_object(F.col("text"), ["a", "csat_score"])
    ).isNotNull()
    assert dict(payloads_df.select("text", is_valid).collect()) == {
        t: is_json_object(t) for t in payloads
    }


def test_parses_only_top_level_numbers_without_precision_loss(warehouse):
    payload = """ { "client": {"aht_seconds": 5}, "note": "\\"aht_seconds\\": 6", "AHT_SECONDS": 7,
        "csat_score": " 4.555", "resolution_rate": 0.8349999999999999645,
        "items_handled": 1.9e1 } """
    columns = [
        "reason",
        "items_handled",
        "resolution_rate",
        "csat_score",
        "aht_seconds",
    ]
    assert collect_sorted_rows(
        conform(warehouse, [make_event(1, payload=payload)]), *columns
    ) == [(None, 19, Decimal("0.83"), Decimal("4.56"), None)]


def test_reports_first_matching_rejection_reason(warehouse):
    events = [
        make_event(1, payload="[]", event_ts=None),
        make_event(2, event_ts=None, team_id=None),
        make_event(3, team_id=None, agent=404),
        make_event(4, agent=404, items=True),
        make_event(5, items=None, kpis={"aht_seconds": [1]}),
        make_event(6, items="N/A"),
        make_event(7, kpis={"aht_seconds": "null"}),
    ]
    assert [
        reason
        for _, reason in collect_sorted_rows(
            conform(warehouse, events), "event_id", "reason"
        )
    ] == [
        *(
            "bad_payload",
            "missing_time",
            "missing_id",
            "unknown_id",
            "bad_value",
            "missing_value",
        ),
        None,
    ]


def test_keeps_latest_valid_event_and_breaks_ties_by_id(warehouse):
    events = [
        make_event(9),
        make_event(2, minute=1),
        make_event(3, minute=1),
        make_event(4, minute=2, items="x"),
    ]
    assert collect_sorted_rows(
        get_latest_events(conform(warehouse, events)), "event_id"
    ) == [(3,)]


def test_parses_kafka_records_into_events(warehouse):
    message = json.dumps(
        make_event(5) | {"payload": json.loads(VALID_PAYLOAD)}, default=str
    )
    received_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = [
        {
            "value": value,
            "topic": "t",
            "offset": n,
            "timestamp": received_at.replace(tzinfo=UTC),
        }
        for n, value in enumerate([message.encode(), b"garbage"])
    ]
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    events_df = parse_kafka_records(literal_frame(warehouse.spark, records, schema))
    assert events_df.dtypes == make_df(warehouse.spark, EVENTS, []).dtypes

    invalid_row, valid_row = (
        conform_events(events_df, warehouse.parents(FACTS))
        .orderBy("event_id")
        .collect()
    )
    assert (valid_row.event_id, valid_row.event_ts, valid_row.received_at) == (
        5,
        NOON,
        received_at,
    )
    assert (valid_row.reason, valid_row.items_handled) == (None, 7)
    assert invalid_row.event_id < 0 and (invalid_row.reason, invalid_row.payload) == (
        "bad_payload",
        "garbage",
    )
