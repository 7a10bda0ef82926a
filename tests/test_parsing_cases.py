"""Parsing and cleaning of hand-built raw messages.

All messages are made up for the tests; rows a and b are the service's own
two-item sample envelope.
"""

from __future__ import annotations

import json

from helpers import envelope, item, log_frame
from strata.operators import readings as R

A = item()
B = item(bh="BH-1009", sl=103.81, n=5815483, e=323522, rd=103.8)


def clean_of(spark, values):
    return R.clean_readings(log_frame(spark, values)).orderBy("offset", "item_pos").collect()


def test_sample_envelope_parses_into_two_readings(spark):
    rows = clean_of(spark, [envelope([A, B])])
    assert [(r.boreholeNumber, r.reading, r.northing, r.ts) for r in rows] == [
        ("BH-4493", 77.66, 5815854, "2022-05-02T08:06:42.882Z"),
        ("BH-1009", 103.8, 5815483, "2022-05-02T08:06:42.882Z")]
    assert [r.item_pos for r in rows] == [0, 1]


def test_header_and_item_count(spark):
    parsed = R.envelope_headers(R.parse_messages(log_frame(spark, [envelope([A, B])]))).first()
    assert (parsed.parsed, parsed.instruments, parsed.units, parsed.timezone, parsed.item_count) == (
        True, 134, "water level (m)", "UTC", 2)


def test_empty_borehole_is_dropped(spark):
    rows = clean_of(spark, [envelope([A, item(bh="")])])
    assert [r.boreholeNumber for r in rows] == ["BH-4493"]


def test_messages_that_yield_nothing(spark):
    values = [None, b"\xff\xfe{\x00", "", "   \n", "not json", envelope([A])[:-5], json.dumps([A]),
              json.dumps({"instruments": 1}), json.dumps({"items": []}), json.dumps({"items": [A, 5]})]
    assert clean_of(spark, values) == []
    reasons = {r.offset: r.reason for r in R.parse_failures(log_frame(spark, values)).collect()}
    assert reasons == {0: "null_value", 1: "bad_utf8", 2: "blank", 3: "blank", 4: "not_json", 5: "not_json",
                       6: "not_object", 9: "bad_items"}


def test_odd_items_between_good_ones(spark):
    cases = {
        "null item": (None, 2),
        "double as text": (item(rd="2.5"), 2),
        "int out of range": (item(n=3000000000), 2),
        "int with fraction": (item(e=1.5), 2),
        "wrong case name": ({**{k: v for k, v in A.items() if k != "reading"}, "Reading": 1.0}, 2),
        "space is text": (item(bh=" "), 3),
        "number as text": (item(bh=7001), 3),
        "unknown field": (item(battery_v=3.3), 3),
    }
    for label, (odd_item, kept) in cases.items():
        rows = clean_of(spark, [envelope([A, odd_item, B])])
        assert len(rows) == kept, label
    rows = clean_of(spark, [envelope([A, item(bh=7001), B])])
    assert rows[1].boreholeNumber == "7001"


def test_non_finite_numbers(spark):
    text = envelope([A, item(rd=float("nan")), item(rd=float("inf")), B])
    assert "NaN" in text and "Infinity" in text
    rows = clean_of(spark, [text])
    assert [r.reading for r in rows] == [77.66, float("inf"), 103.8]
    audit = R.dropped_items(log_frame(spark, [text])).collect()
    assert [(r.item_pos, r.reason) for r in audit] == [(1, "nan_value")]


def test_mistyped_header_voids_nothing(spark):
    text = json.dumps({"instruments": "many", "units": 5, "items": [A]})
    assert len(clean_of(spark, [text])) == 1


def test_drop_reasons_in_order(spark):
    text = envelope([None, item(inst=None), item(sl=float("nan")), item(ts=""), A])
    audit = R.dropped_items(log_frame(spark, [text])).orderBy("item_pos").collect()
    assert [r.reason for r in audit] == ["null_item", "missing_field", "nan_value", "empty_text"]


def test_repeated_messages_count_again(spark):
    text = envelope([A])
    assert len(clean_of(spark, [text, text])) == 2
    distinct = R.distinct_readings(R.clean_readings(log_frame(spark, [text, text]))).first()
    assert distinct.copies == 2


def test_text_after_the_object_voids_the_message(spark):
    good = envelope([A])
    odd = [good + " xyz", good + good, good + "}", good + "]}", good + "," + good, "null", "7"]
    assert len(clean_of(spark, [good, good + " \n", *odd])) == 2
    reasons = [r.reason for r in R.parse_failures(log_frame(spark, odd)).orderBy("offset").collect()]
    assert reasons == ["not_json"] * 5 + ["not_object"] * 2
