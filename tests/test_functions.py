"""Golden cases for payload parsing, form encoding and store documents."""

import urllib.parse

import pytest

from hitmeter.functions.codec import form_decode, form_encode, key_group
from hitmeter.functions.payload import parsed_columns, reject_reason

PAYLOADS = [
    ("100500,3", (100500, 3), None),
    ("100500,3,extra", (100500, 3), None),
    ("100500,3,", (100500, 3), None),
    ("+100500,-2", (100500, -2), None),
    ("100500,0", (100500, 0), None),
    ("100500,007", (100500, 7), None),
    ("100500", None, "missing_field"),
    ("100500,", None, "missing_field"),
    (",3", None, "missing_field"),
    ("", None, "missing_field"),
    ("100500, 3", None, "not_integer"),
    ("100500,3\n", None, "not_integer"),
    ("100500,3.0", None, "not_integer"),
    ("abc,3", None, "not_integer"),
    ("100500;3", None, "missing_field"),
    ("100500,+", None, "not_integer"),
    ('{"t":1,"h":2}', None, "not_integer"),
    ("100500,9223372036854775808", None, "overflow"),
    ("-9223372036854775808,1", (-9223372036854775808, 1), None),
    ("100500,٣", None, "not_integer"),
]


def test_payload_parsing(spark):
    rows = [("k", v) for v, _, _ in PAYLOADS] + [(None, "1,2"), ("k", None)]
    df = spark.createDataFrame(rows, "key string, value string")
    e, h = parsed_columns("value")
    got = df.select("key", "value", e.alias("e"), h.alias("h"), reject_reason("key", "value").alias("r")).collect()
    for (value, parsed, reason), row in zip(PAYLOADS, got):
        assert row.r == reason, value
        assert ((row.e, row.h) if row.e is not None else None) == parsed, value
    assert got[-2].r == "null_key"
    assert got[-1].r == "null_value"


ENCODE = [
    "requestGroup1", "key2", "a b:c*~é/", "geo lookup", "bulk*import", "~legacy", "café", "svc.7@tenant-3.example",
    "team 12", "客户-1319", "x_y-z.w", "100%", "",
]


def test_form_encode_matches_form_rules(spark):
    df = spark.createDataFrame([(s,) for s in ENCODE], "s string")
    got = [r.e for r in df.select(form_encode("s").alias("e")).collect()]
    want = [urllib.parse.quote_plus(s, safe="*").replace("~", "%7E") for s in ENCODE]
    assert got == want
    assert got[2] == "a+b%3Ac*%7E%C3%A9%2F"


def test_form_decode(spark):
    cases = [
        ("a+b%3Ac*%7E%C3%A9%2F", "a b:c*~é/"),
        ("%e5%ae%a2", "客"),
        ("geo lookup", "geo lookup"),
        ("100%", None),
        ("%G1", None),
        ("%+1", None),
        ("%C3", None),
        ("%C3a", None),
        ("plain", "plain"),
        ("", ""),
    ]
    df = spark.createDataFrame(cases, "s string, want string")
    for row in df.select("want", form_decode("s").alias("got")).collect():
        assert row.got == row.want


def test_encode_decode_round_trip(spark):
    df = spark.createDataFrame([(s,) for s in ENCODE], "s string")
    assert [r.d for r in df.select(form_decode(form_encode("s")).alias("d")).collect()] == ENCODE


def test_key_group(spark):
    df = spark.createDataFrame([("search:acct-1",), ("nocolon",), (":x",), ("a:b:c",)], "k string")
    assert [r.g for r in df.select(key_group("k").alias("g")).collect()] == ["search", "nocolon", "", "a"]
