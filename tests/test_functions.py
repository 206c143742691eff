"""Column functions against plain Python on hand-made odd values."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strand.functions.text import (
    contains_ignore_case,
    decode_utf8,
    dimension_key,
    parse_strict_long,
    split_fields,
)
from tests.reference_python import java_split


def test_split_fields_matches_java_split_on_all_short_strings(spark):
    alphabet = ["a", ";", "\n"]
    values = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v STRING")
    got = {r["v"]: list(r["parts"]) if r["parts"] is not None else None
           for r in df.select("v", split_fields(F.col("v"), ";").alias("parts")).collect()}
    assert got.pop(None) is None
    assert got == {v: java_split(v, ";") for v in values}


def test_split_fields_escapes_regex_delimiters(spark):
    df = spark.createDataFrame([("a.b..",), ("|x|",)], "v STRING")
    assert [list(r[0]) for r in df.select(split_fields(F.col("v"), ".")).collect()] == [["a", "b"], ["|x|"]]
    assert [list(r[0]) for r in df.select(split_fields(F.col("v"), "|")).collect()] == [["a.b.."], ["", "x"]]


def test_decode_utf8_replaces_each_maximal_invalid_subpart(spark):
    samples = [
        b"plain", b"", None, "café 氏 \U0001f600".encode(), b"\xff", b"a\xc3", b"\xe2\x82",
        b"\xe2\x82x", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"ok\x80\x80ok",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "b BINARY")
    got = [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()]
    assert got == [None if s is None else s.decode("utf-8", errors="replace") for s in samples]


def test_parse_strict_long(spark):
    cases = {
        "5": 5, "+7": 7, "-12": -12, "0005": 5, "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808, "9223372036854775808": None,
        "12345678901234567890": None, " 5": None, "5 ": None, "1.5": None, "x": None, "": None,
        "５": None, "+": None, "1e3": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v STRING")
    got = {r[0]: r[1] for r in df.select("v", parse_strict_long(F.col("v"))).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_contains_ignore_case_and_dimension_key(spark):
    df = spark.createDataFrame([("My CART", None), ("c%rt", "x\ty"), (None, "")], "a STRING, b STRING")
    got = df.select(contains_ignore_case(F.col("a"), "Cart"), dimension_key(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(True, "My CART\t"), (False, "c%rt\tx\ty"), (None, "\t")]


# Bytes biased towards UTF-8 lead and continuation bytes, so invalid sequences are common.
_utf8_bytes = st.lists(
    st.one_of(st.integers(0, 0x7F), st.integers(0x80, 0xBF), st.integers(0xC0, 0xFF)), max_size=12
).map(bytes)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_utf8_bytes, min_size=50, max_size=200))
def test_decode_utf8_matches_python_on_random_bytes(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "b BINARY")
    got = [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()]
    assert got == [s.decode("utf-8", errors="replace") for s in samples]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=" ;a\t\né", max_size=10), min_size=50, max_size=200))
def test_split_fields_matches_java_split_on_random_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    for d in (" ", ";"):
        got = [list(r[0]) for r in df.select(split_fields(F.col("v"), d)).collect()]
        assert got == [java_split(v, d) for v in values]
