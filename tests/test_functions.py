"""Scalar column functions agree with Python's own rules on built values, odd ones included."""

import re
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.keys import uuid5
from starloom.operators.quality import double_text
from starloom.functions.listtext import list_text, parse_list_text
from starloom.functions.text import UNICODE_WHITESPACE, conform_text, split_location, strip_ws


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_uuid5_vectors(spark):
    vectors = {
        "acme": "7efecc64-b5ed-5dbf-b379-90a0ffcfe6df",
        " linkedin": "4a5baf2e-1988-5499-9918-2fc48b0661d5",
        "linkedin": "042a0a8d-f76e-5bae-b053-b479116271cf",
        "anywhere": "55f4aa65-ba72-53bc-a524-50e453f47c8f",
        None: "0076277e-ac5c-5c22-81b6-83b1c9ab2f6d",
        "zürich": "80529f04-898c-5571-ae64-af847c94f410",
        "東京": "f6503ca9-5cf0-5def-9b7b-bd8d6257698b",
    }
    rows = spark.createDataFrame([(k,) for k in vectors], "v string").select("v", uuid5("v").alias("id")).collect()
    assert {r.v: r.id for r in rows} == vectors


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_uuid5_matches_python(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", uuid5("v").alias("id")).collect()
    assert all(r.id == str(uuid.uuid5(uuid.NAMESPACE_URL, r.v)) for r in got)


def test_whitespace_set_is_pythons():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(c.isspace() for c in UNICODE_WHITESPACE)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(UNICODE_WHITESPACE) + list("ab xé東")), max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", strip_ws("v").alias("s")).collect()
    assert all(r.s == r.v.strip() for r in got)


def test_conform_text_cases(spark):
    # NA words match whole cells before stripping; a blank cell becomes ''.
    cases = {"N/A": None, " N/A ": "N/A", "\t a b ": "a b", "  ": "", "": None, "nan": None, "Nan": "Nan", None: None}
    for value, want in cases.items():
        assert one(spark, conform_text, value) == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=10)), max_size=5))
def test_list_text_matches_python_repr(spark, items):
    got = one(spark, list_text, items, "v array<string>")
    assert got == repr(items)


def test_list_text_examples(spark):
    assert one(spark, list_text, ["Full-time", "Bachelor's degree"], "v array<string>") == "['Full-time', \"Bachelor's degree\"]"
    assert one(spark, list_text, [], "v array<string>") == "[]"
    assert one(spark, list_text, None, "v array<string>") is None
    # Made-up item with a tab, a quote of each kind, a backslash, NBSP and an emoji.
    item = "a\tb'c\"d\\e f😀​"
    assert one(spark, list_text, [item], "v array<string>") == repr([item])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=8), max_size=5))
def test_parse_list_text_round_trip(spark, items):
    assert one(spark, parse_list_text, repr(items)) == items


def test_parse_list_text_unparsable(spark):
    for text in [None, "nan", "sql, python", "['a', 'b'", "[1, 2]"]:
        assert one(spark, parse_list_text, text) == []


def test_split_location_cases(spark):
    cases = {
        "Austin, TX": ("Austin", "TX"),
        "Anywhere": ("Anywhere", "anywhere"),
        None: ("anywhere", "anywhere"),
        "United States (+3 others)": ("United States", "anywhere"),
        "Austin, TX (+1 other)": ("Austin", "TX (+1 other)"),
        "Austin,TX": ("Austin,TX", "anywhere"),
        "Austin, TX, USA": ("Austin", "TX"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    city, state = split_location("v")
    got = {r.v: (r.c, r.s) for r in df.select("v", city.alias("c"), state.alias("s")).collect()}
    assert got == cases


def test_lower_matches_python_on_dotted_capital_i(spark):
    assert one(spark, F.lower, "İzvale") == "İzvale".lower()


def test_list_text_matches_python_repr_for_every_character(spark):
    step = 97
    texts = [["".join(chr(c) for c in range(a, min(a + step, 0x110000)) if not 0xD800 <= c < 0xE000)] for a in range(0, 0x20000, step)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v array<string>").select("i", list_text("v").alias("t")).collect()
    assert [r.i for r in rows if r.t != repr(texts[r.i])] == []


def test_long_items_and_long_lists_parse(spark):
    for items in (["x'" + "y" * 100_000 + "\\"], [f"item {i}" for i in range(10_000)], []):
        df = spark.createDataFrame([(repr(items),)], "t string")
        assert df.select(parse_list_text("t")).first()[0] == items
    bad = ["['a' 'b']", "[,]", "['a',,'b']", "['a'", "'a'", "[q]", "['a'] x", "['a', q]"]
    df = spark.createDataFrame([(t,) for t in bad], "t string")
    assert all(r[0] == [] for r in df.select(parse_list_text("t")).collect())


def test_doubles_of_any_size_read_back_from_plain_text(spark):
    values = [0.0, 1.5, -2.25, 12.0, 1e7, 2e23, 1e27, -1.25e-13, 1.7976931348623157e308, 5e-324, 123456789.125, 1e-3, 1e-4, 1e16, 1.2345e20]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()
    assert [r.v for r in rows if float(r.t) != r.v or "E" in r.t.upper() or not re.fullmatch(r"-?\d+\.\d+", r.t)] == []
    assert {r.v: r.t for r in rows}[2e23] == "2" + "0" * 23 + ".0" and {r.v: r.t for r in rows}[-1.25e-13] == "-0.000000000000125"
