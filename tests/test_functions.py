"""Test column expressions against the Python standard library. Malformed JSON is synthetic."""

import json
import re
from datetime import date, timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_tables import EPOCH, EDGE_CASE_TEXTS, MALFORMED_PAYLOADS
from tests.comparing import assert_rows
from weirline.functions import binary, clock, text
from weirline.functions.json_values import JsonField, decode_json_fields, json_kind

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

JSON_FIELDS = {
    "whole": JsonField("a", "bigint"),
    "small": JsonField("b", "int"),
    "text": JsonField("c", "string"),
    "texts": JsonField("d", "array<string>"),
    "inner_number": JsonField("e.a", "double"),
    "inner_text": JsonField("e.b", "string"),
}
JSON_KEYS = st.sampled_from(["a", "b", "c", "d", "e", "A", "_seal", "_flawed", "all"])
JSON_SCALARS = st.sampled_from(
    [None, True, 0, -7, 2**31, 2**63, 7.0, 1e30, "", "7", "NaN", *EDGE_CASE_TEXTS]
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
    max_leaves=6,
)
MALFORMED_JSON = [
    b'{"a":1,}',
    b'{"a":1,"x":[1,]}',
    b'{"a":1,"x":NaN}',
    b'{"a":1,"e":{"a":Infinity}}',
    b'{"a":1,"e":{"a":+1}}',
    b'{"a":1,"e":{"x":tru},"b":2}',
    b'{"a":1,"e":{"a":1.},"b":2}',
    b'{"a":1,"c":"\\x","b":2}',
    b'{"a":1,"x":"\\x","b":2}',
    b'{"a":1,"x":"raw\ttab"}',
    b'{"a":1,"d":["x" "y"]}',
    b'{"a":1 /* note */}',
    b'{"a":1},{"_seal":0}',
    b'{"a":1}],"all":[{"a":2}',
    b'\xef\xbb\xbf{"a":1}',
    b"1,2",
    b"1 2",
]


def evaluate_expression(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return df.select(expression(F.col("x"))).toArrow()[0].to_pylist()


def split_without_empty_tail(pattern: str, line: str) -> list[str]:
    tokens = re.split(pattern, line, flags=re.ASCII)
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def test_tokenizes_example_lines(spark):
    lines = [",a,,b--", "A  b ", "", "--", "café x", None]
    assert evaluate_expression(spark, "string", lines, text.word_tokens) == [
        ["", "a", "b"],
        ["a", "b"],
        [""],
        [],
        ["caf", "x"],
        None,
    ]
    assert evaluate_expression(spark, "string", lines[:3], text.ascii_words) == [
        ["a", "b"],
        ["a", "b"],
        [],
    ]
    assert evaluate_expression(spark, "string", ["A  b "], text.whitespace_tokens) == [
        ["A", "", "b"]
    ]


@fast_settings
@given(st.lists(st.text("aB_9é, \t\r\v\u00a0🌵", max_size=6), min_size=60, max_size=60))
def test_tokenizers_match_regex_split_without_trailing_empty_tokens(spark, lines):
    expected_word_tokens = [
        split_without_empty_tail(r"\W+", line.lower()) for line in lines
    ]
    expected_whitespace_tokens = [
        split_without_empty_tail(r"\s", line) for line in lines
    ]
    assert (
        evaluate_expression(spark, "string", lines, text.word_tokens)
        == expected_word_tokens
    )
    assert (
        evaluate_expression(spark, "string", lines, text.whitespace_tokens)
        == expected_whitespace_tokens
    )


def test_tokenizes_long_lines_without_truncation(spark):
    line = " " * 200_000 + "a " * 200_000
    for tokenizer, expected_count in (
        (text.word_tokens, 200_001),
        (text.whitespace_tokens, 400_000),
    ):
        assert (
            len(evaluate_expression(spark, "string", [line], tokenizer)[0])
            == expected_count
        )


def test_longs_round_trip_through_eight_byte_encoding(spark):
    numbers = [0, -1, 1_578_734_445_368, -(2**63), 2**63 - 1]
    encoded = evaluate_expression(spark, "bigint", numbers, binary.long_bytes)
    assert encoded == [number.to_bytes(8, signed=True) for number in numbers]
    decoded = evaluate_expression(
        spark, "binary", [*encoded, b"\x01", bytes(9)], binary.bytes_long
    )
    assert decoded == [*numbers, None, None]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(4)
    byte_values = b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    inputs = [bytes(rng.choices(byte_values, k=5)) for _ in range(5000)]
    expected = [data.decode(errors="replace") for data in inputs]
    assert evaluate_expression(spark, "binary", inputs, binary.lenient_text) == expected


def test_pre_epoch_timestamps_are_floored_in_utc(spark):
    def evaluate_just_before_epoch(expression):
        return evaluate_expression(
            spark, "timestamp", [EPOCH - timedelta(microseconds=1)], expression
        )[0]

    assert (
        evaluate_just_before_epoch(lambda ts: clock.floor_time(ts, clock.HOUR))
        == EPOCH - clock.HOUR
    )
    assert (
        evaluate_just_before_epoch(lambda ts: clock.millis_between(F.lit(EPOCH), ts))
        == -1
    )
    assert evaluate_just_before_epoch(clock.utc_date) == date(1969, 12, 31)
    assert evaluate_just_before_epoch(clock.utc_hour) == 23


def decoded_by_python(content) -> tuple:
    def typed_or_none(expected_type, value):
        return value if type(value) is expected_type else None

    def int_or_none(value, bits: int):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    fields = typed_or_none(dict, content) or {}
    elements = typed_or_none(list, fields.get("d"))
    nested = typed_or_none(dict, fields.get("e")) or {}
    return (
        type(content) is dict,
        int_or_none(fields.get("a"), 63),
        int_or_none(fields.get("b"), 31),
        typed_or_none(str, fields.get("c")),
        elements and [typed_or_none(str, element) for element in elements],
        float(nested["a"]) if type(nested.get("a")) in (int, float) else None,
        typed_or_none(str, nested.get("b")),
    )


@fast_settings
@given(
    st.lists(
        st.dictionaries(JSON_KEYS, JSON_VALUES, min_size=3) | JSON_VALUES,
        min_size=12,
        max_size=12,
    )
)
def test_json_fields_are_decoded_only_when_type_matches(spark, documents):
    records = [
        (index, json.dumps(document).encode())
        for index, document in enumerate(documents)
    ]
    decoded_df = decode_json_fields(
        spark.createDataFrame(records, "n int, data binary"), "data", JSON_FIELDS
    )
    expected = [
        (index, *decoded_by_python(document))
        for index, document in enumerate(documents)
    ]
    assert_rows(decoded_df.drop("data"), expected)


@pytest.mark.parametrize("name", "abcde")
def test_type_mismatch_does_not_affect_other_fields(spark, name):
    valid_document = {"a": 1, "b": 2, "c": "x", "d": ["y"], "e": {"a": 0.5, "b": "z"}}
    edge_cases = [
        None,
        "",
        "7",
        "NaN",
        7.0,
        2**31,
        2**63,
        True,
        [],
        [[1], "y"],
        [valid_document],
        {},
        valid_document,
    ]
    documents = [
        {**valid_document, name: value}
        for value in [*edge_cases, *({"a": v, "b": v} for v in edge_cases)]
    ]
    df = spark.createDataFrame(
        [(json.dumps(document).encode(),) for document in documents], "data binary"
    )
    decoded_df = decode_json_fields(df, "data", JSON_FIELDS).drop("data")
    assert_rows(decoded_df, map(decoded_by_python, documents))


def test_malformed_json_decodes_to_null(spark):
    df = spark.createDataFrame([(data,) for data in MALFORMED_JSON], "data binary")
    decoded_df = decode_json_fields(df, "data", JSON_FIELDS)
    actual_df = decoded_df.select(
        "data", "is_object", "whole", json_kind(F.col("data"))
    )
    assert_rows(actual_df, [(data, False, None, None) for data in MALFORMED_JSON])


def test_fuzzed_json_decoding_matches_python(spark):
    valid_payload = rb'{"a":1,"b":-20,"c":"x\u00e9","d":["y",{"q":[]}],"e":{"a":0.5e2,"b":"z"},"z":"\""}'
    rng, expected = Random(5), {}
    for _ in range(5000):
        position = rng.randrange(len(valid_payload) + 1)
        corrupted = bytearray(valid_payload)
        replacement = rng.choices(b'{}[]",:\\ \n019-+.eEtx\x00\xc3', k=rng.randrange(3))
        corrupted[position : position + rng.randrange(3)] = replacement
        try:
            document = json.loads(corrupted.decode())
        except ValueError:
            document = None
        expected[bytes(corrupted)] = decoded_by_python(document)
    df = spark.createDataFrame([(data,) for data in expected], "data binary")
    decoded_df = decode_json_fields(df, "data", JSON_FIELDS)
    assert_rows(decoded_df, [(data, *fields) for data, fields in expected.items()])


def test_json_kinds(spark):
    kinds = [
        kind
        for kind in evaluate_expression(spark, "binary", MALFORMED_PAYLOADS, json_kind)
        if kind
    ]
    assert kinds == ["null", "boolean", "number", "string", "array", "object"]


def test_duplicate_json_keys_keep_last_value(spark):
    data = b'{"a":1,"c":{"x":1,"x":2},"a":2,"c":"last","f":{"x":1,"x":[2]}}'
    fields = {**JSON_FIELDS, "fields": JsonField("f", "map<string, variant>")}
    decoded_df = decode_json_fields(
        spark.createDataFrame([(data,)], "data binary"), "data", fields
    )
    assert_rows(
        decoded_df.select("whole", "text", F.to_json("fields")),
        [(2, "last", '{"x":[2]}')],
    )
