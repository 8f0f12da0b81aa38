"""Test that each declared type accepts only matching JSON values. Invalid values are synthetic."""

import math

import pytest
from pyspark.sql.types import StructType

from landonce.sources.documents import InvalidDocument, parse_documents, read_records
from landonce.sources.json_values import build_converter

VALID_VALUES_BY_TYPE = {
    "INT": [("-2147483648", -(2**31)), ("null", None)],
    "TINYINT": [("127", 127)],
    "FLOAT": [
        ("0.5", 0.5),
        ("3", 3.0),
        ("1e39", math.inf),
        ("16777217.0000000001", 16777218.0),
    ],
    "STRING": [("-0", "0"), ("1" * 5000, "1" * 5000), ('"\\ud800"', "�")],
    "ARRAY<STRING>": [('["a", null, 7]', ["a", None, "7"]), ("[]", [])],
    "STRUCT<a: INT, b: ARRAY<DOUBLE>>": [
        ('{"b": [1], "x": 0, "a": 1, "a": 2}', (2, [1.0])),
        ("{}", (None, None)),
    ],
    "ARRAY<STRUCT<on: BOOLEAN>>": [('[{"on": true}, null]', [(True,), None])],
}
INVALID_VALUES_BY_TYPE = {
    "INT": ["2147483648", "1.0", "1e2", '"1"', "true", "NaN", "9" * 5000],
    "TINYINT": ["128"],
    "FLOAT": ['"0.5"', "false", "[]"],
    "STRING": ["1.5", "NaN", "{}"],
    "ARRAY<STRING>": ['"a"', "[1.5]", '[["a"]]', "{}"],
    "STRUCT<a: INT, b: ARRAY<DOUBLE>>": ["[]", "0", '{"a": "1"}', '{"b": [true]}'],
    "ARRAY<STRUCT<on: BOOLEAN>>": ['[{"on": 1}]', "[1]"],
}


@pytest.mark.parametrize("data_type", VALID_VALUES_BY_TYPE)
def test_data_type_accepts_only_compatible_values(spark, data_type):
    json_texts = [
        text for text, _ in VALID_VALUES_BY_TYPE[data_type]
    ] + INVALID_VALUES_BY_TYPE[data_type]
    documents = [
        (n, f'[{{"v": {text}}}]'.encode()) for n, text in enumerate(json_texts)
    ]
    parsed_df = parse_documents(
        spark.createDataFrame(documents, "n INT, payload BINARY"),
        StructType.fromDDL(f"v {data_type}"),
    )
    assert [(row.verdict, row.records) for row in sorted(parsed_df.collect())] == [
        ("ok", [(value,)]) for _, value in VALID_VALUES_BY_TYPE[data_type]
    ] + [("bad_type", None)] * len(INVALID_VALUES_BY_TYPE[data_type])


def test_validates_deeply_nested_documents():
    def make_nested_document(inner_json, closed_levels=50_000):
        return (
            '[{"deep": '
            + '[{"]":' * 50_000
            + inner_json
            + "}]" * closed_levels
            + ', "v": 1}]'
        ).encode()

    converter = build_converter(StructType().add("v", "integer"))
    assert read_records(make_nested_document('"[{"'), converter) == [(1,)]
    for malformed_document in (
        make_nested_document("1,"),
        make_nested_document("1", closed_levels=49_999),
        b"[" * 100_000,
    ):
        with pytest.raises(InvalidDocument, match="bad_syntax"):
            read_records(malformed_document, converter)
