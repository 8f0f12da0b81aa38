"""Test column expressions on edge-case values."""

import math
import random

from pyspark.sql import functions as F

from landonce.functions.errors import failure_reason
from landonce.functions.hashing import multiset_digest, row_digest
from landonce.functions.json_text import is_json_object
from landonce.functions.numbers import greatest_common_divisor
from landonce.functions.paths import storage_key


def apply_column_function(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_failure_reason_returns_innermost_error(spark):
    # The error messages are synthetic test data.
    reason_by_error = {
        "stream failed\n  KeyError: 'a'\r\n\tio.ReadError: gone \nat line 3": "io.ReadError: gone",
        " stopped \rCaused by: OSError: x\nError: y": " stopped ",
        "\nno first line": "",
        "": "",
        None: None,
        "ValueError: x" + " " * 200_000: "ValueError: x",
    }
    assert apply_column_function(spark, failure_reason, reason_by_error) == list(
        reason_by_error.values()
    )


def test_is_json_object_accepts_only_single_valid_object(spark):
    valid_inputs = ["{}", ' {"a": [1, {"b": null}]}\t', '{"a": 1, "a": 2}']
    invalid_inputs = [
        "",
        "[]",
        "7",
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    assert all(apply_column_function(spark, is_json_object, valid_inputs))
    assert not any(apply_column_function(spark, is_json_object, invalid_inputs))


def test_greatest_common_divisor(spark):
    rng = random.Random(0)
    # Consecutive Fibonacci numbers are the worst case for Euclid's algorithm.
    inputs = [[1], [7], [6, 10, 15], [4660046610375530309, 7540113804746346429]]
    for factor in range(1, 60):
        inputs.append(
            [factor * rng.randrange(1, 10**factor % 10**12 + 9) for _ in range(3)]
        )
    actual = apply_column_function(
        spark, greatest_common_divisor, inputs, "ARRAY<BIGINT>"
    )
    assert actual == [math.gcd(*numbers) for numbers in inputs]


def test_storage_keys_are_short_path_safe_and_unique_ignoring_case(spark):
    names = [
        "orders",
        "Orders",
        "orders\n",
        "",
        "..",
        "a/b",
        "ab",
        "007",
        "é" * 500,
        "a" * 500,
    ]
    keys = apply_column_function(spark, storage_key, names)
    assert keys[0] == "orders"
    assert len({key.lower() for key in keys}) == len(names)
    assert all(
        len(key) < 100 and key.isascii() and key.replace("-", "").isalnum()
        for key in keys
    )


def test_multiset_digest_ignores_order_but_not_duplicates(spark):
    row_a = ("x", None, 0.0)
    row_b = ("x", "y", math.nan)
    swapped_row = (None, "x", 0.0)
    groups = [
        [row_a, row_b],
        [row_b, ("x", None, -0.0)],
        [row_a, row_b, row_b],
        [row_a, row_a, row_b],
        [swapped_row, row_b],
    ]
    df = spark.createDataFrame(
        [(group_id, *row) for group_id, group in enumerate(groups) for row in group],
        "n INT, p STRING, q STRING, r DOUBLE",
    )
    hashed_df = df.withColumn("digest", row_digest(df, ["p", "q", "r"]))
    digests = dict(hashed_df.groupBy("n").agg(multiset_digest("digest")).collect())
    assert digests[0] == digests[1]
    assert len(set(digests.values())) == 4
