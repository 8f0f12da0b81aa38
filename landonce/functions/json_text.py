"""Strict JSON parsing built on `from_json`, which is permissive by default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_DEPTH = 1000
_NESTED_BRACKETS_PATTERN = r"\[(?:" * 9 + r"\[\]" + r")*+\]" * 9


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array ending with a sentinel, the hash of the text. The sentinel is parsed as the second
    element only if the text is a single complete value.

    Text that hits the parser's depth limit of 1000 fails the job instead of counting as malformed.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"__seal__":"'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped, "ARRAY<STRUCT<__seal__: STRING>>", _STRICT_JSON_OPTIONS
    )
    has_sentinel = F.get(elements, 1)["__seal__"].eqNullSafe(sentinel)
    depth_error = F.raise_error(
        f"JSON is nested about {_MAX_DEPTH} levels deep or more"
    )
    is_valid = (
        F.when(has_sentinel, True)
        .when(_is_near_depth_limit(text), depth_error)
        .otherwise(False)
    )
    return text.rlike(r"^[ \t\r\n]*\{") & is_valid


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a struct, returning null for any other input.

    Fields with mismatched types become null. Declare text fields as VARIANT and read them with
    `json_string`, because a STRING field accepts any JSON value.
    """
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def json_string(value: Column) -> Column:
    """Return a VARIANT's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _is_near_depth_limit(text: Column) -> Column:
    """Return whether brackets balance and `_MAX_DEPTH` - 10 or more pairs remain.

    Pairs are counted after removing the ten innermost nesting levels.
    """
    brackets = F.translate(
        F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++', ""), "{}", "[]"
    )
    brackets = F.regexp_replace(brackets, _NESTED_BRACKETS_PATTERN, "")
    open_count = F.length(F.replace(brackets, F.lit("]")))
    is_balanced = 2 * open_count == F.length(brackets)
    return (
        (F.length(text) >= 2 * _MAX_DEPTH)
        & (open_count >= _MAX_DEPTH - 10)
        & is_balanced
    )
