"""Strict parsing of JSON documents that contain a single array of records.

Spark's JSON reader accepts trailing text and top-level objects, reads an empty file as null and
turns a quoted number into null, so a corrupt file would load as partial rows. Documents are
therefore validated and parsed in one step on the executors. The verdict is the first that applies:

    empty         no bytes
    bad_encoding  neither UTF-8 nor UTF-16 with a byte order mark
    bad_syntax    not exactly one JSON value (NaN and the infinities count as numbers)
    not_array     the top-level value is not an array
    bad_element   an element is not an object
    bad_type      a field's value does not match its declared type (see `json_values`)
    ok
"""

import codecs
from collections import Counter
from collections.abc import Iterator
from types import NoneType

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from landonce.cluster.tasks import ship_module_to_executors
from landonce.schemas import ORDER_SCHEMA
from landonce.sources.blobs import expand_blobs
from landonce.sources.json_values import (
    Converter,
    FloatLiteral,
    IntegerLiteral,
    TypeMismatchError,
    build_converter,
    decode,
    storable,
)

_JSON_TYPE_NAMES = {
    NoneType: "null",
    bool: "boolean",
    IntegerLiteral: "number",
    FloatLiteral: "number",
    str: "string",
    list: "array",
    dict: "object",
}


class InvalidDocument(ValueError):
    """Raised when a document fails validation. The message is the verdict."""


def parse_documents(
    documents: DataFrame,
    record_schema: StructType = ORDER_SCHEMA,
    with_records: bool = True,
) -> DataFrame:
    """Replace `payload` with `verdict`, plus `record_count` and `records` if the verdict is 'ok'.

    Keys must match field names exactly. Unknown keys are ignored, missing keys become null, and
    duplicate keys use the last value.
    """
    convert = build_converter(record_schema)

    def parse_payload(payload: bytes | None) -> Iterator[tuple[dict, int]]:
        try:
            records = read_records(payload, convert)
            yield {
                "verdict": "ok",
                "record_count": len(records),
                "records": records,
            }, len(payload)
        except InvalidDocument as error:
            yield {"verdict": str(error)}, 0

    schema = StructType().add("verdict", StringType()).add("record_count", LongType())
    if with_records:
        schema.add("records", ArrayType(record_schema.toNullable()))
    return expand_blobs(documents, "payload", parse_payload, schema)


def extract_document_fields(documents: DataFrame) -> DataFrame:
    """Replace `payload` with one row per key and type: `field_name`, `json_type`, `record_count`.

    Documents that are not an array of objects yield no rows. Field types are not validated.
    """

    def count_fields(payload: bytes | None) -> Iterator[tuple[dict, int]]:
        try:
            objects = _parse_objects(payload)
        except InvalidDocument:
            return
        counts = Counter(
            (storable(key), _JSON_TYPE_NAMES[type(value)])
            for obj in objects
            for key, value in obj.items()
        )
        for (key, json_type), count in counts.items():
            yield {
                "field_name": key,
                "json_type": json_type,
                "record_count": count,
            }, len(key)

    schema = StructType.fromDDL(
        "field_name STRING, json_type STRING, record_count BIGINT"
    )
    return expand_blobs(documents, "payload", count_fields, schema)


def read_records(payload: bytes | None, convert: Converter) -> list[tuple]:
    """Parse a document into record tuples. Raises `InvalidDocument` if validation fails."""
    try:
        return convert(_parse_objects(payload))
    except TypeMismatchError:
        raise InvalidDocument("bad_type") from None


def _parse_objects(payload: bytes | None) -> list[dict]:
    if not payload:
        raise InvalidDocument("empty")
    is_utf16 = payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        text = payload.decode("utf-16" if is_utf16 else "utf-8-sig")
    except UnicodeDecodeError:
        raise InvalidDocument("bad_encoding") from None
    try:
        value = decode(text)
    except ValueError:
        raise InvalidDocument("bad_syntax") from None
    if type(value) is not list:
        raise InvalidDocument("not_array")
    if not set(map(type, value)) <= {dict}:
        raise InvalidDocument("bad_element")
    return value


ship_module_to_executors(read_records)
