"""Decodes arbitrarily nested JSON and strictly converts its values to declared Spark types.

    STRING              strings, and integers as their decimal text
    BOOLEAN             true and false
    FLOAT, DOUBLE       any number, rounded to the nearest representable value
    TINYINT to BIGINT   integers in range, written without a fraction or an exponent
    ARRAY, STRUCT       arrays and objects of the above; unknown keys are ignored

Nulls and missing keys convert to null for every type.
"""

import json
import math
import re
from collections.abc import Callable
from decimal import Decimal
from functools import partial
from types import NoneType

import numpy as np
from pyspark.sql.types import ArrayType, DataType, StructType

from landonce.cluster.tasks import ship_module_to_executors

# Converts the decoded values of one column to Arrow-compatible values.
Converter = Callable[[list], list]

_STRINGS_AND_BRACKETS = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]', re.DOTALL)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_MAX_DEPTH_PER_PARSE = 200
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class TypeMismatchError(ValueError):
    """Raised when a value does not match its declared type."""


class IntegerLiteral(str):
    """The raw text of a JSON integer, which may have any number of digits."""


class FloatLiteral(str):
    """The raw text of any other JSON number, preserved to avoid double rounding."""


def decode(text: str) -> object:
    """Parse exactly one JSON value, keeping numbers as text. Raises `ValueError` if malformed."""
    loads = partial(
        json.loads,
        parse_int=IntegerLiteral,
        parse_float=FloatLiteral,
        parse_constant=FloatLiteral,
    )
    try:
        return loads(text)
    except RecursionError:
        return loads(_nullify_deep_values(text, loads))


def build_converter(data_type: DataType) -> Converter:
    """Build a converter for `data_type`, raising `ValueError` if the type is unsupported.

    The converter raises `TypeMismatchError` for values that do not match the type.
    """
    if isinstance(data_type, StructType) and data_type.fields:
        return partial(
            _convert_structs,
            [(field.name, build_converter(field.dataType)) for field in data_type],
        )
    if isinstance(data_type, ArrayType):
        return partial(_convert_arrays, build_converter(data_type.elementType))
    type_name = data_type.simpleString()
    scalar_converters = {
        "string": {
            str: storable,
            IntegerLiteral: lambda text: "0" if text == "-0" else str(text),
        },
        "boolean": {bool: bool},
        "double": {FloatLiteral: float, IntegerLiteral: float},
        "float": {FloatLiteral: _parse_float32, IntegerLiteral: _parse_float32},
        **{
            int_type: {IntegerLiteral: partial(_parse_integer, bits)}
            for int_type, bits in _INTEGER_BITS.items()
        },
    }
    if type_name not in scalar_converters:
        raise ValueError(
            f"{type_name} is none of the types {', '.join(scalar_converters)}, array and struct"
        )
    return partial(_convert_scalars, scalar_converters[type_name])


def storable(text: str) -> str:
    """Replace lone surrogates with U+FFFD; JSON can escape them, but UTF-8 cannot encode them."""
    return _LONE_SURROGATE.sub("\ufffd", text)


def _convert_scalars(ways: dict[type, Callable], values: list) -> list:
    value_types = set(map(type, values)) - {NoneType}
    if not value_types <= ways.keys():
        raise TypeMismatchError
    if value_types == {str} and not _LONE_SURROGATE.search(
        "".join(filter(None, values))
    ):
        return values
    return [None if value is None else ways[type(value)](value) for value in values]


def _convert_structs(fields: list[tuple[str, Converter]], values: list) -> list:
    objects = _validate_non_null_values(values, dict)
    rows = zip(
        *(convert([obj.get(name) for obj in objects]) for name, convert in fields)
    )
    if len(objects) == len(values):
        return list(rows)
    return [None if value is None else next(rows) for value in values]


def _convert_arrays(convert: Converter, values: list) -> list:
    _validate_non_null_values(values, list)
    return [None if value is None else convert(value) for value in values]


def _validate_non_null_values(values: list, expected_type: type) -> list:
    non_null_values = [value for value in values if value is not None]
    if not set(map(type, non_null_values)) <= {expected_type}:
        raise TypeMismatchError
    return non_null_values


def _parse_integer(bits: int, text: str) -> int:
    if len(text) > 20 or not -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1):
        raise TypeMismatchError
    return int(text)


def _parse_float32(text: str) -> float:
    """Parse to the nearest FLOAT, correcting ties introduced by first rounding to DOUBLE."""
    double = float(text)
    if (
        double
        and (math.frexp(double)[0] * 2**25).is_integer()
        and Decimal(text) != Decimal(double)
    ):
        double = math.nextafter(
            double, math.inf if Decimal(text) > Decimal(double) else -math.inf
        )
    with np.errstate(over="ignore"):
        return float(np.float32(double))


def _nullify_deep_values(text: str, loads: Callable[[str], object]) -> str:
    """Validate each deeply nested value separately, innermost first, and replace it with null."""
    fragment_stack, depth, offset = [[]], 0, 0
    for token in _STRINGS_AND_BRACKETS.finditer(text):
        if token[0] in "[{":
            depth += 1
            if depth > _MAX_DEPTH_PER_PARSE * len(fragment_stack):
                fragment_stack[-1].append(text[offset : token.start()])
                fragment_stack.append([])
                offset = token.start()
        elif token[0] in "]}":
            depth -= 1
            if 0 < depth == _MAX_DEPTH_PER_PARSE * (len(fragment_stack) - 1):
                loads("".join([*fragment_stack.pop(), text[offset : token.end()]]))
                fragment_stack[-1].append(" null ")
                offset = token.end()
    if len(fragment_stack) > 1:
        raise ValueError("a value is not closed")
    return "".join([*fragment_stack[0], text[offset:]])


ship_module_to_executors(decode)
