"""Assign each entity a unique, format-preserving surrogate derived from a secret key.

An entity is a `kind` and a canonical `value`. Its surrogate is generated character by character
from an HMAC of both, using only built-in functions. Collisions are retried until none remain.
"""

import hashlib
import hmac
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.pii_patterns import GENDERED_ENDING

# Characters are replaced within their class, so names keep their script and stay pronounceable.
_WORD_CLASSES = (
    string.digits,
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "àáâäèéêëíîïóôöúûü",
    "çñ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
# Character classes for secrets and access keys, split so that hexadecimal values stay hexadecimal.
_CODE_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)

# From this attempt on, assume the value space is nearly exhausted and allow longer surrogates.
_CROWDING_THRESHOLD = 6
_MAX_ATTEMPTS = 40


def assign_surrogates(
    entities: DataFrame, secret: bytes, given_names: Sequence[Sequence[str]]
) -> DataFrame:
    """Add a `surrogate` column to a materialized DataFrame of distinct entities.

    Within a kind, surrogates are unique and never equal a real value in the corpus. Given names are
    exempt from the second rule because they are permuted within their group. Raises ValueError if a
    format has too few unused values.
    """
    name_mapping = _build_name_mapping(secret, given_names)
    is_given_name = F.col("kind") == "given_name"
    name_lookup = F.create_map(
        *(F.lit(name) for pair in (name_mapping or {"": ""}).items() for name in pair)
    )
    assigned_dfs = [
        entities.filter(is_given_name).withColumn(
            "surrogate", name_lookup[F.col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))

    # Reserved rows have a null `value`, so they sort first and take precedence in a collision.
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        == 1
    )
    for attempt in range(_MAX_ATTEMPTS):
        candidates = _propose_surrogates(pending, secret, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        is_available = is_first & ~F.col("surrogate").isin(list(name_mapping))
        checked = materialize(
            candidates.withColumn("free", is_available).filter("value IS NOT NULL")
        )
        assigned_dfs.append(checked.filter("free").drop("free"))
        pending = checked.filter("NOT free").select(entities.columns)
        if pending.isEmpty():
            return materialize(reduce(DataFrame.unionByName, assigned_dfs))
        reserved = reserved.union(assigned_dfs[-1].select("kind", "surrogate"))
    raise ValueError(
        f"too few unused values of kind {pending.first().kind} for distinct surrogates"
    )


def luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to a card number."""
    weighted = F.transform(
        _split_characters(F.reverse(digits)),
        lambda digit, position: F.when(
            position % 2 == 0, F.translate(digit, string.digits, "0246813579")
        )
        .otherwise(digit)
        .try_cast("int"),
    )
    return F.pmod(
        -F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x), F.lit(10)
    ).cast("string")


def _build_name_mapping(
    secret: bytes, given_names: Sequence[Sequence[str]]
) -> dict[str, str]:
    """Map each name cyclically to the next in its group by HMAC order, so none maps to itself."""
    mapping = {}
    for group in given_names:
        names = {name.lower() for name in group}
        if len(names) < 2 or not names.isdisjoint(mapping):
            raise ValueError(
                "each group of given names needs two or more, and none of another's"
            )
        sorted_names = sorted(
            names, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        mapping |= zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return mapping


def _propose_surrogates(entities: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    """Generate this attempt's candidates, preserving each value's type-identifying `head` and `tail`."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    suffix = (
        F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0))
        .when(
            kind == "surname", F.regexp_extract(value, f"(?<=..){GENDERED_ENDING}$", 0)
        )
        .when(kind == "card", F.right(value, F.lit(1)))
        .otherwise("")
    )
    prefix = F.left(
        value, F.when(kind == "card", 1).when(kind == "access_key", 4).otherwise(0)
    )
    message = F.concat_ws(":", F.lit(attempt), kind, value)
    parts = entities.withColumns(
        {"head": prefix, "tail": suffix, "seed": _hmac(secret, message)}
    )

    body = F.expr(
        "substr(value, length(head) + 1, length(value) - length(head) - length(tail))"
    )
    padding = F.when(
        kind == "surname", "an" * (attempt // _CROWDING_THRESHOLD)
    ).otherwise("")
    characters = _split_characters(F.concat(body, padding))
    replaced = F.transform(
        characters,
        lambda char, position: _pick_replacement_char(
            kind, char, position, _seeded_random(seed, position)
        ),
    )
    parts = parts.withColumn("stem", F.concat("head", F.array_join(replaced, "")))

    octets = F.transform(
        F.split(value, r"\."),
        lambda octet, position: _generate_octet(
            octet, _seeded_random(seed, position), attempt >= _CROWDING_THRESHOLD
        ),
    )
    surrogate = (
        F.when(kind == "ip_address", F.array_join(octets, "."))
        .when(kind == "card", F.concat("stem", luhn_digit(F.col("stem"))))
        .otherwise(F.concat("stem", "tail"))
    )
    return parts.select(*entities.columns, surrogate.alias("surrogate"))


def _pick_replacement_char(
    kind: Column, char: Column, position: Column, random_value: Column
) -> Column:
    """Pick a replacement from the same character class as `char`.

    Area codes and exchanges never start with 0 or 1, and no part of an SSN is all zeros.
    """
    alphabet = (
        F.when((kind == "phone") & position.isin(0, 3), "23456789")
        .when((kind == "ssn") & position.isin(0, 3, 5), "1234578")
        .when(
            kind.isin("secret", "access_key"), _get_character_class(char, _CODE_CLASSES)
        )
        .otherwise(_get_character_class(char, _WORD_CLASSES))
    )
    # For other scripts, fall back to a letter from the same range of 16 Unicode code points.
    range_start = F.ascii(char) - F.ascii(char) % 16
    neighbours = F.transform(
        F.sequence(range_start, range_start + 15),
        lambda code_point: F.decode(
            F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"
        ),
    )
    letters = F.regexp_replace(
        F.array_join(neighbours, ""), r"[^\p{Ll}\p{Lo}\p{Nd}]", ""
    )
    choices = F.coalesce(
        alphabet, F.when(char.rlike(r"[\p{Ll}\p{Lo}\p{Nd}]"), letters), char
    )
    return F.substr(
        choices, (random_value % F.length(choices) + 1).cast("int"), F.lit(1)
    )


def _get_character_class(char: Column, classes: Sequence[str]) -> Column:
    return F.get(
        F.filter(F.lit(list(classes)), lambda char_class: char_class.contains(char)), 0
    )


def _generate_octet(
    octet: Column, random_value: Column, allow_any_length: bool
) -> Column:
    num_digits = F.lit(0) if allow_any_length else F.length(octet)
    min_value, range_size = (
        F.get(F.lit(values_by_length), num_digits)
        for values_by_length in ([1, 1, 10, 100], [223, 9, 90, 124])
    )
    return (min_value + random_value % range_size).cast("string")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_random(seed: Column, position: Column) -> Column:
    digest = F.sha2(F.concat(seed, position.cast("string")), 256)
    return F.conv(F.left(digest, F.lit(12)), 16, 10).cast("long")


def _hmac(secret: bytes, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104), keyed with the SHA-256 of the secret."""
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
