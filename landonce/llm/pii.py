"""Replaces PII with realistic surrogates, entirely in the JVM.

Mentions are normalized to a canonical value, so `555-0123` and `555 0123` are the same entity. Each
entity gets one surrogate across the corpus, which is then formatted to match each mention.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
)
from landonce.llm.pii_patterns import (
    PII_PATTERNS,
    GIVEN_NAMES,
    SECRET_LABEL,
    SURNAME,
    build_mention_pattern,
)
from landonce.llm.surrogates import assign_surrogates, luhn_digit
from landonce.operators.joins import join_salted, join_materialized_lookup

_ALPHANUMERIC = r"[\p{L}\p{N}]"


def replace_pii(
    docs: DataFrame, secret: bytes, given_names: Sequence[Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace names, email and IPv4 addresses, phone and card numbers, SSNs and secrets.

    A surrogate preserves the type, script, case and separators of the original. Names keep their
    gender, and card numbers keep their network digit and a valid check digit. The mapping from
    entities to surrogates is one-to-one across the corpus. Once a surname is detected in a document,
    its standalone occurrences in that document are also replaced. `given_names` holds capitalized
    names grouped by script and gender.

    The result depends on the corpus and on `secret`, and cannot be reversed without the secret.
    Query plans contain values derived from it, so treat them and the event log as confidential.

    Returns `key`, `doc_id`, the new `text` and its `replacements` (`kind`, `surrogate`) in order.
    Text without PII is unchanged, null text becomes empty, and duplicate rows get the same result.
    """
    texts = repartition_small_corpus(select_keyed_texts(docs))
    prefix, suffix = build_mention_pattern(given_names)
    pattern = F.concat(F.lit(prefix), "surnames", F.lit(suffix))
    mentions = materialize(_find_mentions(texts, prefix + suffix, pattern, given_names))
    entities = mentions.filter("kind IS NOT NULL").groupBy("kind", "value").count()
    surrogates = assign_surrogates(materialize(entities), secret, given_names)

    edit = F.struct(
        "number",
        "kind",
        F.coalesce(_apply_mention_format(), "mention").alias("surrogate"),
    )
    edits = (
        join_salted(
            mentions.filter("kind IS NOT NULL"), surrogates, ["kind", "value"], "count"
        )
        .unionByName(mentions.filter("kind IS NULL"), allowMissingColumns=True)
        .groupBy("key", "surnames")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    rewritten = _interleave(F.split("text", pattern, -1), F.col("edits.surrogate"))
    pii_edits = F.expr(
        "filter(coalesce(edits, array()), edit -> edit.kind IS NOT NULL)"
    )
    return join_materialized_lookup(texts, materialize(edits), ["key"]).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        F.when(F.isnull("edits"), F.col("text")).otherwise(rewritten).alias("text"),
        F.transform(pii_edits, _to_replacement).alias("replacements"),
    )


def _find_mentions(
    texts: DataFrame,
    base_pattern: str,
    pattern_with_surnames: Column,
    given_names: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per match, indexed by `number` in its text. False positives have null `kind`.

    `surnames` holds the extra regex alternatives that were used to search the text.
    """
    all_given_names = [name for group in given_names for name in group]
    detected_surnames = F.filter(
        "found", lambda word: word.rlike(f"^{SURNAME}$") & ~word.isin(all_given_names)
    )
    alternatives = F.transform(
        F.array_distinct(detected_surnames), lambda name: F.concat(F.lit("|"), name)
    )
    second_pass = F.when(
        F.col("surnames") != "", F.regexp_extract_all("text", pattern_with_surnames, 0)
    )
    mention = F.col("mention")
    return (
        texts.withColumn("found", F.regexp_extract_all("text", F.lit(base_pattern), 0))
        .withColumn("surnames", F.array_join(alternatives, ""))
        .select(
            "key",
            "surnames",
            F.posexplode(F.coalesce(second_pass, "found")).alias("number", "mention"),
        )
        .withColumn("kind", _classify_mention(mention, all_given_names))
        .withColumn("value", _canonicalize_mention(F.col("kind"), mention))
    )


def _classify_mention(mention: Column, given_names: list[str]) -> Column:
    digits = F.regexp_replace(mention, r"\D", "")
    is_luhn_valid = luhn_digit(F.left(digits, F.length(digits) - 1)) == F.right(
        digits, F.lit(1)
    )
    labels = {kind: F.lit(kind) for kind in PII_PATTERNS} | {
        "card": F.when(is_luhn_valid, "card")
    }
    return reduce(
        lambda acc, kind: acc.when(
            mention.rlike(f"^(?:{PII_PATTERNS[kind]})$"), labels[kind]
        ),
        PII_PATTERNS,
        F.when(mention.isin(given_names), "given_name"),
    ).otherwise("surname")


def _canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its entity's canonical value, dropping any phone country code."""
    national_digits = F.regexp_replace(mention, r"^\+(?:1|\d{1,3}(?=\D)|\d\d)|\D", "")
    return (
        F.when(kind.isin("phone", "card", "ssn"), national_digits)
        .when(kind == "secret", F.regexp_replace(mention, f"^{SECRET_LABEL}", ""))
        .when(kind == "access_key", mention)
        .otherwise(F.lower(mention))
    )


def _apply_mention_format() -> Column:
    """Overwrite the mention's alphanumeric characters with the surrogate's, right-aligned.

    Separators, capitalization and any prefix before the value are preserved.
    """
    old_chars, new_chars = (
        F.regexp_extract_all(column, F.lit(_ALPHANUMERIC), 0)
        for column in ("mention", "surrogate")
    )
    prefix = F.slice(
        old_chars, 1, F.greatest(F.size(old_chars) - F.size(new_chars), F.lit(0))
    )
    cased_chars = F.zip_with(
        old_chars,
        F.concat(prefix, new_chars),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(F.col("kind") == "given_name", F.initcap("surrogate"))
        .when(F.col("kind") == "ip_address", F.col("surrogate"))
        .otherwise(_interleave(F.split("mention", _ALPHANUMERIC, -1), cased_chars))
    )


def _to_replacement(edit: Column) -> Column:
    value = F.regexp_replace(edit["surrogate"], f"^{SECRET_LABEL}", "")
    return F.struct(edit["kind"].alias("kind"), value.alias("surrogate"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
