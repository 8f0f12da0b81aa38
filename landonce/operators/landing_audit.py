"""Audit reports on delivered files, which can run before or alongside ingestion.

`entries` is always the output of `unpack_archives`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.functions.paths import base_name, is_archive, source_name
from landonce.operators.deliveries import mark_ignored, get_path_completions
from landonce.operators.joins import join_lookup, prefilter
from landonce.operators.multisets import compare_multisets
from landonce.sources.archives import (
    IS_VALID_MEMBER,
    IS_LEADING_MEMBER,
    MEMBER_KEYS,
    summarize_archives,
    explode_member_records,
)

# The relative rank error of a reported percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def get_latest_archives(landing_files: DataFrame) -> DataFrame:
    """Return each archive path's latest delivery, by arrival order rather than sender timestamp."""
    return (
        landing_files.filter(is_archive())
        .groupBy("path", base_name().alias("zip_name"))
        .agg(
            F.expr("count(*) AS delivery_count"),
            F.expr("max(delivery_id) AS delivery_id"),
            F.expr("max_by(modification_time, delivery_id) AS modification_time"),
            F.expr("max_by(length, delivery_id) AS length"),
        )
    )


def find_name_collisions(landing_files: DataFrame) -> DataFrame:
    """Return the archive paths that share a base name.

    An identity built from the base name would treat all but the `first_path` as replays.
    `content_count` is the number of distinct file contents with that name.
    """
    paths = (
        landing_files.filter(is_archive())
        .select("path", "delivery_id", F.sha2("content", 256).alias("digest"))
        .groupBy("path", base_name().alias("zip_name"))
        .agg(
            F.expr("min(delivery_id) AS first_delivery_id"),
            F.expr("max_by(digest, delivery_id) AS digest"),
        )
    )
    shared_names = (
        paths.groupBy("zip_name")
        .agg(
            F.expr("count(*) AS path_count"),
            F.expr("count(DISTINCT digest) AS content_count"),
            F.expr("min_by(path, first_delivery_id) AS first_path"),
        )
        .filter("path_count > 1")
    )
    return join_lookup(
        paths.select("path", "zip_name"), shared_names, ["zip_name"], "inner"
    )


def run_preflight_checks(entries: DataFrame) -> DataFrame:
    """Report whether each delivery would be ingested successfully, with supporting counts."""
    return summarize_archives(entries).drop("path", "reason", "leading_members")


def find_resent_members(entries: DataFrame) -> DataFrame:
    """Find valid, non-empty members with identical content delivered under multiple names.

    Identities are name-based, so each extra name duplicates the rows. `entries` needs `payload`.
    """
    return (
        entries.filter("record_count > 0")
        .groupBy(F.sha2("payload", 256).alias("sha256"), "record_count")
        .agg(
            F.expr("count(DISTINCT path, member_name) AS place_count"),
            F.expr("min(delivery_id) AS first_delivery_id"),
        )
        .filter("place_count > 1")
        .selectExpr(
            "sha256",
            "place_count",
            "first_delivery_id",
            "record_count",
            "record_count * (place_count - 1) AS surplus_rows",
        )
    )


def member_size_percentiles(
    entries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of uncompressed member size using a single mergeable sketch.

    The result is empty if there are no members.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary = entries.agg(
        F.percentile_approx("byte_count", fractions, _QUANTILE_ACCURACY).alias(
            "member_bytes"
        ),
        F.count("byte_count").alias("member_count"),
        F.max("byte_count").alias("largest_bytes"),
    )
    return summary.withColumn("percentile", F.lit(list(percentiles))).select(
        F.inline(F.arrays_zip("percentile", "member_bytes")),
        "member_count",
        "largest_bytes",
    )


def find_lost_corrections(entries: DataFrame) -> DataFrame:
    """Find members whose records differ between the latest valid delivery and the ingested one.

    Record order and formatting are ignored. `entries` is read several times.
    """
    valid_members = entries.filter(IS_VALID_MEMBER)
    written_filter = f"FILTER (WHERE {IS_LEADING_MEMBER} AND NOT ignored)"
    redelivered = materialize(
        mark_ignored(valid_members, get_path_completions(entries))
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.expr(f"min(delivery_id) {written_filter} AS kept_delivery_id"),
            F.expr("max(delivery_id) AS latest_delivery_id"),
        )
        .filter("kept_delivery_id != latest_delivery_id")
    )

    def get_records(delivery_id_col: str) -> DataFrame:
        keys_df = redelivered.withColumn("delivery_id", F.col(delivery_id_col))
        members = entries.join(keys_df, ["delivery_id", *MEMBER_KEYS])
        return members.select(*redelivered.columns, F.inline("records"))

    differences = compare_multisets(
        get_records("latest_delivery_id"),
        get_records("kept_delivery_id"),
        redelivered.columns,
    )
    return differences.filter("only_left + only_right > 0").selectExpr(
        *redelivered.columns, "only_left AS missing_rows", "only_right AS outdated_rows"
    )


def reconcile(entries: DataFrame, target: DataFrame) -> DataFrame:
    """Count the missing and surplus rows in `target` for each source among the valid members.

    Members that share a source are combined. `entries` is read several times.
    """
    members = entries.filter(IS_VALID_MEMBER)
    sources = materialize(members.select(source_name().alias("source")).distinct())
    differences = compare_multisets(
        explode_member_records(entries), prefilter(target, sources), ["source"]
    )
    return sources.join(differences, "source", "left").selectExpr(
        "source",
        "zeroifnull(left_rows) AS expected_rows",
        "zeroifnull(right_rows) AS stored_rows",
        "zeroifnull(only_left) AS missing_rows",
        "zeroifnull(only_right) AS surplus_rows",
    )


def field_drift(fields: DataFrame, declared_names: Sequence[str]) -> DataFrame:
    """Count occurrences by field name and JSON type in the output of `extract_document_fields`."""
    return (
        fields.groupBy("field_name", "json_type")
        .agg(
            F.expr("sum(record_count) AS record_count"),
            F.expr("count(*) AS document_count"),
            F.expr("min(document_id) AS first_document_id"),
        )
        .withColumn("declared", F.col("field_name").isin(*declared_names))
    )
