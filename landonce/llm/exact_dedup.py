"""Exact deduplication that avoids skew even when one text dominates the corpus.

Duplicates are aggregated in three stages: per task, per (digest, salt), and across salts. Every
stage groups by the full content, so the digest is only used for partitioning and hash collisions
never merge distinct texts. However often a text occurs, each task shuffles it once, and the final
stage receives it once per salt. Everything runs in the JVM.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
    with_first_flag,
)
from landonce.operators.joins import join_salted, join_materialized_lookup


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks. Literal replacement is much faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), " \n\t\r\v\f", text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = F.xxhash64,
    n_salts: int = 256,
) -> DataFrame:
    """Group documents whose text is identical after `normalize` and select one to keep per group.

    Keeps the document with the longest original text, breaking ties by lowest key. Returns `key`,
    `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (hash of the normalized text).
    Null and empty texts are treated as equal. Duplicate rows all count toward `group_size`, but
    only one row per group is marked `kept`.
    """
    texts = repartition_small_corpus(select_keyed_texts(docs))
    normalized = texts.select(
        "key",
        F.length("text").alias("length"),
        normalize(F.col("text")).alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    groups = materialize(_aggregate_by_content(normalized, n_salts))

    # Join rows to their group by digest, comparing full content only on hash collisions.
    collisions = groups.filter("variant IS NOT NULL").select(
        "digest", F.lit(True).alias("ambiguous")
    )
    members = join_materialized_lookup(
        normalized, materialize(collisions.distinct()), ["digest"]
    ).select(
        "key",
        "digest",
        F.when(F.col("ambiguous"), F.col("content")).alias("variant"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    members = with_first_flag(members, ["key"], "first_row")
    return join_salted(members, groups, ["digest", "variant"], "group_size").select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        doc_id_from_key("winner").alias("keep_id"),
        "group_size",
        F.expr("key = winner AND first_row AS kept"),
        "text_sha256",
    )


def _aggregate_by_content(df: DataFrame, n_salts: int) -> DataFrame:
    """Return one row per distinct content. `variant` holds the content only on hash collisions."""
    sort_key = F.struct((-F.col("length")).alias("shortness"), "key")
    # Salt by partition ID so that the partial aggregate deduplicates within each task.
    salted = df.withColumn("salt", F.spark_partition_id() % n_salts)
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        "digest",
        F.when(has_collision, F.col("content")).alias("variant"),
        F.col("best.key").alias("winner"),
        "group_size",
    )
