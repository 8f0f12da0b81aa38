"""Skew-resistant joins that avoid shuffling large tables when input sizes allow."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import estimate_input_bytes
from landonce.functions.hashing import row_hash
from landonce.settings import MAX_BLOCKS, get_block_rows, broadcast_bytes

# Maximum number of 64-bit slots in a Bloom filter, stored one per row.
_BLOOM_FILTER_SLOTS = 2**19

# Maximum uncompressed size of a broadcast table, as a multiple of the limit on its stored size.
_MAX_EXPANSION = 6


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the input, unless it is tiny.

    Spark estimates a table's size from its compressed bytes and the fraction of columns selected,
    so it could otherwise collect and broadcast names that take hundreds of megabytes in memory.
    """
    return df if _is_tiny(df) else df.hint("shuffle_merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to `lookup`, which has at most one row per key, using null-safe equality.

    Adaptive execution splits a hot key over many tasks only if both sides come straight from a
    shuffle and no later step relies on the join's partitioning. A plain join often fails to qualify:
    a lookup just grouped by the keys skips its shuffle, and so does a downstream aggregation.
    Null-safe keys are hashed differently, so this join can always be split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_lookup`, but broadcast a materialized lookup if it is small, avoiding a shuffle."""
    return join_lookup(
        df, F.broadcast(lookup) if _fits_broadcast(lookup) else lookup, keys, how
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like `join_lookup`, for a materialized lookup with per-key row counts in `count_col`.

    A small lookup is broadcast to avoid a shuffle. Otherwise the hottest keys are salted, and only
    their lookup rows are replicated. All other keys are joined unsalted; none of them can exceed
    the larger of one block and 1/`MAX_BLOCKS` of the rows.
    """
    if _fits_broadcast(lookup):
        return join_lookup(df, F.broadcast(lookup), keys, how)
    num_salts = F.least(
        F.ceil(F.col(count_col) / get_block_rows(df.sparkSession)), F.lit(MAX_BLOCKS)
    )
    top_keys = (
        lookup.filter(num_salts > 1).orderBy(F.desc(count_col), *keys).limit(MAX_BLOCKS)
    )
    hot_keys = F.broadcast(top_keys.select(*keys, num_salts.alias("_salts")))

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        return join_lookup(side, hot_keys, keys).selectExpr(
            "* EXCEPT (_salts)", f"{salt} AS _salt"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join_lookup(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop nearly all rows whose key is not in `keys_df`, without shuffling `df`.

    If `keys_df` is too large to broadcast, a fixed-size Bloom filter is broadcast instead. It allows
    false positives, which become common beyond a few million keys, so an exact join must follow.
    """
    if _fits_broadcast(keys_df):
        return join_lookup(df, F.broadcast(keys_df), keys_df.columns, "left_semi")
    return _apply_bloom_filter(df, keys_df)


def prefilter_with_bounds(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like `prefilter`, but add a min/max filter on each key column to enable file skipping."""
    bounds = keys_df.agg(
        *(F.array(F.min(key), F.max(key)) for key in keys_df.columns)
    ).first()
    for key, (lower, upper) in zip(keys_df.columns, bounds):
        df = df.filter(F.col(key).between(F.lit(lower), F.lit(upper)) | F.isnull(key))
    return prefilter(df, keys_df)


def semi_join_selective(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join wide rows when few match `keys_df`. Only candidate matches are shuffled."""
    if _fits_broadcast(keys_df):
        return join_lookup(df, F.broadcast(keys_df), keys_df.columns, "left_semi")
    return join_lookup(
        _apply_bloom_filter(df, keys_df), keys_df, keys_df.columns, "left_semi"
    )


def semi_join_unselective(
    df: DataFrame, keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi join wide rows when nearly all match `keys_df`.

    When `keys_df` is large, the unmatched keys are often few. They are found from the key columns
    alone. The smaller key set is broadcast, and `df` is shuffled only if both sets are too large.
    """
    if df.isStreaming or _fits_broadcast(keys_df, expansion=1):
        return df.join(keys_df, keys, "left_semi")
    df = df.filter(reduce(operator.and_, map(F.isnotnull, keys)))
    keys_df = materialize(keys_df.select(*keys))
    unmatched_df = materialize(
        df.select(*keys).join(hint_shuffle_join(keys_df), keys, "left_anti")
    )
    candidates = (unmatched_df, "left_anti"), (keys_df, "left_semi")
    smaller, how = min(
        candidates, key=lambda candidate: estimate_input_bytes(candidate[0])
    )
    smaller = (
        F.broadcast(smaller) if _fits_broadcast(smaller) else hint_shuffle_join(smaller)
    )
    return df.join(smaller, keys, how)


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    key_hash = row_hash(keys_df.columns)
    slot = F.pmod(key_hash, F.lit(_BLOOM_FILTER_SLOTS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    single_bits = (
        F.call_function("shiftleft", F.expr("1L"), position) for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (slot == F.col("_slot")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _is_tiny(df: DataFrame) -> bool:
    is_flat = "array<" not in df.schema.simpleString()
    return is_flat and estimate_input_bytes(df) <= broadcast_bytes(df.sparkSession) / 10


def _fits_broadcast(df: DataFrame, expansion: int = _MAX_EXPANSION) -> bool:
    """Return whether `df` is small enough to broadcast.

    Compressed size can be misleading, so all but tiny, flat tables are also measured uncompressed.
    """
    stored_bytes = estimate_input_bytes(df)
    threshold = broadcast_bytes(df.sparkSession)
    if stored_bytes > threshold:
        return False
    if _is_tiny(df):
        return True
    uncompressed_bytes = df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()[0]
    return uncompressed_bytes <= expansion * threshold
