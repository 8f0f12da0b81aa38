"""Hashes consistent with row equality: null equals null, NaN equals NaN and 0.0 equals -0.0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash for sketches. Includes null flags, since `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's SHA-256 hex digest over the given non-nested columns."""
    dtypes = dict(df.dtypes)
    normalized_cols = [
        (F.col(name) + 0.0).alias(name) if dtypes[name] in ("double", "float") else name
        for name in columns
    ]
    return F.sha2(F.to_json(F.struct(*normalized_cols)), 256)


def multiset_digest(digest_col: str) -> Column:
    """Aggregate row digests into an order-independent, duplicate-sensitive 128-bit digest.

    Each half of a digest is hashed to 64 bits and summed, which allows partial aggregation for
    groups of any size.
    """
    halves = (F.xxhash64(F.substring(digest_col, start, 32)) for start in (1, 33))
    return F.concat_ws(":", *(F.sum(half.cast("decimal(28,0)")) for half in halves))
