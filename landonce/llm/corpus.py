"""Build document keys and apply an operator's decisions back to the source table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.cluster.tasks import spread
from landonce.operators.joins import join_salted, join_materialized_lookup
from landonce.operators.running import with_row_number

_SIGN_BIT = -(2**63)

# Text processing is CPU-intensive, so even this much input keeps a core busy for seconds.
_TEXT_BYTES_PER_CORE = 4 * 1024 * 1024


def document_key(*extra_cols: str) -> Column:
    """Build a 16-byte key from `doc_id`, `text` and `extra_cols` that sorts in `doc_id` order."""
    id_hex = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(_SIGN_BIT)), 16, "0")
    sort_prefix = F.coalesce(F.concat(F.lit("00"), id_hex), F.lit("F" * 18))
    columns = ["text", *extra_cols]
    content_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.unhex(F.concat(sort_prefix, F.lpad(F.hex(content_hash), 14, "0")))


def doc_id_from_key(key: str | Column) -> Column:
    """Extract the `doc_id` from a document key."""
    doc_id = (
        F.conv(F.hex(F.substring(key, 2, 8)), 16, -10)
        .cast("long")
        .bitwiseXOR(_SIGN_BIT)
    )
    return F.when(F.hex(F.substring(key, 1, 1)) == "00", doc_id)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `key` and `text`, replacing null text with an empty string."""
    return docs.select(
        document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )


def repartition_small_corpus(texts: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores. A large corpus is not shuffled."""
    return spread(texts, _TEXT_BYTES_PER_CORE)


def with_first_flag(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Materialize `df` and add `flag_col`, which is true for exactly one row per key."""
    rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    groups = rows.groupBy(*keys).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    joined = join_salted(
        rows, materialize(groups.filter("_rows > 1")), keys, "_rows", "left"
    )
    return joined.select(
        *df.columns, F.expr("coalesce(_row = _first, true)").alias(flag_col)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on the document key, preserving all columns."""
    keys = materialize(rejected.select("key").distinct())
    return join_materialized_lookup(
        _pack_rows(docs, document_key()), keys, ["key"], "left_anti"
    ).select("row.*")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Replicate each row of `docs` as specified by `decisions`, preserving all columns.

    `decisions` has a `key` and a `copies` count per row. `extra_cols` lists any additional columns
    used to build the key. Rows with the same key split their total copies as evenly as possible.
    """
    totals = decisions.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("total")
    )
    changed = materialize(totals.filter("total != n_rows"))
    rows = join_salted(
        _pack_rows(docs, document_key(*extra_cols)), changed, ["key"], "n_rows", "left"
    )
    has_remainder = F.expr("coalesce(total % n_rows, 0) > 0")
    copy_counts = rows.filter(~has_remainder).selectExpr(
        "row", "coalesce(total DIV n_rows, 1) AS copies"
    )
    if not changed.filter(has_remainder).isEmpty():
        remainder_rows = materialize(
            rows.filter(has_remainder).withColumn(
                "tie", F.monotonically_increasing_id()
            )
        )
        remainder_rows = remainder_rows.withColumn(
            "content", F.xxhash64(F.to_json("row"))
        )
        numbered = with_row_number(remainder_rows, ["key"], ["content", "tie"], "n")
        copy_counts = copy_counts.union(
            numbered.selectExpr("row", "(total + n_rows - n) DIV n_rows")
        )
    return copy_counts.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def _pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a struct to avoid column name collisions in joins."""
    return docs.select(F.struct("*").alias("row"), key.alias("key"))
