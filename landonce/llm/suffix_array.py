"""Build a generalized suffix array and its longest common prefix (LCP) array by prefix doubling.

A suffix's sort key is its first symbol and its rank among the suffixes starting with that symbol.
Tied suffixes share the lowest rank of their group, as in Larsson and Sadakane (2007), so refining
one group never affects another. Each pass orders tied suffixes by the sort keys of the suffixes at
later offsets, and a sequence leaves the loop once it has no tied suffixes. Each sequence ends in a
unique sentinel, so every tie is eventually broken.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.operators.joins import join_salted, join_materialized_lookup
from landonce.operators.running import with_preceding_aggregates

# Doubling the prefix length twice per pass halves the number of shuffles (Dementiev et al., 2008).
_PREFIX_GROWTH_FACTOR = 4


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array of a materialized DataFrame of sequences.

    `sequences` must have a unique long `sequence` and `symbols`, an array of non-negative longs.

    Returns one row per `sequence` and `offset`. Ordering by `symbol` and `rank` gives the suffix
    array. `lcp` and `next_lcp` are the common prefix lengths with the previous and next suffix.
    """
    suffixes = _sort_suffixes(sequences)
    lcp_df = _compute_lcp(suffixes, sequences).selectExpr(
        "stack(2, sequence, offset, lcp, 0, other, offset + shift, 0, lcp)"
        " AS (sequence, offset, lcp, next_lcp)"
    )
    return materialize(
        suffixes.drop("depth")
        .unionByName(lcp_df, allowMissingColumns=True)
        .groupBy("sequence", "offset")
        .agg(
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("symbol", "rank", "lcp", "next_lcp")
            )
        )
    )


def _sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's final `rank` and `depth`, a prefix length at which it is unique."""
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    sort_key = F.struct("symbol", "rank")
    sentinel = F.expr("named_struct('symbol', -1L, 'rank', sequence)")
    has_ties = F.max(F.isnull("depth")).over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    suffixes = sequences.selectExpr(
        "sequence",
        "posexplode(symbols) AS (offset, symbol)",
        "0L AS rank",
        "int(NULL) AS depth",
    )
    resolved_dfs, prefix_length = [], 1
    while True:
        next_keys = [
            F.coalesce(
                F.lead(sort_key, prefix_length * n).over(sequence_window), sentinel
            )
            for n in range(1, _PREFIX_GROWTH_FACTOR)
        ]
        lookahead = F.struct(
            *(key.alias(f"part{n}") for n, key in enumerate(next_keys))
        )
        materialized = materialize(
            suffixes.withColumns({"ahead": lookahead, "open": has_ties})
        )
        resolved_dfs.append(materialized.filter("NOT open").drop("ahead", "open"))
        if materialized.filter("open").isEmpty():
            return materialize(reduce(DataFrame.union, resolved_dfs))
        prefix_length *= _PREFIX_GROWTH_FACTOR
        suffixes = _break_ties(materialized.filter("open"), prefix_length)


def _break_ties(suffixes: DataFrame, depth: int) -> DataFrame:
    """Split each tied group by its `ahead` key, ranking aggregated counts instead of all its rows."""
    keys = ["symbol", "rank", "ahead"]
    group_counts = (
        suffixes.filter("depth IS NULL").groupBy(*keys).agg(F.count("*").alias("n"))
    )
    preceding_count = ("sum", F.col("n"))
    ranked = with_preceding_aggregates(
        group_counts, keys[:2], keys[2:], costly=True, even=True, before=preceding_count
    )
    return join_salted(suffixes, materialize(ranked), keys, "n", "left").selectExpr(
        "sequence",
        "offset",
        "symbol",
        "rank + zeroifnull(before) AS rank",
        f"if(n = 1, {depth}, depth) AS depth",
    )


def _compute_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute each suffix's `lcp` with its predecessor, at `offset` + `shift` in sequence `other`.

    Adjacent suffixes tend to stay adjacent when both advance by one symbol. Each run of such pairs
    is compared in a single pass, which keeps the cost of a long repeat linear.
    """
    predecessors = suffixes.selectExpr(
        "symbol",
        "rank + 1 AS rank",
        "sequence AS other",
        "offset AS start",
        "depth AS bound",
    )
    diagonal_keys = ["sequence", "other", "shift"]
    run_id = F.col("offset") - F.row_number().over(
        Window.partitionBy(diagonal_keys).orderBy("offset")
    )
    runs = (
        suffixes.join(predecessors, ["symbol", "rank"])
        .withColumn("shift", F.expr("start - offset"))
        .withColumn("stretch", run_id)
        .groupBy(*diagonal_keys, "stretch")
        .agg(
            F.expr("min(offset) AS first"),
            F.expr("max(offset) AS last"),
            F.expr("max(offset + least(depth, bound)) - min(offset) AS reach"),
        )
    )

    def with_symbol_slice(
        df: DataFrame, join_key: str, start_expr: str, output_col: str
    ) -> DataFrame:
        # Passing the slice to a generator evaluates it immediately, so the full sequence is never copied.
        return join_materialized_lookup(
            df, sequences.selectExpr(f"sequence AS {join_key}", "symbols"), [join_key]
        ).selectExpr(
            "* EXCEPT (symbols)",
            f"explode(array(slice(symbols, {start_expr} + 1, reach))) AS {output_col}",
        )

    runs_with_symbols = with_symbol_slice(runs, "sequence", "first", "own")
    mismatch_flags = (
        "zip_with(own || array(-1L), theirs, (one, another) -> NOT one <=> another)"
    )
    mismatch_offsets = f"array_compact(transform({mismatch_flags}, (differs, n) -> if(differs, first + n, NULL)))"
    return (
        with_symbol_slice(runs_with_symbols, "other", "first + shift", "theirs")
        .withColumn("stops", F.expr(mismatch_offsets))
        .selectExpr(*diagonal_keys, "stops", "explode(sequence(first, last)) AS offset")
        .withColumn("lcp", F.expr("filter(stops, stop -> stop >= offset)[0] - offset"))
    )
