"""Mix sources by target weight, filling each source's token budget with whole documents.

Each source is repeated for as many full epochs as fit its target. Filling the remainder is a
subset-sum problem, solved on a histogram of document lengths rather than on individual documents: a
source of n tokens has at most sqrt(2n) distinct lengths. Documents of each length are then sampled
using a seeded hash.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.corpus import (
    document_key,
    doc_id_from_key,
    replicate_documents,
    repartition_small_corpus,
)
from landonce.operators.joins import join_salted, join_materialized_lookup
from landonce.operators.running import with_preceding_aggregates, with_row_number

# Token budget reserved for the knapsack solver. The rest is split proportionally across lengths.
_KNAPSACK_TOKENS = 2**16


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's `key`, `source` and `size`, so mix planning does not scan the text.

    `size` is the row's token count and defaults to the number of words separated by ASCII
    whitespace. Null or negative sizes are treated as 0.
    """
    if size is None:
        docs = repartition_small_corpus(docs.select("doc_id", "text", "source"))
        size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    token_count = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    return materialize(
        docs.select(document_key("source").alias("key"), "source", token_count)
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document in `doc_sizes` to include in the mix.

    A budget of `budget_share` times the total token count is split across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed by weight. Sources without a positive weight are excluded, multiple
    weights for one source are summed, and null is treated as a separate source.

    Returns `key`, `doc_id`, `source`, `size`, `source_size`, `target` and `copies`. Copy counts in
    a source differ by at most one, and documents of size 0 get the lower count. Duplicate rows are
    treated as separate documents. The result is deterministic given the rows and `seed`.
    """
    size_counts = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    )
    targets = materialize(
        _compute_source_targets(size_counts, weights, budget_share, max_epochs)
    )
    initial_quotas = join_materialized_lookup(
        size_counts, targets, ["source"]
    ).withColumn("quota", F.lit(0).cast("long"))

    def assign_source_quotas(source_group: pa.Table) -> pa.Table:
        return _assign_quotas(source_group, seed)

    quotas = materialize(
        initial_quotas.groupBy("source").applyInArrow(
            assign_source_quotas, initial_quotas.schema
        )
    )

    docs_with_quotas = join_salted(doc_sizes, quotas, ["source", "size"], "n_docs")
    needs_sampling = F.expr("quota > 0 AND quota < n_docs")
    fixed_selection = docs_with_quotas.filter(~needs_sampling).withColumn(
        "drawn", F.col("quota") > 0
    )
    candidates = docs_with_quotas.filter(needs_sampling).withColumns(
        {"draw": F.xxhash64("key", F.lit(seed)), "tie": F.monotonically_increasing_id()}
    )
    candidates = materialize(candidates)
    ranked = with_row_number(
        candidates, ["source", "size"], ["draw", "tie"], "rank", even=True
    )
    sampled_selection = ranked.withColumn("drawn", F.expr("rank <= quota")).select(
        fixed_selection.columns
    )
    return fixed_selection.union(sampled_selection).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        F.expr("epochs + int(drawn) AS copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `plan`, preserving all columns."""
    return replicate_documents(docs, plan, "source")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the `counts[i]` documents of `sizes[i]` tokens to select for `budget`.

    Most of a large budget is filled with the same fraction of every length, which preserves the
    source's length distribution. The knapsack solver fills the rest as closely as the remaining
    documents allow.
    """
    fraction = max(budget - _KNAPSACK_TOKENS, 0) / max(int(sizes @ counts), 1)
    quotas, token_deficit = np.zeros_like(counts), 0.0
    for size_index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        token_deficit += fraction * sizes[size_index] * counts[size_index]
        quotas[size_index] = min(token_deficit // sizes[size_index], counts[size_index])
        token_deficit -= quotas[size_index] * sizes[size_index]
    return quotas + solve_bounded_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), rng
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total size is closest to `budget`; ties go to the lower total.

    Each count is binary-split into items of 1, 2, 4, ... documents, which can form any number up to
    it. The DP table records the item that first reached each sum, and backtracking through it
    recovers the solution.
    """
    items = []
    for size_index in np.flatnonzero(sizes > 0):
        remaining = min(counts[size_index], budget // sizes[size_index] + 1)
        docs_per_item = 1
        while remaining > 0:
            items.append((size_index, min(docs_per_item, remaining)))
            remaining = remaining - docs_per_item
            docs_per_item = 2 * docs_per_item
    rng.shuffle(items)

    reachable = np.zeros(budget + min(budget, sizes.max(initial=0)) + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_index, (size_index, count) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[size_index] * count
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        size_index, count = items[backpointers[total]]
        selected_counts[size_index] += count
        total -= sizes[size_index] * count
    return selected_counts


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token `target` and the number of full `epochs` that fit in it.

    Uses water-filling: sources reach their cap in order of size per unit weight. The final
    allocation per unit weight is the maximum, over all prefixes of capped sources, of the remaining
    budget divided by the remaining weight.
    """
    source_sizes = size_counts.groupBy("source").agg(
        F.expr("sum(size * n_docs) AS source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = materialize(
        join_materialized_lookup(
            source_sizes, materialize(source_weights), ["source"]
        ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_tokens, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(weight)"
    ).first()
    running_totals = with_preceding_aggregates(
        sources.filter("weight > 0").withColumn(
            "depth", F.expr("source_size / weight")
        ),
        keys=[],
        order=["depth", "source"],
        full_size=("sum", F.col("source_size")),
        full_weight=("sum", F.col("weight")),
    )
    remaining_budget = budget_share * (total_tokens or 0) - max_epochs * F.zeroifnull(
        "full_size"
    )
    remaining_weight = F.greatest(
        (total_weight or 0) - F.zeroifnull("full_weight"), "weight"
    )
    tokens_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(
        F.col("weight") * tokens_per_weight, F.col("source_size") * float(max_epochs)
    )
    return sources.select("source", "source_size", target.alias("target")).withColumn(
        "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
    )


def _assign_quotas(size_counts: pa.Table, seed: int) -> pa.Table:
    """Set `quota` for one source: how many documents of each length get `epochs` + 1 copies."""
    size_counts = size_counts.sort_by("size")
    source = size_counts.slice(0, 1).to_pylist()[0]
    budget = max(round(source["target"]) - source["epochs"] * source["source_size"], 0)
    sizes = size_counts["size"].to_numpy()
    counts = size_counts["n_docs"].to_numpy()
    quotas = fit_budget(sizes, counts, budget, np.random.default_rng(seed % 2**64))
    return size_counts.drop_columns("quota").append_column("quota", pa.array(quotas))
