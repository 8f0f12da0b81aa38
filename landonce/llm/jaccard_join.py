"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute one hash per band of each document's MinHash signature. Documents with the same words are
   deduplicated into one node, so any number of exact duplicates costs the same as one.
2. Shuffle nodes by band hash. Nodes that share an LSH bucket are candidate pairs.
3. Verify candidates against their full n-gram sets. Pairs are never materialized: nodes are grouped
   into blocks by their largest bucket, and each pair of blocks sharing a bucket forms a tile, which
   one task verifies by matrix multiplication. This spreads a large bucket over many bounded tiles.
4. Each tile returns per-node link counts and a spanning forest. The connected components of these
   forests are the duplicate clusters.

Counting links among distinct near-duplicates is quadratic in their number. If only the clusters are
needed, the members of a hot bucket are first verified against its leader. Nodes that land in the
same preliminary cluster (`family`) need no further comparison with each other, so a hot bucket of
highly similar documents takes linear time.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.batches import (
    to_list_array,
    map_text_batches,
    counts_to_offsets,
    concat_ranges,
)
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
    with_first_flag,
)
from landonce.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    mix64,
    sliding_hashes,
)
from landonce.operators.components import connected_components, merge_edges
from landonce.operators.joins import join_salted, join_materialized_lookup

# Approximate maximum number of n-grams per block, including a fixed overhead per document.
_BLOCK_NGRAMS = 1_000_000
_NGRAMS_PER_NODE = 200

# Buckets with more nodes than this are treated as hot (skewed).
_CROWD = 1000

# Chunk dimensions for a tile's matrix multiplication.
_MATRIX_ROWS, _MATRIX_COLUMNS = 512, 1024


class LSHBanding(NamedTuple):
    """A MinHash signature layout of `bands` bands with `rows` values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> LSHBanding:
    """Choose the longest bands that reach `recall` at `threshold`, to minimize false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if LSHBanding(bands, rows).recall(threshold) >= recall:
                return LSHBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 160,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on ASCII whitespace; n-grams are compared by 64-bit hash. A text
    shorter than an n-gram counts as one n-gram, so all texts without words, including nulls, are
    duplicates of each other. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability. Pairs below the threshold are never linked.

    Returns `key`, `doc_id`, `class_id` (the minimum id in the connected component), `n_links`
    (links to other rows, including duplicate rows; only with `count_links`) and `kept`, which is
    true for one row per component.
    """
    texts = select_keyed_texts(docs)
    signature_fn = partial(
        _compute_signatures, ngram_words, choose_banding(threshold, recall, max_hashes)
    )
    schema = "key binary, content binary, n_grams long, buckets array<long>"
    signatures = with_first_flag(
        map_text_batches(repartition_small_corpus(texts), signature_fn, schema),
        ["key"],
        "first_row",
    )
    nodes = materialize(
        signatures.groupBy("content", "n_grams", "buckets").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
    )
    has_duplicate_rows = not signatures.filter("NOT first_row").isEmpty()

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        with_text = join_materialized_lookup(
            texts.toDF("node", "text"), materialize(assignments), ["node"], "inner"
        )
        if has_duplicate_rows:
            with_text = with_text.dropDuplicates(["node", "block", "partners"])
        return materialize(_verify_tiles(with_text, ngram_words, threshold))

    candidates = materialize(_candidates(nodes))
    forests = []
    preclustered = candidates.withColumn("family", F.lit(None).cast("binary"))
    if (
        not count_links
        and not (hot_candidates := preclustered.filter("size(crowds) > 0")).isEmpty()
    ):
        forests.append(
            verify_candidates(_assign_leader_tiles(hot_candidates)).select(
                "node", "root"
            )
        )
        leader_components = materialize(
            connected_components(forests[0]).toDF("node", "family")
        )
        preclustered = join_materialized_lookup(candidates, leader_components, ["node"])
    verified = verify_candidates(_assign_tiles(preclustered))
    components = connected_components(
        reduce(DataFrame.union, forests, verified.select("node", "root"))
    )
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(components.join(link_counts, "node", "left"))

    duplicate_nodes = join_materialized_lookup(
        nodes.select("content", "node", "copies"), linked_nodes, ["node"]
    )
    duplicate_nodes = materialize(
        duplicate_nodes.filter("copies > 1 OR component IS NOT NULL")
    )
    canonical_key = F.coalesce("component", "node", "key")
    result = join_salted(
        signatures, duplicate_nodes, ["content"], "copies", "left"
    ).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        doc_id_from_key(canonical_key).alias("class_id"),
        F.expr("zeroifnull(copies - 1) + zeroifnull(links) AS n_links"),
        (F.col("first_row") & (F.col("key") == canonical_key)).alias("kept"),
    )
    return result if count_links else result.drop("n_links")


def _candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with their shared `buckets`, hot buckets (`crowds`) and largest (`anchor`)."""
    bucket_members = nodes.select(
        "node", "n_grams", "copies", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    return (
        join_salted(bucket_members, shared_buckets, ["bucket"], "count")
        .groupBy("node", "n_grams", "copies")
        .agg(
            F.expr("collect_list(bucket) AS buckets"),
            F.expr(f"collect_list(if(count > {_CROWD}, bucket, NULL)) AS crowds"),
            F.expr("max(struct(count, bucket)).bucket AS anchor"),
        )
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each node to a bounded-size `block` of nodes with the same `anchor` and `family`."""
    group_keys = ["anchor", "family"]
    # More blocks mean smaller tiles but more text replication. The square root balances the two.
    blocks_by_size = F.sum(F.col("n_grams") + _NGRAMS_PER_NODE) / _BLOCK_NGRAMS
    n_blocks = F.ceil(F.greatest(blocks_by_size, F.sqrt(F.count("*")) / 8)).alias(
        "parts"
    )
    large_groups = (
        candidates.groupBy(*group_keys)
        .agg(n_blocks, F.count("*").alias("n"))
        .filter("parts > 1")
    )
    block_id = F.xxhash64(
        *group_keys, F.expr("pmod(xxhash64(node), coalesce(parts, 1))")
    ).alias("block")
    return join_salted(
        candidates, materialize(large_groups), group_keys, "n", "left"
    ).select(*candidates.columns, block_id)


def _assign_leader_tiles(hot_candidates: DataFrame) -> DataFrame:
    """Pair each block with block 0, which holds the leaders (minimum nodes) of its hot buckets."""
    bucket_members = _assign_blocks(hot_candidates).selectExpr(
        "node", "block", "explode(crowds) AS bucket"
    )
    leaders = bucket_members.groupBy("bucket").agg(
        F.expr("min(node) AS leader"), F.expr("count(*) AS n")
    )
    tile_sides_expr = "stack(2, node, block, array(0L), leader, 0L, array(block)) AS (node, block, partners)"
    return (
        join_salted(bucket_members, materialize(leaders), ["bucket"], "n")
        .selectExpr(tile_sides_expr, "bucket", "1L AS copies")
        .groupBy("node", "copies", "block", "partners")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each node a `block` and `partners`: blocks in its buckets but outside its `family`."""
    bucket_members = _assign_blocks(candidates).selectExpr(
        "node", "copies", "family", "block", "explode(buckets) AS bucket"
    )
    partner_blocks_expr = (
        "filter(present, other -> (other.family = family) IS NOT TRUE).block AS blocks"
    )
    multi_block_buckets = (
        bucket_members.groupBy("bucket")
        .agg(
            F.expr("collect_set(struct(family, block)) AS present"),
            F.expr("count(*) AS n"),
        )
        .filter("size(present) > 1")
        .withColumn("family", F.explode(F.array_distinct("present.family")))
        .selectExpr("bucket", "family", "n", partner_blocks_expr)
    )
    self_pair_expr = "if(family IS NULL, array(block), array())"
    return (
        join_salted(
            bucket_members,
            materialize(multi_block_buckets),
            ["bucket", "family"],
            "n",
            "left",
        )
        .groupBy("node", "copies", "family", "block")
        .agg(
            F.expr("collect_list(bucket) AS buckets"),
            F.expr(
                f"array_union({self_pair_expr}, flatten(collect_list(blocks))) AS partners"
            ),
        )
        .filter("size(partners) > 0")
        .drop("family")
    )


def _verify_tiles(
    candidates: DataFrame, ngram_words: int, threshold: float
) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, ngram_words, threshold)

    tile_rows = candidates.selectExpr(
        "* EXCEPT (partners)", "explode(partners) AS partner"
    ).selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return tile_rows.groupBy("low", "high").applyInArrow(
        verify, "node binary, root binary, links long"
    )


def _verify_tile(tile: pa.Table, ngram_words: int, threshold: float) -> pa.Table:
    """Find links between a tile's two blocks, or within its only block. Tiles share no pairs."""
    (batch,) = tile.combine_chunks().to_batches()
    ngram_sets = _HashSetBatch(*_hash_ngrams(batch["text"], ngram_words))
    bucket_sets = _HashSetBatch(
        batch["buckets"].flatten().to_numpy(),
        batch["buckets"].value_lengths().to_numpy(),
    )
    block_ids = batch["block"].to_numpy()
    copies = batch["copies"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == batch[side][0].as_py()) for side in ("low", "high")
    )

    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for chunk in np.array_split(low_rows, math.ceil(len(low_rows) / _MATRIX_ROWS)):
        intersections = ngram_sets.intersections(chunk, high_rows)
        unions = (
            ngram_sets.sizes[chunk, None] + ngram_sets.sizes[high_rows] - intersections
        )
        adjacency = (intersections / unions >= threshold) & (
            bucket_sets.intersections(chunk, high_rows) > 0
        )
        if low_rows[0] == high_rows[0]:
            adjacency &= chunk[:, None] < high_rows
        link_counts[chunk] += adjacency @ copies[high_rows]
        link_counts[high_rows] += copies[chunk] @ adjacency
        src, dst = np.nonzero(adjacency)
        roots = merge_edges(roots, chunk[src], high_rows[dst])
    linked_rows = np.flatnonzero(link_counts)
    nodes = batch["node"]
    return pa.table(
        {
            "node": nodes.take(linked_rows),
            "root": nodes.take(roots[linked_rows]),
            "links": link_counts[linked_rows],
        }
    )


class _HashSetBatch:
    """Sets of 64-bit values, built from a flat array, with vectorized intersection counts."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        order = np.argsort(values, kind="stable")
        values = values[order]
        set_ids = np.repeat(np.arange(len(counts)), counts)[order]
        is_new_value = np.append(True, values[1:] != values[:-1])
        is_distinct = is_new_value | np.append(True, set_ids[1:] != set_ids[:-1])
        set_ids = set_ids[is_distinct]
        is_new_value = is_new_value[is_distinct]
        self.sizes = np.bincount(set_ids, minlength=len(counts))
        is_shared = ~(is_new_value & np.append(is_new_value[1:], True))
        self._owners = set_ids[is_shared]
        self._columns = np.cumsum(is_new_value[is_shared]) - 1

    def intersections(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes. Not valid for a set paired with itself."""
        counts = np.zeros((len(left_ids), len(right_ids)))
        n_columns = self._columns.max(initial=-1) + 1
        for start in range(0, n_columns, _MATRIX_COLUMNS):
            entries = slice(
                *np.searchsorted(self._columns, [start, start + _MATRIX_COLUMNS])
            )
            membership = np.zeros(
                (len(self.sizes), min(n_columns - start, _MATRIX_COLUMNS)), np.float32
            )
            membership[self._owners[entries], self._columns[entries] - start] = 1
            counts += membership[left_ids] @ membership[right_ids].T
        return counts


def _hash_ngrams(texts: pa.Array, ngram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes and the n-gram count per text (always at least one)."""
    words = TokenizedTexts(pc.utf8_lower(texts), WHITESPACE_TRANSLATION)
    starts = words.first[:-1] + ngram_words * np.arange(len(texts))
    padded = np.zeros(len(words) + ngram_words * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - ngram_words + 1, 1)
    return sliding_hashes(padded, ngram_words)[concat_ranges(starts, counts)], counts


def _compute_signatures(
    ngram_words: int, banding: LSHBanding, batch: pa.RecordBatch
) -> tuple:
    ngram_hashes, counts = _hash_ngrams(batch["text"], ngram_words)
    starts = counts_to_offsets(counts)[:-1]
    content_digests = [
        xxhash.xxh3_128_digest(doc_hashes)
        for doc_hashes in np.split(ngram_hashes, starts[1:])
    ]

    # The hashes are already uniform, so multiplying by an odd number is an adequate permutation.
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    hashes32 = ngram_hashes.astype(np.uint32)
    permuted = np.empty(len(ngram_hashes), np.uint32)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes32, multiplier, out=permuted), starts)
        for multiplier in mix64(seeds).astype(np.uint32) | 1
    ]
    buckets = mix64(seeds[: banding.bands, None])
    for row in np.reshape(minhashes, (banding.rows, banding.bands, len(batch))):
        buckets = mix64(buckets ^ row)
    bucket_lists = to_list_array(
        buckets.T.ravel().view(np.int64), np.full(len(batch), banding.bands)
    )
    return batch["key"], content_digests, counts, bucket_lists
