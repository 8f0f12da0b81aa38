"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that meets the
containment threshold must contain one of the window's rarest shingles, known as its prefix. Only
prefix shingles are joined, so phrases that are common in the corpus do not generate candidates.
Candidates must pass length and position filters, and are then verified by comparing words rather
than hashes.

The corpus is scanned twice and never shuffled: once to count the benchmark's shingles, and once to
extract the context around each prefix shingle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.batches import to_list_array, map_text_batches, concat_ranges
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
)
from landonce.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from landonce.llm.words import LOWER_ALNUM_TRANSLATION, TokenizedTexts, sliding_hashes
from landonce.operators.joins import join_salted, join_materialized_lookup

_WINDOWS_SCHEMA = "item_id string, words array<string>, width int, shingles array<long>"
_PROBES_SCHEMA = """key binary, n_words long,
    probes array<struct<shingle long, position long, context_start long, context array<string>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the words in each document that match a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the entire item if it is shorter. It matches
    a document span of the same length that contains at least `min_containment` of its shingles at
    the same offsets; 1.0 requires an exact match.

    Returns `key`, `doc_id`, `n_words`, `hit_words` (sorted zero-based positions of the words in any
    matching span) and `item_ids` (sorted strings). Null or empty text in either table has no words.
    Duplicate items count once. Items with a null ID contribute to `hit_words` but not `item_ids`.
    """
    if not 0 < min_containment <= 1 or not 1 <= shingle_words <= window_words:
        raise ValueError(
            "need 0 < min_containment <= 1 and 1 <= shingle_words <= window_words"
        )
    texts = repartition_small_corpus(select_keyed_texts(docs))
    windows = materialize(
        _build_distinct_windows(benchmark, window_words, shingle_words)
    )
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        shingle_words
    ]

    prefixes = materialize(
        _build_prefix_index(
            windows, _count_shingles(texts, windows, widths), min_containment
        )
    )
    probe_batch = partial(
        _extract_probes,
        broadcast_bloom_filter(prefixes, "shingle"),
        widths,
        window_words,
    )
    doc_probes = materialize(map_text_batches(texts, probe_batch, _PROBES_SCHEMA))
    hits = (
        _find_window_matches(doc_probes, prefixes)
        .groupBy("key")
        .agg(
            F.expr(
                "array_distinct(flatten(collect_set(sequence(start, last)))) AS hit_words"
            ),
            F.expr("array_distinct(flatten(collect_set(item_ids))) AS item_ids"),
        )
    )
    return join_materialized_lookup(
        doc_probes.drop("probes"), materialize(hits), ["key"]
    ).select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "n_words",
        F.expr("sort_array(coalesce(hit_words, array())) AS hit_words"),
        F.expr("sort_array(coalesce(item_ids, array())) AS item_ids"),
    )


def _build_distinct_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = map_text_batches(
        items, partial(_extract_windows, window_words, shingle_words), _WINDOWS_SCHEMA
    )
    return windows.groupBy("words", "width", "shingles").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _count_shingles(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the corpus frequency of each benchmark `shingle`, omitting those that never occur."""
    bloom_filter = broadcast_bloom_filter(
        windows.select(F.explode("shingles").alias("shingle")), "shingle"
    )

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, shingles = _find_shingles(
            TokenizedTexts(batch["text"], LOWER_ALNUM_TRANSLATION), bloom_filter, widths
        )
        return np.unique(shingles, return_counts=True)

    counts = map_text_batches(texts.select("text"), count_batch, "shingle long, n long")
    return materialize(counts.groupBy("shingle").agg(F.sum("n").alias("frequency")))


def _build_prefix_index(
    windows: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Return one row per window and prefix shingle, excluding shingles absent from the corpus.

    A matching span can miss at most `size - needed` of a window's shingles, so it must contain one
    of the `size - needed + 1` rarest.
    """
    shingles = windows.selectExpr(
        "words", "width", "item_ids", "posexplode(shingles) AS (offset, shingle)"
    )
    sort_key = F.struct(
        F.zeroifnull("frequency").alias("frequency"), "shingle", "offset"
    )
    return (
        join_materialized_lookup(shingles, frequencies, ["shingle"])
        .groupBy("words", "width", "item_ids")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("rarest"))
        .withColumn(
            "needed", F.ceil(F.round(F.size("rarest") * min_containment, 9)).cast("int")
        )
        .selectExpr(
            "* EXCEPT (rarest)", "inline(slice(rarest, 1, size(rarest) - needed + 1))"
        )
        .filter("frequency > 0")
    )


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document spans (`start` to `last`, inclusive) that match a benchmark window."""
    probes = doc_probes.selectExpr("key", "n_words", "inline(probes)")
    window = F.struct("words", "width", "needed", "offset", "item_ids")
    index = prefixes.groupBy("shingle", "frequency").agg(
        F.collect_list(window).alias("windows")
    )
    overlap_sql = """size(filter(sequence(1, size(words) - width + 1),
        n -> slice(words, n, width) = slice(context, int(start - context_start) + n, width)))"""
    return (
        join_salted(probes, materialize(index), ["shingle"], "frequency")
        .selectExpr("* EXCEPT (windows)", "inline(windows)")
        .filter("n_words >= size(words)")
        .withColumn("start", F.expr("position - offset"))
        .withColumn("last", F.expr("start + size(words) - 1"))
        .filter(
            f"CASE WHEN start >= 0 AND last < n_words THEN {overlap_sql} END >= needed"
        )
    )


def _extract_windows(
    window_words: int, shingle_words: int, items: pa.RecordBatch
) -> tuple:
    words = TokenizedTexts(items["text"], LOWER_ALNUM_TRANSLATION)
    windows_per_item = np.maximum(
        words.counts - window_words + 1, np.minimum(words.counts, 1)
    )
    item_indices = np.repeat(np.arange(len(items)), windows_per_item)
    starts = concat_ranges(words.first[:-1], windows_per_item)
    sizes = np.minimum(words.counts[item_indices], window_words)
    widths = np.minimum(sizes, shingle_words)

    shingles_per_window = sizes - widths + 1
    positions = concat_ranges(starts, shingles_per_window)
    hashes = words.hashes()
    shingles = np.empty(len(positions), np.uint64)
    for width in np.unique(widths):
        mask = np.repeat(widths == width, shingles_per_window)
        shingles[mask] = sliding_hashes(hashes, width)[positions[mask]]
    return (
        items["item_id"].take(item_indices),
        to_list_array(words.strings(concat_ranges(starts, sizes)), sizes),
        widths,
        to_list_array(shingles.view(np.int64), shingles_per_window),
    )


def _find_shingles(
    words: TokenizedTexts, wanted: Broadcast, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of shingles that pass the `wanted` Bloom filter.

    Results are sorted by position.
    """
    hashes = words.hashes()
    remaining = words.remaining()
    positions, matched_hashes = [], []
    for width in widths:
        shingles = sliding_hashes(hashes, width)
        candidates = probe_bloom_filter(wanted.value, shingles)
        positions.append(candidates[remaining[candidates] >= width])
        matched_hashes.append(shingles[positions[-1]].view(np.int64))
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(matched_hashes)[order]


def _extract_probes(
    wanted: Broadcast, widths: list[int], window_words: int, batch: pa.RecordBatch
) -> tuple:
    """Extract each document's prefix shingles, with enough context for any enclosing window."""
    words = TokenizedTexts(batch["text"], LOWER_ALNUM_TRANSLATION)
    positions, shingles = _find_shingles(words, wanted, widths)
    doc_indices = np.searchsorted(words.first, positions, "right") - 1
    doc_starts = words.first[doc_indices]
    starts = np.maximum(positions - window_words + 1, doc_starts)
    sizes = np.minimum(positions + window_words, words.first[doc_indices + 1]) - starts
    contexts = to_list_array(words.strings(concat_ranges(starts, sizes)), sizes)
    probes = pa.StructArray.from_arrays(
        [shingles, positions - doc_starts, starts - doc_starts, contexts],
        ["shingle", "position", "context_start", "context"],
    )
    return (
        batch["key"],
        words.counts,
        to_list_array(probes, np.bincount(doc_indices, minlength=len(batch))),
    )
