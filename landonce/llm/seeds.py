"""Extracts seeds from texts and joins each shared seed to its earliest occurrence in the corpus.

There are as many seeds as words, so they are shuffled as packed columns instead of rows. A seed's
global position packs its document's `number` and its word position into one integer, so earlier
occurrences have smaller values.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.llm.batches import (
    to_list_array,
    map_arrow_partitions,
    map_text_batches,
    counts_to_offsets,
    slice_text_batches,
)
from landonce.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    mix64,
    sliding_hashes,
)

# A text is smaller than 2 GB, so it has at most 2**30 words.
POSITION_BITS = 30
POSITION_MASK = 2**POSITION_BITS - 1

# Bytes of input text per bucket. Each bucket's seeds are sorted by a single task.
_BUCKET_BYTES = 8 * 1024 * 1024
_SLICES_PER_CHUNK = 8

# Seeds sampled per bucket. A seed whose sample count reaches a quarter of this is a hot key.
_SAMPLES_PER_BUCKET = 200

_PACKED_SCHEMA = "bucket int, places binary, values binary"
_MATCHES_SCHEMA = """number long,
    positions array<int>, sources array<long>, origins array<int>, counts array<int>"""


def find_minimizers(
    words: TokenizedTexts, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-mers in each sliding `window`."""
    hashes = sliding_hashes(words.hashes(), seed_words) | 1
    # Zero out k-mers that cross a text boundary, so windows containing one select no seed.
    hashes[words.remaining()[: len(hashes)] < seed_words] = 0
    is_minimizer = hashes > 0
    if window > 1:
        window_min = _sliding_extremum(np.minimum, np.pad(hashes, window - 1), window)
        is_minimizer &= hashes == _sliding_extremum(np.maximum, window_min, window)
    positions = np.flatnonzero(is_minimizer)
    return positions, hashes[positions]


def link_to_earliest(texts: DataFrame, text_bytes: int, seed_words: int) -> DataFrame:
    """For each (`number`, `text`) row, return the runs of k-mers shared with another document.

    Run i is `counts[i]` consecutive seeds starting at `positions[i]`. They first occur at
    `origins[i]` in document `sources[i]`, which may be the document itself. Most seeds are
    hash-partitioned so that equal seeds reach the same task. To avoid skew, the few frequent seeds
    are distributed evenly and their earliest positions are sent to every task.
    """
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism, text_bytes // _BUCKET_BYTES
    )
    frequent_seeds = _find_frequent_seeds(texts, seed_words, num_buckets, text_bytes)
    earliest_occurrences = _find_earliest_positions(texts, seed_words, frequent_seeds)

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        occurrences = (
            _extract_seed_occurrences(batch, seed_words)
            for batch in slice_text_batches(batches)
        )
        while chunk := list(islice(occurrences, _SLICES_PER_CHUNK)):
            positions, seeds = map(np.concatenate, zip(*chunk))
            yield _partition_into_buckets(
                np.where(np.isin(seeds, frequent_seeds), positions, seeds),
                num_buckets,
                positions,
                seeds,
            )

    def link_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        positions, seeds = map(
            np.concatenate, zip(_concat_packed_columns(batches), earliest_occurrences)
        )
        order = _argsort_repeated_seeds(seeds)
        positions = positions[order]
        starts, counts = find_runs(seeds[order])
        first = np.minimum.reduceat(positions, starts)
        last = np.maximum.reduceat(positions, starts)
        shared_indices = np.flatnonzero(
            np.repeat(first >> POSITION_BITS != last >> POSITION_BITS, counts)
        )
        shared_indices = shared_indices[np.argsort(positions[shared_indices])]
        positions = positions[shared_indices]
        source_positions = np.repeat(first, counts)[shared_indices]
        yield _partition_into_buckets(
            positions >> POSITION_BITS,
            num_buckets,
            positions,
            source_positions - positions,
        )

    seeds = map_arrow_partitions(
        texts, partition_seeds, _PACKED_SCHEMA
    ).repartitionById(num_buckets, "bucket")
    links = map_arrow_partitions(seeds, link_seeds, _PACKED_SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    return map_arrow_partitions(links, _group_by_document, _MATCHES_SCHEMA)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _argsort_repeated_seeds(seeds: np.ndarray) -> np.ndarray:
    """Argsort the seeds, omitting nearly all that occur only once (the majority).

    Sorting values is much faster than `argsort`, so each index is packed into its key's low bits.
    """
    index_mask = 2 ** len(seeds).bit_length() - 1
    keys = seeds & ~index_mask
    keys |= np.arange(len(seeds))
    keys.sort()
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[1:-1] = (keys[1:] ^ keys[:-1]).view(np.uint64) <= index_mask
    order = keys[matches_previous[:-1] | matches_previous[1:]] & index_mask
    return order[np.argsort(seeds[order], kind="stable")]


def _extract_seed_occurrences(
    batch: pa.RecordBatch, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
    word_indices, seeds = find_minimizers(words, seed_words, window=1)
    doc_offsets = (batch["number"].to_numpy() << POSITION_BITS) - words.first[:-1]
    return word_indices + np.repeat(doc_offsets, words.counts)[
        word_indices
    ], seeds.view(np.int64)


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    positions, distances = _concat_packed_columns(batches)
    positions, unique_indices = np.unique(positions, return_index=True)
    starts, counts = find_runs(
        positions - np.arange(len(positions)), distances[unique_indices]
    )
    positions, source_positions = (
        positions[starts],
        positions[starts] + distances[unique_indices[starts]],
    )
    doc_numbers, runs_per_doc = np.unique(
        positions >> POSITION_BITS, return_counts=True
    )
    columns = (
        positions & POSITION_MASK,
        source_positions >> POSITION_BITS,
        source_positions & POSITION_MASK,
        counts,
    )
    yield doc_numbers, *(to_list_array(column, runs_per_doc) for column in columns)


def _find_frequent_seeds(
    texts: DataFrame, seed_words: int, num_buckets: int, text_bytes: int
) -> np.ndarray:
    """Return up to four frequent seeds per bucket. Sampling affects partitioning, never results."""
    samples_per_byte = _SAMPLES_PER_BUCKET * num_buckets / max(text_bytes, 1)

    def sample_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
        return [
            _sample_seeds(words, seed_words, round(samples_per_byte * len(words.data)))
        ]

    counts = (
        map_text_batches(texts.select("text"), sample_batch, "seed long")
        .groupBy("seed")
        .count()
    )
    frequent_seeds = counts.filter(F.col("count") >= _SAMPLES_PER_BUCKET / 4).orderBy(
        F.desc("count")
    )
    return np.array(
        [row.seed for row in frequent_seeds.take(4 * num_buckets)], np.int64
    )


def _sample_seeds(words: TokenizedTexts, seed_words: int, size: int) -> np.ndarray:
    """Sample up to `size` seeds at random positions, hashing only the words they contain."""
    offsets = counts_to_offsets(np.maximum(words.counts - seed_words + 1, 0))
    sample_indices = np.random.default_rng(0).choice(
        offsets[-1], min(size, offsets[-1]), replace=False
    )
    doc_indices = np.searchsorted(offsets, sample_indices, "right") - 1
    word_indices = words.first[doc_indices] + sample_indices - offsets[doc_indices]
    sampled_words = TokenizedTexts(
        words.strings((word_indices[:, None] + np.arange(seed_words)).ravel()),
        WHITESPACE_TRANSLATION,
    )
    return (sliding_hashes(sampled_words.hashes(), seed_words)[::seed_words] | 1).view(
        np.int64
    )


def _find_earliest_positions(
    texts: DataFrame, seed_words: int, query_seeds: np.ndarray
) -> np.ndarray:
    """Return a two-row array for a small set of seeds: earliest global positions, then seeds."""

    def find_occurrences(batch: pa.RecordBatch) -> tuple:
        positions, seeds = _extract_seed_occurrences(batch, seed_words)
        is_match = np.isin(seeds, query_seeds)
        return positions[is_match], seeds[is_match]

    earliest_positions = (
        map_text_batches(texts, find_occurrences, "place long, seed long")
        .groupBy("seed")
        .min("place")
    )
    rows = earliest_positions.collect() if len(query_seeds) else []
    return (
        np.array([(position, seed) for seed, position in rows], np.int64)
        .reshape(-1, 2)
        .T
    )


def _partition_into_buckets(
    keys: np.ndarray, num_buckets: int, *columns: np.ndarray
) -> tuple:
    """Hash-partition the columns by `keys` into one delta-encoded row per non-empty bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    split_columns = (np.split(column[order], starts)[1:] for column in columns)
    return bucket_ids[order[starts]].astype(np.int32), *(
        list(map(_delta_encode, parts)) for parts in split_columns
    )


def _concat_packed_columns(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    columns = {name: [np.empty(0, np.int64)] for name in ("places", "values")}
    for batch in batches:
        for name, parts in columns.items():
            parts.extend(map(_delta_decode, batch[name].to_pylist()))
    return [np.concatenate(parts) for parts in columns.values()]


def _delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode the values and group the bytes by significance to improve compression."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    # Without the copy, `tobytes` would read the transposed bytes one at a time.
    return deltas.view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _delta_decode(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).cumsum()


def _sliding_extremum(
    extremum_fn: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = extremum_fn(values[:-step], values[step:])
        span = span + step
    return values
