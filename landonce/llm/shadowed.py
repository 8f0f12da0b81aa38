"""Find sources of passages whose seeds first occur in shorter matches in other documents.

Joining unmatched seeds to every document that contains them would compare all documents that share
a phrase. However, a source shares the seeds at both ends of a passage, and identical seeds have the
same first occurrence. Each span is therefore keyed by the pair of locations where its endpoints
first occur, and is aligned against earlier spans with the same pair key, earliest first, until it
is covered or no candidates remain.

Spans are at most twice the minimum passage length; longer passages are found by extending a span.
Edits near the ends of a passage can leave less than the minimum length between its outer seeds, so
spans down to half that length are also looked up. These only yield their earliest full match.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, count, groupby
from operator import attrgetter, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.batches import (
    map_arrow_partitions,
    map_text_batches,
    counts_to_offsets,
    concat_ranges,
)
from landonce.llm.chaining import Aligner, Anchor, MatchCriteria
from landonce.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from landonce.llm.seeds import POSITION_BITS, POSITION_MASK, find_runs
from landonce.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, mix64
from landonce.operators.joins import join_salted
from landonce.settings import get_shuffle_partitions

_BATCH_ROWS = 1000
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_RANGE_FIELDS = (
    "start int, end int, core_start int, core_end int, open_start int, open_end int"
)
_SPANS_SCHEMA = f"pair long, number long, {_RANGE_FIELDS}"


class _Span(NamedTuple):
    """The word range [`start`, `end`) of a document, from one run of shared seeds to another.

    Any passage between those runs contains the core range. The open range spans the seeds that
    occur in an earlier document but overlap no passage, and is empty if there are none.
    """

    pair: int
    number: int
    start: int
    end: int
    core_start: int
    core_end: int
    open_start: int
    open_end: int
    text: bytes

    def core(self, words: list[bytes]) -> set[bytes]:
        return set(words[self.core_start - self.start : self.core_end - self.start])


def find_additional_candidates(
    matches: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    criteria: MatchCriteria,
) -> DataFrame:
    """Return additional candidate sources (`leads`) for each document `number`.

    `matches` must be materialized and contain each document's seed runs and `passages`.
    """

    def extract_query_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for pairs, *_, open_start, open_end in _iter_spans(batches, criteria):
            yield [pairs[open_start < open_end]]

    query_pairs = materialize(
        map_arrow_partitions(matches, extract_query_pairs, "pair long").distinct()
    )
    bloom_filter = broadcast_bloom_filter(query_pairs, "pair")

    def extract_candidate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for columns in _iter_spans(batches, criteria):
            mask = probe_bloom_filter(bloom_filter.value, columns[0])
            yield [column[mask] for column in columns]

    def compare_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            _Span(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        candidates = []
        for _, group in groupby(rows, attrgetter("pair")):
            candidates += _find_group_candidates(group, criteria)
            if len(candidates) >= _BATCH_ROWS:
                yield list(zip(*candidates))
                candidates = []
        if candidates:
            yield list(zip(*candidates))

    candidate_spans = materialize(
        map_arrow_partitions(matches, extract_candidate_spans, _SPANS_SCHEMA)
    )
    pair_stats = candidate_spans.groupBy("pair").agg(
        F.expr("min(number) AS first"),
        F.expr("max(if(open_start < open_end, number, NULL)) AS last"),
        F.expr("count(*) AS n"),
    )
    spans_by_doc = materialize(
        join_salted(
            candidate_spans,
            materialize(pair_stats.filter("first < last")),
            ["pair"],
            "n",
        )
        .filter("number <= last")
        .groupBy("number")
        .agg(F.collect_list(F.struct(*candidate_spans.columns)).alias("stretches"))
    )
    texts = spans_by_doc.join(load_texts(spans_by_doc), "number")
    spans = map_text_batches(texts, _attach_span_words, f"{_SPANS_SCHEMA}, text binary")
    # This stage is CPU-heavy relative to its input size, so partitions must not be coalesced by size.
    partitioned = spans.repartition(
        get_shuffle_partitions(matches.sparkSession), "pair"
    )
    sorted_spans = partitioned.sortWithinPartitions("pair", "number", "start", "end")
    return (
        map_arrow_partitions(
            sorted_spans, compare_spans, "number long, source long, anchors array<int>"
        )
        .groupBy("number")
        .agg(F.expr("collect_set(struct(source, anchors)) AS leads"))
    )


def _iter_spans(
    batches: Iterator[pa.RecordBatch], criteria: MatchCriteria
) -> Iterator[list]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from _extract_batch_spans(
                batch.slice(offset, _BATCH_ROWS).sort_by("number"), criteria
            )


def _extract_batch_spans(
    batch: pa.RecordBatch, criteria: MatchCriteria
) -> Iterator[list]:
    """Yield the columns of spans with enough shared seeds to be a passage or its source."""
    seed_words = criteria.seed_words
    min_words = criteria.min_words
    max_edit_ratio = criteria.edit_share
    doc_bases = batch["number"].to_numpy() << POSITION_BITS
    positions, sources, origins, counts = (
        batch[name].flatten().to_numpy()
        for name in ("positions", "sources", "origins", "counts")
    )
    locations = concat_ranges(
        np.repeat(doc_bases, batch["counts"].value_lengths()) + positions, counts
    )
    origins = concat_ranges((sources << POSITION_BITS) + origins, counts)
    is_seen = origins >> POSITION_BITS != locations >> POSITION_BITS
    seen_locations = locations[is_seen]
    uncovered = _find_uncovered_seeds(
        seen_locations, seed_words, doc_bases, batch["passages"]
    )

    # Every k-mer absent from earlier documents must contain an edit, giving a lower bound on edits.
    edits = np.zeros(len(locations), np.int64)
    edits[is_seen] = np.cumsum(
        (np.diff(seen_locations, prepend=0) + seed_words - 2) // seed_words
    )

    # A run is at most `min_words` consecutive seeds that first occur in one block of that size.
    index = np.arange(len(locations))
    shift = locations - index
    block = origins // min_words
    run_starts, run_lengths = find_runs(
        shift, block, (index - np.repeat(*find_runs(shift, block))) // min_words
    )
    first = locations[run_starts]
    last = locations[run_starts] + run_lengths - 1
    seed_offsets = counts_to_offsets(run_lengths)
    block = block[run_starts].view(np.uint64)
    is_seen = is_seen[run_starts]
    edits = edits[run_starts]
    open_start = np.append(uncovered, locations[-1] + seed_words)[
        np.searchsorted(uncovered, first)
    ]
    open_end = np.append(0, uncovered + seed_words)[
        np.searchsorted(uncovered, last, "right")
    ]

    powers = np.cumprod(np.full(len(locations), _HASH_BASE))
    prefix_hashes = np.append(
        np.uint64(0), np.cumsum(mix64(origins.view(np.uint64)) * powers)
    )

    def deduplicate_spans(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Deduplicate spans with no uncovered seeds. If no seed is missing, origins identify the text."""
        keep_mask = (open_start[left] <= last[right]) | (
            seed_offsets[right + 1] - seed_offsets[left] <= last[right] - first[left]
        )
        start = seed_offsets[left[~keep_mask]]
        end = seed_offsets[right[~keep_mask] + 1]
        content_hashes = (prefix_hashes[end] - prefix_hashes[start]) * powers[::-1][
            start
        ]
        keep_mask[
            np.flatnonzero(~keep_mask)[np.unique(content_hashes, return_index=True)[1]]
        ] = True
        return left[keep_mask]

    max_end_run = (
        np.searchsorted(
            first,
            last + int(2 * min_words * (1 + max_edit_ratio)) - seed_words,
            "right",
        )
        - 1
    )
    active_runs = deduplicate_spans(np.arange(len(run_starts)), max_end_run)
    for step in count():
        active_runs = active_runs[active_runs + step <= max_end_run[active_runs]]
        if not len(active_runs):
            return
        is_long_enough = last[active_runs + step] + seed_words - first[
            active_runs
        ] >= min_words / 2 * (1 - max_edit_ratio)
        left = active_runs[
            is_long_enough
            & (
                seed_offsets[active_runs + step + 1] - seed_offsets[active_runs]
                >= criteria.min_seeds
            )
        ]
        left = deduplicate_spans(left, left + step)
        right = left + step
        length = last[right] + seed_words - first[left]
        shortfall = np.maximum(min_words - length, 0)
        min_edits = edits[right] - edits[left] + shortfall / seed_words
        may_align = (length >= shortfall) & (
            min_edits <= max_edit_ratio * (length + shortfall)
        )
        is_query = (
            is_seen[left]
            & is_seen[right]
            & may_align
            & (open_start[left] <= last[right])
        )
        bounds = (
            first[left],
            last[right] + seed_words,
            last[left],
            first[right] + seed_words,
        )
        bounds += open_start[left] * is_query, open_end[right] * is_query
        pairs = mix64(mix64(block[left]) + block[right]).view(np.int64)
        yield [
            pairs,
            first[left] >> POSITION_BITS,
            *(bound & POSITION_MASK for bound in bounds),
        ]


def _find_uncovered_seeds(
    locations: np.ndarray, seed_words: int, doc_bases: np.ndarray, passages: pa.Array
) -> np.ndarray:
    """Return the locations of seeds that do not overlap any passage."""
    offsets = np.repeat(doc_bases, passages.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(offsets + passages.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    return locations[
        np.searchsorted(starts, locations + seed_words)
        == np.searchsorted(ends, locations, "right")
    ]


def _attach_span_words(batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
    spans = batch["stretches"].flatten()
    offsets = np.repeat(words.first[:-1], batch["stretches"].value_lengths())
    starts = words.starts[offsets + spans.field("start").to_numpy()].tolist()
    ends = words.ends[offsets + spans.field("end").to_numpy() - 1].tolist()
    return *spans.flatten(), [words.data[start:end] for start, end in zip(starts, ends)]


def _find_group_candidates(
    group: Iterable[_Span], criteria: MatchCriteria
) -> Iterator[tuple]:
    """Yield candidates from the sorted spans of one pair key, deduplicating identical spans."""
    index, first_by_text = _SpanIndex(criteria), {}
    for span in group:
        if span.text not in first_by_text:
            first_by_text[span.text] = span
            index.stretches.append(span)
        if span.open_start == span.open_end:
            continue
        if (original := first_by_text[span.text]).number < span.number:
            yield span.number, original.number, [
                span.start,
                original.start,
                original.end - original.start,
            ]
        else:
            yield from index.leads(span)


class _SpanIndex:
    """An inverted word index over the distinct spans (`stretches`) seen so far for one pair key."""

    def __init__(self, criteria: MatchCriteria):
        self.stretches: list[_Span] = []
        self._likeness = criteria
        self._by_word = defaultdict(list)
        self._indexed = 0
        self._number, self._compared = None, {}

    def leads(self, span: _Span) -> Iterator[tuple]:
        """Yield a span's candidate sources, caching results for spans repeated within a document."""
        if span.number != self._number:
            self._number, self._compared = span.number, {}
        bounds = span.core_start, span.core_end, span.open_start, span.open_end
        cache_key = span.text, *(bound - span.start for bound in bounds)
        if cache_key not in self._compared:
            self._compared[cache_key] = list(self._sources(span))
        for source, anchors in self._compared[cache_key]:
            absolute_anchors = (
                (target_pos + span.start, source_pos + source.start, length)
                for target_pos, source_pos, length in anchors
            )
            yield span.number, source.number, list(
                chain.from_iterable(absolute_anchors)
            )

    def _sources(self, span: _Span) -> Iterator[tuple]:
        """Align a span against earlier spans in order until its open range is covered.

        A word in either core that is missing from the other span is an edit, which prunes most
        candidates.
        """
        words = span.text.split()
        word_set = set(words)
        core_words = span.core(words)
        criteria = self._likeness
        max_edits = int(criteria.edit_share * max(len(words), criteria.min_words))
        if len(words) < criteria.min_words:
            criteria = MatchCriteria(len(words), 1 - max_edits / len(words))
        target = _BitParallelTarget(words, criteria, self._likeness.seed_words)
        open_range = span.open_start - span.start, span.open_end - span.start
        for candidate in self._candidates(core_words, max_edits):
            if (
                candidate.number == span.number
                or target.aligner.covered.find(0, *open_range) < 0
            ):
                return
            if candidate.end - candidate.start < target.least_matches:
                continue
            candidate_words = candidate.text.split()
            if (
                len(core_words.difference(candidate_words)) > max_edits
                or len(candidate.core(candidate_words) - word_set) > max_edits
            ):
                continue
            if anchors := target.align(candidate_words):
                yield candidate, anchors

    def _candidates(self, core_words: set[bytes], max_edits: int) -> Iterable[_Span]:
        """Select candidate spans by prefix filtering.

        A span missing at most `max_edits` core words must contain one of the `max_edits` + 1 rarest.
        """
        if len(core_words) <= max_edits:
            return self.stretches
        for i in range(self._indexed, len(self.stretches)):
            for word in set(self.stretches[i].text.split()):
                self._by_word[word].append(i)
        self._indexed = len(self.stretches)
        rarest_postings = sorted((self._by_word[word] for word in core_words), key=len)[
            : max_edits + 1
        ]
        return (self.stretches[i] for i, _ in groupby(heapq.merge(*rarest_postings)))


class _BitParallelTarget:
    """A target span with a position bitmask per word, to match a source word at all positions at once."""

    def __init__(self, words: list[bytes], criteria: MatchCriteria, seed_words: int):
        self.aligner = Aligner(words, criteria)
        self.least_matches = criteria.min_words * (1 - criteria.edit_share)
        self._size = len(words)
        self._min_words = criteria.min_words
        self._width = seed_words
        self._identity = 1 - criteria.edit_share
        self._places = {}
        for pos, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << pos

    def align(self, source: list[bytes]) -> list[tuple]:
        """Return all runs shared with `source` if they produce a passage, otherwise an empty list.

        A passage requires a long enough common subsequence, a dense enough region of matches, and
        seeds around an uncovered word. These checks are much cheaper than a full alignment.
        """
        seed_masks = match_masks = [self._places.get(word, 0) for word in source]
        if self._in_order(match_masks) < self.least_matches or not self._has_room(
            reduce(or_, match_masks, 0)
        ):
            return []
        for shift in range(1, self._width):
            seed_masks = [
                mask & next_mask >> shift
                for mask, next_mask in zip(seed_masks, match_masks[shift:])
            ]
        combined_mask = reduce(or_, seed_masks, 0)
        first = (combined_mask & -combined_mask).bit_length() - 1
        last = combined_mask.bit_length() - 1
        if (
            not combined_mask
            or self.aligner.covered.find(0, first, last + self._width) < 0
        ):
            return []
        runs = _find_common_runs(seed_masks, self._width)
        # An edge-to-edge run cannot be chained or extended. Periodic text produces many of them.
        anchors = [
            Anchor(target_pos, source_pos, length)
            for target_pos, source_pos, length in runs
            if length >= self._min_words
            or (target_pos and source_pos)
            or (target_pos + length < self._size and source_pos + length < len(source))
        ]
        return runs if anchors and self.aligner.align(source, anchors) else []

    def _in_order(self, match_masks: list[int]) -> int:
        """Return the length of the longest common subsequence (Hyyrö, 2004)."""
        unmatched = -1
        for mask in match_masks:
            matched = unmatched & mask
            unmatched = (unmatched + matched) | (unmatched - matched)
        return (~unmatched).bit_count()

    def _has_room(self, shared_mask: int) -> bool:
        """Check whether a passage fits between two shared positions, counting unshared ones as edits."""
        positions = [pos for pos in range(self._size) if shared_mask >> pos & 1]
        left, best_score = 0, float("-inf")
        for match_count, pos in enumerate(positions, 1):
            while left < match_count and positions[left] <= pos + 1 - self._min_words:
                best_score = max(best_score, self._identity * positions[left] - left)
                left = left + 1
            if self._identity * (pos + 1) - match_count <= best_score:
                return True
        return False


def _find_common_runs(seed_masks: list[int], seed_words: int) -> list[tuple]:
    """Return sorted (target, source, length) runs from each source seed's target position bitmask.

    Only run endpoints are visited, so a repeated word does not cost one step per pair of positions.
    """
    runs, start_by_diagonal, active_mask = [], {}, 0
    for source_pos, mask in enumerate([*seed_masks, 0]):
        changed_bits = mask ^ active_mask
        active_mask = mask << 1
        while changed_bits:
            target_pos = changed_bits.bit_length() - 1
            changed_bits ^= 1 << target_pos
            if (start := start_by_diagonal.pop(source_pos - target_pos, None)) is None:
                start_by_diagonal[source_pos - target_pos] = target_pos
            else:
                runs.append(
                    (
                        start,
                        start + source_pos - target_pos,
                        target_pos - start + seed_words - 1,
                    )
                )
    return sorted(runs)
