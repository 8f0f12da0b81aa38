"""Chain and align exact matches between a target and a source word sequence."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count, groupby, islice, pairwise
from typing import NamedTuple

# Gap penalty per target or source word between consecutive anchors in a chain.
GAP_COST = 0.25

# An alignment stops when a single gap, or a single burst during extension, exceeds these limits.
_MAX_GAP_EDITS = 12
_MAX_BURST_EDITS = 6

# Maximum number of upcoming words that determine whether an extension continues.
LOOKAHEAD = 2 * _MAX_BURST_EDITS + 1


class MatchCriteria(NamedTuple):
    """Length and identity thresholds for a passage, and the seed parameters derived from them."""

    min_words: int
    min_identity: float

    @property
    def edit_share(self) -> float:
        """Maximum edits per word, with a tolerance for rounding error."""
        return (1 - self.min_identity) * (1 + 1e-9)

    @property
    def seed_words(self) -> int:
        """Exact-match length guaranteed in every passage, however its edits are distributed."""
        return max(int(self.min_words / (self.edit_share * self.min_words + 1)), 1)

    @property
    def min_seeds(self) -> int:
        """Minimum seeds a passage shares with its source. Each edit breaks up to `seed_words`."""
        lost_seeds = self.seed_words * self.edit_share * self.min_words
        return max(math.ceil(self.min_words - self.seed_words + 1 - lost_seeds), 1)


class Anchor(NamedTuple):
    """An exact match of `length` words, starting at word offsets `target` and `source`."""

    target: int
    source: int
    length: int


class Passage(NamedTuple):
    """A target word span [`start`, `end`) aligned to a source span with `edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def merge_anchors(matches: Iterable[tuple[int, int, int]]) -> list[Anchor]:
    """Merge overlapping or adjacent matches on the same diagonal.

    `matches` are (target, source, length) tuples sorted by target offset.
    """
    anchors, last_by_diagonal = [], {}
    for target, source, length in matches:
        last = last_by_diagonal.get(source - target)
        if last and target <= last[0] + last[2]:
            last[2] = max(last[2], target + length - last[0])
        else:
            anchors.append([target, source, length])
            last_by_diagonal[source - target] = anchors[-1]
    return [Anchor(*anchor) for anchor in anchors]


def chain_scores(anchors: Sequence[Anchor]) -> list[tuple[float, int]]:
    """Return the best chain score and predecessor index for each anchor, in target order.

    Anchors in a chain are collinear. The score is their total length minus `GAP_COST` per word
    between them. The penalty separates into one term per anchor, so the best predecessor is a
    prefix maximum over source end offsets, queried from a Fenwick tree during a sweep over the
    target.
    """
    source_ends = sorted({source + length for _, source, length in anchors})
    max_source_start = max((source for _, source, _ in anchors), default=0)
    ends = ((tgt + size, src + size, n) for n, (tgt, src, size) in enumerate(anchors))
    pending = sorted((end for end in ends if end[1] <= max_source_start), reverse=True)
    n_nodes = len(source_ends) + 1
    tree, scores = [(float("-inf"), -1)] * n_nodes, []
    for target, source, length in anchors:
        while pending and pending[-1][0] <= target:
            end, source_end, index = pending.pop()
            candidate = scores[index][0] + GAP_COST * (end + source_end), index
            node = bisect_right(source_ends, source_end)
            # Stop at the first node with a better value, as its ancestors are at least as good.
            while node < n_nodes and tree[node] < candidate:
                tree[node] = candidate
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, source)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        gain = best[0] - GAP_COST * (target + source)
        scores.append((length + gain, best[1]) if gain > 0 else (length, -1))
    return scores


def find_best_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition anchors into chains, best first. A chain stops at anchors used by a better one."""
    scores, visited = chain_scores(anchors), {-1}
    for index in sorted(range(len(anchors)), key=lambda n: -scores[n][0]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


class Aligner:
    """Find matching passages in one target. `covered` flags the words matched so far.

    `attempts` records the span of every alignment against the most recent source, accepted or not,
    as (target start, target end, source start, source end).
    """

    def __init__(self, target: list[int], criteria: MatchCriteria):
        self.covered = bytearray(len(target))
        self.attempts: list[tuple[int, int, int, int]] = []
        self._target = target
        self._target_back = target[::-1]
        self._source = self._source_back = []
        self._min_words = criteria.min_words
        self._edit_share = criteria.edit_share

    def align(self, source: list[int], anchors: Sequence[Anchor]) -> list[Passage]:
        """Chain the anchors and return the passages that meet the match criteria.

        Chains are split at gaps with a high edit distance to preserve novel text between passages.
        Only segments that do not qualify on their own are then retried across those gaps.
        """
        self.attempts, passages = [], []
        self._source, self._source_back = source, source[::-1]
        for chain in find_best_chains(anchors):
            if (
                self.covered.find(
                    0, chain[0].target, chain[-1].target + chain[-1].length
                )
                < 0
            ):
                continue
            if len(chain) == 1:
                passages += self._accept(chain, [0])
                continue
            passages += self._split(chain, _MAX_GAP_EDITS)
            for segment in [
                list(run)
                for uncovered, run in groupby(chain, self._is_open)
                if uncovered
            ]:
                max_edits = int(
                    self._edit_share
                    * (segment[-1].target + segment[-1].length - segment[0].target)
                )
                if max_edits > _MAX_GAP_EDITS:
                    passages += self._split(segment, max_edits)
        return passages

    def _is_open(self, anchor: Anchor) -> bool:
        return self.covered.find(0, anchor.target, anchor.target + anchor.length) >= 0

    def _split(self, chain: list[Anchor], max_edits: int) -> Iterator[Passage]:
        segment, edits = [chain[0]], [0]
        for left, right in pairwise(chain):
            gap_edits = edit_distance(
                self._target[left.target + left.length : right.target],
                self._source[left.source + left.length : right.source],
                max_edits,
            )
            if gap_edits is None:
                yield from self._accept(segment, edits)
                segment, edits = [right], [0]
            else:
                segment.append(right)
                edits.append(edits[-1] + gap_edits)
        yield from self._accept(segment, edits)

    def _accept(self, segment: list[Anchor], edits: list[int]) -> Iterator[Passage]:
        """Extend a chain segment in both directions and yield spans that meet the match criteria.

        `edits` holds the cumulative edit count before each anchor.
        """
        (start, source_start, _), (end, source_end, length) = segment[0], segment[-1]
        end, source_end, total_edits = end + length, source_end + length, edits[-1]
        if self.covered.find(0, start, end) < 0:
            return
        target, source = self._target, self._source
        left_steps, weak_left_steps = _extend(
            self._target_back,
            self._source_back,
            len(target) - start,
            len(source) - source_start,
        )
        right_steps, weak_right_steps = _extend(target, source, end, source_end)
        if left_steps[-1][0] + end - start + right_steps[-1][0] < self._min_words:
            left_steps, right_steps = (
                left_steps + weak_left_steps,
                right_steps + weak_right_steps,
            )
        left, right = left_steps[-1], right_steps[-1]
        span = (
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
        )
        self.attempts.append(span)
        if span[1] - span[0] < self._min_words:
            return
        starts = [(start - i, source_start - j, -n) for i, j, n in reversed(left_steps)]
        ends = [(end + i, source_end + j, total_edits + n) for i, j, n in right_steps]
        starts += [(tgt, src, n) for (tgt, src, _), n in zip(segment[1:], edits[1:])]
        ends[:0] = [
            (tgt + size, src + size, n)
            for (tgt, src, size), n in zip(segment[:-1], edits)
        ]

        # A span meets the identity threshold if its excess over the edit budget has no net increase.
        excess = (n - self._edit_share * tgt for tgt, _, n in reversed(ends))
        suffix_min = list(accumulate(excess, min))[::-1]
        prev_end_index = -1
        for first in starts:
            end_index = (
                bisect_right(suffix_min, first[2] - self._edit_share * first[0]) - 1
            )
            if (
                end_index > prev_end_index
                and ends[end_index][0] - first[0] >= self._min_words
            ):
                passage = _passage_between(first, ends[end_index])
                prev_end_index = end_index
                self.covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                yield passage


def _passage_between(
    first: tuple[int, int, int], last: tuple[int, int, int]
) -> Passage:
    return Passage(first[0], last[0], first[1], last[1], last[2] - first[2])


def _extend(
    target: list[int], source: list[int], i: int, j: int
) -> tuple[list[tuple], list[tuple]]:
    """Extend an alignment from (i, j), recording (target words, source words, edits) per burst.

    Each burst of edits must be offset by at least as many matches. Trailing steps that only break
    even may be chance matches, so they are returned separately as weak steps.
    """
    source_len = len(source)
    end = min(len(target), i + 2 * (source_len - j))
    tgt, src, edits = i, j, 0
    while tgt < end and src < source_len and target[tgt] == source[src]:
        tgt, src = tgt + 1, src + 1
    steps = [(tgt - i, tgt - i, 0)]
    n_strong = 1
    window = 2 * _MAX_BURST_EDITS
    while tgt < end and (
        max_burst := _max_viable_burst(
            target[tgt : tgt + window], source[src : src + window]
        )
    ):
        wavefronts = islice(
            _iter_wavefronts(target, source, tgt, src, end), 1, max_burst + 1
        )
        for burst, wavefront in enumerate(wavefronts, 1):
            advance, next_tgt, next_src = max(
                [
                    (max(next_tgt - tgt, next_tgt + d - src), next_tgt, next_tgt + d)
                    for d, next_tgt in wavefront.items()
                ]
            )
            if advance >= 2 * burst:
                tgt, src, edits = next_tgt, next_src, edits + burst
                steps.append((tgt - i, src - j, edits))
                n_strong = len(steps) if advance > 2 * burst else n_strong
                break
        else:
            break
    return steps[:n_strong], steps[n_strong:]


def _max_viable_burst(target: list[int], source: list[int]) -> int:
    """Return the longest viable burst: n edits need n matches in each sequence's next 2n words."""
    shared = set(target).intersection(source)
    if not shared:
        return 0
    target_hits = [pos for pos, word in enumerate(target) if word in shared]
    source_hits = [pos for pos, word in enumerate(source) if word in shared]
    burst = min(len(target_hits), len(source_hits), _MAX_BURST_EDITS)
    while burst and (
        target_hits[burst - 1] >= 2 * burst or source_hits[burst - 1] >= 2 * burst
    ):
        burst -= 1
    return burst


def edit_distance(target: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`."""
    if target == source:
        return 0
    max_len = max(len(target), len(source))
    max_matches = min(sum(map(set(source).__contains__, target)), len(source))
    if max_len - max_matches > max_edits:
        return None
    if not max_matches:
        return max_len
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(target, source, 0, 0, len(target)), max_edits + 1)
    ):
        if wavefront.get(len(source) - len(target)) == len(target):
            return edits
    return None


def _iter_wavefronts(
    target: list[int], source: list[int], i: int, j: int, end: int
) -> Iterator[dict]:
    """Yield the wavefronts for 0, 1, 2, ... edits from (i, j), using Ukkonen's algorithm.

    A wavefront maps each diagonal to the furthest offset it reaches in `target[:end]`.
    """
    source_len = len(source)
    first_diagonal = j - i
    offsets = [-2, i - 1, -2]
    min_diagonal = j - end
    max_diagonal = source_len - i
    while True:
        wavefront = {}
        for diagonal, left, center, right in zip(
            count(first_diagonal), offsets, offsets[1:], offsets[2:]
        ):
            if min_diagonal <= diagonal <= max_diagonal:
                # Hot loop: inline comparisons are much cheaper than calling min() and max().
                pos = center + 1 if center > right else right + 1
                pos = pos if pos > left else left
                stop = end if end < source_len - diagonal else source_len - diagonal
                while pos < stop and target[pos] == source[pos + diagonal]:
                    pos += 1
                wavefront[diagonal] = pos if pos < stop else stop
        yield wavefront
        first_diagonal = next(iter(wavefront)) - 1
        offsets = [-2, -2, *wavefront.values(), -2, -2]
