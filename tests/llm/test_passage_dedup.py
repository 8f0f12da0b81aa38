from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from landonce.llm import chaining, jobs, passage_dedup, seeds
from landonce.llm.chaining import (
    GAP_COST,
    Aligner,
    Anchor,
    MatchCriteria,
    chain_scores,
    edit_distance,
)
from landonce.llm.passage_dedup import remove_repeated_passages
from landonce.llm.shadowed import _find_group_candidates, _Span, _BitParallelTarget
from landonce.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from landonce.operators.joins import prefilter
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, split_words, with_edits

ANCHORS = st.lists(
    st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 12))
)
SYMBOLS = st.lists(st.integers(0, 2), max_size=12)
REPEATS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(1, 9)), min_size=1, max_size=8
).map(lambda runs: [word for word, count in runs for _ in range(count)])


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for n, left_word in enumerate(left, 1):
        prev_row, row = row, [n]
        for m, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[m] + (left_word != right_word),
                    prev_row[m + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_sound_and_complete(rows, actual):
    """Assert removed passages align with earlier texts and no 50-gram stays intact in two texts."""
    words_by_id = {doc_id: split_words(text) for doc_id, text in rows}
    ngram_counts = Counter()
    for row in actual:
        words = words_by_id[row.doc_id]
        for p in row.passages:
            assert p.source_id < row.doc_id and p.end - p.start >= max(50, 5 * p.edits)
            source = words_by_id[p.source_id][p.source_start : p.source_end]
            assert edit_distance(words[p.start : p.end], source, p.edits) is not None
        removed = {n for p in row.passages for n in range(p.start, p.end)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        starts = (
            n for n in range(len(words) - 49) if removed.isdisjoint(range(n, n + 50))
        )
        ngram_counts.update({hash(tuple(words[n : n + 50])) for n in starts})
    assert max(ngram_counts.values()) == 1


@given(ANCHORS.map(sorted))
def test_chain_scores_match_brute_force(anchors):
    expected = []
    for anchor in anchors:
        gaps = [
            (anchor.target - a.target - a.length, anchor.source - a.source - a.length)
            for a in anchors
        ]
        gains = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(anchor.length + max([0, *gains]))
    assert [score for score, _ in chain_scores(anchors)] == expected


@given(SYMBOLS, SYMBOLS, st.integers(0, 12))
def test_wavefront_edit_distance_matches_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@given(REPEATS, st.lists(REPEATS, max_size=4))
def test_source_pruning_preserves_all_passages(words, sources):
    criteria = MatchCriteria(12, 0.8)
    width = criteria.seed_words
    reference = Aligner(words, criteria)
    target = _BitParallelTarget(words, criteria, width)
    for source in sources:
        anchors = chaining.merge_anchors(
            (target_pos, source_pos, width)
            for target_pos in range(len(words) - width + 1)
            for source_pos in range(len(source))
            if words[target_pos : target_pos + width]
            == source[source_pos : source_pos + width]
        )
        assert target.align(source) == (
            anchors if reference.align(source, anchors) else []
        )
        assert target.aligner.covered == reference.covered


def test_repeated_word_skips_alignment_with_shorter_runs(monkeypatch):
    chained = []
    monkeypatch.setattr(
        chaining,
        "chain_scores",
        lambda anchors: chained.extend(anchors) or chain_scores(anchors),
    )
    # Synthetic texts: a single word repeated 20 to 50 times, then 60 times.
    sizes = [*range(20, 51), 60]
    group = [
        _Span(
            0,
            n,
            0,
            size,
            size - 4,
            4,
            0,
            size * (size == 60),
            b" ".join([b"la"] * size),
        )
        for n, size in enumerate(sizes)
    ]
    candidates = list(_find_group_candidates(group, MatchCriteria(50, 0.8)))
    assert [(sizes[target], sizes[source]) for target, source, _ in candidates] == [
        (60, 50)
    ]
    assert len(chained) == 11


@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_retains_all_repeated_seeds(values):
    order = seeds._argsort_repeated_seeds(np.array(values, np.int64)).tolist()
    assert order == sorted(set(order), key=lambda n: (values[n], n))
    assert {n for n, value in enumerate(values) if values.count(value) > 1} <= set(
        order
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "bé", "\n", "long" * 9])).map(" ".join),
        min_size=1,
    )
)
def test_sampled_seeds_match_text_seeds(texts):
    words = TokenizedTexts(pa.array(texts), WHITESPACE_TRANSLATION)
    all_seeds = seeds.find_minimizers(words, 4, window=1)[1].view(np.int64)
    assert sorted(seeds._sample_seeds(words, 4, len(words))) == sorted(all_seeds)
    assert len(seeds._sample_seeds(words, 4, 0)) == 0


def test_removes_duplicate_passages_and_preserves_other_text(corpus, either_size):
    passage = generate_text("passage", 200).split()
    shadowed = generate_text("shadowed", 55).split()
    passages_by_id = {
        1: passage,
        2: passage[20:70],
        3: passage[20:69],
        4: with_edits(" ".join(passage), 25).split(),
        5: passage[:40] + ["three", "new", "words"] + passage[40:80] + passage[82:120],
        6: passage[:90] + generate_text("insert", 60).split() + passage[90:],
        7: shadowed[:45],
        8: shadowed[10:],
        9: shadowed,
        10: shadowed,
        11: ["again", "and"] * 100,
        12: ["again", "and"] * 100,
    } | {n: passage[100:] for n in range(100, 220)}
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n{' '.join(words)}  {generate_text(f'end{n}', 30)}",
        )
        for n, words in passages_by_id.items()
    ]
    actual = remove_repeated_passages(corpus(rows)).collect()

    assert_sound_and_complete(rows, actual)
    expected = {2: 50, 4: 200, 5: 121, 6: 200, 10: 55, 12: 200} | dict.fromkeys(
        range(100, 220), 100
    )
    assert {row.doc_id: row.n_removed for row in actual if row.n_removed} == expected
    assert (
        next(row.text for row in actual if row.doc_id == 2)
        == f"{generate_text(2, 30)}\n{generate_text('end2', 30)}"
    )


def count_removed_words(corpus, passages):
    rows = [
        (n, f"{generate_text(n, 30)} {' '.join(words)} {generate_text(f'end{n}', 30)}")
        for n, words in enumerate(passages)
    ]
    actual = remove_repeated_passages(corpus(rows)).orderBy("doc_id").collect()
    assert_sound_and_complete(rows, actual)
    return [row.n_removed for row in actual]


def test_removes_passages_meeting_identity_threshold(corpus):
    # Synthetic near-duplicates: (length, edited word positions, expected words removed).
    cases = [
        (60, range(10, 60, 20), 60),
        (100, range(5, 100, 10), 100),
        (100, range(4, 100, 8), 100),
        (50, range(2, 50, 5), 50),
        (100, range(40, 60), 100),
        (700, range(300, 697, 4), 700),
        (100, range(1, 100, 4), 0),
    ]
    passages = []
    for case, (length, changed, _) in enumerate(cases):
        words = generate_text(f"case{case}", length).split()
        passages += [
            words,
            [f"new{n}" if n in changed else word for n, word in enumerate(words)],
        ]
    assert count_removed_words(corpus, passages) == [
        n for *_, removed in cases for n in (0, removed)
    ]


def test_widening_excerpts_twice_adds_one_corpus_scan(corpus, monkeypatch):
    scans = []
    monkeypatch.setattr(
        passage_dedup,
        "prefilter",
        lambda *tables: scans.append(1) or prefilter(*tables),
    )
    words = generate_text("long", 9000).split()
    assert count_removed_words(corpus, [words, words]) == [0, 9000]
    baseline_scans = len(scans)
    scans.clear()
    # A synthetic near-duplicate with no intact seed in its last 4,000 words.
    copy = [
        f"new{n}" if n in range(5000, 8997, 4) else word for n, word in enumerate(words)
    ]
    assert count_removed_words(corpus, [words, copy]) == [0, 9000]
    assert len(scans) == baseline_scans + 1


def test_removes_near_duplicate_when_earlier_texts_contain_its_fragments(
    corpus, either_size
):
    short = generate_text("short", 55).split()
    long = generate_text("long", 400).split()
    fragments = [short[:45], short[10:], *(long[n : n + 30] for n in range(0, 400, 20))]
    # Synthetic edits: a partial match sharing only the ends, and a near-duplicate of each passage.
    partial_match = short[:15] + generate_text("decoy", 25).split() + short[40:]
    copies = [
        [*short[:27], "changed", *short[28:]],
        with_edits(" ".join(long), 8).split(),
    ]
    removed = count_removed_words(
        corpus, [*fragments, partial_match, short, long, *copies]
    )
    assert removed == [0] * (len(fragments) + 3) + [55, 400]


def test_preserves_edge_case_rows_and_removes_long_duplicate(corpus):
    actual = remove_repeated_passages(
        corpus([*EDGE_CASE_ROWS, (None, dict(EDGE_CASE_ROWS)[9006])])
    ).collect()
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + [(None, "")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)


def test_sample_corpus_dedup_is_sound_and_complete(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    actual = jobs.deduplicated_passages(spark, sample_dir).collect()
    assert len(actual) == len(table)
    assert_sound_and_complete(zip(*table.to_pydict().values()), actual)
