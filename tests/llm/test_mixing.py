from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landonce.llm.mixing import (
    apply_mix,
    solve_bounded_knapsack,
    fit_budget,
    compute_document_sizes,
    plan_mix,
)
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, split_words

SCHEMA = "doc_id long, text string, source string"
ROWS = [(n, generate_text(n, 5 + n % 23), "ab"[n % 2]) for n in range(200)]
ROWS += [(n, "all of one length", None) for n in range(200, 300)]
ROWS += [(300, "same row again", "c")] * 30
ROWS += [(*row, "unweighted" if row[0] == 9006 else "a") for row in EDGE_CASE_ROWS]
WEIGHTS = [
    ("a", 4.0),
    ("a", 6.0),
    ("b", 100.0),
    (None, 2.0),
    ("c", 0.5),
    ("absent", 9.0),
]


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_sum_closest_to_budget(size_counts, budget):
    sizes = np.array(list(size_counts), np.int64)
    counts = np.array(list(size_counts.values()), np.int64)
    selected = solve_bounded_knapsack(sizes, counts, budget, np.random.default_rng(0))
    sums = [
        sizes @ np.array(choice, np.int64)
        for choice in product(*(range(n + 1) for n in counts))
    ]
    assert ((0 <= selected) & (selected <= counts)).all()
    assert sizes @ selected == min(sums, key=lambda total: (abs(total - budget), total))


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(3000) * 7 // 3
    counts = 10**10 // (sizes + 10) ** 2
    selected = fit_budget(
        sizes, counts, budget := int(sizes @ counts) // 3, np.random.default_rng(0)
    )
    assert sizes @ selected == budget
    assert selected[2000:].sum() / counts[2000:].sum() == pytest.approx(1 / 3, abs=0.01)


def test_mix_meets_weighted_source_targets(spark, corpus, either_size):
    docs = corpus(ROWS, SCHEMA)
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    plan = plan_mix(compute_document_sizes(docs), weights, budget_share=0.15)
    rows, sizes = plan.collect(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    scale = (0.15 * sizes.total() - 2 * sizes["b"]) / 12.5
    targets = {
        "a": 10 * scale,
        "b": 2 * sizes["b"],
        None: 2 * scale,
        "c": scale / 2,
        "unweighted": 0,
    }

    assert len(rows) == len(ROWS)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        size_gcd = np.gcd.reduce([row.size for row in source_rows])
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= (size_gcd + 1) / 2
        )
        assert np.ptp([row.copies for row in source_rows]) <= 1

    expected = Counter()
    for row in rows:
        expected[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in apply_mix(docs, plan).collect()) == +expected


def test_sampling_depends_on_seed_but_not_row_order(spark, corpus):
    def sample_doc_ids(rows, seed):
        weights = spark.createDataFrame([("a", 1)], "source string, weight int")
        plan = plan_mix(
            compute_document_sizes(corpus(rows, SCHEMA)), weights, 0.5, seed=seed
        )
        return {row.doc_id for row in plan.collect() if row.copies}

    rows = [(n, generate_text(n, 3 + n % 3), "a") for n in range(90)]
    assert (
        sample_doc_ids(rows, 1)
        == sample_doc_ids(rows[::-1], 1)
        != sample_doc_ids(rows, 2)
    )
