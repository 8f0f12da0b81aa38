import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from landonce.llm import jaccard_join as module
from landonce.llm import jobs
from landonce.llm.jaccard_join import LSHBanding, choose_banding, jaccard_join
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, split_words


def brute_force(rows):
    """Return a Counter of (doc_id, class_id, n_links, kept) from an all-pairs Jaccard comparison."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    tokenized_docs = [split_words((text or "").lower()) for _, text in rows]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    degrees, labels = Counter(), list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        smaller, larger = sorted((ngram_sets[left], ngram_sets[right]), key=len)
        if 5 * len(smaller) >= 4 * len(larger) and 9 * len(smaller & larger) >= 4 * (
            len(smaller) + len(larger)
        ):
            degrees.update((left, right))
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return Counter(
        (rows[i][0], rows[root][0], degrees[i], i == root)
        for i, root in enumerate(labels)
    )


def mutate_text(text, seed, edit_count):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"typo{rng.random()}"
    return " ".join(words)


def test_choose_banding_maximizes_rows_per_band_at_target_recall():
    assert choose_banding(0.8, 0.999, 160) == LSHBanding(bands=23, rows=6)
    assert LSHBanding(22, 6).recall(0.8) < 0.999 <= LSHBanding(23, 6).recall(0.8)
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.999, 8)


def test_matches_brute_force_when_large_bucket_is_tiled(
    corpus, either_size, monkeypatch
):
    monkeypatch.setattr(module, "_BLOCK_NGRAMS", 4000)
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    rows = [(n, mutate_text(base_text, n, n % 4)) for n in range(120)]
    rows += [(200 + n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)]
    rows += [
        (300 + n, f"{generate_text(n, 60)} {generate_text('footer', 60)}")
        for n in range(30)
    ]
    rows += [
        (400, "a b c d e f g h"),
        (401, "A b c d e\nf g h i"),
        (402, "a b c d e f g"),
        *EDGE_CASE_ROWS,
    ]
    actual = jaccard_join(corpus(rows), recall=1 - 1e-7).drop("key").collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_clusters_are_unchanged_when_large_buckets_use_representatives(
    corpus, monkeypatch
):
    monkeypatch.setattr(module, "_CROWD", 10)
    rows = [
        (n, mutate_text(generate_text(n % 2, 150), n, n % 7)) for n in range(200)
    ] * 2 + EDGE_CASE_ROWS
    actual = (
        jaccard_join(corpus(rows), recall=1 - 1e-7, count_links=False)
        .drop("key")
        .collect()
    )
    expected = (
        (doc_id, class_id, is_kept)
        for doc_id, class_id, _, is_kept in brute_force(rows).elements()
    )
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_large_near_duplicate_cluster_uses_about_one_tile_per_document(
    corpus, monkeypatch
):
    def spy_verify_tiles(candidates_df, *args):
        partner_counts.append(
            candidates_df.selectExpr("zeroifnull(sum(size(partners)))").first()[0]
        )
        return verify_tiles(candidates_df, *args)

    partner_counts = []
    verify_tiles = module._verify_tiles
    monkeypatch.setattr(module, "_verify_tiles", spy_verify_tiles)
    rows = [(n, f"{generate_text('template', 200)} page{n}") for n in range(3000)]
    actual = jaccard_join(corpus(rows), count_links=False).collect()
    assert {row.class_id for row in actual} == {0}
    assert sum(partner_counts) < 1.1 * len(rows)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force(zip(*table.to_pydict().values()))
    assert (
        Counter(map(tuple, jobs.near_copies(spark, sample_dir).collect())) == expected
    )
