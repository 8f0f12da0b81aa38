import re
from collections import Counter

from landonce.llm.decontamination import find_contamination
from tests.llm.texts import EDGE_CASE_ROWS, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        }
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def test_matches_brute_force_search(spark, corpus, either_size):
    long_text = generate_text("item", 30)
    items = [(n, generate_text(n, 14, vocabulary=2)) for n in range(8, 13)]
    items += [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, "Needle"),
        (4, "two words"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "an item without an id"), (7, "ÉCOLE du soir, x")]
    rows = [(n, generate_text(f"doc{n}", 300, vocabulary=2)) for n in range(10)]
    rows += [
        (n, f"{generate_text(n, 20)} {long_text.replace(' ', ', ').replace('w', 'W')}")
        for n in range(10, 40)
    ]
    rows += [
        (40, " ".join(long_text.split()[5:14])),
        (41, " ".join(long_text.split()[14:24])),
        (42, "NEEDLE"),
    ]
    rows += [
        (43, "two"),
        (44, "words two words"),
        (45, "An item without an ID."),
        (9004, long_text),
    ]
    rows += [(46, "école du soir x"), (47, "École du soir x"), *EDGE_CASE_ROWS]

    actual = find_contamination(
        corpus(rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids)) for r in actual
    ) == Counter((doc_id, *brute_force(text, items)) for doc_id, text in rows)


def test_lower_min_containment_matches_ngrams_with_one_changed_word(spark, corpus):
    item_words = generate_text("item", 10).split()
    edit_positions = [[i] for i in range(10)] + [[2, 7]]
    rows = [
        (
            n,
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item_words)
            ),
        )
        for n, positions in enumerate(edit_positions)
    ]
    benchmark_df = spark.createDataFrame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    actual = find_contamination(
        corpus(rows), benchmark_df, min_containment=0.6
    ).collect()
    assert sorted(row.doc_id for row in actual if row.item_ids) == list(range(10))


def test_empty_benchmark_produces_no_matches(spark, corpus):
    (row,) = find_contamination(
        corpus([(1, "some words")]), spark.createDataFrame([], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])
