import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from landonce.cluster.scratch import materialize
from landonce.llm import jobs
from landonce.llm.line_dedup import remove_repeated_lines
from landonce.llm.suffix_array import build_suffix_array
from tests.llm.texts import EDGE_CASE_ROWS


def non_blank_lines(text):
    trimmed = (line.strip(" \t\r\v\f") for line in (text or "").split("\n"))
    return {index: line for index, line in enumerate(trimmed) if line}


def without_repeats(rows, min_lines):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        non_blank, removed = non_blank_lines(text), set()
        indices = list(non_blank)
        lines = tuple(non_blank.values())
        for start in range(len(lines) - min_lines + 1):
            if lines[start : start + min_lines] in seen:
                removed.update(indices[start : start + min_lines])
            seen.add(lines[start : start + min_lines])
        kept_lines = (
            line for n, line in enumerate((text or "").split("\n")) if n not in removed
        )
        cleaned[doc_id, text] = "\n".join(kept_lines), tuple(sorted(removed))
    return Counter((row[0], *cleaned[row]) for row in rows)


def maximal_runs(rows, min_lines):
    def list_runs(text):
        indices, lines = (
            zip(*non_blank_lines(text).items()) if non_blank_lines(text) else ((), ())
        )
        spans = [
            (a, b)
            for a in range(len(lines))
            for b in range(a + min_lines, len(lines) + 1)
        ]
        return [((indices[a], indices[b - 1]), lines[a:b]) for a, b in spans]

    counts = Counter(lines for _, text in set(rows) for _, lines in list_runs(text))
    for doc_id, text in rows:
        repeated = [span for span, lines in list_runs(text) if counts[lines] > 1]
        yield doc_id, *(
            s
            for s in repeated
            if sum(a <= s[0] and s[1] <= b for a, b in repeated) == 1
        )


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randrange(30)) for _ in range(20)]
    sequences += [[5] * 70, [1, 2] * 20, sequences[1], sequences[1][2:]]
    materialized = materialize(
        spark.createDataFrame(
            enumerate(sequences), "sequence long, symbols array<long>"
        )
    )
    rows = build_suffix_array(materialized).orderBy("symbol", "rank").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert suffixes == sorted(seq[n:] for seq in sequences for n in range(len(seq)))
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(suffixes)]
    assert [row.lcp for row in rows] == [0, *lcp_lengths]
    assert [row.next_lcp for row in rows] == [*lcp_lengths, 0]


@pytest.mark.parametrize(
    "min_lines, either_size",
    [(1, "small"), (3, "as_if_large")],
    indirect=["either_size"],
)
def test_line_dedup_matches_brute_force(corpus, either_size, min_lines):
    rng = random.Random(min_lines)
    lines = ["menu", " menu\r", "news", "légal", "", "  "]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(14))))
        for n in range(50)
    ]
    rows += [(n, "a\nb\n\nc\nd") for n in range(50, 70)] + [
        (70, "loop\n" * 9),
        (None, "b\nc\nd"),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeated_lines(corpus(rows), min_lines).collect()
    assert Counter(
        (r.doc_id, r.text, tuple(r.removed_lines)) for r in actual
    ) == without_repeats(rows, min_lines)
    assert Counter((r.doc_id, *map(tuple, r.repeated_runs)) for r in actual) == Counter(
        maximal_runs(rows, min_lines)
    )


def test_removes_duplicate_line_between_unique_lines(spark, corpus, tmp_path):
    rows = [(n, f"before {n}\nmenu\nafter {n}") for n in range(3)]
    corpus(rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.text for r in actual] == [
        rows[0][1],
        "before 1\nafter 1",
        "before 2\nafter 2",
    ]
    assert [list(map(tuple, r.repeated_runs)) for r in actual] == [[(1, 1)]] * 3


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    actual = jobs.deduplicated_lines(spark, sample_dir).collect()
    expected = without_repeats(list(zip(*table.to_pydict().values())), 1)
    assert (
        Counter((r.doc_id, r.text, tuple(r.removed_lines)) for r in actual) == expected
    )


def test_deduplicates_long_document_with_few_distinct_lines(corpus):
    rows = [(1, "\n".join(random.Random(0).choices("abcdefgh", k=60_000)))]
    actual = remove_repeated_lines(corpus(rows), min_lines=6).collect()
    assert Counter(
        (r.doc_id, r.text, tuple(r.removed_lines)) for r in actual
    ) == without_repeats(rows, 6)
