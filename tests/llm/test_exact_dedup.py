import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landonce.llm.exact_dedup import find_exact_duplicates
from tests.llm.texts import EDGE_CASE_ROWS, split_words

ROWS = [
    (n, "a much copied text" + " " * (n % 3)) for n in range(100, 160)
] + EDGE_CASE_ROWS
ROWS += [
    (1, "ab"),
    (2, "a\v\fb"),
    (3, "a b"),
    (4, "ba"),
    (5, "AB"),
    (6, "é é"),
    (7, "éé  "),
    (None, "ba"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            yield doc_id, min(members)[2], len(members), rank == 0, digest


@pytest.mark.parametrize(
    "digest", [F.xxhash64, F.length], ids=["good digest", "colliding digest"]
)
def test_groups_by_content_regardless_of_hash_collisions(corpus, either_size, digest):
    actual = find_exact_duplicates(corpus(ROWS), digest=digest).drop("key").collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(ROWS))
