import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from landonce.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from landonce.llm.seeds import find_minimizers
from landonce.llm.words import (
    WHITESPACE_TRANSLATION,
    LOWER_ALNUM_TRANSLATION,
    TokenizedTexts,
    sliding_hashes,
)
from tests.llm.texts import generate_text, split_words

TEXTS = st.lists(st.none() | st.text("aAbZ09 \t\n\0.,_éÉ 語", max_size=60), max_size=6)


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    def split_alphanumeric(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    for translation, split in (WHITESPACE_TRANSLATION, split_words), (
        LOWER_ALNUM_TRANSLATION,
        split_alphanumeric,
    ):
        words = TokenizedTexts(pa.array(["cut off", *texts])[1:], translation)
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert words.strings(np.arange(len(words))).to_pylist() == sum(
            map(split, texts), []
        )


def test_hashes_distinguish_words_of_any_length():
    distinct_words = [
        stem * n + suffix
        for stem in "a\0"
        for n in range(1, 70)
        for suffix in ("", "b")
    ]
    hashes = (
        TokenizedTexts(pa.array([" ".join(distinct_words)] * 2), WHITESPACE_TRANSLATION)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words)
    assert hashes[0].tolist() == hashes[1].tolist()


def test_minimizers_are_window_minima_within_each_text():
    words = TokenizedTexts(
        pa.array([generate_text(n, n) for n in (0, 3, 7, 8, 90, 8, 40)]),
        WHITESPACE_TRANSLATION,
    )
    hashes = sliding_hashes(words.hashes(), 3)
    expected = {
        start + int(hashes[start : start + 6].argmin())
        for offset, count in zip(words.first, words.counts)
        for start in range(offset, offset + count - 7)
    }
    assert set(find_minimizers(words, 3, 6)[0]) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (2, 5000)
    )
    bloom_filter = broadcast_bloom_filter(
        spark.createDataFrame(pa.table({"hash": members})), "hash"
    ).value
    assert len(probe_bloom_filter(bloom_filter, members)) == len(members)
    assert len(probe_bloom_filter(bloom_filter, non_members)) < 5
