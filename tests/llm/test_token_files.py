from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landonce.llm import tokenizing
from landonce.llm.addressable_codes import CodedSequence, find_optimal_widths, encode
from landonce.llm.token_files import (
    TokenShard,
    read_token_files,
    read_token_range,
    write_token_files,
)
from landonce.llm.tokenizing import TextEncoder
from tests.llm.texts import EDGE_CASE_ROWS, generate_text

VALUES = st.lists(
    st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), max_size=200
)
FRAGMENTS = [
    *"aAJIsSéÉßàí×÷1.,' \n\0\x1c ̌̇Σ語",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "long" * 6,
]


def open_coded_sequence(encoded, read_sizes=None):
    def read_at(size, offset):
        (read_sizes if read_sizes is not None else []).append(size)
        return encoded[offset : offset + size]

    return CodedSequence(read_at)


@given(
    VALUES,
    st.sampled_from([None, [8] * 4, [32], [1, 30, 1], [3, 13, 16, 4]]),
    st.data(),
)
def test_coded_sequence_round_trips_any_slice(values, widths, data):
    values *= 7
    encoded = encode(values, widths)
    start, stop = (data.draw(st.integers(0, len(values))) for _ in range(2))
    assert open_coded_sequence(encoded).end == len(encoded)
    assert open_coded_sequence(encoded)[:].tolist() == values
    assert open_coded_sequence(encoded)[start:stop].tolist() == values[start:stop]


@given(
    st.lists(st.integers(0, 2**16 - 1)), st.sampled_from([None, [16], [20], [4, 12, 4]])
)
def test_uint16_array_and_int_list_encode_identically(values, widths):
    assert encode(np.array(values, np.uint16), widths) == encode(values, widths)


def test_random_access_reads_few_bytes_and_encoding_is_compact():
    values = np.random.default_rng(0).zipf(1.3, 500_000).clip(max=50_000)
    encoded, read_sizes = encode(values), []
    sequence = open_coded_sequence(encoded, read_sizes)
    for index in (0, 511, 512, 123_456, int(values.argmax()), -1):
        read_sizes.clear()
        assert sequence[index] == values[index]
        assert sum(read_sizes) <= 100 * len(find_optimal_widths(values))
    assert len(encoded) < min(
        len(encode(values, widths)) for widths in ([16], [8, 8], [4] * 4)
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encodes_like_the_library(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_same_ids(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == [e.ids for e in expected]

    return assert_same_ids


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_cache_preserves_token_ids(encodes_like_the_library, texts):
    encodes_like_the_library(texts)


def test_cache_overflow_preserves_token_ids(
    encodes_like_the_library, sample_dir, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 5000)
    monkeypatch.setattr(tokenizing, "_PIECES_AT_ONCE", 4000)
    encodes_like_the_library(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"][:150].to_pylist()
    )


def test_files_store_corpus_in_doc_id_order(
    spark, corpus, either_size, tokenizer_file, tmp_path
):
    rows = [
        (n * 37 % 101, generate_text(n, 4 * n)) for n in range(101)
    ] + EDGE_CASE_ROWS
    output_dir = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    manifest = write_token_files(
        corpus(rows * 2), output_dir, tokenizer_file, 1, shard_tokens=1000
    )
    Path(output_dir, "tokens-of-a-lost-task.dac").write_bytes(b"LOTOKEN1")
    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    assert manifest.count() > 1
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows * 2
    )
    sort_keys = [(row.doc_id is None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) for row in actual])[:-1],
    ]
    all_ids = np.concatenate([row.ids for row in actual])
    assert (
        read_token_range(spark, output_dir, 5, len(all_ids) - 5).tolist()
        == all_ids[5:-5].tolist()
    )


def test_rejects_existing_output_dir_and_truncated_shard(
    corpus, tokenizer_file, tmp_path
):
    docs = corpus([(1, "some words")])
    output_dir = tmp_path / "tokens"
    shard = (
        output_dir
        / write_token_files(docs, str(output_dir), tokenizer_file, 1).first().file
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_file, 1)
    with pytest.raises(ValueError, match="size"):
        TokenShard(pa.BufferReader(shard.read_bytes()[:-1]))
