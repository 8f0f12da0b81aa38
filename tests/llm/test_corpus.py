from collections import Counter

from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    replicate_documents,
    exclude_documents,
)


def test_keys_preserve_doc_id_order_and_round_trip(corpus):
    ids = [-(2**63), -256, -1, 0, 1, 255, 2**40, 2**63 - 1, None]
    keyed_df = select_keyed_texts(
        corpus([(doc_id, f"text {doc_id}") for doc_id in ids])
    )
    assert [
        row[0]
        for row in keyed_df.orderBy("key").select(doc_id_from_key("key")).collect()
    ] == ids


def test_exclude_documents_keeps_same_id_with_different_text(corpus):
    docs_df = corpus([(1, "bad"), (1, "bad"), (1, "good"), (None, "bad"), (None, None)])
    result_df = exclude_documents(
        docs_df, select_keyed_texts(docs_df).filter("text = 'bad'")
    )
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == {
        (1, "good"): 1,
        (None, None): 1,
    }


def test_replicate_documents_sums_copy_counts_across_duplicate_rows(
    spark, corpus, either_size
):
    copies_by_text = {
        "once": [1],
        "never": [0],
        "twice": [2],
        "flood": [1] + [0] * 39,
        "pair": [2, 1],
    }
    docs_df = corpus(
        [(7, text) for text, copies in copies_by_text.items() for _ in copies]
    )
    keys = {row.text: row.key for row in select_keyed_texts(docs_df).collect()}
    copy_counts = [
        (keys[text], count)
        for text, copies in copies_by_text.items()
        for count in copies
    ]
    result_df = replicate_documents(
        docs_df, spark.createDataFrame(copy_counts, "key binary, copies int")
    )
    assert result_df.columns == docs_df.columns
    assert Counter(row.text for row in result_df.collect()) == {
        "once": 1,
        "twice": 2,
        "flood": 1,
        "pair": 3,
    }
