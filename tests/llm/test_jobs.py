"""Test the corpus jobs and pipeline against sample and empty tables."""

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landonce.cluster.concurrency import run_concurrently
from landonce.cluster.scratch import materialize
from landonce.llm import jobs, jobs_sql
from landonce.llm.token_files import read_token_files
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.texts import EDGE_CASE_ROWS, split_words
from tests.support import assert_matches_sql, to_tuples

JOBS = [
    jobs.benchmark_contamination,
    jobs.token_file_listing,
    jobs.near_copies,
    jobs.deduplicated_passages,
    jobs.pseudonymized_documents,
    jobs.source_mix,
    jobs.exact_copies,
    jobs.toxicity_scores,
    jobs.deduplicated_lines,
    corpus_pipeline.run,
]


def compute_reference_targets(word_counts):
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(word_counts.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def words_per_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    return word_counts


def test_contamination_matches_reference_sql(spark, sample_dir):
    actual = jobs.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_matches_sql(actual, jobs_sql.BENCHMARK_CONTAMINATION, sample_dir)


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, sample_dir), jobs_sql.EXACT_COPIES, sample_dir
    )


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in "documents", "labels", "benchmark":
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")

    def collect_rows(job):
        return job(spark, str(tmp_path)).collect()

    assert run_concurrently(spark, *(partial(collect_rows, job) for job in JOBS)) == [
        []
    ] * len(JOBS)


def test_each_stage_processes_previous_stage_output(
    spark, settings, sample_dir, tokenizer_file, tmp_path
):
    settings(jobs.TOKEN_FOLDER_CONF, str(tmp_path / "tokens"))
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS[:-1]
    ]
    docs_df = spark.createDataFrame(
        pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)])
    )
    docs_df = input_df = materialize(
        docs_df.selectExpr("*", "1 AS key", "2 AS copies", "3 AS size")
    )
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        snapshots.append(docs_df.collect())
    raw, non_toxic, deduplicated, decontaminated, mixed, token_listing = snapshots

    scored_df = jobs.train_and_score(
        input_df, jobs.read_table(spark, sample_dir, "labels")
    )
    toxic_ids = {row.doc_id for row in scored_df.filter("predicted = 1").collect()}
    assert toxic_ids and Counter(non_toxic) == Counter(
        row for row in raw if row.doc_id not in toxic_ids
    )

    cluster_assignments = test_jaccard_join.brute_force(
        row[:2] for row in non_toxic
    ).elements()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        c[0] for c in cluster_assignments if c[-1]
    )

    items = to_tuples(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = [
        row
        for row in deduplicated
        if not test_decontamination.brute_force(row.text, items)[1]
    ]
    assert len(decontaminated) < len(deduplicated) and Counter(
        decontaminated
    ) == Counter(expected)

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    targets = compute_reference_targets(words_per_source(decontaminated))
    assert dict(words_per_source(mixed)) == pytest.approx(targets, abs=1)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [row.text or "" for row in mixed], add_special_tokens=False
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in token_listing
    ) == Counter(
        (row.doc_id, len(encoding) + 1, zlib.crc32(np.array([*encoding.ids, 1], "<u4")))
        for row, encoding in zip(mixed, encodings)
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(mixed)
