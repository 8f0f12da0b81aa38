"""Jobs that run each corpus operator with production parameters on a data directory's tables."""

import os
import secrets
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landonce.cluster import files
from landonce.cluster.scratch import create_app_scratch_folder, materialize
from landonce.llm.decontamination import find_contamination
from landonce.llm.exact_dedup import find_exact_duplicates
from landonce.llm.jaccard_join import jaccard_join
from landonce.llm.line_dedup import remove_repeated_lines
from landonce.llm.mixing import compute_document_sizes, plan_mix
from landonce.llm.passage_dedup import remove_repeated_passages
from landonce.llm.pii import replace_pii
from landonce.llm.token_files import map_token_files, write_token_files
from landonce.llm.toxicity import fit_tagger, label_words, score_toxicity
from landonce.operators.running import with_row_number
from landonce.sources.inputs import input_path

# Session config key for a new folder in which to persist token files.
TOKEN_FOLDER_CONF = "spark.landonce.llm.tokenFolder"

# Session config key for the secret used to derive PII surrogates.
SURROGATE_SECRET_CONF = "spark.landonce.llm.surrogateSecret"

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(files.escape_glob(input_path(data_dir, name)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: the words covered and the items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def token_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read them back and return one row per document."""
    return encode_and_list(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard >= 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("key")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have a near-duplicate in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop(
        "key"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "* EXCEPT (key)", "bigint(size(removed_lines)) AS n_removed"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    If `SURROGATE_SECRET_CONF` is unset, a random secret is generated, so results are reproducible
    only within the session.
    """
    if not spark.conf.get(SURROGATE_SECRET_CONF, None):
        spark.conf.set(SURROGATE_SECRET_CONF, secrets.token_hex())
    secret = spark.conf.get(SURROGATE_SECRET_CONF).encode()
    pseudonymized = replace_pii(read_table(spark, data_dir, "documents"), secret)
    return pseudonymized.selectExpr(
        "* EXCEPT (key)", "bigint(size(replacements)) AS n_replaced"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix sized at 150% of the corpus."""
    plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_and_score(docs, labels).drop("key")


def train_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a tagger with the labels of 20% of the ids held out, then score all documents."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    tagger = fit_tagger(label_words(docs, labels.filter(~is_held_out)))
    return score_toxicity(docs, tagger).select(
        "key",
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "spans",
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count using `SOURCE_WEIGHTS`, capped at two epochs."""
    doc_sizes = compute_document_sizes(docs)
    sources = doc_sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked_sources = with_row_number(
        materialize(sources), [], ["unnamed", "source"], "n"
    )
    weight_index = ((F.col("n") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = ranked_sources.select(
        "source", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )
    return plan_mix(doc_sizes, weights, budget_share=1.5, max_epochs=2)


def encode_and_list(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's `start`, `n_tokens` and `ids_crc32`.

    Unless `TOKEN_FOLDER_CONF` is set, the files are deleted when the application ends.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    output_dir = (
        spark.conf.get(TOKEN_FOLDER_CONF, None)
        or f"{create_app_scratch_folder(spark, 'tokens')}/corpus"
    )
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    return map_token_files(
        spark,
        output_dir,
        _compute_lengths_and_checksums,
        "n_tokens long, ids_crc32 long",
    )


def _compute_lengths_and_checksums(documents: pa.ListArray) -> tuple:
    token_ids = documents.values.to_numpy().astype("<u4")
    offsets = documents.offsets.to_numpy()
    return np.diff(offsets), [
        zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
    ]
