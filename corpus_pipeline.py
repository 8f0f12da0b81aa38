"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from landonce.cluster.scratch import materialize
from landonce.llm import jobs
from landonce.llm.corpus import replicate_documents, exclude_documents
from landonce.llm.decontamination import find_contamination
from landonce.llm.jaccard_join import jaccard_join
from landonce.llm.mixing import apply_mix


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a tagger on the labelled documents and drop documents with a predicted toxic span."""
    scored_df = jobs.train_and_score(docs, jobs.read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scored_df.filter("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    clusters_df = jaccard_join(docs, count_links=False)
    return replicate_documents(
        docs, clusters_df.selectExpr("key", "int(kept) AS copies")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    contamination_df = find_contamination(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.filter("size(hit_words) > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return apply_mix(docs, jobs.plan_source_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return one row per document."""
    return jobs.encode_and_list(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
