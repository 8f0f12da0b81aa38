import os
from pathlib import Path

import pytest

from landonce.llm.jobs import TOKENIZER_FILE

# Unused input columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "key row content copies score n n_words size count start rank Kept _row _salt".split()


@pytest.fixture
def corpus(spark):
    """Return a factory for (doc_id, text) DataFrames with three partitions and conflicting columns."""

    def build_corpus(rows, schema="doc_id long, text string"):
        extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
        return (
            spark.createDataFrame(rows, schema)
            .repartition(3)
            .selectExpr("*", *extra_columns)
        )

    return build_corpus


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
