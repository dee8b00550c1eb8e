"""Fixtures for the corpus jobs. ``TOKENIZER_DIR`` points to the directory containing the vocabulary files."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame with up to three partitions from ``(doc_id, text)`` pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return a mapping from document ID to text for the smallest sample dataset."""
    table = pq.read_table(f"{sample('sf0.001')}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
