"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last return the columns of ``docs``. Each result is written as Parquet to
the checkpoint directory, so losing an executor requires recomputing at most part of one stage.

Nulls, duplicate rows and ties are handled as documented by each stage's operator. Extra columns pass through unchanged,
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.core.paths import exists
from tillworks.core.scratch import temporary_stages
from tillworks.core.session import build_session
from tillworks.llm.common.documents import has_words
from tillworks.llm.common.tasks import store
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.near_dedup import drop_near_duplicates
from tillworks.llm.packing import assemble_sequences
from tillworks.llm.passage_dedup import MIN_PASSAGE_WORDS, remove_repeated_passages
from tillworks.llm.quality import keep_good_documents
from tillworks.llm.queries import load_or_learn_rules, packed, read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule (e.g. null text) or a rule learned from the labels in ``sf_dir``."""
    return keep_good_documents(docs, load_or_learn_rules(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, dropping any document left without words as a result."""
    return _apply_text_rewrite(
        docs, remove_repeated_lines, F.col("n_removed_lines") > 0
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate passages of more than 50 words or at least 400 bytes.

    Any document left without words as a result is dropped.
    """
    remove_passages = partial(remove_repeated_passages, min_words=MIN_PASSAGE_WORDS)
    return _apply_text_rewrite(docs, remove_passages, F.array_size("repeats") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, split it into pieces and assign each piece a position in a training sequence."""
    return packed(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("passage_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the final result is retained in the checkpoint directory."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with temporary_stages(spark):
            return store(
                stage(spark, run_stages(upstream_stages), sf_dir), outlast=True
            )

    return run_stages(STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus as Parquet with one row per training sequence, and print the numbers of sequences and tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    observation = Observation()
    spark = build_session("tillworks corpus_pipeline")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with temporary_stages(spark):
        metrics = F.count("*").alias("sequences"), F.zeroifnull(
            F.sum("n_tokens")
        ).alias("tokens")
        assemble_sequences(run(spark, args.data_dir)).observe(
            observation, *metrics
        ).write.parquet(args.output)
    print(json.dumps(observation.get))


def _apply_text_rewrite(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame], is_modified: Column
) -> DataFrame:
    """Rewrite ``text`` and update ``n_chars``, dropping modified documents that have no words left.

    Other columns are nested in a struct to isolate them from ``rewrite``.
    """
    rewritten_df = rewrite(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_modified, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    columns = (
        updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    )
    return rewritten_df.where(~is_modified | has_words(F.col("text"))).select(*columns)


if __name__ == "__main__":
    main()
