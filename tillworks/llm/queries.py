"""Predefined corpus jobs over a directory with the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.paths import join_path, read_text_file, write_text_file
from tillworks.core.scratch import new_scratch_path
from tillworks.llm import byte_bpe, quality
from tillworks.llm.common.documents import text_of
from tillworks.llm.decision_lists import DecisionList
from tillworks.llm.html_extraction import extract_articles
from tillworks.llm.line_dedup import remove_repeated_lines
from tillworks.llm.near_dedup import near_duplicate_groups
from tillworks.llm.neighbours import nearest_neighbours
from tillworks.llm.packing import SEQUENCE_TOKENS, pack_documents
from tillworks.llm.passage_dedup import (
    MIN_PASSAGE_WORDS,
    mark_repeated_passages,
    remaining_bytes,
)
from tillworks.llm.token_counts import count_tokens
from tillworks.llm.training_shards import write_training_shards

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {filename}, as an argument or in TOKENIZER_DIR."
        )
    return Path(directory, filename)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def load_or_learn_rules(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DecisionList:
    """Load saved quality rules, or learn them from the labelled documents in ``data_dir``.

    If ``rules_path`` is set, learned rules are saved there as JSON. An existing file is loaded as is, so rules can be
    inspected, edited and applied to an unlabelled corpus.
    """
    if rules_path and (rules_json := read_text_file(spark, rules_path)):
        return DecisionList.from_json(rules_json)
    rules = quality.learn_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    if rules_path:
        write_text_file(spark, rules_path, rules.to_json())
    return rules


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return each document's text statistics, quality flags and the learned rule that rejected it, if any."""
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"),
        load_or_learn_rules(spark, data_dir, rules_path),
    )
    counts = (
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return evaluated.select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    deduped_docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_docs.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document byte and span counts for repeated 400-byte passages, and a digest of the remaining bytes.

    Passages of more than 50 words are often shorter than 400 bytes. The last two columns count the bytes and spans of
    all such repeated passages, regardless of byte length; they do not affect the other columns.
    """

    def sum_span_bytes(spans_col: str) -> Column:
        return F.aggregate(
            spans_col, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
        ).cast("long")

    docs = read_table(spark, data_dir, "documents")
    marked_docs = mark_repeated_passages(
        docs, min_words=MIN_PASSAGE_WORDS, words_apart=True
    )
    return marked_docs.select(
        "doc_id",
        F.octet_length(text_of(marked_docs)).cast("long").alias("n_bytes"),
        sum_span_bytes("repeats").alias("n_removed"),
        F.array_size("repeats").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(marked_docs), 256).alias("kept_sha256"),
        sum_span_bytes("word_repeats").alias("n_word_repeat_bytes"),
        F.array_size("word_repeats").cast("long").alias("n_word_repeat_spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    docs_with_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return docs_with_counts.select(
        "doc_id",
        F.octet_length(text_of(docs_with_counts)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(
        docs, get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed(
    docs: DataFrame, tokenizer_dir: str | None = None, *, keep_ids: bool = True
) -> DataFrame:
    """Pack ``docs``, each terminated by token id 0, into 2,048-token sequences and return each piece's placement."""
    return pack_documents(
        docs,
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
        keep_ids=keep_ids,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences as possible and return their placements and token id checksums."""
    return packed(
        read_table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False
    )


def training_order_shards(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
    key: str = "epoch-1",
) -> DataFrame:
    """Write all documents as shuffled binary shards and return the sequence index.

    Shards are written under the checkpoint directory unless ``folder`` is set.
    """
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    folder = folder or new_scratch_path(spark, "shards")
    index = write_training_shards(
        docs, tokenizer_path, folder, key=key, end_id=END_OF_TEXT_ID
    )
    return index.withColumn("folder", F.lit(folder))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 100 == 0), embeddings, k=10
    )
