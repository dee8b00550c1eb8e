"""Test that shards round-trip the exact token stream and that the shuffle order depends only on the key."""

import os
import random
import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tillworks.llm import queries, training_shards
from tillworks.llm.kernels.feistel import permute
from tillworks.llm.queries import BYTE_TOKENIZER, END_OF_TEXT_ID, get_tokenizer_path
from tillworks.llm.training_shards import (
    read_manifest,
    read_sequences,
    write_training_shards,
)


def expected_token_stream(texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        token for encoding in encodings for token in (*encoding.ids, END_OF_TEXT_ID)
    ]


def read_unshuffled_tokens(shard_dir):
    manifest = read_manifest(shard_dir)
    slots = permute(np.arange(manifest.n_sequences), manifest.n_sequences, manifest.key)
    tokens = np.stack(list(read_sequences(shard_dir)))[slots].ravel()
    assert (tokens[manifest.n_tokens :] == manifest.end_id).all()
    return tokens[: manifest.n_tokens].tolist()


def write(docs, shard_dir):
    options = {
        "key": "k",
        "end_id": END_OF_TEXT_ID,
        "sequence_tokens": 32,
        "shard_sequences": 20,
    }
    return write_training_shards(
        docs, get_tokenizer_path(BYTE_TOKENIZER), str(shard_dir), **options
    )


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 64, 65, 1000, 4097])
def test_permute_is_bijective_and_inverse_restores_input(count):
    slots = permute(np.arange(count), count, "key")
    assert sorted(slots) == list(range(count))
    assert permute(slots, count, "key", inverse=True).tolist() == list(range(count))


def test_different_keys_give_uncorrelated_permutations_over_large_ranges():
    indices = np.arange(5000)
    first_slots, second_slots = (
        permute(indices, 10**13, key) for key in ("one", "two")
    )
    assert first_slots.max() < 10**13
    assert (
        np.abs(np.corrcoef([indices, first_slots, second_slots]) - np.eye(3)).max()
        < 0.05
    )


def test_sample_round_trip(spark, sample, sample_texts):
    index = sorted(queries.training_order_shards(spark, sample("sf0.001")).collect())
    assert read_unshuffled_tokens(index[0].folder) == expected_token_stream(
        text for _, text in sorted(sample_texts.items())
    )
    assert [zlib.crc32(sequence) for sequence in read_sequences(index[0].folder)] == [
        row.crc32 for row in index
    ]


def test_edge_case_shards_are_resumable_and_independent_of_row_order_and_partitioning(
    documents, configure, tmp_path
):
    long_text = prose(random.Random(1), 5000)
    rows = [
        (None, "no id"),
        (-2, "again"),
        (-2, "again"),
        (-2, "other"),
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
    ]
    first_dir = tmp_path / "with space"
    second_dir = tmp_path / "second"
    index = sorted(write(with_clashing_columns(documents(rows)), first_dir).collect())
    configure({"spark.sql.shuffle.partitions": "7"})
    write(documents(rows[::-1]), second_dir)

    assert read_unshuffled_tokens(str(first_dir)) == expected_token_stream(
        text for _, text in rows
    )
    assert [row.slot for row in index] == list(range(len(index)))
    assert {path.name for path in first_dir.glob("*shard*")} == {
        row.shard for row in index
    }
    for row in index[::17]:
        assert (
            Path(first_dir, row.shard).read_bytes()
            == Path(second_dir, row.shard).read_bytes()
        )
        assert (
            zlib.crc32(Path(first_dir, row.shard).read_bytes()[row.byte_offset :][:64])
            == row.crc32
        )
        assert zlib.crc32(next(read_sequences(str(first_dir), row.slot))) == row.crc32
    with pytest.raises(FileExistsError):
        write(documents(rows), first_dir)


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_with_same_id_are_tokenized_across_multiple_tasks(
    documents, configure, tmp_path, monkeypatch, doc_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored_results = []
    original_store = training_shards.store

    def spy_store(df):
        stored_results.append((stored_df := original_store(df)).collect())
        return stored_df

    monkeypatch.setattr(training_shards, "store", spy_store)
    docs = documents((doc_id, f"text {i}") for i in range(400))
    write(docs, tmp_path)
    assert max(Counter(row.block for row in stored_results[0]).values()) < 150
    assert read_unshuffled_tokens(str(tmp_path)) == expected_token_stream(
        row.text for row in docs.orderBy(F.xxhash64("text")).collect()
    )


@pytest.mark.parametrize("missing", [training_shards.MANIFEST, training_shards.INDEX])
def test_job_interrupted_during_commit_can_be_retried(
    documents, tmp_path, monkeypatch, missing
):
    text = prose(random.Random(2), 600)
    original_rename = training_shards.rename

    def failing_rename(spark, source, target):
        if target.endswith(missing):
            raise InterruptedError
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_shards, "rename", failing_rename)
        write(documents([(1, text)]), tmp_path)
    assert (
        write(documents([(1, text)]), tmp_path).count()
        == read_manifest(str(tmp_path)).n_sequences
    )
    assert read_unshuffled_tokens(str(tmp_path)) == expected_token_stream([text])


def test_copy_without_index_is_not_overwritten_and_truncated_shard_is_detected(
    documents, tmp_path
):
    write(documents([(1, prose(random.Random(3), 100))]), tmp_path / "whole")
    copy_dir = shutil.copytree(
        tmp_path / "whole",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(training_shards.INDEX),
    )
    with pytest.raises(FileExistsError, match="other shards"):
        write(documents([(1, "another corpus")]), copy_dir)
    os.truncate(copy_dir / "shard-0000000.bin", 100)
    with pytest.raises(EOFError):
        list(read_sequences(str(copy_dir)))


def test_empty_input_writes_manifest_and_no_shards(documents, tmp_path):
    assert write(documents([]), tmp_path).collect() == []
    assert list(read_sequences(str(tmp_path))) == []
