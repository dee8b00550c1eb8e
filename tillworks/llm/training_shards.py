"""Write a tokenized corpus as pre-shuffled binary training shards.

Documents are sorted by ID, concatenated into one token stream and split into fixed-length sequences. A keyed
permutation maps each sequence to a slot (its position in training order), which any task can compute without a global
sort or lookup table. Each slot range is one file of fixed-size records, so a trainer can read sequentially and resume
from any step with a single seek.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.paths import (
    exists,
    hadoop_path,
    join_path,
    read_text_file,
    rename,
    write_text_file,
)
from tillworks.core.scratch import temporary_stages
from tillworks.llm.common.documents import text_of
from tillworks.llm.common.tasks import Columns, map_batches, map_partitions, store
from tillworks.llm.kernels.arrays import Ragged, sizes_to_offsets, concat_ranges
from tillworks.llm.kernels.feistel import permute
from tillworks.llm.token_ids import load_tokenizer, tokenize_documents

MANIFEST, INDEX = "manifest.json", "index"

_FRAGMENTS = "slot long, sequence long, offset int, doc_id long, ids binary"
_INDEX = "slot long, sequence long, shard string, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class Manifest:
    """Shard metadata needed to locate any slot. Token IDs are unsigned little-endian integers."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.id_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset for ``slot``."""
        shard_id, record_index = divmod(slot, self.shard_sequences)
        return f"shard-{shard_id:07d}.bin", record_index * self.stride


def write_training_shards(
    docs: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    *,
    key: str,
    end_id: int,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 3,
) -> DataFrame:
    """Write the shards, the manifest and finally an ``index`` table with one row per sequence. Return the index.

    ``end_id`` terminates each document and pads the last sequence; a null text produces only that token. Rows with a
    null ID sort first, and rows with duplicate IDs are all written, ordered by text hash. The output bytes depend only
    on the input rows and arguments, not on the cluster. An empty input produces no shards.

    Shards are written in up to ``waves`` passes, so shuffle files hold only one pass's tokens at a time. The shards,
    manifest and index are written to temporary paths and renamed once complete, so a task or the whole job can be
    retried after a failure at any point. Executors access ``folder`` through PyArrow file systems.

    Raises ``FileExistsError`` if ``folder`` already contains completed output or a conflicting manifest.
    """
    if min(sequence_tokens, shard_sequences, waves) < 1:
        raise ValueError("Sequences, shards and waves must each number at least one.")
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    index_path = join_path(folder, INDEX)
    manifest_path = join_path(folder, MANIFEST)
    if exists(spark, index_path):
        raise FileExistsError(f"{folder} already holds a finished set of shards.")
    file_system, output_path = hadoop_path(spark, folder)
    file_system.mkdirs(output_path)
    uri = file_system.makeQualified(output_path).toUri().toASCIIString()
    id_bytes = 2 if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4

    with temporary_stages(spark):
        sorted_docs = _sort_documents(docs)
        pieces = tokenize_documents(
            sorted_docs,
            tokenizer,
            end_id=end_id,
            piece_tokens=sequence_tokens,
            id_bytes=id_bytes,
        )
        pieces = store(
            pieces.select(
                F.spark_partition_id().alias("block"),
                "position",
                "length",
                "doc_id",
                "ids",
            )
        )

        tokens_per_block = dict(pieces.groupBy("block").sum("length").collect())
        block_starts = sizes_to_offsets(
            np.array(
                [
                    tokens_per_block.get(i, 0)
                    for i in range(max(tokens_per_block, default=0) + 1)
                ]
            )
        )
        manifest = Manifest(
            int(block_starts[-1]),
            sequence_tokens,
            shard_sequences,
            id_bytes,
            end_id,
            key,
        )
        manifest_json = json.dumps(asdict(manifest), indent=2)
        existing_json = read_text_file(spark, manifest_path)
        if existing_json not in ("", manifest_json):
            raise FileExistsError(
                f"{folder} already holds the manifest of other shards."
            )
        split_pieces = partial(
            _split_at_sequence_boundaries,
            manifest,
            spark.sparkContext.broadcast(block_starts),
        )

        index_parts = [spark.createDataFrame([], _INDEX)]
        shards_per_wave = max(
            -(-manifest.n_shards // waves), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, manifest.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, manifest.n_shards)
            )
            fragments = map_batches(
                pieces, partial(split_pieces, shards), _FRAGMENTS, batch_bytes=8 << 20
            )
            by_shard = fragments.repartitionById(
                len(shards), F.expr(f"int(slot div {shard_sequences} - {first_shard})")
            )
            sorted_fragments = by_shard.sortWithinPartitions("slot", "offset")
            index_parts.append(
                store(
                    map_partitions(
                        sorted_fragments,
                        partial(_write_shard_files, manifest, uri),
                        _INDEX,
                    )
                )
            )
        union_by_name(index_parts).write.parquet(
            temp_index_path := _make_temp_path(folder, INDEX)
        )
    if not existing_json:
        write_text_file(
            spark,
            temp_manifest_path := _make_temp_path(folder, MANIFEST),
            manifest_json,
        )
        rename(spark, temp_manifest_path, manifest_path)
    rename(spark, temp_index_path, index_path)
    return spark.read.schema(_INDEX).parquet(index_path)


def read_manifest(folder: str) -> Manifest:
    """Read the manifest of a completed set of shards."""
    file_system, path = _resolve_file_system(folder)
    with file_system.open_input_stream(join_path(path, MANIFEST)) as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark.

    Raises ``EOFError`` at the first incomplete sequence of a truncated shard, e.g. after an interrupted copy.
    """
    manifest, (file_system, path) = read_manifest(folder), _resolve_file_system(folder)
    for name, locations in groupby(
        map(manifest.locate, range(first_slot, manifest.n_sequences)), itemgetter(0)
    ):
        with file_system.open_input_file(join_path(path, name)) as shard:
            for _, byte_offset in locations:
                if byte_offset + manifest.stride > shard.size():
                    raise EOFError(
                        f"{name} ends before the sequence at byte {byte_offset} does."
                    )
                yield np.frombuffer(
                    shard.read_at(manifest.stride, byte_offset),
                    f"<u{manifest.id_bytes}",
                )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by ID and text hash. The hash reduces skew from duplicate or null IDs."""
    texts = docs.select("doc_id", F.xxhash64(text_of(docs)), text_of(docs)).toDF(
        "doc_id", "variant", "text"
    )
    return texts.repartitionByRange("doc_id", "variant").sortWithinPartitions(
        "doc_id", "variant"
    )


def _split_at_sequence_boundaries(
    manifest: Manifest, block_starts: Broadcast, shards: range, pieces: pa.RecordBatch
) -> Columns:
    """Split ``pieces`` at sequence boundaries and return the fragments that belong to ``shards``."""
    token_ids = Ragged.of_binary(pieces["ids"], f"<u{manifest.id_bytes}")
    seq_len = manifest.sequence_tokens
    starts = (
        block_starts.value[pieces["block"].to_numpy()] + pieces["position"].to_numpy()
    )
    ends = starts + token_ids.sizes
    counts = (ends - 1) // seq_len - starts // seq_len + 1
    piece_idx = np.repeat(np.arange(len(counts)), counts)
    seq_idx = concat_ranges(starts // seq_len, counts)
    starts = np.maximum(starts[piece_idx], seq_idx * seq_len)
    ends = np.minimum(ends[piece_idx], (seq_idx + 1) * seq_len)

    slots = permute(seq_idx, manifest.n_sequences, manifest.key)
    mask = (slots >= shards.start * manifest.shard_sequences) & (
        slots < shards.stop * manifest.shard_sequences
    )
    payloads = Ragged(token_ids.values, sizes_to_offsets(ends - starts)).to_binary()
    return (
        slots[mask],
        seq_idx[mask],
        starts[mask] % seq_len,
        pieces["doc_id"].take(piece_idx[mask]),
        payloads.filter(mask),
    )


def _write_shard_files(
    manifest: Manifest, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, path = _resolve_file_system(uri)
    padding = (
        manifest.end_id.to_bytes(manifest.id_bytes, "little") * manifest.sequence_tokens
    )
    fragments = (
        fragment for batch in batches for fragment in zip(*batch.to_pydict().values())
    )
    for name, shard_fragments in groupby(
        fragments, lambda fragment: manifest.locate(fragment[0])[0]
    ):
        temp_path = _make_temp_path(path, name)
        index_rows = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as shard:
            for (slot, seq_idx), sequence_fragments in groupby(
                shard_fragments, itemgetter(0, 1)
            ):
                *_, doc_ids, payloads = zip(*sequence_fragments)
                token_bytes = b"".join(payloads)
                shard.write(record := token_bytes + padding[len(token_bytes) :])
                n_tokens, unique_doc_ids = len(token_bytes) // manifest.id_bytes, list(
                    dict.fromkeys(doc_ids)
                )
                index_rows.append(
                    (
                        slot,
                        seq_idx,
                        *manifest.locate(slot),
                        n_tokens,
                        unique_doc_ids,
                        zlib.crc32(record),
                    )
                )
        file_system.move(temp_path, join_path(path, name))
        yield list(zip(*index_rows))


def _make_temp_path(folder: str, name: str) -> str:
    return join_path(folder, f".{name}.{uuid.uuid4().hex}")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
        if ":/" in folder
        else os.path.abspath(folder)
    )
