"""Near-duplicate document detection with SuperMinHash signatures, LSH banding, exact verification and union-find.

1. In a single pass, compute a digest of each text's shingle set and the band keys of its signature.
2. Link documents with identical sets to the one with the smallest id, and pass only that one to the next step.
3. Bucket documents by band key, and merge buckets with the same smallest id into a neighbourhood.
4. Compare the texts in each neighbourhood exactly, so a text is shuffled a few times instead of once per pair.
5. Build connected components from the verified links with union-find.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import temporary_stages
from tillworks.llm.common.documents import (
    DOC_KEY,
    hint_shuffle_hash,
    to_keyed_texts,
    text_of,
)
from tillworks.llm.common.neighbourhoods import BlockConfig, TileComparison
from tillworks.llm.common.tasks import Columns, map_batches, store, store_counting
from tillworks.llm.common.union_find import components, union_sets
from tillworks.llm.kernels import superminhash, word_sets
from tillworks.llm.kernels.arrays import Ragged, run_offsets

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SIGNATURE_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair with similarity s shares no band with probability about ``(1 - s ** band_slots) ** bands``.
    With the defaults, this false-negative rate is 2 in a million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_slots: int = 5
    blocks: BlockConfig = BlockConfig()


def near_duplicate_groups(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Words are separated by ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle yields one
    shingle. A null text or one without words has no shingles and no links. Rows with a null id are excluded. Rows that
    share an id each get a result row, and are treated as one document with the union of their links.
    """
    with temporary_stages(docs.sparkSession):
        texts = to_keyed_texts(docs.where(docs["doc_id"].isNotNull()))
        schema = "id long, variant long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
        hashed_docs = store(
            map_batches(
                texts,
                partial(_compute_lsh_buckets, resemblance),
                schema,
                _SIGNATURE_BATCH_BYTES,
            )
        )
        non_blank = hashed_docs.where(F.col("n_shingles") > 0)

        digest_roots = (
            non_blank.groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("id").alias("root"), F.max("id").alias("last"))
            .where("root < last")
        )
        exact_matches = store(
            skew_join(
                non_blank.select(*DOC_KEY, *_DIGEST_COLUMNS),
                digest_roots,
                _DIGEST_COLUMNS,
            ).where("root < id")
        )
        candidates = store(
            _build_neighbourhoods(
                non_blank.join(
                    hint_shuffle_hash(exact_matches.select(*DOC_KEY)),
                    DOC_KEY,
                    "left_anti",
                )
            )
        )
        candidate_texts = texts.join(hint_shuffle_hash(candidates), DOC_KEY).distinct()
        members = candidate_texts.select(
            "neighbourhood", F.col("id").alias("member"), "text"
        )
        roots = _verified_components(
            store(members),
            exact_matches.select(F.col("id").alias("member"), "root"),
            resemblance,
        )

        component_id = F.coalesce("root", "id")
        groups = skew_join(
            hashed_docs, roots.withColumnRenamed("member", "id"), "id", "left"
        ).select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            F.isnull("root").alias("kept"),
        )
        return store(groups, outlast=True)


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have the smallest id in their component, plus rows with a null id.

    Rows with the same id and text are treated as redeliveries of one document, so only one is kept. A hash of the
    other columns breaks the tie.
    """
    id_counts = (
        near_duplicate_groups(docs, resemblance).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = store(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    has_id = docs["doc_id"].isNotNull()
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.where(has_id).join(
        hint_shuffle_hash(duplicate_ids), same_id, "left_anti"
    )
    shared_id_docs = docs.where(has_id).join(
        hint_shuffle_hash(duplicate_ids.where("kept")), same_id, "left_semi"
    )
    return unique_docs.union(
        _drop_exact_duplicates(shared_id_docs.union(docs.where(~has_id)))
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    row = F.struct("*")
    canonical_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    return (
        docs.groupBy("doc_id", F.xxhash64(text_of(docs)))
        .agg(canonical_row)
        .select("row.*")
    )


def _compute_lsh_buckets(
    resemblance: NearDedupConfig, texts: pa.RecordBatch
) -> Columns:
    shingles = word_sets.build_shingles(
        Ragged.of_binary(texts["text"]), resemblance.shingle_words
    )
    signatures = superminhash.compute_signatures(
        shingles, resemblance.bands * resemblance.band_slots
    )
    keys = superminhash.band_keys(signatures, resemblance.bands)
    buckets = Ragged(keys.ravel(), np.arange(len(keys) + 1) * resemblance.bands)
    return (
        texts["id"],
        texts["variant"],
        shingles.sizes,
        *word_sets.set_digests(shingles),
        buckets.to_lists(),
    )


def _build_neighbourhoods(hashed_docs: DataFrame) -> DataFrame:
    entries = hashed_docs.select(*DOC_KEY, F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("neighbourhood"), F.max("id").alias("last")
    )
    shared_buckets = buckets.where("neighbourhood < last")
    return (
        skew_join(entries, hint_shuffle_hash(shared_buckets), "bucket")
        .select("neighbourhood", *DOC_KEY)
        .distinct()
    )


def _verified_components(
    members: DataFrame, exact_matches: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    comparison = TileComparison(
        partial(_find_spanning_links, resemblance),
        "member long, root long",
        ["label"],
        resemblance.blocks,
    )
    links, oversized = comparison.within_blocks(
        members.withColumn("label", F.col("member"))
    )
    roots = components(union_by_name([links, exact_matches]))
    if oversized is None:
        return roots

    # Members of the same component need no comparison, so mark only those outside a neighbourhood's largest as open.
    labelled = oversized.join(roots, "member", "left").withColumn(
        "label", F.coalesce("root", "member")
    )
    component_sizes = labelled.groupBy("neighbourhood", "label").count()
    largest = component_sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    flagged = skew_join(labelled, largest, "neighbourhood").withColumn(
        "is_open", F.col("label") != F.col("largest")
    )
    cross_block_links, n_links = store_counting(comparison.across_blocks(flagged))
    return components(union_by_name([roots, cross_block_links])) if n_links else roots


def _find_spanning_links(
    resemblance: NearDedupConfig, tiles: pa.RecordBatch
) -> Columns:
    """Return links between labels that form a spanning forest over each tile's groups of similar texts."""
    shingles = word_sets.build_shingles(
        Ragged.of_binary(tiles["text"]), resemblance.shingle_words
    )
    threshold = word_sets.threshold_to_fraction(resemblance.threshold)
    roots = np.arange(tiles.num_rows)
    for rows, is_similar in word_sets.similarity_matrices(
        shingles, run_offsets(tiles["tile"].to_numpy()), threshold
    ):
        tile_roots = np.arange(len(is_similar))
        union_sets(tile_roots, *is_similar.nonzero())
        roots[rows] = rows.start + tile_roots
    labels = tiles["label"].to_numpy()
    is_linked = labels[roots] < labels
    return labels[is_linked], labels[roots[is_linked]]
