"""Connected components, using union-find within each task and pointer jumping across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.llm.common.tasks import Columns, map_groups, store_counting

_BATCH_BYTES = 16 << 20


def components(links: DataFrame) -> DataFrame:
    """Map each ``member`` to its ``root``, the smallest id in its connected component. Roots get no row of their own.

    ``links`` is an edge list with the same columns and ``root < member``. Each iteration partitions the edges by
    member, contracts them into star graphs within each task, and then points every member at its grandparent. Edges
    are never grouped by root, so a very large component is spread over all tasks. The number of iterations is
    logarithmic in the longest path, and the loop ends when an iteration changes nothing.
    """
    links = links.select("member", "root", F.lit(True).alias("moved")).distinct()
    while True:
        stars = map_groups(
            links,
            "member",
            _contract_to_stars,
            "member long, root long, moved boolean",
            batch_bytes=_BATCH_BYTES,
        )
        stars, num_changed = store_counting(stars, F.col("moved"))
        if not num_changed:
            return stars.drop("moved")
        grandparents = stars.groupBy("member").agg(F.min("root")).toDF("root", "above")
        links = skew_join(stars, grandparents, "root", "left").select(
            "member",
            F.coalesce("above", "root").alias("root"),
            F.isnotnull("above").alias("moved"),
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` pair in place. ``roots`` maps each item to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_to_stars(links: pa.RecordBatch) -> Columns:
    ids, indices = np.unique(
        np.concatenate([links["member"], links["root"]]), return_inverse=True
    )
    members, parents = np.split(indices, 2)
    roots = np.arange(len(ids))
    union_sets(roots, members, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    changed = links["moved"].true_count > 0 or (roots[members] != parents).any()
    return ids[non_roots], ids[roots[non_roots]], np.full(len(non_roots), changed)
