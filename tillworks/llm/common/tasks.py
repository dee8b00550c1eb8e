"""Apply vectorized functions to a DataFrame in batches of bounded byte size.

Each function returns a sequence of NumPy arrays, Arrow arrays or lists, one for each column of ``schema``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.core.scratch import materialize, materialize_observed
from tillworks.core.session import overridden
from tillworks.core.shipping import ship_package
from tillworks.llm.kernels.arrays import bounded_slices, sizes_to_offsets, run_offsets

Columns = Sequence[Any]
BatchFunction = Callable[[pa.RecordBatch], Columns]

BATCH_BYTES = 1 << 20


def map_partitions(
    rows: DataFrame,
    routine: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``routine`` to each partition's iterator of non-empty batches. It may yield any number of results."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in routine(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, routine: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``routine`` to batches of at most ``batch_bytes``. A row over the limit gets its own batch."""
    return map_partitions(
        rows,
        lambda batches: map(routine, limit_batch_bytes(batches, batch_bytes)),
        schema,
    )


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each is at most ``batch_bytes``. A row over the limit gets its own batch."""
    return (
        batch[part]
        for batch in batches
        for part in bounded_slices(_row_bytes(batch.columns), batch_bytes)
    )


def map_groups(
    rows: DataFrame,
    key: str,
    routine: BatchFunction,
    schema: str,
    order: Sequence[str] = (),
    *,
    batch_bytes: int = BATCH_BYTES,
    spread: bool = False,
) -> DataFrame:
    """Apply ``routine`` to batches of complete groups, sorted by the integer ``key`` and then by ``order``.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the group size. Set
    ``spread`` to stop small partitions from being coalesced, which suits small but compute-heavy inputs.
    """

    def process_complete_groups(batch: pa.RecordBatch) -> Iterator[Columns]:
        group_offsets = run_offsets(batch[key].to_numpy())
        for part in bounded_slices(
            np.diff(sizes_to_offsets(_row_bytes(batch.columns))[group_offsets]),
            batch_bytes,
        ):
            yield routine(batch[group_offsets[part.start] : group_offsets[part.stop]])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if last_group_start := int(keys.searchsorted(keys[-1])):
                yield from process_complete_groups(
                    pa.concat_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from process_complete_groups(pa.concat_batches(pending))

    partition_args = (
        [int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
        if spread
        else []
    )
    return map_partitions(
        rows.repartition(*partition_args, key).sortWithinPartitions(key, *order),
        process_partition,
        schema,
    )


def map_column(
    rows: DataFrame,
    column: Column,
    routine: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int,
) -> Column:
    """Return an expression that applies ``routine`` to ``column`` of ``rows`` as an Arrow UDF."""
    ship_package(rows.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                routine(batch[part])
                for part in bounded_slices(_row_bytes([batch]), batch_bytes)
            )

    return F.arrow_udf(process_batches, result_type)(column)


def store(rows: DataFrame, *, outlast: bool = False) -> DataFrame:
    """Materialize a corpus-scale DataFrame with zstd compression and clean up its shuffle files immediately."""
    with overridden(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, outlast=outlast, compression="zstd")


def store_counting(
    rows: DataFrame, condition: Column | None = None, *, outlast: bool = False
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and count them, or only those matching ``condition``, in the same pass."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized, metrics = materialize_observed(
        rows, lambda df: store(df, outlast=outlast), count=count_expr
    )
    return materialized, metrics["count"]


def _row_bytes(columns: Sequence[pa.Array]) -> np.ndarray:
    sizes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_struct(column.type):
            sizes += _row_bytes(column.flatten())
        elif pa.types.is_list(column.type):
            sizes += 8 + 8 * pc.list_value_length(column).fill_null(
                0
            ).to_numpy().astype(np.int64)
        elif pa.types.is_primitive(column.type):
            sizes += 8
        else:
            sizes += 32 + pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
