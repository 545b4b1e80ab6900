"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.session import distribute_library

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 << 20
# Just under four slices, to avoid a small fifth slice at the end of each batch.
_BATCH_BYTES = 15 * SLICE_BYTES // 4
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELLS_PER_BLOCK = 1 << 15
_TASKS_PER_GROUP = 1000
_BLOCK_SCHEMA = "start long, filled binary, sums binary"


def map_tasks(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order.

    Sets a byte limit on Arrow batches unless the session already has one. Several copies of a
    batch are held off-heap, and by default a batch can hold 64 MB of text.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    distribute_library(spark)
    arrow_schema = _arrow_schema(df, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns. Group sizes must be bounded."""
    distribute_library(df.sparkSession)
    arrow_schema = _arrow_schema(df, schema)
    return df.groupBy(*key).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in runs(sizes, max_bytes):
            yield batch.slice(start, end - start)


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size up to ``limit``, or one oversized item."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def annotate(
    docs: DataFrame, compute_columns: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute_columns`` on each slice."""
    new_fields = StructType.fromDDL(schema)
    retained_fields = [
        field for field in docs.schema if field.name.lower() not in new_fields.names
    ]
    retained_indices = [docs.columns.index(field.name) for field in retained_fields]

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            yield [*map(batch.column, retained_indices), *compute_columns(batch)]

    return map_tasks(docs, append_columns, StructType([*retained_fields, *new_fields]))


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the per-task integer arrays of ``shape`` that ``accumulate`` updates in place.

    Executors aggregate the arrays block by block, first within groups of tasks. Only the final
    total is collected to the driver.
    """
    n_cells = int(np.prod(shape))

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_cells, np.int64)
        accumulate(counts.reshape(shape), batches)
        for start in range(0, n_cells, _CELLS_PER_BLOCK):
            if (block := counts[start : start + _CELLS_PER_BLOCK]).any():
                yield _encode_sparse_block(start, block).columns

    blocks = map_tasks(df, count_partition, _BLOCK_SCHEMA)
    task_groups = blocks.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
    )
    subtotals = task_groups.groupBy("start", "team").applyInArrow(
        _sum_blocks, _BLOCK_SCHEMA
    )
    total = np.zeros(n_cells, np.int64)
    for start, *packed in (
        subtotals.groupBy("start").applyInArrow(_sum_blocks, _BLOCK_SCHEMA).collect()
    ):
        _add_sparse(total[start:], *packed)
    return total.reshape(shape)


def _sum_blocks(key: tuple[pa.Scalar, ...], parts: Batches) -> Batches:
    block = np.zeros(_CELLS_PER_BLOCK, np.int64)
    for batch in parts:
        for packed in zip(batch["filled"].to_pylist(), batch["sums"].to_pylist()):
            _add_sparse(block, *packed)
    yield _encode_sparse_block(key[0].as_py(), block)


def _encode_sparse_block(start: int, block: np.ndarray) -> pa.RecordBatch:
    """Encode a block as a bitmap of its nonzero cells plus their values."""
    bitmap = np.packbits(block != 0).tobytes()
    sums = block[block != 0].tobytes()
    return pa.record_batch({"start": [start], "filled": [bitmap], "sums": [sums]})


def _add_sparse(block: np.ndarray, bitmap: bytes, sums: bytes) -> None:
    indices = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
    block[indices] += np.frombuffer(sums, np.int64)


def _arrow_schema(df: DataFrame, schema: str | StructType) -> pa.Schema:
    use_large = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(spark_schema, prefers_large_types=use_large)
