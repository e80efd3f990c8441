"""Repartition rows as compressed columnar blocks.

Spark's row-based shuffle format is three to five times larger than Parquet for the same sales data. Rows with the
same target partition can instead be packed into a single row, with each column encoded as a small Parquet blob.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

BUFFER_BYTES = 32 * 2**20
# Each block has a fixed overhead, so tasks that write to more partitions buffer more rows.
PARTS_PER_BUFFER = 64
MAX_BUFFERS = 4
MAX_BLOCK_ROWS = 20_000

_ENCODING = {
    "compression": "zstd",
    "use_dictionary": False,
    "store_decimal_as_integer": True,
    "store_schema": False,
    "write_statistics": False,
}


def repartition_in_blocks(rows: DataFrame, parts: int, by: str) -> DataFrame:
    """Repartition by the non-null int column ``by``, like ``repartitionById`` but with a smaller shuffle.

    Spark cannot prune columns across this step, so select the required columns first.
    """
    value_schema = rows.drop(by).schema.toNullable()
    buffer_scale = min(max(parts / PARTS_PER_BUFFER, 1), MAX_BUFFERS)
    blocks = _pack_blocks(
        rows, by, value_schema.names, int(buffer_scale * BUFFER_BYTES)
    )
    return _unpacked(blocks.repartitionById(parts, by), by, value_schema).select(
        *rows.columns
    )


def _pack_blocks(
    rows: DataFrame, by: str, columns: list[str], buffer_bytes: int
) -> DataFrame:
    def choose_encoding(dtype: pa.DataType) -> str:
        # Adjacent timestamps have small deltas, and the high bytes of integers and decimals rarely vary.
        if pa.types.is_timestamp(dtype):
            return "DELTA_BINARY_PACKED"
        return (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype)
            else "PLAIN"
        )

    def encode_column(values: pa.ChunkedArray) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"v": values}),
            sink,
            column_encoding=choose_encoding(values.type),
            **_ENCODING,
        )
        return sink.getvalue().to_pybytes()

    def build_blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        partition_ids = table[by].to_numpy()
        sort_indices = np.argsort(partition_ids, kind="stable")
        block_indices = [
            row_indices[start : start + MAX_BLOCK_ROWS]
            for row_indices in np.split(
                sort_indices, np.flatnonzero(np.diff(partition_ids[sort_indices])) + 1
            )
            for start in range(0, len(row_indices), MAX_BLOCK_ROWS)
        ]
        blobs = {
            name: [
                encode_column(table[name].take(indices)) for indices in block_indices
            ]
            for name in columns
        }
        return pa.RecordBatch.from_pydict(
            {by: partition_ids[[indices[0] for indices in block_indices]], **blobs}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches, pending_bytes = [], 0
        for batch in batches:
            pending_batches.append(batch)
            pending_bytes += batch.nbytes
            if pending_bytes >= buffer_bytes:
                yield build_blocks(pending_batches)
                pending_batches, pending_bytes = [], 0
        if pending_batches:
            yield build_blocks(pending_batches)

    return rows.mapInArrow(
        pack_batches,
        ", ".join([f"`{by}` int", *(f"`{name}` binary" for name in columns)]),
    )


def _unpacked(blocks: DataFrame, by: str, value_schema: StructType) -> DataFrame:
    fields = list(to_arrow_type(value_schema))

    def decode_column(blobs: pa.Array, field: pa.Field) -> pa.Array:
        return (
            pq.ParquetFile(blobs[0].as_buffer())
            .read(use_threads=False)[0]
            .combine_chunks()
            .cast(field.type)
        )

    @F.arrow_udf(ArrayType(value_schema))
    def unpack(*columns: pa.Array) -> pa.Scalar:
        rows = pa.StructArray.from_arrays(
            list(map(decode_column, columns, fields)), fields=fields
        )
        return pa.ListArray.from_arrays([0, len(rows)], rows)[0]

    # A window preserves Spark's output partitioning, whereas a map function would discard it.
    block_window = Window.partitionBy(by, *value_schema.names)
    return blocks.select(
        by, unpack(*value_schema.names).over(block_window).alias("_rows")
    ).select(by, F.inline("_rows"))
