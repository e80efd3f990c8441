"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled splitters, and Spark's external sort makes equal texts adjacent.
Each text is then compared in full with its neighbour, so equality never depends on a hash alone.

Splitters stay short regardless of text length: they hold the leading bytes, a checksum of the full text and the id.
To avoid skew, the id spreads a large duplicate group over many partitions, and the checksum does the same for texts
with a common prefix. A run of equal texts at a batch boundary may continue in the next batch. Only these runs are
merged afterwards, again by comparing their full bytes, using one row per run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.llm.staging import column, store

SPLITTER_BYTES = 64
BATCH_RUN_BITS = 36

Normaliser = Callable[[Column], Column]


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing consecutive whitespace to one space and trimming the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Normaliser | None = None,
    keep: str = "smallest",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the passthrough columns named in ``carry``.

    Exactly one row per distinct text is kept: the one with the ``"smallest"`` or ``"largest"`` id. Null text is
    treated as empty. Null ids rank last in either order, and fully identical rows count as ordinary duplicates.
    Texts are compared in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    payload = F.struct(*map(column, dict.fromkeys([id_column, *carry])))
    marked = _mark_duplicates(docs, id_column, text_column, normalise, keep, payload)
    return marked.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        *(F.col("row")[c].alias(c) for c in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Normaliser | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all columns unchanged."""
    if normalise:
        return (
            _mark_duplicates(
                docs, id_column, text_column, normalise, keep, F.struct("*")
            )
            .filter("kept")
            .select("row.*")
        )
    # The sort key already holds the original text, so the payload only needs to record whether it was null.
    text_placeholder = F.when(column(text_column).isNotNull(), "").alias(text_column)
    payload = F.struct(
        *(
            text_placeholder if name == text_column else column(name)
            for name in docs.columns
        )
    )
    deduplicated = _mark_duplicates(
        docs, id_column, text_column, None, keep, payload, with_content=True
    ).filter("kept")
    output_columns = {name: F.col("row")[name] for name in docs.columns}
    output_columns[text_column] = F.concat(
        output_columns[text_column], F.col("content").cast("string")
    )
    return deduplicated.select(
        *(expr.alias(name) for name, expr in output_columns.items())
    )


def _mark_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    normalise: Normaliser | None,
    keep: str,
    payload: Column,
    with_content: bool = False,
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(column(text_column), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    id_order = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    sorted_docs = (
        docs.select(
            column(id_column).alias("id"),
            content.alias("content"),
            payload.alias("row"),
        )
        .withColumns(
            {
                "head": F.substring("content", 1, SPLITTER_BYTES),
                "checksum": _checksum(F.col("content")),
            }
        )
        .repartitionByRange("head", "checksum", id_order)
        .sortWithinPartitions("head", "checksum", "content", id_order)
        .drop("head")
    )
    schema = StructType([sorted_docs.schema[name] for name in ("id", "row")]).add(
        "keep_id", sorted_docs.schema["id"].dataType
    )
    for field in StructType.fromDDL(
        "group_size long, kept boolean, open_run long, content binary"
    ):
        schema.add(field)
    scanned = store(
        sorted_docs.mapInArrow(
            lambda batches: _scan_sorted_batches(batches, with_content), schema
        )
    )
    return scanned.filter("open_run IS NULL").unionByName(
        _merge_boundary_runs(scanned.filter("open_run IS NOT NULL"), keep)
    )


def _checksum(content: Column) -> Column:
    return F.xxhash64(content)


def _scan_sorted_batches(
    batches: Iterator[pa.RecordBatch], with_content: bool
) -> Iterator[pa.RecordBatch]:
    """Mark duplicates within each sorted batch. Runs that may cross a batch boundary get an id in ``open_run``."""
    next_run_id = TaskContext.get().partitionId() << BATCH_RUN_BITS
    for batch in batches:
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_boundary = (checksum == checksum[0]) | (checksum == checksum[-1])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "row": batch["row"],
                "keep_id": batch["id"].take(np.flatnonzero(is_run_start)[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_run_start,
                "open_run": pa.array(next_run_id + run_ids, mask=~is_boundary),
                "content": content.take(
                    pa.array(
                        np.arange(len(run_ids)),
                        mask=~(is_run_start & (is_boundary | with_content)),
                    )
                ),
            }
        )
        next_run_id += int(run_ids[-1]) + 1


def _merge_boundary_runs(rows: DataFrame, keep: str) -> DataFrame:
    """Merge boundary runs with identical content and update their ``keep_id``, ``group_size`` and ``kept``."""
    run_heads = rows.filter("kept").select("content", "open_run", "id", "group_size")
    survivor_sql = (
        "min(struct(id IS NULL, id, open_run))"
        if keep == "smallest"
        else "max(struct(id, open_run))"
    )
    groups = run_heads.groupBy("content").agg(
        F.expr(survivor_sql).alias("best"), F.sum("group_size").alias("total")
    )
    merged_runs = run_heads.join(store(groups), "content").select(
        "open_run", "best", "total"
    )
    return (
        rows.join(merged_runs, "open_run")
        .withColumns(
            {
                "keep_id": F.col("best.id"),
                "group_size": F.col("total"),
                "kept": F.expr("kept AND open_run = best.open_run"),
            }
        )
        .drop("best", "total")
    )
