"""Mix sources to target weights using proportionate-fair (Pfair) interleaving in pure Spark SQL.

Each source is shuffled and split into blocks. For a source with weight w, block j (zero-based) is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest
deadline. In any prefix of the schedule, every source is less than one block from its share (Baruah et al. 1996).

A source's weight is its block quota divided by the sum of all quotas. The set of pending blocks depends only on
recent slots, so the schedule is split into segments of bounded length that are computed independently. The
result matches a single sequential pass over all slots.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.staging import (
    KeyedRows,
    repartition_for_compute,
    store,
    checkpoint_for_join,
    checkpoint_with_metrics,
    deterministic_uniform,
)

# Quotas use fixed-point units (parts of a block), so that release slots and deadlines are exact.
PARTS_PER_BLOCK = 10**6
MIN_SEGMENT_SLOTS = 256

_RELEASE_SQL = "block * total DIV parts"
_DEADLINE_SQL = "((block + 1) * total + parts - 1) DIV parts"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and scheduling options for a mixture.

    ``weights`` maps sources to relative weights; unlisted sources get zero. If omitted, each source is weighted
    by its row count raised to ``exponent``. A source's quota is its weighted share of all blocks. Only blocks
    beyond the quota are dropped, so input that already matches the weights is kept in full. Rows are never
    oversampled: a source smaller than its quota contributes all its rows. If ``share`` is set, the mixture selects
    that fraction of all blocks instead, and larger sources cover the shortfall of smaller ones proportionally.

    Every source with a positive weight contributes its full quota, and at least one block. Sources due less than
    once per ``cycle_slots`` slots are pooled into a single stream, where they are evenly interleaved.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    share: float | None = None
    block_rows: int = 1
    cycle_slots: int = 2400
    seed: int = 0

    def __post_init__(self):
        if (
            self.share is not None
            and not 0 < self.share <= 1
            or self.block_rows < 1
            or self.cycle_slots < 1
        ):
            raise ValueError(
                "share must be above 0 and at most 1, and block_rows and cycle_slots positive"
            )
        if not all(
            0 <= weight < float("inf") for weight in (self.weights or {}).values()
        ):
            raise ValueError("weights must be finite and not negative")

    def wanted(self, source: Column, row_count: Column) -> Column:
        if self.weights is None:
            return F.pow(row_count, self.exponent)
        map_args = [
            F.lit(x)
            for name, weight in self.weights.items()
            if name is not None
            for x in (name, float(weight))
        ]
        source_weight = (
            F.try_element_at(F.create_map(*map_args), source)
            if map_args
            else F.lit(None)
        )
        return F.when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            F.coalesce(source_weight, F.lit(0.0))
        )


def schedule_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, source and placement in the mixture schedule.

    ``weight`` is the source's share of the slots and ``block`` is the row's block index within its source. The
    block is eligible in [``release``, ``deadline``) and is assigned to ``slot``. ``position`` is the global row
    order. ``selected`` flags the rows in the mixture, whose slots are contiguous from 0. Surplus blocks are
    released when the mixture ends and get later slots; zero-weight sources get no slots. Pooled sources report
    the weight and block indices of the pool.

    Null is treated as a regular source. Rows with null or duplicate ids are scheduled individually, and deadline
    ties are broken by source name. Text and other columns are not read. Empty input gives empty output.
    """
    keyed = KeyedRows(docs, id_column, source_column)
    return _build_schedule(keyed, mixture, id_column, source_column).select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        *("weight", "block", "release", "deadline", "slot", "position", "selected"),
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in schedule order, with all columns unchanged."""
    keyed = KeyedRows(docs, id_column, source_column)
    positions = (
        _build_schedule(keyed, mixture, id_column, source_column)
        .filter("selected")
        .select("key", "position")
    )
    return (
        keyed.rows.join(checkpoint_for_join(positions), "key")
        .orderBy("position")
        .select("row.*")
    )


def _build_schedule(
    keyed: KeyedRows, mixture: MixtureConfig, id_column: str, source_column: str
) -> DataFrame:
    rows = keyed.rows.select(
        "key",
        keyed[id_column].alias("id"),
        keyed[source_column].cast("string").alias("source"),
    )
    sources, total_parts = _compute_quotas(rows, mixture)
    is_pooled = F.col("parts") * mixture.cycle_slots < F.expr(f"{total_parts}BD")
    sources = sources.withColumn("pooled", is_pooled).withColumn(
        "quota", F.expr(_ceil_div("parts", PARTS_PER_BLOCK))
    )
    streams, metrics = _build_streams(sources)
    # Safe to broadcast: there are at most ``cycle_slots`` streams, plus one for the pool.
    stream_lookup = F.broadcast(streams.withColumnRenamed("pooled", "is_pool"))
    source_streams = sources.drop("parts").join(
        stream_lookup, F.expr("pooled = is_pool AND if(pooled, NULL, source) <=> name")
    )
    source_lookup = checkpoint_for_join(
        source_streams.drop("name").withColumnRenamed("source", "name"),
        "160 + coalesce(octet_length(name), 0)",
    )
    weighted_rows = rows.join(source_lookup, F.expr("source <=> name"))
    scheduled_rows = (
        _assign_blocks(weighted_rows.filter("NOT pooled"), mixture)
        .unionByName(
            _interleave_pool_blocks(
                _assign_blocks(weighted_rows.filter("pooled"), mixture), mixture
            )
        )
        .join(
            store(
                _schedule_earliest_deadline_first(
                    streams, metrics["horizon"], metrics["lead"]
                )
            ),
            ["stream", "block"],
            "left",
        )
        .withColumn("selected", F.col("slot").isNotNull())
        .withColumn("slot", F.expr("coalesce(slot, surplus_shift + block)"))
    )
    zero_weight_rows = rows.filter(~(mixture.wanted(F.col("source"), F.lit(1)) > 0))
    return scheduled_rows.selectExpr(
        *rows.columns,
        "double(parts) / double(total) AS weight",
        "block",
        f"if(selected, {_RELEASE_SQL}, horizon) AS release",
        f"if(selected, {_DEADLINE_SQL}, surplus_end) AS deadline",
        "slot",
        f"slot * {mixture.block_rows} + in_block AS position",
        "selected",
    ).unionByName(
        zero_weight_rows.selectExpr(*rows.columns, "0D AS weight", "false AS selected"),
        allowMissingColumns=True,
    )


def _ceil_div(dividend: str, divisor: str | int) -> str:
    return f"({dividend} + {divisor} - 1) DIV {divisor}"


def _compute_quotas(rows: DataFrame, mixture: MixtureConfig) -> tuple[DataFrame, int]:
    """Return one row per positively weighted source, and the sum of their quotas.

    ``member`` is the source's minimum row key and ``parts`` is its fixed-point quota.
    """
    source_counts = rows.groupBy("source").agg(
        F.count("*").alias("n_rows"), F.min("key").alias("member")
    )
    sources = store(
        source_counts.withColumn(
            "wanted", mixture.wanted(F.col("source"), F.col("n_rows"))
        )
        .withColumn("blocks", F.expr(_ceil_div("n_rows", mixture.block_rows)))
        .filter("wanted > 0")
    )
    quota = F.greatest(
        F.lit(1),
        F.least(
            "blocks",
            _compute_water_filling_level(sources, mixture).scalar() * F.col("wanted"),
        ),
    )
    sources, metrics = checkpoint_with_metrics(
        sources.withColumn("parts", (quota * PARTS_PER_BLOCK).cast("decimal(20, 0)")),
        total="string(coalesce(sum(parts), 0))",
    )
    return sources, int(metrics["total"])


def _compute_water_filling_level(
    sources: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Return a single-value DataFrame with the number of blocks allowed per unit of source weight.

    Sources saturate in ascending order of blocks per unit of weight. The level that reaches the requested share is
    the maximum of the levels obtained by treating each prefix of that order as saturated. Sources with equal size
    and weight are grouped into one row; n input rows have fewer than sqrt(2n) distinct source sizes.
    """
    if mixture.share is None:
        return sources.agg(F.sum("blocks") / F.sum("wanted"))
    saturation_groups = sources.groupBy(F.expr("blocks / wanted AS full_at")).agg(
        F.sum("blocks").alias("blocks"), F.sum("wanted").alias("wanted")
    )
    window_prefix = "ORDER BY full_at ROWS BETWEEN"
    saturated_blocks = f"coalesce(sum(blocks) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = "sum(wanted) OVER (ORDER BY full_at DESC)"
    target_blocks = f"double({mixture.share}) * sum(blocks) OVER ()"
    return saturation_groups.selectExpr(
        f"({target_blocks} - {saturated_blocks}) / {remaining_weight} AS level"
    ).agg(F.max("level"))


def _build_streams(sources: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return one row per stream, along with the ``horizon`` and ``lead`` metrics.

    The pool is stream 0, with its members' quotas rounded up. Other sources are numbered from 1 in name order.
    ``horizon`` is the slot at which the mixture ends, and ``lead`` is an upper bound on the slots between release
    and deadline for unpooled streams. Surplus blocks are placed after the horizon in stream order.
    """
    streams = sources.groupBy("pooled", F.expr("if(pooled, NULL, source) AS name")).agg(
        F.expr(f"sum(if(pooled, quota * {PARTS_PER_BLOCK}BD, parts)) AS parts"),
        F.sum("blocks").alias("blocks"),
    )
    derived_columns = {
        "stream": "if(pooled, 0, row_number() OVER (ORDER BY pooled, name))",
        "total": "sum(parts) OVER ()",
        "horizon": _ceil_div("total", PARTS_PER_BLOCK),
        "surplus": f"blocks - parts DIV {PARTS_PER_BLOCK}",
        "surplus_shift": "horizon + sum(surplus) OVER (ORDER BY stream) - blocks",
        "surplus_end": "horizon + sum(surplus) OVER ()",
    }
    for name, sql in derived_columns.items():
        streams = streams.withColumn(name, F.expr(sql))
    return checkpoint_with_metrics(
        streams.drop("blocks", "surplus"),
        horizon="coalesce(max(horizon), 0)",
        lead="coalesce(max(if(pooled, 0, total DIV parts + 2)), 0)",
    )


def _schedule_earliest_deadline_first(
    streams: DataFrame, horizon: int, lookback: int
) -> DataFrame:
    """Assign a ``stream`` and ``block`` to every ``slot`` before the horizon.

    Blocks are processed in deadline order and take the first free slot at or after their release. Each segment is
    simulated from ``lookback`` slots before its start. Blocks already eligible at that point are due by the segment
    start, so it only matters how many have been scheduled, not which. The pool's block may be due later, but then
    it has the lowest priority and is guaranteed to still be pending.
    """
    segment_slots = max(lookback, MIN_SEGMENT_SLOTS)
    segments = (
        repartition_for_compute(
            streams.sparkSession.range(0, horizon, segment_slots).toDF("start"), "start"
        )
        .withColumn(
            "streams",
            streams.agg(F.collect_list(F.struct("stream", "parts", "total"))).scalar(),
        )
        .selectExpr(
            "start",
            f"least(start + {segment_slots}, {horizon}) AS stop",
            "inline(streams)",
        )
        .withColumn("since", F.expr(f"greatest(start - {lookback}, 0)"))
        .withColumn("done", F.expr("since * parts DIV total"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(done, {_ceil_div('stop * parts', 'total')} - 1))"
            ),
        )
        .withColumn("release", F.expr(f"if({_RELEASE_SQL} < since, 0, {_RELEASE_SQL})"))
        .groupBy("start", "stop")
        .agg(
            F.expr("sum(if(block = done, done, 0)) AS origin"),
            F.expr(
                f"sort_array(collect_list(struct({_DEADLINE_SQL} AS deadline, stream, block, release))) AS blocks"
            ),
        )
    )
    # ``board`` tracks occupancy with one byte per slot, starting at ``origin``. A dot marks a free slot.
    earliest_slot_sql = "greatest(b.release, origin)"
    first_free_slot_sql = f"{earliest_slot_sql} + instr(string(substring(state.board, int({earliest_slot_sql} - origin + 1))), '.') - 1"
    assign_slot_sql = """slot -> struct(
        overlay(state.board, binary('x'), int(slot - origin + 1)) AS board,
        if(slot >= start AND slot < stop, array_append(state.taken, struct(b.stream, b.block, slot)), state.taken)
            AS taken)"""
    schedule_sql = f"""aggregate(
        blocks,
        struct(
            binary(repeat('.', size(blocks))) AS board,
            cast(array() AS array<struct<stream: int, block: bigint, slot: bigint>>) AS taken),
        (state, b) -> transform(array({first_free_slot_sql}), {assign_slot_sql})[0],
        state -> state.taken)"""
    return segments.selectExpr(f"inline({schedule_sql})")


def _assign_blocks(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Shuffle each source and split it into blocks. A source with n rows is ranked in sqrt(n) hash buckets."""
    bucketed = rows.withColumn(
        "draw", F.xxhash64(F.lit(mixture.seed), "key")
    ).withColumn("slice", F.expr("pmod(draw, ceil(sqrt(n_rows)))"))
    block_columns = {
        "block": F.expr(f"rank DIV {mixture.block_rows}"),
        "in_block": F.col("rank") % mixture.block_rows,
    }
    return (
        _with_dense_rank(bucketed, "member", ["draw", "key"], F.count("*"))
        .withColumns(block_columns)
        .drop("draw", "rank")
    )


def _interleave_pool_blocks(pool: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Renumber the pool's blocks: in-quota blocks first, evenly spaced from a random offset per source, then surplus."""
    jittered_block = F.col("block") + deterministic_uniform(
        F.lit(mixture.seed), "source"
    )
    is_surplus = F.col("block") >= F.col("quota")
    quota = F.col("quota")
    progress = F.when(
        is_surplus, 1 + (jittered_block - quota) / (F.col("blocks") - quota)
    ).otherwise(jittered_block / quota)
    bucketed = pool.withColumn("progress", progress).withColumn(
        "slice", F.expr("floor(progress * sqrt(surplus_end))")
    )
    ranked = _with_dense_rank(
        bucketed,
        "stream",
        ["progress", "member", "block"],
        F.count_if(F.col("in_block") == 0),
    )
    return ranked.withColumn("block", F.col("rank")).drop("progress", "rank")


def _with_dense_rank(
    df: DataFrame, group_key: str, order_by: list[str], rank_count: Column
) -> DataFrame:
    """Add a zero-based dense ``rank`` within each group, ordered by ``slice`` and then ``order_by``.

    ``rank_count`` is an aggregate expression that counts the distinct ranks in a slice.
    """
    slice_offset = F.sum("ranks").over(
        Window.partitionBy(group_key).orderBy("slice")
    ) - F.col("ranks")
    offsets = (
        df.groupBy(group_key, "slice")
        .agg(rank_count.alias("ranks"))
        .select(group_key, "slice", slice_offset.alias("before"))
    )
    local_rank = (
        F.dense_rank().over(Window.partitionBy(group_key, "slice").orderBy(*order_by))
        - 1
    )
    return (
        df.join(offsets, [group_key, "slice"])
        .withColumn("rank", F.col("before") + local_rank)
        .drop("slice", "before")
    )
