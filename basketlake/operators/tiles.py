"""A salted many-to-many join that stays parallel when a join key is skewed on both sides.

A plain join would process all row pairs of a skewed key in one task. Here each side of the key is hashed into
slices of about ``SLICE`` rows, and each pair of slices (a tile) gets its own shuffle key. No task holds an
entire skewed group, no matches are dropped, and a non-skewed key is a single tile that is shuffled once.

Each shuffled row yields at most about ``SLICE`` matches, so equally sized partitions do similar amounts of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.storage.scratch import materialize

SLICE = 128


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two deduplicated DataFrames. Both are scanned twice, so they should be materialized."""
    on = list(on)
    tagged_keys = left.selectExpr(*on, "true AS is_left").unionByName(
        right.selectExpr(*on, "false AS is_left")
    )
    # Usually very few keys need multiple slices. Materialize them so Spark knows their size and can broadcast them.
    skewed_keys = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            F.expr(
                f"int(greatest(ceil(count_if(is_left) / {SLICE}), 1)) AS left_slices"
            ),
            F.expr(
                f"int(greatest(ceil(count_if(NOT is_left) / {SLICE}), 1)) AS right_slices"
            ),
        )
        .filter("left_slices > 1 OR right_slices > 1")
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(skewed_keys, on, "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({side}_slices, 1))) AS {side}_slice",
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
        )

    # Force a sort-merge join: a broadcast join would keep the input partitioning and defeat the salting.
    salted_left = salt_and_replicate(left, "left", "right").hint("merge")
    joined = salted_left.join(
        salt_and_replicate(right, "right", "left"), [*on, "left_slice", "right_slice"]
    )
    return joined.drop("left_slice", "right_slice")
