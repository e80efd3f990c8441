"""Implicit-feedback ALS recommender, used as a challenger model to the association rules."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketlake.operators.frames import number_rows, top_per_group
from basketlake.session import run_concurrently, create_small_dataframe
from basketlake.storage.scratch import materialize, materialize_with_count

RATINGS_PER_BLOCK = 2_000_000
CUSTOMERS_PER_TILE = 10_000
PRODUCTS_PER_TILE = 20_000
CUSTOMERS_PER_MATRIX = 256


@dataclass(frozen=True)
class BacktestResult:
    """The model's recommendations with a ``hit`` flag, and a report of offer and hit counts per approach."""

    recommendations: DataFrame
    report: DataFrame


def backtest_als(
    lines: DataFrame, split: date, top_k: int = 10, rank: int = 16, iterations: int = 4
) -> BacktestResult:
    """Train on sales before ``split`` and count the recommendations purchased on or after that date.

    The popularity baseline recommends each customer's unowned products with the highest customer counts.
    """
    is_before_split = F.col("date") < split
    purchases = materialize(
        lines.dropna(subset=["customer_id", "product_id", "date"])
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_distinct(F.when(is_before_split, F.col("invoice_id"))).alias(
                "invoices"
            ),
            F.max(~is_before_split).alias("hit"),
        )
    )
    training = purchases.filter("invoices > 0")
    (customers, user_count), (products, item_count) = run_concurrently(
        lines.sparkSession,
        lambda: _assign_integer_ids(training, "customer_id", "user"),
        lambda: _assign_integer_ids(training, "product_id", "item"),
    )
    ratings, rating_count = materialize_with_count(
        training.join(customers, "customer_id")
        .join(products, "product_id")
        .selectExpr("user", "item", "float(log2(1 + invoices)) AS rating")
    )
    user_factors, item_factors = _fit_als_factors(
        ratings, rating_count, rank, iterations
    )
    # A user's items are distinct, so the array length is bounded by the catalogue size.
    owned_items = ratings.groupBy("user").agg(F.expr("collect_list(item) AS owned"))

    def label_hits(candidates: DataFrame) -> DataFrame:
        decoded = candidates.join(customers, "user").join(products, "item")
        outcomes = decoded.join(
            purchases.filter("hit"), ["customer_id", "product_id"], "left"
        )
        return outcomes.withColumn("hit", F.col("hit").isNotNull())

    scored = _top_unowned_items(
        user_factors.join(owned_items, "user"),
        item_factors,
        user_count,
        item_count,
        top_k,
    )
    ranked = top_per_group(
        scored, ["user"], [F.desc("score"), "item"], top_k, "recommendation_rank"
    )
    recommendations = materialize(
        label_hits(ranked).select(
            "customer_id", "product_id", "recommendation_rank", "score", "hit"
        )
    )
    # Item IDs are assigned by descending popularity, so the baseline is the lowest IDs a user does not own.
    unowned_sql = (
        f"array_except(sequence(1, least(size(owned) + {top_k}, {item_count})), owned)"
    )
    baseline = label_hits(
        owned_items.selectExpr(
            "user", f"explode(slice({unowned_sql}, 1, {top_k})) AS item"
        )
    )
    model_hits, baseline_hits = (
        df.selectExpr(
            f"'{approach}' AS approach", "count(*) AS offers", "count_if(hit) AS hits"
        )
        for approach, df in (("model", recommendations), ("baseline", baseline))
    )
    return BacktestResult(recommendations, model_hits.unionByName(baseline_hits))


def _assign_integer_ids(
    holdings: DataFrame, key_col: str, id_col: str
) -> tuple[DataFrame, int]:
    """Map keys to the integer IDs that ALS requires, most frequent first. Return the mapping and its row count."""
    indexed = number_rows(
        holdings.groupBy(key_col).count(), [], [F.desc("count"), key_col], id_col
    )
    return materialize_with_count(indexed.select(key_col, F.col(id_col).cast("int")))


def _fit_als_factors(
    ratings: DataFrame, rating_count: int, rank: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and item ``factors``."""
    spark = ratings.sparkSession
    if rating_count == 0:
        user_factors = item_factors = create_small_dataframe(
            spark, [], "id int, features array<float>"
        )
    else:
        als = ALS(
            rank=rank,
            maxIter=iterations,
            regParam=0.1,
            implicitPrefs=True,
            alpha=5.0,
            seed=7,
        )
        model = als.setNumBlocks(
            max(4, math.ceil(rating_count / RATINGS_PER_BLOCK))
        ).fit(ratings)
        user_factors = model.userFactors
        item_factors = model.itemFactors
    return user_factors.toDF("user", "factors"), item_factors.toDF("item", "factors")


def _top_unowned_items(
    users: DataFrame, items: DataFrame, user_count: int, item_count: int, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unowned items per tile, where a tile is a bounded set of users and items.

    Each tile is scored by matrix multiplication in a single task. The full score matrix is never expanded
    into rows, and neither factor table is broadcast.
    """
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    user_tiles = max(
        math.ceil(user_count / CUSTOMERS_PER_TILE),
        min(parallelism, user_count // CUSTOMERS_PER_MATRIX),
        1,
    )
    item_tiles = max(math.ceil(item_count / PRODUCTS_PER_TILE), 1)

    def to_factor_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["factors"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )

    def score_batch(
        user_batch: pa.Table, item_ids: pa.ChunkedArray, item_factors: np.ndarray
    ) -> pa.Table:
        scores = to_factor_matrix(user_batch) @ item_factors.T
        owned_items = user_batch["owned"].combine_chunks()
        owned_cols = pc.index_in(owned_items.flatten(), item_ids)
        owned_rows = pc.list_parent_indices(owned_items).filter(owned_cols.is_valid())
        scores[owned_rows.to_numpy(), owned_cols.drop_null().to_numpy()] = -np.inf
        top_indices = np.argpartition(-scores, min(top_k, len(item_ids)) - 1, axis=1)[
            :, :top_k
        ]
        rows, positions = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        cols = top_indices[rows, positions]
        return pa.table(
            {
                "user": user_batch["user"].take(rows),
                "item": item_ids.take(cols),
                "score": scores[rows, cols],
            }
        )

    def score_tile(tile_users: pa.Table, tile_items: pa.Table) -> pa.Table:
        tile_users, tile_items = tile_users.sort_by("user"), tile_items.sort_by("item")
        item_ids = tile_items["item"]
        item_factors = to_factor_matrix(tile_items)
        offsets = range(0, len(tile_users), CUSTOMERS_PER_MATRIX)
        return pa.concat_tables(
            score_batch(
                tile_users.slice(offset, CUSTOMERS_PER_MATRIX), item_ids, item_factors
            )
            for offset in offsets
        )

    def group_by_tile(
        df: DataFrame,
        id_col: str,
        tile_count: int,
        other_id_col: str,
        other_tile_count: int,
    ) -> GroupedData:
        tiles = df.selectExpr(
            "*",
            f"{id_col} % {tile_count} AS {id_col}_tile",
            f"explode(sequence(0, {other_tile_count - 1})) AS {other_id_col}_tile",
        )
        return tiles.repartition(
            user_tiles * item_tiles, "user_tile", "item_tile"
        ).groupBy("user_tile", "item_tile")

    return (
        group_by_tile(users, "user", user_tiles, "item", item_tiles)
        .cogroup(group_by_tile(items, "item", item_tiles, "user", user_tiles))
        .applyInArrow(score_tile, "user int, item int, score double")
    )
