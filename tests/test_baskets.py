import pytest
from pyspark.sql import functions as F

from basketlake.operators import baskets as baskets_module
from basketlake.operators import bundles, tiles
from basketlake.operators.affinity import pair_metrics
from basketlake.operators.baskets import Baskets
from basketlake.operators.bundles import mine_frequent_bundles
from basketlake.settings import Thresholds
from basketlake.storage import scratch
from tests import brute_force
from tests.building import make_purchases
from tests.comparing import assert_rows_equal

PURCHASES = brute_force.random_purchases(seed=1)


def as_floats(rows):
    return [
        (a, b, pair_count, *map(float, ratios)) for a, b, pair_count, *ratios in rows
    ]


@pytest.fixture(
    params=["short invoices", "several pages", "many products", "nothing broadcast"]
)
def lines(request, spark, monkeypatch, configured):
    """Return the same purchases, configured to exercise each code path."""
    monkeypatch.setattr(tiles, "SLICE", 2)
    if request.param in ("many products", "nothing broadcast"):
        monkeypatch.setattr(baskets_module, "MAX_SHORT_BASKET", 3)
    if request.param == "nothing broadcast":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
        configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return make_purchases(
        spark, PURCHASES, line_step=-3000 if request.param == "several pages" else 10
    )


def test_pair_metrics_match_hand_computed_values(spark):
    purchases = [
        ("C1", ["9", "10", "10"]),
        ("C2", ["10", "9"]),
        ("C3", ["9"]),
        ("C4", ["9", None]),
        (None, [None]),
    ]
    pairs = pair_metrics(Baskets(make_purchases(spark, purchases)).pair_counts())
    assert_rows_equal(pairs, [("10", "9", 2, 0.4, 1.0, 0.5, 1.25)])


def test_pairs_and_rules_match_brute_force(lines):
    baskets = Baskets(lines)
    thresholds = Thresholds(min_support=0.05, min_confidence=0.2)
    assert baskets.invoice_count == len(PURCHASES)
    assert_rows_equal(
        pair_metrics(baskets.pair_counts()), as_floats(brute_force.pairs(PURCHASES))
    )
    expected = [
        (*rule, score)
        for rule, score in brute_force.rule_scores(PURCHASES, thresholds).items()
    ]
    assert expected
    assert_rows_equal(
        baskets.rules(thresholds).select(
            "supporting_product_id", "recommended_product_id", "score"
        ),
        expected,
    )


def test_pair_metrics_are_computed_per_market(spark, lines):
    south_purchases = brute_force.random_purchases(seed=2, count=40)
    north_df = lines.withColumn("market", F.lit("N"))
    south_df = make_purchases(spark, south_purchases).withColumn("market", F.lit("S"))
    pairs = pair_metrics(
        Baskets(north_df.union(south_df), by=["market"]).pair_counts(), by=["market"]
    )
    markets = {"N": PURCHASES, "S": south_purchases}
    assert_rows_equal(
        pairs,
        [
            (name, *row)
            for name in markets
            for row in as_floats(brute_force.pairs(markets[name]))
        ],
    )


def test_very_long_invoice_generates_all_pairs(spark):
    size = 1200
    baskets = Baskets(
        make_purchases(
            spark, [("C1", list(map(str, range(size))) * 2), ("C2", ["0", "1"])]
        )
    )
    counts = baskets.together().groupBy("invoices_together").count()
    assert_rows_equal(counts, [(1, size * (size - 1) // 2 - 1), (2, 1)])


def test_bundles_of_every_size_match_brute_force(spark):
    purchases = PURCHASES + [("C1", ["9", "a", "21", "22", "23", "24"])] * 3
    counts = sum(
        (brute_force.count_itemsets(purchases, size) for size in range(3, 10)),
        brute_force.count_itemsets(purchases, 2),
    )
    frequent_itemsets = {
        itemset: count for itemset, count in counts.items() if count >= 3
    }
    expected = [
        (
            list(itemset),
            len(itemset),
            count,
            count / len(purchases),
            not any({*itemset} < {*other} for other in frequent_itemsets),
        )
        for itemset, count in frequent_itemsets.items()
    ]
    assert_rows_equal(
        mine_frequent_bundles(
            Baskets(make_purchases(spark, purchases, line_step=3000))
        ),
        expected,
    )


def test_large_line_numbers_do_not_classify_invoice_as_long(spark):
    baskets = Baskets(make_purchases(spark, PURCHASES, line_step=10**7))
    assert baskets._long.isEmpty() and baskets.invoice_count == len(PURCHASES)


def test_long_invoice_itemsets_are_distributed_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    singletons_df = spark.range(2000).selectExpr(
        "'F1' AS invoice_id", "array(string(id)) AS products"
    )
    partition_sizes = [
        row[1]
        for row in bundles._extend_itemsets(singletons_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
