from collections import Counter

import pytest

from basketlake.llm import queries
from basketlake.llm.mixing import MixtureConfig, mix_sources, schedule_sources
from tests.llm.corpora import collect_row_counts, make_multi_file_table

SCHEMA = "doc_id long, source string"


def make_corpus(spark, sizes):
    return make_multi_file_table(
        spark,
        enumerate(source for source, size in sizes.items() for _ in range(size)),
        SCHEMA,
    )


def check_schedule_balance(schedule):
    """Assert that every prefix is less than one block off each source's share; return the selected sources in slot order."""
    blocks = {row.slot: row for row in schedule if row.selected}
    weights = {row.source: row.weight for row in blocks.values()}
    block_counts = Counter()
    for slot in range(len(blocks)):
        assert blocks[slot].release <= slot < blocks[slot].deadline
        block_counts[blocks[slot].source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1 - 1e-9
            for source, weight in weights.items()
        )
    return [blocks[slot].source for slot in range(len(blocks))]


def test_high_weight_source_respects_release_times(spark):
    weights = {"a": 4, "b": 1, "c": 1, "d": 1, "e": 1}
    docs = make_corpus(
        spark, {source: 3 * weight for source, weight in weights.items()}
    )
    schedule = schedule_sources(
        docs, MixtureConfig(weights, share=1, cycle_slots=8)
    ).collect()
    assert check_schedule_balance(schedule) == list("abacadae") * 3


def test_blocks_follow_target_weights_and_excess_rows_are_not_selected(
    spark, without_broadcasts
):
    docs = make_corpus(spark, {"hot": 1200, "b": 400, None: 380, "unnamed": 20})
    config = MixtureConfig(
        {"hot": 0.5, "b": 0.3, None: 0.2, "absent": 9},
        share=0.5,
        block_rows=4,
        cycle_slots=50,
    )
    schedule = schedule_sources(docs, config).collect()
    assert {row.source: row.weight for row in schedule} == {
        "hot": 0.5,
        "b": 0.3,
        None: 0.2,
        "unnamed": 0,
    }
    assert len(check_schedule_balance(schedule)) == 248
    assert sorted(row.position for row in schedule if row.selected) == list(
        range(4 * 248)
    )
    assert sorted(row.doc_id for row in schedule) == list(range(2000))
    assert {row.slot for row in schedule if row.source == "unnamed"} == {None}


def test_small_source_is_fully_selected_without_truncating_mixture(spark):
    schedule = schedule_sources(
        make_corpus(spark, {"a": 100, "b": 98, "c": 2}),
        MixtureConfig(exponent=0, share=0.5),
    ).collect()
    assert Counter(check_schedule_balance(schedule)) == {"a": 49, "b": 49, "c": 2}


def test_pools_sources_when_they_outnumber_slots(spark):
    docs = make_corpus(spark, {"big": 100} | {f"s{i}": 1 for i in range(100)})
    schedule = (
        schedule_sources(docs, MixtureConfig(exponent=1, share=1, cycle_slots=10))
        .orderBy("slot")
        .collect()
    )
    assert [row.source == "big" for row in schedule if row.selected] == [
        False,
        True,
    ] * 100


def test_small_source_fills_quota_alongside_large_sources(spark):
    docs = make_corpus(spark, {"a": 10_000, "b": 10_000, "tiny": 5})
    schedule = schedule_sources(docs, MixtureConfig(share=0.8)).collect()
    block_counts = Counter(check_schedule_balance(schedule))
    assert (block_counts["tiny"], block_counts.total()) == (5, 16_004)
    assert len({row.position for row in schedule}) == 20_005
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_long_tail_sources_fill_quotas_under_skew(spark):
    tail_sizes = {f"s{i}": 9 for i in range(2200)}
    schedule_df = schedule_sources(
        make_corpus(spark, {"hot": 10_200} | tail_sizes), MixtureConfig(share=0.8)
    )
    selected_rows = schedule_df.where("selected").orderBy("slot").collect()
    assert len(selected_rows) == 24_000 and [row.slot for row in selected_rows] == list(
        range(24_000)
    )
    assert Counter(row.source for row in selected_rows) == {"hot": 4200} | tail_sizes
    assert Counter(row.source for row in selected_rows[:8000]) == {
        "hot": 1400
    } | dict.fromkeys(tail_sizes, 3)


def test_pooled_sources_respect_individual_quotas(spark):
    quotas = {"hot": 70, None: 4} | {f"s{i}": 1 + i % 3 for i in range(8)}
    docs = make_corpus(spark, dict.fromkeys(quotas, 24) | {"hot": 140})
    mixed_df = mix_sources(
        docs, MixtureConfig(quotas, share=0.5, block_rows=2, cycle_slots=10)
    )
    assert collect_row_counts(mixed_df, "source") == {
        (source,): 2 * quota for source, quota in quotas.items()
    }


@pytest.mark.parametrize(
    "sizes", [[2003, 997, 631, 311, 89, 53, 1], [3001, 1500, *range(2, 40)]]
)
def test_segmented_schedule_matches_sequential_earliest_deadline_first(spark, sizes):
    sizes, total = {f"s{i:02}": size for i, size in enumerate(sorted(sizes))}, sum(
        sizes
    )
    block_counts, expected = Counter(), []
    for slot in range(total):
        released = (
            source
            for source in sizes
            if block_counts[source] * total // sizes[source] <= slot
        )
        expected.append(
            min(
                released,
                key=lambda source: -(
                    -(block_counts[source] + 1) * total // sizes[source]
                ),
            )
        )
        block_counts[expected[-1]] += 1
    assert (
        check_schedule_balance(
            schedule_sources(
                make_corpus(spark, sizes), MixtureConfig(share=1)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("sizes", [{"only": 50}, {"a": 37, "b": 37, None: 37}])
def test_keeps_all_rows_when_sources_match_target_weights(spark, sizes):
    docs = make_corpus(spark, sizes)
    assert collect_row_counts(mix_sources(docs)) == collect_row_counts(docs)


def test_downsamples_only_sources_above_target_weight(spark):
    # The weights are 30 : 10 : 1, and 30 / 41 of the 1,001 rows is 732.4.
    block_counts = Counter(
        check_schedule_balance(
            schedule_sources(
                make_corpus(spark, {"hot": 900, "b": 100, "c": 1})
            ).collect()
        )
    )
    assert block_counts.pop("hot") in (732, 733) and block_counts == {"b": 100, "c": 1}


def test_mixed_rows_follow_schedule_order(spark):
    docs = make_corpus(spark, {"a": 40, "b": 10})
    config = MixtureConfig(seed=3)
    expected_df = (
        schedule_sources(docs, config)
        .where("selected")
        .orderBy("position")
        .select(*docs.columns)
    )
    assert mix_sources(docs, config).collect() == expected_df.collect()


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, "a", "x" * 10**6, 1),
        (1, "a", "", 1),
        (1, "a", "", 1),
        (None, None, None, None),
        (2, "", "t", 5),
    ]
    docs = make_multi_file_table(spark, rows, f"{SCHEMA}, key string, position int")
    assert collect_row_counts(mix_sources(docs, MixtureConfig(share=1))) == Counter(
        rows
    )


def test_mixes_sample_without_python_udfs_or_cross_joins(spark, sample_folder):
    schedule_df = queries.source_mixture(spark, sample_folder)
    rows = schedule_df.collect()
    assert len(check_schedule_balance(rows)) == len(rows)
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_empty_table(spark):
    assert mix_sources(make_corpus(spark, {})).count() == 0
