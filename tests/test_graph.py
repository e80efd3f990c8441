import random

import numpy as np
import pytest

from basketlake.operators.graph import connected_components, page_rank
from basketlake.queries.affinity import association_rules, product_centrality
from basketlake.session import create_small_dataframe
from basketlake.storage import scratch

EDGES_SCHEMA = "src string, dst string, weight bigint"


def flood_fill_components(edges) -> set[frozenset]:
    components = set()
    for src, dst, _ in edges:
        to_merge = {
            component
            for component in components
            if src in component or dst in component
        }
        components = components - to_merge | {frozenset({src, dst}).union(*to_merge)}
    return components


def solve_exact_page_rank(edges, damping=0.85) -> dict[str, float]:
    nodes = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes[src], nodes[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, ranks, strict=True))


@pytest.mark.parametrize("edges_per_task", [1_000_000, 40])
def test_connected_components_with_chain_star_duplicate_edges_and_self_loop(
    spark, configured, edges_per_task
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *((str(src), str(dst), 1) for src, dst in zip(chain, chain[1:], strict=False)),
        *(("hub", f"spoke {i}", 1) for i in range(150)),
        *[("", "é", 1), ("é", "", 1), ("é", "", 1), ("alone", "alone", 1)],
    ]
    rows = connected_components(
        create_small_dataframe(spark, edges, EDGES_SCHEMA), edges_per_task
    ).collect()
    components = {
        frozenset(row.node for row in rows if row.component == label)
        for _, label in rows
    }
    assert components == flood_fill_components(edges)
    assert len(rows) == sum(map(len, components))
    assert {row.component for row in rows} == set(map(min, components))


@pytest.mark.parametrize(("broadcast_bytes", "damping"), [(2**20, 0.85), (0, 0.4)])
def test_page_rank_with_dangling_nodes_and_cycle(
    spark, monkeypatch, configured, broadcast_bytes, damping
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    edges = [
        (str(rng.randrange(15)), str(rng.randrange(3, 20)), rng.randint(1, 9))
        for _ in range(70)
    ]
    edges += [
        ("0", "ring 0", 50),
        *((f"ring {i}", f"ring {(i + 1) % 4}", 1) for i in range(4)),
    ]
    ranks = page_rank(create_small_dataframe(spark, edges, EDGES_SCHEMA), damping)
    assert dict(ranks.collect()) == pytest.approx(
        solve_exact_page_rank(edges, damping), rel=1e-4
    )


def test_product_centrality(spark, awkward_folder):
    rules = [row[:3] for row in association_rules(spark, awkward_folder).collect()]
    rows = product_centrality(spark, awkward_folder).collect()
    assert {row.product_id: row.centrality for row in rows} == pytest.approx(
        solve_exact_page_rank(rules), rel=1e-5
    )
    for product, _, in_degree, out_degree in rows:
        assert [out_degree, in_degree] == [
            sum(rule[endpoint] == product for rule in rules) for endpoint in (0, 1)
        ]
