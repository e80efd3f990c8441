"""Synthetic texts and tables for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from basketlake.session import create_small_dataframe
from basketlake.storage.scratch import materialize

SYLLABLES = {
    "north": "ka ri tho ven sk ul myr gald hof strom".split(),
    "south": "la pe zi mo qua bel ño ci dor ía".split(),
    "east": "вол га ми ров ска ли то пре жи ну".split(),
}


def words(seed: int, count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: int, count: int = 80, language: str = "north") -> str:
    return " ".join(words(seed, count, language)).capitalize() + "."


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words that occur nowhere else."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def make_multi_file_table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string", files: int = 3
) -> DataFrame:
    """Materialize the rows across several files, so that duplicates can be read by different tasks."""
    return materialize(create_small_dataframe(spark, rows, schema).repartition(files))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def label_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
