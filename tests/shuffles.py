"""Helpers for inspecting shuffle schemas, shuffle sizes and executed plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _walk_plan(plan) -> Iterator:
    yield plan
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the physical plan."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return [
        {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        for node in _walk_plan(plan)
        if node.nodeName() == "Exchange"
    ]


def get_write_shuffle_schemas(
    folder: str, job: Callable[[], object]
) -> list[dict[str, str]]:
    """Run the job and return the shuffle schemas of its Parquet writes to paths containing ``folder``."""
    schemas = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        if folder in path:
            schemas.extend(get_shuffle_schemas(writer._df))
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        job()
    return schemas


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its shuffle write size in bytes."""
    sc = df.sparkSession.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    df.write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before


def get_executed_plan_nodes(spark: SparkSession) -> list[str]:
    """Return the node descriptions of the session's most recently executed plan."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    nodes = status_store.planGraph(
        status_store.executionsList().last().executionId()
    ).allNodes()
    return [nodes.apply(i).desc() for i in range(nodes.size())]
