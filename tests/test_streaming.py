"""Test that each stream matches its reference SQL regardless of batching, arrival order and restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from basketlake.errors import CheckpointLostError
from basketlake.functions.sales import MASTER_JOIN_KEYS
from basketlake.operators.affinity import pair_metrics
from basketlake.operators.recommend import holdings
from basketlake.plans.lake import Lake
from basketlake.plans.running import CurrentLines
from basketlake.queries.sql import load_statement
from basketlake.sources.tables import Tables
from basketlake.storage.store import Store
from basketlake.streaming import deliveries, sales
from basketlake.streaming.sink import apply_batch_idempotently
from tests.awkward_tables import make_edge_case_tables
from tests.building import write_table
from tests.comparing import assert_rows_equal, connect_duckdb


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream a table's rows out of order in three batches, injecting a crash just before and just after a commit."""

    def run_stream(table_name, start_stream, commit_target=(Store, "commit")):
        rows = make_edge_case_tables()[table_name]
        tables = Tables(spark, tmp_path)
        original_commit = getattr(*commit_target)

        def crash_before_commit(*_, **__):
            raise OSError("crashed")

        def crash_after_commit(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("crashed")

        for batch_id, failing_commit in enumerate(
            [crash_before_commit, crash_after_commit, None]
        ):
            write_table(
                tmp_path / f"{table_name}.parquet" / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::3],
            )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(*commit_target, failing_commit)
                    start_stream(tables.stream(table_name)).awaitTermination()
            start_stream(tables.stream(table_name)).awaitTermination()

    return run_stream


@pytest.fixture
def check(awkward_folder):
    def assert_matches_sql(result, query_name):
        with connect_duckdb(awkward_folder) as connection:
            expected = connection.sql(load_statement(query_name))
            expected_rows = expected.fetchall()
            assert expected_rows
            assert_rows_equal(result.select(*expected.columns), expected_rows)

    return assert_matches_sql


def test_current_lines_stream_matches_sql(spark, root, deliver, check):
    deliver("ventas_bronze", lambda versions: sales.keep_current_lines(versions, root))
    assert Store(spark, root).notes["batch_id"] == 2
    check(CurrentLines(Store(spark, root)).read(), "stream_current_lines")


def test_orphan_alerts_stream_matches_sql(spark, root, deliver, check, awkward_folder):
    masters = {name: Tables(spark, awkward_folder)[name] for name in MASTER_JOIN_KEYS}
    deliver(
        "ventas_json",
        lambda records: deliveries.start_orphan_alerts_stream(records, masters, root),
    )
    check(
        deliveries.get_orphan_alerts_table(Store(spark, root)).read(),
        "stream_orphan_alerts",
    )


def test_store_rejects_batches_from_different_checkpoint(spark, root):
    store = Store(spark, root)
    store.commit(batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        apply_batch_idempotently(store, spark.range(1), 0, lambda *_: None)


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("ventas", sales.keep_current_lines),
        (
            "ventas_json",
            lambda records, root: deliveries.start_bronze_stream(
                records, Lake(records.sparkSession, root)
            ),
        ),
    ],
)
def test_stream_restart_raises_when_checkpoint_is_missing(
    spark, root, tmp_path, awkward_folder, name, start
):
    stream = Tables(spark, awkward_folder).stream(name)
    start(stream, root).awaitTermination()
    root_copy = shutil.copytree(
        root,
        tmp_path / "reset",
        ignore=shutil.ignore_patterns("_checkpoint", "streams"),
    )
    with pytest.raises(CheckpointLostError):
        start(stream, str(root_copy))
