import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlake.errors import (
    ConcurrentCommitError,
    DataContractError,
    NotPublishedError,
    UnknownCursorError,
)
from basketlake.session import run_concurrently, create_small_dataframe
from basketlake.storage import keyed, scratch
from basketlake.storage.bronze import Bronze, Landing
from basketlake.storage.cursors import CursorTable
from basketlake.storage.keyed import KeyedTable
from basketlake.storage.store import Store
from tests.building import (
    get_file_mtimes,
    timestamp_at_hour,
    table,
    version,
    write_table,
)
from tests.comparing import assert_rows_equal

LANDING = Landing("007", timestamp_at_hour(3))


@pytest.fixture
def batch(spark):
    return LANDING.stamp(
        table(spark, "ventas", [version("F1", 1, "A")] * 2),
        "ventas",
        "incremental",
        timestamp_at_hour(0),
    )


def test_bronze_writes_snappy_parquet_partitioned_by_run(spark, tmp_path, batch):
    bronze = Bronze(spark, tmp_path)
    assert bronze.land("ventas", batch, LANDING) == 2
    for file in get_file_mtimes(tmp_path):
        assert file.parent == tmp_path / "ventas/ingestion_date=2026-08-01/run_id=007"
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert_rows_equal(bronze.read_run("ventas", LANDING), batch)


def test_bronze_rejects_duplicate_run_and_schema_drift(spark, tmp_path, batch):
    bronze = Bronze(spark, tmp_path)
    bronze.land("ventas", batch, LANDING)
    with pytest.raises(FileExistsError):
        bronze.land("ventas", batch, LANDING)
    with pytest.raises(DataContractError):
        bronze.land("ventas", batch.drop("cd_centro"), Landing.new())
    assert bronze.history("ventas").count() == 2


def test_landing_rejects_path_traversal_in_run_id():
    with pytest.raises(ValueError, match="folder name"):
        Landing("../other", timestamp_at_hour(1))


def test_history_reads_both_partition_layouts_and_ignores_uncommitted_files(
    spark, tmp_path, batch
):
    bronze = Bronze(spark, tmp_path)
    assert bronze.history("ventas").isEmpty()
    bronze.land("ventas", batch.fillna({"cd_zona_ventas": "Z1"}), LANDING)
    batch.limit(1).drop("cd_zona_ventas").write.parquet(
        str(tmp_path / "ventas/run_id=0012")
    )
    for uncommitted_path in (
        "_pending/x/part-0.parquet",
        "run_id=0012/_temporary/0/part-0.parquet",
    ):
        write_table(
            tmp_path / "ventas" / uncommitted_path, "ventas", [version("F2", 1, "A")]
        )
    (tmp_path / "ventas/run_id=0012/part-1.parquet.tmp").write_text("cut off")
    assert_rows_equal(
        bronze.history("ventas").select("ingestion_date", "run_id", "cd_zona_ventas"),
        [(None, "0012", None), *[(date(2026, 8, 1), "007", "Z1")] * 2],
    )


def test_commit_is_atomic_across_tables_and_retains_old_versions(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace("first", spark.range(1))
    writer.commit(batch_id=0)
    snapshot_reader = Store(spark, tmp_path)
    writer.replace("first", spark.range(2))
    writer.replace("second", spark.range(0))
    assert Store(spark, tmp_path).read("first").count() == 1
    with pytest.raises(NotPublishedError):
        Store(spark, tmp_path).read("second")
    writer.commit()
    current = Store(spark, tmp_path)
    assert (
        current.read("first").count(),
        current.read("second").count(),
        current.notes,
    ) == (2, 0, {"batch_id": 0})
    assert (
        snapshot_reader.read("first").count()
        == Store(spark, tmp_path, version=1).read("first").count()
        == 1
    )


def test_store_rejects_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(by="winner")
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(by="loser")
    assert Store(spark, tmp_path).notes == {"by": "winner"}


def test_keyed_table_matches_reference_dict_across_random_updates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    rng, expected = random.Random(1), {}
    keys = [None, "", "10", "9", "a", "b", *(f"k{i}" for i in range(6))]
    for batch_size in (12, 2, 2, 2, 6, 6, 6, 0, 6):
        deltas = {
            key: -expected[key] if expected.get(key) and rng.random() < 0.4 else 1
            for key in keys[:batch_size]
        }
        expected |= {key: expected.get(key, 0) + delta for key, delta in deltas.items()}
        store = Store(spark, tmp_path)
        counts = KeyedTable(store, "counts", ["key"])
        counts.add(
            create_small_dataframe(spark, deltas.items(), "key string, total bigint"),
            count="total",
        )
        store.commit()
        assert len(store.parts("counts")) <= 3
        assert_rows_equal(
            counts.read(), [entry for entry in expected.items() if entry[1]]
        )
        rng.shuffle(keys)


def test_cursors_only_move_forward(spark, tmp_path):
    cursors = CursorTable(spark, str(tmp_path))
    positions = {"behind": 1, "level": 5, "ahead": 9, "new": None}
    cursor_rows = [
        {
            "pipeline_name": name,
            "last_processed_at": timestamp_at_hour(hour),
            "updated_at": timestamp_at_hour(0),
        }
        for name, hour in positions.items()
    ]
    cursors.initialise(table(spark, "cursores", cursor_rows))
    candidates = [(name, timestamp_at_hour(5)) for name in positions]
    cursors.advance_all(
        create_small_dataframe(
            spark, candidates, "pipeline_name string, candidate timestamp_ntz"
        )
    )
    cursors.advance(
        "level", datetime(2026, 8, 1, 7, tzinfo=timezone(timedelta(hours=2)))
    )
    assert {
        name: (position, updated_at != timestamp_at_hour(0))
        for name, position, updated_at in cursors.read().collect()
    } == {
        "behind": (timestamp_at_hour(5), True),
        "level": (timestamp_at_hour(5), False),
        "ahead": (timestamp_at_hour(9), False),
        "new": (timestamp_at_hour(5), True),
    }


def test_advancing_unknown_cursor_raises_unless_create_is_set(spark, tmp_path):
    cursors = CursorTable(spark, str(tmp_path))
    with pytest.raises(UnknownCursorError):
        cursors.advance("typo", timestamp_at_hour(1))
    assert cursors.position("typo") is None
    cursors.advance("fresh", timestamp_at_hour(1), create=True)
    assert cursors.position("fresh") == timestamp_at_hour(1)


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(scratch.materialize(spark.range(1)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_never_falls_back_to_local_folder():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        scratch.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session({}))


@pytest.mark.parametrize(
    ("column", "kind", "fitting", "too_fine"),
    [
        ("vr_venta_soles_sin_flete", "decimal(18,4)", "0.0100", "0.0040"),
        ("ct_facturada_signo", "double", "1.234", "1.23456"),
        ("ct_facturada_signo", "bigint", "7", "70000000000000"),
        ("fc_movimiento", "timestamp_ntz", "2026-05-01", "2026-05-01 08:00:00"),
    ],
)
def test_bronze_accepts_wider_type_only_if_cast_is_lossless(
    spark, tmp_path, batch, column, kind, fitting, too_fine
):
    bronze = Bronze(spark, tmp_path)
    valid_df = batch.withColumn(column, F.lit(fitting).cast(kind))
    with pytest.raises(DataContractError, match=f"{column} .* cannot hold {too_fine}"):
        bronze.land(
            "ventas",
            scratch.materialize(batch.withColumn(column, F.lit(too_fine).cast(kind))),
            LANDING,
        )
    bronze.land("ventas", valid_df, LANDING)
    assert_rows_equal(
        bronze.history("ventas").select(F.col(column).cast(kind)),
        valid_df.select(column),
    )


def test_expired_folders_exclude_retained_commits_and_in_progress_writes(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    monthly_df = spark.range(2).selectExpr("id", "string(id) AS month")
    store.replace("whole", monthly_df)
    store.replace_partitions("monthly", monthly_df, "month")
    store.commit()
    superseded = [store.parts("monthly")["1"], store.parts("whole")["all"]]
    store.replace("whole", monthly_df)
    store.replace_partitions("monthly", monthly_df.filter("id = 1"), "month")
    store.commit()
    store.replace("whole", monthly_df)
    assert Store(spark, tmp_path).expired(keep_commits=1) == [
        str(tmp_path / folder) for folder in superseded
    ]
    assert Store(spark, tmp_path).expired(keep_commits=2) == []
