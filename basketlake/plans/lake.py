"""Access to a data lake's Bronze runs, published snapshots, cursors and run log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.errors import NotPublishedError
from basketlake.functions.times import utc_now
from basketlake.operators.frames import union_all
from basketlake.session import create_small_dataframe
from basketlake.storage.bronze import Bronze
from basketlake.storage.cursors import Cursors, CursorTable
from basketlake.storage.files import Folder, ManagedFolder
from basketlake.storage.store import Store

FACT = "silver/fact_sales"
QUARANTINE = "quarantine/ventas_delivered"

_RUN_LOG_SCHEMA = (
    "run_id string, mode string, cursor_name string, outcome string, error string, started_at timestamp_ntz,"
    " seconds double, cursor_before timestamp_ntz, cursor_after timestamp_ntz, rows_extracted bigint,"
    " datasets map<string, bigint>, checks array<struct<check_name: string, checked: bigint, violations: bigint>>,"
    " rejected_holiday_files map<string, string>, years_without_holidays array<int>, rejected_records bigint,"
    " quarantined_lines bigint, released_lines bigint"
)
_CLOCK_FILE_FORMAT = "%Y%m%dT%H%M%S.%f.json"


class Lake:
    """A data lake with the following directory layout under ``root``::

        bronze/<dataset>/ingestion_date=<day>/run_id=<id>/    immutable runs
        silver/<dataset>/<version>/, gold/<dataset>/<version>/
        quarantine/ventas_delivered/<version>/                quarantined sales from deliveries
        _commits/<number>.json                                the latest commit lists the current versions
        control/cursors/, control/runs/, control/clock/

    ``earlier_sales`` is sales history ingested elsewhere, such as a compacted copy; it is read in place as
    the oldest part of Bronze. ``cursors`` overrides the default cursor table. ``own_folders`` tracks the
    snapshot folders written through this instance, which are eligible for retention cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier_sales: DataFrame | None = None,
        cursors: Cursors | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = Bronze(spark, f"{self.root}/bronze")
        self.cursors = cursors or CursorTable(spark, f"{self.root}/control/cursors")
        self.own_folders: list[ManagedFolder] = []
        self._earlier_sales = earlier_sales
        self._views_follow = False
        self._run_log = Folder(spark, f"{self.root}/control/runs")
        self._clock = Folder(spark, f"{self.root}/control/clock")

    def sales_history(self) -> DataFrame:
        """Return every version of every invoice line extracted from the source."""
        sales_contract = contract("bronze", "ventas")
        history = self.bronze.history("ventas")
        sources = (
            [history] if self._earlier_sales is None else [history, self._earlier_sales]
        )
        return union_all(
            sales_contract.enforce(df.select(*sales_contract.columns)) for df in sources
        )

    def claim_landing_time(self) -> datetime:
        """Reserve an ingestion timestamp: the current time, or just after the last one if the clock moved backwards.

        Versions are ordered by this timestamp, so it must be strictly increasing. Each one is recorded as a
        marker file in the control folder; the sales history is scanned only if no marker exists.
        """
        if latest_marker := self._clock.last_name("*.json"):
            last_ingested_at = datetime.strptime(latest_marker, _CLOCK_FILE_FORMAT)
        elif self._earlier_sales is not None or self.bronze.datasets():
            last_ingested_at = (
                self.sales_history().agg(F.max("_ingested_at")).first()[0]
            )
        else:
            last_ingested_at = None
        ingested_at = max(
            utc_now(), (last_ingested_at or datetime.min) + timedelta(microseconds=1)
        )
        self._clock.create_json(ingested_at.strftime(_CLOCK_FILE_FORMAT), {})
        return ingested_at

    def snapshots(self, version: int | None = None) -> Store:
        """Open Silver and Gold at commit ``version`` (default: latest). Tables are named ``<layer>/<dataset>``."""
        return Store(self.spark, self.root, version, self.own_folders)

    def read(self, layer: str, dataset: str) -> DataFrame:
        """Read the current snapshot of a dataset, raising an error if it has never been published."""
        return self.snapshots().read(f"{layer}/{dataset}")

    def sales_in(self, months: Iterable[str]) -> DataFrame:
        """Read the current sales fact, scanning only the given month partitions, e.g. ``2026-05`` or ``undated``."""
        return self.snapshots().read(FACT, months)

    def register_views(self, version: int | None = None) -> list[str]:
        """Register a commit's datasets as temporary views with stable names, such as ``gold_customer_360``.

        Without a ``version``, the views use the latest commit and are refreshed whenever this instance publishes.
        The fact view has an extra ``month`` column for partition pruning. Raises ``NotPublishedError`` if nothing
        has been published.
        """
        snapshots = self.snapshots(version)
        views = {
            name.replace("/", "_"): (
                snapshots.read_partitioned(name, "month")
                if name == FACT
                else snapshots.read(name)
            )
            for name in snapshots.table_names()
        }
        if not views:
            raise NotPublishedError(f"nothing has been published under {self.root}")
        for view_name, df in views.items():
            df.createOrReplaceTempView(view_name)
        self._views_follow = version is None
        return list(views)

    def publish(self, staged: Store, run_id: str) -> None:
        """Publish staged snapshots in a single commit and refresh any views that track the latest version."""
        staged.commit(run_id=run_id)
        if self._views_follow:
            self.register_views()

    def read_or_empty(self, layer: str, dataset: str) -> DataFrame:
        snapshots = self.snapshots()
        name = f"{layer}/{dataset}"
        return (
            snapshots.read(name)
            if name in snapshots
            else create_small_dataframe(self.spark, [], contract(layer, dataset).ddl)
        )

    def inventory(self) -> DataFrame:
        """Return row counts for every Bronze dataset and current snapshot, computed from the data files."""
        bronze_tables = {
            ("bronze", name): self.bronze.history(name)
            for name in self.bronze.datasets()
        }
        return self._row_counts(bronze_tables | self._published())

    def snapshot_sizes(self, version: int | None = None) -> DataFrame:
        """Return row counts for every dataset at commit ``version`` (default: latest), computed from the data files."""
        return self._row_counts(self._published(version))

    def _published(
        self, version: int | None = None
    ) -> dict[tuple[str, ...], DataFrame]:
        snapshots = self.snapshots(version)
        return {
            tuple(name.split("/")): snapshots.read(name)
            for name in snapshots.table_names()
        }

    def _row_counts(self, tables: Mapping[tuple[str, ...], DataFrame]) -> DataFrame:
        table_names = create_small_dataframe(
            self.spark, tables, "layer string, dataset string"
        )
        if not tables:
            return table_names.selectExpr("*", "0L AS row_count")
        tagged_rows = union_all(
            df.selectExpr(f"'{layer}' AS layer", f"'{name}' AS dataset")
            for (layer, name), df in tables.items()
        )
        counts = tagged_rows.groupBy("layer", "dataset").agg(
            F.expr("count(*) AS row_count")
        )
        return table_names.join(counts, ["layer", "dataset"], "left").fillna(0)

    def record_run(self, record: Mapping) -> None:
        self._run_log.create_json(f"{record['run_id']}.json", record)

    def runs(self) -> DataFrame:
        """Return the run log, with one row per completed or failed run."""
        log_paths = [self._run_log.path] if self._run_log.last_name("*.json") else []
        return self.spark.read.schema(_RUN_LOG_SCHEMA).json(log_paths)
