"""Load pipeline: extract, ingest into Bronze, validate, publish Silver and Gold, then advance the cursor.

A run can be retried safely after a failure at any step. Consolidation deduplicates batches ingested twice,
Silver and Gold are committed atomically, and the cursor advances only after that commit.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.errors import MissingHolidaysError, EmptyBronzeError
from basketlake.functions.sales import LINE_KEY, MASTER_TABLES, MEASURES
from basketlake.functions.times import timestamp_literal, utc_now
from basketlake.operators import quality, silver
from basketlake.operators.consolidation import MonthlyLines
from basketlake.operators.lines import filter_sales
from basketlake.operators.quarantine import judged_deliveries
from basketlake.operators.snapshots import get_latest_snapshot
from basketlake.plans.lake import QUARANTINE, Lake
from basketlake.plans.publish import Publication
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.sources.holidays import (
    HOLIDAY_SCHEMA,
    get_country_holidays,
    holiday_coverage,
    get_rejected_files,
)
from basketlake.sources.tables import Source
from basketlake.storage.bronze import Landing
from basketlake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

LOG = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 10_000

_SOURCE_TYPES = {
    name: contract("source", "ventas").stored_type(name) for name in MEASURES
}


class Mode(str, Enum):
    INCREMENTAL = "incremental"
    """Extract the sales after the cursor; do nothing if there are none."""
    FORCED = "forced"
    """Like incremental, but republish even without new sales, for instance after changing a threshold."""
    FULL_REFRESH = "full_refresh"
    """Extract all sales regardless of the cursor, to initialise a new lake."""
    REBUILD = "rebuild"
    """Republish from existing Bronze data without extracting, ingesting or advancing the cursor."""


@dataclass
class RunRecord:
    """Audit record of a run. ``datasets`` maps each ingested or published dataset to its row count."""

    run_id: str
    mode: str
    cursor_name: str
    started_at: datetime
    outcome: str = "failed"
    error: str | None = None
    seconds: float = 0.0
    cursor_before: datetime | None = None
    cursor_after: datetime | None = None
    rows_extracted: int = 0
    datasets: dict[str, int] = field(default_factory=dict)
    checks: list[quality.Check] = field(default_factory=list)
    rejected_holiday_files: dict[str, str] = field(default_factory=dict)
    years_without_holidays: list[int] = field(default_factory=list)
    rejected_records: int = 0
    quarantined_lines: int = 0
    released_lines: int = 0


def next_landing(lake: Lake) -> Landing:
    """Create a landing with an ingestion timestamp later than all previous ones in the lake."""
    return Landing.new(lake.claim_landing_time())


def land_sales(
    lake: Lake,
    sales: DataFrame,
    landing: Landing,
    extract_type: str,
    cursor: datetime | None = None,
) -> int:
    """Write extracted sales to Bronze and return the row count.

    The extract is rebalanced first if filtering may have left many small partitions, which would produce small
    files, or if it would leave at least half of the cores idle. Otherwise it is written without a shuffle.
    """
    if _should_repartition(sales, filtered=extract_type != "full"):
        sales = sales.hint("rebalance", "nu_factura")
    return lake.bronze.land(
        "ventas", landing.stamp(sales, "ventas", extract_type, cursor), landing
    )


def _should_repartition(sales: DataFrame, filtered: bool) -> bool:
    num_partitions = sales.rdd.getNumPartitions()
    if 2 * num_partitions <= sales.sparkSession.sparkContext.defaultParallelism:
        return True
    # Count only file sources; counting a database source would run the extract twice.
    return filtered and (
        not sales.inputFiles() or sales.count() < num_partitions * MIN_ROWS_PER_FILE
    )


def advance_cursor_to_landed(
    lake: Lake, cursor_name: str, landing: Landing
) -> datetime | None:
    """Advance a cursor to the ingested batch's high watermark, since the source may have newer rows by now."""
    high_watermark = (
        lake.bronze.read_run("ventas", landing).agg(F.max("ts_movimiento")).first()[0]
    )
    if high_watermark is not None:
        lake.cursors.advance(cursor_name, high_watermark, create=True)
    return high_watermark


class Load:
    """A single pipeline run. A rebuild may omit ``source`` to use the latest master snapshots in Bronze.

    ``overlap`` is a lookback window before the cursor that captures rows committed late or exactly at the cursor
    timestamp. Other rows in the window are re-ingested and deduplicated.

    ``with_deliveries`` also publishes sales delivered as files. A later extract cannot correct a delivered line
    with an unknown reference, so instead of failing the run it is quarantined in ``quarantine/ventas_delivered``
    and revalidated on each run.

    Years with sales but no holidays are listed in the run record. With ``require_holidays`` they fail the run,
    unless a valid file declares that the year has no holidays.

    ``landed_before`` limits a rebuild to sales ingested before that timestamp (a point-in-time rebuild).
    """

    def __init__(
        self,
        lake: Lake,
        source: Source | None,
        cursor_name: str = "lake_main",
        mode: Mode = Mode.INCREMENTAL,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        holiday_country: str = "PE",
        overlap: timedelta = timedelta(),
        with_deliveries: bool = False,
        require_holidays: bool = False,
        landed_before: datetime | None = None,
    ):
        self.with_deliveries = with_deliveries
        self.require_holidays = require_holidays
        self.lake = lake
        self.source = source
        self.mode = Mode(mode)
        self.landed_before = landed_before
        self.thresholds = thresholds
        self.holiday_country = holiday_country
        self.overlap = overlap
        if overlap < timedelta():
            raise ValueError("a negative overlap would skip sales")
        if source is None and self.mode is not Mode.REBUILD:
            raise ValueError(f"a run in mode {self.mode.value} needs a source")
        if landed_before is not None and self.mode is not Mode.REBUILD:
            raise ValueError(
                "only a rebuild can leave out later landings, as any other run moves the cursor"
            )
        self._measures_fit_source = True
        self.landing = Landing.new()
        self.record = RunRecord(
            self.landing.run_id, self.mode.value, cursor_name, utc_now()
        )
        self.publication = Publication(lake.snapshots())

    def run(self) -> RunRecord:
        """Run the load and save its record to the lake, whether it succeeds or fails."""
        record, start_time = self.record, time.monotonic()
        LOG.info("run %s started, mode %s", record.run_id, record.mode)
        try:
            with scratch_scope():
                record.outcome = self._load()
        except Exception as error:
            record.error = f"{type(error).__name__}: {error}"
            self.publication.store.abandon()
            raise
        finally:
            record.seconds = round(time.monotonic() - start_time, 3)
            self.lake.record_run(asdict(record))
            LOG.info(
                "run %s ended: %s after %.1f s",
                record.run_id,
                record.outcome,
                record.seconds,
            )
        return record

    def _load(self) -> str:
        record = self.record
        record.cursor_before = record.cursor_after = self.lake.cursors.position(
            record.cursor_name
        )
        batch = self._extract()
        if batch is None and self.mode in (Mode.INCREMENTAL, Mode.FULL_REFRESH):
            return "no_changes"
        self.stage_gold(self.stage_silver(batch))
        self.publish()
        if batch is not None and (
            watermark := advance_cursor_to_landed(
                self.lake, record.cursor_name, self.landing
            )
        ):
            record.cursor_after = max(watermark, record.cursor_before or watermark)
        return "succeeded"

    def _extract(self) -> DataFrame | None:
        if self.mode is Mode.REBUILD:
            return None
        batch = self.source.sales_after(self._extracts_after)
        return None if batch.isEmpty() else batch

    @property
    def _extracts_after(self) -> datetime | None:
        cursor = self.record.cursor_before
        return (
            None
            if cursor is None or self.mode is Mode.FULL_REFRESH
            else cursor - self.overlap
        )

    def stage_silver(self, batch: DataFrame | None = None) -> dict[str, DataFrame]:
        """Ingest the batch, if any, run the data quality checks and stage Silver from the full history."""
        spark = self.lake.spark
        has_batch = batch is not None
        if has_batch:
            self.landing = replace(
                self.landing, ingested_at=self.lake.claim_landing_time()
            )
        holidays, (masters, (lines, sales_stats)) = run_concurrently(
            spark, self._holidays, partial(self._sources, batch)
        )
        years = silver.get_sales_years(sales_stats.values)
        holidays = silver.filter_holidays_by_year(holidays, years)
        steps = [
            partial(self._check, masters, sales_stats),
            partial(self._check_holidays, holidays, years),
        ]
        if has_batch:
            steps.append(partial(self._land, "feriados", holidays, "holiday_service"))
        run_concurrently(spark, *steps)
        return self.publication.stage_silver(masters, lines, years, holidays)

    def stage_gold(self, silver_datasets: dict[str, DataFrame]) -> None:
        """Stage Gold from the Silver datasets staged by this run.

        Silver's doubles are cast losslessly back to the source decimal types, making sums independent of row order.
        If a delivered measure does not fit those types, the doubles are summed instead to avoid rounding it.
        """
        decimal_columns = {
            name: F.col(name).cast(dtype) for name, dtype in _SOURCE_TYPES.items()
        }
        lines = filter_sales(
            silver_datasets["fact_sales"].withColumns(
                decimal_columns if self._measures_fit_source else {}
            )
        )
        self.publication.stage_gold(
            lines,
            silver_datasets["dim_product"],
            self.thresholds,
            self.record.started_at,
        )

    def publish(self) -> None:
        """Publish all staged datasets in one atomic commit."""
        self.lake.publish(self.publication.store, self.record.run_id)
        self.record.datasets |= self.publication.rows

    def _holidays(self) -> DataFrame:
        if self.source is None:
            return self._newest("feriados", HOLIDAY_SCHEMA)
        files = self.source.holiday_files.filter(
            F.col("country_code") == self.holiday_country
        )
        # Safe to collect: each country has only one file per year.
        for file in get_rejected_files(files).collect():
            LOG.warning("holiday file %s is left out: %s", file.file_name, file.reason)
            self.record.rejected_holiday_files[file.file_name] = file.reason
        return materialize(get_country_holidays(files, self.holiday_country))

    def _sources(self, batch: DataFrame | None) -> list:
        """Load the master tables and current lines with statistics, concurrently unless deliveries need the masters."""
        load_masters = partial(self._masters, land=batch is not None)
        if not self.with_deliveries:
            return run_concurrently(
                self.lake.spark, load_masters, partial(self._land_and_count, batch)
            )
        masters = load_masters()
        return [masters, self._land_and_count(batch, self._admit_deliveries(masters))]

    def _admit_deliveries(self, masters: dict[str, DataFrame]) -> DataFrame:
        """Quarantine delivered lines with unknown references and return the valid ones, with unrounded measures."""
        accepted, rejected = (
            self._landed_in_time(self.lake.bronze.history(name))
            for name in ("ventas_delivered", "ventas_rejected")
        )
        is_valid = "size(unknown_references) = 0"
        is_lossless = " AND ".join(
            f"double(try_cast({name} AS {dtype})) <=> {name}"
            for name, dtype in _SOURCE_TYPES.items()
        )
        checked_lines, metrics = materialize_with_metrics(
            judged_deliveries(accepted, masters),
            misfits=f"count_if({is_valid} AND NOT ({is_lossless}))",
        )
        self._measures_fit_source = metrics["misfits"] == 0
        self._stage_quarantine(checked_lines.filter(f"NOT {is_valid}"))
        self.record.rejected_records = rejected.select("record_id").distinct().count()
        return checked_lines.filter(is_valid)

    def _stage_quarantine(self, quarantined: DataFrame) -> None:
        store = self.publication.store
        record = self.record
        if QUARANTINE in store:
            record.released_lines = (
                store.read(QUARANTINE)
                .select(*LINE_KEY)
                .subtract(quarantined.select(*LINE_KEY))
                .count()
            )
        record.quarantined_lines = self.publication.rows[QUARANTINE] = store.replace(
            QUARANTINE, quarantined
        )

    def _landed_in_time(self, history: DataFrame) -> DataFrame:
        return (
            history.filter(
                F.col("_ingested_at") < timestamp_literal(self.landed_before)
            )
            if self.landed_before
            else history
        )

    def _masters(self, land: bool) -> dict[str, DataFrame]:
        """Read the master tables once, so validation and publishing use the same snapshot."""
        if self.source is None:
            steps = [
                partial(self._newest, name, contract("source", name).columns)
                for name in MASTER_TABLES
            ]
        elif land:
            steps = [
                partial(self._land, name, self.source.masters[name])
                for name in MASTER_TABLES
            ]
        else:
            steps = [
                partial(materialize, self.source.masters[name])
                for name in MASTER_TABLES
            ]
        return dict(
            zip(MASTER_TABLES, run_concurrently(self.lake.spark, *steps), strict=True)
        )

    def _newest(self, dataset: str, columns: Iterable[str]) -> DataFrame:
        return materialize(
            get_latest_snapshot(self.lake.bronze.history(dataset), list(columns))
        )

    def _land(
        self, dataset: str, df: DataFrame, source_system: str = "erp"
    ) -> DataFrame:
        """Write a full extract to Bronze and read it back without the ingestion metadata columns."""
        with_metadata = self.landing.stamp(df, dataset, source_system=source_system)
        self.record.datasets[f"bronze/{dataset}"] = self.lake.bronze.land(
            dataset, with_metadata, self.landing
        )
        return self.lake.bronze.read_run(dataset, self.landing).select(*df.columns)

    def _land_and_count(
        self, batch: DataFrame | None, delivered_lines: DataFrame | None = None
    ) -> tuple[MonthlyLines, quality.SalesCensus]:
        """Ingest new sales and return the current lines across the full history, with their statistics.

        Bronze files are listed only once, so data ingested later by another job cannot bypass validation.
        """
        record = self.record
        if batch is not None:
            extract_type = "incremental" if self._extracts_after else "full"
            record.rows_extracted = land_sales(
                self.lake, batch, self.landing, extract_type, record.cursor_before
            )
            record.datasets["bronze/ventas"] = record.rows_extracted
        versions = self._landed_in_time(self.lake.sales_history())
        if delivered_lines is not None:
            versions = versions.unionByName(delivered_lines.select(*versions.columns))
        lines = MonthlyLines(versions)
        sales_stats = quality.SalesCensus(lines)
        if sales_stats.is_empty and not record.quarantined_lines:
            raise EmptyBronzeError(f"{self.lake.root} holds no sales to build from")
        return lines, sales_stats

    def _check(
        self, masters: dict[str, DataFrame], sales_stats: quality.SalesCensus
    ) -> None:
        try:
            self.record.checks = quality.require_passed(
                quality.source_checks(masters, sales_stats)
            )
        except quality.FailedChecks as error:
            self.record.checks = error.checks
            raise

    def _check_holidays(self, holidays: DataFrame, years: DataFrame) -> None:
        unmatched_years = years.join(
            holidays, F.year("date") == F.col("year"), "left_anti"
        )
        self.record.years_without_holidays = missing_years = sorted(
            row.year for row in unmatched_years.collect()
        )
        if not missing_years:
            return
        if self.require_holidays and (
            invalid_years := sorted(
                set(missing_years) - self._years_declared_empty(missing_years)
            )
        ):
            raise MissingHolidaysError(
                f"the holidays of {self.holiday_country} for {invalid_years} are absent or broken"
            )
        LOG.warning(
            "no day of %s will be a holiday: their files are absent, broken or empty",
            missing_years,
        )

    def _years_declared_empty(self, years: list[int]) -> set[int]:
        if self.source is None:
            return set()
        files = self.source.holiday_files.filter(
            F.col("country_code") == self.holiday_country
        )
        return {
            row.year
            for row in holiday_coverage(files, years)
            .filter("status = 'empty'")
            .collect()
        }


def run_load(
    lake: Lake,
    source: Source | None,
    cursor_name: str = "lake_main",
    mode: Mode = Mode.INCREMENTAL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    holiday_country: str = "PE",
    overlap: timedelta = timedelta(),
    with_deliveries: bool = False,
    require_holidays: bool = False,
    landed_before: datetime | None = None,
) -> RunRecord:
    """Run the load pipeline. Invalid data raises ``FailedChecks``; Bronze is retained and nothing is published."""
    options = holiday_country, overlap, with_deliveries, require_holidays, landed_before
    return Load(lake, source, cursor_name, mode, thresholds, *options).run()
