"""Fixed parameters that make the built-in queries reproducible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketlake.plans.lake import Lake
from basketlake.storage.scratch import create_scratch_folder
from basketlake.storage.store import Store

CURSOR = "lake_main"
HOLIDAY_COUNTRY = "PE"
WATCHED_COUNTRIES = (HOLIDAY_COUNTRY, "XC")
GENERATED_AT = datetime(2026, 1, 1)


def new_lake(spark: SparkSession, sales_history: DataFrame | None = None) -> Lake:
    return Lake(spark, create_scratch_folder(spark, "lake"), sales_history)


def new_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))
