"""Spark session setup and sample data paths for tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from basketlake.session import build_session

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Avoid writing one file per core for tiny DataFrames.
    "spark.sql.leafNodeDefaultParallelism": "2",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Fail on codegen compilation errors instead of silently falling back to slower execution.
    "spark.sql.codegen.fallback": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "4g",
    # The optimising JIT compiler is not worth its overhead for thousands of tiny plans.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
}


def start_session() -> SparkSession:
    spark = build_session("local[*]", SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
