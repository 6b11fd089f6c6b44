"""Helpers for creating a Spark session and running independent steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet data expands severalfold when read; account for that in broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Most source files are tiny; the default 4 MB open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # A single run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; `master` falls back to spark-submit's."""
    builder = SparkSession.builder.appName("comarca").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool to keep executors busy; return results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
