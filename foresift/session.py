"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MODEL_LIMIT_SETTING = "spark.foresift.model.maxBytes"
DEFAULT_MODEL_LIMIT = 256 * 2**20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many small queries, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "foresift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings, none of which affect the library's results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_model_limit(spark: SparkSession) -> int:
    """Return the per-process memory limit, in bytes, for a fitted model or its training state."""
    return int(spark.conf.get(MODEL_LIMIT_SETTING, str(DEFAULT_MODEL_LIMIT)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
