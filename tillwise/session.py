"""SparkSession setup for command-line runs, and concurrent execution of Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of a column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run compiles several hundred stages, and iterative model fitting reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("tillwise")
    return builder.config(map=_DEFAULT_SPARK_CONF | dict(conf or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps the short final stages of one action with the highly parallel stages of another.
    All actions finish before the first exception, if any, is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
