"""Helpers for building a Spark session and running independent actions on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# These settings are for tuning only; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("caretrail")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    The threads inherit the caller's context, job group and tags. The first failure is raised after
    all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
