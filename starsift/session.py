"""SparkSession creation, configuration and concurrency helpers."""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Use RocksDB because streaming state retains every event id and would soon exceed the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Performance tuning for large inputs; these settings never affect results.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
}

MAX_CONCURRENT_ACTIONS = 6
# One task merges all partial sketches, so larger inputs are first coalesced to this many partitions.
MAX_PARTIAL_SKETCHES = 8192

K = TypeVar("K")
V = TypeVar("V")

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str = "starsift") -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=LARGE_INPUT_SETTINGS)
        .getOrCreate()
    )


def set_default_configs(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each config in `defaults` that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `set_default_configs` for the duration of a ``with`` block.

    Configs are reference-counted, so blocks in different threads can safely overlap.
    """
    with _settings_lock:
        managed_keys = [
            k
            for k in defaults
            if _setting_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        set_default_configs(spark, defaults)
        _setting_ref_counts.update((spark, key) for key in managed_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions in a thread pool, so small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are serialized with the tasks that call them.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
