"""SparkSession setup with recommended settings for these jobs. The jobs also run on any other session."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen on wide rows produces methods that are JIT-compiled late or, above this size, not at all.
    _CODEGEN_MAX_FIELDS_KEY: "20",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training and streaming jobs exceed the default cache size of 100 generated classes, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-session reference count of active `wide_rows_unfused` contexts across all threads.
_open_blocks: Counter[SparkSession] = Counter()
_open_blocks_lock = Lock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and its resources come from `settings` or from `spark-submit`."""
    builder = SparkSession.builder.appName("leadsieve")
    return builder.config(map=RECOMMENDED_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def wide_rows_unfused(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended whole-stage codegen field limit, unless the session already sets one.

    This affects performance on wide rows but never results. The context manager is thread-safe and can be nested.
    """
    with _open_blocks_lock:
        if (
            applied := spark in _open_blocks
            or spark.conf.get(_CODEGEN_MAX_FIELDS_KEY, None) is None
        ):
            spark.conf.set(
                _CODEGEN_MAX_FIELDS_KEY, RECOMMENDED_SETTINGS[_CODEGEN_MAX_FIELDS_KEY]
            )
            _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _open_blocks_lock:
            if applied:
                _open_blocks[spark] -= 1
                if not _open_blocks[spark]:
                    del _open_blocks[spark]
                    spark.conf.unset(_CODEGEN_MAX_FIELDS_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to use every core with at most `max_per_task` rows or bytes per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]], max_workers: int = 4
) -> dict[str, Result]:
    """Run independent steps in a thread pool so the cluster does not sit idle between stages."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
