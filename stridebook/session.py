"""SparkSession setup for the jobs, which can also run in any caller-provided session."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by high-volume athletes, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Data is small in local mode, so per-task and per-query overhead dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Active overrides per session and config key, newest first, followed by the original value.
_active_overrides: dict[tuple[SparkSession, str], list] = {}
_settings_lock = Lock()


def get_session(local_cores: int | None = None, **settings: str) -> SparkSession:
    """Get or create a session. Without ``local_cores``, spark-submit determines the master."""
    builder = SparkSession.builder.appName("stridebook").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=settings).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value.

    Overrides from different threads may overlap. The last one to exit restores the original value.
    """
    with _settings_lock:
        values = _active_overrides.setdefault((spark, name), [spark.conf.get(name)])
        values.insert(0, value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            values.remove(value)
            spark.conf.set(name, values[0])
            if len(values) == 1:
                del _active_overrides[spark, name]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 4
) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
