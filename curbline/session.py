"""Spark session setup and concurrent execution of independent jobs."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
ARROW_BATCH_BYTES = 2 * 1024 * 1024

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Bronze files are small, so pack many of them into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_OVERRIDE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Unspecified settings come from ``spark-submit``.

    The library works on any session: no result depends on its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("curbline").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value, unless already set, until the last thread exits the context."""
    key = spark, name
    with _CONF_OVERRIDE_LOCK:
        if (
            owns_override := key in _CONF_OVERRIDE_COUNTS
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _CONF_OVERRIDE_COUNTS[key] += 1
    try:
        yield
    finally:
        if owns_override:
            with _CONF_OVERRIDE_LOCK:
                _CONF_OVERRIDE_COUNTS[key] -= 1
                if not _CONF_OVERRIDE_COUNTS[key]:
                    del _CONF_OVERRIDE_COUNTS[key]
                    spark.conf.unset(name)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batch size for large rows, as the JVM and Python both hold copies."""
    return preferring(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so straggler tasks do not leave executors idle.

    Results preserve the input order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
