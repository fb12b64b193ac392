"""Spark session setup, shared temporary storage, and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattloom.folders import Folder, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")
Stage = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs, and a per-session class loader slows the compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on its config, including the time zone."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={**_DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_temp_dir(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory that all executors can access for the lifetime of the application."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, checkpoint_dir or tempfile.gettempdir()).make_temporary(
        f"wattloom-{uuid.uuid4().hex}"
    )


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame in shared temporary storage, where it survives executor loss, and read it back."""
    return _through_table(rows, create_temp_dir(rows.sparkSession), *partition_by)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` for intermediate results, whose tables are deleted on exit."""
    folder = create_temp_dir(spark)
    try:
        yield lambda rows: _through_table(rows, folder)
    finally:
        folder.remove()


def _through_table(rows: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    path = f"{folder.uri}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that small jobs together keep the cluster utilized.

    A failure does not cancel the other jobs; the first error in item order is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
