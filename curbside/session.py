"""Spark session setup and shared scratch storage utilities."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from curbside.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[..., DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_LIBRARY_ARCHIVE_NAME = "curbside-library.zip"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when the build-side partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming aggregations accept arbitrarily late data, so their state may exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every batch reuses the same few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE logs the plan again at each step, which is slow in the verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "curbside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; spark-submit sets master and resources."""
    spark_conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory shared by all executors for the lifetime of the application."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, checkpoint_dir).make_temporary(
        f"{checkpoint_dir}/{purpose}"
    )


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that tolerates executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    return _written(rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows")


@contextmanager
def interim(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose results are only valid inside the context."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary(
        f"{checkpoint_dir}/interim"
    ) as temp_dir:
        yield lambda rows, **options: _written(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", **options
        )


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it even if it isn't installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(_LIBRARY_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{create_scratch_dir(spark, 'library')}/{_LIBRARY_ARCHIVE_NAME}"
    fs = HadoopFileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs don't underutilize the cluster."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _written(rows: DataFrame, path: str, **options: int | str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir()
