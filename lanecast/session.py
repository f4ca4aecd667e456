"""Spark session management and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecast.errors import JobError
from lanecast.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PROCESS_DIR_NAME = f"lanecast-{uuid.uuid4().hex}"
_STAGING_DIR_NAME = "staged"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration. Job results don't depend on these defaults."""
    return (
        SparkSession.builder.appName("lanecast")
        .config(map={**_DEFAULT_SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise JobError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lanecast-"))
    return sc.getCheckpointDir()


def get_process_dir(spark: SparkSession) -> str:
    """Return this process's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    return f"{get_process_dir(spark)}/{_STAGING_DIR_NAME}/{uuid.uuid4().hex}"


def _remove_process_subdir(spark: SparkSession, subdir: str = "") -> None:
    if spark.sparkContext.getCheckpointDir() is not None:
        file_system, path = files.resolve_hadoop_path(
            spark, f"{get_process_dir(spark)}/{subdir}"
        )
        file_system.delete(path, True)


def remove_staging_dir(spark: SparkSession) -> None:
    """Delete this process's ``new_staging_path`` outputs. DataFrames that still read from them become unusable."""
    _remove_process_subdir(spark, _STAGING_DIR_NAME)


def end_session(spark: SparkSession) -> None:
    """Delete this process's subdirectory of the shared directory and stop the session."""
    _remove_process_subdir(spark)
    spark.stop()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint_dataframe``, but as Parquet for column pruning and size statistics.

    As the lookup side of a join, a staged table is broadcast only while it is small. Otherwise, adaptive query
    execution can split skewed partitions on the other side, which it can't when an aggregation feeds the join directly.
    """
    spark = rows.sparkSession
    path = new_staging_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, with missing fields as null. Uses Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
