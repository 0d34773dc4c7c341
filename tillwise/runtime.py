"""Helpers for checkpointing, deterministic partitioning and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12
MAX_TRAINING_ROWS_PER_TASK = 1_000_000

# Maximum number of a model's segments, classes or folds that may be collected to the driver.
MAX_GROUPS = 10_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for the jobs that run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def make_unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, for large results whose readers each need only a subset."""
    path = make_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated use inside the block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize ``df`` with a partitioning and row order that depend only on its contents.

    MLlib seeds its sampling per partition, so this makes training reproducible regardless of the input layout.
    ``key_cols`` must uniquely identify a row. Small tables get few partitions because training runs many short jobs.
    """
    df = materialize(df)
    row_count = df.count()
    num_partitions = math.ceil(
        max(1, math.sqrt(row_count / 10_000), row_count / MAX_TRAINING_ROWS_PER_TASK)
    )
    return materialize(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scanned or materialized DataFrame has at least one partition per core before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def compute_num_tasks(spark: SparkSession, row_count: float, rows_per_task: int) -> int:
    """Return the number of tasks needed to use every core and limit each task to about ``rows_per_task`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or statistics, embedded in the query plan so that reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a model's classes, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in threads to run independent Spark jobs concurrently, preserving result order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps of a job concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
