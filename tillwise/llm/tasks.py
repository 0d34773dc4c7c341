"""Helpers for running vectorized code in Spark tasks with bounded memory and materializing the results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import slice_by_budget, run_start_mask
from tillwise.runtime import materialize_as_table, setting, make_unique_name

# Vectorized code uses tens of bytes of memory per byte of text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 2 * 2**20
_BYTES_PER_ROW = 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice non-null strings or lists into chunks of about ``chunk_size`` bytes or items, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slice_by_budget(lengths.to_numpy() + _BYTES_PER_ROW, chunk_size)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_col``, which must be non-null.

    Only that column is sent to the Python workers. Other columns are preserved unless a new one has the same name.
    Spark's default Arrow batch size suits short rows, so this sets a session-wide byte limit if none is configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_slices(values, chunk_size):
                columns = zip(compute(values[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(column, field.type) for column, field in columns],
                    fields=fields,
                )
            _release_memory()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = arrow_udf(compute_in_chunks, return_type).asNondeterministic()
    temp_col = make_unique_name("computed")
    output_cols = {field.name: col(temp_col)[field.name] for field in fields}
    return (
        df.withColumn(temp_col, compute_udf(input_col))
        .drop(*output_cols)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by ``key`` so that rows with the same key are never split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def compute_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count that bounds partition size and is at least the default parallelism, to use all cores."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / partition_size)
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize_as_table(df)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def _release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain freed memory, so their peaks would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)
