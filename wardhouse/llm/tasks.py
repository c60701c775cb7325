"""Helpers for running vectorized code in Spark tasks with bounded Arrow batch sizes."""

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since intermediate arrays far exceed the input size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def release_memory() -> None:
    """Release unused buffers to the OS and switch Arrow to the system allocator that NumPy uses.

    Workers are reused across tasks and would otherwise retain the peak memory of both allocators.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def make_batch_udf(
    func: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one array per column and returns a list of results."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            func(*(column.to_numpy(zero_copy_only=False) for column in columns)),
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a function to each row of a batch."""
    return make_batch_udf(lambda *columns: list(map(func, *columns)), return_type)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size is fixed by its parameters. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
