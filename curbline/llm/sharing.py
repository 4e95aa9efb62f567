"""Broadcast a model of bounded size to every Python worker."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from curbline.llm.arrays import release_memory

Value = TypeVar("Value")

_OUTCOME_SCHEMA = "outcome binary, is_refused boolean"


class PortableBroadcast(Generic[Value]):
    """A broadcast serialized with its value's code, so executors don't need this package.

    Each worker deserializes the value once and caches it for later tasks.
    """

    def __init__(
        self, spark: SparkSession, value: Value | bytes, is_packed: bool = False
    ):
        payload = value if is_packed else cloudpickle.dumps(value)
        self._broadcast = spark.sparkContext.broadcast({"packed": payload})

    @classmethod
    def built(
        cls, spark: SparkSession, build_fn: Callable[[], Value]
    ) -> "Shared[Value]":
        """Build a value on an executor and broadcast it.

        Use this for values that take far more memory to build than to send. A ``ValueError``
        raised by ``build_fn`` is re-raised on the driver.
        """

        def build_on_executor(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            try:
                payload, is_error = cloudpickle.dumps(build_fn()), False
            except ValueError as error:
                payload, is_error = cloudpickle.dumps(error), True
            release_memory()
            yield pa.record_batch({"outcome": [payload], "is_refused": [is_error]})

        single_row_df = spark.range(0, 1, numPartitions=1)
        ((payload, is_error),) = single_row_df.mapInArrow(
            build_on_executor, _OUTCOME_SCHEMA
        ).collect()
        if is_error:
            raise cloudpickle.loads(payload)
        return cls(spark, payload, is_packed=True)

    @property
    def value(self) -> Value:
        """Return this process's copy of the value, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def destroy(self) -> None:
        """Release all copies of the broadcast. Tasks must not access it afterwards."""
        self._broadcast.destroy()
