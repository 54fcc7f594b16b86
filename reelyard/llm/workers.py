"""Build expensive objects, such as a tokenizer and its cache, once per Python worker and reuse them across tasks."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per worker and caches the result.

    Everything ``factory`` captures is broadcast, so it must be bounded in size. The result is stored on the worker's
    copy of the broadcast variable and is released with it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = pickle.loads(
                broadcast_state.value["recipe"]
            )()
        return broadcast_state.value["built"]

    return get_or_create
