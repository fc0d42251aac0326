"""Objects that are initialized once per Python worker and reused across tasks."""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """Broadcast a pickled ``factory(*args)`` call and evaluate it lazily on each worker.

    A worker caches a broadcast value for as long as its tasks use it, so the instance is stored
    inside that value. A new worker, such as one on a replacement executor, builds its own.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._holder = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self):
        """Return this worker's instance, building it on first access."""
        cache = self._holder.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only once no task needs the instance anymore."""
        self._holder.destroy()
