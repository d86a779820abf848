"""Utilities for distributing texts, models and indexes to Python workers."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tillstream.tasks import register_pickle_by_value

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def set_default_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless the user has configured one.

    Text batches reach Spark's default limit of 64 MB, and a task holds several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size with its code, and return a getter for the worker-local instance.

    Each worker reuses its instance across tasks, preserving anything the object has cached.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_instance():
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]

    return get_worker_instance


register_pickle_by_value(__name__)
