"""Helpers for creating a Spark session, broadcasting objects and running actions concurrently."""

import operator
import pickle
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Results do not depend on these settings; they only make the jobs cheaper to run.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tokenising a batch takes many times its size in a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session_builder(app_name: str = "rolesieve") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which reflects the session's expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object with its class definition, so workers do not need the class installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Spark's broadcasts would otherwise pickle the value's class by reference.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so small Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, actions)
