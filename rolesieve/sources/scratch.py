"""Intermediate tables kept in shared cluster storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rolesieve.sources.storage import HadoopPath, read_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session can do without one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that lasts for the lifetime of the application."""
    path = f"{shared_folder(spark).rstrip('/')}/rolesieve-{uuid.uuid4().hex}"
    HadoopPath(spark, path).create_temporary_folder()
    return path


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty folder in shared storage and delete it when the block exits."""
    parent = shared_folder(spark)
    with HadoopPath(spark, parent).new_subfolder() as name:
        yield f"{parent.rstrip('/')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read repeatedly.

    The result is stored as Parquet, which enables column pruning and accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]
