"""Streaming sources, sinks and query startup helpers.

Each query stores its checkpoint in its output directory. When restarted with the same directories,
it resumes from the checkpoint without losing or duplicating data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rolesieve.sources.storage import literal_path
from rolesieve.sources.tables import SCHEMAS

# Approximate input size per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 1 << 30


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    file_format: str = "parquet",
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", batch_bytes).load(
        literal_path(input_dir)
    )


def start(
    writer: DataStreamWriter, output_dir: str, name: str, keep_running: bool
) -> StreamingQuery:
    """Start a checkpointed query. Unless ``keep_running`` is set, it stops once caught up."""
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
    return (writer if keep_running else writer.trigger(availableNow=True)).start()


def start_append_stream(
    df: DataFrame, output_dir: str, name: str, keep_running: bool, *partition_by: str
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
    return start(writer.partitionBy(*partition_by), output_dir, name, keep_running)
