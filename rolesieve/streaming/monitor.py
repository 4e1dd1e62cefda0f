"""Hourly health metrics for the scoring request stream."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolesieve.functions.numbers import clock_hour
from rolesieve.operators.frames import union_by_name
from rolesieve.operators.ordering import deduplicate_keep_last
from rolesieve.plans.requests import check_requests, is_empty, is_valid
from rolesieve.sources.loads import (
    COMPLETE,
    LOAD_COLUMN,
    IncrementalTable,
    get_current_loads,
)
from rolesieve.sources.outputs import Output
from rolesieve.streaming.io import start

BATCHES_BETWEEN_COMPACTIONS = 16


def compute_hourly_metrics(requests: DataFrame) -> DataFrame:
    """Count distinct, duplicate, invalid and empty requests per event-time hour.

    Rows and their duplicates can arrive arbitrarily late, so there is no watermark. The state
    retains every request ID, but no other request fields. Use the RocksDB state store for large
    streams. Processed requests already have a ``status`` column and are not parsed again.
    """
    validated = requests
    if "status" not in requests.columns:
        validated = check_requests(requests).withColumn("is_empty", is_empty())
    flags = validated.select(
        "request_id",
        clock_hour("sent_at").alias("hour_start"),
        (~is_valid()).alias("is_invalid"),
        "is_empty",
    )
    deduplicated = flags.mapInArrow(
        _deduplicate_per_batch, flags.schema
    ).dropDuplicates(["request_id"])
    deliveries = requests.select(
        clock_hour("sent_at").alias("hour_start"), F.lit(1).alias("row")
    )
    return (
        union_by_name([deduplicated, deliveries])
        .groupBy("hour_start")
        .agg(
            F.count("request_id").alias("n_requests"),
            (F.count("row") - F.count("request_id")).alias("n_repeats"),
            F.count_if("is_invalid").alias("n_invalid"),
            F.count_if("is_empty").alias("n_empty"),
        )
    )


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        table = pa.table(batch)
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def start_monitor(
    requests: DataFrame, folder: str, keep_running: bool = False
) -> StreamingQuery:
    """Publish updated hourly metrics after each micro-batch; late rows update their event hour.

    Metrics are upserted by hour, so replaying a micro-batch is idempotent.
    """

    def publish_metrics(updated_metrics: DataFrame, _batch_id: int) -> None:
        output = Output(updated_metrics.sparkSession, folder)
        with output.publish() as load:
            IncrementalTable(output, "hours").append(load, updated_metrics)
        if len(get_current_loads(output)) > BATCHES_BETWEEN_COMPACTIONS:
            with output.publish() as load:
                IncrementalTable(output, "hours").append(
                    load, read_hourly_metrics(output.spark, folder)
                )
                load.report[COMPLETE] = True

    writer = (
        compute_hourly_metrics(requests)
        .writeStream.outputMode("update")
        .foreachBatch(publish_metrics)
    )
    return start(writer, folder, "hours", keep_running)


def read_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest metrics for each hour."""
    published = IncrementalTable(Output(spark, folder), "hours").read()
    return deduplicate_keep_last(published, "hour_start", [LOAD_COLUMN]).drop(
        LOAD_COLUMN
    )
