"""Streaming inference for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolesieve.models.cascade import PREDICTION_COLUMNS, PREDICTION_SCHEMA, Cascade
from rolesieve.plans.requests import REQUEST_FIELDS, check_requests, is_empty, is_valid
from rolesieve.sources.storage import literal_path, read_parquet
from rolesieve.streaming.io import start_append_stream

_TABLE = "requests"
_SCHEMA = (
    "request_id bigint, sent_at timestamp_ntz, status string, is_empty boolean, body string, "
    f"{PREDICTION_SCHEMA}, outcome string"
)


def start_prediction_stream(
    requests: DataFrame, cascade: Cascade, output_dir: str, keep_running: bool = False
) -> StreamingQuery:
    """Append predictions for valid requests to ``answers`` and invalid requests to ``quarantine``.

    Both are partitions of the same sink, so each body is parsed once and both outputs are
    committed together. The query is stateless and scores each request independently: duplicate
    deliveries produce duplicate predictions, and late requests are never dropped.
    """
    cascade.require_exactly(REQUEST_FIELDS)
    processed = cascade.answer(check_requests(requests)).select(
        "request_id",
        "sent_at",
        "status",
        is_empty().alias("is_empty"),
        F.when(~is_valid(), F.col("body")).alias("body"),
        *(F.when(is_valid(), F.col(name)).alias(name) for name in PREDICTION_COLUMNS),
        F.when(is_valid(), "answers").otherwise("quarantine").alias("outcome"),
    )
    return start_append_stream(processed, output_dir, _TABLE, keep_running, "outcome")


def read_processed_request_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Stream scored and quarantined requests with the columns that the monitor needs."""
    stream = spark.readStream.schema(_SCHEMA).parquet(
        literal_path(f"{output_dir}/{_TABLE}")
    )
    return stream.select("request_id", "sent_at", "status", "is_empty")


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far."""
    return _read(spark, output_dir, "answers").select(
        "request_id", "sent_at", *PREDICTION_COLUMNS
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the requests quarantined so far."""
    return _read(spark, output_dir, "quarantine").select(
        "request_id", "sent_at", "body", "status"
    )


def _read(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    processed = read_parquet(spark, f"{output_dir}/{_TABLE}", schema=_SCHEMA)
    return processed.filter(F.col("outcome") == outcome)
