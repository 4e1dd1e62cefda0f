"""Queries on the labellers' files archived in the ``batch_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from rolesieve.jobs.label_store import LabelStore
from rolesieve.jobs.labels import write_review_records
from rolesieve.operators.counts import audit_duplicates
from rolesieve.plans import corrections, returned_labels
from rolesieve.plans.deliveries import filter_csv_files
from rolesieve.plans.domain import LIFE_SCIENCE
from rolesieve.plans.returned_labels import ID_FIELDS, VERSION_ORDER, ReturnedBatches
from rolesieve.queries.labels import load_cleaned_labels
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import Tables

RETURNED_FOLDER = "returned"
REVIEW_FOLDER = "review"


def _files(spark: SparkSession, data_dir: str, subfolder: str) -> DataFrame:
    return filter_csv_files(Tables(spark, data_dir)["batch_files"], subfolder)


def _load_returned_batches(spark: SparkSession, data_dir: str) -> ReturnedBatches:
    return ReturnedBatches(_files(spark, data_dir, RETURNED_FOLDER))


def batch_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the returned records for duplicate posting IDs and labeller row IDs."""
    return audit_duplicates(
        _load_returned_batches(spark, data_dir).records(), ID_FIELDS
    )


def merged_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies of labels, confidence values and top roles after merging."""
    return returned_labels.compute_label_frequencies(
        _load_returned_batches(spark, data_dir).merged()
    )


def label_revision_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-to-last label transitions for postings labelled more than once."""
    return returned_labels.count_revision_transitions(
        _load_returned_batches(spark, data_dir).records()
    )


def labeling_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the domain pool with the returned and reviewed labels."""
    tables = Tables(spark, data_dir)
    flagged = LIFE_SCIENCE.flag(tables["postings"], tables["job_industries"])
    records = _load_returned_batches(spark, data_dir).records()
    return returned_labels.audit_completeness(
        flagged, records, tables["reviewed_labels"]
    )


def label_confidence_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of labels confirmed by review, grouped by reported confidence."""
    merged = _load_returned_batches(spark, data_dir).merged()
    cleaned = load_cleaned_labels(Tables(spark, data_dir))
    return returned_labels.compute_confidence_reliability(merged, cleaned)


def upsert_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the returned files into a new label store week by week and return its labels."""
    store = LabelStore(Output.temporary(spark))
    store.load_by_week(_files(spark, data_dir, RETURNED_FOLDER))
    return store.labels().select(
        "job_id",
        "ai_manual_label",
        "ai_role",
        "ai_confidence",
        *VERSION_ORDER,
        "n_versions",
        "first_seen_on",
        "last_seen_on",
    )


def resolve_review_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the spot-check records from all tools in a common schema."""
    files = _files(spark, data_dir, REVIEW_FOLDER)
    return write_review_records(files, Output.temporary(spark)).parquet("records")


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved columns or the rejection reason for each spot-check file."""
    files = _files(spark, data_dir, REVIEW_FOLDER)
    return corrections.audit_review_files(corrections.parse_review_files(files))
