"""Queries that correct the reviewed labels and build the study's reports."""

from pyspark.sql import DataFrame, SparkSession

from rolesieve.functions.text import strip
from rolesieve.jobs import labels as jobs
from rolesieve.models.metrics import class_report
from rolesieve.operators.counts import top_values
from rolesieve.operators.frames import create_literal_df
from rolesieve.operators.joins import join_lookup
from rolesieve.plans import corrections, label_reports
from rolesieve.plans.corrections import CLEAN_COLUMNS, DOWNGRADE_RULES, EVIDENCE_FLAG
from rolesieve.plans.label_reports import CHART_REPORTS, SUMMARY_REPORTS
from rolesieve.rubric import LABELS
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import Tables

TOP_CLEAN_ROLES = 30


def load_cleaned_labels(tables: Tables) -> DataFrame:
    """Load the reviewed labels and apply the lexicon-based corrections."""
    return corrections.clean_labels(tables["reviewed_labels"], tables.lexicons)


def clean_reviewed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned label table and return each row's rule flags and cleaned values."""
    tables = Tables(spark, data_dir)
    output = Output.temporary(spark)
    version = jobs.write_cleaned_labels(
        tables["reviewed_labels"], tables.lexicons, output
    )
    flags = [EVIDENCE_FLAG, *(rule.flag for rule in DOWNGRADE_RULES)]
    return version.csv("cleaned").select("job_id", *flags, *CLEAN_COLUMNS).fillna("")


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts before and after correction, and match counts per rule."""
    return corrections.audit_corrections(load_cleaned_labels(Tables(spark, data_dir)))


def top_clean_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent roles after correction, without normalizing their spelling."""
    cleaned = load_cleaned_labels(Tables(spark, data_dir))
    return top_values(cleaned, {label_reports.ROLE: TOP_CLEAN_ROLES}).drop("field")


def analyze_final_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and the Core subset, and return the ten distributions."""
    tables = Tables(spark, data_dir)
    job_industries = join_lookup(
        tables["job_industries"], tables["industries"], "industry_id"
    )
    reports = jobs.write_reports(
        load_cleaned_labels(tables), Output.temporary(spark), job_industries
    )
    return jobs.read_distributions(reports)


def label_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate label by confidence, label by intensity and Core role by intensity, with totals."""
    rows = label_reports.normalize_labels(load_cleaned_labels(Tables(spark, data_dir)))
    return label_reports.compute_label_crosstabs(rows)


def label_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data series for the four result bar charts."""
    cleaned = load_cleaned_labels(Tables(spark, data_dir))
    reports = jobs.write_distributions(cleaned, Output.temporary(spark), CHART_REPORTS)
    return jobs.read_chart_series(
        jobs.write_chart_series(reports, Output.temporary(spark))
    )


def write_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text summary of the labelling run and return its lines."""
    cleaned = load_cleaned_labels(Tables(spark, data_dir))
    reports = jobs.write_distributions(
        cleaned, Output.temporary(spark), SUMMARY_REPORTS
    )
    lines = jobs.write_summary(reports, Output.temporary(spark)).report["lines"]
    return create_literal_df(
        spark, enumerate(lines, start=1), "line_no int, line string"
    )


def derive_integration_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled posting's AI-integration level with its source label and intensity."""
    rows = corrections.with_targets(load_cleaned_labels(Tables(spark, data_dir)))
    return rows.select("job_id", "label", "intensity", "level")


def level_target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each level and its breakdown by label."""
    rows = corrections.with_targets(load_cleaned_labels(Tables(spark, data_dir)))
    return label_reports.compute_level_distribution(rows)


def review_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the earlier review pass using the cleaned labels as ground truth."""
    label_pairs = load_cleaned_labels(Tables(spark, data_dir)).select(
        strip("clean_label").alias("truth"),
        strip("agent_qc_final_label").alias("predicted"),
    )
    report = class_report(label_pairs, LABELS, even_if_empty=True)
    return report.select(
        "row_name", "precision_score", "recall_score", "f1_score", "support"
    )
