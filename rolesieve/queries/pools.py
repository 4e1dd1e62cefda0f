"""Queries on the keyword scores and the candidate pools."""

from pyspark.sql import DataFrame, SparkSession

from rolesieve.jobs.curation import write_archive_pools, write_master, write_pools
from rolesieve.plans import pool_reports, scoring
from rolesieve.plans.master import prefilter_raw_tables
from rolesieve.plans.scoring import (
    COUNT_COLUMNS,
    POOL_COLUMNS,
    SCORE_COLUMNS,
    EXCLUSION_LEXICON,
    PoolRules,
)
from rolesieve.queries.labels import load_cleaned_labels
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import RawTables, Tables


def _load_archive_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[RawTables, PoolRules]:
    tables = Tables(spark, data_dir)
    return tables.raw, PoolRules(tables.lexicons)


def build_candidate_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three candidate pools and return their members with both scores."""
    version = write_archive_pools(
        *_load_archive_and_rules(spark, data_dir), Output.temporary(spark)
    )
    return version.parquet("pools").select("pool", "job_id", *SCORE_COLUMNS)


def export_pools_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table and the pools derived from it as CSV, then read the pools back."""
    raw, rules = _load_archive_and_rules(spark, data_dir)
    master_df = write_master(raw, Output.temporary(spark), "csv").read("master")
    scored_df = scoring.score_master(master_df, rules)
    version = write_pools(scored_df, rules, Output.temporary(spark), "csv")
    return version.read("pools").select("pool", *POOL_COLUMNS)


def score_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword hit counts, exclusion flag, scores and deepest pool of each master row."""
    scored_df = scoring.score_archive(*_load_archive_and_rules(spark, data_dir))
    return scored_df.select(
        "job_id", *COUNT_COLUMNS, EXCLUSION_LEXICON, *SCORE_COLUMNS, "deepest_pool"
    )


def pool_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master rows that qualify for each pool and those excluded by title."""
    raw, rules = _load_archive_and_rules(spark, data_dir)
    return scoring.score_archive_collapsed(raw, rules).agg(
        *pool_reports.funnel_counts(rules)
    )


def core_pool_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent titles and industry lists in the core pool."""
    scored_df = scoring.score_archive_collapsed(
        *_load_archive_and_rules(spark, data_dir), "company_industry_names"
    )
    return pool_reports.core_top_values(scored_df)


def lexicon_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each scoring term, including terms with no matches."""
    raw, rules = _load_archive_and_rules(spark, data_dir)
    return pool_reports.compute_term_coverage(
        scoring.score_archive_collapsed(raw, rules), rules
    )


def pool_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool sizes for every pair of thresholds from 1 to 10."""
    return pool_reports.sweep_thresholds(
        scoring.score_archive_collapsed(*_load_archive_and_rules(spark, data_dir))
    )


def pool_method_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the scored pools and the domain filter across all postings."""
    return pool_reports.compute_method_overlap(
        *_load_archive_and_rules(spark, data_dir)
    )


def pool_label_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each pool against the cleaned labels."""
    tables = Tables(spark, data_dir)
    labelled_tables = prefilter_raw_tables(tables.raw, tables["reviewed_labels"])
    depths_df = scoring.compute_posting_depths(
        labelled_tables, PoolRules(tables.lexicons)
    )
    return pool_reports.compute_label_yield(depths_df, load_cleaned_labels(tables))


def employer_pool_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's postings, share of each pool and core skills."""
    return pool_reports.build_employer_profiles(
        *_load_archive_and_rules(spark, data_dir)
    )
