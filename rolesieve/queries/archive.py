"""Queries on the raw archive and its master table."""

from pyspark.sql import DataFrame, SparkSession

from rolesieve.jobs import curation
from rolesieve.plans import master
from rolesieve.plans.scoring import PoolRules
from rolesieve.sources.outputs import Output
from rolesieve.sources.scratch import create_scratch_folder
from rolesieve.sources.tables import Tables, read_raw_archive


def build_posting_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table and return the columns it adds to each posting."""
    version = curation.write_master(
        read_raw_archive(spark, data_dir), Output.temporary(spark)
    )
    return version.parquet("master").select(
        "job_id", "company_id", *master.ADDED_COLUMNS
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape of each raw table and the null and blank values in each column."""
    return master.profile_raw_tables(read_raw_archive(spark, data_dir))


def master_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with zero, one or multiple matches in each master table join."""
    return master.audit_master_joins(Tables(spark, data_dir).raw)


def employer_skill_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate employers and requested skills, including zero counts and marginal totals."""
    return master.compute_skill_demand(Tables(spark, data_dir).raw)


def postings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the postings to CSV and read them back."""
    postings = Tables(spark, data_dir)["postings"]
    exported = curation.export_postings(postings, Output.temporary(spark))
    return curation.read_exported_postings(exported).select(
        "job_id",
        "company_id",
        "company_name",
        "title",
        "description",
        "skills_desc",
        "location",
        "normalized_salary",
        "remote_allowed",
        "listed_time",
    )


def run_raw_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full curation pipeline and return each stage's output size."""
    rules = PoolRules(Tables(spark, data_dir).lexicons)
    return curation.run_curation(spark, data_dir, create_scratch_folder(spark), rules)
