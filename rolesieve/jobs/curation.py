"""Curation jobs that turn the raw archive into batches for labelling."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rolesieve.jobs.runs import restartable_run
from rolesieve.operators.counts import top_values, fill_missing_counts
from rolesieve.operators.frames import union_by_name
from rolesieve.plans.batching import BATCH_SIZE, assign_batches, batch_files
from rolesieve.plans.deliveries import summarize_file_sizes, build_file_inventory
from rolesieve.plans.domain import build_classified_pool
from rolesieve.plans.master import build_master_table
from rolesieve.plans.pool_reports import CORE_TOP_VALUES, funnel_counts
from rolesieve.plans.scoring import (
    POOLS,
    Candidates,
    PoolRules,
    in_pool,
    explode_pool_members,
    score_archive,
    score_master,
    prune_posting_columns,
)
from rolesieve.session import run_concurrently
from rolesieve.sources.csv_tables import conform_to_schema
from rolesieve.sources.folders import Folder
from rolesieve.sources.outputs import Output, OutputVersion
from rolesieve.sources.tables import RawTables, read_raw_archive


def write_inventory(delivery: Folder, output: Output) -> OutputVersion:
    """Publish a delivery's ``files`` and ``census`` tables, and report the unreadable CSV count."""
    inventory = build_file_inventory(delivery)
    file_sizes = summarize_file_sizes(delivery)
    with output.publish() as version:
        version.write_csv("census", file_sizes.orderBy("folder", "extension"))
        files = version.write_csv("files", inventory)
        n_files, n_unreadable = files.agg(
            F.count("*"), F.count_if(~F.col("readable"))
        ).first()
        version.report.update(n_files=n_files, n_unreadable=n_unreadable)
    return version


def write_master(
    raw: RawTables, output: Output, file_format: str = "parquet"
) -> OutputVersion:
    """Publish the ``master`` table as Parquet or CSV, and report its row count and columns."""
    row_count = Observation()
    with output.publish() as version:
        observed_df = build_master_table(raw).observe(
            row_count, F.count("*").alias("n_rows")
        )
        master = version.write("master", observed_df, file_format)
        version.report.update(row_count.get, columns=master.columns)
    return version


def write_pools(
    scored: DataFrame, rules: PoolRules, output: Output, file_format: str = "parquet"
) -> OutputVersion:
    """Publish ``pools`` (partitioned by pool) and ``core_top_values``, and report funnel counts.

    The scored master table is scanned once and its rows are written without a shuffle.
    """
    funnel = Observation()
    with output.publish() as version:
        _write_pool_members(
            version, _observe_funnel(scored, rules, funnel), file_format
        )
        _write_top_values(version, read_pool(version, "core"))
        version.report.update(funnel.get)
    return version


def write_archive_pools(
    raw: RawTables, rules: PoolRules, output: Output, file_format: str = "parquet"
) -> OutputVersion:
    """Publish the ``write_pools`` outputs from the raw tables, without building a master table.

    Text columns are excluded from the scoring joins and joined back only for the candidates.
    """
    funnel = Observation()
    scored = prune_posting_columns(score_archive(raw, rules), raw.postings)
    candidates = Candidates.among(_observe_funnel(scored, rules, funnel))
    with output.publish() as version:
        run_concurrently(
            output.spark,
            lambda: _write_pool_members(
                version, candidates.with_texts(raw.postings), file_format
            ),
            lambda: _write_top_values(version, candidates.rows.filter(in_pool("core"))),
        )
        version.report.update(funnel.get)
    return version


def _observe_funnel(
    scored: DataFrame, rules: PoolRules, funnel: Observation
) -> DataFrame:
    return scored.observe(funnel, *funnel_counts(rules, weight=F.lit(1)))


def _write_pool_members(
    version: OutputVersion, scored: DataFrame, file_format: str
) -> None:
    version.write(
        "pools", explode_pool_members(scored), file_format, partition_by=["pool"]
    )


def _write_top_values(version: OutputVersion, core: DataFrame) -> None:
    if limits := {
        name: n for name, n in CORE_TOP_VALUES.items() if name in core.columns
    }:
        top_values_df = (
            top_values(core, limits).coalesce(1).sortWithinPartitions("field", "place")
        )
        version.write_csv("core_top_values", top_values_df)


def read_pool(version: OutputVersion, pool: str) -> DataFrame:
    """Read one published pool, using partition pruning to skip the others."""
    return version.read("pools").filter(F.col("pool") == pool).drop("pool")


def write_classified_pool(pool: DataFrame, output: Output) -> OutputVersion:
    """Publish the ``classified`` table and report its row count."""
    row_count = Observation()
    with output.publish() as version:
        version.write_parquet(
            "classified", pool.observe(row_count, F.count("*").alias("n_rows"))
        )
        version.report.update(row_count.get)
    return version


def write_batches(
    pool: DataFrame,
    output: Output,
    size: int = BATCH_SIZE,
    archive: DataFrame | None = None,
) -> OutputVersion:
    """Split a materialized pool into batches and publish one CSV file each under ``batches``.

    If the postings ``archive`` is provided, the pool only needs to contain posting ids.
    """
    batched_df = assign_batches(pool, size, archive=archive)
    with output.publish() as version:
        folder = Folder(output.spark, version.path_of("batches"))
        version.report["n_batches"] = folder.write(batch_files(batched_df))
        version.schemas["batches"] = batched_df.schema
    return version


def to_scraper_format(postings: DataFrame) -> DataFrame:
    """Format ``company_id`` as a float string to match the scraper's output."""
    float_id = F.concat(F.col("company_id").cast("string"), F.lit(".0"))
    return postings.withColumn("company_id", float_id)


def export_postings(postings: DataFrame, output: Output) -> OutputVersion:
    """Publish the ``postings`` table as CSV in the scraper's format."""
    with output.publish() as version:
        version.write_csv("postings", to_scraper_format(postings), byte_order_mark=True)
    return version


def read_exported_postings(version: OutputVersion) -> DataFrame:
    """Read exported postings with their original types and values; empty strings become null."""
    return conform_to_schema(version.csv("postings"), "company_id bigint")


def run_curation(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    rules: PoolRules,
    batch_size: int = BATCH_SIZE,
    resume: bool = True,
) -> DataFrame:
    """Write the master table, pools, classified pool and batches, and return reconciliation counts.

    Counts are computed from the written outputs. The raw tables are located and validated before
    anything is written. An interrupted run resumes after its last completed stage.
    """
    raw = read_raw_archive(spark, raw_folder)
    with restartable_run(spark, output_folder, resume) as run:
        master = run.stage("master", partial(write_master, raw)).parquet("master")
        scored = score_master(master, rules)
        pools = run.stage("pools", partial(write_pools, scored, rules))
        pool = build_classified_pool(raw.postings, raw.job_industries, rules.lexicons)
        classified = run.stage("classified", partial(write_classified_pool, pool))
        stored_pool = classified.parquet("classified")
        batches = run.stage(
            "batches", partial(write_batches, stored_pool, size=batch_size)
        )
    return _reconcile(
        master, pools.parquet("pools"), stored_pool, batches.csv("batches")
    )


def _reconcile(
    master: DataFrame, pools: DataFrame, classified: DataFrame, batches: DataFrame
) -> DataFrame:
    n_chars = F.length("description").alias("chars")
    batch_rows = batches.withColumnRenamed("description_for_agent", "description")
    stage_rows = union_by_name(
        [
            master.select(F.lit("master").alias("stage"), "job_id", n_chars),
            pools.select(F.col("pool").alias("stage"), "job_id", n_chars),
            classified.select(F.lit("classified").alias("stage"), "job_id", n_chars),
            batch_rows.select(
                F.lit("batches").alias("stage"), "job_id", n_chars, "row_no"
            ),
        ]
    )
    totals = stage_rows.groupBy("stage").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.sum("chars").alias("description_chars"),
        F.count_if(F.col("row_no") == 1).alias("n_batches"),
    )
    stage_counts = fill_missing_counts(
        totals, stage=["master", *POOLS, "classified", "batches"]
    )
    return stage_counts.withColumn(
        "n_batches", F.when(F.col("stage") == "batches", F.col("n_batches"))
    )
