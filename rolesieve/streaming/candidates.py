"""Streaming job that scores newly scraped postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rolesieve.operators.frames import (
    filter_without_pushdown,
    repeat_rows,
    select_existing,
)
from rolesieve.operators.joins import build_key_prefilter
from rolesieve.plans import scoring
from rolesieve.plans.master import (
    COPY_COUNT_COLUMN,
    EmployerSkew,
    find_profile_hot_keys,
    find_posting_hot_keys,
)
from rolesieve.plans.scoring import POOL_COLUMNS, POOLS, PoolRules
from rolesieve.session import map_concurrently
from rolesieve.sources.loads import COMPLETE, LOAD_COLUMN, IncrementalTable
from rolesieve.sources.outputs import Output
from rolesieve.sources.scratch import materialize
from rolesieve.sources.tables import RawTables
from rolesieve.streaming.io import start


class CandidateStream:
    """Enriches and scores a stream of postings against static context tables.

    The context is aggregated, matched against keywords and materialized in key order once. Each
    micro-batch then scans only its own key range and shuffles only the rows for its postings.
    """

    def __init__(
        self, spark: SparkSession, context: RawTables, rules: PoolRules, output_dir: str
    ):
        self._rules = rules
        self._output = Output(spark, output_dir)
        self._crowded = find_profile_hot_keys(context)
        jobs, companies = scoring.build_context_with_terms(
            context, rules, self._crowded
        )
        sorted_dfs = jobs.sortWithinPartitions(
            "job_id"
        ), companies.sortWithinPartitions("company_id")
        self._by_job, self._by_company = map_concurrently(
            spark, materialize, sorted_dfs
        )

    def start(self, postings: DataFrame, keep_running: bool = False) -> StreamingQuery:
        """Start appending postings that qualify for at least the broad pool to ``candidates``."""
        writer = postings.writeStream.foreachBatch(self._append_once)
        return start(writer, self._output.path, "candidates", keep_running)

    def _append_once(self, postings: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch as one partition, skipping a replay of the last committed batch."""
        if (latest := self._output.latest()) and latest.report["batch_id"] == batch_id:
            return
        previous_loads = [latest.number] if latest else []
        try:
            with self._output.publish() as version:
                candidates = self._candidates(postings.persist())
                IncrementalTable(self._output, "candidates", previous_loads).append(
                    version, candidates
                )
                version.report["batch_id"] = batch_id
        finally:
            postings.unpersist()

    def _candidates(self, postings: DataFrame) -> DataFrame:
        job_context = build_key_prefilter(postings, "job_id")(self._by_job)
        company_context = build_key_prefilter(postings, "company_id")(self._by_company)
        skew = EmployerSkew(find_posting_hot_keys(postings), self._crowded)
        scored = scoring.score_in_context(
            postings, job_context, company_context, self._rules, skew
        )
        candidates = repeat_rows(
            filter_without_pushdown(scored, scoring.in_pool("broad")), COPY_COUNT_COLUMN
        )
        return select_existing(
            candidates, [*POOL_COLUMNS, "company_id", "deepest_pool"]
        )


def read_candidates(spark: SparkSession, output_dir: str, pool: str) -> DataFrame:
    """Read the candidates published so far in ``pool`` or any stricter pool."""
    candidates = (
        IncrementalTable(Output(spark, output_dir), "candidates")
        .read()
        .drop(LOAD_COLUMN)
    )
    return candidates.filter(F.col("deepest_pool").isin(*POOLS[POOLS.index(pool) :]))


def compact_candidates(spark: SparkSession, output_dir: str) -> None:
    """Compact the candidates of all micro-batches into one partition. Stop the stream first."""
    output = Output(spark, output_dir)
    if latest := output.latest():
        with output.publish() as load:
            IncrementalTable(output, "candidates").append(
                load, read_candidates(spark, output_dir, "broad")
            )
            load.report.update(latest.report | {COMPLETE: True})
