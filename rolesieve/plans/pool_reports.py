"""Diagnostic reports on the keyword pools, for tuning lexicons and thresholds.

Reports that count master rows expect the output of ``scoring.score_archive_collapsed``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, literal, string_array
from rolesieve.functions.numbers import percent, sum_if
from rolesieve.functions.text import strip
from rolesieve.operators.counts import (
    count_rows,
    percent_within,
    top_values,
    fill_missing_counts,
)
from rolesieve.operators.frames import create_literal_df, filter_without_pushdown
from rolesieve.operators.joins import rollup_values
from rolesieve.plans import scoring
from rolesieve.plans.domain import LIFE_SCIENCE, DomainFilter
from rolesieve.plans.master import COPY_COUNT_COLUMN, join_skill_names
from rolesieve.plans.scoring import POOLS, EXCLUSION_LEXICON, PoolRules, in_pool
from rolesieve.rubric import LABELS
from rolesieve.sources.scratch import materialize
from rolesieve.sources.tables import RawTables

# Number of most frequent values to report per column for the core pool.
CORE_TOP_VALUES = {"title": 80, "job_industry_names": 60, "company_industry_names": 60}
SWEEP_THRESHOLDS = range(1, 11)


def funnel_counts(
    rules: PoolRules, weight: ColumnOrName = COPY_COUNT_COLUMN
) -> list[Column]:
    """Return aggregates for total rows, rows dropped only by exclusion terms, and pool sizes."""
    is_excluded = F.col(EXCLUSION_LEXICON) & (
        F.col("biotech_score") >= rules.biotech_min
    )
    n_total = sum_if(F.lit(True), weight)
    n_excluded = sum_if(is_excluded, weight)
    return [
        n_total.alias("n_total"),
        n_excluded.alias("n_vetoed"),
        *_pool_sizes(weight),
    ]


def core_top_values(scored_df: DataFrame) -> DataFrame:
    """Return the core pool's most frequent titles and industry lists, to spot false positives."""
    return top_values(
        filter_without_pushdown(scored_df, in_pool("core")),
        CORE_TOP_VALUES,
        COPY_COUNT_COLUMN,
    )


def compute_term_coverage(scored_df: DataFrame, rules: PoolRules) -> DataFrame:
    """Count rows matching each term: overall, as its lexicon's only match, and in the core pool."""
    lexicon_hits = [
        F.struct(F.lit(name).alias("lexicon"), rules.hits(name).alias("hits"))
        for name in scoring.LEXICON_VIEWS
    ]
    counts_df = (
        scored_df.select(
            COPY_COUNT_COLUMN,
            in_pool("core").alias("is_core"),
            F.inline(F.array(*lexicon_hits)),
        )
        .select("*", F.explode("hits").alias("term"))
        .groupBy("lexicon", "term")
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("n_rows"),
            sum_if(F.size("hits") == 1, COPY_COUNT_COLUMN).alias("n_sole"),
            sum_if(F.col("is_core"), COPY_COUNT_COLUMN).alias("n_core"),
        )
    )
    term_rows = [
        (name, term)
        for name in scoring.LEXICON_VIEWS
        for term in rules.lexicons.terms(name)
    ]
    terms_df = create_literal_df(
        scored_df.sparkSession, term_rows, "lexicon string, term string"
    )
    return terms_df.join(counts_df, ["lexicon", "term"], "left").fillna(0)


def sweep_thresholds(
    scored_df: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute pool sizes for every combination of the two score thresholds.

    Thresholds are evaluated against a score histogram, so the archive is scored only once.
    """
    evidence = scoring.has_core_evidence().alias("evidence")
    histogram_df = count_rows(
        scored_df,
        *scoring.SCORE_COLUMNS,
        EXCLUSION_LEXICON,
        evidence,
        weight=COPY_COUNT_COLUMN,
    )
    # Add a zero-count bin so every threshold pair appears even when there are no postings.
    schema = histogram_df.schema.toDDL()
    empty_bin_df = create_literal_df(
        scored_df.sparkSession, [(0, 0, True, False, 0)], schema
    )
    threshold_array = literal(list(thresholds), "array<int>")
    depth = scoring.pool_depth(
        F.col("biotech_min"), F.col("computational_min"), F.col("evidence")
    )
    return (
        histogram_df.union(empty_bin_df)
        .withColumn("biotech_min", F.explode(threshold_array))
        .withColumn("computational_min", F.explode(threshold_array))
        .withColumn("pool_depth", depth)
        .groupBy("biotech_min", "computational_min")
        .agg(*_pool_sizes("n"))
    )


def compute_method_overlap(
    raw: RawTables, rules: PoolRules, domain: DomainFilter = LIFE_SCIENCE
) -> DataFrame:
    """Count postings by deepest pool and domain filter match reason."""
    flagged_tables = replace(raw, postings=domain.flag_keyword(raw.postings))
    depths_df = scoring.compute_posting_depths(flagged_tables, rules, "by_keyword")
    postings = domain.flag_industry(depths_df, raw.job_industries)
    by_industry = F.col("by_industry")
    by_keyword = F.col("by_keyword")
    conditions = {
        "both": by_industry & by_keyword,
        "industry": by_industry,
        "keyword": by_keyword,
        "neither": F.lit(True),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    counts_df = count_rows(
        postings,
        scoring.pool_name().alias("deepest_pool"),
        reason.alias("filter_reason"),
    )
    filled_df = fill_missing_counts(
        counts_df, deepest_pool=scoring.POOLS_BY_DEPTH, filter_reason=list(conditions)
    )
    return filled_df.withColumn("percent_of_pool", percent_within("deepest_pool"))


def compute_label_yield(depths_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Compute each pool's precision and recall for every label, as percentages."""
    pools = ("all", *POOLS)
    labelled_df = depths_df.join(
        cleaned_df.select("job_id", strip("clean_label").alias("label")), "job_id"
    )
    pool_col = F.explode(F.slice(string_array(pools), 1, F.col("pool_depth") + 1))
    counts_df = count_rows(labelled_df.withColumn("pool", pool_col), "pool", "label")
    label_total = F.max("n").over(Window.partitionBy("label"))
    return fill_missing_counts(counts_df, pool=pools, label=LABELS).withColumns(
        {
            "percent_of_pool": percent_within("pool"),
            "percent_of_label": percent("n", label_total),
        }
    )


def build_employer_profiles(raw: RawTables, rules: PoolRules) -> DataFrame:
    """Summarize each employer's most frequent name, posting counts, pool counts and core skills.

    Every metric uses map-side partial aggregation, so large employers need no skew handling.
    """
    depths_df = scoring.compute_posting_depths(
        raw, rules, "company_id", "company_name", "title"
    )
    postings = materialize(depths_df.filter(F.isnotnull("company_id")))
    counts_df = postings.groupBy("company_id").agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("title").alias("n_titles"),
        *_pool_sizes(F.lit(1)),
    )
    name_counts_df = count_rows(
        postings.dropna(subset="company_name"), "company_id", "company_name"
    )
    top_name = F.min_by("company_name", F.struct(-F.col("n"), "company_name")).alias(
        "company_name"
    )
    core_df = postings.filter(in_pool("core")).join(
        join_skill_names(raw).distinct(), "job_id"
    )
    skills_df = rollup_values(
        "company_id", {"core_skill_names": (core_df, "skill_name")}
    )
    return (
        counts_df.join(
            name_counts_df.groupBy("company_id").agg(top_name), "company_id", "left"
        )
        .join(skills_df, "company_id", "left")
        .fillna({"core_skill_names": ""})
        .select(
            "company_id", "company_name", *counts_df.columns[1:], "core_skill_names"
        )
    )


def _pool_sizes(weight: ColumnOrName) -> list[Column]:
    return [sum_if(in_pool(pool), weight).alias(f"n_{pool}") for pool in POOLS]
