"""Score postings by keyword and assign them to three nested candidate pools."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, string_array
from rolesieve.functions.keywords import among, find_matching_terms
from rolesieve.functions.numbers import weighted_sum
from rolesieve.functions.text import join_fields
from rolesieve.operators.counts import count_rows
from rolesieve.operators.frames import (
    ensure_columns,
    filter_without_pushdown,
    repeat_rows,
    select_existing,
)
from rolesieve.operators.sieve import prefiltered_join
from rolesieve.plans import master
from rolesieve.plans.master import COPY_COUNT_COLUMN, EmployerSkew
from rolesieve.session import run_concurrently
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.scratch import materialize_with_metric
from rolesieve.sources.tables import RawTables

# Each pool is a subset of the previous one. pool_depth is the number of pools a row belongs to.
POOLS = ("broad", "computational", "core")
POOLS_BY_DEPTH = ("none", *POOLS)

# Searchable text views and the master columns concatenated to build each one.
VIEWS = {
    "title": ("title",),
    "job": (*master.POSTING_TEXTS, "job_skill_names"),
    "industry": ("job_industry_names",),
    "company": ("company_description", *master.COMPANY_LISTS),
}
# Views with enough text or terms to benefit from Arrow-based matching.
COSTLY_VIEWS = ("title", "job", "company")

# The view each lexicon is matched against. All but the exclusion lexicon get a match count.
EXCLUSION_LEXICON = "exclude_title"
LEXICON_VIEWS = {
    "strong_bio_industry": "industry",
    "weak_bio_industry": "industry",
    "bio_job": "job",
    "computational_job": "job",
    "strong_title": "title",
    "company_bio": "company",
    "company_computational": "company",
    EXCLUSION_LEXICON: "title",
}

# Per-term lexicon weights for the two scores, and the minimum score to qualify for a pool.
BIOTECH_WEIGHTS = {
    "strong_bio_industry": 3,
    "weak_bio_industry": 1,
    "bio_job": 2,
    "company_bio": 1,
}
COMPUTATIONAL_WEIGHTS = {
    "strong_title": 3,
    "computational_job": 2,
    "company_computational": 1,
}
MIN_SCORE = 3

COUNT_COLUMNS = tuple(
    f"{name}_count" for name in LEXICON_VIEWS if name != EXCLUSION_LEXICON
)
SCORE_COLUMNS = ("biotech_score", "computational_score")

# Output columns of a candidate pool.
POOL_COLUMNS = (
    "job_id",
    "company_name",
    "title",
    "description",
    "location",
    "formatted_experience_level",
    "normalized_salary",
    "original_listed_time",
    "listed_time",
    "job_posting_url",
    *master.JOB_LISTS,
    *VIEWS["company"],
    *SCORE_COLUMNS,
    *COUNT_COLUMNS,
    EXCLUSION_LEXICON,
)


@dataclass(frozen=True)
class PoolRules:
    """Lexicons, weights and thresholds that determine a posting's pool membership."""

    lexicons: Lexicons
    biotech_weights: Mapping[str, int] = field(default_factory=BIOTECH_WEIGHTS.copy)
    computational_weights: Mapping[str, int] = field(
        default_factory=COMPUTATIONAL_WEIGHTS.copy
    )
    biotech_min: int = MIN_SCORE
    computational_min: int = MIN_SCORE

    def terms_of(self, view: str) -> tuple[str, ...]:
        """Return the terms of all lexicons that apply to a view."""
        return self.lexicons.terms(
            *(
                name
                for name, lexicon_view in LEXICON_VIEWS.items()
                if lexicon_view == view
            )
        )

    def hits(self, lexicon: str) -> Column:
        """Return the lexicon's terms that matched in the corresponding view of a scored row."""
        return among(f"{LEXICON_VIEWS[lexicon]}_terms", self.lexicons.terms(lexicon))


def has_core_evidence() -> Column:
    """Check whether the job itself, not just its employer, indicates computational life science."""
    in_job_text = (F.col("bio_job_count") > 0) & (F.col("computational_job_count") > 0)
    return (F.col("strong_title_count") > 0) | in_job_text


def pool_depth(
    biotech_min: Column | int, computational_min: Column | int, core_evidence: Column
) -> Column:
    """Return the number of pools (0 to 3) a scored row qualifies for under the given thresholds."""
    return (
        F.when(F.col(EXCLUSION_LEXICON) | (F.col("biotech_score") < biotech_min), 0)
        .when(F.col("computational_score") < computational_min, 1)
        .when(core_evidence, 3)
        .otherwise(2)
    )


def in_pool(pool: str) -> Column:
    """Check whether a row belongs to the pool, based on its ``pool_depth``."""
    return F.col("pool_depth") >= POOLS_BY_DEPTH.index(pool)


def pool_name(depth: ColumnOrName = "pool_depth") -> Column:
    """Return the name of a row's deepest pool, or ``none``."""
    return F.get(string_array(POOLS_BY_DEPTH), depth)


def score_master(table: DataFrame, rules: PoolRules) -> DataFrame:
    """Add match counts, the exclusion flag, scores and the deepest pool to a stored master table."""
    searchable = ensure_columns(table, master.SEARCHABLE_FIELDS)
    return _with_scores(_with_terms(searchable, rules, *VIEWS), rules)


def score_archive(raw: RawTables, rules: PoolRules) -> DataFrame:
    """Compute the same rows as ``score_master`` directly from the raw tables.

    Only the company join depends on the hot employer keys, so the rest of the query is planned
    concurrently with hot key detection.
    """

    def prepare_company_context() -> tuple[DataFrame, DataFrame | None]:
        profile_hot_keys = master.find_profile_hot_keys(raw)
        return (
            _company_context_with_terms(raw, rules, profile_hot_keys),
            profile_hot_keys,
        )

    posting_hot_keys, (company_context, profile_hot_keys), with_job_context = (
        run_concurrently(
            raw.postings.sparkSession,
            lambda: master.find_posting_hot_keys(raw.postings),
            prepare_company_context,
            lambda: _with_job_terms(
                raw.postings, _job_context_with_terms(raw, rules), rules
            ),
        )
    )
    joined = master.join_companies(
        with_job_context,
        company_context,
        EmployerSkew(posting_hot_keys, profile_hot_keys),
    )
    return repeat_rows(_with_scores(joined, rules), COPY_COUNT_COLUMN)


def score_archive_collapsed(
    raw: RawTables, rules: PoolRules, *company_columns: str
) -> DataFrame:
    """Score like ``score_archive``, but collapse each posting's equivalent rows for counting.

    ``COPY_COUNT_COLUMN`` holds the number of rows collapsed into each result row. The company
    context is pruned to its matched terms and ``company_columns``.
    """
    posting_hot_keys, profile_hot_keys = EmployerSkew.of(raw)
    job_context, company_context = build_context_with_terms(
        raw, rules, profile_hot_keys
    )
    counts = count_rows(
        company_context,
        "company_id",
        "company_terms",
        *company_columns,
        weight=COPY_COUNT_COLUMN,
    )
    collapsed = counts.withColumnRenamed("n", COPY_COUNT_COLUMN)
    return score_in_context(
        raw.postings, job_context, collapsed, rules, EmployerSkew(posting_hot_keys)
    )


def build_context_with_terms(
    raw: RawTables, rules: PoolRules, profile_hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Build job and company context, matching company terms per employer instead of per posting."""
    return _job_context_with_terms(raw, rules), _company_context_with_terms(
        raw, rules, profile_hot_keys
    )


def score_in_context(
    postings: DataFrame,
    job_context: DataFrame,
    company_context: DataFrame,
    rules: PoolRules,
    skew: EmployerSkew,
) -> DataFrame:
    """Score postings using ``build_context_with_terms`` output; rows include ``COPY_COUNT_COLUMN``."""
    with_job_context = _with_job_terms(postings, job_context, rules)
    return _with_scores(
        master.join_companies(with_job_context, company_context, skew), rules
    )


def _job_context_with_terms(raw: RawTables, rules: PoolRules) -> DataFrame:
    return _with_terms(master.build_job_context(raw), rules, "industry")


def _company_context_with_terms(
    raw: RawTables, rules: PoolRules, profile_hot_keys: DataFrame | None
) -> DataFrame:
    return _with_terms(
        master.build_company_context(raw, profile_hot_keys), rules, "company"
    )


def _with_job_terms(
    postings: DataFrame, job_context: DataFrame, rules: PoolRules
) -> DataFrame:
    """Join the job context and add the matched terms for the title and job views.

    Posting text is searched before the joins, so descriptions are not shuffled unless the caller
    selects them. The job view appends the skill names, and a term may span that boundary. To match
    such terms, a suffix of the text is kept through the join and searched again with the names.
    """
    job_terms = rules.terms_of("job")
    max_term_length = max(map(len, job_terms), default=0)
    text = join_fields(" ", *master.POSTING_TEXTS)
    # Lowercasing a Greek sigma depends on preceding characters, so lowercase a longer suffix first.
    suffix = F.right(
        F.lower(F.right(text, F.lit(2 * max_term_length))), F.lit(max_term_length)
    )
    searchable = ensure_columns(postings, master.POSTING_TEXTS)
    posting_terms = find_matching_terms(text, job_terms, with_arrow=True)
    with_terms = _with_terms(searchable, rules, "title").withColumns(
        {"job_terms": posting_terms, "_end": suffix}
    )
    boundary_text = join_fields(" ", "_end", "job_skill_names")
    all_terms = F.array_union(
        "job_terms", find_matching_terms(boundary_text, job_terms, with_arrow=True)
    )
    with_job_context = with_terms.join(job_context, "job_id", "left").withColumn(
        "job_terms", all_terms
    )
    return with_job_context.drop("_end")


class Candidates(NamedTuple):
    """Scored rows that belong to a pool, materialized with only their posting's ID and title."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def among(cls, scored: DataFrame) -> "Candidates":
        projected = select_existing(scored, [*POOL_COLUMNS, "pool_depth"])
        return cls(
            *materialize_with_metric(
                filter_without_pushdown(projected, in_pool("broad")), F.count("*")
            )
        )

    def with_texts(self, postings: DataFrame) -> DataFrame:
        """Add the postings' remaining ``POOL_COLUMNS``, which only pass through this one join."""
        posting_details = select_existing(postings, POOL_COLUMNS).drop("title")
        return prefiltered_join(posting_details, self.rows, "job_id", self.n_rows)


def prune_posting_columns(scored: DataFrame, postings: DataFrame) -> DataFrame:
    """Drop posting columns except ID and title, so they are pruned before ``score_archive`` joins."""
    return scored.drop(
        *(name for name in postings.columns if name not in ("job_id", "title"))
    )


def explode_pool_members(scored: DataFrame) -> DataFrame:
    """Explode each scored row into one row per ``pool`` it is in, with available ``POOL_COLUMNS``."""
    pools = F.explode(F.slice(string_array(POOLS), 1, F.col("pool_depth")))
    return select_existing(scored.withColumn("pool", pools), ["pool", *POOL_COLUMNS])


def compute_posting_depths(
    raw: RawTables, rules: PoolRules, *extra_columns: str
) -> DataFrame:
    """Return one row per posting with ``job_id``, ``extra_columns`` and the maximum ``pool_depth``."""
    scored = score_archive_collapsed(raw, rules)
    return scored.groupBy("job_id", *extra_columns).agg(
        F.max("pool_depth").alias("pool_depth")
    )


def _with_terms(df: DataFrame, rules: PoolRules, *views: str) -> DataFrame:
    def match_terms(view: str) -> Column:
        text = join_fields(" ", *VIEWS[view])
        return find_matching_terms(
            text, rules.terms_of(view), with_arrow=view in COSTLY_VIEWS
        )

    return df.withColumns({f"{view}_terms": match_terms(view) for view in views})


def _with_scores(df: DataFrame, rules: PoolRules) -> DataFrame:
    counts = {f"{name}_count": F.size(rules.hits(name)) for name in LEXICON_VIEWS}
    counts[EXCLUSION_LEXICON] = counts.pop(f"{EXCLUSION_LEXICON}_count") > 0
    all_weights = (rules.biotech_weights, rules.computational_weights)
    scores = {
        score: weighted_sum(
            {f"{name}_count": weight for name, weight in weights.items()}
        )
        for score, weights in zip(SCORE_COLUMNS, all_weights, strict=True)
    }
    depth = pool_depth(rules.biotech_min, rules.computational_min, has_core_evidence())
    membership = {"pool_depth": depth, "deepest_pool": pool_name(depth)}
    return df.withColumns(counts).withColumns(scores).withColumns(membership)
