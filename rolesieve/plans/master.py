"""Build the master table: postings enriched with skills, industries and employer details."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.text import or_empty, search_text
from rolesieve.operators.counts import profile_columns, count_rows
from rolesieve.operators.crosstabs import Crosstab, crosstabs
from rolesieve.operators.frames import ensure_columns, repeat_rows, union_by_name
from rolesieve.operators.joins import (
    ROWS_PER_SALT,
    find_hot_keys,
    audit_join,
    build_key_prefilter,
    join_lookup,
    rollup_values,
    salted_left_join,
)
from rolesieve.session import run_concurrently
from rolesieve.sources.tables import COMPANY_TABLES, JOB_TABLES, RawTables

# Company columns mapped to output names that do not collide with the posting columns.
COMPANY_FIELDS = {
    "name": "company_name_from_company_file",
    "description": "company_description",
    "city": "company_city",
    "state": "company_state",
    "country": "company_country",
}
POSTING_TEXTS = ("title", "description", "skills_desc")
JOB_LISTS = ("job_skill_names", "job_industry_names")
COMPANY_LISTS = ("company_industry_names", "company_specialities")
SEARCHABLE_FIELDS = (*POSTING_TEXTS, *JOB_LISTS, "company_description", *COMPANY_LISTS)
ADDED_COLUMNS = (
    *JOB_LISTS,
    *COMPANY_FIELDS.values(),
    *COMPANY_LISTS,
    "combined_text_full",
)

# Profiles are deduplicated before the join. This column counts the master rows each row represents.
COPY_COUNT_COLUMN = "n_copies"
PROFILE_HASH = "profile_hash"

# Joins used to build the master table, as (left table, right table, join key).
JOINS = (
    ("job_skills", "skills", "skill_abr"),
    ("job_industries", "industries", "industry_id"),
    ("postings", "job_skills", "job_id"),
    ("postings", "job_industries", "job_id"),
    ("postings", "companies", "company_id"),
    ("postings", "company_industries", "company_id"),
    ("postings", "company_specialities", "company_id"),
)


def join_skill_names(raw: RawTables) -> DataFrame:
    """Add ``skill_name`` to the posting-to-skill links."""
    return join_lookup(raw.job_skills, raw.skills, "skill_abr")


def join_industry_names(raw: RawTables) -> DataFrame:
    """Add ``industry_name`` to the posting-to-industry links."""
    return join_lookup(raw.job_industries, raw.industries, "industry_id")


def build_job_context(raw: RawTables) -> DataFrame:
    """Aggregate skill and industry names by ``job_id``."""
    return rollup_values(
        "job_id",
        {
            "job_skill_names": (join_skill_names(raw), "skill_name"),
            "job_industry_names": (join_industry_names(raw), "industry_name"),
        },
    )


class EmployerSkew(NamedTuple):
    """Hot company IDs, if any, in postings (``agencies``) and distinct profiles (``crowded``)."""

    agencies: DataFrame | None
    crowded: DataFrame | None = None

    @classmethod
    def of(cls, raw: RawTables) -> "EmployerSkew":
        skew_checks = (
            lambda: find_posting_hot_keys(raw.postings),
            lambda: find_profile_hot_keys(raw),
        )
        return cls(*run_concurrently(raw.postings.sparkSession, *skew_checks))


def find_posting_hot_keys(postings: DataFrame) -> DataFrame | None:
    """Find hot company IDs in the postings, where staffing agencies account for a large share."""
    return find_hot_keys(postings, "company_id", ROWS_PER_SALT)


def find_profile_hot_keys(raw: RawTables) -> DataFrame | None:
    """Find hot company IDs in the distinct profiles, reading their text only if some ID is hot."""
    if (
        hot_keys_df := find_hot_keys(raw.companies, "company_id", ROWS_PER_SALT)
    ) is None:
        return None
    profiles_df = ensure_columns(raw.companies, COMPANY_FIELDS, default=None)
    candidates_df = profiles_df.join(
        F.broadcast(hot_keys_df), "company_id", "left_semi"
    )
    hashed_df = candidates_df.select(
        "company_id", F.xxhash64(*COMPANY_FIELDS)
    ).distinct()
    return find_hot_keys(hashed_df, "company_id", ROWS_PER_SALT)


def build_company_context(raw: RawTables, crowded: DataFrame | None) -> DataFrame:
    """Full-outer-join deduplicated profiles with each company's industries and specialities.

    ``COPY_COUNT_COLUMN`` holds each profile's original row count. Combining these tables first
    means postings are joined on ``company_id`` only once. The hot keys in ``crowded`` (from
    ``find_profile_hot_keys``) are salted to spread their profiles across tasks.
    """
    profiles_df = ensure_columns(raw.companies, COMPANY_FIELDS, default=None)
    deduped_df = (
        count_rows(profiles_df, "company_id", *COMPANY_FIELDS)
        .withColumn(PROFILE_HASH, F.xxhash64(*COMPANY_FIELDS))
        .withColumnsRenamed({"n": COPY_COUNT_COLUMN, **COMPANY_FIELDS})
    )
    company_lists_df = rollup_values(
        "company_id",
        {
            "company_industry_names": (raw.company_industries, "industry"),
            "company_specialities": (raw.company_specialities, "speciality"),
        },
    )
    if crowded is None:
        return deduped_df.join(company_lists_df, "company_id", "full")
    joined_df = salted_left_join(
        deduped_df, company_lists_df, "company_id", crowded, PROFILE_HASH
    )
    company_ids_df = raw.companies.select("company_id").distinct()
    return union_by_name(
        [joined_df, company_lists_df.join(company_ids_df, "company_id", "left_anti")]
    )


def join_companies(
    rows: DataFrame, company_context_df: DataFrame, skew: EmployerSkew
) -> DataFrame:
    """Left-join the company context to ``rows`` (one per posting), salting only as needed."""
    joined_df = salted_left_join(
        rows,
        company_context_df,
        "company_id",
        skew.agencies,
        "job_id",
        skew.crowded,
        PROFILE_HASH,
    )
    return joined_df.fillna({COPY_COUNT_COLUMN: 1}).drop(PROFILE_HASH)


def build_master_table(raw: RawTables) -> DataFrame:
    """Return all posting columns plus ``ADDED_COLUMNS``, one row per posting and company profile.

    Postings fan out only when their employer has multiple profiles. The context is built from the
    join keys alone, so posting text is shuffled at most once.
    """
    postings = ensure_columns(raw.postings, POSTING_TEXTS, default=None)
    join_keys = ["job_id", "company_id"]
    skew = EmployerSkew.of(raw)
    job_context_df = (
        postings.select(join_keys)
        .distinct()
        .join(build_job_context(raw), "job_id", "left")
    )
    context_df = join_companies(
        job_context_df, build_company_context(raw, skew.crowded), skew
    )
    join_conditions = [F.equal_null(key, f"_{key}") for key in join_keys]
    context_df = context_df.withColumnsRenamed({key: f"_{key}" for key in join_keys})
    joined_df = postings.join(context_df, join_conditions, "left")
    searchable_df = joined_df.withColumn(
        "combined_text_full", search_text(*SEARCHABLE_FIELDS)
    )
    return repeat_rows(searchable_df, COPY_COUNT_COLUMN).select(
        *postings.columns, *ADDED_COLUMNS
    )


def prefilter_raw_tables(raw: RawTables, jobs_df: DataFrame) -> RawTables:
    """Drop most raw rows that are not needed to build the master rows for ``jobs_df``.

    The company tables are also prefiltered if ``jobs_df`` has the postings' ``company_id``.
    """
    tables = raw.by_name()
    for key, table_names in (("job_id", JOB_TABLES), ("company_id", COMPANY_TABLES)):
        if key in jobs_df.columns:
            prefilter = build_key_prefilter(jobs_df, key)
            tables |= {name: prefilter(tables[name]) for name in table_names}
    return RawTables(**tables)


def build_model_context(raw: RawTables) -> DataFrame:
    """Return each posting's skills and company text for use as model features.

    If an employer has multiple descriptions, the first in code point order is used.
    """
    descriptions_df = raw.companies.groupBy("company_id").agg(
        F.min("description").alias("description")
    )
    company_context_df = build_company_context(
        replace(raw, companies=descriptions_df), crowded=None
    )
    skills_df = rollup_values(
        "job_id", {"job_skill_names": (join_skill_names(raw), "skill_name")}
    )
    keys_df = raw.postings.select("job_id", "company_id")
    with_company_df = join_companies(
        keys_df, company_context_df, EmployerSkew(find_posting_hot_keys(keys_df))
    )
    context_df = with_company_df.join(skills_df, "job_id", "left")
    return context_df.select(
        "job_id", "job_skill_names", *COMPANY_LISTS, "company_description"
    )


def with_posting_context(labelled_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the ``build_model_context`` columns, computing them only for the labelled postings."""
    raw = prefilter_raw_tables(raw, labelled_df.select("job_id"))
    raw = replace(raw, postings=raw.postings.join(labelled_df, "job_id", "left_semi"))
    return labelled_df.join(build_model_context(raw), "job_id", "left")


def compute_skill_demand(raw: RawTables) -> DataFrame:
    """Compute a zero-filled crosstab of posting counts by employer and skill, with margins.

    A posting counts once per skill name. Unknown employers and skill names become empty strings.
    """
    job_skills_df = (
        join_skill_names(raw)
        .select("job_id", or_empty("skill_name").alias("skill"))
        .distinct()
    )
    employer_skills_df = raw.postings.select("job_id", "company_id").join(
        job_skills_df, "job_id"
    )
    crosstab_df = crosstabs(
        employer_skills_df, {"demand": Crosstab("company_id", "skill")}
    )
    return crosstab_df.drop("crosstab").toDF("kind", "employer", "skill", "n")


def profile_raw_tables(raw: RawTables) -> DataFrame:
    """Profile the dimensions and column completeness of every raw table."""
    return union_by_name(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in raw.by_name().items()
    )


def audit_master_joins(raw: RawTables) -> DataFrame:
    """Count the rows with zero, one or multiple matches for each join in ``JOINS``."""
    tables = raw.by_name()
    return union_by_name(
        audit_join(tables[left], tables[right], key).select(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"), "*"
        )
        for left, right, key in JOINS
    )
