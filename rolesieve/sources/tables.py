"""Schemas, discovery and readers for the input tables."""

from dataclasses import dataclass, fields
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from rolesieve.operators.frames import MissingColumnError, repartition_small_scan
from rolesieve.session import map_concurrently
from rolesieve.sources.csv_parts import read_csv
from rolesieve.sources.csv_tables import conform_to_schema
from rolesieve.sources.folders import Folder
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.storage import HadoopPath, read_parquet

SCHEMAS = {
    "postings": (
        "job_id bigint, company_id bigint, company_name string, title string, description string, "
        "skills_desc string, location string, formatted_experience_level string, "
        "min_salary double, med_salary double, max_salary double, normalized_salary double, "
        "pay_period string, remote_allowed string, original_listed_time string, "
        "listed_time string, job_posting_url string"
    ),
    "companies": (
        "company_id bigint, name string, description string, city string, state string, "
        "country string"
    ),
    "job_skills": "job_id bigint, skill_abr string",
    "skills": "skill_abr string, skill_name string",
    "job_industries": "job_id bigint, industry_id bigint",
    "industries": "industry_id bigint, industry_name string",
    "company_industries": "company_id bigint, industry string",
    "company_specialities": "company_id bigint, speciality string",
    "lexicon_terms": "lexicon string, term string, category string, priority int",
    "batch_files": "file_path string, modified_at timestamp_ntz, content string",
    "reviewed_labels": (
        "job_id bigint, company_name string, title_for_agent string, "
        "description_for_agent string, agent_qc_final_label string, "
        "agent_loop_final_label string, agent_loop_final_intensity string, "
        "agent_loop_final_role string, qc_decision_reason string, agent_loop_confidence string, "
        "agent_loop_needs_human_review string"
    ),
    "predict_requests": "request_id bigint, sent_at timestamp_ntz, body string",
}

# Required join keys for each raw table. All other columns are optional.
JOIN_KEYS = {
    "postings": ("job_id", "company_id"),
    "companies": ("company_id",),
    "job_skills": ("job_id", "skill_abr"),
    "skills": ("skill_abr",),
    "job_industries": ("job_id", "industry_id"),
    "industries": ("industry_id",),
    "company_industries": ("company_id",),
    "company_specialities": ("company_id",),
}
JOB_TABLES = ("postings", "job_skills", "job_industries")
COMPANY_TABLES = ("companies", "company_industries", "company_specialities")

ID_COLUMNS = ("job_id", "company_id", "request_id")

# Maximum number of file names sampled to detect a directory's file format.
MAX_SAMPLED_FILES = 10

# Repartition keys for tables that need far more compute per byte than Spark's split size assumes.
_LONG_TEXT_TABLES = {
    "postings": "job_id",
    "reviewed_labels": "job_id",
    "batch_files": "file_path",
}


@dataclass(frozen=True)
class RawTables:
    """The eight tables of a scraped archive."""

    postings: DataFrame
    companies: DataFrame
    job_skills: DataFrame
    skills: DataFrame
    job_industries: DataFrame
    industries: DataFrame
    company_industries: DataFrame
    company_specialities: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


class Tables:
    """Reads tables stored as ``NAME.parquet`` in a directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        df = read_parquet(
            self.spark, f"{self.folder}/{name}.parquet", schema=SCHEMAS[name]
        )
        return _repartition_if_long_text(name, df)

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(**{name: self[name] for name in JOIN_KEYS})

    @cached_property
    def lexicons(self) -> Lexicons:
        return Lexicons.from_table(self["lexicon_terms"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet table from a single file or a directory of part files.

    CSV columns are read as strings, except for the ID columns used as join and sort keys.
    """
    file_names = [path] if _is_csv(path) else HadoopPath(spark, path).child_names()
    if not any(map(_is_csv, islice(file_names, MAX_SAMPLED_FILES))):
        return read_parquet(spark, path)
    df = read_csv(spark, path)
    id_fields = [f"{name} bigint" for name in ID_COLUMNS if name in df.columns]
    return conform_to_schema(df, ", ".join(id_fields)) if id_fields else df


def read_lexicons(spark: SparkSession, path: str) -> Lexicons:
    """Read keyword lists from a table with the ``lexicon_terms`` schema."""
    return Lexicons.from_table(
        conform_to_schema(read_table(spark, path), SCHEMAS["lexicon_terms"])
    )


def discover_raw_tables(
    spark: SparkSession, folder: str, complete: bool = False
) -> dict[str, DataFrame]:
    """Discover the raw tables in a directory, validate their join keys and apply their schemas.

    Each table is read from a top-level ``NAME.parquet`` or ``NAME.csv`` directory of part files,
    falling back to a ``NAME.csv`` file at any depth. Extra columns are preserved. A missing join
    key, or a missing table when ``complete`` is true, raises an error that names it.
    """
    paths = {}
    for name in JOIN_KEYS:
        if HadoopPath(spark, parquet_path := f"{folder}/{name}.parquet").exists():
            paths[name] = parquet_path
        elif HadoopPath(spark, csv_dir := f"{folder}/{name}.csv").is_folder():
            paths[name] = csv_dir
    if csv_names := [f"{name}.csv" for name in JOIN_KEYS if name not in paths]:
        csv_paths = Folder(spark, folder).find(csv_names, required=complete)
        paths.update(
            {name.removesuffix(".csv"): path for name, path in csv_paths.items()}
        )

    def read_and_validate(name: str) -> DataFrame:
        df = read_table(spark, paths[name])
        if missing_keys := [key for key in JOIN_KEYS[name] if key not in df.columns]:
            raise MissingColumnError(
                f"{paths[name]} has no column {', '.join(missing_keys)}"
            )
        return _repartition_if_long_text(name, conform_to_schema(df, SCHEMAS[name]))

    return dict(
        zip(paths, map_concurrently(spark, read_and_validate, paths), strict=True)
    )


def read_raw_archive(spark: SparkSession, folder: str) -> RawTables:
    """Read all eight tables of an archive using ``discover_raw_tables``."""
    return RawTables(**discover_raw_tables(spark, folder, complete=True))


def _is_csv(name: str) -> bool:
    return name.lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def _repartition_if_long_text(name: str, df: DataFrame) -> DataFrame:
    return (
        repartition_small_scan(df, _LONG_TEXT_TABLES[name])
        if name in _LONG_TEXT_TABLES
        else df
    )
