"""Tests for scoring, batching, and the curation jobs from the raw archive to batch files."""

import csv
import re
from collections import Counter
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rolesieve.jobs import curation, master_store
from rolesieve.jobs.master_store import MasterStore
from rolesieve.plans import master, scoring
from rolesieve.plans.batching import assign_batches
from rolesieve.plans.domain import LIFE_SCIENCE, build_classified_pool
from rolesieve.plans.master import COPY_COUNT_COLUMN, build_master_table
from rolesieve.plans.scoring import (
    COUNT_COLUMNS,
    POOL_COLUMNS,
    POOLS,
    SCORE_COLUMNS,
    PoolRules,
)
from rolesieve.queries import pools
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.loads import IncrementalTable
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import Tables
from tests.support import (
    LARGE_DATA_CONF,
    Stop,
    assert_close,
    get_max_partition_fraction,
    get_query_plan,
    rows,
    settings,
    get_shuffled_columns,
    stop,
    table,
)

RULES = PoolRules(
    Lexicons(
        {
            "strong_bio_industry": [
                "biotechnology research",
                "biotechnology",
                "research services",
            ],
            "weak_bio_industry": ["higher education", "public health"],
            "bio_job": ["bioinformatics", "genomics", "genomic", "gmp", "oncology"],
            "computational_job": [
                "bioinformatics",
                "informatics",
                "python",
                "sas",
                "llm",
            ],
            "strong_title": ["bioinformatics", "informatics"],
            "company_bio": ["biotechnology", "biotech", "pharmaceutical", "pharma"],
            "exclude_title": ["warehouse", " rn "],
        }
    )
)
MASTER_SCHEMA = "title string, description string, job_industry_names string, company_description string"
SCORED_ROWS = {
    ("Bioinformatics Scientist", "Genomics in Python", "Biotechnology Research"): (
        12,
        12,
        "core",
    ),
    ("Analyst", "Python and SAS", "Research Services"): (3, 4, "computational"),
    ("Lab Associate", "GMP work", "Higher Education"): (3, 0, "broad"),
    ("Buyer", None, None, "Biotechnology and pharmaceutical"): (4, 0, "broad"),
    ("RN Oncology", None, "Public Health"): (3, 0, "broad"),
    ("Oncology RN Lead", None, "Public Health"): (3, 0, "none"),
    ("Warehouse Lead", "GMP", "Biotechnology"): (5, 0, "none"),
    ("Clerk", "Kansas enrollment"): (0, 4, "none"),
    (None,): (0, 0, "none"),
}


@pytest.fixture(scope="module")
def awkward(spark, data_dirs):
    return Tables(spark, data_dirs["awkward"])


def scores_by_title(spark, rules):
    scored_df = scoring.score_master(
        table(spark, MASTER_SCHEMA, list(SCORED_ROWS)), rules
    )
    return {
        row[0]: row[1:]
        for row in rows(scored_df, "title", *SCORE_COLUMNS, "deepest_pool")
    }


def test_scores_and_pools_match_expected_values(spark):
    assert scores_by_title(spark, RULES) == {
        row[0]: score for row, score in SCORED_ROWS.items()
    }


def test_weights_and_thresholds_are_configurable(spark):
    rules = replace(
        RULES, biotech_weights={"company_bio": 10}, biotech_min=40, computational_min=0
    )
    selected = {
        title: s for title, s in scores_by_title(spark, rules).items() if s[2] != "none"
    }
    assert selected == {"Buyer": (40, 0, "computational")}


def test_scoring_before_joins_matches_scoring_master_table(awkward):
    rules = PoolRules(awkward.lexicons)
    columns = ("job_id", *COUNT_COLUMNS, "deepest_pool")
    pre_join_df = scoring.score_archive(awkward.raw, rules)
    post_join_df = scoring.score_master(build_master_table(awkward.raw), rules)
    assert rows(pre_join_df, *columns) == rows(post_join_df, *columns)
    terms_by_job = dict(rows(pre_join_df, "job_id", "job_terms"))
    assert "machine learning" in terms_by_job[7] and "remote  data" in terms_by_job[8]


def test_duplicate_profiles_are_counted_without_join_fanout(awkward):
    rules = PoolRules(awkward.lexicons)
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    raw = replace(
        awkward.raw, companies=awkward.raw.companies.withColumn("copy", copy_index)
    )
    collapsed_df = scoring.score_archive_collapsed(raw, rules).filter(
        "job_id IN (1, 5, 6)"
    )
    assert rows(collapsed_df, "job_id", COPY_COUNT_COLUMN) == [
        (1, 100_000),
        (1, 100_000),
        (5, 50_000),
        (6, 1),
    ]


def test_output_descriptions_are_shuffled_once(spark, data_dirs):
    tables = Tables(spark, data_dirs["small"])
    source_df = spark.read.parquet(f"{tables.folder}/postings.parquet")
    raw = replace(tables.raw, postings=source_df)
    rules = PoolRules(tables.lexicons)
    with settings(spark, LARGE_DATA_CONF):
        pruned_df = scoring.prune_posting_columns(
            scoring.score_archive(raw, rules), raw.postings
        )
        assert not any(
            {"job_id", "description"} <= cols
            for cols in get_shuffled_columns(pruned_df)
        )
        results = [
            build_master_table(raw),
            scoring.Candidates.among(pruned_df).with_texts(raw.postings),
            build_classified_pool(raw.postings, raw.job_industries, tables.lexicons),
            assign_batches(raw.postings.select("job_id"), archive=raw.postings),
        ]
        for df in results:
            assert (
                sum(
                    {"job_id", "description"} <= cols
                    for cols in get_shuffled_columns(df)
                )
                == 1
            )


def test_shortlist_covers_domain_pool_with_few_false_positives(spark, data_dirs):
    raw = Tables(spark, data_dirs["small"]).raw
    shortlist_df = LIFE_SCIENCE.shortlist(raw.postings, raw.job_industries)
    assert not any("description" in cols for cols in get_shuffled_columns(shortlist_df))
    pool_ids = set(
        rows(LIFE_SCIENCE.select(raw.postings, raw.job_industries), "job_id")
    )
    assert pool_ids <= (shortlist_ids := set(rows(shortlist_df, "job_id"))) and len(
        shortlist_ids
    ) < 1.05 * len(pool_ids)


def test_employer_with_many_profiles_is_salted_across_partitions(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(master, "ROWS_PER_SALT", 50)
    profiles_df = spark.range(3_000).selectExpr(
        "12L AS company_id", "string(id) AS description"
    )
    raw = replace(awkward.raw, companies=profiles_df)
    with settings(spark, LARGE_DATA_CONF):
        assert (
            get_max_partition_fraction(
                master.build_company_context(raw, master.find_profile_hot_keys(raw))
            )
            < 0.4
        )
        scored_df = scoring.score_archive(raw, PoolRules(awkward.lexicons))
        assert get_max_partition_fraction(scored_df) < 0.4
        assert Counter(rows(scored_df, "job_id")).most_common(2)[0] == ((8,), 3_000)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_pools_are_individually_readable_and_skip_missing_columns(
    spark, tmp_path, file_format
):
    scored_df = scoring.score_master(
        table(spark, MASTER_SCHEMA, list(SCORED_ROWS)), RULES
    )
    curation.write_pools(scored_df, RULES, Output(spark, str(tmp_path)), file_format)
    version = Output(spark, str(tmp_path)).current()
    assert version.report == dict(
        n_total=9, n_vetoed=2, n_broad=5, n_computational=2, n_core=1
    )
    assert [curation.read_pool(version, pool).count() for pool in POOLS] == [5, 2, 1]
    columns = curation.read_pool(version, "core").columns
    assert columns == [name for name in POOL_COLUMNS if name in columns]
    assert "description" in columns and "location" not in columns
    assert list(Path(version.path_of("pools/pool=core")).glob(f"*.{file_format}"))
    assert rows(version.read("core_top_values").dropna()) == [
        ("job_industry_names", 1, "Biotechnology Research", 1),
        ("title", 1, "Bioinformatics Scientist", 1),
    ]


def test_salting_applies_only_when_employer_keys_are_skewed(
    spark, data_dirs, monkeypatch
):
    tables = Tables(spark, data_dirs["small"])
    skewed_key = F.when(F.col("job_id") % 3 > 0, 7).otherwise(F.col("company_id"))
    raw = replace(
        tables.raw, postings=tables.raw.postings.withColumn("company_id", skewed_key)
    )
    with settings(spark, LARGE_DATA_CONF):
        unsalted_df = scoring.score_archive(raw, RULES).select("job_id", *SCORE_COLUMNS)
        monkeypatch.setattr(master, "ROWS_PER_SALT", 50)
        salted_df = scoring.score_archive(raw, RULES).select("job_id", *SCORE_COLUMNS)
        assert "Broadcast" not in get_query_plan(unsalted_df)
        assert all(
            get_query_plan(df).count("postings.parquet") == 1
            for df in (unsalted_df, salted_df)
        )
        assert get_max_partition_fraction(salted_df) < 0.4 < get_max_partition_fraction(
            unsalted_df
        ) and rows(salted_df) == rows(unsalted_df)


def test_null_employer_keys_are_distributed_without_hot_keys(spark, data_dirs):
    raw = Tables(spark, data_dirs["small"]).raw
    nullable_key = F.when(F.col("job_id") % 3 == 0, F.col("company_id"))
    raw = replace(raw, postings=raw.postings.withColumn("company_id", nullable_key))
    assert master.EmployerSkew.of(raw) == (None, None)
    with settings(spark, LARGE_DATA_CONF):
        assert get_max_partition_fraction(scoring.score_archive(raw, RULES)) < 0.4


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF])
def test_pools_from_raw_tables_match_pools_from_master_table(spark, awkward, changes):
    raw = awkward.raw
    rules = PoolRules(awkward.lexicons)
    with settings(spark, changes):
        from_raw = curation.write_archive_pools(raw, rules, Output.temporary(spark))
    scored_df = scoring.score_master(build_master_table(raw), rules)
    from_master = curation.write_pools(scored_df, rules, Output.temporary(spark))
    assert from_raw.report == from_master.report
    for name in ("pools", "core_top_values"):
        assert_close(rows(from_raw.read(name)), rows(from_master.read(name)))


def test_batches_are_full_and_independent_of_input_partitioning(spark):
    pool_df = spark.range(4_857).selectExpr(
        "id AS job_id", "NULL AS title", "'text' AS description"
    )
    assigned = rows(assign_batches(pool_df))
    positions = [(batch_no, row_no) for _, batch_no, row_no, *_ in assigned]
    assert sorted(positions) == [(i // 40 + 1, i % 40 + 1) for i in range(4_857)]
    assert max(positions) == (122, 17)
    assert len({row_id for _, _, _, row_id, *_ in assigned}) == 4_857
    repartitioned_df = pool_df.repartition(3).sortWithinPartitions(F.desc("job_id"))
    assert rows(assign_batches(repartitioned_df)) == assigned


def test_each_batch_is_one_sorted_file_and_rerun_has_no_stale_files(
    spark, awkward, tmp_path
):
    pool_df = awkward["postings"]
    output = Output(spark, str(tmp_path))
    assert curation.write_batches(pool_df, output, size=2).report == {"n_batches": 6}
    curation.write_batches(pool_df, output, size=5)
    files = sorted(Path(output.current().path_of("batches")).iterdir())
    assert [file.name for file in files] == [
        f"batch_00000{number}.csv" for number in (1, 2, 3)
    ]
    written_rows = []
    for file, size in zip(files, (5, 5, 2), strict=True):
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records = list(csv.DictReader(csv_file))
        assert [int(record["row_no"]) for record in records] == list(range(1, size + 1))
        get_fields = itemgetter("title_for_agent", "description_for_agent")
        written_rows += [
            (int(record["job_id"]), *get_fields(record)) for record in records
        ]
    assert sorted(written_rows) == rows(
        pool_df.fillna(""), "job_id", "title", "description"
    )


def test_interrupted_run_resumes_and_completed_run_restarts(
    spark, awkward, tmp_path, monkeypatch
):
    def run_pipeline():
        rules = PoolRules(awkward.lexicons)
        return rows(curation.run_curation(spark, awkward.folder, str(tmp_path), rules))

    def get_stage_versions():
        stages = ("master", "pools", "classified", "batches")
        return [
            Output(spark, f"{tmp_path}/{stage}").current().number for stage in stages
        ]

    def fail_during_write(pool, output):
        with output.publish() as version:
            stop(version.write_parquet("classified", pool.limit(1)))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(curation, "write_classified_pool", fail_during_write)
        run_pipeline()
    resumed = run_pipeline()
    assert get_stage_versions() == [1, 1, 2, 1]
    assert run_pipeline() == resumed
    assert get_stage_versions() == [2, 2, 3, 2]


def test_nothing_is_written_if_raw_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="postings"):
        curation.run_curation(spark, str(tmp_path), str(tmp_path / "out"), RULES)
    assert not (tmp_path / "out").exists()


def test_incremental_load_of_late_arriving_rows_matches_full_rebuild(
    spark, awkward, tmp_path
):
    store = MasterStore(Output(spark, str(tmp_path)))
    tables = awkward.raw.by_name()
    deliveries = [
        ["postings", "industries"],
        ["job_skills", "job_industries", "company_industries"],
        ["skills"],
        ["companies", "company_specialities"],
    ]
    for table_names in deliveries:
        store.apply(table_names[0], {name: tables[name] for name in table_names})
    expected_df = build_master_table(awkward.raw)
    assert_close(rows(store.master(), *expected_df.columns), rows(expected_df))
    rows_before = rows(store.master())
    store.compact()
    assert_close(rows(store.master()), rows_before)


def test_refresh_writes_only_changed_rows_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    store = MasterStore(Output(spark, str(tmp_path)))
    store.apply("first", awkward.raw.by_name())
    rows_before = rows(store.master())
    updates_df = awkward.raw.postings.filter("job_id = 1").replace(10, 14, "company_id")
    delivery = {
        "postings": updates_df.union(
            updates_df.withColumn("job_id", F.col("job_id") + 99)
        ),
        "skills": table(
            spark, "skill_abr string, skill_name string", [("D", "Renamed")]
        ),
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        original_append = IncrementalTable.append
        patch.setattr(
            IncrementalTable, "append", lambda *args: stop(original_append(*args))
        )
        store.apply("second", delivery)
    assert_close(rows(store.master()), rows_before)

    assert store.apply("second", delivery).report["n_rows_written"] == 3
    changed_df = store.master().filter("change != 'unchanged'")
    assert rows(
        changed_df, "job_id", "change", "job_skill_names", "company_description"
    ) == [
        (1, "updated", "B; b", "biotech"),
        (8, "updated", "Renamed", None),
        (100, "inserted", None, "biotech"),
    ]
    rows_after = rows(store.master())
    store.apply("second", delivery)
    assert_close(rows(store.master()), rows_after)


def test_correction_replaces_profiles_and_links(spark, awkward, tmp_path, monkeypatch):
    store = MasterStore(Output(spark, str(tmp_path)))
    store.apply("first", awkward.raw.by_name())
    correction = {
        "companies": table(
            spark, "company_id bigint, description string", [(10, "Checked")]
        ),
        "job_skills": table(spark, "job_id bigint, skill_abr string", [(1, "D")]),
    }
    store.apply("second", correction, corrects=True)
    monkeypatch.setattr(master_store, "DELIVERIES_BETWEEN_COMPACTIONS", 2)
    store.apply(
        "third", {"postings": awkward.raw.postings.replace(11, 14, "company_id")}
    )
    columns = (
        "job_id",
        "job_skill_names",
        "company_description",
        "company_name_from_company_file",
    )
    assert rows(store.master().filter("job_id IN (1, 4, 5)"), *columns) == [
        (1, "Data", "Checked", None),
        (4, None, "Checked", None),
        (5, None, "biotech", "No postings"),
    ]
    assert all("load_no=4" in file for file in store.master().inputFiles())
