"""Tests for merging, correcting and reporting labels."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from rolesieve.functions.csv_text import BYTE_ORDER_MARK
from rolesieve.jobs import label_store, labels
from rolesieve.jobs.label_store import LabelStore
from rolesieve.operators.frames import MissingColumnError
from rolesieve.plans import corrections
from rolesieve.plans.deliveries import filter_csv_files
from rolesieve.plans.master import join_industry_names
from rolesieve.plans.returned_labels import ReturnedBatches
from rolesieve.plans.training_rows import get_excluded_rows, get_training_rows
from rolesieve.rubric import ADJACENT, CONTEXT_ONLY, CORE, EXCLUDE
from rolesieve.sources.folders import Folder
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.loads import IncrementalTable
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import SCHEMAS, Tables
from tests.support import Stop, rows, stop, table, write_files

LEXICONS = Lexicons(
    {
        "core_evidence": ["omics"],
        "business_title": ["finance", "assistant", "erp", "hr "],
        "service_title": ["medical assistant", "nurse"],
    }
)
REVIEWED_SCHEMA = (
    "final_label string, title string, description string, qc_final_intensity string, "
    "final_role string"
)
CLEAN_LABELS = {
    (CORE, "Finance Lead", "budgets"): CONTEXT_ONLY,
    (CORE, "Finance Lead", "economics degree"): CORE,
    (CORE, "Medical Assistant", "clinic"): EXCLUDE,
    (CORE, "Head of HR", None): CONTEXT_ONLY,
    (CORE, "Interpreter", None): CONTEXT_ONLY,
    (CORE, "Night Nurse", None): EXCLUDE,
    (ADJACENT, "Night Nurse", None): ADJACENT,
    ("Core ", "Night Nurse", None): "Core ",
}


@pytest.fixture
def reviewed(spark):
    return table(spark, REVIEWED_SCHEMA, list(CLEAN_LABELS))


def read_csv_rows(path: str) -> list[list[str]]:
    """Return the header and records of a CSV table, reading its files in name order."""
    header, records = [], []
    for file in sorted(Path(path).glob("*.csv")):
        assert file.read_bytes().startswith(BYTE_ORDER_MARK.encode())
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *file_records = csv.reader(csv_file)
        records += file_records
    return [header, *records]


def test_label_downgrades_match_expected_values(reviewed):
    cleaned_df = corrections.clean_labels(reviewed, LEXICONS)
    result = rows(cleaned_df, "final_label", "title", "description", "clean_label")
    assert {row[:3]: row[3] for row in result} == CLEAN_LABELS
    audit = rows(
        corrections.audit_corrections(cleaned_df).filter("measure = 'rule'"),
        "value",
        "n",
    )
    assert audit == [("business", 4), ("changed", 5), ("service", 2)]


def test_missing_review_column_raises_unless_default_is_given(reviewed):
    incomplete_df = reviewed.drop("qc_final_intensity")
    with pytest.raises(MissingColumnError, match="intensity"):
        corrections.clean_labels(incomplete_df, LEXICONS)
    cleaned_df = corrections.clean_labels(
        incomplete_df, LEXICONS, defaults={"intensity": "0"}
    )
    assert set(rows(cleaned_df, "clean_intensity")) == {("0",)}


def test_flagged_rows_are_kept_if_requested_or_flag_column_is_missing(spark):
    flags = [" No ", "FALSE", "0", None, "yes", "0.0"]
    schema = "job_id int, clean_label string, agent_loop_needs_human_review string, title string"
    records = [(i, " Core", flag) for i, flag in enumerate(flags)]
    cleaned_df = table(spark, schema, [*records, (6, "core")])
    assert rows(get_training_rows(cleaned_df), "job_id", "model_text") == [
        (i, "") for i in range(4)
    ]
    assert rows(get_excluded_rows(cleaned_df), "job_id") == [(4,), (5,), (6,)]
    assert get_training_rows(cleaned_df, keep_flagged=True).count() == 6
    assert (
        get_training_rows(cleaned_df.drop("agent_loop_needs_human_review")).count() == 6
    )
    with pytest.raises(MissingColumnError, match="clean_label"):
        get_training_rows(cleaned_df.drop("clean_label"))


def test_merge_keeps_last_record_by_file_name_and_reports_counts(spark, tmp_path):
    files = {
        "batch_10.csv": "job_id,ai_role,agent_row_id,extra\n12,old,r1\n13,only,r1,kept\n",
        "batch_2.csv": "ai_manual_label,job_id\nCore,12.0\n",
        "broken.csv": "",
        "old/batch_9.csv": "job_id\n12\n",
    }
    folder = Folder(spark, write_files(tmp_path / "in", files))
    version = labels.merge_batches(folder, Output(spark, str(tmp_path / "out")))
    merged = rows(
        version.csv("merged"), "job_id", "ai_manual_label", "ai_role", "extra"
    )
    assert merged == [("12.0", CORE, None, None), ("13", None, "only", "kept")]
    assert "extra" in version.report.pop("columns")
    assert version.report == {
        "n_files": 3,
        "n_unreadable": 1,
        "n_records": 3,
        "n_merged": 2,
    }
    duplicate_counts = rows(version.csv("duplicates"), "key_column", "n_surplus")
    assert duplicate_counts == [("agent_row_id", 1), ("job_id", 1)]
    assert ["broken.csv", "", "", "no_header"] in read_csv_rows(
        version.path_of("files")
    )
    assert len(read_csv_rows(version.path_of("merged"))) == 3


def test_merge_without_id_columns_keeps_all_records_and_warns(spark, tmp_path, caplog):
    folder = Folder(
        spark, write_files(tmp_path / "in", {"a.csv": "ai_role,other\nx\nx\n"})
    )
    assert labels.merge_batches(folder, Output.temporary(spark)).report["n_merged"] == 2
    assert "column job_id" in caplog.text and "column agent_row_id" in caplog.text


def test_merge_preserves_columns_with_ambiguous_names(spark, tmp_path):
    files = {
        "a.csv": "job_id,x.y,X.y,,row_no,x.y,JOB_ID\n1,a,b,c,d,e,f\n",
        "b.csv": " job_id\n",
    }
    folder = Folder(spark, write_files(tmp_path, files))
    fields_df = labels.read_merged_fields(
        labels.merge_batches(folder, Output.temporary(spark))
    )
    assert set(rows(fields_df, "source_batch_file", "row_no", "job_id")) == {
        ("a.csv", 1, 1)
    }
    expected = {
        "job_id": "1",
        "x.y": "a",
        "X.y": "b",
        "": "c",
        "row_no": "d",
        "JOB_ID": "f",
    }
    assert dict(rows(fields_df, "column_name", "value")) == expected | {" job_id": None}


def test_reports_handle_high_cardinality_confidence_column(spark):
    cleaned_df = spark.range(10_050).selectExpr(
        "'Core' AS clean_label",
        "'1' AS clean_intensity",
        "'Data' AS clean_role",
        "format_string('0.%05d', id) AS agent_loop_confidence",
    )
    version = labels.write_reports(cleaned_df, Output.temporary(spark))
    header, core, total = read_csv_rows(version.path_of("label_by_confidence"))
    assert len(header) == 10_052 and core[1:] == total[1:] == ["1"] * 10_050 + ["10050"]
    assert len(read_csv_rows(version.path_of("confidence"))) == 10_051


def test_merge_raises_if_folder_has_no_csv_files(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, {"a.CSV": "job_id\n1\n"}))
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        labels.merge_batches(folder, Output.temporary(spark))


def test_rejected_review_files_are_reported_with_reasons(spark, data_dirs):
    files_df = filter_csv_files(
        Tables(spark, data_dirs["awkward"])["batch_files"], "review"
    )
    rejected_df = labels.write_review_records(files_df, Output.temporary(spark)).csv(
        "refused"
    )
    assert rows(rejected_df) == [
        ("review/b.csv", None, "intensity, role"),
        ("review/c.csv", "open_quote", None),
    ]


def test_reports_are_sorted_and_skip_missing_columns(spark, reviewed):
    cleaned_df = corrections.clean_labels(reviewed, LEXICONS)
    version = labels.write_reports(cleaned_df, Output.temporary(spark))
    assert not {"confidence", "label_by_confidence", "core_company"} & set(
        version.schemas
    )
    assert read_csv_rows(version.path_of("label")) == [
        ["label", "count", "percent"],
        [CONTEXT_ONLY, "3", "37.5"],
        [CORE, "2", "25.0"],
        [EXCLUDE, "2", "25.0"],
        [ADJACENT, "1", "12.5"],
    ]
    assert read_csv_rows(version.path_of("label_by_intensity")) == [
        ["clean_label", "(blank)", "0", "All"],
        [ADJACENT, "1", "0", "1"],
        [CONTEXT_ONLY, "0", "3", "3"],
        [CORE, "2", "0", "2"],
        [EXCLUDE, "0", "2", "2"],
        ["All", "3", "5", "8"],
    ]
    assert len(read_csv_rows(version.path_of("core_postings"))) == 3


def test_interrupted_run_resumes_and_writes_all_outputs(
    spark, data_dirs, tmp_path, monkeypatch
):
    tables = Tables(spark, data_dirs["awkward"])
    output_dir = str(tmp_path / "out")
    input_dir = write_files(tmp_path / "in", {"a.csv": 'job_id\n1\n500\n""\n'})
    industries_df = join_industry_names(tables.raw)
    args = (
        spark,
        input_dir,
        tables["reviewed_labels"],
        output_dir,
        tables.lexicons,
        industries_df,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(labels, "write_reports", stop)
        labels.run_labelling(*args)
    monkeypatch.setattr(labels, "merge_batches", stop)
    monkeypatch.setattr(labels, "write_cleaned_labels", stop)
    metrics_df = labels.run_labelling(*args)
    assert rows(metrics_df, "n_merged", "n_awaiting_review", "n_total", "n_core") == [
        (2, 1, 10, 3)
    ]
    assert len(Output(spark, f"{output_dir}/reports").current().schemas) == 14
    summary_path = (
        Output(spark, f"{output_dir}/summary").current().path_of(labels.SUMMARY_FILE)
    )
    assert Path(summary_path).read_text(encoding="utf-8").splitlines() == [
        "- Broad biotech/life-science candidate pool: 10 job postings",
        "- Core: 3 (30.0%)",
        "- Adjacent: 2 (20.0%)",
        "- Company-context only: 2 (20.0%)",
        "- Exclude: 1 (10.0%)",
        "- Data: 2 (66.7% of Core)",
        "- Care: 1 (33.3% of Core)",
    ]


def test_out_of_order_upserts_match_single_merge(spark, monkeypatch):
    monkeypatch.setattr(label_store, "LOADS_BETWEEN_COMPACTIONS", 2)
    rng = random.Random(7)

    def make_csv():
        records = (
            f"{rng.choice(['', 1, 1, 2, 3, 4])},{rng.choice('ABC ')}" for _ in range(4)
        )
        return "\n".join(["job_id,ai_manual_label", *records])

    files = [
        (f"batch_{number}.csv", datetime(2024, 5, 1), make_csv())
        for number in range(12)
    ]
    rng.shuffle(files)
    store = LabelStore(Output.temporary(spark))
    for end in (3, 6, 9, 12):
        store.load(table(spark, SCHEMAS["batch_files"], files[:end]))
    input_files = store.labels().inputFiles() + store.files().inputFiles()
    assert input_files and all(
        "load_no=4" in file or "load_no=5" in file for file in input_files
    )
    merged_df = ReturnedBatches(table(spark, SCHEMAS["batch_files"], files)).merged()
    assert rows(store.labels(), *merged_df.columns) == rows(merged_df)
    assert sum(n for (n,) in rows(store.labels(), "n_versions")) == 48
    current_counts = rows(
        store.distribution().filter("n_current > 0"), "label", "n_current"
    )
    assert current_counts == rows(merged_df.groupBy("ai_manual_label").count())


def test_load_reads_only_new_files_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    store = LabelStore(Output(spark, str(tmp_path / "store")))
    folder = Folder(
        spark, write_files(tmp_path / "in", {"b.csv": "job_id,ai_role\n1,first\n"})
    )
    store.load_folder(folder)
    late_files = {
        "b.csv": "job_id\n9\n",
        "a.csv": "job_id,ai_role,more\n1,early\n2,new,m\n",
        "c.csv": "",
    }
    write_files(tmp_path / "in", late_files)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        original_append = IncrementalTable.append
        patch.setattr(
            IncrementalTable, "append", lambda *args: stop(original_append(*args))
        )
        store.load_folder(folder)
    assert rows(store.labels(), "job_id", "ai_role", "n_versions") == [(1, "first", 1)]

    assert store.load_folder(folder).number == store.load_folder(folder).number
    stored_labels = rows(store.labels(), "job_id", "ai_role", "n_versions", "more")
    assert stored_labels == [(1, "first", 2, None), (2, "new", 1, "m")]
    loaded_files = rows(store.files(), "source_batch_file", "error")
    assert loaded_files == [("a.csv", None), ("b.csv", None), ("c.csv", "no_header")]
