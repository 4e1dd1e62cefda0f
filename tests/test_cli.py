"""End-to-end CLI tests in which commands consume the outputs of earlier commands."""

import shutil

import pytest
from pyspark.ml.stat import Summarizer

from rolesieve import cli
from rolesieve.jobs.label_store import LabelStore
from rolesieve.jobs.master_store import MasterStore
from rolesieve.sources.outputs import Output
from rolesieve.streaming.monitor import read_hourly_metrics
from rolesieve.streaming.predictions import read_predictions
from tests.support import rows, settings, write_files


@pytest.fixture
def run(spark, data_dirs, tmp_path):
    """Provide a function that runs a CLI command and returns the named output's report, if any."""
    data_dir = data_dirs["tiny"]
    returned_dir = write_files(
        tmp_path / "returned", {"a.csv": "job_id,ai_manual_label\n1,Core\n1,\n"}
    )
    paths = {
        "data": data_dir,
        "out": tmp_path,
        "terms": f"{data_dir}/lexicon_terms.parquet",
    }

    def run_command(command: str, output_name: str = "") -> dict:
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            cli.main(
                [arg.format(returned=returned_dir, **paths) for arg in command.split()]
            )
        return (
            Output(spark, f"{tmp_path}/{output_name}").current().report
            if output_name
            else {}
        )

    return run_command


def test_archive_to_batches_pipeline(spark, run, tmp_path):
    assert run("inspect-files {out} {out}/files", "files") == {
        "n_files": 1,
        "n_unreadable": 0,
    }
    n_rows = run("build-master {data} {out}/master --file-format csv", "master")[
        "n_rows"
    ]
    pools_report = run(
        "build-pools {out}/master {terms} {out}/pools --biotech-min 99", "pools"
    )
    assert (pools_report["n_total"], pools_report["n_broad"]) == (n_rows, 0)
    n_pool = run("classify-pool {data} {terms} {out}/pool", "pool")["n_rows"]
    assert (
        run("cut-batches {out}/pool {out}/batches --size 1", "batches")["n_batches"]
        == n_pool
    )
    assert (
        run("query filter_domain_postings {data} --output {out}/q", "q")["n_rows"]
        == n_pool
    )
    run("refresh-master {data} {out}/store --compact")
    assert MasterStore(Output(spark, f"{tmp_path}/store")).master().count() == n_rows


def test_csv_parts_to_crosstab_pipeline(spark, run, tmp_path):
    parts = {"a.csv": "job_id,title\n1,a\n", "b.csv": "title,job_id\nb,x\n"}
    write_files(tmp_path / "parts", parts)
    assert run("ingest-csv {out}/parts {out}/typed", "typed")["misfits"] == {
        "job_id": 1
    }
    assert run("cross-tabulate {out}/parts title job_id {out}/tab", "tab") == {
        "sheets": ["sheet"]
    }
    crosstab_df = Output(spark, f"{tmp_path}/tab").current().read("sheet")
    assert crosstab_df.columns == ["title", "(blank)", "1", "All"]
    assert rows(crosstab_df) == [("All", 1, 1, 2), ("a", 0, 1, 1), ("b", 1, 0, 1)]


def test_returned_labels_to_summary_pipeline(spark, run, tmp_path):
    assert run("merge-labels {returned} {out}/merged", "merged")["n_merged"] == 1
    run("upsert-labels {returned} {out}/store")
    run("stream-labels {returned} {out}/store")
    assert (
        LabelStore(Output(spark, f"{tmp_path}/store")).labels().first().n_versions == 2
    )
    run("resolve-reviews {returned} {out}/reviews")
    rejected_df = Output(spark, f"{tmp_path}/reviews").current().csv("refused")
    assert rows(rejected_df) == [("a.csv", None, "label, intensity, role")]
    run("clean-labels {data}/reviewed_labels.parquet {terms} {out}/cleaned")
    lines = run("report-labels {out}/cleaned {out}", "summary")["lines"]
    assert lines[0].endswith(" 60 job postings")


def test_cleaned_labels_to_predictions_pipeline(spark, data_dirs, run, tmp_path):
    run("clean-labels {data}/reviewed_labels.parquet {terms} {out}/cleaned")
    gate_report = run(
        "train {out}/cleaned {terms} {out}/gate --folds 2 --all-rows", "gate"
    )
    level_report = run("train {out}/cleaned {terms} {out}/level --level", "level")
    assert (
        gate_report["n_folds"] == 2 and gate_report["n_rows"] > level_report["n_rows"]
    )
    run("export-postings {data}/postings.parquet {out}/csv")
    run("vectorize {out}/csv {out}/gate {out}/vectors")
    vectors_df = Output(spark, f"{tmp_path}/vectors").current().parquet("vectors")
    assert (
        vectors_df.select(Summarizer.mean(vectors_df.features)).first()[0].size
        == gate_report["n_terms"]
    )
    predict_args = "{out}/gate {out}/answers --level-model {out}/level"
    predict_report = run(
        "predict {data}/predict_requests.parquet " + predict_args, "answers"
    )
    run("check-requests {data}/predict_requests.parquet {out}/checked")
    quarantine_df = Output(spark, f"{tmp_path}/checked").current().parquet("quarantine")
    assert quarantine_df.count() == predict_report["n_invalid"]

    input_dir = write_files(tmp_path / "inbox", {})
    shutil.copy(f"{data_dirs['tiny']}/predict_requests.parquet", input_dir)
    run(
        "stream-predictions {out}/inbox {out}/gate {out}/live --level-model {out}/level"
    )
    streamed_ids_df = (
        read_predictions(spark, f"{tmp_path}/live").select("request_id").distinct()
    )
    assert (
        streamed_ids_df.count()
        == predict_report["n_requests"] - predict_report["n_invalid"]
    )
    hourly_metrics = read_hourly_metrics(spark, f"{tmp_path}/live/monitor").collect()
    assert sum(row.n_requests for row in hourly_metrics) == predict_report["n_requests"]
