"""Tests that streaming results match batch results after failures, restarts and replays."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rolesieve.jobs.label_store import LabelStore
from rolesieve.jobs.labels import read_returned_batches
from rolesieve.plans import scoring
from rolesieve.plans.scoring import POOLS, SCORE_COLUMNS, PoolRules
from rolesieve.sources.folders import Folder
from rolesieve.sources.outputs import Output
from rolesieve.sources.storage import HadoopPath
from rolesieve.sources.tables import SCHEMAS, Tables
from rolesieve.streaming import monitor
from rolesieve.streaming.candidates import (
    CandidateStream,
    compact_candidates,
    read_candidates,
)
from rolesieve.streaming.io import read_table_stream
from rolesieve.streaming.labels import start_label_upserts
from rolesieve.streaming.monitor import read_hourly_metrics, start_monitor
from tests import awkward
from tests.support import make_arrow_table, rows, stop, write_files


@pytest.fixture
def inbox(tmp_path) -> Path:
    return Path(write_files(tmp_path / "inbox", {}))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def write_input_batch(inbox: Path, table_name: str, records) -> None:
    batch_id = len(list(inbox.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], records),
        inbox / f"delivery_{batch_id}.parquet",
    )


def test_streaming_pools_match_batch_pools(spark, data_dirs, inbox, out):
    tables = Tables(spark, data_dirs["awkward"])
    rules = PoolRules(tables.lexicons)
    for postings in ([], awkward.POSTINGS[::2], awkward.POSTINGS[1::2]):
        write_input_batch(inbox, "postings", postings)
        stream = CandidateStream(spark, tables.raw, rules, out)
        stream.start(
            read_table_stream(spark, str(inbox), "postings")
        ).awaitTermination()
        assert read_candidates(spark, out, "broad").isEmpty() == (not postings)
    members_df = scoring.explode_pool_members(scoring.score_archive(tables.raw, rules))
    for pool in POOLS:
        expected = rows(
            members_df.filter(members_df.pool == pool), "job_id", *SCORE_COLUMNS
        )
        actual = rows(read_candidates(spark, out, pool), "job_id", *SCORE_COLUMNS)
        assert expected and actual == expected


def test_replayed_postings_are_appended_exactly_once(
    spark, data_dirs, inbox, out, monkeypatch
):
    def run_stream():
        stream.start(
            read_table_stream(spark, str(inbox), "postings")
        ).awaitTermination()

    tables = Tables(spark, data_dirs["awkward"])
    original_append = CandidateStream._append_once
    stream = CandidateStream(spark, tables.raw, PoolRules(tables.lexicons), out)
    write_input_batch(inbox, "postings", awkward.POSTINGS)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(
            CandidateStream, "_append_once", lambda *args: stop(original_append(*args))
        )
        run_stream()
    before_replay = rows(read_candidates(spark, out, "broad"), "job_id")
    compact_candidates(spark, out)
    run_stream()
    assert (
        before_replay
        and rows(read_candidates(spark, out, "broad"), "job_id") == before_replay
    )


def test_monitor_updates_past_hours_and_deduplicates_late_events(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr(monitor, "BATCHES_BETWEEN_COMPACTIONS", 1)

    def make_request(request_id, sent_at, body):
        return (
            json.dumps({"request_id": request_id, "sent_at": sent_at, "body": body})
            + "\n"
        )

    first_request = make_request(1, "2024-03-10T02:59:59", "{}")
    batches = [
        first_request * 2 + make_request(2, "2025-01-01T00:00:00", '{"title": "a"}'),
        first_request + make_request(3, "2024-03-10T02:00:00", None),
    ]
    for batch_id, lines in enumerate(batches):
        write_files(inbox, {f"{batch_id}.json": lines})
        stream_df = read_table_stream(spark, str(inbox), "predict_requests", "json")
        start_monitor(stream_df, out).awaitTermination()
    assert rows(read_hourly_metrics(spark, out)) == [
        (datetime(2024, 3, 10, 2), 2, 2, 1, 1),
        (datetime(2025, 1, 1, 0), 1, 0, 0, 0),
    ]
    assert rows(spark.read.parquet(f"{out}/hours"), "load_no") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_label_upserts_handle_retractions_and_are_idempotent(
    spark, inbox, out, monkeypatch
):
    def run_stream():
        start_label_upserts(Folder(spark, str(inbox)), out).awaitTermination()

    store = LabelStore(Output(spark, out))
    original_load = LabelStore.load
    header = "job_id,ai_manual_label\n"
    write_files(
        inbox,
        {"b 50%.csv": header + "1,Core\n2,Core\n", "old/z.csv": header + "1,Old\n"},
    )
    run_stream()
    assert rows(store.distribution()) == [("Core", 2, 0)]

    reordered_csv = "ai_manual_label,job_id\n,2\n"
    late_files = {
        "a.csv": header + "1,Unsure\n",
        "c [1].csv": reordered_csv,
        "d.csv": '"',
    }
    write_files(inbox, late_files)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(LabelStore, "load", lambda *args: stop(original_load(*args)))
        run_stream()
    run_stream()
    assert rows(store.distribution()) == [("", 1, 0), ("Core", 1, 1), ("Unsure", 0, 1)]
    assert rows(store.files(), "source_batch_file", "error") == [
        ("a.csv", None),
        ("b 50%.csv", None),
        ("c [1].csv", None),
        ("d.csv", "open_quote"),
    ]


def test_trigger_without_new_files_writes_nothing(spark, inbox, out, monkeypatch):
    label_folder = Folder(spark, write_files(inbox, {"a.csv": "job_id\n1\n"}))
    start_label_upserts(label_folder, out).awaitTermination()
    monkeypatch.setattr(HadoopPath, "create_folder", stop)
    (idle_query := start_label_upserts(label_folder, out)).awaitTermination()
    assert (
        idle_query.lastProgress.batchId == 1
        and Output(spark, out).current().number == 1
    )


def test_label_stream_ingests_same_files_and_columns_as_batch_merge(spark, inbox, out):
    label_folder = Folder(spark, str(inbox))
    store = LabelStore(Output(spark, out))
    relabel_csv = "job_id,ai_manual_label,description_for_agent\n1,Unsure,seen\n"
    steps = [
        ({"a.csv": "ai_manual_label\nCore\nCore\n"}, [("Core", 2, 0)]),
        ({"empty.csv": ""}, [("Core", 2, 0)]),
        ({"_redo.csv": relabel_csv}, [("Core", 1, 1), ("Unsure", 1, 0)]),
    ]
    for files, expected_distribution in steps:
        write_files(inbox, files)
        start_label_upserts(label_folder, out).awaitTermination()
        assert rows(store.distribution()) == expected_distribution
        assert rows(store.files()) == rows(read_returned_batches(label_folder).audit())
    assert rows(store.labels(), "job_id", "description_for_agent") == [
        (None, None),
        (1, "seen"),
    ]
