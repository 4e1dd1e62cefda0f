"""Tests for folder I/O, input tables, scratch storage and published outputs."""

import os
import tracemalloc
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs

from rolesieve.operators.frames import MissingColumnError
from rolesieve.plans.deliveries import build_file_inventory
from rolesieve.sources import folders
from rolesieve.sources.folders import Folder
from rolesieve.sources.loads import COMPLETE, LOAD_COLUMN, IncrementalTable
from rolesieve.sources.outputs import Output
from rolesieve.sources.scratch import materialize, shared_folder
from rolesieve.sources.tables import JOIN_KEYS, read_raw_archive, read_lexicons
from tests.support import Stop, get_max_partition_fraction, rows, table, write_files

EDGE_CASE_FILES = {
    "a/é [1] 50%.csv": "x\r\n",
    "a/_hidden": "",
    "a/.b/c:d+e%20.gz": "🚀",
    "a/b/same.csv": "second",
    "a/a/same.csv": "first",
    "*.csv": "star",
}


def test_folder_round_trips_files_with_special_character_names(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "tree é 100% [x]"))
    files_df = table(
        spark, "file_path string, content string", list(EDGE_CASE_FILES.items())
    )
    assert folder.write(files_df) == len(EDGE_CASE_FILES)
    actual = rows(folder.read(folder.files()), "file_path", "content", "n_bytes")
    assert actual == sorted(
        (path, text, len(text.encode())) for path, text in EDGE_CASE_FILES.items()
    )
    assert rows(folder.files(recursive=False), "file_path") == [("*.csv",)]


def test_folder_write_rejects_path_traversal(spark, tmp_path):
    files_df = table(
        spark, "file_path string, content string", [("a/../../escaped", "")]
    )
    with pytest.raises(Exception, match="leaves the folder"):
        Folder(spark, str(tmp_path / "tree")).write(files_df)
    assert not (tmp_path / "escaped").exists()


def test_modification_times_are_in_utc(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, {"a.csv": ""}))
    modified_at = datetime(2024, 5, 5, 23, 30)
    os.utime(tmp_path / "a.csv", (0, modified_at.replace(tzinfo=UTC).timestamp()))
    assert rows(folder.files(), "modified_at") == [(modified_at,)]


def test_find_matches_names_literally_and_reports_missing_files(spark, tmp_path):
    folder = Folder(spark, write_files(tmp_path, EDGE_CASE_FILES))
    paths = folder.find(["same.csv", "*.csv"])
    assert paths == {
        "same.csv": f"{tmp_path}/a/a/same.csv",
        "*.csv": f"{tmp_path}/*.csv",
    }
    with pytest.raises(FileNotFoundError, match="Same.csv"):
        folder.find(["same.csv", "Same.csv"])


def test_inventory_reads_only_file_prefix_and_tolerates_unreadable_files(
    spark, tmp_path
):
    # Synthetic files with invalid UTF-8 at the end of big.csv and the start of bad.csv.
    long_record = b'1,"' + b"x\n" * 40_000 + b'"\n'
    files = {
        "d/big.csv": b"id,text\n" + long_record * 20 + b"\xff",
        "d/bad.csv": b"\xff,a\n",
    }
    inventory_df = build_file_inventory(Folder(spark, write_files(tmp_path, files)))
    assert rows(inventory_df, "file_name", "readable", "header", "preview_rows") == [
        ("bad.csv", False, None, None),
        ("big.csv", True, "id,text", 5),
    ]


def make_csv_archive(**overrides: str | None) -> dict[str, str]:
    contents = {
        name: ",".join(keys) + "\n" for name, keys in JOIN_KEYS.items()
    } | overrides
    return {
        f"in [1]/{name}/{name}.csv": text for name, text in contents.items() if text
    }


def test_raw_tables_are_found_by_name_and_typed_by_header(spark, tmp_path):
    postings = '\N{BYTE ORDER MARK}views,company_id,title,job_id\r\n3,12.0,"a\nb",1\r\n'
    raw = read_raw_archive(
        spark, write_files(tmp_path, make_csv_archive(postings=postings))
    )
    actual = rows(raw.postings, "job_id", "company_id", "title", "description", "views")
    assert actual == [(1, 12, "a\nb", None, "3")]


def test_reads_csv_part_files_with_different_headers(spark, tmp_path):
    parts = {
        f"postings.csv/part-{part}.csv": f"job_id,company_id\n{part},"
        for part in (1, 2)
    }
    parts["postings.csv/part-3.csv"] = "\N{BYTE ORDER MARK}company_id,job_id\n30,3\n"
    raw = read_raw_archive(
        spark, write_files(tmp_path, make_csv_archive(postings=None) | parts)
    )
    assert rows(raw.postings, "job_id", "company_id") == [(1, None), (2, None), (3, 30)]


def test_tree_under_single_subfolder_is_listed_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_PAGE", 3)
    paths = [f"only/{i}/deep/file" for i in range(40)]
    listing_df = Folder(
        spark, write_files(tmp_path, dict.fromkeys(paths, ""))
    ).listing()
    assert rows(listing_df, "file_path") == sorted(zip(paths))
    extra_part_files = [
        file for file in listing_df.inputFiles() if "part-00000" not in file
    ]
    assert len(extra_part_files) > 8


@pytest.mark.parametrize(("depth", "n_passes"), [(20, 1), (50, 2)])
def test_listing_traverses_multiple_levels_per_pass(spark, tmp_path, depth, n_passes):
    paths = ["d/" * level + "file" for level in range(depth)]
    listing_df = Folder(
        spark, write_files(tmp_path, dict.fromkeys(paths, ""))
    ).listing()
    assert rows(listing_df, "file_path") == sorted(zip(paths))
    assert len(set(map(os.path.dirname, listing_df.inputFiles()))) == n_passes


def test_listing_task_defers_subfolders_after_filling_a_page(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "ENTRIES_PER_PAGE", 10)
    write_files(tmp_path, {f"{folder}/{n}": "" for folder in "abc" for n in range(12)})
    pages = folders._list(
        tmp_path.as_uri(), [pa.record_batch({"file_path": [""]})], max_descents=8
    )
    entries = pa.Table.from_batches(pages).to_pylist()
    assert [entry["is_folder"] for entry in entries] == [False] * 12 + [True] * 2
    assert sorted(entry["file_path"][0] for entry in entries[-3:]) == ["a", "b", "c"]


def test_flat_folder_listing_is_paginated_with_bounded_memory(tmp_path, monkeypatch):
    def profile_listing(n_files: int) -> tuple[list[int], int]:
        write_files(tmp_path, dict.fromkeys(map(str, range(n_files)), ""))
        pages = folders._list(tmp_path.as_uri(), [pa.record_batch({"file_path": [""]})])
        tracemalloc.start()
        try:
            return [page.num_rows for page in pages], tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(folders, "ENTRIES_PER_PAGE", 100)
    (_, small_peak), (page_sizes, large_peak) = profile_listing(300), profile_listing(
        10_050
    )
    assert page_sizes == [100] * 100 + [50] and large_peak < 1.5 * small_peak


def test_flat_folder_file_metadata_is_fetched_in_parallel(spark, tmp_path):
    sizes = {f"{i}.csv": i for i in range(400)}
    folder = Folder(
        spark, write_files(tmp_path, {name: "x" * n for name, n in sizes.items()})
    )
    listing_df = folder.listing()
    assert set(rows(listing_df, "n_bytes")) == {(None,)}
    (tmp_path / sizes.popitem()[0]).unlink()
    assert dict(rows(folder.described(listing_df), "file_path", "n_bytes")) == sizes
    assert get_max_partition_fraction(folder.described(listing_df)) < 0.25


def test_remote_filesystem_listing_includes_file_sizes(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(
        write_files(tmp_path, EDGE_CASE_FILES), fs.LocalFileSystem()
    )
    monkeypatch.setattr(folders, "open_folder", lambda uri: (filesystem, "a"))
    (page,) = folders._list("any", [pa.record_batch({"file_path": ["", "b", "gone"]})])
    sizes = {
        row["file_path"]: row["n_bytes"]
        for row in page.to_pylist()
        if not row["is_folder"]
    }
    assert (
        sizes == {"é [1] 50%.csv": 3, "_hidden": 0, "b/same.csv": 6}
        and page.num_rows == 6
    )


def test_listing_tolerates_broken_symlinks_and_invalid_utf8_names(spark, tmp_path):
    write_files(tmp_path, {"d/good.csv": "a\n", os.fsdecode(b"d/\xff.csv"): "a\n"})
    (tmp_path / "d/link.csv").symlink_to("nowhere")
    inventory = rows(
        build_file_inventory(Folder(spark, str(tmp_path))), "file_name", "readable"
    )
    assert inventory == [("good.csv", True), ("\N{REPLACEMENT CHARACTER}.csv", False)]


def test_error_identifies_missing_table_or_join_key(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="job_skills.csv"):
        read_raw_archive(
            spark, write_files(tmp_path / "a", make_csv_archive(job_skills=None))
        )
    with pytest.raises(MissingColumnError, match="skills.csv has no column skill_abr"):
        read_raw_archive(
            spark, write_files(tmp_path / "b", make_csv_archive(skills="skill_name\n"))
        )


def test_lexicons_preserve_whitespace_in_terms(spark, tmp_path):
    terms = "lexicon,term,category,priority\nt, rn ,,\nr,a,A,10\nr,b,B,9\n"
    write_files(tmp_path, {"terms.csv": terms})
    lexicons = read_lexicons(spark, str(tmp_path / "terms.csv"))
    assert lexicons.terms("t", "absent") == (" rn ",)
    assert [rule.term for rule in lexicons.rules("r")] == ["b", "a"]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///c"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_is_atomic(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out [1]"))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as version:
        version.write_parquet("t", spark.range(1))
    with pytest.raises(Stop), output.publish() as version:
        version.write_parquet("t", spark.range(2))
        raise Stop
    assert output.current().parquet("t").count() == 1
    with output.publish() as version:
        version.report["n"] = version.write_parquet("t", spark.range(3)).count()
    assert [(v.number, v.report) for v in output.history()] == [(3, {"n": 3}), (1, {})]


def test_incremental_table_has_one_partition_per_published_load(spark, tmp_path):
    output = Output(spark, str(tmp_path / "out [1]"))

    def publish_load(schema: str, *records: tuple, should_fail: bool = False) -> None:
        with output.publish() as draft:
            IncrementalTable(output, "t").append(draft, table(spark, schema, records))
            if should_fail:
                raise Stop

    with pytest.raises(FileNotFoundError, match="Nothing has been loaded"):
        IncrementalTable(output, "t").read()
    publish_load("k int, old string", (1, "a"))
    with pytest.raises(Stop):
        publish_load("k int", (2,), should_fail=True)
    publish_load("new string, k int", ("c", 3))
    publish_load("k int")
    stored_df = IncrementalTable(output, "t").read()
    assert rows(stored_df) == [(1, "a", None, 1), (3, None, "c", 3)]

    with output.publish() as draft:
        IncrementalTable(output, "t").append(draft, stored_df.drop(LOAD_COLUMN))
        draft.report[COMPLETE] = True
    assert rows(IncrementalTable(output, "t").read()) == [
        (1, "a", None, 5),
        (3, None, "c", 5),
    ]
