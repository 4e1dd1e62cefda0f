"""Tests for reading CSV part files with differing headers and ingesting them into a typed table."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rolesieve.functions.csv_text import BYTE_ORDER_MARK
from rolesieve.jobs.ingest import ingest_postings, ingest_table, summarize_layouts
from rolesieve.sources.csv_parts import (
    MISFITS,
    SOURCE_FILE,
    CsvParts,
    UnreadableHeaderError,
    read_csv,
)
from rolesieve.sources.outputs import Output
from tests.support import (
    LARGE_DATA_CONF,
    get_query_plan,
    rows,
    settings,
    table,
    write_files,
)

# Synthetic field values covering CSV special characters.
FIELDS = ["a", "", " é ", "x,y", '"q"', "two\nlines", "cr\r\nlf", "\\", "NA", "#🚀"]


def render_csv(records: list[list[str]]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF])
def test_aligns_mixed_layouts_by_column_name_in_single_scan(spark, tmp_path, changes):
    rng, files, expected = random.Random(1), {}, []
    for file_index in range(120):
        header = rng.sample(["a", "b", "c.d", "A", " a", "e,f"], rng.randint(0, 6))
        header.insert(rng.randint(0, len(header)), "id")
        records = [
            {name: rng.choice(FIELDS) for name in header}
            | {"id": str(len(expected) + i)}
            for i in range(file_index % 5)
        ]
        lines = [header, *([record[name] for name in header] for record in records)]
        name = f"é {file_index}+[50%20].csv"
        files[name] = BYTE_ORDER_MARK * (file_index % 2) + render_csv(lines)
        for record in records:
            fields = (
                record.get(column) or None for column in ("a", "c.d", "e,f", "never")
            )
            expected.append((int(record["id"]), *fields, name))

    schema = StructType.fromDDL(
        "id int, a string, `c.d` string, `e,f` string, never string"
    )
    with settings(spark, changes):
        df = CsvParts(spark, write_files(tmp_path / "in + [é] 1%", files)).read(schema)
        assert rows(df.drop(MISFITS)) == expected
        assert get_query_plan(df).count(") Scan csv") == 1


def test_read_without_schema_keeps_columns_from_all_parts(spark, tmp_path):
    same_header_files = {
        "a.csv": "x,y\n1,10\n",
        "b.csv": f'{BYTE_ORDER_MARK}x,"y"\r\n2,20',
        "c.csv": "",
    }
    df = read_csv(spark, write_files(tmp_path, same_header_files))
    assert rows(df) == [("1", "10"), ("2", "20")] and "Join" not in get_query_plan(df)

    compressed = gzip.compress(b"\ny,X,x,,y\n30,upper,3,blank,again\n40\n")
    ignored_files = {"_SUCCESS": "z\n0\n", ".d.csv": "z\n0\n", "old/a.csv": "z\n0\n"}
    df = read_csv(
        spark, write_files(tmp_path, {"d.csv.gz": compressed, **ignored_files})
    )
    assert df.columns == ["x", "y", "X_", "(blank)", "y_5"]
    assert rows(df.filter("y > '20'")) == [
        (None, "40", None, None, None),
        ("3", "30", "upper", "blank", "again"),
    ]


def test_discovers_partition_column_from_directories(spark, tmp_path):
    files = {"pool=core/part.csv": "x,y\n1,10\n", "pool=broad/part.csv": "y,x\n20,2\n"}
    path = write_files(tmp_path, files)
    assert rows(read_csv(spark, path, "pool string, x int")) == [
        ("broad", 2),
        ("core", 1),
    ]
    assert read_csv(spark, path).columns == ["y", "x", "pool"]
    assert rows(read_csv(spark, f"{path}/pool=broad/part.csv", "x int, z int")) == [
        (2, None)
    ]


@pytest.mark.parametrize("damaged", [b'x,"y\n1,2\n', b"\xff,x\n1,2\n"])
def test_malformed_header_raises_error_with_file_name(spark, tmp_path, damaged):
    # Synthetic corruption: an unclosed quote and an invalid UTF-8 byte.
    with pytest.raises(UnreadableHeaderError, match="bad.csv"):
        read_csv(
            spark,
            write_files(tmp_path, {"good.csv": "x\n1\n", "bad.csv": damaged}),
            "x int",
        )


def test_published_table_rejects_part_with_reordered_columns(spark):
    with Output.temporary(spark).publish() as version:
        version.write_csv(
            "t", table(spark, "x int, y int", [(1, 10)]), byte_order_mark=True
        )
    write_files(
        table_dir := Path(version.path_of("t")), {"added.csv": "x,y\r\n2,20\r\n"}
    )
    assert rows(version.csv("t")) == [(1, 10), (2, 20)]
    write_files(table_dir, {"edited.csv": f"{BYTE_ORDER_MARK}y,x\n30,3\n"})
    for columns in (["x", "y"], ["y"]):
        with pytest.raises(Exception, match="edited.csv"):
            version.csv("t").select(columns).collect()
    assert rows(read_csv(spark, str(table_dir), version.schemas["t"])) == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]


def test_ingest_keeps_and_counts_invalid_values_and_rerun_replaces_output(
    spark, tmp_path, caplog
):
    files = {
        "a.csv": "id,pay,note\n9007199254740993.0,1.5,x\nnone,lots,\n",
        "b.csv": "tool,pay,id\nv2,,99999999999999999999\n",
        "c.csv": "id,pay,note\n",
        "d.csv": "",
    }
    input_dir = write_files(tmp_path / "in", files)
    output = Output(spark, str(tmp_path / "out"))
    version = ingest_table(input_dir, "id bigint, pay double, note string", output)
    assert rows(version.read("table")) == [
        (None, None, None, "a.csv", [("id", "none"), ("pay", "lots")]),
        (None, None, None, "b.csv", [("id", "99999999999999999999")]),
        (9007199254740993, 1.5, "x", "a.csv", []),
    ]
    assert rows(version.read("files").drop("header")) == [
        ("a.csv", [], [], 2),
        ("b.csv", ["note"], ["tool"], 1),
        ("c.csv", [], [], 0),
        ("d.csv", None, None, 0),
    ]
    assert ("id,pay,note", "", "", 2, 2) in rows(
        summarize_layouts(version.read("files"))
    )
    assert rows(version.read("columns")) == [
        ("id", "bigint", 1, 0, 2, "99999999999999999999"),
        ("note", "string", 1, 2, 0, None),
        ("pay", "double", 1, 1, 1, "lots"),
    ]
    counts = {
        "n_files": 4,
        "n_files_with_absent": 1,
        "n_files_with_undeclared": 1,
        "n_rows": 3,
    }
    assert (
        version.report == counts | {"misfits": {"id": 2, "pay": 1}}
        and "'pay': 1" in caplog.text
    )

    ingest_table(write_files(tmp_path / "none", {}), "id bigint", output)
    assert output.current().read("table").columns == ["id", SOURCE_FILE, MISFITS]
    assert (
        output.current().read("table").isEmpty()
        and output.current().report["n_rows"] == 0
    )


def test_listed_time_requires_unsigned_integer_format(spark, tmp_path):
    expected_times = {"17": 17, "17.0": 17} | dict.fromkeys(
        ["", " 17", "-17", "17.00", "1" * 19]
    )
    lines = [
        ["listed_time", "job_id"],
        *([text, i] for i, text in enumerate(expected_times)),
    ]
    input_dir = write_files(tmp_path, {"a.csv": render_csv(lines)})
    version = ingest_postings(input_dir, Output.temporary(spark))
    assert rows(version.read("table"), "job_id", "listed_time") == list(
        enumerate(expected_times.values())
    )
    assert version.report["misfits"] == {"listed_time": 4}
