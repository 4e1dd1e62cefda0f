"""Tests for column-based parsing of small CSV files and lossless round trips of large CSV tables."""

import csv
import random
from pathlib import Path

from pyspark.sql import functions as F

from rolesieve.functions.csv_text import BYTE_ORDER_MARK, csv_fields, render_csv_line
from rolesieve.operators.csv_files import (
    explode_records,
    get_field_by_name,
    parse_files,
)
from rolesieve.sources.csv_parts import read_csv
from rolesieve.sources.csv_tables import conform_to_schema, read_exact_csv, write_csv
from tests.support import rows, table, write_files

# Combined at random to fuzz the parser with synthetic malformed input and CSV special characters.
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    ",",
    '"',
    '"',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    BYTE_ORDER_MARK,
]


def generate_random_text(
    rng: random.Random, max_fragments: int, fragments=CSV_FRAGMENTS
) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def reference_split_records(content: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character, returning complete records and an unclosed-quote flag."""
    remaining = content.removeprefix(BYTE_ORDER_MARK) + "\r\n"
    records, fields, state = [], [""], "line start"
    while remaining:
        newline_length = (
            2 if remaining.startswith("\r\n") else int(remaining[0] == "\n")
        )
        step = 1
        if state == "quoted" and remaining.startswith('""'):
            fields[-1], step = fields[-1] + '"', 2
        elif state == "quoted" and remaining[0] == '"':
            state = "plain"
        elif state == "quoted":
            fields[-1] += remaining[0]
        elif newline_length:
            records += [] if state == "line start" else [fields]
            fields = [""]
            state = "line start"
            step = newline_length
        elif remaining[0] == ",":
            fields, state = [*fields, ""], "field start"
        elif remaining[0] == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + remaining[0], "plain"
        remaining = remaining[step:]
    return records, state == "quoted"


def reference_parse_csv(content: str, max_records: int | None = None) -> tuple:
    records, has_open_quote = reference_split_records(content)
    if max_records is not None and len(records) > max_records:
        records = records[: max_records + 1]
        has_open_quote = False
    if has_open_quote or not records:
        return "open_quote" if has_open_quote else "no_header", None, None
    if max(map(len, records)) > len(records[0]):
        return "extra_fields", None, None
    return None, records[0], records[1:]


def test_parse_files_matches_reference_parser(spark):
    rng = random.Random(3)
    contents = [
        rng.choice(["", "a,b,c,d\n"]) + generate_random_text(rng, 25)
        for _ in range(6_000)
    ]
    files_df = table(spark, "id int, content string", list(enumerate(contents)))
    for max_records in (None, 2):
        expected = [
            (i, *reference_parse_csv(content, max_records))
            for i, content in enumerate(contents)
        ]
        outcomes = {error for _, error, *_ in expected}
        assert outcomes == {None, "no_header", "open_quote", "extra_fields"}
        assert (
            rows(parse_files(files_df, max_records), "id", "error", "header", "records")
            == expected
        )


def test_parses_large_file_with_long_field_without_truncation(spark):
    long_field = 'x,"\n' * 100_000
    quoted = '"' + long_field.replace('"', '""') + '"'
    content = "id,note\n" + "1,a\n" * 50_000 + f"2,{quoted}\n"
    records_df = explode_records(
        parse_files(table(spark, "content string", [(content,)]))
    )
    notes_df = records_df.select("row_no", get_field_by_name("note").alias("note"))
    assert notes_df.count() == 50_001
    assert rows(notes_df.filter(F.col("note") != "a")) == [(50_001, long_field)]


def test_rendered_lines_parse_back_to_original_values(spark):
    rng = random.Random(4)
    values = [
        (generate_random_text(rng, 6), generate_random_text(rng, 6), None)
        for _ in range(1_000)
    ]
    input_df = table(spark, "a string, b string, c string", values)
    fields_df = input_df.select(csv_fields(render_csv_line("a", "b", "c")))
    assert rows(fields_df) == sorted(([a, b, ""],) for a, b, _ in values)


def test_written_tables_round_trip_and_are_readable_by_stdlib_csv(spark, tmp_path):
    rng = random.Random(5)
    fragments = [*CSV_FRAGMENTS, "\t", "🚀", "\0", "\N{LINE SEPARATOR}", "NA", "None"]
    values = [
        (
            generate_random_text(rng, 5, fragments),
            i,
            generate_random_text(rng, 8, fragments),
        )
        for i in range(8_000)
    ]
    path = str(tmp_path / "odd [name]")
    write_csv(
        table(spark, "a string, id bigint, b string", values),
        path,
        byte_order_mark=True,
    )

    expected = [(i, a or None, b or None) for a, i, b in values]
    for reader in (read_csv, read_exact_csv):
        assert (
            rows(reader(spark, path, "a string, id bigint, b string"), "id", "a", "b")
            == expected
        )
    assert (
        rows(conform_to_schema(read_csv(spark, path), "id bigint"), "id", "a", "b")
        == expected
    )
    parsed_rows = []
    for file in Path(path).glob("*.csv"):
        assert file.read_bytes().startswith(f"{BYTE_ORDER_MARK}a,id,b\n".encode())
        with file.open(encoding="utf-8-sig", newline="") as handle:
            parsed_rows += [
                (row["a"], int(row["id"]), row["b"]) for row in csv.DictReader(handle)
            ]
    assert sorted(parsed_rows) == sorted(values)


def test_conform_to_schema_casts_by_name_and_preserves_large_id_precision(spark):
    raw_df = table(
        spark, "extra string, id string", [("x", "9007199254740993.0"), ("y", "n/a")]
    )
    typed_df = conform_to_schema(raw_df, "id bigint, title string")
    assert rows(typed_df, "extra", "id", "title") == [
        ("x", 9007199254740993, None),
        ("y", None, None),
    ]


def test_null_like_strings_are_preserved_unless_listed_in_null_tokens(spark, tmp_path):
    path = write_files(tmp_path, {"levels.csv": "level,state\nNone,NA\n"})
    assert rows(read_csv(spark, path)) == [("None", "NA")]
    assert rows(read_csv(spark, path, null_tokens=["NA"])) == [("None", None)]
