"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import os
import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rolesieve.llm import queries
from rolesieve.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import make_arrow_table, rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="Set TOKENIZER_DIR"
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, n_chars bigint, lang string, removed_spans string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(tmp_path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 80)
    item = generate_text("item", 20)
    texts = {
        0: f"You idiot!\n{passage}",
        1: f"{generate_text(1, 90)}\n{passage}",
        2: f"{generate_text(1, 90)}  {passage}",
        3: f"{passage}\n{generate_text(3, 90)}",
        4: passage,
        5: f"{generate_text(5, 90)} {item}",
        6: None,
        7: "",
        8: generate_text(8, 5_000),
        None: "no id",
    }
    records = [
        (doc_id, text, text and len(text) or None) for doc_id, text in texts.items()
    ]
    data_dir = write_input_tables(
        tmp_path, documents=[*records, records[8]], benchmark=[(1, item)]
    )
    docs, ids_by_stage = queries.read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage == [
        [None, 1, 2, 3, 4, 5, 6, 7, 8, 8],
        [None, 1, 3, 4, 5, 6, 8],
        [None, 1, 3, 5, 6, 8],
        [None, 1, 3, 6, 8],
    ]
    texts[3] = generate_text(3, 90)
    expected = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]))
        for doc_id in ids_by_stage[-1]
    ]
    assert rows(docs, "doc_id", "text", "n_chars") == expected
    segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert rows(segments.filter("start = 0"), "doc_id") == list(zip(ids_by_stage[-1]))


def make_near_duplicate(text: str, words_per_edit: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(
        range(len(words)), max(len(words) // words_per_edit, 1)
    ):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def jaccard(*texts: str) -> float:
    first, second = (set(zip(*(text.split()[i:] for i in range(5)))) for text in texts)
    return len(first & second) / len(first | second)


def test_passage_deduplication_removes_near_duplicates_missed_by_simhash(
    spark, tmp_path
):
    originals = {
        i: generate_text(i, (60, 120, 300, 800, 2_000)[i % 5]) for i in range(200)
    }
    words_per_edit = (50, 75, 150, 400)
    duplicates = {
        i + 1_000: make_near_duplicate(text, words_per_edit[i % 4], i)
        for i, text in originals.items()
    }
    assert all(
        0.8 <= jaccard(text, duplicates[i + 1_000]) < 1 for i, text in originals.items()
    )
    data_dir = write_input_tables(
        tmp_path, documents=[*originals.items(), *duplicates.items()]
    )
    docs = queries.read_documents(spark, data_dir)
    deduplicated_df = materialize(
        corpus_pipeline.remove_near_duplicates(spark, docs, data_dir)
    )
    missed_ids = {
        doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")
    } & duplicates.keys()
    trimmed_df = corpus_pipeline.trim_repeated_passages(
        spark, deduplicated_df, data_dir
    )
    output_texts = dict(rows(trimmed_df, "doc_id", "text"))
    assert {doc_id: output_texts[doc_id] for doc_id in originals} == originals
    remaining_duplicate_ids = output_texts.keys() & duplicates.keys()
    assert len(remaining_duplicate_ids) <= 0.1 * len(duplicates) < len(missed_ids)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path)).isEmpty()
