"""Remove exact and near-duplicate passages across documents, keeping the earliest document's copy.

Each text is split into paragraphs twice: by line, merging short lines, and by content-defined
chunking, which covers every word. Identical paragraphs are deduplicated first. MinHash LSH then
finds candidates, which are verified by exact Jaccard similarity and removed by connected component.

A short duplicate passage, or the end of a long one, can fall inside an otherwise unique paragraph.
To catch these, each sliding window of ``min_words`` words also gets an anchor: a single MinHash
over long shingles. Consecutive windows with the same anchor are compared as one run, and
individually only when an anchor's runs differ. Any that occur in an earlier document are removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.components import connected_components
from rolesieve.llm.documents import (
    rows_to_batch,
    doc_id,
    select_id_and_text,
    split_batches,
)
from rolesieve.llm.paragraph_bands import (
    Banding,
    find_band_collisions,
    find_similarity_edges,
)
from rolesieve.llm.paragraphs import Passages, PassageSettings, without_words
from rolesieve.operators.frames import union_by_name, unique_column_name
from rolesieve.operators.sieve import split_by_bloom_filter
from rolesieve.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, anchors array<long>, runs array<long>, digests array<long>, "
    "bands array<array<long>>"
)
_TRIMMED_TEXT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    spans: str = "removed_spans",
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    The column named by ``spans`` lists the removed half-open code point ranges of the original
    text. Every row is kept, even if its text becomes empty. Texts without duplicates are unchanged,
    including nulls. Duplicates within a document are kept, and rows that share an id count as one
    document. Rows with a null id pass through. Long texts are not truncated. An existing ``spans``
    column is overwritten, other columns are preserved, and empty input gives empty output.

    Only hashes are shuffled for the full corpus. Text is shuffled only when a paragraph needs
    verification or a passage must be removed.
    """
    valid_docs = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    signature_fn = partial(_compute_signatures, settings=settings)
    signatures = materialize(valid_docs.mapInArrow(signature_fn, _SIGNATURE_SCHEMA))
    exact_duplicates = _find_exact_duplicates(valid_docs, signatures, settings)
    duplicates = union_by_name(
        [exact_duplicates, _find_near_duplicates(valid_docs, signatures, settings)]
    )

    marks_col = unique_column_name(docs, "marks")
    result_col = unique_column_name(docs, "cut")
    marks_agg = F.struct(F.collect_list("unit"), F.collect_set("paragraph")).alias(
        marks_col
    )
    doc_marks = materialize(duplicates.groupBy("doc_id").agg(marks_agg))
    candidates, unchanged = split_by_bloom_filter(
        docs, doc_id(), doc_marks.select("doc_id")
    )

    @F.arrow_udf(from_arrow_schema(_TRIMMED_TEXT_SCHEMA))
    def trim_texts(texts: pa.Array, marks: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts, "marks": marks})])
        results = (
            result
            for batch in batches
            for result in _remove_marked_spans(batch, settings)
        )
        return rows_to_batch(results, _TRIMMED_TEXT_SCHEMA).to_struct_array()

    marked_text = F.when(F.isnotnull(marks_col), F.make_valid_utf8("text"))
    trimmed = (
        candidates.join(doc_marks, "doc_id", "left")
        .withColumn(result_col, trim_texts(marked_text, marks_col))
        .withColumns(
            {
                "text": F.coalesce(F.col(result_col)["text"], "text"),
                spans: F.col(result_col)["spans"],
            }
        )
        .drop(marks_col, result_col)
    )
    empty_spans = F.array().cast(trimmed.schema[spans].dataType)
    return unchanged.withColumn(spans, empty_spans).unionByName(trimmed)


def _find_exact_duplicates(
    docs: DataFrame, signatures: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return (``doc_id``, ``unit``) for each run or window that also occurs in an earlier document.

    Identical windows have the same anchor. Within a batch, every occurrence of an anchor or window
    after the first is resolved locally and salted with its document id. This limits skew: a hot key
    sends only one row per batch to its task.
    """
    occurrences = signatures.select("doc_id", "anchors", "runs").mapInArrow(
        _emit_run_occurrences,
        "anchor long, unit long, doc_id long, salt long, late boolean, mixed boolean",
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    by_unit = Window.partitionBy("anchor", "salt", "unit")
    is_duplicate = F.col("late") | (F.col("doc_id") > F.min("doc_id").over(by_unit))
    runs_differ = F.max("mixed").over(by_anchor) | (
        F.min("unit").over(by_anchor) < F.max("unit").over(by_anchor)
    )
    runs = (
        occurrences.repartition("anchor", "salt")
        .withColumn("late", is_duplicate)
        .withColumn("mixed", runs_differ)
    )
    runs = materialize(
        runs.where("late OR mixed")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("late"), F.col("unit"))).alias("late"),
            F.collect_list(F.when(~F.col("late"), F.col("anchor"))).alias("anchors"),
        )
    )

    candidates = runs.where(F.size("anchors") > 0).drop("late")
    texts = split_by_bloom_filter(
        docs, doc_id(), candidates.select("doc_id")
    ).maybe.join(candidates, "doc_id")
    windows = texts.mapInArrow(
        partial(_emit_window_occurrences, settings=settings),
        "unit long, doc_id long, late boolean",
    )
    by_unit = Window.partitionBy("unit", F.when(F.col("late"), F.col("doc_id")))
    is_duplicate = F.col("late") | (F.col("doc_id") > F.min("doc_id").over(by_unit))
    duplicate_windows = (
        windows.withColumn("late", is_duplicate).where("late").select("doc_id", "unit")
    )
    return duplicate_windows.union(runs.select("doc_id", F.explode("late")))


def _find_near_duplicates(
    docs: DataFrame, signatures: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each ``paragraph`` whose connected component first appears in an earlier document.

    Only a paragraph's first occurrence is returned, since later ones are exact duplicates.
    """
    occurrences = signatures.select(
        "doc_id", F.inline(F.arrays_zip("digests", "bands"))
    )
    by_digest = occurrences.groupBy(F.col("digests").alias("digest"), "bands")
    paragraphs = materialize(by_digest.agg(F.min("doc_id").alias("doc_id")))
    collisions = find_band_collisions(paragraphs)

    candidates = collisions.groupBy("doc_id").agg(
        F.collect_set("digest").alias("digests")
    )
    texts = split_by_bloom_filter(
        docs, doc_id(), collisions.select("doc_id")
    ).maybe.join(candidates, "doc_id")
    extract_fn = partial(_extract_paragraph_texts, settings=settings)
    paragraph_texts = materialize(
        texts.mapInArrow(extract_fn, "digest long, doc_id long, wording string")
    )

    edges = find_similarity_edges(
        collisions,
        paragraph_texts,
        settings.shingle_words,
        settings.threshold,
        settings.tile_size,
    )
    endpoints = edges.selectExpr(
        "stack(2, a, a_first, a_end, b, b_first, b_end) AS (node, first, end)"
    )
    paragraph = F.array("node", F.min("first"), F.max("end")).alias("paragraph")
    components = connected_components(edges).join(
        endpoints.groupBy("node").agg(paragraph), "node"
    )
    members = paragraph_texts.select("doc_id", F.col("digest").alias("node")).join(
        components, "node"
    )
    first_docs = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    )
    duplicates = members.join(first_docs, "component").where("doc_id > first_id")
    return duplicates.select("doc_id", "paragraph")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    banding = Banding(settings.threshold, settings.recall, settings.max_hashes)
    for batch in split_batches(batches):
        passages = Passages(batch["text"], settings)
        runs, (digests, kinds, starts, ends) = passages.runs, passages.paragraphs
        # The two paragraph kinds overlap, so restrict band collisions to the same kind.
        keys = banding.keys(
            passages.shingles, starts, ends - settings.shingle_words + 1
        )
        bands = _to_list_array(
            np.arange(len(keys) + 1) * banding.bands, (keys ^ kinds[:, None]).ravel()
        )
        run_offsets, paragraph_offsets = (
            idx.searchsorted(passages.bounds) for idx in (runs.firsts, starts)
        )
        signatures = {
            "doc_id": batch["doc_id"],
            "anchors": _to_list_array(run_offsets, runs.anchors),
            "runs": _to_list_array(run_offsets, runs.digests),
            "digests": _to_list_array(paragraph_offsets, digests),
            "bands": _to_list_array(paragraph_offsets, bands),
        }
        yield pa.record_batch(signatures)


def _emit_run_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs with batch-local flags: ``late`` (duplicate), ``mixed`` (anchor's runs differ)."""
    for batch in batches:
        anchors, digests = (
            batch[name].flatten().to_numpy() for name in ("anchors", "runs")
        )
        ids = batch["doc_id"].take(pc.list_parent_indices(batch["runs"])).to_numpy()
        anchors, digests, ids = _sorted_distinct(anchors, digests, ids)
        same_anchor = _equals_previous(anchors)
        is_duplicate = _equals_previous(digests)
        runs_differ = _is_in(anchors, anchors[same_anchor & ~is_duplicate])
        salt = pa.array(ids, mask=~same_anchor)
        occurrences = {"anchor": anchors, "unit": digests, "doc_id": ids, "salt": salt}
        yield pa.record_batch(
            occurrences | {"late": is_duplicate, "mixed": runs_differ}
        )


def _emit_window_occurrences(
    batches: Iterable[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        passages = Passages(batch["text"], settings)
        digests, starts = passages.stretches(
            _is_in(passages.runs.anchors, batch["anchors"].flatten())
        )
        digests, ids = _sorted_distinct(
            digests, batch["doc_id"].to_numpy()[passages.rows[starts]]
        )
        yield pa.record_batch(
            {"unit": digests, "doc_id": ids, "late": _equals_previous(digests)}
        )


def _extract_paragraph_texts(
    batches: Iterable[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        passages = Passages(batch["text"], settings)
        requested = batch["digests"]
        all_digests, _, starts, ends = passages.paragraphs
        digests, idx, requested_idx = np.intersect1d(
            all_digests, requested.flatten(), return_indices=True
        )
        ids = batch["doc_id"].take(
            pc.list_parent_indices(requested).take(requested_idx)
        )
        paragraph_texts = passages.wordings(starts[idx], ends[idx])
        yield pa.record_batch(
            {"digest": digests, "doc_id": ids, "wording": paragraph_texts}
        )


def _remove_marked_spans(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple]:
    """Remove marked runs, windows and paragraphs, returning (text, removed spans) for each row."""
    passages = Passages(batch["text"].fill_null(""), settings)
    (exact_marks, near_marks), runs, rows = (
        batch["marks"].flatten(),
        passages.runs,
        passages.rows,
    )
    window_digests, window_starts = passages.stretches()
    starts = np.append(runs.firsts, window_starts)
    ends = np.append(runs.ends, window_starts + settings.min_words)
    # Add the row index to each hash so that a mark only matches within its own text.
    mark_keys = (
        exact_marks.flatten().to_numpy()
        + pc.list_parent_indices(exact_marks).to_numpy()
    )
    is_marked = _is_in(
        np.append(runs.digests, window_digests) + rows[starts], mark_keys
    )
    n_starts, n_ends = (
        np.bincount(idx[is_marked], minlength=len(rows) + 1) for idx in (starts, ends)
    )
    remove_mask = np.cumsum(n_starts - n_ends) > 0

    overlaps = {
        (row, digest): slice(start, end)
        for row, paragraphs in enumerate(near_marks.to_pylist())
        for digest, start, end in paragraphs or ()
    }
    for digest, _, start, end in zip(*passages.paragraphs, strict=True):
        if overlap := overlaps.get((rows[start], digest)):
            remove_mask[start:end][
                slice(None) if passages.is_line(start, end) else overlap
            ] = True
    return map(
        without_words,
        batch["text"].to_pylist(),
        np.split(remove_mask, passages.bounds[1:]),
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values)


def _is_in(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])[: len(values)]


def _sorted_distinct(*columns: np.ndarray) -> list[np.ndarray]:
    sorted_columns = np.stack(columns)[:, np.lexsort(columns[::-1])]
    is_new = ~np.logical_and.reduce([*map(_equals_previous, sorted_columns)])
    return [column[is_new] for column in sorted_columns]
