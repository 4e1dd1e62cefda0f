"""Document and term frequencies for a corpus, and substring matching between terms."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rolesieve.functions.arrow_text import Found, slice_by_bytes, sanitize_text
from rolesieve.functions.expressions import ColumnOrName, literal
from rolesieve.sources.scratch import materialize


def count_term_frequencies(
    docs: DataFrame,
    text: ColumnOrName,
    extract_terms: Callable[[pa.Array], Found],
    *group_cols: str
) -> DataFrame:
    """Compute ``n_docs`` and ``n_occurrences`` per extracted ``term``, optionally by group.

    Each document's terms are counted map-side, so only per-task totals are shuffled, never document
    IDs, however many documents share a term. If a group column is an array, the document counts
    toward each of its elements.
    """

    def count_slice(rows: pa.RecordBatch) -> pa.Table:
        matches, tf = extract_terms(rows["_text"]).tally()
        doc_terms = pa.table({"row": matches.rows, "id": matches.ids, "tf": tf})
        for name in group_cols:
            values = rows[name].take(doc_terms["row"].to_numpy())
            if isinstance(values, pa.ListArray | pa.LargeListArray):
                doc_terms = doc_terms.take(pc.list_parent_indices(values))
                values = values.flatten()
            doc_terms = doc_terms.append_column(name, values)
        by_term = doc_terms.group_by([*group_cols, "id"], use_threads=False)
        totals = by_term.aggregate([("tf", "count"), ("tf", "sum")])
        return totals.append_column("term", matches.terms.take(totals["id"].to_numpy()))

    def count_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = [
                count_slice(batch[row_slice])
                for row_slice in slice_by_bytes(batch["_text"])
            ]
            by_term = pa.concat_tables(partials).group_by(
                [*group_cols, "term"], use_threads=False
            )
            for totals in by_term.aggregate(
                [("tf_count", "sum"), ("tf_sum", "sum")]
            ).to_batches():
                counts = {
                    "term": totals["term"],
                    "n_docs": totals["tf_count_sum"],
                    "n_occurrences": totals["tf_sum_sum"],
                }
                yield pa.record_batch(
                    counts | {name: totals[name] for name in group_cols}
                )

    texts = docs.select(sanitize_text(text).alias("_text"), *group_cols)
    schema = StructType.fromDDL("term string, n_docs bigint, n_occurrences bigint")
    for name in group_cols:
        data_type = texts.schema[name].dataType
        schema.add(
            name,
            data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        )
    return merge_term_counts(texts.mapInArrow(count_in_batches, schema), *group_cols)


def merge_term_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``count_term_frequencies`` results from disjoint sets of documents."""
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_occurrences")]
    return counts.groupBy(*group_cols, "term").agg(*sums)


def find_contained_terms(terms: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Pair each ``term`` with every search term it contains (``inner``), using only equi-joins.

    Both tables have a unique ``term`` column of unigrams and bigrams. A unigram matches any
    substring of a unigram. A bigram matches across another bigram's space, as a suffix of its first
    word and a prefix of its second; both of those words must also be in ``terms``.
    """
    first_word, second_word = (F.substring_index("term", " ", end) for end in (1, -1))
    is_bigram = F.col("term").contains(" ")
    targets = search_terms.select(F.col("term").alias("inner"))
    search_words = search_terms.select(
        F.explode(F.array(first_word, second_word)).alias("inner")
    ).distinct()
    lengths = search_words.agg(F.collect_set(F.length("inner"))).first()[0]

    length, start = F.col("length"), F.col("at")
    last_start = F.length("term") - length + 1
    candidates = terms.filter(~is_bigram).withColumn(
        "length", F.explode(literal(lengths, "array<int>"))
    )
    substrings = (
        candidates.filter(last_start > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "term", F.substr("term", start, length), start == 1, start == last_start
        )
        .toDF("word", "inner", "begins", "ends")
    )
    word_matches = materialize(
        substrings.join(search_words, "inner", "left_semi").distinct()
    )

    def join_affixes(bigrams: DataFrame, word: Column, affix_col: str) -> DataFrame:
        affixes = word_matches.filter(affix_col).select(
            "word", F.col("inner").alias(affix_col)
        )
        return bigrams.withColumn("word", word).join(affixes, "word").drop("word")

    affix_pairs = join_affixes(
        join_affixes(terms.filter(is_bigram), first_word, "ends"), second_word, "begins"
    )
    bigram_matches = affix_pairs.select(
        "term", F.concat_ws(" ", "ends", "begins").alias("inner")
    )
    all_matches = bigram_matches.union(word_matches.select("word", "inner").distinct())
    return all_matches.join(targets, "inner", "left_semi")
