"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage processes the full output of the previous one. Intermediate results are materialized as
Parquet in the shared folder, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.llm.decontamination import drop_contaminated
from rolesieve.llm.documents import limit_arrow_batch_size
from rolesieve.llm.passages import remove_repeated_passages
from rolesieve.llm.queries import (
    fit_toxicity,
    build_packed_pieces,
    read_documents,
    read_table,
)
from rolesieve.llm.simhash import drop_near_duplicates
from rolesieve.operators.frames import filter_without_pushdown, unique_column_name
from rolesieve.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``sf_dir``.

    Each row is scored only on its full text, so duplicate rows get the same result. Rows scoring at
    or above the threshold are dropped; null and empty texts are kept. Other columns are preserved,
    and empty input gives empty output.
    """
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, preserving all columns.

    Long texts are not truncated, and null and empty texts form one group. Duplicate rows are kept
    once, rows with a null id are all kept, and empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def trim_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents emptied by the removal.

    A passage is retained in the document with the smallest id, even if a later stage drops that
    document. Long texts are not truncated. Null and empty texts, rows with a null id and other
    columns are preserved. Empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    spans_col = unique_column_name(docs, "spans")
    trimmed_df = remove_repeated_passages(docs, spans=spans_col)
    is_changed = F.size(spans_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        trimmed_df = trimmed_df.withColumn("n_chars", n_chars)
    return filter_without_pushdown(
        trimmed_df, ~is_changed | (F.col("text") != "")
    ).drop(spans_col)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and rows with the same id are kept or dropped together. Other
    columns are preserved, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ids and position.

    A null or empty text yields only an end token, and long texts are split without losing tokens.
    Duplicate rows and rows with a null id are also packed. Other columns are ignored, and empty
    input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", trim_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Null and empty texts pass the filters, and one of them is packed as an end token. Rows with a
    null id are filtered and packed, but not deduplicated. Duplicate rows are kept once, and ties
    are broken by the smallest id. Extra columns are preserved until packing, and empty input gives
    empty output. No stage truncates long texts.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
