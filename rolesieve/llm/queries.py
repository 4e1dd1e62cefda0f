"""Queries that run each operator on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.llm import bit_sliced, quality
from rolesieve.llm.decontamination import find_contamination
from rolesieve.llm.documents import limit_arrow_batch_size, text_or_empty
from rolesieve.llm.language import train_language_model
from rolesieve.llm.packing import pack_examples
from rolesieve.llm.passages import remove_repeated_passages
from rolesieve.llm.sharding import assign_shards
from rolesieve.llm.simhash import find_near_duplicate_groups
from rolesieve.llm.token_files import read_token_shards, write_token_shards
from rolesieve.llm.tokens import Encoder, tokenizer_path
from rolesieve.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from rolesieve.llm.toxicity_grammar import english_lexicon
from rolesieve.llm.vector_tiles import quantise
from rolesieve.operators.frames import repartition_small_scan
from rolesieve.sources.scratch import create_scratch_folder
from rolesieve.sources.storage import read_parquet

N_SHARDS = 8
N_NEIGHBOURS = 10
QUERY_EVERY = 100

# Vocabulary files and their end-of-document token ids.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
PRETRAINING_VOCABULARY = "byte_bpe_50k.json"
PRETRAINING_END_ID = 50256

TOP_INNER_PRODUCTS_SQL = f"""
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS code
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.code, c.code)::BIGINT AS score
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= {N_NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Every query starts here, so this also limits the Arrow batch size."""
    limit_arrow_batch_size(spark)
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def fit_toxicity(
    spark: SparkSession, data_dir: str, known_insults: bool = True
) -> ToxicityModel:
    """Train a toxicity model on the documents, holding out a quarter of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    docs = read_table(spark, data_dir, "documents")
    return train_toxicity_model(docs, labels, lexicon=english_lexicon(known_insults))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's token ids and checksum."""
    encoder = Encoder(
        tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID, plain_specials=False
    )
    return pack_examples(docs, encoder).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report the removed spans."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.withColumn("removed_chars", removed_chars).withColumn(
        "has_repeats", F.col("removed_chars") > 0
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shuffled shards with equal row counts."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(digests, N_SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", in_fold(0, 5).alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def export_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed binary shards, then read back and return the sequences."""
    encoder = Encoder(tokenizer_path(PRETRAINING_VOCABULARY), PRETRAINING_END_ID)
    output_dir = create_scratch_folder(spark)
    write_token_shards(read_documents(spark, data_dir), encoder, output_dir)
    return read_token_shards(spark, output_dir)


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and most similar item."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("negated"), "item_id", "first_word")
    )
    per_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["first_word"].alias("first_word"),
        F.max("similarity").alias("similarity"),
    )
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left")
    flagged = joined.fillna({"n_items": 0, "similarity": 0.0})
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select(
        "doc_id", contaminated, "n_items", "item_id", "first_word", "similarity"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours of every hundredth vector by quantised inner product."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return bit_sliced.search(bit_sliced.build_index(vectors), queries, N_NEIGHBOURS)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and most toxic clause, using only training-fold insults."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = fit_toxicity(spark, data_dir, known_insults=False).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted, "clause"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    scored = quality.train_quality_model(docs, labels).score(docs)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)
