"""Bloom filtering to avoid shuffling wide rows that cannot match in a join."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, as_column
from rolesieve.operators.frames import unique_column_name

# The filter is a table of 64-bit words, so its broadcast holds at most 16 MB of data.
MAX_WORDS = 1 << 20
KEYS_PER_WORD = 4
BLOOM_CAPACITY = MAX_WORDS * KEYS_PER_WORD
# At this many keys per word, the false positive rate is about 50%, so the filter is skipped.
SATURATION_THRESHOLD = 32


class BloomSplit(NamedTuple):
    """Rows split into possible matches and definite non-matches."""

    maybe: DataFrame
    never: DataFrame


def with_bloom_flag(
    df: DataFrame,
    key: ColumnOrName,
    keys: DataFrame,
    name: str,
    n_keys: int | None = None,
) -> DataFrame:
    """Flag rows whose key passes a Bloom filter built from the single column of ``keys``.

    Keys must be integers and may repeat. They are read twice unless ``n_keys`` gives their
    approximate distinct count. The false positive rate is about 1% for up to four million keys.
    Beyond that the filter size is capped and the rate rises; from 32 million keys, all rows pass
    untested. There are no false negatives.
    """
    if n_keys is None:
        n_keys = keys.agg(F.approx_count_distinct(keys[0])).first()[0]
    if n_keys >= SATURATION_THRESHOLD * MAX_WORDS:
        return df.withColumn(name, F.lit(True))
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    word_index, mask = _word_index_and_mask(keys[0], n_words)
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )

    word_index, mask = _word_index_and_mask(key, n_words)
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_contain = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(mask) == mask
    return joined.withColumn(name, might_contain).drop(word_col, bits_col)


def split_by_bloom_filter(
    df: DataFrame, key: ColumnOrName, keys: DataFrame, n_keys: int | None = None
) -> BloomSplit:
    """Split ``df`` on the result of ``with_bloom_flag`` without shuffling it."""
    flag_col = unique_column_name(df, "passes")
    flagged = with_bloom_flag(df, key, keys, flag_col, n_keys)
    return BloomSplit(
        *(
            flagged.filter(condition).drop(flag_col)
            for condition in (F.col(flag_col), ~F.col(flag_col))
        )
    )


def prefiltered_join(
    wide: DataFrame, materialized: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Join a wide table to a materialized table of ``n_rows`` rows, minimizing the shuffle.

    If the materialized table is small enough for Spark to broadcast, no wide rows are shuffled.
    Otherwise, only those that pass a Bloom filter are.
    """
    jvm_session = materialized.sparkSession._jsparkSession
    n_bytes = materialized._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes > jvm_session.sessionState().conf().autoBroadcastJoinThreshold():
        wide = split_by_bloom_filter(wide, key, materialized.select(key), n_rows).maybe
    return wide.join(materialized, key)


def _word_index_and_mask(key: ColumnOrName, n_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(as_column(key).cast("long"))
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    return F.shiftrightunsigned(key_hash, 18) % n_words, bit1.bitwiseOR(bit2).bitwiseOR(
        bit3
    )
