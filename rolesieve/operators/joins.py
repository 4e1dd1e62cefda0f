"""Joins and rollups that handle skewed keys.

Null keys never match. Spark decides whether to broadcast a side based on its size. Only key lists
are broadcast explicitly, and their length is bounded or checked first.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName
from rolesieve.functions.numbers import sum_if
from rolesieve.operators.counts import count_rows
from rolesieve.operators.frames import union_by_name
from rolesieve.session import get_shuffle_partitions

LIST_SEPARATOR = "; "
ROWS_PER_SALT = 20_000
SALTS_PER_PARTITION = 16
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_KEYS = 4_000_000


def join_lookup(links: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a link table to a lookup table, keeping unknown codes with a null name."""
    return links.join(lookup, key, "left")


def rollup_values(
    key: str,
    sources: Mapping[str, tuple[DataFrame, str]],
    separator: str = LIST_SEPARATOR,
) -> DataFrame:
    """Return one row per key with a delimited list per entry of ``sources``, in a single shuffle.

    Each entry maps an output column to a table and its value column. A list holds the key's
    distinct non-null values in code point order. It is empty if all the key's values are null, and
    null if the key has no rows in that table. Values are deduplicated before the shuffle.
    """
    tagged = union_by_name(
        df.select(
            key, F.lit(name).alias("_list"), F.col(value_col).cast("string").alias(name)
        )
        for name, (df, value_col) in sources.items()
    )
    aggregates = [
        F.when(
            F.bool_or(F.col("_list") == name),
            F.array_join(F.sort_array(F.collect_set(name)), separator),
        ).alias(name)
        for name in sources
    ]
    return tagged.filter(F.isnotnull(key)).groupBy(key).agg(*aggregates)


def with_tag_flag(
    df: DataFrame,
    tags: DataFrame,
    key: str,
    tag_col: str,
    tag_values: Iterable,
    name: str,
) -> DataFrame:
    """Flag rows that have any of ``tag_values``, without duplicating rows."""
    tagged_keys = (
        tags.filter(F.col(tag_col).isin(list(tag_values))).select(key).distinct()
    )
    return df.join(tagged_keys.withColumn(name, F.lit(True)), key, "left").fillna(
        {name: False}
    )


def build_key_prefilter(rows: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that prunes a large table before it is joined to a small set of ``rows``.

    It keeps every row with a matching numeric key, and may keep others. The key range is always
    pushed down to the scan; the keys themselves are broadcast only up to ``MAX_BROADCAST_KEYS``.
    """
    n_keys, min_key, max_key = rows.agg(F.count(key), F.min(key), F.max(key)).first()

    def prefilter(df: DataFrame) -> DataFrame:
        in_range = df.filter(F.col(key).between(min_key, max_key))
        if n_keys > MAX_BROADCAST_KEYS:
            return in_range
        return in_range.join(F.broadcast(rows.select(key)), key, "left_semi")

    return prefilter


def find_hot_keys(
    df: DataFrame,
    key: str,
    rows_per_salt: int = ROWS_PER_SALT,
    weight: str | None = None,
) -> DataFrame | None:
    """Return keys with over ``rows_per_salt`` rows and their salt counts, or None if there are none.

    The result is computed once and can be reused across joins. At most ``MAX_HOT_KEYS`` keys are
    returned. Any other key holds less than ``1 / MAX_HOT_KEYS`` of the table and is joined
    unsalted. Rows are weighted by ``weight`` if given.
    """
    key_counts = count_rows(df.filter(F.isnotnull(key)), key, weight=weight)
    skewed_keys = key_counts.filter(F.col("n") > rows_per_salt).orderBy(
        F.desc("n"), key
    )
    max_salts = F.lit(SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    n_salts = F.least(F.ceil(F.col("n") / rows_per_salt), max_salts).alias("_n_salts")
    hot_keys = skewed_keys.limit(MAX_HOT_KEYS).select(key, n_salts)
    collected = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: DataFrame | None,
    left_salt_by: ColumnOrName,
    right_hot_keys: DataFrame | None = None,
    right_salt_by: ColumnOrName | None = None,
) -> DataFrame:
    """Left join on ``key``, salting the keys from ``find_hot_keys`` to spread them across tasks.

    Left rows are salted by a hash of ``left_salt_by``, so task retries are deterministic. Only
    right rows with hot keys are replicated. Null keys are also salted but need no replication. If
    ``right_hot_keys`` is given, those keys are salted on the right and replicated on the left.
    """
    row_hash = F.xxhash64(left_salt_by)
    if left_hot_keys is None:
        left = left.withColumn("_salt", F.when(F.isnull(key), row_hash).otherwise(0))
        # A constant salt would be optimized into a filter, sending all null keys to one task.
        right = right.withColumn("_salt", F.explode(F.array(F.lit(0).cast("long"))))
    else:
        salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, _n_salts()))
        left = (
            _with_n_salts(left, left_hot_keys)
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )
        right = (
            _with_n_salts(right, left_hot_keys)
            .withColumn("_salt", _explode_salts())
            .drop("_n_salts")
        )
    if right_hot_keys is None:
        return left.join(right, [key, "_salt"], "left").drop("_salt")

    right_cols = {
        "_part": F.pmod(F.xxhash64(right_salt_by), _n_salts()),
        "_matched": F.lit(True),
    }
    right = (
        _with_n_salts(right, right_hot_keys).withColumns(right_cols).drop("_n_salts")
    )
    left = _with_n_salts(left, right_hot_keys).withColumn("_part", _explode_salts())
    joined = left.join(right, [key, "_salt", "_part"], "left")
    # A replicated left row matches in at least one salt bucket, so drop its unmatched replicas.
    filtered = joined.filter(F.col("_matched") | F.isnull("_n_salts"))
    return filtered.drop("_salt", "_part", "_matched", "_n_salts")


def _with_n_salts(side: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return side.join(F.broadcast(hot_keys), hot_keys.columns[0], "left")


def _n_salts() -> Column:
    return F.coalesce("_n_salts", F.lit(1))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), _n_salts() - 1))


def audit_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row of match statistics for a join on ``key``, computed from per-key counts."""
    all_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    is_left = F.col("is_left")
    key_counts = all_keys.groupBy(key).agg(
        F.count_if(is_left).alias("n"), F.count_if(~is_left).alias("m")
    )
    has_key, n_matches = F.isnotnull(key), F.col("m")
    return key_counts.agg(
        sum_if(F.lit(True)).alias("n_left"),
        sum_if(~has_key).alias("n_null_key"),
        sum_if(has_key & (n_matches == 0)).alias("n_unmatched"),
        sum_if(has_key & (n_matches == 1)).alias("n_single"),
        sum_if(has_key & (n_matches > 1)).alias("n_multiple"),
        sum_if(~has_key | (F.col("n") == 0), n_matches).alias("n_right_unused"),
    )
