"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Each benchmark item is indexed at every offset, in windows about as long as the shortest excerpt
that would count as a copy. Documents are scanned with strided sliding windows of the same sizes.
A verbatim copy therefore always contains an exact window match, and an edited copy most likely
contains one within the Hamming radius. Each match aligns the item with a document span, which is
extended on both sides and scored by shingle overlap with the whole item.

The index is broadcast, and only the spans around matches are shuffled. A benchmark too large for
one broadcast is partitioned, and the documents are scanned once per partition.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolesieve.functions.expressions import literal
from rolesieve.llm.documents import doc_id, text_or_empty
from rolesieve.llm.window_simhash import (
    BLOCK_BITS,
    N_BLOCKS,
    hamming_block_keys,
    window_sizes,
    with_window_fingerprint,
    explode_probe_keys,
    with_bigram_hashes,
)
from rolesieve.operators.frames import filter_without_pushdown, unique_column_name
from rolesieve.operators.sieve import split_by_bloom_filter
from rolesieve.sources.scratch import materialize, materialize_with_metric

# Approximate limit on the benchmark block keys and shingles broadcast at a time.
MAX_BROADCAST_KEYS = 2_000_000

_WEIGHT_STEPS = 1000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DecontaminationSettings:
    """Hamming search radius and match verification settings.

    Similarity is the fraction of an item's shingle weight contained in the aligned span. Shingles
    are weighted by inverse document frequency (IDF) across items, which down-weights shared
    boilerplate. The span is extended on each side by ``margin``, a fraction of the item's length,
    to allow for insertions. Words are lowercased runs of letters, marks and digits.

    Windows that must be intact to meet the threshold use a radius of at most three bits. A long
    insertion can push a copy beyond any radius, so ``by_halves`` also indexes half-length windows.
    """

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.8
    margin: float = 0.5
    by_halves: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.radius < BLOCK_BITS or self.shingle_words < 1:
            raise ValueError(
                "Needs a radius from 0 to 15, and shingles of at least one word"
            )
        if self.margin < 0 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Needs a margin of 0 or more, and a threshold above 0 and up to 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``similarity`` and ``first_word`` for each matching (``doc_id``, ``item_id``) pair.

    If an item matches several spans, the one with the highest overlap excluding margins is
    reported. Ties are broken by smallest Hamming distance, then earliest position. Null texts and
    texts with no words never match. An item shorter than a shingle matches wherever its words
    appear consecutively, so exclude items that are just common phrases.

    Long texts are scanned in full. Rows with the same ``doc_id``, including null, count as one
    document. Items with the same ``item_id`` are searched separately and reported once. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    tokenised_df = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    items_df = materialize(
        tokenised_df.distinct().withColumn("item", F.xxhash64("words"))
    )
    weighted_df = _with_shingle_weights(
        items_df.select("item", "words").distinct(), settings.shingle_words
    )
    weighted_df, n_shingles = materialize_with_metric(
        weighted_df, F.sum(F.size("words"))
    )
    index, n_keys = materialize_with_metric(
        _build_window_index(weighted_df, settings), F.count("*")
    )
    n_partitions = (n_keys + (n_shingles or 0)) // MAX_BROADCAST_KEYS + 1

    def find_partition_matches(partition_id: int) -> DataFrame:
        in_partition = F.pmod("item", F.lit(n_partitions)) == partition_id
        candidates_df = candidate_places(
            docs, index.filter(in_partition), settings.margin
        )
        scored_df = _score_candidates(
            candidates_df, weighted_df.filter(in_partition), settings
        )
        return materialize(
            filter_without_pushdown(
                scored_df, F.col("similarity") >= settings.threshold
            )
        )

    best_match = F.min(
        F.struct(-F.col("aligned"), "distance", "first_word", "similarity")
    )
    return (
        reduce(DataFrame.union, map(find_partition_matches, range(n_partitions)))
        .join(items_df.select("item", "item_id"), "item")
        .groupBy("doc_id", "item_id")
        .agg(*(best_match[name].alias(name) for name in ("similarity", "first_word")))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop all rows of documents flagged by ``find_contamination``, preserving every column."""
    leaked_id_col = unique_column_name(docs, "leaked")
    matches_df = find_contamination(docs, benchmark, settings)
    leaked_ids_df = materialize(matches_df.select(F.col("doc_id").alias(leaked_id_col)))
    candidates_df, clean_df = split_by_bloom_filter(docs, doc_id(), leaked_ids_df)
    return clean_df.union(
        candidates_df.join(
            leaked_ids_df, doc_id().eqNullSafe(F.col(leaked_id_col)), "left_anti"
        )
    )


def candidate_places(docs: DataFrame, index: DataFrame, margin: float) -> DataFrame:
    """Return the item's ``origin`` and surrounding words for window matches within the radius.

    Windows shifted by a word or two also match, so origins are grouped into buckets of half the
    item's length and deduplicated by smallest ``distance``. Windows whose first words differ get a
    distance penalty of 64 bits.
    """
    sizes = [size for (size,) in index.select("size").distinct().collect()]
    last_start = F.size("words") - F.col("size")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, "stride"))
    hashed_df = with_bigram_hashes(
        docs.select(doc_id().alias("doc_id"), _words().alias("words"))
    )
    windows_df = hashed_df.select("*", F.inline(_window_configs(sizes))).withColumn(
        "start", F.explode(starts)
    )

    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("sought")))
    origin = F.col("start") - F.col("offset")
    n_words = F.col("n_words")
    padding = _margin_words(margin)
    bucket_size = F.shiftright(n_words + 1, 1)
    bucket_offset = F.pmod(origin, bucket_size)
    context_start = F.greatest(F.col("cell") - padding, F.lit(0))
    context = F.slice(
        "words",
        context_start + 1,
        F.col("cell") + bucket_size + n_words + padding - context_start,
    )
    is_shifted = (_first_word_hash() != F.col("opening")).cast("long")
    closest = F.min(F.shiftleft(distance + 64 * is_shifted, 32) + bucket_offset)
    return (
        with_window_fingerprint(windows_df)
        .withColumn("block", F.explode(hamming_block_keys()))
        .join(F.broadcast(index.drop("size")), "block")
        .filter(distance <= F.col("radius"))
        .withColumn("cell", origin - bucket_offset)
        .groupBy(
            "doc_id",
            "item",
            "cell",
            context_start.alias("low"),
            context.alias("around"),
        )
        .agg(
            F.shiftright(closest, 32).alias("distance"),
            (F.col("cell") + closest % 2**32).cast("int").alias("origin"),
        )
    )


def _first_word_hash() -> Column:
    return F.hash(F.get("words", F.col("start")))


def _margin_words(margin: float) -> Column:
    return F.ceil(F.col("n_words") * margin).cast("int")


def _words() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words_col: str, width: Column) -> Column:
    """Return all shingles of ``width`` consecutive words, in text order."""
    starts = F.slice(words_col, 1, F.greatest(F.size(words_col) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, i: F.array_join(F.slice(words_col, i + 1, width), " ")
    )


def _window_configs(only: list[int] | None = None) -> Column:
    configs = [
        {"size": n, "stride": stride}
        for n, stride in window_sizes()
        if only is None or n in only
    ]
    return literal(configs, "array<struct<size:int,stride:int>>")


def _with_shingle_weights(wordings: DataFrame, shingle_words: int) -> DataFrame:
    """Add weight prefix sums (``before``) and distinct shingles per weight (``by_weight``)."""
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingles_df = wordings.select(
        "item", F.posexplode(_shingles("words", width)).alias("at", "shingle")
    )
    idf = F.log1p(F.lit(wordings.count()) / F.count_distinct("item"))
    weights_df = shingles_df.groupBy("shingle").agg(
        F.ceil(idf * _WEIGHT_STEPS).alias("weight")
    )
    cumulative_weight = F.sum("weight").over(Window.partitionBy("item").orderBy("at"))
    profiles_df = (
        shingles_df.join(weights_df, "shingle")
        .withColumn("so_far", cumulative_weight)
        .groupBy("item", "weight")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.collect_list("so_far").alias("sums"),
        )
        .groupBy("item")
        .agg(
            F.array_prepend(F.sort_array(F.flatten(F.collect_list("sums"))), 0).alias(
                "before"
            ),
            F.collect_list(F.struct("weight", "shingles")).alias("by_weight"),
            F.sum(F.col("weight") * F.size("shingles")).alias("total"),
        )
    )
    return wordings.join(profiles_df, "item").withColumn("n_words", F.size("words"))


def _build_window_index(
    weighted_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Index each item's windows by block key, skipping those that are mostly boilerplate.

    A boilerplate window has less than half the item's maximum window weight. Indexing it would
    create a candidate pair for every document and item that share the same template.
    """
    overlap = settings.shingle_words - 1
    intact_radius = min(settings.radius, N_BLOCKS - 1)
    n_effective = F.col("total") / F.array_max("by_weight.weight")
    n_required = F.ceil(n_effective * settings.threshold - _ROUNDING_TOLERANCE)
    allows_edits = (
        n_effective - overlap >= n_effective * settings.threshold - _ROUNDING_TOLERANCE
    )

    def select_window(n_shingles: Column, radius: Column) -> Column:
        max_words = F.least(n_shingles + overlap, "n_words")
        largest = F.array_max(
            F.filter(
                _window_configs(),
                lambda config: config.size + config.stride <= max_words + 1,
            )
        )
        return largest.withField("radius", radius)

    full_window = select_window(
        n_required, F.when(allows_edits, settings.radius).otherwise(intact_radius)
    )
    use_half_window = allows_edits & F.lit(settings.by_halves)
    half_window = F.when(
        use_half_window, select_window(F.ceil(n_required / 2), F.lit(intact_radius))
    )

    def compute_window_weight(start: Column) -> Column:
        last = F.size("before") - 1
        end = start + F.greatest(F.col("size") - overlap, F.lit(1))
        return F.get("before", F.least(end, last)) - F.get(
            "before", F.least(start, last)
        )

    distance_to_peak = F.abs(F.col("start") + 1 - F.col("heaviest_at"))
    windows_df = (
        with_bigram_hashes(weighted_df)
        .select("*", F.inline(F.array_compact(F.array(full_window, half_window))))
        .withColumn(
            "weights",
            F.transform(F.expr("sequence(0, n_words - size)"), compute_window_weight),
        )
        .withColumn("heaviest", F.array_max("weights"))
        .withColumn("heaviest_at", F.array_position("weights", F.col("heaviest")))
        .select("*", F.posexplode("weights").alias("start", "weight"))
        .filter(
            (2 * F.col("weight") >= F.col("heaviest"))
            | (distance_to_peak < F.col("stride"))
        )
        .select("item", "n_words", "words", "pairs", "size", "radius", "start")
        .withColumn("opening", _first_word_hash())
    )
    keyed_df = explode_probe_keys(
        with_window_fingerprint(windows_df).drop("words"), settings.radius
    )
    return keyed_df.withColumnsRenamed({"fingerprint": "sought", "start": "offset"})


def _score_candidates(
    candidates_df: DataFrame, items_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Compute each candidate's exact ``similarity``, and ``aligned`` weight excluding margins."""
    width = F.least("n_words", F.lit(settings.shingle_words))
    origin = F.col("origin")
    start = F.greatest(origin - _margin_words(settings.margin), F.lit(0))
    end = origin + F.col("n_words") + _margin_words(settings.margin)
    first_word = F.greatest(origin, F.lit(0))
    n_aligned = F.greatest(origin + F.col("n_words") - width + 1 - first_word, F.lit(0))
    aligned_shingles = F.slice("held", first_word - start + 1, n_aligned)

    def sum_matched_weight(shingles: Column) -> Column:
        def add_group_weight(acc: Column, group: Column) -> Column:
            return acc + group.weight * F.size(
                F.array_intersect(group.shingles, shingles)
            )

        return F.aggregate("by_weight", F.lit(0).cast("long"), add_group_weight)

    return (
        candidates_df.join(
            F.broadcast(items_df.select("item", "n_words", "by_weight", "total")),
            "item",
        )
        .withColumn("stretch", F.slice("around", start - F.col("low") + 1, end - start))
        .withColumn("held", _shingles("stretch", width))
        .select(
            "doc_id",
            "item",
            "distance",
            first_word.alias("first_word"),
            (sum_matched_weight(F.col("held")) / F.col("total")).alias("similarity"),
            sum_matched_weight(aligned_shingles).alias("aligned"),
        )
    )
