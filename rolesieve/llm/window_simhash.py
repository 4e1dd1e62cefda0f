"""Spark expressions for SimHash fingerprints of word windows and their Hamming block keys.

Search uses multi-index hashing (Norouzi et al., 2012). Two fingerprints within Hamming distance
``r`` differ by at most ``r // 4`` bits in at least one of their four blocks. One side is therefore
indexed under all such variants of its blocks, and the other only looks up its own four keys.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import literal

N_BLOCKS, BLOCK_BITS = 4, 16
MAX_SIMHASH_FEATURES = 31


def window_sizes() -> Iterator[tuple[int, int]]:
    """Yield (size, stride) in words, with sizes growing by about 25% up to the array size limit."""
    size = 1
    while size < 1 << 30:
        yield size, (size + 4) // 5
        size = size + 1 if size < 5 else (size * 5 // 8 + 1) * 2


def with_bigram_hashes(texts_df: DataFrame) -> DataFrame:
    """Add a ``pairs`` column with the hash of each bigram in ``words``."""
    bigram_hashes = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    return texts_df.withColumn("pairs", bigram_hashes)


def with_window_fingerprint(windows_df: DataFrame) -> DataFrame:
    """Replace ``pairs`` with the ``fingerprint`` of the ``size`` words beginning at ``start``.

    Bigrams are used as features because a frequent unigram would make unrelated windows look
    similar. If a window has more than ``MAX_SIMHASH_FEATURES``, its smallest hashes are used
    (bottom-k sampling), which keeps the selection largely stable under edits.
    """
    start, size = F.col("start"), F.col("size")
    window_hashes = F.slice("pairs", start + 1, size - 1)
    features = (
        F.when(size == 1, F.array(F.xxhash64(F.get("words", start))))
        .when(size - 1 <= MAX_SIMHASH_FEATURES, window_hashes)
        .otherwise(F.sort_array(window_hashes))
    )
    return with_simhash(
        windows_df.withColumn("features", features).drop("pairs"), MAX_SIMHASH_FEATURES
    )


def with_simhash(windows_df: DataFrame, max_features: int) -> DataFrame:
    """Replace ``features`` with the SimHash ``fingerprint`` of up to ``max_features`` hashes.

    Bitwise full adders count all 64 bit positions in parallel. Inputs are padded to ``2^k - 1`` with
    alternating zeros and ones, so the top bit of each count is the majority; ties resolve to 0. Each
    adder layer is a separate projection, so Spark compiles every intermediate expression only once.
    """
    passthrough_cols = [name for name in windows_df.columns if name != "features"]
    n_inputs = (1 << max_features.bit_length()) - 1
    wires = [(0, f"coalesce(get(features, {i}), {-(i % 2)}L)") for i in range(n_inputs)]
    while True:
        wire_exprs = [
            f"{wire} AS wire_{index}" for index, (_, wire) in enumerate(wires)
        ]
        windows_df = windows_df.selectExpr(*passthrough_cols, *wire_exprs)
        cols_by_weight = [
            [
                f"wire_{index}"
                for index, (wire_weight, _) in enumerate(wires)
                if wire_weight == weight
            ]
            for weight in range(max_features.bit_length())
        ]
        if cols_by_weight[-1]:
            return windows_df.select(
                *passthrough_cols, F.col(cols_by_weight[-1][0]).alias("fingerprint")
            )
        wires = []
        for weight, names in enumerate(cols_by_weight):
            while len(names) >= 3:
                a, b, c, *names = names
                wires.append((weight, f"{a} ^ {b} ^ {c}"))
                wires.append((weight + 1, f"({a} & {b}) | ({c} & ({a} | {b}))"))
            wires.extend((weight, name) for name in names)


def hamming_block_keys() -> Column:
    """Return one join key per ``fingerprint`` block, packing its bits, its index and ``size``."""
    keys = []
    for block in range(N_BLOCKS):
        bits = F.shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        key_prefix = F.col("size").cast("long") * N_BLOCKS + block
        keys.append(bits.bitwiseOR(F.shiftleft(key_prefix, BLOCK_BITS)))
    return F.array(*keys)


def explode_probe_keys(windows_df: DataFrame, max_radius: int) -> DataFrame:
    """Explode to one row per ``block`` probe key, covering all fingerprints within ``radius``."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(max_radius // N_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    ]
    return (
        windows_df.withColumn("flip", F.explode(literal(flip_masks, "array<long>")))
        .filter(F.bit_count("flip") * N_BLOCKS <= F.col("radius"))
        .withColumn("block", F.explode(hamming_block_keys()))
        .withColumn("block", F.col("block").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
