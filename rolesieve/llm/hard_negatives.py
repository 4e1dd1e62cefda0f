"""Mine hard negatives for contrastive training from labelled integer vectors.

An anchor's positives are the highest-scoring rows with the same label. A hard negative has a
different label and scores nearly as high as a positive, but not so high that it is probably
mislabelled. Both searches are exact: one-bit codes give lower and upper bounds on each row's score,
and only rows that cannot be pruned by those bounds are scored, using integer arithmetic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.llm.one_bit_codes import (
    Codes,
    QuantisedQuery,
    padded_width,
    quantise_queries,
)
from rolesieve.llm.vector_tiles import (
    LONG_LIMIT,
    TILE_BYTES,
    code_matrix,
    count_tiles,
    search_blocks,
)
from rolesieve.operators.ordering import top_per_group
from rolesieve.sources.scratch import materialize

# Number of rows scored before the pruning threshold is first raised. Each later iteration doubles
# the total number of rows scored.
INITIAL_RERANK_SIZE = 32

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_POSITIVE_SCHEMA = pa.schema(dict.fromkeys(_POSITIVE_COLUMNS, pa.int64()))
_NEGATIVE_SCHEMA = pa.schema(
    dict.fromkeys((*_POSITIVE_COLUMNS, "negative_id", "negative_score"), pa.int64())
)

# Inclusive (min, max) range of accepted scores.
ScoreBand = tuple[float, float]


@dataclass(frozen=True)
class MiningSettings:
    """Positives per anchor, negatives per positive, and the score band for negatives.

    The band's limits are percentages of the positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("Needs at least one positive and one negative")

    def band(self, positive_score: int) -> ScoreBand:
        min_score = -(-self.least_percent * positive_score // 100)
        return min_score, self.most_percent * positive_score // 100


@dataclass(frozen=True)
class CodeIndex:
    """Materialized index of labelled vectors and their one-bit codes.

    ``rows`` has ``vec_id``, ``label``, ``codes``, ``signs``, ``alignments`` and ``residual``.
    """

    rows: DataFrame
    n_blocks: int
    tile_bytes: int


def build_code_index(
    vectors_df: DataFrame, levels: int = 4, tile_bytes: int = TILE_BYTES
) -> CodeIndex:
    """Compute and materialize one-bit codes for all quantised vectors that have a ``label``.

    Rows with a null label are dropped. The rest are deduplicated by id, keeping the smallest
    (label, vector) pair. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    labelled_df = vectors_df.filter(F.isnotnull("label"))
    width = padded_width(labelled_df.agg(F.max(F.size("codes"))).first()[0] or 1)

    @F.arrow_udf("signs binary, alignments binary, residual double")
    def encode(vectors: pa.Array) -> pa.Array:
        *by_level, residuals = Codes.of(code_matrix(vectors, width), levels)
        by_row = ([row.tobytes() for row in array.swapaxes(0, 1)] for array in by_level)
        names = ["signs", "alignments", "residual"]
        return pa.StructArray.from_arrays([*map(pa.array, by_row), residuals], names)

    deduplicated_df = labelled_df.groupBy("vec_id").agg(
        F.min(F.struct("label", "codes")).alias("row")
    )
    encoded_df = deduplicated_df.withColumn("coded", encode("row.codes"))
    index_df = materialize(encoded_df.select("vec_id", "row.*", "coded.*"))
    return CodeIndex(index_df, count_tiles(index_df, tile_bytes), tile_bytes)


def mine_hard_negatives(
    index: CodeIndex,
    anchor_ids_df: DataFrame,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return the top negatives within the score band for each (anchor, positive) pair.

    Anchors are the indexed rows whose ``vec_id`` appears in ``anchor_ids_df``. Each result row has
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores, which are
    inner products with the anchor. Ties are broken by smallest id, and an anchor is never its own
    positive. Positives with no negative are omitted, and empty input produces an empty result.
    The job fails if the score of one of a block's top positives overflows a long.
    """
    blocks_df = index.rows.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(index.n_blocks))
    )
    search = partial(
        search_blocks, blocks_df, index.n_blocks, tile_bytes=index.tile_bytes
    )
    vectors_df = index.rows.select("vec_id", "label", "codes")
    anchors = materialize(
        vectors_df.join(anchor_ids_df.select("vec_id"), "vec_id", "left_semi")
    )

    candidates_df = search(
        anchors, partial(_mine_block_positives, settings=settings), _POSITIVE_SCHEMA
    )
    order_by = [F.desc("positive_score"), "positive_id"]
    positives_df = (
        top_per_group(candidates_df, ["anchor_id"], order_by, settings.n_positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(
            F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
        )
    )
    paired_df = materialize(anchors.join(positives_df, "vec_id"))

    candidates_df = search(
        paired_df, partial(_mine_block_negatives, settings=settings), _NEGATIVE_SCHEMA
    )
    group_keys = ["anchor_id", "positive_id"]
    order_by = [F.desc("negative_score"), "negative_id"]
    negatives_df = top_per_group(
        candidates_df, group_keys, order_by, settings.n_negatives, "rank"
    )
    return negatives_df.select(
        *group_keys, "rank", "negative_id", "positive_score", "negative_score"
    )


@dataclass(frozen=True)
class Candidates:
    """Ids, exact vectors and one-bit codes for a subset of a block's rows."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @classmethod
    def of(cls, block: pa.Table) -> "Candidates":
        signs, alignments = (
            b"".join(block[name].to_pylist()) for name in ("signs", "alignments")
        )
        alignments = np.frombuffer(alignments).reshape(block.num_rows, -1)
        signs = np.frombuffer(signs, np.uint64).reshape(*alignments.shape, -1)
        codes = Codes(signs.swapaxes(0, 1), alignments.T, block["residual"].to_numpy())
        vectors = code_matrix(block["codes"], 64 * signs.shape[2])
        return cls(block["vec_id"].to_numpy(), vectors, codes)

    def take(self, indices: np.ndarray) -> "Candidates":
        return Candidates(
            self.ids[indices], self.vectors[indices], self.codes.take(indices)
        )

    def best_in_bands(
        self,
        anchor: np.ndarray,
        query: QuantisedQuery,
        bands: Sequence[ScoreBand],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return the top ``k`` (id, score) pairs within each score band.

        Rows are scored in descending order of upper bound. Once a band has ``k`` hits, their lowest
        score becomes its lower limit. Rows whose score bounds overlap no band are pruned.
        """
        lower, upper = self.codes.intervals(query)
        hits_by_band: list[list[tuple[int, int]]] = [[] for _ in bands]
        pending, n_scored = np.arange(len(self.ids)), 0
        while True:
            overlaps_band = np.zeros(len(pending), dtype=bool)
            for (min_score, max_score), hits in zip(bands, hits_by_band, strict=True):
                threshold = hits[-1][1] if len(hits) == k else min_score
                overlaps_band |= (
                    (upper >= float(threshold))
                    & (lower <= float(max_score))
                    & (min_score <= max_score)
                )
            if not len(eligible := np.flatnonzero(overlaps_band)):
                return hits_by_band
            n_deferred = max(len(eligible) - max(n_scored, INITIAL_RERANK_SIZE), 0)
            deferred, batch = np.split(
                eligible[np.argpartition(upper[eligible], n_deferred)], [n_deferred]
            )
            ids = self.ids[pending[batch]]
            scores = self.scores(anchor, pending[batch])
            sort_order = np.lexsort((ids, -scores))
            ids, scores = ids[sort_order], scores[sort_order]
            for (min_score, max_score), hits in zip(bands, hits_by_band, strict=True):
                in_band = np.flatnonzero((scores >= min_score) & (scores <= max_score))[
                    :k
                ]
                hits.extend(zip(ids[in_band].tolist(), scores[in_band].tolist()))
                hits[:] = sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]
            pending = pending[deferred]
            lower = lower[deferred]
            upper = upper[deferred]
            n_scored += len(batch)

    def scores(self, anchor: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute exact inner products, falling back to Python integers if int64 could overflow."""
        vectors = self.vectors[indices]
        score_bound = (
            np.abs(vectors, dtype=np.float64).max()
            * np.abs(anchor, dtype=np.float64).sum()
        )
        return vectors @ (
            anchor if score_bound < LONG_LIMIT / 2 else anchor.astype(object)
        )


def _iter_anchor_candidates(
    block: pa.Table, anchors: pa.Table, same_label: bool
) -> Iterator[tuple[Candidates, dict, np.ndarray, QuantisedQuery]]:
    """Yield (candidates, record, vector, quantised query) for each anchor.

    Candidates are the block's rows with the anchor's label if ``same_label``, otherwise the rest.
    """
    all_candidates = Candidates.of(block)
    for label in anchors["label"].unique():
        has_label = pc.equal(block["label"], label).to_numpy()
        candidates = all_candidates.take(np.flatnonzero(has_label == same_label))
        label_anchors = anchors.filter(pc.equal(anchors["label"], label))
        vectors = code_matrix(label_anchors["codes"], all_candidates.vectors.shape[1])
        records = label_anchors.drop_columns("codes").to_pylist()
        for anchor in zip(
            records,
            vectors,
            quantise_queries(vectors, len(all_candidates.codes.signs)),
            strict=True,
        ):
            yield candidates, *anchor


def _mine_block_positives(
    block: pa.Table, anchors: pa.Table, settings: MiningSettings
) -> Iterator[tuple]:
    unbounded_bands = [(-math.inf, math.inf)]
    for candidates, anchor, vector, query in _iter_anchor_candidates(
        block, anchors, same_label=True
    ):
        (hits,) = candidates.best_in_bands(
            vector, query, unbounded_bands, settings.n_positives + 1
        )
        positives = [hit for hit in hits if hit[0] != anchor["vec_id"]]
        yield from (
            (anchor["vec_id"], *hit) for hit in positives[: settings.n_positives]
        )


def _mine_block_negatives(
    block: pa.Table, anchors: pa.Table, settings: MiningSettings
) -> Iterator[tuple]:
    for candidates, anchor, vector, query in _iter_anchor_candidates(
        block, anchors, same_label=False
    ):
        bands = [settings.band(score) for _, score in anchor["positives"]]
        hits_by_band = candidates.best_in_bands(
            vector, query, bands, settings.n_negatives
        )
        for positive, hits in zip(anchor["positives"], hits_by_band, strict=True):
            yield from ((anchor["vec_id"], *positive, *hit) for hit in hits)
