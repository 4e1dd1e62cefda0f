"""Learn insulting words and stems, in any language, from documents with toxicity labels."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import rows_of, split_batches
from rolesieve.llm.toxicity_grammar import INSULT, STEM_MARK, Lexicon, normalise, tokens
from rolesieve.operators.ordering import top_per_group
from rolesieve.sources.scratch import materialize

STEM_LENGTHS = range(3, 10)

_WORD_COUNT_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "n_toxic": pa.int64()}
)
_WORDS_PER_FLUSH = 400_000


@dataclass(frozen=True)
class LexiconSettings:
    """Thresholds for adding an insult to the lexicon. Words are counted once per document.

    A word or stem is a candidate if at least ``min_purity`` of its occurrences are in toxic
    documents. Each toxic document votes for its top two candidates. A candidate is selected if it
    gets ``min_firsts`` first-place votes or ``min_votes`` votes in total, which filters out words
    that merely co-occur with abuse.
    """

    min_purity: float = 0.6
    min_firsts: int = 2
    min_votes: int = 5


def learn_insults(
    examples_df: DataFrame, lexicon: Lexicon, settings: LexiconSettings
) -> dict[str, float]:
    """Learn weights for the new and known insults seen in materialized (``text``, ``toxic``) rows.

    A weight is the toxic fraction of an entry's occurrences, smoothed towards a prior: the lexicon
    weight, the weight of the word's stem, or zero. Only selected or known entries and the words
    matching selected stems are collected to the driver.
    """
    priors = {
        word: tag_weights[INSULT]
        for word, tag_weights in lexicon.items()
        if INSULT in tag_weights
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_toxic")]
    partial_counts_df = examples_df.mapInArrow(
        _count_words, from_arrow_schema(_WORD_COUNT_SCHEMA)
    )
    word_counts_df = materialize(partial_counts_df.groupBy("word").agg(*sum_exprs))
    stems = [
        F.when(
            F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit(STEM_MARK))
        )
        for n in STEM_LENGTHS
    ]
    stemmed_df = word_counts_df.where(~F.col("word").isin(*priors)).withColumn(
        "entry", F.explode(F.array_compact(F.array(*stems)))
    )
    word_entries_df = stemmed_df.union(
        word_counts_df.withColumn("entry", F.col("word"))
    )
    n, n_toxic = F.col("n"), F.col("n_toxic")
    is_candidate = (n_toxic >= settings.min_purity * n) & (
        n_toxic >= settings.min_firsts
    )
    entries_df = word_entries_df.groupBy("entry").agg(*sum_exprs)
    entries_df = materialize(
        entries_df.where(is_candidate | F.col("entry").isin(*priors))
    )

    candidates_df = word_entries_df.select("word", "entry").join(
        entries_df.where(is_candidate), "entry"
    )
    selected_entries = _select_entries_by_vote(
        examples_df.where("toxic"), candidates_df, settings
    )
    weights = {
        row.entry: (row.n_toxic + priors.get(row.entry, 0.0)) / (row.n + 1)
        for row in entries_df.where(
            F.col("entry").isin(*selected_entries, *priors)
        ).collect()
    }
    stem_matches = stemmed_df.where(F.col("entry").isin(*selected_entries)).collect()
    return weights | {
        row.word: (row.n_toxic + 2 * weights[row.entry]) / (row.n + 2)
        for row in sorted(stem_matches, key=lambda row: len(row.entry))
    }


def _select_entries_by_vote(
    toxic_df: DataFrame, candidates_df: DataFrame, settings: LexiconSettings
) -> list[str]:
    """Return the candidate entries that receive enough votes from toxic documents."""

    @F.arrow_udf("array<string>")
    def extract_words(texts: pa.Array) -> pa.Array:
        return pa.array([_words(text.as_py()) for text in texts], pa.list_(pa.string()))

    score = F.col("n_toxic") * F.col("n_toxic") / F.col("n")
    rank = F.min(F.struct(-score, -F.length("entry"), "entry")).alias("rank")
    doc_words_df = toxic_df.select(
        F.xxhash64("text"), F.explode(extract_words("text"))
    ).toDF("voter", "word")
    matches_df = (
        doc_words_df.join(candidates_df.groupBy("word").agg(rank), "word")
        .select("voter", "rank")
        .distinct()
    )
    votes_by_entry = top_per_group(matches_df, ["voter"], ["rank"], 2).groupBy(
        "rank.entry"
    )
    meets_min_firsts = F.count_if(F.col("place") == 1) >= settings.min_firsts
    tally_df = votes_by_entry.agg(
        (meets_min_firsts | (F.count("*") >= settings.min_votes)).alias("is_elected")
    )
    return [row.entry for row in tally_df.where("is_elected").collect()]


def _words(text: str) -> list[str]:
    return [word for word in set(tokens(normalise(text))) if word.isalpha()]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts, toxic_counts = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        columns = [
            list(total_counts),
            list(total_counts.values()),
            [toxic_counts[word] for word in total_counts],
        ]
        total_counts.clear()
        toxic_counts.clear()
        return pa.record_batch(columns, schema=_WORD_COUNT_SCHEMA)

    for batch in split_batches(batches):
        for text, is_toxic in rows_of(batch):
            total_counts.update(words := _words(text))
            toxic_counts.update(words if is_toxic else ())
        if len(total_counts) > _WORDS_PER_FLUSH:
            yield flush()
    yield flush()
