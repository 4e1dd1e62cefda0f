"""Format conversations as training text with a loss mask, and compute round-trip digests."""

import hashlib
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.chat_template import ChatTemplate
from rolesieve.llm.documents import rows_to_batch, rows_of, split_batches, text_or_empty
from rolesieve.operators.joins import MAX_HOT_KEYS
from rolesieve.session import broadcast

# Size limits for the broadcast section boundaries. Reaching them enlarges sections but never
# changes a turn.
MAX_CUTS = 20_000
CUT_CHARS = 500

PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_LINE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "turn": pa.int64(),
        "line": pa.string(),
        "n_copies": pa.int64(),
    }
)
_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), *_DIGEST_TYPE])
_PART_OR_DIGEST_SCHEMA = pa.schema([*PART_SCHEMA, ("digest", _DIGEST_TYPE)])
_DIGESTS_PER_BATCH = 10_000
_CHARS_PER_BATCH = 1 << 20


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Iterable[str] = ("assistant",),
    part_chars: int = 1 << 20,
    turns_per_task: int = 20_000,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as one text per conversation.

    The result has ``conv_id``, ``text`` and ``loss_spans``, the half-open code point ranges of the
    text from ``loss_roles``. A conversation that reaches ``part_chars`` has ``is_whole`` set to
    false and continues in rows with a higher ``part``. Conversations longer than ``turns_per_task``
    are partitioned into sections of about that size, regardless of turn numbering. Turns are
    rendered and validated before the shuffle, and duplicates within a batch are shuffled as a
    single row with a count.

    Null roles and texts become empty strings, and a turn's text is never split or truncated. Null
    turn numbers sort last, ties are broken by the rendered turn, and duplicate rows produce
    repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces an empty result.
    """
    normalised_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    boundaries = broadcast(
        turns_df.sparkSession,
        _sample_section_boundaries(normalised_df, template, turns_per_task),
    )
    render = partial(_render_batches, template=template, cuts=boundaries)
    rendered_df = normalised_df.mapInArrow(render, from_arrow_schema(_LINE_SCHEMA))
    sorted_df = rendered_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "line"
    )
    assemble = partial(
        _assemble_parts,
        template=template,
        loss_roles=frozenset(loss_roles),
        part_chars=part_chars,
    )
    return sorted_df.drop("turn").mapInArrow(assemble, from_arrow_schema(PART_SCHEMA))


def compute_round_trip_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and compute a digest to validate against its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Whole conversations are hashed
    before the shuffle. Hashing is sequential, so all parts of a split conversation stream through
    one task. With no text in the loss spans, ``loss_sha256`` is the hash of the empty string.
    Empty input produces an empty result.
    """

    def digest_whole_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = [
                (
                    (*row[:3], None, None, _compute_digest([row], template))
                    if row[2]
                    else (*row, None)
                )
                for row in rows_of(batch)
            ]
            yield rows_to_batch(rows, _PART_OR_DIGEST_SCHEMA)

    def get_or_compute_digest(conv_id: int, rows: Iterator[tuple]) -> tuple:
        *first_part, digest = next(rows)
        return conv_id, *(
            digest.values()
            if digest
            else _compute_digest(chain([first_part], rows), template)
        )

    def finalise_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            get_or_compute_digest(*group)
            for group in groupby(_iter_rows(batches), itemgetter(0))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield rows_to_batch(chunk, _DIGEST_SCHEMA)

    prehashed_df = parts_df.select(PART_SCHEMA.names).mapInArrow(
        digest_whole_conversations, from_arrow_schema(_PART_OR_DIGEST_SCHEMA)
    )
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(finalise_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _sample_section_boundaries(
    turns_df: DataFrame, template: ChatTemplate, turns_per_task: int
) -> dict[int | None, list[tuple]]:
    """Return the sort keys that range-partition the longest conversations into sections.

    Boundaries are sampled from the turns by hash, so they are deterministic and account for ties
    and gaps in the turn numbering.
    """
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    hot_keys_df = turn_counts_df.where(F.col("count") > turns_per_task).orderBy(
        F.desc("count"), "long_id"
    )
    join_condition = F.equal_null("conv_id", "long_id")
    skewed_df = turns_df.join(
        F.broadcast(hot_keys_df.limit(MAX_HOT_KEYS)), join_condition, "left_semi"
    )
    row_hash = F.xxhash64(*turns_df.columns)
    prefixes = (F.left(name, F.lit(CUT_CHARS)) for name in ("role", "text"))
    sampled_df = skewed_df.where(row_hash % turns_per_task == 0).select(
        row_hash.alias("draw"), "conv_id", "turn", *prefixes
    )
    boundaries = defaultdict(list)
    for _, conv_id, turn, role, text in (
        sampled_df.distinct().orderBy("draw").take(MAX_CUTS)
    ):
        boundaries[conv_id].append(_sort_key(turn, template.render(role, text)))
    return {conv_id: sorted(keys) for conv_id, keys in boundaries.items()}


def _sort_key(turn: int | None, line: str) -> tuple[bool, int, str]:
    """Return a turn's sort key, matching the Spark sort order in ``format_conversations``."""
    return turn is None, turn or 0, line


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(map(rows_of, split_batches(batches)))


def _render_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, cuts: Broadcast
) -> Iterator[pa.RecordBatch]:
    boundaries = cuts.value
    for batch in split_batches(batches):
        lines = []
        for (conv_id, turn, role, text), n_copies in Counter(rows_of(batch)).items():
            line, section = template.render(role, text), None
            if conv_id in boundaries:
                section = bisect(boundaries[conv_id], _sort_key(turn, line))
            lines.append((conv_id, section, turn, line, n_copies))
        yield rows_to_batch(lines, _LINE_SCHEMA)


def _assemble_parts(
    batches: Iterable[pa.RecordBatch],
    template: ChatTemplate,
    loss_roles: frozenset[str],
    part_chars: int,
) -> Iterator[pa.RecordBatch]:
    parts, n_chars = [], 0
    for (conv_id, section), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        lines = chain.from_iterable(
            repeat(line, n_copies) for _, _, line, n_copies in rows
        )
        chunks = _chunk_lines(lines, part_chars)
        for part, text in enumerate(chunks, start=(section or 0) << 32):
            turns = template.parse(text)
            spans = [
                (turn.start, turn.end) for turn in turns if turn.role in loss_roles
            ]
            is_whole = section is None and part == 0 and len(text) < part_chars
            parts.append((conv_id, part, is_whole, text, spans))
            n_chars += len(text)
            if n_chars >= _CHARS_PER_BATCH:
                yield rows_to_batch(parts, PART_SCHEMA)
                parts, n_chars = [], 0
    yield rows_to_batch(parts, PART_SCHEMA)


def _chunk_lines(lines: Iterable[str], enough: int) -> Iterator[str]:
    buffer, n_chars = [], 0
    for line in lines:
        buffer.append(line)
        n_chars += len(line)
        if n_chars >= enough:
            yield "".join(buffer)
            buffer, n_chars = [], 0
    if buffer:
        yield "".join(buffer)


def _compute_digest(
    parts: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for text, spans in map(itemgetter(3, 4), parts):
        for turn in template.parse(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        n_chars += len(text)
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars
