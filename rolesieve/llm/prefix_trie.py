"""Build a trie of shared conversation prefixes by bottom-up aggregation.

The roll-up starts at the deepest level. At each depth, conversations that end there are merged with
the parents of the nodes one level below. Identical prefixes become one node, whose subtree metrics
are complete at that point, so the full list of prefixes is never materialized or shuffled.

With one shuffle per depth, a single long conversation would cost hundreds of shuffles. Instead,
conversations are sorted by their turns and range-partitioned, and one task rolls each range up to
the root. Conversations that share a prefix are contiguous, so only nodes on the path to a range's
first or last conversation can span ranges. These few nodes stay open (partially aggregated) and are
merged with those of adjacent ranges. A very common prefix or conversation simply spans many ranges.
"""

import hashlib
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.functions.text import or_empty
from rolesieve.llm.documents import rows_to_batch, rows_of, split_batches
from rolesieve.operators.frames import union_by_name
from rolesieve.operators.joins import find_hot_keys, salted_left_join
from rolesieve.sources.scratch import materialize

KEY_BYTES = 16
RANGE_BYTES = 1 << 20
# Open nodes from 2**FAN_IN_BITS adjacent tasks are merged together.
FAN_IN_BITS = 8

METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33
_PREFIX_COLUMNS = ("node_key", "parent_key", "turn_key", "depth", "n_words")
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(_PREFIX_COLUMNS[:3], pa.binary())
    | dict.fromkeys(
        (*_PREFIX_COLUMNS[3:], "conv_id", *METRIC_COLUMNS, "parent_conv_id"), pa.int64()
    )
    | {
        "ended": pa.list_(pa.int64()),
        "above_first": pa.bool_(),
        "above_last": pa.bool_(),
    }
    | {"place": pa.int64()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix, plus the conversations ending at each.

    Each node has a ``node_key``, ``parent_key`` and ``depth``; the ``turn_key`` and ``n_words`` of
    its last turn; ``conv_id`` and ``parent_conv_id``, the minimum conversation id under the node
    and under its parent; and the counts ``n_convs`` and ``n_children``. Two metrics cover its
    subtree, including the node itself: ``n_leaves``, and ``saved_tokens``, the number of words
    saved by storing each node once.

    ``endings`` has ``node_key`` and ascending ``conv_ids``. Long lists are split across rows.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` (null for the root)."""
        content_cols = (or_empty(name).alias(name) for name in ("role", "text"))
        keyed_turns = turns.select(
            "conv_id", F.unhex(_turn_digest()).alias("turn_key"), *content_cols
        )
        return self.nodes.join(keyed_turns.distinct(), ["conv_id", "turn_key"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the hash of each node's ``endings`` as comma-separated decimal ids.

        Hashing is sequential, so one task streams a node's id chunks, holding only one at a time.
        """
        first_id = F.get("conv_ids", 0)
        id_chunks = self.endings.repartition("node_key").sortWithinPartitions(
            "node_key", first_id
        )
        digests = id_chunks.mapInArrow(
            _hash_endings, "node_key binary, ends_sha256 string"
        )
        defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, "node_key", "left").fillna(defaults)


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    ``conv_ids`` can add conversations that have no turns. Turns are ordered by number, nulls first,
    with ties broken by content hash. Duplicate rows count as repeated turns. A null role or text is
    treated as empty. Rows with a null id and extra columns are ignored. With no conversations, the
    trie has no nodes, not even a root. Words are split on ASCII whitespace.

    Texts of any length are compared by 128 bits of their SHA-256 and never shuffled. Each
    conversation is shuffled as one row with 24 bytes per turn.
    """
    sort_cols = ("path", "conv_id")
    ranges = (
        _build_paths(turns, conv_ids)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    indexed = ranges.withColumn("place", F.monotonically_increasing_id())
    rolled_up = materialize(
        indexed.mapInArrow(_roll_up_ranges, from_arrow_schema(_NODE_SCHEMA))
    )
    endings = rolled_up.where(F.size("ended") > 0).select(
        "node_key", F.col("ended").alias("conv_ids")
    )

    boundary_nodes = _resolve_open_nodes(rolled_up.where(_is_open()))
    nodes = rolled_up.where(~_is_open()).union(boundary_nodes)
    # Backfill parent_conv_id for children of open nodes, whose minimum id is only known now.
    parents = boundary_nodes.select("node_key", "conv_id").toDF(
        "parent_key", "parent_conv_id"
    )
    unresolved = nodes.where(F.isnull("parent_conv_id")).drop("parent_conv_id")
    hot_keys = find_hot_keys(unresolved, "parent_key")
    backfilled = salted_left_join(
        unresolved, parents, "parent_key", hot_keys, "node_key"
    )
    all_nodes = nodes.where(F.isnotnull("parent_conv_id")).unionByName(backfilled)
    return PrefixTrie(
        all_nodes.select(
            *_PREFIX_COLUMNS, "conv_id", "parent_conv_id", *METRIC_COLUMNS
        ),
        endings,
    )


class _Prefix(NamedTuple):
    """The attributes common to all conversations that share a prefix."""

    node_key: bytes
    parent_key: bytes | None
    turn_key: bytes | None
    depth: int
    n_words: int


@dataclass(slots=True)
class _Node:
    """A prefix with metrics aggregated over conversations ending there and its closed children."""

    step: _Prefix
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    parent_conv_id: int | None = None
    ended: list[int] = field(default_factory=list)
    steps: Sequence[_Prefix] = ()

    def absorb(self, other: "_Node", n_children: int) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens

    def close(self) -> None:
        """Add this node to its subtree metrics once all its conversations have been counted."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.step.n_words


def _roll_up(nodes: Iterable[_Node], open_keys: Container[bytes]) -> Iterator[_Node]:
    """Aggregate metrics bottom-up, yielding the merged nodes and their ancestors, deepest first."""
    by_depth = defaultdict(list)
    for node in nodes:
        by_depth[node.step.depth].append(node)
    children: Iterable[_Node] = ()
    for depth in range(max(by_depth), -1, -1):
        level: dict[bytes, _Node] = {}
        for node in by_depth.pop(depth, ()):
            if (existing := level.setdefault(node.step.node_key, node)) is not node:
                existing.absorb(node, node.n_children)
        for child in children:
            if (key := child.step.parent_key) not in level:
                level[key] = _Node(child.steps[depth], child.conv_id, steps=child.steps)
            if child.step.node_key not in open_keys:
                level[key].absorb(child, n_children=1)
        for child in children:
            if (key := child.step.parent_key) not in open_keys:
                child.parent_conv_id = level[key].conv_id
            yield child
        for key, node in level.items():
            if key not in open_keys:
                node.close()
        children = level.values()
    yield from children


def _roll_up_batch(
    nodes: Iterable[_Node], above_first: set[bytes], above_last: set[bytes], place: int
) -> pa.RecordBatch:
    get_fields = attrgetter("conv_id", *METRIC_COLUMNS, "parent_conv_id", "ended")
    rows = (
        (
            *node.step,
            *get_fields(node),
            node.step[0] in above_first,
            node.step[0] in above_last,
            place,
        )
        for node in _roll_up(nodes, above_first | above_last)
    )
    return rows_to_batch(rows, _NODE_SCHEMA)


def _roll_up_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, RANGE_BYTES):
        terminals = []
        for (path, word_counts), group in groupby(rows_of(batch), itemgetter(1, 2)):
            ids = [conv_id for conv_id, *_ in group]
            prefixes = _list_prefixes(path, word_counts)
            terminals.append(
                _Node(prefixes[-1], ids[0], len(ids), ended=ids, steps=prefixes)
            )
        boundary_keys = (
            {prefix.node_key for prefix in node.steps}
            for node in (terminals[0], terminals[-1])
        )
        yield _roll_up_batch(terminals, *boundary_keys, batch["place"][0].as_py())


def _merge_adjacent_ranges(opened: pa.Table, is_last: bool) -> pa.Table:
    """Merge the open nodes of adjacent ranges. Only nodes on the outer boundaries can stay open."""
    rows = opened.sort_by("place").to_pylist()
    boundary_keys = (
        {
            row["node_key"]
            for row in rows
            if not is_last and row[flag] and row["place"] == position
        }
        for flag, position in (
            ("above_first", rows[0]["place"]),
            ("above_last", rows[-1]["place"]),
        )
    )
    get_prefix = itemgetter(*_PREFIX_COLUMNS)
    get_metrics = itemgetter("conv_id", *METRIC_COLUMNS)
    nodes = (_Node(_Prefix(*get_prefix(row)), *get_metrics(row)) for row in rows)
    return pa.table(_roll_up_batch(nodes, *boundary_keys, rows[0]["place"]))


def _resolve_open_nodes(opened: DataFrame) -> DataFrame:
    """Tree-aggregate open nodes over increasingly large groups of ranges until all are closed."""
    max_position = opened.agg(F.max("place")).first()[0] or 0
    shift, closed, is_last = _ROW_BITS, [], False
    while not is_last:
        shift += FAN_IN_BITS
        is_last = not max_position >> shift
        merged = materialize(_merge_by_range_group(opened, shift, is_last))
        closed.append(merged.where(~_is_open()))
        opened = merged.where(_is_open())
    return union_by_name(closed)


def _merge_by_range_group(opened: DataFrame, shift: int, is_last: bool) -> DataFrame:
    merge_fn = partial(_merge_adjacent_ranges, is_last=is_last)
    range_groups = opened.drop("ended").groupBy(F.shiftright("place", min(shift, 63)))
    return range_groups.applyInArrow(
        lambda table: merge_fn(table), from_arrow_schema(_NODE_SCHEMA)
    )


def _is_open() -> Column:
    return F.col("above_first") | F.col("above_last")


def _turn_digest() -> Column:
    role = or_empty("role")
    length_prefixed = F.concat_ws(":", F.octet_length(role), role, or_empty("text"))
    return F.substring(F.sha2(length_prefixed, 256), 1, 2 * KEY_BYTES)


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn keys (``path``) and word counts (``words``)."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    n_words = F.regexp_count(or_empty("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    turn_struct = F.struct(
        "turn", _turn_digest().alias("digest"), n_words.alias("n_words")
    )
    rows = turns.select(conv_id, turn_struct.alias("step"))
    if conv_ids is not None:
        rows = union_by_name([rows, conv_ids.select(conv_id)])
    return (
        rows.where(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.array_join("steps.digest", "")).alias("path"),
            F.col("steps.n_words").alias("words"),
        )
    )


def _list_prefixes(path: bytes, word_counts: Sequence[int]) -> list[_Prefix]:
    """Return a conversation's prefixes in depth order, from the root to the full conversation."""
    hasher = hashlib.blake2b(digest_size=KEY_BYTES)
    prefixes = [_Prefix(hasher.digest(), None, None, 0, 0)]
    for depth, n_words in enumerate(word_counts, start=1):
        hasher.update(turn_key := path[(depth - 1) * KEY_BYTES : depth * KEY_BYTES])
        prefixes.append(
            _Prefix(hasher.digest(), prefixes[-1].node_key, turn_key, depth, n_words)
        )
    return prefixes


def _hash_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"node_key": pa.binary(), "ends_sha256": pa.string()})
    current_key, hasher = None, hashlib.sha256()
    for batch in batches:
        finished = []
        for key, id_chunk in zip(
            batch["node_key"].to_pylist(), batch["conv_ids"], strict=True
        ):
            if key == current_key:
                hasher.update(b",")
            else:
                finished += [(current_key, hasher.hexdigest())] if current_key else []
                current_key, hasher = key, hashlib.sha256()
            hasher.update(",".join(map(str, id_chunk.values.to_numpy())).encode())
        yield rows_to_batch(finished, schema)
    yield rows_to_batch(
        [(current_key, hasher.hexdigest())] if current_key else [], schema
    )
