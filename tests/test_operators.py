"""Tests for the generic operators, against brute-force results and under data skew."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rolesieve.operators import counts, frames, joins, ordering
from rolesieve.operators.crosstabs import Crosstab, crosstabs, pivot_to_sheets
from rolesieve.operators.sieve import (
    MAX_WORDS,
    SATURATION_THRESHOLD,
    prefiltered_join,
    split_by_bloom_filter,
)
from rolesieve.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    get_max_partition_fraction,
    get_query_plan,
    rows,
    settings,
    table,
)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, position, value) rows: about 50% share a key and 25% have a null key."""
    rng = random.Random(6)
    keys = [rng.choice([7, 7, None, rng.randrange(300)]) for _ in range(3_000)]
    records = [
        (key, pos, rng.choice(["a", "b", "B", None])) for pos, key in enumerate(keys)
    ]
    return rng.sample(records, len(records))


def make_events_df(spark, events):
    return table(spark, "key bigint, at int, value string", events)


def test_optional_columns_are_added_skipped_or_resolved_by_alias(spark):
    df = table(spark, "b string, c string", [(None, "filled")])
    assert rows(frames.ensure_columns(df, ["a", "b"])) == [(None, "filled", "")]
    assert frames.select_existing(df, ["c", "a", "b"]).columns == ["c", "b"]
    resolved = frames.resolve_columns(
        df, {"x": ["a", "b", "c"], "y": ["a"]}, {"y": "default"}
    )
    assert rows(df.select(resolved["x"], resolved["y"])) == [(None, "default")]
    with pytest.raises(frames.MissingColumnError, match="y .one of a, z."):
        frames.resolve_columns(df, {"y": ["a", "z"]})


def test_union_aligns_by_name(spark):
    dfs = [
        table(spark, "a int, b int", [(1, 2)]),
        table(spark, "c int, a int", [(3, 4)]),
    ]
    assert rows(frames.union_by_name(dfs)) == [(1, 2, None), (4, None, 3)]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(frames.collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(frames.TooManyRowsError):
        frames.collect_at_most(spark.range(6), 5, "rows")


@pytest.mark.parametrize("n_row_groups", [1, 500])
def test_scan_is_repartitioned_only_with_few_row_groups(spark, tmp_path, n_row_groups):
    path = tmp_path / "ids.parquet"
    ids = pa.table({"id": range(500_000)})
    pq.write_table(ids, path, row_group_size=len(ids) // n_row_groups)
    with settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        plan = get_query_plan(
            frames.repartition_small_scan(spark.read.parquet(str(path)), "id")
        )
    assert ("Exchange" in plan) == (
        n_row_groups < spark.sparkContext.defaultParallelism
    )


def test_filter_without_pushdown_evaluates_expression_once(spark):
    df = spark.range(50).withColumn("digest", F.md5(F.col("id").cast("string")))
    condition = F.col("digest").contains("ab") | F.when(
        F.col("id") > 9, F.col("digest") < "4"
    )
    assert rows(frames.filter_without_pushdown(df, condition)) == rows(
        df.filter(condition)
    )
    assert (
        get_query_plan(frames.filter_without_pushdown(df, condition)).count("md5(") == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_key_prefilter_broadcasts_only_small_key_sets_and_never_shuffles(
    spark, monkeypatch
):
    keys_df = table(spark, "id bigint", [(3,), (3,), (None,), (6,)])
    large_df = spark.range(100)
    filtered_df = joins.build_key_prefilter(keys_df, "id")(large_df)
    assert rows(filtered_df) == [
        (3,),
        (6,),
    ] and "hashpartitioning" not in get_query_plan(filtered_df)
    assert joins.build_key_prefilter(keys_df.filter("id IS NULL"), "id")(
        large_df
    ).isEmpty()
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    filtered_df = joins.build_key_prefilter(keys_df, "id")(large_df)
    assert rows(filtered_df) == [
        (3,),
        (4,),
        (5,),
        (6,),
    ] and "Exchange" not in get_query_plan(filtered_df)


def test_rollup_distinguishes_null_values_from_missing_rows(spark):
    first_df = table(
        spark, "k int, v string", [(1, "b"), (1, "B"), (1, "b"), (2, None), (None, "x")]
    )
    second_df = table(spark, "k int, n int", [(3, 10), (3, 9)])
    rollup_df = joins.rollup_values(
        "k", {"first": (first_df, "v"), "second": (second_df, "n")}
    )
    assert rows(rollup_df) == [(1, "B; b", None), (2, "", None), (3, None, "10; 9")]


def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, events, as_if_large
):
    left = make_events_df(spark, events)
    right = table(
        spark, "key bigint, name string", [(7, "x"), (7, "y"), (8, "z"), (None, "n")]
    )
    joined_df = joins.salted_left_join(
        left, right, "key", joins.find_hot_keys(left, "key", 20), "at"
    )
    assert rows(joined_df) == rows(left.join(right, "key", "left"))
    partition_sizes = Counter(
        pid for pid, *_ in rows(joined_df.select(F.spark_partition_id(), "*"))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_deduplicate_keep_last_preserves_whole_rows_and_is_idempotent(
    spark, events, as_if_large
):
    expected = {
        key: (key, pos, value) for key, pos, value in sorted(events, key=lambda e: e[1])
    }
    deduplicated_df = ordering.deduplicate_keep_last(
        make_events_df(spark, events), "key", ["at"]
    )
    assert set(rows(deduplicated_df)) == set(expected.values())
    assert rows(ordering.deduplicate_keep_last(deduplicated_df, "key", ["at"])) == rows(
        deduplicated_df
    )


def test_value_history_merges_keys_across_partitions(spark, events, as_if_large):
    values_by_key = defaultdict(list)
    for key, _, value in sorted(events, key=lambda event: event[1]):
        values_by_key[key].append(value)
    expected = {
        (
            key,
            values[0],
            values[-1],
            len(values),
            sum(a != b for a, b in pairwise(values)),
        )
        for key, values in values_by_key.items()
    }
    history_df = ordering.summarize_value_history(
        make_events_df(spark, events), "key", ["at"], F.col("value")
    )
    assert set(rows(history_df)) == expected


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_per_group_matches_full_sort(spark, events, as_if_large, k):
    groups = defaultdict(list)
    for key, pos, _ in sorted(events, key=lambda event: -event[1]):
        groups[key].append(pos)
    expected = sorted(
        (pos, rank)
        for group in groups.values()
        for rank, pos in enumerate(group[:k], 1)
    )
    ranked_df = ordering.top_per_group(
        make_events_df(spark, events), ["key"], [F.desc("at")], k
    )
    assert rows(ranked_df, "at", "place") == expected


def test_top_k_with_two_level_merge_matches_full_sort(spark, events, monkeypatch):
    df = make_events_df(spark, events).repartition(8)
    order = [F.desc("value"), "at"]
    expected = rows(df.orderBy(*order).limit(100))
    monkeypatch.setattr(ordering, "MERGE_FAN_IN", 2)
    top_k_df = ordering.top_k_rows(df, "at", order, 100)
    assert rows(top_k_df) == expected
    assert re.search(r"hashpartitioning\(at#\d+, 2\)", get_query_plan(top_k_df))


def test_shuffled_row_numbers_depend_only_on_keys_and_seed(spark, as_if_large):
    def get_row_numbers(df, seed=1):
        return rows(
            ordering.with_shuffled_row_number(df, "id", seed, "position"),
            "id",
            "position",
        )

    baseline = get_row_numbers(spark.range(1_000))
    positions = [position for _, position in baseline]
    assert sorted(positions) == list(range(1, 1_001)) != positions
    assert get_row_numbers(spark.range(1_000), seed=2) != baseline
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert get_row_numbers(spark.range(999, -1, -1, 5)) == baseline


def test_top_values_break_ties_at_cutoff_by_value(spark):
    df = table(
        spark, "a string, b string", [("x", ""), ("x", ""), ("b", None), ("B", None)]
    )
    assert rows(counts.top_values(df, {"a": 2, "b": 5})) == [
        ("a", 1, "x", 2),
        ("a", 2, "B", 1),
        ("b", 1, "", 2),
    ]


def test_duplicate_audit_counts_null_as_one_value(spark):
    ids_df = table(spark, "id int", [(1,), (1,), (1,), (2,), (None,), (None,)])
    assert rows(counts.audit_duplicates(ids_df, ["id"])) == [("id", 6, 3, 3, 2)]


def test_crosstab_supports_high_cardinality_on_either_axis(spark, events, as_if_large):
    df = make_events_df(spark, events)
    n_cells = len({key for key, *_ in events}) * len({value for *_, value in events})
    for crosstab in (Crosstab("key", "value"), Crosstab("value", "key")):
        long_rows = rows(crosstabs(df, {"t": crosstab}))
        assert sum(kind == "cell" for _, kind, *_ in long_rows) == n_cells
        totals = Counter()
        for _, kind, _, _, n in long_rows:
            totals[kind] += n
        assert totals == dict.fromkeys(
            ["cell", "row_total", "column_total", "total"], len(events)
        )


@pytest.mark.parametrize("changes", [{}, {"spark.sql.autoBroadcastJoinThreshold": -1}])
@pytest.mark.parametrize(("n_rows", "n_columns"), [(3_000, 2_000), (2, 40_000)])
def test_large_crosstab_is_zero_filled_across_partitions(
    spark, changes, n_rows, n_columns
):
    n = max(n_rows, n_columns)
    df = spark.range(n).selectExpr(f"id % {n_rows} AS r", f"id % {n_columns} AS c")
    with settings(spark, changes):
        cells_df = crosstabs(df, {"t": Crosstab("r", "c")}).filter("kind = 'cell'")
        stats_df = cells_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(cells_df.n == 0), F.sum("n")
        )
        _, zeros, sums = zip(*stats_df.collect(), strict=True)
    assert (
        sum(zeros) == n_rows * n_columns - n
        and sum(sums) == n
        and max(zeros) < 0.2 * sum(zeros)
    )


def test_tiled_crosstab_emits_each_cell_once(spark, events, monkeypatch):
    monkeypatch.setattr("rolesieve.operators.crosstabs.TILE_SIDE", 8)
    pair_counts = Counter(
        ("" if key is None else str(key), str(pos % 30)) for key, pos, _ in events
    )
    axes = [sorted(set(axis)) for axis in zip(*pair_counts, strict=True)]
    specs = {
        "t": Crosstab("key", F.col("at") % 30),
        "none": Crosstab("key", "at", F.lit(False)),
    }
    result_df = crosstabs(make_events_df(spark, events), specs)
    expected = [("t", "cell", *pair, pair_counts[pair]) for pair in product(*axes)]
    assert rows(result_df.filter("kind = 'cell'")) == expected
    assert rows(result_df.filter("crosstab = 'none'")) == [
        ("none", "total", "All", "All", 0)
    ]


def test_wide_crosstab_is_split_across_sheets(spark):
    df = table(
        spark, "r string, c string", [*zip("xxyyy", "ab🚀ｚa", strict=True), ("y", "B")]
    )
    long_df = materialize(crosstabs(df, {"t": Crosstab("r", "c")}))
    sheets = [
        (sheet.columns, sheet.collect())
        for sheet in pivot_to_sheets(long_df, "t", "r", 2)
    ]
    assert sheets == [
        (["r", "B", "a", "All"], [("x", 0, 1, 2), ("y", 1, 1, 4), ("All", 1, 2, 6)]),
        (["r", "b", "ｚ", "All"], [("x", 1, 0, 2), ("y", 0, 1, 4), ("All", 1, 1, 6)]),
        (["r", "🚀", "All"], [("x", 0, 2), ("y", 1, 4), ("All", 1, 6)]),
    ]
    assert len(list(pivot_to_sheets(long_df, "t", "r", values_per_sheet=5))) == 1


def test_wide_crosstab_resolves_column_name_collisions(spark):
    df = table(
        spark,
        "r string, c string",
        [("All", "x"), ("b", "X"), ("b", None), ("b", "All")],
    )
    (wide_df,) = pivot_to_sheets(
        crosstabs(df, {"t": Crosstab("r", "c")}), "t", row_header="r"
    )
    assert wide_df.columns == ["r", "(blank)", "All_", "X", "x_", "All"]
    assert wide_df.collect() == [
        ("All", 0, 0, 0, 1, 1),
        ("b", 1, 1, 1, 0, 3),
        ("All", 1, 1, 1, 1, 4),
    ]


def test_salted_join_distributes_right_side_hot_keys_without_losing_rows(
    spark, as_if_large
):
    left = table(
        spark, "key bigint, l int", [(7, 1), (7, 2), (8, 3), (9, 4), (None, 5)]
    )
    right = spark.range(4_000).selectExpr("if(id < 3999, 7L, 8L) AS key", "id AS r")
    left_hot_keys, right_hot_keys = (
        joins.find_hot_keys(df, "key", rows_per_salt=50) for df in (left, right)
    )
    joined_df = joins.salted_left_join(
        left, right, "key", left_hot_keys, "l", right_hot_keys, "r"
    )
    assert rows(joined_df, "key", "l", "r") == rows(left.join(right, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 0.4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(20_000).selectExpr(
        "int(nullif(id, 5)) AS id", "id AS _word", "id AS _BITS"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        probe_df, "id", spark.range(0, 20_000, 10)
    )
    candidate_keys = {key for (key,) in rows(candidates_df, "id")}
    assert candidate_keys >= set(range(0, 20_000, 10)) and len(candidate_keys) < 2_400
    assert (
        candidates_df.columns == probe_df.columns
        and len(candidate_keys) + unmatched_df.count() == 20_000
    )
    assert split_by_bloom_filter(probe_df, "id", spark.range(0)).maybe.isEmpty()


def test_duplicate_keys_do_not_enlarge_bloom_filter(spark):
    probe_df = spark.range(20_000)
    unique_df = spark.range(0, 20_000, 10)
    duplicated_df = spark.range(40_000).selectExpr("id % 2000 * 10")
    assert rows(split_by_bloom_filter(probe_df, "id", duplicated_df).maybe) == rows(
        split_by_bloom_filter(probe_df, "id", unique_df).maybe
    )


def test_bloom_filter_is_built_only_between_broadcast_and_saturation_thresholds(spark):
    probe_df = spark.range(10**4)
    build_df = materialize(spark.range(5))

    def check_join_and_get_plan(n_build_rows: int) -> str:
        assert rows(prefiltered_join(probe_df, build_df, "id", n_build_rows)) == rows(
            build_df
        )
        return get_query_plan(prefiltered_join(probe_df, build_df, "id", n_build_rows))

    assert not re.search("bit_or|hashpartitioning", check_join_and_get_plan(5))
    with settings(spark, LARGE_DATA_CONF):
        assert "bit_or" in check_join_and_get_plan(
            5
        ) and "Broadcast" not in check_join_and_get_plan(
            SATURATION_THRESHOLD * MAX_WORDS
        )
