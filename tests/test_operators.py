"""Compare skew-safe operators with their standard equivalents on data where half the rows share a key."""

import random
import statistics
import time
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, last, lead

from strongroom.operators import consolidate, ordered
from strongroom.operators.asof import asof_join
from strongroom.operators.fanout import fan_out_join
from strongroom.operators.fuzzy import find_one_edit_pairs
from strongroom.operators.joins import prefilter_by_keys, skew_join
from strongroom.operators.merge import upsert
from strongroom.operators.pick import first_per_key, flag_duplicates, top_per_key
from strongroom.operators.quantiles import compute_medians
from strongroom.operators.size import is_broadcastable
from strongroom.operators.skew import apply_partitioned_by_key
from strongroom.operators.trailing import TrailingSum, trailing_sums
from strongroom.sources.scratch import materialize
from strongroom.sources.table import LOAD_MONTH, TableSpec, group_by_partition
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    get_max_partition_share,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    count_shuffles,
)

DATED_KEYS = TableSpec(
    name="keys",
    layer="drafts",
    columns={"key": "string", "load_date": "timestamp_ntz"},
    key=("key",),
    split=LOAD_MONTH,
)


def generate_skewed_rows(hot_key):
    rng = random.Random(0)
    keys = [hot_key] * 100 + [f"k{i}" for i in range(99)] + [None]
    return [(rng.choice(keys), seq, rng.randrange(50)) for seq in range(4000)]


def stored(spark, rows):
    return materialize(
        make_df(spark, rows, key="string", turn="bigint", value="bigint")
    )


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    return stored(spark_at_scale, generate_skewed_rows("hot"))


@pytest.mark.parametrize("hot", ["hot", None])
def test_window_measures_match_native_window_and_distribute_hot_key(
    spark_at_scale, hot
):
    df = stored(spark_at_scale, generate_skewed_rows(hot))
    sparse_col = expr("if(turn % 900 = 7, turn, null)")
    actual_df = ordered.with_window_measures(
        df,
        ["key"],
        ["turn"],
        before=ordered.Lag("value"),
        after=ordered.Lead("value"),
        known=ordered.LastNonNull(sparse_col),
        so_far=ordered.RunningSum("value"),
        total=ordered.PartitionSum("value"),
    )
    window = Window.partitionBy("key").orderBy("turn")
    expected_columns = {
        "before": lag("value").over(window),
        "after": lead("value").over(window),
        "known": last(sparse_col, ignorenulls=True).over(window),
        "so_far": F.sum("value").over(window),
        "total": F.sum("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))
    assert get_max_partition_share(actual_df.filter("so_far >= 0")) < 0.35


def test_window_measures_scale_to_thousands_of_shuffle_partitions(spark_at_scale):
    df = spark_at_scale.range(200000).selectExpr("string(id div 200000) as key", "id")
    with settings(spark_at_scale, {"spark.sql.shuffle.partitions": "4000"}):
        numbered_df = ordered.with_window_measures(
            df, ["key"], ["id"], place=ordered.row_number()
        )
        start_time = time.monotonic()
        get_physical_plan(numbered_df)
        assert time.monotonic() - start_time < 10
        assert numbered_df.filter("place = id + 1").count() == 200000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark_at_scale, skewed, how):
    labels = [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("unused", "e")]
    dimension_df = make_df(spark_at_scale, labels, key="string", label="string")
    joined_df = skew_join(skewed, dimension_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", how))


def test_salted_join_distributes_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(counts_df, "key")) > 0.5
    assert get_max_partition_share(skew_join(skewed, counts_df, ["key"])) < 0.25


def test_fan_out_join_distributes_key_skewed_on_both_sides(spark_at_scale, skewed):
    keys = ["hot"] * 2100 + ["hot but unmatched"] * 600 + ["k1"] * 600 + ["k2", None]
    right_df = make_df(
        spark_at_scale, list(enumerate(keys)), partner="bigint", key="string"
    )
    actual_df = fan_out_join(skewed, right_df, ["key"])
    baseline_df = skewed.join(right_df, "key")
    checksum = ("count(*)", "sum(hash(key, turn, value, partner))")
    assert actual_df.columns == baseline_df.columns
    assert_same_rows(actual_df.selectExpr(*checksum), baseline_df.selectExpr(*checksum))
    assert (
        get_max_partition_share(baseline_df) > 0.99
        and get_max_partition_share(actual_df) < 0.35
    )


def test_small_dimension_is_broadcast(spark):
    df = stored(spark, generate_skewed_rows("hot"))
    joined_df = skew_join(
        df, make_df(spark, [("hot", "a")], key="string", label="string"), ["key"]
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(joined_df)
        and count_shuffles(joined_df) == 0
    )


@pytest.mark.parametrize(
    ("limit", "filter_bytes", "most_kept"),
    [("1m", 0, 4000), ("-1", 12_000, 4200), ("-1", 4000, 12000)],
    ids=["by keys", "by Bloom filter", "by an overfull filter"],
)
def test_prefilter_keeps_all_matching_keys_without_shuffling_history(
    spark, monkeypatch, limit, filter_bytes, most_kept
):
    monkeypatch.setattr("strongroom.operators.joins.MAX_FILTER_BYTES", filter_bytes)
    history_df = materialize(
        spark.range(40000).selectExpr("id", "md5(string(id)) as key")
    )
    keys_df = materialize(history_df.filter("id < 4000").select("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = prefilter_by_keys(history_df, keys_df)
        assert "BroadcastHashJoin" in get_physical_plan(
            filtered_df
        ) and "SortMergeJoin" not in get_physical_plan(filtered_df)
        matched_count, total_count = filtered_df.selectExpr(
            "count_if(id < 4000)", "count(*)"
        ).first()
    assert matched_count == 4000 and total_count <= most_kept


def test_prefilter_uses_bloom_filter_when_keys_are_small_only_on_disk(spark):
    history_df = materialize(spark.range(1000).selectExpr("md5(string(id)) as key"))
    keys_df = materialize(
        spark.range(200_000).selectExpr("md5(string(id % 500)) as key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert is_broadcastable(keys_df)
        filtered_df = prefilter_by_keys(history_df, keys_df)
        assert "bit_or" in get_physical_plan(filtered_df)
        assert 500 <= filtered_df.count() < 520


def test_keyed_transforms_share_one_shuffle_unless_skewed(skewed):
    def transform(df):
        deduplicated_df = first_per_key(df, ["key", "value"], ["turn"])
        return flag_duplicates(deduplicated_df, ["key"], ["turn"], "is_later")

    uniform_df = materialize(skewed.filter("key != 'hot'"))
    assert count_shuffles(transform(uniform_df)) == 3
    assert (
        count_shuffles(
            apply_partitioned_by_key(uniform_df, ["key"], transform, like=uniform_df)
        )
        == 1
    )
    assert_same_rows(
        apply_partitioned_by_key(skewed, ["key"], transform, like=skewed),
        transform(skewed),
    )


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_key(skewed, ["key"], ["turn"], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_medians_are_exact(skewed):
    values_by_key = {}
    for key, _, value in generate_skewed_rows("hot"):
        values_by_key.setdefault(key, []).append(value)
    medians = dict(
        collect_sorted_rows(
            compute_medians(skewed, ["key"], "value", "median"), "key", "median"
        )
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_asof_join_selects_latest_version_at_or_before_each_fact(
    spark_at_scale, skewed
):
    versions = [
        ("hot", 500, "a"),
        ("hot", 1501, None),
        ("hot", 3000, "c"),
        ("k1", 2000, "d"),
    ]
    versions_df = make_df(
        spark_at_scale, versions, key="string", turn="bigint", label="string"
    )
    expected = {
        seq: [
            None,
            *(
                label
                for version_key, valid_from, label in versions
                if version_key == key and valid_from <= seq
            ),
        ][-1]
        for key, seq, _ in generate_skewed_rows("hot")
    }
    assert (
        dict(
            collect_sorted_rows(
                asof_join(skewed, versions_df, ["key"], "turn"), "turn", "label"
            )
        )
        == expected
    )


def test_trailing_sums_match_brute_force(spark_at_scale):
    rows = [
        (seq, key, at(minutes=value))
        for key, seq, value in generate_skewed_rows("hot")[:600]
    ]
    df = materialize(
        make_df(spark_at_scale, rows, id="bigint", key="string", at="timestamp_ntz")
    )
    lookback = timedelta(minutes=7)
    sums_df = trailing_sums(df, "id", "key", "at", ids=TrailingSum(lookback, "id"))
    assert dict(collect_sorted_rows(sums_df, "id", "ids")) == {
        row_id: sum(
            other_id
            for other_id, other_key, other_ts in rows
            if other_key == key and ts - lookback <= other_ts < ts
        )
        for row_id, key, ts in rows
    }


def test_fuzzy_match_returns_exactly_the_pairs_at_edit_distance_one(spark):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a"😀', repeat=length)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rows = [(i, text, "NL") for i, text in enumerate(texts)] + [(-1, "ab", "DE")]
    df = make_df(spark, rows, id="int", text="string", country="string")
    matches_df = find_one_edit_pairs(df, "text", within=["country"])
    pairs = combinations(range(len(texts)), 2)
    assert sorted(collect_sorted_rows(matches_df)) == [
        (a, b) for a, b in pairs if is_one_edit_apart(texts[a], texts[b])
    ]


def test_compacts_only_partitions_that_reach_write_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(consolidate, "CROWDED_WRITES", 3)
    table = warehouse.table(DATED_KEYS)
    for load_date in [at(), at(), at(), at(days=31), at(days=31)]:
        table.append(make_df(spark, [("key", load_date)], **DATED_KEYS.columns))
    rows_before = table.read().toArrow()
    consolidate.compact_small_folders(table)
    assert [
        len(table.read_folders(folders).inputFiles())
        for folders in group_by_partition(table.folders())
    ] == [1, 2]
    assert_same_rows(table.read(), rows_before)


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    columns = DATED_KEYS.columns
    march, april, may = at(), at(days=31), at(days=61)
    existing_rows = [
        ("kept", march),
        ("kept", march),
        ("moved", april),
        ("moved", april),
        (None, april),
    ]
    table = warehouse.store(DATED_KEYS, make_df(spark, existing_rows, **columns))
    march_folders = table.folders(until=at(days=1))
    incoming_rows = [("moved", may), (None, may), ("new", may)]

    upsert(table, make_df(spark, incoming_rows, **columns))
    assert_same_rows(
        table.read(), make_df(spark, existing_rows[:2] + incoming_rows, **columns)
    )
    files = list_data_files(table.path)
    assert march_folders and table.folders(until=at(days=1)) == march_folders

    upsert(table, make_df(spark, incoming_rows, **columns))
    assert list_data_files(table.path) == files
