import pytest
from pyspark.sql.functions import col, count, count_distinct

from strongroom.llm.bloom import BloomFilter, deduplicate_by_key, anti_join
from tests.llm.support import to_multiset
from tests.support import count_shuffles


@pytest.fixture
def key(spark):
    return col("id")


def test_filter_has_no_false_negatives_and_few_false_positives(spark, key):
    unmatched_df, candidates_df = BloomFilter.of(spark.range(5000), key).split(
        spark.range(100_000), key
    )
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.count() < 5500
    assert unmatched_df.count() + candidates_df.count() == 100_000
    assert count_shuffles(unmatched_df) == count_shuffles(candidates_df) == 0


def test_duplicate_filter_flags_all_duplicates_and_few_unique_rows(spark, key):
    df = spark.range(50_000).union(spark.range(500))
    _, candidates_df = BloomFilter.of_repeats(df, key).split(df, key)
    assert candidates_df.filter("id < 500").count() == 1000
    assert candidates_df.count() < 1300


def test_deduplication_is_exact_when_filter_size_is_capped(spark, key):
    df = spark.range(30_000).union(spark.range(20_000))
    assert BloomFilter.of_repeats(df, key, max_bytes=4096).pages.count() == 1
    deduped_df = deduplicate_by_key(df, key, key, max_bytes=4096)
    assert tuple(deduped_df.agg(count("*"), count_distinct("id")).first()) == (
        30_000,
        30_000,
    )


def test_anti_join_retains_false_positives(spark, key):
    unmatched_df = anti_join(spark.range(60_000), key, spark.range(0, 60_000, 3))
    assert to_multiset(unmatched_df) == {(i,): 1 for i in range(60_000) if i % 3}
