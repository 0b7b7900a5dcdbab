from pyspark.sql.functions import col, when

from strongroom.definitions import load_sql_definition
from strongroom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from strongroom.llm.jobs import exact_duplicates
from strongroom.llm.tables import read_table
from strongroom.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_documents,
    run_sql,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_max_partition_share


def run_reference_sql(docs_df):
    return run_sql(load_sql_definition("exact_duplicates"), documents=docs_df.toArrow())


def test_job_matches_reference_sql_without_python_execution(spark, data_dirs):
    docs_df = read_table(spark, data_dirs["small"], "documents")
    groups_df = exact_duplicates(spark, data_dirs["small"])
    assert_same_rows(groups_df, run_reference_sql(docs_df))
    assert not uses_python_execution(groups_df) and not uses_python_execution(
        drop_exact_duplicates(docs_df)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = documents(
        spark, [(1, "ab"), (3, "a b"), (2, "a\nb"), (None, "ab "), (4, "a b")]
    )
    assert to_multiset(drop_exact_duplicates(docs_df), "doc_id") == {(2,): 1, (4,): 1}


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_documents())
    groups_df = find_exact_duplicate_groups(with_conflicting_columns(docs_df))
    assert_same_rows(groups_df, run_reference_sql(docs_df))
    deduped_df = drop_exact_duplicates(with_conflicting_columns(docs_df))
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        groups_df.filter("kept"), "doc_id"
    )
    assert set(to_multiset(deduped_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicate_groups(docs_df).isEmpty()
        and drop_exact_duplicates(docs_df).isEmpty()
    )


def test_large_duplicate_group_does_not_skew_partitions(spark_at_scale):
    text_col = when(col("id") % 3 > 0, "same").otherwise(col("id").cast("string"))
    docs_df = materialize(
        spark_at_scale.range(30_000).select(col("id"), text_col).toDF("doc_id", "text")
    )
    duplicates_df = find_exact_duplicate_groups(docs_df).filter("group_size > 1")
    assert to_multiset(duplicates_df, "keep_id", "kept") == {
        (1, True): 1,
        (1, False): 19_999,
    }
    assert get_max_partition_share(duplicates_df) < 0.4
