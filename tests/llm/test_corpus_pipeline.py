from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from strongroom.llm.tables import read_table
from strongroom.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_documents,
    run_concurrently,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_quality import compute_reference_metrics
from tests.llm.test_simhash import compute_reference_groups
from tests.support import make_arrow_table


def run_stages_sequentially(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_run_deletes_intermediate_tables_and_keeps_result(
    spark, data_dirs, monkeypatch
):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    inputs, intermediate_dfs = [], []

    def stub_stage(spark, docs_df, sf_dir):
        assert not any(map(files_exist, intermediate_dfs))
        inputs.append(docs_df)
        intermediate_dfs.append(materialize(docs_df))
        return intermediate_dfs[-1]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    result_df = corpus_pipeline.run(spark, data_dirs["tiny"])
    assert [*map(files_exist, inputs + intermediate_dfs)] == [True, False, False, False]
    assert to_multiset(result_df) == to_multiset(inputs[0])


def test_pipeline_applies_each_stage_and_handles_empty_corpus(
    spark, data_dirs, tmp_path
):
    sample_df = read_table(spark, data_dirs["tiny"], "documents").select(
        *DOCUMENT_COLUMNS
    )
    edge_case_rows = [
        (doc_id and 1000 + doc_id, *rest)
        for doc_id, *rest in make_edge_case_documents()
    ]
    longest_df = sample_df.orderBy(length("text").desc(), "doc_id").limit(10)
    edited_df = longest_df.selectExpr(
        "doc_id + 2000", "concat(text, ' Edited.')", "lang", "source"
    )
    docs_df = with_conflicting_columns(
        materialize(sample_df.union(edited_df).union(documents(spark, edge_case_rows)))
    )
    pq.write_table(
        make_arrow_table([], DOCUMENT_COLUMNS), tmp_path / "documents.parquet"
    )
    (*stage_dfs, tokens_df), empty_result_df = run_concurrently(
        lambda: run_stages_sequentially(spark, docs_df, data_dirs["tiny"]),
        lambda: corpus_pipeline.run(spark, str(tmp_path)),
    )
    assert empty_result_df.isEmpty() and empty_result_df.columns == tokens_df.columns
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        to_multiset(df, "doc_id", "text") for df in stage_dfs
    )

    assert filtered < raw and filtered.total() > 0.7 * raw.total()
    assert not any(compute_reference_metrics(*row)[-1] for row in filtered)

    assert exact_deduped < filtered
    assert exact_deduped.total() == len(
        {"".join(split_on_whitespace(text)) for _, text in filtered}
    )

    assert near_deduped < exact_deduped
    assert {row[0] for row in near_deduped} == {
        group for *_, group in compute_reference_groups(list(exact_deduped))
    }

    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    word_counts = [
        sum(len(split_on_whitespace(text)) for _, text in rows.elements())
        for rows in (mixed, near_deduped)
    ]
    assert 0.9 < word_counts[0] / word_counts[1] < 1.1

    assert to_multiset(tokens_df, "doc_id") == to_multiset(stage_dfs[-1], "doc_id")
    assert tokens_df.filter(
        "n_tokens < 10 or n_tokens != size(split(decoded, ' '))"
    ).isEmpty()
