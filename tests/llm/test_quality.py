import random
from collections import Counter
from statistics import median

import numpy as np
import pytest

from strongroom.llm.jobs import quality_verdicts
from strongroom.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from strongroom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    run_concurrently,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import (
    find_leaked_shuffle_files,
    list_shuffle_files,
    measure_shuffle_bytes,
)

METRIC_COLUMNS = ("doc_id", "n_words", *COUNT_COLUMNS, "base_failed")


def compute_reference_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_job_matches_reference_metrics_and_labels(spark, data_dirs):
    quality_df = quality_verdicts(spark, data_dirs["small"])
    rows = read_rows(data_dirs["small"], "documents")
    assert to_multiset(quality_df, *METRIC_COLUMNS) == Counter(
        compute_reference_metrics(r["doc_id"], r["text"]) for r in rows
    )

    kept_by_id = dict(
        quality_df.filter("not base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_rows(data_dirs["small"], "labels")
        if row["doc_id"] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.3 * len(low_quality_kept)


def test_handles_edge_case_rows(spark):
    repeated_ngram = "a b c d e " * 2
    rows = [
        *make_edge_case_documents(),
        (20, "x x x x x x"),
        (21, "x x x x x"),
        (22, repeated_ngram + prose(7, 40)),
        (23, repeated_ngram + prose(7, 39)),
        (24, "<a> #1\n \n \n<a> #1\n<a> #1 \n$%&|*"),
        (25, prose(8)),
        (25, "too short"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    quality_df, filtered_df = run_concurrently(
        lambda: assess_quality(docs_df), lambda: drop_low_quality(docs_df)
    )
    assert to_multiset(quality_df, *METRIC_COLUMNS) == Counter(
        compute_reference_metrics(*row[:2]) for row in rows
    )
    assert quality_df.filter("kept is null or kept and base_failed").isEmpty()
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        quality_df.filter("kept"), "doc_id"
    )
    assert set(to_multiset(filtered_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_perplexity_bands_reject_outliers_per_language_but_not_duplicates(spark):
    def generate_shuffled_text(seed):
        return " ".join(
            random.Random(seed).sample(split_on_whitespace(prose(seed, 300)), 300)
        )

    rows = [(seed, prose(seed, 200), "en") for seed in range(150)]
    rows += [(200 + i, prose(999, 200), "en") for i in range(150)]
    rows += [
        (400 + seed, generate_shuffled_text(seed), "free word order")
        for seed in range(5)
    ]
    rows += [(500, generate_shuffled_text(500), "en")]
    rows += [
        (600 + n, " ".join(str(1000 * n + i) for i in range(300)), "en")
        for n in range(12)
    ]
    results = assess_quality(documents(spark, rows)).collect()

    rejected = {row.doc_id: row for row in results if not row.kept}
    assert rejected.keys() == {500, *range(600, 612)}
    assert rejected[500].perplexity > rejected[500].upper_band
    assert rejected[500].shape_perplexity > rejected[500].shape_upper_band
    assert rejected[600].shape_perplexity < rejected[600].shape_lower_band
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    distinct_rows = {
        text_by_id[row.doc_id]: row for row in results if row.lang == "en"
    }.values()
    for prefix in ("", "shape_"):
        median_perplexity = median(row[f"{prefix}perplexity"] for row in distinct_rows)
        assert rejected[500][f"{prefix}upper_band"] == pytest.approx(
            2 * median_perplexity, rel=0.001
        )


def test_rejects_garbled_rare_words_in_low_resource_language(spark):
    # Synthetic texts: each noun has a frequency below 1 in 20,000, and the last text reverses every noun.
    def generate_noun_phrases(seed, nouns):
        return " ".join(
            f"el {noun}" for noun in random.Random(seed).sample(nouns, len(nouns))
        )

    nouns = [f"{first}a{second}o" for first in "bcdfglmp" for second in "dlmnrstv"]
    rows = [(seed, prose(seed, 300), "en") for seed in range(1500)]
    rows += [
        (2000 + seed, generate_noun_phrases(seed, nouns), "es") for seed in range(20)
    ]
    rows += [(3000, generate_noun_phrases(0, [noun[::-1] for noun in nouns]), "es")]
    docs_df = documents(spark, rows)
    default_results, limited_broadcast_results, retained_ids = run_concurrently(
        lambda: sorted(assess_quality(docs_df).collect()),
        lambda: sorted(
            assess_quality(docs_df, QualityRules(max_broadcast_entries=500)).collect()
        ),
        lambda: to_multiset(drop_low_quality(docs_df), "doc_id"),
    )
    assert [row.doc_id for row in default_results if not row.kept] == [3000]
    assert retained_ids == Counter(row[:1] for row in rows[:-1])
    for column in ("perplexity", "shape_perplexity"):
        assert [row[column] for row in limited_broadcast_results] == pytest.approx(
            [row[column] for row in default_results]
        )


def test_vocabulary_finds_common_words_without_shuffling_rare_words(spark):
    # Synthetic texts in which every word except "the" occurs only once.
    numbers = np.random.default_rng(0).permutation(200_000).reshape(200, -1)
    docs_df = documents(
        spark, enumerate(" the ".join(map(str, tokens)) for tokens in numbers)
    )
    vocabularies = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: vocabularies.append(Vocabulary.count(docs_df, 0.01))
    )
    assert vocabularies == [Vocabulary(("the",))]
    assert shuffle_bytes < numbers.size / 10


def test_vocabulary_counts_include_partitions_where_word_is_rare(spark):
    # Synthetic 1,000-word texts, one per partition. The vocabulary threshold is 40 occurrences.
    word_counts = [(34, 33), (2, 2), (2, 2), (2, 2)]
    texts = [
        "yes " * n_yes + "no " * n_no + "the " * (1000 - n_yes - n_no)
        for n_yes, n_no in word_counts
    ]
    docs_df = spark.sparkContext.parallelize([(text,) for text in texts], 4).toDF(
        "text string"
    )
    assert Vocabulary.count(docs_df, 0.01).words == ("the", "yes")


def test_word_model_shuffle_files_are_removed_before_counting_shapes(
    spark, monkeypatch
):
    original_count = Vocabulary.count
    baseline_files = list_shuffle_files(spark)
    leaked_file_counts = []

    def count_spy(*args):
        leaked_file_counts.append(len(find_leaked_shuffle_files(spark, baseline_files)))
        return original_count(*args)

    monkeypatch.setattr(Vocabulary, "count", count_spy)
    quality_df = assess_quality(
        documents(spark, [(seed, prose(seed)) for seed in range(20)])
    )
    assert leaked_file_counts == [0]
    assert quality_df.count() == 20


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert all(
        run_concurrently(
            assess_quality(docs_df).isEmpty, lambda: drop_low_quality(docs_df).isEmpty()
        )
    )
