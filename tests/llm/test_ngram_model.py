import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strongroom.llm.domain_scoring import cross_entropy_difference
from strongroom.llm.jobs import domain_scores
from strongroom.llm.ngram_model import FALLBACK_DISCOUNTS, NgramExtractor, discounts
from strongroom.llm.parcels import RecordCodec
from strongroom.llm.vocabulary import END, START, Vocabulary
from strongroom.llm.word_shards import Layout, cut
from strongroom.llm.words import split_words
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    run_concurrently,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import measure_shuffle_bytes


def tokenize_text(vocabulary, text):
    return vocabulary.tokens(split_words(pa.array([text or ""]))).tolist()


class ExactVocabulary:
    """Assigns each distinct word a token ID without hashing, reserving one for out-of-vocabulary words."""

    def __init__(self, texts):
        words = sorted({word for text in texts for word in split_on_whitespace(text)})
        self.numbers = {word: token_id for token_id, word in enumerate(words, END + 1)}
        self.last_token = END + len(words) + 1

    def tokens(self, words):
        return np.array([self.numbers[word] for word in words.distinct.to_pylist()])[
            words.codes
        ]


class ReferenceKneserNey:
    """Textbook recursive implementation of Kneser-Ney smoothing, backed by dictionaries."""

    def __init__(self, texts, vocabulary, order):
        self.vocabulary, self.order = vocabulary, order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = (
            [START] * (self.order - 1) + tokenize_text(self.vocabulary, text) + [END]
        )
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.vocabulary.last_token - 1)
        backoff_prob = self.probability(ngram[1:])
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(n, 3)] for n in successor_counts.values())
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            successor_counts.values()
        )

    def loss(self, text):
        ngrams = Counter(self.ngrams(text))
        return (
            -sum(n * math.log(self.probability(ngram)) for ngram, n in ngrams.items())
            / ngrams.total()
        )


def assert_matches_reference_losses(scores, rows, target_texts, order):
    texts = [row[1] for row in rows]
    vocabulary = ExactVocabulary(target_texts + texts)
    for loss_column, corpus in {
        "target_loss": target_texts,
        "background_loss": texts,
    }.items():
        model = ReferenceKneserNey(corpus, vocabulary, order)
        assert sorted(row[loss_column] for row in scores) == pytest.approx(
            sorted(map(model.loss, texts)), abs=1e-5
        )
    assert Counter((row.doc_id, row.n_words) for row in scores) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    assert all(row.score == row.target_loss - row.background_loss for row in scores)


def test_discounts_are_estimated_from_count_of_counts():
    assert discounts({1: 100, 2: 50, 3: 30, 4: 15}) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        discounts({1: 3, 2: 1})
        == discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_out_of_vocabulary_words_map_to_word_shape_tokens():
    known_token, *oov_tokens = tokenize_text(
        Vocabulary(("the",)), "the cat dog Cat CAT cat. 42 extraordinary"
    )
    assert oov_tokens[0] == oov_tokens[1] and len({known_token, *oov_tokens}) == 7


def test_rejects_ngram_order_too_large_to_hash():
    with pytest.raises(ValueError, match="cannot hash"):
        NgramExtractor(Vocabulary(()), 11)


def test_reference_probabilities_sum_to_one():
    vocabulary = Vocabulary(tuple(sorted(set(split_on_whitespace(prose(0, 300))))))
    model = ReferenceKneserNey(map(prose, range(30)), vocabulary, 3)
    context = model.ngrams(prose(1))[5][:-1]
    next_tokens = range(END, vocabulary.last_token + 1)
    assert sum(
        model.probability((*context, token)) for token in next_tokens
    ) == pytest.approx(1)


def test_losses_match_reference_across_broadcast_limits(spark):
    rows = [
        (100 + seed, prose(seed, 5 * seed)) for seed in range(30)
    ] + make_edge_case_documents()
    target_texts = [prose(seed) for seed in range(50, 62)]
    docs_df = with_conflicting_columns(documents(spark, rows))

    def check_losses(order, broadcast_limit):
        scores_df = cross_entropy_difference(
            docs_df,
            documents(spark, enumerate(target_texts)),
            order=order,
            max_broadcast_entries=broadcast_limit,
        )
        assert_matches_reference_losses(scores_df.collect(), rows, target_texts, order)

    cases = [(1, 10**6), (2, 0), (3, 500), (4, 10**6)]
    run_concurrently(*(lambda case=case: check_losses(*case) for case in cases))


def test_scoring_distinguishes_rare_words_with_same_shape(spark):
    # Synthetic texts. Each animal name occurs once in the 30,000-word target corpus.
    target_texts = [prose(0, 30_000), "otter heron stoat"]
    rows = [(1, "otter heron stoat"), (2, "valve rotor shaft")]
    scores_df = cross_entropy_difference(
        documents(spark, rows), documents(spark, enumerate(target_texts))
    )
    in_domain, out_of_domain = sorted(scores_df.collect())
    assert in_domain.score < out_of_domain.score - 1
    assert_matches_reference_losses([in_domain, out_of_domain], rows, target_texts, 3)


def test_losses_match_reference_with_skewed_word_frequency(spark_at_scale):
    texts = [" ".join(f"the w{n}x{i}" for i in range(50)) for n in range(40)]
    rows = list(enumerate(texts))
    target_texts = texts[:10]
    scores_df = cross_entropy_difference(
        documents(spark_at_scale, rows),
        documents(spark_at_scale, enumerate(target_texts)),
        max_broadcast_entries=20,
    )
    assert_matches_reference_losses(scores_df.collect(), rows, target_texts, 3)


def generate_skewed_texts():
    """Generate synthetic texts with a high-frequency word, bigram and passage."""
    texts = [" ".join(f"the w{n}x{i} of the" for i in range(20)) for n in range(40)]
    return texts + ["so it goes " * 10] * 60 + [prose(seed) for seed in range(20)]


def test_losses_are_independent_of_sharding(spark):
    texts = [*generate_skewed_texts(), None]
    rows = list(enumerate(texts))
    target_texts = [*texts[:3], "and so it goes on", prose(77)]

    def score_and_verify(order, shard_ngrams):
        docs_df = documents(spark, rows)
        target_df = documents(spark, enumerate(target_texts))
        scores = cross_entropy_difference(
            docs_df, target_df, order=order, shard_ngrams=shard_ngrams
        )
        assert_matches_reference_losses(
            scores := sorted(scores.collect()), rows, target_texts, order
        )
        return scores

    cases = [(3, 10**6), (3, 1000), (1, 2000), (2, 1500), (4, 1500)]
    single_shard, multi_shard, *_ = run_concurrently(
        *(lambda case=case: score_and_verify(*case) for case in cases)
    )
    assert single_shard == multi_shard


def test_frequent_words_and_passages_do_not_skew_shards(spark):
    texts = generate_skewed_texts()
    layout = Layout.of(documents(spark, enumerate(texts)), 3, 100, shard_ngrams=200)
    shard_ids = layout.homes(cut(split_words(pa.array(texts)), 3), seed=1)
    assert max(Counter(shard_ids.tolist()).values()) < 2 * 200


def test_document_start_tokens_do_not_skew_shards(spark):
    texts = [f"a{n} b{n}" for n in range(1000)]
    layout = Layout.of(documents(spark, enumerate(texts)), 3, 100, shard_ngrams=200)
    shard_ids = layout.homes(cut(split_words(pa.array(texts)), 3), seed=1)
    assert max(Counter(shard_ids.tolist()).values()) < 2 * 200


def test_record_codec_round_trips_all_integer_widths():
    values = np.array([0, 255, 256, 2**16, 2**32 - 1, 2**32, 2**64 - 1], np.uint64)
    fields = [values, *[values[::-1]] * 4]
    codec = RecordCodec(1, 5, rising=True)
    origins, decoded = codec.unpack(codec.pack(9, np.arange(7) // 3, fields))
    assert np.array_equal(decoded, fields) and origins.tolist() == [9] * 7


@pytest.mark.parametrize("modulus", [None, 1, 3, 1000])
def test_record_codec_round_trips_power_of_two_boundaries(modulus):
    boundary_values = [
        (2**bits + offset) % 2**64 for bits in range(65) for offset in (-1, 0, 1)
    ]
    values = np.array(
        sorted(boundary_values, key=lambda value: value % (modulus or 7)), np.uint64
    )
    fields = [values, values[::-1]]
    codec = RecordCodec(1, 2, modulus=modulus)
    _, decoded = codec.unpack(codec.pack(0, values % (modulus or 7), fields))
    assert np.array_equal(decoded, fields)


def test_scoring_shuffles_few_bytes_per_word(spark):
    # Synthetic texts with almost no repeated bigrams.
    word_ids = np.random.default_rng(0).integers(3000, size=(200, 1000))
    docs_df = documents(spark, enumerate(" ".join(map(str, ids)) for ids in word_ids))
    target_df = documents(spark, [(1, "1 2 3")])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: cross_entropy_difference(docs_df, target_df).collect()
    )
    assert shuffle_bytes < 12 * word_ids.size


def test_multi_shard_scoring_shuffles_few_bytes_per_word(spark):
    # Synthetic texts with Zipf-distributed word frequencies, as in natural language.
    word_ids = (5000 ** np.random.default_rng(0).random((2000, 500))).astype(int)
    docs_df = documents(
        spark, enumerate(" ".join(map(str, ids)) for ids in word_ids)
    ).coalesce(2)
    target_df = documents(spark, [(1, "1 2 3")])
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: cross_entropy_difference(
            docs_df, target_df, shard_ngrams=50_000
        ).collect(),
    )
    assert shuffle_bytes < 6 * word_ids.size


def test_handles_empty_input(spark):
    rows = [(1, prose(1)), (2, None)]
    empty_df = documents(spark, [])
    empty_target_scores, empty_corpus_scores = run_concurrently(
        lambda: cross_entropy_difference(documents(spark, rows), empty_df).collect(),
        lambda: cross_entropy_difference(empty_df, empty_df).collect(),
    )
    assert_matches_reference_losses(empty_target_scores, rows, [], 3)
    assert empty_corpus_scores == []


def test_out_of_domain_documents_score_highest(spark, data_dirs):
    scores = dict(
        domain_scores(spark, data_dirs["small"]).select("doc_id", "score").collect()
    )
    labelled_ids = {row["doc_id"] for row in read_rows(data_dirs["small"], "labels")}
    spam_scores, clean_scores = [], []
    for row in read_rows(data_dirs["small"], "documents"):
        spam_marker_count = sum(
            row["text"].count(marker) for marker in ("!!", " | ", "$$$")
        )
        if row["doc_id"] not in labelled_ids:
            (spam_scores if spam_marker_count > 3 else clean_scores).append(
                scores[row["doc_id"]]
            )
    assert len(scores) == 1000
    assert sum(
        spam > clean for spam in spam_scores for clean in clean_scores
    ) > 0.98 * len(spam_scores) * len(clean_scores)
