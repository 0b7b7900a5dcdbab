"""Toxic span tagging tests. The insults are invented words."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from strongroom.llm import chain_crf
from strongroom.llm.jobs import toxicity_scores
from strongroom.llm.toxicity import (
    SPANS_TYPE,
    TrainingConfig,
    tag_toxic_spans,
    train_on_documents,
    train_on_spans,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    prose,
    read_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import make_df

INSULTS = ("grobnik", "zarfhead", "quindle")
FAST_TRAINING = TrainingConfig(steps=60)


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = split_on_whitespace(prose(seed))
    for insult in rng.sample(INSULTS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def compute_brute_force_marginals(scores, transitions):
    tag_sequences = np.array(list(product((0, 1), repeat=len(scores))), int)
    padded = np.pad(tag_sequences, ((0, 0), (1, 1)))
    weights = np.exp(
        tag_sequences @ scores + transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
    )
    return weights @ tag_sequences / weights.sum()


def extract_tagged_spans(docs_df, tagger, texts):
    spans_by_id = dict(
        tag_toxic_spans(docs_df, tagger).select("doc_id", "spans").collect()
    )
    return [
        [text[start:end] for start, end in spans_by_id[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_marginals_match_per_document_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2))
    scores_per_doc = [3 * rng.normal(size=n) for n in (7, 0, 1, 10)]
    chain, expected = [chain_crf.BOUNDARY_SCORE], [0]
    for scores in scores_per_doc:
        chain += [*scores, chain_crf.BOUNDARY_SCORE]
        expected += [*compute_brute_force_marginals(scores, transitions), 0]
    assert chain_crf.marginals(np.array(chain), transitions) == pytest.approx(expected)


def test_marginals_stay_finite_for_long_chains_with_extreme_scores():
    scores = np.array(
        [
            chain_crf.BOUNDARY_SCORE,
            *[900.0, 900.0, -900.0] * 100_000,
            chain_crf.BOUNDARY_SCORE,
        ]
    )
    marginals = chain_crf.marginals(scores, np.array([[0.0, -9.0], [-3.0, 4.0]]))
    assert np.allclose(marginals, scores > 0)


def test_train_on_spans_learns_toxic_phrases_of_benign_words(spark):
    rows = [("no spans", None), (None, [])]
    for seed in range(60):
        prefix = f"{prose(seed, 9)} "
        rows.append(
            (f"{prefix}wet sock {prose(-seed, 9)}", [(len(prefix), len(prefix) + 8)])
        )
        rows.append((f"{prefix}wet {prose(seed + 99, 4)} sock {prefix}", []))
    tagger = train_on_spans(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}"), FAST_TRAINING
    )
    texts = ["😀 you  wet\nsock today", "a wet day without a sock on"]
    assert extract_tagged_spans(documents(spark, enumerate(texts)), tagger, texts) == [
        ["wet\nsock"],
        [],
    ]


def test_train_on_documents_learns_spans_despite_edge_case_rows(spark):
    rows = [
        (100 + n, generate_toxic_text(n) if n % 4 == 0 else prose(n))
        for n in range(200)
    ]
    rows += [(400 + n, f"bystander {generate_toxic_text(0)}") for n in range(100)]
    labels = [
        (doc_id, int(any(insult in text for insult in INSULTS)))
        for doc_id, text in rows
    ]
    labels += [(None, 1), (1, 1), (2, 0), (4, None), (6, 0), (6, 0), (999, 1)]
    tagger = train_on_documents(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents())),
        with_conflicting_columns(make_df(spark, labels, doc_id="bigint", toxic="int")),
        FAST_TRAINING,
    )
    texts = [
        f"{prose(7, 50_000)} Grobnik!",
        "a bystander",
        f"quindle {prose(8)} zarfhead, ban",
    ]
    spans = extract_tagged_spans(documents(spark, enumerate(texts)), tagger, texts)
    assert spans == [["Grobnik!"], [], ["quindle", "zarfhead,"]]

    tagged_df = tag_toxic_spans(
        with_conflicting_columns(documents(spark, make_edge_case_documents())), tagger
    )
    assert to_multiset(tagged_df, "doc_id", "predicted") == Counter(
        (row[0], 0) for row in make_edge_case_documents()
    )
    assert to_multiset(tagged_df.filter("doc_id in (1, 2, 3)"), "score") == {(0.0,): 3}


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    tagger = train_on_documents(
        empty_df, make_df(spark, [], doc_id="bigint", toxic="int")
    )
    assert tag_toxic_spans(empty_df, tagger).isEmpty()
    assert extract_tagged_spans(
        documents(spark, [(0, "grobnik")]), tagger, ["grobnik"]
    ) == [[]]


def test_job_is_accurate_on_held_out_labels(spark, data_dirs):
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, data_dirs["medium"]).collect()
    }
    assert len(predictions) == 10_000
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == bool(
            row.spans
        )
    confusion = Counter(
        (label["toxic"], predictions[label["doc_id"]].predicted)
        for label in read_rows(data_dirs["medium"], "labels")
        if predictions[label["doc_id"]].held_out
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    ), confusion
