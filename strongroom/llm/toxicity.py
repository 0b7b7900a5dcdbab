"""Toxic span tagging with a conditional random field (CRF).

Features come from the text alone: each word, its prefixes and its neighbours. The tagger trains on
word-level labels. When only document-level labels are available, `infer_word_labels` first derives
word labels from them.

A document's score is a logistic function of its pooled marginals and its length. This function is
also fitted, since the labels determine whether one borderline word makes a long text toxic.
"""

import re
import string
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from strongroom.llm import chain_crf
from strongroom.llm.batches import map_text_batches
from strongroom.llm.tables import WHITE_SPACE, sanitize_text
from strongroom.llm.words import Pieces, hash_strings, min_hashes, split_words
from strongroom.sources.scratch import materialize

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_PREFIX_LENGTHS = (4, 5)

_PART_WORDS = 1 << 19

# Under the prior, the odds that a text is toxic equal the sum of its squared marginals.
_PRIOR_POOLING = (1.0, 0.0, 0.0)


@dataclass(frozen=True, kw_only=True)
class TrainingConfig:
    """Limits for fitting the tagger on a single machine, using a sample of the labelled texts.

    Sampling is hash-based and skips texts longer than a tenth of `max_chars`.
    """

    max_texts: int = 6000
    max_chars: int = 20_000_000
    steps: int = 300


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. `weights[i + 1]` is the weight of the feature with hash `features[i]`."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    pooling: tuple[float, ...] = _PRIOR_POOLING

    @classmethod
    def fit(cls, words: Pieces, is_toxic: np.ndarray, steps: int) -> "SpanTagger":
        """Fit the tagger to word-level labels. Only features seen on toxic words get a weight."""
        hashes = _feature_hashes(words)
        positions = _feature_positions(words)
        tags = np.insert(is_toxic, words.offsets, False)
        features = np.unique(hashes[positions[:, tags]])
        feature_ids = _feature_indices(hashes, features)[positions]
        tagger = cls(
            features,
            *chain_crf.fit(feature_ids, tags, _boundary_positions(words), steps),
        )
        doc_features = [
            _pooling_features(chunk, tagger.marginals(chunk))
            for chunk in words.in_parts(_PART_WORDS)
        ]
        return replace(
            tagger,
            pooling=_fit_pooling(np.vstack(doc_features), words.sums(is_toxic) > 0),
        )

    def marginals(self, words: Pieces) -> np.ndarray:
        """Return the probability that each word is toxic, conditioned on its full text."""
        weights = self.weights[_feature_indices(_feature_hashes(words), self.features)]
        scores = weights[_feature_positions(words)].sum(axis=0)
        boundaries = _boundary_positions(words)
        scores[boundaries] = chain_crf.BOUNDARY_SCORE
        return np.delete(chain_crf.marginals(scores, self.transitions), boundaries)

    def scores(self, words: Pieces, marginals: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        return _logistic(_pooling_features(words, marginals) @ self.pooling) * (
            words.counts > 0
        )


def train_on_spans(
    labelled: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> SpanTagger:
    """Fit a tagger to rows of `text` and `spans`. A word is toxic if it overlaps a span."""
    sample = _bounded_sample(
        labelled.select(sanitize_text().alias("text"), "spans"), config
    )
    is_toxic = [
        any(
            span["start"] < word.end() and word.start() < span["end"]
            for span in spans or ()
        )
        for text, spans in zip(
            sample["text"].to_pylist(), sample["spans"].to_pylist(), strict=True
        )
        for word in _WORD.finditer(text)
    ]
    words = split_words(sample["text"].combine_chunks())
    return SpanTagger.fit(words, np.array(is_toxic, bool), config.steps)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> SpanTagger:
    """Fit a tagger to the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Half of the sample is reserved for each class, and texts are deduplicated. A text with
    conflicting labels counts as toxic. Without toxic examples, the tagger predicts nothing toxic.
    """
    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == label)
        .select("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_texts // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    labelled = texts.groupBy(sanitize_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    sample = _bounded_sample(labelled, config)

    _, unique_indices = np.unique(
        min_hashes(split_words(sample["text"].combine_chunks())), True
    )
    sample = sample.take(np.sort(unique_indices))
    words = split_words(sample["text"].combine_chunks())
    is_toxic = infer_word_labels(words, sample["toxic"].to_numpy() == 1)
    return SpanTagger.fit(words, is_toxic, config.steps)


def infer_word_labels(
    words: Pieces, is_toxic_text: np.ndarray, iterations: int = 50
) -> np.ndarray:
    """Infer word labels from document labels by expectation-maximisation of a noisy-OR model.

    Each word form (the word or a prefix) has some probability of making a text toxic. The E-step
    assigns responsibility for a toxic text to its forms in proportion to those probabilities. The
    M-step sets each form's probability to its mean responsibility over all texts containing it.
    Words that merely co-occur with insults are therefore explained away. Since co-occurring insults
    would also explain each other away, a form is also labelled toxic if few of the texts containing
    it are clean.
    """
    form_codes = [
        np.unique(hashes, return_inverse=True)[1] for hashes in _form_hashes(words)
    ]
    forms = np.stack(
        [codes + kind * len(codes) for kind, codes in enumerate(form_codes)]
    )
    pairs = [np.unique(words.owners * forms.size + form[words.codes]) for form in forms]
    text_ids, form_ids = np.divmod(np.concatenate(pairs), max(forms.size, 1))
    doc_freq = np.bincount(form_ids, minlength=forms.size)
    toxic_doc_freq = np.bincount(
        form_ids[is_toxic_text[text_ids]], minlength=forms.size
    )
    is_candidate = (toxic_doc_freq >= 2) & (2 * toxic_doc_freq > doc_freq)
    is_relevant = is_toxic_text[text_ids] & is_candidate[form_ids]
    text_ids = text_ids[is_relevant]
    form_ids = form_ids[is_relevant]

    form_probs = 0.01 * is_candidate
    for _ in range(iterations):
        text_probs = (
            -np.expm1(np.bincount(text_ids, np.log1p(-form_probs[form_ids]))) + 1e-3
        )
        # Adding 1 to the denominator favours a frequent form over a rare one that fits as well.
        form_probs = np.bincount(
            form_ids, form_probs[form_ids] / text_probs[text_ids], forms.size
        ) / (doc_freq + 1)
    is_predictive = toxic_doc_freq >= 2 * (doc_freq - toxic_doc_freq + 2)
    is_toxic_word = (1 - np.prod(1 - form_probs[forms], axis=0) >= 0.3) | is_predictive[
        forms
    ].any(axis=0)
    return is_toxic_word[words.codes] & is_toxic_text[words.owners]


def tag_toxic_spans(
    docs: DataFrame, tagger: SpanTagger, threshold: float = 0.3
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= threshold) and `spans` for each row.

    Only texts predicted toxic have spans: the runs of words whose marginals reach the threshold, or
    the highest-scoring words if none do. Offsets are zero-based code points with an exclusive end.
    Null and empty texts score 0, and texts are never truncated. Results depend only on the text, so
    IDs may be null or duplicated and other columns are ignored. Empty input produces empty output.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batch(texts: pa.Array) -> dict[str, object]:
        words = split_words(texts)
        marginals = np.minimum(broadcast_tagger.value.marginals(words), 1)
        scores = broadcast_tagger.value.scores(words, marginals)
        predicted = scores >= threshold
        spans = [[] for _ in scores]
        for row in np.flatnonzero(predicted):
            word_probs = marginals[words.offsets[row] : words.offsets[row + 1]]
            spans[row] = _extract_spans(
                texts[row].as_py(),
                word_probs >= min(threshold, word_probs.max(initial=0)),
            )
        return {
            "score": scores,
            "predicted": predicted.astype(np.int32),
            "spans": spans,
        }

    schema = f"score double, predicted int, spans {SPANS_TYPE}"
    return map_text_batches(docs.select("doc_id", "text"), tag_batch, schema)


def _pooling_features(words: Pieces, marginals: np.ndarray) -> np.ndarray:
    """Return each text's log sum of squared marginals, log length (in 100s of words) and bias."""
    # Square the marginals so that small values from benign words do not add up in a long text.
    sum_squares = np.bincount(words.owners, marginals**2, len(words.counts))
    scaled_length = (words.counts + 1) / 100
    return np.stack(
        [np.log(sum_squares + 1e-3), np.log(scaled_length), np.ones(len(sum_squares))],
        axis=1,
    )


def _fit_pooling(
    features: np.ndarray, is_toxic: np.ndarray, steps: int = 50
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit-variance Gaussian prior."""
    weights = np.array(_PRIOR_POOLING)
    for _ in range(steps):
        probs = _logistic(features @ weights)
        gradient = features.T @ (is_toxic - probs) - (weights - _PRIOR_POOLING)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient) / 2
    return tuple(weights)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _bounded_sample(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    eligible = labelled.filter(F.length("text") <= config.max_chars // 10)
    rows = materialize(eligible.withColumn("lot", xxhash64(*eligible.columns)))
    sizes = rows.select("lot", F.length("text")).orderBy("lot").take(config.max_texts)
    count = sum(
        total <= config.max_chars for total in accumulate(size for _, size in sizes)
    )
    # Filter before the limit so that tasks do not return rows outside the sample.
    sample = rows.filter(col("lot") <= (sizes[count - 1].lot if count else None))
    return sample.orderBy("lot").limit(count).toArrow()


def _form_hashes(words: Pieces) -> list[np.ndarray]:
    """Hash each distinct word and its prefixes after lowercasing and trimming punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS),
    ]
    encoded = map(pc.dictionary_encode, forms)
    return [hash_strings(form.dictionary)[form.indices.to_numpy()] for form in encoded]


def _feature_hashes(words: Pieces) -> np.ndarray:
    """Concatenate the hashes of each feature type: one per distinct word, then a boundary hash."""
    forms = _form_hashes(words)
    hashes_by_kind = [*forms, forms[0], forms[0]]
    return np.concatenate(
        [
            np.append(hashes, np.uint64(0)) + kind
            for kind, hashes in enumerate(hashes_by_kind)
        ]
    )


def _feature_positions(words: Pieces) -> np.ndarray:
    """Return each chain position's indices into `_feature_hashes`, one row per feature type."""
    boundary_code = len(words.distinct)
    chain = np.insert(words.codes, words.offsets, boundary_code)
    codes_by_kind = [chain] * (1 + len(_PREFIX_LENGTHS)) + [
        np.roll(chain, 1),
        np.roll(chain, -1),
    ]
    return np.stack(
        [codes + kind * (boundary_code + 1) for kind, codes in enumerate(codes_by_kind)]
    )


def _boundary_positions(words: Pieces) -> np.ndarray:
    return words.offsets + np.arange(len(words.offsets))


def _feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(pa.array(hashes), pa.array(features)).fill_null(-1).to_numpy() + 1
    )


def _extract_spans(text: str, is_toxic: np.ndarray) -> list[dict[str, int]]:
    word_spans = [word.span() for word in _WORD.finditer(text)]
    runs = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False)).reshape(-1, 2)
    return [
        {"start": word_spans[start][0], "end": word_spans[end - 1][1]}
        for start, end in runs
    ]
