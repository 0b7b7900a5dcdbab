"""Word n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram of every text and estimates the probabilities without pruning.
Tokens come from a closed vocabulary. For open-vocabulary models, see `word_model`.

A model is stored so that a token's log-probability is a plain sum. Each observed context adds the
log of its backoff weight, and each observed n-gram the log of its gain over backing off. Entries
can therefore be looked up anywhere and in any order. The most frequent ones, up to a fixed limit,
are broadcast as sorted hash arrays and found by binary search; the long tail is added by a join.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    when,
)

from strongroom.llm.batches import map_text_batches, aggregate_text_batches
from strongroom.llm.vocabulary import END, START, Vocabulary
from strongroom.llm.words import Pieces, prefix_sums, split_words
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize

# Models come in pairs, with IDs 0 and 1, that share a vocabulary and one table of entries.
MODELS = (0, 1)

# Each entry takes 12 bytes.
MAX_BROADCAST_ENTRIES = 3_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Returns one model ID for the whole batch, or one per text.
ModelSelector = Callable[[Pieces], np.ndarray | int]


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts the n-grams ending at each word and at the end-of-text token.

    An n-gram's fields are a model ID followed by its tokens in reverse order. Its context has the
    same fields with the last token set to 0. Keys encode the fields as digits, so they never
    collide.
    """

    vocabulary: Vocabulary
    order: int

    def __post_init__(self):
        if self.order < 1 or self.base**self.order >= 1 << 62:
            raise ValueError(
                f"cannot hash {self.order}-grams of {self.base} tokens in 62 bits"
            )

    @property
    def base(self) -> int:
        """The radix used to encode token IDs in a key."""
        return self.vocabulary.last_token + 1

    def tokens(self, words: Pieces) -> np.ndarray:
        """Return the token ID of each word."""
        return self.vocabulary.tokens(words).astype(np.int64)

    def keys(self, *fields: np.ndarray) -> np.ndarray:
        """Encode each n-gram's fields as an integer lookup key."""
        model, *tokens = fields
        return 2 * sum(token * self.base**i for i, token in enumerate(tokens)) + model

    key_column = keys

    @property
    def field_names(self) -> list[str]:
        """The column names of the n-gram fields."""
        return [
            "model",
            "token",
            *(f"before_{distance}" for distance in range(1, self.order)),
        ]

    def cut(
        self, words: Pieces, model: np.ndarray | int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams' fields and the index of the n-gram ending at each token."""
        lengths = words.counts + 1
        starts = prefix_sums(lengths)[:-1]
        fields = [
            np.repeat(np.broadcast_to(model, len(lengths)).astype(np.int64), lengths),
            np.insert(self.tokens(words), words.offsets[1:], END),
        ]
        for _ in range(1, self.order):
            fields.append(np.roll(fields[-1], 1))
            fields[-1][starts] = START
        encoded = pc.dictionary_encode(pa.array(self.keys(*fields)))
        codes = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[codes] = np.arange(len(codes))
        return [field[positions] for field in fields], codes

    def parts(self, model: np.ndarray, *tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys of all entries that contribute to each n-gram's log-probability."""
        for length in range(1, self.order + 1):
            yield self.keys(model, *tokens[:length])
            yield self.keys(model, np.zeros_like(model), *tokens[1:length])

    def count(self, docs: DataFrame, select_model: ModelSelector) -> DataFrame:
        """Return partial counts of the n-grams in `text`, as field columns plus `count`."""

        def count_batch(texts: pa.Array) -> dict[str, object]:
            words = split_words(texts)
            fields, codes = self.cut(words, select_model(words))
            return dict(zip(self.field_names, fields), count=np.bincount(codes))

        schema = ", ".join(f"{name} bigint" for name in [*self.field_names, "count"])
        return aggregate_text_batches(docs, count_batch, schema)


@dataclass(frozen=True)
class SortedHashArrays:
    """Model entries stored as parallel arrays of ascending keys and their weights."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def collect(cls, entries: DataFrame) -> "SortedHashArrays":
        """Collect `entries` to the driver. The caller must limit their number."""
        table = entries.select("key", "weight").toArrow().sort_by("key")
        return cls(table["key"].to_numpy(), table["weight"].to_numpy())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and each key's weight, or 0 if it is missing."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, np.where(found, self.weights[indices], 0.0)


class NgramModels:
    """A pair of models estimated from the partial counts returned by `NgramExtractor.count`.

    A model with no counts is uniform over all tokens. `max_broadcast` only controls where entries
    are looked up and never affects scores.
    """

    def __init__(
        self,
        extractor: NgramExtractor,
        counts: DataFrame,
        max_broadcast: int = MAX_BROADCAST_ENTRIES,
    ):
        self.ngrams = extractor
        levels = _compute_adjusted_counts(counts, extractor)
        self.outcomes = extractor.vocabulary.last_token - 1
        entries = _estimate_weights(levels, extractor, self.outcomes)
        head, self.tail = split_by_frequency(entries, max_broadcast)
        self.head = counts.sparkSession.sparkContext.broadcast(
            SortedHashArrays.collect(head)
        )


def compute_cross_entropies(
    docs: DataFrame,
    columns: Mapping[str, tuple[NgramModels, ModelSelector]],
    also: Callable[[pa.Array, Pieces], Mapping[str, object]] = lambda texts, words: {},
    also_schema: Sequence[str] = (),
) -> DataFrame:
    """Replace `text` with `n_words` and a per-token cross-entropy, in nats, for each of `columns`.

    End-of-text counts as a token. `also` computes the extra `also_schema` columns in the same pass.
    """
    lookups = {
        name: (select_model, models.ngrams, models.head, models.tail is not None)
        for name, (models, select_model) in columns.items()
    }

    def score_batch(texts: pa.Array) -> dict[str, object]:
        words = split_words(texts)
        result = {"n_words": words.counts, **also(texts, words)}
        for name, (select_model, extractor, head, has_tail) in lookups.items():
            result[name], result[f"{name}_open"] = _lookup_head_weights(
                words, select_model(words), extractor, head.value, has_tail
            )
        return result

    score_schema = [f"{name} double, {name}_open array<bigint>" for name in columns]
    scored = map_text_batches(
        docs, score_batch, ", ".join(["n_words bigint", *also_schema, *score_schema])
    )
    unique_models = dict.fromkeys(models for models, _ in columns.values())
    if tails := [models.tail for models in unique_models if models.tail is not None]:
        scored = _add_tail_weights(
            scored, reduce(DataFrame.union, tails), list(columns)
        )
    losses = {
        name: math.log(models.outcomes) - col(name) / (col("n_words") + 1)
        for name, (models, _) in columns.items()
    }
    return scored.withColumns(losses).drop(*(f"{name}_open" for name in columns))


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    freqs = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return FALLBACK_DISCOUNTS
    ratio = freqs[1] / (freqs[1] + 2 * freqs[2])
    estimates = tuple(n - (n + 1) * ratio * freqs[n + 1] / freqs[n] for n in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _lookup_head_weights(
    words: Pieces,
    model: np.ndarray | int,
    extractor: NgramExtractor,
    head: SortedHashArrays,
    has_tail: bool,
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's sum of weights from `head` and the keys to look up in the tail."""
    fields, codes = extractor.cut(words, model)
    offsets = prefix_sums(words.counts + 1)
    entry_keys = np.empty((len(fields[0]), 2 * extractor.order), np.int64)
    found = np.empty(entry_keys.shape, bool)
    weights = np.zeros(len(entry_keys))
    for i, keys in enumerate(extractor.parts(*fields)):
        # Sort the keys to improve CPU cache locality during the binary search.
        sort_order = np.argsort(keys)
        found[sort_order, i], entry_weights = head.find(keys[sort_order])
        weights[sort_order] += entry_weights
        entry_keys[:, i] = keys
    sums = np.add.reduceat(weights[codes], offsets[:-1])

    missing = ~found & has_tail
    tail_positions = np.flatnonzero(missing.any(axis=1)[codes])
    tail_mask = missing[codes[tail_positions]]
    tail_offsets = prefix_sums(tail_mask.sum(axis=1))[
        np.searchsorted(tail_positions, offsets)
    ]
    return sums, pa.ListArray.from_arrays(
        tail_offsets, entry_keys[codes[tail_positions]][tail_mask]
    )


def _add_tail_weights(
    scored: DataFrame, tail: DataFrame, score_cols: list[str]
) -> DataFrame:
    """Join with `tail` to add the weights of keys missing from the broadcast arrays."""
    scored = materialize(scored.withColumn("_row", monotonically_increasing_id()))
    key_cols = [f"{name}_open" for name in score_cols]
    tail_keys = scored.select(
        "_row", posexplode(array(*key_cols)).alias("place", "keys")
    )
    tail_keys = tail_keys.select("_row", "place", explode("keys").alias("key"))
    sum_exprs = (
        F.sum(when(col("place") == i, col("weight"))).alias(f"{name}_open")
        for i, name in enumerate(score_cols)
    )
    tail_sums = skew_join(tail_keys, tail, ["key"]).groupBy("_row").agg(*sum_exprs)
    totals = {name: col(name) + coalesce(f"{name}_open", lit(0)) for name in score_cols}
    return (
        scored.drop(*key_cols)
        .join(tail_sums, "_row", "left")
        .withColumns(totals)
        .drop("_row")
    )


def _estimate_weights(
    levels: list[DataFrame], extractor: NgramExtractor, n_outcomes: int
) -> DataFrame:
    """Return each model entry's `key`, `weight` and frequency in the training texts (`uses`)."""
    discount_cols = _discount_columns(levels)
    model, *tokens = map(col, extractor.field_names)
    entries, lower_order = [], None
    for length, level in enumerate(levels, 1):
        keyed = level.select(
            extractor.key_column(model, *tokens[:length]).alias("key"),
            extractor.key_column(model, lit(0).cast("bigint"), *tokens[1:length]).alias(
                "context"
            ),
            extractor.key_column(model, *tokens[: length - 1]).alias("suffix"),
            discount_cols[length].alias("discount"),
            "count",
            "uses",
        )
        contexts = materialize(
            keyed.groupBy("context").agg(
                F.sum("count").alias("total"),
                (F.sum("discount") / F.sum("count")).alias("backoff"),
                F.sum("uses").alias("uses"),
            )
        )
        # A common word's distinct neighbours grow with the corpus, so both join keys can be skewed.
        probs = skew_join(keyed, contexts.drop("uses"), ["context"]).selectExpr(
            "key", "suffix", "uses", "backoff", "(count - discount) / total own"
        )
        if lower_order is None:
            probs = probs.withColumn("fallback", lit(1 / n_outcomes))
        else:
            probs = skew_join(probs, lower_order, ["suffix"], like=keyed)
        entry_exprs = ["key", "float(log1p(own / (backoff * fallback))) weight", "uses"]
        if length < extractor.order:
            gains = materialize(
                probs.selectExpr(*entry_exprs, "own + backoff * fallback fallback")
            )
            lower_order = gains.selectExpr("key suffix", "fallback")
        else:
            gains = materialize(probs.selectExpr(*entry_exprs))
        entries += [
            gains.drop("fallback"),
            contexts.selectExpr("context key", "float(ln(backoff)) weight", "uses"),
        ]
    return reduce(DataFrame.union, entries)


def _compute_adjusted_counts(
    partial_counts: DataFrame, extractor: NgramExtractor
) -> list[DataFrame]:
    """Return one table per n-gram order, ascending. Lower orders use continuation counts."""
    totals = partial_counts.groupBy(extractor.field_names).agg(
        F.sum("count").alias("count")
    )
    levels = [materialize(totals).withColumn("uses", col("count"))]
    for length in reversed(range(1, extractor.order)):
        suffixes = levels[0].groupBy(extractor.field_names[: length + 1])
        continuation_counts = suffixes.agg(
            F.count("*").alias("count"), F.sum("uses").alias("uses")
        )
        levels.insert(0, materialize(continuation_counts))
    return levels


def _discount_columns(levels: list[DataFrame]) -> dict[int, Column]:
    """Map each n-gram order to a column giving the discount for a row's `model` and `count`."""
    level_counts = (
        level.select(lit(length).alias("length"), "model", "count")
        for length, level in enumerate(levels, 1)
    )
    rare = reduce(DataFrame.union, level_counts).filter("count <= 4")
    count_of_counts = {
        (length, model): {} for length in range(1, len(levels) + 1) for model in MODELS
    }
    for length, model, count, freq in (
        rare.groupBy("length", "model", "count").count().collect()
    ):
        count_of_counts[length, model][count] = freq
    index = (col("model") * 3 + least("count", lit(3)) - 1).cast("int")
    return {
        length: lit(
            [d for model in MODELS for d in discounts(count_of_counts[length, model])]
        )[index]
        for length in range(1, len(levels) + 1)
    }


def split_by_frequency(
    entries: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into the most frequent (at most `limit`) and the rest (None if all fit)."""
    freq_bucket = floor(4 * log2("uses"))
    running_total = 0
    for bucket, size in sorted(
        entries.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        running_total += size
        if running_total > limit:
            tail = entries.filter(freq_bucket <= bucket).drop("uses")
            return entries.filter(freq_bucket > bucket), tail
    return entries, None
