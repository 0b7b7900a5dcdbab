"""Partition full-vocabulary word n-grams into shards of roughly equal size.

An n-gram is partitioned by its second-to-last word. This co-locates everything that Kneser-Ney
smoothing needs above the unigram level: its duplicates, and the n-grams with the same suffix or the
same context. If that word is too frequent for one shard, the partition key falls back to the last
word, and then to progressively longer suffixes. A suffix or single word that is itself too frequent
is called spread; n-grams with no usable partition key are salted across shards.

Tokens and keys are 64-bit hashes, and the tokens of an n-gram are stored in reverse order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import aggregate_text_batches
from strongroom.llm.ngram_model import split_by_frequency
from strongroom.llm.vocabulary import END, START
from strongroom.llm.words import Pieces, as_numpy, prefix_sums, split_words
from strongroom.sources.scratch import materialize, scratch_scope

# A task needs about 300 bytes of memory per n-gram.
SHARD_NGRAMS = 1 << 20

# Minimum counts within a text batch for a key to be included in the frequency estimates.
_LEAST_WORD_USES, _LEAST_NGRAM_USES = 2, 8


@dataclass(frozen=True)
class Layout:
    """The partitioning and shuffle encoding of n-grams. It never affects results.

    `hot` holds the keys that would fill over a quarter of a shard. `common` holds the most frequent
    tokens, which are dictionary-encoded as their index in it; all others keep their full hash.
    """

    order: int
    shards: int
    hot: np.ndarray
    common: np.ndarray

    @classmethod
    @scratch_scope()
    def of(
        cls, docs: DataFrame, order: int, max_common: int, shard_ngrams: int
    ) -> "Layout":
        """Build a layout from the n-gram frequencies in the `text` column."""

        def count_frequent_ngrams(texts: pa.Array) -> dict[str, object]:
            tokens = cut(split_words(texts), order)
            chunks = [([0], [0], [tokens.shape[1]])]
            for length, keys in enumerate(accumulate(tokens, mix), 1):
                keys, key_counts = np.unique(keys.view(np.int64), return_counts=True)
                is_frequent = key_counts >= (
                    _LEAST_WORD_USES if length == 1 else _LEAST_NGRAM_USES
                )
                chunks.append(
                    (
                        np.full(is_frequent.sum(), length),
                        keys[is_frequent],
                        key_counts[is_frequent],
                    )
                )
            return dict(
                zip(("length", "key", "uses"), map(np.concatenate, zip(*chunks)))
            )

        partial_counts = aggregate_text_batches(
            docs, count_frequent_ngrams, "length bigint, key bigint, uses bigint"
        )
        counts = materialize(
            partial_counts.groupBy("length", "key").agg(F.sum("uses").alias("uses"))
        )
        (n_ngrams,) = counts.filter("length = 0").agg(F.sum("uses")).first()
        hot_counts = counts.filter(
            f"length > 0 and uses > {shard_ngrams // 4}"
        ).toArrow()
        frequent_words, _ = split_by_frequency(
            counts.filter("length = 1").drop("length"), max_common
        )
        ranked_words = frequent_words.toArrow().sort_by([("uses", "descending")])
        hot_keys = hot_counts["key"].to_numpy()
        # START is never counted because no n-gram ends in it, but it is as frequent as END.
        if END in hot_keys:
            hot_keys = np.append(hot_keys, START)
        return cls(
            order,
            (n_ngrams or 0) // shard_ngrams + 1,
            hot_keys.view(np.uint64),
            np.append(np.arange(END + 1), ranked_words["key"].to_numpy()).view(
                np.uint64
            ),
        )

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hot keys."""
        mask = self._may_be_hot.take(keys.astype(np.uint16))
        candidates = np.flatnonzero(mask)
        mask[candidates] = as_numpy(
            pc.is_in(pa.array(keys.take(candidates)), pa.array(self.hot))
        )
        return mask

    def is_spread(self, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the spread n-grams. Their suffixes are always spread too."""
        candidates = np.flatnonzero(self.is_hot(tokens[0]))
        if len(tokens) > 1:
            candidates = candidates.compress(self.is_hot(tokens[1].take(candidates)))
        keys = accumulate(tokens.take(candidates, axis=1), mix)
        mask = np.zeros(tokens.shape[1], bool)
        mask[candidates] = np.logical_and.reduce([self.is_hot(key) for key in keys])
        return mask

    def homes(self, encoded_tokens: np.ndarray, seed: int) -> np.ndarray:
        """Return the shard ID of each n-gram, given its encoded tokens."""
        partition_keys = encoded_tokens[min(1, self.order - 1)].copy()
        pending = np.arange(encoded_tokens.shape[1])
        if self.order > 1:
            pending = np.flatnonzero(self.is_hot(self.restore(partition_keys)))
            partition_keys[pending] = last_tokens = encoded_tokens[0].take(pending)
            pending = pending.compress(self.is_hot(self.restore(last_tokens)))
        for length in range(2, self.order + 1):
            tokens = self.restore(encoded_tokens[:length].take(pending, axis=1))
            partition_keys[pending] = reduce(mix, tokens)
            pending = pending.compress(self.is_spread(tokens))
        partition_keys[pending] = mix(pending.view(np.uint64), np.uint64(seed))
        return self.shard_of(partition_keys)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID of each key or encoded token. This remainder need not be shuffled."""
        return keys % np.uint64(self.shards)

    def shorten(self, tokens: np.ndarray) -> np.ndarray:
        """Dictionary-encode the common tokens for the shuffle, leaving the others unchanged."""
        ranks, sorted_tokens = self._ascending
        # Roughly sorting the tokens first keeps the binary search within the CPU cache.
        sort_indices = np.argsort((tokens >> 48).astype(np.uint16), kind="stable")
        positions = np.empty(len(tokens), np.int64)
        positions[sort_indices] = np.minimum(
            np.searchsorted(sorted_tokens, tokens[sort_indices]), len(ranks) - 1
        )
        return np.where(sorted_tokens[positions] == tokens, ranks[positions], tokens)

    def restore(self, encoded_tokens: np.ndarray) -> np.ndarray:
        """Decode tokens encoded by `shorten`."""
        decoded = self.common.take(encoded_tokens.view(np.int64), mode="clip")
        return np.where(encoded_tokens < len(self.common), decoded, encoded_tokens)

    @cached_property
    def _may_be_hot(self) -> np.ndarray:
        """A prefilter indexed by a key's low 16 bits, which cheaply rules out most keys."""
        return np.bincount(self.hot.astype(np.uint16), minlength=1 << 16) > 0

    @cached_property
    def _ascending(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.argsort(self.common)
        return ranks.astype(np.uint32), self.common[ranks]


def cut(words: Pieces, order: int, layout: Layout | None = None) -> np.ndarray:
    """Return the tokens of the n-gram ending at each word and END, encoded if `layout` is given."""
    vocabulary = np.append(words.hashes, np.array([START, END], np.uint64))
    if layout is not None:
        vocabulary = layout.shorten(vocabulary)
    start_token, end_token = vocabulary[-2:]
    offsets = prefix_sums(words.counts + 1)
    tokens = np.empty((order, offsets[-1]), np.uint64)
    tokens[0] = np.insert(vocabulary.take(words.codes), words.offsets[1:], end_token)
    for current, previous in pairwise(tokens):
        previous[1:] = current[:-1]
        previous[offsets[:-1]] = start_token
    return tokens


def mix(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash one more token into each n-gram key. A unigram's key is its token."""
    state = keys * np.uint64(0x9E3779B185EBCA87)
    state ^= state >> 32
    state += tokens
    state *= np.uint64(0xC2B2AE3D27D4EB4F)
    state ^= state >> 29
    return state


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the group code (inverse index) of every key."""
    # Pack indices into the low bits, as sorting values is much faster than hashing or `argsort`.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_indices = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(sort_indices)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        exact_order = np.argsort(sorted_keys, kind="stable")
        sort_indices = sort_indices[exact_order]
        sorted_keys = sorted_keys[exact_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    del sorted_keys
    codes = np.empty(len(keys), np.int32)
    codes[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sort_indices.compress(is_first), codes


def sum_by_code(
    codes: np.ndarray, fields: Sequence[np.ndarray], n_groups: int
) -> np.ndarray:
    """Sum each field by group code, for every code below `n_groups`."""
    return np.array(
        [np.bincount(codes, field.astype(float), n_groups) for field in fields],
        np.int64,
    )
