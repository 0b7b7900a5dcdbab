"""A closed language model vocabulary: frequent words, plus word shapes for unknown words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strongroom.llm.batches import aggregate_text_batches
from strongroom.llm.words import Pieces, as_numpy, split_words
from strongroom.sources.scratch import materialize

# A word shape combines letter case, last character class and length bucket. Each has one extra
# catch-all category beyond those listed here.
_CASES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
_ENDINGS = (r"\pL", r"\pN", r"[.。]", r"[,;:、，]", r"[!?]")
_LENGTHS = (8, 20)
NUM_SHAPES = (len(_CASES) + 1) * (len(_ENDINGS) + 1) * (len(_LENGTHS) + 1)

# Token IDs start at 1: the start and end markers, then the shapes, then the words.
START, END = 1, 2
_FIRST_SHAPE_ID = 3
_FIRST_WORD_ID = _FIRST_SHAPE_ID + NUM_SHAPES


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token IDs, falling back to a shape token for out-of-vocabulary words."""

    words: tuple[str, ...]

    @classmethod
    def count(cls, docs: DataFrame, min_share: float) -> "Vocabulary":
        """Select the words in `text` with count >= 2 and relative frequency >= `min_share`.

        The vocabulary has at most `1 / min_share` words, regardless of corpus size. The result is
        exact even though rare words are never shuffled. The first pass skips a word in batches
        where its relative frequency is below `min_share / 2`, which undercounts it by less than
        half the required count. The second pass computes exact counts for the candidates that
        reach half the required count, of which there are at most `2 / min_share`.
        """
        estimates = materialize(
            _count_words(docs, lambda _, freqs: freqs >= min_share / 2 * freqs.sum())
        )
        (total,) = estimates.filter("word is null").agg(F.sum("count")).first()
        min_count = max(2, min_share * (total or 0))
        candidates = (
            estimates.dropna().filter(col("count") >= min_count / 2).toArrow()["word"]
        )
        counts = _count_words(
            docs, lambda words, _: as_numpy(pc.is_in(words, candidates))
        )
        frequent = counts.dropna().filter(col("count") >= min_count)
        return cls(tuple(sorted(frequent.toArrow()["word"].to_pylist())))

    @property
    def last_token(self) -> int:
        """The highest token ID."""
        return _FIRST_WORD_ID + len(self.words) - 1

    def tokens(self, words: Pieces) -> np.ndarray:
        """Return the token ID of each word."""
        vocab = pa.array(self.words, words.distinct.type)
        indices = pc.index_in(words.distinct, vocab).fill_null(-1).to_numpy()
        shape_ids = _FIRST_SHAPE_ID + _word_shape_ids(words.distinct)
        return np.where(indices < 0, shape_ids, _FIRST_WORD_ID + indices)[words.codes]


def _count_words(
    docs: DataFrame, predicate: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> DataFrame:
    """Count each `word` in batches where it passes `predicate`; a null `word` counts all words."""

    def count_batch(texts: pa.Array) -> dict[str, object]:
        words = split_words(texts)
        counts = np.bincount(words.codes)
        mask = predicate(words.distinct, counts)
        arrays = [words.distinct.filter(mask), pa.nulls(1, words.distinct.type)]
        return {
            "word": pa.concat_arrays(arrays),
            "count": np.append(counts[mask], counts.sum()),
        }

    partial_counts = aggregate_text_batches(
        docs, count_batch, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _word_shape_ids(words: pa.Array) -> np.ndarray:
    last_chars = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -1))
    endings = _first_true(
        [
            pc.match_substring_regex(last_chars.dictionary, pattern)
            for pattern in _ENDINGS
        ]
    )
    ending = endings[last_chars.indices.to_numpy()]
    case = _first_true([has_case(words) for has_case in _CASES])
    length_bucket = np.searchsorted(_LENGTHS, pc.utf8_length(words).to_numpy())
    return (case * (len(_ENDINGS) + 1) + ending) * (len(_LENGTHS) + 1) + length_bucket


def _first_true(masks: list[pa.Array]) -> np.ndarray:
    return np.select([as_numpy(mask) for mask in masks], range(len(masks)), len(masks))
