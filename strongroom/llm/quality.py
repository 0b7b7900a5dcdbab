"""Quality filtering with fixed length and repetition thresholds and per-language perplexity bands.

The language model is trained on the corpus itself, so it would favour heavily duplicated text. To
prevent this, documents are split into two folds by MinHash, with duplicates in the same fold, and
each fold is scored by the model trained on the other. Every word has its own token, and text far
above its language's median perplexity is treated as garbled. Text far below it is not rejected for
that, since it may be valid prose that shares a passage with the other fold.

An additional check scores form only, using a second model that keeps common words and maps the rest
to word shapes. Unusually low shape perplexity indicates lists, menus and decorated words; unusually
high shape perplexity indicates incoherent text.

Null or empty texts have no words and fail the fixed thresholds. Texts are never truncated. A null
`lang` is treated as its own language. `doc_id` does not affect the result, so it may be null or
duplicated, and identical rows get identical results. Empty input gives empty output.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, median, sqrt, struct

from strongroom.llm.bloom import anti_join
from strongroom.llm.ngram_model import (
    MAX_BROADCAST_ENTRIES,
    NgramModels,
    NgramExtractor,
    compute_cross_entropies,
)
from strongroom.llm.tables import identity
from strongroom.llm.vocabulary import Vocabulary
from strongroom.llm.word_model import OTHER_MODEL, text_digest, word_losses
from strongroom.llm.word_shards import distinct, mix
from strongroom.llm.words import Pieces, min_hashes, number_pairs, split_lines
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True, kw_only=True)
class QualityRules:
    """Quality thresholds and language model settings.

    A language's band runs from its median perplexity divided by `lower_ratio` to that median times
    `upper_ratio`. Scores of short texts are noisy, so a document is rejected only if its per-token
    loss is outside the band by more than `leeway` nats divided by the square root of its length.
    `lower_ratio` and `common_word_share` (the minimum relative frequency for a word to get its own
    token) apply only to the word-shape check.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lower_ratio: float = 1.5
    upper_ratio: float = 2.0
    leeway: float = 7.0
    order: int = 2
    common_word_share: float = 5e-5
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each row's `doc_id`, metrics, `base_failed` (fixed thresholds) and final `kept` flag.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words in any repeated five-word window. `perplexity` and `upper_band` come from the word model,
    and the `shape_` columns from the word-shape model. The bands are null for languages in which
    no document passes the fixed thresholds.
    """
    return _apply_quality_rules(docs, rules).select(
        "row.doc_id",
        "n_words",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "language.lang",
        "perplexity",
        "upper_band",
        "shape_perplexity",
        "shape_lower_band",
        "shape_upper_band",
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the documents that pass the quality rules, preserving arbitrary input columns."""
    rejected = _apply_quality_rules(docs, rules).filter("not kept").select("row")
    return anti_join(docs, identity("text", "lang"), rejected)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    broadcast_limit = rules.max_broadcast_entries
    # This step needs the most disk space, so run it before anything else is materialized.
    word_scores = word_losses(
        docs,
        _assign_fold,
        {"loss": OTHER_MODEL},
        rules.order,
        max_broadcast=broadcast_limit,
    )
    extractor = NgramExtractor(
        Vocabulary.count(docs, rules.common_word_share), rules.order
    )
    shape_models = NgramModels(
        extractor, extractor.count(docs, _assign_fold), broadcast_limit
    )
    row_key = identity("text", "lang").alias("row")
    lang_key = struct("lang").alias("language")
    scored = compute_cross_entropies(
        docs.select(row_key, lang_key, text_digest(), "text"),
        {"shape_loss": (shape_models, _opposite_fold)},
        also=_compute_text_counts,
        also_schema=[f"{name} bigint" for name in COUNT_COLUMNS],
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    scored = materialize(scored.withColumn("base_failed", base_failed))
    scored = materialize(
        skew_join(scored, word_scores.drop("n_words"), ["digest"]).drop("digest")
    )

    tolerance = exp(rules.leeway / sqrt(n_words + 1))
    in_band = col("perplexity") <= col("upper_band") * tolerance
    in_shape_band = col("shape_perplexity").between(
        col("shape_lower_band") / tolerance, col("shape_upper_band") * tolerance
    )
    return (
        skew_join(
            scored, _compute_perplexity_bands(scored, rules), ["language"], "left"
        )
        .withColumns({"perplexity": exp("loss"), "shape_perplexity": exp("shape_loss")})
        .withColumn("kept", ~col("base_failed") & in_band & in_shape_band)
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's bands from its distinct texts that pass the fixed thresholds."""
    # Rounding limits the exact median to a few thousand distinct values, whatever the data size.
    rounded = (F.round(name, 3).alias(name) for name in ("loss", "shape_loss"))
    losses = scored.filter("not base_failed").select(
        "language", "row.content", *rounded
    )
    median_ppl = exp(median("loss"))
    median_shape_ppl = exp(median("shape_loss"))
    bands = (
        (median_ppl * rules.upper_ratio).alias("upper_band"),
        (median_shape_ppl / rules.lower_ratio).alias("shape_lower_band"),
        (median_shape_ppl * rules.upper_ratio).alias("shape_upper_band"),
    )
    return materialize(losses.distinct().groupBy("language").agg(*bands))


def _assign_fold(words: Pieces) -> np.ndarray:
    return (min_hashes(words) % 2).astype(np.int64)


def _opposite_fold(words: Pieces) -> np.ndarray:
    return 1 - _assign_fold(words)


def _compute_text_counts(texts: pa.Array, words: Pieces) -> dict[str, np.ndarray]:
    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return words.sums(word_values.to_numpy()[words.codes])

    lines = split_lines(texts)
    _, first_indices = np.unique(
        number_pairs(lines.owners, lines.codes), return_index=True
    )
    return {
        "word_chars": sum_per_text(pc.utf8_length(words.distinct)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": lines.counts
        - np.bincount(lines.owners[first_indices], minlength=len(texts)),
        "n_repeat_words": words.sums(_in_repeated_window(words)),
    }


def _in_repeated_window(words: Pieces) -> np.ndarray:
    """Return a mask of the words in any five-word window that repeats within the same text."""
    text_indices = words.owners[:-4]
    fields = [text_indices, *(words.codes[i : i + len(text_indices)] for i in range(5))]
    # Hashing cheaply rules out most windows; the remaining candidates are compared exactly.
    _, hash_ids = distinct(reduce(mix, (field.astype(np.uint64) for field in fields)))
    starts = np.flatnonzero(
        (np.bincount(hash_ids) > 1)[hash_ids] & (text_indices == words.owners[4:])
    )
    window_ids = reduce(number_pairs, (field[starts] for field in fields))
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(5)] = True
    return is_repeated
