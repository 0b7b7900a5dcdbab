"""Score each document's similarity to a target corpus by cross-entropy difference.

Follows Moore and Lewis (2010). One n-gram model is trained on the full target corpus and one on
all documents. Both use the same order, smoothing and combined vocabulary, so their per-token
losses are comparable.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.llm.ngram_model import MAX_BROADCAST_ENTRIES, MODELS
from strongroom.llm.word_model import OTHER_MODEL, OWN_MODEL, text_digest, word_losses
from strongroom.llm.word_shards import SHARD_NGRAMS
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize

_TARGET, _BACKGROUND = MODELS


def cross_entropy_difference(
    docs: DataFrame,
    target_docs: DataFrame,
    *,
    order: int = 3,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    shard_ngrams: int = SHARD_NGRAMS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `target_loss`, `background_loss` and `score` for each row.

    Losses are in nats per token and `score` is their difference: lower means closer to the target.
    Every word has its own token in both models, with no frequency cutoff. `max_broadcast_entries`
    and `shard_ngrams` limit driver and task memory, and do not affect the results.

    Only `doc_id` and `text` are read. Null or empty texts are scored on the end token alone, and
    texts are never truncated. Duplicate rows are each counted and get equal scores; ids may be
    null. An empty target gives a uniform token distribution. Empty `docs` produces empty output.
    """
    losses_df = word_losses(
        docs,
        lambda words: _BACKGROUND,
        {"target_loss": OTHER_MODEL, "background_loss": OWN_MODEL},
        order,
        also_counted=[(target_docs, lambda words: _TARGET)],
        max_broadcast=max_broadcast_entries,
        shard_ngrams=shard_ngrams,
    )
    digests_df = materialize(docs.select("doc_id", text_digest()))
    scored_df = skew_join(digests_df, losses_df, ["digest"]).drop("digest")
    return scored_df.withColumn("score", col("target_loss") - col("background_loss"))
