"""Train two full-vocabulary modified Kneser-Ney models and score the texts they are trained on.

Such a model is larger than its corpus, so it is never stored. Every n-gram is shuffled once, as
described in `word_shards`, and is counted and scored within its shard. Nothing is pruned.

1. Each shard emits partial aggregates: the counts of words and of spread (salted) n-grams, the
   stats of contexts that end in a hot word, and the count-of-counts tallies used for discounting.
2. The partial aggregates are summed by key. Tallies and spread n-grams are replicated to all
   shards; the other totals are returned to the shards that contributed to them.
3. Each bundle of a few shards sums its n-gram losses per text, and those partial sums are then
   aggregated by text batch.

The stats of a group of n-grams are, per model, the sum of their counts followed by the number of
n-grams with a count of 1, 2 and so on. The last bucket also includes all higher counts.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, sha2, unhex, xxhash64

from strongroom.llm.batches import aggregate_text_batches
from strongroom.llm.ngram_model import (
    MAX_BROADCAST_ENTRIES,
    MODELS,
    ModelSelector,
    discounts,
)
from strongroom.llm.parcels import (
    PACKET_SCHEMA,
    RecordCodec,
    group_by_address,
    filter_by_address,
)
from strongroom.llm.tables import sanitize_text
from strongroom.llm.word_shards import (
    SHARD_NGRAMS,
    Layout,
    cut,
    distinct,
    mix,
    sum_by_code,
)
from strongroom.llm.words import as_numpy, split_words
from strongroom.sources.scratch import materialize, transient_shuffles

# A text can be scored by the model trained on it or by the model it was held out from.
OWN_MODEL, OTHER_MODEL = 0, 1

_CONTEXT_CLASSES, _TALLY_CLASSES = 3, 5

# Losses are summed as fixed-point integers so that the result does not depend on the layout.
_UNITS_PER_NAT = 1 << 24

# A task processes this many shards sequentially and emits one combined sum per text.
_SHARDS_PER_BUNDLE = 4

# The origin of training-only occurrences. Scored occurrences use their batch ID as the origin.
_UNSCORED = 0

# A text's index in its batch, its word count and its SHA-256 digest.
_TEXTS_CODEC = RecordCodec(0, 6)
# Requests hold an encoded token's quotient with counts, or a context key with stats. Responses hold
# the totals in the same order.
_WORDS = RecordCodec(1, 3, rising=True)
_WORD_TOTALS = RecordCodec(2, 2)
_CONTEXTS = RecordCodec(3, 9)
_CONTEXT_TOTALS = RecordCodec(4, 8)
# Key, n-gram length, suffix key, context key and per-model counts.
_SPREAD_CODEC = RecordCodec(5, 6)
# N-gram length, the number of n-grams of that length, and their stats.
_TALLY_RECORDS = RecordCodec(6, 14)


def text_digest() -> Column:
    """Return the `digest` of `text`, the join key for the output of `word_losses`."""
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def word_losses(
    docs: DataFrame,
    model_selector: ModelSelector,
    loss_columns: Mapping[str, int],
    order: int,
    *,
    also_counted: Sequence[tuple[DataFrame, ModelSelector]] = (),
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
    shard_ngrams: int = SHARD_NGRAMS,
) -> DataFrame:
    """Return `digest`, `n_words` and the per-token losses in nats for each distinct `text`.

    `loss_columns` maps each output column to `OWN_MODEL` or `OTHER_MODEL`. The end of a text counts
    as a token. Texts in `also_counted` are used for training but are not scored. `max_broadcast`
    and `shard_ngrams` limit driver and task memory respectively, and never affect the scores.
    """
    if order < 1:
        raise ValueError(f"cannot hash {order}-grams")
    corpora = [docs, *(corpus for corpus, _ in also_counted)]
    all_texts = reduce(DataFrame.union, (corpus.select("text") for corpus in corpora))
    with transient_shuffles(docs.sparkSession):
        layout = Layout.of(all_texts, order, max_broadcast, shard_ngrams)
    layout_bc = docs.sparkSession.sparkContext.broadcast(layout)
    n_shards = layout.shards
    n_bundles = max(
        n_shards // _SHARDS_PER_BUNDLE,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    loss_names = list(loss_columns)
    scorers = list(loss_columns.values())

    def shard_corpus(
        corpus: DataFrame, selector: ModelSelector, is_scored: bool = False
    ) -> DataFrame:
        # Texts are identified by their index in a batch, so a retry must produce the same batches.
        sorted_texts = corpus.select("text").sortWithinPartitions(
            xxhash64("text"), "text"
        )
        return aggregate_text_batches(
            sorted_texts,
            lambda texts: _shard_texts(layout_bc.value, texts, selector, is_scored),
            PACKET_SCHEMA,
        )

    def group_by_shard(packets: DataFrame) -> GroupedData:
        return packets.repartition(n_shards, "address").groupBy("address")

    def group_by_bundle(packets: DataFrame) -> GroupedData:
        with_bundle = packets.withColumn("bundle", col("address") % n_bundles)
        return with_bundle.repartition(n_shards, "bundle").groupBy("bundle")

    def apply_step(
        groups: GroupedData, step: Callable[[Layout, pa.Table], pa.Table]
    ) -> DataFrame:
        return groups.applyInArrow(
            lambda packets: step(layout_bc.value, packets), PACKET_SCHEMA
        )

    # Keep this a single query so that steps reading the same groups reuse one shuffle.
    sharded = [
        shard_corpus(docs, model_selector, is_scored=True),
        *(shard_corpus(*pair) for pair in also_counted),
    ]
    ngrams = group_by_bundle(reduce(DataFrame.union, sharded))
    partials = group_by_shard(apply_step(ngrams, _compute_bundle_partials))
    global_stats = apply_step(
        apply_step(partials, _summarize_partials).groupBy("address"), _merge_summaries
    )
    replicated_stats = global_stats.withColumn(
        "address", expr(f"explode(sequence(0L, {n_shards - 1}L))")
    )
    totals = group_by_bundle(
        apply_step(partials, _aggregate_partials).unionByName(replicated_stats)
    )
    loss_sums = ngrams.cogroup(totals).applyInArrow(
        lambda bundle, bundle_totals: _score_bundle(
            layout_bc.value, bundle, bundle_totals, scorers
        ),
        PACKET_SCHEMA,
    )
    schema = ", ".join(
        ["digest binary", "n_words bigint", *(f"{name} double" for name in loss_names)]
    )
    losses = group_by_shard(loss_sums).applyInArrow(
        lambda packets: _compute_mean_losses(packets, loss_names), schema
    )
    with transient_shuffles(docs.sparkSession):
        return materialize(losses.distinct())


@dataclass(frozen=True)
class _Level:
    """A shard's distinct n-grams of one length.

    Below the highest order, `counts` are continuation counts: the number of distinct preceding
    tokens, excluding those that form a spread n-gram. `endings` maps each n-gram of the next length
    (or each occurrence, at the highest order) to the index of its suffix in this level.
    """

    tokens: np.ndarray
    counts: np.ndarray
    is_spread: np.ndarray
    endings: np.ndarray


def _occurrence_records(layout: Layout) -> RecordCodec:
    """Return the codec for an owner ID (`2 * text index + model`) and the encoded tokens."""
    return RecordCodec(7, 1 + layout.order, rising=True, modulus=layout.shards)


def _loss_sum_records(n_columns: int) -> RecordCodec:
    """Return the codec for a text's index and its loss sums."""
    return RecordCodec(8, 1 + n_columns, rising=True)


def _shard_texts(
    layout: Layout, texts: pa.Array, model_selector: ModelSelector, is_scored: bool
) -> dict:
    words = split_words(texts)
    digests = b"".join(
        hashlib.sha256(text).digest() for text in as_numpy(texts.cast(pa.binary()))
    )
    batch_id = int.from_bytes(hashlib.sha256(digests).digest()[:8]) >> 1 | 1
    text_indices = np.arange(len(texts))
    encoded_tokens = cut(words, layout.order, layout)
    owner_ids = np.repeat(
        2 * text_indices * is_scored + model_selector(words), words.counts + 1
    )
    shard_ids = layout.homes(encoded_tokens, batch_id)
    origin = batch_id if is_scored else _UNSCORED
    packets = [
        _occurrence_records(layout).pack(
            origin, shard_ids, [owner_ids, *encoded_tokens]
        )
    ]
    if is_scored:
        fields = [
            text_indices,
            words.counts,
            *np.frombuffer(digests, "<u8").reshape(-1, 4).T,
        ]
        packets.append(
            _TEXTS_CODEC.pack(
                batch_id, np.full(len(texts), batch_id % layout.shards), fields
            )
        )
    table = pa.concat_tables(packets)
    return {name: table[name].combine_chunks() for name in table.column_names}


def _count(
    layout: Layout, packets: pa.Table
) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """Return each occurrence's batch ID and owner ID, and the shard's levels from unigrams up."""
    batch_ids, tokens = _occurrence_records(layout).unpack(packets)
    owner_ids = tokens[0].astype(np.int32)
    tokens = layout.restore(tokens[1:])
    levels = []
    model_masks = [owner_ids & 1 == model for model in MODELS]
    for length in range(layout.order, 0, -1):
        unique_indices, suffix_codes = distinct(reduce(mix, tokens[:length]))
        tokens = tokens[:length].take(unique_indices, axis=1)
        counts = sum_by_code(suffix_codes, model_masks, len(unique_indices))
        is_spread = layout.is_spread(tokens)
        levels.insert(0, _Level(tokens, counts, is_spread, suffix_codes))
        model_masks = (counts > 0) & ~is_spread
    return batch_ids, owner_ids, levels


def _compute_bundle_partials(layout: Layout, bundle: pa.Table) -> pa.Table:
    return pa.concat_tables(
        _compute_shard_partials(layout, packets) for packets in group_by_address(bundle)
    )


def _compute_shard_partials(layout: Layout, packets: pa.Table) -> pa.Table:
    """Compute a shard's partial aggregates, routing each record by its key."""
    partials = []
    context_stats = [np.empty((_CONTEXTS.fields, 0), np.uint64)]

    def emit(codec: RecordCodec, keys: np.ndarray, *fields: np.ndarray) -> None:
        sort_indices = np.argsort(keys)
        sorted_fields = [field[sort_indices] for field in (keys, *fields)]
        addresses = layout.shard_of(sorted_fields[0])
        if codec is _WORDS:
            sorted_fields[0] //= layout.shards
        partials.append(codec.pack(_get_address(packets), addresses, sorted_fields))

    for length, level in enumerate(_count(layout, packets)[2], 1):
        spread_tokens = level.tokens[:, level.is_spread]
        counts = level.counts * ~level.is_spread
        keys, suffix_keys = reduce(mix, spread_tokens), reduce(
            mix, spread_tokens[: max(1, length - 1)]
        )
        metadata = (
            np.full(len(keys), length),
            suffix_keys,
            _hash_contexts(spread_tokens),
        )
        emit(_SPREAD_CODEC, keys, *metadata, *level.counts[:, level.is_spread])
        not_spread = ~level.is_spread
        if length == 1:
            emit(
                _WORDS,
                layout.shorten(level.tokens[0, not_spread]),
                *counts[:, not_spread],
            )
        else:
            emit(
                _TALLY_RECORDS,
                *_build_tally_record(length, counts.compress(not_spread, axis=1)),
            )
            hot_indices = np.flatnonzero(layout.is_hot(level.tokens[1]))
            keys = _hash_contexts(level.tokens.take(hot_indices, axis=1))
            unique_indices, codes = distinct(keys)
            stats = _compute_ngram_stats(
                codes,
                counts.take(hot_indices, axis=1),
                len(unique_indices),
                _CONTEXT_CLASSES,
            )
            context_stats.append(
                np.vstack([keys[unique_indices], stats.view(np.uint64)])
            )
    emit(_CONTEXTS, *np.hstack(context_stats))
    return pa.concat_tables(partials)


def _aggregate_partials(layout: Layout, reports: pa.Table) -> pa.Table:
    """Sum word and context partials by key and route the totals back to their source shards."""
    responses = []
    for request_codec, response_codec in (
        (_WORDS, _WORD_TOTALS),
        (_CONTEXTS, _CONTEXT_TOTALS),
    ):
        shard_ids, fields = request_codec.unpack(reports)
        unique_indices, codes = distinct(fields[0])
        totals = sum_by_code(codes, fields[1:], len(unique_indices)).take(codes, axis=1)
        responses.append(response_codec.pack(_get_address(reports), shard_ids, totals))
    return pa.concat_tables(responses)


def _summarize_partials(layout: Layout, reports: pa.Table) -> pa.Table:
    """Reduce a group of partials to its contribution to the global stats that all shards need."""
    words, spread_records, tallies = (
        codec.unpack(reports)[1] for codec in (_WORDS, _SPREAD_CODEC, _TALLY_RECORDS)
    )
    return _pack_global_stats(
        spread_records, [tallies, _build_tally_record(1, _sum_by_key(words, 1)[1:])]
    )


def _merge_summaries(layout: Layout, summaries: pa.Table) -> pa.Table:
    """Compute the final counts of the spread n-grams and add them to the tallies."""
    spread_records = _SPREAD_CODEC.unpack(summaries)[1]
    tallies = [_TALLY_RECORDS.unpack(summaries)[1]]
    (keys, lengths, suffix_keys), counts = spread_records[:3], spread_records[4:]
    for length in range(layout.order, 0, -1):
        level_counts = counts[:, lengths == length]
        tallies.append(_build_tally_record(length, level_counts))
        if length > 1:
            suffix_indices = _find_indices(suffix_keys[lengths == length], keys)
            counts += sum_by_code(suffix_indices, level_counts > 0, len(keys)).view(
                np.uint64
            )
    return _pack_global_stats(spread_records, tallies)


def _pack_global_stats(
    spread_records: np.ndarray, tallies: list[np.ndarray]
) -> pa.Table:
    totals = {
        _SPREAD_CODEC: _sum_by_key(spread_records, 4),
        _TALLY_RECORDS: _sum_by_key(np.hstack(tallies), 1),
    }
    return pa.concat_tables(
        codec.pack(0, np.zeros_like(fields[0]), fields)
        for codec, fields in totals.items()
    )


def _score_bundle(
    layout: Layout, bundle: pa.Table, totals: pa.Table, scorers: list[int]
) -> pa.Table:
    """Return a bundle's per-text loss sums and its text metadata, both routed by batch ID."""
    shard_sums = (
        _score_shard(layout, packets, totals, scorers)
        for packets in group_by_address(bundle)
    )
    shard_sums = np.hstack([np.empty((2 + len(scorers), 0), np.int64), *shard_sums])
    batch_ids, *fields = _sum_per_text(
        *shard_sums.take(np.lexsort((shard_sums[1], shard_sums[0])), axis=1)
    )
    loss_sums = _loss_sum_records(len(scorers)).pack(0, batch_ids, fields)
    metadata = _TEXTS_CODEC.among(bundle).select(loss_sums.column_names)
    metadata = metadata.set_column(
        metadata.column_names.index("address"), "address", metadata["origin"]
    )
    return pa.concat_tables([loss_sums, metadata.cast(loss_sums.schema)])


def _score_shard(
    layout: Layout, packets: pa.Table, totals: pa.Table, scorers: list[int]
) -> np.ndarray:
    """Return the batch ID, index and loss sums of each scored text with n-grams in a shard."""
    batch_ids, owner_ids, levels = _count(layout, packets)
    probabilities = _compute_probabilities(
        layout, levels, filter_by_address(totals, _get_address(packets))
    )
    is_scored = batch_ids != _UNSCORED
    batch_ids, owner_ids, ngram_codes = (
        batch_ids[is_scored],
        owner_ids[is_scored],
        levels[-1].endings[is_scored],
    )
    losses = (
        -np.log(probabilities[owner_ids & 1 ^ scorer, ngram_codes])
        for scorer in scorers
    )
    scaled_losses = (np.rint(loss * _UNITS_PER_NAT).astype(np.int64) for loss in losses)
    return _sum_per_text(batch_ids, owner_ids >> 1, *scaled_losses)


def _sum_per_text(
    batch_ids: np.ndarray, text_indices: np.ndarray, *scaled_losses: np.ndarray
) -> np.ndarray:
    """Sum the losses over each run of consecutive records for the same text."""
    run_starts = np.flatnonzero(
        np.diff(batch_ids, prepend=_UNSCORED) | np.diff(text_indices, prepend=0)
    )
    loss_sums = (np.add.reduceat(losses, run_starts) for losses in scaled_losses)
    return np.vstack([batch_ids[run_starts], text_indices[run_starts], *loss_sums])


def _compute_probabilities(
    layout: Layout, levels: list[_Level], totals: pa.Table
) -> np.ndarray:
    """Compute, per model, the last token's probability for each highest-order n-gram in a shard."""
    spread_records = _SPREAD_CODEC.unpack(totals)[1]
    tallies = _TALLY_RECORDS.unpack(totals)[1].view(np.int64)
    tallies = tallies.T[np.argsort(tallies[0])]
    # Reserve one extra outcome for words that are out of vocabulary for both models.
    probabilities = np.full(levels[0].counts.shape, 1 / (tallies[0, 1] + 1))
    shared_stats = _get_shared_context_stats(layout, levels, totals, spread_records)
    for length, level in enumerate(levels, 1):
        tally = tallies[length - 1, 2:].reshape(len(MODELS), -1)
        counts = level.counts
        keys = reduce(mix, level.tokens[:, level.is_spread])
        counts[:, level.is_spread] = spread_records[
            4:, _find_indices(keys, spread_records[0])
        ]
        if length == 1:
            word_indices = np.flatnonzero(~level.is_spread)
            response_order = _get_response_order(
                layout, layout.shorten(level.tokens[0, word_indices])
            )
            counts[:, word_indices[response_order]] = _WORD_TOTALS.unpack(totals)[1]
            context_codes = np.zeros(counts.shape[1], np.int64)
            stats = np.add.reduceat(tally, range(1 + _CONTEXT_CLASSES), axis=1).reshape(
                -1, 1
            )
        else:
            probabilities = probabilities.take(levels[length - 2].endings, axis=1)
            keys = _hash_contexts(level.tokens)
            unique_indices, context_codes = distinct(keys)
            stats = _compute_ngram_stats(
                context_codes, counts, len(unique_indices), _CONTEXT_CLASSES
            )
            hot_indices = np.flatnonzero(layout.is_hot(level.tokens[1, unique_indices]))
            stats[:, hot_indices] = shared_stats[
                1:, _find_indices(keys[unique_indices[hot_indices]], shared_stats[0])
            ]
        del keys
        for model, model_stats in zip(MODELS, np.split(stats, len(MODELS))):
            discount_by_count = np.array(
                [0, *discounts(dict(enumerate(tally[model, 1:].tolist(), 1)))]
            )
            # An unseen context backs off to the lower-order probability unchanged.
            context_totals = np.maximum(model_stats[0], 1)
            is_unseen = model_stats[0] == 0
            backoff_mass = (
                sum(map(np.multiply, discount_by_count[1:], model_stats[1:]))
                + is_unseen
            )
            probabilities[model] *= backoff_mass[context_codes]
            probabilities[model] += counts[model] - discount_by_count.take(
                counts[model], mode="clip"
            )
            probabilities[model] /= context_totals[context_codes]
    return probabilities


def _get_shared_context_stats(
    layout: Layout, levels: list[_Level], totals: pa.Table, spread_records: np.ndarray
) -> np.ndarray:
    """Return the keys and fully aggregated stats of the contexts a shard emitted partials for."""
    requested_keys = [np.empty(0, np.uint64)]
    for level in levels[1:]:
        keys = _hash_contexts(
            level.tokens.compress(layout.is_hot(level.tokens[1]), axis=1)
        )
        requested_keys.append(keys[distinct(keys)[0]])
    keys = np.concatenate(requested_keys)
    keys = keys[_get_response_order(layout, keys)]
    n_spread = spread_records.shape[1]
    spread_stats = _compute_ngram_stats(
        np.arange(n_spread),
        spread_records[4:].view(np.int64),
        n_spread,
        _CONTEXT_CLASSES,
    )
    responses = np.vstack([keys, _CONTEXT_TOTALS.unpack(totals)[1]])
    return _sum_by_key(
        np.hstack(
            [responses, np.vstack([spread_records[3], spread_stats.view(np.uint64)])]
        ),
        1,
    )


def _compute_mean_losses(packets: pa.Table, loss_names: list[str]) -> pa.Table:
    """Compute per-token losses for a batch's texts. Duplicate batches share a key and count once."""
    metadata = _TEXTS_CODEC.unpack(packets)[1]
    loss_sums = _loss_sum_records(len(loss_names)).unpack(packets)[1]
    n_texts = int(metadata[0].max()) + 1
    n_words = metadata[1, :n_texts].astype(np.int64)
    digests = metadata[2:, :n_texts].T
    scaled_losses = sum_by_code(
        loss_sums[0].view(np.int64), loss_sums[1:], n_texts
    ) // (metadata.shape[1] // n_texts)
    text_columns = {
        "digest": [digest.tobytes() for digest in digests],
        "n_words": n_words,
    }
    return pa.table(
        text_columns
        | dict(zip(loss_names, scaled_losses / _UNITS_PER_NAT / (n_words + 1)))
    )


def _get_address(packets: pa.Table) -> int:
    return packets["address"][0].as_py()


def _get_response_order(layout: Layout, keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort distinct keys into the order in which their totals arrive."""
    sort_indices = np.argsort(keys)
    return sort_indices[np.argsort(layout.shard_of(keys[sort_indices]), kind="stable")]


def _hash_contexts(tokens: np.ndarray) -> np.ndarray:
    return reduce(mix, tokens[1:], np.zeros_like(tokens[0]))


def _find_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(keys), pa.array(lookup_keys)).to_numpy()


def _compute_ngram_stats(
    codes: np.ndarray, counts: np.ndarray, n_groups: int, n_buckets: int
) -> np.ndarray:
    """Compute each model's total count and count-of-counts for every code below `n_groups`."""
    stats = np.empty((len(counts) * (1 + n_buckets), n_groups), np.int64)
    for model_stats, model_counts in zip(np.split(stats, len(counts)), counts):
        flat_indices = np.minimum(model_counts, n_buckets) * n_groups + codes
        model_stats[:] = np.bincount(flat_indices, minlength=model_stats.size).reshape(
            model_stats.shape
        )
        model_stats[0] = np.bincount(codes, model_counts, n_groups)
    return stats


def _build_tally_record(length: int, counts: np.ndarray) -> np.ndarray:
    n_ngrams = counts.shape[1]
    stats = _compute_ngram_stats(
        np.zeros(n_ngrams, np.int64), counts.astype(np.int64), 1, _TALLY_CLASSES
    )
    return np.vstack([length, n_ngrams, stats]).astype(np.uint64)


def _sum_by_key(fields: np.ndarray, n_key_fields: int) -> np.ndarray:
    """Sum records by key. The first `n_key_fields` fields are the key and its dependent values."""
    unique_indices, codes = distinct(fields[0])
    sums = sum_by_code(codes, fields[n_key_fields:], len(unique_indices))
    return np.vstack([fields[:n_key_fields, unique_indices], sums.view(np.uint64)])
