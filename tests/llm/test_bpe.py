import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm import bpe
from strongroom.llm.bpe_trie import TrieEncoder
from strongroom.llm.jobs import VOCABULARY_FILE, load_default_tokenizer, token_digests
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import count_shuffles

EDGE_CASE_TEXTS = [
    "It's 2024!! They'LL ''s can't stop\x85now …\x1c\x1f​﻿",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯ </w> x</w>",
    "é Å ΟΔΟΣ İstanbul ǅ ẞ ﬁ ①Ⅷ² 한글 한 漢字 👩‍👩‍👧 ́",
    # Code points assigned only in the latest Unicode versions.
    ":\U0003d000 a\U00011db0b \ua7cb",
    "a" * 1001 + " " + "ab" * 700 + " " + "!" * 333 + " " + "hahah" * 90,
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def round_trip():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )

    def encode_and_decode(text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def apply_merges_sequentially(tokens, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        (_, merged), i = min(candidates)
        tokens[i : i + 2] = [merged]
    return tokens


def assert_matches_reference_tokenizer(tokenizer, round_trip, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True)
    assert [text for text, *result in actual if tuple(result) != round_trip(text)] == []


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_sequential_merging_for_random_merges(seed):
    rng = random.Random(seed)
    alphabet = {"a": 0, "b": 1, ".": 2}
    pairs = {}
    while len(pairs) < 25:
        tokens = range(3 + len(pairs))
        pairs.setdefault(
            tuple(rng.choices(tokens, [1 / (1 + n) for n in tokens], k=2)), len(tokens)
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = {"".join(rng.choices("ab", k=rng.randrange(14))) + "." for _ in range(300)}
    expected = {
        word: apply_merges_sequentially([alphabet[s] for s in word], merges)
        for word in words
    }
    assert TrieEncoder(alphabet, merges).encode(words) == expected


def test_unshared_suffix_does_not_allocate_a_trie_node_per_symbol():
    encoder = TrieEncoder({"a": 0, "b": 1, ".": 2}, [(0, 1, 3)])
    word = "ab" * 20_000 + "."
    tracemalloc.start()
    try:
        encodings = encoder.encode([word, "abb.", word])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encodings == {word: [3] * 20_000 + [2], "abb.": [3, 1, 2]}
    assert peak_bytes < 100 * len(word)


def test_edge_case_texts_match_reference_tokenizer(tokenizer, round_trip):
    assert_matches_reference_tokenizer(tokenizer, round_trip, EDGE_CASE_TEXTS)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(max_size=30), max_size=6))
def test_arbitrary_texts_match_reference_tokenizer(tokenizer, round_trip, texts):
    assert_matches_reference_tokenizer(tokenizer, round_trip, texts)


def test_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 300)
    cache = bpe.Memory()
    for text in ["one", "one two", "two three four", "one four"]:
        assert tokenizer.encode(pa.array([text]), cache) == tokenizer.encode(
            pa.array([text])
        )
    assert cache.chunks.keys() == {"one", "four"}


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_matches_reference_tokenizer_without_shuffle(spark, data_dirs, round_trip):
    expected = Counter()
    for row in read_rows(data_dirs["small"], "documents"):
        ids, decoded = round_trip(row["text"])
        hash_inputs = (" ".join(map(str, ids)), decoded)
        expected[
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        ] += 1
    digests_df = token_digests(spark, data_dirs["small"])
    assert to_multiset(digests_df) == expected
    assert count_shuffles(digests_df) == 0


def test_handles_edge_case_rows(spark, tokenizer, round_trip):
    rows = [*make_edge_case_documents(), (20, "unbroken" * 30_000)]
    encoded_df = bpe.encode(with_conflicting_columns(documents(spark, rows)), tokenizer)
    assert to_multiset(bpe.decode(encoded_df, tokenizer)) == Counter(
        (r[0], round_trip(r[1])[1]) for r in rows
    )
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_readable_decoding_returns_normalised_words(spark, tokenizer, round_trip):
    ids, _ = round_trip("Übermäßig  LONG words😀<|endoftext|>")
    encoded_df = spark.createDataFrame(
        [(1, [-1, *ids, None, 10**6]), (2, None)], "doc_id long, ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, tokenizer, readable=True)
    assert to_multiset(decoded_df) == {
        (1, "übermäßig long words 😀 <|endoftext|>"): 1,
        (2, ""): 1,
    }
