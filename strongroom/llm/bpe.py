"""Encode and decode documents with a byte-level BPE vocabulary that has an end-of-word suffix.

The vocabulary is a `tokenizers` JSON file, and the output matches that library's when special
tokens are neither added nor skipped. Text is NFC-normalised, lower-cased and split into words,
and whitespace is dropped. A special token that appears literally in a text maps to its own id.

Null or empty texts produce no tokens, and texts and words are never truncated. Rows are processed
independently, so null or duplicate ids and rows are allowed. Other columns are ignored, and empty
input produces empty output.
"""

import gc
import json
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import chain
from operator import length_hint
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from strongroom.llm.batches import map_text_batches, ship_library
from strongroom.llm.bpe_trie import TrieEncoder
from strongroom.llm.words import as_numpy, prefix_sums, split_words

# Approximate size limit of each task's cache of recently encoded words.
MEMORY_BYTES = 96 << 20
_ENTRY_BYTES = 100

# Smaller than other operators' batches, since each trie node takes on the order of 100 bytes.
_BATCH_BYTES = 1 << 20

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# The trie represents a byte as chr(byte), or as chr(256 + byte) at the end of a word.
_END_OF_WORD_SYMBOLS = [chr(256 + byte) for byte in range(256)]


class WordBpe:
    """A BPE tokenizer loaded from a vocabulary and merges file, which only the driver needs."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        ):
            raise ValueError(f"{path} is no lower-casing byte-level BPE with word ends")
        self._end_mark = model["end_of_word_suffix"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ids = model["vocab"] | self._special
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = [
            tuple(self._ids[token] for token in (*pair, "".join(pair)))
            for pair in pairs
        ]
        self._word = regex.compile(steps[0]["pattern"]["Regex"])
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __getstate__(self) -> dict:
        """Exclude cached lookup tables from pickling; each executor rebuilds them."""
        members = vars(WordBpe).items()
        cached_names = {
            name for name, member in members if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }

    def encode(self, texts: pa.Array, cache: "Memory | None" = None) -> pa.ListArray:
        """Return the token ids of each text."""
        cache = Memory() if cache is None else cache
        chunks = split_words(texts)
        distinct_chunks = as_numpy(chunks.distinct).tolist()
        cache.make_room()
        with _gc_disabled():
            self._learn(
                [chunk for chunk in distinct_chunks if chunk not in cache.chunks], cache
            )
        packed = list(map(cache.chunks.__getitem__, distinct_chunks))
        offsets = prefix_sums(np.fromiter(map(len, packed), np.int64, len(packed))) // 4
        ids_by_code = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        chunk_ids = ids_by_code.take(chunks.codes)
        return pa.ListArray.from_arrays(
            chunk_ids.offsets.take(chunks.offsets), chunk_ids.values
        )

    def decode(self, ids: pa.ListArray, readable: bool = False) -> pa.Array:
        """Decode each list of ids to its space-separated vocabulary tokens.

        If `readable` is set, return the normalised words instead. Unknown ids are skipped.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = prefix_sums(valid)[
            prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        ]
        vocab, sep = (self._contents, b"") if readable else (self._spellings, " ")
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocab.take(flat_ids[valid])), sep
        )
        if not readable:
            return joined
        texts = [
            text.decode(errors="replace").rstrip(" ") for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _learn(self, chunks: Sequence[str], cache: "Memory") -> None:
        """Encode and cache chunks free of ASCII whitespace. Only uncached words enter the trie."""
        chunk_words = list(map(self._cut, chunks))
        uncached = {
            word for words in chunk_words for word in words if word not in cache.words
        }
        special_ids = uncached.intersection(self._special.values())
        word_by_symbols = {
            _to_trie_symbols(word): word for word in uncached - special_ids
        }
        encodings = self._encoder.encode(word_by_symbols).items()
        cache.add(
            cache.words,
            {
                word_by_symbols[symbols]: _pack_token_ids(ids)
                for symbols, ids in encodings
            },
        )
        cache.add(
            cache.words, {token: _pack_token_ids([token]) for token in special_ids}
        )
        get_packed_ids = cache.words.__getitem__
        packed_chunks = [b"".join(map(get_packed_ids, words)) for words in chunk_words]
        cache.add(cache.chunks, dict(zip(chunks, packed_chunks, strict=True)))

    def _cut(self, text: str) -> list[str | int]:
        """Pre-tokenize a text into normalised words and special token ids, in order."""
        if not self._special_token.search(text):
            return self._words(text)
        pre_tokens = []
        for part in self._special_token.split(text):
            pre_tokens += (
                [self._special[part]] if part in self._special else self._words(part)
            )
        return pre_tokens

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._word.findall(text.lower())
        # Letter classes and NFC composition depend on the Unicode version, so use `tokenizers`.
        normalizer, splitter = self._unicode_rules
        return [
            word
            for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))
        ]

    @cached_property
    def _unicode_rules(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        return normalizer, pre_tokenizers.Split(
            Regex(self._word.pattern), "removed", invert=True
        )

    @cached_property
    def _encoder(self) -> TrieEncoder:
        alphabet = {}
        for char, byte in _CHAR_TO_BYTE.items():
            alphabet[chr(byte)] = self._ids[char]
            alphabet[_END_OF_WORD_SYMBOLS[byte]] = self._ids[char + self._end_mark]
        return TrieEncoder(alphabet, self._merges)

    @cached_property
    def _spellings(self) -> pa.Array:
        token_by_id = {token_id: token for token, token_id in self._ids.items()}
        return pa.array([token_by_id[token_id] for token_id in range(len(token_by_id))])

    @cached_property
    def _contents(self) -> pa.Array:
        def token_to_bytes(token: str) -> bytes:
            if token in self._special:
                return f"{token} ".encode()
            stem = token.removesuffix(self._end_mark)
            return bytes(map(_CHAR_TO_BYTE.__getitem__, stem)) + b" " * (stem != token)

        return pa.array(
            [token_to_bytes(token) for token in self._spellings.to_pylist()]
        )


class Memory:
    """A per-task cache of recent encodings, reused across batches."""

    def __init__(self):
        self.words: dict[str | int, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self._size = 0

    def add(self, known: dict, packed_ids: Mapping[str | int, bytes]) -> None:
        """Add entries to `known` (either `words` or `chunks`) and update the size estimate."""
        known.update(packed_ids)
        keys_and_values = chain(packed_ids, packed_ids.values())
        self._size += _ENTRY_BYTES * len(packed_ids) + sum(
            map(length_hint, keys_and_values)
        )

    def make_room(self) -> None:
        """Clear the cache if its estimated size exceeds `MEMORY_BYTES`."""
        if self._size > MEMORY_BYTES:
            self.words, self.chunks, self._size = {}, {}, 0


def _to_trie_symbols(word: str) -> str:
    """Convert a word to one trie symbol per byte, marking the last as end-of-word."""
    encoded = word.encode()
    return encoded[:-1].decode("latin-1") + _END_OF_WORD_SYMBOLS[encoded[-1]]


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection. A trie has no cycles, but its many nodes trigger full-heap scans."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def encode(
    docs: DataFrame, tokenizer: WordBpe, *, and_decode: bool = False
) -> DataFrame:
    """Encode each row's `text`, returning `doc_id`, `ids` and, with `and_decode`, `decoded`."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    cache = Memory()

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer_bc.value.encode(texts, cache)
        return (
            {"ids": ids, "decoded": tokenizer_bc.value.decode(ids)}
            if and_decode
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    return map_text_batches(
        docs.select("doc_id", "text"), encode_batch, schema, size=_BATCH_BYTES
    )


def decode(
    encoded_df: DataFrame, tokenizer: WordBpe, *, readable: bool = False
) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded` (empty if `ids` is null)."""
    ship_library(encoded_df.sparkSession)
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer_bc.value.decode(batch["ids"], readable)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    schema = StructType([encoded_df.schema["doc_id"]]).add("decoded", "string")
    return encoded_df.select("doc_id", "ids").mapInArrow(decode_batches, schema)
