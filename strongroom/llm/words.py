"""Tokenize text batches into flat dictionary-encoded arrays, to process each distinct word once."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class Pieces:
    """The dictionary-encoded words or lines of a batch of texts.

    Text `i` consists of `distinct[code]` for each code in `codes[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each of the `distinct` pieces."""
        return hash_strings(self.distinct)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one integer or boolean per piece."""
        return np.diff(prefix_sums(values)[self.offsets])

    def in_parts(self, chunk_size: int) -> Iterator["Pieces"]:
        """Yield one or more chunks of about `chunk_size` pieces, without splitting any text."""
        _, chunk_starts = np.unique(self.offsets // chunk_size, return_index=True)
        for start, stop in pairwise([*chunk_starts, len(self.counts)]):
            offsets = self.offsets[start : stop + 1]
            used_codes, codes = np.unique(
                self.codes[offsets[0] : offsets[-1]], return_inverse=True
            )
            yield Pieces(self.distinct.take(used_codes), codes, offsets - offsets[0])


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty strings."""
    lists = pc.ascii_split_whitespace(texts)
    return _encode_pieces(lists, pc.not_equal(lists.flatten(), ""))


def split_lines(texts: pa.Array) -> Pieces:
    """Split texts on line feeds, dropping blank lines."""
    lists = pc.split_pattern(texts, "\n")
    return _encode_pieces(
        lists, pc.not_equal(pc.ascii_trim_whitespace(lists.flatten()), "")
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, which converts lengths to offsets."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert a null-free Arrow array of any type to NumPy. Strings become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = as_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit values as zero-based codes in order of first appearance."""
    return pc.dictionary_encode(
        pa.array(left.astype(np.int64) << 32 | right)
    ).indices.to_numpy()


def min_hashes(words: Pieces) -> np.ndarray:
    """Return each text's word-bigram MinHash, shared by duplicates and most near-duplicates."""
    hashes = words.hashes.take(words.codes)
    has_words = words.counts > 0
    text_starts = words.offsets[:-1][has_words]
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[text_starts] = 0
    signatures = np.zeros(len(has_words), np.uint64)
    signatures[has_words] = np.minimum.reduceat(
        hashes + 3 * previous_hashes, text_starts
    )
    return signatures


def _encode_pieces(lists: pa.Array, mask: pa.Array) -> Pieces:
    encoded = pc.dictionary_encode(lists.flatten().filter(mask))
    offsets = prefix_sums(as_numpy(mask))[lists.offsets.to_numpy()]
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)
