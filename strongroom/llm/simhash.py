"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints.

Each text is ASCII-lowercased and split into shingles of adjacent words joined by a space; a text
shorter than the shingle size forms a single shingle. A fingerprint bit is 1 if it is set in the
XXH64 hash of more than half the shingles, counting duplicates. Documents are linked if their
fingerprints are within a given Hamming distance, and each connected component is a duplicate group.

Null and empty texts have fingerprint zero, which is matched like any other. Texts are never
truncated. Exact duplicates share a fingerprint, so they add only one entry to the search. A group's
ID is its smallest `doc_id`, or null if it has none. Empty input produces empty output.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when
from xxhash import xxh64_intdigest

from strongroom.graph.components import connected_components
from strongroom.llm.batches import map_text_batches
from strongroom.llm.bloom import BloomFilter, get_first_row_per_key
from strongroom.llm.hamming_trie import MAX_TRIE_SIZE, find_hamming_links
from strongroom.llm.tables import identity, nulls_last
from strongroom.llm.words import as_numpy
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` (group ID) and `group_size` per row."""
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, max_trie_size
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "if(component is null, document.doc_id, component_id) as component_id",
        "coalesce(group_size, 1) as group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group, preserving all columns regardless of name.

    Identical rows are reduced to one copy. Documents in singleton groups are not shuffled.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, max_trie_size)
    duplicates = materialize(
        members.select("document", "component").dropna().distinct()
    )
    doc_key = identity("text")
    singletons, candidates = BloomFilter.of(duplicates, col("document")).split(
        docs, doc_key
    )
    keyed_rows = candidates.select(
        doc_key.alias("document"),
        nulls_last("doc_id").alias("order"),
        struct("*").alias("row"),
    )
    # Each Bloom filter false positive forms its own group.
    group_key = struct("component", when(isnull("component"), col("document")))
    keyed_rows = keyed_rows.join(duplicates, "document", "left").withColumn(
        "key", group_key
    )
    return singletons.union(get_first_row_per_key(keyed_rows))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Return each row's `document`, `fingerprint` and group columns (null for singletons)."""

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        encoded = as_numpy(texts.cast(pa.binary()))
        return {"fingerprint": [fingerprint(text, shingle_words) for text in encoded]}

    rows = docs.select(identity("text").alias("document"), "text")
    fingerprints = materialize(
        map_text_batches(rows, fingerprint_batch, "fingerprint bigint")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    edges = find_hamming_links(nodes, max_distance, max_trie_size)
    components = connected_components(nodes.select("fingerprint"), edges)
    duplicates = materialize(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ).filter("size > 1 or copies > 1")
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    group_lookup = skew_join(
        duplicates.select("fingerprint", "component"), groups, ["component"]
    )
    return skew_join(fingerprints, materialize(group_lookup), ["fingerprint"], "left")
