"""Batch byte-pair encoding of words by depth-first traversal of their trie.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own text. The encoding of a prefix is therefore determined by its last token: the unique token
that ends there and is compatible with the last token before it (van Antwerpen and Neubeck, 2024).
That state is computed once per trie node and shared by all words below the node.

Words and tokens are represented as strings with one character per symbol of the base alphabet.
"""

import math
from collections.abc import Iterable, Mapping
from functools import lru_cache

_PAIR_CACHE_SIZE = 1 << 16


class TrieEncoder:
    """A BPE encoder built from `merges`: (left, right, merged) token ids in priority order."""

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_texts = {token: symbol for symbol, token in alphabet.items()}
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(token_texts, (-1, None, None))
        defined_tokens = set(token_texts)
        for rank, (left, right, merged) in enumerate(merges):
            if left not in defined_tokens or right not in defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(merged)
            # A merge is unreachable if an earlier one prevents its tokens from being adjacent.
            if (
                left in token_texts
                and right in token_texts
                and self._can_follow(left, right)
            ):
                self._rank_of_pair[left, right] = rank
                self._origins[merged] = (rank, left, right)
                token_texts[merged] = token_texts[left] + token_texts[right]
        self._endings = _index_suffix_tokens(token_texts)
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._can_follow)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Encode words, which must be non-empty and prefix-free (an end marker ensures this)."""
        root, height = _build_trie(words)
        get_suffix_tokens = self._endings.get
        can_follow = self._follows
        # For each prefix of the current path, its last token and that token's start offset.
        last_tokens = [0] * (height + 1)
        starts = [0] * (height + 1)
        encodings = {}
        # `suffix` is the longest suffix of the path that is a prefix of some token.
        stack = [(symbol, child, 0, "") for symbol, child in root.items()]
        while stack:
            edge, node, depth, suffix = stack.pop()
            is_leaf = isinstance(node, str)
            for symbol in node[depth:] if is_leaf else edge:
                depth += 1
                suffix += symbol
                while not (candidates := get_suffix_tokens(suffix)):
                    suffix = suffix[1:]
                for token, length in candidates:
                    start = depth - length
                    if not start or can_follow(last_tokens[start], token):
                        break
                last_tokens[depth], starts[depth] = token, start
            if not is_leaf:
                for symbol, child in node.items():
                    stack.append((symbol, child, depth, suffix))
                continue
            tokens = [token]
            while start:
                tokens.append(last_tokens[start])
                start = starts[start]
            encodings[node] = tokens[::-1]
        return encodings

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo boundary merges, latest first, checking that no cross-boundary merge precedes them."""
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                # Merges of equal rank apply left to right.
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False


def _index_suffix_tokens(token_texts: Mapping[int, str]) -> dict[str, tuple]:
    """Map each token prefix to its suffix tokens as (token, length) pairs, longest first."""
    tokens = {text: (token, len(text)) for token, text in token_texts.items()}
    prefixes = {text[: end + 1] for text in tokens for end in range(len(text))}
    return {
        prefix: tuple(
            tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
        )
        for prefix in prefixes
    }


def _build_trie(words: Iterable[str]) -> tuple[dict, int]:
    """Return a trie of nested dictionaries keyed by symbol, and the maximum word length.

    A word becomes a leaf where it diverges from all others, so only shared prefixes need nodes.
    """
    root, distinct_words = {}, set(words)
    for word in distinct_words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1]: child}
            node = child
            depth += 1
    return root, max(map(len, distinct_words), default=0)
