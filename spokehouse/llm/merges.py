"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent pair
is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Greedy longest-match tokenization proposes tokens, and each adjacent pair is checked for
compatibility. Only words with an incompatible pair fall back to iterative merging.

Words are stored as ragged arrays of symbols. A symbol is the id of a base token, one that is not
produced by any merge.
"""

import heapq

import numpy as np
import pandas as pd

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_indices,
    concat_ranges,
)

RaggedArray = tuple[np.ndarray, np.ndarray]

_NO_RANK = np.iinfo(np.int32).max
_MAX_VECTORIZED_WORD_LENGTH = 48


class _PairHashTable:
    """A hash table mapping pairs of small integers to integers, with vectorized lookup."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int) -> None:
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        self._keys = pd.Index(pairs[:, 0] << 24 | pairs[:, 1])
        self._values = np.array([*entries.values(), default], np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(first << 24 | second)]


class MergeRules:
    """A vocabulary's BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        ranks = np.arange(len(merges))
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
        self._rank_of_pair = _PairHashTable(self._ranks, _NO_RANK)
        self._born, self._left, self._right = np.full((3, size), -1)
        self._born[self._merged], self._left[self._merged] = ranks, left
        self._right[self._merged] = right
        max_input_ranks = np.maximum(self._born[left], self._born[right])
        if (self._born[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those of its two parts"
            )
        self._build_trie(merges, self.compatible(left, right, before=ranks))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Encode a batch of words into token ids and word offsets. Words must be non-empty."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_ids = offsets_to_sequence_indices(token_offsets)
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_invalid = np.zeros(len(offsets) - 1, bool)
        is_invalid[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True

        results = [(tokens[~is_invalid[word_ids]], word_ids[~is_invalid[word_ids]])]
        is_long = np.diff(offsets) > _MAX_VECTORIZED_WORD_LENGTH
        for index in np.flatnonzero(is_invalid & is_long):
            merged = self._merge_by_heap(
                symbols[offsets[index] : offsets[index + 1]].tolist()
            )
            results.append((np.array(merged), np.full(len(merged), index)))
        short_word_ids = np.flatnonzero(is_invalid & ~is_long)
        positions = concat_ranges(offsets[short_word_ids], offsets[short_word_ids + 1])
        results += self._merge_in_step(
            symbols[positions], offsets_to_sequence_indices(offsets)[positions]
        )

        tokens, word_ids = map(np.concatenate, zip(*results))
        lengths = np.bincount(word_ids, minlength=len(is_invalid))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(lengths)

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Tokenize each word from left to right by greedy longest match."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        start = match_end - 1
        end = match_end.copy()
        node = symbols
        while len(start):
            in_bounds = end < word_end[start]
            start, end = start[in_bounds], end[in_bounds]
            node = self._child(node[in_bounds], symbols[end])
            start = start[node >= 0]
            end = end[node >= 0] + 1
            node = node[node >= 0]
            token = self._token_at[node]
            matches = np.flatnonzero(token >= 0)
            longest_match[start[matches]], match_end[start[matches]] = (
                token[matches],
                end[matches],
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_end[positions[match_end[positions] < word_end[positions]]]
        return (
            longest_match[is_token_start],
            lengths_to_offsets(is_token_start)[offsets],
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_RANK
    ) -> np.ndarray:
        """Check whether each pair's text encodes to that pair using merge ranks below ``before``.

        The merges that produced both tokens are undone in reverse rank order. A pair is
        incompatible if a merge across the token boundary has priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._rank_of_pair(left, right) < before
            is_compatible[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            # Ties resolve left to right, so a boundary merge precedes one inside the right token.
            undo_right = self._born[right] == last_rank
            before = last_rank + undo_right
            left = np.where(undo_right, left, self._right[left])
            right = np.where(undo_right, self._left[right], right)
        return is_compatible

    def _build_trie(
        self, merges: list[tuple[int, int, int]], valid_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens that encode their own text. Symbol ids also serve as node ids."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        token_nodes = {symbol: symbol for symbol in token_symbols}
        children: dict[tuple[int, int], int] = {}
        for (left, right, merged), is_valid in zip(merges, valid_mask):
            if is_valid and left in token_symbols and right in token_symbols:
                node = token_nodes[left]
                for symbol in token_symbols[right]:
                    node = children.setdefault(
                        (node, symbol), len(self._born) + len(children)
                    )
                token_symbols[merged], token_nodes[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._child = _PairHashTable(children, -1)
        self._token_at = np.full(len(self._born) + len(children), -1)
        self._token_at[list(token_nodes.values())] = list(token_nodes)

    def _merge_in_step(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[RaggedArray]:
        """Repeatedly apply each word's lowest-rank merge; return (tokens, word ids) batches."""
        finished = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            rank = np.append(self._rank_of_pair(tokens[:-1], tokens[1:]), _NO_RANK)
            rank[starts - 1] = _NO_RANK
            best_merges = np.minimum.reduceat(
                rank << 32 | np.arange(len(tokens)), starts
            )
            has_merge = best_merges >> 32 < _NO_RANK
            is_active = np.repeat(has_merge, np.diff(starts, append=len(tokens)))
            finished.append((tokens[~is_active], word_ids[~is_active]))
            positions = best_merges[has_merge] & 0xFFFFFFFF
            tokens[positions], is_active[positions + 1] = (
                self._merged[rank[positions]],
                False,
            )
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return finished

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Merge one long word with a heap in O(n log n), avoiding the O(n^2) vectorized path."""
        tokens = [-1, *tokens, -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get((tokens[pos], tokens[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(tokens) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token >= 0]
