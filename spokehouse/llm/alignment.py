"""Detect near-duplicate k-mer sequences using banded alignment.

Similarity is the identity of the best alignment under insertions and deletions: matching k-mers
divided by alignment length. For order-preserving edits, this equals the Jaccard similarity of the
occurrence-labelled k-mers. Moving a passage lowers the similarity.
"""

import math

import numpy as np

from spokehouse.llm.arrays import offsets_to_sequence_indices
from spokehouse.llm.order_minhash import label_occurrences

_STRIP_WIDTH = 1024
_BITS_PER_KMER = 16


def is_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Return whether the best alignment has identity >= ``threshold``. The result is exact."""
    min_matches = math.ceil(
        threshold / (1 + threshold) * (len(first) + len(second)) - 1e-9
    )
    for _ in ("front", "back"):
        prefix_len = _common_prefix_length(first, second)
        first, second, min_matches = (
            first[prefix_len:][::-1],
            second[prefix_len:][::-1],
            min_matches - prefix_len,
        )
    if min_matches <= 0 or min_matches > min(len(first), len(second)):
        return min_matches <= 0

    # Every qualifying alignment lies within max_band, but most fit in a much narrower band.
    max_band = max(len(first), len(second)) - min_matches
    narrow_band = abs(len(first) - len(second)) + _STRIP_WIDTH // 8
    bands = [narrow_band, max_band] if 4 * narrow_band < max_band else [max_band]
    return any(
        count_banded_matches(first.tolist(), second.tolist(), band) >= min_matches
        for band in bands
    )


def count_banded_matches(rows: list[int], columns: list[int], band: int) -> int:
    """Count the matches in an alignment at least as good as any within ``band`` of the diagonal.

    The dynamic programming table is filled in vertical strips, only where they overlap the band.
    Each strip row is a bit vector whose zero bits mark score increases (Hyyrö, 2004), and carry
    bits propagate between strips. Memory use is linear in the sequence lengths.
    """
    carries, matches = bytearray(len(rows)), 0
    for start in range(0, len(columns), _STRIP_WIDTH):
        strip = columns[start : start + _STRIP_WIDTH]
        symbol_masks = {}
        for bit, symbol in enumerate(strip):
            symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << bit
        width = len(strip)
        row_bits = full_mask = (1 << width) - 1
        for row in range(max(start - band, 0), min(start + width + band, len(rows))):
            match_bits = row_bits & symbol_masks.get(rows[row], 0)
            if match_bits or carries[row]:
                total = row_bits + match_bits + carries[row]
                carries[row] = total >> width
                row_bits = (total | row_bits - match_bits) & full_mask
        matches += width - row_bits.bit_count()
    return matches


def merge_similar_clusters(
    kmers: np.ndarray,
    offsets: np.ndarray,
    cluster_ids: np.ndarray,
    sides: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge the clusters of similar sequences on different ``sides``, keeping the lowest ID.

    Pruning avoids most alignments without causing false negatives. A pair is skipped if it already
    shares a cluster or if the Hamming distance between its k-mer bitmaps exceeds the allowed gaps.
    """
    cluster_ids = cluster_ids.copy()
    lengths = np.diff(offsets)
    bitmaps = _build_kmer_bitmaps(kmers, offsets)
    sequences = np.split(kmers, offsets[1:-1])
    max_gap_ratio = (1 - threshold) / (1 + threshold) + 1e-9
    for i in range(1, len(cluster_ids)):
        candidates = np.flatnonzero(
            (cluster_ids[:i] != cluster_ids[i]) & (sides[:i] != sides[i])
        )
        min_gaps = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
        excess_gaps = min_gaps - max_gap_ratio * (lengths[candidates] + lengths[i])
        for j in candidates[excess_gaps <= 0][
            np.argsort(excess_gaps[excess_gaps <= 0])
        ]:
            low_id, high_id = sorted((cluster_ids[i], cluster_ids[j]))
            if low_id != high_id and is_similar(sequences[i], sequences[j], threshold):
                cluster_ids[cluster_ids == high_id] = low_id
    return cluster_ids


def _build_kmer_bitmaps(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_sequences = len(offsets) - 1
    width = 64 * math.ceil(_BITS_PER_KMER * len(kmers) / num_sequences / 64)
    bits = np.zeros((num_sequences, width), bool)
    bits[
        offsets_to_sequence_indices(offsets),
        label_occurrences(kmers, offsets) % np.uint64(width),
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_len = min(len(first), len(second))
    return int(np.append(first[:min_len] != second[:min_len], True).argmax())
