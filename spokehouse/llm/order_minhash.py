"""Order MinHash text sketches, based on Marçais et al. (Bioinformatics, 2019).

A text is represented as a sequence of k-mers (shingles of k consecutive words). Each k-mer is
labelled with its occurrence index so that repeats are counted. A sketch selects the lowest-ranked
labelled k-mers under a random permutation and keeps them in text order. Two texts share a sketch
only if they contain those k-mers in the same order, so a collision indicates edit similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc

from spokehouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_indices,
    concat_ranges,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and sketch computation.

    For two long texts with k-mer Jaccard similarity s and shared k-mers in the same order, each
    sketch collides with probability about s ** minima. With the defaults, the false negative rate
    across all sketches is 3 in 100,000 at s = 0.8, and below 1 in a billion at s = 0.9.
    """

    words_per_kmer: int = 5
    minima: int = 4
    sketches: int = 20

    def kmers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all k-mers and the offsets that delimit each text.

        Texts are lowercased and split on whitespace. A text with fewer than k words, including an
        empty text, produces a single k-mer.
        """
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        )
        encoded = word_lists.flatten().dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

        word_counts = word_lists.value_lengths().to_numpy()
        offsets = lengths_to_offsets(np.maximum(word_counts, self.words_per_kmer))
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes[concat_ranges(offsets[:-1], offsets[:-1] + word_counts)] = hashes[
            encoded.indices.to_numpy()
        ]
        kmer_hashes = word_hashes
        for shift in range(1, self.words_per_kmer):
            kmer_hashes = (
                kmer_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
            )
        ends = offsets[1:] - self.words_per_kmer + 1
        return kmer_hashes[concat_ranges(offsets[:-1], ends)], lengths_to_offsets(
            ends - offsets[:-1]
        )

    def sketch(self, kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one hash per text and sketch, combining the selected k-mers in text order."""
        labelled = label_occurrences(kmers, offsets)
        positions = np.arange(len(kmers), dtype=np.uint64)
        permutations = mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
        ) | np.uint64(1)
        hashes = np.tile(permutations[:, None], len(offsets) - 1)
        for sketch_idx, multiplier in enumerate(permutations):
            ranks = labelled * multiplier & ~_POSITION_MASK | positions
            min_positions = []
            for _ in range(self.minima):
                min_positions.append(
                    np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
                )
                ranks[min_positions[-1]] |= ~_POSITION_MASK
            for pos in np.sort(min_positions, axis=0):
                hashes[sketch_idx] = mix64(hashes[sketch_idx] + kmers[pos])
        return hashes.T.view(np.int64)

    def summarize(self, texts: pa.Array) -> list:
        """Return the content fingerprint, k-mer count and sketches for each text."""
        kmers, offsets = self.kmers(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(text_kmers)
            for text_kmers in np.split(kmers, offsets[1:-1])
        ]
        sketch_offsets = np.arange(len(offsets), dtype=np.int32) * self.sketches
        sketches = pa.ListArray.from_arrays(
            sketch_offsets, self.sketch(kmers, offsets).ravel()
        )
        return [fingerprints, np.diff(offsets), sketches]


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its 0-based occurrence index within its text."""
    keys = (
        kmers
        ^ mix64(np.arange(len(offsets), dtype=np.uint64))[
            offsets_to_sequence_indices(offsets)
        ]
    )
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    positions = np.arange(len(kmers))
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
    return mix64(kmers + occurrence)
