"""Word shingle sets stored as sorted hash arrays, and Jaccard similarity search within a tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from refinery.llm.arrays import odd_multipliers, run_start_mask

# Signature bits per shingle of a tile's largest set, chosen so that unrelated sets differ in most of their set bits.
_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their ``width``-word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms a single
    shingle. Shingles are compared by 64-bit hash, and the threshold is checked using integer arithmetic.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        shingles = np.convolve(hashes, self._multipliers[: len(words)], "valid")
        shingles.sort()
        return shingles[run_start_mask(shingles)]

    def least_overlap(self, size, other_size):
        """Return the minimum intersection size for two sets of the given sizes to meet the threshold."""
        overlap_ratio = self.threshold / (1 + self.threshold)
        return -(
            -(size + other_size) * overlap_ratio.numerator // overlap_ratio.denominator
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return odd_multipliers(self.width)


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Return a 16-byte digest of a shingle set, or None if it is empty."""
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None


def bitmap_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap signature per set, in which each shingle flips one bit (Sandes et al., "Bitmap Filter", 2017).

    Shared shingles flip the same bits in both bitmaps, so each differing bit implies a shingle that isn't shared.
    """
    sizes = [len(shingles) for shingles in sets]
    words_per_bitmap = -(-max(sizes) * _BITS_PER_SHINGLE // 64)
    bit_indices = (np.concatenate(sets) >> 32) * np.uint64(words_per_bitmap * 64) >> 32
    bitmaps = np.zeros(len(sets) * words_per_bitmap, np.uint64)
    word_indices = np.repeat(np.arange(len(sets)) * words_per_bitmap, sizes) + (
        bit_indices >> 6
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (bit_indices & 63))
    return bitmaps.reshape(len(sets), words_per_bitmap)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. A stable sort of two sorted runs needs only a single merge."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def find_similar_pairs_in_tile(
    sets: Sequence[np.ndarray],
    indexed: np.ndarray,
    labels: np.ndarray,
    similarity: Similarity,
    merge: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the two indices and the Jaccard similarity of each similar pair. ``sets`` must be sorted by ascending size.

    A pair is considered only if its first set is ``indexed`` and its labels differ. With ``merge``, each match merges
    the two labels, so only a spanning forest is verified and a cluster of near-duplicates takes linear time.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = bitmap_signatures(sets)
    labels = labels.copy()
    ends = np.searchsorted(
        sizes * similarity.threshold.numerator,
        sizes * similarity.threshold.denominator,
        "right",
    )
    for left in np.flatnonzero(indexed).tolist():
        candidates = (
            left + 1 + np.flatnonzero(labels[left + 1 : ends[left]] != labels[left])
        )
        if not len(candidates):
            continue
        min_overlaps = similarity.least_overlap(sizes[left], sizes[candidates])
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = (
            sizes[left] + sizes[candidates] - hamming_distances
        ) // 2 >= min_overlaps
        for right, min_overlap in zip(
            candidates[passes_filter].tolist(),
            min_overlaps[passes_filter].tolist(),
            strict=True,
        ):
            if (
                labels[right] != labels[left]
                and (overlap_size := overlap(sets[left], sets[right])) >= min_overlap
            ):
                yield left, right, overlap_size / (
                    sizes[left] + sizes[right] - overlap_size
                )
                if merge:
                    labels[labels == labels[right]] = labels[left]
