"""Minimizer-based suffix sampling, and duplicate substring detection over the sorted suffixes.

A *window* is a substring of the minimum repeat length. Its *minimizer* is the *seed* (a shorter substring) with the
lowest hash (Roberts et al., 2004). The minimizer depends only on the window's bytes, so equal windows have it at the
same offset and only suffixes at minimizer positions need sorting: about one in 35 for 100-byte windows. Two windows
are equal if their suffixes have a long enough common prefix and the preceding bytes also match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from refinery.llm.arrays import mix64, odd_multipliers, run_start_mask
from refinery.llm.suffix_runs import common_prefixes, sort_rows

# A suffix position: document key, byte offset, and how far its windows extend before and after that offset.
SUFFIX_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("digest", "<i8"),
        ("start", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)

_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Suffixes:
    """Suffixes truncated to the window length, with their preceding bytes in reverse order.

    Bytes outside a suffix's windows are zeroed.
    """

    places: np.ndarray
    strings: np.ndarray
    preceding: np.ndarray

    def take(self, rows: np.ndarray) -> "Suffixes":
        """Select suffixes by boolean mask or index array."""
        return Suffixes(self.places[rows], self.strings[rows], self.preceding[rows])

    def followed_by(self, other: "Suffixes") -> "Suffixes":
        """Concatenate these suffixes with ``other``."""
        return Suffixes(
            *(
                np.concatenate([values, vars(other)[name]])
                for name, values in vars(self).items()
            )
        )


@dataclass(frozen=True)
class Windows:
    """Minimizer sampling and comparison for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 8 <= self.length <= 1000:
            raise ValueError("the length of a repeat must be between 8 and 1000 bytes")

    @property
    def reach(self) -> int:
        """The maximum byte offset of a minimizer from the start of its window."""
        return self.length - 8 * len(self._multipliers)

    def elect(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the minimizers' ``start``, ``before``, ``after`` and seed hash arrays for each chunk of the text."""
        for offset in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = text[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            words = _xorshift(np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)))
            num_seeds = len(chunk) - self.length + self.reach + 1
            hashes = sum(
                words[8 * i : 8 * i + num_seeds] * multiplier
                for i, multiplier in enumerate(self._multipliers)
            )
            minimizers = (hashes >> 20 << 20) | np.arange(num_seeds, dtype=np.uint64)
            width = 1
            while width <= self.reach:
                step = min(width, self.reach + 1 - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            starts = (minimizers[bounds[:-1]] & 0xFFFFF).view(np.int64)
            yield offset + starts, starts - bounds[:-1], bounds[
                1:
            ] - 1 + self.length - starts, hashes[starts]

    def cut(
        self, data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> Suffixes:
        """Extract the suffixes at ``positions`` from a ``padded`` buffer, given their documents' start ``offsets``."""
        context = sliding_window_view(data, self.reach + self.length)[
            offsets + positions["start"]
        ]
        strings = context[:, self.reach :] * (
            np.arange(self.length, dtype=np.int16) < positions["after"][:, None]
        )
        preceding_mask = (
            np.arange(self.reach, dtype=np.int16) < positions["before"][:, None]
        )
        return Suffixes(
            positions, strings, context[:, : self.reach][:, ::-1] * preceding_mask
        )

    def padded(self, data: np.ndarray) -> np.ndarray:
        """Zero-pad a byte buffer on both sides, as required by ``cut``."""
        return np.pad(data, (self.reach, self.length))

    def seed_hashes(self, strings: np.ndarray) -> np.ndarray:
        """Hash the seed at the start of each suffix, using the same hash function as ``elect``."""
        return _row_hashes(strings[:, : self.length - self.reach])

    def spelled_out(
        self, suffixes: Suffixes, window_mask: np.ndarray
    ) -> tuple[Suffixes, np.ndarray]:
        """Return the windows in ``window_mask`` (indexed as in ``extents``) as standalone suffixes, with their hashes."""
        lookback, row = np.nonzero(window_mask)
        context = np.hstack([suffixes.preceding[:, ::-1], suffixes.strings])
        strings = sliding_window_view(context, self.length, axis=1)[
            row, self.reach - lookback
        ]
        positions = suffixes.places[row]
        positions["start"] -= lookback
        positions["before"], positions["after"] = 0, self.length
        return Suffixes(
            positions, strings, np.zeros((len(row), self.reach), np.uint8)
        ), _row_hashes(strings)

    def extents(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask where ``[lookback, i]`` is true if suffix ``i`` has a window starting ``lookback`` bytes earlier."""
        lookback = np.arange(self.reach + 1, dtype=np.int16)[:, None]
        return (lookback <= np.ascontiguousarray(positions["before"])) & (
            lookback >= self.length - positions["after"]
        )

    def repeats(
        self, positions: np.ndarray, lcp: np.ndarray, preceding: np.ndarray
    ) -> np.ndarray:
        """Return a mask (indexed as in ``extents``) of windows with an earlier occurrence among the sorted suffixes.

        Suffixes with the same first ``n`` bytes form an interval where the longest common prefix (``lcp``) is at least
        ``n``. The same holds for the preceding bytes once sorted, so a pair of interval IDs identifies a window.
        """
        preceding_order = sort_rows(preceding)
        preceding_lcp = common_prefixes(preceding[preceding_order])
        preceding_rank = np.argsort(preceding_order)
        position_order = np.lexsort(
            [positions["start"], positions["digest"], positions["id"]]
        )
        ranks = np.empty(len(positions), np.int64)
        ranks[position_order] = np.cumsum(
            run_start_mask(
                *(positions[name][position_order] for name in ("id", "digest", "start"))
            )
        )

        duplicate_mask = self.extents(positions)
        for lookback, row_mask in enumerate(duplicate_mask):
            rows = np.flatnonzero(row_mask)
            suffix_ids = np.cumsum(lcp < self.length - lookback)
            preceding_ids = np.cumsum(preceding_lcp < lookback)
            window_ids, uniques = pd.factorize(
                suffix_ids[rows] * (len(positions) + 1)
                + preceding_ids[preceding_rank[rows]]
            )
            min_ranks = np.full(len(uniques), len(positions))
            np.minimum.at(min_ranks, window_ids, ranks[rows])
            row_mask[rows] = ranks[rows] > min_ranks[window_ids]
        return duplicate_mask

    def covered(
        self, positions: np.ndarray, duplicate_mask: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the ``id``, ``digest``, ``start`` and ``end`` of the byte ranges covered by duplicate windows.

        All windows of a suffix contain its seed, so together they cover one contiguous range.
        """
        rows = np.flatnonzero(duplicate_mask.any(axis=0))
        rows = rows[np.lexsort([positions["digest"][rows], positions["id"][rows]])]
        positions = positions[rows]
        duplicate_mask = duplicate_mask.T[rows]
        is_new_doc = run_start_mask(positions["id"], positions["digest"])
        packed_offsets = ((np.cumsum(is_new_doc) - 1) << 32) + positions["start"]
        max_lookback = self.reach - duplicate_mask[:, ::-1].argmax(axis=1)
        min_lookback = duplicate_mask.argmax(axis=1)
        starts, ends = merge_ranges(
            packed_offsets - max_lookback, packed_offsets - min_lookback + self.length
        )
        doc_keys = positions[is_new_doc][starts >> 32]
        starts = starts.astype(np.int32)
        ends = ends.astype(np.int32)
        return {
            "id": doc_keys["id"],
            "digest": doc_keys["digest"],
            "start": starts,
            "end": ends,
        }

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Hash multipliers, one per 8-byte word of a seed. A seed is about a third of the window length."""
        return odd_multipliers(max(1, self.length // 24))


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Rehash seed or window hashes to a uniform distribution, since minimizer hashes are skewed toward small values."""
    return mix64(hashes).view(np.int64)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _xorshift(words: np.ndarray) -> np.ndarray:
    words = words * np.uint64(0x9E3779B97F4A7C15)
    return words ^ (words >> 32)


def _row_hashes(strings: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    ).view("<u8")
    return _xorshift(words) @ odd_multipliers(words.shape[1])
