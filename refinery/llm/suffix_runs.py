"""Sorted runs of fixed-width strings: longest common prefixes (LCP), front coding, and loser tree merging.

The merge follows Bingmann et al., "Communication-Efficient String Sorting" (2020). Strings are the rows of a
byte matrix, and ``lcps[i]`` is the length of the longest common prefix of row ``i`` and the previous row.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from refinery.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1


def sort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix."""
    if not strings.shape[1]:
        return np.arange(len(strings))
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def common_prefixes(strings: np.ndarray) -> np.ndarray:
    """Return the LCP array of a byte matrix, with 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.int16)


def front_code(strings: np.ndarray, lcps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strip each row's common prefix and return the concatenated tails and their offsets."""
    width = strings.shape[1]
    return strings[
        np.arange(width, dtype=np.int16) >= lcps[:, None]
    ], lengths_to_offsets(width - lcps)


def read_run(
    tails: bytes, lcps: Sequence[int], width: int
) -> Iterator[tuple[int, bytes]]:
    """Decode a front-coded run, yielding the LCP length and full string of each row."""
    string, start = b"", 0
    for lcp in lcps:
        end = start + width - lcp
        string = string[:lcp] + tails[start:end]
        start = end
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the source run and LCP length of each string in merged order.

    Each tree node stores the losing run and the LCP of that run's head with the string that beat it. Along the path
    of the last emitted string, all LCPs are relative to that string, so the candidate with the longer LCP is the
    smaller one and no bytes need to be read. Only equal LCPs require a comparison, which skips the common prefix.
    """
    num_runs, empty_sentinel = len(runs), width + 1
    heads = [b""] * num_runs
    losers = [0] * num_runs
    loser_lcps = [empty_sentinel] * num_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(runs[run], (_EXHAUSTED, b""))
        node = (run + num_runs) >> 1
        while node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    stored_lcp,
                )
            elif stored_lcp == lcp and 0 <= lcp < width:
                current_tail = int.from_bytes(heads[run][lcp:])
                stored_tail = int.from_bytes(heads[losers[node]][lcp:])
                loser_lcps[node] = width - (
                    (current_tail ^ stored_tail).bit_length() + 7 >> 3
                )
                if stored_tail < current_tail:
                    losers[node], run = run, losers[node]
            node >>= 1
        return run, lcp

    # Every run except the last fills an empty node, so replaying the last one yields the first winner.
    winner, lcp = 0, _EXHAUSTED
    for run in range(num_runs):
        winner, lcp = advance(run)
    source_runs, lcps = [], []
    while lcp != _EXHAUSTED:
        source_runs.append(winner)
        lcps.append(lcp)
        winner, lcp = advance(winner)
    return np.array(source_runs, np.int32), np.array(lcps, np.int16)
