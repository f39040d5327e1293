"""SentencePiece vocabulary and sampling from the lattice of all possible segmentations of a text.

Forward filtering sums the weights of all segmentations up to each byte. Backward sampling then samples the last
piece in proportion to its share of that sum and continues from that piece's start (Kudo, "Subword Regularization",
2018). The lattice splits into independent *words* wherever no piece spans two adjacent bytes, usually at word
boundaries. The forward pass runs once per distinct word in a batch, and both passes are vectorized across words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from refinery.llm.arrays import (
    binary_array,
    byte_view,
    concat_ranges,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)

# Low enough that a byte fallback piece is never sampled when regular pieces can encode the character.
_BYTE_LOG_WEIGHT = -1e4
_PROBABILITY_BITS = 30
# Limits the lattice size for very long texts.
_LATTICE_BYTES = 5 << 18
_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Pieces stored as bytes, with the word boundary marker replaced by a space, and a trie of the regular pieces.

    ``trie_edges[n - 1]`` is ``256 * parent + byte`` for node ``n``, and ``node_pieces[n]`` is the piece that ends at
    that node, or -1. ``single_bytes`` maps each byte to its regular piece, or to its fallback piece if it has none.
    """

    spellings: np.ndarray
    spelling_offsets: np.ndarray
    log_probabilities: np.ndarray
    is_fallback: np.ndarray
    single_bytes: np.ndarray
    spanned_pairs: np.ndarray
    trie_edges: np.ndarray
    node_pieces: np.ndarray
    leading_space: bool

    @classmethod
    def build(
        cls,
        spellings: list[bytes],
        log_probabilities: np.ndarray,
        fallback_ids: list[int],
        leading_space: bool,
    ) -> "Vocabulary":
        """Build a vocabulary from each piece's bytes (empty for control pieces) and score, and the 256 fallback ids."""
        is_fallback = np.isin(np.arange(len(spellings)), fallback_ids)
        single_bytes = np.array(fallback_ids, np.int32)
        spanned_pairs = np.zeros(1 << 16, bool)
        transitions, terminals = {}, {}
        for piece_id in np.flatnonzero(~is_fallback).tolist():
            piece_bytes, node = spellings[piece_id], 0
            for byte in piece_bytes:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            for first, second in pairwise(piece_bytes):
                spanned_pairs[256 * first + second] = True
            if len(piece_bytes) == 1:
                single_bytes[piece_bytes[0]] = piece_id
            elif piece_bytes:
                terminals[node] = piece_id
        node_pieces = np.full(len(transitions) + 1, -1, np.int32)
        node_pieces[list(terminals)] = list(terminals.values())
        return cls(
            np.frombuffer(b"".join(spellings), np.uint8),
            lengths_to_offsets([len(piece_bytes) for piece_bytes in spellings]),
            log_probabilities,
            is_fallback,
            single_bytes,
            spanned_pairs,
            np.array(list(transitions), np.int64),
            node_pieces,
            leading_space,
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or 0 if there is none."""
        return self._edge_index.get_indexer(256 * nodes + next_bytes) + 1

    def spell(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the pieces and their offsets."""
        lengths = np.diff(self.spelling_offsets)[pieces]
        return self.spellings[
            concat_ranges(self.spelling_offsets[pieces], lengths)
        ], lengths_to_offsets(lengths)

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self.trie_edges)


def sample_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    alpha: float,
    stretch_bytes: int = _CHUNK_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text and return the concatenated piece ids and their offsets.

    A segmentation is sampled in proportion to its probability raised to the power ``alpha``. Each random value is a
    hash of the text's seed and a position in the text, so results are independent of the rest of the batch. Words
    longer than ``stretch_bytes`` are processed in chunks, which limits lattice size without changing the distribution.
    """
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.spanned_pairs[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    stream_seeds = seeds.view(np.uint64) - offsets[:-1].astype(np.uint64)
    stream_seeds = np.repeat(stream_seeds, np.diff(np.searchsorted(bounds, offsets)))
    log_weights = np.where(
        vocabulary.is_fallback, _BYTE_LOG_WEIGHT, alpha * vocabulary.log_probabilities
    )

    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    is_long = np.diff(bounds) > stretch_bytes
    batch_starts = np.flatnonzero(
        run_start_mask(bounds[:-1] // _LATTICE_BYTES, is_long) | is_long
    )
    for start, stop in pairwise([*batch_starts.tolist(), len(is_long)]):
        word_batch = data, bounds[start : stop + 1], stream_seeds[start:stop]
        if is_long[start]:
            steps = [
                _sample_long_word(vocabulary, log_weights, *word_batch, stretch_bytes)
            ]
        else:
            steps = _sample_backward(vocabulary, log_weights, *word_batch)
        for ends, pieces in steps:
            piece_by_end[ends] = pieces
    ends = np.flatnonzero(piece_by_end >= 0)
    return piece_by_end[ends], np.searchsorted(ends, offsets, "right")


def _sample_backward(
    vocabulary: Vocabulary,
    log_weights: np.ndarray,
    data: np.ndarray,
    bounds: np.ndarray,
    seeds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end offsets and ids of sampled pieces, one piece per unfinished word at a time, from last to first."""
    words = pc.dictionary_encode(binary_array(data, bounds))
    lattice = _Lattice(vocabulary, *byte_view(words.dictionary))
    cum_probs = lattice.filter_forward(log_weights)
    piece_lengths = np.diff(vocabulary.spelling_offsets)
    nodes = lattice.last_nodes[words.indices.to_numpy()]
    ends = bounds[1:]
    while len(nodes):
        edges = lattice.draw_edges(
            cum_probs, nodes, mix64(seeds + ends.view(np.uint64))
        )
        pieces = lattice.pieces[edges]
        yield ends, pieces
        nodes = lattice.sources[edges]
        ends = ends - piece_lengths[pieces]
        active = np.flatnonzero(nodes >= 0)
        nodes = nodes[active]
        ends = ends[active]
        seeds = seeds[active]


def _sample_long_word(
    vocabulary: Vocabulary,
    log_weights: np.ndarray,
    data: np.ndarray,
    bounds: np.ndarray,
    seed: np.ndarray,
    chunk_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one word in chunks of ``chunk_size`` bytes and return the end offsets and ids of its pieces.

    Sampling at a byte only needs the forward sums of the few preceding bytes. The forward pass therefore samples a
    piece at every byte, and the backward pass simply backtracks through those samples.
    """
    start, end = bounds.tolist()
    piece_lengths = np.diff(vocabulary.spelling_offsets)
    max_length = int(piece_lengths.max())
    prev_log_sums = np.append(np.full(max_length - 1, -np.inf), 0.0)
    sampled = []
    for low in range(start, end, chunk_size):
        high = min(low + chunk_size, end)
        pieces = _pieces_by_end(
            vocabulary, data[max(low - max_length, start) : high], max_length
        )[low - high :]
        scores = np.where(pieces >= 0, log_weights[pieces], -np.inf)
        log_sums = np.append(prev_log_sums, np.empty(len(scores)))
        for node, incoming_scores in enumerate(scores):
            incoming_scores += log_sums[node : node + max_length]
            log_sums[node + max_length] = np.logaddexp.reduce(incoming_scores)
        prev_log_sums = log_sums[-max_length:] - log_sums[-max_length:].max()
        cum_probs = (
            (np.exp(scores - log_sums[max_length:, None]) * (1 << _PROBABILITY_BITS))
            .astype(np.int64)
            .cumsum(axis=1)
        )
        thresholds = _random_below(
            cum_probs[:, -1],
            mix64(seed + np.arange(low + 1, high + 1, dtype=np.uint64)),
        )
        sampled.append(
            pieces[
                np.arange(len(pieces)), (cum_probs > thresholds[:, None]).argmax(axis=1)
            ]
        )
    sampled = np.concatenate(sampled)
    on_path = np.zeros(end - start, bool)
    node = len(sampled) - 1
    while node >= 0:
        on_path[node] = True
        node -= piece_lengths[sampled[node]]
    return start + 1 + np.flatnonzero(on_path), sampled[on_path]


def _pieces_by_end(
    vocabulary: Vocabulary, word: np.ndarray, max_length: int
) -> np.ndarray:
    """Return a matrix where ``[i, max_length - n]`` is the ``n``-byte piece ending at byte ``i`` of the word, or -1."""
    lattice = _Lattice(vocabulary, word, np.array([0, len(word)]))
    nodes = np.repeat(np.arange(len(word)), np.diff(lattice.first_edges))
    pieces = np.full((len(word), max_length), -1, np.int32)
    pieces[nodes, max_length - (nodes - lattice.sources)] = lattice.pieces
    return pieces


def _random_below(upper_bounds: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
    """Map each random 64-bit value to a uniform integer in ``[0, upper_bound)``."""
    return (random_bits >> 32).view(np.int64) * upper_bounds >> 32


class _Lattice:
    """Segmentation lattice for a batch of words. Each piece occurrence is an edge into the node of its last byte.

    Nodes are numbered by their depth in the word, so one contiguous array slice covers one step for all words.
    Edges are grouped by target node, longest first. Edges that start a word have source -1.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        node_ids = np.empty(len(data), np.int64)
        node_ids[
            np.argsort(depths.astype(np.min_scalar_type(lengths.max())), kind="stable")
        ] = np.arange(len(data))
        prev_node_ids = np.where(depths > 0, np.roll(node_ids, 1), -1)
        self.levels = lengths_to_offsets(np.bincount(depths))
        self.last_nodes = node_ids[offsets[1:] - 1]

        matches = [(prev_node_ids, node_ids, vocabulary.single_bytes[data])]
        has_next = np.append(depths[1:] > 0, False)
        cursors = np.flatnonzero(has_next)
        states = vocabulary.children(np.zeros(256, np.int64), np.arange(256))[
            data[cursors]
        ]
        cursors = cursors[states > 0]
        states = states[states > 0]
        while len(cursors):
            cursors = cursors + 1
            states = vocabulary.children(states, data[cursors])
            pieces = vocabulary.node_pieces[states]
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    prev_node_ids[cursors[matched] - len(matches)],
                    node_ids[cursors[matched]],
                    pieces[matched],
                )
            )
            active = np.flatnonzero((states > 0) & has_next[cursors])
            cursors, states = cursors[active], states[active]

        self.first_edges = lengths_to_offsets(
            np.bincount(np.concatenate([targets for _, targets, _ in matches]))
        )
        self.sources = np.empty(self.first_edges[-1], np.int64)
        self.pieces = np.empty(self.first_edges[-1], np.int64)
        write_offsets = self.first_edges[1:].copy()
        for sources, targets, pieces in matches:
            write_offsets[targets] = slots = write_offsets[targets] - 1
            self.sources[slots], self.pieces[slots] = sources, pieces

    def filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the cumulative sum, over all edges, of each edge's probability given its target node.

        Probabilities are fixed-point integers, so the sum is exact regardless of how many words precede an edge.
        """
        log_sums = np.zeros(len(self.first_edges))
        edge_probs = np.empty(len(self.pieces))
        for low, high in pairwise(self.levels.tolist()):
            offsets = self.first_edges[low : high + 1]
            edges = slice(offsets[0], offsets[-1])
            groups = offsets[:-1] - offsets[0]
            counts = offsets[1:] - offsets[:-1]
            scores = log_sums[self.sources[edges]] + log_weights[self.pieces[edges]]
            max_scores = np.maximum.reduceat(scores, groups)
            weights = np.exp(scores - max_scores.repeat(counts))
            totals = np.add.reduceat(weights, groups)
            log_sums[low:high] = max_scores + np.log(totals)
            edge_probs[edges] = weights / totals.repeat(counts)
        return lengths_to_offsets(
            (edge_probs * (1 << _PROBABILITY_BITS)).astype(np.int64)
        )

    def draw_edges(
        self, cum_probs: np.ndarray, nodes: np.ndarray, random_bits: np.ndarray
    ) -> np.ndarray:
        """Sample one incoming edge per node, using a random 64-bit value for each."""
        edges = self.first_edges[nodes]
        lower = cum_probs[edges]
        thresholds = lower + _random_below(
            cum_probs[self.first_edges[1:][nodes]] - lower, random_bits
        )
        upper = cum_probs[1:]
        pending = np.flatnonzero(upper[edges] <= thresholds)
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending[upper[next_edges] <= thresholds[pending]]
        return edges
