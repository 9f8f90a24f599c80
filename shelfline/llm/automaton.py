"""An array-backed Aho-Corasick automaton that matches the n-grams of passages over word IDs.

N-grams overlap, so an explicit trie would store every word about a dozen times. Instead, a node is
a (position, depth) pair: a sequence of ``depth`` words, identified by its first occurrence in the
passages. Its first child is implicitly the next word there, so only additional children need a
stored edge, at most one per position. Its failure link is the same sequence without its first word.
The automaton therefore uses about 35 bytes per word, regardless of the window size.
"""

import numpy as np

from shelfline.llm.batches import (
    counts_to_offsets,
    positions_within_groups,
    find_true_runs,
)

UNKNOWN, _BORDER = -1, -2
# Input is split into lanes of this many words, which are scanned together in vectorized steps.
LANE_WORDS = 64


class WindowAutomaton:
    """Matches each passage's n-grams of ``window`` words, or the whole passage if it is shorter."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, window: int):
        self.window = window
        self._alphabet = int(words.max(initial=0)) + 1
        self._words = np.insert(
            words.astype(np.int32), counts_to_offsets(lengths), _BORDER
        )
        self._grow_trie()

        ngram_sizes = np.minimum(lengths, window)
        ngram_counts = np.where(lengths > 0, lengths - ngram_sizes + 1, 0)
        starts = np.repeat(
            counts_to_offsets(lengths + 1)[:-1] + 1, ngram_counts
        ) + positions_within_groups(ngram_counts)
        ngram_sizes = np.repeat(ngram_sizes, ngram_counts)
        nodes = self._node(self._first_places(starts, ngram_sizes), ngram_sizes)
        order = np.argsort(nodes)
        self._patterns = nodes[order]
        self._shortest = ngram_sizes.min(initial=window)
        self._passages = np.repeat(
            np.arange(len(lengths), dtype=np.int32), ngram_counts
        )[order]

    def _grow_trie(self) -> None:
        """Build the edges, each position's ``_parent`` and their ``_shared`` prefix length."""
        self._parent = np.zeros(len(self._words), np.int32)
        self._shared = np.zeros(len(self._words), np.int16)
        self._shared[0] = -1
        positions = np.flatnonzero(self._words >= 0)
        edges = []
        targets = []
        first_positions = np.zeros_like(positions)
        for depth in range(self.window):
            has_next = self._words[positions + depth] >= 0
            positions = positions[has_next]
            first_positions = first_positions[has_next]
            keys = self._edge(first_positions, depth, self._words[positions + depth])
            _, first_indices, group_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            branch_indices = first_indices[
                first_positions[first_indices] != positions[first_indices]
            ]
            edges.append(keys[branch_indices])
            targets.append(positions[branch_indices].astype(np.int32))
            first_positions = positions[first_indices][group_ids]
            is_repeat = first_positions != positions
            self._parent[positions[is_repeat]], self._shared[positions[is_repeat]] = (
                first_positions[is_repeat],
                depth + 1,
            )
            shares_prefix = np.bincount(group_ids)[group_ids] > 1
            positions = positions[shares_prefix]
            first_positions = first_positions[shares_prefix]
        order = np.argsort(edges := np.concatenate(edges))
        self._edges, self._targets = edges[order], np.concatenate(targets)[order]

    def _node(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions * (self.window + 1) + depths

    def _edge(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ) -> np.ndarray:
        return self._node(positions, depths) * self._alphabet + words

    def _first_places(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        positions, pending = positions.copy(), np.arange(len(positions))
        while len(
            pending := pending[self._shared[positions[pending]] >= depths[pending]]
        ):
            positions[pending] = self._parent[positions[pending]]
        return positions

    def _fail(
        self, positions: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._first_places(positions + 1, depths - 1), depths - 1

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each state by its word, in place. Every known word has an edge from the root."""
        pending = np.arange(len(words))
        while len(pending):
            position = positions[pending]
            depth = depths[pending]
            word = words[pending]
            edge = self._edge(position, depth, word)
            edge_index = np.searchsorted(self._edges[:-1], edge)
            has_edge = self._edges[edge_index] == edge
            can_advance = has_edge | (self._words[position + depth] == word) & (
                depth < self.window
            )
            positions[pending[has_edge]] = self._targets[edge_index[has_edge]]
            depths[pending[can_advance]] += 1
            pending = pending[~can_advance]
            positions[pending], depths[pending] = self._fail(
                positions[pending], depths[pending]
            )

    def matches(self, words: np.ndarray) -> np.ndarray:
        """Return a (start, stop, pattern) row for every match in ``words``, sorted by start.

        The result may contain duplicates. An ``UNKNOWN`` word resets the automaton to the root, so
        runs of known words that are too short to match are skipped.
        """
        starts, stops = find_true_runs(words != UNKNOWN).T
        lane_counts = np.maximum((stops - starts - self._shortest) // LANE_WORDS + 1, 0)
        cursors = np.repeat(starts, lane_counts) + LANE_WORDS * positions_within_groups(
            lane_counts
        )
        lane_ends = np.minimum(
            cursors + LANE_WORDS + self.window - 1, np.repeat(stops, lane_counts)
        )
        states = np.array([cursors, np.zeros_like(cursors), np.zeros_like(cursors)])
        candidates = [states[:, :0]]
        while len(lane_ends):
            cursors, positions, depths = states
            self._advance(positions, depths, words[cursors])
            cursors += 1
            candidates.append(states[:, depths >= self._shortest])
            states = states[:, cursors < lane_ends]
            lane_ends = lane_ends[cursors < lane_ends]

        hits, (stops, positions, depths) = [candidates[0]], np.hstack(candidates)
        while len(stops):
            nodes = self._node(positions, depths)
            is_match = (
                self._patterns[np.searchsorted(self._patterns[:-1], nodes)] == nodes
            )
            hits.append(np.array([stops - depths, stops, nodes])[:, is_match])
            can_shorten = depths > self._shortest
            stops, (positions, depths) = stops[can_shorten], self._fail(
                positions[can_shorten], depths[can_shorten]
            )
        hits = np.hstack(hits)
        return hits.T[np.argsort(hits[0])]

    def passages_with(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the passages that have any of the given ``patterns``."""
        patterns = np.unique(patterns)
        starts, ends = (
            np.searchsorted(self._patterns, patterns, side)
            for side in ("left", "right")
        )
        return np.unique(
            self._passages[
                np.repeat(starts, ends - starts)
                + positions_within_groups(ends - starts)
            ]
        )
