"""Levenshtein similarity for a single pair of texts or a vectorized batch of pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shelfline.llm.batches import (
    counts_to_offsets,
    positions_within_groups,
    run_offsets,
)

ANCHOR_CHARS = 8
# Vectorize groups of at least MIN_PAIRS similar-length pairs, in batches of MAX_LANES 64-bit lanes.
MIN_PAIRS, MAX_LANES = 16, 4096
MAX_MASKS = 1 << 22
# At or above this length, greedy alignment is cheaper per pair than the vectorized distance.
LONG_TEXT_CHARS = 256
# Trimming the same length from the start or end of two texts never increases their distance. These
# (start, end) percentages of the shorter text are tried in order; the first ones cheaply reject
# most pairs.
CUTS = ((0, 62), (62, 0), (0, 0))


class SimilarityVerifier:
    """Verifies the edit similarity of many candidate pairs from a fixed list of texts."""

    def __init__(self, texts: list[str]):
        self._texts = texts
        self.sizes = np.array(list(map(len, texts)))
        self._ends = np.cumsum(self.sizes)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        # Character IDs start at 1, so 0 never matches a character.
        char_ids = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
        self._letters = char_ids[code_points]
        self._alphabet = int(char_ids[-1]) + 1

    def surely_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Run a fast check that accepts most long pairs with few edits, with no false positives."""
        is_similar = self.sizes[left] >= LONG_TEXT_CHARS
        pairs = self._pairs(left[is_similar], right[is_similar])
        is_similar[is_similar] = [
            _is_similar_by_greedy_alignment(*pair, threshold) for pair in pairs
        ]
        return is_similar

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Apply the module-level ``are_similar`` check in batch to pairs of text indices."""
        sizes = self.sizes[[left, right]]
        ends = self._ends[[left, right]]
        max_lengths = sizes.max(axis=0)
        is_similar = np.zeros(len(left), bool)
        order = np.argsort(max_lengths)
        for start, end in pairwise(run_offsets(np.frexp(max_lengths[order] // 64)[1])):
            pairs = order[start:end]
            for trim_percents in CUTS:
                texts = self._pairs(left[pairs], right[pairs])
                if len(pairs) < MIN_PAIRS:
                    pairs = pairs.compress(
                        [are_similar(*pair, threshold) for pair in texts]
                    )
                    break
                if not any(trim_percents) and max_lengths[pairs[0]] >= LONG_TEXT_CHARS:
                    affix_lengths = np.array(
                        [_common_affix_lengths(*pair) for pair in texts]
                    )
                    sizes[:, pairs] -= affix_lengths.sum(axis=1)
                    ends[:, pairs] -= affix_lengths[:, 1]
                distances = self._distances(
                    sizes[:, pairs], ends[:, pairs], trim_percents
                )
                pairs = pairs[
                    (max_lengths[pairs] - distances) / max_lengths[pairs] >= threshold
                ]
            is_similar[pairs] = True
        return is_similar

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[str, str]]:
        return ((self._texts[i], self._texts[j]) for i, j in zip(left, right))

    def _distances(
        self, sizes: np.ndarray, ends: np.ndarray, trim_percents: tuple
    ) -> np.ndarray:
        trim_start, trim_end = (
            percent * sizes.min(axis=0) // 100 for percent in trim_percents
        )
        sizes, ends = sizes - trim_start - trim_end, ends - trim_end
        lanes = min(MAX_LANES, MAX_MASKS // self._alphabet)
        bounds = run_offsets(np.cumsum(sizes[0] // 64 + 1) // lanes)
        distances = np.zeros(sizes.shape[1], np.int64)
        for start, end in pairwise(bounds):
            distances[start:end] = self._wavefront(
                *sizes[:, start:end], *ends[:, start:end]
            )
        return distances

    def _wavefront(
        self,
        heights: np.ndarray,
        widths: np.ndarray,
        left_ends: np.ndarray,
        right_ends: np.ndarray,
    ) -> np.ndarray:
        """Compute ``edit_distance`` with a lane per 64 rows, each a column behind the one above."""
        lane_counts = -(-heights // 64)
        lane_offsets = counts_to_offsets(lane_counts)[:-1]
        lags = positions_within_groups(lane_counts)
        pair_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
        rows = positions_within_groups(heights)
        char_ids = self._letters[np.repeat(left_ends - heights, heights) + rows]
        mask_indices = (
            np.repeat(lane_offsets, heights) + (rows >> 6)
        ) * self._alphabet + char_ids
        masks = np.zeros(len(lags) * self._alphabet, np.uint64)
        np.add.at(masks, mask_indices, (1 << (rows & 63)).view(np.uint64))

        mask_offsets = np.arange(len(lags)) * self._alphabet
        positions = (right_ends - widths)[pair_ids]
        last_steps = widths[pair_ids] - 1 + lags
        finish_order = np.argsort(last_steps)
        finish_offsets = np.searchsorted(
            last_steps[finish_order], np.arange(last_steps.max() + 2)
        ).tolist()
        is_top = (lags == 0).astype(np.uint64)
        is_lower = (lags > 0).astype(np.uint64)
        v_neg, h_neg_in, final_v_pos, final_v_neg = np.zeros((4, len(lags)), np.uint64)
        v_pos = ~v_neg
        h_pos_in = is_top.copy()
        positions = positions - lags
        max_lag = lags.max()
        for step, (start, end) in enumerate(pairwise(finish_offsets)):
            char_ids = self._letters.take(positions + step, mode="clip")
            matches = masks.take(
                mask_offsets
                + (char_ids * (lags <= step) if step < max_lag else char_ids)
            )
            matches |= h_neg_in
            diag_zero = (matches & v_pos) + v_pos ^ v_pos | matches | v_neg
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            h_pos_out = h_pos[:-1] >> 63
            h_neg_out = h_neg[:-1] >> 63
            h_pos = h_pos << 1 | h_pos_in
            h_neg = h_neg << 1 | h_neg_in
            v_pos = h_neg | ~(diag_zero | h_pos)
            v_neg = h_pos & diag_zero
            np.bitwise_or(h_pos_out, is_top[1:], out=h_pos_in[1:])
            np.bitwise_and(h_neg_out, is_lower[1:], out=h_neg_in[1:])
            finished = finish_order[start:end]
            final_v_pos[finished], final_v_neg[finished] = (
                v_pos[finished],
                v_neg[finished],
            )
        padding_bits = np.maximum(64 * (lags + 1) - heights[pair_ids], 0).astype(
            np.uint64
        )
        n_pos, n_neg = (
            np.bitwise_count(deltas << padding_bits)
            for deltas in (final_v_pos, final_v_neg)
        )
        return widths + np.add.reduceat(n_pos.astype(np.int64) - n_neg, lane_offsets)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max_length`` is at least ``min_similarity``.

    The exact distance takes quadratic time, so cheaper lower and upper bounds are checked first.
    """
    max_length = max(len(left), len(right))

    def meets_threshold(distance: int) -> bool:
        return (max_length - distance) / max_length >= min_similarity

    if not meets_threshold(abs(len(left) - len(right))):
        return False
    if _is_similar_by_greedy_alignment(left, right, min_similarity):
        return True
    prefix_len, suffix_len = _common_affix_lengths(left, right)
    left, right = (
        left[prefix_len : -suffix_len or None],
        right[prefix_len : -suffix_len or None],
    )
    trims = (
        [percent * min(len(left), len(right)) // 100 for percent in percents]
        for percents in CUTS
    )
    spans = (slice(trim_start, -trim_end or None) for trim_start, trim_end in trims)
    return all(
        meets_threshold(edit_distance(left[span], right[span])) for span in spans
    )


def _is_similar_by_greedy_alignment(
    left: str, right: str, min_similarity: float
) -> bool:
    """Return whether greedily aligning chunks of ``left`` to ``right`` meets ``min_similarity``."""
    max_length = max(len(left), len(right))
    cost = 0
    left_cursor = 0
    right_cursor = 0
    max_cost = (1 - min_similarity) * max_length
    for start in range(0, len(left) - ANCHOR_CHARS + 1, ANCHOR_CHARS):
        skipped = start - left_cursor
        end = start + ANCHOR_CHARS
        match_start = right.find(
            left[start:end], right_cursor, right_cursor + 4 * skipped + ANCHOR_CHARS
        )
        if match_start >= 0:
            cost += skipped and max(skipped, match_start - right_cursor)
            left_cursor = end
            right_cursor = match_start + ANCHOR_CHARS
        elif cost + skipped > max_cost:
            break
    cost += max(len(left) - left_cursor, len(right) - right_cursor)
    return (max_length - cost) / max_length >= min_similarity


def _common_affix_lengths(left: str, right: str) -> tuple[int, int]:
    """Return the common prefix and suffix lengths, without consuming either text entirely."""
    prefix_len = _common_prefix_length(left[:-1], right[:-1])
    return prefix_len, _common_prefix_length(
        left[:prefix_len:-1], right[:prefix_len:-1]
    )


def _common_prefix_length(left: str, right: str) -> int:
    size = min(len(left), len(right))
    if not size or left[0] != right[0]:
        return 0
    left_bits, right_bits = (
        int.from_bytes(text[:size].encode("utf-32-be")) for text in (left, right)
    )
    return size - ((left_bits ^ right_bits).bit_length() + 31) // 32


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    The ``v_*`` and ``h_*`` bit vectors hold the vertical and horizontal deltas of one DP column.
    """
    masks = {}
    for position, character in enumerate(left):
        masks[character] = masks.get(character, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    v_pos, v_neg = column_mask, 0
    for character in right:
        matches = masks.get(character, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos | matches | v_neg) & column_mask
        h_pos = (v_neg | (diag_zero | v_pos) ^ column_mask) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | (diag_zero | h_pos) ^ column_mask) & column_mask
        v_neg = h_pos & diag_zero
    return len(right) + v_pos.bit_count() - v_neg.bit_count()
