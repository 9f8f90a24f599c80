"""Normalise lines and compute SimHash fingerprints and blocking keys for near-duplicate detection.

The SimHash features are character bigrams, adjacent or skipping one character, so a typo changes
few of them. Each bigram's weight follows one period of a triangle wave along the line, so bigrams
that are common throughout a language cancel out and unrelated lines differ in half their bits.

By the pigeonhole principle, a few bit flips leave some band of a fingerprint intact, and a few
edits leave some substring of a line intact. Banding only guarantees a match up to a Hamming
distance of three, which one changed word exceeds, so lines are also blocked on *windows* of their
text. The character 4-gram at each position is hashed. Windows start at the lowest hashes, and lower
hashes get wider windows. Long lines therefore match on wide windows, which rarely collide by
chance, while short lines also match on narrow windows, which tolerate typos. A window's key also
includes its relative position and the line length, both binned with an offset from the 4-gram hash.
"""

import zlib
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import (
    LOW_32_BITS_MASK,
    to_binary_array,
    flatten_to_bytes,
    fold,
    positions_within_groups,
    run_offsets,
    mix64,
)

PAIR_GAPS = (1, 2)
BITS_PER_GAP = 128
FINGERPRINT_WORDS = len(PAIR_GAPS) * BITS_PER_GAP // 64

MAX_WIDTH = 16
MIN_WINDOW_RATE = 1 / 24
# Position and length bins. They are coarser for short lines, which have fewer windows to match on.
ZONES, MIN_ZONE_CHARS = 6, 10
SIZE_STEP, MIN_SIZE = 1.4, 32
# Up to this length, two edits can change every window, and the fingerprint is mostly noise.
# Such lines get extra blocking keys flagged with this bit, which bypass the fingerprint check.
SHORT_LINE, UNFILTERED = 19, 1 << 8
CHUNK_BYTES = 1 << 17

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Each bigram contributes to all bits at once through one row of a Hadamard matrix.
_BIT_INDICES = np.arange(BITS_PER_GAP)
_HADAMARD_MATRIX = np.where(
    np.bitwise_count(_BIT_INDICES[:, None] & _BIT_INDICES) % 2, -1, 1
).astype(np.float32)


@dataclass(frozen=True)
class BlockingConfig:
    """Candidate generation settings. The defaults are tuned for a similarity of 0.8.

    Each line has about ``windows`` windows, or more if it is very long. A window has ``min_width``
    characters, plus ``widening`` for each halving of its 4-gram hash. Lines that share a blocking
    key are compared if their 256-bit fingerprints differ in at most ``max_distance`` bits. Wider
    windows reduce false positives but lower recall, first for lines with a typo in nearly every word.
    """

    windows: int = 28
    min_width: int = 7
    widening: float = 0.9
    max_distance: int = 86


def normalize_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Fold text and collapse spaces; return the non-empty lines, their row indices and line numbers."""
    split = pc.split_pattern(fold(texts), "\n")
    data, offsets = flatten_to_bytes(split.flatten())
    in_word = data != 0x20
    lines = pc.ascii_trim_whitespace(
        _filter_bytes(data, offsets, in_word | np.roll(in_word, 1))
    )
    counts = pc.list_value_length(split).to_numpy()
    has_words = pc.binary_length(lines).to_numpy() > 0
    rows = np.repeat(np.arange(len(texts)), counts)
    return (
        lines.filter(has_words),
        rows[has_words],
        positions_within_groups(counts)[has_words].astype(np.int32),
    )


def chunk_lines(lines: pa.Array) -> list[pa.Array]:
    """Split ``lines`` into chunks small enough for per-character arrays to fit in the CPU cache."""
    bounds = run_offsets(flatten_to_bytes(lines)[1][:-1] // CHUNK_BYTES)
    return [lines[start:end] for start, end in pairwise(bounds)]


def _filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return to_binary_array(data[keep_mask], offsets).view(pa.large_string())


class CircularLines:
    """Normalised lines stored as newline-terminated circular strings with one byte per character."""

    def __init__(self, lines: pa.Array):
        data, offsets = flatten_to_bytes(lines)
        self._lines = _filter_bytes(
            data, offsets, np.roll(data & 0xC0 != 0x80, -1)
        ).cast(pa.large_binary())
        self._sizes = sizes = pc.binary_length(self._lines).to_numpy()
        # Pad each line with its own prefix so that even the widest window can wrap around.
        zeros, separator = (
            pa.scalar(value, pa.large_binary()) for value in (bytes(MAX_WIDTH), b"\n")
        )
        prefix = pc.binary_join_element_wise(
            pc.binary_slice(self._lines, 0, MAX_WIDTH), zeros, separator
        )
        padded = pc.binary_join_element_wise(
            self._lines, pc.binary_slice(prefix, 0, MAX_WIDTH), separator
        )
        self._data, self._offsets = flatten_to_bytes(padded)
        self._parts = np.column_stack(
            [sizes + 1, np.full_like(sizes, MAX_WIDTH)]
        ).ravel()
        self._parts[-1] -= 8
        # Relative position of each character within its line, scaled to 0-255.
        steps = (LOW_32_BITS_MASK // (sizes + 1)).astype(np.uint32)
        increments = self._by_place(steps, 0)
        increments[self._offsets[:-1] + sizes + 1] = -steps * (sizes + 1).astype(
            np.uint32
        )
        self._turns = (np.cumsum(increments, out=increments) >> 24).astype(np.uint8)

    def _by_place(self, values: np.ndarray, pad_value: int) -> np.ndarray:
        """Repeat each line's value at all its positions, using ``pad_value`` for wraparound padding."""
        interleaved = np.column_stack([values, np.full_like(values, pad_value)])
        return np.repeat(interleaved.ravel(), self._parts)

    def fingerprints(self, gaps: tuple[int, ...] = PAIR_GAPS) -> np.ndarray:
        """Return the SimHash of each line as two uint64 words per gap."""
        end = BITS_PER_GAP * len(self._sizes)
        num_positions = len(self._turns)
        segments = []
        line_offsets = self._by_place(np.arange(0, end, BITS_PER_GAP), end)
        chars = self._data.astype(np.uint16)
        leading = chars[:num_positions] * 0x9E37
        trailing = chars * 0x6A5D
        for gap in gaps:
            bigram_hashes = leading ^ trailing[gap : gap + num_positions]
            weights = (
                np.abs((bigram_hashes.astype(np.uint8) + self._turns).view(np.int8))
                - 64
            )
            sums = np.zeros(end + BITS_PER_GAP, np.float32)
            np.add.at(
                sums, line_offsets + (bigram_hashes >> 9), weights.astype(np.float32)
            )
            segments.append(
                np.packbits(
                    sums[:end].reshape(-1, BITS_PER_GAP) @ _HADAMARD_MATRIX > 0, axis=1
                )
            )
        return np.hstack(segments).view(np.uint64)

    def blocks(
        self, fingerprints: np.ndarray, config: BlockingConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of line indices and 32-bit blocking keys, sorted and deduplicated."""
        bands = (
            np.repeat(np.arange(len(self._sizes)), FINGERPRINT_WORDS),
            fingerprints.ravel(),
        )
        key_sources = (
            (bands, 0),
            (self._windows(config), 0),
            (self._remainders(), UNFILTERED),
        )
        packed_keys = [
            line_indices << 32
            | (mix64(blocks) >> 32).view(np.int64) & ~UNFILTERED
            | flag
            for (line_indices, blocks), flag in key_sources
        ]
        sorted_keys = np.sort(np.concatenate(packed_keys))
        sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
        return sorted_keys >> 32, sorted_keys.astype(np.uint32)

    def _windows(self, config: BlockingConfig) -> tuple[np.ndarray, np.ndarray]:
        ngram_hashes = (
            np.ndarray(len(self._turns), "<u4", self._data, strides=(1,)) * 0x9E3779B1
        )
        ngram_hashes ^= ngram_hashes >> 15
        ngram_hashes *= 0x85EBCA6B
        min_hashes = np.minimum.reduceat(
            ngram_hashes, np.cumsum(self._parts) - self._parts
        )[::2]
        sample_rates = np.clip(config.windows / self._sizes, MIN_WINDOW_RATE, 1)
        thresholds = np.maximum(
            (sample_rates * LOW_32_BITS_MASK).astype(np.uint32), min_hashes + 1
        )
        positions = np.flatnonzero(ngram_hashes < self._by_place(thresholds, 0))
        counts = np.diff(np.searchsorted(positions, self._offsets))
        ngram_hashes = ngram_hashes[positions]

        bin_offsets = (ngram_hashes >> 8 & 0xFF) / 256
        position_scale = np.minimum(self._sizes / MIN_ZONE_CHARS, ZONES) / 256
        position_bins = (
            self._turns[positions] * np.repeat(position_scale, counts) + bin_offsets
        )
        log_lengths = np.log(np.maximum(self._sizes, MIN_SIZE)) / np.log(SIZE_STEP)
        length_bins = np.repeat(log_lengths, counts) + bin_offsets
        hashes = (
            length_bins.astype(np.int64) << 8 | position_bins.astype(np.int64)
        ).view(np.uint64)
        widths = (
            config.min_width + config.widening * (32 - np.log2(ngram_hashes + 1.0))
        ).astype(np.int64)
        words = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        for byte_offset in range(0, MAX_WIDTH, 8):
            mask = _BYTE_MASKS.take(widths - byte_offset, mode="clip")
            hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15 + (
                words[positions + byte_offset] & mask
            )
        return np.repeat(np.arange(len(counts)), counts), hashes

    def _remainders(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash each short line and its variants with up to two characters deleted."""
        variant_hashes = [
            (line_index, zlib.crc32(bytes(variant)))
            for line_index in np.flatnonzero(self._sizes <= SHORT_LINE).tolist()
            for line in [self._lines[line_index].as_py()]
            for num_deletions in range(min(len(line) // 4, 2) + 1)
            for variant in combinations(line, len(line) - num_deletions)
        ]
        line_indices, hashes = np.array(variant_hashes, np.int64).reshape(-1, 2).T
        return line_indices, hashes.view(np.uint64)
