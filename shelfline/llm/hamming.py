"""Compute 64-bit SimHash fingerprints and bucket them for Hamming-distance search."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import counts_to_offsets, positions_within_groups
from shelfline.session import materialize

# Maximum expected number of unrelated fingerprints per bucket before a longer key is used.
MAX_RANDOM_COLLISION_ROWS = 256
TILE_ROWS = 2048


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each run of ``counts`` unsigned ``hashes``, as int64.

    Each addition counts many bits at once (SWAR): first in 4-bit lanes over 15 hashes, then in
    8-bit lanes over 17 such sums, the most a lane can hold without overflowing.
    """
    fingerprints = np.zeros(len(counts), np.int64)
    if not len(hashes):
        return fingerprints
    nibble_starts, chunk_counts = _split_runs(counts, 15)
    byte_starts, chunk_counts = _split_runs(chunk_counts, 17)
    bit_counts = np.empty((len(byte_starts), 8, 8), np.uint8)
    for bit in range(4):
        nibbles = np.add.reduceat(hashes >> bit & 0x1111111111111111, nibble_starts)
        for shift in (0, 4):
            lanes = np.add.reduceat(nibbles >> shift & 0x0F0F0F0F0F0F0F0F, byte_starts)
            bit_counts[:, :, shift + bit] = lanes.view(np.uint8).reshape(-1, 8)
    non_empty = counts > 0
    totals = np.add.reduceat(
        bit_counts.reshape(-1, 64),
        counts_to_offsets(chunk_counts)[:-1][non_empty],
        dtype=np.int64,
    )
    bits = np.packbits(2 * totals > counts[non_empty, None], axis=1, bitorder="little")
    fingerprints[non_empty] = bits.view("<i8").ravel()
    return fingerprints


def _split_runs(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``size``; return chunk offsets and chunks per run."""
    chunk_counts = -(-counts // size)
    return (
        np.repeat(counts_to_offsets(counts)[:-1], chunk_counts)
        + size * positions_within_groups(chunk_counts),
        chunk_counts,
    )


def block_masks(max_distance: int, n_rows: int) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` agree under at least one.

    By the pigeonhole principle, at least n of ``max_distance + n`` blocks are identical. A larger
    ``n_rows`` uses a larger n, giving more masks with more bits each, so that buckets stay small.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    min_key_bits = math.log2(max(n_rows / MAX_RANDOM_COLLISION_ROWS, 1))
    n_key_blocks = next(
        n for n in range(1, 49) if 64 * n / (max_distance + n) >= min_key_bits
    )
    n_blocks = max_distance + n_key_blocks
    blocks = [
        (1 << 64 * (n + 1) // n_blocks) - (1 << 64 * n // n_blocks)
        for n in range(n_blocks)
    ]
    return [
        (sum(key_blocks) ^ 1 << 63) - (1 << 63)
        for key_blocks in combinations(blocks, n_key_blocks)
    ]


def pigeonhole_buckets(
    df: DataFrame,
    id_col: str,
    output_cols: list[str],
    max_distance: int,
    tile_rows: int,
    bucket_col: str = "bucket",
) -> DataFrame:
    """Return the ``output_cols`` of ``df``, partitioned and sorted by a new ``bucket_col`` column.

    Two rows whose ``fingerprint`` differs in at most ``max_distance`` bits share a bucket. A bucket
    of more than ``tile_rows`` rows is split into tiles by the unique ``id_col``, and each pair of
    tiles becomes a bucket, which bounds its size without losing pairs. ``df`` is read repeatedly.
    """
    keys = [
        F.xxhash64(F.lit(index), F.col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(block_masks(max_distance, df.count()))
    ]
    exploded = df.withColumn(bucket_col, F.explode(F.array(*keys)))
    tile_counts = exploded.groupBy(bucket_col).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("tiles > 1"))
    n_tiles = F.coalesce("tiles", F.lit(1))
    steps = F.explode(F.sequence(F.lit(1), F.greatest(n_tiles - 1, F.lit(1))))
    tile = F.pmod(F.xxhash64(id_col), n_tiles)
    other_tile = (tile + F.col("step")) % n_tiles
    bucket = F.xxhash64(
        bucket_col, F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    tiled = exploded.join(skewed_buckets, bucket_col, "left").withColumn("step", steps)
    bucketed = tiled.select(bucket.alias(bucket_col), *output_cols)
    return bucketed.repartition(bucket_col).sortWithinPartitions(bucket_col)
