"""Self-join lines on their blocking keys to find near-duplicate candidates.

Each line emits one *entry* per blocking key to the shard that owns the key. Entries with the same
key form a bucket, and those with a similar fingerprint in their bucket are *candidates*. Instead of
emitting pairs, each bucket assigns its candidates a group id (``home``), the minimum of their ids.
Similar lines share many keys but few groups, so their texts are compared about once.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    LOW_32_BITS_MASK,
    to_binary_array,
    broadcast,
    flatten_to_bytes,
    hash_values,
    counts_to_offsets,
    positions_within_groups,
    run_offsets,
    rebatch_by_bytes,
)
from shelfline.llm.line_prints import (
    FINGERPRINT_WORDS,
    UNFILTERED,
    BlockingConfig,
    CircularLines,
    chunk_lines,
    normalize_lines,
)
from shelfline.operators.joins import union_all
from shelfline.session import materialize, parallelism

BATCH_BYTES = 8 << 20
# Large tables are joined in passes over these columns, so only one pass's shuffle is on disk at once.
BLOCK_COLUMNS = [f"blocks_{i}" for i in range(6)]
PASS_ENTRIES = 3 << 20
SHARD_ENTRIES = 1 << 19
# A blocking key is hot if at least this many sampled lines have it.
HOT_BLOCK_SAMPLES = 16

_ENTRY_DTYPE = np.dtype(
    [("block", "<u4"), ("id", "<i8"), ("print", "<u8", FINGERPRINT_WORDS)]
)
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fingerprint_lines(texts: DataFrame, reach: BlockingConfig) -> DataFrame:
    """Return the key, line_no, id, fingerprint and blocking keys of each line in (key, text) rows.

    Lines with no words are dropped. If a line repeats within a batch, only its first occurrence
    has a fingerprint and blocking keys.
    """

    def compute_features(lines: pa.Array) -> pa.RecordBatch:
        circular_lines = CircularLines(lines)
        fingerprints = circular_lines.fingerprints()
        line_indices, blocks = circular_lines.blocks(fingerprints, reach)
        column_indices = (blocks % len(BLOCK_COLUMNS)).astype(np.uint8)
        cell_indices = column_indices.astype(np.int64) * len(lines) + line_indices
        counts = np.bincount(cell_indices, minlength=len(BLOCK_COLUMNS) * len(lines))
        packed_blocks = _pack_arrays(
            blocks[np.argsort(column_indices, kind="stable")], counts
        )
        return pa.record_batch(
            {
                "n_blocks": np.bincount(line_indices).astype(np.int32),
                "print": _pack_arrays(
                    fingerprints.ravel(), np.full(len(lines), FINGERPRINT_WORDS)
                ),
                **{
                    name: packed_blocks.slice(i * len(lines), len(lines))
                    for i, name in enumerate(BLOCK_COLUMNS)
                },
            }
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            lines, rows, line_nos = normalize_lines(batch["text"])
            if len(lines):
                ids = hash_values(lines.view(pa.large_binary())).view(np.int64)
                is_first = np.zeros(len(ids), bool)
                is_first[np.unique(ids, return_index=True)[1]] = True
                features = pa.concat_batches(
                    list(map(compute_features, chunk_lines(lines.filter(is_first))))
                )
                features = features.take(
                    pa.array(np.cumsum(is_first) - 1, mask=~is_first)
                )
                columns = [batch["key"].take(rows), line_nos, ids, *features.columns]
                yield pa.record_batch(
                    columns, ["key", "line_no", "id", *features.column_names]
                )

    binary_columns = (f"binary(NULL) AS {name}" for name in ("print", *BLOCK_COLUMNS))
    schema_df = texts.selectExpr(
        "key", "0 AS line_no", "0L AS id", "int(NULL) AS n_blocks", *binary_columns
    )
    return texts.mapInArrow(fingerprint_batches, schema_df.schema)


def find_candidates(
    lines: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return distinct (id, home) rows for the materialized output of ``fingerprint_lines``.

    Two lines share a group id (``home``) if they share a blocking key and their Hamming distance is
    at most ``max_distance``. Buckets over ``max_bucket_rows`` skip the check and keep every line.
    """
    spark = lines.sparkSession
    lines = lines.filter("n_blocks IS NOT NULL")
    num_entries = lines.agg(F.sum("n_blocks")).first()[0] or 1
    num_passes = min(math.ceil(num_entries / PASS_ENTRIES), len(BLOCK_COLUMNS))
    num_shards = max(
        math.ceil(num_entries / num_passes / SHARD_ENTRIES), parallelism(spark)
    )
    hot_threshold = max(max_bucket_rows, num_entries // (4 * num_passes * num_shards))
    hot_blocks = broadcast(spark, _find_hot_blocks(lines, hot_threshold))
    results = []
    with _eager_shuffle_cleanup(spark):
        for pass_index in range(num_passes):
            pass_df = lines.select(
                "id",
                "print",
                F.concat(*BLOCK_COLUMNS[pass_index::num_passes]).alias("blocks"),
            )
            # Input splits are based on total file size, but each pass reads only a few columns.
            pass_df = pass_df.coalesce(math.ceil(num_shards / 4))
            results.append(
                materialize(
                    _self_join_on_blocks(
                        pass_df, hot_blocks, num_shards, max_distance, max_bucket_rows
                    )
                )
            )
    return union_all(results).distinct()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value or "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONFIG_KEY)


def _pack_arrays(items: np.ndarray, counts: np.ndarray) -> pa.Array:
    return to_binary_array(
        items.view(np.uint8), counts_to_offsets(counts) * items.itemsize
    ).cast(pa.binary())


def _unpack_arrays(values: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(values)
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def _find_hot_blocks(lines: DataFrame, hot_threshold: int) -> pa.Table:
    """Return (block, home) for keys with about ``hot_threshold`` lines or more, at most a few per shard.

    Their lines are assigned directly to that group to avoid skew. Sampling only affects routing.
    """

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks, counts = _unpack_arrays(batch["blocks"], np.int32)
            yield pa.record_batch(
                {"block": blocks, "id": np.repeat(batch["id"], counts)}
            )

    stride = max(hot_threshold // HOT_BLOCK_SAMPLES, 1)
    sample = lines.filter(F.col("id") % stride == 0).select(
        "id", F.concat(*BLOCK_COLUMNS).alias("blocks")
    )
    sampled_blocks = sample.distinct().mapInArrow(
        explode_blocks, "block int, id bigint"
    )
    buckets = sampled_blocks.groupBy("block").agg(
        F.min("id").alias("home"), F.count("*").alias("probes")
    )
    return buckets.filter(F.col("probes") >= HOT_BLOCK_SAMPLES).toArrow()


def _self_join_on_blocks(
    lines: DataFrame,
    hot_blocks: Broadcast,
    num_shards: int,
    max_distance: int,
    max_bucket_rows: int,
) -> DataFrame:
    """Find (id, home) candidates, shuffling one row per batch and shard (at most one per entry)."""

    def lookup_hot_indices(blocks: np.ndarray) -> np.ndarray:
        if not len(hot_blocks.value):
            return np.full(len(blocks), -1, np.int8)
        return (
            pc.index_in(blocks.view(np.int32), hot_blocks.value["block"])
            .fill_null(-1)
            .to_numpy()
        )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 2 * SHARD_ENTRIES, "blocks"):
            blocks, counts = _unpack_arrays(batch["blocks"], np.uint32)
            line_entries = np.zeros(len(batch), _ENTRY_DTYPE)
            line_entries["id"] = batch["id"]
            line_entries["print"] = _unpack_arrays(batch["print"], np.uint64)[
                0
            ].reshape(len(batch), -1)
            rows = np.repeat(np.arange(len(batch)), counts)
            shard_keys = blocks.astype(np.int64)
            is_hot = lookup_hot_indices(blocks) >= 0
            shard_keys[is_hot] = line_entries["id"][rows[is_hot]] & LOW_32_BITS_MASK
            shard_ids = (shard_keys * num_shards >> 32).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            entries = line_entries.take(rows[order])
            offsets = run_offsets(shard_ids[order])
            entries["block"] = blocks[order]
            shard_ids = shard_ids[order[offsets[:-1]]].astype(np.int64)
            yield pa.record_batch(
                {"shard": shard_ids, "entries": _pack_arrays(entries, np.diff(offsets))}
            )

    def match_shard(shard: pa.Table) -> pa.Table:
        entries, _ = _unpack_arrays(shard["entries"].combine_chunks(), _ENTRY_DTYPE)
        hot_indices = lookup_hot_indices(entries["block"].copy())
        ids, group_ids = _find_shard_candidates(
            entries, np.flatnonzero(hot_indices < 0), max_distance, max_bucket_rows
        )
        ids = np.concatenate([ids, entries["id"][hot_indices >= 0]])
        group_ids = np.concatenate(
            [
                group_ids,
                hot_blocks.value["home"].to_numpy()[hot_indices[hot_indices >= 0]],
            ]
        )
        candidates = pa.table({"id": ids, "home": group_ids})
        return candidates.group_by(
            candidates.column_names, use_threads=False
        ).aggregate([])

    sharded = lines.mapInArrow(partition_entries, "shard bigint, entries binary")
    return sharded.groupBy("shard").applyInArrow(match_shard, "id bigint, home bigint")


def _find_shard_candidates(
    entries: np.ndarray, rows: np.ndarray, max_distance: int, max_bucket_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate ids and their group ids for the given ``rows`` of a shard's ``entries``."""
    sorted_keys = np.sort(entries["block"][rows].astype(np.int64) << 32 | rows)
    offsets = run_offsets(sorted_keys >> 32)
    shared_buckets = np.flatnonzero(np.diff(offsets) > 1)
    # Sort by descending size so the buckets with more than `gap` rows always form a prefix.
    shared_buckets = shared_buckets[np.argsort(-np.diff(offsets)[shared_buckets])]
    sizes = np.diff(offsets)[shared_buckets]
    entries = entries.take(
        sorted_keys[
            np.repeat(offsets[shared_buckets], sizes) + positions_within_groups(sizes)
        ]
        & LOW_32_BITS_MASK
    )
    blocks = entries["block"].copy()
    ids = entries["id"]
    fingerprint_words = entries["print"].T.copy()
    fingerprint_words[:, np.flatnonzero(blocks & UNFILTERED)] = 0
    starts = counts_to_offsets(sizes)
    negated_sizes = -sizes
    oversized_end = starts[np.searchsorted(negated_sizes, -max_bucket_rows)]
    is_candidate = np.arange(len(entries)) < oversized_end
    for gap in range(1, min(sizes.max(initial=0), max_bucket_rows)):
        end = starts[np.searchsorted(negated_sizes, -gap)]
        left, right = slice(oversized_end, end - gap), slice(oversized_end + gap, end)
        distances = sum(
            np.bitwise_count(word[left] ^ word[right]) for word in fingerprint_words
        )
        is_match = (distances <= max_distance) & (blocks[left] == blocks[right])
        match_indices = oversized_end + np.flatnonzero(is_match)
        match_indices = match_indices[ids[match_indices] != ids[match_indices + gap]]
        is_candidate[match_indices] = is_candidate[match_indices + gap] = True
    buckets = np.repeat(np.arange(len(sizes)), sizes)[is_candidate]
    ids = ids[is_candidate]
    group_ids = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(group_ids, buckets, ids)
    return ids, group_ids[buckets]
