"""Pack documents into training sequences in order, using dynamic programming.

The documents' token ids are concatenated and split into context windows. The cost is the total
padding plus a penalty per split: zero between documents, higher between sentences and highest
inside a sentence. A split's optimal predecessor is the cheapest split at most one window earlier.
A monotonic queue tracks that sliding minimum, so runtime is linear in the number of candidate splits.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import broadcast, positions_within_groups, rebatch_by_bytes
from shelfline.llm.columns import text_or_empty
from shelfline.llm.tokens import WordTokenizer
from shelfline.session import parallelism

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, measured in padding tokens.

    A sentence longer than ``stride`` tokens may also be split every ``stride`` tokens.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 2048,
    eos_id: int = 1,
    penalties: SplitPenalties = SplitPenalties(),
    run_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``window`` tokens, returning one row per chunk.

    Each document is tokenized in full and terminated with ``eos_id``, giving ``doc_tokens`` tokens.
    A chunk holds ``length`` of them from ``start``, stored in ``ids`` as little-endian unsigned
    32-bit integers, and begins at ``offset`` in its sequence. Sorting by ``sequence_id`` and
    ``offset`` yields the documents in ``doc_id`` order. Sequence ids are not contiguous.

    Documents are range-partitioned by id, and each batch of ``run_bytes`` of text is packed
    optimally. Sequences do not span batches, which adds about 0.1% padding. Partition boundaries
    can differ between evaluations, so write the result before reusing it.

    Null or empty text produces only ``eos_id``. Duplicate rows are kept. Ties on ``doc_id`` are
    broken by the hash of the text, and null ids sort last. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = broadcast(spark, WordTokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in rebatch_by_bytes(batches, run_bytes):
            token_ids, doc_offsets, sentence_offsets = tokenizer.value.encode(
                batch["text"], eos_id
            )
            splits = find_optimal_splits(
                *find_candidate_splits(
                    doc_offsets, sentence_offsets, window, penalties
                ),
                window
            )
            yield _build_chunks(
                batch["doc_id"], token_ids, doc_offsets, splits, next_sequence_id
            )
            next_sequence_id += len(splits) - 1

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_partitions = min(math.ceil(total_bytes / run_bytes), parallelism(spark))
    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    partitioned = texts.withColumn("digest", F.xxhash64("text")).repartitionByRange(
        num_partitions, *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    return ordered.selectExpr("doc_id", "make_valid_utf8(text) AS text").mapInArrow(
        pack_partition, _CHUNK_SCHEMA
    )


def find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_offsets: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where the token stream may be split, and their penalties."""
    costs = np.full(doc_offsets[-1] + 1, -1, np.int32)
    costs[sentence_offsets] = penalties.between_sentences
    costs[doc_offsets] = 0
    boundaries = np.flatnonzero(costs >= 0)
    stride = min(penalties.stride, window)
    split_counts = (np.diff(boundaries) - 1) // stride
    mid_sentence_splits = np.repeat(boundaries[:-1], split_counts) + stride * (
        positions_within_groups(split_counts) + 1
    )
    costs[mid_sentence_splits] = penalties.inside_sentence
    positions = np.flatnonzero(costs >= 0)
    return positions, costs[positions]


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Select the ``positions``, including the first and last, that minimise padding plus penalties.

    Padding up to a position is the total window capacity minus that position, so paths to the same
    position can be compared by capacity and penalties alone. Ties prefer the later split.
    """
    queue = deque([(0, int(positions[0]), 0)])
    predecessors = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessor = queue[0]
        predecessors.append(predecessor)
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _build_chunks(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    boundaries = np.union1d(doc_offsets, splits)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * boundaries).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
