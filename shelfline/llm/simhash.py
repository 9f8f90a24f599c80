"""Near-duplicate detection using a self-join of binary tries over SimHash fingerprints.

Fingerprints are deduplicated before comparison, then partitioned into subtries of bounded size,
each rooted at bits its fingerprints share. Each task traverses pairs of nodes, accumulates the
Hamming distance between their paths, and prunes a pair and its descendants once that exceeds the
maximum distance. Tasks emit a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm.batches import (
    nondeterministic_arrow_udf,
    run_offsets,
    rebatch_by_bytes,
    union_components,
    rebatch_by_key,
)
from shelfline.llm.columns import document_key, text_or_empty
from shelfline.llm.hamming import TILE_ROWS, majority_bits, pigeonhole_buckets
from shelfline.operators.components import with_component_summaries
from shelfline.session import materialize

SEED = 42
BATCH_BYTES = 1 << 19
PAIR_BATCH_SIZE = 1 << 16


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of non-null ``text``: the bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is a single shingle, and one without words hashes to zero.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        return np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )

    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})], BATCH_BYTES):
            hashes = [hash_shingles(text) for text in batch["text"].to_pylist()]
            chunks.append(
                majority_bits(np.concatenate(hashes), np.array(list(map(len, hashes))))
            )
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return nondeterministic_arrow_udf(fingerprint, "bigint")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their full-text fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ID in the connected component, and is null
    only if all its IDs are null. Null and empty texts have fingerprint zero and are matched as
    usual. Rows that share an ID are grouped independently by text. Other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance, tile_rows)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ID is kept. Ties are broken by text hash, then by the other columns.
    """
    members = _assign_groups(docs, shingle_words, max_distance, tile_rows)
    canonical_keys = materialize(members.filter("key = first").select("key").distinct())
    tie_breaker = F.col("row").dropFields("text").cast("string")
    # Match the key types exactly so that the groupBy can reuse the join's shuffle.
    join_key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    canonical_docs = keyed_docs.join(canonical_keys, "key", "left_semi")
    return (
        canonical_docs.groupBy("key")
        .agg(F.min_by("row", tie_breaker).alias("row"))
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's smallest key as ``first``."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(document_key().alias("key"), fingerprint))
    unique_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = build_fingerprint_edges(unique_fingerprints, max_distance, tile_rows)
    groups = with_component_summaries(
        unique_fingerprints.toDF("id", "key"), edges, F.min("key").alias("first")
    )
    return hashed_docs.join(
        materialize(groups.selectExpr("id AS fingerprint", "first")), "fingerprint"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build (node, hub) edges between distinct ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            buckets = batch["bucket"].to_numpy()
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            values = values[np.lexsort((values, buckets))]
            roots = np.arange(len(values))
            for left, right in _PatriciaTries(values, run_offsets(buckets)).close_pairs(
                max_distance
            ):
                roots = union_components(roots, left, right)
            nodes = values.view(np.int64)
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"node": nodes[has_parent], "hub": nodes[roots[has_parent]]}
            )

    subtries = pigeonhole_buckets(
        fingerprints, "fingerprint", ["fingerprint"], max_distance, tile_rows
    )
    return subtries.mapInArrow(build_edges, "node bigint, hub bigint")


class _PatriciaTries:
    """Path-compressed binary tries, one per sorted range of ``values``.

    Node n < ``len(values)`` is the leaf for value n, and node ``len(values) + n`` is the branch node
    between values n - 1 and n. A node's prefix is its ``path`` without the lowest ``open_bits`` bits.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.leaves = n_leaves = len(values)
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        heights = np.searchsorted(powers, values ^ np.roll(values, 1), "right")
        self.path = np.tile(values, 2)
        self.open_bits = np.concatenate([np.zeros(n_leaves), heights]).astype(np.uint8)
        self.children = np.full((2, 2 * n_leaves), -1)
        branch_keys = np.append(heights * n_leaves + np.arange(n_leaves), 0)

        def find_roots(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            bounds = np.column_stack([start + 1, stop]).ravel()
            branch = np.maximum.reduceat(branch_keys, bounds)[::2] % n_leaves
            return np.where(stop - start > 1, n_leaves + branch, start)

        start, stop = offsets[:-1], offsets[1:]
        nodes = find_roots(start, stop)
        while (is_branch := nodes >= n_leaves).any():
            parents = nodes[is_branch]
            start = np.column_stack([start[is_branch], parents - n_leaves]).ravel()
            stop = np.column_stack([parents - n_leaves, stop[is_branch]]).ravel()
            nodes = find_roots(start, stop)
            self.children[:, parents] = nodes.reshape(-1, 2).T

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all leaf pairs of each trie within Hamming distance ``max_distance``.

        Two leaves diverge at exactly one branch node, so traversal starts from the children of each
        branch. It is depth-first to bound the number of pending pairs.
        """
        zero_child, one_child = self.children
        stack = [(zero_child[zero_child >= 0], one_child[zero_child >= 0])]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIR_BATCH_SIZE:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            suffix_bits = np.maximum(self.open_bits[left], self.open_bits[right])
            is_close = (
                np.bitwise_count((self.path[left] ^ self.path[right]) >> suffix_bits)
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            is_leaf_pair = np.maximum(left, right) < self.leaves
            yield left[is_leaf_pair], right[is_leaf_pair]
            left = left[~is_leaf_pair]
            right = right[~is_leaf_pair]
            if len(left):
                expand_left = (self.open_bits[left] >= self.open_bits[right]) & (
                    left >= self.leaves
                )
                branch = np.where(expand_left, left, right)
                other = np.where(expand_left, right, left)
                stack.append(
                    (
                        np.concatenate([zero_child[branch], one_child[branch]]),
                        np.tile(other, 2),
                    )
                )
