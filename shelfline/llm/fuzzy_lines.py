"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised, fingerprinted with SimHash (``line_prints``) and joined on blocking keys
(``line_blocks``). Text is fetched only for the resulting candidates, once per distinct line. Edit
similarity is verified within each candidate group (``home``), using union-find to skip pairs that
are already connected, and only a spanning forest of the edges is emitted.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    to_list,
    rebatch_by_bytes,
    union_components,
    rebatch_by_key,
)
from shelfline.llm.columns import (
    document_key,
    text_without_lines,
    text_or_empty,
    join_lookup,
)
from shelfline.llm.hamming import TILE_ROWS
from shelfline.llm.levenshtein import SimilarityVerifier
from shelfline.llm.line_blocks import fingerprint_lines, find_candidates
from shelfline.llm.line_prints import (
    PAIR_GAPS,
    BlockingConfig,
    CircularLines,
    chunk_lines,
    normalize_lines,
)
from shelfline.operators.components import (
    connected_components,
    with_component_summaries,
)
from shelfline.operators.joins import join_summary, roughly_among
from shelfline.session import materialize_with_cleanup, materialize

BATCH_BYTES = 12 << 20
PAIR_BATCH_SIZE = 1 << 16
# Once the text is fetched, a SimHash twice as long filters out false-positive candidates.
ALL_GAPS = (*PAIR_GAPS, 3, 4)

# Hashes are incompressible, so disable Parquet compression and dictionary encoding.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}


class _SimilarityThresholds(NamedTuple):
    min_similarity: float
    max_distance: float


def drop_near_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    reach: BlockingConfig | None = BlockingConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate the lines of ``text`` across ``docs``, keeping one per cluster of similar lines.

    Lines are split on line feeds and compared by their lowercased letters and digits. Two lines
    match if 1 - edit distance / longer length is at least ``min_similarity``. In each connected
    component, the first line of the document with the smallest id is kept verbatim. ``n_lines`` is
    a document's original line count, and ``n_removed`` is the number of lines removed.

    Every match is verified, but candidate pairs are found by hashing. The default ``reach`` has
    over 90% recall at a similarity of 0.8 to 0.85, even with scattered typos, and finds nearly all
    other pairs. With None, all lines of similar length are compared, which gives full recall but
    takes quadratic time.

    Lines without a letter or digit are always kept. A null text stays null and has no lines. Null
    ids sort last, and ties on id are broken by the text hash. Rows with the same id and text count
    as one document and get the same result. Lines are never truncated. A comparison takes quadratic
    time only for a pair close to the threshold: a few seconds at 100,000 characters.
    """
    texts = docs.select(
        document_key().alias("key"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    thresholds = _SimilarityThresholds(
        min_similarity, reach.max_distance if reach else math.inf
    )
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(texts, thresholds, reach, tile_rows),
    )
    return join_lookup(
        docs,
        document_key(),
        removals,
        lambda row: _line_removal_columns(row["line_nos"]),
    )


def _find_lines_to_remove(
    texts: DataFrame,
    thresholds: _SimilarityThresholds,
    reach: BlockingConfig | None,
    tile_rows: int,
) -> DataFrame:
    """Return (key, line_nos) for each document that has lines to remove."""
    lines = materialize(
        fingerprint_lines(texts, reach or BlockingConfig()),
        **_UNCOMPRESSED_WRITE_OPTIONS
    )
    if reach:
        members = materialize(find_candidates(lines, reach.max_distance, tile_rows))
    else:
        members = lines.selectExpr("id", "0L AS home").distinct()
    position = F.struct("key", "line_no")
    variants = materialize(
        lines.select("id", position.alias("place"))
        .unionByName(members, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("place"), F.count("place"), F.min("home"))
        .toDF("id", "first", "uses", "first_home")
        .filter("uses > 1 OR first_home IS NOT NULL")
    )
    candidates = variants.filter("first_home IS NOT NULL")
    edges = _build_similarity_edges(
        members, _join_line_text(candidates, texts), thresholds, tile_rows
    )
    clustered = with_component_summaries(
        candidates, edges, F.min("first").alias("keeper")
    )
    exact_duplicates = lines.join(variants.filter("uses > 1"), "id").filter(
        position != F.col("first")
    )
    near_duplicates = clustered.filter("first <> keeper")
    duplicates = exact_duplicates.select("key", "line_no").union(
        near_duplicates.select("first.*")
    )
    return duplicates.groupBy("key").agg(F.collect_set("line_no").alias("line_nos"))


def _line_removal_columns(line_nos: Column) -> dict[str, Column]:
    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return {
        "text": text_without_lines(line_nos),
        "n_lines": F.zeroifnull(n_line_feeds + 1).cast("long"),
        "n_removed": F.zeroifnull(F.array_size(line_nos)).cast("long"),
    }


def _join_line_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (id, first_home, text), taking the text from each variant's first occurrence."""
    first_occurrences = variants.select("id", "first_home", "first.*")
    join_keys = ["key", "line_no"]
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    prefiltered = roughly_among(
        lines, first_occurrences, F.struct(*join_keys)
    ).dropDuplicates(join_keys)
    return materialize(prefiltered.join(first_occurrences, join_keys).drop(*join_keys))


def _build_similarity_edges(
    members: DataFrame,
    lines: DataFrame,
    thresholds: _SimilarityThresholds,
    tile_rows: int,
) -> DataFrame:
    """Return (node, hub) edges that connect all matching (id, home) ``members`` of each group.

    A group of more than ``tile_rows`` lines is split into tiles, and its representative (the line
    with ``id == home``) is replicated to each. That connects most of a large cluster in linear
    time. Only the lines left unconnected to the representative are then compared against the other
    tiles, so no pair is missed and task size stays bounded.
    """

    def count_tiles(n_rows: Column) -> Column:
        return F.ceil(n_rows / tile_rows).cast("int")

    def assign_tile(n_tiles_col: str) -> Column:
        return F.pmod(F.hash("id"), F.col(n_tiles_col))

    tile_counts = members.groupBy("home").agg(count_tiles(F.count("*")).alias("tiles"))
    large_groups = materialize(tile_counts.filter("tiles > 1"))
    with_tile_counts = members.join(large_groups, "home", "left").fillna({"tiles": 1})
    representative_tiles = F.when(
        F.col("id") == F.col("home"), F.sequence(F.lit(0), F.col("tiles") - 1)
    )
    tiled = with_tile_counts.withColumn(
        "tile", F.explode(representative_tiles.otherwise(F.array(assign_tile("tiles"))))
    )
    singletons = tiled.withColumn("component", F.col("id"))
    edges = _verify_candidates(
        singletons, F.xxhash64("home", "tile"), lines, thresholds
    )
    if large_groups.isEmpty():
        return edges

    components = connected_components(edges).toDF("id", "component")
    labelled = members.join(large_groups, "home", "left_semi").join(
        components, "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    representatives = labelled.filter("id = home").selectExpr(
        "home", "component AS head"
    )
    is_unmatched = F.expr("NOT component <=> head")
    with_representative = labelled.join(representatives, "home", "left")
    counts = with_representative.groupBy("home").agg(
        count_tiles(F.count_if(is_unmatched)).alias("stray_tiles"),
        count_tiles(F.count_if(~is_unmatched)).alias("family_tiles"),
    )
    tile = F.when(is_unmatched, assign_tile("stray_tiles")).otherwise(
        -1 - assign_tile("family_tiles")
    )
    first_tile = F.when(is_unmatched, -F.col("family_tiles")).otherwise(0)
    replicated = join_summary(
        with_representative, counts.filter("stray_tiles > 0"), ["home"]
    ).withColumn("other", F.explode(F.sequence(first_tile, F.col("stray_tiles") - 1)))
    bucket = F.xxhash64("home", F.least(tile, "other"), F.greatest(tile, "other"))
    return edges.union(_verify_candidates(replicated, bucket, lines, thresholds))


def _verify_candidates(
    candidates: DataFrame,
    bucket: Column,
    lines: DataFrame,
    thresholds: _SimilarityThresholds,
) -> DataFrame:
    """Return a spanning forest of the matches between components within each ``bucket``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(rebatch_by_bytes(batches, BATCH_BYTES), "bucket"):
            ids = batch["id"].to_numpy()
            roots = _find_component_roots(batch, thresholds)
            is_non_root = ids != ids[roots]
            yield pa.record_batch(
                {"node": ids[is_non_root], "hub": ids[roots[is_non_root]]}
            )

    bucketed = candidates.select(
        bucket.alias("bucket"), "home", "id", "component"
    ).join(lines, "id")
    by_bucket = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "component"
    )
    return materialize(by_bucket.mapInArrow(verify, "node bigint, hub bigint"))


def _find_component_roots(
    batch: pa.RecordBatch, thresholds: _SimilarityThresholds
) -> np.ndarray:
    """Return each row's union-find root index. Rows must be sorted by bucket and component."""
    lines, (min_similarity, max_distance) = (
        normalize_lines(batch["text"])[0],
        thresholds,
    )
    verifier = SimilarityVerifier(to_list(lines))
    hash_words = np.vstack(
        [CircularLines(chunk).fingerprints(ALL_GAPS) for chunk in chunk_lines(lines)]
    ).T.copy()
    # More bits and longer lines reduce the variance, so they need a smaller margin.
    distance_limits = 2 * max_distance + 220 / np.sqrt(verifier.sizes) - 14
    components = batch["component"].to_numpy()
    first_groups = batch["first_home"].to_numpy()
    in_later_group = first_groups != batch["home"].to_numpy()
    connected = np.flatnonzero(components[1:] == components[:-1])
    roots = union_components(np.arange(len(batch)), connected, connected + 1)
    pending = np.zeros((3, 0), np.int64)

    for pairs in _iter_similar_size_pairs(
        batch["bucket"].to_numpy(), verifier.sizes, min_similarity
    ):
        left, right = pairs
        compared_elsewhere = (
            first_groups[left] == first_groups[right]
        ) & in_later_group[left]
        left, right = pairs = pairs[
            :, (roots[left] != roots[right]) & ~compared_elsewhere
        ]
        distances = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in hash_words
        )
        pending = np.hstack(
            [
                pending,
                np.vstack([pairs, distances])[:, distances <= distance_limits[left]],
            ]
        )
        if pending.shape[1] >= PAIR_BATCH_SIZE:
            roots = _union_similar_pairs(roots, pending, verifier, min_similarity)
            pending = pending[:, :0]
    return _union_similar_pairs(roots, pending, verifier, min_similarity)


def _union_similar_pairs(
    roots: np.ndarray, pairs: np.ndarray, verifier: SimilarityVerifier, threshold: float
) -> np.ndarray:
    """Return ``roots`` after merging the matches among (left, right, Hamming distance) ``pairs``.

    The closest pair of each component is verified first, then the closest between each pair of
    components. Those merges make most of the remaining comparisons unnecessary.
    """

    def select_per_component(endpoints: np.ndarray) -> np.ndarray:
        return np.unique(np.unique(endpoints.T, return_index=True)[1] // 2)

    def select_per_component_pair(endpoints: np.ndarray) -> np.ndarray:
        return np.unique(
            endpoints.min(axis=0) << 32 | endpoints.max(axis=0), return_index=True
        )[1]

    pairs = pairs[:2, np.argsort(pairs[2], kind="stable")]
    closest = pairs[:, select_per_component(roots[pairs])]
    roots = union_components(
        roots, *closest[:, verifier.surely_similar(*closest, threshold)]
    )
    for selector in (
        select_per_component,
        select_per_component_pair,
        lambda _: slice(None),
    ):
        pairs = pairs[:, np.not_equal(*roots[pairs])]
        selected = selector(roots[pairs])
        to_verify = pairs[:, selected]
        pairs = np.delete(pairs, selected, axis=1)
        roots = union_components(
            roots, *to_verify[:, verifier.are_similar(*to_verify, threshold)]
        )
    return roots


def _iter_similar_size_pairs(
    buckets: np.ndarray, sizes: np.ndarray, ratio: float
) -> Iterator[np.ndarray]:
    """Yield pairs of rows in the same bucket whose sizes are within ``ratio``, nearest first."""
    bases = np.cumsum(np.diff(buckets, prepend=0) != 0) << 32
    order = np.argsort(bases + sizes, kind="stable")
    positions = np.arange(len(sizes))
    max_sizes = np.minimum(sizes / max(ratio, 1e-9) + 1e-6, 2**31).astype(np.int64)
    max_gaps = (
        np.searchsorted((bases + sizes)[order], (bases + max_sizes)[order], "right")
        - positions
        - 1
    )
    for gap in range(1, max_gaps.max() + 1):
        positions = positions[max_gaps[positions] >= gap]
        yield order[[positions, positions + gap]]
