"""Term frequencies by language and source, using single-pass in-memory indexing (SPIMI).

Each task buffers documents into a memory-bounded block, builds its inverted index, and spills the
postings to shared storage as a *run* sorted by term. Runs are hash-partitioned by term into
segments, and each shard's segments are combined with a k-way heap merge (see ``routing``). The
text is read once and never shuffled.

A run has one row per ``term`` (the word and its language, separated by a space), with its document
frequency in ``documents`` and its (source, count) pairs in ``postings``.
"""

import heapq
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    LOW_32_BITS_MASK,
    hash_values,
    numbered,
    counts_to_offsets,
    serialize_rows,
    run_offsets,
    split_terms,
    sum_by_group,
    build_translation_table,
    rebatch_by_bytes,
    unpack_rows,
)
from shelfline.llm.routing import Routes
from shelfline.session import materialize, parallelism

_TERM_TRANSLATION_TABLE = build_translation_table(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]")

_SEGMENT_SCHEMA = "stop bigint, run binary"
_TERM_FREQUENCY_SCHEMA = (
    "term string, lang string, postings array<struct<source string, count bigint>>"
)


def compute_term_frequencies(
    texts: DataFrame, min_documents: int, block_bytes: int, max_fan_out: int
) -> DataFrame:
    """Return (term, lang, postings) for terms in at least ``min_documents`` rows of a language.

    ``texts`` must have non-null lang, source and text columns. Terms are sequences of ASCII letters
    and non-ASCII characters, with A-Z lowercased. A block is flushed at ``block_bytes`` of text, and
    its postings need about ten times that much memory. An oversized text ends its block.
    """

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in filter(
            len, map(_invert_block, rebatch_by_bytes(batches, block_bytes))
        ):
            yield pa.record_batch({"run": [serialize_rows(run)]})

    serialized_runs = texts.mapInArrow(build_runs, "run binary")
    runs = materialize(
        serialized_runs.withColumn("block", F.monotonically_increasing_id())
    )
    routes = Routes.to(max(runs.count(), parallelism(texts.sparkSession)), max_fan_out)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node_id, run in zip(batch["stop"].to_pylist(), batch["run"]):
                yield from _partition_run(
                    unpack_rows(run), routes, node_id, 0
                ).to_batches()

    def make_merge_stage(level: int) -> Callable[[pa.Table], pa.Table]:
        return lambda segments: _partition_run(
            _merge_segments(segments), routes, segments["stop"][0].as_py(), level
        )

    def finalize_shard(segments: pa.Table) -> pa.Table:
        run = _merge_segments(segments)
        frequent_terms = run.filter(pc.greater_equal(run["documents"], min_documents))
        parts = pc.split_pattern(
            frequent_terms["term"].cast(pa.string()), " ", max_splits=1
        )
        term, lang = (pc.list_element(parts, index) for index in (0, 1))
        return pa.table(
            {"term": term, "lang": lang, "postings": frequent_terms["postings"]}
        )

    segments = runs.select(routes.start("block").alias("stop"), "run").mapInArrow(
        partition_runs, _SEGMENT_SCHEMA
    )
    for level in range(1, routes.levels):
        segments = segments.groupBy("stop").applyInArrow(
            make_merge_stage(level), _SEGMENT_SCHEMA
        )
    return segments.groupBy("stop").applyInArrow(finalize_shard, _TERM_FREQUENCY_SCHEMA)


def _invert_block(block: pa.RecordBatch) -> pa.RecordBatch:
    tokens, lengths = split_terms(block["text"], _TERM_TRANSLATION_TABLE)
    words, word_ids = numbered(tokens)
    langs, lang_ids = numbered(block["lang"].cast(words.type))
    sources, source_ids = numbered(block["source"])
    word_doc_keys = word_ids << 32 | np.repeat(np.arange(len(block)), lengths)
    word_doc_keys, counts = np.unique(word_doc_keys, return_counts=True)
    rows = word_doc_keys & LOW_32_BITS_MASK
    keys, term_ids = np.unique(
        word_doc_keys - rows + lang_ids[rows], return_inverse=True
    )
    terms = pc.binary_join_element_wise(
        words.take(keys >> 32),
        langs.take(keys & LOW_32_BITS_MASK),
        pa.scalar(b" ", words.type),
    )
    postings = _build_postings(term_ids, source_ids[rows], sources, counts)
    run = {"term": terms, "documents": np.bincount(term_ids), "postings": postings}
    return pa.record_batch(run).sort_by("term")


def _build_postings(
    term_ids: np.ndarray, source_ids: np.ndarray, sources: pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Build a postings list for each term ID, summing ``counts`` by source."""
    keys, group_ids = np.unique(term_ids << 32 | source_ids, return_inverse=True)
    columns = [
        sources.take(keys & LOW_32_BITS_MASK),
        sum_by_group(group_ids, counts, len(keys)),
    ]
    postings = pa.StructArray.from_arrays(columns, ["source", "count"])
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(keys >> 32)), postings
    )


def _partition_run(
    run: pa.RecordBatch, routes: Routes, node_id: int, level: int
) -> pa.Table:
    """Hash-partition ``run`` into one segment per destination node, preserving term order."""
    destinations = routes.next_stops(node_id, level, hash_values(run["term"]))
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])
    segments = [
        serialize_rows(run.take(order[start:end])) for start, end in pairwise(offsets)
    ]
    return pa.table({"stop": destinations[order[offsets[:-1]]], "run": segments})


def _merge_segments(segments: pa.Table) -> pa.RecordBatch:
    runs = list(map(unpack_rows, segments["run"]))
    offsets = counts_to_offsets(list(map(len, runs))).tolist()
    cursors = (
        zip(run["term"].to_pylist(), count(offset))
        for run, offset in zip(runs, offsets)
    )
    order = np.fromiter(
        (row for _, row in heapq.merge(*cursors)), np.int64, offsets[-1]
    )
    entries = pa.concat_batches(runs).take(order)
    terms, term_ids = numbered(entries["term"])
    source_names, counts = entries["postings"].flatten().flatten()
    sources, source_ids = numbered(source_names)
    posting_term_ids = np.repeat(term_ids, pc.list_value_length(entries["postings"]))
    return pa.record_batch(
        {
            "term": terms,
            "documents": sum_by_group(
                term_ids, entries["documents"].to_numpy(), len(terms)
            ),
            "postings": _build_postings(
                posting_term_ids, source_ids, sources, counts.to_numpy()
            ),
        }
    )
