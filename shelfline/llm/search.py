"""Exact top-k BM25 search that prunes candidates with hashed max-sketches.

The index has one row per block of documents. A document's *impact* for a term is the
query-independent part of its score. Terms are hashed into slots, and a document's sketch stores the
maximum impact per slot, so scoring a query against the sketch gives an upper bound. Documents are
scored exactly in descending order of this bound, until it falls below the current k-th best score.
Documents are never shuffled: queries are broadcast in batches of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    LOW_32_BITS_MASK,
    broadcast,
    hash_values,
    numbered,
    counts_to_offsets,
    serialize_rows,
    split_terms,
    sum_by_group,
    build_translation_table,
    rebatch_by_bytes,
    unpack_rows,
)
from shelfline.llm.columns import text_or_empty
from shelfline.operators.joins import union_all
from shelfline.session import materialize

# Quantization step. Impacts are below one million, so they fit in a byte even when rounded up.
IMPACT_STEP = 4096
DOCUMENT_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 256

_TERM_TRANSLATION_TABLE = build_translation_table(
    rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
)
_INDEX_SCHEMA = (
    "n_documents bigint, n_terms bigint, vocabulary binary, documents binary"
)
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with k1 in tenths and b in percent so that scores are integers."""

    k1_tenths: int = 8
    b_percent: int = 75


def build_index(docs: DataFrame, block_bytes: int = 6 << 20) -> DataFrame:
    """Build a materialized full-text index of ``docs`` that can be reused across ``search`` calls.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every row
    is a document, including duplicates and rows with a null ID. Texts without terms, such as nulls,
    are skipped. Other columns are ignored. The union of two indexes is an index of all their rows.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            words, bags = _build_bags_of_words(block["text"])
            if len(words):
                documents = bags.append_column("doc_id", block["doc_id"])
                documents = documents.filter(pc.greater(bags["length"], 0))
                doc_freqs = np.bincount(documents["terms"].flatten())
                vocabulary = pa.record_batch({"term": words, "holders": doc_freqs})
                stats = {
                    "n_documents": len(documents),
                    "n_terms": pc.sum(bags["length"]).as_py(),
                }
                serialized = {
                    "vocabulary": serialize_rows(vocabulary),
                    "documents": serialize_rows(documents),
                }
                yield pa.RecordBatch.from_pylist([stats | serialized])

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return materialize(texts.mapInArrow(index_partition, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = 10,
    params: Bm25Params = Bm25Params(),
    slots: int = 2048,
    query_bytes: int = 8 << 20,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the ``top`` hits of each (item_id, text) query.

    Let N be the document count, L the total term count, df a term's document frequency, and tf its
    frequency in a document of n terms. The term's weight is floor(1000 * ln((2N + 2) / (2df + 1))),
    and its impact is (10^9 * tf) div (1000 * tf + k1 * (100 - b + (b * n * N) div L)). The score is
    the sum of weight times impact over the query's terms, including repeats. Ties are broken by
    ascending ID, nulls last.

    Only positive scores are returned, so a null or empty query, or an empty index, yields no rows.
    Queries are never truncated. They are deduplicated by ID and text; those that only share an ID,
    or have none, are ranked separately. Other columns are ignored.

    The index is scanned once per ``query_bytes`` of queries and their hits. More ``slots`` give
    tighter bounds. Neither setting affects the result.
    """
    if top < 1:
        raise ValueError("top must be 1 or more")
    spark = index.sparkSession
    unique_queries = queries.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()
    keyed_queries = materialize(
        unique_queries.withColumn("query", F.monotonically_increasing_id())
    )
    total_bytes = keyed_queries.agg(F.sum(F.octet_length("text") + 16 * top)).first()[0]
    corpus_stats = tuple(
        n or 0 for n in index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    )
    n_batches = math.ceil((total_bytes or 1) / query_bytes)
    hits = []
    for batch_id in range(n_batches):
        batch = keyed_queries.filter(
            F.pmod(F.xxhash64("query"), F.lit(n_batches)) == batch_id
        )
        queries_bc = broadcast(
            spark, QueryBatch(batch.select("query", "text").toArrow())
        )
        weights_bc = broadcast(
            spark, _compute_idf_weights(index, queries_bc, corpus_stats[0])
        )
        hits.append(
            materialize(
                _find_top_hits(
                    index, queries_bc, weights_bc, corpus_stats, top, params, slots
                )
            )
        )
        queries_bc.destroy()
        weights_bc.destroy()
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = union_all(hits).withColumn("rank", F.row_number().over(rank_window))
    top_hits = ranked.filter(F.col("rank") <= top).join(keyed_queries, "query")
    return top_hits.select("item_id", "rank", "doc_id", "score")


def _build_bags_of_words(texts: pa.Array) -> tuple[pa.Array, pa.RecordBatch]:
    """Return the vocabulary, and each text's ``length``, sorted ``terms`` and their ``counts``."""
    tokens, lengths = split_terms(texts, _TERM_TRANSLATION_TABLE)
    words, term_ids = numbered(tokens)
    doc_term_keys = np.repeat(np.arange(len(texts)) << 32, lengths) | term_ids
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    offsets = counts_to_offsets(np.bincount(doc_term_keys >> 32, minlength=len(texts)))
    terms, counts = (
        pa.ListArray.from_arrays(offsets, items.astype(np.int32))
        for items in (doc_term_keys & LOW_32_BITS_MASK, counts)
    )
    return words, pa.record_batch({"length": lengths, "terms": terms, "counts": counts})


class QueryBatch:
    """A batch of queries in sparse coordinate form: query ``owners[n]`` contains ``terms[n]``."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["query"].to_pylist()
        self.words, bags = _build_bags_of_words(rows["text"].combine_chunks())
        self.owners = pc.list_parent_indices(bags["terms"]).to_numpy()
        self.terms = bags["terms"].flatten().to_numpy()
        self.repeats = bags["counts"].flatten().to_numpy()

    def places_in(self, vocabulary: pa.RecordBatch) -> np.ndarray:
        """Return each query word's position in an index block's ``vocabulary``, or -1 if absent."""
        return pc.index_in(self.words, vocabulary["term"]).fill_null(-1).to_numpy()


def _compute_idf_weights(
    index: DataFrame, queries_bc: Broadcast, n_documents: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(queries_bc.value.words), np.int64)
        for batch in batches:
            for vocabulary in map(unpack_rows, batch["vocabulary"]):
                doc_freqs += np.append(vocabulary["holders"], 0)[
                    queries_bc.value.places_in(vocabulary)
                ]
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = index.select("vocabulary").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    terms, doc_freqs = map(
        np.asarray, counts.groupBy("term").sum("holders").toArrow().columns
    )
    doc_freqs = sum_by_group(terms, doc_freqs, len(queries_bc.value.words)).tolist()
    idfs = (
        math.log((2 * n_documents + 2) / (2 * doc_freq + 1)) for doc_freq in doc_freqs
    )
    return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)


def _find_top_hits(
    index: DataFrame,
    queries_bc: Broadcast,
    weights_bc: Broadcast,
    corpus_stats: tuple[int, int],
    top: int,
    params: Bm25Params,
    slots: int,
) -> DataFrame:
    """Return (query, doc_id, score) for each query's ``top`` hits within each index partition."""

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = queries_bc.value
        weights = weights_bc.value[queries.terms] * queries.repeats
        collectors = [TopKHits(top) for _ in queries.ids]
        for batch in batches:
            for block in zip(batch["vocabulary"], batch["documents"]):
                vocabulary, documents = map(unpack_rows, block)
                term_slots = (hash_values(vocabulary["term"]) % slots).astype(np.int64)
                terms = queries.places_in(vocabulary)[queries.terms]
                matched = [
                    entries[terms >= 0] for entries in (queries.owners, terms, weights)
                ]
                for start in range(0, len(documents), DOCUMENT_BATCH_SIZE):
                    doc_batch = documents.slice(start, DOCUMENT_BATCH_SIZE)
                    ImpactSketches(
                        doc_batch, term_slots, slots, corpus_stats, params
                    ).offer(collectors, *matched)
        hits = [
            (query_id, *hit)
            for query_id, collector in zip(queries.ids, collectors)
            for hit in collector.hits
        ]
        if hits:
            columns = [pa.array(column, pa.int64()) for column in zip(*hits)]
            yield pa.record_batch(columns, ["query", "doc_id", "score"])

    return index.select("vocabulary", "documents").mapInArrow(
        rank_partition, _HIT_SCHEMA
    )


class TopKHits:
    """Collector for a query's top-k (doc_id, score) ``hits`` and the minimum qualifying score."""

    def __init__(self, top: int):
        self.top, self.hits, self.threshold = top, [], 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.threshold
        self.hits += zip(doc_ids[meets_threshold], scores[meets_threshold].tolist())
        self.hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        del self.hits[self.top :]
        if len(self.hits) == self.top:
            self.threshold = self.hits[-1][1]


class ImpactSketches:
    """Exact term impacts for a batch of documents, and their quantized per-slot ``maxima``."""

    def __init__(
        self,
        documents: pa.RecordBatch,
        term_slots: np.ndarray,
        slots: int,
        corpus_stats: tuple[int, int],
        params: Bm25Params,
    ):
        (n_documents, n_terms), b = corpus_stats, params.b_percent
        lengths = documents["length"].to_pylist()
        norms = np.array(
            [100 - b + b * length * n_documents // n_terms for length in lengths]
        )
        rows = np.repeat(
            np.arange(len(documents)), pc.list_value_length(documents["terms"])
        )
        terms = documents["terms"].flatten().to_numpy()
        term_freqs = documents["counts"].flatten().to_numpy().astype(np.int64)
        self.doc_ids = np.array(documents["doc_id"].to_pylist(), object)
        self.slot_of = term_slots
        self.keys = rows << 32 | terms
        self.impacts = (
            10**9 * term_freqs // (1000 * term_freqs + params.k1_tenths * norms[rows])
        )
        self.maxima = np.zeros((len(documents), slots), np.uint8)
        quantized = (-(-self.impacts // IMPACT_STEP)).astype(np.uint8)
        np.maximum.at(self.maxima.ravel(), rows * slots + term_slots[terms], quantized)

    def offer(
        self,
        collectors: list[TopKHits],
        query_indices: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Update each query's top hits from this batch; ``query_indices`` maps terms to queries."""
        maxima = self.maxima.T.astype(float)
        offsets = np.searchsorted(
            query_indices, np.arange(len(collectors) + QUERY_BATCH_SIZE)
        )
        for start in range(0, len(collectors), QUERY_BATCH_SIZE):
            entries = slice(offsets[start], offsets[start + QUERY_BATCH_SIZE])
            slot_weights = np.zeros(
                (min(QUERY_BATCH_SIZE, len(collectors) - start), len(maxima))
            )
            coords = query_indices[entries] - start, self.slot_of[terms[entries]]
            np.add.at(slot_weights, coords, weights[entries])
            # All values are integers far below 2 ** 53, so the floating-point product is exact.
            bounds = (slot_weights @ maxima).astype(np.int64) * IMPACT_STEP
            for query, query_bounds in enumerate(bounds, start):
                query_slice = slice(offsets[query], offsets[query + 1])
                self._rescore(
                    collectors[query],
                    query_bounds,
                    terms[query_slice],
                    weights[query_slice],
                )

    def _rescore(
        self,
        collector: TopKHits,
        bounds: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        candidates = np.flatnonzero(bounds >= collector.threshold)
        candidates = candidates[np.argsort(-bounds[candidates])]
        while len(candidates):
            rows = candidates[: collector.top]
            candidates = candidates[collector.top :]
            collector.add(self.doc_ids[rows], self.scores(rows, terms, weights))
            candidates = candidates[bounds[candidates] >= collector.threshold]

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact scores of the documents at ``rows`` for one query."""
        lookup_keys = rows[:, None] << 32 | terms
        positions = np.searchsorted(self.keys[:-1], lookup_keys)
        return (
            self.impacts[positions] * (self.keys[positions] == lookup_keys)
        ) @ weights
