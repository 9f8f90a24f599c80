"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the in-domain documents, and the background model on all documents.
Both use the same order, smoothing and corpus-wide vocabulary, with counts scaled to the same size.
Scoring is leave-one-out: a document's own counts are excluded so neither model memorises it.

The counts grow with the corpus, so they are neither collected nor broadcast. Documents are encoded
in *blocks*. Each block routes the 64-bit hashes of its distinct n-grams to the shards that own
them, and the corpus totals return along the same path. Intermediate nodes (see ``routing``)
pre-aggregate the counts and send one compressed row per downstream node. The row count is therefore
linear in the corpus size, and a node receives a frequent n-gram at most once per sender.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfline.llm.batches import (
    counts_to_offsets,
    run_offsets,
    mix64,
    rebatch_by_bytes,
)
from shelfline.llm.columns import text_or_empty
from shelfline.llm.routing import MAX_FAN_OUT, Routes
from shelfline.session import materialize, parallelism

# End-of-document token. It mixes symbols and a letter, so it cannot collide with a real token.
END = "</s>"

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, words array<bigint>, tokens binary"
)
_REQUEST_SCHEMA = "stop bigint, asker bigint, counts binary"
_RESPONSE_SCHEMA = "stop bigint, asker bigint, totals binary"
_LOSS_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@dataclass(frozen=True)
class DirichletSmoothing:
    """Smoothing parameters for both models, where each order is a Dirichlet prior for the next.

    P(w) = (c(w) + ``word_prior``) / (tokens + ``word_prior`` * vocabulary), and
    P(w | h) = (c(h w) + ``context_prior`` * P(w | shorter h)) / (c(h) + ``context_prior``).
    A history that extends before the start of its document is padded with start tokens.
    """

    order: int = 2
    word_prior: float = 0.5
    context_prior: float = 1000.0


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size, plus document and token counts as (target, background) pairs."""

    vocabulary: int
    documents: tuple[int, int]
    tokens: tuple[int, int]


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = 6 << 20,
    shard_grams: int = 1 << 21,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score each row of ``docs`` by its similarity to the documents whose id is in ``targets``.

    The full text is lowercased and tokenised into alphanumeric runs and runs of other symbols,
    followed by an end token. The output columns are ``doc_id``, ``in_target``, ``n_tokens``,
    ``target_loss`` and ``background_loss`` (in bits per token), and their difference ``score``.
    A lower score means more similar.

    A null or empty text has only the end token. Every row counts as a document, including
    duplicates, and a row with a null ``doc_id`` is never a target. The score is 0 if there are no
    other target documents. Other columns are ignored. The last three parameters control how much
    data a task holds at a time and don't affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    encoded = texts.mapInArrow(
        lambda rows: map(_encode_block, rebatch_by_bytes(rows, block_bytes)),
        _BLOCK_SCHEMA,
    )
    blocks = materialize(encoded.withColumn("block", F.monotonically_increasing_id()))
    block_stats = _find_target_rows(blocks, targets)
    corpus = _compute_corpus_stats(blocks, block_stats)
    blocks = blocks.join(block_stats.select("block", "target_rows"), "block")
    n_shards = math.ceil(smoothing.order * corpus.tokens[1] / shard_grams)
    routes = Routes.to(max(n_shards, 2 * parallelism(docs.sparkSession)), max_fan_out)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, node_id in enumerate(batch["stop"].to_pylist()):
                block = _EncodedBlock(batch.slice(row, 1), smoothing.order)
                next_hops = routes.next_stops(node_id, 0, block.keys)
                yield from _build_requests(
                    block.number, block.keys, block.counts(), next_hops
                ).to_batches()

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _EncodedBlock(block, smoothing.order).losses(
            _decode_responses(responses), corpus, smoothing
        )

    requests = blocks.withColumn("stop", routes.start("block")).mapInArrow(
        emit_requests, _REQUEST_SCHEMA
    )
    responses = _answered(requests, routes, 1).groupBy("asker")
    losses = (
        blocks.groupBy("block")
        .cogroup(responses)
        .applyInArrow(score_block, _LOSS_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _encode_block(run: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch of documents as one row of word hashes and token indices."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(run["text"]), r"[^\PZ ]", " ")
    separated = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN\t-\r ]+", r" \0 ")
    terminated = pc.binary_join_element_wise(separated.cast(pa.string()), END, " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = pc.dictionary_encode(token_lists.flatten())
    words = tokens.dictionary.cast(pa.binary()).to_pylist()
    arrays = {
        "doc_ids": run["doc_id"],
        "lengths": pc.list_value_length(token_lists),
        "words": pa.array(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)
        ),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in arrays.items()
    }
    return pa.record_batch(
        row | {"tokens": [_compress_matrix(tokens.indices.to_numpy()[None])]}
    )


def _find_target_rows(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each block's ``target_rows`` and sizes, joining on id to avoid shuffling text."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "lengths")))
    target_ids = targets.select(F.col("doc_id").alias("target")).distinct()
    joined = rows.join(target_ids, F.col("col.doc_ids") == F.col("target"), "left")
    return materialize(
        joined.groupBy("block").agg(
            F.expr(
                "collect_list(pos) FILTER (WHERE target IS NOT NULL) AS target_rows"
            ),
            F.expr(
                "sum(col.lengths) FILTER (WHERE target IS NOT NULL) AS target_tokens"
            ),
            F.count("*").alias("documents"),
            F.sum("col.lengths").alias("tokens"),
        )
    )


def _compute_corpus_stats(blocks: DataFrame, block_stats: DataFrame) -> _CorpusStats:
    counts = (F.size("target_rows"), "documents", "target_tokens", "tokens")
    totals = block_stats.agg(*map(F.sum, counts)).first()
    totals = tuple(total or 0 for total in totals)
    return _CorpusStats(
        blocks.select(F.explode("words")).distinct().count(), totals[:2], totals[2:]
    )


def _build_requests(
    asker: pa.Scalar, keys: np.ndarray, counts: np.ndarray, next_hops: np.ndarray
) -> pa.Table:
    """Build one request per next hop, with its delta-encoded sorted keys and their two counts."""
    offsets = run_offsets(next_hops)
    matrix = np.vstack([np.diff(keys, prepend=keys[:1]), counts])
    matrix[0, offsets[:-1]] = keys[offsets[:-1]]
    payloads = [
        _compress_matrix(matrix[:, start:end]) for start, end in pairwise(offsets)
    ]
    requesters = pa.repeat(asker, len(payloads))
    return pa.table(
        {"stop": next_hops[offsets[:-1]], "asker": requesters, "counts": payloads}
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode one requester's responses into corpus totals, in key order."""
    return np.hstack(
        [
            _decompress_matrix(part.as_py(), 2)
            for part in responses.sort_by("stop")["totals"]
        ]
    )


def _answered(asks: DataFrame, routes: Routes, level: int) -> DataFrame:
    """Return the corpus totals for the n-grams of each request in ``asks``, in the same order."""

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        node = _RoutingNode(requests)
        return node.answers(node.counts())

    def forward_requests(requests: pa.Table) -> pa.Table:
        node = _RoutingNode(requests)
        node_id = requests["stop"][0]
        next_hops = routes.next_stops(node_id.as_py(), level, node.keys)
        return _build_requests(node_id, node.keys, node.counts(), next_hops)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _RoutingNode(requests).answers(_decode_responses(responses))

    by_node = asks.groupBy("stop")
    if level == routes.levels:
        return by_node.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
    downstream = _answered(
        by_node.applyInArrow(forward_requests, _REQUEST_SCHEMA), routes, level + 1
    )
    return by_node.cogroup(downstream.groupBy("asker")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


class _RoutingNode:
    """The requests received by one node, with the sorted distinct ``keys`` of their n-grams."""

    def __init__(self, asks: pa.Table):
        self.askers = asks.select(["stop", "asker"])
        self.parts = [_decompress_matrix(part.as_py(), 3) for part in asks["counts"]]
        keys = np.concatenate([np.cumsum(part[0]) for part in self.parts])
        self.keys, self.grams = np.unique(keys, return_inverse=True)

    def counts(self) -> np.ndarray:
        counts = np.hstack([part[1:] for part in self.parts])
        return np.array(
            [np.bincount(self.grams, weights) for weights in counts], np.uint64
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        bounds = pairwise(counts_to_offsets([part.shape[1] for part in self.parts]))
        payloads = [
            _compress_matrix(totals[:, self.grams[start:end]]) for start, end in bounds
        ]
        return self.askers.append_column("totals", pa.array(payloads))


class _EncodedBlock:
    """An encoded batch of documents, with the n-grams that end at each token."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int):
        self.number = row["block"][0]
        self.doc_ids = row["doc_ids"][0].values
        self.targets = np.isin(
            np.arange(len(self.doc_ids)), row["target_rows"][0].values
        )
        self.lengths = row["lengths"][0].values.to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)[:-1]
        words = row["words"][0].values.to_numpy().view(np.uint64)
        tokens = _decompress_matrix(row["tokens"][0].as_py(), 1)[0].astype(np.int32)
        keys = [words]
        grams = [tokens]
        hashes = words[tokens]
        for _ in range(1, order):
            history = np.roll(hashes, 1)
            history[self.starts] = len(keys)
            hashes = mix64(mix64(history) + words[tokens])
            unique_hashes, indices = np.unique(hashes, return_inverse=True)
            grams.append((indices + sum(map(len, keys))).astype(np.int32))
            keys.append(unique_hashes)
        self.keys, ranks = np.unique(np.concatenate(keys), return_inverse=True)
        # For each order and token, the index of its n-gram in the sorted keys.
        self.grams = [ranks[indices].astype(np.int32) for indices in grams]

    def counts(self) -> np.ndarray:
        """Count each key's occurrences in the block's target documents and in the whole block."""
        in_target = np.repeat(self.targets, self.lengths)
        key_counts = np.zeros((2, len(self.keys)), np.int64)
        for grams in self.grams:
            key_counts[0] += np.bincount(grams[in_target], minlength=len(self.keys))
            key_counts[1] += np.bincount(grams, minlength=len(self.keys))
        return key_counts.view(np.uint64)

    def losses(
        self, totals: np.ndarray, corpus: _CorpusStats, smoothing: DirichletSmoothing
    ) -> pa.Table:
        """Compute per-document losses from the (target, background) ``totals`` of the keys."""
        in_doc_counts = [self._counts_in_document(grams) for grams in self.grams]
        target_size = corpus.tokens[0] - self.targets * self.lengths
        word_mass = np.repeat(
            target_size + smoothing.word_prior * corpus.vocabulary, self.lengths
        )
        columns = {
            "doc_id": self.doc_ids,
            "in_target": self.targets,
            "n_tokens": self.lengths,
        }
        models = {
            "target_loss": self.targets,
            "background_loss": np.ones_like(self.targets),
        }
        for model, (name, is_member) in enumerate(models.items()):
            scale = target_size / np.maximum(
                corpus.tokens[model] - is_member * self.lengths, 1
            )
            in_model = np.repeat(is_member, self.lengths)
            counts = [
                (totals[model][grams] - in_model * in_doc)
                * np.repeat(scale, self.lengths)
                for grams, in_doc in zip(self.grams, in_doc_counts)
            ]
            probability = (counts[0] + smoothing.word_prior) / word_mass
            for lower_order, higher_order in pairwise(counts):
                context = np.roll(lower_order, 1)
                context[self.starts] = (corpus.documents[model] - is_member) * scale
                probability = higher_order + smoothing.context_prior * probability
                probability /= context + smoothing.context_prior
            columns[name] = (
                np.add.reduceat(-np.log2(probability), self.starts) / self.lengths
            )
        return pa.table(columns)

    def _counts_in_document(self, grams: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within that token's document."""
        pairs = np.repeat(np.arange(len(self.lengths)) << 32, self.lengths) | grams
        _, indices, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        return counts.astype(np.uint32)[indices]


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 64-bit integers after grouping its bytes by significance."""
    planes = (
        np.ascontiguousarray(matrix, "<u8").view(np.uint8).reshape(len(matrix), -1, 8)
    )
    return zstandard.compress(planes.transpose(2, 0, 1).copy(), 1)


def _decompress_matrix(payload: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, rows, -1)
    return planes.transpose(1, 2, 0).copy().view("<u8").reshape(rows, -1)
