"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion: Moffat, 1990). The model
is static, so a text's code length is a sum of per-byte costs. The language with the shortest code
is the prediction.

An n-gram is a context plus its next byte, packed into an integer as a sentinel 1 bit followed by
the bytes. Shifting out the last byte gives the context, and 1 represents the empty context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    broadcast,
    nondeterministic_arrow_udf,
    flatten_to_bytes,
)
from shelfline.llm.columns import text_or_empty, with_struct_fields
from shelfline.session import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# Chunk size: the number of bytes a task processes at a time, regardless of text length.
STRETCH_BYTES = 1 << 21


class ContextTree:
    """N-gram counts for one language, stored as sorted arrays of n-grams and their contexts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.grams = ngrams
        self.counts = counts
        self.contexts, context_starts, self.symbols = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, context_starts)
        # Counts of each context's bytes in the next shorter context, excluded after an escape.
        suffix_counts = np.zeros_like(counts)
        for length in range(1, order + 1):
            rows = ngrams >> 8 * (length + 1) == 1
            suffix_counts[rows] = counts[
                np.searchsorted(ngrams, _ngram_suffixes(ngrams[rows], length))
            ]
        self.ruled_out = np.add.reduceat(suffix_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits, excluded_counts, excluded_symbols = np.zeros((3, len(ngrams)))
        pending = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams >> 8 * length > 0))
            suffixes = _ngram_suffixes(ngrams[rows], length)
            nodes, context_found = _search_sorted(self.contexts, suffixes >> 8)
            rows = rows[context_found]
            nodes = nodes[context_found]
            leaves, ngram_found = _search_sorted(self.grams, suffixes[context_found])
            escapes = self.symbols[nodes]
            total = self.totals[nodes] - excluded_counts[rows] + escapes
            bits[rows] += np.log2(
                total / np.where(ngram_found, self.counts[leaves], escapes)
            )
            pending[rows[ngram_found]] = False
            excluded_counts[rows], excluded_symbols[rows] = (
                self.ruled_out[nodes],
                escapes,
            )
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_longest_ngrams(texts, self.order):
            rows = np.flatnonzero(np.diff(offsets))
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(distinct)[indices]
                bits[rows, column] += np.add.reduceat(costs, offsets[rows])
        return bits


def fit_languages(
    labelled: DataFrame, order: int = 3, sample_bytes: int = 32 << 20
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on columns ``text`` and ``lang``.

    Training uses about ``sample_bytes`` of whole texts, sampled by hash with an equal budget per
    language. This bounds the data collected and broadcast: each sampled byte adds at most
    ``order + 1`` n-grams, and in practice few add any. Duplicate texts count once. Rows with a
    null ``lang`` or a null or empty ``text`` are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, _ in _iter_longest_ngrams(texts, order):
                    ngram, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngram, "n": n}
                    )

    longest_ngrams = _sample(labelled, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    ngram = F.col("gram")
    sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array_compact(
        F.array(*(F.when(ngram >= bit, ngram % bit + bit) for bit in sentinel_bits))
    )
    all_ngrams = longest_ngrams.select("lang", F.explode(suffixes).alias("gram"), "n")
    counts = (
        all_ngrams.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Add language predictions to ``docs``, based only on each row's full ``text``.

    ``lang_pred`` is the language with the shortest code, with ties broken by name. ``score`` is its
    probability among the model's languages, and ``bits_per_byte`` its normalized code length.
    ``accepted`` requires at least ``min_score`` and at most ``max_bits_per_byte``, which rejects
    text in an unknown script. If a text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0, null ``bits_per_byte`` and ``accepted`` false. Duplicate rows
    get the same prediction.
    """
    result_type = "struct<lang_pred string, score double, bits_per_byte double>"
    unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(result_type)
    prediction = unknown
    if model.trees:
        best_match = _predict_language(docs, model, result_type)
        prediction = F.when(text_or_empty().rlike(r"\p{L}"), best_match).otherwise(
            unknown
        )
    is_accepted = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return with_struct_fields(docs, prediction).withColumn(
        "accepted", F.coalesce(is_accepted, F.lit(False))
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, result_type: str
) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = broadcast_model.value.code_lengths(texts)
        min_bits = bits.min(axis=1)
        columns = {
            "lang_pred": pa.array(list(broadcast_model.value.trees)).take(
                bits.argmin(axis=1)
            ),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": min_bits
            / np.maximum(pc.binary_length(texts).to_numpy(), 1),
        }
        return pa.record_batch(columns).to_struct_array()

    return nondeterministic_arrow_udf(predict_batch, result_type)(
        text_or_empty().cast("binary")
    )


def _sample(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    rows = labelled.select(
        F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    rows = rows.filter("lang IS NOT NULL AND length(text) > 0")
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    lang_stats = materialize(
        rows.groupBy("lang").agg(
            F.sum(F.length("text")).alias("size"), F.min(hash_fraction).alias("lowest")
        )
    )
    bytes_per_lang = sample_bytes / max(lang_stats.count(), 1)
    # Always include the text with the lowest hash, so every language has at least one sample.
    sampled = rows.join(lang_stats, "lang").filter(
        hash_fraction <= F.greatest(bytes_per_lang / F.col("size"), "lowest")
    )
    return sampled.select("lang", "text").distinct()


def _iter_longest_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, text offsets) per chunk, with up to ``order`` bytes of context per byte."""
    data, offsets = flatten_to_bytes(texts)
    for start in range(0, len(data), STRETCH_BYTES):
        size = min(STRETCH_BYTES, len(data) - start)
        padded = np.pad(data[max(start - 7, 0) : start + size], (max(7 - start, 0), 0))
        ngrams = _ngram_suffixes(
            np.ndarray(size, ">i8", padded, strides=(1,)), order + 1
        )
        for context_length in range(order):
            positions = (
                offsets[:-1][np.diff(offsets) > context_length] + context_length - start
            )
            positions = positions[(positions >= 0) & (positions < size)]
            ngrams[positions] = _ngram_suffixes(ngrams[positions], context_length + 1)
        yield ngrams, np.clip(offsets - start, 0, size)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
