"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are tokenised into words: ASCII letters are lowercased, and non-alphanumeric ASCII characters
are delimiters. The automaton holds every sliding window of words from every benchmark item, so one
scan of a document finds all matches. Documents are neither shuffled nor split into n-grams.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.automaton import UNKNOWN, WindowAutomaton
from shelfline.llm.batches import (
    broadcast,
    nondeterministic_arrow_udf,
    numbered,
    counts_to_offsets,
    split_terms,
    build_translation_table,
    rebatch_by_bytes,
    find_true_runs,
)
from shelfline.llm.columns import text_or_empty, with_struct_fields, join_lookup
from shelfline.operators.joins import union_all
from shelfline.session import materialize

BATCH_BYTES = 4 << 20

_TERM_TRANSLATION_TABLE = build_translation_table(rb"[0-9A-Za-z\x80-\xFF]")

_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "first_word", "n_words")}
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_MATCHES_DDL = (
    "struct<n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<start bigint, end bigint, first_word bigint, n_words bigint>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate ``docs`` with matches of the ``fields`` (question, answer, ...) of ``benchmark``.

    Each field contributes every sequence of ``window`` words, or its full text if shorter. The
    added columns are ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``item_ids``, the distinct ``item_id`` values of those windows, sorted as strings; ``spans``,
    the runs of matched words, with ``text[start:end]`` in code points of the original text; and
    ``contaminated``, true if there is a match and at least ``min_percent`` of the words match.

    A null or empty text has no words, in either input. Duplicate items count once, and an item with
    a null id matches words but isn't listed. Each row is scanned independently and in full,
    regardless of its id.

    The automaton takes about five times the size of the benchmark text in each worker, so the size
    is checked before broadcasting. Each additional ``automaton_bytes`` of text costs one more scan,
    of which only the matches are stored. This sharding doesn't affect the result.
    """
    passages = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    passages = materialize(passages.filter("text <> ''").distinct())
    n_bytes = passages.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "item_id")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)

    def broadcast_scanner(shard: int) -> Broadcast:
        shard_passages = passages.filter(
            F.pmod(F.xxhash64("text", "item_id"), F.lit(n_shards)) == shard
        )
        return broadcast(
            docs.sparkSession, _PassageScanner(shard_passages.toArrow(), window)
        )

    prior_matches = F.lit(None).cast(f"array<{_MATCHES_DDL}>")
    if n_shards > 1:
        hits = union_all(
            _find_matches(docs, broadcast_scanner(shard), prior_matches)
            for shard in range(1, n_shards)
        )
        by_text = materialize(
            hits.groupBy("key").agg(F.collect_list("found").alias("found"))
        )
        docs = join_lookup(
            docs, _text_hash(), by_text, lambda row: {"spans": row["found"]}
        )
        prior_matches = F.col("spans")
    docs = with_struct_fields(docs, _scan_text(broadcast_scanner(0), prior_matches))
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    )


def _text_hash() -> Column:
    return F.sha2(text_or_empty(), 256)


def _find_matches(
    docs: DataFrame, scanner: Broadcast, prior_matches: Column
) -> DataFrame:
    """Return (key, found) for each distinct text in which ``scanner`` finds a match."""
    matched = docs.select(
        "text", _scan_text(scanner, prior_matches).alias("found")
    ).filter("found.n_hit > 0")
    hits = materialize(matched.select(_text_hash().alias("key"), "found").distinct())
    scanner.destroy()
    return hits


def _scan_text(scanner: Broadcast, prior_matches: Column) -> Column:
    def scan(texts: pa.Array, prior: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], BATCH_BYTES)
        prior_iter = iter(prior)
        results = (
            scanner.value.scan(batch["text"], islice(prior_iter, len(batch)))
            for batch in batches
        )
        return pa.array([row for rows in results for row in rows], _MATCHES_TYPE)

    return nondeterministic_arrow_udf(scan, _MATCHES_DDL)(
        text_or_empty().cast("binary"), prior_matches
    )


class _PassageScanner:
    """An automaton built from (item_id, text) ``passages``, with their vocabulary and ids."""

    def __init__(self, passages: pa.Table, window: int):
        tokens, lengths = split_terms(
            passages["text"].combine_chunks(), _TERM_TRANSLATION_TABLE
        )
        self.vocabulary, word_ids = numbered(tokens)
        self.automaton = WindowAutomaton(word_ids, lengths, window)
        self.item_ids = passages["item_id"].combine_chunks()

    def scan(
        self, texts: pa.Array, prior_matches: Iterator[pa.Scalar]
    ) -> Iterator[dict]:
        """Yield the matches in each of ``texts``, merged with any ``prior_matches``."""
        tokens, counts = split_terms(texts, _TERM_TRANSLATION_TABLE)
        word_ids = pc.index_in(tokens, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        matches = self.automaton.matches(
            np.insert(word_ids, counts_to_offsets(counts)[1:], UNKNOWN)
        )
        offsets = counts_to_offsets(counts + 1)
        bounds = pairwise(np.searchsorted(matches[:, 0], offsets).tolist())
        for row, ((start, stop), prior) in enumerate(zip(bounds, prior_matches)):
            result = {"n_words": counts[row], "n_hit": 0, "item_ids": [], "spans": []}
            if start < stop or prior.is_valid:
                row_matches = matches[start:stop] - [offsets[row], offsets[row], 0]
                result |= self._described(
                    texts[row].as_py(), counts[row], row_matches, prior.as_py() or []
                )
            yield result

    def _described(
        self, text: bytes, n_words: int, matches: np.ndarray, prior_matches: list
    ) -> dict:
        hit_mask = np.zeros(n_words, bool)
        for start, stop, _ in matches.tolist():
            hit_mask[start:stop] = True
        item_ids = set(
            self.item_ids.take(self.automaton.passages_with(matches[:, 2])).to_pylist()
        )
        for prior in prior_matches:
            item_ids.update(prior["item_ids"])
            for span in prior["spans"]:
                hit_mask[span["first_word"] :][: span["n_words"]] = True
        spans = _original_spans(text.translate(_TERM_TRANSLATION_TABLE), hit_mask)
        return {
            "n_hit": int(hit_mask.sum()),
            "item_ids": sorted(item_ids - {None}),
            "spans": spans,
        }


def _original_spans(normalized: bytes, hit_mask: np.ndarray) -> list[dict]:
    """Return the spans of matched words. Normalisation preserves the original byte offsets."""
    data = np.frombuffer(normalized, np.uint8)
    code_points = counts_to_offsets(data & 0xC0 != 0x80)
    word_bounds = code_points[find_true_runs(data != 0x20)]
    return [
        dict(
            zip(
                _SPAN_TYPE.names,
                (word_bounds[start, 0], word_bounds[stop - 1, 1], start, stop - start),
            )
        )
        for start, stop in find_true_runs(hit_mask)
    ]
