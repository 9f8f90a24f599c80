"""Measure how term distributions differ between the sources of a corpus.

Each source, and each language as a whole, assigns every common term of the language a smoothed
relative frequency, its *share*. A source's *floor* is the share of a term it never uses, so two
sources that both lack a term differ on it by the gap between their floors. Their L1 distance is
therefore that gap times the vocabulary size, plus a correction for each posting. This avoids
expanding any source to a dense vector over the full vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty
from shelfline.llm.batches import numbered
from shelfline.llm.inversion import compute_term_frequencies
from shelfline.llm.routing import MAX_FAN_OUT
from shelfline.operators.joins import join_summary
from shelfline.session import materialize

SCALE = 1_000_000_000

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at a time. They don't affect the result."""

    block_bytes: int = 8 << 20
    max_fan_out: int = MAX_FAN_OUT
    lane_terms: int = 4096
    band_sources: int = 128


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    prior: int = 5,
    top_terms: int = 50,
    workload: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) rows per language and source in ``docs``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows. In
    a source or language with N occurrences of those terms, a term that occurs ``count`` times has
    the share 1 + floor(10^9 * (count + ``prior``) / (N + ``prior`` * V)), in exact arithmetic.

    Part ``pair`` lists every other source of the language with the L1 distance between their
    shares, at most about 2 * 10^9. Part ``term`` lists the source's ``top_terms`` terms whose share
    most exceeds the language's. Rows are ranked by descending value, then by item in byte order.

    A null text, lang or source is treated as the empty string. A source without terms has the floor
    share for every term, and all distances are 0 in a language without terms. Every row counts,
    including duplicates, and texts are never truncated. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = docs.select(*map(_to_valid_string, (*_GROUP_COLUMNS, "text")))
    terms = compute_term_frequencies(
        texts, min_documents, workload.block_bytes, workload.max_fan_out
    )
    total = F.aggregate("postings.count", F.lit(0).cast("long"), lambda acc, x: acc + x)
    terms = materialize(terms.withColumn("lang_count", total))
    groups = materialize(_compute_group_stats(texts, terms))

    def compute_share(count: Column, total_col: str) -> Column:
        denominator = F.greatest(
            F.col(total_col) + prior * F.col("vocabulary"), F.lit(1)
        )
        return 1 + F.call_function(
            "div", (count + prior).cast("decimal(20, 0)") * SCALE, denominator
        )

    postings = terms.select("lang", "term", "lang_count", F.inline("postings")).join(
        groups, _GROUP_COLUMNS
    )
    postings = postings.withColumn("share", compute_share(F.col("count"), "uses"))
    floors = groups.withColumn("share", compute_share(F.lit(0), "uses"))
    excess = F.col("share") - compute_share(F.col("lang_count"), "lang_uses")
    term_scores = postings.select(
        *_GROUP_COLUMNS, F.col("term").alias("item"), excess.alias("value")
    )
    top_ranked = _rank_items(term_scores.filter("value > 0"), "term").filter(
        F.col("rank") <= top_terms
    )
    return _rank_items(_distances(postings, floors, workload), "pair").union(top_ranked)


def _to_valid_string(name: str) -> Column:
    return F.make_valid_utf8(or_empty(F.col(name).cast("string"))).alias(name)


def _compute_group_stats(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count vocabulary term occurrences (``uses``) per (lang, source) and add language totals."""
    zero_counts = texts.select(*_GROUP_COLUMNS, F.lit(0).alias("count"))
    counts = terms.select("lang", F.inline("postings")).union(zero_counts)
    groups = counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("uses"))
    lang_totals = groups.groupBy("lang").agg(
        F.count("*").alias("sources"), F.sum("uses").alias("lang_uses")
    )
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    lang_stats = lang_totals.join(vocab_sizes, "lang", "left").fillna({"vocabulary": 0})
    return join_summary(groups, lang_stats, ["lang"])


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _distances(
    postings: DataFrame, floors: DataFrame, workload: TaskLimits
) -> DataFrame:
    """Return the distance between each pair of a language's sources as (lang, source, item, value).

    Terms are hash-partitioned into lanes and sources into bands. A task processes one lane of two
    bands at a time, so no task has to hold all of a large language or source.
    """
    n_lanes = F.greatest(F.ceil(F.col("vocabulary") / workload.lane_terms), F.lit(1))
    n_bands = F.ceil(F.col("sources") / workload.band_sources)
    with_lanes = postings.withColumn(
        "lane", F.pmod(F.xxhash64("term"), n_lanes)
    ).unionByName(
        floors.withColumn("lane", F.explode(F.sequence(F.lit(0), n_lanes - 1))),
        allowMissingColumns=True,
    )
    replicated = with_lanes.withColumn(
        "band", F.pmod(F.xxhash64("source"), n_bands)
    ).withColumn("other", F.explode(F.sequence(F.lit(0), n_bands - 1)))
    band_pair = F.least("band", "other").alias("low"), F.greatest(
        "band", "other"
    ).alias("high")
    return (
        replicated.select(
            *_GROUP_COLUMNS, "lane", *band_pair, "band", "term", "share", "vocabulary"
        )
        .groupBy("lang", "lane", "low", "high")
        .applyInArrow(
            _tile_distances, "lang string, source string, item string, value bigint"
        )
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one lane's distance corrections. Lane 0 also adds floor gap * vocabulary size.

    A row with a null term holds the floor share of its source.
    """
    sources, source_ids = numbered(tile["source"].combine_chunks())
    terms, term_ids = numbered(tile["term"].drop_null().combine_chunks())
    is_floor = tile["term"].is_null().to_numpy()
    shares = tile["share"].to_numpy()
    floors, bands = np.zeros((2, len(sources)), np.int64)
    floors[source_ids[is_floor]], bands[source_ids] = (
        shares[is_floor],
        tile["band"].to_numpy(),
    )
    share_matrix = np.zeros((len(terms), len(sources)), np.int64)
    share_matrix[term_ids, source_ids[~is_floor]] = shares[~is_floor]

    floor_gaps = np.abs(floors[:, None] - floors)
    partial_sums = np.zeros_like(floor_gaps)
    for source in range(len(sources)):
        term_shares = share_matrix[share_matrix[:, source] > 0]
        corrections = (
            np.abs(term_shares[:, [source]] - np.maximum(term_shares, floors))
            - floor_gaps[source]
        )
        # A term used by both sources is counted from each side, so it gets half the weight.
        partial_sums[source] = (corrections * np.where(term_shares > 0, 1, 2)).sum(
            axis=0
        )
    distances = (partial_sums + partial_sums.T) // 2
    if tile["lane"][0].as_py() == 0:
        distances += tile["vocabulary"][0].as_py() * floor_gaps

    sides = np.arange(len(sources)) if tile["low"][0] == tile["high"][0] else bands
    left, right = np.nonzero(sides[:, None] != sides)
    return pa.table(
        {
            "lang": pa.repeat(tile["lang"][0], len(left)),
            "source": sources.take(left),
            "item": sources.take(right),
            "value": distances[left, right],
        }
    )
