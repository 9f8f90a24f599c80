"""Skew-resistant joins and updates by id."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import parallelism

TILE_ROWS = 128
FILTER_WORDS = 1 << 21


def join_summary(
    rows: DataFrame, summary: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was aggregated by ``on``.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle,
    but a summary normally keeps the partitioning of its aggregation. Wrapping its join key in a
    no-op expression forces that shuffle.
    """
    return rows.join(summary.withColumn(on[0], F.greatest(on[0], on[0])), on, how)


def semi_join(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """Return the ``rows`` whose join key occurs in ``others``. Either side may be skewed."""
    return join_summary(rows, others.select(*on).distinct(), on, "left_semi")


def roughly_among(
    rows: DataFrame, others: DataFrame, column: Column | str
) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, by a Bloom filter of ``column`` in ``others``.

    Use it to drop wide rows at the scan, ahead of an exact join. Matching rows are always kept.
    Each key sets three bits of one word, so at most ``FILTER_WORDS`` words are broadcast. The
    false positive rate is about 6% at 20 million keys and grows with the key count.
    """
    return apply_bloom_filter(rows, build_bloom_filter(others, column), column)


def build_bloom_filter(rows: DataFrame, column: Column | str) -> DataFrame:
    """Build the Bloom filter used by ``roughly_among``, so that callers can reuse it."""
    word_index, mask = _bloom_filter_bits(column)
    return rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, column: Column | str
) -> DataFrame:
    word_index, mask = _bloom_filter_bits(column)
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_filter_bits(column: Column | str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(column)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    offsets = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (46, 52, 58)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides.

    Each key's rows are hashed into salt buckets (tiles), and each pair of tiles gets its own join
    key, so no task processes a whole key. The inputs are read more than once.
    """
    tile_counts = _count_tiles(left, on, "_height").join(
        _count_tiles(right, on, "_width"), on
    )
    salted_key = [*on, "_row", "_column"]

    def add_salt(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ):
        salted = join_summary(df, tile_counts, on).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), count_col).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(other_count_col) - 1)).alias(
                other_salt_col
            ),
        )
        return salted.repartition(parallelism(df.sparkSession), *salted_key)

    return (
        add_salt(left, "_row", "_height", "_column", "_width")
        .join(
            add_salt(right, "_column", "_width", "_row", "_height").hint("merge"),
            salted_key,
        )
        .drop("_row", "_column")
    )


def _count_tiles(rows: DataFrame, on: list[str], output_col: str) -> DataFrame:
    return rows.groupBy(*on).agg(F.ceil(F.count("*") / TILE_ROWS).alias(output_col))


def upsert_by_id(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by id.

    Only ids are joined, so a small update doesn't shuffle the table as an outer join would.
    """
    unchanged = target.join(updates.select("id"), "id", "left_anti")
    return unchanged.unionByName(updates.selectExpr(*target.columns))


def get_flag_updates(
    target: DataFrame, flag_col: str, value: bool, ids: DataFrame
) -> DataFrame:
    """Set ``flag_col`` to ``value`` for the given ``ids`` and return only the rows that change."""
    to_update = semi_join(
        target.filter(F.col(flag_col) != value), ids.toDF("id"), ["id"]
    )
    return to_update.withColumn(flag_col, F.lit(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
