"""Window functions for skewed groups that may be too large for one task.

A plain window sends each group to a single task, and one URL or category can account for a third
of a table. ``OrderedGroups`` range-partitions such groups into slices, runs the window per slice,
and corrects the output with one summary row per slice. The result is exact for any boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import parallelism

MIN_SLICE_ROWS_SETTING = "spark.shelfline.minSliceRows"
MIN_SLICE_ROWS = 5_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16


class OrderedGroups:
    """A window partitioned by ``group_cols`` and sorted ascending by ``order_cols``, then ``ties``.

    Slice boundaries are sampled from ``rows``, which is read twice and should be cheap to read.
    The methods accept any DataFrame with these columns, such as a filtered ``rows``.
    ``ties`` lists tie-breaker columns too large to sample. Group columns must not be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: list[str],
        order_cols: list[str],
        ties: Sequence[str] = (),
    ):
        self._group = group_cols
        self._order = order_cols
        self._full_order = [*order_cols, *ties]
        self._cuts, self._most_cuts = _sample_range_boundaries(
            rows, group_cols, order_cols
        )
        self._slice = [*group_cols, "_slice"] if self._most_cuts else group_cols
        self._within = Window.partitionBy(*self._slice).orderBy(*self._full_order)
        self._across = Window.partitionBy(*group_cols).orderBy("_slice")

    def running_totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each value within its group, including the current row."""
        rows = self._sliced(rows)
        window = self._within.rowsBetween(Window.unboundedPreceding, 0)
        totals = rows.withColumns(
            {name: F.sum(v).over(window) for name, v in values.items()}
        )
        if not self._most_cuts:
            return totals
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        slice_sums = self._per_slice(
            rows, *(F.sum(v).alias(name) for name, v in values.items())
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in values)
        )
        return self._corrected(
            totals,
            slice_sums.select(*self._slice, offsets.alias("_carried")),
            {name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in values},
        )

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_totals(rows, **{output_col: F.lit(1)})

    def neighbours(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs of ``columns``, null if none."""
        rows = self._sliced(rows)
        value = F.struct(*columns)
        with_neighbours = rows.withColumns(
            {
                "previous": F.lag(value).over(self._within),
                "following": F.lead(value).over(self._within),
            }
        )
        if not self._most_cuts:
            return with_neighbours
        sort_key = F.struct(*self._full_order)
        slice_endpoints = self._per_slice(
            rows,
            F.min_by(value, sort_key).alias("_first"),
            F.max_by(value, sort_key).alias("_last"),
        )
        slice_neighbours = F.struct(
            F.lag("_last").over(self._across).alias("previous"),
            F.lead("_first").over(self._across).alias("following"),
        )
        return self._corrected(
            with_neighbours,
            slice_endpoints.select(*self._slice, slice_neighbours.alias("_carried")),
            {
                side: F.coalesce(side, f"_carried.{side}")
                for side in ("previous", "following")
            },
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, null for unsplit groups. It is kept so windows can share a shuffle."""
        if not self._most_cuts or "_slice" in rows.columns:
            return rows
        # Spark infers this filter only for the summaries, which would prevent shuffle reuse.
        rows = rows.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in self._group)
        )
        rows = rows.join(F.broadcast(self._cuts), self._group, "left")
        rows = rows.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
        # Binary search for the number of boundaries at or before the row.
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = F.col("_slice") + (1 << bit)
            reached = F.get("_cuts", candidate - 1) <= F.struct(*self._order)
            rows = rows.withColumn(
                "_slice", F.when(reached, candidate).otherwise(F.col("_slice"))
            )
        return rows.drop("_cuts")

    def _per_slice(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        return rows.filter("_slice IS NOT NULL").groupBy(*self._slice).agg(*aggregates)

    def _corrected(
        self, rows: DataFrame, corrections: DataFrame, columns: dict
    ) -> DataFrame:
        # Safe to broadcast: one row per slice, so a few per task regardless of data size.
        joined = rows.join(F.broadcast(corrections), self._slice, "left")
        return joined.withColumns(columns).drop("_carried")


def _sample_range_boundaries(
    rows: DataFrame, group_cols: list[str], order_cols: list[str]
):
    """Return the range boundaries of each large group and the maximum count for any group.

    The sample size depends only on the number of tasks. The boundaries are collected into a
    literal table, so they stay the same across task retries.
    """
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    row_count = rows.count()
    slice_rows = max(
        min_slice_rows, row_count // (SLICES_PER_TASK * parallelism(spark))
    )
    if row_count < 2 * slice_rows:
        return None, 0
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    split_points = F.filter("_sample", lambda _, i: (i % stride == 0) & (i > 0))
    boundaries = (
        rows.select(*group_cols, *order_cols)
        .sample(stride / slice_rows, seed=0)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("_sample"))
        .filter(F.size("_sample") >= 2 * stride)
        .select(*group_cols, F.array_distinct(split_points).alias("_cuts"))
        .toArrow()
    )
    max_boundaries = max(map(len, boundaries["_cuts"]), default=0)
    return (
        spark.createDataFrame(boundaries) if max_boundaries else None
    ), max_boundaries


def compute_running_aggregate(
    rows: DataFrame,
    position_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``value_col`` up to and including each 32-bit position in ``position_col``.

    This is a global running aggregate without a single-partition window: values are aggregated
    in blocks of 1, 2, 4, ... positions, and every prefix is a union of at most 32 blocks.
    """
    index = F.col(position_col).cast("bigint") + 2**31
    levels = rows.select(position_col, value_col, index.alias("_index")).withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(32)))
    )
    blocks = levels.groupBy("_level", F.expr("_index >> _level").alias("_block")).agg(
        agg_func(value_col).alias(value_col)
    )
    prefixes = levels.selectExpr(
        position_col, "_level", "((_index + 1) >> _level) - 1 AS _block"
    )
    return (
        prefixes.filter("(_block & 1) = 0")
        .join(blocks, ["_level", "_block"])
        .groupBy(position_col)
        .agg(agg_func(value_col).alias(value_col))
    )
