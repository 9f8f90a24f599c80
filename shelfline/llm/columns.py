"""Column helpers that let operators run on a DataFrame without disturbing its other columns."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of inside every Spark lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of ``numbers`` with ``combine`` in O(log n) passes.

    A fold that appends to its accumulator would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.array_size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<long>"), scan)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_without_lines(line_nos: Column) -> Column:
    """Return ``text`` without the zero-based ``line_nos``, or unchanged if ``line_nos`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_nos.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining)
    )


def document_key() -> Column:
    """Return a non-null key that identifies and orders documents despite duplicate or null ids."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand the ``fields`` struct into columns of ``df``, replacing any with the same name."""
    temp_name = _unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, fields)
    columns = {
        field: F.col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(columns).drop(temp_name)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``key == lookup["key"]`` and add the derived ``columns``.

    ``columns`` receives the matching lookup row as a struct, or null if there is no match.
    """
    key_col = _unique_column_name(df, "_key")
    match_col = _unique_column_name(df, "_found")
    packed = lookup.select(
        F.col("key").alias(key_col), F.struct("*").dropFields("key").alias(match_col)
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(columns(F.col(match_col))).drop(key_col, match_col)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
