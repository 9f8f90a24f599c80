"""Parquet folders bucketed and sorted by a join key, so that joins on that key avoid a shuffle.

Spark only supports bucketing for tables registered in its catalog. Each read and write registers a
temporary external table, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, folder: str, column: str, num_buckets: int) -> None:
    """Write ``df`` bucketed by ``column``, with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, column)
        .write.bucketBy(num_buckets, column)
        .sortBy(column)
    )
    with _temp_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder)


def read_bucketed(
    spark: SparkSession, ddl: str, folder: str, column: str, num_buckets: int
) -> DataFrame:
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet CLUSTERED BY ({column})"
            f" SORTED BY ({column}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
