"""Read-optimized storage layouts for the catalog. Any job can use the output directory as input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import progress
from shelfline.operators.joins import union_all
from shelfline.schemas import CATALOG, PAGE, PRODUCT, SIZE, Table
from shelfline.session import parallelism, run_concurrently
from shelfline.sources import shelves
from shelfline.sources.backup import serialize_row
from shelfline.sources.buckets import write_bucketed
from shelfline.sources.store import TableStore, read_tables

# Co-locate pages with their products, and all sizes of a product, in the same bucket.
BUCKET_COLUMNS = {PAGE: "id", PRODUCT: "page_id", SIZE: "product_id"}


def store_catalog_by_category(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rows_per_partition: int = shelves.MAX_SHELF_ROWS,
    full_refresh: bool = False,
) -> DataFrame:
    """Partition the catalog by category and return each row's category ID, checksum and file path.

    ``export_feed`` and ``category_progress`` can then prune partitions by ``category_ids``. Reruns
    rewrite only changed partitions, unless ``full_refresh`` is set to reassign all categories.
    Small categories share a partition of about ``rows_per_partition`` rows.
    """
    store = TableStore(spark, input_dir, output_dir)
    shelves.partition_catalog(store, rows_per_partition, full_refresh)
    store.commit()
    return union_all(
        shelves.scan_partitions(store, table).select(
            F.lit(table.name).alias("table_name"),
            "id",
            F.col("owner").alias("category_id"),
            F.crc32(serialize_row(table)).alias("checksum"),
            F.input_file_name().alias("location"),
        )
        for table in CATALOG
    )


def find_url(spark: SparkSession, input_dir: str, url: str) -> DataFrame:
    """Look up categories, pages and products by URL.

    Reads only a few files if the catalog is partitioned by category.
    """
    tables = [table for table in CATALOG if "url" in table.columns]
    return union_all(
        df.filter(F.col("url") == url).selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"bigint({table.parent_column or 'NULL'}) AS parent_id",
            "is_done",
        )
        for table, df in zip(tables, read_tables(spark, input_dir, *tables))
    )


def bucket_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Bucket pages, products and sizes by join key and return category progress from the result.

    Reports and feeds over all categories can then join pages to products and group sizes without a
    shuffle, until the next change is merged. The bucket count defaults to the number of shuffle
    partitions. Each bucket is a single file, so use enough buckets to keep file sizes manageable.
    """
    store = TableStore(spark, input_dir, output_dir)
    num_buckets = buckets or parallelism(spark)

    def write_table(table: Table, bucket_column: str) -> None:
        table_dir = store.new_folder(table.name)
        write_bucketed(store.read(table), table_dir, bucket_column, num_buckets)
        store.adopt(table, [table_dir], buckets=[bucket_column, num_buckets])

    run_concurrently(
        spark, *(partial(write_table, *spec) for spec in BUCKET_COLUMNS.items())
    )
    store.commit()
    return progress.category_progress(store.read(PAGE), store.read(PRODUCT))
