"""Read and write feeds as CSV files.

Each feed is one folder regardless of size, such as ``feed=category_7``. It holds CSV part files,
to be concatenated in name order. ``manifest.parquet``, next to the feed folders, lists each feed's
counts and parts so that consumers can detect a truncated feed.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.feed import (
    CELLS,
    HEADER_RECORDS,
    RECORDS_PER_PART,
    compute_feed_checksums,
    build_feed_records,
    build_csv_records,
    compute_feed_totals,
    split_into_parts,
    record_checksum,
)
from shelfline.operators.ordering import OrderedGroups
from shelfline.session import materialize, parallelism, apply_default_settings
from shelfline.sources.files import SharedPath
from shelfline.sources.mounted import write_lines

MANIFEST = "manifest.parquet"
# Spark pads the task number in file names to five digits; more tasks would break the name order.
MAX_WRITERS = 99_999

CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def feed_name(feed_key: list[str]) -> Column:
    """Build a feed name from its key columns, such as ``request_12_category_7``."""
    pattern = "_".join(f"{column.removesuffix('_id')}_%d" for column in feed_key)
    return F.format_string(pattern, *feed_key)


def write_feeds(
    blocks_df: DataFrame,
    feed_key: list[str],
    folder: str,
    part_records: int = RECORDS_PER_PART,
    sealed: bool = False,
) -> DataFrame:
    """Write feeds in files of at most ``part_records`` records, then write and return the manifest.

    The manifest holds each feed's key, ``products``, ``records``, ``price_errors``, ``feed_bytes``,
    ``location`` relative to ``folder`` and ``parts``, the ordered (name, bytes) of its files.
    ``sealed`` adds a ``checksum`` per feed and a ``sha256`` per part. On a mounted disk these are
    computed during the write; elsewhere every record is recomputed and every file is read back.
    """
    parts = split_into_parts(blocks_df, part_records)
    if mounted_path := SharedPath(blocks_df.sparkSession, folder).mounted():
        files = _write_mounted(parts, feed_key, mounted_path, sealed)
    else:
        files = _write_remote(parts, feed_key, folder, part_records, sealed)
        if sealed:
            with_location_df = blocks_df.withColumn(
                "location", _feed_partition_path(feed_key)
            )
            files = files.join(
                compute_feed_checksums(with_location_df, "location"),
                "location",
                "right",
            )

    manifest_df = compute_feed_totals(blocks_df, *feed_key).withColumn(
        "location", _feed_partition_path(feed_key)
    )
    manifest_df = manifest_df.join(files, "location", "left")
    if sealed:
        # Checksummed feeds are looked up by key.
        manifest_df = manifest_df.dropna(subset=feed_key)
        manifest_df = manifest_df.select(
            *feed_key, *manifest_df.drop(*feed_key).columns
        )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return blocks_df.sparkSession.read.schema(manifest_df.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def _feed_partition_path(feed_key: list[str]) -> Column:
    return F.concat(F.lit("feed="), feed_name(feed_key))


def _write_mounted(
    parts: DataFrame, feed_key: list[str], folder: str, sealed: bool
) -> DataFrame:
    """Write ``parts`` to a disk mounted on all executors. Return the same columns as ``list_parts``.

    ``sealed`` also adds the ``checksum``. Files are named by part number, so any task can write
    them, which avoids the sampling pass of range partitioning.
    """
    repartitioned_df = parts.repartition(
        parallelism(parts.sparkSession), *feed_key, "part"
    )
    part_number = F.lpad(F.col("part").cast("string"), 19, "0")
    path = F.concat(
        _feed_partition_path(feed_key), F.lit("/part-"), part_number, F.lit(".csv")
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        *feed_key, "first_record"
    ).withColumn("path", path)
    lines_df = build_csv_records(sorted_df, "path").withColumn(
        "line", F.col("csv_record")
    )
    sum_columns = {"checksum": record_checksum()} if sealed else {}
    return _aggregate_by_feed(
        write_lines(lines_df, folder, **sum_columns), sealed, *sum_columns
    )


def _write_remote(
    parts: DataFrame, feed_key: list[str], folder: str, part_records: int, sealed: bool
) -> DataFrame:
    """Write ``parts`` to any file system Spark supports. Return the same columns as ``list_parts``.

    Files are named by task number, so the parts are range-partitioned to preserve their order.
    """
    num_partitions = min(parallelism(parts.sparkSession), MAX_WRITERS)
    repartitioned_df = parts.repartitionByRange(num_partitions, *feed_key, "part")
    with_feed_df = repartitioned_df.withColumn("feed", feed_name(feed_key))
    records_df = build_feed_records(with_feed_df, "feed").sortWithinPartitions(
        "feed", "record_no"
    )
    writer = records_df.drop("record_no", "kind", "product_id").write.partitionBy(
        "feed"
    )
    writer = writer.options(maxRecordsPerFile=part_records)
    writer.options(quoteAll=True, **CSV_OPTIONS, **NO_TRIM_OPTIONS).csv(folder)
    return list_parts(parts.sparkSession, folder, sealed)


def list_parts(spark: SparkSession, folder: str, sealed: bool) -> DataFrame:
    """Return the ``location``, ``feed_bytes`` and ``parts`` of each feed currently in ``folder``."""
    files = _feed_reader(spark).format("binaryFile").load(folder)
    return _aggregate_by_feed(
        files.withColumn("sha256", F.sha2("content", 256)), sealed
    )


def _aggregate_by_feed(files: DataFrame, sealed: bool, *sum_columns: str) -> DataFrame:
    file_name, location = (
        F.element_at(F.split("path", "/"), index) for index in (-1, -2)
    )
    part = F.struct(file_name.alias("name"), F.col("length").alias("bytes"))
    if sealed:
        part = part.withField("sha256", F.col("sha256"))
    grouped_by_feed = files.groupBy(location.alias("location"))
    return grouped_by_feed.agg(
        F.sum("length").alias("feed_bytes"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        *(F.sum(column).alias(column) for column in sum_columns),
    )


def find_manifest_mismatches(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Return the rows of a checksummed manifest with a missing, extra or modified part in ``folder``."""
    actual_df = list_parts(manifest_df.sparkSession, folder, sealed=True)
    return manifest_df.join(actual_df, ["location", "parts"], "left_anti")


def _feed_reader(spark: SparkSession) -> DataFrameReader:
    # Spark would otherwise start a task for each feed just to list its folder.
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    reader = apply_default_settings(spark, {config_key: str(parallelism(spark))}).read
    return reader.options(recursiveFileLookup=True, pathGlobFilter="*.csv")


def _extract_id_from_path(path: str, key: str) -> Column:
    path_suffix = F.substring_index(path, "/", -2)
    raw_id = F.regexp_extract(path_suffix, rf"{key.removesuffix('_id')}_(-?\d+)", 1)
    return raw_id.try_cast("bigint").alias(key)


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the category feeds under ``folder`` as an importer would, one row per product block.

    Variants are linked to their parent only by position, so blocks are identified by a running count
    of blank records. Raises ``ValueError`` if a feed has an invalid header or a record without 39
    cells, ends inside a block, or has a record count that differs from the folder's manifest.
    """
    schema = ", ".join(f"{cell} string" for cell in (*CELLS, "_corrupt_record"))
    reader = (
        _feed_reader(spark)
        .schema(schema)
        .options(multiLine=True, **CSV_OPTIONS, **NO_TRIM_OPTIONS)
    )
    is_header = " AND ".join(
        f"{cell} <=> '{header}'" for cell, header in HEADER_RECORDS[0].items()
    )
    output_columns = ("name", "slug", "price", "stock", "description")
    # Multiline CSV is not splittable, so a single task reads each file and numbers its rows in order.
    records_df = materialize(
        reader.csv(folder)
        .selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS place",
            "_corrupt_record IS NOT NULL AS is_malformed",
            f"{is_header} AS is_header",
            f"concat_ws('', {', '.join(CELLS)}) = '' AS is_blank",
            *(f"coalesce({cell}, '') AS {cell}" for cell in output_columns),
        )
        .select("*", _extract_id_from_path("file", "category_id"))
    )
    structure_df = records_df.drop("name", "slug", "price", "description")
    structure_df = OrderedGroups(
        structure_df, ["category_id"], ["file", "place"]
    ).running_totals(
        structure_df, record_no=F.lit(1), closed=F.col("is_blank").cast("int")
    )
    structure_df = materialize(structure_df.drop("file"))
    if corrupt_feeds := _find_corrupt_feeds(structure_df, folder).take(5):
        raise ValueError(f"damaged feeds, among them: {corrupt_feeds}")
    blocks_df = (
        structure_df.filter(f"record_no > {len(HEADER_RECORDS)} AND NOT is_blank")
        .groupBy("category_id", (F.col("closed") + 1).alias("product_no"))
        .agg(
            F.min_by("place", "record_no").alias("place"),
            (F.count("*") - 1).alias("variants"),
            F.count_if(F.col("stock") == "1").alias("stock_ones"),
        )
    )
    return blocks_df.join(
        records_df.select("place", *output_columns), "place"
    ).selectExpr(
        "category_id",
        "product_no",
        *output_columns,
        "variants",
        "stock_ones - int(stock = '1') AS available_variants",
    )


def _find_corrupt_feeds(structure_df: DataFrame, folder: str) -> DataFrame:
    spark = structure_df.sparkSession
    feed_stats_df = structure_df.groupBy("category_id").agg(
        F.count("*").alias("records"),
        F.expr(
            "min(if(is_malformed OR record_no = 1 AND NOT is_header, record_no, NULL)) AS bad"
        ),
        F.max_by("is_blank", "record_no").alias("is_closed"),
    )
    is_complete = f"records = {len(HEADER_RECORDS)} OR records > {len(HEADER_RECORDS)} AND is_closed"
    is_valid = F.expr(f"category_id IS NOT NULL AND bad IS NULL AND ({is_complete})")
    if SharedPath(spark, f"{folder}/{MANIFEST}").exists():
        manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
        expected_counts_df = manifest_df.selectExpr("category_id", "records AS due")
        feed_stats_df = feed_stats_df.join(expected_counts_df, "category_id", "full")
        is_valid &= F.expr("records <=> due")
    return feed_stats_df.filter(~is_valid)
