"""Reports on crawl progress and catalog contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.prices import DEFAULT_EXCHANGE_RATE, DEFAULT_MARGIN
from shelfline.functions.times import DEFAULT_RUN_TIME
from shelfline.operators import assortment, constraints, progress, sketches, snapshots
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE, SNAPSHOT
from shelfline.sources.shelves import read_categories
from shelfline.sources.store import TableStore, read_tables


def category_progress(
    spark: SparkSession, input_dir: str, category_ids: list[int] | None = None
) -> DataFrame:
    """Return scrape progress per category with pages, optionally filtered to ``category_ids``."""
    store = TableStore(spark, input_dir, input_dir)
    read = (
        store.read if category_ids is None else read_categories(store, category_ids).get
    )
    return progress.category_progress(read(PAGE), read(PRODUCT))


def category_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all categories by priority, with their progress and whether they can be exported."""
    return progress.build_category_overview(
        *read_tables(spark, input_dir, CATEGORY, PAGE, PRODUCT)
    )


def category_status_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-category done and total counts as a single JSON document and return its text."""
    store = TableStore(spark, input_dir, output_dir)
    counts = progress.category_progress(store.read(PAGE), store.read(PRODUCT))
    status_dir = store.new_folder("status")
    progress.build_status_document(counts).write.json(status_dir)
    store.commit(status=status_dir)
    return spark.read.text(status_dir).toDF("status_json")


def progress_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily counts of discovered pages, first scrapes and backlog for each category."""
    return progress.compute_progress_history(
        *read_tables(spark, input_dir, PAGE, PRODUCT)
    )


def category_tree_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up crawl progress to every node of the shop's breadcrumb tree."""
    return progress.roll_up_category_tree(
        *read_tables(spark, input_dir, CATEGORY, PAGE, PRODUCT)
    )


def snapshot_freshness(
    spark: SparkSession, input_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the number of pages with a snapshot and the age of those snapshots, per category."""
    return snapshots.summarize_freshness(
        *read_tables(spark, input_dir, CATEGORY, PAGE, SNAPSHOT), run_time
    )


def catalog_inconsistencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find catalog rows with inconsistent flags or URLs that do not violate a constraint."""
    return constraints.find_inconsistencies(
        *read_tables(spark, input_dir, CATEGORY, PAGE, PRODUCT)
    )


def manufacturer_summary(
    spark: SparkSession,
    input_dir: str,
    exchange_rate: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Summarize product counts, stock and rouble prices by manufacturer."""
    product, size = read_tables(spark, input_dir, PRODUCT, SIZE)
    return assortment.summarize_manufacturers(product, size, exchange_rate, margin)


def size_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often each size label is offered and in stock, per category."""
    return assortment.summarize_size_availability(
        *read_tables(spark, input_dir, PAGE, PRODUCT, SIZE)
    )


def approx_price_quantiles(
    spark: SparkSession,
    input_dir: str,
    exchange_rate: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Estimate rouble price quantiles per category, as a guide to choosing a margin."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, input_dir, PAGE, PRODUCT), exchange_rate, margin
    )


def approx_crawl_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct URLs fetched."""
    return sketches.estimate_crawl_coverage(*read_tables(spark, input_dir, SNAPSHOT))


def approx_hot_urls(
    spark: SparkSession, input_dir: str, share: float = 0.015
) -> DataFrame:
    """Find URLs that account for approximately ``share`` or more of a day's fetches."""
    return sketches.find_hot_urls(*read_tables(spark, input_dir, SNAPSHOT), share)
