"""Crawl queue jobs: pending tasks, URLs to fetch and extraction errors."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import frontier
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SNAPSHOT
from shelfline.session import materialize
from shelfline.site import SHOP, Site
from shelfline.sources import web
from shelfline.sources.store import TableStore, read_table, read_tables

WORK_TABLES = (CATEGORY, PAGE, PRODUCT, SNAPSHOT)


def listing_page_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the listing pages of pending categories, ranked by priority."""
    return frontier.build_listing_queue(read_table(spark, input_dir, CATEGORY))


def product_task_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the product pages that still need scraping."""
    return frontier.get_product_tasks(*read_tables(spark, input_dir, PAGE, PRODUCT))


def sample_pending_pages(
    spark: SparkSession, input_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Randomly sample pending pages so that a repeatedly failing page cannot block the queue."""
    return frontier.sample_pending_pages(read_table(spark, input_dir, PAGE), size, seed)


def fetch_frontier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the URLs required by pending tasks that are missing from the document log."""
    store = TableStore(spark, input_dir, output_dir)
    store.publish(
        {"frontier": frontier.find_missing_documents(*map(store.read, WORK_TABLES))}
    )
    return store.read("frontier")


def fetch_pending_urls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    connections: int = 10,
    browser_grid: str | None = None,
    visit: web.Fetcher = web.http_visit,
) -> DataFrame:
    """Fetch the frontier URLs, append to the output document log, and return the fetch results.

    Product pages are rendered in a browser if ``browser_grid`` is set to a Selenium Grid URL.
    """
    store = TableStore(spark, input_dir, output_dir)
    product_fetcher = (
        web.make_browser_fetcher(browser_grid, site) if browser_grid else visit
    )
    missing = frontier.find_missing_documents(*map(store.read, WORK_TABLES))
    fetched = materialize(
        web.fetch_documents(missing, site, visit, product_fetcher, connections)
    )
    store.log_documents(fetched)
    return fetched.selectExpr(
        "url", "state", "octet_length(html) AS html_bytes", "error"
    )


def extraction_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
) -> DataFrame:
    """Write the pending tasks whose stored document is unusable, with the stage and cause."""
    store = TableStore(spark, input_dir, output_dir)
    errors = frontier.find_unusable_documents(*map(store.read, WORK_TABLES), site)
    store.publish({"extraction_error": errors})
    return store.read("extraction_error")
