"""Crawl jobs: register categories, profile them, discover their pages and scrape the products.

Each stage is a separate job, and ``crawl_cycle`` runs them all. Rows that a stage cannot process
stay pending and are logged in the ``crawl_error`` table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.navigation import is_template_candidate
from shelfline.functions.prices import DEFAULT_EXCHANGE_RATE, DEFAULT_MARGIN
from shelfline.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from shelfline.operators import categories, extract, feed, products
from shelfline.operators.export_requests import MALE
from shelfline.operators.snapshots import get_current_documents
from shelfline.plans.feeds import build_category_blocks
from shelfline.plans.stages import CRAWL_ERROR, Crawl
from shelfline.schemas import CATALOG, CATEGORY, PAGE, PRODUCT, SIZE, SNAPSHOT
from shelfline.session import materialize
from shelfline.site import SHOP, Site
from shelfline.sources.feed_files import write_feeds
from shelfline.sources.store import TableStore


def register_categories(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the submitted URLs as new categories and return the category table."""
    store = TableStore(spark, input_dir, output_dir)
    Crawl(store).run("register")
    return store.read(CATEGORY)


def profile_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
) -> DataFrame:
    """Update each pending category's title, page count and URL template from its document."""
    store = TableStore(spark, input_dir, output_dir)
    Crawl(store, run_time, site).run("profile")
    return store.read(CATEGORY)


def settle_category_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
) -> DataFrame:
    """Profile the pending categories until their URLs converge and return each one's outcome.

    Profiling replaces a category's URL with its template, whose document may point to another one.
    """
    store = TableStore(spark, input_dir, output_dir)
    category = store.read(CATEGORY)
    snapshots = store.read(SNAPSHOT)
    template_urls = snapshots.select("url").filter(is_template_candidate(F.col("url")))
    candidate_urls = category.select("url").union(template_urls)
    documents = extract.parse_documents(
        get_current_documents(snapshots, candidate_urls), site, profile=True
    )
    profiles = materialize(categories.get_valid_profiles(documents))
    profiled = materialize(
        categories.apply_profiles_until_stable(
            category, profiles, timestamp_literal(run_time)
        )
    )
    store.merge(CATEGORY, profiled)
    store.commit()
    return profiled.select("id", "outcome", "passes", "url", "title", "last_page")


def discover_product_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
) -> DataFrame:
    """Add the product links from the pending categories' listings and return the page table."""
    store = TableStore(spark, input_dir, output_dir)
    Crawl(store, run_time, site).run("discover")
    return store.read(PAGE)


def scrape_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
) -> DataFrame:
    """Scrape products and sizes from pending pages, mark the pages done and return the products."""
    store = TableStore(spark, input_dir, output_dir)
    Crawl(store, run_time, site).run("scrape", "finish_scrape")
    return store.read(PRODUCT)


def crawl_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
) -> DataFrame:
    """Run all four stages, audit the result and return each page with its product and sizes.

    A rerun with the same output directory and run time skips the work already completed.
    """
    store = TableStore(spark, input_dir, output_dir)
    Crawl(store, run_time, site).run_cycle()
    category, page, product, size = store.catalog().values()
    titles = category.selectExpr("id AS category_id", "title AS category_title")
    summary = products.summarize_pages(page, product, size, "name", "price_cleaned")
    return summary.join(titles, "category_id", "left").select(
        *summary.columns[:3], "category_title", *summary.columns[3:]
    )


def resume_crawl_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
    stop_after: str = "scrape",
) -> DataFrame:
    """Simulate crash recovery: stop a cycle after a stage and resume it from persisted state only.

    By default the cycle stops after writing the products but before writing their sizes. Returns
    every size with its product and page keys, matching the result of an uninterrupted cycle.
    """
    interrupted_store = TableStore(spark, input_dir, output_dir)
    Crawl(interrupted_store, run_time, site).run_cycle(stop_after)
    for _ in ("restart", "restart after completion"):
        store = TableStore(spark, input_dir, interrupted_store.output_dir)
        Crawl(store, run_time, site).run_cycle()
    page = store.read(PAGE).selectExpr(
        "id AS page_id", "category_id", "url AS page_url", "is_done"
    )
    return (
        products.with_product_key(store.read(SIZE), store.read(PRODUCT))
        .join(page, "page_id")
        .selectExpr(
            "category_id",
            "page_url",
            "url AS product_url",
            "value",
            "available",
            "is_done AS page_done",
        )
    )


def crawl_to_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    site: Site = SHOP,
    gender: str = MALE,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
    part_records: int = feed.RECORDS_PER_PART,
) -> DataFrame:
    """Build a catalog from only submissions and documents, export it and return the feed records.

    Products with an unparseable price are logged in ``crawl_error`` under the ``export`` stage.
    """
    store = TableStore(spark, input_dir, output_dir)
    if "crawl_cycle" not in store.notes:
        for table in CATALOG:
            store.declare(table)
    Crawl(store, run_time, site).run_cycle()
    blocks = build_category_blocks(store, gender, course, margin, order_by="url")
    feed_dir = store.new_folder("feeds")
    write_feeds(blocks, ["category_id"], feed_dir, part_records)
    price_errors = feed.find_unparseable_prices(blocks).selectExpr(
        "'export' AS stage", "product_id AS id", "error"
    )
    errors = store.read(CRAWL_ERROR).filter("stage <> 'export'")
    errors = errors.unionByName(
        price_errors.join(store.read(PRODUCT).select("id", "url"), "id")
    )
    store.publish({CRAWL_ERROR: errors}, feeds=feed_dir)
    return feed.build_csv_records(blocks, "category_id")
