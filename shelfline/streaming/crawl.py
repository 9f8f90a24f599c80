"""Streaming crawl jobs over the document log.

Fetches that a stage cannot process are recorded in the ``document_error`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import categories, extract, frontier, pages, products
from shelfline.operators.joins import semi_join, apply_bloom_filter, roughly_among
from shelfline.operators.snapshots import get_initial_snapshots
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE, SNAPSHOT, SUBMISSION
from shelfline.session import materialize, run_concurrently
from shelfline.site import SHOP, Site
from shelfline.sources.store import TableStore
from shelfline.streaming import stages
from shelfline.streaming.facts import (
    PRODUCT_FACT,
    PROFILE_FACT,
    FactBatch,
    build_fact_stream,
)
from shelfline.streaming.runner import TriggerConfig, Stream
from shelfline.streaming.stages import (
    DOCUMENT_ERROR,
    FAILED_FETCH,
    KNOWN_LINK,
    REJECTED_SUBMISSION,
    SUBMITTED_URL,
)

ERROR_TABLES = [DOCUMENT_ERROR, FAILED_FETCH]


def stream_category_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Keep the profiles of pending categories up to date, and return the category table.

    Each category is matched on the url it had when the stream started, and takes its profile from
    the latest valid document.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "category_refresh", pace, DOCUMENT_ERROR)
    pending_categories = frontier.get_pending_categories(stream.start.read(CATEGORY))

    def process_batch(batch: DataFrame) -> None:
        fact_batch = FactBatch(batch)
        candidates = materialize(
            roughly_among(pending_categories, fact_batch.urls(), "url")
        )
        profiled = categories.apply_profiles(
            candidates, fact_batch.profiles(), F.col("fetched_at")
        )
        failures = semi_join(
            fact_batch.failures("category", "profile_error"), candidates, ["url"]
        )
        store.merge_all({CATEGORY: profiled, DOCUMENT_ERROR: failures})

    snapshots = roughly_among(stream.follow(SNAPSHOT), pending_categories, "url")
    stream.apply(build_fact_stream(snapshots, site, profile=True), process_batch)
    return store.read(CATEGORY)


def stream_link_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Add each product url to its category once as listings arrive, and return the page table."""
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "link_discovery", pace)
    stream.note.setdefault("last_ids", {PAGE.name: store.last_id(PAGE)})
    snapshots = get_initial_snapshots(stream.follow(SNAPSHOT))

    def process_batch(batch: DataFrame) -> None:
        documents = batch.groupBy("url", "html").agg(
            F.min("fetched_at").alias("seen_at")
        )
        listings = extract.listings(documents, site)
        links = materialize(pages.get_category_links(store.read(CATEGORY), listings))
        stages.discover(stream, links, materialize(store.read_near(PAGE, links, "url")))

    stream.apply(
        snapshots.filter(extract.may_match("html", site.rules["hrefs"])), process_batch
    )
    return store.read(PAGE)


def stream_product_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update products, sizes and pages from product documents, and return the product table.

    Pages that were pending when the stream started are tracked indefinitely, and the latest
    document takes precedence.
    """
    store = TableStore(spark, input_dir, output_dir)
    _ingest_products(store, site, pace)
    return store.read(PRODUCT)


def stream_size_availability(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the same stream as ``stream_product_ingest``, but return sizes with their product key."""
    store = TableStore(spark, input_dir, output_dir)
    _ingest_products(store, site, pace)
    sizes = products.with_product_key(store.read(SIZE), store.read(PRODUCT))
    return sizes.select("page_id", "url", "value", "available")


def stream_discover_and_scrape(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Discover and scrape pages in one stream, and return each page with its product.

    State is kept for every product url, so a page picks up documents that arrived before its
    listing.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "discover_and_scrape", pace, *ERROR_TABLES)
    stages.init_pending_pages(stream)

    def process_batch(batch: DataFrame) -> None:
        fact_batch = FactBatch(batch)
        links = pages.get_category_links(store.read(CATEGORY), fact_batch.listings())
        stages.discover_and_scrape(stream, fact_batch, links)

    stream.apply(
        build_fact_stream(stream.follow(SNAPSHOT), site, links=True, product=True),
        process_batch,
    )
    return _build_page_summary(store)


def stream_full_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Register, profile, discover and scrape in one stream, and return each page with its product.

    Each stage consumes the previous stage's output within the same micro-batch and can use any
    earlier document, so a newly submitted category is crawled immediately from the existing log.
    """
    store = TableStore(spark, input_dir, output_dir)
    state_tables = (
        PROFILE_FACT,
        PRODUCT_FACT,
        KNOWN_LINK,
        SUBMITTED_URL,
        REJECTED_SUBMISSION,
    )
    stream = Stream(store, "full_crawl", pace, *state_tables, *ERROR_TABLES)
    stages.init_pending_pages(stream)

    def process_batch(batch: DataFrame) -> None:
        fact_batch = FactBatch(batch)
        submissions = fact_batch.rows.filter("id IS NOT NULL").select(
            *SUBMISSION.columns
        )
        registered = stages.register(store, submissions)
        profiled, _ = run_concurrently(
            spark,
            lambda: stages.profile_categories(store, fact_batch, registered),
            lambda: stages.record_profile_errors(stream, fact_batch, registered),
        )
        links = stages.record_links(store, fact_batch, profiled)
        stages.discover_and_scrape(stream, fact_batch, links, has_old_links=True)

    facts = build_fact_stream(
        stream.follow(SNAPSHOT), site, profile=True, links=True, product=True
    )
    stream.apply(
        facts.unionByName(stream.follow(SUBMISSION), allowMissingColumns=True),
        process_batch,
    )
    return _build_page_summary(store)


def _ingest_products(store: TableStore, site: Site, pace: TriggerConfig) -> None:
    stream = Stream(store, "product_ingest", pace, DOCUMENT_ERROR)
    stages.init_pending_pages(stream)

    def process_batch(batch: DataFrame) -> None:
        fact_batch = FactBatch(batch)
        urls = fact_batch.urls()
        tracked_pages, product_facts = run_concurrently(
            store.spark,
            lambda: materialize(
                stages.filter_tracked_pages(
                    stream, store.read_near(PAGE, urls, "url"), urls
                )
            ),
            lambda: materialize(fact_batch.products()),
        )
        failures = semi_join(
            fact_batch.failures("product", "product_error"), tracked_pages, ["url"]
        )
        run_concurrently(
            store.spark,
            lambda: stages.scrape(stream, tracked_pages, product_facts),
            lambda: store.merge(DOCUMENT_ERROR, failures),
        )

    snapshots = apply_bloom_filter(
        stream.follow(SNAPSHOT), store.read(stream.own("followed_urls")), "url"
    )
    stream.apply(build_fact_stream(snapshots, site, product=True), process_batch)


def _build_page_summary(store: TableStore) -> DataFrame:
    tables = map(store.read, (PAGE, PRODUCT, SIZE))
    return products.summarize_pages(*tables, "name", "price_cleaned", "back_picture")
