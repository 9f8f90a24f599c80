"""Jobs that export and validate product import feeds.

``course`` is the exchange rate in roubles per euro, and ``margin`` is the amount in roubles added
to every converted price. An export records the directory of its feeds and their manifest in the
commit metadata under ``feeds``. Each part file holds at most ``part_records`` records.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.prices import DEFAULT_EXCHANGE_RATE, DEFAULT_MARGIN
from shelfline.operators import export_requests, feed, feed_quality
from shelfline.operators.export_requests import MALE
from shelfline.operators.feed import RECORDS_PER_PART
from shelfline.operators.products import PRODUCT_KEY
from shelfline.schemas import (
    CATALOG,
    CATEGORY,
    EXPORT_REQUEST,
    PAGE,
    PRODUCT,
    SCRAPE,
    SIZE,
)
from shelfline.session import materialize, run_concurrently
from shelfline.sources import publication
from shelfline.sources.feed_files import read_feeds, write_feeds
from shelfline.sources.shelves import read_categories
from shelfline.sources.store import TableStore, read_table, read_tables

FEED_TABLES = (PAGE, PRODUCT, SIZE)
REQUEST_KEY = ["request_id", "category_id"]


def export_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gender: str = MALE,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
    category_ids: list[int] | None = None,
    part_records: int = RECORDS_PER_PART,
) -> DataFrame:
    """Write a CSV feed for every category, or only for ``category_ids``, and return the records.

    A category ID with no products gets a feed of only the header records, even if the ID is unknown.
    """
    store = TableStore(spark, input_dir, output_dir)
    blocks = build_category_blocks(store, gender, course, margin, category_ids)
    return feed.build_feed_records(
        _export_blocks(store, blocks, ["category_id"], part_records), "category_id"
    )


def export_requested_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    part_records: int = RECORDS_PER_PART,
) -> DataFrame:
    """Write a feed for each valid request using its export terms; return the records as CSV text."""
    store = TableStore(spark, input_dir, output_dir)
    requests = materialize(
        export_requests.validate_requests(store.read(EXPORT_REQUEST))
    )
    store.replace("rejected_request", export_requests.get_rejected_requests(requests))
    accepted = requests.filter("accepted")
    blocks = feed.build_feed_blocks(accepted, *store.read_below(accepted))
    return feed.build_csv_records(
        _export_blocks(store, blocks, REQUEST_KEY, part_records), *REQUEST_KEY
    )


def read_feed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    part_records: int = RECORDS_PER_PART,
) -> DataFrame:
    """Export every category and read the files back block by block, as the importing shop would."""
    store = TableStore(spark, input_dir, output_dir)
    blocks = build_category_blocks(store, MALE, DEFAULT_EXCHANGE_RATE, DEFAULT_MARGIN)
    _export_blocks(store, blocks, ["category_id"], part_records)
    return read_feeds(spark, store.notes["feeds"])


def publish_category_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    part_records: int = RECORDS_PER_PART,
) -> DataFrame:
    """Publish each category's current feed for lookup by category ID and return the manifest.

    Each feed uses the export terms of its category's latest accepted request, or the form defaults.
    """
    store = TableStore(spark, input_dir, output_dir)
    requests = store.read(EXPORT_REQUEST)
    validated = export_requests.validate_requests(requests)
    export_terms = materialize(
        export_requests.get_current_terms(store.read(CATEGORY), requests, validated)
    )
    blocks = feed.build_feed_blocks(export_terms, *map(store.read, FEED_TABLES))
    manifest = publication.publish(blocks, store.output_dir, part_records)
    columns = ("location", "products", "records", "feed_bytes", "checksum", "parts")
    store.publish(
        {
            "published_feed": manifest.join(export_terms, "category_id").selectExpr(
                "category_id", "request AS request_id", *columns
            ),
            "rejected_request": export_requests.get_rejected_requests(validated),
            "price_error": feed.find_unparseable_prices(blocks, "category_id"),
        }
    )
    return store.read("published_feed").drop("parts")


def hand_out_feed(spark: SparkSession, input_dir: str, category_id: int) -> DataFrame:
    """Return a category's published feed files in order; fail if any is missing or modified."""
    return publication.get_verified_parts(spark, input_dir, int(category_id))


def build_category_blocks(
    store: TableStore,
    gender: str,
    course: float,
    margin: float,
    category_ids: list[int] | None = None,
    order_by: str = "id",
) -> DataFrame:
    """Build the feed blocks for all stored categories, or only for ``category_ids``."""
    if category_ids is None:
        categories = store.read(CATEGORY).selectExpr("id AS category_id")
        tables = map(store.read, FEED_TABLES)
    else:
        categories = store.spark.createDataFrame(
            zip(set(category_ids)), "category_id bigint"
        )
        tables = map(read_categories(store, category_ids).get, FEED_TABLES)
    return feed.build_feed_blocks(
        feed.with_export_terms(categories, gender, course, margin), *tables, order_by
    )


def _export_blocks(
    store: TableStore, blocks: DataFrame, key_columns: list[str], part_records: int
) -> DataFrame:
    """Write and commit the feeds and their price errors, then return ``blocks`` unchanged."""
    feed_dir = store.new_folder("feeds")
    run_concurrently(
        store.spark,
        lambda: write_feeds(blocks, key_columns, feed_dir, part_records),
        lambda: store.replace(
            "price_error", feed.find_unparseable_prices(blocks, *key_columns)
        ),
    )
    store.commit(feeds=feed_dir)
    return blocks


def reprice_products(
    spark: SparkSession,
    input_dir: str,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Convert each product's price to whole roubles and flag unparseable prices."""
    return feed.repriced(read_table(spark, input_dir, PRODUCT), course, margin)


def feed_variant_rows(
    spark: SparkSession,
    input_dir: str,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Return one variant feed record per product size."""
    return feed.build_variant_records(
        *read_tables(spark, input_dir, PRODUCT, SIZE), course, margin
    )


def feed_parent_rows(
    spark: SparkSession,
    input_dir: str,
    gender: str = MALE,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Return the parent feed record that summarizes each product."""
    product, size = read_tables(spark, input_dir, PRODUCT, SIZE)
    return feed.build_parent_records(product, size, gender, course, margin)


def feed_frame_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the header and the two placeholder records at the start of each category's feed."""
    category = read_table(spark, input_dir, CATEGORY)
    return feed.build_header_records(category.selectExpr("id AS category_id"))


def validate_export_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's effective gender, exchange rate and margin, and whether it is valid."""
    return export_requests.validate_requests(
        read_table(spark, input_dir, EXPORT_REQUEST)
    )


def outdated_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the pages in each request's category that were repriced or added after the request."""
    requests, page, scrapes = read_tables(
        spark, input_dir, EXPORT_REQUEST, PAGE, SCRAPE
    )
    return export_requests.find_outdated_exports(requests, page, scrapes)


def feed_delta(
    spark: SparkSession,
    input_dir: str,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Find products whose feed records would be added or changed by applying the scrape records."""
    tables = read_tables(spark, input_dir, SCRAPE, *FEED_TABLES)
    return feed_quality.compute_scrape_effects(*tables, course, margin).changes


def export_feed_delta(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gender: str = MALE,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
    part_records: int = RECORDS_PER_PART,
) -> DataFrame:
    """Write incremental feeds with the scraped values of the products in ``feed_delta``.

    Only affected categories get a feed, sorted by URL. The catalog is not modified. Returns the
    records as CSV text.
    """
    store = TableStore(spark, input_dir, output_dir)
    page = store.read(PAGE)
    effects = feed_quality.compute_scrape_effects(
        *map(store.read, (SCRAPE, *FEED_TABLES)), course, margin
    )
    changed_products = materialize(
        effects.product.join(effects.changes, PRODUCT_KEY, "left_semi")
    )
    affected_categories = (
        feed.products_with_category(page, changed_products)
        .select("category_id")
        .distinct()
    )
    export_terms = feed.with_export_terms(affected_categories, gender, course, margin)
    blocks = feed.build_feed_blocks(
        export_terms, page, changed_products, effects.size, order_by="url"
    )
    return feed.build_csv_records(
        _export_blocks(store, blocks, ["category_id"], part_records), "category_id"
    )


def feed_readiness(
    spark: SparkSession,
    input_dir: str,
    course: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Count the products per category that would lack a name, price, picture, text or stock."""
    return feed_quality.summarize_readiness(
        *read_tables(spark, input_dir, *CATALOG), course, margin
    )


def feed_slug_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find storefront slugs that would collide across product URLs in the importing shop."""
    return feed_quality.find_slug_conflicts(
        *read_tables(spark, input_dir, PAGE, PRODUCT)
    )
