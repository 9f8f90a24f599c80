"""Merge scrapes into the product and size tables.

These operators return only the rows to upsert, and jobs write only those rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.sizes import size_availability
from shelfline.functions.text import truncate_to_column_limit
from shelfline.functions.times import timestamp_literal
from shelfline.operators.extract import content_columns
from shelfline.operators.ids import assign_ids
from shelfline.operators.joins import semi_join, roughly_among
from shelfline.schemas import CONTENT_COLUMNS, SIZE

PRODUCT_KEY = ["page_id", "url"]
SIZE_KEY = ["product_id", "value"]
SCRAPE_ORDER = ["scraped_at", "scrape_id"]


def merge_products(product: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the product upserts for ``scraped``, which has one row per (page_id, url).

    ``scraped`` has the scrape timestamps ``first_at`` and ``last_at``, and ``is_repeat`` flags
    multiple scrapes: a new product is created by the first and updated by the last. New products
    have a null id. Content columns pass through unchanged.
    """
    existing = product.select(*PRODUCT_KEY, "id", "created_at", "retry")
    merged = scraped.join(existing, PRODUCT_KEY, "left").withColumns(
        {
            "is_done": F.lit(True),
            "retry": F.expr("coalesce(retry, 0S)"),
            "created_at": F.coalesce("created_at", "first_at"),
            "updated_at": F.expr("if(id IS NOT NULL OR is_repeat, last_at, NULL)"),
        }
    )
    return merged.drop("first_at", "last_at", "is_repeat")


def get_size_upserts(size: DataFrame, observed: DataFrame, last_id: int) -> DataFrame:
    """Return new or changed size rows from the ``observed`` (product_id, value, available) rows.

    ``is_new`` flags inserts, which get ids above ``last_id``. Unobserved sizes are left unchanged.
    """
    existing = size.selectExpr(*SIZE_KEY, "id", "available AS was_available")
    changed = observed.join(existing, SIZE_KEY, "left").filter(
        "NOT available <=> was_available"
    )
    upserts = changed.selectExpr(*SIZE.columns, "id IS NULL AS is_new")
    return assign_ids(upserts, SIZE_KEY, last_id)


def explode_sizes(products: DataFrame) -> DataFrame:
    """Explode each product's ``sizes`` array into (product_id, value, available) rows."""
    return products.selectExpr("id AS product_id", "inline(sizes)")


def build_products_from_documents(
    tasks: DataFrame,
    documents: DataFrame,
    product: DataFrame,
    last_id: int,
    now: datetime,
) -> DataFrame:
    """Build product rows, with ``sizes``, for (page_id, url) ``tasks`` that have a valid document.

    Ids and timestamps are resolved on the keys alone, so large text columns are shuffled only once.
    """
    valid_docs = documents.filter("product_error IS NULL").select(
        "url", *CONTENT_COLUMNS, "sizes"
    )
    scraped_keys = tasks.select(*PRODUCT_KEY).join(valid_docs, "url", "left_semi")
    metadata = {
        "first_at": timestamp_literal(now),
        "last_at": timestamp_literal(now),
        "is_repeat": F.lit(False),
    }
    merged = merge_products(product, scraped_keys.withColumns(metadata))
    return assign_ids(merged, PRODUCT_KEY, last_id).join(valid_docs, "url")


def find_orphan_scrapes(scrapes: DataFrame, page: DataFrame) -> DataFrame:
    """Return browser records with no matching page, keeping all columns for later replay."""
    scraped_ids = scrapes.select("page_id").distinct()
    missing_ids = scraped_ids.join(
        page.selectExpr("id AS page_id"), "page_id", "left_anti"
    )
    orphans = semi_join(
        roughly_among(scrapes, missing_ids, "page_id"), missing_ids, ["page_id"]
    )
    return orphans.select(*scrapes.columns).distinct()


def with_stored_url(scrapes: DataFrame) -> DataFrame:
    """Truncate ``url`` in browser records to match the value stored in the product table."""
    return scrapes.withColumn("url", truncate_to_column_limit("url", "url"))


def get_browser_product_upserts(
    scrapes: DataFrame, page: DataFrame, product: DataFrame, last_id: int
) -> DataFrame:
    """Return the product upserts from the browser records of known pages.

    Records are first reduced to one per product, so frequently scraped pages cause no join skew.
    Pages, timestamps and ids are resolved on the keys alone, so large text columns shuffle once.
    """
    by_product = with_stored_url(scrapes.withColumns(content_columns())).groupBy(
        *PRODUCT_KEY
    )
    scrape_stats = by_product.agg(
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
        (F.min("scrape_id") != F.max("scrape_id")).alias("is_repeat"),
    )
    upserts = merge_products(product, scrape_stats).join(
        page.selectExpr("id AS page_id"), "page_id", "left_semi"
    )
    latest = by_product.agg(
        F.max(F.struct(*SCRAPE_ORDER, *CONTENT_COLUMNS)).alias("latest")
    )
    content = latest.select(*PRODUCT_KEY, "latest.*").drop(*SCRAPE_ORDER)
    return assign_ids(upserts, PRODUCT_KEY, last_id).join(content, PRODUCT_KEY)


def get_latest_browser_sizes(scrapes: DataFrame) -> DataFrame:
    """Return the latest ``available`` value and its ordering columns per product and size label."""
    observed = with_stored_url(scrapes).select(
        *PRODUCT_KEY,
        *SCRAPE_ORDER,
        F.inline(size_availability("all_size", "disabled_size"))
    )
    return (
        observed.groupBy(*PRODUCT_KEY, "value")
        .agg(F.max(F.struct(*SCRAPE_ORDER, "available")).alias("latest"))
        .select(*PRODUCT_KEY, "value", "latest.*")
    )


def get_browser_size_upserts(
    scrapes: DataFrame, scraped_products: DataFrame, size: DataFrame, last_id: int
) -> DataFrame:
    """Return the size upserts from the browser records of ``scraped_products``."""
    observed = with_product_id(get_latest_browser_sizes(scrapes), scraped_products)
    return get_size_upserts(size, observed.select(*SIZE_KEY, "available"), last_id)


def with_product_id(df: DataFrame, product: DataFrame) -> DataFrame:
    """Add ``product_id`` by joining on (page_id, url), dropping unmatched rows."""
    return df.join(product.selectExpr("id AS product_id", *PRODUCT_KEY), PRODUCT_KEY)


def with_product_key(df: DataFrame, product: DataFrame) -> DataFrame:
    """Add the product's page_id and url by joining on ``product_id``, dropping unmatched rows."""
    return df.join(product.selectExpr("id AS product_id", *PRODUCT_KEY), "product_id")


def summarize_pages(
    page: DataFrame, product: DataFrame, size: DataFrame, *fields: str
) -> DataFrame:
    """Return each page with the given ``fields`` and size counts of its matching product."""
    size_counts = size.groupBy("product_id").agg(
        F.count("*").alias("sizes"), F.count_if("available").alias("available_sizes")
    )
    product_details = product.selectExpr("id AS product_id", *PRODUCT_KEY, *fields)
    return (
        page.selectExpr("id AS page_id", "category_id", "url", "is_done")
        .join(
            product_details.join(size_counts, "product_id", "left"), PRODUCT_KEY, "left"
        )
        .select("category_id", "url", "is_done", *fields, "sizes", "available_sizes")
        .fillna({"sizes": 0, "available_sizes": 0})
    )
