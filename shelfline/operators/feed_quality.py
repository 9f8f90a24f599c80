"""Pre-import data quality checks: feed completeness, slug conflicts and change detection."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cells import swap_quotes
from shelfline.functions.prices import convert_price, source_currency
from shelfline.functions.sizes import is_in_stock
from shelfline.functions.text import distinct_rows_fingerprint
from shelfline.operators import feed, products
from shelfline.operators.ids import get_used_ids, find_last_id_before_free_range
from shelfline.operators.joins import upsert_by_id, roughly_among
from shelfline.session import materialize


def with_stock(product: DataFrame, size: DataFrame) -> DataFrame:
    """Add each product's ``variants`` count, its parent record's ``stock`` and its ``size_set``.

    ``size_set`` is a fingerprint of the variants. It is null for a product without sizes, and for
    one whose only size is unlabelled and unavailable, as both are exported identically.
    """
    is_blank = (F.col("value") == "") & ~F.col("available")
    size_stats = size.groupBy(F.col("product_id").alias("id")).agg(
        F.count("*").alias("variants"),
        F.count_if(is_in_stock(F.col("value"), F.col("available"))).alias("stock"),
        F.when(
            ~F.bool_and(is_blank), distinct_rows_fingerprint("value", "available")
        ).alias("size_set"),
    )
    return product.join(size_stats, "id", "left").fillna({"variants": 1, "stock": 1})


def summarize_readiness(
    category: DataFrame,
    page: DataFrame,
    product: DataFrame,
    size: DataFrame,
    exchange_rate: float,
    margin: float,
) -> DataFrame:
    """Count each category's feed records and the products failing each data quality check."""
    price = F.col("price_cleaned")
    checks = {
        "no_name": F.col("name") == "",
        "no_picture": F.col("front_picture") == "",
        "no_description": F.col("description_text") == "",
        "unreadable_price": convert_price(price, exchange_rate, margin).isNull(),
        "unconverted_price": source_currency(price) == "other",
    }
    flagged = product.select(
        "id", "page_id", *(expr.alias(name) for name, expr in checks.items())
    )
    counts = (
        feed.products_with_category(page, with_stock(flagged, size))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("products"),
            F.sum(F.col("variants") + 2).alias("records"),
            *(F.count_if(name).alias(name) for name in checks),
            F.count_if(F.col("stock") == 0).alias("sold_out"),
        )
    )
    summary = category.selectExpr("id AS category_id").join(
        counts, "category_id", "left"
    )
    return summary.fillna(0).withColumn(
        "records", F.col("records") + len(feed.HEADER_RECORDS)
    )


def find_slug_conflicts(page: DataFrame, product: DataFrame) -> DataFrame:
    """Find storefront slugs shared by multiple product URLs, which would overwrite each other."""
    return (
        feed.products_with_category(page, product)
        .groupBy(swap_quotes("name_url").alias("slug"))
        .agg(
            F.count("*").alias("products"),
            F.count_distinct("url").alias("urls"),
            F.count_distinct("category_id").alias("categories"),
            F.min("url").alias("first_url"),
        )
        .filter("urls > 1")
    )


class ScrapeEffects(NamedTuple):
    """The products whose feed records change, and all scraped products with their sizes."""

    changes: DataFrame
    product: DataFrame
    size: DataFrame


def compute_scrape_effects(
    scrapes: DataFrame,
    page: DataFrame,
    product: DataFrame,
    size: DataFrame,
    exchange_rate: float,
    margin: float,
) -> ScrapeEffects:
    """Compute the feed changes that would result from upserting the browser scrapes."""
    used_ids = get_used_ids(product, product_id=size).union(size.select("id"))
    last_id = find_last_id_before_free_range(used_ids)
    upserts = materialize(
        products.get_browser_product_upserts(scrapes, page, product, last_id)
    )
    old_size = size.join(
        upserts.selectExpr("id AS product_id"), "product_id", "left_semi"
    )
    new_size = upsert_by_id(
        old_size, products.get_browser_size_upserts(scrapes, upserts, size, last_id)
    )
    before = _fingerprint_blocks(
        roughly_among(product, upserts, "id"), old_size, exchange_rate, margin
    )
    after = _fingerprint_blocks(upserts, new_size, exchange_rate, margin)
    return ScrapeEffects(_find_changed_blocks(before, after), upserts, new_size)


def _fingerprint_blocks(
    product: DataFrame, size: DataFrame, exchange_rate: float, margin: float
) -> DataFrame:
    """Return each product's exported price and stock, and a ``digest`` of all its feed values."""
    values = F.struct(*feed.QUOTE_REPLACED_COLUMNS, *feed.VERBATIM_COLUMNS, "price")
    # Hash the large text columns before the join to avoid shuffling them.
    hashed = feed.format_feed_values(
        feed.with_export_terms(product, "", exchange_rate, margin)
    ).select(
        "id", "page_id", "url", "price", F.sha2(F.to_json(values), 256).alias("texts")
    )
    return with_stock(hashed, size).selectExpr(
        "page_id",
        "url",
        "price",
        "string(stock) AS stock",
        "struct(texts, size_set) AS digest",
    )


def _find_changed_blocks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the products added or changed between two results of ``_fingerprint_blocks``."""
    return (
        after.alias("new")
        .join(before.alias("old"), ["page_id", "url"], "left")
        .filter("NOT old.digest <=> new.digest")
        .selectExpr(
            "page_id",
            "url",
            "if(old.digest IS NULL, 'added', 'changed') AS change_type",
            "old.price AS old_price",
            "new.price AS new_price",
            "old.stock AS old_stock",
            "new.stock AS new_stock",
        )
    )
