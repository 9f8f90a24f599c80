"""Assortment reports on duplicates, manufacturers and sizes in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import convert_to_roubles
from shelfline.functions.text import distinct_rows_fingerprint
from shelfline.operators.feed import products_with_category
from shelfline.operators.feed_quality import with_stock
from shelfline.operators.joins import semi_join, join_summary
from shelfline.operators.ordering import OrderedGroups
from shelfline.session import materialize

WRITTEN_AT_EXPR = "coalesce(updated_at, created_at) AS written_at"


def find_cross_listed_products(
    page: DataFrame, product: DataFrame, size: DataFrame
) -> DataFrame:
    """Find product URLs in multiple categories and count their distinct prices and size sets."""
    size_sets = (
        size.select("product_id", "value", "available")
        .distinct()
        .groupBy(F.col("product_id").alias("id"))
        .agg(distinct_rows_fingerprint("value", "available").alias("size_set"))
    )
    return (
        products_with_category(page, product.selectExpr("*", WRITTEN_AT_EXPR))
        .join(size_sets, "id", "left")
        .groupBy("url")
        .agg(
            F.count_distinct("category_id").alias("categories"),
            F.count("*").alias("copies"),
            F.count_distinct("price_cleaned").alias("price_versions"),
            F.count_distinct(F.coalesce("size_set", F.array())).alias("size_versions"),
            F.max_by("id", F.struct("written_at", "id")).alias("newest_product_id"),
        )
        .filter("categories > 1")
    )


def find_duplicate_categories(category: DataFrame, page: DataFrame) -> DataFrame:
    """Find categories that duplicate a lower-id category's URL and count their shared pages."""
    originals = category.groupBy("url").agg(F.min("id").alias("original_id"))
    duplicates = (
        join_summary(category, originals, ["url"])
        .filter("id <> original_id")
        .selectExpr("id AS category_id", "original_id", "url")
    )
    original_pages = page.selectExpr(
        "category_id AS original_id", "url", "true AS is_shared"
    )
    original_pages = semi_join(original_pages, duplicates, ["original_id"]).distinct()
    page_counts = (
        page.join(duplicates.drop("url"), "category_id")
        .join(original_pages, ["original_id", "url"], "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("page_count"), F.count("is_shared").alias("shared_pages")
        )
    )
    return duplicates.join(page_counts, "category_id", "left").fillna(0)


def summarize_manufacturers(
    product: DataFrame, size: DataFrame, exchange_rate: float, margin: float
) -> DataFrame:
    """Aggregate product counts, stock and rouble prices per manufacturer from each URL's latest row.

    The median is exact. It is computed from cumulative product counts over the distinct prices,
    which avoids collecting all of a manufacturer's prices in one partition.
    """
    record = F.struct(F.expr(WRITTEN_AT_EXPR), "id", "manufacturer", "price_cleaned")
    latest_products = (
        product.groupBy("url").agg(F.max(record).alias("copy")).select("copy.*")
    )
    price_counts = materialize(
        with_stock(latest_products, size)
        .groupBy(
            F.lower(F.trim("manufacturer")).alias("manufacturer"),
            convert_to_roubles(F.col("price_cleaned"), exchange_rate, margin).alias(
                "price"
            ),
        )
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("stock") > 0).alias("in_stock"),
        )
        .selectExpr("*", "if(price IS NULL, 0, products) AS priced")
    )
    summary = price_counts.groupBy("manufacturer").agg(
        *(F.sum(column).alias(column) for column in ("products", "in_stock", "priced")),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    cumulative_counts = (
        OrderedGroups(price_counts, ["manufacturer"], ["price"])
        .running_totals(price_counts.filter("priced > 0"), through=F.col("priced"))
        .selectExpr("manufacturer", "price", "through - priced AS below", "through")
    )
    medians = (
        join_summary(cumulative_counts, summary, ["manufacturer"])
        .filter("priced BETWEEN 2 * below AND 2 * through")
        .groupBy("manufacturer")
        .agg(F.avg("price").alias("median_price"))
    )
    return summary.join(medians, "manufacturer", "left").select(
        "manufacturer",
        "products",
        "in_stock",
        "priced",
        "min_price",
        "median_price",
        "max_price",
    )


def summarize_size_availability(
    page: DataFrame, product: DataFrame, size: DataFrame
) -> DataFrame:
    """Return offered and in-stock counts and the frequency rank per category and size label."""
    product_categories = products_with_category(page, product).selectExpr(
        "id AS product_id", "category_id"
    )
    label_counts = materialize(
        size.join(product_categories, "product_id")
        .groupBy("category_id", "value")
        .agg(F.count("*").alias("offered"), F.count_if("available").alias("in_stock"))
    ).withColumn("rarity", -F.col("offered"))
    ranked = OrderedGroups(label_counts, ["category_id"], ["rarity", "value"]).numbered(
        label_counts, "place"
    )
    return ranked.selectExpr(
        "category_id",
        "value",
        "offered",
        "in_stock",
        "in_stock / offered AS in_stock_share",
        "int(place) AS size_rank",
    )
