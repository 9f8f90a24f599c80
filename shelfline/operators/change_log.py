"""Build the catalog change log and find rejected records for a commit of browser scrapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import semi_join, union_all
from shelfline.operators.products import (
    PRODUCT_KEY,
    find_orphan_scrapes,
    with_product_key,
)
from shelfline.schemas import TEXT_LIMIT, Table

CHANGE_LOG = Table(
    "change_log",
    "commit_no int, table_name string, page_id bigint, url string, value string, "
    "operation string, changed_columns string",
)


def has_long_label() -> Column:
    """Check whether a scrape has a size label too long to store. Labels are never truncated."""
    return F.expr(f"exists(all_size, label -> length(label) > {TEXT_LIMIT}) IS TRUE")


def get_rejected_scrapes(scrapes: DataFrame, page: DataFrame) -> DataFrame:
    """Return the distinct scrapes that cannot be fully applied, each with its ``reason``."""
    orphans = find_orphan_scrapes(scrapes, page).withColumn(
        "reason", F.lit("unknown_page")
    )
    too_long = semi_join(
        scrapes.filter(has_long_label()), page.selectExpr("id AS page_id"), ["page_id"]
    )
    return orphans.unionByName(
        too_long.distinct().withColumn("reason", F.lit("label_too_long"))
    )


def diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``changed_columns`` to ``after`` by comparing it with ``before`` by id."""
    previous = before.select("id", F.struct(*table.columns).alias("before"))
    is_new = F.isnull("before")
    changed_columns = (
        F.when(~F.col(c).eqNullSafe(F.col("before")[c]), c) for c in table.columns
    )
    return after.join(previous, "id", "left").select(
        *table.columns,
        is_new.alias("is_new"),
        F.when(is_new, "")
        .otherwise(F.concat_ws(",", *changed_columns))
        .alias("changed_columns"),
    )


def entries(
    page: DataFrame, product: DataFrame, size: DataFrame, parent_products: DataFrame
) -> DataFrame:
    """Build log entries for newly done pages, products from ``diff_rows`` and changed sizes.

    Rows are identified by their natural keys, which are stable across copies of the catalog.
    Sizes take their product key from ``parent_products``.
    """
    page_entries = page.selectExpr(
        "'product_page' AS table_name",
        "id AS page_id",
        "url",
        "'' AS value",
        "false AS is_new",
        "'is_done' AS changed_columns",
    )
    product_entries = product.selectExpr(
        "'product' AS table_name",
        *PRODUCT_KEY,
        "'' AS value",
        "is_new",
        "changed_columns",
    )
    size_entries = with_product_key(size, parent_products).selectExpr(
        "'product_size' AS table_name",
        *PRODUCT_KEY,
        "value",
        "is_new",
        "if(is_new, '', 'available') AS changed_columns",
    )
    operation = F.when(F.col("is_new"), "insert").otherwise("update")
    return (
        union_all([page_entries, product_entries, size_entries])
        .withColumn("operation", operation)
        .drop("is_new")
    )
