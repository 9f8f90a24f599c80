"""Discover product pages in listings, mark them done after a scrape, and detect delistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.categories import url_error
from shelfline.operators.frontier import (
    LISTING_KEY,
    match_listings,
    get_pending_categories,
    deduplicate_categories,
)
from shelfline.operators.ids import assign_ids
from shelfline.operators.joins import (
    TILE_ROWS,
    get_flag_updates,
    join_summary,
    tiled_join,
)
from shelfline.session import materialize


def _map_duplicate_categories(category: DataFrame, canonical: DataFrame) -> DataFrame:
    """Return (category_id, model_id), mapping categories to their match in ``canonical``."""
    lookup = canonical.selectExpr(*LISTING_KEY, "id AS model_id")
    return join_summary(category, lookup, LISTING_KEY).selectExpr(
        "id AS category_id", "model_id"
    )


def get_category_links(category: DataFrame, listings: DataFrame) -> DataFrame:
    """Extract the distinct links of each pending category from (url, seen_at, links) ``listings``.

    Returns category_id, url, the earliest ``seen_at``, and an ``error`` if the URL can't be stored.
    """
    pending = get_pending_categories(category)
    canonical = deduplicate_categories(pending)
    canonical_links = (
        match_listings(listings, canonical)
        .selectExpr("category_id AS model_id", "explode(links) AS url", "seen_at")
        .groupBy("model_id", "url")
        .agg(F.min("seen_at").alias("seen_at"))
    )
    category_mapping = _map_duplicate_categories(pending, canonical)
    # Spark splits a join by input size, which is enough while the fan-out from duplicates is low.
    if canonical.filter(F.col("copies") > TILE_ROWS).isEmpty():
        links = canonical_links.join(category_mapping, "model_id")
    else:
        links = tiled_join(materialize(canonical_links), category_mapping, ["model_id"])
    return links.select(
        "category_id", "url", "seen_at", url_error("url").alias("error")
    )


def new_pages(page: DataFrame, links: DataFrame, last_id: int) -> DataFrame:
    """Build a pending page row for each valid link that its category doesn't have yet."""
    new_links = links.filter("error IS NULL").join(
        page, ["category_id", "url"], "left_anti"
    )
    inserts = new_links.selectExpr(
        "bigint(NULL) AS id",
        "url",
        "seen_at AS created_at",
        "timestamp(NULL) AS updated_at",
        "false AS is_done",
        "category_id",
        "0S AS retry",
    )
    return assign_ids(inserts, ["category_id", "url"], last_id)


def mark_scraped_pages_done(page: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return pending pages referenced by ``page_id`` in ``scraped``, with ``is_done`` set."""
    return get_flag_updates(page, "is_done", True, scraped.select("page_id"))


def find_delisted_pages(
    category: DataFrame, page: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return pages that their category's current (url, links) ``listings`` no longer link to.

    A category is checked only if all its listings have links, so a failed fetch delists nothing.
    ``listings`` is read several times.
    """
    canonical = deduplicate_categories(category)
    matched = match_listings(listings, canonical).withColumnRenamed("category_id", "id")
    fully_fetched = (
        matched.groupBy("id").count().join(canonical, "id").filter("count = last_page")
    )
    eligible = _map_duplicate_categories(category, fully_fetched)
    links = matched.selectExpr("id AS model_id", "explode(links) AS url").distinct()
    listed_urls = links.selectExpr("url", "true AS is_listed").distinct()
    delisted = page.join(eligible, "category_id").join(
        links, ["model_id", "url"], "left_anti"
    )
    return join_summary(delisted, listed_urls, ["url"], "left").selectExpr(
        "id AS page_id", "category_id", "url", "is_listed IS TRUE AS listed_elsewhere"
    )
