"""Crawl frontier: the categories, listings and product pages that still need to be crawled."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.navigation import (
    listing_readings,
    listing_url,
    strip_trailing_digits,
)
from shelfline.functions.text import or_empty
from shelfline.operators.extract import parse_documents
from shelfline.operators.joins import roughly_among, union_all
from shelfline.operators.ordering import OrderedGroups
from shelfline.operators.snapshots import get_current_documents, get_initial_snapshots
from shelfline.session import materialize, parallelism
from shelfline.site import Site

PAGES_PER_CHUNK = 1_000
LISTING_KEY = ["url", "last_page"]


def get_pending_categories(category: DataFrame) -> DataFrame:
    """Return the categories that aren't done or were never profiled."""
    return category.filter("NOT is_done OR updated_at IS NULL")


def deduplicate_categories(category: DataFrame) -> DataFrame:
    """Deduplicate categories by listing key to avoid redundant work, counting them in ``copies``."""
    grouped = category.groupBy(*LISTING_KEY)
    return grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def get_pending_pages(page: DataFrame) -> DataFrame:
    """Return (page_id, category_id, url) for the pages that aren't done."""
    return page.filter("NOT is_done").selectExpr("id AS page_id", "category_id", "url")


def get_done_products(product: DataFrame) -> DataFrame:
    """Return (product_id, page_id, url) for the products that are done."""
    return product.filter("is_done").selectExpr("id AS product_id", "page_id", "url")


def get_product_tasks(page: DataFrame, product: DataFrame) -> DataFrame:
    """Return the pending pages, excluding those whose product is already done."""
    tasks = get_pending_pages(page).join(
        get_done_products(product), ["page_id", "url"], "left_anti"
    )
    return tasks.select("page_id", "category_id", "url")


def get_interrupted_pages(page: DataFrame, product: DataFrame) -> DataFrame:
    """Return the pending pages whose product is already done, with its ``product_id``."""
    return get_pending_pages(page).join(get_done_products(product), ["page_id", "url"])


def failures(tasks: DataFrame, documents: DataFrame, error_col: str) -> DataFrame:
    """Return (id, url, error) for tasks whose document is missing or has a non-null ``error_col``."""
    return (
        tasks.join(
            documents.selectExpr("url", error_col, "true AS is_fetched"), "url", "left"
        )
        .selectExpr(
            "id", "url", f"if(is_fetched, {error_col}, 'never_fetched') AS error"
        )
        .filter("error IS NOT NULL")
    )


def sample_pending_pages(page: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample pending pages uniformly without replacement, based only on the seed and page ids."""
    sort_key = F.md5(F.concat_ws(":", F.lit(seed), "page_id"))
    return get_pending_pages(page).orderBy(sort_key, "page_id").limit(size)


def with_running_total_by_priority(
    category: DataFrame, output_col: str, weight: Column
) -> DataFrame:
    """Add the running total of ``weight`` as ``output_col``, by priority descending, then by id."""
    subtotals = OrderedGroups(category, ["priority"], ["id"]).running_totals(
        category, _own=weight
    )
    # Priority is a smallint, which bounds the number of rows collected to the driver.
    totals = category.groupBy("priority").agg(F.sum(weight).alias("total")).toArrow()
    totals = totals.sort_by([("priority", "descending")])
    prefix_sums = pc.subtract(pc.cumulative_sum(totals["total"]), totals["total"])
    offsets = category.sparkSession.createDataFrame(
        totals.set_column(1, "_ahead", prefix_sums)
    )
    with_offsets = subtotals.join(F.broadcast(offsets), "priority")
    return with_offsets.selectExpr(*category.columns, f"_ahead + _own AS {output_col}")


def expand_listing_pages(category: DataFrame) -> DataFrame:
    """Explode each category into one row per ``page_no``, with ``url`` set to that listing's URL.

    Page ranges are repartitioned in chunks, so a very large category is expanded by many tasks.
    """
    chunks = category.filter("last_page >= 1").selectExpr(
        "*", f"explode(sequence(1L, last_page, {PAGES_PER_CHUNK})) AS _first"
    )
    chunk_end = F.least(F.col("_first") + (PAGES_PER_CHUNK - 1), "last_page")
    return (
        chunks.repartition(parallelism(category.sparkSession), "id", "_first")
        .withColumn(
            "page_no", F.explode(F.sequence("_first", chunk_end).cast("array<int>"))
        )
        .withColumn(
            "url", listing_url(F.col("url"), F.col("page_no"), F.col("last_page"))
        )
        .drop("_first")
    )


def build_listing_queue(category: DataFrame) -> DataFrame:
    """Return the listing pages of the pending categories, numbered in crawl order.

    Positions come from a running total over categories before expansion, to avoid sorting pages.
    """
    pending = get_pending_categories(category).filter("last_page >= 1")
    queued = with_running_total_by_priority(pending, "queued", F.col("last_page"))
    return expand_listing_pages(queued).selectExpr(
        "id AS category_id",
        "page_no",
        "url",
        "queued - last_page + page_no AS queue_position",
    )


def near_listings(rows: DataFrame, category: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to the listing URLs of pending categories, without a shuffle.

    All matching rows are kept, but the result may include a few false positives.
    """
    return roughly_among(
        rows, get_pending_categories(category), strip_trailing_digits(F.col("url"))
    )


def match_listings(documents: DataFrame, category: DataFrame) -> DataFrame:
    """Join each document to the ``category_id`` of every category that has its URL as a listing.

    Each URL is parsed into a category URL and a page number, so the cost scales with the existing
    documents, even if broken pagination reports two billion pages. ``category`` comes from
    ``deduplicate_categories``, and its ``copies`` column is passed through.
    """
    candidates = documents.select("*", F.inline(listing_readings(F.col("url"))))
    categories_with_pages = category.filter("last_page >= 1").selectExpr(
        "id AS category_id",
        "url AS category_url",
        "last_page > 1 AS is_paged",
        "last_page AS _last",
        "copies",
    )
    return (
        candidates.withColumn("is_paged", F.col("page_no").isNotNull())
        .join(categories_with_pages, ["category_url", "is_paged"])
        .filter("coalesce(page_no, 1) <= _last")
        .select(*documents.columns, "category_id", "copies")
    )


def count_tasks_by_url(
    category: DataFrame, listing: DataFrame, product_task: DataFrame
) -> DataFrame:
    """Return one row per pending URL, with its task count for each stage in ``stages``.

    Each row of ``listing`` is weighted by its ``copies`` column.
    """
    urls_by_stage = {
        "category": get_pending_categories(category).selectExpr("url", "1 AS copies"),
        "listing": listing.select("url", "copies"),
        "product": product_task.selectExpr("url", "1 AS copies"),
    }
    stage_counts = (
        F.expr(
            f"named_struct('stage', '{stage}', 'tasks', sum(if(stage = '{stage}', copies, 0)))"
        )
        for stage in urls_by_stage
    )
    return (
        union_all(
            df.withColumn("stage", F.lit(stage)) for stage, df in urls_by_stage.items()
        )
        .groupBy("url")
        .agg(
            F.filter(F.array(*stage_counts), lambda stage: stage.tasks > 0).alias(
                "stages"
            )
        )
    )


def find_missing_documents(
    category: DataFrame, page: DataFrame, product: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find the pending URLs whose current document is missing or empty."""
    listing = expand_listing_pages(
        deduplicate_categories(get_pending_categories(category))
    )
    tasks = count_tasks_by_url(category, listing, get_product_tasks(page, product))
    # Non-empty HTML sorts after empty HTML, so this flag breaks ties just as the HTML itself would.
    latest = F.max(F.struct("fetched_at", (or_empty("html") != "").alias("has_html")))
    fetched = (
        get_initial_snapshots(snapshots)
        .groupBy("url")
        .agg(latest.has_html.alias("has_html"))
    )
    return (
        tasks.join(fetched, "url", "left")
        .filter("has_html IS NOT TRUE")
        .selectExpr(
            "url",
            "if(has_html IS NULL, 'never_fetched', 'no_html') AS reason",
            "inline(stages)",
        )
        .select("stage", "url", "reason", "tasks")
    )


def find_unusable_documents(
    category: DataFrame,
    page: DataFrame,
    product: DataFrame,
    snapshots: DataFrame,
    site: Site,
) -> DataFrame:
    """Find the pending URLs whose current document fails validation for its stage."""
    fetched = get_initial_snapshots(snapshots).select("url").distinct()
    listing = match_listings(
        fetched, deduplicate_categories(get_pending_categories(category))
    )
    tasks = materialize(
        count_tasks_by_url(category, listing, get_product_tasks(page, product))
    )
    documents = get_current_documents(snapshots, tasks).join(tasks, "url")
    parsed = parse_documents(documents, site, profile=True, readiness=True)
    error = (
        F.when(~F.col("has_html"), "no_html")
        .when(F.col("stage") == "category", F.col("profile_error"))
        .when(F.col("stage") == "product", F.col("product_error"))
    )
    return (
        parsed.select("*", F.inline("stages"))
        .select("stage", "url", error.alias("error"), "fetched_at", "tasks")
        .filter("error IS NOT NULL")
    )
