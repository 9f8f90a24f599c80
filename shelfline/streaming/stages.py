"""Crawl stages applied to a single micro-batch.

Facts extracted from documents arrive with the batch, from keyed state. The page, product and size
tables are each scanned once for rows that may match the batch, and only affected rows are merged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.navigation import is_template_candidate
from shelfline.functions.sizes import size_availability
from shelfline.operators import categories, frontier, pages, products
from shelfline.operators.ids import assign_ids, is_assigned_after
from shelfline.operators.joins import (
    semi_join,
    upsert_by_id,
    build_bloom_filter,
    roughly_among,
    union_all,
)
from shelfline.operators.products import PRODUCT_KEY
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE, SUBMISSION, Table
from shelfline.session import materialize, run_concurrently
from shelfline.sources.store import TableStore
from shelfline.streaming.facts import PRODUCT_FACT, PROFILE_FACT, FactBatch
from shelfline.streaming.runner import Stream

REJECTED_SUBMISSION = Table(
    "rejected_submission", f"{SUBMISSION.ddl}, error string", key=("id",)
)
DOCUMENT_ERROR = Table(
    "document_error",
    "stage string, url string, fetched_at timestamp, error string",
    key=("stage", "url", "fetched_at", "error"),
)
# Every failed fetch, kept to backfill errors for categories or pages that are added later.
FAILED_FETCH = Table("failed_fetch", DOCUMENT_ERROR.ddl)
# Category URLs as originally submitted; profiling overwrites them in the catalog.
SUBMITTED_URL = Table("submitted_url", "url string")
# Every listing link, kept to backfill categories that are registered or profiled later.
KNOWN_LINK = Table("known_link", "url string, link string, seen_at timestamp")


def init_pending_pages(stream: Stream) -> None:
    """On the first run, record the pending pages and each table's id high-water mark."""
    if not stream.is_new:
        return
    store = stream.store
    tables = (PAGE, PRODUCT, SIZE)
    pending_df = store.read(PAGE).filter("NOT is_done").select("id", "url")
    snapshots = {
        "followed_page": pending_df,
        "followed_urls": build_bloom_filter(pending_df, "url"),
    }
    _, *last_ids = run_concurrently(
        store.spark,
        lambda: store.replace_all(
            {stream.own(name): df for name, df in snapshots.items()}
        ),
        *(partial(store.last_id, table) for table in tables),
    )
    stream.note["last_ids"] = {
        table.name: last_id for table, last_id in zip(tables, last_ids)
    }


def _is_added_since_start(stream: Stream, table: Table) -> Column:
    """Return a predicate matching rows inserted since the stream first started."""
    return is_assigned_after(stream.note["last_ids"][table.name])


def register(store: TableStore, submissions_df: DataFrame) -> DataFrame:
    """Insert the submitted categories that don't exist yet and return them."""
    submissions_df = materialize(submissions_df.distinct())
    store.merge(
        REJECTED_SUBMISSION, categories.get_rejected_submissions(submissions_df)
    )
    existing_df = store.read_near(CATEGORY, submissions_df, "id")
    return store.merge(
        CATEGORY, categories.build_new_categories(existing_df, submissions_df)
    )


def profile_categories(
    store: TableStore, batch: FactBatch, registered_df: DataFrame
) -> DataFrame:
    """Profile the categories that are new or whose document has arrived, and return them.

    A template chain can lead to URLs outside the batch, so profiles are also persisted to a table.
    That table is read only when the batch has a category to profile.
    """
    urls_df = _union_urls(registered_df, store.merge(PROFILE_FACT, batch.profiles()))
    pending_df = materialize(
        semi_join(
            frontier.get_pending_categories(store.read(CATEGORY)), urls_df, ["url"]
        )
    )
    if pending_df.isEmpty():
        return pending_df.filter("false")
    profiled_df = categories.apply_profiles_until_stable(
        pending_df, store.read(PROFILE_FACT), F.col("fetched_at")
    )
    return store.merge(CATEGORY, profiled_df)


def record_profile_errors(
    stream: Stream, batch: FactBatch, registered_df: DataFrame
) -> None:
    """Record profiling errors for original category URLs and for template candidates."""
    store = stream.store
    failures_df = batch.failures("category", "profile_error")
    store.merge(SUBMITTED_URL, registered_df)
    tracked_df = _union_urls(
        frontier.get_pending_categories(stream.start.read(CATEGORY)),
        store.read_near(SUBMITTED_URL, failures_df, "url"),
        failures_df.filter(is_template_candidate(F.col("url"))),
    )
    record_errors(store, "category", failures_df, tracked_df, registered_df)


def record_errors(
    store: TableStore,
    stage: str,
    failures_df: DataFrame,
    tracked_df: DataFrame,
    newly_tracked_df: DataFrame,
) -> None:
    """Record failures for tracked URLs and backfill earlier failures for newly tracked ones."""
    previous_df = store.read_near(FAILED_FETCH, newly_tracked_df, "url").filter(
        F.col("stage") == stage
    )
    current_df = semi_join(store.merge(FAILED_FETCH, failures_df), tracked_df, ["url"])
    store.merge(
        DOCUMENT_ERROR,
        current_df.unionByName(
            semi_join(previous_df, newly_tracked_df, ["url"])
        ).distinct(),
    )


def record_links(
    store: TableStore, batch: FactBatch, profiled_df: DataFrame
) -> DataFrame:
    """Store the batch's links; return the new ones plus all links of the profiled categories."""
    incoming_df = (
        batch.listings()
        .select("url", F.explode("links").alias("link"), "seen_at")
        .groupBy("url", "link")
        .agg(F.min("seen_at").alias("seen_at"))
    )
    existing_df = store.read_near(KNOWN_LINK, batch.listings(), "url")
    new_links_df = store.merge(
        KNOWN_LINK, incoming_df.join(existing_df, ["url", "link"], "left_anti")
    )
    links_df = new_links_df.unionByName(
        frontier.near_listings(store.read(KNOWN_LINK), profiled_df)
    )
    return pages.get_category_links(
        store.read(CATEGORY),
        links_df.selectExpr("url", "array(link) AS links", "seen_at"),
    )


def discover(stream: Stream, links_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Insert pages for new links, backdate pages of late-arriving listings, and return both."""
    new_pages_df = pages.new_pages(pages_df, links_df, stream.store.last_id(PAGE))
    backdated_df = (
        pages_df.filter(_is_added_since_start(stream, PAGE))
        .join(links_df, ["category_id", "url"])
        .filter("seen_at < created_at")
        .withColumn("created_at", F.col("seen_at"))
        .select(*PAGE.columns)
    )
    return stream.store.merge(PAGE, new_pages_df.unionByName(backdated_df))


def filter_tracked_pages(
    stream: Stream, pages_df: DataFrame, urls_df: DataFrame
) -> DataFrame:
    """Return the pages that were pending when the stream started or were discovered since.

    ``pages_df`` must already be prefiltered by ``urls_df``.
    """
    initial_df = roughly_among(
        stream.store.read(stream.own("followed_page")), urls_df, "url"
    )
    flagged_df = pages_df.join(
        initial_df.selectExpr("id", "true AS was_pending"), "id", "left"
    )
    return flagged_df.filter(
        F.col("was_pending") | _is_added_since_start(stream, PAGE)
    ).drop("was_pending")


def scrape(stream: Stream, pages_df: DataFrame, facts_df: DataFrame) -> None:
    """Upsert products and sizes from ``facts_df`` and mark the matching pages as done."""
    store = stream.store
    tasks_df = pages_df.selectExpr("id AS page_id", "url")
    products_df = store.read_near(PRODUCT, tasks_df, "url")
    existing_df = products_df.select(*PRODUCT_KEY, "id", "created_at", "retry")
    keys_df = tasks_df.join(facts_df, "url", "left_semi").join(
        existing_df, PRODUCT_KEY, "left"
    )
    # The facts span all batches, so they alone set the timestamps of products this stream inserted.
    added_by_stream = _is_added_since_start(stream, PRODUCT)
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    columns = {
        "is_done": F.lit(True),
        "retry": F.expr("coalesce(retry, 0S)"),
        "created_at": F.when(added_by_stream, first_at).otherwise(F.col("created_at")),
        "updated_at": F.when(~added_by_stream | (first_at < last_at), last_at),
    }
    upserts_df = assign_ids(keys_df, PRODUCT_KEY, store.last_id(PRODUCT)).join(
        facts_df, "url"
    )

    def merge_products() -> None:
        scraped_df = store.merge(PRODUCT, upserts_df.withColumns(columns))
        product_ids_df = scraped_df.selectExpr("id AS product_id", "url")
        availability_df = product_ids_df.join(facts_df, "url").select(
            "product_id", F.inline(size_availability("all_size", "disabled_size"))
        )
        sizes_df = store.read_near(SIZE, product_ids_df, "product_id")
        store.merge(
            SIZE,
            products.get_size_upserts(sizes_df, availability_df, store.last_id(SIZE)),
        )

    completed_df = pages_df.filter("NOT is_done").join(facts_df, "url", "left_semi")
    mark_pages_done = partial(
        store.merge, PAGE, completed_df.withColumn("is_done", F.lit(True))
    )
    run_concurrently(store.spark, merge_products, mark_pages_done)


def discover_and_scrape(
    stream: Stream, batch: FactBatch, links_df: DataFrame, has_old_links: bool = False
) -> None:
    """Add pages for ``links_df``, then scrape them along with the pages of the batch's documents.

    Keyed state is looked up only for links in the batch's own listings. With ``has_old_links``,
    product facts are also persisted to a table, which is read only when a batch discovers a page
    through a link from an earlier batch.
    """
    store = stream.store
    links_df = materialize(links_df)
    urls_df, facts_df = _union_urls(batch.urls(), links_df), materialize(
        batch.products()
    )
    pages_df = materialize(store.read_near(PAGE, urls_df, "url"))
    discovered_df = discover(stream, links_df, pages_df)
    tracked_df = materialize(
        filter_tracked_pages(stream, upsert_by_id(pages_df, discovered_df), urls_df)
    )
    if has_old_links:
        store.merge(PRODUCT_FACT, facts_df)
        looked_up_df = _union_urls(
            batch.listings().selectExpr("explode(links) AS url"), facts_df
        )
        if not (
            missing_df := materialize(
                discovered_df.join(looked_up_df, "url", "left_anti")
            )
        ).isEmpty():
            stored_facts_df = semi_join(
                store.read_near(PRODUCT_FACT, missing_df, "url"), missing_df, ["url"]
            )
            facts_df = facts_df.unionByName(materialize(stored_facts_df))
    failures_df = batch.failures("product", "product_error")
    run_concurrently(
        store.spark,
        lambda: scrape(stream, tracked_df, facts_df),
        lambda: record_errors(store, "product", failures_df, tracked_df, discovered_df),
    )


def _union_urls(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("url") for df in dfs)
