"""Catalog maintenance jobs that run outside the crawl cycle. Each job writes only the changed rows,
in a single commit.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from shelfline.operators import (
    categories,
    edits,
    extract,
    frontier,
    history,
    pages,
    products,
)
from shelfline.operators.edits import RECEIPT
from shelfline.operators.joins import semi_join, get_flag_updates, union_all
from shelfline.operators.snapshots import get_current_documents
from shelfline.schemas import (
    CATEGORY,
    PAGE,
    PRODUCT,
    REKEY,
    REMOVAL,
    SCRAPE,
    SIZE,
    SNAPSHOT,
    SUBMISSION,
)
from shelfline.session import materialize, run_concurrently
from shelfline.site import SHOP, Site
from shelfline.sources.store import TableStore


def upsert_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert products from browser scrapes (last write wins) and return the product table."""
    store = TableStore(spark, input_dir, output_dir)
    _merge_browser_products(store)
    store.commit()
    return store.read(PRODUCT)


def _merge_browser_products(store: TableStore) -> DataFrame:
    scrapes, page, product = map(store.read, (SCRAPE, PAGE, PRODUCT))

    def merge_products() -> DataFrame:
        upserts = products.get_browser_product_upserts(
            scrapes, page, product, store.last_id(PRODUCT)
        )
        return store.merge(PRODUCT, upserts)

    orphans = products.find_orphan_scrapes(scrapes, page)
    return run_concurrently(
        store.spark,
        merge_products,
        lambda: store.replace("quarantined_scrape", orphans),
    )[0]


def upsert_sizes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert products and sizes from browser scrapes and return sizes with their product keys."""
    store = TableStore(spark, input_dir, output_dir)
    scrapes = store.read(SCRAPE)
    size = store.read(SIZE)
    product_upserts = _merge_browser_products(store)
    store.merge(
        SIZE,
        products.get_browser_size_upserts(
            scrapes, product_upserts, size, store.last_id(SIZE)
        ),
    )
    store.commit()
    sizes = products.with_product_key(store.read(SIZE), store.read(PRODUCT))
    return sizes.select("id", "page_id", "url", "value", "available")


def mark_pages_done(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark every page with a browser scrape as done and return the page table."""
    store = TableStore(spark, input_dir, output_dir)
    store.merge(
        PAGE, pages.mark_scraped_pages_done(store.read(PAGE), store.read(SCRAPE))
    )
    store.commit()
    return store.read(PAGE)


def repair_interrupted_scrapes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
) -> DataFrame:
    """Complete scrapes that wrote a product but not its sizes or the page's done flag.

    Returns each affected page, whether it could be repaired from its document, and the number of
    sizes inserted and updated.
    """
    store = TableStore(spark, input_dir, output_dir)
    page, product, size = map(store.read, (PAGE, PRODUCT, SIZE))
    interrupted = frontier.get_interrupted_pages(page, product)
    extracted_sizes = extract.sizes(
        get_current_documents(store.read(SNAPSHOT), frontier.get_pending_pages(page)),
        site,
    )
    repairs = materialize(interrupted.join(extracted_sizes, "url", "left"))
    exploded_sizes = repairs.selectExpr("product_id", "inline(sizes)")
    size_upserts = materialize(
        products.get_size_upserts(size, exploded_sizes, store.last_id(SIZE))
    )
    completed_pages = pages.mark_scraped_pages_done(
        page, repairs.filter("sizes IS NOT NULL")
    )
    store.merge_all({SIZE: size_upserts, PAGE: completed_pages})
    store.commit()
    counts = size_upserts.groupBy("product_id").agg(
        F.count_if("is_new").alias("sizes_added"),
        F.count_if(~F.col("is_new")).alias("sizes_changed"),
    )
    return (
        repairs.join(counts, "product_id", "left")
        .fillna(0)
        .selectExpr(
            "page_id",
            "product_id",
            "sizes IS NOT NULL AS repaired",
            "sizes_added",
            "sizes_changed",
        )
    )


def reopen_changed_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
) -> DataFrame:
    """Reset pages to pending if their product has changed in the shop, and return those pages.

    The crawl never revisits a completed page, so prices would otherwise go stale.
    """
    store = TableStore(spark, input_dir, output_dir)
    page = store.read(PAGE)
    product = store.read(PRODUCT)
    matched_products = product.join(
        page.selectExpr("id AS page_id", "url"), products.PRODUCT_KEY, "left_semi"
    )
    documents = get_current_documents(
        store.read(SNAPSHOT), product, with_thumbnail=True
    )
    outdated = history.find_outdated_products(
        matched_products, extract.products(documents, site)
    )
    reopened = materialize(outdated.selectExpr("page_id", "id AS product_id", "url"))
    store.merge_all(
        {
            PAGE: get_flag_updates(page, "is_done", False, reopened.select("page_id")),
            PRODUCT: get_flag_updates(
                product, "is_done", False, reopened.select("product_id")
            ),
        }
    )
    store.commit()
    return reopened


def retire_vanished_sizes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark delisted sizes as unavailable and return the size table.

    An upsert leaves these sizes in their last known state, so feeds would keep offering them.
    """
    store = TableStore(spark, input_dir, output_dir)
    scrapes, product, size = map(store.read, (SCRAPE, PRODUCT, SIZE))
    delisted = history.find_delisted_sizes(scrapes, product, size)
    store.merge(
        SIZE, get_flag_updates(size, "available", False, delisted.select("size_id"))
    )
    store.commit()
    return store.read(SIZE)


def complete_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rule: str = "any",
) -> DataFrame:
    """Set each category's done flag to whether ``any`` or ``all`` of its pages are done.

    Returns the completion flags for both rules.
    """
    if rule not in categories.COMPLETION_RULES:
        raise ValueError(f"rule must be one of {list(categories.COMPLETION_RULES)}")
    store = TableStore(spark, input_dir, output_dir)
    flagged = categories.with_completion_flags(store.read(CATEGORY), store.read(PAGE))
    changed = flagged.filter(f"is_done <> done_{rule}")
    store.merge(CATEGORY, changed.withColumn("is_done", F.col(f"done_{rule}")))
    store.commit()
    return flagged.select("id", "done_any", "done_all")


def remove_categories(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete the requested categories and return the IDs of the remaining catalog rows."""
    store = TableStore(spark, input_dir, output_dir)
    requested_ids = store.read(REMOVAL).selectExpr("category_id AS id")
    existing_ids = semi_join(store.read(CATEGORY).select("id"), requested_ids, ["id"])
    _delete_categories(store, existing_ids)
    store.commit()
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"bigint({table.parent_column or 'NULL'}) AS parent_id",
        )
        for table, df in store.catalog().items()
    )


def _delete_categories(store: TableStore, category_ids: DataFrame) -> None:
    deletes_by_table = categories.filter_catalog_by_category(
        store.catalog(), category_ids
    )
    run_concurrently(
        store.spark,
        *(partial(store.delete, *item) for item in deletes_by_table.items()),
    )


def edit_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    add_urls: list[str] | None = None,
    remove_ids: list[int] | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Add category URLs with generated IDs, remove categories, and return the receipts.

    Commands come from ``add_urls`` and ``remove_ids``, or from the submission and removal logs if
    neither is given. Logged commands are processed once per output directory, even across reruns.
    """
    store = TableStore(spark, input_dir, output_dir)
    from_logs = add_urls is None and remove_ids is None
    table = RECEIPT if from_logs else RECEIPT._replace(name=f"direct_{RECEIPT.name}")
    if not from_logs or table.name not in store.tables:
        store.declare(table)
    if from_logs:
        submissions = store.read(SUBMISSION)
        removals = store.read(REMOVAL)
    else:
        submissions = spark.createDataFrame(
            enumerate(add_urls or [], 1), "id bigint, url string"
        )
        submissions = submissions.withColumn(
            "submitted_at", timestamp_literal(run_time)
        )
        removals = spark.createDataFrame(zip(remove_ids or []), "category_id bigint")
    processed = store.read(table)
    catalog = store.catalog()
    commands = materialize(
        edits.build_commands(submissions, removals).join(
            processed, [*table.key], "left_anti"
        )
    )
    last_id = edits.last_category_id(catalog, store.notes.get("last_category_id", 0))
    receipts = materialize(edits.build_receipts(commands, catalog, last_id))
    added = receipts.filter("outcome = 'added'").withColumnRenamed("new_id", "id")
    _delete_categories(store, receipts.filter("outcome = 'removed'").select("ref"))
    new_categories = categories.build_new_categories(catalog[CATEGORY], added)
    store.merge_all({CATEGORY: new_categories, table: receipts})
    store.commit(last_category_id=last_id + added.count())
    return store.read(table)


def rekey_categories(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap category IDs in categories and pages, and return each row's resulting category ID."""
    store = TableStore(spark, input_dir, output_dir)
    validated = materialize(
        categories.validate_rekeys(store.read(CATEGORY), store.read(REKEY))
    )
    accepted = validated.filter("error IS NULL")
    key_columns = {CATEGORY: "id", PAGE: "category_id"}
    rekeyed = {
        table: categories.rekey(
            store.read(table).withColumn("row_id", F.col("id")), column, accepted
        )
        for table, column in key_columns.items()
    }
    outputs = {table: df.drop("row_id") for table, df in rekeyed.items()}
    store.publish(outputs | {"rejected_rekey": validated.filter("error IS NOT NULL")})
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            f"{key_columns[table]} AS category_id",
        )
        for table, df in rekeyed.items()
    )
