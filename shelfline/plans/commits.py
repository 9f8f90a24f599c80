"""Apply browser scrape records in atomic commits that write and log only the changed rows."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.times import timestamp_literal
from shelfline.operators import change_log, pages, products
from shelfline.operators.change_log import CHANGE_LOG
from shelfline.schemas import PAGE, PRODUCT, SCRAPE, SIZE, Table
from shelfline.session import materialize, scratch_scope, run_concurrently
from shelfline.sources.store import TableStore

DEFAULT_BOUNDARIES = (
    datetime(2024, 3, 27, tzinfo=UTC),
    datetime(2024, 3, 28, tzinfo=UTC),
)

APPLIED_SCRAPE = Table("applied_scrape", "commit_no int, scrape_id bigint")
REJECTED_SCRAPE = Table("refused_scrape", f"commit_no int, reason string, {SCRAPE.ddl}")


def commit_scrape_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = DEFAULT_BOUNDARIES,
) -> DataFrame:
    """Apply scrape records in one atomic commit per time window and return the change log.

    A new window starts at each of the ``boundaries``. Its commit contains the changed products,
    sizes and pages, their change log entries, and in ``refused_scrape`` any records not fully
    applied: a record for an unknown page changes nothing, and one whose size label is too long
    updates only its product.

    The job is idempotent: no record is applied twice, so it is safe to rerun after an interrupted
    or successful run. Late-arriving records go into new commits that continue the numbering.
    """
    store = TableStore(spark, input_dir, output_dir)
    window_bounds = [None, *sorted(boundaries), None]
    for table in (CHANGE_LOG, APPLIED_SCRAPE, REJECTED_SCRAPE):
        if table.name not in store.tables:
            store.declare(table)
    scrapes = store.read(SCRAPE)
    scraped_at = F.col("scraped_at")
    unapplied = scrapes.select("scrape_id", scraped_at).join(
        store.read(APPLIED_SCRAPE), "scrape_id", "anti"
    )
    pending, last_commit, *_ = run_concurrently(
        spark,
        lambda: materialize(unapplied.distinct()),
        lambda: store.read(APPLIED_SCRAPE).agg(F.max("commit_no")).first()[0] or 0,
        *(partial(store.last_id, table) for table in (PRODUCT, SIZE)),
    )
    for window_no, (start, end) in enumerate(pairwise(window_bounds), 1):
        in_window = F.lit(True)
        if start:
            in_window &= scraped_at >= timestamp_literal(start)
        if end:
            in_window &= scraped_at < timestamp_literal(end)
        if not pending.filter(in_window).isEmpty():
            last_commit = max(window_no, last_commit + 1)
            with scratch_scope(spark):
                _apply_commit(
                    store,
                    scrapes.filter(in_window).join(pending, "scrape_id", "left_semi"),
                    last_commit,
                )
            store.commit()
    return store.read(CHANGE_LOG)


def _apply_commit(store: TableStore, scrapes: DataFrame, commit_no: int) -> None:
    """Upsert one commit's rows. Stored rows are pruned by the keys in ``scrapes`` before shuffling."""
    page, product = run_concurrently(
        store.spark,
        lambda: materialize(
            store.read_near(PAGE, scrapes.selectExpr("page_id AS id"), "id")
        ),
        lambda: materialize(store.read_near(PRODUCT, scrapes, "page_id")),
    )
    product_upserts = products.get_browser_product_upserts(
        scrapes, page, product, store.last_id(PRODUCT)
    )
    product_diff = materialize(change_log.diff_rows(PRODUCT, product, product_upserts))
    valid_scrapes = scrapes.filter(~change_log.has_long_label())
    size = store.read_near(
        SIZE, product_diff.selectExpr("id AS product_id"), "product_id"
    )
    changed_rows = {
        PAGE: pages.mark_scraped_pages_done(page, valid_scrapes),
        PRODUCT: product_diff.filter("is_new OR changed_columns <> ''"),
        SIZE: materialize(
            products.get_browser_size_upserts(
                valid_scrapes, product_diff, size, store.last_id(SIZE)
            )
        ),
    }
    audit_rows = {
        CHANGE_LOG: change_log.entries(*changed_rows.values(), product_diff),
        REJECTED_SCRAPE: change_log.get_rejected_scrapes(scrapes, page),
        APPLIED_SCRAPE: scrapes.select("scrape_id").distinct(),
    }
    audit_with_commit_no = {
        table: rows.withColumn("commit_no", F.lit(commit_no))
        for table, rows in audit_rows.items()
    }
    store.merge_all(changed_rows | audit_with_commit_no)
