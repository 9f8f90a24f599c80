"""Streaming jobs for admin requests: category submissions, removals and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import categories, feed
from shelfline.operators.export_requests import validate_requests
from shelfline.schemas import (
    CATALOG,
    CATEGORY,
    EXPORT_REQUEST,
    REMOVAL,
    SUBMISSION,
    Table,
)
from shelfline.session import materialize, run_concurrently
from shelfline.sources.feed_files import write_feeds
from shelfline.sources.store import TableStore
from shelfline.streaming.runner import TriggerConfig, Stream
from shelfline.streaming.stages import REJECTED_SUBMISSION

EXPORT_MANIFEST = Table(
    "export_manifest",
    "request_id bigint, category_id bigint, outcome string, products bigint, records bigint, "
    "price_errors bigint, feed_bytes bigint, files string",
)


def stream_category_admin(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply submissions and removals as they arrive, and return each category with its row counts.

    The state holds each id's submission and latest removal, so they may arrive in either order.
    A removal deletes a category that existed when the stream started, or one submitted at or
    before the time of the removal.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "category_admin", pace, REJECTED_SUBMISSION)
    removals = stream.follow(REMOVAL).selectExpr(
        "category_id AS id", "requested_at AS removed_at"
    )
    requests = (
        stream.follow(SUBMISSION)
        .unionByName(removals, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("url", "submitted_at", "removed_at")
            )
        )
    )
    stream.apply(
        requests, lambda batch: _apply_category_requests(stream, materialize(batch))
    )
    return categories.with_row_counts(*store.catalog().values())


def _apply_category_requests(stream: Stream, requests: DataFrame) -> None:
    """Insert or delete the categories in ``requests``, cascading deletes to their child rows."""
    store = stream.store
    initial_ids = stream.start.read_near(CATEGORY, requests, "id").selectExpr(
        "id", "true AS was_stored"
    )
    was_added_before_removal = categories.url_error("url").isNull() & F.expr(
        "submitted_at <= removed_at"
    )
    is_removed = (
        F.expr("was_stored AND removed_at IS NOT NULL") | was_added_before_removal
    )
    flagged = initial_ids.join(requests, "id", "right").withColumn(
        "is_removed", is_removed
    )

    category = store.read_near(CATEGORY, requests, "id")
    child_tables = store.read_below(
        requests.filter("removed_at IS NOT NULL").selectExpr("id AS category_id")
    )
    removed_ids = flagged.filter("is_removed").select("id")
    rows_to_delete = categories.filter_catalog_by_category(
        dict(zip(CATALOG, (category, *child_tables))), removed_ids
    )
    rejected = categories.get_rejected_submissions(
        requests.filter("submitted_at IS NOT NULL")
    )
    store.merge(
        CATEGORY,
        categories.build_new_categories(
            category, flagged.filter("is_removed IS NOT TRUE")
        ),
    )
    run_concurrently(
        store.spark,
        partial(store.merge, REJECTED_SUBMISSION, rejected),
        *(partial(store.delete, table, rows) for table, rows in rows_to_delete.items()),
    )


def stream_export_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    part_records: int = feed.RECORDS_PER_PART,
) -> DataFrame:
    """Write one feed per incoming request, exactly once, and return the manifest.

    A feed is committed once its glob pattern is recorded in the manifest's ``files`` column.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "export_requests", pace, EXPORT_MANIFEST)
    key_columns = ["request_id", "category_id"]

    def process_batch(batch: DataFrame) -> None:
        processed = store.read_near(EXPORT_MANIFEST, batch, "request_id")
        requests = materialize(
            validate_requests(batch).join(processed, "request_id", "left_anti")
        )
        accepted = requests.filter("accepted")
        blocks = feed.build_feed_blocks(accepted, *store.read_below(accepted))
        folder = store.new_folder("feeds")
        written_feeds = write_feeds(blocks, key_columns, folder, part_records)
        file_glob = F.concat(F.lit(f"{folder}/"), "location", F.lit("/*.csv"))
        manifest = (
            requests.join(written_feeds, key_columns, "left")
            .fillna(0)
            .withColumn("outcome", F.expr("if(accepted, 'exported', 'rejected')"))
            .withColumn("files", F.when(F.col("accepted"), file_glob))
        )
        store.merge(EXPORT_MANIFEST, manifest)

    stream.apply(stream.follow(EXPORT_REQUEST), process_batch)
    return store.read(EXPORT_MANIFEST).drop("files")
