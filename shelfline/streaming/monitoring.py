"""Streaming jobs that monitor crawl progress, new links, price changes and fetch health."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.times import utc_hour
from shelfline.operators import extract, frontier, progress
from shelfline.operators.history import get_price_observations
from shelfline.operators.joins import semi_join, join_summary, roughly_among
from shelfline.operators.ordering import OrderedGroups
from shelfline.operators.products import SCRAPE_ORDER
from shelfline.operators.snapshots import get_initial_snapshots
from shelfline.schemas import PAGE, PRODUCT, RESPONSE, SCRAPE, SNAPSHOT, Table
from shelfline.session import materialize, run_concurrently
from shelfline.site import SHOP, Site
from shelfline.sources.store import TableStore
from shelfline.streaming.runner import TriggerConfig, Stream

CATEGORY_STATUS = Table(
    "category_status",
    "category_id bigint, done bigint, total bigint, progress int",
    key=("category_id",),
)
PENDING_PAGE = Table(
    "awaited_page",
    "page_id bigint, category_id bigint, url string, done bigint, total bigint",
    key=("page_id",),
)
PRICE_OBSERVATION = Table(
    "price_sighting", "url string, scraped_at timestamp, scrape_id bigint, price string"
)
PRICE_CHANGE = Table(
    "price_change",
    "scrape_id bigint, url string, changed_at timestamp, old_price string, new_price string",
    key=("scrape_id",),
)
SEEN_RESPONSE = Table(
    "seen_response", "hour_start timestamp, url string, digest string"
)
HEALTH_COUNTS = ("fetches", "urls", "no_answer", "http_errors", "body_bytes")
FETCH_HEALTH = Table(
    "fetch_health",
    "hour_start timestamp, " + ", ".join(f"{count} bigint" for count in HEALTH_COUNTS),
    key=("hour_start",),
)


def _increment_counts(
    store: TableStore, table: Table, increments: DataFrame, *count_columns: str
) -> DataFrame:
    """Return the stored ``count_columns`` plus ``increments``, for the incremented keys only."""
    key_columns = list(table.key)
    sums = [F.sum(column).alias(column) for column in count_columns]
    deltas = increments.groupBy(*key_columns).agg(*sums)
    stored = (
        store.read(table).select(*deltas.columns).join(deltas, key_columns, "left_semi")
    )
    return deltas.unionByName(stored).groupBy(*key_columns).agg(*sums)


def stream_category_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each category's progress after every batch of product documents, and return it.

    Each pending page's contribution to the counts is precomputed once, so a batch only needs to
    find which of those pages have become ready.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "category_progress", pace)
    if stream.is_new:
        page = store.read(PAGE)
        product = store.read(PRODUCT)
        run_concurrently(
            spark,
            lambda: store.replace(
                CATEGORY_STATUS.name, progress.category_progress(page, product)
            ),
            lambda: store.replace(
                PENDING_PAGE.name, _compute_progress_deltas(page, product)
            ),
        )

    def process_batch(batch: DataFrame) -> None:
        pending = store.read(PENDING_PAGE)
        documents = semi_join(
            roughly_among(batch, pending, "url").distinct(), pending, ["url"]
        )
        ready = extract.scan_loaded_pages(documents, site, {})
        scraped = materialize(semi_join(pending, ready, ["url"]))
        status = _increment_counts(store, CATEGORY_STATUS, scraped, "done", "total")
        run_concurrently(
            spark,
            lambda: store.merge(
                CATEGORY_STATUS, status.withColumn("progress", progress.percent_done())
            ),
            lambda: store.delete(PENDING_PAGE, scraped),
        )

    snapshots = get_initial_snapshots(stream.follow(SNAPSHOT)).select("url", "html")
    stream.apply(
        snapshots.filter(extract.may_match("html", site.rules["ready"])), process_batch
    )
    return store.read(CATEGORY_STATUS)


def _compute_progress_deltas(page: DataFrame, product: DataFrame) -> DataFrame:
    """Compute how much scraping each pending page will add to its category's counts.

    ``done`` always increases by one. ``total`` increases only if the page already has products
    and none of them has the page's url.
    """
    tasks = frontier.get_product_tasks(page, product)
    page_products = product.join(
        tasks.selectExpr("page_id", "url AS page_url"), "page_id"
    )
    page_flags = page_products.groupBy("page_id").agg(
        F.expr("bool_and(url <> page_url) AS only_others")
    )
    return tasks.join(page_flags, "page_id", "left").selectExpr(
        "page_id",
        "category_id",
        "url",
        "1L AS done",
        "bigint(only_others IS TRUE) AS total",
    )


def stream_link_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each product link to ``link_log.parquet`` when first seen, and return the log."""
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "link_log", pace)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["link"].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    documents = get_initial_snapshots(stream.follow(SNAPSHOT)).drop("state")
    links = extract.listings(documents, site).selectExpr(
        "explode(links) AS link", "url AS listing_url", "fetched_at AS seen_at"
    )
    # Streaming deduplication has no map-side step, so deduplicate Arrow batches before the shuffle.
    new_links = links.mapInArrow(deduplicate_batches, links.schema).dropDuplicates(
        ["link"]
    )
    path = f"{store.output_dir}/link_log.parquet"
    stream.run(new_links.writeStream.format("parquet").option("path", path))
    return spark.read.schema(links.schema).parquet(path)


def stream_price_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Keep the price change table up to date, and return it.

    A late record is placed in event-time order, which can insert, update or delete the price
    change that follows it.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "price_changes", pace, PRICE_OBSERVATION, PRICE_CHANGE)

    def process_batch(batch: DataFrame) -> None:
        history = store.read_near(PRICE_OBSERVATION, batch, "url")
        new_observations = store.merge(
            PRICE_OBSERVATION, batch.distinct().join(history, "scrape_id", "left_anti")
        )
        observations = materialize(_with_price_history(new_observations, history))
        affected = (
            OrderedGroups(observations, ["url"], SCRAPE_ORDER)
            .neighbours(observations, "price", "is_new")
            .filter("is_new OR previous.is_new")
            .selectExpr(
                "*",
                "scraped_at AS changed_at",
                "previous.price AS old_price",
                "price AS new_price",
            )
        )
        store.merge(PRICE_CHANGE, affected.filter("old_price <> new_price"))
        store.delete(
            PRICE_CHANGE, affected.filter("old_price = new_price AND NOT is_new")
        )

    stream.apply(get_price_observations(stream.follow(SCRAPE)), process_batch)
    return store.read(PRICE_CHANGE)


def _with_price_history(new_observations: DataFrame, history: DataFrame) -> DataFrame:
    """Union ``new_observations`` with the relevant ``history``, adding an ``is_new`` flag.

    Each url's history is included from the last observation before its earliest new one.
    """
    earliest_new = new_observations.groupBy("url").agg(
        F.min("scraped_at").alias("since")
    )
    url_history = join_summary(history, earliest_new, ["url"])
    preceding = (
        url_history.filter("scraped_at < since")
        .groupBy("url")
        .agg(F.max(F.struct(*SCRAPE_ORDER, "price")).alias("last"))
        .select("url", "last.*")
    )
    relevant_history = preceding.unionByName(
        url_history.filter("scraped_at >= since").drop("since")
    )
    return new_observations.withColumn("is_new", F.lit(True)).unionByName(
        relevant_history.withColumn("is_new", F.lit(False))
    )


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly counts of fetches, urls, failures and bytes, and return them.

    Responses are deduplicated by digest, so their bodies are never shuffled or stored.
    """
    store = TableStore(spark, input_dir, output_dir)
    stream = Stream(store, "fetch_health", pace, SEEN_RESPONSE, FETCH_HEALTH)
    digest_input = (
        "struct(unix_micros(fetched_at), status, content_type, sha2(body, 256))"
    )
    by_hour = stream.follow(RESPONSE).withColumn("hour_start", utc_hour("fetched_at"))
    responses = by_hour.selectExpr(
        "hour_start",
        "url",
        f"sha2(to_json({digest_input}), 256) AS digest",
        "status",
        "coalesce(length(body), 0) AS body_bytes",
    )
    key_columns = ["hour_start", "url"]

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(batch.distinct())
        seen = semi_join(
            store.read_near(SEEN_RESPONSE, incoming, "url"), incoming, key_columns
        )
        new_responses = incoming.join(seen, SEEN_RESPONSE.columns, "left_anti")
        increments = (
            new_responses.groupBy(*key_columns)
            .agg(
                F.count("*").alias("fetches"),
                F.count_if(F.col("status").isNull()).alias("no_answer"),
                F.count_if(F.col("status") >= 400).alias("http_errors"),
                F.sum("body_bytes").alias("body_bytes"),
            )
            .join(
                seen.selectExpr(*key_columns, "0 AS urls").distinct(),
                key_columns,
                "left",
            )
            .fillna({"urls": 1})
        )
        hourly_counts = _increment_counts(
            store, FETCH_HEALTH, increments, *HEALTH_COUNTS
        )
        run_concurrently(
            spark,
            lambda: store.merge(FETCH_HEALTH, hourly_counts),
            lambda: store.merge(SEEN_RESPONSE, new_responses),
        )

    stream.apply(responses, process_batch)
    return store.read(FETCH_HEALTH)
