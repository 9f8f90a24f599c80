"""Snapshot log operations: decoding, latest-version lookup, compaction and freshness."""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty
from shelfline.functions.times import MICROS_PER_HOUR, timestamp_literal
from shelfline.operators.joins import semi_join, join_summary, roughly_among, union_all
from shelfline.operators.ordering import OrderedGroups
from shelfline.schemas import INITIAL_STATE, SECOND_THUMBNAIL_STATE
from shelfline.session import materialize, get_scan_size_bytes

# Log rows per broadcast bitmap, packed 64 per word. Logs up to SMALL_LOG_BYTES skip the row count.
BITMAP_ROWS = 1 << 27
SMALL_LOG_BYTES = 1 << 25

_FETCH_KEY = ["url", "state", "fetched_at"]

# A DataFrame of URLs to keep, or a function that filters any DataFrame with a url column.
UrlFilter = DataFrame | Callable[[DataFrame], DataFrame]


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode raw HTTP responses into snapshots.

    The shop's charset labels are unreliable, so every body is decoded as UTF-8 and invalid bytes
    are replaced with U+FFFD. Error pages are kept, since unusable pages are detected on extraction.
    """
    html = F.make_valid_utf8(F.col("body").cast("string"))
    return responses.select(
        "url", html.alias("html"), "fetched_at", F.lit(INITIAL_STATE).alias("state")
    ).distinct()


def html_digest() -> Column:
    """Return the HTML's SHA-256 for comparing documents; empty for a failed fetch, never null."""
    return or_empty(F.sha2("html", 256))


def find_new_snapshots(documents: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ``documents`` that are not yet in the ``snapshots`` log."""
    candidates = roughly_among(snapshots, documents, F.struct(*_FETCH_KEY))
    existing = candidates.select(*_FETCH_KEY, html_digest().alias("digest"))
    new_docs = documents.withColumn("digest", html_digest()).join(
        existing, existing.columns, "left_anti"
    )
    return new_docs.select(*documents.columns)


def get_initial_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots taken on page load, before any click."""
    return snapshots.filter(F.col("state") == INITIAL_STATE)


def _latest_fetch_agg(condition: Column | None = None) -> Column:
    """Aggregate to the latest fetch, breaking ties deterministically by the greatest ``html``.

    Unlike a window, this pre-aggregates a frequently polled URL before the shuffle.
    """
    version = F.struct("fetched_at", "html")
    return F.max(version if condition is None else F.when(condition, version))


def get_latest_fetches(
    log: DataFrame, url_filter: UrlFilter | None = None
) -> DataFrame:
    """Return the latest rows per URL and state in the Parquet scan ``log``, including ties.

    The latest rows are identified without reading any HTML and encoded as a bitmap of each file's
    row indices, which filters out older versions at the scan. If the log is too large for a single
    broadcast, its files are processed in batches, so the filter is equally selective at any size.
    """
    metadata = log.metadataColumn("_metadata")
    one = F.lit(1).cast("long")
    row_index = metadata["row_index"]
    indexed = log.withColumns(
        {
            "_file": F.xxhash64(metadata["file_path"]),
            "_word_no": F.shiftright(row_index, 6),
            "_bit": F.call_function("shiftleft", one, (row_index % 64).cast("int")),
        }
    )
    # Spark also applies the rank limit before the shuffle, so frequently polled URLs cause no skew.
    rank = F.rank().over(
        Window.partitionBy("url", "state").orderBy(F.desc("fetched_at"))
    )
    fetches = url_filter(indexed) if callable(url_filter) else indexed
    latest = fetches.withColumn("_rank", rank).filter("_rank = 1")
    if isinstance(url_filter, DataFrame):
        latest = semi_join(latest, url_filter, ["url"])
    bitmap = (
        latest.groupBy("_file", "_word_no")
        .agg(F.bit_or("_bit"))
        .toDF("file", "word", "bits")
    )

    def filter_by_bitmap(df: DataFrame, bitmap_words: DataFrame) -> DataFrame:
        is_set = F.expr("_file = file AND _word_no = word AND (_bit & bits) <> 0")
        return df.join(F.broadcast(bitmap_words), is_set, "left_semi").select(
            *log.columns
        )

    num_batches = (
        1
        if get_scan_size_bytes(log) <= SMALL_LOG_BYTES
        else math.ceil(log.count() / BITMAP_ROWS)
    )
    if num_batches <= 1:
        return filter_by_bitmap(indexed, bitmap)
    bitmap = materialize(bitmap)
    batches = (
        (
            indexed.filter(f"pmod(_file, {num_batches}) = {n}"),
            bitmap.filter(f"pmod(file, {num_batches}) = {n}"),
        )
        for n in range(num_batches)
    )
    return union_all(materialize(filter_by_bitmap(*batch)) for batch in batches)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("url", "state").agg(_latest_fetch_agg().alias("newest"))
    return latest.select("url", "state", "newest.*")


def latest_snapshots(log: DataFrame) -> DataFrame:
    """Return the latest snapshot per URL and state in a Parquet scan, even if that fetch failed."""
    return _get_latest_versions(get_latest_fetches(log))


def get_current_document_updates(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the documents to upsert for the keys that the ``incoming`` scan may have changed.

    The HTML of a ``current`` document is only used to break ties.
    """
    possible_ties = roughly_among(current, incoming, F.struct(*_FETCH_KEY))
    current_timestamps = current.selectExpr("url", "state", "fetched_at AS standing_at")
    candidates = _get_latest_versions(
        get_latest_fetches(incoming).unionByName(possible_ties)
    )
    joined = candidates.join(current_timestamps, ["url", "state"], "left")
    return joined.filter("(fetched_at < standing_at) IS NOT TRUE").drop("standing_at")


def get_current_documents(
    log: DataFrame, url_filter: UrlFilter | None = None, with_thumbnail: bool = False
) -> DataFrame:
    """Return each URL's latest initial document in a Parquet scan, applying ``url_filter`` if given.

    ``with_thumbnail`` adds ``thumb_html``, the latest document after the thumbnail click.
    HTML is shuffled once, and only for these documents and any that tie with them.
    """
    latest = get_latest_fetches(_filter_by_state(log, with_thumbnail), url_filter)
    return get_latest_documents_by_url(latest, with_thumbnail)


def _filter_by_state(snapshots: DataFrame, with_thumbnail: bool) -> DataFrame:
    return snapshots.filter(
        F.col("state").isin(INITIAL_STATE, *[SECOND_THUMBNAIL_STATE] * with_thumbnail)
    )


def get_latest_documents_by_url(
    versions: DataFrame, with_thumbnail: bool = False
) -> DataFrame:
    """Like ``get_current_documents``, but accepts any DataFrame and sorts and shuffles all its HTML."""
    versions = _filter_by_state(versions, with_thumbnail)
    if not with_thumbnail:
        return (
            versions.groupBy("url")
            .agg(_latest_fetch_agg().alias("newest"))
            .select("url", "newest.*")
        )
    states = (INITIAL_STATE, SECOND_THUMBNAIL_STATE)
    return (
        versions.groupBy("url")
        .agg(
            *(
                _latest_fetch_agg(F.col("state") == state).alias(state)
                for state in states
            )
        )
        .filter(F.col(INITIAL_STATE).isNotNull())
        .select(
            "url",
            f"{INITIAL_STATE}.*",
            F.col(f"{SECOND_THUMBNAIL_STATE}.html").alias("thumb_html"),
        )
    )


def compact_history(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive fetches with identical content into one row."""
    versions = OrderedGroups(snapshots, ["url", "state"], ["fetched_at"], ties=["html"])
    # Compare adjacent rows by digest to avoid passing HTML between slices.
    hashed = snapshots.distinct().withColumn("digest", html_digest())
    fetches = versions.neighbours(hashed, "digest")
    fetches = fetches.withColumn("is_change", F.expr("NOT previous.digest <=> digest"))
    return (
        versions.running_totals(fetches, version_no=F.col("is_change").cast("int"))
        .groupBy("url", "state", F.col("version_no").cast("int").alias("version_no"))
        .agg(
            # Take the HTML from only the first row of each version to reduce shuffle size.
            F.max(F.when(F.col("is_change"), F.col("html"))).alias("html"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.count("*").alias("fetches"),
        )
    )


def summarize_freshness(
    category: DataFrame, page: DataFrame, snapshots: DataFrame, now: datetime
) -> DataFrame:
    """Summarize, per category, how many pages have a usable snapshot and how old the snapshots are."""
    last_fetch = (
        get_initial_snapshots(snapshots)
        .filter("html <> ''")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    age_micros = (
        F.unix_micros(timestamp_literal(now)) - F.unix_micros("fetched_at")
    ).cast("decimal(20, 0)")
    freshness = (
        join_summary(page, last_fetch, ["url"], "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("page_count"),
            F.count("fetched_at").alias("fetched_pages"),
            F.min("fetched_at").alias("oldest_fetch"),
            F.max("fetched_at").alias("newest_fetch"),
            (F.avg(age_micros).cast("double") / MICROS_PER_HOUR).alias(
                "mean_age_hours"
            ),
        )
    )
    all_categories = category.selectExpr("id AS category_id").join(
        freshness, "category_id", "left"
    )
    return all_categories.fillna({"page_count": 0, "fetched_pages": 0})
