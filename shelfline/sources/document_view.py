"""Materialized view of the current document per url and state, refreshed from new log files only.

The view and its list of processed files are written in the same commit, so they stay consistent.
New files are processed even if they hold late-arriving rows, and processed files are never reread.
"""

import re
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.operators.joins import semi_join, roughly_among
from shelfline.operators.snapshots import (
    UrlFilter,
    get_latest_documents_by_url,
    get_current_document_updates,
)
from shelfline.schemas import SNAPSHOT, Table
from shelfline.sources.store import TableStore

CURRENT_DOCUMENT = Table("current_document", SNAPSHOT.ddl, key=("url", "state"))
PROCESSED_LOG_FILE = Table("absorbed_log_file", "file string")


def has_view(store: TableStore) -> bool:
    return CURRENT_DOCUMENT.name in store.tables


def create_view_if_missing(store: TableStore) -> None:
    """Create an empty view if none exists. Its first refresh reads the entire log."""
    if not has_view(store):
        store.declare(CURRENT_DOCUMENT)
        store.declare(PROCESSED_LOG_FILE)


def refresh_view(store: TableStore) -> None:
    """Upsert newer documents from unprocessed log files into the view. The caller must commit."""
    create_view_if_missing(store)
    # Spark already lists a table's files on the driver, so their names fit in driver memory.
    processed_files = store.read(PROCESSED_LOG_FILE).toArrow()["file"].to_pylist()
    if new_files := sorted(
        set(store.read(SNAPSHOT).inputFiles()).difference(processed_files)
    ):
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in new_files
        ]
        new_snapshots_df = store.scan(SNAPSHOT.ddl, escaped_paths)
        current_df = store.read_near(CURRENT_DOCUMENT, new_snapshots_df, "url")
        store.merge(
            CURRENT_DOCUMENT, get_current_document_updates(new_snapshots_df, current_df)
        )
        store.merge(
            PROCESSED_LOG_FILE,
            store.spark.createDataFrame(pa.table({"file": new_files})),
        )


def read_current_documents(
    store: TableStore, url_filter: UrlFilter, with_thumbnail: bool = False
) -> DataFrame:
    """Refresh and read the view. The result matches ``get_current_documents`` on the log."""
    refresh_view(store)
    prefilter = (
        url_filter
        if callable(url_filter)
        else partial(roughly_among, others=url_filter, column="url")
    )
    documents_df = get_latest_documents_by_url(
        store.read_narrowed(CURRENT_DOCUMENT, prefilter), with_thumbnail
    )
    return (
        documents_df
        if callable(url_filter)
        else semi_join(documents_df, url_filter, ["url"])
    )
