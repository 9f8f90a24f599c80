"""Web page sources: pages saved as files, or fetched from the live shop by the executors.

A ``Fetcher`` is any picklable function that takes a url and returns its HTML keyed by page state.
Plain HTTP is enough for categories and listings; product pages need a browser to load their
second picture.
"""

import sys
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.functions.markup import ExtractionRule
from shelfline.schemas import INITIAL_STATE, SECOND_THUMBNAIL_STATE
from shelfline.site import Site

# Pickle fetchers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[str], dict[str, str]]

FETCH_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "html": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "state": pa.string(),
        "error": pa.string(),
    }
)
HTTP_TIMEOUT_SECONDS = 30
PAGE_LOAD_TIMEOUT_SECONDS = 180
PICTURE_SWAP_SECONDS = 2
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as (url, fetched_at, body).

    The url is decoded from the file name, and ``fetched_at`` is the file's modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    encoded_url = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return files.select(F.url_decode(encoded_url), "modificationTime", "content").toDF(
        "url", "fetched_at", "body"
    )


def http_visit(url: str) -> dict[str, str]:
    """Send one GET request and return the body decoded as UTF-8, regardless of HTTP status."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not a web address")
    request = Request(quote(url, URL_SAFE_CHARS), headers={"Accept-Language": "ru"})
    try:
        response = urlopen(request, timeout=HTTP_TIMEOUT_SECONDS)
    except HTTPError as error_response:
        response = error_response
    with response:
        return {INITIAL_STATE: response.read().decode(errors="replace")}


def make_browser_fetcher(grid_url: str, site: Site) -> Fetcher:
    """Create a fetcher backed by Selenium Grid. Requires ``selenium`` on driver and executors."""
    try:
        from selenium import webdriver
    except ImportError as exc:
        raise RuntimeError(
            "rendering product pages needs the selenium package"
        ) from exc
    ready, thumbnail = (
        css_selector(site.rules[name]) for name in ("ready", "has_second_thumb")
    )

    def fetch(url: str) -> dict[str, str]:
        options = webdriver.ChromeOptions()
        options.add_argument("--headless")
        options.add_argument("--accept-lang=ru")
        with webdriver.Remote(grid_url, options=options) as browser:
            browser.set_page_load_timeout(PAGE_LOAD_TIMEOUT_SECONDS)
            return render_page(browser, url, ready, thumbnail)

    return fetch


def render_page(browser, url: str, ready: str, thumbnail: str) -> dict[str, str]:
    """Capture the page source after waiting for ``ready``, and again after clicking ``thumbnail``.

    Both are CSS selectors. The second capture is skipped if no thumbnail matches.
    """
    browser.get(url)
    deadline = time.monotonic() + PAGE_LOAD_TIMEOUT_SECONDS
    while (
        not browser.find_elements("css selector", ready) and time.monotonic() < deadline
    ):
        time.sleep(0.5)
    documents = {INITIAL_STATE: browser.page_source}
    for element in browser.find_elements("css selector", thumbnail)[:1]:
        element.click()
        time.sleep(PICTURE_SWAP_SECONDS)
        documents[SECOND_THUMBNAIL_STATE] = browser.page_source
    return documents


def css_selector(rule: ExtractionRule) -> str:
    """Convert ``rule`` to the equivalent CSS selector."""
    return "".join(
        (" > " if step.child else " ")
        + (step.tag or "*")
        + "".join(f".{name}" for name in step.classes.split())
        + "".join(f'[{name}="{value}"]' for name, value in step.attributes.items())
        + (f":nth-child({step.position})" if step.position else "")
        for step in rule.steps
    ).strip()


def fetch_documents(
    frontier: DataFrame,
    site: Site,
    visit: Fetcher,
    product_visit: Fetcher,
    max_connections: int,
) -> DataFrame:
    """Fetch each distinct url in ``frontier``, at most ``max_connections`` at a time.

    A failed fetch produces a snapshot with null html and an ``error``. Category urls are entered
    manually, so urls outside the shop's origin fail without being requested. Every action on the
    result fetches the pages again, so write it only once.
    """
    origin = "/".join(site.base_url.split("/")[:3]) + "/"

    def try_fetch(url: str, is_product: bool) -> tuple[dict, str | None]:
        if not url.startswith(origin):
            return {INITIAL_STATE: None}, "outside the shop"
        try:
            return (product_visit if is_product else visit)(url), None
        except Exception as exc:
            return {INITIAL_STATE: None}, repr(exc)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            documents, error = try_fetch(**task)
            metadata = {
                "url": task["url"],
                "fetched_at": datetime.now(UTC),
                "error": error,
            }
            rows = [
                metadata | {"state": state, "html": html}
                for state, html in documents.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, FETCH_RESULT_SCHEMA)

    urls = frontier.groupBy("url").agg(
        F.bool_or(F.col("stage") == "product").alias("is_product")
    )
    return urls.repartition(max_connections, "url").mapInArrow(
        fetch_partition, from_arrow_schema(FETCH_RESULT_SCHEMA)
    )
