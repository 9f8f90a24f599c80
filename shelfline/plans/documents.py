"""Ingestion, compaction and extraction jobs for the document log."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.markup import ExtractionRule
from shelfline.operators import extract, rule_learning, snapshots
from shelfline.schemas import PRODUCT, RESPONSE, SNAPSHOT, WEB_PAGE
from shelfline.session import new_shared_folder
from shelfline.site import ARTICLE_RULES, SHOP, Site
from shelfline.sources.document_view import CURRENT_DOCUMENT, refresh_view
from shelfline.sources.store import TableStore, read_table
from shelfline.sources.web import read_saved_pages


def _read_current_documents(
    spark: SparkSession, input_dir: str, with_thumbnail: bool = False
) -> DataFrame:
    document_log = read_table(spark, input_dir, SNAPSHOT)
    return snapshots.get_current_documents(
        document_log, with_thumbnail=with_thumbnail
    ).drop("fetched_at")


def load_raw_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode raw HTTP responses and append the new ones to the document log."""
    store = TableStore(spark, input_dir, output_dir)
    decoded = snapshots.decode_responses(store.read(RESPONSE))
    store.log_documents(decoded)
    return decoded


def load_html_files(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append saved pages, each named by its percent-encoded URL, to the output's document log."""
    decoded = snapshots.decode_responses(read_saved_pages(spark, files_dir))
    output_dir = output_dir or new_shared_folder(spark, "output")
    TableStore(spark, output_dir, output_dir).log_documents(decoded)
    return decoded


def latest_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest snapshot for each URL and state."""
    store = TableStore(spark, input_dir, output_dir)
    store.publish({"latest_snapshot": snapshots.latest_snapshots(store.read(SNAPSHOT))})
    return store.read("latest_snapshot")


def refresh_current_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the view of current documents, reading only unprocessed log files.

    The crawl stages use this view whenever the directory contains one.
    """
    store = TableStore(spark, input_dir, output_dir)
    refresh_view(store)
    store.commit()
    return store.read(CURRENT_DOCUMENT).select("url", "state", "fetched_at", "html")


def compact_snapshot_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the document log with consecutive identical snapshots collapsed into one row."""
    store = TableStore(spark, input_dir, output_dir)
    store.publish({"snapshot_version": snapshots.compact_history(store.read(SNAPSHOT))})
    return store.read("snapshot_version")


def extract_category_meta(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Extract each current document's title, page count and URL template, or the failure reason."""
    return extract.extract_category_metadata(
        _read_current_documents(spark, input_dir), site
    )


def extract_product_links(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Extract the distinct product links from each current listing."""
    listings = extract.listings(_read_current_documents(spark, input_dir), site)
    return listings.selectExpr("url AS listing_url", "explode(links) AS link")


def extract_products(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Extract a cleaned product record from each current product document."""
    return extract.products(
        _read_current_documents(spark, input_dir, with_thumbnail=True), site
    ).drop("sizes")


def extract_descriptions(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Extract each product's full description as HTML and as visible text."""
    return extract.descriptions(_read_current_documents(spark, input_dir), site)


def extract_sizes(spark: SparkSession, input_dir: str, site: Site = SHOP) -> DataFrame:
    """Extract each product's size labels and their availability."""
    return extract.sizes(_read_current_documents(spark, input_dir), site).selectExpr(
        "url", "inline(sizes)"
    )


def extract_pictures(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Extract each product's front picture and the back picture opened by its second thumbnail."""
    return extract.pictures(
        _read_current_documents(spark, input_dir, with_thumbnail=True), site
    )


def extract_with_site_rules(
    spark: SparkSession,
    input_dir: str,
    rules: dict[str, ExtractionRule] = ARTICLE_RULES,
) -> DataFrame:
    """Return all matches of ``rules`` in the ``pages`` table, which may come from any site."""
    return extract.matches(read_table(spark, input_dir, WEB_PAGE), rules).drop("url")


def relearn_extraction_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: Site = SHOP,
) -> DataFrame:
    """Learn replacements for rules that no longer extract the values stored in the catalog."""
    store = TableStore(spark, input_dir, output_dir)
    learned_rules = rule_learning.learn_rules(
        store.read(PRODUCT), store.read(SNAPSHOT), site
    )
    store.publish({"learned_rule": learned_rules})
    return store.read("learned_rule")
