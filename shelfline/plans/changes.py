"""Change detection jobs for the shop's prices, sizes, listings and markup."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import extract, history, pages
from shelfline.operators.snapshots import get_current_documents
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SCRAPE, SIZE, SNAPSHOT
from shelfline.session import materialize
from shelfline.site import SHOP, Site
from shelfline.sources.store import TableStore, read_tables


def price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product URL's price history, with one row per period of unchanged price."""
    store = TableStore(spark, input_dir, output_dir)
    store.publish({"price_period": history.build_price_periods(store.read(SCRAPE))})
    return store.read("price_period")


def size_stock_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return when each size was sold out, restocked, added or removed between scrapes of its page."""
    return history.detect_size_changes(*read_tables(spark, input_dir, SCRAPE))


def vanished_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored sizes that the shop has delisted. Merges retain them, so feeds still offer them."""
    return history.find_delisted_sizes(
        *read_tables(spark, input_dir, SCRAPE, PRODUCT, SIZE)
    )


def listing_churn(spark: SparkSession, input_dir: str, site: Site = SHOP) -> DataFrame:
    """Return the product links added or removed between consecutive fetches of each listing."""
    return history.listing_churn(*read_tables(spark, input_dir, SNAPSHOT), site)


def delisted_pages(spark: SparkSession, input_dir: str, site: Site = SHOP) -> DataFrame:
    """Find stored pages that their category's current listings no longer link to."""
    category, page, snapshots = read_tables(spark, input_dir, CATEGORY, PAGE, SNAPSHOT)
    listings = extract.listings(
        get_current_documents(snapshots).select("url", "html"), site
    )
    return pages.find_delisted_pages(category, page, materialize(listings))


def stale_product_fields(
    spark: SparkSession, input_dir: str, site: Site = SHOP
) -> DataFrame:
    """Find stored product fields that a new scrape would change."""
    product, snapshots = read_tables(spark, input_dir, PRODUCT, SNAPSHOT)
    documents = get_current_documents(snapshots, product, with_thumbnail=True)
    return history.find_stale_fields(product, extract.products(documents, site))


def markup_drift(spark: SparkSession, input_dir: str, site: Site = SHOP) -> DataFrame:
    """Return the daily miss rate of each product rule; a spike indicates a markup change."""
    return history.measure_markup_drift(*read_tables(spark, input_dir, SNAPSHOT), site)
