"""Change history, rebuilt from the logs because catalog rows are overwritten in place."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import clean_price
from shelfline.functions.sizes import available_sizes, distinct_sizes, tag_labels
from shelfline.functions.times import utc_day
from shelfline.operators import extract
from shelfline.operators.joins import join_summary
from shelfline.operators.ordering import OrderedGroups
from shelfline.operators.products import (
    PRODUCT_KEY,
    SCRAPE_ORDER,
    get_latest_browser_sizes,
    with_product_id,
    with_stored_url,
)
from shelfline.operators.snapshots import get_initial_snapshots
from shelfline.schemas import CONTENT_COLUMNS
from shelfline.session import materialize
from shelfline.site import Site

# Fields monitored for markup drift, mapped to their extraction rules.
MONITORED_FIELDS = {
    "name": "name",
    "manufacturer": "manufacturer",
    "colors": "colors",
    "price": "price",
    "description": "description_text",
    "sizes": "all_size",
    "picture": "picture",
}


def get_price_observations(scrapes: DataFrame) -> DataFrame:
    """Return (url, scraped_at, scrape_id, price) for browser records that have a price."""
    prices = scrapes.select("url", *SCRAPE_ORDER, clean_price("price").alias("price"))
    return prices.filter("price <> ''")


def build_price_periods(scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per URL and period of unchanged price."""
    url_groups = OrderedGroups(scrapes, ["url"], SCRAPE_ORDER)
    prices = url_groups.neighbours(
        get_price_observations(scrapes).distinct(), "price", "scraped_at"
    )
    return (
        url_groups.running_totals(
            prices, version_no=F.expr("int(NOT previous.price <=> price)")
        )
        .groupBy(
            "url",
            F.expr("int(version_no) AS version_no"),
            F.expr("price AS price_cleaned"),
        )
        .agg(
            F.min("scraped_at").alias("valid_from"),
            F.expr(
                "max(following.scraped_at) FILTER (WHERE following.price <> price) AS valid_to"
            ),
            F.count("*").alias("scrapes"),
        )
    )


def _explode_changes(**changes: Column) -> Column:
    """Explode arrays, keyed by change type, into one (value, change_type) row per element."""
    return F.inline(
        F.concat(
            *(
                tag_labels(values, "change_type", kind)
                for kind, values in changes.items()
            )
        )
    )


def detect_size_changes(scrapes: DataFrame) -> DataFrame:
    """Return the size changes between consecutive scrapes of each page."""
    scraped_sizes = scrapes.select(
        "page_id", *SCRAPE_ORDER, "all_size", "disabled_size"
    ).distinct()
    scraped_sizes = scraped_sizes.select(
        "page_id",
        *SCRAPE_ORDER,
        distinct_sizes("all_size").alias("shown"),
        available_sizes("all_size", "disabled_size").alias("active"),
    )
    changes = _explode_changes(
        appeared=F.array_except("shown", "previous.shown"),
        vanished=F.array_except("previous.shown", "shown"),
        sold_out=F.array_intersect(
            F.array_except("previous.active", "active"), "shown"
        ),
        restocked=F.array_intersect(
            F.array_except("active", "previous.active"), "previous.shown"
        ),
    )
    return (
        OrderedGroups(scrapes, ["page_id"], SCRAPE_ORDER)
        .neighbours(scraped_sizes, "scraped_at", "shown", "active")
        .select(
            "scrape_id",
            "page_id",
            changes,
            "scraped_at",
            F.expr("previous.scraped_at AS previous_at"),
        )
    )


def find_delisted_sizes(
    scrapes: DataFrame, product: DataFrame, size: DataFrame
) -> DataFrame:
    """Return stored sizes that are missing from their product's latest scrape."""
    by_product = with_stored_url(scrapes).groupBy(*PRODUCT_KEY)
    latest = with_product_id(
        by_product.agg(F.max(F.struct(*SCRAPE_ORDER)).alias("latest")), product
    )
    last_seen_sizes = get_latest_browser_sizes(scrapes).drop("available")
    return (
        join_summary(size, latest, ["product_id"])
        .join(last_seen_sizes, [*PRODUCT_KEY, "value"], "left")
        .filter("NOT scrape_id <=> latest.scrape_id")
        .selectExpr(
            "id AS size_id",
            "product_id",
            "value",
            "available",
            "scraped_at AS last_shown_at",
        )
    )


def find_outdated_products(product: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return done products whose content differs from the ``extracted`` content for their URL."""
    current = extracted.select("url", F.struct(*CONTENT_COLUMNS).alias("current"))
    joined = product.filter("is_done").join(current, "url")
    return joined.filter(F.struct(*CONTENT_COLUMNS) != F.col("current")).select(
        *product.columns
    )


def listing_churn(snapshots: DataFrame, site: Site) -> DataFrame:
    """Return links added or removed between consecutive non-empty fetches of each listing."""
    fetches = (
        get_initial_snapshots(snapshots)
        .groupBy("url", "fetched_at")
        .agg(F.max("html").alias("html"))
    )
    versions = materialize(extract.listings(fetches, site))
    changes = _explode_changes(
        added=F.array_except("links", "previous.links"),
        removed=F.array_except("previous.links", "links"),
    )
    return (
        OrderedGroups(versions, ["url"], ["fetched_at"])
        .neighbours(versions, "fetched_at", "links")
        .select("url", "fetched_at", "previous.fetched_at", changes)
        .toDF("listing_url", "fetched_at", "previous_at", "link", "change_type")
    )


def find_stale_fields(product: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return each stored product field that differs from the ``extracted`` value for its URL."""
    current = extracted.select("url", F.struct(*CONTENT_COLUMNS).alias("current"))
    stack_args = ", ".join(
        f"'{field}', {field}, current.{field}" for field in CONTENT_COLUMNS
    )
    return (
        product.join(current, "url")
        .selectExpr(
            "id AS product_id",
            f"stack({len(CONTENT_COLUMNS)}, {stack_args}) AS (field, stored_value, current_value)",
        )
        .filter("stored_value <> current_value")
    )


def measure_markup_drift(snapshots: DataFrame, site: Site) -> DataFrame:
    """Return, per day and field, the share of product documents with no match for its rule.

    Refetches mostly repeat content, so each distinct document is scanned once and fetches
    are counted by content hash.
    """
    documents = get_initial_snapshots(snapshots).filter(
        extract.may_match("html", site.rules["ready"])
    )
    digest = F.sha2("html", 256).alias("digest")
    rules = {
        field: site.rules[rule]._replace(take="exists", every=False)
        for field, rule in MONITORED_FIELDS.items()
    }
    rule_matches = extract.scan_loaded_pages(
        documents.select("html").distinct().select("html", digest), site, rules
    )
    fetch_counts = (
        documents.select("url", "fetched_at", digest)
        .distinct()
        .groupBy("digest", utc_day("fetched_at").alias("fetch_day"))
        .agg(F.count("*").alias("fetches"))
    )
    return (
        fetch_counts.join(rule_matches, "digest")
        .groupBy("fetch_day")
        .agg(
            F.sum("fetches").alias("documents"),
            *(F.expr(f"sum(if({field}, 0, fetches)) AS {field}") for field in rules),
        )
        .unpivot(["fetch_day", "documents"], list(rules), "field", "missing")
        .selectExpr(
            "fetch_day",
            "field",
            "documents",
            "missing",
            "missing / documents AS missing_share",
        )
    )
