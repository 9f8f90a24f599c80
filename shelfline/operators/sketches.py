"""Approximate aggregates using mergeable sketches, which shuffle a few KB per group instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import convert_to_roubles
from shelfline.functions.times import utc_day
from shelfline.operators.feed import products_with_category
from shelfline.operators.ordering import compute_running_aggregate
from shelfline.session import materialize

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_COUNT_BITS = 14
# Limits the relative rank error of quantiles to 0.1%.
QUANTILE_ACCURACY = 1_000
# Counts of frequent URLs are accurate to within 0.2% of the day's fetches.
TRACKED_URLS = 2_000


def estimate_crawl_coverage(snapshots: DataFrame) -> DataFrame:
    """Return fetch counts per day, with daily, rolling 7-day and cumulative distinct URL estimates."""
    daily = snapshots.groupBy(F.unix_date(utc_day("fetched_at")).alias("day")).agg(
        F.count("*").alias("fetches"),
        # Hash the URLs because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("url"), DISTINCT_COUNT_BITS).alias("urls"),
    )
    daily = materialize(daily)
    rolling_weekly = (
        daily.selectExpr("explode(sequence(day, day + 6)) AS day", "urls")
        .groupBy("day")
        .agg(F.hll_union_agg("urls").alias("week"))
    )
    cumulative = compute_running_aggregate(
        daily, "day", "urls", F.hll_union_agg
    ).withColumnRenamed("urls", "so_far")
    return (
        daily.join(rolling_weekly, "day")
        .join(cumulative, "day")
        .selectExpr(
            "date_from_unix_date(day) AS fetch_day",
            "fetches",
            "hll_sketch_estimate(urls) AS urls_day",
            "hll_sketch_estimate(week) AS urls_week",
            "hll_sketch_estimate(so_far) AS urls_total",
        )
    )


def estimate_price_quantiles(
    page: DataFrame, product: DataFrame, exchange_rate: float, margin: float
) -> DataFrame:
    """Return the count and approximate p10, p50 and p90 of rouble prices per category."""
    prices = product.select(
        "page_id",
        convert_to_roubles(F.col("price_cleaned"), exchange_rate, margin).alias(
            "price"
        ),
    )
    return (
        products_with_category(page, prices)
        .groupBy("category_id")
        .agg(
            F.count("price").alias("priced"),
            F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "spread"
            ),
        )
        .filter("priced > 0")
        .selectExpr(
            "category_id",
            "priced",
            "spread[0] AS p10",
            "spread[1] AS p50",
            "spread[2] AS p90",
        )
    )


def find_hot_urls(snapshots: DataFrame, min_share: float) -> DataFrame:
    """Return the URLs whose estimated share of a day's fetches is at least ``min_share``."""
    num_candidates = int(2 / min_share)
    top_urls = F.expr(
        f"approx_top_k(url, {num_candidates}, {max(TRACKED_URLS, 10 * num_candidates)})"
    )
    return (
        snapshots.groupBy(utc_day("fetched_at").alias("fetch_day"))
        .agg(top_urls.alias("leaders"), F.count("*").alias("day_fetches"))
        .selectExpr("fetch_day", "inline(leaders) AS (url, fetches)", "day_fetches")
        .filter(F.col("fetches") >= min_share * F.col("day_fetches"))
    )
