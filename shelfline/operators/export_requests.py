"""Validate raw export request fields and measure how stale the exported prices have become."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import clean_price
from shelfline.functions.text import or_empty, parse_decimal, trim_whitespace
from shelfline.operators.joins import join_summary
from shelfline.operators.ordering import OrderedGroups
from shelfline.operators.products import SCRAPE_ORDER
from shelfline.session import materialize

# Values allowed by the export form: two genders and a range for the exchange rate.
MALE = "Мужской"
FEMALE = "Женский"
COURSE_RANGE = (0, 500)
# Default export terms for blank form fields.
DEFAULT_TERMS = {"gender": "", "course": 1.0, "margin": 0.0}


def _parse_form_number(field: str) -> Column:
    trimmed = trim_whitespace(or_empty(field))
    return F.when(trimmed == "", DEFAULT_TERMS[field]).otherwise(parse_decimal(trimmed))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request's export terms. Only unparseable numbers cause rejection."""
    is_accepted = F.col("course").isNotNull() & F.col("margin").isNotNull()
    has_allowed_values = (
        F.col("gender").isin(MALE, FEMALE)
        & F.col("course").between(*COURSE_RANGE)
        & (F.col("margin") >= 0)
    )
    return (
        requests.drop("requested_at")
        .distinct()
        .select(
            "request_id",
            "category_id",
            or_empty("gender").alias("gender"),
            _parse_form_number("course").alias("course"),
            _parse_form_number("margin").alias("margin"),
        )
        .withColumns(
            {"accepted": is_accepted, "within_form": is_accepted & has_allowed_values}
        )
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, which produce no feed, with the reason in ``error``."""
    return validated.filter("NOT accepted").selectExpr(
        "request_id",
        "category_id",
        "if(course IS NULL, 'unreadable_course', 'unreadable_margin') AS error",
    )


def get_current_terms(
    category: DataFrame, requests: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return the terms of the latest accepted ``request`` for each stored or requested category."""
    request_times = requests.groupBy("request_id").agg(
        F.max("requested_at").alias("requested_at")
    )
    terms = F.struct(F.col("request_id").alias("request"), *DEFAULT_TERMS)
    latest_terms = (
        validated.filter("accepted")
        .join(request_times, "request_id")
        .groupBy("category_id")
        .agg(F.max_by(terms, F.struct("requested_at", "request_id")).alias("terms"))
    )
    all_terms = category.selectExpr("id AS category_id").join(
        latest_terms, "category_id", "full"
    )
    return all_terms.select("category_id", "terms.*").fillna(DEFAULT_TERMS)


def find_outdated_exports(
    requests: DataFrame, page: DataFrame, scrapes: DataFrame
) -> DataFrame:
    """Count each request's category pages known at request time, and those repriced or added since.

    This avoids joining requests to pages. Each scrape that changes a page's state increments or
    decrements its category's running totals, which are then read as of each request's timestamp.
    """
    prices = scrapes.select(
        "page_id", *SCRAPE_ORDER, clean_price("price").alias("price")
    )
    latest = prices.groupBy("page_id").agg(
        F.max_by("price", F.struct(*SCRAPE_ORDER)).alias("final")
    )
    latest = latest.join(page.selectExpr("id AS page_id", "category_id"), "page_id")
    price_changes = (
        OrderedGroups(scrapes, ["page_id"], SCRAPE_ORDER)
        .neighbours(prices.distinct(), "price")
        .filter("NOT previous.price <=> price")
    )
    deltas = join_summary(price_changes, latest, ["page_id"]).selectExpr(
        "category_id",
        "scraped_at AS moment",
        "false AS is_request",
        "scrape_id AS id",
        "int(previous IS NULL) AS known",
        "int(price <> final) - int((previous.price <> final) IS TRUE) AS repriced",
    )
    request_events = requests.selectExpr(
        "category_id",
        "requested_at",
        "true",
        "request_id",
        "0 AS known",
        "0 AS repriced",
    )
    timeline = materialize(deltas.union(request_events.distinct()))
    event_order = OrderedGroups(
        timeline, ["category_id"], ["moment", "is_request", "id"]
    )
    counts = event_order.running_totals(
        timeline, known_pages=F.col("known"), repriced_pages=F.col("repriced")
    )
    page_totals = timeline.groupBy("category_id").agg(
        F.sum("known").alias("ever_known")
    )
    return join_summary(
        counts.filter("is_request"), page_totals, ["category_id"]
    ).selectExpr(
        "id AS request_id",
        "category_id",
        "known_pages",
        "repriced_pages",
        "ever_known - known_pages AS new_pages",
    )
