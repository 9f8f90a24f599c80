"""Column expressions for pagination, breadcrumbs, listing URLs and product links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty, trim_whitespace

PAGE_PARAMETER = "Page="
PAGE_NUMBER_DIGITS = len(str(2**31))


def strip_trailing_digits(text: Column) -> Column:
    """Strip trailing digits, leaving the URL prefix shared by a category and all its listings."""
    return F.regexp_replace(text, r"(?<![0-9])[0-9]++\z", "")


def last_page(pager_texts: Column) -> Column:
    """Parse the page count from the link before the final "next" arrow; 1 if there is no pager."""
    text = trim_whitespace(F.try_element_at(pager_texts, F.lit(-2)))
    return F.when(F.size(pager_texts) == 0, 1).when(
        text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int")
    )


def page_url_template(pager_hrefs: Column, url: Column, base_url: str) -> Column:
    """Return the URL prefix for page numbers: ``url`` with no pager, null with an invalid pager."""
    href = F.get(pager_hrefs, 0)
    return F.when(F.size(pager_hrefs) == 0, url).when(
        href.rlike(rf"(?i){PAGE_PARAMETER}[0-9]+\z"),
        F.concat(F.lit(base_url), strip_trailing_digits(href)),
    )


def is_template_candidate(url: Column) -> Column:
    """Check whether ``url`` could be the page URL template of another document."""
    return url.rlike(rf"(?i){PAGE_PARAMETER}\z")


def breadcrumb_title(crumbs: Column) -> Column:
    """Join the breadcrumbs after the home page with commas; return null if there are none."""
    trail = F.array_compact(crumbs)
    return F.when(
        F.size(trail) > 1, F.array_join(F.slice(trail, 2, F.size(trail)), ",")
    )


def listing_url(url: Column, page_no: Column, page_count: Column) -> Column:
    return F.when(page_count <= 1, url).otherwise(F.concat(url, page_no.cast("string")))


def listing_readings(url: Column) -> Column:
    """Invert ``listing_url``: return every (category_url, page_no) pair that could produce ``url``.

    ``page_no`` is null for the unsplit URL, which is the listing of a single-page category.
    """
    max_digits = F.least(
        F.length(url) - F.length(strip_trailing_digits(url)), F.lit(PAGE_NUMBER_DIGITS)
    )
    suffix_lengths = F.filter(
        F.sequence(F.lit(0), max_digits), lambda n: ~F.right(url, n).startswith("0")
    )
    return F.transform(
        suffix_lengths,
        lambda n: F.struct(
            F.left(url, F.length(url) - n).alias("category_url"),
            F.right(url, n).try_cast("bigint").alias("page_no"),
        ),
    )


def product_links(base_url: str, hrefs: Column) -> Column:
    """Return a listing's distinct links. Shop hrefs are appended to ``base_url``, not resolved."""
    return F.array_distinct(
        F.transform(hrefs, lambda href: F.concat(F.lit(base_url), or_empty(href)))
    )


def url_slug(url: Column | str) -> Column:
    """Return the text after the last slash, including the query string."""
    return F.substring_index(url, "/", -1)
