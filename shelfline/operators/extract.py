"""Extract fields from HTML documents.

Each document is scanned once for all the rules that a job needs, then its HTML is dropped, so
downstream joins and aggregations process only the extracted values.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfline.functions import markup, navigation
from shelfline.functions.markup import RuleMatcher, ExtractionRule
from shelfline.functions.prices import clean_price
from shelfline.functions.sizes import size_availability
from shelfline.functions.text import truncate_to_column_limit, or_empty
from shelfline.schemas import CONTENT_COLUMNS, DESCRIPTION_COLUMNS
from shelfline.session import map_in_small_batches
from shelfline.site import Site

# Serialize the matcher's code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

PROFILE_RULES = ("pager_texts", "pager_hrefs", "crumbs")
SIZE_RULES = ("all_size", "disabled_size")
PICTURE_RULES = ("picture", "has_second_thumb")
PRODUCT_RULES = (
    "name",
    "manufacturer",
    "colors",
    "price",
    *DESCRIPTION_COLUMNS,
    *PICTURE_RULES,
)

# Matches a numeric HTML entity that may encode an ASCII letter.
LETTER_ENTITY = (
    r"(?i)&#(?:0*(?:6[5-9]|[7-9]\d|1[0-2]\d)(?!\d)|x0*[4-7][\da-f](?![\da-f]))"
)


def scan(documents: DataFrame, **rules: dict[str, ExtractionRule]) -> DataFrame:
    """Replace each named HTML column with one extracted column per rule.

    For example ``scan(documents, html={"title": ExtractionRule([SelectorStep("h1")])})``. Other
    columns pass through, and links are resolved against ``url``. This step blocks predicate
    pushdown and column pruning, so filter and project ``documents`` first.
    """
    value_schema = pa.schema(
        {f: _value_type(rule) for group in rules.values() for f, rule in group.items()}
    )
    has_url = "url" in documents.columns

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = {
            column: RuleMatcher(list(group.values())) for column, group in rules.items()
        }
        for batch in filter(len, batches):
            urls = (
                batch["url"].fill_null("").to_pylist() if has_url else [""] * len(batch)
            )
            result = batch.drop_columns(list(rules))
            for column, matcher in matchers.items():
                pages = list(zip(batch[column].to_pylist(), urls))
                values_by_page = {page: matcher.values(*page) for page in set(pages)}
                for field, values in zip(
                    rules[column], zip(*map(values_by_page.get, pages))
                ):
                    result = result.append_column(
                        field, pa.array(values, value_schema.field(field).type)
                    )
            yield result

    passthrough_fields = [
        field for field in documents.schema if field.name not in rules
    ]
    schema = StructType(passthrough_fields + from_arrow_schema(value_schema).fields)
    return map_in_small_batches(documents, scan_batches, schema)


def _value_type(rule: ExtractionRule) -> pa.DataType:
    scalar_type = pa.bool_() if rule.take == "exists" else pa.string()
    return pa.list_(scalar_type) if rule.every else scalar_type


def may_match(html_col: str, rule: ExtractionRule) -> Column:
    """Build a prefilter that is false only for documents missing a CSS class ``rule`` requires.

    This substring check drops most irrelevant documents before any shuffle or Python processing.
    """
    class_names = [name for step in rule.steps for name in step.classes.split()]
    has_classes = F.col(html_col).isNotNull()
    for name in filter(re.compile("[A-Za-z]+").fullmatch, class_names):
        has_classes &= F.col(html_col).contains(name)
    return has_classes | (
        F.col(html_col).contains("&#") & F.col(html_col).rlike(LETTER_ENTITY)
    )


def parse_documents(
    documents: DataFrame,
    site: Site,
    profile: bool = False,
    links: bool = False,
    readiness: bool = False,
    product: bool = False,
) -> DataFrame:
    """Replace ``html`` with ``has_html`` and the requested columns, extracted in a single scan.

    ``profile`` adds title, last_page, template and profile_error. ``links`` adds links.
    ``readiness`` adds product_error. ``product`` also consumes ``thumb_html``, and adds
    product_error, the product's content columns, sizes, has_second_thumb and thumb_picture.
    """
    rules = {"html": {}}
    outputs = {}
    if profile:
        rules["html"] |= site.pick(*PROFILE_RULES)
        outputs |= _profile_columns(site)
    if links:
        rules["html"] |= site.pick("hrefs")
        outputs["links"] = navigation.product_links(site.base_url, F.col("hrefs"))
    if readiness or product:
        rules["html"] |= site.pick("ready")
        no_html_error = F.when(~F.col("has_html"), "no_html")
        outputs["product_error"] = no_html_error.when(
            F.col("ready").isNull(), "not_ready"
        )
    if product:
        rules["html"] |= site.pick(*PRODUCT_RULES, *SIZE_RULES)
        rules["thumb_html"] = {"thumb_picture": site.rules["picture"]}
        outputs |= _product_columns()
    passthrough = [column for column in documents.columns if column not in rules]
    parsed = scan(documents.withColumn("has_html", or_empty("html") != ""), **rules)
    return parsed.select(
        *passthrough, "has_html", *(c.alias(name) for name, c in outputs.items())
    )


def _profile_columns(site: Site) -> dict[str, Column]:
    profile = {
        "title": navigation.breadcrumb_title(F.col("crumbs")),
        "last_page": navigation.last_page(F.col("pager_texts")),
        "template": navigation.page_url_template(
            F.col("pager_hrefs"), F.col("url"), f"{site.base_url}/"
        ),
    }
    error = (
        F.when(~F.col("has_html"), "no_html")
        .when(F.coalesce(profile["last_page"], F.lit(0)) == 0, "bad_pager")
        .when(profile["template"].isNull(), "bad_href")
        .when(profile["title"].isNull(), "no_title")
    )
    return profile | {"profile_error": error}


def _back_picture() -> Column:
    """Return the picture from the stored thumbnail click, only if that thumbnail still exists."""
    return or_empty(F.when(F.col("has_second_thumb"), F.col("thumb_picture")))


def content_columns(**sources: Column) -> dict[str, Column]:
    """Build cleaned product content from raw columns of the same names, ``url`` and ``price``."""
    raw = {
        "name_url": navigation.url_slug("url"),
        "price_cleaned": clean_price("price"),
        **sources,
    }
    return {
        name: truncate_to_column_limit(name, raw.get(name, name))
        for name in CONTENT_COLUMNS
    }


def _product_columns() -> dict[str, Column]:
    return content_columns(
        front_picture=F.col("picture"), back_picture=_back_picture()
    ) | {
        "sizes": size_availability(*SIZE_RULES),
        "has_second_thumb": F.col("has_second_thumb").isNotNull(),
        "thumb_picture": F.col("thumb_picture"),
    }


def scan_loaded_pages(
    documents: DataFrame, site: Site, rules: dict[str, ExtractionRule], **extra_rules
) -> DataFrame:
    """Run ``scan``, keeping only product pages that had finished loading."""
    candidates = documents.where(may_match("html", site.rules["ready"]))
    return (
        scan(candidates, html=site.pick("ready") | rules, **extra_rules)
        .where("ready")
        .drop("ready")
    )


def extract_category_metadata(documents: DataFrame, site: Site) -> DataFrame:
    """Extract each document's title, page count and URL template, or an ``error`` on failure."""
    parsed = parse_documents(documents.select("url", "html"), site, profile=True)
    fields = ("title", "last_page", "template")
    field_exprs = (
        f"if(profile_error IS NULL, {field}, NULL) AS {field}" for field in fields
    )
    return parsed.selectExpr("url", *field_exprs, "profile_error AS error")


def listings(documents: DataFrame, site: Site) -> DataFrame:
    """Return the documents that link to products, replacing ``html`` with a ``links`` array."""
    candidates = documents.where(may_match("html", site.rules["hrefs"]))
    return (
        parse_documents(candidates, site, links=True)
        .where("size(links) > 0")
        .drop("has_html")
    )


def products(documents: DataFrame, site: Site) -> DataFrame:
    """Extract the cleaned content and sizes from each product document."""
    candidates = documents.where(may_match("html", site.rules["ready"]))
    parsed = parse_documents(
        candidates.select("url", "html", "thumb_html"), site, product=True
    )
    return parsed.where("product_error IS NULL").select(
        "url", *CONTENT_COLUMNS, "sizes"
    )


def descriptions(documents: DataFrame, site: Site) -> DataFrame:
    """Extract each product document's untruncated description as HTML and as visible text."""
    parsed = scan_loaded_pages(
        documents.select("url", "html"), site, site.pick(*DESCRIPTION_COLUMNS)
    )
    return parsed.fillna("", DESCRIPTION_COLUMNS)


def sizes(documents: DataFrame, site: Site) -> DataFrame:
    """Extract each product document's sizes as an array of (value, available) structs."""
    parsed = scan_loaded_pages(
        documents.select("url", "html"), site, site.pick(*SIZE_RULES)
    )
    return parsed.select("url", size_availability(*SIZE_RULES).alias("sizes"))


def pictures(documents: DataFrame, site: Site) -> DataFrame:
    """Extract each product document's main picture before and after the thumbnail click."""
    parsed = scan_loaded_pages(
        documents.select("url", "html", "thumb_html"),
        site,
        site.pick(*PICTURE_RULES),
        thumb_html={"thumb_picture": site.rules["picture"]},
    )
    return parsed.select(
        "url",
        or_empty("picture").alias("front_picture"),
        F.col("has_second_thumb").isNotNull().alias("has_second_thumb"),
        _back_picture().alias("back_picture"),
    )


def matches(documents: DataFrame, rules: dict[str, ExtractionRule]) -> DataFrame:
    """Return one (field, match_no, value) row per rule match in ``html``."""
    passthrough = [column for column in documents.columns if column != "html"]
    columns = {f"_matches_{n}": field for n, field in enumerate(rules)}
    parsed = scan(
        documents, html={c: rules[f]._replace(every=True) for c, f in columns.items()}
    )
    field_structs = (
        F.struct(
            F.lit(field).alias("field"),
            (F.col(c) if rules[field].every else F.slice(c, 1, 1))
            .cast("array<string>")
            .alias("_values"),
        )
        for c, field in columns.items()
    )
    return (
        parsed.select(*passthrough, F.inline(F.array(*field_structs)))
        .select(
            *passthrough, "field", F.posexplode("_values").alias("match_no", "value")
        )
        .withColumns({"match_no": F.col("match_no") + 1, "value": or_empty("value")})
    )
