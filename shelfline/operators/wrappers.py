"""Wrapper induction: learn a new layout's extraction rules from previously stored product values.

An element that matches a stored value is an *example* of that field. Stored values are often
stale, and unrelated elements can match by chance, so a single example is unreliable. The tag path
with examples in the most documents is selected. At each level, its rule requires the markers that
nearly all of those examples share. This excludes page- or state-specific markers, and keeps those
that distinguish the product's own blocks from other products, thumbnails and delivery charges.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.markup import ExtractionRule, SelectorStep
from shelfline.functions.prices import clean_price
from shelfline.functions.sizes import available_sizes, distinct_sizes
from shelfline.functions.text import truncate_to_column_limit, or_empty
from shelfline.operators import extract
from shelfline.operators.elements import step_fields, with_elements
from shelfline.operators.joins import join_summary
from shelfline.schemas import CONTENT_COLUMNS
from shelfline.session import materialize
from shelfline.site import SHOP, rules_from_data

Layouts = dict[str, dict[str, ExtractionRule]]

FIELDS = (
    *("ready", "name", "manufacturer", "colors", "price", "picture"),
    *("description_text", "description_html", "all_size", "disabled_size"),
)
SIZE_LABEL_FIELDS = ("size_labels", "available_labels")
# Minimum fraction of examples that must have a marker. The threshold is higher for sizes, because
# most of them may be marked as sold out.
MARK_SHARE, SIZE_MARK_SHARE = 0.75, 0.9
# Capped because the rules of all layouts are serialized with every task.
MAX_LAYOUTS = 200
MIN_VOTES = 3

_PATH_KEY = ["cluster", "field", "path"]
_NO_MATCH_STEPS = [SelectorStep(tag="")]


def get_latest_stored_values(product: DataFrame, size: DataFrame) -> DataFrame:
    """Return (url, stored) with the content and ``SIZE_LABEL_FIELDS`` of each URL's latest product."""
    recency = F.struct(F.coalesce("updated_at", "created_at"), "id")
    latest = product.groupBy("url").agg(
        F.max_by(F.struct("id", *CONTENT_COLUMNS), recency).alias("row")
    )
    labels = size.groupBy(F.col("product_id").alias("id")).agg(
        F.collect_set("value").alias(SIZE_LABEL_FIELDS[0]),
        F.collect_set(F.when(F.col("available"), F.col("value"))).alias(
            SIZE_LABEL_FIELDS[1]
        ),
    )
    label_columns = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in SIZE_LABEL_FIELDS
    )
    with_labels = latest.select("url", "row.*").join(labels, "id", "left")
    return with_labels.select(
        "url", F.struct(*CONTENT_COLUMNS, *label_columns).alias("stored")
    )


def induce_rules(documents: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Induce (layout, field, rule, votes) rows from (url, html, cluster, stored) ``documents``.

    ``rule`` is JSON for ``rules_from_data``, and ``votes`` is the number of supporting documents.
    Fields with fewer than ``min_votes`` get no rule. The ``ready`` rule matches the common ancestor
    of all fields. Its hash names the layout, so clusters with the same ``ready`` rule are merged.
    """
    examples = materialize(_build_examples(documents))
    path_stats = examples.groupBy(*_PATH_KEY).agg(
        F.count_distinct("url").alias("votes"),
        F.count("*").alias("examples"),
        F.count_if("is_sold_out").alias("sold_out"),
    )
    # Break ties by path length, to prefer an element over a parent with the same text.
    rank_key = F.struct("votes", F.length("path"), "path", "examples", "sold_out")
    top_ranked = path_stats.groupBy("cluster", "field").agg(
        F.max(rank_key).alias("best")
    )
    best_paths = top_ranked.select("cluster", "field", "best.*").filter(
        F.col("votes") >= min_votes
    )
    marker_counts = (
        examples.select(*_PATH_KEY, "is_sold_out", F.inline_outer("marks"))
        .groupBy(*_PATH_KEY, "level", "mark")
        .agg(
            F.count("*").alias("uses"), F.count_if("is_sold_out").alias("sold_out_uses")
        )
    )
    steps = materialize(_steps(join_summary(marker_counts, best_paths, _PATH_KEY)))

    ready_steps = _get_common_step_prefix(steps)
    layout_name = F.concat(
        F.lit("layout_"), F.substring(F.sha2(F.array_join("steps", ","), 256), 1, 12)
    )
    layout_steps = steps.unionByName(ready_steps).join(
        ready_steps.select("cluster", layout_name.alias("layout")), "cluster"
    )
    best_rule = F.max(F.struct("votes", _rule_json().alias("rule"))).alias("best")
    rules = layout_steps.groupBy("layout", "field").agg(best_rule)
    return rules.select("layout", "field", "best.rule", "best.votes")


def _build_examples(documents: DataFrame) -> DataFrame:
    """Return (cluster, url, field, path, is_sold_out, marks) for each match of a stored value.

    ``marks`` holds (level, mark) pairs, with levels counted from the root.
    """

    def to_example(element: Column) -> Column:
        def matches_stored(column: str, value: Column) -> Column:
            return (value != "") & (
                truncate_to_column_limit(column, value) == F.col("stored")[column]
            )

        text = element["text"]
        field_matches = {
            "name": matches_stored("name", text),
            "manufacturer": matches_stored("manufacturer", text),
            "colors": matches_stored("colors", text),
            "price": matches_stored("price_cleaned", clean_price(text)),
            "picture": matches_stored("front_picture", element["link"]),
            "description_html": matches_stored("description_html", element["source"]),
            "description_text": matches_stored("description_html", element["source"]),
            "all_size": (text != "") & F.array_contains("stored.size_labels", text),
        }
        fields = F.array(
            *(F.when(is_match, field) for field, is_match in field_matches.items())
        )
        return F.struct(
            F.filter(fields, lambda field: field.isNotNull()).alias("fields"),
            element["path"].alias("path"),
            (~F.array_contains("stored.available_labels", text)).alias("is_sold_out"),
            element["lineage"].alias("marks"),
        )

    def get_markers(element_index: Column, level: Column) -> Column:
        return F.transform(
            F.col("elements")[element_index]["marks"],
            lambda marker: F.struct(level.alias("level"), marker.alias("mark")),
        )

    matched = F.filter(
        F.transform("elements", to_example),
        lambda example: F.size(example["fields"]) > 0,
    )
    with_markers = F.transform(
        matched,
        lambda example: example.withField(
            "marks", F.flatten(F.transform(example["marks"], get_markers))
        ),
    )
    examples = with_elements(documents, with_values=True).select(
        "cluster", "url", F.inline(with_markers)
    )
    return examples.withColumn("field", F.explode("fields")).drop("fields")


def _steps(marker_counts: DataFrame) -> DataFrame:
    """Build (cluster, field, votes, steps) from each selected path's marker counts; steps are JSON.

    The sold-out size selector adds the marker most associated with sizes stored as sold out.
    """
    is_size = F.col("field") == "all_size"
    min_support = F.when(is_size, SIZE_MARK_SHARE).otherwise(MARK_SHARE) * F.col(
        "examples"
    )
    is_frequent = F.col("uses") >= min_support
    marker = F.struct("level", "mark")
    excess_sold_out = F.expr("sold_out_uses - uses * (sold_out / examples)")
    sold_out_candidate = F.when(
        is_size & ~is_frequent & (excess_sold_out > 0),
        F.struct(excess_sold_out, marker.alias("mark")),
    )
    selectors = marker_counts.groupBy(*_PATH_KEY, "votes").agg(
        F.collect_list(F.when(is_frequent, marker)).alias("marks"),
        F.max(sold_out_candidate)["mark"].alias("sold_out_mark"),
    )
    sold_out_selectors = selectors.filter("sold_out_mark IS NOT NULL").withColumns(
        {
            "field": F.lit("disabled_size"),
            "marks": F.array_append("marks", F.col("sold_out_mark")),
        }
    )

    def build_step(tag: Column, level: Column) -> Column:
        level_markers = F.sort_array(
            F.filter("marks", lambda marker: marker["level"] == level)["mark"]
        )
        return F.to_json(
            F.struct(
                tag.alias("tag"),
                *step_fields(level_markers),
                (level > 0).alias("child"),
            )
        )

    steps = F.transform(F.split("path", "/"), build_step).alias("steps")
    return selectors.union(sold_out_selectors).select(
        "cluster", "field", "votes", steps
    )


def _get_common_step_prefix(steps: DataFrame) -> DataFrame:
    """Return each cluster's longest common step prefix, by comparing its min and max step arrays."""
    bounds = steps.groupBy("cluster").agg(
        F.min("steps").alias("least"),
        F.max("steps").alias("most"),
        F.max("votes").alias("votes"),
    )
    step_matches = F.array_append(
        F.zip_with("least", "most", lambda a, b: a.eqNullSafe(b)), False
    )
    prefix = F.slice(
        "least", 1, F.greatest(F.array_position(step_matches, False) - 1, F.lit(1))
    )
    return bounds.select(
        "cluster", F.lit("ready").alias("field"), "votes", prefix.alias("steps")
    )


def _rule_json() -> Column:
    options_by_field = {
        field: json.dumps(
            {"take": rule.take, "attribute": rule.attribute, "every": rule.every}
        )
        for field, rule in SHOP.pick(*FIELDS).items()
    }
    options_json = F.coalesce(
        *(
            F.when(F.col("field") == field, options[1:])
            for field, options in options_by_field.items()
        )
    )
    return F.concat(
        F.lit('{"steps": ['), F.array_join("steps", ", "), F.lit("], "), options_json
    )


def rules_to_layouts(rules: DataFrame) -> Layouts:
    """Collect the output of ``induce_rules`` into a dict of rules keyed by layout, then field."""
    rows = rules.select("layout", "field", "rule").take(MAX_LAYOUTS * len(FIELDS) + 1)
    layouts = {}
    for layout, field, rule in sorted(rows):
        layouts.setdefault(layout, {})[field] = json.loads(rule)
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"over {MAX_LAYOUTS} layouts were found; ask for a lower similarity"
        )
    return {
        layout: rules_from_data(layout_rules)
        for layout, layout_rules in layouts.items()
    }


def is_truncated() -> Column:
    return F.col("html").rlike(r"(?i)<html\b") & ~F.col("html").rlike(r"(?i)</html\s*>")


def extract_products(documents: DataFrame, layouts: Layouts) -> DataFrame:
    """Extract products from (url, html, thumb_html) ``documents``.

    Returns the URL, layout, content, ``SIZE_LABEL_FIELDS`` and ``error``. All ``layouts`` are
    evaluated in a single scan. Among those whose ``ready`` rule matches, the one that extracts the
    most fields is used. The document after the thumbnail click may have a different layout.
    """
    no_match_rules = {
        field: rule._replace(steps=_NO_MATCH_STEPS)
        for field, rule in SHOP.pick(*FIELDS).items()
    }
    candidates = list(enumerate((layouts or {"": {}}).items()))
    rules = {
        f"_{n}_{name}": rule
        for n, (_, layout_rules) in candidates
        for name, rule in (no_match_rules | layout_rules).items()
    }
    thumbnail_rules = {f"_{n}_clicked": rules[f"_{n}_picture"] for n, _ in candidates}

    def build_layout_result(n: int, layout: str) -> Column:
        values = {field: F.col(f"_{n}_{field}") for field in FIELDS}
        match_count = sum(value.isNotNull().cast("int") for value in values.values())
        values |= {
            "layout": F.lit(layout),
            "back_picture": F.coalesce(f"_{n}_clicked", *thumbnail_rules),
        }
        columns = (value.alias(name) for name, value in values.items())
        return F.when(values["ready"], F.struct(match_count.alias("found"), *columns))

    html_error = F.when(or_empty("html") == "", "no_html").when(
        is_truncated(), "cut_off"
    )
    validated = documents.select("url", "html", "thumb_html", html_error.alias("fault"))
    best_result = F.array_max(
        F.array(*(build_layout_result(n, layout) for n, (layout, _) in candidates))
    )
    content = extract.content_columns(front_picture=F.col("picture"))
    return (
        extract.scan(validated, html=rules, thumb_html=thumbnail_rules)
        .select("url", "fault", F.inline(F.array(best_result)))
        .select(
            "url",
            "layout",
            *(value.alias(name) for name, value in content.items()),
            F.sort_array(distinct_sizes("all_size")).alias(SIZE_LABEL_FIELDS[0]),
            F.sort_array(available_sizes("all_size", "disabled_size")).alias(
                SIZE_LABEL_FIELDS[1]
            ),
            F.coalesce("fault", F.when(F.isnull("layout"), "not_ready")).alias("error"),
        )
    )


def agreement(extracted: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the match rate between ``extracted`` and ``stored`` products per layout and field.

    Returns (layout, field, tested, agreeing, agreement). A value that has really changed counts as
    a mismatch, so price and stock fields score lower.
    """
    fields = [
        name for name in (*CONTENT_COLUMNS, *SIZE_LABEL_FIELDS) if name != "name_url"
    ]
    comparisons = ", ".join(f"'{name}', {name} = stored.{name}" for name in fields)
    return (
        extracted.join(stored, "url")
        .selectExpr("layout", f"stack({len(fields)}, {comparisons}) AS (field, agrees)")
        .groupBy("layout", "field")
        .agg(F.count("*").alias("tested"), F.count_if("agrees").alias("agreeing"))
        .withColumn("agreement", F.col("agreeing") / F.col("tested"))
    )
