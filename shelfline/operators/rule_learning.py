"""Learn replacement extraction rules after the shop changes its markup.

When a rule matches nothing in a product document but the catalog has a stored value, another
element probably contains that value. Each such element votes for the rules that would match it.
Every rule with a vote is then evaluated on held-out products. A rule is only correct if its first
match is such an element, so a single scan can score any number of candidate rules.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import clean_price
from shelfline.functions.text import truncate_to_column_limit
from shelfline.operators import extract
from shelfline.operators.elements import step_fields, with_elements
from shelfline.operators.joins import join_summary, roughly_among
from shelfline.operators.snapshots import get_initial_snapshots
from shelfline.session import materialize
from shelfline.site import Site

# Maps each learnable rule to the product column that holds its known value.
KNOWN_VALUE_COLUMNS = {
    "name": "name",
    "manufacturer": "manufacturer",
    "colors": "colors",
    "price": "price_cleaned",
    "description_text": "description_text",
    "picture": "front_picture",
}
# Rules that read the same element as a learned rule and therefore reuse its steps.
COMPANION_FIELDS = {"description_html": "description_text"}
# One in this many URLs is held out from voting and used to evaluate the candidate rules.
HOLDOUT_MODULUS = 3


def is_held_out() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(HOLDOUT_MODULUS)) == 0


def learn_rules(product: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Return the ``broken`` document count and the best replacement ``rule`` for each field.

    ``rule`` is JSON for ``rules_from_data``, or null if no element contains the known values.
    ``votes`` counts the elements that proposed it. ``agreement`` is the fraction of the ``tested``
    held-out documents in which it extracts the stored value, so real value changes lower the score.

    A document that fails the old ``ready`` rule counts as broken if it contains the stored name,
    and the new ``ready`` rule then matches the element enclosing the name. Only one rule is learned
    per field; see ``wrappers`` for sites that use several layouts at once.
    """
    broken_docs = materialize(_find_broken_documents(product, snapshots, site))
    broken_docs = broken_docs.withColumn("is_held_out", is_held_out())
    # Break ties by exact matches with the stored HTML source, then by the nearest anchor.
    negated_counts = (
        -F.col(column) for column in ("agreeing", "found_first", "verbatim")
    )
    sort_key = F.struct(*negated_counts, "distance", "anchor", "mark")
    best_rules = (
        _generate_candidate_rules(broken_docs)
        .groupBy("field")
        .agg(
            F.min_by(F.struct("anchor", "mark", "votes", "agreeing"), sort_key).alias(
                "best"
            )
        )
    )
    counts = (
        broken_docs.selectExpr(
            "is_held_out",
            "explode(array_append(map_keys(known), if(ready IS NULL, 'ready', NULL))) AS counted",
        )
        .groupBy("counted")
        .agg(F.count("*").alias("broken"), F.count_if("is_held_out").alias("tested"))
    )
    rules = [
        {
            "name": name,
            "counted": COMPANION_FIELDS.get(name, name),
            "take": take,
            "attribute": attribute,
        }
        for name, (_, take, attribute, _) in site.pick(
            "ready", *KNOWN_VALUE_COLUMNS, *COMPANION_FIELDS
        ).items()
    ]
    selectors = F.expr(
        "if(name = 'ready', array(best.anchor), array(best.anchor, best.mark))"
    )
    steps = F.transform(
        selectors, lambda selector: F.struct(*step_fields(F.array(selector)))
    )
    rule_json = F.to_json(F.struct(steps.alias("steps"), "take", "attribute"))
    return (
        product.sparkSession.createDataFrame(pa.Table.from_pylist(rules))
        .join(counts, "counted", "left")
        .withColumn(
            "field", F.expr("if(counted = 'ready' AND broken > 0, 'name', counted)")
        )
        .join(best_rules, "field", "left")
        .select(
            F.col("name").alias("field"),
            "broken",
            F.when(F.col("best").isNotNull(), rule_json).alias("rule"),
            "best.votes",
            "tested",
            F.expr(
                "if(name = 'ready', NULL, try_divide(best.agreeing, tested)) AS agreement"
            ),
        )
        .fillna(0, ["broken", "votes", "tested"])
    )


def _to_stored_value(field: Column, raw_value: Column) -> Column:
    return (
        F.when(
            field == "price",
            truncate_to_column_limit("price_cleaned", clean_price(raw_value)),
        )
        .when(
            field == "description_text",
            truncate_to_column_limit("description_text", raw_value),
        )
        .otherwise(truncate_to_column_limit("name", raw_value))
    )


def _find_broken_documents(
    product: DataFrame, snapshots: DataFrame, site: Site
) -> DataFrame:
    """Return (url, html, ready, known, description_html); ``known`` maps missing fields to stored values."""
    candidates = get_initial_snapshots(snapshots).filter("html <> ''")
    documents = (
        roughly_among(candidates, product, "url").select("url", "html").distinct()
    )
    rules = {
        field: site.rules[field]._replace(take="exists")
        for field in KNOWN_VALUE_COLUMNS
    }
    docs_with_source = documents.withColumn("source", F.col("html"))
    extracted = extract.scan(docs_with_source, html=site.pick("ready") | rules)
    extracted = extracted.withColumn("name", F.when(F.col("ready"), F.col("name")))
    incomplete = extracted.filter(" OR ".join(f"{field} IS NULL" for field in rules))

    recency = F.struct(F.coalesce("updated_at", "created_at"), "id")
    stored_values = product.groupBy("url").agg(
        F.max_by(
            F.struct(*KNOWN_VALUE_COLUMNS.values(), "description_html"), recency
        ).alias("stored")
    )
    missing_entries_sql = ", ".join(
        f"'{field}', if({field} IS NULL, stored.{column}, '')"
        for field, column in KNOWN_VALUE_COLUMNS.items()
    )
    return (
        join_summary(incomplete, stored_values, ["url"])
        .withColumn(
            "known",
            F.map_filter(
                F.expr(f"map({missing_entries_sql})"), lambda _, value: value != ""
            ),
        )
        .filter("size(known) > 0")
        .filter("ready OR stored.name <> '' AND contains(source, stored.name)")
        .selectExpr(
            "url", "source AS html", "ready", "known", "stored.description_html"
        )
    )


def _generate_candidate_rules(documents: DataFrame) -> DataFrame:
    """Generate every "``mark`` under ``anchor``" rule matching a known value in a training document.

    ``found_first`` and ``agreeing`` count the training and held-out documents, respectively, in
    which the rule's first matching element has the known value.
    """
    field, hit, anchor, mark = map(F.col, ("field", "hit", "anchor", "mark"))

    def has_known_value(element: Column) -> Column:
        raw_value = F.when(field == "picture", element.link).otherwise(element.text)
        return _to_stored_value(field, raw_value) == F.col("value")

    def get_ancestors(element: Column) -> Column:
        indices = F.slice(element.lineage, 1, F.size(element.lineage) - 1)
        return F.transform(indices, lambda index: F.col("elements")[index])

    def get_index(element: Column) -> Column:
        return F.element_at(element.lineage, -1)

    def get_anchors(element: Column) -> Column:
        return F.array_distinct(F.flatten(get_ancestors(element).marks))

    def is_earlier_match(other: Column) -> Column:
        is_earlier_with_mark = (get_index(other) < get_index(hit)) & F.array_contains(
            other.marks, mark
        )
        return is_earlier_with_mark & F.array_contains(get_anchors(other), anchor)

    anchor_elements = F.filter(
        get_ancestors(hit), lambda element: F.array_contains(element.marks, anchor)
    )
    nearest_anchor = F.element_at(anchor_elements, -1)
    is_verbatim = truncate_to_column_limit("description_html", hit.source) == F.col(
        "description_html"
    )
    return (
        with_elements(documents, with_values=True)
        .select("*", F.explode("known").alias("field", "value"))
        .withColumn("hit", F.explode(F.filter("elements", has_known_value)))
        .withColumn("anchor", F.explode(get_anchors(hit)))
        .withColumn("mark", F.explode(hit.marks))
        .withColumn("is_first", ~F.exists("elements", is_earlier_match))
        .groupBy("field", "anchor", "mark")
        .agg(
            F.expr("count_if(NOT is_held_out) AS votes"),
            F.expr("count_if(is_first AND NOT is_held_out) AS found_first"),
            F.expr("count_if(is_first AND is_held_out) AS agreeing"),
            F.count_if(is_verbatim).alias("verbatim"),
            F.avg(get_index(hit) - get_index(nearest_anchor)).alias("distance"),
        )
        .filter("votes > 0")
    )
