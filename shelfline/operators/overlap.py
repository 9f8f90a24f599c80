"""Product overlap between categories.

URLs that belong to exactly the same categories contribute equally to every pair, so they are first
collapsed into one weighted *bundle*. A thousand duplicates of a category are then paired on one
bundle rather than on each of their URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import distinct_rows_fingerprint
from shelfline.operators.components import with_component_summaries
from shelfline.operators.feed import products_with_category
from shelfline.operators.joins import join_summary, tiled_join
from shelfline.operators.ordering import OrderedGroups
from shelfline.session import materialize

# Two categories are linked if the Jaccard similarity of their URLs is at least 1 / this value.
LINK_THRESHOLD_DENOMINATOR = 10
# If a bundle is in more categories than this, they are first compared with one of them, the hub.
WIDE_SPREAD_THRESHOLD = 16


def find_shared_bundles(page: DataFrame, product: DataFrame) -> DataFrame:
    """Return one row per category and bundle, for bundles in more than one category.

    ``weight`` is the bundle's URL count, ``spread`` is its category count, and ``urls`` is
    the category's total URL count, shared or not.
    """
    category_urls = materialize(
        products_with_category(page, product).select("url", "category_id").distinct()
    )
    bundles = (
        category_urls.groupBy("url")
        .agg(
            F.count("*").alias("spread"),
            distinct_rows_fingerprint("category_id").alias("holders"),
        )
        .filter("spread > 1")
        .groupBy("spread", "holders")
        .agg(F.min("url").alias("url"), F.count("*").alias("weight"))
    )
    url_counts = category_urls.groupBy("category_id").agg(F.count("*").alias("urls"))
    shared_bundles = join_summary(
        category_urls.join(bundles, "url"), url_counts, ["category_id"]
    )
    return materialize(
        shared_bundles.selectExpr(
            "url AS bundle", "weight", "spread", "category_id", "urls"
        )
    )


def _count_shared_urls(
    left: DataFrame, right: DataFrame, condition: str, *extra_cols: str
) -> DataFrame:
    """Count ``shared_urls`` per category pair (a, b) over the bundles matching ``condition``."""
    category = F.struct("category_id", "urls", *extra_cols)
    pairs = tiled_join(
        left.select("bundle", "weight", category.alias("a")),
        right.withColumn("b", category).drop(
            "weight", "spread", "category_id", "urls", *extra_cols
        ),
        ["bundle"],
    )
    return (
        pairs.filter(condition)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared_urls"))
    )


def category_overlap(page: DataFrame, product: DataFrame) -> DataFrame:
    """Return every pair of categories that share a product URL, with their Jaccard similarity."""
    bundles = find_shared_bundles(page, product)
    return _count_shared_urls(
        bundles, bundles, "a.category_id < b.category_id"
    ).selectExpr(
        "a.category_id AS category_a",
        "b.category_id AS category_b",
        "a.urls AS urls_a",
        "b.urls AS urls_b",
        "shared_urls",
        "shared_urls / (a.urls + b.urls - shared_urls) AS jaccard",
    )


def _is_link(shared_urls: str, urls_a: str, urls_b: str) -> Column:
    return F.expr(
        f"{LINK_THRESHOLD_DENOMINATOR + 1} * ({shared_urls}) >= {urls_a} + {urls_b}"
    )


def _mark_prunable_bundles(bundles: DataFrame) -> DataFrame:
    """Flag each category's most frequent bundles as ``is_spare`` while they cannot form a link.

    This is prefix filtering: all categories rank bundles in the same order, so the rarest bundle
    shared by two linked categories is prunable in neither. ``cutoff`` is the sort key of a
    category's first non-prunable bundle, ``spare_urls`` is the total weight before it, and ``hub``
    is a bundle's smallest category. Categories with only prunable bundles are dropped.
    """
    ranked = bundles.withColumn("place", F.struct(-F.col("spread"), "bundle"))
    hubs = bundles.groupBy("bundle").agg(
        F.min(F.struct("urls", "category_id")).alias("hub")
    )
    by_frequency = OrderedGroups(ranked, ["category_id"], ["place"])
    totals = by_frequency.running_totals(ranked, so_far=F.col("weight"))
    with_hubs = materialize(
        join_summary(totals.select(*ranked.columns, "so_far"), hubs, ["bundle"])
    )
    can_link = LINK_THRESHOLD_DENOMINATOR * F.col("so_far") >= F.col("urls")
    can_link &= _is_link("so_far", "urls", "hub.urls")
    cutoffs = (
        with_hubs.filter(can_link)
        .groupBy("category_id")
        .agg(
            F.min("place").alias("cutoff"), F.expr("min(so_far - weight) AS spare_urls")
        )
    )
    with_cutoffs = join_summary(with_hubs, cutoffs, ["category_id"])
    return materialize(with_cutoffs.withColumn("is_spare", F.expr("place < cutoff")))


def _find_hub_links(bundles: DataFrame) -> DataFrame:
    """Return (category_id, hub) pairs that meet the link threshold on frequent bundles alone."""
    frequent = bundles.filter(F.col("spread") > WIDE_SPREAD_THRESHOLD)
    candidates = (
        frequent.filter("NOT is_spare").select("category_id", "urls", "hub").distinct()
    )
    hub_bundles = frequent.selectExpr(
        "struct(urls, category_id) AS hub", "bundle", "weight"
    )
    return (
        tiled_join(candidates, hub_bundles, ["hub"])
        .join(frequent, ["bundle", "category_id"], "left_semi")
        .groupBy("category_id", "urls", "hub")
        .agg(F.sum("weight").alias("shared_urls"))
        .filter(_is_link("shared_urls", "urls", "hub.urls"))
        .select("category_id", "hub")
    )


def find_link_candidates(bundles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return confirmed (node, hub) links and candidate pairs covering all remaining connectivity.

    Prunable bundles generate no pairs, and no bundle pairs two categories both linked to its hub.
    A URL in every category therefore needs no all-pairs comparison, whether or not it links them.
    """
    flagged = _mark_prunable_bundles(bundles)
    hub_links = materialize(_find_hub_links(flagged))
    extra_cols = ("cutoff", "spare_urls")
    unpruned = materialize(
        flagged.filter("NOT is_spare")
        .join(hub_links.withColumn("is_spoke", F.lit(True)), hub_links.columns, "left")
        .select(*bundles.columns, *extra_cols, "is_spoke")
    )
    dedup_filter = "is_spoke OR a.category_id < b.category_id"
    pairs = _count_shared_urls(
        unpruned.filter("is_spoke IS NULL"), unpruned, dedup_filter, *extra_cols
    )
    return hub_links.selectExpr("category_id AS node", "hub.category_id AS hub"), pairs


def _verify_candidate_pairs(pairs: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return the linked ``pairs``. Uncounted URLs were pruned on the side with the later cutoff."""
    oriented = pairs.selectExpr(
        "if(a.cutoff >= b.cutoff, a, b) AS a",
        "if(a.cutoff >= b.cutoff, b, a) AS b",
        "shared_urls",
    )
    candidates = materialize(
        oriented.filter(_is_link("shared_urls + a.spare_urls", "a.urls", "b.urls"))
    )
    is_link = _is_link("shared_urls", "a.urls", "b.urls")
    unverified = candidates.filter(~is_link).selectExpr("*", "a.category_id")
    cutoffs = unverified.select("category_id", "a.cutoff").distinct()
    pruned = bundles.join(cutoffs, "category_id").filter(
        "struct(-spread, bundle) < cutoff"
    )
    exact_counts = (
        tiled_join(
            unverified,
            pruned.select("category_id", "bundle", "weight"),
            ["category_id"],
        )
        .withColumn("category_id", F.col("b.category_id"))
        .join(bundles, ["bundle", "category_id"], "left_semi")
        .groupBy("a", "b")
        .agg(F.expr("max(shared_urls) + sum(weight) AS shared_urls"))
    )
    return (
        candidates.union(exact_counts)
        .filter(is_link)
        .select("a.category_id", "b.category_id")
    )


def find_category_groups(
    category: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Assign each stored category to its connected component of linked categories."""
    stored_pages = page.join(
        category.selectExpr("id AS category_id"), "category_id", "left_semi"
    )
    bundles = find_shared_bundles(stored_pages, product)
    hub_links, candidate_pairs = find_link_candidates(bundles)
    links = hub_links.union(_verify_candidate_pairs(candidate_pairs, bundles))
    groups = with_component_summaries(
        category.select("id"),
        links,
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return groups.selectExpr("id AS category_id", "group_id", "group_size")
