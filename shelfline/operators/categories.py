"""Category lifecycle: registration, profiling, completion, rekeying and removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty
from shelfline.operators.frontier import get_pending_categories
from shelfline.operators.joins import join_summary
from shelfline.operators.walks import resolve_walks
from shelfline.schemas import CATEGORY, TEXT_LIMIT, Table

COMPLETION_RULES = {"any": F.bool_or, "all": F.bool_and}


def url_error(url: Column | str) -> Column:
    """Return the validation error for ``url``, or null if the catalog can store it."""
    return F.when(or_empty(url) == "", "empty_url").when(
        F.length(url) > TEXT_LIMIT, "too_long"
    )


def get_rejected_submissions(submissions: DataFrame) -> DataFrame:
    """Return distinct submissions with an invalid URL, with the reason in ``error``."""
    return (
        submissions.withColumn("error", url_error("url"))
        .filter("error IS NOT NULL")
        .distinct()
    )


def build_new_categories(category: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build a row with default values for each valid submission whose id isn't stored yet."""
    valid = submissions.select("id", "url", "submitted_at").filter(
        url_error("url").isNull()
    )
    return (
        valid.distinct()
        .join(category, "id", "left_anti")
        .selectExpr(
            "id",
            "url",
            "submitted_at AS created_at",
            "timestamp(NULL) AS updated_at",
            "false AS is_done",
            "0S AS retry",
            "'' AS title",
            "0S AS priority",
            "1 AS last_page",
        )
    )


def get_valid_profiles(documents: DataFrame) -> DataFrame:
    """Return (url, fetched_at, title, last_page, template) for documents with no profile error."""
    valid = documents.filter("profile_error IS NULL")
    return valid.select("url", "fetched_at", "title", "last_page", "template")


def apply_profiles(
    category: DataFrame, profiles: DataFrame, updated_at: Column
) -> DataFrame:
    """Apply valid ``profiles`` to pending categories by URL and return only the matched rows."""
    matched = (
        get_pending_categories(category)
        .drop("title", "last_page")
        .join(profiles, "url")
    )
    updated = matched.withColumns({"url": F.col("template"), "updated_at": updated_at})
    return updated.selectExpr(*CATEGORY.columns)


def apply_profiles_until_stable(
    category: DataFrame, profiles: DataFrame, updated_at: Column
) -> DataFrame:
    """Apply profiles to pending categories until their URLs stop changing.

    Adds the number of ``passes`` applied and the ``outcome``: ``settled``, ``loop``, ``failed``
    on reaching a URL without a profile, or ``closed`` for a done category, which is no longer
    pending after one pass. ``updated_at`` may reference the last profile's ``fetched_at``.
    ``profiles`` is read multiple times.
    """
    pending = get_pending_categories(category)
    walks = resolve_walks(
        profiles.selectExpr("url AS start", "template AS stop"), pending.select("url")
    )
    is_closed = F.col("is_done") & F.col("moves").isNotNull()
    with_walks = join_summary(
        pending, walks.withColumnRenamed("start", "url"), ["url"], "left"
    )
    with_outcomes = with_walks.withColumns(
        {
            "outcome": F.when(is_closed, "closed").otherwise(
                F.coalesce("outcome", F.lit("failed"))
            ),
            "passes": F.when(is_closed, 1).otherwise(F.zeroifnull("moves")).cast("int"),
            # With zero passes the URL has no profile, so the join below finds no match.
            "last": F.coalesce(F.when(~is_closed, F.col("last")), "url"),
        }
    )
    profile_lookup = profiles.selectExpr(
        "url AS last", "fetched_at", "struct(template, title, last_page) AS profile"
    )
    return (
        with_outcomes.join(profile_lookup, "last", "left")
        .withColumns(
            {
                "url": F.coalesce("profile.template", "url"),
                "title": F.coalesce("profile.title", "title"),
                "last_page": F.coalesce("profile.last_page", "last_page"),
                "updated_at": F.coalesce(
                    F.when(F.col("passes") > 0, updated_at), "updated_at"
                ),
            }
        )
        .selectExpr(*CATEGORY.columns, "outcome", "passes")
    )


def with_completion_flags(category: DataFrame, page: DataFrame) -> DataFrame:
    """Add ``done_any`` and ``done_all``: the category's done flag under each completion rule."""
    completion_flags = page.groupBy(F.col("category_id").alias("id")).agg(
        *(
            agg_fn("is_done").alias(f"done_{rule}")
            for rule, agg_fn in COMPLETION_RULES.items()
        )
    )
    return category.join(completion_flags, "id", "left").withColumns(
        {
            f"done_{rule}": F.expr(f"is_done OR done_{rule} IS TRUE")
            for rule in COMPLETION_RULES
        }
    )


def validate_rekeys(category: DataFrame, rekeys: DataFrame) -> DataFrame:
    """Return each distinct (old_id, new_id) with its validation ``error``, which is null if valid."""
    annotated = pairs = rekeys.distinct()
    for side in ("old", "new"):
        id_counts = pairs.groupBy(f"{side}_id").agg(F.count("*").alias(f"{side}_uses"))
        existing_ids = category.selectExpr(
            f"id AS {side}_id", f"true AS {side}_is_stored"
        )
        id_stats = id_counts.join(existing_ids, f"{side}_id", "left")
        annotated = join_summary(annotated, id_stats, [f"{side}_id"])
    error = (
        F.when(F.col("old_is_stored").isNull(), "unknown_category")
        .when(F.col("new_is_stored"), "id_in_use")
        .when(F.col("old_uses") > 1, "several_targets")
        .when(F.col("new_uses") > 1, "shared_target")
    )
    return annotated.select("old_id", "new_id", error.alias("error"))


def rekey(df: DataFrame, column: str, valid_rekeys: DataFrame) -> DataFrame:
    """Replace old ids in ``column`` with their new ids from ``valid_rekeys``."""
    joined = df.join(
        valid_rekeys.selectExpr(f"old_id AS {column}", "new_id"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_id", column)).select(*df.columns)


def filter_catalog_by_category(
    catalog: dict[Table, DataFrame], category_ids: DataFrame
) -> dict[Table, DataFrame]:
    """Filter each catalog table to the rows that belong to the given categories.

    The filter cascades through foreign keys from parent to child, so orphan rows are excluded.
    """
    result, parent_ids = {}, category_ids
    for table, df in catalog.items():
        join_key = table.parent_column or "id"
        parent_ids = parent_ids.toDF(join_key)
        result[table] = join_summary(df, parent_ids, [join_key], "left_semi").select(
            *table.columns
        )
        if table.parent:
            parent_ids = result[table].select("id")
    return result


def with_row_counts(
    category: DataFrame, page: DataFrame, product: DataFrame, size: DataFrame
) -> DataFrame:
    """Return each category's id, url and created_at with its page, product and size counts."""
    per_product = size.groupBy(F.col("product_id").alias("id")).agg(
        F.count("*").alias("size_count")
    )
    per_page = (
        product.join(per_product, "id", "left")
        .groupBy(F.col("page_id").alias("id"))
        .agg(
            F.count("*").alias("product_count"), F.sum("size_count").alias("size_count")
        )
    )
    per_category = (
        page.join(per_page, "id", "left")
        .groupBy(F.col("category_id").alias("id"))
        .agg(
            F.count("*").alias("page_count"),
            *(
                F.sum(column).alias(column)
                for column in ("product_count", "size_count")
            ),
        )
    )
    return (
        category.select("id", "url", "created_at")
        .join(per_category, "id", "left")
        .fillna(0)
    )
