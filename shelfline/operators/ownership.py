"""Resolve each catalog row's owning category and assign categories to storage partitions."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.operators.ordering import OrderedGroups
from shelfline.schemas import CATALOG, CATEGORY, PAGE, Table
from shelfline.session import materialize

Catalog = dict[Table, DataFrame]

# The load of a full partition. Loads are integers, so sums don't depend on evaluation order.
FULL_LOAD = 1 << 20


def with_owners(catalog: Catalog) -> Catalog:
    """Add ``owner``: the category id, stored or not, or null if a page or product is missing."""
    result = {
        CATEGORY: catalog[CATEGORY].withColumn("owner", F.col("id")),
        PAGE: catalog[PAGE].withColumn("owner", F.col("category_id")),
    }
    for parent, child in pairwise(CATALOG[1:]):
        parent_owners = result[parent].selectExpr(
            f"id AS {child.parent_column}", "owner"
        )
        joined = catalog[child].join(parent_owners, child.parent_column, "left")
        result[child] = joined.select(*child.columns, "owner")
    return result


def filter_by_owner(catalog: Catalog, category_ids: list[int]) -> Catalog:
    """Filter each table to the rows owned by one of ``category_ids``."""
    filtered = {
        CATEGORY: catalog[CATEGORY].filter(F.col("id").isin(category_ids)),
        PAGE: catalog[PAGE].filter(F.col("category_id").isin(category_ids)),
    }
    for parent, child in pairwise(CATALOG[1:]):
        parent_ids = filtered[parent].selectExpr(f"id AS {child.parent_column}")
        matched = catalog[child].join(parent_ids, child.parent_column, "left_semi")
        filtered[child] = matched.select(*child.columns)
    return filtered


def plan_partitions(
    catalog: Catalog, capacities: dict[str, int], assigned: DataFrame
) -> DataFrame:
    """Return (owner, shelf) partition assignments for owners that aren't ``assigned`` yet.

    Each partition (``shelf``) is named after its lowest owner id. An owner's *load* is the largest
    fraction of any table's capacity that it uses. An owner with a full load gets a dedicated
    partition. The rest are packed in ascending id order, split at each full cumulative load, so a
    shared partition holds less than twice the capacity of each table.
    """
    owner_rows = union_all(
        df.select(
            "owner",
            F.lit(capacities[table.name]).alias("capacity"),
            F.lit(i).alias("n"),
        )
        for i, (table, df) in enumerate(catalog.items())
    )
    loads = materialize(
        owner_rows.filter("owner IS NOT NULL")
        .groupBy("owner", "n", "capacity")
        .count()
        .groupBy("owner")
        .agg(F.expr(f"max((count * {FULL_LOAD} - 1) div capacity + 1) AS load"))
        .join(assigned, "owner", "left_anti")
        .withColumn("is_alone", F.col("load") >= FULL_LOAD)
    )
    groups = OrderedGroups(loads, ["is_alone"], ["owner"])
    partition_key = F.expr(f"if(is_alone, owner, (through - load) div {FULL_LOAD})")
    name = (
        F.min("owner")
        .over(Window.partitionBy("is_alone", partition_key))
        .cast("string")
    )
    return groups.running_totals(loads, through=F.col("load")).select(
        "owner", name.alias("shelf")
    )
