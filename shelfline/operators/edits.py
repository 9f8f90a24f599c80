"""Commands that add a URL or remove a category, and receipts that record their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators import categories
from shelfline.operators.ids import ID_FLOOR, get_used_ids
from shelfline.operators.ordering import OrderedGroups
from shelfline.schemas import CATEGORY, PAGE, Table

RECEIPT = Table(
    "edit_receipt",
    "command string, ref bigint, outcome string, url string, new_id bigint, pages bigint, "
    "products bigint, sizes bigint",
    key=("command", "ref"),
)

Catalog = dict[Table, DataFrame]


def build_commands(submissions: DataFrame, removals: DataFrame) -> DataFrame:
    """Return distinct (command, ref, url, submitted_at). A submission's id is only used as ``ref``."""
    add_commands = submissions.selectExpr(
        "'add' AS command", "id AS ref", "url", "submitted_at"
    )
    remove_commands = removals.selectExpr("'remove' AS command", "category_id AS ref")
    return add_commands.unionByName(
        remove_commands, allowMissingColumns=True
    ).distinct()


def last_category_id(catalog: Catalog, last_assigned_id: int) -> int:
    """Return the high-water mark of ids ever assigned or in use, including by orphan pages."""
    used_ids = get_used_ids(catalog[CATEGORY], category_id=catalog[PAGE])
    return max(ID_FLOOR, last_assigned_id, used_ids.agg(F.max("id")).first()[0] or 0)


def build_receipts(commands: DataFrame, catalog: Catalog, last_id: int) -> DataFrame:
    """Add each command's ``outcome``, ``new_id`` and counts of deleted pages, products and sizes.

    New ids are assigned after ``last_id`` in submission order. An add command is rejected if its
    id would overflow 64 bits. ``commands`` is read multiple times.
    """
    outcome = F.when(categories.url_error("url").isNull(), "added").otherwise(
        "rejected"
    )
    add_commands = commands.filter("command = 'add'").withColumn("outcome", outcome)
    numbered = OrderedGroups(
        add_commands, ["outcome"], ["submitted_at", "ref"]
    ).numbered(add_commands, "turn")
    new_id = F.when(F.col("outcome") == "added", F.try_add("turn", F.lit(last_id)))
    add_receipts = numbered.select(*add_commands.columns, new_id.alias("new_id"))
    add_receipts = add_receipts.withColumn(
        "outcome", F.expr("if(new_id IS NULL, 'rejected', outcome)")
    )

    remove_ids = commands.filter("command = 'remove'").selectExpr("ref AS id")
    delete_counts = categories.with_row_counts(
        *categories.filter_catalog_by_category(catalog, remove_ids).values()
    )
    remove_receipts = remove_ids.join(delete_counts, "id", "left").selectExpr(
        "'remove' AS command",
        "id AS ref",
        "if(url IS NULL, 'unknown', 'removed') AS outcome",
        "url",
        *(f"{entity}_count AS {entity}s" for entity in ("page", "product", "size")),
    )
    receipts = add_receipts.unionByName(remove_receipts, allowMissingColumns=True)
    return receipts.fillna(0, ["pages", "products", "sizes"])
