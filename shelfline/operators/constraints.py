"""Data quality checks for database constraints and for inconsistencies they would not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.operators.progress import with_product_counts
from shelfline.schemas import CATALOG, DESCRIPTION_COLUMNS, TEXT_LIMIT, Table

RULES = ("primary_key", "unique_key", "foreign_key", "not_null", "max_length")
OPTIONAL_COLUMNS = ("updated_at",)


def lacks_value(table: Table) -> Column:
    required_columns = (
        column for column in table.columns if column not in OPTIONAL_COLUMNS
    )
    return F.expr(" OR ".join(f"{column} IS NULL" for column in required_columns))


def is_too_long(table: Table) -> Column:
    text_columns = (
        c
        for c, dtype in table.types.items()
        if dtype == "string" and c not in DESCRIPTION_COLUMNS
    )
    return F.expr(
        f"({' OR '.join(f'length({c}) > {TEXT_LIMIT}' for c in text_columns)}) IS TRUE"
    )


def key_columns(table: Table) -> list[Column]:
    """Return the key columns under aliases shared by all tables; the last two are the natural key."""
    text_column = table.natural_key[0] if table.natural_key else "url"
    parent_id = (
        F.col(table.parent_column) if table.parent else F.lit(None).cast("bigint")
    )
    return [
        F.col("id"),
        parent_id.alias("parent_id"),
        F.col(text_column).alias("key_text"),
    ]


def check_constraints(catalog: dict[Table, DataFrame]) -> DataFrame:
    """Return (table_name, rule_name, checked, violations) for each catalog table and rule.

    Each row is unpivoted into its primary, natural and foreign key. Grouping these entries by
    key finds duplicates and missing parents in one aggregation, without any join.
    """
    all_rows = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.parent).cast("string").alias("parent"),
            *key_columns(table),
            lacks_value(table).alias("lacks_value"),
            is_too_long(table).alias("is_too_long"),
        )
        for table, df in catalog.items()
    )
    # The colon prefix prevents a natural key with empty text from colliding with an id.
    key_entries = all_rows.selectExpr(
        "lacks_value",
        "is_too_long",
        """stack(3,
            'id', table_name, id, '',
            'natural_key', table_name, parent_id, concat(':', key_text),
            'parent', parent, parent_id, ''
        ) AS (claim, table_name, number, text)""",
    )
    key_counts = key_entries.groupBy("table_name", "number", "text").agg(
        F.expr("count_if(claim = 'id') AS owners"),
        F.expr("count_if(claim = 'natural_key') AS namesakes"),
        F.expr("count_if(claim = 'parent') AS children"),
        F.expr("count_if(claim = 'id' AND lacks_value) AS not_null"),
        F.expr("count_if(claim = 'id' AND is_too_long) AS max_length"),
    )
    parent_to_child = F.create_map(
        *(F.lit(name) for t in CATALOG if t.parent for name in (t.parent, t.name))
    )
    key_not_null = "number IS NOT NULL AND text IS NOT NULL"
    # Violations are attributed to the key's own table, except missing parents, to the child table.
    violation_counts = key_counts.withColumn(
        "child", F.try_element_at(parent_to_child, "table_name")
    ).selectExpr(
        f"""stack(2,
            table_name, owners, if({key_not_null} AND owners > 1, owners, 0),
                if({key_not_null} AND namesakes > 1, namesakes, 0), 0L, not_null, max_length,
            child, 0L, 0L, 0L, if({key_not_null} AND owners = 0, children, 0), 0L, 0L
        ) AS (table_name, checked, {", ".join(RULES)})"""
    )
    # An empty table produces no key entries but must still appear in the report.
    table_names = all_rows.sparkSession.range(1).select(
        F.explode(F.lit([table.name for table in catalog])).alias("table_name")
    )
    return (
        violation_counts.filter("table_name IS NOT NULL")
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("checked", *RULES)
            )
        )
        .unpivot(["table_name", "checked"], list(RULES), "rule_name", "violations")
        .select("table_name", "rule_name", "checked", "violations")
    )


def find_inconsistencies(
    category: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Return (issue, row_id) for rows with inconsistent flags or URLs."""
    backlog = page.filter("NOT is_done").selectExpr(
        "category_id AS id", "true AS has_backlog"
    )
    category_issues = _find_issues(
        category.filter("is_done").join(backlog.distinct(), "id", "left"),
        done_category_unprofiled="updated_at IS NULL",
        done_category_with_pending_pages="has_backlog",
    )
    page_issues = _find_issues(
        with_product_counts(page, product),
        done_page_without_product="is_done AND done = 0",
        pending_page_with_product="NOT is_done AND done > 0",
        page_with_several_products="products > 1",
    )
    product_issues = _find_issues(
        product.join(page.selectExpr("id AS page_id", "url AS page_url"), "page_id"),
        product_url_differs="url <> page_url",
    )
    return category_issues.union(page_issues).union(product_issues)


def _find_issues(df: DataFrame, **conditions: str) -> DataFrame:
    issues = F.array(
        *(F.when(F.expr(condition), issue) for issue, condition in conditions.items())
    )
    return df.select(
        F.explode(F.array_compact(issues)).alias("issue"), F.col("id").alias("row_id")
    )
