"""Crawl progress metrics for each category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.times import utc_day
from shelfline.operators.frontier import with_running_total_by_priority


def with_product_counts(page: DataFrame, product: DataFrame) -> DataFrame:
    """Add the ``products`` and ``done`` counts and the earliest ``scraped_at`` to each page.

    ``total`` is the page's weight in the progress metric: its product count, or 1 if it has none.
    Products are aggregated before the join to avoid duplicating page rows.
    """
    counts = product.groupBy(F.col("page_id").alias("id")).agg(
        F.count("*").alias("products"),
        F.count_if("is_done").alias("done"),
        F.min(F.when(F.col("is_done"), F.col("created_at"))).alias("scraped_at"),
    )
    pages_with_counts = page.join(counts, "id", "left").fillna(
        {"products": 0, "done": 0}
    )
    return pages_with_counts.withColumn("total", F.greatest("products", F.lit(1)))


def percent_done() -> Column:
    """Return ``done / total`` as an integer percentage, rounded half up; 0 if ``total`` is 0."""
    return F.expr("int(coalesce(round(try_divide(done, total) * 100), 0))")


def category_progress(page: DataFrame, product: DataFrame) -> DataFrame:
    """Return (category_id, done, total, progress) for each category that has pages."""
    return (
        with_product_counts(page, product)
        .groupBy("category_id")
        .agg(F.sum("done").alias("done"), F.sum("total").alias("total"))
        .withColumn("progress", percent_done())
    )


def build_category_overview(
    category: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Return each category's priority rank and progress; it is exportable if any product is done."""
    progress = category_progress(page, product).withColumnRenamed("category_id", "id")
    return (
        with_running_total_by_priority(category, "list_position", F.lit(1))
        .select(
            "id",
            "list_position",
            "url",
            "title",
            "last_page",
            "created_at",
            "updated_at",
        )
        .join(progress, "id", "left")
        .fillna({"done": 0, "total": 0, "progress": 0})
        .withColumn("exportable", F.col("done") > 0)
    )


def build_status_document(progress: DataFrame) -> DataFrame:
    """Build one row with ``is_done`` and ``all`` maps from category id to count, omitting zeros.

    The final aggregation runs in a single task, but it only receives two counts per category.
    """

    def build_count_map(column: str) -> Column:
        entry = F.when(F.col(column) > 0, F.struct("category_id", column))
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    return progress.agg(
        build_count_map("done").alias("is_done"), build_count_map("total").alias("all")
    )


def compute_progress_history(page: DataFrame, product: DataFrame) -> DataFrame:
    """Count discovered pages, newly scraped pages and the backlog per category and day."""
    events = F.stack(
        F.lit(2),
        utc_day("created_at"),
        F.lit(False),
        utc_day("scraped_at"),
        F.lit(True),
    )
    daily_counts = (
        with_product_counts(page, product)
        .select("category_id", events.alias("work_day", "is_scrape"))
        .filter("work_day IS NOT NULL")
        .groupBy("category_id", "work_day")
        .agg(
            F.count_if(~F.col("is_scrape")).alias("discovered"),
            F.count_if("is_scrape").alias("scraped"),
        )
    )
    # Window partitions stay small: one row per calendar day, regardless of category size.
    running_window = Window.partitionBy("category_id").orderBy("work_day")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("discovered") - F.col("scraped")).over(running_window)
    )


def roll_up_category_tree(
    category: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Sum progress and count distinct URLs at every node of the breadcrumb tree."""
    pages = (
        with_product_counts(page, product)
        .join(category.selectExpr("id AS category_id", "title"), "category_id")
        .selectExpr("title", "url", "0L AS categories", "done", "total")
    )
    pages_and_categories = pages.union(
        category.selectExpr("title", "NULL", "1L", "0L", "0L")
    )
    sums = [F.sum(column).alias(column) for column in ("categories", "done", "total")]
    return (
        pages_and_categories.selectExpr(
            "*",
            "explode(sequence(0, if(title = '', 0, size(split(title, ','))))) AS depth",
        )
        .groupBy(
            "depth", F.expr("substring_index(title, ',', depth)").alias("path"), "url"
        )
        .agg(*sums)
        .groupBy("depth", "path")
        .agg(*sums, F.count("url").alias("page_urls"))
    )
