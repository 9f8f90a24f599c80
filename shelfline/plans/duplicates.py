"""Duplicate detection jobs for data that is crawled, or would be imported, more than once."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import assortment, duplicates, overlap
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE
from shelfline.sources.store import read_tables


def duplicate_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find categories registered under the same URL and count the pages that are crawled twice."""
    return assortment.find_duplicate_categories(
        *read_tables(spark, input_dir, CATEGORY, PAGE)
    )


def cross_listed_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product URLs stored in multiple categories and flag those with conflicting copies."""
    return assortment.find_cross_listed_products(
        *read_tables(spark, input_dir, PAGE, PRODUCT, SIZE)
    )


def category_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the products shared by each pair of categories."""
    return overlap.category_overlap(*read_tables(spark, input_dir, PAGE, PRODUCT))


def category_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group categories that overlap directly or transitively, so they can be exported together."""
    return overlap.find_category_groups(
        *read_tables(spark, input_dir, CATEGORY, PAGE, PRODUCT)
    )


def product_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group duplicates and colour variants of the same product model by shared URLs and pictures."""
    return duplicates.find_product_families(*read_tables(spark, input_dir, PRODUCT))


def match_relisted_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of URLs that list the same product under near-duplicate names."""
    return duplicates.find_relisted_products(*read_tables(spark, input_dir, PRODUCT))
