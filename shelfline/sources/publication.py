"""Publish each category's current feed at a stable path that depends only on the category id.

``published/feed=category_7`` holds a feed's parts, and ``published/manifest.parquet`` their sizes
and digests. A new version is staged and then renamed into place, so readers see the old version,
the new one or briefly none, but never a partial one. Old versions are archived under ``editions``.
Where renames aren't atomic, as on object stores, ``get_verified_parts`` rejects a partial feed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.feed_files import MANIFEST, find_manifest_mismatches, write_feeds
from shelfline.sources.files import ScratchFolder, SharedPath

PUBLISHED = "published"


def publish(blocks_df: DataFrame, root: str, part_records: int) -> DataFrame:
    """Publish the feeds in ``blocks_df``, unless identical feeds are already published and intact.

    Returns the manifest, with each ``location`` relative to ``root``.
    """
    spark = blocks_df.sparkSession
    published_dir = f"{root}/{PUBLISHED}"
    staging_path = ScratchFolder(spark, f"{root}/editions")
    published_path = SharedPath(spark, published_dir)
    manifest_df = write_feeds(
        blocks_df, ["category_id"], staging_path.name, part_records, sealed=True
    )
    if _is_published(manifest_df, published_dir):
        staging_path.remove()
    else:
        if published_path.exists():
            published_path.move(f"{root}/editions/superseded-{uuid.uuid4().hex}")
        staging_path.move(published_dir)
    location = F.concat(F.lit(f"{PUBLISHED}/"), "location")
    return spark.read.parquet(f"{published_dir}/{MANIFEST}").withColumn(
        "location", location
    )


def _is_published(manifest_df: DataFrame, folder: str) -> bool:
    if not SharedPath(manifest_df.sparkSession, f"{folder}/{MANIFEST}").exists():
        return False
    published_df = manifest_df.sparkSession.read.parquet(f"{folder}/{MANIFEST}")
    grouped_by_content = published_df.unionByName(manifest_df).groupBy(
        "location", "records", "feed_bytes", "checksum"
    )
    return (
        grouped_by_content.count().filter("count = 1").isEmpty()
        and find_manifest_mismatches(published_df, folder).isEmpty()
    )


def get_verified_parts(spark: SparkSession, root: str, category_id: int) -> DataFrame:
    """Verify a published feed against the manifest and return (part_no, path, bytes, sha256) per file.

    Raises ``LookupError`` if the category has no feed, and ``ValueError`` if its feed is corrupt.
    """
    published_dir = SharedPath(spark, f"{root}/{PUBLISHED}").absolute()
    feed_dir = f"{published_dir}/feed=category_{category_id}"
    entry_df = spark.read.parquet(f"{published_dir}/{MANIFEST}").filter(
        F.col("category_id") == category_id
    )
    if entry_df.isEmpty():
        raise LookupError(f"category {category_id} has no published feed")
    if (
        not SharedPath(spark, feed_dir).exists()
        or not find_manifest_mismatches(entry_df, feed_dir).isEmpty()
    ):
        raise ValueError(
            f"the feed in {feed_dir} is damaged: a part is lost, added or altered"
        )
    return entry_df.select(F.posexplode("parts")).select(
        (F.col("pos") + 1).alias("part_no"),
        F.concat(F.lit(f"{feed_dir}/"), "col.name").alias("path"),
        "col.bytes",
        "col.sha256",
    )
