"""Readers for corpus tables stored as Parquet or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import apply_default_settings

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(f"{folder}/{name}.parquet")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file, record) for each non-empty line of the ``.jsonl`` files under ``folder``.

    Files are found recursively and may be compressed.
    """
    lines = apply_default_settings(spark).read.text(
        folder, pathGlobFilter="*.jsonl*", recursiveFileLookup=True
    )
    return lines.filter("value <> ''").selectExpr(
        "_metadata.file_path AS file", "value AS record"
    )
