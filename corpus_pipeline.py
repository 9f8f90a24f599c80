"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the other tables.
All but the last return (doc_id, text, lang, source, n_chars): other columns are dropped, and empty
input produces empty output. Texts are never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.decontamination import find_contamination
from shelfline.llm.fuzzy_lines import drop_near_duplicate_lines
from shelfline.llm.language import fit_languages, identify_language
from shelfline.llm.packing import pack_documents
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.tables import DOCUMENT_COLUMNS, read_table
from shelfline.session import materialize_with_cleanup, apply_default_settings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and keep confidently classified documents.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``.
    Existing labels are preserved and null labels are filled with the prediction. Duplicate rows
    are kept or dropped together.
    """
    docs = _documents(spark, docs)
    accepted_df = identify_language(docs, fit_languages(docs)).filter("accepted")
    return _documents(
        spark, accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Documents with no removed lines pass through, even
    if their text is null or empty. Null ids sort last, and rows with the same id and text get the
    same result. Comparing two very long, nearly identical lines takes quadratic time; see
    ``drop_near_duplicate_lines``.
    """
    deduped_df = drop_near_duplicate_lines(_documents(spark, docs))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return _documents(spark, filtered_df.withColumn("n_chars", n_chars))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the smallest id.

    Null ids sort last, identical rows count as duplicates, and texts without words form one group.
    """
    return drop_near_duplicates(
        _documents(spark, docs), shingle_words=4, max_distance=4
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages from the ``benchmark`` table.

    Each row is evaluated on its text alone. Null and empty texts are kept.
    """
    flagged_df = find_contamination(
        _documents(spark, docs), read_table(spark, sf_dir, "benchmark")
    )
    return _documents(spark, flagged_df.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into 2,048-token sequences and return each chunk with its ids and their checksum.

    Null text is treated as empty, duplicate rows are each packed, and null document ids sort last.
    """
    return pack_documents(_documents(spark, docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared scratch storage, after which its input
    and intermediate tables are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def _documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_default_settings(spark)
    return docs.select(*DOCUMENT_COLUMNS)
