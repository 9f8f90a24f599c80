"""Job entry points that run each operator on a directory of Parquet tables.

``documents`` has (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). See each operator's docstring for how it handles nulls, ties and duplicate rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import archives
from shelfline.llm.chat_layouts import aggregate_turns, read_turns, profile_schemas
from shelfline.llm.chat_templates import format_chats
from shelfline.llm.cross_entropy import cross_entropy_difference
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.divergence import compute_source_divergence
from shelfline.llm.fuzzy_lines import drop_near_duplicate_lines
from shelfline.llm.language import fit_languages, identify_language
from shelfline.llm.licenses import default_templates, scan_licenses
from shelfline.llm.packing import pack_documents
from shelfline.llm.pseudonyms import pseudonymize
from shelfline.llm.quality import add_quality_metrics, remove_frequent_lines
from shelfline.llm.search import build_index, search
from shelfline.llm.simhash import find_near_duplicate_groups
from shelfline.llm.tables import read_json_lines, read_table
from shelfline.session import new_shared_folder
from shelfline.sources.files import SharedPath

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.shelfline.pseudonyms.secret"
DEMO_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the word count and spans of each document's 13-gram overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def target_likeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    target_labels = read_table(spark, input_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        read_table(spark, input_dir, "documents"), target_labels
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as ZIP-packaged web archives, then read them back and report each page."""
    folder = SharedPath(
        spark, output_dir or new_shared_folder(spark, "archives")
    ).absolute()
    packages = archives.write_packages(read_table(spark, input_dir, "pages"), folder)
    return archives.resolve_archived_pages(
        archives.read_records(archives.read_index(packages))
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all indexed records from the ``.wacz`` packages under ``input_dir``."""
    return archives.read_records(
        archives.read_index(archives.find_packages(spark, input_dir))
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, input_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte", "accepted"
    )


def file_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the declared or inherited licence per row of ``files`` (doc_id, repo, path, text)."""
    files = read_table(spark, input_dir, "files")
    return scan_licenses(files, default_templates(spark)).drop("text")


def pseudonymize_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII (personal numbers, addresses and dates) in each document with pseudonyms.

    The key is read from ``spark.shelfline.pseudonyms.secret``. If it is unset, the job logs a
    warning and falls back to a publicly known demo key, so anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
        key = DEMO_KEY
    pseudonymized = pseudonymize(read_table(spark, input_dir, "documents"), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("pseudonyms.kind")), ",").alias(
            "kinds"
        ),
    )


def pack_sequences(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, input_dir, "documents"), tokenizer_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_near_duplicate_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return document quality metrics and a ``kept`` flag after per-source boilerplate removal."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text", "source")
    scored_docs = remove_frequent_lines(add_quality_metrics(docs), F.col("source"))
    return scored_docs.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT (base_failed OR depleted) AS kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute vocabulary divergence between sources per language, and their distinctive terms."""
    return compute_source_divergence(read_table(spark, input_dir, "documents"))


def benchmark_neighbours(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` documents for each benchmark item, ranked by BM25."""
    index = build_index(read_table(spark, input_dir, "documents"))
    return search(index, read_table(spark, input_dir, "benchmark"), top)


def format_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation in ``conversations`` as a training text with a loss mask."""
    return format_chats(
        aggregate_turns(read_table(spark, input_dir, "conversations"))
    ).drop("turns")


def chat_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the record schemas and chat layouts of the ``.jsonl`` files under ``input_dir``."""
    return profile_schemas(read_json_lines(spark, input_dir))


def format_chat_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each ``.jsonl`` record under ``input_dir`` as a training text, whatever its layout."""
    return format_chats(read_turns(read_json_lines(spark, input_dir))).drop("turns")
