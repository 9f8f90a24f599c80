"""Per-document quality metrics and per-host boilerplate removal, using built-in Spark functions.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import (
    document_key,
    let,
    text_without_lines,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from shelfline.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and flagging documents left with too little text.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents, regardless
    of host size. Phrases of up to ``phrase_words`` words recur by chance on large hosts, so they
    may occur in up to ``max_share`` of the documents, capped at ``max_phrase_documents``.
    A document with a removed line is flagged as ``depleted`` if fewer than ``min_words`` words or
    less than ``min_kept_share`` of its words remain.
    """

    max_documents: int = 4
    max_share: float = 0.002
    min_words: int = 20
    min_kept_share: float = 0.25
    phrase_words: int = 3
    max_phrase_documents: int = 20


def add_quality_metrics(
    docs: DataFrame,
    min_words: int = 20,
    ngram_size: int = 8,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add per-document quality metrics to ``docs``, computed over the full text.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by repeated n-grams of ``ngram_size`` words.
    - ``base_failed``: true if there are fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them are repeated.

    All counts are 0 for null or empty text. IDs are ignored, so duplicate rows get the same result.
    """

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    metrics_df = with_struct_fields(docs, let(_words(text_or_empty()), compute_metrics))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: Column,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines from ``text`` that occur in many documents of the same ``host``.

    Lines are compared by a hash of their lowercased words, with every number normalized to 0. Adds
    ``n_removed_lines``, ``n_removed_words`` and ``depleted``; see ``BoilerplateThresholds``.

    Rows with the same host, ID and text count as one document and get the same result. Null hosts
    count as one host. Blank lines are kept. Null or empty text is unchanged and is not flagged as
    depleted. Texts are never truncated, and runtime is linear in the number of lines. Only hashes
    are shuffled before the final join, which also avoids shuffling ``text`` if the caller drops it.
    """
    join_key = F.struct(host.alias("host"), document_key().alias("document"))
    signatures = F.transform(F.split(text_or_empty(), "\n"), _line_signature)
    unique_docs = materialize(
        docs.select(join_key.alias("key"), signatures.alias("lines")).dropDuplicates(
            ["key"]
        )
    ).withColumn("site", F.struct("key.host"))

    host_sizes = materialize(
        unique_docs.groupBy("site").agg(F.count("*").alias("size"))
    )
    non_blank = F.filter("lines", lambda line: line["words"] > 0)
    line_hashes = unique_docs.select(
        "site", F.explode(F.array_distinct(non_blank["hash"])).alias("hash")
    )
    doc_freqs = line_hashes.groupBy("site", "hash").count()
    candidates = doc_freqs.filter(F.col("count") > thresholds.max_documents).join(
        host_sizes, "site"
    )
    max_phrase_freq = F.least(
        thresholds.max_share * F.col("size"), F.lit(thresholds.max_phrase_documents)
    )
    max_exempt_words = F.when(
        F.col("count") <= max_phrase_freq, thresholds.phrase_words
    ).otherwise(0)
    frequent_lines = materialize(
        candidates.select("site", "hash", max_exempt_words.alias("spared_words"))
    )

    total_words = F.aggregate(
        "lines.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    lines = unique_docs.withColumn("total", total_words).select(
        "key", "site", "total", F.inline("lines")
    )
    removals = (
        lines.join(frequent_lines, ["site", "hash"])
        .filter("words > spared_words")
        .groupBy("key", "total")
        .agg(F.collect_list("line_no").alias("line_nos"), F.sum("words").alias("words"))
    )
    return join_lookup(
        docs,
        join_key,
        materialize(removals),
        lambda removal: _line_removal_columns(removal, thresholds),
    )


def _line_removal_columns(
    removal: Column, thresholds: BoilerplateThresholds
) -> dict[str, Column]:
    remaining = removal["total"] - removal["words"]
    too_short = (remaining < thresholds.min_words) | (
        remaining < thresholds.min_kept_share * removal["total"]
    )
    return {
        "text": text_without_lines(removal["line_nos"]),
        "n_removed_lines": F.zeroifnull(F.array_size(removal["line_nos"])).cast("long"),
        "n_removed_words": F.zeroifnull(removal["words"]),
        "depleted": removal.isNotNull() & too_short,
    }


def _line_signature(line: Column, number: Column) -> Column:
    return let(
        _words(F.regexp_replace(F.lower(line), "[0-9]+", "0")),
        lambda words: F.struct(
            number.alias("line_no"),
            F.xxhash64(words).alias("hash"),
            F.size(words).alias("words"),
        ),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (F.get(sorted_ngrams, i + offset)["run"] for offset in (-1, 1))
            return entry["run"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed), find_duplicate_starts)
        return F.when(
            _count_duplicates(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    positions = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    ngrams = F.transform(
        positions, lambda pos: F.concat_ws(" ", F.slice(words, pos, ngram_size))
    )
    return F.when(F.size(words) > ngram_size, let(ngrams, count_from_ngrams)).otherwise(
        0
    )
