"""Detect each file's licence using only built-in Spark functions.

Licence files and the headers of other files are compared with templates by the cosine similarity
of their TF-IDF vectors over unigrams and bigrams. The similarity is bounded by the fraction of a
passage's norm that comes from template terms, so a row-level filter prunes nearly all prose. The
remaining vectors are exploded into rows and joined on term, so a passage is only compared with
templates that share a term with it. Passages are deduplicated, so a repeated header is scored once.
A file with no licence of its own inherits from the nearest ancestor folder with a licence file.
"""

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.columns import let, text_or_empty, join_lookup
from shelfline.llm.license_templates import NO_LICENSE_GRANTED, TEMPLATES
from shelfline.operators.joins import join_summary
from shelfline.session import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)?)?(\.(txt|md|rst|lesser))?$"
# Matches consecutive comment lines, falling back to a paragraph.
_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++|(?:^[ \t]*+\S.*+\R?)++"
_WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
# Copyright years and holders are stripped because they do not help identify the licence.
_COPYRIGHT_PATTERN = (
    r"Copyright(?:[ ,-]*+(?:\([cC]\)|©|[0-9]{4}))++(?:,? \p{Lu}[\p{L}&-]*+){0,4}"
)
_REQUIRED_PHRASE_PATTERN = r"\[\[(.*?)\]\]"

# Above this vocabulary size, the prefilter is left out of the plan and joins score every passage.
MAX_BOUND_TERMS = 200_000
# Upper bound on the squared sublinear term frequency per occurrence: (1 + ln 3) ** 2 / 3.
_MAX_SQUARED_TF_PER_OCCURRENCE = 1.47


class _TfIdfModel(NamedTuple):
    """Terms (term, idf, templates), phrases (license, template, required) and out-of-vocabulary IDF."""

    terms: DataFrame
    phrases: DataFrame
    rare_idf: float


def default_templates(spark: SparkSession) -> DataFrame:
    """Return (license, text) rows for the built-in templates and each licence's SPDX tag."""
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, texts in TEMPLATES.items()
        for text in (*texts, f"SPDX-License-Identifier: [[{name}]]")
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = 0.6
) -> DataFrame:
    """Add licence columns to ``files``, which must have ``doc_id``, ``repo``, ``path`` and ``text``.

    Every line, paragraph and comment block is treated as a header regardless of its position, and a
    licence file is also compared as a whole. ``templates`` has (license, text) rows. A passage
    matches a template if their cosine similarity is at least ``min_cosine`` and it contains every
    phrase the template marks with [[double brackets]]. Out-of-vocabulary terms get the highest IDF,
    so an unknown licence name lowers the score for every template. The match with the largest dot
    product is chosen, with ties broken by licence name. A bare "all rights reserved" is chosen only
    if nothing else matches, because it also precedes many licences.

    The added columns are ``license``, ``cosine``, ``license_path`` (the declaring file) and
    ``origin`` (``header``, ``license_file`` or ``inherited``). All are null if no licence applies.
    An unmatched licence file gets ``NOASSERTION`` and overrides licences in ancestor folders.

    Null or empty text has no header, and long text is never truncated. A file with a null repo or
    path is excluded from inheritance in both directions. Rows with the same id, repo and path are
    treated as one file and get the same result.
    """
    key = F.struct("doc_id", "repo", "path")
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    model = _fit_tfidf(templates.select("license", "text").dropna())
    candidates = files.select(
        key.alias("key"), F.explode(_passages(is_license_file)).alias("text")
    )
    passages = materialize(_filter_candidate_passages(candidates, model, min_cosine))
    passages = passages.withColumn("passage", F.xxhash64("text"))
    distinct_passages = materialize(passages.select("passage", "text").distinct())
    matches = _match_templates(distinct_passages, model, min_cosine)
    fallback_match = F.struct(F.lit(2), F.lit(0.0), F.lit(UNRECOGNISED), F.lit(None))
    fallback_match = fallback_match.cast(matches.schema["match"].dataType)
    file_keys = materialize(files.select(key.alias("key"))).select("key", "key.*")
    declared = materialize(
        join_summary(passages, matches, ["passage"])
        .select("key", "match")
        .union(file_keys.filter(is_license_file).select("key", fallback_match))
        .groupBy("key")
        .agg(F.min("match").alias("match"))
        .select("key", "key.*", "match")
        .withColumn("match", F.col("match").withField("path", F.col("path")))
    )
    file_keys = file_keys.select("key", "repo", _folder_segments().alias("folder"))
    inherited = file_keys.join(
        _find_inherited_licenses(file_keys, declared.filter(is_license_file)),
        ["repo", "folder"],
    )
    best_matches = materialize(
        declared.select(
            "key", F.struct(F.lit(False).alias("inherited"), "match").alias("best")
        )
        .union(
            inherited.select("key", F.struct(F.lit(True).alias("inherited"), "match"))
        )
        .groupBy("key")
        .agg(F.min("best").alias("best"))
        .select("key", "best.inherited", "best.match.*")
    )

    def build_license_columns(match: Column) -> dict[str, Column]:
        declared_origin = F.when(is_license_file, "license_file").otherwise("header")
        return {
            "license": match["license"],
            "cosine": match["cosine"],
            "license_path": match["path"],
            "origin": F.when(match["inherited"], "inherited").when(
                ~match["inherited"], declared_origin
            ),
        }

    return join_lookup(files, key, best_matches, build_license_columns)


def _filter_candidate_passages(
    passages: DataFrame, model: _TfIdfModel, min_cosine: float
) -> DataFrame:
    """Drop passages that cannot reach ``min_cosine`` with any template.

    A cheap check runs first. It bounds the squared norm of in-vocabulary terms by their occurrence
    counts, and the remainder by the number of distinct out-of-vocabulary words, all but one of which
    also start an unknown bigram. Terms are sorted and counted only for passages that pass it.
    """
    if not 0 < model.terms.count() <= MAX_BOUND_TERMS:
        return passages
    # Spark hashes literal IN lists but scans maps linearly, so round weights up into a few buckets.
    terms_by_weight = defaultdict(list)
    for term, idf in model.terms.select("term", "idf").collect():
        terms_by_weight[1.5 ** math.ceil(math.log(idf**2, 1.5))].append(f"'{term}'")
    in_lists = {
        weight: ", ".join(terms) for weight, terms in sorted(terms_by_weight.items())
    }
    vocab = f"({', '.join(in_lists.values())})"

    def squared_idf_sql(term: str) -> str:
        cases = " ".join(
            f"WHEN {term} IN ({terms}) THEN {weight}D"
            for weight, terms in in_lists.items()
        )
        return f"CASE WHEN {term} IN {vocab} THEN CASE {cases} END ELSE 0D END"

    # The tolerance accounts for rounding of the cosine similarity.
    min_cosine_sq = max(min_cosine - 1e-6, 0) ** 2
    vocab_factor = f"{1 - min_cosine_sq}D"
    oov_penalty = f"{min_cosine_sq * model.rare_idf**2}D"
    bigram = "concat(word, ' ', get(words, n + 1))"
    weight_fn = f"(word, n) -> if(word IN {vocab}, {squared_idf_sql('word')} + {squared_idf_sql(bigram)}, 0D)"
    vocab_weight = (
        f"aggregate(transform(words, {weight_fn}), 0D, (total, more) -> total + more)"
    )
    oov_count = f"size(array_distinct(filter(words, word -> word NOT IN {vocab})))"
    coarse_filter = f"{vocab_factor} * {_MAX_SQUARED_TF_PER_OCCURRENCE}D * {vocab_weight} > {oov_penalty} * greatest(2 * {oov_count} - 1, 0)"
    fine_filter = f"""aggregate(
        sort_array(concat(words, array_compact(transform(words, (word, n) -> {bigram})))),
        struct('' AS last, 0 AS uses, 0D AS balance),
        (seen, term) -> struct(
            term AS last,
            if(term = seen.last, seen.uses + 1, 1) AS uses,
            seen.balance + if(term IN {vocab}, {vocab_factor} * {squared_idf_sql("term")}, -{oov_penalty}) * if(
                term = seen.last, pow(1 + ln(seen.uses + 1), 2) - pow(1 + ln(seen.uses), 2), 1
            ) AS balance
        )
    ).balance > 0"""
    tokenized = passages.withColumn("worded", _words(F.col("text")))
    return tokenized.filter(
        f"exists(array(worded), words -> {coarse_filter} AND {fine_filter})"
    ).drop("worded")


def _passages(is_license_file: Column) -> Column:
    def split_passages(text: Column) -> Column:
        headers = F.concat(
            F.split(text, "\n"), F.regexp_extract_all(text, F.lit(_BLOCK_PATTERN), 0)
        )
        passages = F.when(is_license_file, F.array_append(headers, text)).otherwise(
            headers
        )
        return F.array_distinct(
            F.transform(passages, lambda passage: F.btrim(passage, F.lit(" \t\r\n")))
        )

    return let(
        F.regexp_replace(text_or_empty(), _COPYRIGHT_PATTERN, ""), split_passages
    )


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0)


def _normalize_text(text: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), _words(text), F.lit(""))


def _compute_term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the sublinear term frequency ``tf`` for each combination of ``keys`` and ``term``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = let(_words(F.col("text")), append_bigrams)
    occurrences = texts.select(*keys, F.explode(terms).alias("term"))
    return occurrences.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _match_templates(
    passages: DataFrame, model: _TfIdfModel, min_cosine: float
) -> DataFrame:
    """Return (passage, match) for passages that match a template. Better matches sort first."""
    weight = F.col("tf") * F.coalesce("idf", F.lit(model.rare_idf))
    # Append a null template so the same aggregation also computes the passage's squared norm.
    templates_with_self = F.array_append(
        F.coalesce("templates", F.array()), F.lit(None)
    )
    dot_products = (
        _compute_term_frequencies(passages, ["passage"])
        .join(model.terms, "term", "left")
        .withColumn("partner", F.explode(templates_with_self))
        .groupBy("passage", "partner.license", "partner.template")
        .agg(F.sum(weight * F.coalesce("partner.unit", weight)).alias("shared"))
    )
    squared_norm = F.max(F.when(F.col("license").isNull(), F.col("shared")))
    scored = dot_products.withColumn(
        "length", F.sqrt(squared_norm.over(Window.partitionBy("passage")))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(F.col("shared") / F.col("length"), 9)
    match = F.struct(
        (F.col("license") == NO_LICENSE_GRANTED).cast("int").alias("rank"),
        F.round(-F.col("shared"), 9).alias("unshared"),
        "license",
        cosine.alias("cosine"),
    )
    candidates = scored.filter(F.col("license").isNotNull() & (cosine >= min_cosine))
    return (
        candidates.join(
            passages.select("passage", _normalize_text(F.col("text")).alias("spelled")),
            "passage",
        )
        .join(model.phrases, ["license", "template"])
        .filter(F.forall("required", lambda phrase: F.col("spelled").contains(phrase)))
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _fit_tfidf(templates: DataFrame) -> _TfIdfModel:
    """Compute each term's IDF across licences and its L2-normalised weight in each template."""
    num_licenses = templates.select("license").distinct().count()
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("license", "template"))
    )
    keyed_templates = templates.distinct().withColumn("template", F.xxhash64("text"))
    terms = materialize(
        _compute_term_frequencies(keyed_templates, ["license", "template"])
        .withColumn("idf", 1 + F.log((1 + num_licenses) / (1 + doc_freq)))
        .withColumn("unit", weight / norm)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("license", "template", "unit")).alias("templates"))
    )
    required = F.transform(
        F.regexp_extract_all("text", F.lit(_REQUIRED_PHRASE_PATTERN), 1),
        _normalize_text,
    )
    phrases = keyed_templates.select("license", "template", required.alias("required"))
    return _TfIdfModel(terms, phrases, 1 + math.log(1 + num_licenses))


def _folder_segments() -> Column:
    """Return the folder components of ``path`` as an array."""
    return F.array_remove(F.regexp_extract_all("path", F.lit("([^/]+)/"), 1), ".")


def _find_inherited_licenses(folders: DataFrame, license_files: DataFrame) -> DataFrame:
    """Return (repo, folder, match) with the best match among the nearest licence files at or above it."""
    folder_licenses = license_files.groupBy(
        "repo", _folder_segments().alias("ancestor")
    ).agg(F.min("match").alias("match"))
    depths = F.explode(F.sequence(F.lit(0), F.array_size("folder")))
    ancestors = folders.select("repo", "folder").distinct().withColumn("depth", depths)
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    ancestor_licenses = ancestors.join(
        materialize(folder_licenses), ["repo", "ancestor"]
    )
    nearest_match = F.max_by("match", "depth").alias("match")
    return materialize(ancestor_licenses.groupBy("repo", "folder").agg(nearest_match))
