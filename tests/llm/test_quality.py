import re
import time
from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm import jobs
from shelfline.llm.quality import (
    BoilerplateThresholds,
    add_quality_metrics,
    remove_frequent_lines,
)
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.plans import find_shuffles, without_broadcasts
from tests.support.tables import collect_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measured(doc: dict) -> tuple:
    text = doc["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        doc["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def expected_quality_results(docs: list[dict]) -> Counter:
    """Count the expected (doc_id, kept, n_removed_lines, n_removed_words) tuples.

    Uses the default thresholds and assumes the input rows are distinct.
    """

    def get_line_keys(doc: dict) -> list[tuple]:
        lines = re.sub("[0-9]+", "0", (doc["text"] or "").lower()).split("\n")
        return [
            (doc["source"], *WORD_PATTERN.findall(line))
            for line in lines
            if WORD_PATTERN.search(line)
        ]

    doc_freqs = Counter(key for doc in docs for key in set(get_line_keys(doc)))
    docs_per_source = Counter(doc["source"] for doc in docs)
    expected = Counter()
    for doc in docs:
        short_line_limit = min(0.002 * docs_per_source[doc["source"]], 20)
        limits = {
            key: max(4, short_line_limit * (len(key) <= 4))
            for key in get_line_keys(doc)
        }
        removed_counts = [
            len(key) - 1 for key in get_line_keys(doc) if doc_freqs[key] > limits[key]
        ]
        _, n_words, *_, base_failed = measured(doc)
        depleted = removed_counts and n_words - sum(removed_counts) < max(
            20, n_words / 4
        )
        expected[
            doc["doc_id"],
            not (base_failed or depleted),
            len(removed_counts),
            sum(removed_counts),
        ] += 1
    return expected


def test_quality_metrics_match_python_reference(spark):
    repeated_phrase = prose(1, 9)
    texts = [
        *("a " * count for count in (7, 8, 9, 19, 20, 5000)),
        *(
            f"{repeated_phrase} {prose(2, n_filler)}\n{repeated_phrase}"
            for n_filler in (41, 42)
        ),
        "x <b>#1</b> | 😀\n\n \n \nx\nx\r\nx\nX",
    ]
    docs = [
        *(document(n, text) for n, text in enumerate(texts)),
        *edge_case_documents(),
    ]
    result_df = add_quality_metrics(
        with_conflicting_columns(frame(spark, docs), "n_words", "base_failed", "run")
    )
    assert count_rows_by(collect_rows(result_df), "doc_id", *METRIC_COLUMNS) == Counter(
        map(measured, docs)
    )


def test_removes_lines_above_per_host_document_frequency_threshold(spark):
    def make_page(doc_id, n_words: int, source, boilerplate="Visited 7 times"):
        return document(
            doc_id, f"{boilerplate}\n\n{prose(doc_id or 0, n_words)}", source=source
        )

    flagged_docs = [
        make_page(1, 30, "x"),
        make_page(2, 4, "x", "VISITED  1234 times\r"),
        make_page(None, 5, "x", "\n".join(["visited 0 times"] * 6)),
        *(make_page(n, 30, None) for n in (4, 5, 6, 6)),
    ]
    unchanged_docs = [
        *(make_page(n, 30, "copies") for n in (7, 7, 7, 8)),
        *(
            make_page(n, 30, "large", "visited 7 times" * (n < 13))
            for n in range(10, 40)
        ),
        *(doc | {"source": "odd"} for doc in edge_case_documents()),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, flagged_docs + unchanged_docs), "site", "hash", "words", "depleted"
    )
    thresholds = BoilerplateThresholds(
        max_documents=2, max_share=0.1, min_words=5, min_kept_share=0.25
    )
    result = collect_rows(remove_frequent_lines(docs_df, F.col("source"), thresholds))
    cleaned_docs = [
        doc | {"text": "\n" + doc["text"].rpartition("\n")[2]} for doc in flagged_docs
    ]
    assert count_rows_by(result, "doc_id", "text") == count_rows_by(
        cleaned_docs + unchanged_docs, "doc_id", "text"
    )
    depleted_rows = [row for row in result if row["depleted"]]
    removal_counts = count_rows_by(
        depleted_rows, "doc_id", "n_removed_lines", "n_removed_words"
    )
    assert removal_counts == {(2, 1, 3): 1, (None, 6, 18): 1}


def test_removes_repeated_passages_and_common_footers_from_large_hosts(spark):
    passage = prose(0, 60)
    texts = (
        [passage] * 5
        + ["All rights reserved."] * 21
        + ["Thank you."] * 5
        + [prose(1, 60)] * 4
    )
    docs = [
        *(document(n, passage, source="small") for n in range(5)),
        *(
            document(n, text, source="hot")
            for n, text in enumerate(texts + [""] * 12_000)
        ),
    ]
    result_df = remove_frequent_lines(frame(spark, docs), F.col("source")).filter(
        "n_removed_lines > 0"
    )
    removal_counts = count_rows_by(
        collect_rows(result_df), "source", "n_removed_words", "depleted"
    )
    assert removal_counts == {
        ("small", 60, True): 5,
        ("hot", 60, True): 5,
        ("hot", 3, True): 21,
    }


def test_runtime_is_subquadratic_in_line_count(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    text = "".join(f"{n}\n".translate(digits_to_letters) for n in range(200_000))
    docs = [document(n, text * (n == 0) + "the very same end") for n in range(5)]
    start_time = time.monotonic()
    result = collect_rows(
        remove_frequent_lines(add_quality_metrics(frame(spark, docs)), F.col("source"))
    )
    # A pairwise comparison of all lines would take half an hour.
    assert time.monotonic() - start_time < 120
    assert (
        count_rows_by(result, "n_words", "n_removed_lines", "depleted")[
            200_004, 1, False
        ]
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert not remove_frequent_lines(
        add_quality_metrics(frame(spark, [])), F.col("source")
    ).count()


def test_job_matches_reference_and_keeps_most_sample_documents(spark, sample):
    verdicts = jobs.quality_verdicts(without_broadcasts(spark), sample)
    assert not any("text:" in schema for schema, _ in find_shuffles(verdicts))
    result = collect_rows(verdicts)
    assert count_rows_by(result, "doc_id", *METRIC_COLUMNS) == Counter(
        map(measured, stored(sample, "documents"))
    )
    verdicts = count_rows_by(result, "base_failed", "kept")
    assert (
        not verdicts[True, True] and verdicts[False, True] > 50 * verdicts[False, False]
    )
    assert any(row["n_removed_lines"] for row in result)
    actual = count_rows_by(
        result, "doc_id", "kept", "n_removed_lines", "n_removed_words"
    )
    assert actual == expected_quality_results(stored(sample, "documents"))
