import hashlib
import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import jobs
from shelfline.llm.automaton import UNKNOWN, WindowAutomaton
from shelfline.llm.decontamination import find_contamination
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.plans import get_executed_plan, watching_writes
from tests.support.tables import collect_rows

ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "question": pa.string(), "answer": pa.string()}
)
FIELDS = ("question", "answer")
QUESTION = prose(1, 30).split()
BENCHMARK = [
    {"item_id": 10, "question": " ".join(QUESTION), "answer": "Forty-two Élan"},
    {"item_id": 9, "question": " ".join(QUESTION[:13]), "answer": None},
    {"item_id": 9, "question": " ".join(QUESTION[:13]), "answer": "?!"},
    {"item_id": None, "question": "nameless item", "answer": ""},
]
DOCS = [
    document(1, f"😀 é {' -- '.join(QUESTION[:20]).upper()}!\n{prose(2, 10)}"),
    document(2, " ".join(QUESTION[1:13])),
    document(3, "forty two Élan, forty two Élans, forty two élan; nameless item"),
    document(4, f"nameless item {prose(3, 38)}"),
    document(5, f"nameless item {prose(3, 39)}"),
    document(6, f"{prose(4, 30_000)} {' '.join(QUESTION[-13:])}"),
    *edge_case_documents(),
]


def tokenize(text) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(docs: list[dict], benchmark: list[dict], fields) -> list[dict]:
    item_ids_by_ngram = {}
    for item in benchmark:
        for words in filter(None, (tokenize(item[field]) for field in fields)):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(
                    item["item_id"]
                )
    results = []
    for doc in docs:
        words = tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        joined_ids = ",".join(sorted(map(str, item_ids)))
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "n_items": len(item_ids),
                "items": joined_ids,
                "items_sha256": hashlib.sha256(joined_ids.encode()).hexdigest(),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
            }
        )
    return results


@pytest.fixture(scope="module", params=[1 << 20, 100], ids=["one automaton", "several"])
def found(spark, request):
    docs_df = with_conflicting_columns(
        frame(spark, DOCS), "n_hit", "spans", "contaminated", "window"
    )
    benchmark_df = with_conflicting_columns(
        frame(spark, BENCHMARK, ITEM_SCHEMA), "words", "window", "text"
    )
    return collect_rows(
        find_contamination(docs_df, benchmark_df, FIELDS, automaton_bytes=request.param)
    )


def test_contamination_matches_brute_force(found):
    columns = ("doc_id", "n_words", "n_hit", "items", "contaminated")
    actual = [row | {"items": ",".join(row["item_ids"])} for row in found]
    assert count_rows_by(actual, *columns) == count_rows_by(
        brute_force(DOCS, BENCHMARK, FIELDS), *columns
    )
    assert {row["doc_id"] for row in found if row["contaminated"]} == {1, 3, 4}
    assert {row["window"] for row in found} == {"extra"}


def test_span_offsets_index_original_text(found):
    span_texts = {
        row["doc_id"]: [
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        ]
        for row in found
    }
    assert span_texts[1] == [" -- ".join(QUESTION[:20]).upper().rstrip(".")]
    assert span_texts[3] == ["forty two Élan", "nameless item"]
    assert span_texts[6] == [" ".join(QUESTION[-13:]).rstrip(".")]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.lists(st.integers(0, 2) | st.integers(0, 3), max_size=50),
    st.integers(1, 6),
)
def test_automaton_finds_all_ngram_occurrences(passages, text, window):
    words = [word for passage in passages for word in passage]
    text = [word if word in words else UNKNOWN for word in text * 4]
    lengths = np.array(list(map(len, passages)), np.int64)
    automaton = WindowAutomaton(np.array(words, np.int64), lengths, window)
    assert {
        (start, stop, passage_id)
        for start, stop, pattern in automaton.matches(np.array(text, np.int32)).tolist()
        for passage_id in automaton.passages_with([pattern]).tolist()
    } == {
        (start, start + size, passage_id)
        for passage_id, passage in enumerate(passages)
        if (size := min(len(passage), window))
        for offset in range(len(passage) - size + 1)
        for start in range(len(text))
        if text[start : start + size] == passage[offset : offset + size]
    }


def test_large_benchmark_uses_single_scan_and_bounded_memory(spark):
    words = np.random.default_rng(0).zipf(1.3, 400_000) % 50_000
    assert len(pickle.dumps(WindowAutomaton(words, np.full(4000, 100), 13))) < 35 * len(
        words
    )

    benchmark_df = spark.range(20_000).selectExpr(
        "id AS item_id",
        "concat_ws(' ', transform(sequence(1, 40), n -> hex(hash(id, n) & 65535))) AS text",
    )
    docs_df = benchmark_df.filter("item_id % 1000 = 0").selectExpr(
        "item_id AS doc_id", "text"
    )
    written_columns = []
    with watching_writes(lambda df: written_columns.extend(df.columns)):
        result_df = find_contamination(docs_df, benchmark_df)
    assert (
        "doc_id" not in written_columns
        and get_executed_plan(result_df).toString().count("EvalPython") == 1
    )
    assert all(
        row["item_ids"] == [str(row["doc_id"])] for row in collect_rows(result_df)
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert not find_contamination(
        frame(spark, []), frame(spark, BENCHMARK, ITEM_SCHEMA), FIELDS
    ).count()
    result = collect_rows(
        find_contamination(frame(spark, DOCS), frame(spark, [], ITEM_SCHEMA), FIELDS)
    )
    assert count_rows_by(result, "n_hit", "contaminated") == {(0, False): len(DOCS)}


def test_job_matches_brute_force_on_sample(spark, sample):
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    expected = brute_force(
        stored(sample, "documents"), stored(sample, "benchmark"), ["text"]
    )
    assert any(row["contaminated"] for row in expected)
    result = collect_rows(jobs.benchmark_contamination(spark, sample))
    assert count_rows_by(result, *columns) == count_rows_by(expected, *columns)
