import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jobs
from shelfline.llm.batches import hash_values, unpack_rows
from shelfline.llm.search import (
    Bm25Params,
    TopKHits,
    ImpactSketches,
    build_index,
    search,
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
from tests.support.plans import assert_scalable, watching_writes
from tests.support.tables import collect_rows

COLUMNS = ("item_id", "rank", "doc_id", "score")
ITEM_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})
DOCS = [
    *(document(n, prose(n, 5 + 9 * (n % 11))) for n in range(60)),
    *(document(doc_id, "Same old COPY") for doc_id in (None, 105, 101, 103, -7, 101)),
    *edge_case_documents(),
]
QUERIES = [
    dict(zip(ITEM_SCHEMA.names, item))
    for item in [
        *((f"prose {n}", prose(n, 12)) for n in range(8)),
        *[("repeated row", "copy copy 34")] * 2,
        ("shared id", "same"),
        ("shared id", "Ünï, ünï"),
        (None, prose(9100, 30)),
        ("long", prose(9005, 20_000)),
        ("unknown", "zzz"),
        ("empty", ""),
        ("null", None),
    ]
]


def count_terms(text: str | None) -> Counter:
    lowercased = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def brute_force(docs: list[dict], queries: list[dict], top_k: int) -> Counter:
    term_freqs = [
        (doc["doc_id"], tf) for doc in docs if (tf := count_terms(doc["text"]))
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    length_norms = [
        25 + 75 * tf.total() * n_docs // total_length for _, tf in term_freqs
    ]
    expected = Counter()
    for item_id, text in count_rows_by(queries, "item_id", "text"):
        query_tf, hits = count_terms(text), []
        for (doc_id, tf), norm in zip(term_freqs, length_norms):
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + 8 * norm)
                for t in tf.keys() & query_tf
            }
            if score := sum(
                query_tf[t] * idf[t] * impact for t, impact in impacts.items()
            ):
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        expected.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)
        )
    return expected


@pytest.fixture(scope="module")
def index(spark):
    return build_index(
        with_conflicting_columns(
            frame(spark, DOCS), "score", "length", "terms", "documents"
        )
    )


@pytest.mark.parametrize(
    "top, options",
    [(3, {}), (6, {"slots": 1, "query_bytes": 100_000})],
    ids=["usual", "cramped"],
)
def test_ranking_matches_brute_force(spark, index, top, options):
    queries_df = with_conflicting_columns(
        frame(spark, QUERIES, ITEM_SCHEMA), "query", "rank", "score", "doc_id"
    )
    with watching_writes(assert_scalable):
        hits_df = search(index, queries_df, top, **options)
    assert_scalable(hits_df)
    assert count_rows_by(collect_rows(hits_df), *COLUMNS) == brute_force(
        DOCS, QUERIES, top
    )


def test_union_of_small_block_indexes_matches_brute_force(spark):
    shards = [
        build_index(frame(spark, DOCS[offset::2]), block_bytes=500) for offset in (0, 1)
    ]
    queries = [{"item_id": str(n), "text": prose(n, 3)} for n in range(300)]
    hits_df = search(shards[0].union(shards[1]), frame(spark, queries, ITEM_SCHEMA))
    assert count_rows_by(collect_rows(hits_df), *COLUMNS) == brute_force(
        DOCS, queries, 10
    )


def test_score_bounds_prune_most_documents_before_exact_scoring(spark, monkeypatch):
    docs_df = frame(spark, [document(n, prose(n, 100)) for n in range(1000)]).coalesce(
        1
    )
    block = build_index(docs_df).toArrow()
    vocabulary, documents = (
        unpack_rows(block[col][0]) for col in ("vocabulary", "documents")
    )
    term_slots = (hash_values(vocabulary["term"]) % 2048).astype(np.int64)
    sketches = ImpactSketches(
        documents, term_slots, 2048, (1000, 100_000), Bm25Params()
    )
    terms = np.arange(0, 600, 20)
    weights = np.full(30, 1000)
    top_scores = np.sort(sketches.scores(np.arange(1000), terms, weights))[:-11:-1]

    top_k = TopKHits(10)
    scored = []
    original_add = TopKHits.add
    monkeypatch.setattr(
        TopKHits, "add", lambda *args: (scored.extend(args[1]), original_add(*args))
    )
    sketches.offer([top_k], np.zeros(30, np.int64), terms, weights)
    assert [score for _, score in top_k.hits] == top_scores.tolist() and len(
        scored
    ) < 150


def test_empty_index_or_queries_return_no_rows(spark, index):
    assert not search(index, frame(spark, [], ITEM_SCHEMA)).count()
    assert not search(
        build_index(frame(spark, [])), frame(spark, QUERIES, ITEM_SCHEMA)
    ).count()


def test_job_matches_brute_force_on_sample(spark, sample):
    hits_df = jobs.benchmark_neighbours(spark, sample)
    assert hits_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    expected = brute_force(stored(sample, "documents"), stored(sample, "benchmark"), 10)
    assert count_rows_by(collect_rows(hits_df), *COLUMNS) == expected
