import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfline.llm import jobs
from shelfline.llm.batches import mix64
from shelfline.llm.divergence import TaskLimits, compute_source_divergence
from shelfline.llm.routing import Routes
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

COLUMNS = ("lang", "source", "part", "item", "value", "rank")
DOCS = [
    *(document(n, prose(n, 20 * (n % 7), "en"), "en", f"s{n % 5}") for n in range(40)),
    *(document(n, prose(n, 60, "ru").upper(), "r u", "яZé"[n % 3]) for n in range(12)),
    document(50, "123", "en", "silent"),
    document(51, "Tie é z TIE", "ties", "a"),
    document(52, "tie é z é z", "ties", "b"),
    document(52, "tie é z é z", "ties", "c"),
    document(53, "alone", "no terms", "a"),
    document(54, None, "no terms", "b"),
    document(55, "one one", "", ""),
    document(56, "one", None, "b"),
    *edge_case_documents(),
]


def brute_force(docs: list[dict], min_documents: int, top_terms: int) -> Counter:
    doc_freqs = defaultdict(Counter)
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    for doc in docs:
        text = (doc["text"] or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        doc_freqs[doc["lang"] or ""].update(set(terms))
        term_freqs[doc["lang"] or ""][doc["source"] or ""].update(terms)

    def compute_distribution(counts: Counter, vocab: list[str]) -> dict:
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    expected = Counter()
    for lang, sources in term_freqs.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocab)
        source_dists = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in source_dists.items():
            others = (other for other in source_dists if other != source)
            distances = {
                other: sum(abs(p[t] - source_dists[other][t]) for t in vocab)
                for other in others
            }
            terms = {
                t: p[t] - lang_dist[t]
                for t in vocab
                if sources[source][t] and p[t] > lang_dist[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                expected.update(
                    (lang, source, part, *x, n) for n, x in enumerate(ranked[:limit], 1)
                )
    return expected


@pytest.mark.parametrize(
    "workload",
    [
        TaskLimits(),
        TaskLimits(block_bytes=3000, max_fan_out=3, lane_terms=400, band_sources=2),
    ],
    ids=["in one piece", "many runs, levels and tiles"],
)
def test_divergence_matches_brute_force(spark, workload):
    docs_df = with_conflicting_columns(
        frame(spark, DOCS), "term", "value", "rank", "share", "item", "block"
    )
    with watching_writes(assert_scalable):
        divergence_df = compute_source_divergence(
            docs_df, min_documents=2, top_terms=3, workload=workload
        )
    assert_scalable(divergence_df)
    expected = brute_force(DOCS, 2, 3)
    assert count_rows_by(collect_rows(divergence_df), *COLUMNS) == expected
    assert expected["no terms", "a", "pair", "b", 0, 1] == 1


def test_job_matches_brute_force_on_sample(spark, sample):
    divergence_df = jobs.source_divergence(spark, sample)
    assert divergence_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert count_rows_by(collect_rows(divergence_df), *COLUMNS) == brute_force(
        stored(sample, "documents"), 30, 50
    )


def test_handles_empty_input(spark):
    assert not compute_source_divergence(frame(spark, [])).count()


@pytest.mark.parametrize("shards", [1, 200, 300, 100_000])
def test_routes_keys_to_consistent_shards_with_bounded_fan_out(shards):
    routes = Routes.to(shards)
    hashes = mix64(np.arange(3000, dtype=np.uint64))
    assert shards <= routes.shards < 1.2 * shards and routes.fan_out <= 256
    final_shards = []
    for start_shard in (0, routes.shards // 3, routes.shards - 1):
        current_shards = np.full(len(hashes), start_shard)
        for level in range(routes.levels):
            next_shards = routes.next_stops(current_shards, level, hashes)
            fan_outs = Counter(
                shard for shard, _ in set(zip(current_shards, next_shards))
            )
            assert max(fan_outs.values()) <= routes.fan_out
            current_shards = next_shards
        final_shards.append(current_shards.tolist())
    assert final_shards[0] == final_shards[1] == final_shards[2] and len(
        set(final_shards[0])
    ) > 0.9 * min(shards, 3000)
