import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelfline.llm import jobs
from shelfline.llm.hamming import block_masks, majority_bits
from shelfline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    connected_components,
    document,
    frame,
    majority,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.plans import find_shuffles, without_broadcasts
from tests.support.tables import collect_rows

BASE_TEXT = prose(1, 3000)
DOCS = [
    document(5, BASE_TEXT),
    document(3, BASE_TEXT.upper().replace(" ", " \n")),
    document(4, f"{BASE_TEXT} more"),
    document(None, f"a {BASE_TEXT}"),
    document(6, "two words"),
    document(6, "Two\twords", source="b"),
    document(7, "one two three four"),
    *edge_case_documents(),
]


def brute_force(docs: list[dict]) -> Counter:
    docs = sorted(docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"]))
    fingerprints = []
    for doc in docs:
        words = (doc["text"] or "").encode().lower().split()
        offsets = range(max(len(words) - 3, 1) if words else 0)
        fingerprints.append(
            majority(
                [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in offsets]
            )
        )
    roots = connected_components(
        len(docs), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return Counter(
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    )


def test_bit_counts_do_not_overflow_their_lanes():
    rng = random.Random(0)
    counts = [0, 1, 2, 15, 16, 0, 254, 255, 256, 511, 70_000, 0]
    hash_groups = [
        [rng.getrandbits(64) | 0xFF00 for _ in range(count)] for count in counts
    ]
    actual = majority_bits(np.array(sum(hash_groups, []), np.uint64), np.array(counts))
    assert actual.view(np.uint64).tolist() == list(map(majority, hash_groups))


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**7, 10**10, 10**12])
)
def test_fingerprints_within_max_distance_share_a_blocking_key(flipped_bits, n_rows):
    xor_diff = sum(1 << bit for bit in flipped_bits)
    assert any(not xor_diff & mask for mask in block_masks(4, n_rows))


@pytest.mark.parametrize(
    "budget, tile_rows", [(4, 2048), (4, 40), (1, 2048), (7, 2048)]
)
def test_edges_yield_same_components_as_pairwise_comparison(spark, budget, tile_rows):
    rng, fingerprints = random.Random(budget), {0, 1 << 63}
    for bit_width in [12, 64, 64, 64]:
        centre = rng.getrandbits(64)
        for _ in range(250):
            flipped_bits = rng.sample(range(bit_width), rng.randint(0, 7))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(zip(signed), "fingerprint bigint")
    edges = set(
        map(frozenset, build_fingerprint_edges(df, budget, tile_rows).collect())
    )
    expected = connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= budget,
    )
    assert (
        connected_components(
            len(fingerprints), lambda a, b: {signed[a], signed[b]} in edges
        )
        == expected
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    docs_df = with_conflicting_columns(
        frame(spark, DOCS), "fingerprint", "first", "component_id"
    )
    rows = find_near_duplicate_groups(docs_df).collect()
    actual = Counter(
        (doc_id, f"{value % 2**64:016x}", root_id) for doc_id, value, root_id in rows
    )
    assert actual == brute_force(DOCS)
    assert Counter(row.component_id for row in rows)[3] == 4


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        frame(without_broadcasts(spark), DOCS), "fingerprint", "first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sum("text:" in schema for schema, _ in find_shuffles(deduplicated_df)) == 1
    expected_ids = [3, 6, 7, 9001, 9004, 9005, None, -9006, 9007, 9007, 9008]
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicate_groups(frame(spark, [])).count()


def test_job_matches_brute_force_on_sample(spark, sample):
    result = collect_rows(jobs.near_duplicates(spark, sample))
    actual = count_rows_by(result, "doc_id", "fingerprint", "component_id")
    assert actual == brute_force(stored(sample, "documents"))
