import os
import zlib
from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import jobs, tokens
from shelfline.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    pack_documents,
    find_candidate_splits,
)
from shelfline.llm.tokens import WordTokenizer
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

SORT_KEY = itemgetter("sequence_id", "offset")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2028\u0301\x00'.,!sStΣİé1😀",
    "'ll",
    "<|endoftext|>",
    "Word",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def by_word():
    return WordTokenizer()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoding_matches_full_text_encoding(by_word, ids_of, texts):
    ids, offsets, _ = by_word.encode(pa.array(texts), 1)
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == list(map(ids_of, texts))


def test_word_encoding_matches_reference_for_low_code_points(by_word, ids_of):
    text = " ".join(
        f"{char} A{char}{char}b, x{char}?!" for char in map(chr, range(0x600))
    )
    assert by_word.encode(pa.array([text]), 1)[0].tolist() == ids_of(text)


def test_cache_eviction_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    tokenizer = WordTokenizer()
    for text in (prose(seed, 100) for seed in (1, 2, 1)):
        assert tokenizer.encode(pa.array([text]), 1)[0].tolist() == ids_of(text)


def test_sentences_end_at_terminal_punctuation_and_newlines(by_word):
    _, offsets, sentence_ends = by_word.encode(
        pa.array(["one two. three\nfour.", "", "five! six, ten"]), 1
    )
    assert (offsets.tolist(), sentence_ends.tolist()) == ([0, 7, 8, 14], [3, 4, 10])


def test_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from([0, 3, 20])), min_size=1))
def test_optimal_split_cost_matches_brute_force(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(zip(positions.tolist(), [0, *(cost for _, cost in steps)]))

    def compute_cost(start: int, stop: int) -> float:
        return 12 - (stop - start) + penalties[stop] if stop - start <= 12 else np.inf

    min_costs = {0: 0}
    for stop in positions[1:]:
        min_costs[stop] = min(
            prefix_cost + compute_cost(start, stop)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, np.array(list(penalties.values())), 12)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(compute_cost(*window) for window in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_uses_spare_capacity_to_avoid_splitting_documents():
    candidates = find_candidate_splits(
        np.array([0, 60, 150]), np.array([30, 95]), 100, SplitPenalties()
    )
    assert find_optimal_splits(*candidates, 100).tolist() == [0, 60, 150]


@pytest.mark.parametrize("window, run_bytes", [(2048, 1 << 20), (16, 2000)])
def test_packed_chunks_reconstruct_documents_in_order(spark, ids_of, window, run_bytes):
    docs = [
        *(document(n * 7 % 30, prose(n, 20 * n)) for n in range(30)),
        *edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, docs), "digest", "start", "length", "ids"
    )
    chunks = sorted(
        collect_rows(pack_documents(docs_df, window=window, run_bytes=run_bytes)),
        key=SORT_KEY,
    )
    for _, sequence in groupby(chunks, itemgetter("sequence_id")):
        offset = 0
        for chunk in sequence:
            assert (
                chunk["offset"] == offset
                and len(chunk["ids"]) == 4 * chunk["length"] > 0
            )
            offset += chunk["length"]
        assert offset <= window
    reconstructed, ids = [], []
    for chunk in chunks:
        assert chunk["start"] == len(ids)
        ids += np.frombuffer(chunk["ids"], "<u4").tolist()
        if len(ids) == chunk["doc_tokens"]:
            reconstructed.append((chunk["doc_id"], tuple(ids)))
            ids = []
    assert Counter(reconstructed) == Counter(
        (doc["doc_id"], tuple(ids_of(doc["text"]))) for doc in docs
    )
    sort_keys = [(doc_id is None, doc_id) for doc_id, _ in reconstructed]
    assert sort_keys == sorted(sort_keys)


def test_handles_empty_input(spark):
    assert not pack_documents(frame(spark, [])).count()


def test_packing_efficiency_and_checksums_on_sample(spark, sample, ids_of):
    docs = stored(sample, "documents")
    ids_by_doc = {doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in docs}
    chunks = collect_rows(jobs.pack_sequences(spark, sample))
    for chunk in chunks:
        expected_ids = ids_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(expected_ids)
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({chunk["sequence_id"] for chunk in chunks})
