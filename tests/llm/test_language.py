import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import jobs, language
from shelfline.llm.language import fit_languages, identify_language
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

TRAINING_DOCS = [
    document(n, prose(n, 150, lang), lang)
    for n, lang in enumerate(["de", "en", "ru"] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        document(20, None),
        document(21, ""),
        document(22, "unlabelled", lang=None),
    ]
    training_df = frame(spark, [*TRAINING_DOCS, *TRAINING_DOCS[:2], *invalid_docs])
    return fit_languages(
        with_conflicting_columns(training_df, "gram", "size", "lowest")
    )


def training_texts(lang: str) -> list[bytes]:
    return [doc["text"].encode() for doc in TRAINING_DOCS if doc["lang"] == lang]


def reference_ngram_bits(text: bytes, training: list[bytes], order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for training_text in training:
        for pos, byte in enumerate(training_text):
            for length in range(min(order, pos) + 1):
                next_byte_counts[training_text[pos - length : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := next_byte_counts[text[pos - length : pos]]:
                total = len(counts) + sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= counts.keys()
                if byte in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch", [5, 1 << 20])
def test_code_lengths_match_bytewise_reference(model, monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_BYTES", stretch)
    texts = [
        "",
        "t",
        "th",
        prose(50, 40),
        "",
        prose(51, 40, "ru"),
        "\x00日本語 erth",
        "",
    ]
    expected = [
        [
            reference_ngram_bits(text.encode(), training_texts(lang), 3)
            for lang in ("de", "en", "ru")
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(["cut", *texts])[1:]) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"", b"t", b"the", b"zze", b"\xd1\x81\xd1"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
    for tree in model.trees.values():
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_expected_languages_for_edge_cases(spark, model):
    mostly_german = f"{prose(60, 2000)} {prose(61, 8000, 'de')}"
    docs = [
        document(1, mostly_german),
        document(2, "日本語の文章です"),
        *edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(frame(spark, docs), "score", "accepted")
    result = collect_rows(identify_language(docs_df, model))
    counts = count_rows_by(result, "doc_id", "lang_pred", "accepted")
    assert (
        counts[1, "de", True]
        == counts[9005, "en", True]
        == counts[None, "en", True]
        == 1
    )
    assert counts[9007, "en", True] == counts[9008, "en", True] == 2
    assert all(
        counts[doc_id, "und", False] for doc_id in (9001, 9002, 9003, 9004, None)
    )
    assert count_rows_by(result, "doc_id", "accepted")[2, False] == 1
    assert len(result) == len(docs) and all(0 <= row["score"] <= 1 for row in result)


def test_ties_break_alphabetically_and_sampling_keeps_all_languages(spark):
    docs_df = frame(
        spark, [document(n, prose(n // 2, 50), "ba"[n % 2]) for n in range(40)]
    )
    tied_model = fit_languages(docs_df, sample_bytes=1)
    assert [tree.totals[0] < 500 for tree in tied_model.trees.values()] == [True, True]
    assert count_rows_by(
        collect_rows(identify_language(docs_df, tied_model)), "lang_pred", "score"
    ) == {("a", 0.5): 40}


def test_handles_empty_input_or_training_set(spark, model):
    assert not identify_language(frame(spark, []), model).count()
    predictions_df = identify_language(
        frame(spark, TRAINING_DOCS), fit_languages(frame(spark, []))
    )
    assert count_rows_by(collect_rows(predictions_df), "lang_pred", "score") == {
        ("und", 0): len(TRAINING_DOCS)
    }


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample, "documents")}
    held_out = [
        row
        for row in collect_rows(jobs.document_languages(spark, sample))
        if row["held_out"]
    ]
    expected_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2}
    assert {row["doc_id"] for row in held_out} == expected_ids
    assert mean(row["lang_pred"] == labels[row["doc_id"]] for row in held_out) > 0.97
