import math
from collections import Counter
from statistics import mean

import pytest
import regex

from shelfline.llm import cross_entropy, jobs
from shelfline.llm.cross_entropy import DirichletSmoothing, cross_entropy_difference
from tests.llm.corpus import (
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

DOCS = [
    *(
        document(n, prose(n, 300, lang), lang)
        for n, lang in enumerate(["de", "en"] * 8)
    ),
    document(16, "a\N{NO-BREAK SPACE}b </s> «c»!!"),
    *edge_case_documents(),
]


def tokens_of(doc: dict) -> list[str]:
    token_pattern = r"[\pL\pM\pN]+|[^\pL\pM\pN\pZ\t-\r]+"
    return ["<s>", *regex.findall(token_pattern, (doc["text"] or "").lower()), "</s>"]


def reference_cross_entropy(
    tokens: list[str],
    corpus: list[list[str]],
    scaled_size: int,
    vocab_size: int,
    smoothing: DirichletSmoothing,
):
    """Return mean bits per token under a model of ``corpus`` scaled to ``scaled_size`` tokens."""
    ngram_counts = Counter(
        tuple(seq[start : start + length])
        for seq in corpus
        for length in range(1, smoothing.order + 1)
        for start in range(len(seq) - length + 1)
    )
    scale = scaled_size / max(sum(len(seq) - 1 for seq in corpus), 1)
    token_losses = []
    for end in range(1, len(tokens)):
        prob = scale * ngram_counts[(tokens[end],)] + smoothing.word_prior
        prob /= scaled_size + smoothing.word_prior * vocab_size
        for context_length in range(1, smoothing.order):
            ngram = tuple(tokens[max(end - context_length, 0) : end + 1])
            prob = scale * ngram_counts[ngram] + smoothing.context_prior * prob
            prob /= scale * ngram_counts[ngram[:-1]] + smoothing.context_prior
        token_losses.append(-math.log2(prob))
    return mean(token_losses)


@pytest.mark.parametrize(
    "form, sizes",
    [
        (DirichletSmoothing(), {}),
        (DirichletSmoothing(3, 0.1, 5.0), {"block_bytes": 3000, "shard_grams": 2000}),
        (
            DirichletSmoothing(),
            {"block_bytes": 3000, "shard_grams": 2000, "max_fan_out": 3},
        ),
    ],
)
def test_losses_match_leave_one_out_reference(spark, form, sizes):
    docs_df = with_conflicting_columns(frame(spark, DOCS), "target", "block", "score")
    targets_df = docs_df.union(docs_df).filter("lang = 'de' OR doc_id IS NULL")
    result = collect_rows(cross_entropy_difference(docs_df, targets_df, form, **sizes))
    sequences = list(map(tokens_of, DOCS))
    vocab_size = len({token for seq in sequences for token in seq[1:]})
    expected = []
    for doc, held_out in zip(DOCS, sequences):
        background = [seq for seq in sequences if seq is not held_out]
        target = [
            seq
            for d, seq in zip(DOCS, sequences)
            if d["lang"] == "de" and seq is not held_out
        ]
        target_size = sum(len(seq) - 1 for seq in target)
        losses = (
            reference_cross_entropy(held_out, corpus, target_size, vocab_size, form)
            for corpus in (target, background)
        )
        expected.append((doc["doc_id"] or 0, len(held_out) - 1, *losses))
    actual = [
        (
            row["doc_id"] or 0,
            row["n_tokens"],
            row["target_loss"],
            row["background_loss"],
        )
        for row in result
    ]
    assert sorted(actual) == [pytest.approx(row) for row in sorted(expected)]
    assert all(
        (row["score"] < 0) == row["in_target"]
        for row in result
        if row["n_tokens"] == 301
    )


def test_shuffle_row_counts_scale_linearly_with_block_count(spark, monkeypatch):
    request_dfs = []
    original_lookup = cross_entropy._answered
    monkeypatch.setattr(
        cross_entropy,
        "_answered",
        lambda df, *args: request_dfs.append(df) or original_lookup(df, *args),
    )
    for num_blocks in (60, 240):
        docs_df = frame(spark, [document(n, prose(n, 50)) for n in range(num_blocks)])
        cross_entropy_difference(
            docs_df, docs_df, block_bytes=1, shard_grams=120, max_fan_out=4
        )
        # Routing every block directly to every shard would produce dozens of rows per block.
        assert all(
            num_blocks < df.count() < 5 * num_blocks
            for df in (request_dfs[0], request_dfs[-1])
        )
        request_dfs.clear()


def test_handles_empty_corpus_or_empty_target(spark):
    assert not cross_entropy_difference(frame(spark, []), frame(spark, DOCS)).count()
    no_target_df = cross_entropy_difference(frame(spark, DOCS[:3]), frame(spark, []))
    assert [row["score"] for row in collect_rows(no_target_df)] == [0, 0, 0]


def test_low_quality_and_toxic_sample_documents_are_less_similar_to_target(
    spark, sample
):
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_rows(jobs.target_likeness(spark, sample))
    }
    labels = stored(sample, "labels")
    clean_scores = [
        scores[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ]
    toxic_scores = [scores[row["doc_id"]] for row in labels if row["toxic"]]
    assert len(scores) == len(stored(sample, "documents"))
    low_quality_scores = [scores[row["doc_id"]] for row in labels if not row["quality"]]
    assert (
        mean(
            score > clean_score
            for score in low_quality_scores
            for clean_score in clean_scores
        )
        > 0.9
    )
    # The threshold is lower because a toxic document differs in only about 2% of its words.
    assert (
        mean(
            score > clean_score
            for score in toxic_scores
            for clean_score in clean_scores
        )
        > 0.65
    )
