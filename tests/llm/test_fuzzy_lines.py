import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import line_blocks
from shelfline.llm.fuzzy_lines import drop_near_duplicate_lines
from shelfline.llm.levenshtein import SimilarityVerifier, are_similar, edit_distance
from shelfline.llm.line_prints import BlockingConfig, CircularLines, normalize_lines
from tests.llm.corpus import (
    connected_components,
    document,
    frame,
    edge_case_documents,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows


def reference_edit_distance(left: str, right: str) -> int:
    indices = np.arange(len(right) + 1)
    code_points = np.array(list(map(ord, right)))
    row = indices
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - indices) + indices
    return row[-1]


@settings(deadline=None)
@given(
    st.text("abé", max_size=80),
    st.text("abé", min_size=1, max_size=80),
    st.floats(0, 1),
)
def test_bit_parallel_edit_distance_matches_reference(left, right, threshold):
    distance = reference_edit_distance(left, right)
    max_len = max(len(left), len(right))
    assert edit_distance(left, right) == distance
    assert are_similar(left, right, threshold) == (
        (max_len - distance) / max_len >= threshold
    )


def test_distance_bounds_do_not_change_similarity_result():
    rng = random.Random(0)
    for seed in range(200):
        left = right = prose(seed, 40)
        for _ in range(rng.randrange(30)):
            pos = rng.randrange(len(right))
            right = (
                right[:pos] + "z" * rng.randrange(4) + right[pos + rng.randrange(4) :]
            )
        max_len = max(len(left), len(right))
        similarity = (max_len - reference_edit_distance(left, right)) / max_len
        assert are_similar(left, right, similarity)
        assert not are_similar(left, right, similarity + 1e-6)


def test_batch_similarity_matches_pairwise_results():
    rng, texts = random.Random(0), []
    for size in [1, 2, 63, 64, 65, 128, 129, 700] * 40:
        texts += ["".join(rng.choices("aб😀", k=size))] * 2
        for pos in rng.choices(range(size), k=size // 3):
            texts[-1] = texts[-1][:pos] + "a" * rng.randrange(3) + texts[-1][pos + 1 :]
    left, right = np.arange(len(texts)).reshape(-1, 2).T
    for threshold in (0.74, 0.78, 0.8, 0.82, 1):
        expected = [
            are_similar(texts[a], texts[b], threshold) for a, b in zip(left, right)
        ]
        assert (
            SimilarityVerifier(texts).are_similar(left, right, threshold).tolist()
            == expected
        )
        assert (
            SimilarityVerifier(texts).are_similar(right, left, threshold).tolist()
            == expected
        )


def test_long_line_with_sparse_edits_skips_full_edit_distance(monkeypatch):
    monkeypatch.delattr("shelfline.llm.levenshtein.edit_distance")
    line = prose(0, 200_000)
    assert are_similar(f"x{line}x", line.replace("therin", "z"), 0.8)


def test_similarity_threshold_is_exact_for_long_lines():
    line = prose(0, 4200)[:25_000]
    for num_edits, expected in ((5000, True), (5001, False)):
        assert (
            are_similar(
                line, "z" * (num_edits - 1) + line[num_edits - 1 : -1] + "z", 0.8
            )
            is expected
        )


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\pL\pM\pN]+", line.lower()))


@settings(deadline=None)
@given(
    st.lists(st.text("aB1 .\n\r\xa0éЯ😀\u0301", max_size=40), min_size=1, max_size=5)
)
def test_line_fingerprint_is_independent_of_batch(texts):
    lines, row_indices, line_nos = normalize_lines(pa.array(texts))
    expected = (
        (normalised(line), row_index, line_no)
        for row_index, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    )
    assert list(zip(lines.to_pylist(), row_indices, line_nos)) == [
        line for line in expected if line[0]
    ]

    def get_signature(batch: pa.Array, index: int) -> tuple:
        fingerprints = CircularLines(batch).fingerprints()
        line_indices, blocks = CircularLines(batch).blocks(
            fingerprints, BlockingConfig()
        )
        return fingerprints[index].tolist(), blocks[line_indices == index].tolist()

    assert all(
        get_signature(lines, n) == get_signature(lines[n : n + 1], 0)
        for n in range(len(lines))
    )


def brute_force(docs: list[dict], min_similarity: float) -> Counter:
    """Deduplicate lines pairwise. Assumes sorted, unique doc IDs and words in every line."""
    doc_lines = [
        (doc["doc_id"], line) for doc in docs for line in doc["text"].split("\n")
    ]
    normalized_lines = [normalised(line) for _, line in doc_lines]

    def is_near_duplicate(a: int, b: int) -> bool:
        max_len = max(len(normalized_lines[a]), len(normalized_lines[b]))
        return (
            max_len - edit_distance(normalized_lines[a], normalized_lines[b])
        ) / max_len >= min_similarity

    deduped_lines = [
        doc_lines[n]
        for n in sorted(set(connected_components(len(doc_lines), is_near_duplicate)))
    ]
    return Counter(
        (
            doc["doc_id"],
            "\n".join(
                line for doc_id, line in deduped_lines if doc_id == doc["doc_id"]
            ),
        )
        for doc in docs
    )


@pytest.mark.parametrize("min_similarity, tile_rows", [(0.8, 2048), (0.997, 20)])
def test_transitive_deduplication_matches_brute_force(spark, min_similarity, tile_rows):
    rng = random.Random(0)
    lines = [prose(n, 12) for n in range(30)]
    for cluster in range(3):
        line = prose(100 + cluster, 90)
        for _ in range(50):
            pos = rng.randrange(len(line))
            lines.append(f"{line[:pos]}z{line[pos + 1 :]}")
            line = rng.choice([line, lines[-1]])
    rng.shuffle(lines)
    docs = [document(n, "\n".join(lines[n::40])) for n in range(40)]
    cleaned = collect_rows(
        drop_near_duplicate_lines(
            frame(spark, docs), min_similarity, tile_rows=tile_rows
        )
    )
    assert count_rows_by(cleaned, "doc_id", "text") == brute_force(docs, min_similarity)
    assert 80 < sum(row["n_removed"] for row in cleaned) <= 147


@pytest.mark.parametrize("tile_rows", [2048, 2])
def test_deduplicates_reworded_lines_by_edit_similarity(spark, tile_rows):
    # The lines and their corruptions are synthetic.
    rng, lines = random.Random(1), []
    for cluster, size in enumerate([2, 4, 8, 16, 40, 100] * 4):
        words = prose(200 + cluster, size).replace(".", "").split()
        line = " ".join(words)
        lines += [line, f"{line[:-1]}z", line[len(line) // 6 :].strip()]
        for fraction in (0.1, 0.2, 0.4):
            edit_indices = rng.sample(range(size), max(int(fraction * size), 1))
            lines.append(
                " ".join(
                    w[::-1] if n in edit_indices else w for n, w in enumerate(words)
                )
            )
    rng.shuffle(lines)

    def is_near_duplicate(a: int, b: int) -> bool:
        min_len, max_len = sorted((len(lines[a]), len(lines[b])))
        return min_len / max_len >= 0.8 and (
            (max_len - edit_distance(lines[a], lines[b])) / max_len >= 0.8
        )

    docs_df = frame(spark, [document(n, line) for n, line in enumerate(lines)])
    cleaned = collect_rows(drop_near_duplicate_lines(docs_df, tile_rows=tile_rows))
    assert {row["doc_id"] for row in cleaned if row["text"]} == set(
        connected_components(len(lines), is_near_duplicate)
    )


def test_recall_exceeds_90_percent_in_every_similarity_band(spark, sample, monkeypatch):
    # The typos are synthetic.
    texts = [doc["text"] for doc in stored(sample, "documents")]
    lines = [
        line for text in texts for line in map(normalised, text.split("\n")) if line
    ]
    rng, band_by_doc_id = random.Random(2), {}
    for line in rng.sample(
        [line for line in dict.fromkeys(lines) if len(line) < 2000], 1500
    ):
        corrupted = line
        for _ in range(round(len(line) * rng.uniform(0.01, 0.23))):
            pos, (deletions, insertions) = rng.randrange(len(corrupted)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            corrupted = (
                corrupted[:pos]
                + rng.choice("abcdefghijklmnop") * insertions
                + corrupted[pos + deletions :]
            )
        corrupted = normalised(corrupted)
        if (
            band := 20
            * edit_distance(line, corrupted)
            // max(len(line), len(corrupted))
        ) < 4:
            band_by_doc_id[len(texts)] = band
            texts.append(corrupted)
    monkeypatch.setattr(line_blocks, "PASS_ENTRIES", 150_000)
    docs_df = frame(spark, [document(*record) for record in enumerate(texts)])
    empty_doc_ids = [
        row["doc_id"]
        for row in collect_rows(drop_near_duplicate_lines(docs_df))
        if not row["text"]
    ]
    injected = Counter(band_by_doc_id.values())
    detected = Counter(map(band_by_doc_id.get, empty_doc_ids))
    assert all(
        injected[band] > 200 and detected[band] > 0.9 * injected[band]
        for band in range(4)
    )


def test_finds_all_near_duplicates_when_blocking_is_disabled(spark):
    # A synthetic typo at every sixth character leaves no shingle intact.
    lines = [normalised(prose(n, 20)) for n in range(6)]
    corrupted = [regex.sub("(.{5}).", r"\1z", line) for line in lines]
    docs = [document(n, line) for n, line in enumerate(lines + corrupted)]
    cleaned = collect_rows(
        drop_near_duplicate_lines(frame(spark, docs), reach=None, tile_rows=3)
    )
    assert count_rows_by(cleaned, "doc_id", "text") == brute_force(docs, 0.8)
    assert sum(row["n_removed"] for row in cleaned) == 6


def test_preserves_first_occurrence_and_edge_case_rows(spark):
    halves = prose(1, 400), prose(2, 400)
    expected_texts = {
        (2, "Call  us, NOW!\n---\n\nown\n---\nOwn.\n"): "---\n\nown\n---\n",
        (None, "call us now"): "",
        (3, "Ça va\r\nça — va"): "Ça va\r",
    }
    docs = [
        document(1, "«Call us now»"),
        *(document(*record) for record in [*expected_texts, *expected_texts]),
        document(4, " ".join(halves)),
        document(5, " ".join(reversed(halves))),
        *edge_case_documents(),
    ]
    same_id_docs = [document(6, "tied\nleft"), document(6, "tied\nright")]
    docs_df = with_conflicting_columns(
        frame(spark, docs + same_id_docs), "line_no", "line_nos", "n_removed", "first"
    )
    cleaned = collect_rows(drop_near_duplicate_lines(docs_df))
    records = [(doc["doc_id"], doc["text"]) for doc in docs]
    expected = Counter(
        (record[0], expected_texts.get(record, record[1])) for record in records
    )
    assert (
        count_rows_by([row for row in cleaned if row["doc_id"] != 6], "doc_id", "text")
        == expected
    )
    counts = count_rows_by(cleaned, "doc_id", "n_lines", "n_removed")
    assert (
        counts[2, 7, 2] == 2
        and counts[9001, 0, 0] == counts[6, 2, 0] == counts[6, 2, 1] == 1
    )
    assert count_rows_by(cleaned, "key", "line_nos", "_found").keys() == {
        ("extra",) * 3
    }


def test_handles_empty_input(spark):
    assert not drop_near_duplicate_lines(frame(spark, [])).count()


def test_normalization_classifies_each_non_ascii_character_once(monkeypatch):
    classified_chars = []
    original_match = pc.match_substring_regex

    def match_spy(characters: pa.Array, pattern: str) -> pa.Array:
        classified_chars.extend(characters.to_pylist())
        return original_match(characters, pattern)

    monkeypatch.setattr(pc, "match_substring_regex", match_spy)
    texts = pa.array(["unused ß", *["«É»—字😀x\n😀\n𐐀"] * 100])[1:]
    assert normalize_lines(texts)[0].to_pylist() == ["é 字 x", "𐐨"] * 100
    assert sorted(classified_chars) == sorted("«é»—字😀𐐨")
