from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from shelfline.session import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    frame,
    edge_case_documents,
    prose,
    with_conflicting_columns,
    write_folder,
)
from tests.support.tables import collect_rows

QUESTION, FOOTER = prose(500, 20), prose(501, 12)
BENCHMARK = pa.table({"item_id": [1], "text": [QUESTION]})
HALVES = prose(502, 1500), prose(503, 1500)
DOCS = [
    *(
        document(n, prose(n, 200, lang), lang)
        for n, lang in enumerate(["en", "de"] * 5)
    ),
    document(20, "1234 5678"),
    document(21, f"{prose(21, 50)}\n{FOOTER}", lang=None),
    document(22, f"{prose(22, 50)}\n{FOOTER}!"),
    document(23, prose(0, 200)),
    document(24, " ".join(HALVES)),
    document(25, "\n".join(HALVES)),
    document(26, f"{prose(26, 100)} {QUESTION}"),
]


def count_doc_ids(rows) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = write_folder(tmp_path, benchmark=BENCHMARK)
    docs_df, remaining_ids, dropped_ids = frame(spark, DOCS), count_doc_ids(DOCS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        dropped_ids.append(
            sorted(
                remaining_ids - (remaining_ids := count_doc_ids(collect_rows(docs_df)))
            )
        )
    assert dropped_ids == [[20], [23], [25], [26]]
    docs_by_id = {row["doc_id"]: row for row in collect_rows(docs_df)}
    assert docs_by_id[21] == document(21, f"{prose(21, 50)}\n{FOOTER}")
    assert docs_by_id[22] == document(22, prose(22, 50))
    assert [docs_by_id[n] for n in range(10)] == DOCS[:10]
    assert (
        count_doc_ids(
            collect_rows(corpus_pipeline.pack(spark, docs_df, input_dir))
        ).keys()
        == docs_by_id.keys()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [9001, 9002, 9003, 9004, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [9002, 9003, None, 9008]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_and_extra_columns(
    spark, tmp_path, name, dropped
):
    docs_df = with_conflicting_columns(
        frame(spark, edge_case_documents()), "accepted", "n_removed", "contaminated"
    )
    input_dir = write_folder(tmp_path, benchmark=BENCHMARK)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == frame(spark, []).dtypes
    assert count_doc_ids(collect_rows(result_df)) + Counter(dropped) == count_doc_ids(
        edge_case_documents()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    input_dir = write_folder(
        tmp_path, documents=DOCUMENT_SCHEMA.empty_table(), benchmark=BENCHMARK
    )
    packed_df = corpus_pipeline.run(spark, input_dir)
    assert "sequence_id" in packed_df.columns and not packed_df.count()
