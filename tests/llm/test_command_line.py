import pyarrow as pa

from shelfline.llm.__main__ import main
from tests.llm.corpus import DOCUMENT_SCHEMA, document, write_folder


def test_cli_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfline.__main__.build_session", lambda: spark)
    docs = pa.Table.from_pylist([document(1, "two words")], DOCUMENT_SCHEMA)
    folder = write_folder(tmp_path, documents=docs)
    main(["pack_sequences", folder, "--save", f"{folder}/pieces"])
    assert spark.read.parquet(f"{folder}/pieces").first().doc_tokens == 3
