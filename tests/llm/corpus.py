"""Small synthetic corpora with edge-case rows, and helpers for loading them into Spark."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "de": "en er ch ein sch ung ge be keit lich ver zu ä ö ü ß tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ро пр ло ер ос ал ли ре".split(),
}


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a single line of synthetic sentences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def document(doc_id, text, lang="en", source="a") -> dict:
    n_chars = None if text is None else len(text)
    return dict(zip(DOCUMENT_SCHEMA.names, (doc_id, text, lang, source, n_chars)))


def edge_case_documents() -> list[dict]:
    """Return documents with nulls in each column, no words, long text, and duplicate ids and rows."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\n\r\x0b\x0c\n"),
        document(9004, "12 + 34 = ?", lang=None),
        document(9005, "\n".join(prose(9005 + line, 400) for line in range(50))),
        document(None, prose(9100, 30), source=None),
        document(None, None, lang=None, source=None),
        document(-9006, f"😀 Ünï cödé İß\x00 {prose(9101, 30)}\r\n"),
        document(9007, prose(9102, 30)),
        document(9007, prose(9103, 30)),
        *[document(9008, prose(9104, 30))] * 2,
    ]


def frame(spark, rows: list[dict], schema: pa.Schema = DOCUMENT_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with the operators' internal or output columns."""
    extra_columns = dict.fromkeys(
        ("_fields", "_key", "_found", "key", "row", "id", "count", *names)
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_columns), "1 AS `a.b`"
    )


def write_folder(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def stored(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def count_rows_by(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def majority(hashes: list[int]) -> int:
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label nodes 0 to ``num_nodes - 1`` with their component's lowest id, checking all pairs."""
    labels = list(range(num_nodes))
    for node in range(num_nodes):
        for other in range(node):
            if labels[other] != labels[node] and has_edge(other, node):
                low, high = sorted((labels[other], labels[node]))
                labels = [low if label == high else label for label in labels]
    return labels
