"""Helpers for reading and writing test tables as lists of dicts, without Spark."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from glob import glob
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfline import schemas
from shelfline.sources.store import TableStore

TABLES = {t.name: t for t in vars(schemas).values() if isinstance(t, schemas.Table)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at_hour(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def catalog_row(table: schemas.Table, **overrides) -> dict:
    """Build a catalog row, using default values for any columns not in ``overrides``."""
    defaults = {"string": "", "boolean": False, "timestamp": at_hour(-1000)}
    row = {column: defaults.get(dtype, 0) for column, dtype in table.types.items()}
    return (
        row | {column: None for column in ["updated_at"] if column in row} | overrides
    )


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLES[table_name].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in TABLES:
        write_file(folder / f"{name}.parquet" / "0.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return conn.sql(query).to_arrow_table()


def read_text_files(pattern: str) -> str:
    """Concatenate the contents of the files matching a glob ``pattern``, sorted by path."""
    return b"".join(
        Path(file).read_bytes() for file in sorted(glob(urlparse(pattern).path))
    ).decode()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual: list[dict], expected: list[dict], ignore=()) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                (name, _normalize_value(row[name]))
                for name in sorted(row)
                if name not in ignore
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        actual_counts == expected_counts
    ), f"surplus rows: {extra}\nmissing rows: {missing}"


def written(spark, folder) -> dict[str, list[dict]]:
    """Read the catalog tables as of the latest commit in ``folder``."""
    return {
        table.name: collect_rows(df)
        for table, df in TableStore(spark, folder).catalog().items()
    }


def assert_same_catalog(actual: dict, expected: dict, ignore=()) -> None:
    """Assert that two catalogs are equal after replacing surrogate ids with natural keys."""

    def replace_surrogate_ids(catalog: dict):
        natural_keys = {}
        for table in schemas.CATALOG:
            rows = catalog[table.name]
            if parent := table.parent_column:
                rows = [
                    row | {parent: natural_keys.get(row[parent], row[parent])}
                    for row in rows
                ]
            natural_keys = {
                row["id"]: tuple(row[c] for c in table.natural_key or ["id"])
                for row in rows
            }
            assert len(natural_keys) == len(rows)
            yield [row | {"id": natural_keys[row["id"]]} for row in rows]

    for actual_rows, expected_rows in zip(
        replace_surrogate_ids(actual), replace_surrogate_ids(expected)
    ):
        assert_same_rows(actual_rows, expected_rows, ignore)
