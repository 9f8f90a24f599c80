"""Table storage for jobs, with atomic commits and merge-on-read updates.

An input folder holds plain ``NAME.parquet`` tables. A job writes each result to a new Parquet
folder under its output folder, then lists all of them in one small commit file. Readers use the
latest commit, so multi-table changes are atomic and a failed job leaves the previous state
intact. Nothing is overwritten or deleted.

Row-level changes don't rewrite a table. They are written to a separate change folder, which
readers merge with the base table by key.

Tables missing from the output are read from the input. An output folder can therefore be the
next job's input, and both folders may be the same. Log tables are never shadowed in this way: they
are the union of all folders in the chain. Each folder supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.ids import (
    get_used_ids,
    is_assigned_after,
    find_last_id_before_free_range,
)
from shelfline.operators.joins import roughly_among, union_all
from shelfline.operators.snapshots import find_new_snapshots
from shelfline.schemas import CATALOG, PAGE, PRODUCT, SIZE, SNAPSHOT, Table
from shelfline.session import (
    new_shared_folder,
    run_concurrently,
    apply_default_settings,
)
from shelfline.sources.buckets import read_bucketed
from shelfline.sources.files import SharedPath
from shelfline.sources.write_checks import WriteChecks

# This many change folders at the same compaction level are compacted into one to keep reads fast.
COMPACTION_THRESHOLD = 8

EMPTY_COMMIT = {"version": 0, "inputs": [], "tables": {}, "notes": {}}


class TableStore:
    """Access to the tables as of the latest commit, plus this job's uncommitted writes."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = apply_default_settings(spark)
        input_dir = SharedPath(spark, str(input_dir)).absolute()
        output_dir = output_dir or new_shared_folder(spark, "output")
        self.output_dir = SharedPath(spark, str(output_dir)).absolute()
        input_commit = self._last_commit(input_dir)
        output_commit = (
            input_commit
            if self.output_dir == input_dir
            else self._last_commit(self.output_dir)
        )
        self._inputs = list(dict.fromkeys([input_dir, *input_commit["inputs"]]))
        self._chain = list(dict.fromkeys([self.output_dir, *self._inputs]))
        # Resolve inherited tables from the input again, since it may have newer commits.
        output_tables = {
            n: t
            for n, t in output_commit["tables"].items()
            if t["writer"] == self.output_dir
        }
        self.tables = input_commit["tables"] | output_tables
        self.version = output_commit["version"]
        self.notes = output_commit["notes"]
        self._checks = WriteChecks()

    def read(self, table: Table | str, base_df: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, or apply its changes to ``base_df``, a subset of its base rows.

        A table written by a job can be referenced by name alone.
        """
        entry = self.tables[table] if isinstance(table, str) else self._entry(table)
        return self._overlaid(
            entry, self._stored(entry) if base_df is None else base_df
        )

    def read_near(self, table: Table, keys_df: DataFrame, column: str) -> DataFrame:
        """Read the rows that match ``keys_df`` on ``column``, possibly with false positives.

        Other rows are filtered out during the scan, so a small batch never shuffles a large table.
        The column must be immutable.
        """
        return self.read_narrowed(
            table, partial(roughly_among, others=keys_df, column=column)
        )

    def read_narrowed(
        self, table: Table, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        entry = self._entry(table)
        return self._overlaid(entry, prefilter(self._stored(entry)), prefilter)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows upserted and the keys deleted since the base table was written."""
        return self._net_changes(self._entry(table), self._entry(table)["changes"])

    def read_below(
        self, categories_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the pages, products and sizes of a few ``category_id`` values using ``read_near``."""
        page_df = self.read_near(PAGE, categories_df, "category_id")
        product_df = self.read_near(
            PRODUCT, page_df.selectExpr("id AS page_id"), "page_id"
        )
        size_df = self.read_near(
            SIZE, product_df.selectExpr("id AS product_id"), "product_id"
        )
        return page_df, product_df, size_df

    def catalog(self) -> dict[Table, DataFrame]:
        """Read the four catalog tables, parents first."""
        return {table: self.read(table) for table in CATALOG}

    def read_stream(self, log_table: Table, max_files: int | None = None) -> DataFrame:
        """Read a log table as a stream, with at most ``max_files`` files per micro-batch."""
        reader = self.spark.readStream.schema(log_table.ddl)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # A file copied in with an old modification time is late data and must not be skipped.
        reader = reader.option("maxFileAge", "36500d")
        # A glob allows the path to be a single file, a folder, or not to exist yet.
        return union_all(
            reader.parquet(f"{path}/{{{log_table.name}.parquet}}")
            for path in self._chain
        )

    def last_id(self, table: Table) -> int:
        """Return the high-water mark above which a catalog table's new ids are assigned.

        It is computed once, then updated by merges and persisted in commits.
        """
        if "last_id" not in (entry := self._entry(table)):
            child_dfs = {
                t.parent_column: self.read(t) for t in CATALOG if t.parent == table.name
            }
            used_ids_df = get_used_ids(self.read(table), **child_dfs)
            self._put(
                table.name,
                entry | {"last_id": find_last_id_before_free_range(used_ids_df)},
            )
        return self.tables[table.name]["last_id"]

    def as_of(self, tables: dict) -> "TableStore":
        """Return a view of the store for reading an earlier state of ``tables``."""
        view = copy.copy(self)
        view.tables = tables
        return view

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for files that the next commit will reference."""
        return (
            f"{self.output_dir}/{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )

    def declare(self, table: Table) -> None:
        """Register ``table`` as an empty table."""
        self._put(table.name, _new_entry(table.ddl, []))

    def adopt(self, table: Table, folders: list[str], **layout) -> None:
        """Register caller-written ``folders`` as the table's full contents, with ``layout`` metadata."""
        self._put(table.name, _new_entry(table.ddl, folders) | layout)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        folder = self.new_folder(name)
        self._checks.write(name, df, folder)
        ddl = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        self._put(name, _new_entry(ddl, [folder]))
        return self.read(name)

    def merge(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df`` without rewriting the table, and return the written rows."""
        written_df = self._write_change(
            table, df.selectExpr(*table.columns), deleted=False
        )
        return written_df.drop("_change", "_deleted")

    def merge_all(self, changes: dict[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.merge, *change) for change in changes.items())
        )

    def replace_all(self, tables: dict[Table | str, DataFrame]) -> None:
        names = [table if isinstance(table, str) else table.name for table in tables]
        run_concurrently(
            self.spark,
            *(partial(self.replace, *args) for args in zip(names, tables.values())),
        )

    def delete(self, table: Table, df: DataFrame) -> DataFrame:
        """Delete the rows in ``df`` by key without rewriting the table, and return their keys."""
        return self._write_change(table, df.select(*table.key), deleted=True).select(
            *table.key
        )

    def log_documents(self, documents_df: DataFrame) -> None:
        """Append documents not yet in the log as plain files that streams pick up, then commit."""
        existing_df = self.scan(SNAPSHOT.ddl, self._present(SNAPSHOT, self._chain))
        new_snapshots_df = find_new_snapshots(
            documents_df.select(*SNAPSHOT.columns), existing_df
        )
        new_snapshots_df.write.mode("append").parquet(
            f"{self.output_dir}/{SNAPSHOT.name}.parquet"
        )
        self.commit()

    def commit(self, **notes) -> None:
        """Atomically commit all pending writes, storing ``notes`` as metadata for later runs.

        The ``written`` note counts this commit's catalog rows and their constraint violations.
        """
        self._checks.enforce(self.spark)
        self.version += 1
        self.notes = self.notes | notes | {"written": self._checks.counts}
        self._checks = WriteChecks()
        state = {
            "version": self.version,
            "inputs": self._inputs,
            "tables": self.tables,
            "notes": self.notes,
        }
        path = f"{self.output_dir}/_commits/{self.version:012d}.json"
        SharedPath(self.spark, path).create(json.dumps(state, indent=1))

    def publish(self, tables: dict[Table | str, DataFrame], **notes) -> None:
        """Replace several tables in a single commit."""
        self.replace_all(tables)
        self.commit(**notes)

    def _last_commit(self, folder: str) -> dict:
        path = SharedPath(self.spark, f"{folder}/_commits/[0-9]*.json").last_match()
        return (
            json.loads(SharedPath(self.spark, path).read_text())
            if path
            else EMPTY_COMMIT
        )

    def _present(self, table: Table, folders: list[str]) -> list[str]:
        paths = (f"{folder}/{table.name}.parquet" for folder in folders)
        return [path for path in paths if SharedPath(self.spark, path).exists()]

    def _entry(self, table: Table) -> dict:
        if table.name in self.tables:
            return self.tables[table.name]
        is_log = not table.key
        existing_paths = self._present(table, self._chain if is_log else self._inputs)
        paths = existing_paths if is_log else existing_paths[:1]
        return _new_entry(
            table.ddl, paths or [f"{self._inputs[-1]}/{table.name}.parquet"]
        )

    def _put(self, name: str, entry: dict) -> None:
        self.tables[name] = entry | {"writer": self.output_dir}

    def scan(self, ddl: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], ddl).filter("false")
        return self.spark.read.schema(ddl).parquet(*folders)

    def _stored(self, entry: dict) -> DataFrame:
        if "buckets" in entry:
            return read_bucketed(
                self.spark, entry["ddl"], *entry["folders"], *entry["buckets"]
            )
        return self.scan(entry["ddl"], entry["folders"])

    def _overlaid(
        self, entry: dict, base_df: DataFrame, prefilter: Callable | None = None
    ) -> DataFrame:
        if not entry["changes"]:
            return base_df
        changes_df = self._net_changes(entry, entry["changes"], prefilter)
        unchanged_df = (
            base_df.join(changes_df, entry["key"], "left_anti")
            if entry["key"]
            else base_df
        )
        return (
            changes_df.filter("NOT _deleted")
            .drop("_change", "_deleted")
            .unionByName(unchanged_df)
        )

    def _net_changes(
        self, entry: dict, changes: list, prefilter: Callable | None = None
    ) -> DataFrame:
        """Return the latest change per key. Each change folder has at most one row per key."""
        ddl = f"{entry['ddl']}, _change bigint, _deleted boolean"
        changes_df = self.scan(ddl, [change["folder"] for change in changes])
        if prefilter:
            changes_df = prefilter(changes_df.filter("NOT _deleted")).union(
                changes_df.filter("_deleted")
            )
        if len(changes) == 1 or not entry["key"]:
            return changes_df
        recency_rank = F.row_number().over(
            Window.partitionBy(*entry["key"]).orderBy(F.desc("_change"))
        )
        return (
            changes_df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
        )

    def _write_change(self, table: Table, df: DataFrame, deleted: bool) -> DataFrame:
        entry = self._entry(table) | {"key": list(table.key)}
        sequence_number = sum(change["count"] for change in entry["changes"]) + 1
        new_change = {"folder": self.new_folder(table.name), "count": 1}
        change_df = df.selectExpr(
            "*", f"{sequence_number}L AS _change", f"{deleted} AS _deleted"
        )
        if deleted:
            change_df.write.parquet(new_change["folder"])
        elif "last_id" in entry:
            max_assigned_id = F.max(
                F.when(is_assigned_after(entry["last_id"]), F.col("id"))
            )
            metrics = self._checks.write(
                table.name, change_df, new_change["folder"], given=max_assigned_id
            )
            entry["last_id"] = metrics.get("given") or entry["last_id"]
        else:
            self._checks.write(table.name, change_df, new_change["folder"])
        self._put(table.name, entry | {"changes": self._fold(table, entry, new_change)})
        return self._net_changes(entry, [new_change])

    def _fold(self, table: Table, entry: dict, new_change: dict) -> list[dict]:
        """Append ``new_change`` and compact the changes. Each row is rewritten O(log changes) times."""
        changes = [*entry["changes"], new_change]
        while True:
            older = changes[:-COMPACTION_THRESHOLD]
            recent = changes[-COMPACTION_THRESHOLD:]
            if (
                len(recent) < COMPACTION_THRESHOLD
                or recent[0]["count"] != recent[-1]["count"]
            ):
                return changes
            folder = self.new_folder(table.name)
            self._net_changes(entry, recent).hint("rebalance").write.parquet(folder)
            changes = [
                *older,
                {"folder": folder, "count": recent[0]["count"] * len(recent)},
            ]


def read_tables(
    spark: SparkSession, input_dir: str, *tables: Table | str
) -> list[DataFrame]:
    """Read several tables as of the same commit, for read-only jobs."""
    return list(map(TableStore(spark, input_dir, input_dir).read, tables))


def read_table(spark: SparkSession, input_dir: str, table: Table | str) -> DataFrame:
    return read_tables(spark, input_dir, table)[0]


def _new_entry(ddl: str, folders: list[str]) -> dict:
    return {"ddl": ddl, "key": [], "folders": folders, "changes": []}
