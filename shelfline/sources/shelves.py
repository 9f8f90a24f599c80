"""Partition the catalog by category, so that each category can be read or updated independently.

Each partition (the ``shelf`` column) holds one large category or a range of small ones, with the
same assignment in all four tables. Rows are sorted by their category id (``owner``), so Parquet
statistics can skip other categories, and Bloom filters speed up url lookups. Commits list each
table's partition folders, so other jobs see ordinary tables. Their changes are merged on read
until the next ``partition_catalog`` call, which rewrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import semi_join, roughly_among, union_all
from shelfline.operators.ownership import (
    Catalog,
    filter_by_owner,
    plan_partitions,
    with_owners,
)
from shelfline.schemas import CATALOG, CATEGORY, Table
from shelfline.session import run_concurrently
from shelfline.sources.files import SharedPath
from shelfline.sources.store import TableStore

CATEGORY_PARTITION = Table("category_shelf", "owner bigint, shelf string")
ORPHAN_PARTITION = "none"
# The target partition size is a tenth of the table's rows, clamped to these bounds.
MIN_SHELF_ROWS, MAX_SHELF_ROWS = 500, 1_000_000

_WRITE_OPTIONS = {
    "maxRecordsPerFile": MAX_SHELF_ROWS,
    "parquet.bloom.filter.enabled#url": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def is_partitioned(store: TableStore) -> bool:
    return all("shelf_rows" in store.tables.get(table.name, {}) for table in CATALOG)


def partition_catalog(
    store: TableStore, max_target_rows: int = MAX_SHELF_ROWS, full_rebuild: bool = False
) -> None:
    """Partition the catalog, or compact its changes into existing partitions. The caller must commit."""
    if is_partitioned(store) and not full_rebuild:
        if not any(store.tables[table.name]["changes"] for table in CATALOG):
            return
        changed_partitions = _get_changed_partitions(store)
        target_rows = {
            table.name: store.tables[table.name]["shelf_rows"] for table in CATALOG
        }
        catalog = {
            t: store.read(
                t, scan_partitions(store, t, changed_partitions).drop("owner")
            )
            for t in CATALOG
        }
        unchanged_folders = {
            t: [
                f
                for f in _get_table_folders(store, t)
                if _parse_partition_value(f) not in changed_partitions
            ]
            for t in CATALOG
        }
    else:
        catalog, unchanged_folders = store.catalog(), dict.fromkeys(CATALOG, ())
        row_counts = zip(
            CATALOG,
            run_concurrently(store.spark, *(df.count for df in catalog.values())),
        )
        target_rows = {
            t.name: min(max(count // 10, MIN_SHELF_ROWS), max_target_rows)
            for t, count in row_counts
        }
        store.declare(CATEGORY_PARTITION)
    catalog_with_owners = with_owners(catalog)
    store.merge(
        CATEGORY_PARTITION,
        plan_partitions(
            catalog_with_owners, target_rows, store.read(CATEGORY_PARTITION)
        ),
    )

    def write_partitions(table: Table) -> None:
        assigned_df = (
            catalog_with_owners[table]
            .join(store.read(CATEGORY_PARTITION), "owner", "left")
            .fillna({"shelf": ORPHAN_PARTITION})
        )
        # Rebalance to spread a skewed category across multiple tasks.
        sorted_df = assigned_df.hint("rebalance", "shelf").sortWithinPartitions(
            "shelf", "owner", "id"
        )
        folder = store.new_folder(table.name)
        sorted_df.write.options(**_WRITE_OPTIONS).partitionBy("shelf").parquet(folder)
        new_folders = SharedPath(store.spark, f"{folder}/shelf=*").matches()
        store.adopt(
            table,
            [*unchanged_folders[table], *new_folders],
            shelf_rows=target_rows[table.name],
        )

    run_concurrently(
        store.spark, *(partial(write_partitions, table) for table in CATALOG)
    )


def scan_partitions(
    store: TableStore, table: Table, partitions: set[str] | None = None
) -> DataFrame:
    """Scan ``partitions`` (default: all), including ``owner``, without applying later changes."""
    folders = [
        f
        for f in _get_table_folders(store, table)
        if partitions is None or _parse_partition_value(f) in partitions
    ]
    return store.scan(f"{table.ddl}, owner bigint", folders)


def read_categories(store: TableStore, category_ids: list[int]) -> Catalog:
    """Read the current rows of a few categories, pruning partitions if the catalog is partitioned."""
    if not is_partitioned(store):
        category_ids_df = store.spark.createDataFrame(
            zip(category_ids), "category_id bigint"
        )
        prefiltered_catalog = dict(
            zip(CATALOG, (store.read(CATEGORY), *store.read_below(category_ids_df)))
        )
        return filter_by_owner(prefiltered_catalog, category_ids)
    is_requested = F.col("owner").isin(category_ids)
    partitions = {
        row.shelf
        for row in store.read(CATEGORY_PARTITION).filter(is_requested).collect()
    }
    base_catalog = {
        t: scan_partitions(store, t, partitions).filter(is_requested).drop("owner")
        for t in CATALOG
    }
    if not any(store.tables[table.name]["changes"] for table in CATALOG):
        return base_catalog
    return filter_by_owner(
        {t: store.read(t, df) for t, df in base_catalog.items()}, category_ids
    )


def _get_table_folders(store: TableStore, table: Table) -> list[str]:
    return store.tables[table.name]["folders"]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_changed_partitions(store: TableStore) -> set[str]:
    """Return the partitions that contain a changed row or the parent of a changed row."""
    owner_dfs = []
    for table in CATALOG:
        affected_ids_df = store.changes(table).select("id")
        for child in (child for child in CATALOG if child.parent == table.name):
            affected_ids_df = affected_ids_df.union(
                store.changes(child).select(child.parent_column)
            )
        candidates_df = roughly_among(
            scan_partitions(store, table), affected_ids_df, "id"
        )
        owner_dfs.append(
            semi_join(candidates_df, affected_ids_df, ["id"]).select("owner")
        )
    assigned_df = (
        union_all(owner_dfs)
        .distinct()
        .join(store.read(CATEGORY_PARTITION), "owner", "left")
    )
    return {
        row.shelf or ORPHAN_PARTITION
        for row in assigned_df.select("shelf").distinct().collect()
    }
