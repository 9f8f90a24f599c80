"""Tests for catalog partitioning by category, bucketing, and the current-documents view."""

import zlib
from pathlib import Path

import pytest

from shelfline.operators import feed, snapshots
from shelfline.plans import crawl, documents, feeds, reports, storage
from shelfline.schemas import CATALOG, CATEGORY, PAGE, PRODUCT, SIZE, SNAPSHOT
from shelfline.sources.document_view import read_current_documents
from shelfline.sources.shelves import read_categories
from shelfline.sources.store import TableStore, read_table
from shelfline.statements import load_statements
from tests.support import model
from tests.support.odd_shop import make_edge_case_shop
from tests.support.plans import (
    assert_scalable,
    get_executed_plan,
    count_scanned_rows,
    find_shuffles,
    watching_writes,
    without_broadcasts,
)
from tests.support.tables import (
    assert_same_rows,
    catalog_row,
    at_hour,
    read_tables,
    collect_rows,
    run_sql,
    write_file,
    write_tables,
    written,
)


def with_owners(tables: dict) -> dict[str, list[dict]]:
    rows_by_table, owner_by_parent_id = {}, {}
    for table in CATALOG:
        column, rows = table.parent_column or "id", tables[table.name]
        get_owner = (
            (lambda value: value)
            if table in (CATEGORY, PAGE)
            else owner_by_parent_id.get
        )
        rows_by_table[table.name] = [
            row | {"owner": get_owner(row[column])} for row in rows
        ]
        owner_by_parent_id = {
            row["id"]: row["owner"] for row in rows_by_table[table.name]
        }
    return rows_by_table


def assert_stored_by_category(rows: list[dict], tables: dict) -> None:
    category_ids = (
        row["owner"]
        for table_rows in with_owners(tables).values()
        for row in table_rows
    )
    expected = [
        dict(
            table_name=name,
            id=id,
            category_id=category_id,
            checksum=zlib.crc32(line.encode()),
        )
        for (name, id, line), category_id in zip(
            map(dict.values, model.dump_catalog(tables)), category_ids
        )
    ]
    assert_same_rows(rows, expected, ignore=["location"])
    for table_rows in model.group_by(rows, "table_name").values():
        rows_by_location = model.group_by(table_rows, "location")
        for category_rows in model.group_by(table_rows, "category_id").values():
            colocated_count = sum(
                len(rows_by_location[location])
                for location in set(model.column_values(category_rows, "location"))
            )
            assert colocated_count - len(category_rows) <= max(
                1000, len(table_rows) // 5
            )


@pytest.fixture(scope="module")
def uneven(tmp_path_factory):
    """Write a skewed catalog (1 to 4,000 pages per category) with orphans in every child table."""
    page_counts = [1, 450, 1, 499, 4000, 2, 900, 3, *range(1, 100)]
    category_ids = [
        category_id
        for category_id, count in enumerate(page_counts, -3)
        for _ in range(count)
    ]
    row_ids = range(len(category_ids))
    return write_tables(
        tmp_path_factory.mktemp("un even"),
        category=[catalog_row(CATEGORY, id=id, url=f"c{id}") for id in range(150)],
        product_page=[
            catalog_row(PAGE, id=n, category_id=category_ids[n], url=f"{n}")
            for n in row_ids
        ],
        product=[
            catalog_row(PRODUCT, id=n, page_id=n + 9, url=f"{n + 9}") for n in row_ids
        ],
        product_size=[
            catalog_row(SIZE, id=n, product_id=n * n % 12_000) for n in row_ids
        ],
    )


@pytest.fixture(scope="module")
def shelved(spark, uneven, tmp_path_factory):
    output = tmp_path_factory.mktemp("shel ved")
    with watching_writes(assert_scalable):
        df = storage.store_catalog_by_category(
            without_broadcasts(spark), uneven, output
        )
    return output, collect_rows(df)


def test_partitioning_preserves_rows_and_limits_read_amplification(
    spark, uneven, shelved
):
    assert_stored_by_category(shelved[1], read_tables(uneven))


def test_partitioning_handles_sample_edge_case_and_empty_tables(spark, folder):
    rows = collect_rows(storage.store_catalog_by_category(spark, folder))
    assert_stored_by_category(rows, read_tables(folder))


def test_category_filter_scans_small_fraction_of_each_table(spark, uneven, shelved):
    tables, plans = read_tables(uneven), []
    for table, df in read_categories(TableStore(spark, shelved[0]), [60]).items():
        assert "EqualTo(owner,60)" in get_executed_plan(df).toString()
        assert 0 < count_scanned_rows(df) <= len(tables[table.name]) / 5
    with watching_writes(lambda df: plans.append(get_executed_plan(df).toString())):
        records = collect_rows(feeds.export_feed(spark, shelved[0], category_ids=[60]))
    assert plans[0].count("EqualTo(owner,60)") == 3
    assert_same_rows(
        records, collect_rows(feeds.export_feed(spark, uneven, category_ids=[60]))
    )
    progress = run_sql(load_statements()["category_progress"], uneven).to_pylist()
    expected = [row for row in progress if row["category_id"] in (-2, 60)]
    assert_same_rows(
        collect_rows(reports.category_progress(spark, shelved[0], [-2, 60, 999])),
        expected,
    )


def test_bloom_filters_skip_files_without_matching_url(spark, shelved):
    matches_df = storage.find_url(spark, shelved[0], "9000")
    assert 0 < count_scanned_rows(matches_df) < 5000
    assert {row[:2] for row in matches_df.collect()} == {
        (PAGE.name, 9000),
        (PRODUCT.name, 8991),
    }
    assert count_scanned_rows(storage.find_url(spark, shelved[0], "9000.5")) == 0


def test_changes_are_visible_immediately_and_rewrite_only_affected_partitions(
    spark, shelved, tmp_path
):
    store = TableStore(spark, shelved[0], tmp_path)
    changes = {
        PAGE: [
            catalog_row(PAGE, id=-1, category_id=777),
            catalog_row(PAGE, id=0, category_id=60),
        ],
        PRODUCT: [
            catalog_row(PRODUCT, id=-1, page_id=-1),
            catalog_row(PRODUCT, id=5, page_id=14),
        ],
        SIZE: [
            catalog_row(SIZE, id=-1, product_id=-1),
            catalog_row(SIZE, id=-2, product_id=9000),
        ],
    }
    store.merge_all(
        {table: spark.createDataFrame(changes[table], table.ddl) for table in changes}
    )
    store.delete(PAGE, spark.range(10, 11))
    store.commit()
    current = written(spark, tmp_path)
    for table, rows in read_categories(store, [-2, 60, 777]).items():
        expected = [
            row
            for row in with_owners(current)[table.name]
            if row["owner"] in (-2, 60, 777)
        ]
        assert_same_rows(collect_rows(rows), expected, ignore=["owner"])

    rows = collect_rows(storage.store_catalog_by_category(spark, tmp_path, tmp_path))
    assert_stored_by_category(rows, current)
    original_locations = set(model.column_values(shelved[1], "location"))
    assert sum(row["location"] in original_locations for row in rows) > 0.7 * len(rows)


def test_bucketed_tables_are_joined_and_grouped_without_shuffle(spark, odd, tmp_path):
    storage.bucket_catalog(spark, odd, tmp_path / "it's", buckets=3)
    session = without_broadcasts(spark)
    ((shuffle_schema, _),) = find_shuffles(
        reports.category_progress(session, tmp_path / "it's")
    )
    assert shuffle_schema.startswith("struct<category_id:bigint,sum")
    size_df = read_table(session, tmp_path / "it's", SIZE)
    joined_df = feed.with_sizes(session.range(5).toDF("product_id"), size_df)
    assert [schema for schema, _ in find_shuffles(joined_df)] == [
        "struct<product_id:bigint>"
    ]
    for name, rows in written(session, tmp_path / "it's").items():
        assert_same_rows(rows, read_tables(odd)[name])
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("bitmap_rows", [snapshots.BITMAP_ROWS, 200])
def test_latest_fetches_include_ties_without_shuffling_html(
    spark, tmp_path, monkeypatch, bitmap_rows
):
    log = make_edge_case_shop()[SNAPSHOT.name]
    for part in range(5):
        write_file(tmp_path / f"{part}.parquet", SNAPSHOT.name, log[part::5])
    monkeypatch.setattr(snapshots, "SMALL_LOG_BYTES", 0)
    monkeypatch.setattr(snapshots, "BITMAP_ROWS", bitmap_rows)
    latest_df = snapshots.get_latest_fetches(spark.read.parquet(str(tmp_path)))
    assert not any("html" in schema for schema, _ in find_shuffles(latest_df))
    versions = model.group_by(log, "url", "state")
    latest_times = {
        key: max(model.column_values(rows, "fetched_at"))
        for key, rows in versions.items()
    }
    expected = [
        row
        for row in log
        if row["fetched_at"] == latest_times[row["url"], row["state"]]
    ]
    assert len(latest_times) < len(expected) < len(log) > 200
    assert_same_rows(collect_rows(latest_df), expected)


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet so that any job reading them fails."""
    for file in files:
        file.write_bytes(b"not Parquet")


def test_view_reads_each_log_file_once_and_includes_late_rows(spark, odd, tmp_path):
    log = read_tables(odd)[SNAPSHOT.name]
    folder = Path(write_tables(tmp_path / "a shop"))
    for part in range(3):
        write_file(
            folder / f"html_snapshot.parquet/[{part}].parquet",
            SNAPSHOT.name,
            log[part::3],
        )
        current = collect_rows(
            documents.refresh_current_documents(spark, folder, folder)
        )
        corrupt_files(folder.glob("html_snapshot.parquet/*"))
    assert_same_rows(
        current, run_sql(load_statements()["latest_snapshots"], odd).to_pylist()
    )
    store = TableStore(without_broadcasts(spark), folder)
    shuffles = find_shuffles(
        read_current_documents(store, store.spark.sql("SELECT 'a' AS url"))
    )
    assert all(
        "LeftSemi" in child_plan for schema, child_plan in shuffles if "html" in schema
    )


def test_second_cycle_scrapes_old_documents_without_rereading_log_files(
    spark, tmp_path
):
    def write_snapshot(filename: str, url: str, html: str) -> None:
        snapshot = dict(url=url, html=html, fetched_at=at_hour(0), state="initial")
        write_file(
            tmp_path / "html_snapshot.parquet" / filename, SNAPSHOT.name, [snapshot]
        )

    folder = write_tables(
        tmp_path, category=[catalog_row(CATEGORY, url="bags", last_page=1)]
    )
    write_snapshot(
        "1.parquet", f"{model.BASE_URL}/tote", "<p class=ContentAreaWrapper>"
    )
    documents.refresh_current_documents(spark, folder, folder)
    corrupt_files(tmp_path.glob("html_snapshot.parquet/*"))
    listing_html = (
        "<p class=CategoryProducts><b class=InfoArea><i class=ImageArea><a href=/tote>"
    )
    write_snapshot("2.parquet", "bags", listing_html)
    (page,) = crawl.crawl_cycle(spark, folder, folder).collect()
    assert (page.url, page.is_done) == (f"{model.BASE_URL}/tote", True)
