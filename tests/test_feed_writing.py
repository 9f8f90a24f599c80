"""Test writing feed files to storage."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators import feed
from shelfline.plans import feeds
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE
from shelfline.sources import feed_files
from shelfline.sources.files import SharedPath
from shelfline.sources.mounted import write_lines
from shelfline.sources.store import TableStore
from tests.support import model
from tests.support.plans import get_executed_plan, watching_writes
from tests.support.tables import (
    catalog_row,
    read_tables,
    collect_rows,
    read_text_files,
    write_tables,
)


def test_tasks_write_complete_files_and_report_sizes(spark, tmp_path):
    lines_df = spark.range(0, 6000, 1, 2).selectExpr(
        "concat('feed=', id div 1500, '/part.csv') AS path",
        "concat(id, repeat('я', 1000)) AS line",
    )
    folder = tmp_path / "two words"
    files = collect_rows(write_lines(lines_df, str(folder)).orderBy("path"))
    assert len(files) == len(list(folder.glob("*/*"))) == 4
    for index, file in enumerate(files):
        ids = range(1500 * index, 1500 * (index + 1))
        expected = "".join(f"{id}{'я' * 1000}\n" for id in ids).encode()
        assert (folder / file["path"]).read_bytes() == expected and file[
            "length"
        ] == len(expected)
    with pytest.raises(FileExistsError):
        write_lines(lines_df, str(folder))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_publish_skips_read_back_on_mounted_storage(
    spark, odd, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(SharedPath, "mounted", lambda _: None)
    listed_folders = []
    list_parts = feed_files.list_parts

    def list_parts_spy(session, folder: str, sealed: bool):
        listed_folders.append(folder)
        return list_parts(session, folder, sealed)

    monkeypatch.setattr(feed_files, "list_parts", list_parts_spy)
    manifest = collect_rows(
        feeds.publish_category_feeds(spark, odd, tmp_path, part_records=10)
    )
    assert bool(listed_folders) != is_mounted

    expected_feeds = model.current_feeds(read_tables(odd))
    csv_by_category = {
        row["category_id"]: read_text_files(f"{tmp_path}/{row['location']}/*.csv")
        for row in manifest
    }
    assert csv_by_category == {
        id: model.to_csv_text(records) for id, (_, records) in expected_feeds.items()
    }
    manifest_df = spark.read.parquet(f"{tmp_path}/published/{feed_files.MANIFEST}")
    assert feed_files.find_manifest_mismatches(
        manifest_df, f"{tmp_path}/published"
    ).isEmpty()


def test_per_file_sums_accumulate_across_batches(spark, tmp_path):
    lines_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id", "string(id div 2500) AS path", "repeat('я', 1000) AS line"
    )
    files_df = write_lines(
        lines_df, str(tmp_path / "files"), total=F.col("id"), none=F.lit(0)
    )
    sums = [
        (file["total"], file["none"]) for file in collect_rows(files_df.orderBy("path"))
    ]
    assert sums == [
        (sum(range(6000)[start : start + 2500]), 0) for start in (0, 2500, 5000)
    ]


def test_checksummed_write_builds_records_once_without_range_partitioning(
    spark, odd, tmp_path
):
    blocks_df = feeds.build_category_blocks(TableStore(spark, odd), "", 70, 500)
    plans = []
    with watching_writes(lambda df: plans.append(get_executed_plan(df).toString())):
        manifest_df = feed_files.write_feeds(
            blocks_df, ["category_id"], f"{tmp_path}/a", 10, sealed=True
        )
    assert "".join(plans).count("Generate posexplode") == 1
    assert "rangepartitioning" not in "".join(plans)
    checksums = manifest_df.select("category_id", "checksum").collect()
    assert sorted(checksums) == sorted(
        feed.compute_feed_checksums(blocks_df, "category_id").collect()
    )


def test_quotes_in_any_field_produce_valid_csv(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        category=[catalog_row(CATEGORY)],
        product_page=[catalog_row(PAGE)],
        product=[
            catalog_row(
                PRODUCT, **{name: f'"{name}","' for name in feed.PRODUCT_COLUMNS}
            )
        ],
        product_size=[catalog_row(SIZE, value='32"')],
    )
    feed_params = ('"any"', 70, 500)
    blocks_df = feeds.build_category_blocks(TableStore(spark, folder), *feed_params)
    records = (
        feed.build_csv_records(blocks_df, "category_id").orderBy("record_no").collect()
    )
    expected = model.feed(read_tables(folder), records[0].category_id, feed_params)
    assert len(records) == 6
    assert "".join(f"{record.csv_record}\n" for record in records) == model.to_csv_text(
        expected
    )


def test_quotes_are_escaped_per_block_not_per_record(spark, odd):
    blocks_df = feeds.build_category_blocks(TableStore(spark, odd), "", 70, 500)
    per_record_plan, per_block_plan = (
        get_executed_plan(feed.build_csv_records(blocks_df))
        .toString()
        .split("Generate posexplode")
    )
    escape_expr = ', ", "")'
    assert escape_expr in per_block_plan and escape_expr not in per_record_plan
