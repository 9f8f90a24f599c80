"""Tests for table storage, commits and scratch space."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from shelfline.schemas import CATEGORY, PAGE, SIZE, Table
from shelfline.session import materialize, scratch_scope
from shelfline.sources.store import TableStore
from tests.support.tables import catalog_row, write_tables


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "in put",
        category=[catalog_row(CATEGORY, id=1)],
        product_page=[catalog_row(PAGE, id=2, category_id=1)],
        product_size=[catalog_row(SIZE, id=id, value="stored") for id in range(5)],
    )


def test_uncommitted_writes_are_invisible_to_readers(spark, source, tmp_path):
    store = TableStore(spark, source, tmp_path / "output")
    for table in (CATEGORY, PAGE):
        store.replace(table.name, store.read(table).filter("false"))
    before = TableStore(spark, source, tmp_path / "output")
    store.commit()
    after = TableStore(spark, tmp_path / "output")
    assert [before.read(table).count() for table in (CATEGORY, PAGE, SIZE)] == [1, 1, 5]
    assert [after.read(table).count() for table in (CATEGORY, PAGE, SIZE)] == [0, 0, 5]


def test_reused_output_folder_reflects_input_updates(spark, source, tmp_path):
    crawler = TableStore(spark, source, source)
    crawler.publish({SIZE: crawler.read(SIZE).filter("id < 3")})
    TableStore(spark, source, tmp_path / "exports").publish({"report": spark.range(1)})
    crawler.publish({SIZE: crawler.read(SIZE).filter("id < 2")})
    exporter = TableStore(spark, source, tmp_path / "exports")
    assert (exporter.read(SIZE).count(), exporter.read("report").count()) == (2, 1)


def test_publish_is_atomic_on_write_failure(spark, source):
    store = TableStore(spark, source, source)
    failing_df = store.read(PAGE).filter("assert_true(id < 0) IS NULL")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.publish(
            {CATEGORY: store.read(CATEGORY).filter("false"), PAGE: failing_df}
        )
    assert TableStore(spark, source).read(CATEGORY).count() == 1


def test_concurrent_commit_is_rejected(spark, source):
    first, second = (TableStore(spark, source, source) for _ in range(2))
    first.commit(writer="first")
    with pytest.raises(FileExistsError):
        second.commit(writer="second")
    assert TableStore(spark, source, source).notes == {"writer": "first", "written": {}}


def test_merge_appends_when_table_has_no_key(spark, source):
    store = TableStore(spark, source)
    log = Table("log", "id bigint")
    store.declare(log)
    for _ in range(2):
        store.merge(log, spark.range(2))
    assert sorted(row.id for row in store.read(log).collect()) == [0, 0, 1, 1]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not file.exists()
