"""Tests for URLs that share a streaming state key. All pages are synthetic test data."""

import pytest
from pyspark.sql.streaming import StreamingQuery

from shelfline.jobs import get_all_jobs
from shelfline.schemas import PAGE
from shelfline.streaming import registers
from tests.support.tables import (
    catalog_row,
    at_hour,
    collect_rows,
    write_file,
    write_tables,
)


def make_snapshot(page_id: int, hour: int, size_html: str) -> dict:
    html = f"<div class='ContentAreaWrapper ICVariationSelect'>{size_html}"
    return dict(url=str(page_id), html=html, fetched_at=at_hour(hour), state="initial")


@pytest.mark.parametrize(
    "name",
    [
        "stream_full_crawl",
        "stream_discover_and_scrape",
    ],
)
def test_urls_sharing_state_keys_keep_independent_state(
    spark, tmp_path, monkeypatch, name
):
    queries = []
    monkeypatch.setattr(registers, "STATE_LANES", 2)
    monkeypatch.setattr(StreamingQuery, "stop", lambda query: queries.append(query))
    data_dir = write_tables(
        tmp_path,
        product_page=[
            catalog_row(PAGE, id=page_id, url=str(page_id)) for page_id in range(20)
        ],
        html_snapshot=[
            make_snapshot(page_id, 5, "<li><button>M") for page_id in range(20)
        ],
    )
    get_all_jobs()[name](spark, data_dir, data_dir)

    sold_out_html = "<li class=disabled><button>M"
    new_snapshots = [
        make_snapshot(1, 4, sold_out_html),
        make_snapshot(2, 6, sold_out_html),
        make_snapshot(3, 4, "<li><button>L"),
    ]
    write_file(
        tmp_path / "html_snapshot.parquet" / "1.parquet", "html_snapshot", new_snapshots
    )
    rows = collect_rows(get_all_jobs()[name](spark, data_dir, data_dir))

    expected = {str(page_id): (1, 1) for page_id in range(20)} | {
        "2": (1, 0),
        "3": (2, 2),
    }
    assert {
        row["url"]: (row["sizes"], row["available_sizes"]) for row in rows
    } == expected
    assert [
        query.lastProgress["stateOperators"][0]["numRowsTotal"] for query in queries
    ] == [2, 2]
