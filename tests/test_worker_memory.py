"""Tests that a Python worker's peak memory does not grow with the number of documents per task."""

import tracemalloc

import pytest

from shelfline.functions.markup import RuleMatcher
from shelfline.jobs import get_all_jobs
from shelfline.schemas import CATEGORY, PAGE
from shelfline.site import SHOP
from tests.support.tables import catalog_row, at_hour, write_tables

# Synthetic page that serves as both a listing page and a product page.
LONG_PAGE = (
    "<p class=CategoryProducts><b class=InfoArea><i class=ImageArea><a href=/{link}></a></p>"
    "<div class='ContentAreaWrapper ICVariationSelect'><li><button>M</button></li>"
    + "x" * 200_000
)
URLS = [f"/page/{page_number}" for page_number in range(40)]


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("long_pages"),
        category=[
            catalog_row(CATEGORY, id=category_id, url=url)
            for category_id, url in enumerate(URLS)
        ],
        product_page=[
            catalog_row(PAGE, id=page_id, url=url) for page_id, url in enumerate(URLS)
        ],
        html_snapshot=[
            dict(
                url=url,
                html=LONG_PAGE.format(link=hour),
                fetched_at=at_hour(hour),
                state="initial",
            )
            for url in URLS
            for hour in range(2)
        ],
    )


@pytest.mark.parametrize(
    "name, rows_per_url",
    [
        ("stream_size_availability", 1),
        ("listing_churn", 2),
        ("resume_crawl_cycle", 1),
        ("stream_category_refresh", 1),
        ("extract_sizes", 1),
    ],
)
def test_arrow_input_batches_stay_within_size_limit(
    spark, long_pages, monkeypatch, name, rows_per_url
):
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_check)
    assert get_all_jobs()[name](session, long_pages).count() == rows_per_url * len(URLS)


def test_matcher_memory_stays_bounded_with_long_tags():
    matcher = RuleMatcher([SHOP.rules["ready"]])
    tracemalloc.start()
    try:
        for i in range(200):
            # Synthetic inline image (data URI).
            html = f"<img src='data:{i}{'A' * 100_000}'><p class=ContentAreaWrapper>"
            assert matcher.values(html, "") == [True]
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
