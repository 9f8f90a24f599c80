"""Tests for the web and database sources and the CLI. No test opens a connection."""

import io
import json
import os
from urllib.error import HTTPError
from urllib.parse import quote

from shelfline.__main__ import main
from shelfline.plans import documents, queues
from shelfline.schemas import CATEGORY, PAGE, PRODUCT
from shelfline.site import SHOP
from shelfline.sources import web
from tests.support.model import BASE_URL
from tests.support.tables import (
    assert_same_rows,
    catalog_row,
    at_hour,
    collect_rows,
    write_tables,
)


def test_html_files_load_as_snapshots(spark, tmp_path):
    url = f"{BASE_URL}/я?q=a+b c&x=%41"
    file = tmp_path / quote(url, safe="+")
    file.write_bytes("<p>да".encode()[:-1])
    os.utime(file, (at_hour(0).timestamp(),) * 2)
    expected = dict(
        url=url,
        html="<p>д\N{REPLACEMENT CHARACTER}",
        fetched_at=at_hour(0),
        state="initial",
    )
    assert_same_rows(
        collect_rows(documents.load_html_files(spark, tmp_path)), [expected]
    )


def test_fetch_leaves_only_failed_urls_in_frontier(spark, tmp_path):
    urls = [
        f"{BASE_URL}/up",
        f"{BASE_URL}/down",
        "file:///made-up/secret",
        "https://shop.example.evil.example/",
    ]
    folder = write_tables(
        tmp_path,
        category=[
            catalog_row(CATEGORY, id=n, url=url, last_page=1)
            for n, url in enumerate(urls)
        ],
        product_page=[catalog_row(PAGE, url=urls[0])],
    )

    def fake_visit(url):
        if url.endswith("down"):
            raise TimeoutError
        return {"initial": "<p>up"}

    outcomes = queues.fetch_pending_urls(
        spark, folder, folder, visit=fake_visit
    ).collect()
    assert sorted(outcomes) == sorted(
        [
            (urls[0], "initial", 5, None),
            (urls[1], "initial", None, "TimeoutError()"),
            *((url, "initial", None, "outside the shop") for url in urls[2:]),
        ]
    )
    pending = queues.fetch_frontier(spark, folder).select("url", "reason").collect()
    assert set(pending) == {(url, "no_html") for url in urls[1:]}


def test_http_error_body_is_returned_and_decoded_as_utf8(monkeypatch):
    def raise_not_found(request, timeout):
        assert request.full_url == "https://shop.example/%D1%8F%20x?a=%41&b='"
        raise HTTPError(
            request.full_url, 404, "", {}, io.BytesIO("нет".encode() + b"\xff")
        )

    monkeypatch.setattr(web, "urlopen", raise_not_found)
    assert web.http_visit("https://shop.example/я x?a=%41&b='") == {
        "initial": "нет\N{REPLACEMENT CHARACTER}"
    }


def test_browser_captures_html_before_and_after_click(monkeypatch):
    class FakeBrowser:
        def get(self, url):
            self.page_source = "loading"

        def find_elements(self, by, selector):
            was_loading, self.page_source = self.page_source == "loading", "front"
            return [] if was_loading else [self]

        def click(self):
            self.page_source = "back"

    monkeypatch.setattr(web, "PICTURE_SWAP_SECONDS", 0)
    assert web.render_page(FakeBrowser(), "url", "ready", "thumbnail") == {
        "initial": "front",
        "thumb2": "back",
    }
    assert (
        web.css_selector(SHOP.rules["has_second_thumb"])
        == '*[id="ProductThumbBar"] > li:nth-child(2) > img'
    )


def test_cli_passes_parameters_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfline.__main__.build_session", lambda: spark)
    snapshot = dict(
        url="u", html="<a class=tile href=/1>", fetched_at=at_hour(0), state="initial"
    )
    folder = write_tables(
        tmp_path,
        product=[catalog_row(PRODUCT, price_cleaned="2€")],
        html_snapshot=[snapshot],
    )
    main(
        [
            "reprice_products",
            folder,
            "--course",
            "1.5",
            "--margin",
            "10",
            "--save",
            f"{folder}/prices",
        ]
    )
    assert spark.read.parquet(f"{folder}/prices").first().price == "13"

    rule = {
        "steps": [{"classes": "tile"}],
        "take": "attribute",
        "attribute": "href",
        "every": True,
    }
    (tmp_path / "site.json").write_text(
        json.dumps({"base_url": "https://other.example", "rules": {"hrefs": rule}})
    )
    main(
        [
            "extract_product_links",
            folder,
            "--site",
            f"{folder}/site.json",
            "--save",
            f"{folder}/links",
        ]
    )
    assert spark.read.parquet(f"{folder}/links").collect() == [
        ("u", "https://other.example/1")
    ]
