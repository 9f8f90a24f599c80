"""Tests for layout learning after a redesign, on sample data and a synthetic three-layout shop."""

import json
import random
from collections import Counter

import pytest

from shelfline.operators import wrappers
from shelfline.operators.elements import MAX_DEPTH, with_elements
from shelfline.operators.layouts import cluster_documents
from shelfline.operators.rule_learning import learn_rules
from shelfline.plans.redesign import (
    adopt_redesigned_products,
    scrape_redesigned_products,
)
from shelfline.schemas import PAGE, PRODUCT, REDESIGN_SNAPSHOT, SIZE
from shelfline.site import SHOP
from shelfline.sources.store import TableStore
from tests.support import model
from tests.support.dom import parse
from tests.support.plans import (
    assert_scalable,
    get_executed_plan,
    watching_writes,
    without_broadcasts,
)
from tests.support.tables import (
    assert_same_catalog,
    catalog_row,
    at_hour,
    read_tables,
    collect_rows,
    write_tables,
    written,
)


def extract_visible_fields(url: str, html: str) -> dict:
    """Extract a sample document's visible fields using its captions rather than class names."""
    body = parse(html).select("body > div")
    (main,) = (block for block in body if "Описание" in block.visible_text())
    blocks, fields = main.children(), {"url": url}

    def get_first_text(elements) -> str:
        return next((element.visible_text() for element in elements), "")

    title = html.partition("<title>Магазин: ")[2].partition("</title>")[0]
    fields["name"] = parse(title).visible_text()
    fields["manufacturer"] = get_first_text(
        block for block in blocks if block.tag == "span"
    )
    fields["colors"] = get_first_text(
        b.children()[1] for b in blocks if b.visible_text().startswith("Цвет:")
    )
    div_children = [
        child for block in blocks if block.tag == "div" for child in block.children()
    ]
    spans = [
        child
        for child in div_children
        if child.tag == "span" and "class" in child.attributes
    ]
    prices = [span for span in spans if not span.children()]
    fields["price"] = get_first_text(
        price for price in prices if price.visible_text() != "4,90 €"
    )
    (description_parts,) = (
        block.children()[1:] for block in blocks if block.select("h2")[:1]
    )
    fields["description_text"] = get_first_text(description_parts)
    fields["description_html"] = "".join(
        html[part.start : part.end] for part in description_parts
    )
    pictures = (img for b in blocks for img in b.children() if img.tag == "img")
    sources = [
        src for img in pictures if not (src := img.attributes["src"]).startswith("/t/")
    ]
    fields["front_picture"] = sources and model.urljoin(url, sources[0].strip())
    options = (
        b.select("span > a") + b.select("li > button")
        for b in blocks
        if not b.select("h2")
    )
    groups = ([option.visible_text() for option in group] for group in options)
    labels = next(
        (group for group in groups if group not in ([], ["1"], ["1", "2"])), []
    )
    return fields | {
        "labels": sorted(set(labels)),
        "template": main.attributes["class"],
    }


def test_both_sample_layouts_are_learned_and_extracted_accurately(
    spark, sample, tmp_path
):
    rows = model.index_by_url(
        collect_rows(scrape_redesigned_products(spark, sample, tmp_path))
    )
    log = {"html_snapshot": read_tables(sample)[REDESIGN_SNAPSHOT.name]}
    documents, clicked_documents = (
        model.current(log, state) for state in ("initial", "thumb2")
    )

    def is_complete(html: str | None) -> bool:
        return bool(html) and html.endswith("</html>") and "Описание" in html

    match_counts = Counter()
    template_counts = Counter()
    for url in filter(lambda url: is_complete(documents[url]), documents):
        fields, row = extract_visible_fields(url, documents[url]), rows.pop(url)
        back_picture = (
            is_complete(clicked_documents.get(url))
            and extract_visible_fields(url, clicked_documents[url])["front_picture"]
        )
        expected = model.clean_content(fields | {"back_picture": back_picture}) | {
            "size_labels": fields["labels"]
        }
        template_counts[row["layout"], fields["template"]] += 1
        match_counts.update(
            {
                (row["layout"], name): row[name] == value
                for name, value in expected.items()
            }
        )
    layout_counts = {layout: count for (layout, _), count in template_counts.items()}
    assert not rows and len(template_counts) == len(layout_counts) == 2
    assert not {
        key: count
        for key, count in match_counts.items()
        if count < 0.98 * layout_counts[key[0]]
    }

    store = TableStore(spark, tmp_path)
    learned_fields = {
        (row.layout, row.field) for row in store.read("layout_rule").collect()
    }
    assert learned_fields == {
        (layout, field) for layout in layout_counts for field in wrappers.FIELDS
    }
    assert (
        store.read("redesign_error").count() == len(documents) - template_counts.total()
    )
    name_scores = store.read("layout_agreement").filter("field = 'name'").collect()
    assert len(name_scores) == 2 and all(
        row.tested > 20 and row.agreement > 0.8 for row in name_scores
    )


def test_individual_rules_are_relearned_when_ready_rule_never_matches(spark, sample):
    store = TableStore(spark, sample)
    rules_df = learn_rules(store.read(PRODUCT), store.read(REDESIGN_SNAPSHOT), SHOP)
    rules_by_field = {row.field: row for row in rules_df.collect()}
    assert all(row.broken > 300 and row.rule for row in rules_by_field.values())
    assert (
        json.loads(rules_by_field["ready"].rule)["take"] == "exists"
        and rules_by_field["name"].agreement > 0.6
    )


# Pages differ in their tags or only in their classes. Each has a unique class and decoy elements.
BLOCK_TEMPLATES = [
    '<{heading} class="box name{k}">{name}</{heading}>',
    '<p class="box"><b itemprop=brand>{manufacturer}</b><b>Shop</b></p>',
    '<div class="box post{k}"><i class=sum>4,90 €</i></div>',
    '<div class="offer{k} box"><s>9,00 €</s><i class=sum>{price}</i></div>',
    '<div class="small{k}"><img src=/small.jpg></div>',
    '<div class="large{k}"><img src={picture}></div>',
    '<div class="text{k}"><h2>About</h2><div>{description}</div></div>',
    '<ul class="count{k}"><li class=gone><button>1</ul><ul class="box sizes{k}">{sizes}</ul>',
]
SOLD_OUT_MARKUP = [
    "<li class=gone><button>",
    "<li><button disabled>",
    "<li><button class='x y'>",
]


def make_synthetic_page(layout: int, page_id: int, values: dict, picture: str) -> str:
    tags = [SOLD_OUT_MARKUP[layout], "<li><button>"]
    sizes = "".join(
        tags[is_available] + label for label, is_available in values["sizes"].items()
    )
    blocks = "".join(
        random.Random(page_id).sample(BLOCK_TEMPLATES, len(BLOCK_TEMPLATES))
    )
    decoy = f'<aside><h1 class="box name{layout}">Other</h1></aside>'
    page = f'<html><body class="page{page_id}">{decoy}<main class="shop{layout}">{blocks}</main></html>'
    return page.format(
        **values
        | dict(k=layout, heading=f"h{1 + layout // 2}", sizes=sizes, picture=picture)
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Return a folder with a partly stale catalog, and the expected values for each URL."""
    rng, expected_by_url = random.Random(0), {}
    tables = {table.name: [] for table in (PAGE, PRODUCT, SIZE, REDESIGN_SNAPSHOT)}

    def add_snapshot(
        url: str, html: str | None, hour: int = 1, state: str = "initial"
    ) -> None:
        row = dict(url=url, html=html, fetched_at=at_hour(hour), state=state)
        tables[REDESIGN_SNAPSHOT.name].append(row)

    for n in range(180):
        url, labels = f"https://s/p/{n}", rng.sample(["S", "M", "L", "XL", "42"], n % 5)
        sizes = {label: rng.random() < 0.6 for label in labels}
        values = dict(name=f"Bag {n}", manufacturer=f"Maker {n % 7}", price=f"{n},50 €")
        values |= dict(description=f"<p>Holds {n} litres", colors="", sizes=sizes)
        if n in (1, 3):
            values = dict.fromkeys(values, "") | {"sizes": {}}
        add_snapshot(
            url,
            make_synthetic_page(n % 3, n, values | {"name": "Older"}, "a.jpg"),
            hour=0,
        )
        add_snapshot(url, make_synthetic_page(n % 3, n, values, f"{n}.jpg"))
        add_snapshot(
            url, make_synthetic_page(n % 2, n, values, f"{n}b.jpg"), state="thumb2"
        )
        pictures = dict(front_picture=f"{url}.jpg", back_picture=f"{url}b.jpg", url=url)
        descriptions = dict(
            description_html=(html := values["description"]), description_text=html[3:]
        )
        expected_by_url[url] = (
            model.clean_content(values | pictures | descriptions),
            values["sizes"],
        )
        tables[PAGE.name].append(catalog_row(PAGE, id=n, url=url))
        if n % 2 == 0:
            stale_values = {"price_cleaned": "1.00€"} if rng.random() < 0.6 else {}
            product = catalog_row(
                PRODUCT,
                id=n,
                page_id=n,
                url=url,
                **expected_by_url[url][0] | stale_values,
            )
            tables[PRODUCT.name].append(product)
            for index, (label, is_available) in enumerate(sizes.items()):
                was_available = is_available != (rng.random() < 0.2)
                size = dict(
                    id=10 * n + index,
                    product_id=n,
                    value=label,
                    available=was_available,
                )
                tables[SIZE.name].append(size)
    complete_html = make_synthetic_page(0, 0, values, "a.jpg")
    for url, html in dict(
        null=None, empty="", busy="<html><h1>503</html>", cut=complete_html[:-9]
    ).items():
        add_snapshot(url, html)
    add_snapshot("only clicked", complete_html, state="thumb2")
    return write_tables(tmp_path_factory.mktemp("shop"), **tables), expected_by_url


@pytest.fixture(scope="module")
def learned(spark, shop, tmp_path_factory):
    output = tmp_path_factory.mktemp("learned")
    with watching_writes(assert_scalable):
        scrape_redesigned_products(without_broadcasts(spark), shop[0], output)
    return output


def test_three_layouts_are_detected_and_extracted_exactly(spark, shop, learned):
    store, (_, expected_by_url) = TableStore(spark, learned), shop
    rows = collect_rows(store.read("redesigned_product"))
    assert len(rows) == len(expected_by_url)
    assert len({(row["layout"], int(row["name_url"]) % 3) for row in rows}) == 3
    for row in rows:
        content, sizes = expected_by_url[row["url"]]
        assert model.pick(row, *content) == content and row["size_labels"] == sorted(
            sizes
        )
        assert row["available_labels"] == sorted(filter(sizes.get, sizes))
    sizes = {
        (url, *size)
        for url, (_, availability) in expected_by_url.items()
        for size in availability.items()
    }
    assert sorted(store.read("redesigned_size").collect()) == sorted(sizes)
    errors = dict(store.read("redesign_error").collect())
    assert errors == dict(
        null="no_html", empty="no_html", busy="not_ready", cut="cut_off"
    )


def test_only_layouts_meeting_min_agreement_update_catalog(
    spark, shop, learned, tmp_path
):
    tables = read_tables(shop[0])
    expected_by_url = shop[1]
    adopt_redesigned_products(spark, learned, tmp_path / "wary", min_agreement=1.1)
    assert_same_catalog(written(spark, tmp_path / "wary"), tables)
    assert adopt_redesigned_products(spark, learned, tmp_path / "usual").count() == len(
        expected_by_url
    )
    scrapes = [
        (p["id"], p["url"], model.NOW, *expected_by_url[p["url"]])
        for p in tables[PAGE.name]
    ]
    assert_same_catalog(
        written(spark, tmp_path / "usual"), model.upsert_scrapes(tables, scrapes)
    )


def test_nothing_is_learned_without_stored_products(spark, shop, tmp_path):
    log = read_tables(shop[0])[REDESIGN_SNAPSHOT.name][:9]
    folder = write_tables(tmp_path, redesign_snapshot=log)
    assert not scrape_redesigned_products(spark, folder, folder).count()
    assert TableStore(spark, folder).read("redesign_error").count() == 3


def test_clustering_handles_unclosed_tags_and_null_html(spark):
    pages = [
        ("deep", "<b>" * 20_000),
        ("deeper", "<b>" * 30_000),
        ("null", None),
        ("text", "{}"),
    ]
    documents_df = spark.createDataFrame(pages, "url string, html string")
    element_counts = with_elements(documents_df).selectExpr("size(elements)").collect()
    assert [count for count, in element_counts] == [MAX_DEPTH, MAX_DEPTH, 0, 0]
    clusters = dict(cluster_documents(documents_df).collect())
    assert (
        clusters["deep"] == clusters["deeper"] != clusters["null"] == clusters["text"]
    )


def test_lsh_banding_avoids_interpreted_lambdas(spark):
    layouts = ["<div class=a><p>", "<ul id=b><li>", ""]
    pages = [(str(page_id), layouts[page_id % 3]) for page_id in range(9)]
    plans = []
    with watching_writes(lambda df: plans.append(get_executed_plan(df).toString())):
        clusters_df = cluster_documents(
            spark.createDataFrame(pages, "url string, html string")
        )
    assert not any("array_min(transform" in plan for plan in plans)
    assignments = {(int(url) % 3, cluster) for url, cluster in clusters_df.collect()}
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 3
