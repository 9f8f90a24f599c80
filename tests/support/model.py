"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL.

Tables are lists of dicts. Each ``@job`` function returns the expected rows for the job of that name.
"""

import csv
import io
import math
import re
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import combinations, count, pairwise
from urllib.parse import urljoin

from shelfline.operators.feed import CELLS, HEADER_RECORDS
from shelfline.schemas import CATALOG, CONTENT_COLUMNS
from tests.support.dom import parse

NOW = datetime(2024, 4, 1, tzinfo=UTC)
BASE_URL = "https://shop.example/ru"
SELECTORS = {
    "name": '.ICProductVariationArea [itemprop="name"]',
    "manufacturer": '.ICProductVariationArea [itemprop="manufacturer"]',
    "colors": ".ICVariationSelect .Headline.image .Bold.Value",
    "price": ".PriceArea .Price",
    "description": '.description[itemprop="description"]',
    "sizes": ".ICVariationSelect li > button",
    "picture": "#ICImageMediumLarge",
}
JOBS = {}


def job(function):
    JOBS[function.__name__] = lambda tables: list(function(tables))
    return function


def pick(row, *columns):
    return {column: row[column] for column in columns}


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys)].append(
            row
        )
    return groups


def index_by_url(rows):
    return {row["url"]: row for row in rows}


def generate_unused_ids(*existing_ids):
    used_ids = set().union(*existing_ids)
    return (candidate for candidate in count(10**6) if candidate not in used_ids)


def column_values(rows, column):
    return [row[column] for row in rows]


# HTML parsing


@cache
def is_ready(html):
    return bool(parse(html).select(".ContentAreaWrapper"))


@cache
def links_in(html):
    anchors = parse(html).select(".CategoryProducts .InfoArea .ImageArea > a")
    return {BASE_URL + anchor.attributes.get("href", "") for anchor in anchors}


@cache
def sizes_in(html):
    disabled = {
        b.visible_text()
        for b in parse(html).select(".ICVariationSelect li.disabled > button")
    }
    labels = {
        button.visible_text() for button in parse(html).select(SELECTORS["sizes"])
    }
    return {label: label not in disabled for label in labels}


@cache
def profile_of(url, html):
    def make_error_row(error):
        return dict(url=url, title=None, last_page=None, template=None, error=error)

    if not html:
        return make_error_row("no_html")
    last_page, template = 1, url
    if pager := parse(html).select('li > a[rel="next"]'):
        text = (len(pager) > 1 and pager[-2].leading_text() or "").strip()
        last_page = int(text) if re.fullmatch("[+-]?[0-9]+", text) else 0
        if last_page == 0 or not -(2**31) <= last_page < 2**31:
            return make_error_row("bad_pager")
        href_match = re.fullmatch(
            "(?is)(.*page=)[0-9]+", pager[0].attributes.get("href", "")
        )
        if not href_match:
            return make_error_row("bad_href")
        template = f"{BASE_URL}/{href_match[1]}"
    breadcrumbs = parse(html).select(
        'span[itemprop="itemListElement"] span[itemprop="name"]'
    )
    title_parts = [
        text for breadcrumb in breadcrumbs if (text := breadcrumb.leading_text())
    ][1:]
    if not title_parts:
        return make_error_row("no_title")
    return dict(
        url=url,
        title=",".join(title_parts),
        last_page=last_page,
        template=template,
        error=None,
    )


def extract_picture_url(url, html):
    images = parse(html).select(SELECTORS["picture"])
    src = images[0].attributes.get("src", "").strip() if images else ""
    return src and urljoin(url, src)


@cache
def raw_product(url, html, thumb_html):
    elements = {
        field: (parse(html).select(s) or [None])[0] for field, s in SELECTORS.items()
    }
    raw = {
        field: element.visible_text() if element else ""
        for field, element in elements.items()
    }
    description = elements["description"]
    has_thumb = bool(parse(html).select("#ProductThumbBar > li:nth-child(2) > img"))
    return raw | {
        "url": url,
        "description_text": raw["description"],
        "description_html": (
            html[description.start : description.end] if description else ""
        ),
        "front_picture": extract_picture_url(url, html),
        "has_second_thumb": has_thumb,
        "back_picture": extract_picture_url(url, thumb_html) if has_thumb else "",
    }


def clean_content(raw):
    price = (raw["price"] or "").replace(" ", "").replace(",", ".")
    raw = raw | {"name_url": raw["url"].rpartition("/")[2], "price_cleaned": price}
    return {
        name: (raw[name] or "")[: 5000 if "description" in name else 2044]
        for name in CONTENT_COLUMNS
    }


# HTML snapshots


def sorted_snapshots(t, state="initial"):
    rows = [row for row in t["html_snapshot"] if row["state"] == state]
    return sorted(
        rows,
        key=lambda row: (row["fetched_at"], row["html"] is not None, row["html"] or ""),
    )


def current(t, state="initial"):
    return {row["url"]: row["html"] for row in sorted_snapshots(t, state)}


def raw_products(t):
    thumb_docs = current(t, "thumb2")
    return [
        raw_product(u, html, thumb_docs.get(u))
        for u, html in current(t).items()
        if is_ready(html)
    ]


@job
def extract_category_meta(t):
    return [profile_of(url, html) for url, html in current(t).items()]


@job
def extract_product_links(t):
    return [
        dict(listing_url=u, link=link)
        for u, html in current(t).items()
        for link in links_in(html)
    ]


@job
def extract_products(t):
    return [{"url": raw["url"]} | clean_content(raw) for raw in raw_products(t)]


@job
def extract_descriptions(t):
    return [
        pick(raw, "url", "description_html", "description_text")
        for raw in raw_products(t)
    ]


@job
def extract_pictures(t):
    return [
        pick(raw, "url", "front_picture", "has_second_thumb", "back_picture")
        for raw in raw_products(t)
    ]


@job
def extract_sizes(t):
    for url, html in current(t).items():
        for value, available in sizes_in(html).items():
            if is_ready(html):
                yield dict(url=url, value=value, available=available)


@job
def extract_with_site_rules(t):
    for page in t["pages"]:
        root = parse(page["html"])
        fields = {
            "heading": [
                element.visible_text() for element in root.select("article h1")[:1]
            ],
            "paragraph": [
                element.visible_text() for element in root.select("article p")
            ],
            "link": [
                element.attributes.get("href", "")
                for element in root.select("nav li > a")
            ],
        }
        for field, values in fields.items():
            for match_no, value in enumerate(values, 1):
                yield dict(
                    page_id=page["page_id"], field=field, match_no=match_no, value=value
                )


@job
def load_raw_responses(t):
    decoded = {
        (
            r["url"],
            None if r["body"] is None else r["body"].decode(errors="replace"),
            r["fetched_at"],
        )
        for r in t["raw_response"]
    }
    return [
        dict(url=url, html=html, fetched_at=ts, state="initial")
        for url, html, ts in decoded
    ]


@job
def markup_drift(t):
    fetches = {
        (r["url"], r["fetched_at"], r["html"])
        for r in sorted_snapshots(t)
        if is_ready(r["html"])
    }
    documents_by_day = group_by(
        [dict(day=ts.date(), html=html) for _, ts, html in fetches], "day"
    )
    for day, documents in documents_by_day.items():
        for field, selector in SELECTORS.items():
            missing = sum(
                not parse(document["html"]).select(selector) for document in documents
            )
            counts = dict(documents=len(documents), missing=missing)
            yield dict(
                fetch_day=day,
                field=field,
                missing_share=missing / len(documents),
                **counts,
            )


@job
def listing_churn(t):
    versions = {
        (row["url"], row["fetched_at"]): row for row in sorted_snapshots(t)
    }.values()
    for url, rows in group_by(
        [row for row in versions if links_in(row["html"])], "url"
    ).items():
        for before, after in pairwise(rows):
            timestamps = dict(
                fetched_at=after["fetched_at"], previous_at=before["fetched_at"]
            )
            for link in links_in(before["html"]) ^ links_in(after["html"]):
                change_type = "added" if link in links_in(after["html"]) else "removed"
                yield dict(
                    listing_url=url, link=link, change_type=change_type, **timestamps
                )


@job
def stale_product_fields(t):
    extracted = index_by_url(extract_products(t))
    for product in t["product"]:
        for field in CONTENT_COLUMNS:
            current_value = extracted.get(product["url"], product)[field]
            if current_value != product[field]:
                yield dict(
                    product_id=product["id"],
                    field=field,
                    stored_value=product[field],
                    current_value=current_value,
                )


@job
def reopen_changed_pages(t):
    stale_ids = set(column_values(stale_product_fields(t), "product_id"))
    for page in t["product_page"]:
        if (product_id := done_keys(t).get((page["id"], page["url"]))) in stale_ids:
            yield dict(page_id=page["id"], product_id=product_id, url=page["url"])


# Crawling


def is_pending(category):
    return not category["is_done"] or category["updated_at"] is None


def listing_urls(category):
    """Return the category's listing URLs, capped at 1,000 pages (far more than any test stores)."""
    if category["last_page"] == 1:
        return [category["url"]]
    return [
        f"{category['url']}{n}" for n in range(1, min(category["last_page"], 1000) + 1)
    ]


def with_profile(category, profile, updated_at):
    return (
        category
        | pick(profile, "title", "last_page")
        | dict(url=profile["template"], updated_at=updated_at)
    )


def done_keys(t):
    return {(p["page_id"], p["url"]): p["id"] for p in t["product"] if p["is_done"]}


def register(t):
    categories = {row["id"]: row for row in t["category"]}
    defaults = dict(
        updated_at=None, is_done=False, retry=0, title="", priority=0, last_page=1
    )
    for s in t["category_submission"]:
        if 0 < len(s["url"] or "") <= 2044:
            categories.setdefault(
                s["id"],
                dict(
                    id=s["id"], url=s["url"], created_at=s["submitted_at"], **defaults
                ),
            )
    return t | {"category": list(categories.values())}


@job
def profile_categories(t):
    documents = current(t)
    for category in t["category"]:
        profile = profile_of(category["url"], documents.get(category["url"]))
        should_update = is_pending(category) and not profile["error"]
        yield with_profile(category, profile, NOW) if should_update else category


@job
def settle_category_profiles(t):
    documents = current(t)
    for category in filter(is_pending, t["category"]):
        visited, outcome = [], None
        while not outcome:
            profile = profile_of(category["url"], documents.get(category["url"]))
            if profile["error"]:
                outcome = "failed"
                break
            visited.append(category["url"])
            category = with_profile(category, profile, NOW)
            if category["is_done"]:
                outcome = "closed"
            elif category["url"] in visited:
                outcome = "settled" if category["url"] == visited[-1] else "loop"
        yield pick(category, "id", "url", "title", "last_page") | dict(
            outcome=outcome, passes=len(visited)
        )


def discover(t, documents):
    """Insert product pages for new links in ``documents`` (url, html, fetched_at; oldest first)."""
    pages = {(page["category_id"], page["url"]): page for page in t["product_page"]}
    ids = generate_unused_ids(
        column_values(t["product_page"], "id"), column_values(t["product"], "page_id")
    )
    pending = filter(is_pending, t["category"])
    categories_by_url = group_by(
        [dict(url=url, id=c["id"]) for c in pending for url in listing_urls(c)], "url"
    )
    for document in documents:
        for category in categories_by_url[document["url"]]:
            for link in filter(
                lambda link: len(link) <= 2044, links_in(document["html"])
            ):
                page = dict(
                    id=next(ids),
                    url=link,
                    category_id=category["id"],
                    is_done=False,
                    retry=0,
                )
                timestamps = dict(created_at=document["fetched_at"], updated_at=None)
                pages.setdefault((category["id"], link), page | timestamps)
    return t | {"product_page": list(pages.values())}


@job
def discover_product_pages(t):
    documents = [
        dict(url=url, html=html, fetched_at=NOW) for url, html in current(t).items()
    ]
    return discover(t, documents)["product_page"]


def upsert_scrapes(t, scrapes):
    """Upsert products and sizes sequentially from (page_id, url, scraped_at, content, sizes)."""
    products = {(p["page_id"], p["url"]): p for p in t["product"]}
    sizes = {(s["product_id"], s["value"]): s for s in t["product_size"]}
    ids = generate_unused_ids(
        *(
            column_values(t[n], c)
            for n, c in [("product", "id"), ("product_size", "product_id")]
        )
    )
    scraped_ids = set()
    for page_id, url, scraped_at, content, availability in scrapes:
        new_product = dict(
            id=next(ids),
            page_id=page_id,
            url=url,
            retry=0,
            created_at=scraped_at,
            updated_at=None,
        )
        stored = products.get((page_id, url))
        product = (
            (stored | {"updated_at": scraped_at} if stored else new_product)
            | content
            | {"is_done": True}
        )
        products[page_id, url] = product
        for value, available in availability.items():
            size = sizes.get(
                (product["id"], value),
                dict(id=next(ids), product_id=product["id"], value=value),
            )
            sizes[product["id"], value] = size | {"available": available}
        scraped_ids.add(page_id)
    pages = [
        page | {"is_done": page["is_done"] or page["id"] in scraped_ids}
        for page in t["product_page"]
    ]
    return t | dict(
        product=list(products.values()),
        product_size=list(sizes.values()),
        product_page=pages,
    )


def scrape(t):
    documents = current(t)
    extracted = index_by_url(extract_products(t))
    done = done_keys(t)
    pages = [
        p | {"is_done": p["is_done"] or (p["id"], p["url"]) in done}
        for p in t["product_page"]
    ]
    pending = [
        (p["id"], p["url"]) for p in pages if not p["is_done"] and p["url"] in extracted
    ]
    scrapes = [
        (id, url, NOW, extracted[url], sizes_in(documents[url])) for id, url in pending
    ]
    return upsert_scrapes(t | {"product_page": pages}, scrapes)


@job
def scrape_products(t):
    return scrape(t)["product"]


def cycle(t):
    t = register(t)
    t = t | {"category": list(profile_categories(t))}
    return scrape(t | {"product_page": discover_product_pages(t)})


def page_summary(t, *fields):
    products = {(p["page_id"], p["url"]): p for p in t["product"]}
    sizes = group_by(t["product_size"], "product_id")
    for page in t["product_page"]:
        product = products.get((page["id"], page["url"]), {})
        availability = column_values(sizes[product.get("id")], "available")
        counts = dict(sizes=len(availability), available_sizes=sum(availability))
        yield (
            pick(page, "category_id", "url", "is_done")
            | {f: product.get(f) for f in fields}
            | counts
        )


def sizes_with_product_keys(t):
    products = {product["id"]: product for product in t["product"]}
    for size in t["product_size"]:
        if product := products.get(size["product_id"]):
            yield pick(product, "page_id", "url") | pick(size, "value", "available")


@job
def crawl_cycle(t):
    t = cycle(t)
    titles = {category["id"]: category["title"] for category in t["category"]}
    for row in page_summary(t, "name", "price_cleaned"):
        yield row | {"category_title": titles.get(row["category_id"])}


@job
def resume_crawl_cycle(t):
    t = cycle(t)
    pages = {page["id"]: page for page in t["product_page"]}
    for size in sizes_with_product_keys(t):
        if page := pages.get(size["page_id"]):
            fields = dict(
                page_url=page["url"], product_url=size["url"], page_done=page["is_done"]
            )
            yield pick(page, "category_id") | pick(size, "value", "available") | fields


@job
def repair_interrupted_scrapes(t):
    documents, done = current(t), done_keys(t)
    stored = {
        (size["product_id"], size["value"]): size["available"]
        for size in t["product_size"]
    }
    for page in t["product_page"]:
        product_id, html = done.get((page["id"], page["url"])), documents.get(
            page["url"]
        )
        if not page["is_done"] and product_id is not None:
            extracted = sizes_in(html) if is_ready(html) else {}
            yield dict(
                page_id=page["id"],
                product_id=product_id,
                repaired=is_ready(html),
                sizes_added=sum(
                    (product_id, value) not in stored for value in extracted
                ),
                sizes_changed=sum(
                    stored.get((product_id, v), available) != available
                    for v, available in extracted.items()
                ),
            )


@job
def extraction_errors(t):
    pending = list(filter(is_pending, t["category"]))
    done = done_keys(t)
    documents = index_by_url(sorted_snapshots(t))
    task_counts = Counter(("category", category["url"]) for category in pending)
    task_counts.update(
        ("listing", url) for category in pending for url in listing_urls(category)
    )
    pending_pages = (
        p
        for p in t["product_page"]
        if not p["is_done"] and (p["id"], p["url"]) not in done
    )
    task_counts.update(("product", page["url"]) for page in pending_pages)
    for (stage, url), task_count in task_counts.items():
        if document := documents.get(url):
            html = document["html"]
            errors = {
                "category": profile_of(url, html)["error"],
                "product": not is_ready(html) and "not_ready",
            }
            if error := errors.get(stage) if html else "no_html":
                yield dict(
                    stage=stage,
                    url=url,
                    error=error,
                    fetched_at=document["fetched_at"],
                    tasks=task_count,
                )


@job
def delisted_pages(t):
    documents = current(t)
    category_listings = {
        c["id"]: [links_in(documents.get(url)) for url in listing_urls(c)]
        for c in t["category"]
    }
    listed_urls = {
        link
        for listings in category_listings.values()
        for links in listings
        for link in links
    }
    for page in t["product_page"]:
        listings = category_listings.get(page["category_id"])
        if (
            listings
            and all(listings)
            and not any(page["url"] in links for links in listings)
        ):
            listed_elsewhere = page["url"] in listed_urls
            yield pick(page, "category_id", "url") | dict(
                page_id=page["id"], listed_elsewhere=listed_elsewhere
            )


# Browser scrapes


def browse(t):
    page_ids = set(column_values(t["product_page"], "id"))
    records = {
        r["scrape_id"]: r for r in t["browser_scrape"] if r["page_id"] in page_ids
    }.values()
    scrapes = []
    for record in sorted(
        records, key=lambda record: (record["scraped_at"], record["scrape_id"])
    ):
        labels, disabled = (
            {label or "" for label in record[k] or []}
            for k in ("all_size", "disabled_size")
        )
        availability = {label: label not in disabled for label in labels}
        scrapes.append(
            (
                record["page_id"],
                record["url"][:2044],
                record["scraped_at"],
                clean_content(record),
                availability,
            )
        )
    return upsert_scrapes(t, scrapes)


@job
def upsert_products(t):
    return browse(t)["product"]


@job
def upsert_sizes(t):
    return sizes_with_product_keys(browse(t))


# Streaming jobs


@job
def stream_category_refresh(t):
    valid_snapshots = index_by_url(
        row
        for row in sorted_snapshots(t)
        if not profile_of(row["url"], row["html"])["error"]
    )
    for category in t["category"]:
        row = is_pending(category) and valid_snapshots.get(category["url"])
        yield (
            with_profile(
                category, profile_of(row["url"], row["html"]), row["fetched_at"]
            )
            if row
            else category
        )


@job
def stream_link_discovery(t):
    return discover(t, sorted_snapshots(t))["product_page"]


def ingest(t):
    ready_snapshots = group_by(
        [r for r in sorted_snapshots(t) if is_ready(r["html"])], "url"
    )
    thumb_docs = current(t, "thumb2")
    scrapes = [
        (
            page["id"],
            url,
            ts,
            clean_content(raw_product(url, html, thumb_docs.get(url))),
            sizes_in(html),
        )
        for page in t["product_page"]
        if not page["is_done"]
        for url, html, ts, _ in map(dict.values, ready_snapshots[page["url"]])
    ]
    existing_ids, t = set(column_values(t["product"], "id")), upsert_scrapes(t, scrapes)
    for product in t["product"]:
        if (
            product["id"] not in existing_ids
            and product["updated_at"] == product["created_at"]
        ):
            product["updated_at"] = None
    return t


@job
def stream_product_ingest(t):
    return ingest(t)["product"]


@job
def stream_size_availability(t):
    return sizes_with_product_keys(ingest(t))


@job
def stream_discover_and_scrape(t):
    return page_summary(
        ingest(discover(t, sorted_snapshots(t))),
        "name",
        "price_cleaned",
        "back_picture",
    )


@job
def stream_category_progress(t):
    products = group_by(ingest(t)["product"], "page_id")
    for category_id, pages in group_by(t["product_page"], "category_id").items():
        done = sum(
            product["is_done"] for page in pages for product in products[page["id"]]
        )
        total = sum(len(products[page["id"]]) or 1 for page in pages)
        yield dict(
            category_id=category_id,
            done=done,
            total=total,
            progress=int(done / total * 100 + 0.5),
        )


# Feeds


def number(text):
    is_decimal = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip())
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def format_price_cell(text, exchange_rate, margin):
    for symbol, rate in (("€", exchange_rate), ("руб.", 1)):
        if symbol in text:
            amount = number(text.strip(symbol))
            roubles = math.nan if amount is None else amount * rate + margin
            return str(math.ceil(roubles)) if -(2**63) <= roubles < 2**63 else None
    return text


def record(cells: dict[int, str]) -> list[str]:
    """Build a feed record from cells keyed by 1-based position, leaving the others empty."""
    return [cells.get(position, "") for position in range(1, 40)]


def block(product, sizes, gender, exchange_rate, margin):
    text = {name: product[name].replace('"', "'") for name in CONTENT_COLUMNS}
    cell_groups = {
        (1, 20): text["name"],
        (4,): "RUB",
        (5, 8): format_price_cell(product["price_cleaned"], exchange_rate, margin),
        (7, 11): "0",
        (13,): f"Купить {text['name']}",
        (14,): text["description_html"],
        (16,): "1",
        (17,): "Одежда",
        (18, 21): text["name"].replace(" ", ", "),
        (22,): text["description_text"],
        (23,): text["name_url"],
        (26, 27): product["manufacturer"],
    }
    shared_cells = {
        pos: value for positions, value in cell_groups.items() for pos in positions
    }
    pictures = {38: product["front_picture"], 39: text["back_picture"]}
    variants = sorted((size["value"], size["available"]) for size in sizes) or [
        ("", False)
    ]
    variants = [(label.replace('"', "'"), available) for label, available in variants]

    def with_stock(stock):
        return shared_cells | dict.fromkeys((6, 9, 12), str(int(stock)))

    options = {32: text["colors"], 37: ",".join(sorted(label for label, _ in variants))}
    parent_cells = {
        pos: f"<{{{values}}}>".replace("<{}>", "") for pos, values in options.items()
    }
    yield record(
        with_stock(sum(a or not label for label, a in variants))
        | pictures
        | parent_cells
        | {31: gender}
    )
    for label, available in variants:
        variant_cells = {
            2: f"{label}, {text['colors']}".strip(", "),
            32: text["colors"],
            37: label,
        }
        yield record(with_stock(available) | pictures | variant_cells)
        pictures = {}
    yield record({})


def feed(t, category_id, export_params, order_by="id"):
    page_ids = {
        page["id"] for page in t["product_page"] if page["category_id"] == category_id
    }
    sizes = group_by(t["product_size"], "product_id")
    records = [[header.get(cell, "") for cell in CELLS] for header in HEADER_RECORDS]
    for product in sorted(
        (p for p in t["product"] if p["page_id"] in page_ids),
        key=lambda p: (p[order_by], p["page_id"]),
    ):
        records += block(product, sizes[product["id"]], *export_params)
    return records


def to_csv_text(records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(records)
    return buffer.getvalue()


def number_csv_records(records, **keys):
    return [
        keys | dict(record_no=n, csv_record=to_csv_text([r])[:-1])
        for n, r in enumerate(records, 1)
    ]


def requested_feeds(t):
    for request in {
        request["request_id"]: request for request in t["export_request"]
    }.values():
        exchange_rate = number((request["course"] or "").strip() or "1")
        margin = number((request["margin"] or "").strip() or "0")
        export_params = (request["gender"] or "", exchange_rate, margin)
        records = (
            []
            if None in export_params
            else feed(t, request["category_id"], export_params)
        )
        yield pick(request, "request_id", "category_id"), records


@job
def export_requested_feeds(t):
    return [
        row
        for keys, records in requested_feeds(t)
        for row in number_csv_records(records, **keys)
    ]


@job
def stream_export_requests(t):
    for keys, records in requested_feeds(t):
        last_variants = [
            row for row, next_row in pairwise(records) if next_row == record({})
        ]
        yield keys | dict(
            outcome="exported" if records else "rejected",
            products=len(last_variants),
            records=len(records),
            price_errors=sum(None in variant for variant in last_variants),
            feed_bytes=len(to_csv_text(records).encode()),
        )


def current_feeds(t):
    request_times = {
        row["request_id"]: row["requested_at"] for row in t["export_request"]
    }
    feeds = {
        id: (None, feed(t, id, ("", 1, 0))) for id in column_values(t["category"], "id")
    }
    exports = [
        (keys["request_id"], keys["category_id"], rows)
        for keys, rows in requested_feeds(t)
    ]
    for request_id, id, records in sorted(
        exports, key=lambda x: (request_times[x[0]], x[0])
    ):
        if records:
            feeds[id] = request_id, records
    return feeds


@job
def publish_category_feeds(t):
    for id, (request_id, records) in current_feeds(t).items():
        numbered_records = (
            "{record_no}:{csv_record}".format(**row)
            for row in number_csv_records(records)
        )
        yield dict(
            category_id=id,
            request_id=request_id,
            location=f"published/feed=category_{id}",
            products=records.count(record({})),
            records=len(records),
            feed_bytes=len(to_csv_text(records).encode()),
            checksum=sum(zlib.crc32(text.encode()) for text in numbered_records),
        )


@job
def crawl_to_feed(t):
    t = cycle(t | {table.name: [] for table in CATALOG})
    for id in column_values(t["category"], "id"):
        yield from number_csv_records(
            feed(t, id, ("Мужской", 70, 500), "url"), category_id=id
        )


@job
def feed_delta(t):
    def build_product_blocks(t):
        sizes = group_by(t["product_size"], "product_id")
        return {
            (p["page_id"], p["url"]): list(block(p, sizes[p["id"]], "", 70, 500))
            for p in t["product"]
        }

    old_blocks = build_product_blocks(t)
    for (page_id, url), new in build_product_blocks(browse(t)).items():
        if (old := old_blocks.get((page_id, url))) != new:
            prices = dict(old_price=old and old[0][4], new_price=new[0][4])
            stocks = dict(old_stock=old and old[0][8], new_stock=new[0][8])
            yield (
                dict(
                    page_id=page_id, url=url, change_type="changed" if old else "added"
                )
                | prices
                | stocks
            )


@job
def export_feed_delta(t):
    changed_keys, t = {(row["page_id"], row["url"]) for row in feed_delta(t)}, browse(t)
    t = t | {
        "product": [p for p in t["product"] if (p["page_id"], p["url"]) in changed_keys]
    }
    page_ids = set(column_values(t["product"], "page_id"))
    for id in {
        page["category_id"] for page in t["product_page"] if page["id"] in page_ids
    }:
        yield from number_csv_records(
            feed(t, id, ("Мужской", 70, 500), "url"), category_id=id
        )


# Connected components


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@job
def category_groups(t):
    products = group_by(t["product"], "page_id")
    urls = {c["id"]: set() for c in t["category"]}
    for page in t["product_page"]:
        urls.get(page["category_id"], set()).update(
            column_values(products[page["id"]], "url")
        )
    edges = [
        (a, b)
        for a, b in combinations(urls, 2)
        if 10 * len(urls[a] & urls[b]) >= len(urls[a] | urls[b]) > 0
    ]
    for id, group in components(urls, edges).items():
        yield dict(category_id=id, group_id=min(group), group_size=len(group))


@job
def product_families(t):
    urls = {p["id"]: p["url"] for p in t["product"]}
    pictures = {
        p["id"]: {p["front_picture"], p["back_picture"]} - {""} for p in t["product"]
    }
    edges = [
        (a, b)
        for a, b in combinations(urls, 2)
        if urls[a] == urls[b] != "" or pictures[a] & pictures[b]
    ]
    for id, family in components(urls, edges).items():
        url_count = len({urls[member] for member in family})
        yield dict(
            product_id=id,
            family_id=min(family),
            family_size=len(family),
            family_urls=url_count,
        )


# Backups


def dumped(value):
    if value is None:
        return r"\N"
    if isinstance(value, bool):
        return "ft"[value]
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}{f'.{value:%f}'.rstrip('0').rstrip('.')}+00"
    return str(value).translate({92: r"\\", 9: r"\t", 10: r"\n", 13: r"\r"})


@job
def dump_catalog(t):
    for table in CATALOG:
        for row in t[table.name]:
            yield dict(
                source_table=table.name,
                id=row["id"],
                line="\t".join(map(dumped, row.values())),
            )


def parse_field(text, data_type):
    if text == r"\N":
        return None
    if data_type == "string":
        return re.sub(
            r"(?s)\\(.)",
            lambda match: dict(t="\t", n="\n", r="\r").get(match[1], match[1]),
            text,
        )
    if data_type == "boolean":
        return bool(["f", "t"].index(text))
    if data_type == "timestamp":
        if re.fullmatch(
            r"(?a)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-](0\d|1[0-8])", text
        ):
            return datetime.fromisoformat(text)
    elif re.fullmatch("-?[0-9]+", text):
        bits = {"smallint": 15, "int": 31, "bigint": 63}[data_type]
        if -(2**bits) <= int(text) < 2**bits:
            return int(text)
    raise ValueError(text)


def parse_lines(t, table):
    """Parse the table's dump into rows keyed and sorted by line_id; malformed lines map to None."""
    rows = {}
    for line in sorted(
        group_by(t["catalog_dump"], "source_table")[table.name],
        key=lambda x: x["line_id"],
    ):
        fields = zip(table.types.items(), (line["line"] or "").split("\t"), strict=True)
        try:
            rows[line["line_id"]] = {
                name: parse_field(text, data_type) for (name, data_type), text in fields
            }
        except ValueError:
            rows[line["line_id"]] = None
    return rows


def has_null(row):
    return any(value is None for name, value in row.items() if name != "updated_at")


def has_long_text(row):
    return any(
        isinstance(v, str) and len(v) > 2044
        for name, v in row.items()
        if "description" not in name
    )


@job
def restore_catalog_dump(t):
    null_fields = dict(id=None, key_text=None, created_at=None)
    results = {
        line["line_id"]: null_fields | {"verdict": "unknown_table"}
        for line in t["catalog_dump"]
    }
    loaded_ids = defaultdict(set)
    for table in CATALOG:
        first_line_by_id, first_line_by_key = {}, {}
        for line_id, row in parse_lines(t, table).items():
            key = row and tuple(row[name] for name in table.natural_key)
            verdict = (
                (row is None and "malformed")
                or (has_null(row) and "null_value")
                or (has_long_text(row) and "too_long")
                or (
                    first_line_by_id.setdefault(row["id"], line_id) != line_id
                    and "duplicate_id"
                )
                or (
                    key
                    and first_line_by_key.setdefault(key, line_id) != line_id
                    and "duplicate_key"
                )
                or (
                    table.parent
                    and row[table.parent_column] not in loaded_ids[table.parent]
                    and "orphan"
                )
                or "loaded"
            )
            results[line_id]["verdict"] = verdict
            if verdict == "loaded":
                loaded_ids[table.name].add(row["id"])
                key_text = row.get("url", row.get("value"))
                results[line_id] |= dict(
                    id=row["id"], key_text=key_text, created_at=row.get("created_at")
                )
    return [result | {"line_id": line_id} for line_id, result in results.items()]


@job
def check_constraints(t):
    dump = {
        table.name: list(filter(None, parse_lines(t, table).values()))
        for table in CATALOG
    }

    def count_duplicates(rows, key):
        counts = Counter(tuple(row[name] for name in key) for row in rows)
        return sum(
            n for values, n in counts.items() if key and n > 1 and None not in values
        )

    for source, tables in (("stored", t), ("dump", dump)):
        for table in CATALOG:
            rows, parent_ids = tables[table.name], {
                None,
                *column_values(tables.get(table.parent, []), "id"),
            }
            violations = {
                "primary_key": count_duplicates(rows, ["id"]),
                "unique_key": count_duplicates(rows, table.natural_key),
                "foreign_key": sum(
                    row.get(table.parent_column) not in parent_ids for row in rows
                ),
                "not_null": sum(map(has_null, rows)),
                "max_length": sum(map(has_long_text, rows)),
            }
            for rule, n in violations.items():
                yield dict(
                    source=source,
                    table_name=table.name,
                    rule_name=rule,
                    checked=len(rows),
                    violations=n,
                )
