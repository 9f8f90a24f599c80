"""Generate a small shop dataset that covers edge cases and invalid input.

All data is synthetic, including the deliberately malformed HTML, response bodies and dump lines.
Values are sampled from small pools to produce key collisions, timestamp ties and key skew.
"""

import random
from html import escape

from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE
from tests.support import model
from tests.support.model import BASE_URL
from tests.support.tables import catalog_row, at_hour

LONG_TEXT = "я" * 2040 + "😀" * 10
TEXTS = [
    "",
    " ",
    'Storm "Pro"',
    "a  b",
    "x,\ty\\n",
    "два\r\nряда\r",
    "<{}>",
    ", Black,",
    "😀\\",
    "\\N",
]
SIZE_LABELS = [
    "",
    "S",
    "M",
    "m",
    "М",
    "9",
    "10",
    '32"',
    "32'",
    "32#",
    "42,5",
    "😀",
    "ｱ",
    " L",
]
PRICES = [
    *(
        "199,95 €",
        "199,951 €",
        "1 299,50 руб.",
        "€5",
        "1,1\N{NARROW NO-BREAK SPACE}€",
        "-20 €",
    ),
    *(
        ",5 руб.",
        "1.299,00 €",
        "от 59,90 €",
        "12d€",
        "1e2€",
        "9" * 19 + "€",
        "20,00 USD",
        "",
        " ",
    ),
]
CATEGORY_URL_STEMS = [f"?Cat={n}&Page=" for n in range(10)] + ["?Cat=0&Page=1"]
CATEGORY_URLS = [f"{BASE_URL}/{stem}" for stem in CATEGORY_URL_STEMS] + [
    f"{BASE_URL}/never-fetched",
    "",
]
HREFS = [f"/p/{n}" for n in range(24)] + [
    "/p/it's",
    '/q/it"s',
    "/p/",
    "/q/",
    "/p/я?x=1&y",
    "",
]
PRODUCT_URLS = [BASE_URL + href for href in HREFS]
WORDS = "Storm storm pro Air lady gtx II 2024 куртка x y z".split()


class _ShopGenerator(random.Random):
    def hot(self, pool):
        """Sample with skew: take the first value a third of the time, otherwise draw uniformly."""
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def often(self, default, *alternatives, share=0.8):
        return default if self.random() < share else self.choice(alternatives)

    def some(self, pool, max_count):
        return self.choices(pool, k=self.randint(0, max_count))

    def flag(self):
        return self.random() < 0.5

    def time(self):
        return at_hour(
            self.choice([0, 0.5, 1, 23.999, 24, 30, 170, 218, 222.25, 400, 900])
        )

    def ids(self, count):
        return self.sample([-3, 2**40, 2**63 - 1, *range(0, 3 * count - 9, 3)], count)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def listing(self):
        breadcrumbs = "".join(
            f"<span itemprop=itemListElement><a><span itemprop='name'>{text}</span></a></span>"
            for text in self.often(
                ["Home", *self.choices(["A", " B &amp; C", "<i>x</i>", "D,E"], k=2)],
                ["Home"],
                share=0.95,
            )
        )
        href = escape(self.choice(CATEGORY_URL_STEMS)) + self.often(
            "2", "", "2&amp;s=1", share=0.95
        )
        last_page = self.often(
            self.choice(["1", " 2&nbsp;", "+3", "12"]),
            "0",
            "-1",
            "…",
            "2147483647",
            "2147483648",
        )
        pager_labels = self.often(["2", last_page, "&raquo;"], [], [], ["2"])
        pager = "".join(
            f'<LI><a rel=next HREF="{href}">{text}</a>' for text in pager_labels
        )
        tiles = "".join(
            '<div class="InfoArea"><div class="Zoom ImageArea">'
            f'<a title="a > b" href="{escape(href)}"></a>'
            '<b><a href="/deep"></a></b><!-- <a href="/old"> --></div></div>'
            for href in self.some([*HREFS, f"/{LONG_TEXT}"], 7)
        )
        return (
            f'{breadcrumbs}<ul>{pager}</ul><div class="CategoryProducts">{tiles}</div>'
        )

    def product_page(self):
        buttons = "".join(
            f"<li class='{self.choice(['x disabled', 'not-disabled'])}'>"
            f"<button> {escape(label)}</button>"
            for label in self.some(SIZE_LABELS[:7], 4)
        )
        description = self.some(
            [
                "<p>one\n two&nbsp; <b>three",
                "<p hidden>no</p>",
                '<span style="DISPLAY : none">no</span>',
                '<script>write("</div>")</script><!-- </div> -->',
                "<ol><li>a<li>b<ul><li>c</ul></ol>",
                "<div>x<br>1 < 2 &euro;</div>",
                f"<p>{LONG_TEXT * 3}</p>",
            ],
            3,
        )
        src = self.choice(
            ["/m/1.jpg", " ../m/2.jpg ", "//img.example/3.jpg?a&amp;b", "я.jpg", ""]
        )
        parts = [
            "<div class=ICProductVariationArea>"
            f"<H1 ITEMPROP=name>{escape(self.choice([*TEXTS, LONG_TEXT]))}</h1>"
            f"<i itemprop=manufacturer>{escape(self.choice(TEXTS))}</i></div>",
            '<div class="ICVariationSelect"><p class="image Headline"><b class="Bold Value">'
            f"{escape(self.choice(TEXTS))}</b><ul>{buttons}</ul></div>",
            '<div class="PriceArea"><s class="price">1</s>'
            f'<b class="Price">{self.choice(PRICES)}</b></div>',
            f'<img data-src="/wait.gif" src="{src}" id=ICImageMediumLarge />',
            "<ul id=ProductThumbBar><li><img>"
            + self.often("<li><img>", "<li><a><img></a>")
            + "</ul>",
            f'<div class="description" itemprop="description">{"".join(description)}</div>',
        ]
        wrapper = self.often(
            "ContentAreaWrapper", "contentareawrapper", "Content&#65;reaWrapper"
        )
        return f'<div class="{wrapper}">{"".join(self.often(part, "") for part in parts)}</div>'

    def snapshots(self):
        listing_urls = [
            url + page_suffix
            for url in CATEGORY_URLS[:-2]
            for page_suffix in ("", "", "", "1", "2", "3", "02", "12")
        ]
        for _ in range(520):
            if self.flag():
                url, html, state = self.hot(listing_urls), self.listing(), "initial"
            else:
                url, html = self.hot(PRODUCT_URLS[1:]), self.product_page()
                state = self.often(
                    "initial", "thumb2", "thumb2", "thumb2", "Initial", share=0.65
                )
            html = self.often(
                html,
                None,
                "",
                "<h1>503</h1>",
                html[: self.randrange(len(html))],
                share=0.88,
            )
            yield dict(url=url, html=html, fetched_at=self.time(), state=state)

    def catalog(self):
        categories = [
            catalog_row(
                CATEGORY,
                id=id,
                url=self.hot(CATEGORY_URLS),
                updated_at=self.often(self.time(), None),
                is_done=self.often(False, True, share=0.7),
                title=self.choice(["", "A", "A,B", "A,,B", " A", ",", "B,C,D", "B,"]),
                priority=self.hot([0, 1, -1, 32767, -32768]),
                last_page=self.choice([-1, 0, 1, 1, 2, 2, 3, 12, 2300]),
            )
            for id in self.ids(36)
        ]
        self.category_ids = [*model.column_values(categories, "id"), 1000, 1001, 1002]
        keys = sorted(
            {
                (self.hot(self.category_ids), self.hot([*PRODUCT_URLS, ""]))
                for _ in range(230)
            }
        )
        pages = [
            catalog_row(
                PAGE,
                id=id,
                category_id=category_id,
                url=url,
                is_done=self.flag(),
                created_at=self.time(),
            )
            for id, (category_id, url) in zip(self.ids(len(keys)), keys)
        ]
        self.visits = [(row["id"], row["url"]) for row in pages] + [
            (2**40 + 1, PRODUCT_URLS[2])
        ]
        keys = {
            *self.sample(self.visits, 110),
            self.visits[-1],
            *(self.visit() for _ in range(90)),
        }
        keys = sorted({(page_id, url[:2044]) for page_id, url in keys})
        products = [
            self.product(id, *key) for id, key in zip(self.ids(len(keys)), keys)
        ]
        product_ids = [*model.column_values(products, "id"), 2**40 + 1]
        keys = sorted(
            {(self.hot(product_ids), self.choice(SIZE_LABELS)) for _ in range(400)}
        )
        keys += [(product_ids[0], f"size {n}") for n in range(60)]
        sizes = [
            catalog_row(
                SIZE, id=id, product_id=product_id, value=value, available=self.flag()
            )
            for id, (product_id, value) in zip(self.ids(len(keys)), keys)
        ]
        return dict(
            category=categories,
            product_page=pages,
            product=products,
            product_size=sizes,
        )

    def visit(self):
        page_id, url = self.hot(self.visits)
        return page_id, self.often(
            url,
            self.choice(PRODUCT_URLS),
            f"{BASE_URL}/{LONG_TEXT}/{self.randrange(2)}",
        )

    def product(self, id, page_id, url):
        pictures = (
            [f"{n}.jpg" for n in range(150)] + [""] * 300 + ['"', PRODUCT_URLS[3]]
        )
        names = [" ".join(self.sample(WORDS, self.randint(8, 12))) for _ in range(30)]
        return catalog_row(
            PRODUCT,
            id=id,
            page_id=page_id,
            url=url,
            name_url=url.rpartition("/")[2],
            back_picture=self.choice(pictures),
            front_picture=self.choice(pictures),
            colors=self.often("", *TEXTS, share=0.6),
            description_html=self.choice([*TEXTS, LONG_TEXT * 2]),
            description_text=self.choice(TEXTS),
            manufacturer=self.choice(["Acme", "ACME", "acme", " acme ", 'Я"Б', ""]),
            name=self.choice(names + TEXTS),
            price_cleaned=self.choice(PRICES).replace(" ", "").replace(",", "."),
            is_done=self.often(True, False, share=0.6),
            retry=self.randrange(3),
            created_at=self.time(),
            updated_at=self.often(None, self.time()),
        )

    def scrapes(self):
        text_columns = [
            "name",
            "manufacturer",
            "colors",
            "front_picture",
            "back_picture",
        ]
        for id in self.ids(300):
            page_id, url = self.often(self.visit(), self.visits[-1], share=0.95)
            yield (
                dict(scrape_id=id, page_id=page_id, url=url, scraped_at=self.time())
                | {"price": self.hot([*PRICES, None])}
                | {
                    name: self.choice([*TEXTS, None, LONG_TEXT])
                    for name in text_columns
                }
                | {
                    f"description_{suffix}": self.choice([*TEXTS, None, LONG_TEXT * 3])
                    for suffix in ("text", "html")
                }
                | {
                    f"{prefix}_size": self.often(
                        self.some([*SIZE_LABELS[:5], None], 5), None
                    )
                    for prefix in ("all", "disabled")
                }
            )

    def responses(self):
        bodies = [
            None,
            b"",
            "\N{BYTE ORDER MARK}Привет".encode(),
            "Привет".encode("cp1251"),
        ]
        bodies += [b"\xff\xfe", "a😀".encode()[:-1], b"\xed\xa0\x80", b"\xc0\xaf\x00"]
        for _ in range(150):
            yield dict(
                url=self.hot(CATEGORY_URLS[-3:]),
                fetched_at=self.time(),
                status=self.choice([None, 200, 399, 400]),
                content_type=self.often("text/html", None, ""),
                body=self.choice(bodies),
            )

    def requests(self):
        edge_cases = [
            None,
            "",
            "\N{NO-BREAK SPACE}",
            "72,5",
            "10%",
            "12d",
            "NaN",
            "1e2",
            "9" * 400,
            ".",
            "-5",
            "501",
        ]
        for id in self.ids(40):
            yield dict(
                request_id=id,
                category_id=self.hot(self.category_ids),
                gender=self.choice(["Мужской", "Женский", "Женский", None, 'У"']),
                course=self.often(
                    self.choice(["70", " 1.1 ", "+.5", "100."]), *edge_cases, share=0.6
                ),
                margin=self.often("500", *edge_cases),
                requested_at=self.time(),
            )

    def dump(self, catalog):
        edge_cases = [
            r"\N",
            "",
            " 1",
            "+1",
            "007",
            "1.0",
            "T",
            "true",
            "32768",
            str(2**63),
            r"\\N",
            "a\\",
            r"\q\\\t",
            LONG_TEXT,
        ]
        edge_cases += [
            f"2024-02-{suffix}"
            for suffix in (
                "30 00:00:00+00",
                "01 00:00:60+00",
                "01 00:00:00.5-18",
                "01 00:00:00+19",
            )
        ]
        lines = self.with_repeats(list(model.dump_catalog(catalog)))
        for line_id, line in enumerate(lines):
            fields = line["line"].split("\t")
            fields[0] = self.often(fields[0], str(10**5 + line_id), share=0.9)
            index = self.randrange(len(fields))
            fields[index] = self.often(fields[index], *edge_cases)
            text = "\t".join(fields)
            yield dict(
                line_id=line_id,
                source_table=self.often(
                    line["source_table"], None, "Product", share=0.97
                ),
                line=self.often(text, None, "", text + "\t", share=0.97),
            )


def make_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    generator = _ShopGenerator(seed)
    catalog = generator.catalog()
    submitted_ids = [*generator.category_ids[:3], *range(1000, 1020)]
    urls = [*CATEGORY_URLS, None, " ", LONG_TEXT]
    ids = generator.category_ids + submitted_ids
    logs = {
        "html_snapshot": generator.snapshots(),
        "raw_response": generator.responses(),
        "browser_scrape": generator.scrapes(),
        "export_request": generator.requests(),
        "category_submission": (
            dict(id=id, url=generator.choice(urls), submitted_at=generator.time())
            for id in submitted_ids
        ),
        "category_removal": (
            dict(category_id=id, requested_at=generator.time())
            for id in [1000, 1001, 1002, *generator.choices(ids, k=22)]
        ),
        "category_rekey": (
            dict(old_id=generator.choice(ids), new_id=generator.choice(submitted_ids))
            for _ in range(16)
        ),
    }
    articles = [
        None,
        "",
        "<nav><li><a>x</a><li><a href='?a&amp;b'></nav>"
        "<article><h1>A</h1><h1>B</h1><p><b>c<p></article>",
    ]
    return (
        catalog
        | {name: generator.with_repeats(list(rows)) for name, rows in logs.items()}
        | {"catalog_dump": list(generator.dump(catalog))}
        | {
            "pages": [
                dict(page_id=n, url=None, html=html) for n, html in enumerate(articles)
            ]
        }
    )
