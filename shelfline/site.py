"""Site-specific field extraction rules. To support another shop, define another ``Site``."""

from dataclasses import dataclass, replace

from shelfline.functions.markup import ExtractionRule, SelectorStep


@dataclass(frozen=True)
class Site:
    """A shop's base URL, without a trailing slash, and its extraction rules keyed by field."""

    base_url: str
    rules: dict[str, ExtractionRule]

    def pick(self, *fields: str) -> dict[str, ExtractionRule]:
        return {field: self.rules[field] for field in fields}

    def with_rules(self, rules: dict[str, ExtractionRule]) -> "Site":
        return replace(self, rules=self.rules | rules)


def rules_from_data(rules: dict[str, dict]) -> dict[str, ExtractionRule]:
    """Build extraction rules from a dict like ``{"price": {"steps": [{"classes": "Amount"}]}}``."""
    return {
        field: ExtractionRule(
            **rule | {"steps": [SelectorStep(**step) for step in rule["steps"]]}
        )
        for field, rule in rules.items()
    }


def _itemprop(value: str, tag: str | None = None, classes: str = "") -> SelectorStep:
    return SelectorStep(tag, classes, {"itemprop": value})


# Selectors for the default shop's markup.
_PAGER_LINK = [
    SelectorStep("li"),
    SelectorStep("a", attributes={"rel": "next"}, child=True),
]
_CRUMB = [_itemprop("itemListElement", "span"), _itemprop("name", "span")]
_TILE_LINK = [
    SelectorStep(classes="CategoryProducts"),
    SelectorStep(classes="InfoArea"),
    SelectorStep(classes="ImageArea"),
    SelectorStep("a", child=True),
]
_HEADER = SelectorStep(classes="ICProductVariationArea")
_VARIATIONS = SelectorStep(classes="ICVariationSelect")
_BUTTON = SelectorStep("button", child=True)
_SECOND_THUMBNAIL_SELECTOR = [
    SelectorStep(attributes={"id": "ProductThumbBar"}),
    SelectorStep("li", child=True, position=2),
    SelectorStep("img", child=True),
]
_DESCRIPTION_SELECTOR = [_itemprop("description", classes="description")]

SHOP = Site(
    "https://shop.example/ru",
    {
        "pager_texts": ExtractionRule(_PAGER_LINK, "leading_text", every=True),
        "pager_hrefs": ExtractionRule(_PAGER_LINK, "attribute", "href", every=True),
        "crumbs": ExtractionRule(_CRUMB, "leading_text", every=True),
        "hrefs": ExtractionRule(_TILE_LINK, "attribute", "href", every=True),
        "ready": ExtractionRule([SelectorStep(classes="ContentAreaWrapper")], "exists"),
        "name": ExtractionRule([_HEADER, _itemprop("name")]),
        "manufacturer": ExtractionRule([_HEADER, _itemprop("manufacturer")]),
        "colors": ExtractionRule(
            [
                _VARIATIONS,
                SelectorStep(classes="Headline image"),
                SelectorStep(classes="Bold Value"),
            ]
        ),
        "all_size": ExtractionRule(
            [_VARIATIONS, SelectorStep("li"), _BUTTON], every=True
        ),
        "disabled_size": ExtractionRule(
            [_VARIATIONS, SelectorStep("li", "disabled"), _BUTTON], every=True
        ),
        "price": ExtractionRule(
            [SelectorStep(classes="PriceArea"), SelectorStep(classes="Price")]
        ),
        "picture": ExtractionRule(
            [SelectorStep(attributes={"id": "ICImageMediumLarge"})], "link", "src"
        ),
        "has_second_thumb": ExtractionRule(_SECOND_THUMBNAIL_SELECTOR, "exists"),
        "description_text": ExtractionRule(_DESCRIPTION_SELECTOR),
        "description_html": ExtractionRule(_DESCRIPTION_SELECTOR, "inner_html"),
    },
)

# Rules for a generic article page, as an example of a non-retail site.
ARTICLE_RULES = {
    "heading": ExtractionRule([SelectorStep("article"), SelectorStep("h1")]),
    "paragraph": ExtractionRule(
        [SelectorStep("article"), SelectorStep("p")], every=True
    ),
    "link": ExtractionRule(
        [SelectorStep("nav"), SelectorStep("li"), SelectorStep("a", child=True)],
        "attribute",
        "href",
        every=True,
    ),
}
