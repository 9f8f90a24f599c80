"""Schemas, keys and length limits of the tables that jobs read."""

from typing import NamedTuple

# Maximum lengths in code points. The two description columns have a separate limit.
TEXT_LIMIT = 2044
DESCRIPTION_LIMIT = 5000
DESCRIPTION_COLUMNS = ("description_html", "description_text")

# A document is captured on initial load, and again after clicking the second thumbnail.
INITIAL_STATE = "initial"
SECOND_THUMBNAIL_STATE = "thumb2"

# The product columns that a scrape overwrites.
CONTENT_COLUMNS = (
    "name_url",
    "back_picture",
    "colors",
    "description_html",
    "description_text",
    "front_picture",
    "manufacturer",
    "name",
    "price_cleaned",
)
CONTENT_DDL = ", ".join(f"{name} string" for name in CONTENT_COLUMNS)


class Table(NamedTuple):
    """A table definition. Merges upsert on ``key`` if one is defined."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


CATEGORY = Table(
    "category",
    "id bigint, url string, created_at timestamp, updated_at timestamp, is_done boolean, "
    "retry smallint, title string, priority smallint, last_page int",
    key=("id",),
)
PAGE = Table(
    "product_page",
    "id bigint, url string, created_at timestamp, updated_at timestamp, is_done boolean, "
    "category_id bigint, retry smallint",
    key=("id",),
    natural_key=("url", "category_id"),
    parent="category",
    parent_column="category_id",
)
PRODUCT = Table(
    "product",
    f"id bigint, page_id bigint, url string, {CONTENT_DDL}, is_done boolean, retry smallint, "
    "created_at timestamp, updated_at timestamp",
    key=("id",),
    natural_key=("url", "page_id"),
    parent="product_page",
    parent_column="page_id",
)
SIZE = Table(
    "product_size",
    "id bigint, product_id bigint, available boolean, value string",
    key=("id",),
    natural_key=("value", "product_id"),
    parent="product",
    parent_column="product_id",
)

# Parent tables come before their child tables.
CATALOG = (CATEGORY, PAGE, PRODUCT, SIZE)

SNAPSHOT = Table(
    "html_snapshot", "url string, html string, fetched_at timestamp, state string"
)
REDESIGN_SNAPSHOT = SNAPSHOT._replace(name="redesign_snapshot")
RESPONSE = Table(
    "raw_response",
    "url string, fetched_at timestamp, status int, content_type string, body binary",
)
SCRAPE = Table(
    "browser_scrape",
    "scrape_id bigint, page_id bigint, url string, scraped_at timestamp, name string, "
    "manufacturer string, colors string, all_size array<string>, disabled_size array<string>, "
    "price string, front_picture string, back_picture string, description_text string, "
    "description_html string",
)
SUBMISSION = Table(
    "category_submission", "id bigint, url string, submitted_at timestamp"
)
EXPORT_REQUEST = Table(
    "export_request",
    "request_id bigint, category_id bigint, gender string, course string, margin string, "
    "requested_at timestamp",
)
REMOVAL = Table("category_removal", "category_id bigint, requested_at timestamp")
REKEY = Table("category_rekey", "old_id bigint, new_id bigint")
DUMP = Table("catalog_dump", "line_id bigint, source_table string, line string")
WEB_PAGE = Table("pages", "page_id bigint, url string, html string")
