"""A stateful stream of the facts extracted so far for each url.

Each document is parsed once on arrival and produces slot updates (see ``registers``). A
micro-batch receives the full state of the urls it affects, so a late document never overwrites a
newer one, and no batch reads the history of unrelated urls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import truncate_to_column_limit
from shelfline.operators import extract
from shelfline.schemas import CONTENT_DDL, INITIAL_STATE, SECOND_THUMBNAIL_STATE, Table
from shelfline.session import materialize
from shelfline.site import Site
from shelfline.streaming.registers import SLOTS_DDL, track_latest_slot_values

_PROFILE_DDL = "title string, last_page int, template string"
_PRODUCT_DDL = f"{CONTENT_DDL}, has_second_thumb boolean"
_EVENT_DDL = "url string, time bigint, links array<string>, profile_error string, product_error string"
_SIZE_SLOT_PREFIX = "size:"

PROFILE_FACT = Table(
    "profile_fact", f"url string, fetched_at timestamp, {_PROFILE_DDL}", key=("url",)
)
# ``first_at`` and ``last_at`` are the fetch times of the url's earliest and latest ready documents.
PRODUCT_FACT = Table(
    "product_fact",
    f"url string, first_at timestamp, last_at timestamp, {CONTENT_DDL}, "
    "all_size array<string>, disabled_size array<string>",
    key=("url",),
)


def build_fact_stream(
    snapshots: DataFrame,
    site: Site,
    profile: bool = False,
    links: bool = False,
    product: bool = False,
) -> DataFrame:
    """Extract the selected fact types from ``snapshots`` as a stream to read with ``FactBatch``.

    A listing also looks up the state of the urls it links to, so a newly discovered page picks up
    documents that arrived earlier.
    """
    is_initial = F.col("state") == INITIAL_STATE
    documents = snapshots.filter(
        F.col("state").isin(INITIAL_STATE, *[SECOND_THUMBNAIL_STATE] * product)
    )
    html_columns = {"source": F.col("html"), "html": F.when(is_initial, F.col("html"))}
    slot_updates = [F.create_map().cast("map<string, string>")]
    event_fields = {}
    if profile:
        is_usable = is_initial & F.isnull("profile_error")
        slot_updates.append(_slot_update(is_usable, "profile", _to_json(_PROFILE_DDL)))
        event_fields["profile_error"] = F.col("profile_error")
    if links:
        event_fields["links"] = F.when(F.size("links") > 0, F.col("links"))
    if product:
        html_columns["thumb_html"] = F.when(~is_initial, F.col("html"))
        is_ready = is_initial & F.isnull("product_error")
        size_entries = F.transform(
            F.filter("sizes", lambda _: is_ready),
            lambda size: F.struct(
                F.concat(F.lit(_SIZE_SLOT_PREFIX), size.value), size.available
            ),
        )
        slot_updates += [
            _slot_update(is_ready, "product", _to_json(_PRODUCT_DDL)),
            _slot_update(~is_initial, "click", F.col("thumb_picture")),
            F.map_from_entries(size_entries).cast("map<string, string>"),
        ]
        event_fields["product_error"] = F.col("product_error")

    event_time = F.unix_micros("fetched_at").alias("time")
    event = F.struct(
        "url", event_time, *(value.alias(name) for name, value in event_fields.items())
    )
    has_event = is_initial & F.array_contains(
        F.array(*map(F.isnotnull, event_fields.values())), True
    )
    parsed = extract.parse_documents(
        documents.withColumns(html_columns),
        site,
        profile=profile,
        links=links,
        product=product,
    ).withColumn("claims", F.map_concat(*slot_updates))
    updates = parsed.select(
        "url",
        event_time,
        F.when(F.size("claims") > 0, F.col("source")).alias("html"),
        "claims",
        (F.col("links") if links else F.array().cast("array<string>")).alias("asks"),
        F.when(has_event, F.to_json(event)).alias("event"),
    )
    return track_latest_slot_values(updates)


def _slot_update(condition: Column, slot: str, value: Column) -> Column:
    return F.when(condition, F.create_map(F.lit(slot), value)).otherwise(F.create_map())


def _to_json(ddl: str) -> Column:
    return F.to_json(F.struct(*Table("", ddl).columns))


class FactBatch:
    """A micro-batch of ``build_fact_stream``, materialized because evaluating it updates state."""

    def __init__(self, batch: DataFrame):
        self.rows = materialize(batch)

    def _slots(self) -> DataFrame:
        state_rows = self.rows.filter("url IS NOT NULL AND json IS NOT NULL")
        return state_rows.select(
            "url", F.explode(F.array(F.from_json("json", SLOTS_DDL))).alias("slots")
        )

    def _events(self) -> DataFrame:
        events = self.rows.filter("url IS NULL AND json IS NOT NULL")
        parsed = events.select(F.inline(F.array(F.from_json("json", _EVENT_DDL))))
        return parsed.withColumn("fetched_at", F.timestamp_micros("time"))

    def urls(self) -> DataFrame:
        """Return the urls that have state or events in this batch. May contain duplicates."""
        url = F.coalesce("url", F.get_json_object("json", "$.url")).alias("url")
        return self.rows.filter("json IS NOT NULL").select(url)

    def profiles(self) -> DataFrame:
        """Return the latest valid profile of each affected url as ``PROFILE_FACT`` rows."""
        profile_slot = F.col("slots")["profile"]
        return (
            self._slots()
            .filter(profile_slot.isNotNull())
            .select(
                "url",
                F.timestamp_micros(profile_slot["last_at"]).alias("fetched_at"),
                F.inline(F.array(F.from_json(profile_slot["value"], _PROFILE_DDL))),
            )
        )

    def products(self) -> DataFrame:
        """Return ``PRODUCT_FACT`` rows for the affected urls with at least one ready document."""

        def get_size_labels(slots: Column) -> Column:
            start = F.lit(len(_SIZE_SLOT_PREFIX) + 1)
            return F.transform(F.map_keys(slots), lambda slot: F.substr(slot, start))

        product_slot, click_slot = (
            F.col("slots")[slot] for slot in ("product", "click")
        )
        sizes = F.map_filter(
            "slots", lambda slot, _: slot.startswith(_SIZE_SLOT_PREFIX)
        )
        sold_out = F.map_filter(sizes, lambda _, size: size["value"] == "false")
        back_picture = F.when(F.col("has_second_thumb"), click_slot["value"])
        return (
            self._slots()
            .filter(product_slot.isNotNull())
            .select(
                "*", F.inline(F.array(F.from_json(product_slot["value"], _PRODUCT_DDL)))
            )
            .withColumns(
                {
                    field: F.timestamp_micros(product_slot[field])
                    for field in ("first_at", "last_at")
                }
            )
            .withColumns(
                {
                    "all_size": get_size_labels(sizes),
                    "disabled_size": get_size_labels(sold_out),
                }
            )
            .withColumn(
                "back_picture", truncate_to_column_limit("back_picture", back_picture)
            )
            .select(*PRODUCT_FACT.columns)
        )

    def listings(self) -> DataFrame:
        """Return (url, links, seen_at) for each fetch in the batch that links to products."""
        listing_events = self._events().filter("links IS NOT NULL")
        return listing_events.selectExpr("url", "links", "fetched_at AS seen_at")

    def failures(self, stage: str, error_column: str) -> DataFrame:
        """Return distinct (stage, url, fetched_at, error) rows where ``error_column`` is set."""
        failed_events = self._events().filter(f"{error_column} IS NOT NULL")
        errors = failed_events.selectExpr(
            f"'{stage}' AS stage", "url", "fetched_at", f"{error_column} AS error"
        )
        return errors.distinct()
