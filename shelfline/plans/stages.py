"""Batch crawl stages and the cycle that runs them in sequence."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from shelfline.operators import categories, extract, frontier, pages, products
from shelfline.operators.constraints import check_constraints
from shelfline.operators.snapshots import UrlFilter, get_current_documents
from shelfline.schemas import CATEGORY, PAGE, PRODUCT, SIZE, SNAPSHOT, SUBMISSION, Table
from shelfline.session import materialize, scratch_scope, run_concurrently
from shelfline.site import SHOP, Site
from shelfline.sources.document_view import (
    has_view,
    create_view_if_missing,
    read_current_documents,
)
from shelfline.sources.store import TableStore

STAGES = ("register", "profile", "discover", "scrape", "finish_scrape", "audit")

# Records rejected by the last run. ``id`` refers to the submission, category, page or product.
CRAWL_ERROR = Table("crawl_error", "stage string, id bigint, url string, error string")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crawl:
    """Crawl pipeline whose stages read upstream output from ``store`` and merge in their changes.

    A stage parses only the documents needed by its pending tasks. Cycles maintain an incremental
    view of the current documents, so each reads only the log files added since the previous cycle.
    """

    store: TableStore
    run_time: datetime = DEFAULT_RUN_TIME
    site: Site = SHOP

    def run(self, *stages: str) -> None:
        """Run the given stages and publish their tables in a single commit."""
        self.store.declare(CRAWL_ERROR)
        for stage in stages:
            self._run_stage(stage)
        self.store.commit()

    def run_cycle(self, stop_after: str = STAGES[-1]) -> None:
        """Run the remaining stages of the cycle for ``run_time``, through ``stop_after``.

        Each stage's output is committed atomically with its completion marker, so it takes effect
        exactly once. Any unfinished cycle from a previous run is completed first.
        """
        create_view_if_missing(self.store)
        cycle = self.store.notes.get("crawl_cycle")
        if (
            cycle
            and (previous_run_time := datetime.fromisoformat(cycle["run_time"]))
            != self.run_time
        ):
            replace(self, run_time=previous_run_time)._continue(cycle, STAGES[-1])
            cycle = None
        if not cycle:
            cycle = {"run_time": self.run_time.isoformat(), "finished": []}
            self.store.declare(CRAWL_ERROR)
        elif stop_after in cycle["finished"]:
            log.warning(
                "the cycle of %s has run; give another run time to go on", self.run_time
            )
        self._continue(cycle, stop_after)

    def _continue(self, cycle: dict, stop_after: str) -> None:
        for stage in STAGES[len(cycle["finished"]) : STAGES.index(stop_after) + 1]:
            self._run_stage(stage)
            cycle = cycle | {"finished": [*cycle["finished"], stage]}
            self.store.commit(crawl_cycle=cycle)

    def register(self) -> None:
        category, submissions = map(self.store.read, (CATEGORY, SUBMISSION))
        registered = categories.build_new_categories(category, submissions)
        self._write(
            CATEGORY,
            registered,
            "register",
            categories.get_rejected_submissions(submissions),
        )

    def profile(self) -> None:
        category = self.store.read(CATEGORY)
        documents = self._documents(frontier.get_pending_categories(category))
        parsed = materialize(
            extract.parse_documents(documents, self.site, profile=True)
        )
        profiles = categories.get_valid_profiles(parsed)
        profiled = categories.apply_profiles(
            category, profiles, timestamp_literal(self.run_time)
        )
        errors = frontier.failures(
            frontier.get_pending_categories(category), parsed, "profile_error"
        )
        self._write(CATEGORY, profiled, "profile", errors)

    def discover(self) -> None:
        category, page = map(self.store.read, (CATEGORY, PAGE))
        documents = self._documents(partial(frontier.near_listings, category=category))
        listings = extract.listings(documents.select("url", "html"), self.site)
        timestamped = listings.withColumn("seen_at", timestamp_literal(self.run_time))
        links = materialize(pages.get_category_links(category, timestamped))
        new_pages = pages.new_pages(page, links, self.store.last_id(PAGE))
        rejected = links.filter("error IS NOT NULL").withColumnRenamed(
            "category_id", "id"
        )
        self._write(PAGE, new_pages, "discover", rejected)

    def scrape(self) -> None:
        """Upsert the scraped products and stage them with their sizes for ``finish_scrape``."""
        page, product = map(self.store.read, (PAGE, PRODUCT))
        tasks = frontier.get_product_tasks(page, product)
        documents = self._documents(tasks, with_thumbnail=True)
        parsed, last_id = run_concurrently(
            self.store.spark,
            lambda: materialize(
                extract.parse_documents(documents, self.site, product=True)
            ),
            lambda: self.store.last_id(PRODUCT),
        )
        upserts = products.build_products_from_documents(
            tasks, parsed, product, last_id, self.run_time
        )
        scraped = self.store.replace("scraped_product", upserts)
        errors = frontier.failures(
            tasks.withColumnRenamed("page_id", "id"), parsed, "product_error"
        )
        self._write(PRODUCT, scraped, "scrape", errors)

    def finish_scrape(self) -> None:
        """Upsert the scraped products' sizes and mark pages with a completed product as done."""
        store = self.store
        page, product, size, scraped = map(
            store.read, (PAGE, PRODUCT, SIZE, "scraped_product")
        )
        size_upserts = products.get_size_upserts(
            size, products.explode_sizes(scraped), store.last_id(SIZE)
        )
        scraped_pages = frontier.get_interrupted_pages(page, product)
        store.merge_all(
            {
                SIZE: size_upserts,
                PAGE: pages.mark_scraped_pages_done(page, scraped_pages),
            }
        )

    def audit(self) -> None:
        """Write ``constraint_report``. Only warn on violations, as they may come from the input."""
        report = self.store.replace(
            "constraint_report", check_constraints(self.store.catalog())
        )
        if violations := report.filter("violations > 0").collect():
            log.warning(
                "the catalog in %s breaks constraints: %s",
                self.store.output_dir,
                violations,
            )

    def _documents(
        self, url_filter: UrlFilter, with_thumbnail: bool = False
    ) -> DataFrame:
        if has_view(self.store):
            return read_current_documents(self.store, url_filter, with_thumbnail)
        return get_current_documents(
            self.store.read(SNAPSHOT), url_filter, with_thumbnail
        )

    def _run_stage(self, stage: str) -> None:
        log.info("running stage %s", stage)
        with scratch_scope(self.store.spark):
            getattr(self, stage)()

    def _write(
        self, table: Table, upserts: DataFrame, stage: str, errors: DataFrame
    ) -> None:
        self.store.merge_all(
            {table: upserts, CRAWL_ERROR: errors.withColumn("stage", F.lit(stage))}
        )
