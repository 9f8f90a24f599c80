"""Test the output, idempotency and crash recovery of the batch jobs."""

import pytest

from shelfline.plans import crawl, documents, maintenance, queues
from shelfline.plans.stages import Crawl
from shelfline.schemas import CATALOG, CATEGORY, PAGE, SNAPSHOT
from shelfline.sources.store import TableStore
from shelfline.streaming.monitoring import stream_link_log
from tests.support import model
from tests.support.tables import (
    assert_same_catalog,
    assert_same_rows,
    catalog_row,
    at_hour,
    read_tables,
    collect_rows,
    write_tables,
    written,
)


@pytest.fixture(scope="module")
def uninterrupted(spark, odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cycle")
    crawl.crawl_cycle(spark, odd, output_dir)
    return output_dir


def test_cycle_output_matches_reference_model(spark, odd, uninterrupted):
    assert_same_catalog(written(spark, uninterrupted), model.cycle(read_tables(odd)))


def test_cycle_reports_errors_from_all_stages_and_adds_no_violations(
    spark, odd, uninterrupted
):
    store = TableStore(spark, uninterrupted)
    stages = set(model.column_values(collect_rows(store.read("crawl_error")), "stage"))
    assert stages == {"register", "profile", "discover", "scrape"}
    baseline_report = [
        row
        for row in model.check_constraints(model.register(read_tables(odd)))
        if row["source"] == "stored"
    ]
    assert_same_rows(
        collect_rows(store.read("constraint_report")),
        baseline_report,
        ignore=["source", "checked"],
    )


def test_cycle_recovers_from_crash_before_each_commit(
    spark, odd, uninterrupted, tmp_path
):
    class SimulatedCrash(Exception):
        pass

    class CrashingStore(TableStore):
        survived = set()

        def commit(self, **metadata):
            if self.version not in self.survived:
                self.survived.add(self.version)
                raise SimulatedCrash
            super().commit(**metadata)

    while True:
        try:
            Crawl(CrashingStore(spark, odd, tmp_path)).run_cycle()
            break
        except SimulatedCrash:
            continue
    assert len(CrashingStore.survived) == TableStore(spark, odd, uninterrupted).version
    recovered_catalog = written(spark, tmp_path)
    for name, rows in written(spark, uninterrupted).items():
        assert_same_rows(recovered_catalog[name], rows)


def test_rerun_of_completed_cycle_writes_nothing_and_logs_hint(
    spark, odd, uninterrupted, caplog
):
    files = set(uninterrupted.rglob("*"))
    crawl.crawl_cycle(spark, odd, uninterrupted)
    assert set(uninterrupted.rglob("*")) == files
    assert "give another run time" in caplog.text


def test_new_cycle_completes_interrupted_cycle_first(spark, odd, tmp_path):
    Crawl(TableStore(spark, odd, tmp_path), at_hour(0)).run_cycle(stop_after="scrape")
    crawl.crawl_cycle(spark, odd, tmp_path)
    expected = model.cycle(model.cycle(read_tables(odd)))
    assert_same_catalog(
        written(spark, tmp_path), expected, ignore=["created_at", "updated_at"]
    )


@pytest.mark.parametrize(
    "job",
    [
        crawl.register_categories,
        crawl.discover_product_pages,
        crawl.scrape_products,
        maintenance.mark_pages_done,
        maintenance.remove_categories,
        maintenance.repair_interrupted_scrapes,
    ],
)
def test_job_is_idempotent(spark, odd, tmp_path, job):
    job(spark, odd, tmp_path / "first")
    job(spark, tmp_path / "first", tmp_path / "second")
    first, second = (written(spark, tmp_path / name) for name in ("first", "second"))
    for name, rows in first.items():
        assert_same_rows(second[name], rows)
    with pytest.raises(AssertionError):
        assert_same_catalog(first, read_tables(odd))


def test_categories_with_same_url_each_get_all_links(spark, tmp_path):
    tiles = "".join(f"<i class=ImageArea><a href=/{n}></a></i>" for n in range(150))
    html = f"<p class=CategoryProducts><b class=InfoArea>{tiles}"
    folder = write_tables(
        tmp_path,
        category=[
            catalog_row(CATEGORY, id=id, url="a", last_page=1) for id in range(200)
        ],
        html_snapshot=[
            dict(url="a", html=html, fetched_at=at_hour(0), state="initial")
        ],
    )
    pages_df = crawl.discover_product_pages(spark, folder).select("category_id", "url")
    assert pages_df.count() == pages_df.distinct().count() == 200 * 150


def test_scrape_also_writes_sizes_and_done_flags(spark, odd, tmp_path):
    crawl.scrape_products(spark, odd, tmp_path)
    expected = model.scrape(read_tables(odd))
    assert_same_catalog(written(spark, tmp_path), expected)
    failed_ids = model.column_values(
        collect_rows(TableStore(spark, tmp_path).read("crawl_error")), "id"
    )
    assert sorted(failed_ids) == sorted(
        page["id"] for page in expected["product_page"] if not page["is_done"]
    )


def test_reopened_pages_are_rescraped_with_latest_content(spark, odd, tmp_path):
    assert maintenance.reopen_changed_pages(spark, odd, tmp_path).count() > 0
    crawl.scrape_products(spark, tmp_path, tmp_path)
    assert maintenance.reopen_changed_pages(spark, tmp_path).count() == 0
    assert (
        model.done_keys(read_tables(odd)).items()
        <= model.done_keys(written(spark, tmp_path)).items()
    )


def test_upserts_assign_same_product_ids_and_quarantine_orphan_scrapes(
    spark, odd, tmp_path
):
    tables = read_tables(odd)
    maintenance.upsert_sizes(spark, odd, tmp_path)
    assert_same_rows(
        written(spark, tmp_path)["product"],
        collect_rows(maintenance.upsert_products(spark, odd)),
    )
    page_ids = model.column_values(tables["product_page"], "id")
    orphan_ids = {
        row["scrape_id"]
        for row in tables["browser_scrape"]
        if row["page_id"] not in page_ids
    }
    quarantined = collect_rows(TableStore(spark, tmp_path).read("quarantined_scrape"))
    assert orphan_ids and sorted(
        model.column_values(quarantined, "scrape_id")
    ) == sorted(orphan_ids)


@pytest.mark.parametrize("rule, is_done", [("any", True), ("all", False)])
def test_completion_rule_determines_done_flag(spark, tmp_path, rule, is_done):
    category = catalog_row(CATEGORY, id=1)
    pages = [catalog_row(PAGE, id=id, category_id=1, is_done=id == 1) for id in (1, 2)]
    folder = write_tables(tmp_path, category=[category], product_page=pages)
    maintenance.complete_categories(spark, folder, folder, rule)
    assert_same_rows(
        written(spark, folder)["category"], [category | {"is_done": is_done}]
    )


def test_rekey_cascades_to_pages_and_records_rejection_reasons(spark, tmp_path):
    errors = {
        (1, 11): None,
        (11, 12): "unknown_category",
        (2, 2): "id_in_use",
        (3, 13): "several_targets",
        (3, 14): "several_targets",
        (4, 14): "shared_target",
    }
    folder = write_tables(
        tmp_path,
        category=[catalog_row(CATEGORY, id=id) for id in range(1, 5)],
        product_page=[catalog_row(PAGE, id=1, category_id=1)],
        category_rekey=[dict(old_id=old, new_id=new) for old, new in errors] * 2,
    )
    maintenance.rekey_categories(spark, folder, folder)
    tables = written(spark, folder)
    assert_same_rows(
        tables["category"], [catalog_row(CATEGORY, id=id) for id in (11, 2, 3, 4)]
    )
    assert_same_rows(tables["product_page"], [catalog_row(PAGE, id=1, category_id=11)])
    rejected = TableStore(spark, folder).read("rejected_rekey").collect()
    assert {(old, new): error for old, new, error in rejected} | {
        (1, 11): None
    } == errors


def test_decoded_responses_are_appended_to_snapshots(spark, tmp_path):
    existing = dict(url="a", html="old", fetched_at=at_hour(0), state="initial")
    response = dict(url="a", fetched_at=at_hour(1), status=500, body=b"new")
    folder = write_tables(tmp_path, html_snapshot=[existing], raw_response=[response])
    documents.load_raw_responses(spark, folder, folder)
    snapshots = collect_rows(TableStore(spark, folder).read(SNAPSHOT))
    assert_same_rows(
        snapshots, [existing, existing | dict(html="new", fetched_at=at_hour(1))]
    )


def test_load_into_chained_folder_does_not_drop_or_duplicate_snapshots(spark, tmp_path):
    listing = (
        "<p class=CategoryProducts><b class=InfoArea><i class=ImageArea><a href=/{}>"
    )
    old, new, failed = (
        dict(url="a", html=html, fetched_at=at_hour(0), state="initial")
        for html in (listing.format("old"), listing.format("new"), None)
    )
    responses = [
        row | {"body": row["html"] and row["html"].encode()}
        for row in (old, new, failed)
    ]
    source_dir = write_tables(
        tmp_path / "in", html_snapshot=[old], raw_response=responses
    )
    output_dir = tmp_path / "out"
    for input_dir in (source_dir, source_dir, output_dir):
        documents.load_raw_responses(spark, input_dir, output_dir)
        assert_same_rows(
            collect_rows(TableStore(spark, output_dir).read(SNAPSHOT)),
            [old, new, failed],
        )
    links = model.column_values(
        collect_rows(stream_link_log(spark, output_dir)), "link"
    )
    assert sorted(links) == [f"{model.BASE_URL}/new", f"{model.BASE_URL}/old"]


def test_samples_have_exact_size_and_are_deterministic_and_uniform(spark, tmp_path):
    pages = [
        catalog_row(PAGE, id=id, url=str(id), is_done=id >= 20) for id in range(30)
    ]
    folder = write_tables(tmp_path / "a", product_page=pages)
    reversed_folder = write_tables(tmp_path / "b", product_page=pages[::-1])

    def sample_ids(input_dir, **options):
        return model.column_values(
            collect_rows(queues.sample_pending_pages(spark, input_dir, **options)),
            "page_id",
        )

    assert (
        sample_ids(folder) == sample_ids(reversed_folder)
        and len(set(sample_ids(folder))) == 10
    )
    assert sorted(sample_ids(folder, size=25)) == list(range(20))
    sampled_ids = [id for seed in range(40) for id in sample_ids(folder, seed=seed)]
    assert all(10 <= sampled_ids.count(id) <= 30 for id in range(20))
