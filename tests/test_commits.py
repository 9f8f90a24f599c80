"""Test incremental commits and write-time constraint checks."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.plans import maintenance
from shelfline.plans.commits import commit_scrape_batches
from shelfline.schemas import CATALOG, CATEGORY, PAGE, PRODUCT, SCRAPE, SIZE
from shelfline.sources.store import TableStore
from shelfline.sources.write_checks import REJECT_VIOLATIONS_CONF, ConstraintViolation
from tests.support import model
from tests.support.odd_shop import make_edge_case_shop
from tests.support.tables import (
    assert_same_catalog,
    assert_same_rows,
    catalog_row,
    at_hour,
    collect_rows,
    write_file,
    write_tables,
    written,
)

OVERLONG_LABEL = "x" * 2045


def scrape(**overrides) -> dict:
    return (
        dict.fromkeys(SCRAPE.columns)
        | dict(scrape_id=0, scraped_at=at_hour(0))
        | overrides
    )


def apply_records(tables: dict, records: list[dict]) -> dict:
    """Apply scrapes to the catalog. Those with an overlong label set no sizes or page flag."""
    valid = [
        record for record in records if OVERLONG_LABEL not in (record["all_size"] or [])
    ]
    sanitized = [
        record if record in valid else record | {"all_size": []} for record in records
    ]
    pages = model.browse(tables | {SCRAPE.name: valid})[PAGE.name]
    return model.browse(tables | {SCRAPE.name: sanitized}) | {PAGE.name: pages}


def index_by_natural_key(tables: dict) -> dict[tuple, dict]:
    keys = {row["id"]: (row["page_id"], row["url"]) for row in tables[PRODUCT.name]}
    sizes = (size for size in tables[SIZE.name] if size["product_id"] in keys)
    return (
        {(PAGE, page["id"], page["url"], ""): page for page in tables[PAGE.name]}
        | {
            (PRODUCT, *keys[product["id"]], ""): product
            for product in tables[PRODUCT.name]
        }
        | {(SIZE, *keys[size["product_id"]], size["value"]): size for size in sizes}
    )


def diff_catalogs(commit_no: int, before: dict, after: dict):
    old_rows = index_by_natural_key(before)
    for (table, *key), row in index_by_natural_key(after).items():
        if row != (old := old_rows.get((table, *key))):
            changed_columns = ",".join(
                c for c in table.columns if old and old[c] != row[c]
            )
            yield commit_no, table.name, *key, (
                "update" if old else "insert"
            ), changed_columns


def test_change_log_matches_commit_diffs_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_shop(4)
    for record in tables[SCRAPE.name]:
        if record["scrape_id"] % 9 == 0:
            record["all_size"] = ["S", OVERLONG_LABEL]
    records = tables[SCRAPE.name]
    folder = write_tables(tmp_path, **tables)
    cutoff = sorted(model.column_values(records, "scraped_at"))[len(records) // 2]
    boundaries = [cutoff, cutoff - timedelta(microseconds=1)]
    first_catalog = apply_records(
        tables, [record for record in records if record["scraped_at"] < cutoff]
    )
    last_catalog = apply_records(
        first_catalog, [record for record in records if record["scraped_at"] >= cutoff]
    )

    commit = TableStore.commit
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            TableStore,
            "commit",
            lambda store: 1 / 0 if store.version else commit(store),
        )
        commit_scrape_batches(spark, folder, folder, boundaries)
    assert_same_catalog(written(spark, folder), first_catalog)

    change_log = commit_scrape_batches(spark, folder, folder, boundaries).collect()
    assert sorted(change_log) == sorted(
        [
            *diff_catalogs(1, tables, first_catalog),
            *diff_catalogs(3, first_catalog, last_catalog),
        ]
    )
    assert (
        index_by_natural_key(written(spark, folder)).keys()
        == index_by_natural_key(last_catalog).keys()
    )
    page_ids = set(model.column_values(tables[PAGE.name], "id"))
    reasons = {
        r["scrape_id"]: "label_too_long" for r in records if r["scrape_id"] % 9 == 0
    }
    reasons |= {
        r["scrape_id"]: "unknown_page" for r in records if r["page_id"] not in page_ids
    }
    rejected_df = (
        TableStore(spark, folder).read("refused_scrape").select("scrape_id", "reason")
    )
    assert sorted(rejected_df.collect()) == sorted(reasons.items())

    files = set(tmp_path.rglob("*"))
    commit_scrape_batches(spark, folder, folder, boundaries)
    assert set(tmp_path.rglob("*")) == files

    late_record = scrape(
        scrape_id=-12345, page_id=min(page_ids), url="late", scraped_at=at_hour(-9999)
    )
    write_file(
        tmp_path / f"{SCRAPE.name}.parquet" / "late.parquet", SCRAPE.name, [late_record]
    )
    new_changes = set(
        commit_scrape_batches(spark, folder, folder, boundaries).collect()
    ) - set(change_log)
    assert new_changes == set(
        diff_catalogs(4, last_catalog, apply_records(last_catalog, [late_record]))
    )


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    """Write 1,000 categories with one row per catalog table, plus one scrape and one removal."""
    tables = {
        table.name: [
            catalog_row(table, **{"id": n, table.parent_column or "id": n})
            for n in range(1000)
        ]
        for table in CATALOG
    }
    return write_tables(
        tmp_path_factory.mktemp("large"),
        **tables,
        browser_scrape=[scrape(page_id=7, url="", all_size=[""])],
        category_removal=[dict(category_id=7, requested_at=at_hour(0))],
    )


@pytest.mark.parametrize(
    "job, changed",
    [
        (commit_scrape_batches, [PAGE, PRODUCT, SIZE]),
        (maintenance.upsert_sizes, [PRODUCT, SIZE]),
        (maintenance.mark_pages_done, [PAGE]),
        (maintenance.remove_categories, CATALOG),
    ],
)
def test_single_row_change_writes_one_row(spark, large, tmp_path: Path, job, changed):
    job(spark, large, tmp_path)
    for table in CATALOG:
        files = (tmp_path / table.name).rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == (
            table in changed
        )


def test_constraint_violations_are_counted_on_write_and_can_abort_commit(
    spark, large, tmp_path
):
    session = spark.newSession()
    sizes = [
        (1, 1, None, "a"),
        (2, 2, True, OVERLONG_LABEL),
        (3, 3, None, None),
        (4, 4, True, "fine"),
    ]
    store = TableStore(session, large, tmp_path)
    store.merge(SIZE, session.createDataFrame(sizes, SIZE.ddl))
    store.publish({CATEGORY: store.read(CATEGORY).filter("false")})
    assert TableStore(session, tmp_path, tmp_path).notes["written"] == {
        SIZE.name: {"rows": 4, "not_null": 2, "max_length": 1},
        CATEGORY.name: {"rows": 0, "not_null": 0, "max_length": 0},
    }

    session.conf.set(REJECT_VIOLATIONS_CONF, "true")
    store.merge(SIZE, session.createDataFrame(sizes[3:], SIZE.ddl))
    store.commit()
    pages_before = collect_rows(store.read(PAGE))
    store.merge(
        PAGE, session.createDataFrame([catalog_row(PAGE, url=OVERLONG_LABEL)], PAGE.ddl)
    )
    with pytest.raises(ConstraintViolation, match="product_page.max_length"):
        store.commit()
    assert_same_rows(
        collect_rows(TableStore(session, tmp_path).read(PAGE)), pages_before
    )
