"""Test adding categories by URL, removing them by id, and the result reported for each edit."""

from shelfline.plans.maintenance import edit_categories
from shelfline.schemas import CATALOG, CATEGORY, PAGE
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    catalog_row,
    read_tables,
    collect_rows,
    write_tables,
    written,
)

COUNT_COLUMNS = ("pages", "products", "sizes")


def test_logged_commands_are_applied_and_reported_exactly_once(spark, sample, tmp_path):
    tables = read_tables(sample)
    results = collect_rows(edit_categories(spark, sample, tmp_path))
    results_by_key = {(row["command"], row["ref"]): row for row in results}
    assert len(results_by_key) == len(results)
    last_id = max(model.column_values(tables["category"], "id"))

    for ref in set(model.column_values(tables["category_removal"], "category_id")):
        result, parent_ids, deleted = results_by_key.pop(("remove", ref)), [ref], []
        for table in CATALOG:
            rows, column = tables[table.name], table.parent_column or "id"
            deleted.append([row for row in rows if row[column] in parent_ids])
            tables[table.name] = [row for row in rows if row[column] not in parent_ids]
            parent_ids = model.column_values(deleted[-1], "id")
        expected = (
            ("removed", deleted[0][0]["url"]) if deleted[0] else ("unknown", None)
        )
        assert (result["outcome"], result["url"], result["new_id"]) == (*expected, None)
        assert [result[count_column] for count_column in COUNT_COLUMNS] == list(
            map(len, deleted[1:])
        )

    submissions = tables["category_submission"]
    distinct_submissions = {
        (row["submitted_at"], row["id"], row["url"]) for row in submissions
    }
    for submitted_at, ref, url in sorted(distinct_submissions):
        result = results_by_key.pop(("add", ref))
        assert result["url"] == url and not any(map(result.get, COUNT_COLUMNS))
        if url and len(url) <= 2044:
            assert result["outcome"] == "added" and result["new_id"] > last_id
            last_id = result["new_id"]
            new_category = catalog_row(
                CATEGORY, id=last_id, url=url, created_at=submitted_at, last_page=1
            )
            tables["category"].append(new_category)
        else:
            assert (result["outcome"], result["new_id"]) == ("rejected", None)
    assert not results_by_key

    assert_same_rows(collect_rows(edit_categories(spark, sample, tmp_path)), results)
    for name, rows in written(spark, tmp_path).items():
        assert_same_rows(rows, tables[name])


def test_urls_passed_as_arguments_never_reuse_ids(spark, tmp_path):
    orphan = catalog_row(PAGE, category_id=2**50)
    folder = write_tables(tmp_path, product_page=[orphan])
    first_results_df = edit_categories(
        spark, folder, folder, add_urls=["a", "", "a"], remove_ids=[2**50]
    )
    assert set(
        first_results_df.select("ref", "outcome", "new_id", "pages").collect()
    ) == {
        (1, "added", 2**50 + 1, 0),
        (2, "rejected", None, 0),
        (3, "added", 2**50 + 2, 0),
        (2**50, "unknown", None, 0),
    }
    second_results_df = edit_categories(spark, folder, folder, remove_ids=[2**50 + 2])
    assert second_results_df.first().outcome == "removed"
    assert (
        edit_categories(spark, folder, folder, add_urls=["b"]).first().new_id
        == 2**50 + 3
    )
    catalog = written(spark, folder)
    assert sorted(model.column_values(catalog["category"], "url")) == ["a", "b"]
    assert_same_rows(catalog["product_page"], [orphan])


def test_adds_are_rejected_on_id_overflow(spark, tmp_path):
    folder = write_tables(tmp_path, category=[catalog_row(CATEGORY, id=2**63 - 2)])
    results_df = edit_categories(spark, folder, folder, add_urls=["", "a", "b"])
    results = sorted(results_df.select("ref", "outcome", "new_id").collect())
    assert results == [
        (1, "rejected", None),
        (2, "added", 2**63 - 1),
        (3, "rejected", None),
    ]
