"""Compare each job with an independent reference on sample, edge-case and empty datasets."""

import pytest

from shelfline.jobs import get_all_jobs
from shelfline.statements import load_statements
from tests.support import model
from tests.support.plans import assert_scalable, watching_writes, without_broadcasts
from tests.support.tables import assert_same_rows, run_sql

# Maps jobs that generate IDs for new rows to the table whose existing IDs they must preserve.
GENERATED_ID_TABLE_BY_JOB = {
    "discover_product_pages": "product_page",
    "stream_link_discovery": "product_page",
    "scrape_products": "product",
    "upsert_products": "product",
    "stream_product_ingest": "product",
    "upsert_sizes": "product_size",
}


def run(spark, name, folder):
    result_df = get_all_jobs()[name](spark, folder)
    assert_scalable(result_df)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(spark, start_ahead, request):
    """Run jobs and check every plan they write or return, with broadcasts off for edge-case data."""
    sessions = {"sample": spark, "odd": without_broadcasts(spark), "empty": spark}
    with watching_writes(assert_scalable):
        yield start_ahead(
            lambda name, folder: (
                run,
                sessions[folder],
                name,
                request.getfixturevalue(folder),
            )
        )


@pytest.fixture
def result(results, request):
    return results[request.node].result()


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql(result, folder, name):
    expected = run_sql(load_statements()[name], folder)
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
