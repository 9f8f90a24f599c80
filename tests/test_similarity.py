"""Tests for similarity join optimizations, on inputs with many pairs near the thresholds."""

import random
from collections import Counter

import pytest

from shelfline.operators import overlap
from shelfline.plans import duplicates
from shelfline.schemas import CATEGORY, PAGE, PRODUCT
from shelfline.sources.store import read_tables
from shelfline.statements import load_statements
from tests.support import model
from tests.support.tables import (
    assert_same_rows,
    catalog_row,
    collect_rows,
    run_sql,
    write_tables,
)


def overlapping_catalog(seed: int) -> dict:
    """Build a catalog where adjacent categories share a few URLs and three URLs are widely shared."""
    rng, category_urls = random.Random(seed), []
    for id in range(300):
        urls = {f"own {id} {n}" for n in range(rng.choice([2, 9, *range(14, 30)]))}
        urls |= {
            f"local {id // 4} {rng.randrange(12)}" for _ in range(rng.randrange(8))
        }
        urls |= {
            f"everywhere {n}"
            for n, probability in enumerate([0.9, 0.3, 0.1])
            if rng.random() < probability
        }
        category_urls += [(id, url) for url in sorted(urls)]
    return {
        "category": [catalog_row(CATEGORY, id=id) for id in range(295)],
        "product_page": [catalog_row(PAGE, id=id, category_id=id) for id in range(300)],
        "product": [
            catalog_row(PRODUCT, id=n, page_id=id, url=url)
            for n, (id, url) in enumerate(category_urls)
        ],
    }


@pytest.mark.parametrize("seed", [0, 1])
def test_category_groups_match_brute_force(spark, tmp_path, seed):
    tables = overlapping_catalog(seed)
    expected = list(model.category_groups(tables))
    assert len(Counter(model.column_values(expected, "group_size"))) > 2
    assert_same_rows(
        collect_rows(
            duplicates.category_groups(spark, write_tables(tmp_path, **tables))
        ),
        expected,
    )


@pytest.mark.parametrize("own_urls, is_one_group", [(40, False), (3, True)])
def test_hot_urls_do_not_generate_all_category_pairs(
    spark, tmp_path, own_urls, is_one_group
):
    rng, num_categories = random.Random(0), 2_000
    category_urls = [
        (id, f"own {id} {n}") for id in range(num_categories) for n in range(own_urls)
    ]
    category_urls += [
        (id, f"wide {n}")
        for id in range(num_categories)
        for n in rng.sample(range(5), 4)
    ]
    folder = write_tables(
        tmp_path,
        category=[catalog_row(CATEGORY, id=id) for id in range(num_categories)],
        product_page=[
            catalog_row(PAGE, id=id, category_id=id) for id in range(num_categories)
        ],
        product=[
            dict(id=n, page_id=id, url=url) for n, (id, url) in enumerate(category_urls)
        ],
    )
    bundles = overlap.find_shared_bundles(*read_tables(spark, folder, PAGE, PRODUCT))
    assert (
        sum(df.count() for df in overlap.find_link_candidates(bundles))
        <= 2 * num_categories
    )
    group_sizes = (
        duplicates.category_groups(spark, folder)
        .select("group_size")
        .distinct()
        .collect()
    )
    assert group_sizes == [(num_categories if is_one_group else 1,)]


def test_overlap_finds_all_pairs_when_url_spans_multiple_tiles(spark, tmp_path):
    folder = write_tables(tmp_path, **overlapping_catalog(0))
    expected = run_sql(load_statements()["category_overlap"], folder).to_pylist()
    assert_same_rows(collect_rows(duplicates.category_overlap(spark, folder)), expected)


def test_prefix_filtering_has_no_false_negatives(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(60)]
    products = []
    for _ in range(150):
        name_tokens = rng.sample(vocabulary, rng.randint(1, 25))
        for _ in range(6):
            edited_tokens = [
                token for token in name_tokens if rng.random() < 0.93
            ] + rng.sample(vocabulary, rng.randrange(2))
            id = len(products)
            products.append(
                catalog_row(
                    PRODUCT,
                    id=id,
                    url=str(id),
                    manufacturer="m",
                    name=" ".join(edited_tokens),
                )
            )
    folder = write_tables(tmp_path, product=products)
    expected = run_sql(load_statements()["match_relisted_products"], folder).to_pylist()
    assert {0.8, 1.0} < set(model.column_values(expected, "similarity"))
    assert_same_rows(
        collect_rows(duplicates.match_relisted_products(spark, folder)), expected
    )
