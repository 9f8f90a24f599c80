"""Test sketches against exact counts, and trained models against held-out data."""

import json
import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from shelfline.operators import sketches
from shelfline.plans import documents, reports, suggestions
from shelfline.schemas import CATEGORY, PAGE, PRODUCT
from shelfline.site import SHOP, rules_from_data
from shelfline.sources.store import TableStore
from tests.support import model
from tests.support.tables import (
    catalog_row,
    at_hour,
    read_tables,
    collect_rows,
    write_tables,
)


def fetches_by_day(folder):
    snapshots = read_tables(folder)["html_snapshot"]
    snapshots_by_day = model.group_by(
        [row | {"day": row["fetched_at"].date()} for row in snapshots], "day"
    )
    return {
        day: Counter(model.column_values(rows, "url"))
        for day, rows in snapshots_by_day.items()
    }


def test_approx_coverage_is_within_five_percent(spark, folder):
    daily_counts = fetches_by_day(folder)
    rows = collect_rows(reports.approx_crawl_coverage(spark, folder))
    assert sorted(model.column_values(rows, "fetch_day")) == sorted(daily_counts)
    for row in rows:
        assert row["fetches"] == daily_counts[row["fetch_day"]].total()
        for column, window_days in (
            ("urls_day", 1),
            ("urls_week", 7),
            ("urls_total", 10_000),
        ):
            window_urls = (
                urls
                for day, urls in daily_counts.items()
                if timedelta(0) <= row["fetch_day"] - day < timedelta(window_days)
            )
            assert row[column] == pytest.approx(
                len(set().union(*window_urls)), rel=0.05
            )


def test_hot_urls_include_all_heavy_hitters_and_no_infrequent_urls(spark, folder):
    hot_urls = {
        (r["fetch_day"], r["url"]): r
        for r in collect_rows(reports.approx_hot_urls(spark, folder))
    }
    for day, url_counts in fetches_by_day(folder).items():
        for url, fetches in url_counts.items():
            if row := hot_urls.pop((day, url), None):
                assert row["day_fetches"] == url_counts.total() <= 100 * fetches
                assert abs(row["fetches"] - fetches) <= url_counts.total() / 100
            else:
                assert fetches < 0.02 * url_counts.total()
    assert not hot_urls


def test_sketches_stay_accurate_when_url_cardinality_exceeds_capacity(spark):
    url_expr = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 102 = 1 THEN 'warm' ELSE string(id) END"
    fetches_df = spark.range(0, 300_000, 1, 8).selectExpr(
        f"{url_expr} AS url", "timestamp(0) AS fetched_at"
    )
    ((_, hot_url, fetches, _),) = sketches.find_hot_urls(fetches_df, 0.015).collect()
    assert hot_url == "hot" and abs(fetches - 6_000) <= 600
    estimate = sketches.estimate_crawl_coverage(fetches_df).first().urls_total
    assert estimate == pytest.approx(fetches_df.distinct().count(), rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    tables, prices = read_tables(folder), {}
    category_by_page = {
        page["id"]: page["category_id"] for page in tables["product_page"]
    }
    for product in tables["product"]:
        price = model.format_price_cell(product["price_cleaned"], 70, 500)
        if product["page_id"] in category_by_page and price not in (
            None,
            product["price_cleaned"],
        ):
            prices.setdefault(category_by_page[product["page_id"]], []).append(
                int(price)
            )
    for row in collect_rows(reports.approx_price_quantiles(spark, folder)):
        sorted_prices = sorted(prices.pop(row["category_id"]))
        assert row["priced"] == len(sorted_prices)
        for percentile in (10, 50, 90):
            low = (percentile - 1) * len(sorted_prices) // 100
            high = math.ceil((percentile + 1) * len(sorted_prices) / 100)
            assert row[f"p{percentile}"] in sorted_prices[max(low - 1, 0) : high + 1]
    assert not prices


def test_department_accuracy(spark, sample, tmp_path):
    rows = collect_rows(suggestions.predict_department(spark, sample, tmp_path))
    accuracy = statistics.mean(
        row["label"] == row["predicted"] for row in rows if row["label"]
    )
    assert accuracy > 0.65
    assert set(model.column_values(rows, "predicted")) <= set(
        model.column_values(rows, "label")
    ) - {None}
    report = TableStore(spark, tmp_path).read("department_suggestion_quality").first()
    assert report.accuracy == pytest.approx(accuracy)


def test_gender_auc(spark, sample, tmp_path):
    by_label = model.group_by(
        collect_rows(suggestions.predict_feed_gender(spark, sample, tmp_path)), "label"
    )
    female_scores, male_scores, unlabeled_scores = (
        model.column_values(by_label[label], "female_score")
        for label in ("Женский", "Мужской", None)
    )
    auc = statistics.mean(
        (f > m) + (f == m) / 2 for f in female_scores for m in male_scores
    )
    assert auc > 0.7 and all(
        0 <= score <= 1 for score in female_scores + male_scores + unlabeled_scores
    )
    assert TableStore(spark, tmp_path).read(
        "gender_suggestion_quality"
    ).first().auc == pytest.approx(auc)


def test_price_log_error_beats_median_baseline(spark, sample, tmp_path):
    rows = [
        row
        for row in collect_rows(suggestions.estimate_prices(spark, sample, tmp_path))
        if row["known_price"]
    ]
    median = statistics.median(model.column_values(rows, "known_price"))
    log_error = statistics.mean(
        abs(math.log(row["estimated_price"] / row["known_price"])) for row in rows
    )
    assert log_error < 0.65 * statistics.mean(
        abs(math.log(median / row["known_price"])) for row in rows
    )
    assert TableStore(spark, tmp_path).read(
        "price_suggestion_quality"
    ).first().log_error == pytest.approx(log_error)


def collect_estimates(spark, folder, products):
    rows = collect_rows(
        suggestions.estimate_prices(spark, write_tables(folder, product=products))
    )
    return {row["product_id"]: row["estimated_price"] for row in rows}


def test_price_estimate_has_no_target_leakage_from_same_url(spark, odd, tmp_path):
    products = read_tables(odd)["product"]
    ((url, _),) = Counter(model.column_values(products, "url")).most_common(1)
    repriced = [
        p | {"price_cleaned": "99999€"} if p["url"] == url else p
        for p in reversed(products)
    ]
    before = collect_estimates(spark, tmp_path / "a", products)
    after = collect_estimates(spark, tmp_path / "b", repriced)
    assert all(before[p["id"]] == after[p["id"]] for p in products if p["url"] == url)
    assert before != after and all(0 < price < math.inf for price in after.values())


def test_single_known_price_yields_estimates_for_all_other_urls(spark, tmp_path):
    products = [
        catalog_row(PRODUCT, id=id, url=str(id), price_cleaned="" if id else "500руб.")
        for id in range(30)
    ]
    assert collect_estimates(spark, tmp_path, products) == {0: None} | dict.fromkeys(
        range(1, 30), pytest.approx(1000, rel=1e-3)
    )


def test_models_learn_rare_tokens_and_all_departments(spark, tmp_path):
    """6,000 rare name tokens predict 300 departments and prices; 1,200 common tokens are noise."""
    rng = random.Random(0)
    model_numbers = [n // 6 for n in range(36_000)]
    folder = write_tables(
        tmp_path,
        category=[catalog_row(CATEGORY, id=n, title=f"D{n},x") for n in range(300)],
        product_page=[catalog_row(PAGE, id=n, category_id=n) for n in range(300)],
        product=[
            catalog_row(
                PRODUCT,
                id=n,
                url=str(n),
                page_id=model_number % 300,
                name=f"model{model_number} filler{rng.randrange(1200)}",
                price_cleaned=f"{10 * 2 ** (model_number % 8)}€",
            )
            for n, model_number in enumerate(model_numbers)
        ],
    )
    by_label = model.group_by(
        collect_rows(suggestions.predict_department(spark, folder)), "label"
    )
    assert len(by_label) == 300
    for label, rows in by_label.items():
        assert model.column_values(rows, "predicted").count(label) > 0.85 * len(rows)
    prices = collect_rows(suggestions.estimate_prices(spark, folder))
    log_errors = (
        abs(math.log(row["estimated_price"] / row["known_price"])) for row in prices
    )
    assert statistics.mean(log_errors) < 0.15


@pytest.mark.parametrize("products", [[], [catalog_row(PRODUCT)]])
def test_models_return_defaults_without_training_data(spark, tmp_path, products):
    folder = write_tables(
        tmp_path,
        category=[catalog_row(CATEGORY)],
        product_page=[catalog_row(PAGE)],
        product=products,
    )
    assert suggestions.predict_department(spark, folder).collect() == [
        (0, None, None)
    ] * len(products)
    assert suggestions.predict_feed_gender(spark, folder).collect() == [
        (0, None, 0.5)
    ] * len(products)
    assert suggestions.estimate_prices(spark, folder).collect() == [
        (0, None, None)
    ] * len(products)


def test_rules_are_relearned_after_site_redesign(spark, tmp_path):
    products = [
        catalog_row(
            PRODUCT,
            id=n,
            url=f"https://s/{n}",
            name=f"Bag {n}",
            price_cleaned=f"{n}.50€",
            front_picture=f"https://s/{n}.jpg",
            description_text=f"Holds {n} litres",
            description_html=f"<p class=A>Holds {n} litres</p>",
        )
        for n in range(30)
    ]
    # 63 candidate rules match the price. The correct ones are neither nearest nor first by name.
    price_markup = '<p class="a b c d e f g"><b class="h i j k l m n">'
    redesigned_html = f"""<div class=ContentAreaWrapper>
        <header class=Top><h2 class="Big Title">Bag {{n}}</h2></header>
        <div>{price_markup}4,50 €</div><div class=zOffer>{price_markup}{{n}},50 €</div>
        <div class=Box><div class=Text><p class=A>Holds {{n}} litres</p></div></div>
        <img id=Hero src={{n}}.jpg>"""
    snapshots = [
        dict(
            url=p["url"],
            html=redesigned_html.format(n=p["id"]),
            fetched_at=at_hour(0),
            state="initial",
        )
        for p in products
    ]
    folder = write_tables(tmp_path, product=products, html_snapshot=snapshots)
    learned_rules = [
        row
        for row in collect_rows(documents.relearn_extraction_rules(spark, folder))
        if row["rule"]
    ]
    repaired_fields = (
        "name",
        "price",
        "picture",
        "description_text",
        "description_html",
    )
    assert {row["field"]: row["agreement"] for row in learned_rules} == dict.fromkeys(
        repaired_fields, 1
    )
    site = SHOP.with_rules(
        rules_from_data(
            {row["field"]: json.loads(row["rule"]) for row in learned_rules}
        )
    )
    fields = ("url", "name", "price_cleaned", "front_picture", *repaired_fields[-2:])
    extracted = (
        documents.extract_products(spark, folder, site).select(*fields).collect()
    )
    assert sorted(extracted) == sorted(
        tuple(p[field] for field in fields) for p in products
    )


def test_relearning_finds_renamed_price_class_in_sample(spark, sample):
    (price_row,) = [
        row
        for row in collect_rows(documents.relearn_extraction_rules(spark, sample))
        if row["field"] == "price"
    ]
    assert json.loads(price_row["rule"])["steps"] == [
        {"classes": "PriceArea"},
        {"classes": "Amount"},
    ]


def test_no_rules_are_learned_from_empty_input(spark, empty):
    rows = collect_rows(documents.relearn_extraction_rules(spark, empty))
    assert {(row["broken"], row["rule"]) for row in rows} == {(0, None)}
