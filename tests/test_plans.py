"""Tests for what the most shuffle-heavy jobs shuffle, and that the plan check rejects bad plans."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators import frontier
from shelfline.plans import crawl, maintenance
from shelfline.schemas import CATEGORY, SNAPSHOT, Table
from shelfline.session import materialize
from shelfline.sources.store import TableStore, read_tables
from shelfline.streaming.crawl import stream_category_refresh
from tests.support.plans import (
    assert_scalable,
    find_shuffles,
    watching_writes,
    without_broadcasts,
)


def test_plan_check_rejects_cross_joins_and_global_windows_in_all_writes(spark, empty):
    store = TableStore(spark, empty)
    df = spark.range(3)
    writers = (
        materialize,
        lambda unscalable_df: store.replace("numbers", unscalable_df),
        lambda unscalable_df: store.merge(Table("numbers", "id bigint"), unscalable_df),
    )
    cross_join_df = df.crossJoin(df.toDF("other"))
    global_window_df = df.withColumn("id", F.row_number().over(Window.orderBy("id")))
    with watching_writes(assert_scalable):
        materialize(df.agg(F.max("id")))
        for write in writers:
            for unscalable_df in (cross_join_df, global_window_df):
                with pytest.raises(AssertionError):
                    write(unscalable_df)


def find_shuffles_with_column(column: str, job, spark, folder) -> list[str]:
    shuffles = []
    with watching_writes(lambda df: shuffles.extend(find_shuffles(df))):
        job(without_broadcasts(spark), folder)
    return [child_plan for schema, child_plan in shuffles if f",{column}:" in schema]


def test_discovery_filters_documents_before_single_html_shuffle(spark, sample):
    (child_plan,) = find_shuffles_with_column(
        "html", crawl.discover_product_pages, spark, sample
    )
    assert "LeftSemi" in child_plan
    snapshot_df, category_df = read_tables(spark, sample, SNAPSHOT, CATEGORY)
    candidate_df = frontier.near_listings(snapshot_df, category_df)
    assert (
        candidate_df.count()
        and not candidate_df.filter("html LIKE '%ICProductVariationArea%'").count()
    )


def test_upsert_shuffles_new_descriptions_once(spark, odd):
    shuffle_plans = find_shuffles_with_column(
        "description_html", maintenance.upsert_products, spark, odd
    )
    # A semi-join selects the few records for unknown pages before they are shuffled.
    (child_plan,) = (
        plan
        for plan in shuffle_plans
        if "scraped_at" in plan and "LeftSemi" not in plan
    )
    assert "Join" not in child_plan and not any(
        "LeftOuter" in plan for plan in shuffle_plans
    )


def test_stream_shuffles_only_per_task_partial_aggregates(spark, odd, monkeypatch):
    queries = []
    monkeypatch.setattr(StreamingQuery, "stop", lambda query: queries.append(query))
    assert not find_shuffles_with_column("html", stream_category_refresh, spark, odd)
    (shuffle_schema,) = (
        schema for schema, _ in find_shuffles(queries[0]) if ":string" in schema
    )
    assert shuffle_schema == "struct<url:string,lane:int,payload:binary>"
