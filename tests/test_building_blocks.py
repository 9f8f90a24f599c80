"""Test the skew-resistant window, join, id and graph operators against naive implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.components import LAST_PASS_EDGES_SETTING, connected_components
from shelfline.operators.ids import assign_ids, find_last_id_before_free_range
from shelfline.operators.joins import join_summary, roughly_among, tiled_join
from shelfline.operators.ordering import OrderedGroups, compute_running_aggregate
from shelfline.operators.walks import resolve_walks
from tests.support import model
from tests.support.tables import assert_same_rows, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, half of them with key 0, with an unevenly distributed sort column."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key",
        "if(id % 3 = 0, xxhash64(id), id) AS place",
        "id % 7 AS value",
    )


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sliced_windows_match_native_windows(skewed):
    groups = OrderedGroups(skewed, ["key"], ["place"])
    sliced_df = groups.running_totals(
        groups.neighbours(skewed, "value"), total=F.col("value")
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.withColumns(
        {
            "previous": F.lag("value").over(window),
            "following": F.lead("value").over(window),
            "total": F.sum("value").over(window),
        }
    )
    actual_df = sliced_df.withColumns(
        {column: F.col(f"{column}.value") for column in ("previous", "following")}
    )
    assert_same_rows(
        collect_rows(actual_df.select(*expected_df.columns)), collect_rows(expected_df)
    )


def test_skewed_group_is_split_into_small_slices(skewed):
    numbered_df = OrderedGroups(skewed, ["key"], ["place"]).numbered(skewed, "number")
    assert (
        numbered_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 3_000
    )


def test_running_aggregate_covers_full_integer_range(spark):
    positions = [-(2**31), -5, -1, 0, 1, 2, 3, 1000, 2**31 - 1]
    df = spark.createDataFrame(
        [(p, 2**n) for n, p in enumerate(positions)], "position int, value int"
    )
    totals = dict(compute_running_aggregate(df, "position", "value", F.sum).collect())
    assert totals == dict(zip(positions, accumulate(2**n for n in range(9))))


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(700).selectExpr("if(id < 690, 0, id) AS key", "id AS a")
    right_df = spark.range(695).selectExpr("if(id < 600, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert (
        joined_df.count()
        == joined_df.distinct().count()
        == left_df.join(right_df, "key").count()
    )
    assert max_partition_rows(joined_df) < joined_df.count() / 3


def test_small_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfline.operators.joins.FILTER_WORDS", 1024)
    filtered_df = roughly_among(spark.range(110_000), spark.range(10_000), "id")
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert filtered_df.filter("id >= 10000").count() < 8_000


def test_summary_join_supports_aqe_skew_join(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_summary(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "taken", [[], [-7, 5], [5, 2**63 - 1, -(2**63)], [2**48 - 1, 2**48]]
)
def test_new_ids_are_unique_unused_and_deterministic(spark, taken):
    last_id = find_last_id_before_free_range(
        spark.createDataFrame(zip(taken), "id bigint")
    )
    df = spark.range(100_000).selectExpr("string(id) AS key", "bigint(NULL) AS id")
    ids, repartitioned_ids = (
        assign_ids(input_df, ["key"], last_id)
        .toArrow()
        .sort_by("key")["id"]
        .to_pylist()
        for input_df in (df, df.orderBy(F.desc("key")).repartition(3))
    )
    assert ids == repartitioned_ids
    assert len(set(ids) - set(taken)) == 100_000


@pytest.mark.parametrize("last_pass_edges", [0, 1000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, settings, last_pass_edges
):
    settings(NO_COALESCE_CONF | {LAST_PASS_EDGES_SETTING: last_pass_edges})
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-1000, 1000)] + [
        (n, 2**63 - 1) for n in range(5000, 6000)
    ]
    edges += [
        (rng.randrange(10_000, 11_000), rng.randrange(11_000, 12_000))
        for _ in range(1100)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, hub bigint")
    )
    groups = {
        frozenset(model.column_values(rows, "node"))
        for rows in model.group_by(collect_rows(components_df), "component").values()
    }
    nodes = {node for edge in edges for node in edge}
    assert groups == set(map(frozenset, model.components(nodes, edges).values()))


def test_resolve_walks_matches_sequential_traversal(spark):
    rng = random.Random(0)
    edges = {f"r{n}": f"r{rng.randrange(64)}" for n in range(60)}
    edges |= {f"open{n}": f"open{n + 1}" for n in range(70)}
    edges |= {f"rest{n}": f"rest{min(n + 1, 9)}" for n in range(10)}
    edges |= {f"lasso{n}": f"lasso{n + 1 if n < 40 else 28}" for n in range(41)}
    edges |= {"tick": "tock", "tock": "tick"}

    def traverse(start):
        path = [start]
        while edges[path[-1]] in edges and edges[path[-1]] not in path:
            path.append(edges[path[-1]])
        target = edges[path[-1]]
        outcome = (
            "settled" if target == path[-1] else "loop" if target in path else "failed"
        )
        return dict(start=start, last=path[-1], moves=len(path), outcome=outcome)

    edges_df = spark.createDataFrame(edges.items(), "start string, stop string")
    assert_same_rows(
        collect_rows(resolve_walks(edges_df, edges_df.select("start"))),
        list(map(traverse, edges)),
    )
