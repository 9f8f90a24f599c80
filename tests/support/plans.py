"""Helpers for inspecting the physical plans of the DataFrames that a job writes."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import StreamingQuery

# SinglePartition is allowed only for merging the partial results of a global aggregate.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|SinglePartition(?!.*\n.*Aggregate\(keys?=\[\], )"
)


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_executed_plan(rows: DataFrame | StreamingQuery):
    if isinstance(rows, StreamingQuery):
        return rows._jsq.streamingQuery().lastExecution().executedPlan()
    return rows._jdf.queryExecution().executedPlan()


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the physical plan contains no operators known to scale poorly."""
    plan = get_executed_plan(rows).toString()
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan


def _iter_plan_nodes(plan) -> Iterator:
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node
        stack += map(node.children().apply, range(node.children().size()))


def find_shuffles(rows: DataFrame | StreamingQuery) -> list[tuple[str, str]]:
    """Return the schema and subplan of each shuffle exchange in the physical plan."""
    exchanges = (
        node
        for node in _iter_plan_nodes(get_executed_plan(rows))
        if node.nodeName() == "Exchange"
    )
    return [(node.schema().catalogString(), node.toString()) for node in exchanges]


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a query without joins and count the rows that its Parquet scans read."""
    rows.collect()
    scans = (
        node
        for node in _iter_plan_nodes(get_executed_plan(rows))
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before it is written, from any thread."""

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **kwargs):
            inspect(writer._df)
            return write(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "csv", "json", "text", "save"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield
