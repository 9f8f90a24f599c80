"""Constraint checks collected as observed metrics during a write, avoiding an extra scan."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.constraints import is_too_long, lacks_value
from shelfline.schemas import CATALOG

REJECT_VIOLATIONS_CONF = "spark.shelfline.refuseViolations"

_CHECKED_TABLES = {table.name: table for table in CATALOG}
_CONSTRAINT_CHECKS = {"not_null": lacks_value, "max_length": is_too_long}


class ConstraintViolation(ValueError):
    """Raised when a commit is rejected for violations. Readers still see the previous commit."""


class WriteChecks:
    """Track row and constraint violation ``counts`` for the catalog tables written in a commit.

    A retried Spark stage may count its rows twice, but never counts rows that don't exist.
    """

    def __init__(self):
        self.counts: dict[str, Counter] = {}

    def write(
        self, name: str, rows: DataFrame, folder: str, **extra_metrics: Column
    ) -> dict:
        """Write ``rows`` as Parquet. For catalog tables, return the observed ``extra_metrics``."""
        if name not in _CHECKED_TABLES:
            rows.write.parquet(folder)
            return {}
        violations = {
            rule: F.count_if(is_violated(_CHECKED_TABLES[name]))
            for rule, is_violated in _CONSTRAINT_CHECKS.items()
        }
        counts = {"rows": F.count("*"), **violations}
        observation = Observation()
        metrics = (value.alias(key) for key, value in (counts | extra_metrics).items())
        rows.observe(observation, *metrics).write.parquet(folder)
        values = observation.get
        self.counts.setdefault(name, Counter()).update(
            {key: values[key] for key in counts}
        )
        return {key: values[key] for key in extra_metrics}

    def enforce(self, spark: SparkSession) -> None:
        """Raise if there are violations and ``REJECT_VIOLATIONS_CONF`` is enabled."""
        violations = {
            f"{name}.{rule}": counts[rule]
            for name, counts in self.counts.items()
            for rule in _CONSTRAINT_CHECKS
            if counts[rule]
        }
        if (
            violations
            and spark.conf.get(REJECT_VIOLATIONS_CONF, "false").lower() == "true"
        ):
            raise ConstraintViolation(f"rows break constraints: {violations}")
