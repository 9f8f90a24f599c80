"""Feed field values suggested by models trained on product text.

All suggestions are held-out predictions. Each job also writes a single-row evaluation metrics table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.prices import DEFAULT_EXCHANGE_RATE, DEFAULT_MARGIN
from shelfline.operators import suggestions
from shelfline.schemas import CATEGORY, EXPORT_REQUEST, PAGE, PRODUCT
from shelfline.sources.store import TableStore


def predict_department(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's department, for the feed's otherwise constant product type field."""
    store = TableStore(spark, input_dir, output_dir)
    predictions = suggestions.predict_departments(
        *map(store.read, (CATEGORY, PAGE, PRODUCT))
    )
    return _publish(
        store, "department_suggestion", predictions, suggestions.department_accuracy
    )


def predict_feed_gender(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's gender, using operators' choices in previous exports as labels."""
    store = TableStore(spark, input_dir, output_dir)
    predictions = suggestions.predict_genders(
        *map(store.read, (EXPORT_REQUEST, PAGE, PRODUCT))
    )
    return _publish(
        store, "gender_suggestion", predictions, suggestions.gender_ranking_quality
    )


def estimate_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exchange_rate: float = DEFAULT_EXCHANGE_RATE,
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """Estimate each product's rouble price, to impute unparseable prices and detect anomalies."""
    store = TableStore(spark, input_dir, output_dir)
    predictions = suggestions.predict_prices(store.read(PRODUCT), exchange_rate, margin)
    return _publish(store, "price_suggestion", predictions, suggestions.price_error)


def _publish(
    store: TableStore, name: str, predictions: DataFrame, evaluate: Callable
) -> DataFrame:
    written = store.replace(name, predictions)
    store.publish({f"{name}_quality": evaluate(written)})
    return written
