"""Predict feed values that the shop doesn't supply, and evaluate the predictions on labelled data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import convert_to_roubles
from shelfline.operators.export_requests import FEMALE, MALE
from shelfline.operators.joins import join_summary
from shelfline.operators.ordering import compute_running_aggregate
from shelfline.operators.word_models import (
    predict_numeric_target,
    predict_labels,
    product_words,
)
from shelfline.session import materialize


def _build_labelled_examples(
    page: DataFrame, product: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each product's words with its category's label from (category_id, label) ``labels``."""
    page_labels = join_summary(page, labels, ["category_id"]).selectExpr(
        "id AS page_id", "label"
    )
    examples = product.join(page_labels, "page_id", "left").select(
        F.col("id").alias("product_id"), "url", "label", product_words().alias("words")
    )
    return materialize(examples)


def predict_departments(
    category: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Return each product's first breadcrumb as ``label`` and the one ``predicted`` from its text."""
    labels = category.selectExpr(
        "id AS category_id", "nullif(substring_index(title, ',', 1), '') AS label"
    )
    predictions = predict_labels(_build_labelled_examples(page, product, labels))
    return predictions.select("product_id", "label", "predicted")


def department_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "count(label) AS labelled", "avg(int(predicted = label)) AS accuracy"
    )


def predict_genders(
    requests: DataFrame, page: DataFrame, product: DataFrame
) -> DataFrame:
    """Predict the probability a product is for women, using its category's last requested gender as label."""
    labels = (
        requests.filter(F.col("gender").isin(MALE, FEMALE))
        .groupBy("category_id")
        .agg(F.max_by("gender", F.struct("requested_at", "request_id")).alias("label"))
    )
    is_female = (F.col("label") == FEMALE).cast("double")
    return predict_numeric_target(
        _build_labelled_examples(page, product, labels), is_female
    ).selectExpr(
        "product_id",
        "label",
        "round(least(greatest(coalesce(estimate, 0.5), 0), 1), 6) AS female_score",
    )


def gender_ranking_quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC with women's products as the positive class, counting ties as half."""
    score_counts = predictions.groupBy(
        F.expr("int(round(female_score * 1e6)) AS level")
    ).agg(
        F.count_if(F.col("label") == FEMALE).alias("women"),
        F.count_if(F.col("label") == MALE).alias("men"),
    )
    cumulative = compute_running_aggregate(
        score_counts, "level", "men", F.sum
    ).withColumnRenamed("men", "men_up_to")
    return score_counts.join(cumulative, "level").selectExpr(
        "sum(women + men) AS labelled",
        "try_divide(sum(women * (men_up_to - men / 2)), double(sum(women)) * sum(men)) AS auc",
    )


def predict_prices(
    product: DataFrame, exchange_rate: float, margin: float
) -> DataFrame:
    """Return each product's parsed rouble price and the price predicted from its text."""
    price = convert_to_roubles(F.col("price_cleaned"), exchange_rate, margin)
    examples = materialize(
        product.select(
            F.col("id").alias("product_id"),
            "url",
            F.when(price > 0, price).alias("known_price"),
            product_words().alias("words"),
        )
    )
    scored = predict_numeric_target(examples, F.ln("known_price"))
    # Clamp estimates to the possible range of known prices, 1 to 2 ** 63.
    estimate_sql = (
        "if(estimate IS NULL, NULL, least(greatest(exp(estimate), 1), pow(2, 63)))"
    )
    return scored.selectExpr(
        "product_id", "known_price", f"{estimate_sql} AS estimated_price"
    )


def price_error(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the estimates and of a median baseline."""
    median = estimates.agg(F.percentile_approx("known_price", 0.5)).scalar()
    return estimates.withColumn("median", median).selectExpr(
        "count(known_price) AS known",
        "avg(abs(ln(estimated_price / known_price))) AS log_error",
        "avg(abs(ln(median / known_price))) AS median_log_error",
    )
