"""Bag-of-words regression and classification models for products, cross-fitted by URL.

A model is a table with a row per word, and products are scored by joining against it. This uses
the full vocabulary and label set without collecting or broadcasting them.

Products are split into folds by URL and scored from the sums over the other folds, so every
prediction is out-of-fold. The sums use integer arithmetic, which makes excluding a fold exact and
the results independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_summary
from shelfline.session import materialize

NUM_FOLDS = 6
DESCRIPTION_PREFIX = "d:"
# Pseudo-counts that shrink each word's statistics towards the global average. Descriptions have
# many uninformative words, so they need stronger smoothing.
SMOOTHING = 1
DESCRIPTION_SMOOTHING = 30
# The weight of the global mean relative to a product's word weights.
MEAN_WEIGHT = 0.01
# Fixed-point step sizes used when summing targets and weights.
TARGET_STEP = 2.0**-12
WEIGHT_STEP = 2.0**-24


def product_words() -> Column:
    """Tokenize a product's text into distinct words, each prefixed with its source field."""

    def build_tokenize_sql(column: str, prefix: str) -> str:
        tokens_sql = rf"array_distinct(regexp_extract_all(lower({column}), r'[\p{{L}}\p{{N}}]+', 0))"
        return f"transform({tokens_sql}, word -> '{prefix}' || word)"

    name = build_tokenize_sql("name", "n:")
    description = build_tokenize_sql("description_text", DESCRIPTION_PREFIX)
    return F.expr(
        f"concat(array('m:' || lower(trim(manufacturer))), {name}, {description})"
    )


def predict_numeric_target(examples: DataFrame, target: Column) -> DataFrame:
    """Add the out-of-fold ``estimate`` of ``target`` to (product_id, url, words) ``examples``.

    The estimate averages the mean targets of the product's words, weighted by each word's ratio of
    explained to residual variance. It is null only if no other URL has a target.
    ``examples`` is read several times.
    """
    quantized_target = F.round(target / TARGET_STEP).cast("long")
    with_folds = _with_folds(examples.withColumn("target", quantized_target), "target")
    labelled = with_folds.filter("target IS NOT NULL")
    moments = {
        "n": "1",
        "total": "target",
        "squares": "CAST(target * target AS decimal(20, 0))",
    }
    global_stats = materialize(
        _sum_out_of_fold(labelled, [], **moments).selectExpr(
            "fold",
            "total / n AS mean",
            "double(squares) / n - pow(total / n, 2) AS variance",
        )
    )
    n = F.col("n")
    total = F.col("total")
    mean = F.col("mean")
    smoothing = _word_smoothing()
    squared_deviations = F.col("squares").cast("double") - mean * (2 * total - n * mean)
    explained_variance = F.pow((total - n * mean) / (n + smoothing), 2)
    residual_variance = (squared_deviations + smoothing * F.col("variance")) / (
        n + smoothing
    ) - explained_variance
    weight = explained_variance / F.greatest(residual_variance, F.lit(1))
    word_effects = (
        _sum_out_of_fold(_explode_words(labelled), ["word"], **moments)
        .join(global_stats, "fold")
        .select(
            "word",
            "fold",
            _to_fixed_point(weight).alias("weight"),
            _to_fixed_point(weight * (total / n - mean)).alias("pull"),
        )
    )
    offsets = (
        join_summary(_explode_words(with_folds), word_effects, ["word", "fold"])
        .groupBy("product_id")
        .agg(
            (F.sum("pull") / (F.sum("weight") + MEAN_WEIGHT / WEIGHT_STEP)).alias(
                "shift"
            )
        )
    )
    scored = with_folds.join(offsets, "product_id", "left").join(
        global_stats, "fold", "left"
    )
    estimate = (mean + F.zeroifnull("shift")) * TARGET_STEP
    return scored.select(*examples.columns, estimate.alias("estimate"))


def predict_labels(examples: DataFrame) -> DataFrame:
    """Add the out-of-fold ``predicted`` label to (product_id, url, words, label) ``examples``.

    Each word votes for the label with the largest probability gain over its prior, weighted by
    the squared gain. A word has one vote, so the cost doesn't grow with the number of labels.
    Products without votes get the most common label. ``examples`` is read several times.
    """
    with_folds = _with_folds(examples, "label")
    labelled = with_folds.filter("label IS NOT NULL")
    label_counts = materialize(_sum_out_of_fold(labelled, ["label"], labelled="1"))
    global_stats = label_counts.groupBy("fold").agg(
        F.sum("labelled").alias("known"),
        F.max_by("label", F.struct("labelled", "label")).alias("commonest"),
    )
    priors = join_summary(label_counts, global_stats, ["fold"]).withColumn(
        "share", F.expr("labelled / known")
    )
    word_label_counts = materialize(
        _sum_out_of_fold(_explode_words(labelled), ["word", "label"], both="1")
    )
    word_counts = word_label_counts.groupBy("word", "fold").agg(
        F.sum("both").alias("n")
    )
    gain = F.expr("both - n * share") / (F.col("n") + _word_smoothing())
    votes = (
        join_summary(word_label_counts, word_counts, ["word", "fold"])
        .join(priors, ["label", "fold"])
        .filter(gain > 0)
        .groupBy("word", "fold")
        .agg(F.max(F.struct(gain.alias("gain"), "label")).alias("vote"))
    )
    top_labels = (
        join_summary(_explode_words(with_folds), votes, ["word", "fold"])
        .groupBy("product_id", F.col("vote.label").alias("choice"))
        .agg(F.sum(_to_fixed_point(F.pow("vote.gain", 2))).alias("support"))
        .groupBy("product_id")
        .agg(F.max_by("choice", F.struct("support", "choice")).alias("winner"))
    )
    scored = join_summary(
        with_folds.join(top_labels, "product_id", "left"),
        global_stats,
        ["fold"],
        "left",
    )
    return scored.select(
        *examples.columns, F.coalesce("winner", "commonest").alias("predicted")
    )


def _with_folds(examples: DataFrame, target_column: str) -> DataFrame:
    """Assign folds by URL hash; one labelled URL gets its own so a tiny catalog still spans folds."""
    (first_url,) = (
        examples.filter(F.col(target_column).isNotNull()).agg(F.min("url")).first()
    )
    hashed_fold = F.pmod(F.xxhash64("url"), F.lit(NUM_FOLDS - 1)) + 1
    return examples.withColumn(
        "fold", F.when(F.col("url") == first_url, 0).otherwise(hashed_fold)
    )


def _sum_out_of_fold(rows: DataFrame, keys: list[str], **value_exprs: str) -> DataFrame:
    """For each ``keys`` group and ``fold``, sum the ``value_exprs`` over all the other folds."""
    sums = (
        F.struct(
            F.lit(fold).cast("long").alias("fold"),
            *(
                F.sum(F.when(F.col("fold") != fold, F.expr(value_expr))).alias(name)
                for name, value_expr in value_exprs.items()
            ),
        )
        for fold in range(NUM_FOLDS)
    )
    sums_by_fold = rows.groupBy(*keys).agg(F.array(*sums).alias("folds"))
    return sums_by_fold.select(*keys, F.inline("folds")).dropna(
        subset=list(value_exprs)
    )


def _explode_words(examples: DataFrame) -> DataFrame:
    return examples.withColumn("word", F.explode("words"))


def _word_smoothing() -> Column:
    return F.when(
        F.col("word").startswith(DESCRIPTION_PREFIX), DESCRIPTION_SMOOTHING
    ).otherwise(SMOOTHING)


def _to_fixed_point(weight: Column) -> Column:
    return (weight / WEIGHT_STEP).cast("decimal(28, 0)")
