"""Cluster documents by page template without knowing the number of templates in advance.

A document's *signature* is the set of its tag paths and (path, mark) pairs. Text and block order
are ignored. Documents from one template differ only by a few optional blocks, so similar signatures
form a connected component. Candidates are found with MinHash LSH, and each signature is compared
with only one representative per band, so the cost is linear in the size of a cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.components import with_component_summaries
from shelfline.operators.elements import with_elements
from shelfline.operators.joins import join_summary
from shelfline.session import materialize, parallelism

BANDS, HASHES_PER_BAND = 24, 4
MIN_SIMILARITY = 0.7


def cluster_documents(
    documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return (url, cluster) for (url, html) ``documents``, by Jaccard similarity of signatures."""
    url_signatures = with_elements(documents.select("url", "html")).select(
        "url", _signature()
    )
    url_signatures = materialize(
        url_signatures.withColumn("id", F.xxhash64("signature"))
    )
    signatures = materialize(url_signatures.select("id", "signature").distinct())

    bands = materialize(_compute_lsh_bands(signatures))
    representatives = bands.groupBy("band").agg(F.min("id").alias("hub"))
    overlap = F.size(F.array_intersect("signature", "other"))
    edges = (
        join_summary(bands, representatives, ["band"])
        .select("id", "hub")
        .distinct()
        .join(signatures, "id")
        .join(signatures.toDF("hub", "other"), "hub")
        .filter(
            overlap
            >= min_similarity * (F.size("signature") + F.size("other") - overlap)
        )
        .select("id", "hub")
    )
    clusters = with_component_summaries(
        signatures.select("id"), edges, F.min("id").alias("cluster")
    )
    return url_signatures.join(clusters, "id").select("url", "cluster")


def _signature() -> Column:
    def hash_features(element: Column) -> Column:
        marks = F.array_append(element["marks"], "")
        return F.transform(marks, lambda mark: F.xxhash64(element["path"], mark))

    features = F.flatten(F.transform("elements", hash_features))
    return F.sort_array(F.array_distinct(features)).alias("signature")


def _compute_lsh_bands(signatures: DataFrame) -> DataFrame:
    """Return (id, band) per signature band. Uses aggregates, as lambdas get no Spark codegen."""
    repartitioned = signatures.repartition(parallelism(signatures.sparkSession), "id")
    features = repartitioned.select("id", F.explode_outer("signature").alias("trait"))
    band_features = features.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    )
    min_hashes = (
        F.min(F.when(F.isnotnull("trait"), F.xxhash64("trait", "number", F.lit(seed))))
        for seed in range(1, HASHES_PER_BAND + 1)
    )
    band_hash = F.xxhash64("number", F.array(*min_hashes)).alias("band")
    return band_features.groupBy("id", "number").agg(band_hash).drop("number")
