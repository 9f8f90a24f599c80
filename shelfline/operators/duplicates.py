"""Duplicate detection for product rows that represent the same item or model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.components import with_component_summaries
from shelfline.operators.joins import join_summary, tiled_join
from shelfline.session import materialize

# Two names match if the Jaccard similarity of their word sets is at least SHARED / OUT_OF.
SHARED, OUT_OF = 4, 5


def find_product_families(product: DataFrame) -> DataFrame:
    """Group products into families: connected components over shared URLs and pictures.

    Products that share a value are linked only to the one with the lowest id, so a placeholder
    picture on millions of products adds just one edge per product.
    """
    match_keys = product.selectExpr(
        "id",
        "stack(3, false, url, true, front_picture, true, back_picture) AS (is_picture, trait)",
    ).filter("trait <> ''")
    id_bounds = match_keys.groupBy("trait", "is_picture").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    edges = join_summary(
        match_keys, id_bounds.filter("first <> last"), ["trait", "is_picture"]
    )
    return with_component_summaries(
        product.select("id", "url"),
        edges.select("id", "first"),
        F.min("id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.count_distinct("url").alias("family_urls"),
    ).selectExpr("id AS product_id", "family_id", "family_size", "family_urls")


def find_relisted_products(product: DataFrame) -> DataFrame:
    """Find all URL pairs with the same manufacturer and colour and near-duplicate names.

    URLs that match exactly on all three share a ``title`` hash, and only distinct titles are
    compared. Matching titles are expanded into URL pairs as the last step.
    """
    first_record = F.min(F.struct("id", "name", "manufacturer", "colors"))
    listings = materialize(
        product.groupBy("url")
        .agg(first_record.alias("first"))
        .selectExpr(
            "url",
            "struct(lower(first.manufacturer) AS maker, first.colors) AS line",
            "sort_array(array_except(split(lower(first.name), ' '), array(''))) AS words",
        )
        .filter("line.maker <> '' AND size(words) > 0")
        .selectExpr("*", "unhex(sha2(to_json(struct(line, words)), 256)) AS title")
    )
    titles = listings.groupBy("title", "line", "words").count()
    exact_matches = titles.filter("count > 1").selectExpr(
        "title", "title AS other", "1D AS similarity"
    )
    matches = exact_matches.union(_find_similar_titles(titles.drop("count")))
    pairs = tiled_join(
        materialize(matches.join(listings.select("title", "url"), "title")),
        listings.selectExpr("title AS other", "url AS other_url"),
        ["other"],
    )
    return pairs.filter("title <> other OR url < other_url").selectExpr(
        "least(url, other_url) AS url_a",
        "greatest(url, other_url) AS url_b",
        "similarity",
    )


def _find_similar_titles(titles: DataFrame) -> DataFrame:
    """Return (title, other, similarity) for every matching pair of distinct titles.

    Uses prefix filtering (Bayardo et al., 2007; Xiao et al., 2008), which has no false negatives:
    with words sorted by ascending frequency, two matching names must share a word in their
    prefixes. Common words, such as the brand, therefore do not generate candidate pairs.
    """
    words = titles.selectExpr("*", "explode(words) AS word")
    word_counts = words.groupBy("word", "line").agg(F.count("*").alias("frequency"))
    word_rank = (
        F.row_number().over(Window.partitionBy("title").orderBy("frequency", "word"))
        - 1
    )
    prefixes = materialize(
        join_summary(words, word_counts, ["word", "line"])
        .withColumn("remaining", F.size("words") - word_rank)
        .filter(f"frequency > 1 AND {OUT_OF} * remaining >= {SHARED} * size(words)")
    )
    # The shorter name of a pair must share a larger fraction of its words, so its prefix is shorter.
    short_prefixes = prefixes.filter(
        f"{SHARED + OUT_OF} * remaining >= {2 * SHARED} * size(words)"
    )
    candidates = tiled_join(
        short_prefixes.select("word", "line", "title", "words"),
        prefixes.selectExpr("word", "line", "title AS other", "words AS other_words"),
        ["word", "line"],
    )
    return (
        candidates.filter("(size(words), title) < (size(other_words), other)")
        .selectExpr(
            "title",
            "other",
            "size(array_intersect(words, other_words)) AS in_both",
            "size(array_union(words, other_words)) AS in_either",
        )
        .filter(f"{OUT_OF} * in_both >= {SHARED} * in_either")
        .selectExpr("title", "other", "in_both / in_either AS similarity")
        .distinct()
    )
