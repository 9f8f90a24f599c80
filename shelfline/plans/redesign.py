"""Jobs for recovering from a site redesign that breaks all existing extraction rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.times import DEFAULT_RUN_TIME
from shelfline.operators import pages, products, wrappers
from shelfline.operators.layouts import MIN_SIMILARITY, cluster_documents
from shelfline.operators.rule_learning import is_held_out
from shelfline.operators.snapshots import get_current_documents
from shelfline.schemas import PAGE, PRODUCT, REDESIGN_SNAPSHOT, SIZE
from shelfline.session import materialize, scratch_scope, run_concurrently
from shelfline.sources.store import TableStore

_SIZES_EXPR = """transform(
    size_labels, value -> struct(value, array_contains(available_labels, value) AS available)
)"""


def scrape_redesigned_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
    min_votes: int = wrappers.MIN_VOTES,
) -> DataFrame:
    """Learn the new layouts from the stored products, and extract every product and its sizes.

    Clusters the current ``redesign_snapshot`` documents by structure and induces extraction rules
    for each cluster. Writes ``layout_rule``, ``layout_agreement`` (evaluated on held-out URLs),
    ``redesigned_product``, ``redesigned_size`` and ``redesign_error`` (documents that are empty,
    truncated or match no layout). Returns ``redesigned_product``. The catalog is not modified.
    """
    store = TableStore(spark, input_dir, output_dir)
    _learn_and_extract(store, min_similarity, min_votes)
    store.commit()
    return store.read("redesigned_product")


def adopt_redesigned_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    min_agreement: float = 0.7,
) -> DataFrame:
    """Upsert products from the new layouts into the catalog and return each page with its product.

    Only layouts whose agreement on held-out product names is at least ``min_agreement`` are merged.
    Reuses the output of a previous ``scrape_redesigned_products`` run if the input contains it.
    """
    store = TableStore(spark, input_dir, output_dir)
    if "redesigned_product" not in store.tables:
        _learn_and_extract(store, MIN_SIMILARITY, wrappers.MIN_VOTES)
    name_agreement = store.read("layout_agreement").filter("field = 'name'")
    accepted_layouts = name_agreement.filter(F.col("agreement") >= min_agreement)
    extracted = store.read("redesigned_product").join(
        accepted_layouts, "layout", "left_semi"
    )
    extracted = extracted.selectExpr(
        "*", f"{_SIZES_EXPR} AS sizes", "NULL AS product_error"
    )
    page, product, size = map(store.read, (PAGE, PRODUCT, SIZE))
    tasks = page.selectExpr("id AS page_id", "url")
    last_id = store.last_id(PRODUCT)
    scraped = products.build_products_from_documents(
        tasks, extracted, product, last_id, run_time
    )
    scraped = materialize(scraped)
    size_upserts = products.get_size_upserts(
        size, products.explode_sizes(scraped), store.last_id(SIZE)
    )
    store.merge_all(
        {
            PRODUCT: scraped,
            SIZE: size_upserts,
            PAGE: pages.mark_scraped_pages_done(page, scraped),
        }
    )
    store.commit()
    return products.summarize_pages(
        *map(store.read, (PAGE, PRODUCT, SIZE)), "name", "price_cleaned"
    )


def _learn_and_extract(
    store: TableStore, min_similarity: float, min_votes: int
) -> None:
    spark = store.spark
    snapshots = store.read(REDESIGN_SNAPSHOT)
    with scratch_scope(spark):
        documents, labels = run_concurrently(
            spark,
            lambda: materialize(get_current_documents(snapshots, with_thumbnail=True)),
            lambda: materialize(
                wrappers.get_latest_stored_values(store.read(PRODUCT), store.read(SIZE))
            ),
        )
        complete_documents = documents.filter(~wrappers.is_truncated()).select(
            "url", "html"
        )
        training_set = materialize(
            complete_documents.join(labels.filter(~is_held_out()), "url")
        )
        clustered = training_set.join(
            materialize(cluster_documents(training_set, min_similarity)), "url"
        )
        rules = store.replace(
            "layout_rule", wrappers.induce_rules(clustered, min_votes)
        )

        extracted = materialize(
            wrappers.extract_products(documents, wrappers.rules_to_layouts(rules))
        )
        valid_products = extracted.filter("error IS NULL").drop("error")
        store.replace_all(
            {
                "redesigned_product": valid_products,
                "redesigned_size": valid_products.selectExpr(
                    "url", f"inline({_SIZES_EXPR})"
                ),
                "redesign_error": extracted.filter("error IS NOT NULL").select(
                    "url", "error"
                ),
                "layout_agreement": wrappers.agreement(
                    valid_products, labels.filter(is_held_out())
                ),
            }
        )
