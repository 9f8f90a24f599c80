"""Build the import feed: three header records, then a parent, variants and a separator per product.

A product's records repeat its large text columns, so they are shuffled as one *block*: a row with
the product's values and a small ``lines`` array that holds the per-record values.
Blocks are exploded into records only after the last shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import cells
from shelfline.functions.prices import convert_price, source_currency
from shelfline.functions.sizes import is_in_stock
from shelfline.operators.joins import semi_join, join_summary, tiled_join
from shelfline.operators.ordering import OrderedGroups
from shelfline.session import materialize

# The importer's 39 columns in order: column name, header, and SQL expression for product records.
LAYOUT = (
    ("name", "Наименование", "name"),
    ("sku_name", "Наименование артикула", "sku_name"),
    ("sku_code", "Код артикула", "''"),
    ("currency", "Валюта", "'RUB'"),
    ("price", "Цена", "price"),
    ("orderable", "Доступен для заказа", "line.stock"),
    ("compare_price", "Зачеркнутая цена", "'0'"),
    ("purchase_price", "Закупочная цена", "price"),
    ("stock", "В наличии", "line.stock"),
    ("primary_sku", "Основной артикул", "''"),
    ("stock_moscow", "В наличии @Склад в Москве", "'0'"),
    ("stock_europe", "В наличии @Склад в Европе", "line.stock"),
    ("summary", "Краткое описание", "summary"),
    ("description", "Описание", "description_html"),
    ("badge", "Наклейка", "''"),
    ("status", "Статус", "'1'"),
    ("product_type", "Тип товаров", "'Одежда'"),
    ("tags", "Теги", "keywords"),
    ("taxable", "Облагается налогом", "''"),
    ("title", "Заголовок", "name"),
    ("meta_keywords", "META Keywords", "keywords"),
    ("meta_description", "META Description", "description_text"),
    ("slug", "Ссылка на витрину", "name_url"),
    ("video_url", "Адрес видео на YouTube или Vimeo", "''"),
    ("extra_params", "Дополнительные параметры", "''"),
    ("manufacturer", "Производитель", "manufacturer"),
    ("brand", "Бренд", "manufacturer"),
    ("vehicle_models", "Подходящие модели автомобилей", "''"),
    ("weight", "Вес", "''"),
    ("origin", "Страна происхождения", "''"),
    ("gender", "Пол", "if(line.kind = 'parent', gender, '')"),
    ("color", "Цвет", "color"),
    ("material", "Материал", "''"),
    ("sole_material", "Материал подошвы", "''"),
    ("level", "Уровень", "''"),
    ("max_user_weight", "Максимальный вес пользователя", "''"),
    ("size", "Размер", "line.size"),
    ("image_1", "Изображения", "if(line.has_pictures, front_picture, '')"),
    ("image_2", "Изображения", "if(line.has_pictures, back_picture, '')"),
)
CELLS = [column for column, _, _ in LAYOUT]

# Non-empty values of a feed's header records. The placeholders are replaced manually.
HEADER_RECORDS = (
    {column: header for column, header, _ in LAYOUT},
    {"name": "<Категория>", "slug": "<Ссылка на категорию>"},
    {"name": "<Подкатегория>", "slug": "<Ссылка на подкатегорию>"},
)

# Exported product columns: those with double quotes replaced by apostrophes, and those left as is.
QUOTE_REPLACED_COLUMNS = (
    "name",
    "name_url",
    "colors",
    "description_html",
    "description_text",
    "back_picture",
)
VERBATIM_COLUMNS = ("manufacturer", "front_picture")
PRODUCT_COLUMNS = (*QUOTE_REPLACED_COLUMNS, *VERBATIM_COLUMNS, "price_cleaned")
# The only block columns whose exported values can contain a double quote.
QUOTE_PRESERVED_COLUMNS = (*VERBATIM_COLUMNS, "price", "gender")

RECORDS_PER_PART = 50_000


def repriced(product: DataFrame, exchange_rate: float, margin: float) -> DataFrame:
    """Return each product's export price, source currency and a flag for unparseable prices."""
    source_price = F.col("price_cleaned")
    return product.select(
        F.col("id").alias("product_id"),
        source_currency(source_price).alias("source_currency"),
        convert_price(source_price, exchange_rate, margin).alias("price"),
    ).withColumn("unreadable", F.col("price").isNull())


def with_export_terms(
    df: DataFrame, gender: str, exchange_rate: float, margin: float
) -> DataFrame:
    """Add the export terms to ``df`` as literal columns."""
    terms = {"gender": gender, "course": float(exchange_rate), "margin": float(margin)}
    return df.withColumns({name: F.lit(value) for name, value in terms.items()})


def products_with_category(page: DataFrame, product: DataFrame) -> DataFrame:
    """Inner join products to their pages, done or not, to add ``category_id``."""
    return product.join(page.selectExpr("id AS page_id", "category_id"), "page_id")


def with_sizes(products: DataFrame, size: DataFrame) -> DataFrame:
    """Add a ``sizes`` array, sorted by label, to rows with a ``product_id``.

    The parent record lists all labels in one cell, so the feed format bounds the array's length. A
    product without sizes is exported with a single unlabelled, unavailable size.
    """
    size_arrays = size.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("value", "available"))).alias("sizes")
    )
    default_sizes = F.expr("array(named_struct('value', '', 'available', false))")
    return products.join(size_arrays, "product_id", "left").withColumn(
        "sizes", F.coalesce("sizes", default_sizes)
    )


def _line_struct(
    kind: str, size: Column, stock: Column, has_pictures: Column
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        size.alias("size"),
        stock.alias("stock"),
        has_pictures.alias("has_pictures"),
    )


def _empty_line(kind: str) -> Column:
    return _line_struct(kind, F.lit(""), F.lit(""), F.lit(False))


def _variant_line(label: Column, available: Column, is_first: Column) -> Column:
    return _line_struct(
        "variant",
        cells.swap_quotes(label),
        cells.availability_flag(available),
        is_first,
    )


def _parent_line() -> Column:
    labels = F.sort_array(F.transform("sizes.value", cells.swap_quotes))
    stock = F.size(
        F.filter("sizes", lambda size: is_in_stock(size.value, size.available))
    )
    size_list = cells.feature_list(F.array_join(labels, ","))
    return _line_struct("parent", size_list, stock.cast("string"), F.lit(True))


def block_lines() -> Column:
    """Build a product's array of parent, variant and separator lines from its ``sizes``."""
    variants = F.transform(
        "sizes",
        lambda size, index: _variant_line(size.value, size.available, index == 0),
    )
    return F.concat(
        F.array(_parent_line()), variants, F.array(_empty_line("separator"))
    )


def format_feed_values(products: DataFrame) -> DataFrame:
    """Format the product columns for export and compute ``price`` from each row's export terms."""
    price = convert_price(F.col("price_cleaned"), F.col("course"), F.col("margin"))
    formatted = {column: cells.swap_quotes(column) for column in QUOTE_REPLACED_COLUMNS}
    return products.withColumns(formatted | {"price": price})


def _with_line_values(records: DataFrame) -> DataFrame:
    is_parent = F.col("line.kind") == "parent"
    return records.withColumns(
        {
            "sku_name": F.when(is_parent, "").otherwise(
                cells.variant_name("line.size", "colors")
            ),
            "color": F.when(is_parent, cells.feature_list("colors")).otherwise(
                F.col("colors")
            ),
            "summary": cells.short_description("name"),
            "keywords": cells.keywords("name"),
        }
    )


def _header_case_expr(column: str) -> str:
    cases = (
        f"WHEN {n} THEN '{row[column]}'"
        for n, row in enumerate(HEADER_RECORDS, 1)
        if column in row
    )
    return f"CASE record_no {' '.join(cases)} ELSE '' END"


def _build_product_records(lines: DataFrame, *keys: str) -> DataFrame:
    column_exprs = (f"{expr} AS {column}" for column, _, expr in LAYOUT)
    return _with_line_values(lines).selectExpr(*keys, *column_exprs)


def build_variant_records(
    product: DataFrame, size: DataFrame, exchange_rate: float, margin: float
) -> DataFrame:
    """Build one record per size, in label order. Only a product's first variant has pictures."""
    products = with_export_terms(
        product.withColumnRenamed("id", "product_id"), "", exchange_rate, margin
    )
    numbered_sizes = OrderedGroups(size, ["product_id"], ["value", "id"]).numbered(
        size, "variant_no"
    )
    # Use a union and an inner join, as an outer join can't split a skewed product's many sizes.
    ids_with_sizes = size.select("product_id").distinct()
    default_sizes = products.join(ids_with_sizes, "product_id", "left_anti").selectExpr(
        "product_id", "'' AS value", "false AS available", "1 AS variant_no"
    )
    variants = format_feed_values(products).join(
        default_sizes.union(numbered_sizes.select(*default_sizes.columns)), "product_id"
    )
    line = _variant_line(F.col("value"), F.col("available"), F.col("variant_no") == 1)
    return _build_product_records(
        variants.withColumn("line", line), "product_id", "int(variant_no) AS variant_no"
    )


def build_parent_records(
    product: DataFrame,
    size: DataFrame,
    gender: str,
    exchange_rate: float,
    margin: float,
) -> DataFrame:
    """Build one parent record per product, with its stock count and size list."""
    products = with_export_terms(
        product.withColumnRenamed("id", "product_id"), gender, exchange_rate, margin
    )
    parents = with_sizes(format_feed_values(products), size).withColumn(
        "line", _parent_line()
    )
    return _build_product_records(parents, "product_id")


def build_header_records(feeds: DataFrame) -> DataFrame:
    """Build the header records for each row of ``feeds``."""
    numbered = feeds.selectExpr(
        "*", f"explode(sequence(1L, {len(HEADER_RECORDS)})) AS record_no"
    )
    return numbered.selectExpr(
        "*", *(f"{_header_case_expr(column)} AS {column}" for column in CELLS)
    )


def build_feed_blocks(
    feeds: DataFrame,
    page: DataFrame,
    product: DataFrame,
    size: DataFrame,
    order_by: str = "id",
) -> DataFrame:
    """Build the blocks for each row of ``feeds`` (category_id, gender, course, margin).

    ``first_record`` is a block's starting position in its feed, with products sorted ascending by
    ``order_by``. This running total is computed once per category and shared by its feeds. Large
    text columns are joined last, on product id, so they are never shuffled by category. Only feeds
    with a ``request_id`` may share a category. The result is materialized because both the feed
    files and the manifests are built from it.
    """
    pages = semi_join(page, feeds, ["category_id"])
    feed_products = products_with_category(pages, product).selectExpr(
        "id AS product_id", "category_id", "page_id", f"{order_by} AS rank"
    )
    product_sizes = materialize(with_sizes(feed_products, size))
    block_length = F.size("sizes") + 2
    feed_order = OrderedGroups(
        product_sizes, ["category_id"], ["rank", "page_id", "product_id"]
    )
    first_record = F.col("through") - block_length + len(HEADER_RECORDS) + 1
    numbered_blocks = feed_order.running_totals(
        product_sizes, through=block_length
    ).select(
        "product_id",
        "category_id",
        block_lines().alias("lines"),
        first_record.alias("first_record"),
    )
    product_content = product.selectExpr("id AS product_id", *PRODUCT_COLUMNS)
    join_fn = tiled_join if "request_id" in feeds.columns else join_summary
    blocks = product_content.join(
        join_fn(numbered_blocks, feeds, ["category_id"]), "product_id"
    )
    headers = feeds.withColumns(
        {
            "first_record": F.lit(1),
            "lines": F.array_repeat(_empty_line("frame"), len(HEADER_RECORDS)),
        }
    )
    return materialize(
        format_feed_values(blocks).unionByName(headers, allowMissingColumns=True)
    )


def split_into_parts(
    blocks: DataFrame, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Assign each block a ``part`` of ``records_per_part`` records, to build a feed in parallel.

    A block that crosses a part boundary is split at that boundary.
    """
    first_part, last_part = (
        F.expr(f"({record_no} - 1) div {records_per_part}")
        for record_no in ("first_record", "first_record + size(lines) - 1")
    )
    start = F.greatest("first_record", F.col("part") * records_per_part + 1)
    remaining_capacity = (F.col("part") + 1) * records_per_part + 1 - start
    lines = F.slice("lines", start - F.col("first_record") + 1, remaining_capacity)
    block_parts = blocks.withColumn(
        "part", F.explode(F.sequence(first_part, last_part))
    )
    return block_parts.withColumns({"lines": lines, "first_record": start})


def _explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    lines = blocks.selectExpr("*", "posexplode(lines) AS (line_no, line)").drop("lines")
    return _with_line_values(
        lines.withColumn("record_no", F.expr("first_record + line_no"))
    )


def build_feed_records(blocks: DataFrame, *keys: str) -> DataFrame:
    """Explode blocks into records with ``keys``, record_no, kind, product_id and 39 feed columns."""
    return _explode_numbered_lines(blocks).selectExpr(
        *keys,
        "record_no",
        "line.kind",
        "product_id",
        *(
            f"if(line.kind IN ('parent', 'variant'), {expr}, {_header_case_expr(column)}) AS {column}"
            for column, _, expr in LAYOUT
        ),
    )


def build_csv_records(blocks: DataFrame, *keys: str) -> DataFrame:
    """Explode blocks into records with ``keys``, record_no and the serialized ``csv_record``.

    Quotes are escaped once per block, so large text values are only copied for each record.
    """
    escaped = blocks.withColumns(
        {column: cells.escape_quotes(column) for column in QUOTE_PRESERVED_COLUMNS}
    )
    is_product = F.col("line.kind").isin("parent", "variant")
    csv_text = F.when(
        is_product, cells.quoted_csv_record(expr for _, _, expr in LAYOUT)
    )
    for record_no, header in enumerate(HEADER_RECORDS, 1):
        csv_text = csv_text.when(
            F.col("record_no") == record_no, _constant_record(header)
        )
    csv_text = csv_text.otherwise(_constant_record({}))
    return _explode_numbered_lines(escaped).select(
        *keys, "record_no", csv_text.alias("csv_record")
    )


def _constant_record(values: dict[str, str]) -> Column:
    return cells.quoted_csv_record(f"'{values.get(column, '')}'" for column in CELLS)


def find_unparseable_prices(blocks: DataFrame, *keys: str) -> DataFrame:
    """Return the products exported with an empty price because their price cannot be parsed."""
    unparseable = blocks.filter("product_id IS NOT NULL AND price IS NULL")
    error = F.lit("unreadable_price").alias("error")
    return unparseable.select(*keys, "product_id", "price_cleaned", error)


def compute_feed_totals(blocks: DataFrame, *keys: str) -> DataFrame:
    """Count the products, records and unparseable prices in each feed."""
    return blocks.groupBy(*keys).agg(
        F.count("product_id").alias("products"),
        F.sum(F.size("lines")).alias("records"),
        (F.count("product_id") - F.count("price")).alias("price_errors"),
    )


def record_checksum() -> Column:
    """Compute the CRC-32 of "record_no:csv_record" for a row from ``build_csv_records``."""
    return F.crc32(F.concat_ws(":", "record_no", "csv_record"))


def compute_feed_checksums(blocks: DataFrame, *keys: str) -> DataFrame:
    """Compute each feed's ``checksum`` as the sum of ``record_checksum`` over its records."""
    return (
        build_csv_records(blocks, *keys)
        .groupBy(*keys)
        .agg(F.sum(record_checksum()).alias("checksum"))
    )
