r"""Text backups of the catalog: one row per line, tab-separated fields, ``\N`` for null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import to_utc_ntz
from shelfline.operators.constraints import is_too_long, key_columns, lacks_value
from shelfline.operators.joins import union_all
from shelfline.schemas import CATALOG, Table
from shelfline.session import materialize

NULL_FIELD = r"\N"
# Maps each control character that must be escaped to the letter that follows the backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}

# Status of a line that passed the row-level checks, indexed by the number of cross-row checks passed.
LOAD_STATUSES = ["duplicate_id", "duplicate_key", "orphan", "loaded"]

# Expected field format by column type. A subsequent cast validates numeric ranges and dates.
INTEGER_PATTERN = r"-?[0-9]+"
TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "boolean": "[tf]",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d",
}


def serialize_row(table: Table) -> Column:
    """Serialize a catalog table row as a single line."""
    fields = (
        F.coalesce(_serialize_field(c, data_type), F.lit(NULL_FIELD))
        for c, data_type in table.types.items()
    )
    return F.concat_ws("\t", *fields)


def serialize_table(table: Table, df: DataFrame) -> DataFrame:
    """Return (source_table, id, line) for each row of a catalog table."""
    source_table = F.lit(table.name).alias("source_table")
    return df.select(source_table, "id", serialize_row(table).alias("line"))


def _serialize_field(column: str, data_type: str) -> Column:
    if data_type == "timestamp":
        return F.concat(to_utc_ntz(column).cast("string"), F.lit("+00"))
    if data_type == "boolean":
        return F.expr(f"left(string({column}), 1)")
    if data_type != "string":
        return F.expr(f"string({column})")
    for char, letter in {"\\": "\\", **ESCAPES}.items():
        column = rf"replace({column}, chr({ord(char)}), r'\{letter}')"
    return F.expr(column)


def _parse_field_sql(field: str, data_type: str) -> str:
    """Build a SQL expression that parses ``field``, yielding null if it is null or malformed."""
    if data_type != "string":
        return rf"if({field} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', try_cast({field} AS {data_type}), NULL)"
    unescape_sql = "piece"
    for char, letter in ESCAPES.items():
        unescape_sql = rf"replace({unescape_sql}, r'\{letter}', chr({ord(char)}))"
    # After splitting on escaped backslashes, every backslash starts an escape, so a plain replace is safe.
    unescape_sql = rf"regexp_replace({unescape_sql}, r'(?s)\\(.)', '$1')"
    return rf"""CASE
        WHEN NOT contains({field}, chr(92)) THEN {field}
        WHEN {field} <> r'{NULL_FIELD}'
        THEN array_join(transform(split({field}, r'\\\\'), piece -> {unescape_sql}), chr(92))
    END"""


def parse_lines(table: Table, dump_df: DataFrame) -> DataFrame:
    """Parse the dump's lines for ``table`` into typed columns, plus line_id and ``is_malformed``."""
    lines_df = dump_df.filter(F.col("source_table") == table.name)
    field_exprs = {
        column: f"get(fields, {i})" for i, column in enumerate(table.columns)
    }
    typed_df = lines_df.select(
        "line_id", F.split("line", "\t").alias("fields")
    ).selectExpr(
        "*",
        *(
            f"{_parse_field_sql(field_exprs[c], data_type)} AS {c}"
            for c, data_type in table.types.items()
        ),
    )
    has_parse_error = " OR ".join(
        f"({column} IS NULL AND {field_exprs[column]} <> r'{NULL_FIELD}')"
        for column, data_type in table.types.items()
        if data_type != "string"
    )
    is_malformed = (
        f"NOT size(fields) <=> {len(field_exprs)} OR {has_parse_error} AS is_malformed"
    )
    return typed_df.selectExpr("line_id", *table.columns, is_malformed)


def validate_lines(
    dump_df: DataFrame, parsed_tables: dict[Table, DataFrame]
) -> DataFrame:
    """Return each line's load status (``verdict``), plus id, key_text and created_at if ``loaded``.

    Deduplication by id and natural key keeps the first line. That line is found by aggregation and
    joined back on line_id, so heavily duplicated rows do not cause data skew.
    """
    lines_df = union_all(
        _apply_row_checks(table, df) for table, df in parsed_tables.items()
    )
    first_line = F.min(F.struct("line_id", "id", "parent_id", "key_text")).alias(
        "first"
    )
    valid_df = lines_df.filter("fault IS NULL")
    deduped_by_id_df = (
        valid_df.groupBy("source_table", "id")
        .agg(first_line)
        .select("source_table", "first.*")
    )
    # Categories have no parent and no natural key, so fall back to their id.
    grouped_by_key = deduped_by_id_df.groupBy(
        "source_table", F.coalesce("parent_id", "id"), "key_text"
    )
    deduped_by_key_df = materialize(
        grouped_by_key.agg(first_line)
        .select("source_table", "first.*")
        .drop("key_text")
    )
    loaded_tables = {}
    for table in CATALOG:
        loaded_tables[table.name] = deduped_by_key_df.filter(
            F.col("source_table") == table.name
        )
        if table.parent:
            parent_ids_df = loaded_tables[table.parent].selectExpr("id AS parent_id")
            loaded_tables[table.name] = loaded_tables[table.name].join(
                parent_ids_df, "parent_id", "left_semi"
            )

    check_results = [deduped_by_id_df, deduped_by_key_df, *loaded_tables.values()]
    passed_df = union_all(df.select("line_id") for df in check_results)
    load_status = F.coalesce(
        "fault", F.get(F.lit(LOAD_STATUSES), F.zeroifnull("count").cast("int"))
    )
    validated_df = lines_df.join(
        passed_df.groupBy("line_id").count(), "line_id", "left"
    )
    validated_df = validated_df.withColumn("verdict", load_status).selectExpr(
        "line_id",
        "verdict",
        *(
            f"if(verdict = 'loaded', {c}, NULL) AS {c}"
            for c in ("id", "key_text", "created_at")
        ),
    )
    is_known_table = F.col("source_table").isin([table.name for table in parsed_tables])
    unknown_table_df = dump_df.filter(~is_known_table.eqNullSafe(True)).selectExpr(
        "line_id", "'unknown_table' AS verdict"
    )
    return validated_df.unionByName(unknown_table_df, allowMissingColumns=True)


def _apply_row_checks(table: Table, df: DataFrame) -> DataFrame:
    """Return each parsed line's keys and its row-level validation error (``fault``), if any."""
    row_error = (
        F.when(F.col("is_malformed"), "malformed")
        .when(lacks_value(table), "null_value")
        .when(is_too_long(table), "too_long")
    )
    created_at = (
        "created_at" if "created_at" in table.types else "timestamp(NULL) AS created_at"
    )
    return df.select(
        "line_id",
        F.lit(table.name).alias("source_table"),
        *key_columns(table),
        F.expr(created_at),
        row_error.alias("fault"),
    )
