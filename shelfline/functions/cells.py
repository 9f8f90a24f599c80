"""Column expressions for formatting import feed cells."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def swap_quotes(text: Column | str) -> Column:
    """Replace double quotes with single quotes."""
    return F.replace(text, F.lit('"'), F.lit("'"))


def keywords(name: Column | str) -> Column:
    """Format the words in ``name`` as a comma-separated list."""
    return F.replace(name, F.lit(" "), F.lit(", "))


def variant_name(size_label: Column | str, colors: Column | str) -> Column:
    """Format the size and colors as ``M, Black``, omitting either part if it is empty."""
    return F.btrim(F.concat_ws(", ", size_label, colors), F.lit(", "))


def short_description(name: Column | str) -> Column:
    """Prefix ``name`` with the Russian word for "Buy"."""
    return F.concat(F.lit("Купить "), name)


def availability_flag(is_available: Column) -> Column:
    return F.when(is_available, "1").otherwise("0")


def feature_list(values: Column | str) -> Column:
    """Format selectable values in the importer's ``<{S,M}>`` notation; empty input stays empty."""
    return F.replace(F.concat(F.lit("<{"), values, F.lit("}>")), F.lit("<{}>"))


def escape_quotes(text: Column | str) -> Column:
    """Escape double quotes by doubling them, for use in a quoted CSV cell."""
    return F.replace(text, F.lit('"'), F.lit('""'))


def quoted_csv_record(escaped_exprs: Iterable[str]) -> Column:
    """Build a fully quoted CSV record from SQL expressions whose values are already escaped."""
    cells = ", ".join(f"coalesce({expr}, '')" for expr in escaped_exprs)
    return F.expr(f"""concat('"', concat_ws('","', {cells}), '"')""")
