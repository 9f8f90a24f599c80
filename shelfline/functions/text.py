"""Text cleaning and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.schemas import DESCRIPTION_LIMIT, DESCRIPTION_COLUMNS, TEXT_LIMIT

# Characters with the Unicode White_Space property, including no-break spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def or_empty(text: Column | str) -> Column:
    """Replace null with ``''``, which is how the catalog stores missing values."""
    return F.coalesce(text, F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def truncate_to_column_limit(column_name: str, text: Column | str) -> Column:
    """Truncate ``text`` to the product column's length limit, replacing null with ``''``."""
    limit = DESCRIPTION_LIMIT if column_name in DESCRIPTION_COLUMNS else TEXT_LIMIT
    return F.substring(or_empty(text), 1, limit)


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a finite double, or return null.

    A plain cast would also accept ``12d``, ``1e2`` and ``NaN``.
    """
    number = text.try_cast("double")
    is_plain_decimal = text.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z")
    return F.when(is_plain_decimal & (F.abs(number) < float("inf")), number)


def distinct_rows_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group's distinct rows into a fingerprint without collecting them.

    Two independent 64-bit hashes make accidental collisions negligible for any table size.
    """
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)))
