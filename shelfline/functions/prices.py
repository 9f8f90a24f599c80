"""Normalize the shop's displayed prices and convert them to whole roubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty, parse_decimal, trim_whitespace

# Currency symbols used by the shop.
EURO_SYMBOL = "€"
ROUBLE_SYMBOL = "руб."

# Exchange rate in roubles per euro, and the margin in roubles added to every converted price.
DEFAULT_EXCHANGE_RATE = 70.0
DEFAULT_MARGIN = 500.0


def clean_price(shown: Column | str) -> Column:
    """Normalize a price such as ``1 299,50`` to ``1299.50``, preserving the currency symbol."""
    return F.replace(F.replace(or_empty(shown), F.lit(" ")), F.lit(","), F.lit("."))


def source_currency(price: Column) -> Column:
    return (
        F.when(price.contains(EURO_SYMBOL), "EUR")
        .when(price.contains(ROUBLE_SYMBOL), "RUB")
        .otherwise("other")
    )


def convert_to_roubles(
    price: Column, exchange_rate: Column | float, margin: Column | float
) -> Column:
    """Convert to roubles, add the margin and round up; null for other currencies or bad amounts.

    Binary floating-point arithmetic is intentional: existing prices in the target shop were
    computed that way, and decimal arithmetic would change some of them by a rouble.
    """
    is_euro = price.contains(EURO_SYMBOL)
    symbol = F.when(is_euro, EURO_SYMBOL).when(
        price.contains(ROUBLE_SYMBOL), ROUBLE_SYMBOL
    )
    amount = parse_decimal(trim_whitespace(F.btrim(price, symbol)))
    roubles = amount * F.when(is_euro, exchange_rate).otherwise(1.0) + margin
    return F.when((roubles >= -(2.0**63)) & (roubles < 2.0**63), F.ceil(roubles))


def convert_price(
    price: Column, exchange_rate: Column | float, margin: Column | float
) -> Column:
    """Return the feed price in roubles, or null if unparseable. Other currencies pass through."""
    converted = convert_to_roubles(price, exchange_rate, margin).cast("string")
    return F.when(source_currency(price) == "other", price).otherwise(converted)
