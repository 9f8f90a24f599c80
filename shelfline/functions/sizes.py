"""Derive size labels and their availability from the size buttons on a product page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty


def distinct_sizes(labels: Column | str) -> Column:
    """Deduplicate size labels, treating a null array as empty and a null label as ``''``."""
    return F.array_distinct(F.transform(F.coalesce(labels, F.array()), or_empty))


def available_sizes(labels: Column | str, disabled_labels: Column | str) -> Column:
    """Return the available size labels. A label that is both enabled and disabled is excluded."""
    return F.array_except(distinct_sizes(labels), distinct_sizes(disabled_labels))


def tag_labels(labels: Column, field_name: str, tag: bool | str) -> Column:
    """Wrap each label in a struct, with the label as ``value`` and ``tag`` as ``field_name``."""
    return F.transform(
        labels,
        lambda label: F.struct(label.alias("value"), F.lit(tag).alias(field_name)),
    )


def size_availability(labels: Column | str, disabled_labels: Column | str) -> Column:
    """Return a (value, available) struct for each distinct label in ``labels``."""
    sold_out = F.array_intersect(
        distinct_sizes(labels), distinct_sizes(disabled_labels)
    )
    return F.concat(
        tag_labels(available_sizes(labels, disabled_labels), "available", True),
        tag_labels(sold_out, "available", False),
    )


def is_in_stock(size_label: Column, is_available: Column) -> Column:
    """Check availability. An empty label marks a one-size item, always in stock in the feed."""
    return is_available | (size_label == "")
