"""Parse documents into element arrays, so Spark can search for elements no rule covers yet."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfline.functions.text import or_empty
from shelfline.operators.extract import RuleMatcher
from shelfline.session import map_in_small_batches

# Attributes that provide *markers*, such as ``class=Price``, which a rule can select elements by.
MARKER_ATTRIBUTES = ("class", "id", "itemprop", "disabled")
# Deeper elements come from unclosed tags. They are omitted, but their ancestors include their text.
MAX_DEPTH = 128

_ELEMENTS_TYPE = pa.list_(
    pa.struct(
        {"path": pa.string(), "lineage": pa.list_(pa.int32())}
        | dict.fromkeys((*MARKER_ATTRIBUTES, "text", "source", "link"), pa.string())
    )
)


def with_elements(documents: DataFrame, with_values: bool = False) -> DataFrame:
    """Replace the ``html`` column of (url, html) rows with an ``elements`` array.

    Each element has a tag ``path`` such as ``html/body/p``, its markers in ``marks``, and a
    ``lineage`` with the array indices of its ancestors and itself. ``with_values`` adds its visible
    ``text``, its inner HTML as ``source`` and its resolved src URL as ``link``.
    """

    def parse_elements(matcher: RuleMatcher, html: str | None, url: str) -> list[dict]:
        document, _ = matcher.scan(html or "", url)
        elements, end_indices, lineage = [], [], []
        for index, tag in enumerate(document.tags):
            while lineage and end_indices[lineage[-1]] <= index:
                lineage = lineage[:-1]
            if tag and tag.opens and len(lineage) < MAX_DEPTH:
                path = (
                    f"{elements[lineage[-1]]['path']}/{tag.opens}"
                    if lineage
                    else tag.opens
                )
                lineage = [*lineage, len(elements)]
                element = {name: tag.attributes.get(name) for name in MARKER_ATTRIBUTES}
                if with_values:
                    element["text"] = document.text(index, None)
                    element["source"] = document.inner_html(index, None)
                    element["link"] = document.link(index, "src")
                elements.append(element | {"path": path, "lineage": lineage})
                end_indices.append(document.ends[index])
        return elements

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = RuleMatcher([])
        for batch in batches:
            # Process in chunks, as parsed elements use many times more memory than their HTML.
            for chunk in (
                batch.slice(start, 256) for start in range(0, len(batch), 256)
            ):
                pages = zip(chunk["html"].to_pylist(), chunk["url"].to_pylist())
                parsed = pa.array(
                    [parse_elements(matcher, *page) for page in pages], _ELEMENTS_TYPE
                )
                yield chunk.drop_columns("html").append_column("elements", parsed)

    schema = documents.drop("html").schema.add(
        "elements", from_arrow_type(_ELEMENTS_TYPE)
    )
    parsed = map_in_small_batches(documents, parse_batches, schema)
    return parsed.withColumn("elements", F.transform("elements", _with_marks))


def _with_marks(element: Column) -> Column:
    classes = F.regexp_extract_all(
        or_empty(element["class"]), F.lit(r"[^\t\n\f\r ]+"), 0
    )
    markers = F.concat(
        F.transform(classes, lambda name: F.concat(F.lit("class="), name)),
        F.array(
            *(
                F.concat(F.lit(f"{name}="), element[name])
                for name in MARKER_ATTRIBUTES[1:]
            )
        ),
    )
    markers = F.array_distinct(F.filter(markers, lambda marker: marker.isNotNull()))
    return element.withField("marks", markers).dropFields(*MARKER_ATTRIBUTES)


def step_fields(markers: Column) -> list[Column]:
    """Build the ``classes`` and ``attributes`` of a ``SelectorStep`` requiring all ``markers``."""
    pairs = F.transform(markers, lambda marker: F.split(marker, "=", 2))
    classes = F.transform(
        F.filter(pairs, lambda pair: pair[0] == "class"), lambda pair: pair[1]
    )
    attr_pairs = F.filter(pairs, lambda pair: pair[0] != "class")
    attributes = F.map_from_entries(
        F.transform(attr_pairs, lambda pair: F.struct(pair[0], pair[1]))
    )
    return [
        F.when(F.size(classes) > 0, F.array_join(classes, " ")).alias("classes"),
        F.when(F.size(attr_pairs) > 0, attributes).alias("attributes"),
    ]
