"""Normalize chat records of different layouts to (role, text) turns with built-in Spark functions.

Each record is a JSON string. Its leaf paths, such as ``messages[].role``, are hashed into a schema
*fingerprint*. Each distinct fingerprint is matched to a layout once, and that layout's field
mapping extracts the turns of all its records. Mappings are declarative, so a new dataset needs no
code changes.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty
from shelfline.llm.columns import let, join_lookup
from shelfline.session import materialize

TURNS_SCHEMA = "array<struct<role string, text string>>"

# Tokens of a Spark type string: a field name, the start or end of a nested type, or a scalar type.
_TYPE_TOKEN_PATTERN = (
    r"(?:(?:`[^`]*+`)++|\w++): |OBJECT<|ARRAY<|>|[A-Z_]++(?:\([0-9,]++\))?"
)
_PATH_SEGMENT_PATTERN = re.compile(r"`([^`]*)`|([^.]+)")


class RoleField(NamedTuple):
    """A role read from ``path`` and mapped to its canonical name if it appears in ``names``."""

    path: str
    names: Mapping[str, str] = {}


class Turn(NamedTuple):
    """A turn with the text at ``path``. Any text at ``extra`` is appended after a blank line.

    A path through an array, such as ``parts[].text``, concatenates all its texts. An ``optional``
    turn has no required fields and is dropped if its text is empty.
    """

    role: str | RoleField
    path: str
    extra: str | None = None
    optional: bool = False

    def needs(self) -> list[str]:
        role_paths = [] if isinstance(self.role, str) else [self.role.path]
        return [] if self.optional else [self.path, *role_paths]

    def read(self, value: Column) -> Column:
        texts = F.array(
            *(_extract_text(value, path) for path in (self.path, self.extra) if path)
        )
        text = F.array_join(F.array_remove(texts, ""), "\n\n")
        turns = F.array(F.struct(self._role(value).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )

    def _role(self, value: Column) -> Column:
        if isinstance(self.role, str):
            return F.lit(self.role)
        raw_role = _extract_text(value, self.role.path)
        cases = (F.when(raw_role == old, new) for old, new in self.role.names.items())
        return F.coalesce(*cases, raw_role)


class TurnArray(NamedTuple):
    """The ``turns`` of each element of the array at ``path``, with paths relative to the element."""

    path: str
    turns: Sequence["Turn | Each"]

    def needs(self) -> list[str]:
        return [f"{self.path}[].{path}" for turn in self.turns for path in turn.needs()]

    def read(self, value: Column) -> Column:
        elements = _extract_value(value, self.path, "array<variant>")
        turns = F.flatten(
            F.transform(elements, lambda element: _read_layout(self.turns, element))
        )
        return F.coalesce(turns, F.array())


Layouts = Mapping[str, Sequence[Turn | TurnArray]]

# Field mappings for common chat and instruction datasets. The first matching layout is used.
_SYSTEM_TURN = Turn("system", "system", optional=True)
_SPEAKER_ROLE = RoleField("from", {"human": "user", "gpt": "assistant"})
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_TURN,
        TurnArray("messages", [Turn(RoleField("role"), "content")]),
    ],
    "message_parts": [
        _SYSTEM_TURN,
        TurnArray("messages", [Turn(RoleField("role"), "content[].text")]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnArray("conversations", [Turn(_SPEAKER_ROLE, "value")]),
    ],
    "contents": [
        Turn("system", "systemInstruction.parts[].text", optional=True),
        TurnArray(
            "contents",
            [Turn(RoleField("role", {"model": "assistant"}), "parts[].text")],
        ),
    ],
    "exchanges": [
        _SYSTEM_TURN,
        TurnArray("dialog", [Turn("user", "user"), Turn("assistant", "bot")]),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "question": [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
}


def profile_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each schema's ``fingerprint``, ``paths``, number of ``records`` and ``layout``.

    ``layout`` is the first of ``layouts`` whose required fields are present, or null. Field order,
    value types and array lengths do not affect the fingerprint, which is null for invalid JSON.
    """
    paths = F.col("paths")
    schema_counts = records.groupBy(field_paths().alias("paths")).agg(
        F.count("*").alias("records")
    )
    layout = F.lit(None).cast("string")
    for name, specs in reversed(layouts.items()):
        required = F.lit([path for spec in specs for path in spec.needs()])
        layout = F.when(
            F.array_size(F.array_except(required, paths)) == 0, name
        ).otherwise(layout)
    return schema_counts.select(
        _schema_fingerprint(paths).alias("fingerprint"), "*", layout.alias("layout")
    )


def read_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, schemas: DataFrame | None = None
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to rows with a JSON string in ``record``.

    ``schemas`` maps fingerprints to layouts and defaults to the output of ``profile_schemas``. Pass
    a saved or edited profile to scan the records only once, which also supports streaming, or to
    allow only reviewed schemas.

    ``layout`` and ``turns`` are null if no layout is assigned. The fingerprint is also null if the
    record is null, empty or malformed, has duplicate keys, or exceeds Spark's JSON size limits,
    which start at 20 million characters. A missing or null text or role becomes an empty string.
    Rows are parsed independently and are not deduplicated. Other columns pass through.
    """
    if schemas is None:
        schemas = profile_schemas(records, layouts)
    by_fingerprint = schemas.filter("layout IS NOT NULL").groupBy(
        F.col("fingerprint").alias("key")
    )

    def build_columns(schema: Column) -> dict[str, Column]:
        def extract_turns(value: Column) -> Column:
            layout = schema["layout"]
            cases = (
                F.when(layout == name, _read_layout(specs, value))
                for name, specs in layouts.items()
            )
            return F.coalesce(*cases, F.lit(None).cast(TURNS_SCHEMA))

        return {
            "layout": schema["layout"],
            "turns": let(_parse_record(), extract_turns),
        }

    fingerprinted = records.withColumn(
        "fingerprint", _schema_fingerprint(field_paths())
    )
    layout_lookup = materialize(by_fingerprint.agg(F.min("layout").alias("layout")))
    return join_lookup(
        fingerprinted, F.col("fingerprint"), layout_lookup, build_columns
    )


def aggregate_turns(df: DataFrame) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into one (conv_id, turns) row per conversation.

    Turns are sorted by turn number (nulls last), then role and text. A null role or text becomes an
    empty string, duplicates are kept, and rows with a null ID form one conversation. Each
    conversation becomes a single training text, so it must fit in one task like any other text.
    """
    fields = [
        or_empty(F.col(name).cast("string")).alias(name) for name in ("role", "text")
    ]
    sortable_turn = F.struct(F.isnull("turn"), "turn", F.struct(*fields).alias("said"))
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["said"].alias("turns")
    )


def field_paths() -> Column:
    """Return the sorted leaf paths of ``record``; a ``*`` suffix marks a mixed-type value."""

    def consume_token(state: Column, token: Column) -> Column:
        current_path = state["here"]
        stack = state["opened"]
        paths = state["paths"]
        nested_state = state.withField("opened", F.array_prepend(stack, current_path))
        field_path = F.concat(
            F.get(stack, 0), F.lit("."), F.left(token, F.length(token) - 2)
        )
        leaf_path = F.concat(
            F.substr(current_path, F.lit(2)),
            F.when(token == "VARIANT", "*").otherwise(""),
        )
        return (
            F.when(token == "OBJECT<", nested_state)
            .when(
                token == "ARRAY<",
                nested_state.withField("here", F.concat(current_path, F.lit("[]"))),
            )
            .when(
                token == ">",
                state.withField("opened", F.slice(stack, 2, F.size(stack))),
            )
            .when(token.endswith(": "), state.withField("here", field_path))
            .otherwise(state.withField("paths", F.array_append(paths, leaf_path)))
        )

    tokens = F.regexp_extract_all(
        F.schema_of_variant(_parse_record()), F.lit(_TYPE_TOKEN_PATTERN), 0
    )
    empty = F.array().cast("array<string>")
    initial_state = F.struct(
        F.lit("").alias("here"), empty.alias("opened"), empty.alias("paths")
    )
    return F.sort_array(F.aggregate(tokens, initial_state, consume_token)["paths"])


def _parse_record() -> Column:
    return F.try_parse_json(F.col("record").cast("string"))


def _schema_fingerprint(paths: Column) -> Column:
    return F.substring(F.sha2(F.to_json(paths), 256), 1, 32)


def _read_layout(specs: Sequence[Turn | TurnArray], value: Column) -> Column:
    return F.concat(*(spec.read(value) for spec in specs))


def _extract_value(value: Column, path: str, data_type: str) -> Column:
    json_path = "".join(
        f'["{quoted or unquoted}"]'
        for quoted, unquoted in _PATH_SEGMENT_PATTERN.findall(path)
    )
    return F.try_variant_get(value, f"${json_path}", data_type)


def _extract_text(value: Column, path: str) -> Column:
    array_path, separator, element_path = path.partition("[]")
    if not separator:
        return or_empty(_extract_value(value, path, "string"))
    elements = _extract_value(value, array_path, "array<variant>")
    return F.concat_ws(
        "", F.transform(elements, lambda element: _extract_text(element, element_path))
    )
