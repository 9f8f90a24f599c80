r"""Render canonical turns as a training text with a loss mask, using built-in Spark functions.

A template delimits turns with control tokens. A control token inside a turn's text is escaped by
inserting a backslash after its first character, in addition to any already there: ``</s>`` becomes
``<\/s>``, which in turn becomes ``<\\/s>``. This prevents turn injection, leaves all other
backslashes unchanged, and lets the text round-trip exactly.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import or_empty
from shelfline.llm.columns import let, running, with_struct_fields

_ENCODED_ROLE_PATTERN = r"[A-Za-z0-9.*_+%-]"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that starts with ``begin`` and wraps each turn in its role's pair of ``marks``.

    Other roles are percent-encoded and rendered as ``opener``, role, ``divider``, text, ``closer``.
    """

    opener: str
    divider: str
    closer: str
    begin: str = ""
    marks: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        tokens = self.controls
        inner_chars = "".join(token[1:] for token in tokens) + self.divider
        if (
            any(
                len(token) < 2 or "\\" in token or token[0] in inner_chars
                for token in tokens
            )
            or any(longer.startswith(shorter) for shorter, longer in pairwise(tokens))
            or re.match(f"{_ENCODED_ROLE_PATTERN}|\\Z", self.divider)
        ):
            raise ValueError(
                "the marks could be confused with each other or with a turn's text"
            )

    @property
    def controls(self) -> list[str]:
        role_tokens = (token for pair in self.marks.values() for token in pair)
        return sorted(
            {self.opener, self.closer, self.begin or self.opener, *role_tokens}
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(r"\\++") + r"\\", "$1")

    def _control_start(self, backslashes: str) -> str:
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        suffixes = (
            f"(?<={re.escape(c[0])}){backslashes}{re.escape(c[1:])}"
            for c in self.controls
        )
        return f"([{first_chars}])(?={'|'.join(suffixes)})"


INSTRUCT = ChatTemplate(
    "[ROLE]",
    ":",
    "[/ROLE]",
    begin="<s>",
    marks={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
)
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closer: bool = False,
) -> DataFrame:
    """Add the ``formatted`` text and its ``loss_mask`` to rows with an array of ``turns``.

    The mask has a (start, end) span in code points for each turn of the ``trained_roles``. A span
    covers the escaped text and, with ``train_on_closer``, the closing token, which teaches the
    model to stop.

    Both columns are null if ``turns`` is null; an empty array gives ``template.begin`` and an empty
    mask. A null role or text becomes an empty string. Each row is rendered independently and in
    full, in time near-linear in its length regardless of turn count. Other columns pass through.
    """

    def render_turn(turn: Column) -> Column:
        role = or_empty(turn["role"])
        default_prefix = F.concat(
            F.lit(template.opener), F.url_encode(role), F.lit(template.divider)
        )
        prefix = default_prefix
        suffix = F.lit(template.closer)
        for name, (opener, closer) in template.marks.items():
            prefix = F.when(role == name, opener).otherwise(prefix)
            suffix = F.when(role == name, closer).otherwise(suffix)
        return F.struct(
            F.concat(prefix, template.escape(or_empty(turn["text"])), suffix).alias(
                "whole"
            ),
            F.length(prefix).alias("lead"),
            (F.lit(0) if train_on_closer else F.length(suffix)).alias("trail"),
            role.isin(*trained_roles).alias("is_trained"),
        )

    def get_loss_span(segment: Column, cumulative_length: Column) -> Column:
        end = cumulative_length + len(template.begin)
        start = end - F.length(segment["whole"]) + segment["lead"]
        span = F.struct(start.alias("start"), (end - segment["trail"]).alias("end"))
        return F.when(segment["is_trained"], span)

    def assemble_chat(segments: Column) -> Column:
        text = F.concat(F.lit(template.begin), F.array_join(segments["whole"], ""))
        spans = F.zip_with(
            segments, running(F.transform(segments["whole"], F.length)), get_loss_span
        )
        mask = F.filter(spans, lambda span: span.isNotNull())
        return F.struct(text.alias("formatted"), mask.alias("loss_mask"))

    return with_struct_fields(
        chats, let(F.transform("turns", render_turn), assemble_chat)
    )


def parse_chat(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse the ``formatted`` text produced by ``format_chats`` back into turns."""
    openers = [re.escape(opener) for opener, _ in template.marks.values()]
    prefix_pattern = f"{re.escape(template.opener)}({_ENCODED_ROLE_PATTERN}*){re.escape(template.divider)}"
    closers = [template.closer, *(closer for _, closer in template.marks.values())]

    def parse_turn(segment: Column) -> Column:
        cases = (
            F.when(segment.startswith(tokens[0]), role)
            for role, tokens in template.marks.items()
        )
        role = F.coalesce(
            *cases, F.url_decode(F.regexp_extract(segment, rf"\A{prefix_pattern}", 1))
        )
        text = F.regexp_replace(
            segment, rf"\A(?:{'|'.join([*openers, prefix_pattern])})", ""
        )
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    body = F.substr(formatted, F.lit(len(template.begin) + 1))
    segments = F.split(body, "|".join(map(re.escape, closers)))
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped text covered by each span of ``loss_mask``."""

    # UTF-32 uses four bytes per code point, so spans can be sliced without scanning from the start.
    def extract_span(encoded: Column, span: Column) -> Column:
        start, end = ((4 * span[bound]).cast("int") for bound in ("start", "end"))
        span_bytes = F.concat(
            F.lit(_BYTE_ORDER_MARK), F.substring(encoded, start + 1, end - start)
        )
        return template.unescape(F.decode(span_bytes, "UTF-32"))

    encoded = F.encode(formatted, "UTF-32")
    return let(
        encoded,
        lambda encoded: F.transform(
            loss_mask, lambda span: extract_span(encoded, span)
        ),
    )
