"""A minimal DOM built on the standard library's HTML parser, with recursive selector matching."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
BLOCK_TAGS = {
    "p",
    "div",
    "ul",
    "ol",
    "li",
    "table",
    "tr",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
}
INLINE_TAGS = {"a", "b", "em", "i", "span", "strong", "u"}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    content: list = field(default_factory=list)
    start: int = 0
    end: int | None = None

    def children(self):
        return [node for node in self.content if isinstance(node, Element)]

    def descendants(self):
        for child in self.children():
            yield child
            yield from child.descendants()

    def lineage(self):
        return [self, *self.parent.lineage()] if self.parent else []

    def select(self, selector: str) -> list["Element"]:
        return [
            element
            for element in self.descendants()
            if element._matches(selector.split())
        ]

    def leading_text(self):
        return (
            self.content[0]
            if self.content and isinstance(self.content[0], str)
            else None
        )

    def visible_text(self) -> str:
        lines = (
            re.sub(" +", " ", line).strip(" ") for line in self._rendered().split("\n")
        )
        return "\n".join(line for line in lines if line)

    def _rendered(self) -> str:
        style = self.attributes.get("style", "").lower().replace(" ", "")
        if (
            self.tag in ("script", "style")
            or "hidden" in self.attributes
            or "display:none" in style
        ):
            return ""
        text = "".join(
            (
                node._rendered()
                if isinstance(node, Element)
                else re.sub("[\t\n\f\r\xa0]", " ", node or "")
            )
            for node in self.content
        )
        return f"\n{text}\n" if self.tag in BLOCK_TAGS | {"br"} else text

    def _matches(self, selector_parts: list[str]) -> bool:
        *prefix, compound = selector_parts
        if not self.parent or not all(
            map(self._has, re.findall(r"\[.*?\]|[.#:]?[^.#:\[]+", compound))
        ):
            return False
        if prefix and prefix[-1] == ">":
            return self.parent._matches(prefix[:-1])
        return not prefix or any(
            ancestor._matches(prefix) for ancestor in self.parent.lineage()
        )

    def _has(self, selector: str) -> bool:
        match selector[0]:
            case ".":
                return selector[1:] in self.attributes.get("class", "").split()
            case "#":
                return self.attributes.get("id") == selector[1:]
            case "[":
                name, value = selector[1:-1].split("=")
                return self.attributes.get(name) == value.strip('"')
            case ":":
                return (
                    selector == f":nth-child({self.parent.children().index(self) + 1})"
                )
        return self.tag == selector


class _DomBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = self.open = Element("")
        self._line_starts = [0, *(newline.end() for newline in re.finditer("\n", html))]

    def _place(self) -> int:
        line, column = self.getpos()
        return self._line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close("li")
        if tag in BLOCK_TAGS:
            self._close("p")
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.open
        )
        element.start = self._place() + len(self.get_starttag_text())
        self.open.content.append(element)
        if tag in VOID_TAGS:
            element.end = element.start
        else:
            self.open = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if not self._close(tag) and tag in ("p", "br"):
            self.open.content.append(Element("br", {}, self.open))

    def _close(self, tag) -> bool:
        boundary_tags = (
            {"ul", "ol"} if tag == "li" else BLOCK_TAGS if tag in INLINE_TAGS else set()
        )
        open_elements = []
        for element in self.open.lineage():
            open_elements.append(element)
            if element.tag == tag:
                for open_element in open_elements:
                    open_element.end = self._place()
                self.open = element.parent
                return True
            if element.tag in boundary_tags:
                break
        return False

    def handle_data(self, data):
        if self.open.content and isinstance(self.open.content[-1], str):
            data = self.open.content.pop() + data
        self.open.content.append(data)

    def handle_comment(self, data):
        self.open.content.append(None)


@cache
def parse(html: str | None) -> Element:
    builder = _DomBuilder(html or "")
    builder.feed(html or "")
    # Unparsed input is either trailing text or a truncated tag. Drop the latter, as browsers do.
    if not builder.rawdata.startswith("<") or builder.rawdata == "<":
        builder.close()
    return builder.root
