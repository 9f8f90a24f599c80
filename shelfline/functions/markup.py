"""Match extraction rules against the elements of a single HTML document.

Spark's XPath functions only accept well-formed XML, so this step runs in Python. No DOM tree is
built: a single pass over the tags tracks the open elements and each rule's match progress.
All downstream processing of the raw extracted values uses Spark expressions.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from html import unescape
from html.entities import html5
from typing import NamedTuple


class SelectorStep(NamedTuple):
    """A selector step that matches a descendant, or direct ``child``, of the previous step."""

    tag: str | None = None
    classes: str = ""
    attributes: dict[str, str] = {}
    child: bool = False
    position: int | None = None


class ExtractionRule(NamedTuple):
    """A rule that extracts a value from the first element matching ``steps``, or ``every`` match.

    ``take`` is ``text`` (visible text), ``leading_text`` (text before the first child),
    ``inner_html``, ``attribute``, ``link`` (an attribute resolved against the document URL)
    or ``exists``.
    """

    steps: Sequence[SelectorStep]
    take: str = "text"
    attribute: str | None = None
    every: bool = False


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard, limited to those that determine where an element ends.
RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
BLOCK_TAGS = _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul"
)
SCOPE_TAGS = _tag_set("caption object table td template th")
LIST_SCOPE_TAGS = SCOPE_TAGS | _tag_set("dl menu ol ul")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "p": (_tag_set("p"), SCOPE_TAGS | {"button"}),
    "li": (_tag_set("li"), LIST_SCOPE_TAGS),
    "dd": (_tag_set("dd dt"), LIST_SCOPE_TAGS),
    "dt": (_tag_set("dd dt"), LIST_SCOPE_TAGS),
    "tr": (_tag_set("tr"), _tag_set("table")),
    "td": (_tag_set("td th"), _tag_set("table")),
    "th": (_tag_set("td th"), _tag_set("table")),
    "option": (_tag_set("option"), _tag_set("select")),
    "button": (_tag_set("button"), SCOPE_TAGS),
    "a": (_tag_set("a"), BLOCK_TAGS | SCOPE_TAGS),
}
PARAGRAPH_END_RULES = (IMPLIED_END_TAGS["p"],)
# End tag -> scope boundaries that stop the search for its start tag. Inline tags stop at any block.
END_TAG_SCOPES = {
    **dict.fromkeys(BLOCK_TAGS | _tag_set("button object select summary"), SCOPE_TAGS),
    **dict.fromkeys(
        _tag_set("caption table tbody td tfoot th thead tr"), _tag_set("table template")
    ),
    **{name: IMPLIED_END_TAGS[name][1] for name in ("p", "li")},
    "template": (),
}
NON_RENDERED_TAGS = _tag_set("script style template")
LINE_BREAK_TAGS = _tag_set("br div h1 h2 h3 h4 h5 h6 li ol p table tr ul")

_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]){_TAG_BODY_PATTERN}.*?(?=</{name}[\s/>]|\Z)"
    for name in RAW_TEXT_TAGS
)
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\Z))"
MARKUP_PATTERN = re.compile(
    rf"(<(?:{_COMMENT_PATTERN}|[/!?][^>]*+>?|(?i:{_RAW_TEXT_PATTERN})|[a-zA-Z]{_TAG_BODY_PATTERN}>?))",
    re.DOTALL | re.ASCII,
)
TAG_PATTERN = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY_PATTERN})>", re.ASCII)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
ENTITY_PATTERN = re.compile(
    r"&(?:#0*(\d+);?|#[xX][\da-fA-F]+;?|([a-zA-Z\d]+[;=]?))", re.ASCII
)
WHITESPACE_PATTERN = re.compile("[\t\n\f\r\xa0]")
# Scheme, authority, path, query and fragment with their delimiters, based on RFC 3986, appendix B.
URL_PARTS_PATTERN = re.compile(
    r"(?s)([a-zA-Z][a-zA-Z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)"
)

# Tag cache limits: most link and image tags occur once, and one tag may embed an entire image.
REMEMBERED_TAGS = 10_000
REMEMBERED_CHARS = 1 << 20


class Tag(NamedTuple):
    """A parsed markup token: the element it ``opens`` or ``closes``, and those it ``ends``."""

    opens: str | None = None
    closes: str | None = None
    ends: tuple = ()
    steps: int = 0
    attributes: dict[str, str] = {}
    hidden: bool = False


# A ``</p>`` without an open paragraph is treated as a line break.
LINE_BREAK = Tag("br")


class RuleMatcher:
    """Apply extraction rules to documents, tracking each selector step as one bit of a bitmask.

    Parsed tags are cached because a site's pages repeat the same few tags.
    """

    def __init__(self, rules: Sequence[ExtractionRule]):
        self._rules = []
        self._steps = []
        self._tags = {}
        self._fitting = {}
        self._first = self._last = self._chars = 0
        for rule in rules:
            self._first |= 1 << len(self._steps)
            self._steps += [
                (1 << len(self._steps) + i, step) for i, step in enumerate(rule.steps)
            ]
            self._last |= self._steps[-1][0]
            self._rules.append((self._steps[-1][0], getattr(Document, rule.take), rule))
        self._anywhere = sum(bit for bit, step in self._steps if not step.child)
        self._placed = {
            bit: step.position for bit, step in self._steps if step.position
        }
        self._needs_only_first_tags = all(
            rule.take in ("exists", "attribute", "link") and not rule.every
            for rule in rules
        )
        self._tested = {
            "class",
            *(name for _, step in self._steps for name in step.attributes),
        }

    def values(self, html: str | None, url: str) -> list:
        """Return each rule's first value (None if unmatched), or a list if ``every`` is set."""
        document, matches = self.scan(html or "", url)
        results = []
        for bit, extract, rule in self._rules:
            indices = matches.get(bit, ())
            if rule.every:
                results.append(
                    [extract(document, idx, rule.attribute) for idx in indices]
                )
            else:
                results.append(
                    extract(document, indices[0], rule.attribute) if indices else None
                )
        return results

    def scan(self, html: str, url: str) -> tuple["Document", dict[int, list[int]]]:
        pieces = MARKUP_PATTERN.split(html)
        get_cached_tag = self._tags.get
        tags = [None] * len(pieces)
        ends = [len(pieces)] * len(pieces)
        matches = {}
        # State of the innermost open element: its name, start index, masks of the steps that a
        # descendant or a direct child may match, and child count. ``stack`` holds the same state
        # for its ancestors, plus the values to restore in ``depths``, which maps each tag name to
        # the depth of its innermost open element.
        current = ""
        start = 0
        descendant_mask = self._first
        child_mask = self._first
        n_children = 0
        stack, depths = [], defaultdict(int)
        for idx in range(1, len(pieces), 2):
            tag = tags[idx] = get_cached_tag(pieces[idx]) or self._read_tag(pieces, idx)
            n_to_close = (
                1
                if tag.closes == current
                else tag.ends and _count_closed_elements(tag, depths, len(stack))
            )
            if not n_to_close and tag.closes == "p":
                tag = tags[idx] = LINE_BREAK
            while n_to_close:
                ends[start] = idx
                (
                    depths[current],
                    current,
                    start,
                    descendant_mask,
                    child_mask,
                    n_children,
                ) = stack.pop()
                n_to_close -= 1
            if name := tag.opens:
                n_children += 1
                if steps := tag.steps & child_mask:
                    steps = self._advance(steps, idx, n_children, matches)
                    if self._needs_only_first_tags and len(matches) == len(self._rules):
                        break
                if name in VOID_TAGS:
                    ends[idx] = idx + 1
                    continue
                stack.append(
                    (
                        depths[name],
                        current,
                        start,
                        descendant_mask,
                        child_mask,
                        n_children,
                    )
                )
                depths[name], current, start, child_mask, n_children = (
                    len(stack),
                    name,
                    idx,
                    descendant_mask,
                    0,
                )
                if name == "template":
                    descendant_mask = child_mask = 0
                elif steps:
                    child_mask = descendant_mask | steps
                    descendant_mask = descendant_mask | steps & self._anywhere
        return Document(url, pieces, tags, ends), matches

    def _advance(self, steps: int, idx: int, position: int, matches: dict) -> int:
        """Record the rules that an element fully matches and return the mask of next steps."""
        next_steps = 0
        while bit := steps & -steps:
            steps ^= bit
            if self._placed.get(bit, position) != position:
                continue
            if bit & self._last:
                matches.setdefault(bit, []).append(idx)
            else:
                next_steps |= bit << 1
        return next_steps

    def _read_tag(self, pieces: list[str], idx: int) -> Tag:
        match = TAG_PATTERN.match(pieces[idx])
        if not match:
            return Tag()
        # A raw text element's token includes its content; move that to the following text token.
        pieces[idx], pieces[idx + 1] = (
            match[0],
            pieces[idx][match.end() :] + pieces[idx + 1],
        )
        if match[0] not in self._tags:
            if len(self._tags) >= REMEMBERED_TAGS or self._chars >= REMEMBERED_CHARS:
                self._tags.clear()
                self._fitting.clear()
                self._chars = 0
            self._chars += match.end()
            name = match[2].lower()
            tag = self._end_tag(name) if match[1] else self._start_tag(name, match[3])
            self._tags[match[0]] = tag
        return self._tags[match[0]]

    def _end_tag(self, name: str) -> Tag:
        if name == "br":
            return self._start_tag(name, "")
        return Tag(
            closes=name,
            ends=(({name}, END_TAG_SCOPES.get(name, BLOCK_TAGS | SCOPE_TAGS)),),
        )

    def _start_tag(self, name: str, source: str) -> Tag:
        attributes = {}
        for attribute, *value in ATTRIBUTE_PATTERN.findall(source):
            attributes.setdefault(
                attribute.lower(), decode("".join(value), in_attribute=True)
            )
        cache_key = (name, *map(attributes.get, self._tested))
        if cache_key not in self._fitting:
            classes = set(re.split("[\t\n\f\r ]", attributes.get("class", "")))
            self._fitting[cache_key] = sum(
                bit
                for bit, step in self._steps
                if step.tag in (None, name)
                and step.attributes.items() <= attributes.items()
                and classes.issuperset(step.classes.split())
            )
        end_rules = [IMPLIED_END_TAGS[name]] if name in IMPLIED_END_TAGS else []
        if name in BLOCK_TAGS and name != "p":
            end_rules.append(IMPLIED_END_TAGS["p"])
        styles = (
            "".join(attributes.get("style", "").lower().split())
            .replace("!", ";")
            .split(";")
        )
        is_hidden = (
            name in NON_RENDERED_TAGS
            or "hidden" in attributes
            or "display:none" in styles
        )
        return Tag(
            name,
            None,
            tuple(end_rules),
            self._fitting[cache_key],
            attributes,
            is_hidden,
        )


def _count_closed_elements(tag: Tag, depths: dict[str, int], depth: int) -> int:
    """Count how many of the ``depth`` open elements ``tag`` closes, in constant time."""
    if not depths["p"] and tag.ends == PARAGRAPH_END_RULES:
        return 0
    n_closed, get_depth = 0, depths.__getitem__
    for target_tags, scope_tags in tag.ends:
        target_depth = max(map(get_depth, target_tags))
        if target_depth and (
            target_depth == depth
            or target_depth >= max(map(get_depth, scope_tags), default=0)
        ):
            n_closed = max(n_closed, depth - target_depth + 1)
    return n_closed


class Document(NamedTuple):
    """Alternating text and markup tokens; the element starting at ``idx`` ends at ``ends[idx]``."""

    url: str
    pieces: list[str]
    tags: list[Tag | None]
    ends: list[int]

    def exists(self, idx: int, _) -> bool:
        return True

    def attribute(self, idx: int, name: str) -> str | None:
        return self.tags[idx].attributes.get(name)

    def link(self, idx: int, name: str) -> str:
        target_url = (self.attribute(idx, name) or "").strip()
        return target_url and resolve_url(self.url, target_url)

    def inner_html(self, idx: int, _) -> str:
        return "".join(self.pieces[idx + 1 : self.ends[idx]])

    def leading_text(self, idx: int, _) -> str | None:
        return (
            (decode(self.pieces[idx + 1]) or None) if self.ends[idx] > idx + 1 else None
        )

    def text(self, idx: int, _) -> str:
        _, pieces, tags, ends = self
        if ends[idx] == idx + 2 and not tags[idx].hidden:
            return _collapse_spaces(decode(pieces[idx + 1]))
        lines, line_breaks, end = [""], set(), ends[idx]
        while idx < end:
            tag = tags[idx]
            if tag and tag.opens in LINE_BREAK_TAGS and not tag.hidden:
                line_breaks.update((idx, ends[idx]))
            if idx in line_breaks and lines[-1]:
                lines.append("")
            if not tag and pieces[idx]:
                lines[-1] += decode(pieces[idx])
            idx = ends[idx] if tag and tag.hidden else idx + 1
        return "\n".join(filter(None, map(_collapse_spaces, lines)))


def _collapse_spaces(line: str) -> str:
    line = WHITESPACE_PATTERN.sub(" ", line)
    return " ".join(filter(None, line.split(" "))) if "  " in line else line.strip(" ")


def decode(text: str, in_attribute: bool = False) -> str:
    """Decode HTML entities. In attributes, query parameters such as ``&copy=1`` are preserved."""
    if "&" not in text:
        return text

    def decode_entity(entity: re.Match) -> str:
        if entity[1]:
            return unescape(f"&#{entity[1][:8]};")
        return html5.get(entity[2]) or (
            entity[0] if in_attribute and entity[2] else unescape(entity[0])
        )

    return ENTITY_PATTERN.sub(decode_entity, text)


def resolve_url(base_url: str, target_url: str) -> str:
    """Resolve a URL per RFC 3986. ``urljoin`` drops empty components and raises on odd hosts."""
    scheme, host, path, query, fragment = URL_PARTS_PATTERN.match(target_url).groups()
    base_scheme, base_host, base_path, base_query, _ = URL_PARTS_PATTERN.match(
        base_url
    ).groups()
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or host[:1]) + path
    first, *rest = re.sub(r"\A(?:\.\.?(?:/|\Z))+", "", path).split("/")
    resolved_segments = [first]
    for segment in rest:
        if segment == "..":
            resolved_segments = resolved_segments[:-1] or [""]
        elif segment != ".":
            resolved_segments.append(segment)
    if rest and rest[-1] in (".", ".."):
        resolved_segments.append("")
    return (
        (scheme or base_scheme) + host + "/".join(resolved_segments) + query + fragment
    )
