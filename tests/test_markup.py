"""Tests for the HTML matcher. All markup is synthetic, and much is deliberately malformed."""

import time
import timeit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.functions.markup import (
    RuleMatcher,
    ExtractionRule,
    SelectorStep,
    decode,
    resolve_url,
)
from shelfline.site import SHOP, rules_from_data
from tests.support.dom import parse

BOX = SelectorStep(classes="box")


def find(html, *steps, take="text", attribute=None):
    return RuleMatcher([ExtractionRule(steps, take, attribute, every=True)]).values(
        html, "https://a.example/b/c"
    )[0]


@pytest.mark.parametrize(
    "inner, text",
    [
        (" one\n  two&nbsp;\t", "one two"),
        ("a<br>b<br><br>c", "a\nb\nc"),
        ("a<br>b<i>c</i>", "a\nbc"),
        ("a<p>b<p>c</p>d", "a\nb\nc\nd"),
        ("<span><p>a</span>b", "ab"),
        ("a</br>b</p>c", "a\nb\nc"),
        ("<table><tr><td>a</div>b<td>c</table>d", "abc\nd"),
        ("<table><tr><td><div><b>a</td><td>b</table>", "a\nb"),
        ("a<template></div><p class=box>x</template>b", "ab"),
        ("a<p hidden>x</p>b", "ab"),
        ("a<br hidden>b", "ab"),
        ("a<i style='color:red; Display : NONE !important'>x<b>y</b></i>b", "ab"),
        ("a<script>if (1<2) '</div>'</script><style>p{}</style><!-- </div> -->b", "ab"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "ab\nc"),
        ("1 < 2 &lt;b&gt; &#x20AC; &#8364;", "1 < 2 <b> € €"),
        (
            "a\N{NARROW NO-BREAK SPACE}\N{EM SPACE}b",
            "a\N{NARROW NO-BREAK SPACE}\N{EM SPACE}b",
        ),
        ("<textarea><b>a</b></textarea>", "<b>a</b>"),
    ],
)
def test_extracts_visible_text_and_inner_html(inner, text):
    html = f"<div class=box>{inner}</div>after"
    assert find(html, BOX) == [text]
    assert find(html, BOX, take="inner_html") == [inner]


@pytest.mark.parametrize("inline", ["b", "span"])
def test_inline_end_tag_does_not_close_block_element(inline):
    assert find(f"<{inline}><div class=box>a</{inline}>b</div>c", BOX) == ["ab"]


def test_template_content_is_not_matched():
    assert find("<template><p><b class=box>x</template><b class=box>a</b>", BOX) == [
        "a"
    ]


def test_runtime_is_linear_in_nesting_depth():
    def measure_seconds(depth: int) -> float:
        html = "<b><p><button>" + "<div></b></i>" * depth
        return min(
            timeit.repeat(lambda: find(html, BOX), timer=time.thread_time, number=1)
        )

    assert measure_seconds(16_000) < 24 * measure_seconds(2_000)


def test_visibility_depends_only_on_matched_subtree():
    assert find("<p hidden><b class=box>a</b></p><b class=box hidden>b</b>", BOX) == [
        "a",
        "",
    ]


def test_names_are_case_insensitive_and_values_are_case_sensitive():
    html = "<DIV CLASS='x box'>a</DIV><div class=Box>b</div><div class='boxes'>c</div>"
    assert find(html, SelectorStep("div", "box")) == ["a"]


def test_duplicate_attribute_uses_first_value():
    html = """<a title="x > y" href='1' href=2><a href=/3/><a href><a>"""
    assert find(html, SelectorStep("a"), take="attribute", attribute="href") == [
        "1",
        "/3/",
        "",
        None,
    ]


def test_unclosed_list_item_ends_at_next_sibling():
    html = "<ul class=box><li>a<ul><li>b<li>c</ul>d<li>e</ul>"
    assert find(html, BOX, SelectorStep("li", child=True)) == ["a\nb\nc\nd", "e"]
    assert find(html, SelectorStep("li", position=2)) == ["c", "e"]


def test_selector_step_can_match_any_ancestor():
    html = "<div class=box><p><i class=box><u><b>deep</b></u></i><b>near</b></p></div>"
    assert find(html, BOX, SelectorStep("p", child=True), SelectorStep("b")) == [
        "deep",
        "near",
    ]
    assert find(html, BOX, SelectorStep("b", child=True)) == []


def test_finds_first_match_per_rule_regardless_of_distance():
    rules = [
        ExtractionRule([SelectorStep("a")], "attribute", "href"),
        ExtractionRule([BOX], "exists"),
        ExtractionRule([SelectorStep("i")], "exists"),
    ]
    html = "<a href=1></a><a href=2></a>" + "<br>" * 1000 + "<p class=box>"
    assert RuleMatcher(rules).values(html, "") == ["1", True, None]
    assert RuleMatcher(rules[:2]).values(html, "") == ["1", True]


def test_leading_text_stops_at_child_or_comment():
    html = "<a> 1 <b>2</b></a><a><!-- x -->3</a><a></a>"
    assert find(html, SelectorStep("a"), take="leading_text") == [" 1 ", None, None]


@pytest.mark.parametrize(
    "tail", ["<b cla", '<b class="box>x', "<!-- <b class=box>", "<script><b class=box>"]
)
def test_truncated_document_returns_partial_content(tail):
    assert find(f"<div class=box>a{tail}", BOX) == ["a"]
    assert find(f"<div class=box>a{tail}", BOX, take="inner_html") == [f"a{tail}"]


def test_query_parameters_are_not_decoded_as_entities():
    assert (
        decode("?a=1&copy=2&region=3&amp;b&copy", in_attribute=True)
        == "?a=1&copy=2&region=3&b©"
    )
    assert decode("&copy=2 &#" + "9" * 5000 + ";") == "©=2 \N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize(
    "target, resolved",
    # The first cases are examples from RFC 3986, section 5.4.
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        (".", "http://a/b/c/"),
        ("..", "http://a/b/"),
        ("../../", "http://a/"),
        ("../../../../g", "http://a/g"),
        ("/../g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("http:g", "http:g"),
        ("g//h?", "http://a/b/c/g//h?"),
        ("//[odd/x/../я 1.jpg", "http://[odd/я 1.jpg"),
    ],
)
def test_url_resolution_follows_rfc_3986(target, resolved):
    assert resolve_url("http://a/b/c/d;p?q", target) == resolved


def test_rules_load_from_plain_data():
    rules = rules_from_data(
        {"price": {"steps": [{"classes": "PriceArea"}, {"classes": "Price"}]}}
    )
    assert rules == SHOP.pick("price")


HTML_FRAGMENTS = [
    *(
        "<div class=box>",
        "<div>",
        "</div>",
        "<p>",
        "</p>",
        "<ul>",
        "</ul>",
        "<li>",
        "</li>",
        "<br>",
        "</br>",
    ),
    *(
        "<b class='a box'>",
        "</b>",
        "<span hidden>",
        "</span>",
        "<!-- <p> -->",
        "x",
        " y\n",
        "&amp;",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_matches_reference_dom_on_malformed_html(html):
    for selector, steps in {
        ".box": [BOX],
        ".box li > b": [BOX, SelectorStep("li"), SelectorStep("b", child=True)],
        "div p:nth-child(2)": [SelectorStep("div"), SelectorStep("p", position=2)],
    }.items():
        elements = parse(html).select(selector)
        assert find(html, *steps) == [element.visible_text() for element in elements]
        assert find(html, *steps, take="inner_html") == [
            html[e.start : e.end] for e in elements
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("<>/!-=\"' &#;aplix0\n"))
def test_matcher_does_not_raise_on_arbitrary_input(text):
    RuleMatcher(list(SHOP.rules.values())).values(
        f"<p class=description itemprop=description>{text}", text
    )
