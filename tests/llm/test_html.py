"""Tests for visible text extraction, using synthetic well-formed and malformed HTML."""

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries
from cabrank.llm.html import visible_text, with_visible_text
from tests.llm.support import corpus, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

TAGS = "p b li ol td tr table tbody caption pre h1 br a dd".split()
REPEATED_FRAGMENTS = [
    "<div>",
    "<b>",
    "<ul><li>",
    "<blockquote>",
    "<table><td>",
    "</p>",
    "&#" + "9" * 200,
]

LAYOUT_CASES = {
    "inline": ("a  <b> b </b>\n<i>c</i>d &amp;&nbsp;&#233; 1 < 2", "a b cd & é 1 < 2"),
    "blocks": (
        "<h1>T</h1><p>a<p>b<div>c</div><div>d<br>e<br><br>f</div>",
        "T\n\na\n\nb\n\nc\nd\ne\n\nf",
    ),
    "unclosed_inline": ("<p><b>a<br><p>b</p></i>c</p>d", "a\n\nb\n\nc\n\nd"),
    "misnested": ("<b><p>a</b>b</p><a hidden><div>x</a></div>c", "ab\n\nc"),
    "preformatted": ("x<pre>\n a\n\n\tb</pre>", "x\n\n a\n\n\tb"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><p>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n\n- e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>b<li value=7><ul><li>c</ul></ol>",
        "3. a\n7. - c",
    ),
    "quotes": (
        "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
        "> a\n> b\n\nc\n  d\ne",
    ),
    "table": (
        "<table><th>Name<th>N<tr><td>Al<td>100<tr><td><td>2</table>",
        "Name | N\nAl   | 100\n     | 2",
    ),
    "spans": (
        "<table><tr><td colspan=2>wide<td>c<tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e</table>",
        "wide   | c\na | bb | c\n  | d  | e",
    ),
    "sections": (
        "<table>stray<tfoot><td>f<tbody><td>b<thead><td>h</thead><caption>c</table>",
        "stray\n\nc\nh\nb\nf",
    ),
    "tall_cells": (
        "<table><td>日本<br>b<td><table><td>x<td>y</table><tr><td>c<td>d",
        "日本 | x | y\nb\nc    | d",
    ),
    "never_shown": (
        '<!DOCTYPE x><title>t</title><style>p{}</style><script>"</p>"</script>a<!-- <p>c --><template><p>t</template>b',
        "ab",
    ),
    "attributes": (
        "<a title='>' href=a/b>a</a><p hidden>x<p style='DISPLAY : none'>y</p><img alt=z>b<i ",
        "ab",
    ),
    "visibility": (
        "a<span style=visibility:hidden>x<b style=visibility:visible>b</b></span>",
        "a b",
    ),
    "style_sheets": (
        "<style>.ad, #x {display:none} i.ad {display:block} @media print {b {display:none}} u {display:none!important}"
        "</style><b class='big ad'>x</b><b id=x>y</b><b>a</b><i class=ad>b</i><u style=display:inline>z</u>",
        "a\nb",
    ),
    "overridden": (
        "<style>.tab{display:none} .tab.on, .tabs>.open{display:block}</style><i class='tab on'>a</i><i class=tab>x</i>"
        "<div class=tabs><i class='tab open'>b</i><b><i class='tab open'>y",
        "a\nb",
    ),
    "ancestors": (
        "<html class=js><style>.js body#home nav b, tr.ad td {display:none}</style><body id=home hidden>"
        "<nav><i><b>x</b>a</i></nav><b>b</b><table><tr class=ad><td>y</table>",
        "a\nb",
    ),
    "attribute_selectors": (
        "<style>[data-state='a,b'], a[href^=ad], [v-cloak], .md\\:off {display:none}</style>"
        "<i data-state=a,b>x</i><a href=ads>y</a><a href=bad>a</a><i v-cloak>z</i><i class=md:off>w</i>",
        "a",
    ),
    "screen_width": (
        "<style>i, b {display:none} @media screen and (min-width: 48em) {i {display:inline} u {display:none}}"
        "@media (max-width:600px) {b {display:inline}}</style><style media=print>s {display:none}</style>"
        "<i>a</i><b>x</b><u>y</u><s>b</s>",
        "ab",
    ),
    "uncertain_rules": (
        "<style>i, s {display:none} i:first-child, s:hover {display:inline} b:not(.a, b), i + u {display:none}"
        "@supports (gap:0) {u {display:none}} b::after, b > {display:none}</style><i>a</i><b>b</b><u>c</u><s>x</s>",
        "abc",
    ),
    "resets": (
        "<style>:where(img, svg), :root {display:block}</style>a<p hidden>x",
        "a",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "drawings": (
        "<svg><title>x</title><style/><text>a</text></svg><dialog>y</dialog>",
        "a",
    ),
}


class ReferenceTextParser(HTMLParser):
    """Extract text outside script, style and title elements with the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.parts, self.is_hidden = [], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.is_hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_hidden = False

    def handle_data(self, data):
        self.parts += [] if self.is_hidden else data.split()


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_renders_expected_layout(case):
    html, expected = LAYOUT_CASES[case]
    assert visible_text(html) == expected


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(TAGS))))
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_words(tags):
    html = "".join(
        f"<{'/' * is_closing}{tag}>w{i}w" for i, (is_closing, tag) in enumerate(tags)
    )
    text = visible_text(html)
    assert all(text.count(f"w{i}w") == 1 for i in range(len(tags)))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &;#!-{}a",
                "<style>",
                "<td ",
                "<table>",
                "<template>",
                "<svg",
                "colspan=",
            ]
        )
    )
)
def test_renders_arbitrary_markup_without_error(fragments):
    assert isinstance(visible_text("".join(fragments)), str)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"{}[]():.#>+~*,=\\ a'", "@media ", "(min-width:1px)", "{display:block}"]
        )
    )
)
def test_css_without_hiding_rules_keeps_text_visible(fragments):
    assert (
        visible_text(f"<style>{''.join(fragments)}</style><a class=a id=a a>text</a>")
        == "text"
    )


def test_descendant_selectors_match_deeply_nested_elements():
    assert (
        visible_text(
            "<style>nav div b {display:none}</style><nav>"
            + "<div><b>x</b>" * 20_000
            + "end"
        )
        == "end"
    )


@pytest.mark.parametrize(
    "opening", REPEATED_FRAGMENTS, ids=lambda opening: opening[:12]
)
def test_deeply_nested_and_repetitive_pages_are_not_truncated(opening):
    text = visible_text(opening * 20_000 + " end")
    assert text.endswith("end") and len(text) < 30_000


def test_large_colspan_and_rowspan_produce_bounded_output():
    text = visible_text(
        "<table>" + "<td colspan=100 rowspan=999>x" * 100 + "<tr><td>y" * 100
    )
    assert text.count("y") == 100 and len(text) < 50_000


def test_query_preserves_text_extracted_by_reference_parser(spark, data_dir):
    texts = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page_id, html in table(data_dir, "pages")[["page_id", "html"]].values:
        expected = "".join(
            ReferenceTextParser(
                html if html.endswith(">") else html.rpartition("<")[0]
            ).parts
        )
        assert (
            "".join(texts[page_id].split())
            .replace("-", "")
            .startswith(expected.replace("-", ""))
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp;\nB</title>x"),
        *[(3, "<p>a" * 100_000)] * 2,
    ]
    pages_df = with_conflicting_columns(
        corpus(spark, rows, "page_id bigint, html string")
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A & B", "x"),
        *[(3, None, "\n\n".join("a" * 100_000))] * 2,
    ]
    assert_same_rows(
        with_visible_text(pages_df).select("page_id", "title", "text"), expected
    )
    assert with_visible_text(pages_df.limit(0)).isEmpty()
