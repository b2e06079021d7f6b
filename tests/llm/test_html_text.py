"""Tests for HTML text extraction. All pages are synthetic, including the malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionflow.llm import queries
from regionflow.llm.html_text import extract_text, visible_text
from tests.llm.support import LONG_TEXT, table
from tests.support import records, rows

PAGES = {
    "blocks": ("<h1>A</h1> b \n c<div>d</div><div><p>e</div>", "A\n\nb c\nd\n\ne"),
    "inline": ("<b>un</b>broken <i> and </i> spaced", "unbroken and spaced"),
    "line_breaks": ("<br>a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied_paragraph_ends": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "head": ("<!DOCTYPE html><head><title>t</title><style>p{}</style><meta a=b>x", "x"),
    "script": ('a<script>s = "</p><p>x";</SCRIPT >b<!-- <p>c -->d<!-->e', "abde"),
    "hidden": (
        '<p hidden>a<p>b<i style="color:red; DISPLAY : none">c<b>d</b></i>e',
        "be",
    ),
    "not_hidden": ('<p class="hidden" title="a > b" style="x-display:none">a', "a"),
    "visible_again": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "details": (
        "<details><summary>a</summary>x<p>y</details><details open>b</details>",
        "a\nb",
    ),
    "template": ("<template><table><td>a</template>b<dialog>c</dialog>", "b"),
    "entities": (
        "&lt;a&gt; &amp;amp; &#233;&#x1F600; 1 < 2",
        "<a> &amp; é\U0001f600 1 < 2",
    ),
    "huge_entity": ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    "preformatted": ("a<pre>\n x  y\n\n  z\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "bullets": (
        "<ul><li>a<li>b<br>c<ul><li>d</ul><li>e</ul>",
        "- a\n- b\n  c\n  - d\n- e",
    ),
    "numbers": (
        "<ol start=9><li>a<li hidden>x<li>b<li value=2>c</ol>",
        "9. a\n10. b\n2. c",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "roman": (
        "<ol type=I start=1994><li>x<li value=4000>y</ol>",
        "MCMXCIV. x\n4000. y",
    ),
    "countdown": ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
    "late_style": ("<p class=ad>a<p>b<style>.ad{display:none}</style>", "b"),
    "print_style": ("<style media=print>p{display:none}</style><p>a", "a"),
    "template_style": ("<template><style>p{display:none}</style></template><p>a", "a"),
    "inline_over_sheet": (
        "<style>p{display:none}</style><p style=display:block>a<p>b",
        "a",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>Pay<tr><th>Job<th>Rate<tr><td>Carpenter<td>7</table>",
        "Pay\nJob        Rate\nCarpenter  7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>wide cell<td>f",
        "a  b       c\n   dd      e\nwide cell  f",
    ),
    "nested_table": (
        "<table><td>a<br>b<td><table><td>1<td>2<tr><td>33<td>4</table><td>c</table>",
        "a  1   2  c\nb  33  4",
    ),
    "wrapped_cells": ("<table><form><tr><td>a<td>b</form></table>", "a  b"),
    "drawing": ("<svg><title/><path/><desc>x</desc><text>a</text></svg>b", "ab"),
    "cut_off": ('a<b class="never closed>b', "a"),
}

# Whether each stylesheet hides <div id=top class="ad wide">.
STYLESHEETS = {
    ".ad{display:none}": True,
    "@import 'a;b{'; /* } */ h1, DIV.wide.ad { color: red; DISPLAY : none": True,
    "#top{display:none} div.ad.wide{display:block}": True,
    ".ad{display:none} div, main *{display:block}": True,
    ".ad{display:none!important;display:block} #top{display:block}": True,
    ".wide{display:flex} .ad{display:none}": True,
    ".ad{display:none} .wide{display:flex}": False,
    ".AD, .ad.narrow, p.ad, #to{display:none}": False,
    "nav .ad, .ad:hover, .ad::after, .ad[x], :not(p, .ad, b){display:none}": False,
    "@media print{.ad{display:none}}": False,
    "main > .ad:not(.shut){display:block} .ad{display:none}": False,
    ".ad{display:none} @media (min-width: 9em){.ad{display:block}}": False,
    ".ad{content:';display:none'} /* .ad{display:none} */": False,
}

TAGS = "p div ul ol li table tr td tbody caption b a pre h1 h2 dd blockquote br select".split()


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    html, expected = PAGES[name]
    assert visible_text(html) == expected


@pytest.mark.parametrize("css", STYLESHEETS)
def test_stylesheet_excludes_only_unconditionally_hidden_elements(css):
    html = (
        f'<style>{css}</style><main><div id=top class="ad wide"><b>a</b></div>b</main>'
    )
    assert visible_text(html) == ("b" if STYLESHEETS[css] else "a\nb")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"{}();,:.#[]*>'\\ ", "/*", "ad", "display:none", "display:x"])
    )
)
def test_malformed_stylesheet_does_not_hide_unmatched_elements(css_tokens):
    assert visible_text(f"<style>{''.join(css_tokens)}</style><p>a") == "a"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=30)
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    visible_words = [
        word for word in visible_text(html).split() if word.startswith("w")
    ]
    assert sorted(visible_words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert visible_text(f"{opening}x " * 3000).count("x") == 3000


def test_extracts_text_for_every_page(spark):
    pages = [
        *[(1, "u", "<p>a")] * 2,
        (2, None, None),
        (None, "v", ""),
        (3, "w", LONG_TEXT),
    ]
    schema = "page_id long, url string, html string, text string"
    assert rows(extract_text(table(spark, schema, pages))) == [
        (None, "v", ""),
        (2, None, ""),
        (1, "u", "a"),
        (1, "u", "a"),
        (3, "w", LONG_TEXT),
    ]
    assert rows(extract_text(table(spark, schema, []))) == []


def test_sample_page_text_includes_footers_and_excludes_scripts(spark, sample):
    texts = [
        row["text"] for row in records(queries.html_extraction(spark, sample.path))
    ]
    assert len(texts) == len(sample.records("pages"))
    assert all("©" in text and "track(" not in text for text in texts)
