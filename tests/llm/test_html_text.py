"""Layout and visibility of extracted page text."""

import re
import time

import pytest

from devpulse.llm.html_text import extract_text, page_text

CASES = [
    (None, None),
    ("", ""),
    ("<p>One<p>Two", "One\n\nTwo"),
    ("a <b>bold</b>,\n  text<br>next", "a bold, text\nnext"),
    ("<ul><li>x<li>y<ol start=3><li>z</ol></ul>", "- x\n- y\n  3. z"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name      | N\nlong name | 1"),
    ("<table><tr><th colspan=2>Name<th>N<tr><td>a<td>b<td>1</table>", "Name  | N\na | b | 1"),
    ("<table><tr><td rowspan='2'>x<td>1<td rowspan=3>z<tr><td data-colspan=3>2<tr><td>y<td>3</table>", "x | 1 | z\n  | 2\ny | 3"),
    ("<table><thead><tr><th rowspan=0>h<th>k<tbody><tr><td>a<td colspan=0>b</table>", "h | k\na | b"),
    ("if a<b then c<d else <i title='a > b'>e</i> <!doctype", "if a<b then c<d else e"),
    ("<head><title>t</title></head><body>seen<script>if (a<b) x('</p>')</script><style>p{}</style>", "seen"),
    ("<head><title>T</title><h1>Hello</h1><p>Text", "Hello\n\nText"),
    ("<html><head>\n<meta charset=utf-8><style>p{}</style>\nText <b>on", "Text on"),
    ("<head><noscript><link rel=x></noscript><title>T</title>", ""),
    ("<div hidden>no</div><div style='color:red; display: none'>no</div><i title='is hidden'>yes</i>", "yes"),
    ('<b title="Show hidden files" style="color:red">Text</b>', "Text"),
    ("<b title='display:none' style='backface-visibility: hidden'>Text</b><b class=x HIDDEN=''>no</b><b style=display:none>no</b>", "Text"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("&lt;tag&gt; &amp; &eacute;", "<tag> & é"),
    ("1 < 2 </nothing> <!-- x -->3", "1 < 2 3"),
    ("<div>a<div>b</div>c</div>", "a\nb\nc"),
]


@pytest.mark.parametrize("page,text", CASES)
def test_layout(page, text):
    assert page_text(page) == text


def test_deep_nesting_and_long_pages_keep_all_text():
    assert re.findall(r"\d+", page_text("".join(f"<div><ul><li>{k}" for k in range(3000)))) == [str(k) for k in range(3000)]
    assert len(page_text("<td>" + "word " * 200000).split()) == 200000


@pytest.mark.parametrize("part", ["if a<b ", "<! ", "<b it's ", '<i x="', "<script></script", "</p "])
def test_time_follows_the_size_of_pages_with_unclosed_tags(part):
    began = time.perf_counter()
    page_text(part * 150_000)
    assert time.perf_counter() - began < 20


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "a"), (1, "a"), (None, None)]
    assert extract_text(pages.limit(0)).collect() == []
