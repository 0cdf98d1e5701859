"""Which text lies inside which element, on made-up markup with known HTML5 trees."""

from __future__ import annotations

import pytest

from scorebook.sources.html import extract_elements, find_elements

CASES = {
    "formatting closed inside a block": ('<b class="ad">a<p>b</b>c</p>d', ["a", "b"]),
    "two formats crossing": ("<i class=ad>1<b>2</i>3</b>4", ["12"]),
    "format around blocks": ("<i class=ad>1<div>2<b>3</i>4</div>5", ["1", "23"]),
    "body": ('<body class="ad">hi <p>x</p></body>', ["hi x"]),
    "late body tag": ('<title>t</title><p>one<body class="ad"> two', ["one two"]),
    "whole document": ('<html class="ad"><head><title>T</title></head> <body>z', ["T z"]),
    "head": ("<head class=ad> <title>T</title></head><p>x", [" T"]),
    "end of a table inside a cell": (
        '<div class="ad"><table><tr><td>a</table>b</div>c', ["ab"]),
    "text between table rows": ('<table><tr class="ad">stray<td>x</td></tr></table>', ["x"]),
    "implied ends": ('<p class="ad">a<p class="ad">b<ul><li class=ad>c<li class=ad>d</ul>',
                     ["a", "b", "c", "d"]),
    "nested links": ("<a class=ad>1<a class=ad>2", ["1", "2"]),
    "any heading ends a heading": ("<h1 class=ad>a</h2>b", ["a"]),
    "script text": ('<div class=ad><script>"<i class=ad>x</i>"</script></div>',
                    ['"<i class=ad>x</i>"']),
    "entities": ('<p class="ad">&quot;a&middot;&copy;&amp;', ['"a·©&']),
    "nested matches": ("<div class=ad>a<div class=ad>b</div>c</div>", ["abc", "b"]),
    "no match": ('<p class="ad x">a', []),
    "null": (None, []),
}


@pytest.mark.parametrize("name", CASES)
def test_text_of_elements(name):
    html, texts = CASES[name]
    assert [text for _, _, text in find_elements(html, "class", "ad")] == texts


def test_pages_without_matches_give_no_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x"), (4, "<p class='other'>y")],
                                  "page_id long, html string")
    assert extract_elements(pages, "class", "ad", keep=["page_id"]).collect() == []
