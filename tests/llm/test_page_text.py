"""Rendering of made-up pages."""

from __future__ import annotations

from poststream.llm.page_text import PageText, page_texts


def render(html: str) -> str:
    page = PageText()
    page.feed(html)
    return page.text()


def test_layout():
    assert render("<head><title>t</title><style>p{}</style></head><body><h1>A &amp; B</h1>"
                  "<p>one\n  <b>two</b>three<p>four<br>five<script>var t='</p>'</script>"
                  "<div hidden>x<p>y</div><i style='display: none'>z</i>") == \
        "A & B\n\none twothree\n\nfour\nfive"
    assert render("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end") == \
        "- a\n- b\n  1. c\n  2. d\n\nend"
    assert render("<table><tr><th>k<th>value<tr><td>long key<td>v</table>") == \
        "k        | value\nlong key | v"
    assert render("<table><tr><td><table><tr><td>in</table>a<td>b</table>") == "in | b\n   |\na  |"
    assert render("<pre>a\n  b</pre>c") == "a\n  b\n\nc"
    assert render("</p></div>x</td>") == "x"
    assert render("<b>" * 20_000 + "deep") == "deep"


def test_head_left_open():
    assert render("<html><head><title>t</title><p>text") == "text"
    assert render("<head><meta charset=utf-8><style>p{}</style>\n bare <b>text</b>") == "bare text"
    assert render("<title>t</title><p>text") == "text"
    assert render("<head><noscript><img alt=x></noscript><title>t</title><img alt=seen>") == "seen"


def test_drawings_and_formulas():
    assert render("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>") \
        == "so x=2"
    assert render("<svg><title>t</title><defs/><path d='M0'/><text>north</text><text>south</text>"
                  "</svg><p>end") == "north south\n\nend"


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "u"), (1, "", "u"), (None, "<p>a", "u")],
                               "page_id long, html string, text string")
    assert [tuple(r) for r in page_texts(df.coalesce(1)).collect()] == [(1, ""), (1, ""), (None, "a")]
    assert page_texts(df.limit(0)).count() == 0
