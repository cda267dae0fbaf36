"""Visible text of hand-written pages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from closebook.llm.html_text import page_text, visible_text


def test_blocks_inline_elements_and_hidden_parts():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
    <script>var x = "<p>no</p>";</script><h1>Head &amp; <i>tail</i></h1><p>one <b>two</b>three<p>four<br>five
    <div hidden>no</div><div style="display: none">no</div><div>six</div><div>seven</div><template>no</template>"""
    assert visible_text(page) == "Head & tail\n\none twothree\n\nfour\nfive\n\nsix\nseven"


def test_lists_with_implied_ends():
    page = "<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>after"
    assert visible_text(page) == "- a\n- b\n\n  1. c\n  2. d\n- e\n\nafter"


def test_table_cells_stand_in_columns():
    page = ("<table><caption>Costs</caption><thead><tr><th>item<th>price<tbody><tr><td>paper<td>4<tr><td>a lamp<td>12"
            "<tr><td colspan=2>all<tr><td rowspan=2>x<td>1<tr><td>2</table>")
    assert visible_text(page) == ("Costs\nitem    price\npaper   4\na lamp  12\nall\nx       1\n        2")


def test_preformatted_text_keeps_its_spaces():
    assert visible_text("<p>x</p><pre>a  b\n  c</pre>") == "x\n\na  b\n  c"


def test_head_ends_without_its_end_tag():
    assert visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<html><head><meta charset=x><script>no()</script>\n Hello <b>you</b>") == "Hello you"
    assert visible_text("<head><noscript><img src=x>no</noscript><link rel=x><style>no</style></head>Hello") == "Hello"


def test_hidden_parts_stay_hidden_at_any_depth():
    hidden = "<script>no()</script><style>no</style><div hidden>no<div>no</div></div>"
    for depth in (149, 150, 5000):
        page = "<p>a</p><div>" + "<div>" * depth + hidden + "b" + "</div>" * depth + "c</div>d"
        assert visible_text(page) == "a\n\nb\nc\nd"


def test_deep_lists_quotations_and_tables_keep_their_text():
    for start in ("<ul><li>", "<blockquote>", "<table><tr><td>", "<b>", "<pre>"):
        text = visible_text("".join(f"{start}w{i} " for i in range(3000)) + "<i hidden>no</i>")
        assert text.replace("-", " ").split() == [f"w{i}" for i in range(3000)]


def test_broken_and_odd_pages(spark):
    deep = "<div>" * 5000 + "core" + "</div>" * 4000
    pages = [None, "", "plain", "</p></div>x", "<p>a</b></i>b", deep, "<td>cell</td>", "a < b & c", "<p " + "x" * 50, "w " * 200_000]
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    found = {r["page_id"]: r["t"] for r in frame.select("page_id", page_text(F.col("html")).alias("t")).collect()}
    assert [found[i] for i in range(8)] == ["", "", "plain", "x", "ab", "core", "cell", "a < b & c"]
    assert len(found[9]) == 399_999


def test_unknown_declarations_are_comments():
    assert visible_text("a <![ x ]> b") == "a b"
    assert visible_text("a <![if !IE]>b<![endif]> c <![CDATA[d]]>") == "a b c"
    assert visible_text("a<![ never closed") == "a"


def test_drawings_may_close_themselves():
    assert visible_text("<svg/><p>after</p>") == "after"
    assert visible_text("<p>a<svg><path/><g><rect/></g></svg>b</p>") == "ab"


def test_nothing_leaves_a_template():
    for tag in ("template", "noscript", "object"):
        assert visible_text(f"<p>a<{tag}><p>secret</{tag}>b") == "ab"
        assert visible_text(f"<ul><li>a<{tag}><li>secret</li></ul></{tag}>b</ul>") == "- ab"
        assert visible_text(f"<table><tr><td>a<{tag}><td>secret<tr><td>secret</{tag}>b</table>") == "ab"


def test_columns_keep_their_place_beside_long_cells():
    rows = [("x" * 60, "1"), ("y", "2"), ("z " * 200, "3")]
    lines = visible_text("<table>" + "".join(f"<tr><td>{a}<td>{b}" for a, b in rows) + "</table>").split("\n")
    assert {line.index(n) for n in "123" for line in lines if n in line} == {202}
    wide = "<table><tr><td colspan=999999999>all of it<tr><td rowspan=150>x<td>0" + "".join(f"<tr><td>{i}" for i in range(1, 151)) + "</table>"
    lines = visible_text(wide).split("\n")
    assert lines[0] == "all of it" and lines[1] == "x    0" and lines[150] == "     149" and lines[151] == "150"


def test_random_markup_never_fails():
    rng = random.Random(8)
    tags = "p div ul li ol table tr td th svg math template noscript object head body title script pre br blockquote select option".split()
    odd = ["<![", "<!", "<?", "]]>", "<!--", "-->", "&#x;", "&", "<", ">", "</", "<a b='", " colspan=9x", "<td rowspan=99999999 colspan=1000>", "\0"]
    for _ in range(5000):
        parts = [rng.choice([f"<{t}>", f"</{t}>", f"<{t}/>", "w ", rng.choice(odd)]) for t in rng.choices(tags, k=rng.randrange(40))]
        assert isinstance(visible_text("".join(parts)), str)
