"""Test HTML-to-text rendering against hand-written expected output on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fitloom.llm import queries
from fitloom.llm.html_text import render_page, with_page_text
from tests.llm.made_up_texts import assert_extra_columns_preserved, documents
from tests.support import assert_rows_equal, get_sample_dir, read_table_rows

CASES = {
    "inline spacing": ("a <b> b</b><i>c</i>\n\t d &amp; e&nbsp; f", "a bc d & e  f"),
    "block spacing": (
        "<h1>T</h1><p>a<br>b</p><div>c</div><div>d</div>",
        "T\n\na\nb\n\nc\nd",
    ),
    "breaks": ("a<br><br>b<br><p>c", "a\n\nb\n\nc"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div></p>d", "b\n\nc\n\nd"),
    "head without tags": ("<title>t</title><meta charset=x>a</html> b", "a b"),
    "raw text": ('<script>x="</p><p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->', "a"),
    "quoted brackets": ("<a title='x > y'>a</a> < b <3", "a < b <3"),
    "cut off": ("a<!-- b", "a"),
    "cut-off tag": ('a<p class="b>c', "a"),
    "hidden": (
        '<i hidden>a</i><i style="Display: none">b</i><template><p>c</template>d',
        "d",
    ),
    "visibility": (
        '<i style="visibility:hidden">a<b style="visibility:visible">b</b></i>',
        "b",
    ),
    "style sheet": (
        "<style>.x,#y{display:none}@media print{i{display:none}}</style>"
        "<b class='w x'>a</b><b id=y>b</b><i>c</i>",
        "c",
    ),
    "empty selector": ("<style>.x,{display:none}#{display:none}</style><p>a", "a"),
    "ancestors": (
        "<style>body .menu  ul{display:none}</style>"
        "<div class=menu>a<div><ul><li>b</ul></div></div><ul><li>c</ul>",
        "a\n\n- c",
    ),
    "specificity and order": (
        "<style>#k{display:inline}.y{display:inline}.x{display:none}b{display:inline}</style>"
        "<b class='x y'>a</b><b class=x id=k>b</b><b class=x style='display:inline'>c</b>",
        "bc",
    ),
    "important": (
        "<style>.x{display:none !important}</style><b class=x style='display:block'>a</b>b",
        "b",
    ),
    "closed parts": ("<details><summary>a</summary>b</details><dialog>c</dialog>", "a"),
    "preformatted": ("a<pre>\n  b  c\n\n   d</pre>e", "a\n\n  b  c\n\n   d\n\ne"),
    "misnested": ("<b><p>a</b> b</p>c", "a b\n\nc"),
    "nested lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li hidden>x<li>e</ol>",
        "9. a\n   - b\n   - c\n     d\n10. e",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "item values": ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
    "lettered list": (
        "<ol type=A start=26><li>a<li>b<li value=0>c</ol>",
        "Z. a\nAA. b\n0. c",
    ),
    "foot before body": (
        "<table><tfoot><td>c<tbody><td>b<thead><td>a</table>",
        "a\nb\nc",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>T</caption><th>name<th>n<tr><td>a<td>100<tr hidden><td>x</table>b",
        "T\nname  n\na     100\n\nb",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>b<tr><td>c<td>d<td>e</table>",
        "a  wide one  b\n   c  d      e",
    ),
    "tall and wide cells": (
        "<table><tr><td>中文<td>a<br>b<tr><td><td>c</table>",
        "中文  a\n      b\n      c",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_text(case):
    page, expected = CASES[case]
    assert render_page(page) == expected


TAGS = (
    "p div b a li ul ol dd table tr td tbody caption pre h1 h2 br option select".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")])
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_page(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<blockquote>",
        "<a b='",
        "<",
        "&#" + "9" * 5000,
    ],
)
def test_output_size_is_bounded_for_pathological_html(unit):
    page = "start" + unit * (100_000 // len(unit)) + "end"
    text = render_page(page)
    assert text.startswith("start") and len(text) <= len(page)


def test_handles_many_descendant_selectors():
    class_names = [f"c{i}" for i in range(5000)]
    stylesheet = "".join(f".{name} b{{display:none}}" for name in class_names)
    page = f"<style>{stylesheet}</style>" + f"<div class='{' '.join(class_names)}'>" * 2
    assert render_page(page + "<i>x</i>" * 5000 + "<b>y</b>") == "x" * 5000


def test_oversized_cell_does_not_widen_other_rows():
    text = render_page(f"<table><td>{'x' * 100_000}<td>a" + "<tr><td>b<td>c" * 1000)
    assert text.count("x") == 100_000 and len(text) < 200_000


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>word" * 50_000)]
    pages_df = documents(spark, rows).withColumn("html", col("text"))
    actual = with_page_text(pages_df).collect()
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n\n".join(["word"] * 50_000)),
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in actual], expected)
    assert_extra_columns_preserved(actual)
    assert_rows_equal(with_page_text(pages_df.limit(0)), [])


def test_query_preserves_all_visible_text_in_order(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in read_table_rows(data_dir, "pages"):
        visible = html.unescape(
            re.sub("<[^>]*>", "", page["html"].partition("<body>")[2])
        )
        assert re.sub(r"[\s-]", "", texts[page["page_id"]]) == re.sub(
            r"[\s-]", "", visible
        )
