"""Main texts of web pages on small invented ones."""

from __future__ import annotations

import pytest

from barsmith.llm.html_tree import parse
from barsmith.llm.page_text import align, content, extract_text, main_texts


def texts(html):
    return [text for _, text in content(parse(html))]


@pytest.mark.parametrize("html,expected", [
    ("", []),
    ("plain &amp; simple", ["plain & simple"]),
    ("<p>one<p>two</p>three", ["one", "two", "three"]),
    ("<article><p><b>bold\n  text<br>next<p>more</b></article>", ["bold text next", "more"]),
    ("<article>a &lt;b&gt; 1 < 2 &eacute;&#33;</article>", ["a <b> 1 < 2 é!"]),
    ("<!-- <p>no</p> --><script>var t = '<p>no</p>'</script><style>p{}</style><p>yes</p>", ["yes"]),
    ("<body><nav><ul><li>menu</li></ul></nav><header><h1>Site</h1></header><main><h1>Title</h1><p>text</p></main><footer>end</footer>", ["Title", "text"]),
    ("<article><header><h1>Title</h1><p>by someone</p></header><p>text</p><aside>more</aside><form>send</form></article>", ["Title", "text"]),
    ("<article><p>text</p></article><section class='comments'><article class='comment'>me too</article></section>", ["text"]),
    ("<article><p>text</p><div id='comments'><p>me too</p></div><div class='cookie-notice'>eat</div></article>", ["text"]),
    ("<div class='has-sidebar'><div class=sidebar>aside</div><p>text</p><ul><li><a href=/>home</a></li></ul></div>", ["text"]),
    ("<article><a href='/x'>linked</a> words<ul><li>one<li>two</ul></article>", ["linked words", "one", "two"]),
    ("<article><a title='a > b' href=\"x\">all</a><p hidden>no</p></article>", ["all"]),
    ("<article><table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ("<p>open <!-- never closed <p>lost", ["open"]),
])
def test_texts_of_elements(html, expected):
    assert texts(html) == expected


def test_deeply_nested_elements_keep_their_text():
    assert texts("<article>" + "<div>x" * 5000) == ["x"] * 5000


def test_matching_finds_most_nodes_in_order():
    layout, wrapper = "0 html\n1 nav\n1 div\n2 p\n1 footer", "0 html\n1 div\n2 h1\n2 p\n1 aside\n1 footer"
    assert align(layout, wrapper) == {0: 0, 2: 1, 3: 3, 4: 5}
    assert align("0 html\n1 p", "0 body\n1 p") == {}


SCHEMA = "page_id long, url string, html string, text string, host string"


def test_constant_texts_of_a_host_are_its_template(spark):
    def page(i, more=""):
        return f"<div><p>Welcome to our site</p></div><div><p>story {i} begins</p><p>The end.</p>{more}</div><div><span>All rights kept</span></div>"

    rows = [(i, "https://a.example/%d" % i, page(i), "x", "y") for i in range(8)]
    rows += [(10 + i, "https://b.example/", page(0), "x", "y") for i in range(30)]  # copies are one page
    rows += [(50, "https://A.example:80/q", page("x", "<h2>Extra</h2>"), None, None), (51, None, page(51), None, None), (52, "https://a.example/", None, None, None), (53, "not a url", "", None, None)]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "story 3 begins" and found[3].n_chars == 14
    assert found[50].text == "story x begins\n\nExtra"
    assert found[51].text.startswith("Welcome") and found[12].text == extract_text(page(0)) == "Welcome to our site\n\nstory 0 begins\n\nThe end.\n\nAll rights kept"
    assert (found[52].text, found[52].n_chars, found[53].text) == ("", 0, "")


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
