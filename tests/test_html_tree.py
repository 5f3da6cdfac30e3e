"""The element finder reads malformed HTML the way HTML5 parsing does."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.functions import page_facts
from marketmill.functions.html_tree import parse


def texts(html, tag, sep=""):
    _, elements = parse(html)
    return [n.text(sep) for n in elements if n.tag == tag]


def test_unclosed_paragraph_ends_at_next_paragraph():
    assert texts("<div><p>one<p>two</div><p>three", "p") == ["one", "two", "three"]


def test_block_element_closes_paragraph_and_parent_close_ends_it():
    assert texts("<p>a<div>b</div>c", "p") == ["a"]
    assert texts("<section><p>inner</section>after", "p") == ["inner"]


def test_script_style_and_comments_hold_no_text():
    html = '<p>x<script>var s = "</p>";</script>y<!-- <p>hidden</p> --><style>p{}</style>z</p>'
    assert texts(html, "p") == ["xyz"]


def test_pieces_are_stripped_and_joined():
    assert texts("<p>  a <b> b </b>\n c </p>", "p") == ["abc"]
    assert texts("<table><tr><td> a <i>b</i> </td></table>", "td", " ") == ["a b"]


def test_entities_are_decoded_in_text_and_attributes():
    _, elements = parse('<a href="/x?a=1&amp;b=2">&laquo;Q&raquo; &copy;</a>')
    assert elements[0].attrs["href"] == "/x?a=1&b=2"
    assert elements[0].text("") == "«Q» ©"


def test_table_cells_and_rows_close_implicitly():
    rows = page_facts.board('<div class="main__table"><table><tr><td class="a">1<td class="b">2<tr><td>3</table></div>')
    assert [[c["text"] for c in r["cells"]] for r in rows] == [["1", "2"], ["3"]]


def test_links_keep_empty_href_and_skip_missing():
    found = page_facts.links('<a href="">e</a><a>none</a><a href>bare</a><a href="/x"><span> t </span></a>')
    assert [(r["pos"], r["href"], r["anchor"]) for r in found] == [(0, "", "e"), (1, "", "bare"), (2, "/x", "t")]


def test_nested_anchor_closes_the_open_one():
    found = page_facts.links('<a href="/1">one<a href="/2">two</a>')
    assert [r["anchor"] for r in found] == ["one", "two"]


def test_title_holds_plain_text_with_entities():
    assert texts("<title>A <b>bold</b> &amp; more</title><p>x</p>", "title") == ["A <b>bold</b> & more"]
    assert texts("<title>A <b>bold</b></title><p>x</p>", "p") == ["x"]


def test_rows_directly_in_a_table_get_an_implied_body():
    table = (
        "<table id='table-dividend'><thead><tr><th>h</th></tr></thead>"
        + "<tr>" + "<td>a</td>" * 11 + "</tr><tr>" + "<td>b</td>" * 11 + "</tr></table>"
    )
    rows = page_facts.dividend_table(table)
    assert [r["cells"][0]["text"] for r in rows] == ["a", "b"]
    bare = "<table id='table-dividend'><tr><th>h</th></tr><tr>" + "<td>a</td>" * 11 + "</tr></table>"
    assert [r["has_th"] for r in page_facts.dividend_table(bare)] == [True, False]


def outline(html):
    """The tree as tags and texts, with every end tag written out."""
    def write(node):
        return "".join(c if isinstance(c, str) else f"<{c.tag}>{write(c)}</{c.tag}>" for c in node.children)

    return write(parse(html)[0])


@pytest.mark.parametrize("html,tree", [
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<a>1<div>2<div>3</a>4</div>5</div>", "<a>1</a><div><a>2</a><div><a>3</a>4</div>5</div>"),
    ("<p><a>1<p>2</a>3", "<p><a>1</a></p><p><a>2</a>3</p>"),
    ("<b><b><b><b><p>x</b>y", "<b><b><b><b></b><p><b>x</b>y</p></b></b></b>"),
    ("<table><b><tr><td>1</td></tr>2</table>3", "<b></b><b>2</b><table><tbody><tr><td>1</td></tr></tbody></table><b>3</b>"),
    ("<table><a>1<p>2</a>3</p>", "<a>1</a><p><a>2</a>3</p><table></table>"),
    ("<table><tr><td>1</div>2</p>3<td>4</table>5", "<table><tbody><tr><td>12<p></p>3</td><td>4</td></tr></tbody></table>5"),
    ("<table><tr>x<td>1</td></tr></table>", "x<table><tbody><tr><td>1</td></tr></tbody></table>"),
    ("<div><span>1</div>2</span>3", "<div><span>1</span></div>23"),
    ("<ul><li>1<div><li>2</div></ul>", "<ul><li>1<div></div></li><li>2</li></ul>"),
    ("</td><tr>1</table>", "1"),
    ("<table><td>1<table><td>2</table>3</table>", "<table><tbody><tr><td>1<table><tbody><tr><td>2</td></tr></tbody></table>3</td></tr></tbody></table>"),
])
def test_malformed_pages_give_the_tree_of_html5(html, tree):
    assert outline(html) == tree


def test_stray_end_tags_lose_no_board_row():
    rows = "".join(f"<tr><td class='t'>{k}</div></span></p></li></td><td>x</a></b></td></tr>" for k in range(6))
    found = page_facts.board(f'<div class="main__table"><table>{rows}</table></div>')
    assert [r["cells"][0]["text"] for r in found] == [str(k) for k in range(6)]


TAGS = ["a", "b", "i", "p", "div", "table", "tr", "td", "tbody", "caption", "li", "ul", "h1", "form", "button", "object", "span", "nobr", "select", "option"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(TAGS), st.sampled_from(["<{}>", "</{}>", "x"])), max_size=40))
def test_any_order_of_tags_gives_a_tree_with_all_text(parts):
    html = "".join(form.format(tag) for tag, form in parts)
    root, elements = parse(html)
    assert outline(html).count("x") - sum(n.tag in ("x",) for n in elements) == html.count("x")
    assert all(any(child is n for child in n.parent.children) for n in elements)


def _elements(html):
    return [(node.tag, node.attrs, node.text("|")) for node in parse(html)[1]]


def test_plain_tags_are_read_by_one_pattern_as_by_the_general_rules(monkeypatch):
    """Made-up page, once with plain tags and once with a blank in every tag, which the general rules read."""
    plain = (
        '<div class="main__table"><table id="t" class="a b"><tr><td class="">1 &lt; 2</td><td><a href="/x/" href="/z/">A</a></td></tr></table>'
        '<p data-x="é">one<p>two</div><ul><li>x<li><b>y</ul>z</b>'
    )
    general = _elements(re.sub(r'(?<=[\w"])>', " >", plain))

    def fail(*_):
        raise AssertionError("a plain tag was read by the general rules")

    monkeypatch.setattr(HTMLParser, "check_for_whole_start_tag", fail)
    assert _elements(plain) == general
    assert ("a", {"href": "/x/"}, "A") in general
