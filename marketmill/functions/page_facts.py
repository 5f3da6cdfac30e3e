"""Finders that turn one parsed page into the plain facts the extraction jobs need.

They return lists and dicts shaped like the Spark schemas of ``operators.extract``; they
choose no text by length, word or pattern (that is done by Column expressions).
"""

from __future__ import annotations

from marketmill.functions.html_tree import Node, document, parse


def links(html: str) -> list[dict]:
    """Every ``a`` element with an ``href`` attribute, in document order, with its text."""
    _, elements = parse(html)
    rows = []
    for node in elements:
        if node.tag == "a" and "href" in node.attrs:
            rows.append({"pos": len(rows), "href": node.attrs["href"], "anchor": node.text("")})
    return rows


def article(html: str) -> dict:
    """Headline candidates and paragraphs with the containers they sit in."""
    _, elements = parse(html)
    headings = [
        {"tag": n.tag, "classes": n.classes, "text": n.text("")} for n in elements if n.tag in ("h1", "h2")
    ]
    og_title = None
    for n in elements:
        if n.tag == "meta" and n.attrs.get("property") == "og:title":
            og_title = n.attrs.get("content", "")
            break
    title = next((n.text("") for n in elements if n.tag == "title"), None)
    first_article = next((n for n in elements if n.tag == "article"), None)
    box_index: dict[int, int] = {}
    boxes = []
    for n in elements:
        if n.tag in ("div", "section") and "class" in n.attrs:
            box_index[id(n)] = len(boxes)
            boxes.append({"idx": len(boxes), "classes": n.classes})
    paragraphs = []
    for n in elements:
        if n.tag != "p":
            continue
        inside = [box_index[id(a)] for a in n.ancestors() if id(a) in box_index]
        paragraphs.append({
            "text": n.text(""),
            "in_article": first_article is not None and n.is_inside(first_article),
            "boxes": sorted(inside),
        })
    return {"headings": headings, "og_title": og_title, "title": title, "paragraphs": paragraphs, "boxes": boxes}


def _rows_of(table: Node, within: Node | None = None) -> list[Node]:
    scope = within or table
    return [tr for tr in scope.find_all(("tr",)) if tr.nearest(("table",)) is table]


def _cells_of(tr: Node, tags=("td",)) -> list[Node]:
    return [c for c in tr.find_all(tags) if c.nearest(("tr",)) is tr]


def board(html: str, container_class: str = "main__table") -> list[dict]:
    """Rows of the first table in the first container of the given class, header included."""
    divs = (n for n in document(html).descendants() if n.tag == "div")
    container = next((n for n in divs if container_class in n.classes), None)
    table = container.find(("table",)) if container is not None else None
    if table is None:
        return []
    rows = []
    for tr in _rows_of(table):
        cells = []
        for td in _cells_of(tr):
            link = td.find(("a",))
            cells.append({
                "classes": td.classes,
                "text": td.text(""),
                "link_text": link.text("") if link is not None else None,
            })
        rows.append({"cells": cells})
    return rows


def dividend_table(html: str, table_id: str = "table-dividend", header_word: str = "ticker") -> list[dict]:
    """Rows of the table with ``table_id``, else of the first table with a header cell naming
    ``header_word``; rows of its first ``tbody`` if it has one."""
    _, elements = parse(html)
    tables = [n for n in elements if n.tag == "table"]
    table = next((t for t in tables if t.attrs.get("id") == table_id), None)
    if table is None:
        table = next(
            (t for t in tables if any(header_word in th.text("").lower() for th in t.find_all(("th",)))),
            None,
        )
    if table is None:
        return []
    body = next((b for b in table.find_all(("tbody",)) if b.nearest(("table",)) is table), None)
    rows = []
    for tr in _rows_of(table, body):
        cells = []
        for td in _cells_of(tr):
            link = next((a for a in td.find_all(("a",)) if "href" in a.attrs), None)
            cells.append({"text": td.text(" "), "href": link.attrs["href"] if link is not None else None})
        rows.append({"classes": tr.classes, "has_th": bool(_cells_of(tr, ("th",))), "cells": cells})
    return rows
