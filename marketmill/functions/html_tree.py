"""A small HTML element tree built with the standard library's ``html.parser``.

It runs inside Python tasks and only *finds* elements; every rule about what to keep is
applied afterwards as Spark Column expressions. ``html.parser`` cuts a page into tags and
text; the tree is then built as HTML5 does, so that malformed pages give the elements that a
browser sees:

* an end tag closes an element only within its scope, so a stray ``</div>`` in a table cell
  does not end the table;
* ``p``, ``li``, ``td``, ``tr`` and their like end where the next one begins;
* links and text styles that are closed out of order, or not at all, are opened again where
  the text goes on (the "adoption agency" and the list of active formatting elements);
* content that may not stand between the cells of a table moves in front of it.

Text inside comments, ``script`` and ``style`` is no text at all. Entities are decoded.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements without content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen basefont bgsound frame".split()
)
# Start tags that close an open p element.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre listing
    form li dd dt plaintext hr xmp""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Links and text styles, which are opened again after a misplaced end tag.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements around which formatting starts afresh.
ISOLATED = frozenset("applet marquee object template td th caption".split())
# End tags that close the nearest element of their name in scope.
SCOPED_ENDS = frozenset(
    """address article aside blockquote button center details dialog dir div dl fieldset figcaption
    figure footer header hgroup listing main menu nav ol pre search section summary ul dd dt
    applet marquee object""".split()
)
# Elements that an unrelated end tag does not reach past.
SPECIAL = CLOSES_P | SCOPED_ENDS | VOID | frozenset(
    """body caption colgroup frameset head html iframe noembed noframes noscript script select style
    table tbody td template textarea tfoot th thead title tr""".split()
)
SCOPE_LIMITS = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE_LIMITS = SCOPE_LIMITS | {"button"}
LIST_SCOPE_LIMITS = SCOPE_LIMITS | {"ol", "ul"}
TABLE_SCOPE_LIMITS = frozenset({"html", "table", "template"})
SECTIONS = frozenset({"tbody", "thead", "tfoot"})
# Parts of a table that hold no text of their own.
TABLE_FRAME = SECTIONS | {"table", "tr"}
CELLS = frozenset({"td", "th", "caption"})
TABLE_PARTS = SECTIONS | CELLS | {"tr", "col", "colgroup"}
NO_TEXT = frozenset({"script", "style", "template"})
PLAIN_HEAD = frozenset("base basefont bgsound link meta title script style template noframes".split())
# Elements whose content is plain text with entities decoded (no tags inside).
RCDATA = frozenset({"title", "textarea"})
MOST_ADOPTIONS = 8
TABLE = frozenset({"table"})
TABLE_PART_LIMITS = frozenset({"html", "template"})
# Tags as most pages write them: lower case, attributes in double quotes, no entities.
PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&]*")*)>')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose start tag changes how the text after it is read.
OWN_CONTENT = NO_TEXT | RCDATA | frozenset("iframe noembed noframes noscript plaintext xmp".split())


class Node:
    """An element: tag, attributes, parent and children (elements or text strings)."""

    __slots__ = ("tag", "attrs", "parent", "children", "open")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None" = None):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self.open = False

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent

    def nearest(self, tags) -> "Node | None":
        for node in self.ancestors():
            if node.tag in tags:
                return node
        return None

    def is_inside(self, other: "Node") -> bool:
        return any(node is other for node in self.ancestors())

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                yield item
                stack.extend(reversed(item.children))

    def find_all(self, tags) -> list["Node"]:
        return [node for node in self.descendants() if node.tag in tags]

    def find(self, tags) -> "Node | None":
        for node in self.descendants():
            if node.tag in tags:
                return node
        return None

    def text_pieces(self) -> list[str]:
        """Descendant text pieces, each stripped of white space, empty ones dropped."""
        pieces: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                piece = item.strip()
                if piece:
                    pieces.append(piece)
            elif item.tag not in NO_TEXT:
                stack.extend(reversed(item.children))
        return pieces

    def text(self, separator: str = "") -> str:
        return separator.join(self.text_pieces())


def _last_place(items: list, wanted) -> int:
    """Position of an object in a list, looked for from the end; -1 if it is not there."""
    for i in range(len(items) - 1, -1, -1):
        if items[i] is wanted:
            return i
    return -1


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]
        #: Open or reopenable formatting elements; None marks where an isolated element begins.
        self.formatting: list[Node | None] = []
        self.seen: set[str] = set()
        self.form: Node | None = None
        self.quirks = True
        self.after_comment = False
        self.fostering = False

    # -- cutting the page into tags ----------------------------------------------
    def parse_starttag(self, i):
        """A plain start tag is read by one pattern, any other by the general rules."""
        plain = PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in OWN_CONTENT:
            return super().parse_starttag(i)
        self.lasttag = plain[1]
        self.handle_starttag(plain[1], PLAIN_ATTRIBUTE.findall(plain[2]) if plain[2] else ())
        return plain.end()

    def parse_endtag(self, i):
        """The same for end tags."""
        plain = PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i, j):
        """Line numbers are not counted; nothing asks for them."""
        return j

    # -- the stack of open elements ----------------------------------------------
    def _in_scope(self, tags, limits=SCOPE_LIMITS) -> int:
        """Position of the innermost open element of ``tags`` that no limit hides, else 0."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in limits:
                return 0
        return 0

    def _close_from(self, i: int) -> None:
        """Close the open elements from position ``i`` on (0 closes none)."""
        if not i:
            return
        for node in self.stack[i:]:
            node.open = False
            if node.tag in ISOLATED:
                while self.formatting and self.formatting.pop() is not None:
                    pass
        del self.stack[i:]

    def _back_to(self, tags) -> None:
        while len(self.stack) > 1 and self.stack[-1].tag not in tags:
            self._close_from(len(self.stack) - 1)

    def _between_cells(self) -> bool:
        """Whether the innermost part of a table around this place is not a cell."""
        for node in reversed(self.stack):
            if node.tag in TABLE_FRAME or node.tag == "colgroup":
                return True
            if node.tag in CELLS or node.tag == "template":
                return False
        return False

    # -- inserting ---------------------------------------------------------------
    def _place(self, target: Node) -> tuple[Node, int]:
        """Where content for ``target`` goes: in it, or before the table whose frame it is."""
        if self.fostering and target.tag in TABLE_FRAME:
            table = next((node for node in reversed(self.stack) if node.tag == "table"), None)
            if table is not None and table.parent is not None:
                return table.parent, _last_place(table.parent.children, table)
        return target, len(target.children)

    def _move(self, node: Node, target: Node) -> None:
        if node.parent is not None:
            del node.parent.children[_last_place(node.parent.children, node)]
        parent, at = self._place(target)
        parent.children.insert(at, node)
        node.parent = parent

    def _insert(self, tag: str, attrs: dict) -> Node:
        node = Node(tag, attrs)
        self._move(node, self.stack[-1])
        if tag not in VOID:
            node.open = True
            self.stack.append(node)
            if tag in ISOLATED:
                self.formatting.append(None)
            if tag in RCDATA:
                self.set_cdata_mode(tag)
        return node

    def _since_marker(self):
        """Active formatting elements since the last marker, the newest first."""
        for node in reversed(self.formatting):
            if node is None:
                return
            yield node

    def _insert_formatting(self, tag: str, attrs: dict) -> None:
        node = self._insert(tag, attrs)
        alike = [n for n in self._since_marker() if n.tag == tag and n.attrs == attrs]
        if len(alike) >= 3:
            del self.formatting[_last_place(self.formatting, alike[-1])]
        self.formatting.append(node)

    def _reopen_formatting(self) -> None:
        """Open the formatting elements again that were closed while still active."""
        closed = 0
        for node in self._since_marker():
            if node.open:
                break
            closed += 1
        for i in range(len(self.formatting) - closed, len(self.formatting)):
            self.formatting[i] = self._insert(self.formatting[i].tag, self.formatting[i].attrs)

    def _close_formatting(self, tag: str) -> None:
        """End the innermost formatting element ``tag``, also if blocks inside it are still open.

        Each such block takes a copy of the formatting inside it, so its text stays formatted.
        """
        if self.stack[-1].tag == tag and _last_place(self.formatting, self.stack[-1]) < 0:
            self._close_from(len(self.stack) - 1)
            return
        for _ in range(MOST_ADOPTIONS):
            old = next((n for n in self._since_marker() if n.tag == tag), None)
            if old is None:
                self._close_any(tag)
                return
            if not old.open:
                self.formatting.remove(old)
                return
            at = _last_place(self.stack, old)
            if any(node.tag in SCOPE_LIMITS for node in self.stack[at + 1 :]):
                return
            block_at = next((i for i in range(at + 1, len(self.stack)) if self.stack[i].tag in SPECIAL), 0)
            if not block_at:
                self._close_from(at)
                self.formatting.remove(old)
                return
            self._adopt(old, at, block_at)

    def _adopt(self, old: Node, at: int, block_at: int) -> None:
        """Move the block at ``block_at`` out of ``old`` and give its content a copy of ``old``."""
        block, around = self.stack[block_at], self.stack[at - 1]
        inner, follows = block, old
        for steps, node in enumerate(reversed(self.stack[at + 1 : block_at]), 1):
            active = _last_place(self.formatting, node)
            if active >= 0 and steps > 3:
                del self.formatting[active]
                active = -1
            if active < 0:
                node.open = False
                del self.stack[_last_place(self.stack, node)]
                continue
            copy = Node(node.tag, node.attrs)
            copy.open, node.open = True, False
            self.formatting[active] = self.stack[_last_place(self.stack, node)] = copy
            if inner is block:
                follows = copy
            self._move(inner, copy)
            inner = copy
        self._move(inner, around)
        copy = Node(old.tag, old.attrs, block)
        copy.children, block.children = block.children, [copy]
        for child in copy.children:
            if isinstance(child, Node):
                child.parent = copy
        if follows is old:
            self.formatting[_last_place(self.formatting, old)] = copy
        else:
            del self.formatting[_last_place(self.formatting, old)]
            self.formatting.insert(_last_place(self.formatting, follows) + 1, copy)
        old.open, copy.open = False, True
        del self.stack[_last_place(self.stack, old)]
        self.stack.insert(_last_place(self.stack, block) + 1, copy)

    # -- start tags --------------------------------------------------------------
    def handle_decl(self, decl):
        if decl.lower().startswith("doctype html"):
            self.quirks = False

    def handle_starttag(self, tag, attrs):
        attributes: dict = {}
        for name, value in attrs:
            attributes.setdefault(name, "" if value is None else value)
        if tag in TABLE_PARTS:
            self._start_table_part(tag, attributes)
        elif self._between_cells():
            self._start_between_cells(tag, attributes)
        else:
            self._start_in_body(tag, attributes)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _start_table_part(self, tag: str, attrs: dict) -> None:
        """A row, cell or section: ends the open ones it cannot stand in, and opens missing ones."""
        if not self._in_scope(TABLE, TABLE_PART_LIMITS):
            return
        self._close_from(self._in_scope(CELLS, TABLE_SCOPE_LIMITS))
        if tag in ("td", "th"):
            self._back_to(TABLE_FRAME)
            if self.stack[-1].tag == "table":
                self._insert("tbody", {})
            if self.stack[-1].tag in SECTIONS:
                self._insert("tr", {})
        elif tag == "tr":
            self._back_to(SECTIONS | {"table"})
            if self.stack[-1].tag == "table":
                self._insert("tbody", {})
        elif tag == "col":
            self._back_to({"colgroup", "table"})
        else:
            self._back_to({"table"})
        self._insert(tag, attrs)

    def _start_between_cells(self, tag: str, attrs: dict) -> None:
        if tag == "table":
            self._close_from(self._in_scope(TABLE, TABLE_PART_LIMITS))
            self.handle_starttag(tag, list(attrs.items()))
        elif tag in NO_TEXT or (tag == "input" and attrs.get("type", "").lower() == "hidden"):
            self._insert(tag, attrs)
        elif tag == "form":
            if self.form is None:
                self.form = self._insert(tag, attrs)
                self._close_from(len(self.stack) - 1)
        else:
            self.fostering = True
            self._start_in_body(tag, attrs)
            self.fostering = False

    def _start_in_body(self, tag: str, attrs: dict) -> None:
        if tag in ("html", "head", "body"):
            if tag not in self.seen:
                self._close_from(self._in_scope({"head"}))
                self._insert(tag, attrs)
            self.seen.add(tag)
            return
        if tag in PLAIN_HEAD:
            self._insert(tag, attrs)
            return
        if tag == "form" and self.form is not None:
            return
        if tag in ("li", "dd", "dt"):
            self._end_item(("li",) if tag == "li" else ("dd", "dt"))
        if tag in CLOSES_P or (tag == "table" and not self.quirks):
            self._close_from(self._in_scope({"p"}, BUTTON_SCOPE_LIMITS))
            if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
                self._close_from(len(self.stack) - 1)
            node = self._insert(tag, attrs)
            if tag == "form":
                self.form = node
            return
        if tag == "button":
            self._close_from(self._in_scope({"button"}))
        elif tag in ("option", "optgroup") and self.stack[-1].tag == "option":
            self._close_from(len(self.stack) - 1)
        elif tag == "a" and (old := next((n for n in self._since_marker() if n.tag == "a"), None)) is not None:
            self._close_formatting("a")
            if (at := _last_place(self.formatting, old)) >= 0:
                del self.formatting[at]
            if (at := _last_place(self.stack, old)) > 0:
                old.open = False
                del self.stack[at]
        elif tag == "nobr":
            self._reopen_formatting()
            if self._in_scope({"nobr"}):
                self._close_formatting("nobr")
        if tag not in ("table", "textarea", "param", "source", "track"):
            self._reopen_formatting()
        if tag in FORMATTING:
            self._insert_formatting(tag, attrs)
        else:
            self._insert(tag, attrs)

    def _end_item(self, tags) -> None:
        """Close the list item around this place, unless another block lies between."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._close_from(i)
                return
            if tag in SPECIAL and tag not in ("address", "div", "p"):
                return

    # -- end tags ----------------------------------------------------------------
    def handle_endtag(self, tag):
        if tag in TABLE_FRAME:
            self._close_from(self._in_scope({tag}, TABLE_SCOPE_LIMITS))
        elif tag in CELLS:
            self._close_from(self._in_scope({tag}, TABLE_SCOPE_LIMITS))
        elif tag in ("html", "body"):
            return
        else:
            self.fostering = self._between_cells()
            self._end_in_body(tag)
            self.fostering = False

    def _end_in_body(self, tag: str) -> None:
        if tag == "br":
            self._start_in_body(tag, {})
        elif tag == "p":
            if not self._in_scope({"p"}, BUTTON_SCOPE_LIMITS):
                self._insert("p", {})
            self._close_from(self._in_scope({"p"}, BUTTON_SCOPE_LIMITS))
        elif tag == "li":
            self._close_from(self._in_scope({"li"}, LIST_SCOPE_LIMITS))
        elif tag in HEADINGS:
            self._close_from(self._in_scope(HEADINGS))
        elif tag == "form":
            form, self.form = self.form, None
            at = _last_place(self.stack, form) if form is not None else -1
            if at > 0 and not any(n.tag in SCOPE_LIMITS for n in self.stack[at + 1 :]):
                form.open = False
                del self.stack[at]
        elif tag in SCOPED_ENDS:
            self._close_from(self._in_scope({tag}))
        elif tag in FORMATTING:
            self._close_formatting(tag)
        else:
            self._close_any(tag)

    def _close_any(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_from(i)
                return
            if self.stack[i].tag in SPECIAL:
                return

    # -- text --------------------------------------------------------------------
    def handle_data(self, data):
        tag = self.stack[-1].tag
        if tag in RCDATA:
            data = unescape(data)
        elif tag not in NO_TEXT:
            self.fostering = bool(data.strip()) and self._between_cells()
            if self.fostering or tag not in TABLE_FRAME:
                self._reopen_formatting()
        parent, at = self._place(self.stack[-1])
        self.fostering = False
        children = parent.children
        if at and isinstance(children[at - 1], str) and not self.after_comment:
            children[at - 1] += data
        else:
            children.insert(at, data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True


def document(html: str) -> Node:
    """Parse a page into its document root."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse(html: str) -> tuple[Node, list[Node]]:
    """Parse a page into (document root, all elements in document order)."""
    root = document(html)
    return root, list(root.descendants())
