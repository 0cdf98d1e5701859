"""A tolerant HTML tree builder on the standard library's tokenizer.

It follows the HTML5 rules that decide which text lies inside which element: void
elements, implied end tags (an open ``p`` closed by a block, an ``li`` closed by the
next ``li``, table cells and rows), end tags that match no open element, formatting
elements closed out of order (``<b>a<p>b</b>c</p>`` gives two ``b`` elements), stray
content of a table placed before it, the implied ``html``, ``head`` and ``body``, and
raw text inside scripts and styles.
"""

from __future__ import annotations

import sys
from html import unescape
from html.parser import HTMLParser

from pyspark import cloudpickle

# The parser runs in Python workers; its code travels with the task, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = " \t\n\f\r"
# Elements that never have content.
VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr "
                 "basefont bgsound frame".split())
# Start tags that close an open p element.
CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl "
                     "fieldset figcaption figure footer header hgroup main menu nav ol p search "
                     "section summary ul h1 h2 h3 h4 h5 h6 pre listing form table hr xmp "
                     "plaintext li dd dt".split())
# The HTML5 "special" category: an end tag never closes across these.
SPECIAL = frozenset("address applet area article aside base basefont bgsound blockquote body br "
                    "button caption center col colgroup dd details dir div dl dt embed fieldset "
                    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
                    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
                    "nav noembed noframes noscript object ol p param plaintext pre script search "
                    "section select source style summary table tbody td template textarea tfoot th "
                    "thead title tr track ul wbr xmp".split())
# Elements that are opened again if they were closed out of order.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements inside which outer formatting isn't opened again.
SEALED = frozenset("applet caption marquee object td template th".split())
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes script style template "
                         "title".split())
RAW_TEXT = frozenset("script style iframe noembed noframes xmp textarea title".split())
# Boundaries of the default element scope.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
TABLE_SCOPE = frozenset("html table template".split())
TABLE_BODIES = frozenset("tbody tfoot thead".split())
TABLE_PARTS = TABLE_BODIES | frozenset("caption col colgroup td th tr".split())
# With one of these open, content that isn't a part of the table goes before it.
TABLE_LEVELS = TABLE_BODIES | frozenset("table tr".split())
CELLS = frozenset("td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A newline right after these start tags is not content.
LEADING_NEWLINE = frozenset("pre listing textarea".split())


class Element:
    """``children`` holds elements and texts in order; ``open`` is true until the end."""

    __slots__ = ("tag", "attrs", "parent", "children", "open")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.parent: Element | None = None
        self.children: list[Element | str] = []
        self.open = False


class TreeBuilder(HTMLParser):
    """Builds the tree under ``root`` (the ``html`` element) from the text fed to it."""

    CDATA_CONTENT_ELEMENTS = tuple(sorted(RAW_TEXT))

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.head: Element | None = None
        self.body: Element | None = None
        self.form: Element | None = None
        self.stack = [self.root]
        # Formatting elements that hold for coming text; None begins a sealed element.
        self.formatting: list[Element | None] = []
        self.has_doctype = False
        self.skip_newline = False

    # -- the tree --------------------------------------------------------
    def _attach(self, node: Element | str, parent: Element, before: Element | None = None) -> None:
        if isinstance(node, Element):
            if node.parent is not None:
                node.parent.children.remove(node)
            node.parent = parent
        at = len(parent.children) if before is None else parent.children.index(before)
        parent.children.insert(at, node)

    def _insert(self, node: Element | str, parent: Element | None = None,
                stray: bool = True) -> None:
        """Puts a node under ``parent`` (the open element by default), or before the
        table if it can't stand between the table's parts."""
        parent = parent or self.stack[-1]
        if stray and parent.tag in TABLE_LEVELS:
            table = next((e for e in reversed(self.stack) if e.tag == "table"), None)
            if table is not None and table.parent is not None:
                self._attach(node, table.parent, before=table)
                return
        self._attach(node, parent)

    def _push(self, node: Element) -> None:
        node.open = True
        self.stack.append(node)
        if node.tag in SEALED:
            self.formatting.append(None)

    def _pop(self) -> Element:
        node = self.stack.pop()
        node.open = False
        if node.tag in SEALED:
            while self.formatting and self.formatting.pop() is not None:
                pass
        return node

    def _pop_through(self, *tags: str) -> None:
        while len(self.stack) > 2 and self._pop().tag not in tags:
            pass

    def _pop_to(self, tags: frozenset) -> None:
        while len(self.stack) > 2 and self.stack[-1].tag not in tags:
            self._pop()

    def _in_scope(self, tags, boundaries: frozenset = SCOPE) -> bool:
        for node in reversed(self.stack):
            if node.tag in tags:
                return True
            if node.tag in boundaries:
                return False
        return False

    # -- formatting closed out of order ----------------------------------
    def _reopen_formatting(self) -> None:
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and not self.formatting[at - 1].open:
            at -= 1
        for i in range(at, len(self.formatting)):
            copy = Element(self.formatting[i].tag, self.formatting[i].attrs)
            self._insert(copy)
            self._push(copy)
            self.formatting[i] = copy

    def _note_formatting(self, node: Element) -> None:
        """Of equal elements in a row of open ones, only the last three are kept."""
        equal = []
        for other in reversed(self.formatting):
            if other is None:
                break
            if other.tag == node.tag and other.attrs == node.attrs:
                equal.append(other)
        if len(equal) == 3:
            self.formatting.remove(equal[-1])
        self.formatting.append(node)

    def _held(self, tag: str) -> Element | None:
        for node in reversed(self.formatting):
            if node is None or node.tag == tag:
                return node
        return None

    def _close_formatting(self, tag: str) -> None:
        """HTML5's "adoption agency": blocks opened inside a formatting element outlive
        it, and what they hold so far keeps the format."""
        if self.stack[-1].tag == tag and self.stack[-1] not in self.formatting:
            self._pop()
            return
        for _ in range(8):
            ending = self._held(tag)
            if ending is None:
                self._close_other(tag)
                return
            if not ending.open:
                self.formatting.remove(ending)
                return
            if not self._in_scope((tag,)):
                return
            at = self.stack.index(ending)
            block = next((e for e in self.stack[at + 1:] if e.tag in SPECIAL), None)
            if block is None:
                while self._pop() is not ending:
                    pass
                self.formatting.remove(ending)
                return
            outer = self.stack[at - 1]
            place = self.formatting.index(ending)
            last, i, steps = block, self.stack.index(block), 0
            while True:
                i, steps = i - 1, steps + 1
                node = self.stack[i]
                if node is ending:
                    break
                if node in self.formatting and steps > 3:
                    place -= self.formatting.index(node) < place
                    self.formatting.remove(node)
                if node not in self.formatting:
                    node.open = False
                    del self.stack[i]
                    continue
                copy = Element(node.tag, node.attrs)
                copy.open, node.open = True, False
                self.formatting[self.formatting.index(node)] = self.stack[i] = copy
                if last is block:
                    place = self.formatting.index(copy) + 1
                self._attach(last, copy)
                last = copy
            self._insert(last, outer)
            copy = Element(tag, ending.attrs)
            for child in block.children:
                copy.children.append(child)
                if isinstance(child, Element):
                    child.parent = copy
            block.children = []
            self._attach(copy, block)
            place -= self.formatting.index(ending) < place
            self.formatting.remove(ending)
            self.formatting.insert(place, copy)
            self.stack.remove(ending)
            copy.open, ending.open = True, False
            self.stack.insert(self.stack.index(block) + 1, copy)

    def _close_other(self, tag: str) -> None:
        for node in reversed(self.stack):
            if node.tag == tag:
                self._pop_through(tag)
                return
            if node.tag in SPECIAL:
                return

    # -- html, head and body ---------------------------------------------
    def _open_body(self, attrs: dict[str, str]) -> None:
        while len(self.stack) > 1:
            self._pop()
        self.body = Element("body", attrs)
        self._attach(self.body, self.root)
        self._push(self.body)

    def _open_head(self, attrs: dict[str, str]) -> None:
        self.head = Element("head", attrs)
        self._attach(self.head, self.root)
        self._push(self.head)

    def _start_outside_body(self, tag: str, attrs: dict[str, str]) -> bool:
        """Handles the tags around the body; false if the tag is body content."""
        if tag == "html":
            self.root.attrs = attrs | self.root.attrs
        elif tag == "head":
            if self.head is None and self.body is None:
                self._open_head(attrs)
        elif tag == "body":
            if self.body is None:
                self._open_body(attrs)
            else:
                self.body.attrs = attrs | self.body.attrs
        elif self.body is None and tag in HEAD_CONTENT:
            if self.head is None:
                self._open_head({})
            node = Element(tag, attrs)
            self._attach(node, self.head)
            if tag not in VOID:
                self._push(node)
        else:
            if self.body is None:
                self._open_body({})
            return False
        return True

    # -- tokenizer callbacks -----------------------------------------------
    def handle_decl(self, decl):
        self.has_doctype = self.has_doctype or decl.lower().startswith("doctype")

    def _close_implied(self, tag: str) -> bool:
        """Ends the elements that the start tag implies; false if the tag is ignored."""
        if tag in TABLE_PARTS:
            if not self._in_scope(("table",), TABLE_SCOPE):
                return False
            if tag in CELLS:
                self._pop_to(TABLE_LEVELS)
            elif tag == "tr":
                self._pop_to(TABLE_BODIES | {"table"})
            elif tag == "col":
                self._pop_to(frozenset({"colgroup", "table"}))
            else:
                self._pop_to(frozenset({"table"}))
            return True
        if tag == "table" and self.stack[-1].tag in TABLE_LEVELS:
            self._pop_through("table")
        if (tag in CLOSES_P and not (tag == "table" and not self.has_doctype)
                and self._in_scope(("p",), SCOPE | {"button"})):
            self._pop_through("p")
        if tag in ("li", "dd", "dt"):
            same = ("li",) if tag == "li" else ("dd", "dt")
            for node in reversed(self.stack):
                if node.tag in same:
                    self._pop_through(node.tag)
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._pop()
        elif tag in ("option", "optgroup") and self.stack[-1].tag == "option":
            self._pop()
        elif tag == "button" and self._in_scope(("button",)):
            self._pop_through("button")
        elif tag == "a" and (link := self._held("a")) is not None:
            self._close_formatting("a")
            if link in self.formatting:
                self.formatting.remove(link)
        elif tag == "form" and self.form is not None:
            return False
        return True

    def handle_starttag(self, tag, attrs):
        self.skip_newline = False
        first = {}
        for name, value in attrs:
            first.setdefault(name, "" if value is None else value)
        if self._start_outside_body(tag, first) or not self._close_implied(tag):
            return
        if tag not in CLOSES_P and tag not in TABLE_PARTS and tag not in HEAD_CONTENT:
            self._reopen_formatting()
        node = Element(tag, first)
        self._insert(node, stray=tag not in TABLE_PARTS and tag not in ("script", "style", "template"))
        if tag in VOID:
            return
        self._push(node)
        if tag in FORMATTING:
            self._note_formatting(node)
        elif tag == "form":
            self.form = node
        self.skip_newline = tag in LEADING_NEWLINE

    def handle_startendtag(self, tag, attrs):
        # A self-closing flag on a non-void element is ignored, as in HTML5.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.skip_newline = False
        if self.body is None:
            if self.stack[-1].tag == tag != "html":
                self._pop()
            return
        if tag in ("html", "body", "head") or tag in VOID:
            return
        if tag in FORMATTING:
            self._close_formatting(tag)
        elif tag == "form":
            if self.form is not None and self.form.open:
                self.form.open = False
                self.stack.remove(self.form)
            self.form = None
        elif tag == "table" or tag in TABLE_PARTS:
            if self._in_scope((tag,), TABLE_SCOPE):
                self._pop_through(tag)
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._pop_through(*HEADINGS)
        elif tag in SPECIAL:
            stops = {"p": {"button"}, "li": {"ol", "ul"}}.get(tag, set())
            if self._in_scope((tag,), SCOPE | stops):
                self._pop_through(tag)
        else:
            self._close_other(tag)

    def handle_data(self, data):
        if self.cdata_elem in ("textarea", "title"):
            data = unescape(data)
        if self.skip_newline:
            self.skip_newline = False
            data = data.removeprefix("\n")
        if self.stack[-1].tag in RAW_TEXT:
            self._attach(data, self.stack[-1])
            return
        if self.body is None:
            rest = data.lstrip(SPACE)
            if self.head is not None and len(rest) < len(data):
                self._attach(data[:len(data) - len(rest)], self.stack[-1])
            if not rest:
                return
            self._open_body({})
            data = rest
        if data:
            self._reopen_formatting()
            self._insert(data, stray=bool(data.strip(SPACE)))


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    return builder.root


def matching_texts(root: Element, attribute: str, value: str | None = None
                   ) -> list[tuple[dict[str, str], str]]:
    """Attributes and descendant text of the elements that carry ``attribute`` (with
    this value, if given), in document order."""
    pieces: list[str] = []
    found: list[list] = []
    todo: list = [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            pieces.append(node)
        elif isinstance(node, int):
            found[node][2] = len(pieces)
        else:
            if attribute in node.attrs and value in (None, node.attrs[attribute]):
                todo.append(len(found))
                found.append([node.attrs, len(pieces), None])
            todo.extend(reversed(node.children))
    return [(attrs, "".join(pieces[a:b])) for attrs, a, b in found]
