"""Turn HTML pages into element rows, with the standard library's tolerant tokenizer.

This is the one per-page Python step of the HTML jobs: it builds the element tree of each
page and nothing more. Selecting, matching and assembling fields happens in Spark over the
resulting rows. It runs inside ``mapInArrow`` on whole Arrow batches; the module is pickled
by value so executors need not install the package.

The tree is stored as intervals: an element at ``pos`` encloses the elements from ``pos + 1``
to ``end_pos``. A page's text is stored once, in pieces of ``CHUNK`` characters on the page's
first row, and every element holds its place in it (``text_start``, ``text_end``). So the rows
of a page grow with its length, however deep it nests. ``head`` is the beginning of an
element's text, enough to recognise a label.

An element also holds the place of the text of its next sibling (``next_start``, ``next_end``)
and of the sibling that gives a label its value (``value_pos``, ``value_start``, ``value_end``):
the next ``dd`` after a ``dt``, the next ``td`` after a ``th`` or ``td``, else the next sibling.

Tree repair is deliberately small: void elements never open, a few elements close their
open predecessors implicitly (``p li dt dd tr td th option a``), a stray end tag is ignored,
and an end tag closes every element opened after its match. Script and style bodies are
``raw_text`` of their own element and no part of the page's text.

Text and tags in the usual spelling are read with one regular expression. From the first
other piece of markup on, the standard library reads the page; both give the same elements.
"""

from __future__ import annotations

import gc
import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
    "param", "source", "track", "wbr",
}
RAW_TEXT = {"script", "style"}
# Characters of page text in one piece of the first row's ``page_text``.
CHUNK = 4096
# Characters of text that an element repeats as its ``head``; labels are shorter.
HEAD = 64
# Characters of text after which a batch of rows is handed on.
BATCH_CHARS = 2 << 20
# Text before a tag, an end tag, a start tag with its attributes, a comment or a doctype.
_NAME = r"[a-zA-Z][-a-zA-Z0-9]*+"
_ATTRIBUTE = r"""[a-zA-Z][-a-zA-Z0-9:_]*+(?:="[^"]*+"|='[^']*+'|=[^\s"'=<>`/&]++(?=[ \t\r\n>]))?+"""
USUAL = re.compile(
    rf"([^<]++)(?=<)|</({_NAME})>|<({_NAME})((?:[ \t\r\n]++{_ATTRIBUTE})*+)[ \t\r\n]*+(/?)>"
    r"|<!--[^->]*+-->|<!(?i:doctype)[^>]*+>"
)
# The rest of a script or style element; other end tags belong to its body.
BODIES = {tag: re.compile(rf"(?i)((?:[^<]++|<(?!/)|</(?!{tag}>){_NAME}>)*+)</{tag}>") for tag in RAW_TEXT}
ATTRIBUTES = re.compile(r"""([^\s=]++)(?:="([^"]*+)"|='([^']*+)'|=(\S++))?+""")
# Block elements that close an open paragraph.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre",
    "section", "table", "ul",
}
# Open elements that shield a paragraph from being closed.
P_BOUNDARY = {"div", "section", "main", "article", "td", "th", "li", "body", "button"}
# Opening the key closes an open element of these tags, up to the nearest boundary tag.
IMPLIED_CLOSE = {
    "a": ({"a"}, CLOSES_P | {"body", "li", "dt", "dd", "td", "th"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}

# Tag of the sibling that holds the value of a label with this tag; for others any tag will do.
VALUE_TAG = {"dt": "dd", "th": "td", "td": "td"}

SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("pos", pa.int32()),
        ("end_pos", pa.int32()),
        ("parent_pos", pa.int32()),
        ("depth", pa.int32()),
        ("tag", pa.string()),
        ("attr_names", pa.list_(pa.string())),
        ("attr_values", pa.list_(pa.string())),
        ("classes", pa.list_(pa.string())),
        ("head", pa.string()),
        ("text_start", pa.int32()),
        ("text_end", pa.int32()),
        ("next_start", pa.int32()),
        ("next_end", pa.int32()),
        ("value_pos", pa.int32()),
        ("value_start", pa.int32()),
        ("value_end", pa.int32()),
        ("raw_text", pa.string()),
        ("page_text", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
POS, END_POS, PARENT, TAG, HEAD_TEXT, TEXT_START, TEXT_END, NEXT_START, VALUE_POS, RAW = map(
    SCHEMA.get_field_index,
    ("pos", "end_pos", "parent_pos", "tag", "head", "text_start", "text_end", "next_start", "value_pos", "raw_text"),
)


class _TreeBuilder(HTMLParser):
    def __init__(self, page_id: int) -> None:
        super().__init__(convert_charrefs=True)
        self.page_id = page_id
        self.rows: list[list] = []
        self.stack: list[tuple[int, str]] = []  # position and tag of the open elements
        self.open: dict[str, list[int]] = {}  # per tag, places in the stack
        self.pieces: list[str] = []  # stripped text nodes in document order
        self.heads: list[str] = []  # the beginning of each, with single spaces
        self.raw: list[str] | None = None  # body of the open script or style

    def _close_to(self, place: int) -> None:
        while len(self.stack) > place:
            pos, tag = self.stack.pop()
            self.open[tag].pop()
            row = self.rows[pos]
            row[END_POS] = len(self.rows) - 1
            row[TEXT_END] = len(self.pieces)
            if self.raw is not None:
                row[RAW], self.raw = "".join(self.raw), None

    def _innermost(self, tags: set[str]) -> int:
        """Place in the stack of the innermost open element of these tags, or -1."""
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=-1)

    def _close_implied(self, closes: set[str], boundary: set[str]) -> None:
        place = self._innermost(closes)
        if place >= 0 and place > self._innermost(boundary):
            self._close_to(place)

    def _add(self, tag: str, attrs: list[tuple[str, str | None]], void: bool) -> None:
        if tag in CLOSES_P:
            self._close_implied({"p"}, P_BOUNDARY)
        if tag in IMPLIED_CLOSE:
            self._close_implied(*IMPLIED_CLOSE[tag])
        classes = next((value or "" for name, value in attrs if name == "class"), "").split()
        pos, here = len(self.rows), len(self.pieces)
        parent = self.stack[-1][0] if self.stack else None
        names, values = [name for name, _ in attrs], [value or "" for _, value in attrs]
        self.rows.append([self.page_id, pos, pos, parent, len(self.stack), tag, names, values, classes, "", here, here, *[None] * 8])
        if not void:
            self.open.setdefault(tag, []).append(len(self.stack))
            self.stack.append((pos, tag))
            if tag in RAW_TEXT:
                self.raw = []

    def read(self, html: str) -> None:
        """Build the tree of a whole page."""
        at = 0
        while found := USUAL.match(html, at):
            at = found.end()
            text, closed, opened, attrs, void = found.groups()
            if text:
                self.handle_data(unescape(text))
            elif closed:
                self.handle_endtag(closed.lower())
            elif opened:
                tag = opened.lower()
                pairs = [(name.lower(), unescape(a or b or c)) for name, a, b, c in ATTRIBUTES.findall(attrs)] if attrs else []
                self._add(tag, pairs, bool(void) or tag in VOID)
                if tag in RAW_TEXT and not void:
                    body = BODIES[tag].match(html, at)
                    if not body:
                        self.set_cdata_mode(tag)
                        break
                    self.raw.append(body[1])
                    self.handle_endtag(tag)
                    at = body.end()
        self.feed(html[at:])
        self.close()
        self._close_to(0)

    def handle_starttag(self, tag, attrs):
        self._add(tag, attrs, tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs, True)

    def handle_endtag(self, tag):
        if self.open.get(tag):
            self._close_to(self.open[tag][-1])

    def handle_data(self, data):
        if self.raw is not None:
            self.raw.append(data)
        elif piece := data.strip():
            self.pieces.append(piece)
            self.heads.append(" ".join(piece.split(None, HEAD)[:HEAD])[:HEAD])

    def head(self, first: int, end: int) -> str:
        text = ""
        while first < end and len(text) < HEAD:
            text = f"{text} {self.heads[first]}" if text else self.heads[first]
            first += 1
        return text[:HEAD]


def page_elements(page_id: int, html: str) -> tuple[list[list], str | None]:
    """Element rows of one page, or no rows and an error message if it cannot be read."""
    builder = _TreeBuilder(page_id)
    try:
        builder.read(html)
    except Exception as exc:  # a malformed page becomes an error row, not a failed job
        return [], f"{type(exc).__name__}: {exc}"
    # Where each text node begins in the page's text; one space lies between two nodes.
    starts = [0]
    for piece in builder.pieces:
        starts.append(starts[-1] + len(piece) + 1)
    later: dict[int | None, dict[str | None, list]] = {}  # per parent, the nearest later child of each tag and of any
    for row in reversed(builder.rows):
        first, end = row[TEXT_START], row[TEXT_END]
        row[HEAD_TEXT] = builder.head(first, end)
        row[TEXT_START], row[TEXT_END] = starts[first], max(starts[first], starts[end] - 1)
        siblings = later.setdefault(row[PARENT], {})
        if following := siblings.get(None):
            row[NEXT_START:VALUE_POS] = following[TEXT_START : TEXT_END + 1]
        if value := siblings.get(VALUE_TAG.get(row[TAG])):
            row[VALUE_POS:RAW] = value[POS], *value[TEXT_START : TEXT_END + 1]
        siblings[row[TAG]] = siblings[None] = row
    if builder.rows:
        text = " ".join(builder.pieces)
        builder.rows[0][-2] = [text[at : at + CHUNK] for at in range(0, len(text), CHUNK)]
    return builder.rows, None


def elements_from_batches(batches):
    """``mapInArrow`` body: (page_id, html) batches in, element batches out.

    Python's cycle collector rests meanwhile: the rows form no cycles, and it would search the
    many lists of a batch again and again.
    """
    collects = gc.isenabled()
    gc.disable()
    try:
        yield from _element_batches(batches)
    finally:
        if collects:
            gc.enable()


def _element_batches(batches):
    for batch in batches:
        rows: list[list] = []
        held = 0
        # One page at a time becomes a Python string: batches can hold thousands of long pages.
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            page_id, html = page_id.as_py(), html.as_py()
            if html is None:
                continue
            elements, error = page_elements(page_id, html)
            if error is not None:
                elements = [[page_id, *[None] * (len(SCHEMA) - 2), error]]
            for row in elements:
                rows.append(row)
                held += 2 * HEAD + len(row[RAW] or "") + sum(map(len, row[-2] or ())) + sum(map(len, row[7] or ()))
                if held >= BATCH_CHARS:
                    yield _to_batch(rows)
                    rows, held = [], 0
        if rows:
            yield _to_batch(rows)


def _to_batch(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(col), type=field.type) for col, field in zip(columns, SCHEMA)],
        schema=SCHEMA,
    )
