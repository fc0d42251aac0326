"""Extract table rows and links from HTML pages.

Spark's ``xpath`` needs well-formed XML, which fetched pages rarely are, so this one step
runs in Python. It only extracts text; cleaning, casting and filtering stay in Spark.

An end tag closes the innermost matching open element and its descendants, and the end of
input closes the rest. As in a browser, a new row or cell implicitly closes the one that
is open in its table. Comments, scripts and styles are skipped.

A cell belongs to the innermost row of its own table, and a text node to its innermost
enclosing cell and link. Output size is therefore bounded by page size, regardless of nesting.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Fast path: most of a history page is rows of text-only cells. Matching such a row as one
# token, instead of a dozen, makes parsing several times faster.
_PLAIN_ATTRIBUTES = r"""(?:\s[\w-]++="[^"<>]*+")*+"""
_PLAIN_ROW = (
    rf"tr{_PLAIN_ATTRIBUTES}>((?:\s*+<td{_PLAIN_ATTRIBUTES}>[^<]*+</td>)++\s*+)</tr>"
)
_PLAIN_TAG = re.compile(r"<[^>]++>")

_HTML_TOKEN = re.compile(
    rf"""<(?:
        {_PLAIN_ROW}
      | !--.*?(?:-->|\Z)
      | script[\s/>].*?(?:</script\s*>|\Z)
      | style[\s/>].*?(?:</style\s*>|\Z)
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >  # a tag
      | [a-z].*          # a tag that the page cuts off
      | [!?/][^>]*+>?    # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_DECIMAL_ENTITY = re.compile(r"&#([0-9]+)")

_PAGES_PER_CHUNK = 32


def _normalize_decimal_entity(match: re.Match) -> str:
    """Truncate a decimal entity to eight significant digits.

    Eight digits are already outside the Unicode range, and thousands would fail int conversion.
    """
    return "&#" + (match[1].lstrip("0")[:8] or "0")


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_ENTITY.sub(_normalize_decimal_entity, text))
        if "&" in text
        else text
    )


class _ParseContext(NamedTuple):
    """The enclosing elements at the current position, with the row and cell stack depths."""

    is_wanted: bool = False
    link: list[str] | None = None
    row: list[list[str]] | None = None
    cell: list[str] | None = None
    row_depth: int = sys.maxsize
    cell_depth: int = sys.maxsize


class _PageParser:
    """Collect rows and links from matching tables, storing text as lists of undecoded nodes."""

    def __init__(self, html: str, table_filter: Callable[[str], bool]):
        self.rows: list[list[Sequence[str]]] = []
        self.links: list[tuple[str, list[str]]] = []
        self._is_wanted_table = table_filter
        self._place = _ParseContext()
        self._open: list[tuple[str, _ParseContext]] = []
        self._open_tags = Counter()

        # After the leading text, split() yields each token's four groups and the text after it.
        parts = iter(_HTML_TOKEN.split(html)[1:])
        for plain_row, slash, tag, attributes, text in zip(*[parts] * 5):
            if plain_row:
                self._add_plain_row(plain_row)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            for text_nodes in (self._place.cell, self._place.link):
                if text_nodes is not None:
                    text_nodes.append(text)

    def _add_plain_row(self, content: str) -> None:
        self._close_to(min(self._place.row_depth, self._place.cell_depth))
        if self._place.is_wanted:
            text_nodes = _PLAIN_TAG.split(content)
            self.rows.append(list(zip(text_nodes[1::2])))
            if self._place.link is not None:
                self._place.link.extend(text_nodes)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("tr", "td", "th"):
            self._close_to(self._place.cell_depth)
        if tag == "tr":
            self._close_to(self._place.row_depth)
        depth = len(self._open)
        self._open.append((tag, self._place))
        self._open_tags[tag] += 1
        self._place = self._enter(self._place, tag, attributes, depth)
        if attributes.endswith("/") and _SELF_CLOSING.search(attributes):
            self._close_to(depth)

    def _enter(
        self, context: _ParseContext, tag: str, attributes: str, depth: int
    ) -> _ParseContext:
        if tag == "table":
            return _ParseContext(
                context.is_wanted or self._is_wanted_table(attributes), context.link
            )
        if tag == "tr":
            context = context._replace(row=[], row_depth=depth)
            if context.is_wanted:
                self.rows.append(context.row)
        elif tag in ("td", "th"):
            context = context._replace(cell=[], cell_depth=depth)
            if tag == "td" and context.row is not None:
                context.row.append(context.cell)
        elif tag == "a" and context.is_wanted:
            context = context._replace(link=[])
            self.links.append((attributes, context.link))
        return context

    def _end(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._close_to(len(self._open) - 1)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, self._place = self._open.pop()
            self._open_tags[tag] -= 1


def _get_attribute(attributes: str, name: str) -> str:
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    return _decode_entities(values.get(name, ""))


def parse_table_rows(html: str, css_class: str) -> list[list[str]]:
    """Return the ``td`` texts of each row in tables with the class ``css_class``.

    Each cell's text nodes are stripped and joined without a separator.
    """
    parser = _PageParser(
        html,
        lambda attributes: css_class in _get_attribute(attributes, "class").split(),
    )
    return [
        ["".join([_decode_entities(text).strip() for text in cell]) for cell in row]
        for row in parser.rows
    ]


def parse_table_links(html: str, table_id: str) -> list[tuple[str, str]]:
    """Return the href and stripped text of each link in tables with the id ``table_id``."""
    parser = _PageParser(
        html, lambda attributes: _get_attribute(attributes, "id") == table_id
    )
    return [
        (
            _get_attribute(attributes, "href"),
            "".join(map(_decode_entities, text_nodes)).strip(),
        )
        for attributes, text_nodes in parser.links
    ]


def _parse_pages(
    pages: pa.Array, parse_fn: Callable[[str], list], item_type: pa.DataType
) -> pa.Array:
    """Parse each page into a list, in chunks because Python objects use far more memory than Arrow."""
    chunks = [pa.array([], pa.list_(item_type))]
    for start in range(0, len(pages), _PAGES_PER_CHUNK):
        parsed = [
            parse_fn(page.as_py() or "")
            for page in pages[start : start + _PAGES_PER_CHUNK]
        ]
        chunks.append(pa.array(parsed, pa.list_(item_type)))
    return pa.concat_arrays(chunks)


def table_rows(html: Column, css_class: str) -> Column:
    """Apply ``parse_table_rows`` to an HTML column; a null page yields an empty array."""

    @arrow_udf("array<array<string>>")
    def find_table_rows(pages: pa.Array) -> pa.Array:
        row_type = pa.list_(pa.string())
        return _parse_pages(
            pages, lambda page: parse_table_rows(page, css_class), row_type
        )

    return find_table_rows(html)


def extract_table_links(html: Column, table_id: str) -> Column:
    """Apply ``parse_table_links`` to an HTML column; a null page yields an empty array."""

    @arrow_udf("array<struct<href: string, text: string>>")
    def find_table_links(pages: pa.Array) -> pa.Array:
        link_type = pa.struct({"href": pa.string(), "text": pa.string()})
        return _parse_pages(
            pages, lambda page: parse_table_links(page, table_id), link_type
        )

    return find_table_links(html)
