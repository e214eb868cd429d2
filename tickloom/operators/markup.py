"""Extract elements from stored HTML, including malformed markup.

Spark's XML functions require well-formed input, so tag matching is the only step done in Python, one
page at a time within each task. It returns plain text and leaves further parsing to column expressions.

An end tag closes the innermost open element with the same name and everything nested in it. Start tags
never close elements, unmatched end tags are ignored, and unclosed elements extend to the end of the page.
Comments, scripts and styles contribute no child elements or text.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from html import entities, unescape
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches a comment, a declaration or nameless end tag, or a tag. Script and style tags also consume their content.
_TAG = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (?: [!?] | /(?=[^a-z]) ) [^>]*+>?
           | (?=(?P<raw>script|style)[\s/>])?
             (?P<name>/?[a-z][^\s/>]*+)
             (?P<attributes>(?: [^>=/]++ | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+) | /(?!>) )*+)
             (?P<closer>/?>|\Z)
             (?(raw)(?: (?<=/>) | .*?(?=</(?P=raw)[\s/>]|\Z) ))
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.ASCII)
_LONG_DECIMAL_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_PAGES_PER_CHUNK = 64

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Selector(NamedTuple):
    """Matches ``tag`` elements whose ``attribute`` equals ``value`` or, for ``class``, contains it as a token.

    If no value is given, every element with that tag matches.
    """

    tag: str
    attribute: str | None = None
    value: str | None = None


class FieldLocator(NamedTuple):
    """Location of a field in a table row: a ``cell``, or the ``nth`` match of ``selector`` within it.

    The field value is that element's text, or its ``attribute`` if specified.
    """

    cell: int
    selector: Selector | None = None
    nth: int = 0
    attribute: str | None = None


def find_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Explode ``html`` into one row per selector (``search``) and matching element, with ``text`` and ``attrs``.

    Nested matches are included, and ``pos`` follows start tag order. Each page is parsed once for all selectors.
    """

    def parse_page(html: str) -> list[tuple]:
        page = _ParsedPage(html, (selector.tag for selector in selectors.values()))
        return [
            (name, pos, page.text(element), page.attributes(element))
            for name, selector in selectors.items()
            for pos, element in enumerate(page.find(selector))
        ]

    parsed = _map_pages(
        pages,
        parse_page,
        "search string, pos int, text string, attrs map<string,string>",
    )
    return parsed.select("*", inline("found")).drop("found")


def html_elements(
    pages: DataFrame, tag: str, attribute: str | None = None, value: str | None = None
) -> DataFrame:
    """Find the ``tag`` elements in each page, filtering on ``attribute`` if ``value`` is non-empty."""
    return find_elements(
        pages.select("page_id", "html"), {tag: Selector(tag, attribute, value)}
    ).drop("search")


def extract_table_rows(
    pages: DataFrame, locators: Mapping[str, FieldLocator]
) -> DataFrame:
    """Explode ``html`` into one row per ``tr``, with its ``pos``, its ``width`` in cells and a column per locator.

    Missing fields are null. A page with no ``tr`` produces one row with a null ``pos``.
    """
    tags = {
        "tr",
        "td",
        *(locator.selector.tag for locator in locators.values() if locator.selector),
    }

    def parse_page(html: str) -> list[tuple]:
        page = _ParsedPage(html, tags)
        rows = (page.inside(row, "td") for row in page.find(Selector("tr")))
        return [
            (len(cells), *[page.show(cells, locator) for locator in locators.values()])
            for cells in rows
        ]

    parsed = _map_pages(
        pages,
        parse_page,
        ", ".join(["width int", *(f"`{name}` string" for name in locators)]),
    )
    rows = parsed.select("*", posexplode_outer("found").alias("pos", "row"))
    return rows.select("*", "row.*").drop("found", "row")


class _ParsedPage:
    """Index of a page's elements for the given tags, stored as ``[start, end, attribute text]`` in document order.

    ``start`` and ``end`` are indexes into the text segments between the page's tags.
    """

    def __init__(self, html: str, tags: Iterable[str]) -> None:
        parts = _TAG.split(html)
        stride = _TAG.groups + 1
        self._texts = [
            _decode_text(text) if "&" in text else text for text in parts[::stride]
        ]
        self._elements = elements = {tag.lower(): [] for tag in tags}
        page_end = len(self._texts)
        open_elements = []
        depth_by_tag = {}
        tag_tokens = zip(parts[2::stride], parts[3::stride], parts[4::stride])
        for text_index, (name, attributes, terminator) in enumerate(tag_tokens, 1):
            if (
                not terminator
            ):  # Skip comments and tags truncated at the end of the page.
                continue
            name = name.lower()
            if name[0] == "/":
                depth = depth_by_tag.get(name[1:])
                while depth is not None and len(open_elements) > depth:
                    closed_tag, element, outer_depth = open_elements.pop()
                    depth_by_tag[closed_tag] = outer_depth
                    element[1] = text_index
            else:
                element = [text_index, text_index, attributes]
                if name in elements:
                    elements[name].append(element)
                if terminator == ">" and name not in _VOID_TAGS:
                    element[1] = page_end
                    open_elements.append((name, element, depth_by_tag.get(name)))
                    depth_by_tag[name] = len(open_elements) - 1

    def inside(self, parent: list, tag: str) -> list[list]:
        elements = self._elements[tag]
        return elements[
            bisect_left(elements, [parent[0] + 1]) : bisect_left(elements, [parent[1]])
        ]

    def find(self, selector: Selector, parent: list | None = None) -> Iterable[list]:
        tag = selector.tag.lower()
        name = (selector.attribute or "").lower()
        value = selector.value
        elements = self.inside(parent, tag) if parent else self._elements[tag]
        return (
            (element for element in elements if self._has(element, name, value))
            if name and value
            else elements
        )

    def show(self, cells: list[list], locator: FieldLocator) -> str | None:
        element = cells[locator.cell] if locator.cell < len(cells) else None
        if element and locator.selector:
            element = next(
                islice(self.find(locator.selector, element), locator.nth, None), None
            )
        return element and (
            self.attributes(element).get(locator.attribute)
            if locator.attribute
            else self.text(element)
        )

    def text(self, element: list) -> str:
        return "".join(self._texts[element[0] : element[1]])

    def attributes(self, element: list) -> dict[str, str]:
        matches = _ATTRIBUTE.findall(element[2])
        return {
            name.lower(): _decode_attribute(double or single or unquoted)
            for name, double, single, unquoted in matches
        }

    def _has(self, element: list, name: str, value: str) -> bool:
        if value not in element[2] and "&" not in element[2]:
            return False
        actual = self.attributes(element).get(name, "")
        return actual == value or (name == "class" and value in actual.split())


def _decode_text(text: str) -> str:
    """Unescape HTML. Decimal references are cut to eight digits (still U+FFFD) to avoid Python's int digit limit."""
    return unescape(
        _LONG_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def _decode_attribute(value: str) -> str:
    """Unescape an attribute value, matching only complete entity names so URLs like ``?a=1&copy=2`` are preserved."""
    if "&" not in value:
        return value
    return _ENTITY.sub(
        lambda m: (
            _decode_text(m[0]) if m[1][0] == "#" else entities.html5.get(m[1], m[0])
        ),
        value,
    )


def _map_pages(
    pages: DataFrame, parse_page: Callable[[str], list[tuple]], record_schema: str
) -> DataFrame:
    """Replace ``html`` with ``found``, the array of records from ``parse_page``, typed by the DDL ``record_schema``."""
    result_field = StructField("found", ArrayType(DataType.fromDDL(record_schema)))
    arrow_type = to_arrow_type(result_field.dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_CHUNK):
                chunk = batch.slice(offset, _PAGES_PER_CHUNK)
                values = pa.array(
                    [parse_page(html or "") for html in chunk["html"].to_pylist()],
                    arrow_type,
                )
                yield chunk.append_column("found", values).drop_columns(["html"])

    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, result_field])
    )
