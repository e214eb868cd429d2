"""Tests comparing HTML element search with a reference implementation built on Python's HTMLParser."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from tests.support import frame, read_input_table, tuples
from tickloom.operators.markup import (
    FieldLocator,
    Selector,
    find_elements,
    html_elements,
    extract_table_rows,
)
from tickloom.plans.web import search

PAGES_SCHEMA = "page_id long, html string"


class ReferenceHtmlParser(HTMLParser):
    """Collect every element of a page as ``(tag, attributes, text fragments)``, in document order."""

    def __init__(self, html):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(html or "")
        self.close()

    def handle_startendtag(self, tag, attrs):
        self.elements.append((tag, {name: value or "" for name, value in attrs}, []))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, element in enumerate(self.open) if element[0] == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not self.open or self.open[-1][0] not in ("script", "style"):
            for element in self.open:
                element[2].append(data)


def standard_matches(pages):
    for page_id, html in pages:
        elements = ReferenceHtmlParser(html).elements
        for name, (tag, _, token) in search.STANDARD_SEARCHES.items():
            matches = [
                e
                for e in elements
                if e[0] == tag and (not token or token in e[1].get("class", "").split())
            ]
            for pos, (_, attributes, texts) in enumerate(matches):
                yield page_id, name, pos, attributes.get("href"), "".join(texts)


def test_stored_pages_match_reference_parser(spark, sample_dir):
    expected = sorted(
        standard_matches(
            tuples(read_input_table(sample_dir, "pages"), "page_id", "html")
        )
    )
    assert tuples(search.html_find_elements(spark, sample_dir)) == expected
    links = [(page_id, *rest) for page_id, name, *rest in expected if name == "links"]
    assert tuples(search.html_elements(spark, sample_dir)) == links


def test_malformed_html_matches_reference_parser(spark):
    # Synthetic, deliberately malformed HTML.
    fragments = [
        *(
            "<p>",
            "</p>",
            "<P >",
            "</div>",
            "</a>",
            "</A\n>",
            "<b>",
            "</b>",
            "<br>",
            "</br>",
            "<p/>",
            "<a href='x'/>",
        ),
        *(
            "<div>",
            "<div class=ad>",
            '<DIV CLASS="top\tad">',
            '<div class="Ad ads">',
            "<a href>",
            "<a href=/x/>",
        ),
        *(
            '<a href = "?a=1&x=2&amp;b=&#65;&lt">',
            "<a title='1 > 0' href=y>",
            '<a href="1"href="2">',
        ),
        *("<!-- <p> -->", "<!DOCTYPE html>", "<?xml?>", "</>"),
        *("<script>'</p><a>'</script>", "<STYLE>p{}</style >"),
        *(
            "text",
            " \n",
            "1 < 2",
            "a > b",
            "&eacute;&#x41;&nbsp;",
            "R&D ",
            "\U0001f600",
        ),
    ]
    suffixes = ["", "", "<", "</", "<script><p>"]
    rng = random.Random(2)
    pages = [
        (i, "".join(rng.choices(fragments, k=12)) + rng.choice(suffixes))
        for i in range(2_000)
    ] + [(-1, None)]
    matches = find_elements(frame(spark, PAGES_SCHEMA, pages), search.STANDARD_SEARCHES)
    assert tuples(
        matches.select("page_id", "search", "pos", "attrs.href", "text")
    ) == sorted(standard_matches(pages))


def test_follows_html_standard_where_python_parser_deviates(spark):
    cases = {
        "<a>cut off in a tag</a": (None, "cut off in a tag"),
        '<a>in an attribute<a href="x': (None, "in an attribute"),
        "<a>in a comment<!-- <a>": (None, "in a comment"),
        "<a>in a declaration<!x": (None, "in a declaration"),
        "<a>a space voids </ a>an end tag": (None, "a space voids an end tag"),
        "<a>odd <!-->comment <!-- a --!>ends<!-- -->": (None, "odd comment ends"),
        "<a href='?a=1&copy=2&copy;'>": ("?a=1&copy=2©", ""),
    }
    links = html_elements(frame(spark, PAGES_SCHEMA, enumerate(cases)), "a")
    assert [
        row[1:] for row in tuples(links.select("page_id", "attrs.href", "text"))
    ] == list(cases.values())


def test_unmatched_end_tags_do_not_scan_open_element_stack(spark):
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "<p>a" + "<b>" * 200_000 + "</i>" * 200_000 + "b</p>c")],
    )
    assert tuples(html_elements(pages, "p"), "text") == [("ab",)]


def test_empty_value_disables_attribute_filter(spark):
    pages = frame(
        spark, PAGES_SCHEMA, [(1, '<a rel="x y">1</a><a rel=x>2</a><a>3</a>')]
    )
    assert tuples(html_elements(pages, "A", "REL", "x"), "pos", "text") == [(0, "2")]
    assert tuples(html_elements(pages, "a", "rel", ""), "pos", "text") == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
    ]


def test_table_rows_preserve_position_and_use_null_for_missing_fields(spark):
    html = "<table><tr><th>h</th></tr><tr><td>a<td><i>b</i><i id=7>c</i></tr></table><tr><td>d"
    second_italic = FieldLocator(1, Selector("i"), nth=1)
    locators = {
        "first": FieldLocator(0),
        "second": second_italic,
        "id": second_italic._replace(attribute="id"),
    }
    assert tuples(
        extract_table_rows(
            frame(spark, PAGES_SCHEMA, [(1, html), (2, "blocked")]), locators
        )
    ) == [
        (1, 0, 0, None, None, None),
        (1, 1, 2, "abc", "c", "7"),
        (1, 2, 1, "d", None, None),
        (2, None, None, None, None, None),
    ]
