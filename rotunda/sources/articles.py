"""Extract text and labelled links from encyclopedia articles, for interpretation downstream in Spark."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rotunda.sources.decoding import decode_documents
from rotunda.sources.markup import TEXT, Node, parse_page

_ARTICLE_SCHEMA = (
    "page_text string, links array<struct<section string, label string, href string>>"
)


def decode_articles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``page_text`` and ``links``, parsing each page once.

    ``links`` contains the first link of each infobox row (section ``infobox``, labelled by its
    heading), then of each external links item (section ``external_links``, labelled by its text).
    """
    return decode_documents(pages, "html", _parse_article, _ARTICLE_SCHEMA)


def _parse_article(html: str | None) -> Iterator[dict]:
    page = parse_page(html)
    links = [
        {"section": section, "label": label, "href": link.get("href")}
        for section, entries in (
            ("infobox", _iter_infobox_rows(page)),
            ("external_links", _iter_external_link_items(page)),
        )
        for label, container in entries
        if (link := next(container.descendants("a"), None))
    ]
    yield {"page_text": "".join(page.texts()), "links": links}


def _iter_infobox_rows(page: Node) -> Iterator[tuple[str, Node]]:
    """Yield ``(label, cell)`` for each heading that contains a single text node, at any nesting depth."""
    for heading in page.descendants("th"):
        descendants = list(heading.descendants())
        if (
            descendants
            and descendants[-1].tag == TEXT
            and not any(node.next for node in descendants)
        ):
            if cell := next(heading.along("next", "td"), None):
                yield descendants[-1].text, cell


def _iter_external_link_items(page: Node) -> Iterator[tuple[str, Node]]:
    heading = next(
        (
            span
            for span in page.descendants("span")
            if span.get("id") == "External_links"
        ),
        None,
    )
    link_list = heading and next(
        (node for node in page.descendants("ul") if node.start > heading.start), None
    )
    for item in link_list.descendants("li") if link_list else ():
        yield "".join(item.texts()), item
