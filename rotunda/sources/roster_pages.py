"""Extract the markup-dependent fields from roster pages. The values are interpreted downstream in Spark."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rotunda.sources.decoding import decode_documents
from rotunda.sources.markup import TEXT, Node, parse_page

# Site-specific markers that identify a party, a layout column and a portrait.
PARTY_MARKS = ("(R)", "(D)")
COLUMN_CLASS = "vc_column_container"
PORTRAIT_FOLDER = "/directory/"

_PAGE_PART_SCHEMA = """position int, full_name string, party_text string, card_lines array<string>,
           mail_text string, portrait_path string, table_text string"""


def decode_roster_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per bold name with a party marker and one per HTML table, with its ``position`` on the page.

    ``card_lines`` is null for names outside a paragraph. For tables, ``table_text`` is the only content field set.
    """
    return decode_documents(
        pages_df.select("page_id", "crawled_at", "chamber", "html"),
        "html",
        _parse_page_parts,
        _PAGE_PART_SCHEMA,
    )


def _parse_page_parts(html: str | None) -> Iterator[dict]:
    root = parse_page(html)
    for table in root.descendants("table"):
        yield {"position": table.start, "table_text": _get_stripped_text(table)}
    for name_node in root.descendants("strong"):
        if name_node.next and name_node.next.text.lstrip().startswith(PARTY_MARKS):
            paragraph = next(name_node.along("parent", "p"), None)
            yield {
                "position": name_node.start,
                "full_name": _get_stripped_text(name_node).replace("\xa0", " "),
                "party_text": name_node.next.text,
                **(_parse_card(paragraph) if paragraph else {}),
            }


def _parse_card(paragraph: Node) -> dict:
    mail_links = (
        link for link in paragraph.descendants("a") if "mailto:" in link.get("href")
    )
    return {
        "card_lines": _lines(paragraph),
        "mail_text": next(map(_get_stripped_text, mail_links), None),
        "portrait_path": _find_portrait_path(paragraph),
    }


def _get_stripped_text(element: Node) -> str:
    return "".join(text.strip() for text in element.texts())


def _lines(paragraph: Node) -> list[str]:
    """Split a paragraph into lines at every tag, except for plain superscripts as in ``3<sup>rd</sup> term``."""
    fragments = []
    for text_node in paragraph.descendants(TEXT):
        if not _is_plain_superscript(text_node.parent):
            sibling = text_node.previous
            while _is_plain_superscript(sibling):
                sibling = sibling.previous
            is_continuation = (
                sibling is not text_node.previous
                and sibling is not None
                and sibling.tag == TEXT
            )
            fragments.append(
                text_node.text if is_continuation else "\n" + text_node.text
            )
    return [line for line in map(str.strip, "".join(fragments).split("\n")) if line]


def _is_plain_superscript(node: Node | None) -> bool:
    if node is None or node.tag != "sup" or node.attributes:
        return False
    return {descendant.tag for descendant in node.descendants()} == {TEXT}


def _find_portrait_path(paragraph: Node) -> str | None:
    """Return the portrait path from the layout column preceding the card's column, if any."""
    column = next(
        (
            div
            for div in paragraph.along("parent", "div")
            if COLUMN_CLASS in div.get("class")
        ),
        None,
    )
    previous_column = column and next(column.along("previous", "div"), None)
    images = previous_column.descendants("img") if previous_column else ()
    return next(
        (image.get("src") for image in images if PORTRAIT_FOLDER in image.get("src")),
        None,
    )
