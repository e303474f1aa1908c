"""Tests for member card parsing on irregular HTML, and for roster jobs against a sequential replay of crawls."""

import random
import re
from datetime import datetime
from html import unescape
from html.parser import HTMLParser
from itertools import groupby
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rotunda.plans.people import roster
from rotunda.sources.markup import _TreeBuilder, parse_page
from rotunda.sources.store import Store
from rotunda.streaming.people import LISTED_FIELDS, stream_roster_latest
from tests.support import (
    assert_same_rows,
    append_in_batches,
    make_legislator,
    make_raw_table,
    rows_of,
    read_sample_rows,
)

# All people and pages in these tests are synthetic.
FULL_CARD_HTML = """
<div><img src="/logo.png"><img src="/directory/7.jpg"></div><span></span>
<div class="wide vc_column_container"><div><p>
  <strong>Robin&nbsp;Sample</strong> (D)<br>District 7<br>House Seat B<br>3<sup>rd</sup> term<br>
  <a href="/x">Site</a><a href="mailto:x">RSample@house.legis.example</a><br>
  Home (208) 555-0100<br>Rancher &amp; pilot<br>Committees:
</div></div>
<table><tr><td>rsample@house.legis.example</td><td>Outdated.</td></tr></table>
<table><tr><td>İ RSAMPLE@house.legis.example</td><td> Raised on a farm. </td></tr></table>"""


def make_card_html(name, district="District 1", party="R"):
    return f"<p><strong>{name}</strong> ({party})<br>{district}</p>"


def page(page_id, html, year=2025, chamber="House"):
    return {
        "page_id": page_id,
        "crawled_at": datetime(year, 1, 1),
        "chamber": chamber,
        "html": html,
    }


def test_extracts_all_fields_from_complete_card(spark):
    (card,) = roster.extract_member_cards(
        make_raw_table(spark, "roster_pages", [page(1, FULL_CARD_HTML)])
    ).collect()
    assert [
        card[name]
        for name in ("full_name", *roster.MEMBER_FIELDS, "email", "violations")
    ] == [
        "Robin Sample",
        "House",
        7,
        "B",
        "Democrat",
        3,
        "Rancher & pilot",
        "https://legis.example/directory/7.jpg",
        "İ Raised on a farm.",
        "rsample@house.legis.example",
        [],
    ]


def test_card_extraction_handles_html_edge_cases(spark):
    cases = {
        None: [],
        make_card_html("Third Party", party="I") + make_card_html(" "): [],
        f"<!-- {make_card_html('Comment')} --><script>{make_card_html('Script')}</script>": [],
        "<p><strong>Apart</strong><!-- c -->(R)<strong>Tagged</strong><i>(R)</i></p>": [],
        "<h3><strong>A</strong> (R)</h3>"
        + make_card_html("A")
        + make_card_html("B", ""): [["B", "(R)"]],
        make_card_html("A", "first")
        + make_card_html("A", "second"): [["A", "(R)", "first"]],
        make_card_html(
            "A", "1<sup>s</sup><sup>t</sup> x<sup class=n>y</sup>z<sup><b>b</b></sup>"
        ): [["A", "(R)", "1 x", "y", "z", "b"]],
        make_card_html("A", "a<br><sup>x</sup>b\nc</span>d < e<![odd]>"): [
            ["A", "(R)", "a", "b", "c", "d < e"]
        ],
        "<div><p><strong>A</strong>(D)<br/>in</div>out": [["A", "(D)", "in"]],
    }
    cards_df = roster.extract_member_cards(
        make_raw_table(
            spark, "roster_pages", [page(*entry) for entry in enumerate(cases)]
        )
    )
    assert rows_of(cards_df, "page_id", "card_number", "card_lines") == [
        (page_id, card_number, lines)
        for page_id, expected in enumerate(cases.values())
        for card_number, lines in enumerate(expected, 1)
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<b",
                ">",
                "</",
                "<!",
                "[",
                "--",
                "<?",
                "&#",
                "9" * 3000,
                "<script>",
                "x",
                "'",
            ]
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    root = parse_page("".join(fragments))
    assert all(
        node.parent.start < node.start <= node.end <= node.parent.end
        for node in root.descendants()
    )


def test_deep_nesting_does_not_hit_recursion_limit():
    assert parse_page("<div>" * 50_000 + "x").texts() == ["x"]


CRAWLS = [
    page(
        1, make_card_html("Both", "District 2") + make_card_html("Zed"), 2025, "Senate"
    ),
    page(2, make_card_html("Both") + make_card_html("Stored", "District 9"), 2025),
    page(
        3,
        make_card_html("Never Seen")
        + make_card_html("Stored", "no district")
        + make_card_html("N" * 256),
        2026,
    ),
    page(4, None, 2027),
    page(5, make_card_html("Newest") + make_card_html("Zed"), 2029, "Senate"),
]


def test_roster_load_is_idempotent_and_independent_of_batching(spark, tmp_path):
    initial_df = make_raw_table(
        spark,
        "legislators",
        [
            make_legislator(4, "Stored", occupation="Pilot"),
            make_legislator(2, "Absent"),
        ],
    )
    for scenario, batches in {
        "at once": [CRAWLS],
        "in turn": [CRAWLS[:2], CRAWLS[2:], CRAWLS],
    }.items():
        store = Store(spark, str(tmp_path / scenario))
        for pages in batches:
            roster.load_roster(
                store, make_raw_table(spark, "roster_pages", pages), initial_df
            )
        columns = (
            "id",
            "full_name",
            "chamber",
            "district_number",
            "occupation",
            "next_election_year",
            "year(created_at)",
        )
        assert rows_of(store.read("legislators"), *columns) == [
            (2, "Absent", "House", 1, None, None, None),
            (4, "Stored", "House", 9, None, 2026, None),
            (5, "Both", "Senate", 2, None, 2026, 2025),
            (6, "Zed", "Senate", 1, None, 2030, 2025),
            (7, "Newest", "Senate", 1, None, 2030, 2029),
        ]
        assert rows_of(
            store.read("violations"), "column_name", "violation", "actual_length"
        ) == [
            ("district_number", "missing", None),
            ("full_name", "too_long", 256),
        ]


def test_empty_crawl_closes_history_version_but_rejected_crawl_does_not(spark):
    pages_df = make_raw_table(spark, "roster_pages", CRAWLS)
    history_df = roster.build_seat_history(
        pages_df, roster.extract_member_cards(pages_df)
    ).filter("full_name = 'Zed'")
    assert rows_of(
        history_df, "version", "year(valid_from)", "year(valid_to)", "start_reason"
    ) == [
        (1, 2025, 2027, "joined"),
        (2, 2029, None, "returned"),
    ]


def first(pattern, text):
    match = re.search(pattern, text)
    return match and match[1]


def parse_expected_cards(page_row):
    """Yield the expected cards for a page. This reference parser assumes the sample pages' single template."""

    def strip_tags(html):
        return "".join(
            unescape(fragment).strip() for fragment in re.split("<[^>]*>", html)
        )

    html = re.sub("(?s)<!--.*?-->|<script>.*?</script>", "", page_row["html"] or "")
    bios_by_email = {
        (first(r"([\w.-]+@(house|senate)\.legis\.example)", text) or "").lower(): text
        for text in map(strip_tags, re.findall("(?s)<table>.*?</table>", html))
    }
    seen_names, card_number = set(), 0
    for match in re.finditer(r"(<p>)?<strong>([^<]*)</strong>\s*\(([RD])\)", html):
        name = strip_tags(match[2]).replace("\xa0", " ")
        is_new = name not in seen_names
        seen_names.add(name)
        if not name or not is_new or match[1] != "<p>":
            continue
        card_number += 1
        paragraph = html[match.start() : html.index("</p>", match.start())]
        text = unescape(
            re.sub("<[^>]*>", "\n", re.sub("<sup>[^<]+</sup>", "", paragraph))
        )
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        after_contact = (
            first(r"(?is)((\(\d{3}\)|home|statehouse|fax).*)", "\n".join(lines)) or ""
        ).splitlines()
        exclude_pattern = r"(?i)\(\d{3}\)|\d{3}-\d{4}|home|statehouse|fax|committees|subscribe|view|session only|.{150}"
        email = (
            strip_tags(first("mailto:[^>]*>(.*?)</a>", paragraph) or "").lower() or None
        )
        headshot_path = first(
            '"(/directory/[^"]*)"',
            html[html.rindex("vc_row", 0, match.start()) : match.start()],
        )
        district = first(r"(?m)^District\D*?(\d+)", text)
        terms = first(r"(?im)^(?=.*\d *term)[^\d\n]*(\d+)", text)
        yield {
            **page_row,
            "card_number": card_number,
            "full_name": name,
            "party_affiliation": {"R": "Republican", "D": "Democrat"}[match[3]],
            "card_lines": lines,
            "district_number": district and int(district),
            "total_terms": terms and int(terms),
            "seat_designation": first(r"Seat\s([AB])", first("(.*Seat.*)", text) or ""),
            "occupation": next(
                (
                    line
                    for line in after_contact
                    if not re.search(exclude_pattern, line)
                ),
                None,
            ),
            "email": email,
            "bio_text": re.sub(
                f"(?i){re.escape(email or '')}",
                "",
                bios_by_email.get(email, ""),
                count=1,
            ).strip()
            or None,
            "headshot_url": headshot_path and "https://legis.example" + headshot_path,
        }


def find_violations(card):
    if card["district_number"] is None:
        yield "district_number", "missing", None
    for column, max_length in (
        ("full_name", 255),
        ("chamber", 10),
        ("headshot_url", 500),
    ):
        if len(card[column] or "") > max_length:
            yield column, "too_long", len(card[column])


@pytest.fixture(scope="module")
def cards(sample_dir):
    parsed_cards = [
        card
        for page_row in read_sample_rows(sample_dir, "roster_pages")
        for card in parse_expected_cards(page_row)
    ]
    return sorted(
        parsed_cards, key=lambda card: [card[name] for name in roster.CARD_ORDER]
    )


@pytest.fixture(scope="module")
def accepted_crawls(cards):
    crawls = {
        crawled_at: list(members)
        for crawled_at, members in groupby(cards, lambda card: card["crawled_at"])
    }
    accepted = {
        crawled_at: members
        for crawled_at, members in crawls.items()
        if not any(list(find_violations(card)) for card in members)
    }
    assert 0 < len(accepted) < len(crawls)
    return accepted


def assert_matches_records(df, records):
    assert_same_rows(
        df.collect(), [[record[name] for name in df.columns] for record in records]
    )


@pytest.mark.parametrize(
    "query",
    [
        roster.roster_member_cards,
        roster.roster_card_fields,
        roster.roster_bios_and_headshots,
    ],
)
def test_sample_cards_match_reference(spark, sample_dir, cards, query):
    assert_matches_records(query(spark, sample_dir), cards)


def test_sample_violations_match_reference(spark, sample_dir, cards):
    assert_matches_records(
        roster.roster_constraint_check(spark, sample_dir),
        [
            {
                **card,
                **dict(zip(("column_name", "violation", "actual_length"), violation)),
            }
            for card in cards
            for violation in find_violations(card)
        ],
    )


def test_sample_chamber_counts_match_reference(spark, sample_dir, cards):
    pages = read_sample_rows(sample_dir, "roster_pages")
    expected = []
    for crawled_at, chamber in {
        (row["crawled_at"], chamber)
        for row in pages
        for chamber in (row["chamber"], None)
    }:
        page_ids = {
            row["page_id"]
            for row in pages
            if row["crawled_at"] == crawled_at and chamber in (None, row["chamber"])
        }
        members = [card for card in cards if card["page_id"] in page_ids]
        parties = [card["party_affiliation"] for card in members]
        expected.append(
            (
                crawled_at,
                chamber,
                len(page_ids),
                len(page_ids - {card["page_id"] for card in members}),
                len(members),
                parties.count("Republican"),
                parties.count("Democrat"),
                len({card["full_name"] for card in members}),
            )
        )
    assert_same_rows(
        roster.roster_chamber_counts(spark, sample_dir).collect(), expected
    )


def test_sample_upsert_matches_reference(spark, sample_dir, accepted_crawls):
    legislators = {
        row["full_name"]: row for row in read_sample_rows(sample_dir, "legislators")
    }
    for crawled_at, members in accepted_crawls.items():
        for card in members:
            new_record = {
                "id": max(row["id"] for row in legislators.values()) + 1,
                "created_at": crawled_at,
            }
            legislators.setdefault(card["full_name"], new_record).update(
                card,
                updated_at=crawled_at,
                next_election_year=crawled_at.year + crawled_at.year % 2,
            )
    assert_matches_records(
        roster.roster_upsert(spark, sample_dir), legislators.values()
    )


def test_sample_history_matches_reference(spark, sample_dir, accepted_crawls):
    history = {}
    for crawled_at, next_crawled_at in zip(
        accepted_crawls, [*list(accepted_crawls)[1:], None]
    ):
        for name, card in {
            card["full_name"]: card for card in accepted_crawls[crawled_at]
        }.items():
            versions = history.setdefault(name, [])
            is_contiguous = versions and versions[-1]["valid_to"] == crawled_at
            if not is_contiguous or any(
                versions[-1][column] != card[column] for column in roster.SEAT_COLUMNS
            ):
                reason = (
                    "changed" if is_contiguous else "returned" if versions else "joined"
                )
                versions.append(
                    {
                        **card,
                        "version": len(versions) + 1,
                        "valid_from": crawled_at,
                        "start_reason": reason,
                    }
                )
            versions[-1]["valid_to"] = next_crawled_at
    assert_matches_records(
        roster.roster_history(spark, sample_dir),
        [row for versions in history.values() for row in versions],
    )


def test_roster_stream_is_independent_of_page_arrival_order(
    spark, sample_dir, cards, tmp_path
):
    latest_by_name = {}
    for card in cards:
        if not list(find_violations(card)):
            row = latest_by_name.setdefault(
                card["full_name"], {"first_seen": card["crawled_at"], "sightings": 0}
            )
            row.update({name: card[name] for name in ("full_name", *LISTED_FIELDS)})
            row.update(last_seen=card["crawled_at"], sightings=row["sightings"] + 1)
    for _ in append_in_batches(
        tmp_path, roster_pages=read_sample_rows(sample_dir, "roster_pages")
    ):
        result_df = stream_roster_latest(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_records(result_df, latest_by_name.values())
    quarantine_df = Store(spark, str(tmp_path / "out/stream_roster_latest")).read(
        "quarantine"
    )
    assert quarantine_df.count() == sum(
        len(list(find_violations(card))) for card in cards
    )


def test_simple_tag_fast_path_matches_standard_parser():
    def parse_nodes(html):
        return [
            (node.tag, node.attributes, node.text, node.end)
            for node in parse_page(html).page
        ]

    fragments = [
        "<p>",
        "</p>",
        "<br>",
        "<br/>",
        "<P>",
        '<a href="x>" id="" id="2">',
        '<a href="&amp;">',
        "<a b=c>",
        "</a >",
        "<script>",
        "</script>",
        "<title>",
        "</title>",
        "<!--",
        "-->",
        "<",
        ">",
        '"',
        "&amp;",
        "&nbsp",
        "&",
        "x",
        "\n",
    ]
    rng = random.Random(1)
    pages = [
        FULL_CARD_HTML,
        *("".join(rng.choices(fragments, k=12)) for _ in range(5000)),
    ]
    with patch.object(_TreeBuilder, "parse_starttag", HTMLParser.parse_starttag):
        expected = list(map(parse_nodes, pages))
    assert list(map(parse_nodes, pages)) == expected
    with patch.object(HTMLParser, "parse_starttag", side_effect=AssertionError):
        assert parse_page('<p class="a">x &amp; y<br><b>z</b></p>').texts() == [
            "x & y",
            "z",
        ]
