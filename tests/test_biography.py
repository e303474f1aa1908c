"""Test biography matching: every outcome on synthetic pages, and sample data against a Python reference."""

import csv
import re
from collections import Counter
from datetime import datetime
from html import unescape
from pathlib import Path

import pytest

from rotunda.functions import prose
from rotunda.functions.dates import MONTH_NAMES
from rotunda.functions.places import STATE_NAMES
from rotunda.plans.people import biography
from rotunda.plans.people.biography_sql import SEARCH_WORKLIST
from rotunda.plans.people.crosscheck import crosscheck, research_biography_crosscheck
from rotunda.sources.store import open_job_store
from rotunda.streaming.people import stream_biography_matches
from tests.support import (
    assert_same_rows,
    append_in_batches,
    append_raw_file,
    make_legislator,
    make_raw_table,
    rows_of,
    run_sql,
    read_sample_rows,
    stopping_before_commit,
    unreadable,
)

WIKI_BASE_URL = "https://en.encyclopedia.example/wiki/"


def make_fetch_record(fetch_id, title, html=None, status=200, error=None, day=1):
    return {
        "fetch_id": fetch_id,
        "url": WIKI_BASE_URL + title,
        "fetched_at": datetime(2026, 1, day),
        "status_code": status,
        "html": html,
        "fetch_error": error,
    }


def test_enrichment_report_has_note_for_each_outcome(spark):
    titles = ["Late", "Unfetched", "Timeout", "Gone", "Other", "Stub", "Lee", "Lee"]
    legislators = [
        make_legislator(i, "A. B." if i == 7 else 'Al "Ace" Lee') for i in range(8)
    ]
    hits = [
        {
            "legislator_id": i,
            "hit_rank": 6 if title == "Late" else 5,
            "href": WIKI_BASE_URL + title,
            "snippet": snippet,
        }
        for i, title in enumerate(titles)
        for snippet in ["born 1950" if title == "Gone" else None] * 2
    ]
    fetches = [
        make_fetch_record(1, "Timeout", error="timed out"),
        make_fetch_record(3, "Gone", "Lee"),
        make_fetch_record(2, "Gone", "Lee", 404, day=2),
        make_fetch_record(
            4,
            "Other",
            "<script>Lee</script><!-- Lee -->" + "x" * 1998 + "Lee born 1960",
        ),
        make_fetch_record(5, "Stub"),
        make_fetch_record(6, "Stub", f"<b>L</b>&#69;&#{'0' * 5000}69;"),
        make_fetch_record(7, "Lee", "Lee (born 1961), born in Ohio"),
    ]
    input_dfs = (
        make_raw_table(spark, *table)
        for table in (
            ("legislators", legislators),
            ("search_hits", hits),
            ("fetched_pages", fetches),
        )
    )
    assert rows_of(
        biography.build_enrichment_report(biography.match_biographies(*input_dfs)),
        "id",
        "birth_year",
        "notes",
    ) == [
        (0, None, "No Wikipedia page found"),
        (1, None, "Error: not fetched"),
        (2, None, "Error: timed out"),
        (3, 1950, "Page fetch failed: 404"),
        (4, None, "Page found but may be wrong person"),
        (5, None, "Page found but no target data extracted"),
        (6, 1961, "Found: birth_year, birthplace"),
        (7, None, "Page found but may be wrong person"),
    ]


def test_website_extraction_uses_only_first_link_per_element(spark):
    external_links_html = (
        '<ul><li>official<a href="http://early"></ul><span id="External_links"></span>'
    )
    cases = {
        '<tr><th><b>Website</b></th><th>x</th><td><a href="http://a?x&amp;y"></td>': (
            "http://a?x&y",
            "infobox",
        ),
        '<th>Website<br></th><td><a href="http://a"></td>': (None, None),
        '<th>WEBSITE</th><td><a href="http://a"></td>': (None, None),
        '<tr><th>Website</th></tr><td><a href="http://a"></td>': (None, None),
        '<th>Website</th><td><a></a><a href="http://a"></a></td><th>website</th><td><a href="http://b">': (
            "http://b",
            "infobox",
        ),
        external_links_html
        + '<ul><li>Blog<a href="http://a"></li><li>CAMPAIGN<a href="http://b"></li></ul>': (
            "http://b",
            "external_links",
        ),
        external_links_html
        + '<ul></ul><ul><li>Official<a href="http://a"></li></ul>': (None, None),
    }
    pages = make_raw_table(
        spark,
        "fetched_pages",
        [make_fetch_record(i, "Page", html) for i, html in enumerate(cases)],
    )
    actual = rows_of(
        biography.extract_biography_fields(pages),
        "fetch_id",
        "website.href",
        "website.section",
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    "found, total, percent", [(23, 40, 57), (1, 8, 12), (3, 8, 38), (0, 0, None)]
)
def test_coverage_percentages_round_half_to_even(spark, found, total, percent):
    report = spark.range(total).selectExpr(
        f"id < {found} AS has_page",
        *(f"NULL AS {name}" for name in biography.BIOGRAPHY_FIELDS),
    )
    assert ("has_page", total, found, percent) in rows_of(
        biography.measure_coverage(report)
    )


def extract_first_matches(patterns, text, group):
    return [
        match[group].strip()
        for pattern in patterns
        if (match := re.search(pattern, text or ""))
    ]


def birth_year(text):
    year_matches = (
        re.findall(prose.BIRTH_YEAR_PATTERN, phrase)
        for phrase in extract_first_matches(prose.BIRTH_DATE_PATTERNS, text, 0)
    )
    return next((int(years[0]) for years in year_matches if years), None)


def parse_expected_fields(html, text):
    """Extract the expected biography fields in plain Python. Assumes the HTML template of the sample pages."""
    places = [
        next((state for state in STATE_NAMES if state.lower() in place.lower()), place)
        for place in extract_first_matches(prose.BIRTHPLACE_PATTERNS, text, 1)
        if not place.startswith(MONTH_NAMES)
    ]
    words = re.findall(r"\w+", text[:3000].lower())
    (min_count, _), (max_count, inferred_gender) = sorted(
        [
            (sum(map(words.count, ("he", "his", "him"))), "Male"),
            (sum(map(words.count, ("she", "her", "hers"))), "Female"),
        ]
    )
    labels = [
        label.title()
        for label in extract_first_matches([prose.GENDER_PATTERN], text, 1)
    ]
    list_items = re.findall(
        "(?s)<li>.*?</li>",
        html.partition('id="External_links"')[2].partition("</ul>")[0],
    )
    elements = [
        ("infobox", cell) for cell in re.findall("[Ww]ebsite</th><td>(.*?)</td>", html)
    ] + [
        ("external_links", item)
        for item in list_items
        if re.search("(?i)official|website|campaign", re.sub("<.*?>", "", item))
    ]
    websites = [
        (unescape(href), section)
        for section, element in elements
        for href in re.findall('href="(.*?)"', element)[:1]
        if href.startswith("http")
    ]
    return {
        "page_year": birth_year(text),
        "birthplace": next((place for place in places if 4 <= len(place) <= 59), None),
        "gender": (
            labels[0]
            if labels
            else inferred_gender if max_count >= 3 and max_count > min_count else None
        ),
        "religion": next(
            (
                match
                for match in extract_first_matches(prose.RELIGION_PATTERNS, text, 1)
                if 3 <= len(match) <= 79
            ),
            None,
        ),
        **dict(zip(("official_website", "site_in"), websites[0] if websites else ())),
    }


def get_expected_outcome(fetch, surname):
    if not fetch or fetch["fetch_error"] is not None or fetch["status_code"] is None:
        return {
            "outcome": "error",
            "detail": fetch and fetch["fetch_error"] or "not fetched",
        }
    if fetch["status_code"] != 200:
        return {"outcome": "fetch_failed", "detail": str(fetch["status_code"])}
    text = unescape(
        re.sub(
            "(?s)<!--.*?-->|<script>.*?</script>|<style>.*?</style>|<[^>]*>",
            "",
            fetch["html"] or "",
        )
    )
    if surname not in text[:2000].lower():
        return {"outcome": "wrong_person"}
    return {"outcome": "verified", **parse_expected_fields(fetch["html"], text)}


@pytest.fixture(scope="module")
def surnames(sample_dir):
    _, rows = run_sql(sample_dir, f"SELECT id, clean_name FROM ({SEARCH_WORKLIST})")
    return {legislator_id: name.split()[-1].lower() for legislator_id, name in rows}


@pytest.fixture(scope="module")
def top_hits(sample_dir):
    hits = {
        (hit["legislator_id"], hit["hit_rank"]): hit
        for hit in read_sample_rows(sample_dir, "search_hits")
    }
    return [
        hit
        for (_, rank), hit in sorted(hits.items())
        if rank <= 5 and biography.ARTICLE_PREFIX in (hit["href"] or "")
    ]


@pytest.fixture(scope="module")
def people(sample_dir, surnames, top_hits):
    fetches = sorted(
        read_sample_rows(sample_dir, "fetched_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )
    latest_by_url = {fetch["url"]: fetch for fetch in fetches}
    expected_records = []
    for person in read_sample_rows(sample_dir, "legislators"):
        hit = next(
            (hit for hit in top_hits if hit["legislator_id"] == person["id"]), {}
        )
        fields = (
            get_expected_outcome(latest_by_url.get(hit["href"]), surnames[person["id"]])
            if hit
            else {"outcome": "no_hit"}
        )
        snippet_year = birth_year(hit.get("snippet"))
        year = snippet_year or fields.get("page_year")
        expected_records.append(
            {
                **person,
                **fields,
                "wikipedia_url": hit.get("href"),
                "snippet": hit.get("snippet"),
                "birth_year": year,
                "year_in": year and ("snippet" if snippet_year else "page"),
                "has_page": fields["outcome"] == "verified",
                "is_state": fields.get("birthplace") in STATE_NAMES,
            }
        )
    return expected_records


@pytest.mark.parametrize(
    "query, only_verified, found_in",
    [
        (biography.biography_page_match, False, None),
        (biography.biography_birth_years, False, "year_in"),
        (biography.biography_birthplaces, True, None),
        (biography.biography_gender_religion, True, None),
        (biography.biography_websites, True, "site_in"),
    ],
)
def test_sample_fields_match_reference(
    spark, sample_dir, people, query, only_verified, found_in
):
    result = query(spark, sample_dir)
    columns = [found_in if name == "found_in" else name for name in result.columns]
    assert_same_rows(
        result.collect(),
        [
            map(person.get, columns)
            for person in people
            if person["has_page"] or not only_verified
        ],
    )


def test_sample_report_and_coverage_match_reference(
    spark, sample_dir, people, tmp_path
):
    report = biography.biography_enrichment(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        report.drop("notes").collect(),
        [map(person.get, report.columns[:-1]) for person in people],
    )

    store = open_job_store(spark, str(tmp_path), "biography_enrichment")
    csv_files = sorted(Path(store.folders("report")[0]).glob("*.csv"))
    csv_rows = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert list(csv_rows[0]) == report.columns
    assert [(row["chamber"], row["full_name"]) for row in csv_rows] == sorted(
        (person["chamber"], person["full_name"]) for person in people
    )

    counts = {
        name: sum(bool(person.get(name)) for person in people)
        for name in ("has_page", *biography.BIOGRAPHY_FIELDS)
    }
    expected = sorted(
        (name, len(people), count, round(count / len(people) * 100))
        for name, count in counts.items()
    )
    assert (
        rows_of(store.read("coverage"))
        == rows_of(biography.biography_coverage_report(spark, sample_dir))
        == expected
    )


def test_stream_joins_out_of_order_hits_and_pages(
    spark, sample_dir, surnames, top_hits, tmp_path
):
    fetches = read_sample_rows(sample_dir, "fetched_pages")
    append_raw_file(
        tmp_path, "legislators", read_sample_rows(sample_dir, "legislators")
    )
    for _ in append_in_batches(
        tmp_path,
        search_hits=read_sample_rows(sample_dir, "search_hits"),
        fetched_pages=fetches,
    ):
        result = stream_biography_matches(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        result.collect(),
        [
            (
                hit["legislator_id"],
                hit["hit_rank"],
                fetch["fetch_id"],
                fetch["url"],
                fetch["status_code"],
                get_expected_outcome(fetch, surnames[hit["legislator_id"]])["outcome"]
                == "verified",
            )
            for hit in top_hits
            if hit["legislator_id"] in surnames
            for fetch in fetches
            if fetch["url"] == hit["href"]
        ],
    )


def test_stream_joins_hot_url_from_salted_state_across_restarts(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    legislator_ids = range(3000)
    hits = [
        {"legislator_id": i, "hit_rank": 1, "href": WIKI_BASE_URL + "List"}
        for i in legislator_ids
    ]
    append_raw_file(
        tmp_path,
        "legislators",
        [
            make_legislator(i, f"{i} {'Lee' if i % 3 else 'Kim'}")
            for i in legislator_ids
        ],
    )
    append_raw_file(tmp_path, "search_hits", hits[:2000])
    append_raw_file(
        tmp_path,
        "fetched_pages",
        [{**make_fetch_record(1, "List", "Lee"), "url": "https://elsewhere.example"}],
    )
    assert stream_biography_matches(*job_args).isEmpty()
    append_raw_file(tmp_path, "fetched_pages", [make_fetch_record(2, "List", "Lee")])
    with stopping_before_commit("stream_biography_matches"):
        stream_biography_matches(*job_args)
    assert stream_biography_matches(*job_args).count() == 2000
    append_raw_file(tmp_path, "search_hits", hits[1000:])
    with unreadable(tmp_path, "fetched_pages.parquet"), unreadable(
        tmp_path, "matches/*"
    ):
        matches = stream_biography_matches(*job_args)
    assert rows_of(matches, "legislator_id", "verified") == [
        (i, i % 3 > 0) for i in legislator_ids
    ]
    hit_state, page_state = (
        spark.read.load(
            f"{job_args[2]}/stream_biography_matches/_stream",
            "statestore",
            joinSide=side,
        )
        for side in ("left", "right")
    )
    assert set(rows_of(page_state, "value.fetch_id")) == {(2,)}
    assert max(rows_of(hit_state.groupBy("key").count(), "count")) < (
        len(legislator_ids) // 5,
    )


def test_sample_research_mostly_agrees_with_verified_pages(spark, sample_dir):
    verdict_counts = Counter(
        row[-1] for row in research_biography_crosscheck(spark, sample_dir).collect()
    )
    assert verdict_counts.total() == 3 * len(
        read_sample_rows(sample_dir, "legislators")
    )
    assert (
        verdict_counts["agree"] > verdict_counts["conflict"]
        and verdict_counts["fillable"]
    )


def test_crosscheck_uses_only_verified_pages(spark):
    fields_ddl = "birth_year int, birthplace string, wikipedia_url string"
    research = spark.createDataFrame(
        [(1, 1950, "Ely, nevada", None), (2, 1950, None, None)],
        f"legislator_id long, {fields_ddl}",
    )
    matches = spark.createDataFrame(
        [
            (1, "Al Lee", "verified", 1951, "Nevada", WIKI_BASE_URL),
            (2, "Bo Kim", "wrong_person", 1950, None, WIKI_BASE_URL),
        ],
        f"id long, full_name string, outcome string, {fields_ddl}",
    )
    assert [verdict for *_, verdict in rows_of(crosscheck(research, matches))] == [
        "conflict",
        "agree",
        "fillable",
        "unconfirmed",
        "unknown",
        "unknown",
    ]
