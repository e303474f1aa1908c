"""Entity resolution for donor records (people and organizations) across the three eras.

Only the legacy source has donor ids, but they propagate to the live source through gifts that both
report. These labelled records show how spellings vary for one donor and between relatives or people
with the same name. A classifier is trained on them and applied to all eras.

A record is a distinct spelling of name and address. Two records are a potential match if their names
are equal, or are similar and share an address field. Records with the same name that agree on the same
address fields are equivalent to the classifier, so each such block gets one representative. It is
compared with the rest of its block and with the corresponding representative of every similar name.
This covers every potential match while keeping comparisons linear in a common name's record count.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rotunda.catalog import job
from rotunda.expressions import with_columns, named, struct_of
from rotunda.functions.places import zip5
from rotunda.functions.text import empty_to_null, substitute
from rotunda.models.learners import data_split, fit_logistic_regression
from rotunda.operators.dedup import keep_first
from rotunda.operators.graph import connected_components
from rotunda.operators.joins import lookup, split_by_candidate_keys
from rotunda.operators.shaping import union_by_name
from rotunda.operators.similarity import one_edit_keys
from rotunda.plans.funding.eras import Eras
from rotunda.plans.funding.ledger import OVERLAP_DATE_RANGE
from rotunda.plans.loads.archive import read_contributions
from rotunda.plans.loads.legacy import read_donations
from rotunda.plans.loads.live import read_transactions
from rotunda.session import stage
from rotunda.sources.store import open_job_store

# An organization's full name is stored in ``last_name``.
IDENTITY_COLUMNS = ("first_name", "last_name", "address", "city", "zip")
DONOR_FIELDS = (
    "to_pk_id",
    "date",
    "amount",
    "from_pk_id",
    "from_display_name",
    "from_entity_type",
    "from_address",
    "from_city",
    "from_zip",
)

# A first name is a nickname of another if they co-occur in at least this share of its households.
NICKNAME_SHARE = 0.25

_HOUSEHOLD_KEYS = ("last_name", "address")
_NAME_COLUMNS = ("first_name", "last_name")
_ADDRESS_COLUMN_SUBSETS = [
    subset
    for size in range(4)
    for subset in combinations(("address", "city", "zip"), size)
]
_NAME_SUFFIX_PATTERN = "JR|SR|II|III|IV"

# ``given`` is the first word of a first name, and ``middle`` the rest.
_COMPARISON_FEATURES = {
    "same_first": "a.given <=> b.given",
    "initial": "(a.given = left(b.given, 1)) != (b.given = left(a.given, 1))",
    "same_stem": "a.given != b.given AND left(a.given, 3) = left(b.given, 3)",
    "nickname": "a.given != b.given AND a.formal_name = b.formal_name",
    "other_middle": "NOT startswith(a.middle, b.middle) AND NOT startswith(b.middle, a.middle)",
    "same_last": "a.last_name = b.last_name",
    "same_address": "a.address = b.address",
    "same_zip": "a.zip = b.zip",
    "same_city": "a.city = b.city",
    "other_city": "a.city != b.city",
    "organization": "coalesce(a.given, b.given) IS NULL",
}

# Feature combinations assumed to be matches or non-matches. They are added to the labelled pairs in
# every fit and act as a prior: they dominate when labels are scarce and have little effect otherwise.
_SAME_ADDRESS_FEATURES = "same_address same_zip same_city"
PRIOR_EXAMPLES = {
    f"same_first same_last {_SAME_ADDRESS_FEATURES}": True,
    "same_first same_last same_address": True,
    "same_first same_last same_zip": True,
    "same_first same_last same_city": True,
    f"same_first {_SAME_ADDRESS_FEATURES}": True,
    f"initial same_last {_SAME_ADDRESS_FEATURES}": True,
    "nickname same_last same_address": True,
    "same_first same_last": False,
    "same_first same_last other_city": False,
    f"same_first same_last other_middle {_SAME_ADDRESS_FEATURES}": False,
    f"same_stem same_last {_SAME_ADDRESS_FEATURES}": False,
    "initial same_last same_city": False,
    "same_first same_city": False,
}


def _normalize_text(text: str) -> str:
    """Build an expression that upper-cases ``text``, strips punctuation and collapses whitespace."""
    normalized = substitute(
        f"upper(replace(replace({text}, '\\''), '’'))", r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return empty_to_null(f"trim({normalized})")


def _extract_raw_donors(sources: Eras) -> DataFrame:
    """Extract each row's donor fields. Where two sources overlap, ``gift`` holds recipient, day and amount."""

    def build_gift_key(recipient: str, day: str, amount: str) -> str:
        in_overlap = f"{recipient} IS NOT NULL AND {day} BETWEEN DATE '{OVERLAP_DATE_RANGE[0]}' AND DATE '{OVERLAP_DATE_RANGE[1]}'"
        return f"IF({in_overlap}, struct({recipient} AS recipient, {day} AS day, {amount} AS amount), NULL)"

    is_person = "coalesce(from_entity_type IN ('Individual', 'Self'), true) AND contains(from_display_name, ',')"
    return union_by_name(
        [
            sources.archive.select(
                named(
                    era="'archive'",
                    first_name="contr_first",
                    last_name="contr_last",
                    address="contr_mailing_address1",
                    city="contributor_city",
                    zip="contributor_zipcode",
                )
            ),
            sources.legacy.select(
                named(
                    era="'legacy'",
                    first_name=f"IF({is_person}, substring(from_display_name, instr(from_display_name, ',') + 1), NULL)",
                    last_name=f"IF({is_person}, split_part(from_display_name, ',', 1), from_display_name)",
                    address="from_address",
                    city="from_city",
                    zip="from_zip",
                    legacy_id="from_pk_id",
                    gift=build_gift_key("to_pk_id", "date(date)", "amount"),
                )
            ),
            sources.live.select(
                named(
                    era="'live'",
                    first_name="contributor_first_name",
                    last_name="coalesce(contributor_last_name, contributor_company_name)",
                    address="contributor_address_line1",
                    city="contributor_address_city",
                    zip="contributor_address_zip_code",
                    gift=build_gift_key(
                        "filing_entity_id", "transaction_date", "transaction_amount"
                    ),
                )
            ),
        ]
    )


def _match_cross_source_gifts(normalized_donors: DataFrame) -> DataFrame:
    """Map live spellings to a ``legacy_id`` using gifts that have exactly one donor in each of the two sources."""
    live_spelling = f"IF(era = 'live', {struct_of(IDENTITY_COLUMNS)}, NULL)"
    gifts = (
        normalized_donors.filter("gift IS NOT NULL")
        .groupBy("gift")
        .agg(
            *named(
                legacy_id=_single_value_or_null("legacy_id"),
                spelling=_single_value_or_null(live_spelling),
            )
        )
    )
    return gifts.filter("legacy_id IS NOT NULL AND spelling IS NOT NULL").selectExpr(
        "spelling.*", "legacy_id"
    )


def _single_value_or_null(value: str) -> str:
    """Build an aggregate that returns the group's value if it has exactly one distinct value, else null."""
    return f"IF(min({value}) = max({value}), min({value}), NULL)"


def donor_records(sources: Eras) -> DataFrame:
    """Return the distinct donor spellings in the three loaded tables, with row counts per era and ``legacy_id``."""
    raw_donors = _extract_raw_donors(sources).filter(
        "last_name IS NOT NULL OR gift IS NOT NULL"
    )
    normalized_donors = stage(
        with_columns(
            raw_donors.groupBy(*raw_donors.columns).count(),
            first_name=substitute(
                _normalize_text("first_name"),
                f"^({_NAME_SUFFIX_PATTERN}) (.+)",
                "$2 $1",
            ),
            zip=zip5("zip"),
            **{
                column: _normalize_text(column)
                for column in ("last_name", "address", "city")
            },
        )
    )
    return (
        union_by_name([normalized_donors, _match_cross_source_gifts(normalized_donors)])
        .filter("last_name IS NOT NULL")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            *named(
                **{
                    f"{era}_rows": f"sum(IF(era = '{era}', count, 0))"
                    for era in Eras._fields
                },
                named_rows="sum(count)",
                legacy_id=_single_value_or_null("legacy_id"),
            )
        )
    )


def learn_nicknames(records: DataFrame) -> DataFrame:
    """Infer which ``given`` names are nicknames and map each to its ``formal_name``.

    A household's ``head`` is its most frequent given name. A formal name is either the head or
    co-occurs with many different heads, while a nickname repeatedly co-occurs with the same one.
    """
    members = (
        records.filter("length(given) > 1 AND address IS NOT NULL")
        .groupBy(*_HOUSEHOLD_KEYS, "given")
        .agg(*named(rows="sum(named_rows)"))
    )
    household_heads = members.groupBy(*_HOUSEHOLD_KEYS).agg(
        *named(head="max(struct(rows, given)).given")
    )
    cooccurrences = (
        lookup(members, household_heads, _HOUSEHOLD_KEYS)
        .groupBy("given", "head")
        .count()
    )
    name_stats = cooccurrences.groupBy("given").agg(
        *named(
            usual="max(IF(given = head, NULL, struct(count, head)))",
            households="sum(count)",
        )
    )
    nicknames = name_stats.filter(f"usual.count - 2 >= {NICKNAME_SHARE} * households")
    return nicknames.selectExpr("given", "usual.head AS formal_name")


def _build_name_blocking_keys(records: DataFrame) -> DataFrame:
    """Return the blocking keys (``kin``) each ``name`` shares with another: formal name, stem, initial or typo.

    A name with ``seeks`` set probes its block, pairing with every other name in it. In a block keyed
    by initial, only single-letter given names probe.
    """

    def build_blocking_key(key_type: str, *parts: str, is_probe: str = "true") -> str:
        return f"struct(xxhash64('{key_type}', {', '.join(parts)}) AS kin, {is_probe} AS seeks)"

    given_name_keys = ", ".join(
        [
            build_blocking_key("formal", "formal_name", "last_name"),
            build_blocking_key("stem", "left(given, 3)", "last_name"),
            build_blocking_key(
                "initial", "left(given, 1)", "last_name", is_probe="length(given) = 1"
            ),
        ]
    )
    typo_keys = f"transform({one_edit_keys('last_name')}, wildcard -> {build_blocking_key('typo', 'wildcard', 'formal_name')})"
    names = records.select("name", "given", "formal_name", "last_name").distinct()
    name_keys = stage(
        names.selectExpr("name", f"inline(array({given_name_keys}) || {typo_keys})")
    )
    shared_keys = stage(
        name_keys.groupBy("kin")
        .agg(*named(shared="count(*) > 1 AND bool_or(seeks)"))
        .filter("shared")
    )
    candidates, _ = split_by_candidate_keys(name_keys, shared_keys, ["kin"])
    return lookup(candidates, shared_keys, ["kin"], "semi")


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate (``src``, ``dst``) candidate pairs, using block representatives to cover all potential matches."""
    address_keys = ", ".join(
        (
            f"IF({' OR '.join(f'{column} IS NULL' for column in subset)}, NULL, xxhash64({index}, {', '.join(subset)}))"
            if subset
            else "0L"
        )
        for index, subset in enumerate(_ADDRESS_COLUMN_SUBSETS)
    )
    weight_expr = (
        f"named_rows + xxhash64({', '.join(IDENTITY_COLUMNS)}) / 1e20D AS standing"
    )
    weighted = records.selectExpr(
        "node", "name", weight_expr, f"array({address_keys}) AS places"
    )
    block_members = weighted.selectExpr(
        "node", "name", "standing", "explode_outer(places) AS place"
    ).filter("place IS NOT NULL")
    representatives = stage(
        block_members.groupBy("name", "place").agg(
            *named(dst="max_by(node, standing)", size="count(*)")
        )
    )
    # Force a sort-merge join: Spark estimates one address key per record and would broadcast them all.
    shared_blocks = representatives.filter("size > 1").hint("merge")
    same_name_pairs = lookup(
        block_members, shared_blocks, ["name", "place"], "inner"
    ).selectExpr("node AS src", "dst")
    keyed_representatives = stage(
        lookup(
            representatives.filter("place != 0"),
            _build_name_blocking_keys(records),
            ["name"],
            "inner",
        )
    )
    probes = keyed_representatives.filter("seeks").selectExpr(
        "kin", "place", "dst AS src"
    )
    similar_name_pairs = lookup(
        keyed_representatives, probes, ["kin", "place"], "inner"
    ).select("src", "dst")
    pairs = union_by_name([same_name_pairs, similar_name_pairs]).filter("src != dst")
    return pairs.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    examples = ", ".join(
        struct_of(
            [
                *(
                    f"{name in active_features.split()} AS {name}"
                    for name in _COMPARISON_FEATURES
                ),
                f"{is_match} AS is_match",
            ]
        )
        for active_features, is_match in PRIOR_EXAMPLES.items()
    )
    return spark.range(0, 1, 1, 1).selectExpr(f"inline(array({examples}))")


def score_pairs(records: DataFrame) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) with ``match_probability``, and ``is_match`` where both have legacy ids.

    A fifth of the labelled pairs, chosen by donor, is held out as ``test``.
    """
    pairs = _generate_candidate_pairs(records)
    record_struct = struct_of(
        [
            "given",
            "middle",
            "formal_name",
            *IDENTITY_COLUMNS[1:],
            "legacy_id",
            "named_rows",
        ]
    )
    for endpoint, alias in (("src", "a"), ("dst", "b")):
        pairs = lookup(
            pairs,
            records.selectExpr(f"node AS {endpoint}", f"{record_struct} AS {alias}"),
            [endpoint],
        )
    pairs = stage(
        with_columns(
            pairs,
            **{
                name: f"coalesce({condition}, false)"
                for name, condition in _COMPARISON_FEATURES.items()
            },
            is_match="a.legacy_id = b.legacy_id",
            data_split=data_split(
                "is_match", "pmod(xxhash64(least(a.legacy_id, b.legacy_id)), 5) = 0"
            ),
        )
    )
    training_pairs = union_by_name(
        [
            pairs.filter("data_split = 'train'"),
            _build_prior_examples(records.sparkSession),
        ]
    )
    return with_columns(
        pairs,
        match_probability=fit_logistic_regression(
            training_pairs, list(_COMPARISON_FEATURES), "is_match"
        ),
    )


def _prune_ambiguous_links(links: DataFrame) -> DataFrame:
    """Link a partial name (an initial, or no middle name) only to its best match among more complete names.

    Otherwise M LEE would transitively merge MARY and MARK, and MARY LEE would merge MARY ANN and MARY JO.
    """

    def build_completeness_expr(alias: str) -> str:
        return f"struct(length({alias}.given) > 1 AS spelled_out, length({alias}.middle) AS middle)"

    oriented_links = with_columns(
        links,
        vague=f"CASE WHEN {build_completeness_expr('a')} < {build_completeness_expr('b')} THEN src WHEN {build_completeness_expr('b')} < {build_completeness_expr('a')} THEN dst END",
        fuller="IF(vague = src, b, a)",
    )
    order_by = ["match_probability DESC", "fuller.named_rows DESC", "fuller"]
    best_links = keep_first(
        oriented_links.filter("vague IS NOT NULL"), ["vague"], order_by
    )
    return union_by_name([oriented_links.filter("vague IS NULL"), best_links]).select(
        "src", "dst"
    )


def link_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with their donor's id, name and record count, plus precision and recall on test pairs."""
    nodes = stage(
        with_columns(
            records,
            node="monotonically_increasing_id()",
            name=f"xxhash64({', '.join(_NAME_COLUMNS)})",
            given="substring_index(first_name, ' ', 1)",
            middle=empty_to_null("substring(first_name, length(given) + 2)"),
        )
    )
    with_formal_names = with_columns(
        lookup(nodes, learn_nicknames(nodes), ["given"]),
        formal_name="coalesce(formal_name, given)",
    )
    pairs = with_columns(
        score_pairs(stage(with_formal_names)), linked="match_probability >= 0.5"
    )
    components = connected_components(
        stage(_prune_ambiguous_links(pairs.filter("linked")))
    )
    clustered = stage(
        with_columns(
            nodes.join(components, "node", "left"),
            component="coalesce(component, node)",
        )
    )
    donors = clustered.groupBy("component").agg(
        *named(
            usual=f"max({struct_of(['named_rows', *IDENTITY_COLUMNS])})",
            donor_id=f"md5(to_json(min({struct_of(IDENTITY_COLUMNS)})))",
            donor_records="count(*)",
        )
    )
    linked_records = lookup(clustered, donors, ["component"]).selectExpr(
        *IDENTITY_COLUMNS,
        *(f"{era}_rows" for era in Eras._fields),
        "legacy_id",
        "donor_id",
        "concat_ws(' ', usual.first_name, usual.last_name) AS donor_name",
        "donor_records",
    )
    metrics = pairs.filter("data_split = 'test'").agg(
        *named(
            test_pairs="count(*)",
            precision="try_divide(count_if(linked AND is_match), count_if(linked))",
            recall="try_divide(count_if(linked AND is_match), count_if(is_match))",
        )
    )
    return linked_records, metrics


def read_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Eras:
    """Read the three loaded source tables, which still include donor addresses."""
    return Eras(
        read_contributions(spark, data_dir, out_dir),
        read_donations(spark, data_dir, out_dir, DONOR_FIELDS),
        read_transactions(spark, data_dir, out_dir),
    )


@job
def donor_record_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one donor id for all spellings of a donor across the eras, with test precision and recall."""
    linked_records, metrics = link_records(
        donor_records(read_sources(spark, data_dir, out_dir))
    )
    with open_job_store(spark, out_dir, "donor_record_linkage").commit() as transaction:
        transaction.replace_all(records=linked_records, quality=metrics)
        return transaction.read("records")
