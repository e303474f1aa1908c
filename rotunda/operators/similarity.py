"""Exact similarity joins that scale with the number of matches rather than the number of possible pairs."""

from itertools import count

from pyspark.sql import DataFrame

from rotunda.expressions import with_columns, named
from rotunda.operators.joins import lookup
from rotunda.operators.shaping import union_by_name
from rotunda.session import materialize, stage

# Number of hash buckets used to break ties between tokens of equal frequency.
_TIE_CLASSES = 64


def one_edit_keys(text: str) -> str:
    """Return SQL for blocking keys that two distinct strings share if and only if their edit distance is 1.

    Each key hashes the string with a wildcard either replacing a character or inserted between characters.
    """

    def wildcard_hashes(width: int) -> str:
        hash_expr = (
            f"xxhash64(cut, left({text}, cut), substring({text}, cut + {1 + width}))"
        )
        return f"transform(sequence(0, greatest(length({text}) - {width}, 0)), cut -> {hash_expr})"

    return f"concat({wildcard_hashes(1)}, {wildcard_hashes(0)})"


def one_edit_pairs(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the distinct pairs of strings, one from each DataFrame, with an edit distance of exactly 1.

    Each string explodes into two keys per character, but Spark's size estimate assumes one row per string. The
    merge hint forces a sort-merge join so Spark does not broadcast a table dozens of times larger than estimated.
    """
    left_keys, right_keys = (
        df.selectExpr(column)
        .distinct()
        .selectExpr(column, f"explode({one_edit_keys(column)}) AS _wildcard")
        for df, column in (
            (left.dropna(subset=left_col), left_col),
            (right.dropna(subset=right_col), right_col),
        )
    )
    candidates = left_keys.join(right_keys.hint("merge"), "_wildcard").selectExpr(
        left_col, right_col
    )
    return candidates.filter(
        f"{left_col} != {right_col} AND levenshtein({left_col}, {right_col}, 1) = 1"
    ).distinct()


def jaccard_pairs(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` must contain distinct (``owner``, ``token``) rows and is scanned several times. The result has
    columns ``owner_a``, ``owner_b``, ``shared`` and ``similarity``, with ``owner_a < owner_b``. Identical sets
    are deduplicated before the search, so duplicates add no cost until the output pairs are expanded.
    """
    set_hashes = members.groupBy("owner").agg(
        *named(
            size="count(*)",
            low="bit_xor(xxhash64(token))",
            high="bit_xor(xxhash64(1, token))",
        )
    )
    owners = materialize(
        set_hashes.filter(f"size >= {min_size}").selectExpr(
            "owner", "size", "struct(size, low, high) AS signature"
        )
    )
    unique_sets = owners.groupBy("signature", "size").agg(
        *named(owner="min(owner)", copies="count(*)")
    )
    tokens = materialize(
        lookup(members, unique_sets, ["owner"], "inner").selectExpr(
            "signature", "token"
        )
    )
    overlaps = _count_shared_tokens(
        _generate_candidate_pairs(tokens, threshold), tokens
    )
    duplicates = unique_sets.filter("copies > 1").selectExpr(
        "signature AS small", "signature AS large", "size AS shared"
    )
    scored_df = with_columns(
        union_by_name([overlaps, duplicates]),
        similarity="shared / (small.size + large.size - shared)",
    )
    pairs = scored_df.filter(f"similarity >= {threshold}D")
    for side in ("small", "large"):
        pairs = lookup(
            pairs,
            owners.selectExpr(f"signature AS {side}", f"owner AS {side}_owner"),
            [side],
            "inner",
        )
    return pairs.filter("small != large OR small_owner < large_owner").selectExpr(
        "least(small_owner, large_owner) AS owner_a",
        "greatest(small_owner, large_owner) AS owner_b",
        "shared",
        "similarity",
    )


def _generate_candidate_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs with prefix and positional filtering (Xiao et al., WWW 2008), rarest tokens first.

    Two sets can only be similar if both have enough tokens remaining from their first shared token onward.
    Very frequent tokens sort last in every set, so they generate no candidates. Positions are computed per
    frequency bucket, so the window runs over a histogram of each set rather than all of its tokens.
    """
    frequencies = (
        tokens.groupBy("token")
        .agg(*named(frequency="count(*)"))
        .filter("frequency > 1")
    )
    ranked_tokens = with_columns(
        lookup(tokens, frequencies, ["token"], "inner"),
        rarity=f"frequency * {_TIE_CLASSES} + pmod(xxhash64(token), {_TIE_CLASSES})",
    )
    suffix_lengths = (
        ranked_tokens.groupBy("signature", "rarity")
        .count()
        .selectExpr(
            "signature",
            "rarity",
            "sum(count) OVER (PARTITION BY signature ORDER BY rarity DESC) AS rest",
        )
    )
    bound = f"{threshold * (1 - 1e-12)}D"
    positions = lookup(ranked_tokens, suffix_lengths, ["signature", "rarity"], "inner")
    positions = stage(
        positions.selectExpr("signature", "struct(rarity, token) AS last", "rest")
    )
    probes = _refine_skewed_probes(
        _build_prefix_probes(with_columns(positions, parent="0L"), 1, bound),
        positions,
        bound,
    )
    small_probes = probes.filter("is_small").selectExpr(
        "path", "signature AS small", "reach AS small_reach"
    )
    large_probes = probes.selectExpr(
        "path", "signature AS large", "reach AS large_reach"
    )
    positional_filter = f"least(small_reach, large_reach) >= {bound} / (1 + {bound}) * (small.size + large.size)"
    pairs = lookup(small_probes, large_probes, ["path"], "inner").filter(
        f"small < large AND {positional_filter}"
    )
    return pairs.select("small", "large").distinct()


def _build_prefix_probes(extensions: DataFrame, depth: int, bound: str) -> DataFrame:
    """Index each set by every prefix (``path``) of ``depth`` tokens that could start its overlap with a similar set.

    ``reach`` is an upper bound on that overlap. The smaller set in a pair must share a larger fraction of its tokens.
    """
    min_overlap = f"2 * {bound} / (1 + {bound}) * signature.size"
    return (
        with_columns(extensions, reach=f"{depth - 1} + rest")
        .filter(f"reach >= {bound} * signature.size")
        .selectExpr(
            "signature",
            "last",
            "reach",
            "parent",
            "xxhash64(parent, last.token) AS path",
            f"reach >= {min_overlap} AS is_small",
            f"{depth} >= {min_overlap} AS is_enough",
        )
    )


def _refine_skewed_probes(
    probes: DataFrame, positions: DataFrame, bound: str
) -> DataFrame:
    """Extend skewed prefixes with the next shared token wherever that reduces the number of candidate pairs.

    When all sets consist of the same frequent tokens, even their rarest token is a hot key, but a combination
    of two or three is selective. Similar sets also share the longer prefix, so no matches are lost.
    """
    pair_count_expr = "count_if(is_small) * count(*)"
    final_probes = []
    for depth in count(2):
        costs = probes.groupBy("path").agg(
            *named(
                pairs=pair_count_expr,
                steps=f"sum((1 - {bound}) * signature.size + {depth})",
                is_final="bool_or(is_enough)",
            )
        )
        hot_paths = stage(
            costs.filter("pairs > steps AND NOT is_final").select("path", "pairs")
        )
        if hot_paths.isEmpty():
            return union_by_name([*final_probes, probes])
        parents = lookup(probes, hot_paths, ["path"], "semi").selectExpr(
            "signature", "path AS parent", "last AS before"
        )
        extensions = lookup(
            parents,
            positions.filter(f"{depth - 1} + rest >= {bound} * signature.size"),
            ["signature"],
            "inner",
        )
        child_probes = stage(
            _build_prefix_probes(extensions.filter("last > before"), depth, bound)
        )
        child_costs = (
            child_probes.groupBy("parent", "path")
            .agg(*named(left=pair_count_expr))
            .selectExpr("parent AS path", "left")
        )
        gains = (
            union_by_name([hot_paths, child_costs])
            .groupBy("path")
            .agg(*named(gain="sum(pairs) - coalesce(sum(left), 0)"))
        )
        paths_to_extend = stage(gains.filter("gain > 0").select("path"))
        final_probes.append(lookup(probes, paths_to_extend, ["path"], "anti"))
        probes = lookup(
            child_probes, paths_to_extend.toDF("parent"), ["parent"], "semi"
        )


def _count_shared_tokens(candidates: DataFrame, tokens: DataFrame) -> DataFrame:
    small_tokens = lookup(
        tokens.selectExpr("signature AS small", "token"), candidates, ["small"], "inner"
    )
    shared_tokens = small_tokens.join(
        tokens.selectExpr("signature AS large", "token"), ["large", "token"]
    )
    return shared_tokens.groupBy("small", "large").agg(*named(shared="count(*)"))
