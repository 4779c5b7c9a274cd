"""Set similarity self-join with a Jaccard threshold, using prefix filtering (Xiao et al., 2008).

Identical sets are deduplicated, then each set's members are sorted by ascending frequency. The position of the first
common member bounds the overlap of two sets, so it must be in both prefixes. This filter is applied to distinct
*prefix keys* (member, set size, position) before any sets are paired.
Frequent members sort last, so they only generate candidates for sets with few other members.

Sets are stored as one row per member and never collected into arrays, and every join salts its hot keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.partitioning import fan_out, look_up
from supplycast.operators.ranking import with_position
from supplycast.sources.storage import materialize

_PREFIX_COLUMNS = ["member", "size", "place"]


def _meets_threshold_sql(
    overlap: str, threshold: Fraction, size_a: str = "size_a", size_b: str = "size_b"
) -> str:
    """Build the Jaccard predicate with integer arithmetic, so a similarity exactly at the threshold passes."""
    return f"({overlap}) * {threshold.denominator}L >= ({size_a} + {size_b} - ({overlap})) * {threshold.numerator}L"


def _suffix_columns(rows: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def _group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Map each ``owner`` to a canonical ``set`` ID: the smallest owner with the same 128-bit digest of summed member hashes."""
    digest_columns = {
        f"digest_{seed}": f"sum(CAST(xxhash64({seed}, member) AS DECIMAL(28)))"
        for seed in (0, 1)
    }
    digests = materialize(
        memberships.groupBy("owner").agg(
            *to_aliased_columns(digest_columns, size="count(*)")
        )
    )
    canonical_ids = digests.groupBy(*digest_columns, "size").agg(
        *to_aliased_columns(set="min(owner)")
    )
    return materialize(
        look_up(digests, canonical_ids, [*digest_columns, "size"], "inner").select(
            "owner", "set", "size"
        )
    )


def rank_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Add each member's zero-based position (``place``) in its set by ascending frequency, and the set's ``size``."""
    frequencies = sets.groupBy("member").agg(*to_aliased_columns(uses="count(*)"))
    ranked_members = with_position(
        look_up(sets, frequencies, ["member"], "inner"), ["uses", "member"], by=["set"]
    )
    return materialize(
        ranked_members.selectExpr(
            "set", "member", "group_size AS size", "position AS place"
        )
    )


def generate_candidate_pairs(
    ranked_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs, smaller set first, with one row per possible first common member."""
    prefixes = ranked_members.filter(
        _meets_threshold_sql("size - place", threshold, "size", "size - place")
    )
    prefix_keys = materialize(prefixes.select(_PREFIX_COLUMNS).distinct())
    max_overlap = "least(size_a - place_a, size_b - place_b)"
    matches = fan_out(
        _suffix_columns(prefix_keys, "a", "member"),
        _suffix_columns(prefix_keys, "b", "member"),
        ["member"],
    )
    matches = matches.filter(
        f"size_a <= size_b AND {_meets_threshold_sql(max_overlap, threshold)}"
    )
    for side in "ab":
        matches = fan_out(
            matches,
            _suffix_columns(prefixes, side, "member"),
            ["member", f"size_{side}", f"place_{side}"],
        )
    return matches.filter("size_a < size_b OR set_a < set_b").select(
        "set_a", "set_b", "size_a", "size_b"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each pair's overlap by looking up the smaller set's members in the larger, then apply the threshold."""
    candidate_members = fan_out(
        candidates.distinct(), _suffix_columns(sets, "a", "member"), ["set_a"]
    )
    shared_members = look_up(
        candidate_members,
        _suffix_columns(sets, "b", "member"),
        ["set_b", "member"],
        "inner",
    )
    return (
        shared_members.groupBy(candidates.columns)
        .agg(*to_aliased_columns(n_shared="count(*)"))
        .filter(_meets_threshold_sql("n_shared", threshold))
    )


def find_similar_sets(
    rows: DataFrame, owner: str, member: str, threshold: float
) -> DataFrame:
    """Return all pairs ``owner_a`` < ``owner_b`` whose member sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``size_a`` and ``size_b`` are the set sizes, and ``n_shared`` is the intersection size. Duplicate rows
    and rows with a null owner or member are ignored.
    """
    if not 0 < threshold <= 1:
        raise SettingError(f"threshold must be above 0 and at most 1, not {threshold}.")
    min_similarity = max(
        Fraction(threshold).limit_denominator(10**9), Fraction(1, 10**9)
    )
    memberships = materialize(
        rows.select(to_aliased_columns(owner=owner, member=member)).dropna().distinct()
    )
    owners = _group_identical_sets(memberships)
    distinct_sets = owners.filter("owner = set")
    ranked_members = rank_members_by_frequency(
        materialize(
            look_up(memberships, distinct_sets, ["owner"], "inner").select(
                "set", "member"
            )
        )
    )

    matches = _verify_candidates(
        generate_candidate_pairs(ranked_members, min_similarity),
        ranked_members.select("set", "member"),
        min_similarity,
    )
    matches = matches.union(distinct_sets.select("set", "set", "size", "size", "size"))
    for side in "ab":
        matches = fan_out(
            _suffix_columns(owners.drop("size"), side), matches, [f"set_{side}"]
        )
    a, b = (
        f"named_struct('owner', owner_{side}, 'size', size_{side})" for side in "ab"
    )
    pairs = matches.filter("set_a != set_b OR owner_a < owner_b")
    return with_columns(pairs, a=f"least({a}, {b})", b=f"greatest({a}, {b})").select(
        *to_aliased_columns(
            owner_a="a.owner", owner_b="b.owner", size_a="a.size", size_b="b.size"
        ),
        *to_aliased_columns(
            n_shared="n_shared", similarity="n_shared / (a.size + b.size - n_shared)"
        ),
    )
