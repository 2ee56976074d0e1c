"""Each item's exact best matches by shared groups, without pairing up the members of large groups.

Items are users who share friends, or servers that share members. Counting through every group
would cost the square of its size, which one hub makes impossible. So there are two kinds of group:

- Through an ordinary group, each member meets the others, of whom there are few.
- Hubs become bits in a mask per item. Inside a hub, members that agree on all larger hubs are
  interchangeable, so only these classes are compared, and each class offers just its first few
  members. The largest hub is a single class.

Nothing is lost. A pair that shares an ordinary group is counted there, and its masks add the hubs.
A pair that shares only hubs gets its exact count inside the smallest of them, where all other
counts are too low or exact, so a true best match is always among the first few.

Where many hubs overlap, nearly every member is a class of its own. Each item then first meets a few
likely partners, and the k-th best of their scores is a floor that its best matches must reach.
Inside a hub, a pair can share no more than that hub and the larger ones, so only classes with
enough of those, and of a fitting size, are compared at all. That is done in tiles of bounded size.

The masks have room for the ``MAX_HUBS`` largest groups. Any further ones are treated as ordinary,
which is just as exact; none of them can hold as much as a thousandth of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildbook.distributed.ordered import top_k
from guildbook.distributed.workspace import materialize, materialize_with_metrics
from guildbook.functions.expressions import (
    literal,
    named_columns,
    is_in,
    union_all,
    with_columns,
)

MIN_HUB_SIZE = 256
MAX_HUBS = 1024
# Shortlists grow this much at a time for the items that had to pass over most of theirs.
DEPTH_GROWTH_FACTOR = 8
# So few hubs make so few classes that floors are not worth finding.
FEW_HUBS_THRESHOLD = 6
# Likely partners have the same first so many hubs, each time in another random order of the hubs.
SIMILARITY_LEVELS = (1, 2, 3, 3, 4, 4, 5, 5, 6, 7)
TILE_ROWS = 256
_WORD_BITS = 64
_PAIR_COLUMNS = ("item", "other", "size", "other_size")


def find_top_matches(
    members: DataFrame,
    k: int,
    jaccard: bool = False,
    excluded: DataFrame | None = None,
    smallest_hub: int = MIN_HUB_SIZE,
) -> DataFrame:
    """For each ``item``, its k best ``other`` items, with ``rank``, ``n_shared`` and ``score``.

    ``members`` holds distinct pairs of ``item`` and ``group_id`` and is read several times. The
    score is the number of shared groups or, with ``jaccard``, that number over the number of groups
    of either item. Ties go to the smaller id. Pairs of ``item`` and ``other`` in ``excluded`` are
    passed over.
    """
    sizes = members.groupBy("group_id").count().filter(f"count >= {smallest_hub}")
    largest = (
        sizes.orderBy(["count", "group_id"], ascending=False).limit(MAX_HUBS).collect()
    )
    hubs = tuple(row.group_id for row in largest)
    ordinary = members.filter(f"NOT {is_in('group_id', hubs)}")
    score = "n_shared / (size + other_size - n_shared)" if jaccard else "n_shared"

    def best(pairs: DataFrame) -> DataFrame:
        return top_k(with_columns(pairs, score=score), ["item"], "score DESC, other", k)

    if hubs or jaccard:
        profiles = materialize(_build_item_profiles(members, hubs))
        ordinary = ordinary.join(profiles, "item")
    else:
        ordinary = with_columns(ordinary, size="0L", mask="array(0L)")
    matches = best(_exclude_pairs(_pairs_in_groups(ordinary, hubs), excluded))
    if hubs:
        order = "other_size, other" if jaccard else "other"
        profiles = with_columns(profiles, floor="0D")
        if len(hubs) > FEW_HUBS_THRESHOLD:
            likely = _exclude_pairs(
                _generate_candidate_pairs(profiles, hubs, k, order), excluded
            )
            matches = materialize(best(_deduplicate_pairs([matches, likely])))
            floors = matches.filter(f"rank = {k}").select("item", "score")
            profiles = with_columns(
                profiles.join(floors, "item", "left"), floor="nvl(score, 0D)"
            )
        in_hubs = _matches_in_hubs(profiles, hubs, k, jaccard, order, excluded)
        matches = best(_deduplicate_pairs([matches, *in_hubs]))
    return matches.select("item", "other", "n_shared", "score", "rank")


def _pairs_in_groups(members: DataFrame, hubs: tuple[int, ...]) -> DataFrame:
    """The pairs that share an ordinary group, with the full count of what they share."""
    return (
        members.join(_alias_as_other(members, "group_id"), "group_id")
        .filter("item <> other")
        .groupBy(*_PAIR_COLUMNS)
        .agg(*named_columns(n_shared=f"count(*) + max({_shared_hub_count_expr(hubs)})"))
    )


def _deduplicate_pairs(pairs: list[DataFrame]) -> DataFrame:
    """Each pair once, with the greatest of its counts, none of which is too high."""
    return (
        union_all(pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(*named_columns(n_shared="max(n_shared)"))
    )


def _generate_candidate_pairs(
    profiles: DataFrame, hubs: tuple[int, ...], k: int, order: str
) -> DataFrame:
    """A bounded number of partners for each member of a hub, with the hubs that they share."""
    is_member = f"getbit(mask[int(hub DIV {_WORD_BITS})], hub % {_WORD_BITS}) = 1"
    lots = (
        f"xxhash64(slice(sort_array(transform(own, hub -> xxhash64({seed}, hub))), 1, {length}))"
        for seed, length in enumerate(SIMILARITY_LEVELS)
    )
    drawn = (
        with_columns(
            profiles, own=f"filter(sequence(0, {len(hubs) - 1}), hub -> {is_member})"
        )
        .filter("size(own) > 0")
        .selectExpr("item", "size", "mask", f"explode(array({', '.join(lots)})) AS lot")
    )
    heads = top_k(_alias_as_other(drawn, "lot"), ["lot"], order, 2 * (k + 1))
    pairs = drawn.join(heads, "lot").filter("item <> other")
    return pairs.selectExpr(
        *_PAIR_COLUMNS, f"{_shared_hub_count_expr(hubs)} AS n_shared"
    )


def _alias_as_other(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.selectExpr(
        *kept, "item AS other", "size AS other_size", "mask AS other_mask"
    )


def _exclude_pairs(pairs: DataFrame, excluded: DataFrame | None) -> DataFrame:
    return (
        pairs
        if excluded is None
        else pairs.join(excluded, ["item", "other"], "left_anti")
    )


def _mask_word_indices(hubs: tuple[int, ...]) -> range:
    return range(len(hubs) // _WORD_BITS + 1)


def _shared_hub_count_expr(hubs: tuple[int, ...]) -> str:
    return " + ".join(
        f"bit_count(mask[{word}] & other_mask[{word}])"
        for word in _mask_word_indices(hubs)
    )


def _build_item_profiles(members: DataFrame, hubs: tuple[int, ...]) -> DataFrame:
    """Each item's number of groups and its mask, in which bit i stands for the i-th largest hub."""
    place = f"int(array_position(CAST({literal(hubs)} AS array<bigint>), group_id)) - 1"
    words = (
        f"bit_or(if(hub DIV {_WORD_BITS} = {word}, shiftleft(1L, hub % {_WORD_BITS}), 0L))"
        for word in _mask_word_indices(hubs)
    )
    return (
        members.selectExpr(
            "item", f"if({is_in('group_id', hubs)}, {place}, NULL) AS hub"
        )
        .groupBy("item")
        .agg(*named_columns(size="count(*)", mask=f"array({', '.join(words)})"))
    )


def _explode_hub_memberships(profiles: DataFrame) -> DataFrame:
    """One row per item and hub, with the mask cut down to ``n_hubs``: it and the larger ones."""
    bits = f"filter(sequence(0, {_WORD_BITS - 1}), bit -> getbit(bits, bit) = 1)"
    up_to_bit = f"bits & shiftrightunsigned(-1L, {_WORD_BITS - 1} - bit)"
    return (
        profiles.selectExpr("*", "posexplode(mask) AS (word, bits)")
        .filter("bits <> 0")
        .selectExpr("*", f"explode({bits}) AS bit")
        .selectExpr(
            "item",
            "size",
            "floor",
            f"word * {_WORD_BITS} + bit AS hub",
            f"""transform(mask, (whole, at) -> CASE WHEN at < word THEN whole
                WHEN at = word THEN {up_to_bit} ELSE 0L END) AS mask""",
        )
        .selectExpr(
            "*", "aggregate(mask, 0, (n, bits) -> n + bit_count(bits)) AS n_hubs"
        )
    )


def _matches_in_hubs(
    profiles: DataFrame,
    hubs: tuple[int, ...],
    k: int,
    jaccard: bool,
    order: str,
    excluded: DataFrame | None,
) -> list[DataFrame]:
    """For each item, hub and count of shared hubs, at least the first k others that it may take."""
    # To reach its floor, an item must share ``needed`` hubs, and ``per_size`` more for each group
    # that its partner is in.
    per_size = "floor / (1 + floor)" if jaccard else "0D"
    needed = f"size * {per_size}" if jaccard else "floor"
    seats = materialize(
        with_columns(
            _explode_hub_memberships(profiles), needed=needed, per_size=per_size
        )
    )
    offers = _alias_as_other(seats, "hub", "n_hubs AS other_n_hubs")
    asker = ["hub", "mask", "n_hubs", "needed", "per_size"]
    found, asking = [], seats
    depth = k + 1 if excluded is None else 2 * (k + 1)
    while True:
        heads = top_k(offers, ["hub", "other_mask"], order, depth).drop("rank")
        compared = _within_reach(
            asking.select(*asker).distinct(), heads, len(hubs) > FEW_HUBS_THRESHOLD
        )
        close = with_columns(compared, n_shared=_shared_hub_count_expr(hubs)).filter(
            _meets_min_score("n_shared")
        )
        shortlists = materialize(top_k(close, [*asker, "n_shared"], order, depth))
        offered = materialize(asking.join(shortlists.drop("other_mask"), asker))
        usable = _exclude_pairs(offered.filter("item <> other"), excluded)
        found.append(usable)
        if excluded is None:
            return found

        shortlist = ["item", "hub", "n_shared"]
        satisfied = usable.groupBy(*shortlist).count().filter(f"count >= {k}")
        cut_short = offered.filter(f"rank = {depth}").join(
            satisfied, shortlist, "left_anti"
        )
        asking, figures = materialize_with_metrics(
            cut_short.select(*seats.columns).distinct(), n="count(*)"
        )
        if figures["n"] == 0:
            return found
        depth *= DEPTH_GROWTH_FACTOR


def _meets_min_score(n_shared: str) -> str:
    """Whether so many shared hubs reach the floor. Rounding errs towards yes."""
    return f"{n_shared} >= needed + per_size * other_size - 1e-6"


def _within_reach(asked: DataFrame, heads: DataFrame, many_classes: bool) -> DataFrame:
    """Each asking class with the offers in its hub that could reach its floor."""
    if not many_classes:
        return asked.join(heads, "hub")
    kind = ["hub", "other_n_hubs", "other_size"]
    heads = materialize(heads)
    kinds = materialize(
        heads.groupBy(*kind).agg(
            *named_columns(n_tiles=f"ceil(count(*) / {TILE_ROWS})")
        )
    )
    tiles = with_columns(heads.join(kinds, kind), tile="pmod(xxhash64(other), n_tiles)")
    return (
        asked.join(kinds, "hub")
        .filter(_meets_min_score("least(n_hubs, other_n_hubs)"))
        .selectExpr("* EXCEPT (n_tiles)", "explode(sequence(0, n_tiles - 1)) AS tile")
        .join(tiles.hint("shuffle_hash"), [*kind, "tile"])
    )
