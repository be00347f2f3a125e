"""Executor-side linkage step: aggregate one name bucket's people into candidate pools and join them to its owners."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# Output columns and their Spark types. ``alike`` is the match type: 'exact', 'respelled' or 'shortened'.
MATCH_COLUMNS = {
    "owner": "long",
    "place": "long",
    "abbreviated": "boolean",
    "share": "double",
    "chance": "double",
    "on_roll": "boolean",
    "alike": "string",
    "local": "boolean",
    "namesakes": "long",
    "pool_weight": "double",
    "weight": "double",
    "district_no": "long",
    "row_pos": "long",
}

# Full names match full names, and a shortened name in one census matches a full name in the other.
# Each rule is (match type, person's name is full, owner's name is full, join keys).
_MATCH_RULES = (
    ("exact", True, True, ["form", "spelling"]),
    ("respelled", True, True, ["form"]),
    ("shortened", True, False, ["form"]),
    ("shortened", False, True, ["form"]),
)

_POOL_AGGREGATIONS = {
    "namesakes": "sum",
    "pool_weight": "sum",
    "weight": "max",
    "district_no": "first",
    "row_pos": "first",
}


def meet_pools(people: pa.Table, owners: pa.Table) -> pa.Table:
    """Join each owner name form to every matching pool, both within its district (``local``) and across all districts.

    A pool holds its members' totals, and the ``district_no`` and ``row_pos`` of the one with the highest ``preference``.
    """
    matches = []
    for match_type, person_is_full, owner_is_full, name_keys in _MATCH_RULES:
        owner_forms = owners.filter(pc.equal(owners["whole"], owner_is_full))
        is_candidate = pc.and_(
            pc.equal(people["whole"], person_is_full),
            pc.is_in(people["form"], owner_forms["form"]),
        )
        candidates = people.filter(is_candidate).sort_by([("preference", "descending")])
        for is_local, join_keys in ((True, [*name_keys, "place"]), (False, name_keys)):
            pools = candidates.group_by(
                ["on_roll", *join_keys], use_threads=False
            ).aggregate(list(_POOL_AGGREGATIONS.items()))
            pools = pools.rename_columns(["on_roll", *join_keys, *_POOL_AGGREGATIONS])
            joined = pools.join(
                owner_forms, join_keys, join_type="inner", use_threads=False
            )
            for name, value in (("alike", match_type), ("local", is_local)):
                joined = joined.append_column(name, pa.repeat(value, len(joined)))
            matches.append(joined.select(list(MATCH_COLUMNS)))
    return pa.concat_tables(matches)
