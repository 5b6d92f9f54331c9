"""DataFrame operators shared by the table builds and checks."""

from strata.operators.aggregates import distinct_values, key_violations
from strata.operators.intervals import close_intervals
from strata.operators.joins import anti_join, hot_keys, lookup_join, not_in
from strata.operators.latest import keep_latest, lookup_by_key
from strata.operators.numbering import (
    SortKey,
    asc,
    dense_number,
    desc_nulls_first,
    rank_versions,
    surrogate_key,
)

__all__ = [
    "SortKey",
    "anti_join",
    "asc",
    "close_intervals",
    "dense_number",
    "desc_nulls_first",
    "distinct_values",
    "hot_keys",
    "keep_latest",
    "key_violations",
    "lookup_by_key",
    "lookup_join",
    "not_in",
    "rank_versions",
    "surrogate_key",
]
