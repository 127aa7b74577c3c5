"""Generic DataFrame operators the entity pipelines are built from."""

from rowsieve.operators.dedup import keep_first
from rowsieve.operators.keys import distinct_keys, flag_parent_match
from rowsieve.operators.quarantine import (
    Rule,
    conform_columns,
    first_failure,
    quarantine_all,
    split,
)
from rowsieve.operators.ranking import global_rank, global_ranks

__all__ = [
    "Rule",
    "conform_columns",
    "distinct_keys",
    "first_failure",
    "flag_parent_match",
    "global_rank",
    "global_ranks",
    "keep_first",
    "quarantine_all",
    "split",
]
