"""Generic DataFrame operators; they take column names as arguments and know no domain."""

from tunelake.operators.aggregates import group_facts, top_k
from tunelake.operators.basic import key_lookup, preview, register_views, union_all, union_distinct
from tunelake.operators.dedupe import (
    deal_out,
    keep_greatest,
    keep_least,
    removal_report,
    remove_duplicates,
)
from tunelake.operators.ids import sequential_id, surrogate_id
from tunelake.operators.matching import (
    anti_join,
    enrich_left,
    match_equal,
    match_exact,
    match_like,
    match_title,
    match_title_artist,
    semi_join,
)
from tunelake.operators.merge import insert_ignore, unseen_rows, upsert_columns, upsert_rows

__all__ = [
    "anti_join", "deal_out", "enrich_left", "group_facts",
    "insert_ignore", "keep_greatest", "keep_least", "match_equal", "match_exact", "match_like",
    "match_title", "match_title_artist", "removal_report", "remove_duplicates", "semi_join",
    "sequential_id", "surrogate_id", "top_k", "unseen_rows", "upsert_columns", "upsert_rows", "key_lookup", "preview",
    "register_views", "union_all", "union_distinct",
]
