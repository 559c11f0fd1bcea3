"""Reusable table operators built from DataFrame transformations."""

from ratingflow.operators.aggregates import (
    distinct_rows,
    distinct_values,
    group_mean,
    group_mean_distinct,
    group_sum,
    one_row_per_key,
)
from ratingflow.operators.columns import cast_columns, concat_columns, parse_list_column, trim_columns
from ratingflow.operators.components import connected_components
from ratingflow.operators.filters import (
    drop_undefined,
    explode_list,
    filter_contains,
    filter_regex,
    project,
)
from ratingflow.operators.joins import (
    broadcast_if_small,
    broadcast_semi_join,
    enrich_top_k,
    hot_key_join,
    inner_join,
    lookup_join,
    share_join,
)

__all__ = [
    "broadcast_if_small",
    "cast_columns",
    "concat_columns",
    "connected_components",
    "broadcast_semi_join",
    "distinct_rows",
    "distinct_values",
    "drop_undefined",
    "enrich_top_k",
    "explode_list",
    "filter_contains",
    "filter_regex",
    "group_mean",
    "group_mean_distinct",
    "group_sum",
    "hot_key_join",
    "inner_join",
    "lookup_join",
    "one_row_per_key",
    "parse_list_column",
    "project",
    "share_join",
    "trim_columns",
]
