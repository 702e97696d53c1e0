"""Substring join between search queries and item names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.operators.common.hot_groups import (
    has_skewed_group,
    get_max_group_rows,
    salted_join,
)
from clausegrid.operators.common.keyed import (
    first_per_key,
    prepare_for_skew_join,
    with_match_flag,
)
from clausegrid.sources.scratch import materialize

_NGRAM_SIZE = 3
# Above this many queries, indexing a scope is cheaper than scanning it once per query.
_MAX_SCANS_PER_SCOPE = 1_000
_ITEMS_PER_TASK = 5_000


def substring_join(
    items: DataFrame, searches: DataFrame, scope_col: str, item_id_col: str
) -> DataFrame:
    """Join each search to the items in the same scope whose `name` contains its `query`.

    In hot (frequently searched) scopes, names are indexed by n-grams of up to three characters, and a query is compared
    only with names containing its rarest n-gram. Other scopes get a full scan, expressed as a join on the empty n-gram.
    """
    join_keys = [scope_col]
    if has_skewed_group(searches, join_keys, _MAX_SCANS_PER_SCOPE):
        threshold = get_max_group_rows(items.sparkSession, _MAX_SCANS_PER_SCOPE)
        hot_scopes = materialize(
            searches.groupBy(scope_col)
            .count()
            .filter(f"count > {threshold}")
            .drop("count")
        )
        name_ngrams_sql = f"array_distinct(flatten(transform(sequence(0, longest), chars -> {_ngrams_expr('name', 'chars')})))"
        items = materialize(_explode_ngrams(items, hot_scopes, name_ngrams_sql))

        queries = searches.select(scope_col, "query").distinct()
        query_ngrams = _explode_ngrams(
            queries, hot_scopes, _ngrams_expr("query", "least(length(query), longest)")
        )
        ngram_counts = query_ngrams.join(
            prepare_for_skew_join(items.groupBy(scope_col, "gram").count()),
            [scope_col, "gram"],
            "left",
        )
        rarest_ngrams = first_per_key(
            ngram_counts, [scope_col, "query"], ["count", "gram"]
        ).drop("count")
        searches = searches.join(
            prepare_for_skew_join(rarest_ngrams), [scope_col, "query"]
        )
        join_keys = [scope_col, "gram"]
    candidates = salted_join(
        items,
        searches,
        join_keys,
        item_id=[item_id_col],
        items_per_task=_ITEMS_PER_TASK,
    )
    return candidates.filter(F.contains("name", "query")).drop("gram")


def _explode_ngrams(df: DataFrame, hot_scopes: DataFrame, ngrams_sql: str) -> DataFrame:
    """Return one row per `gram`. `ngrams_sql` may reference `longest`, the maximum length (0 outside hot scopes)."""
    flagged = with_match_flag(df, hot_scopes, "is_busy").withColumn(
        "longest", F.expr(f"IF(is_busy, {_NGRAM_SIZE}, 0)")
    )
    return flagged.selectExpr(*df.columns, f"explode({ngrams_sql}) AS gram")


def _ngrams_expr(text_col: str, size_sql: str) -> str:
    return f"transform(sequence(1, greatest(length({text_col}) - {size_sql} + 1, 1)), at -> substring({text_col}, at, {size_sql}))"
