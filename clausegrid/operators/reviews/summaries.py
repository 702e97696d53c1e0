"""Aggregate metrics over review answers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions.citations import strip_citations
from clausegrid.functions.formats import parse_amount
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.reviews.answers import with_parsed_answers
from clausegrid.operators.reviews.grid import (
    GRID_COLUMN_KEY,
    GRID_ROW_KEY,
    get_latest_cells,
    explode_review_columns,
)


def summarize_risk(reviews: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute progress and flag counts per column, ranked within each review by red and then yellow flags."""
    counts = _aggregate_by_key(
        explode_review_columns(reviews).select(*GRID_COLUMN_KEY),
        with_parsed_answers(get_latest_cells(cells, "status", "content")),
        cell_count="count(*)",
        finished="count_if(finished)",
        errors="count_if(status = 'error')",
        **{
            flag: f"count_if(finished AND flag = '{flag}')"
            for flag in ("red", "yellow", "green", "grey")
        },
        unflagged="count_if(finished AND flag IS NULL)",
    )
    # One row per configured column, so each window partition is bounded by the size of `columns_config`.
    risk_window = Window.partitionBy("review_id").orderBy(
        F.desc("red"), F.desc("yellow"), "column_index"
    )
    risk_metrics = {
        "red_share": F.try_divide("red", "finished"),
        "risk_rank": F.row_number().over(risk_window),
    }
    return counts.withColumns(risk_metrics)


def sum_monetary_amounts(reviews: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute exact totals for each monetary column by currency symbol, without currency conversion."""
    columns = (
        explode_review_columns(reviews)
        .filter("format = 'monetary_amount'")
        .select(*GRID_COLUMN_KEY)
    )
    answers = with_parsed_answers(
        get_latest_cells(
            cells.join(columns, GRID_COLUMN_KEY, "left_semi"), "content"
        ).filter("finished")
    )
    values = answers.withColumn("value", strip_citations("summary"))
    amounts = with_columns_computed_once(
        values, amount=parse_amount("value", "monetary_amount")
    ).filter(F.isnotnull("amount"))
    return amounts.groupBy(
        *GRID_COLUMN_KEY, F.substring("value", 1, 1).alias("symbol")
    ).agg(
        F.count("*").alias("amount_count"),
        F.try_sum("amount").alias("total"),
        F.max("amount").alias("largest"),
        F.expr(
            "min_by(document_id, struct(0 - amount, document_id)) AS largest_document_id"
        ),
    )


def summarize_row_outcomes(computed_cells: DataFrame) -> DataFrame:
    """Count the outcomes and red flags of newly computed cells per review and document."""
    return computed_cells.groupBy(*GRID_ROW_KEY).agg(
        F.count("*").alias("requested"),
        F.expr("count_if(outcome = 'done') AS answered"),
        F.expr("count_if(outcome = 'error') AS failed"),
        F.expr("count_if(flag = 'red') AS red_flags"),
    )


def compute_review_scores(
    reviews: DataFrame, positions: DataFrame, answers: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Score every review by a run's cell outcomes and citation verification results."""
    red_cells = answers.filter("flag = 'red'").select("cell_id", "flag")
    citation_counts = evidence.groupBy("cell_id").agg(
        F.count("*").alias("cited"),
        F.expr("count_if(verdict = 'on_page' AND is_exact) AS proven"),
    )
    scores = _aggregate_by_key(
        reviews.select("review_id"),
        positions.drop("flag")
        .join(red_cells, "cell_id", "left")
        .join(citation_counts, "cell_id", "left"),
        kept="count_if(outcome = 'kept')",
        answered="count_if(outcome = 'done')",
        failed="count_if(outcome = 'error')",
        red_flags="count_if(flag = 'red')",
        citations="sum(cited)",
        verified="sum(proven)",
        unsupported_red="count_if(flag = 'red' AND coalesce(proven, 0) = 0)",
    )
    return scores.withColumn("verified_share", F.try_divide("verified", "citations"))


def _aggregate_by_key(
    keys: DataFrame, rows: DataFrame, **aggregations: str
) -> DataFrame:
    """Compute the named aggregations over `rows` for every key, filling in 0 for keys with no rows."""
    totals = rows.groupBy(*keys.columns).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items())
    )
    return keys.join(totals, keys.columns, "left").fillna(0, list(aggregations))
