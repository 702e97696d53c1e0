"""Streaming jobs. Each run processes the files added since the previous run and returns the cumulative output table.

By default, late rows are never dropped. Pass `max_delay` to bound both the allowed lateness and the retained state.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.models.calls import Model
from clausegrid.plans.feeds.arrivals import ArrivalReviewer
from clausegrid.sources import schemas
from clausegrid.streaming import replies
from clausegrid.streaming.cell_states import get_latest_cell_states
from clausegrid.streaming.feed import Feed
from clausegrid.streaming.quotas import DEFAULT_QUOTAS, Quota, quota_windows


def stream_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Review documents as they are loaded or ingested, upserting answers for their unfinished cells.

    Unfinished cells and recorded replies are partitioned by document, so each batch reads only the partitions it needs.
    """
    feed = Feed(spark, "stream_review", input_dir, output_dir)
    feed.for_each_batch(feed.arrivals(schemas.DOCUMENTS), ArrivalReviewer(feed, model))
    return feed.written(schemas.REVIEWED_ARRIVALS)


def stream_cell_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest status and answer of each cell from the grid event stream."""
    feed = Feed(spark, "stream_cell_state", input_dir, output_dir)
    return feed.upsert(
        get_latest_cell_states(feed.source(schemas.STREAM_EVENTS)), schemas.CELL_STATES
    )


def stream_result_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Reassemble streamed extraction replies into lines, appending each cell result as soon as it is complete."""
    feed = Feed(spark, "stream_result_lines", input_dir, output_dir)
    return feed.append(
        replies.result_lines(feed.source(schemas.STREAM_EVENTS), max_delay),
        schemas.RESULT_LINES,
    )


def stream_visible_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Append user-visible assistant text as it streams in, excluding any part of a citation block."""
    feed = Feed(spark, "stream_visible_text", input_dir, output_dir)
    text_chunks = replies.visible_pieces(feed.source(schemas.STREAM_EVENTS), max_delay)
    return replies.concat_visible_text(feed.append(text_chunks, schemas.VISIBLE_TEXT))


def stream_turn_blocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Upsert the text, reasoning and tool blocks of each streamed assistant turn."""
    feed = Feed(spark, "stream_turn_blocks", input_dir, output_dir)
    return feed.upsert(
        replies.turn_blocks(feed.source(schemas.STREAM_EVENTS), max_delay),
        schemas.TURN_BLOCKS,
    )


def stream_quota_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    quotas: Sequence[Quota] = DEFAULT_QUOTAS,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Upsert each client's request counts per quota and time window, flagging those over the limit."""
    feed = Feed(spark, "stream_quota_windows", input_dir, output_dir)
    return feed.upsert(
        quota_windows(feed.source(schemas.REQUEST_LOG), quotas, max_delay),
        schemas.QUOTA_WINDOWS,
    )
