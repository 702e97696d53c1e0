"""Statistics over the request log and the recorded streams."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators import usage
from clausegrid.sources.tables import Tables


def daily_usage_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return request counts and approximate distinct user and target counts for each action, per day and overall."""
    return usage.estimate_usage(Tables(spark, input_dir).request_log)


def reply_latency_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 durations of completed streams, by channel and day."""
    return usage.estimate_latency_quantiles(
        usage.compute_stream_durations(Tables(spark, input_dir).stream_events)
    )
