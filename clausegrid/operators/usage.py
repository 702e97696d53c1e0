"""Service usage and latency metrics, estimated with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.ids import to_utc_date

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
LATENCY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def estimate_usage(log: DataFrame) -> DataFrame:
    """Count requests and estimate distinct users and targets per action, by UTC day and overall (period "all")."""
    daily = (
        log.dropDuplicates(["request_id"])
        .groupBy("action", to_utc_date("ts").cast("string").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            # Hash IDs first because the HLL sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
            F.hll_sketch_agg(
                F.when(F.isnotnull("target_id"), F.xxhash64("target_id")), SKETCH_BITS
            ).alias("targets"),
        )
    )
    periods = daily.withColumn("period", F.explode(F.array("day", F.lit("all"))))
    return periods.groupBy("action", "period").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("targets")).alias("approx_targets"),
    )


def compute_stream_durations(events: DataFrame) -> DataFrame:
    """Return (stream_id, channel, started_at, duration_us) for each stream that ended with no sequence gaps.

    Sequence numbers are aggregated into 64-bit masks before the shuffle, which deduplicates them and leaves a few
    small rows per stream. Completeness is checked by counting the set bits up to the end event.
    """
    bitmasks = (
        events.filter("seq >= 0")
        .groupBy("stream_id", F.shiftright("seq", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, seq & 63)) AS seen"))
    )
    end_events = events.filter("event_type = 'end' AND seq >= 0").groupBy("stream_id")
    end_events = end_events.agg(
        F.min("seq").alias("end_seq"), F.min_by("ts", "seq").alias("ended_at")
    )
    complete_streams = (
        bitmasks.join(end_events, "stream_id")
        .filter("word * 64 <= end_seq")
        .groupBy("stream_id", "end_seq", "ended_at")
        .agg(
            F.expr(
                "sum(bit_count(shiftleft(seen, greatest(word * 64 + 63 - end_seq, 0)))) AS seen"
            )
        )
        .filter("seen - 1 = end_seq")
    )
    start_events = (
        events.filter("seq = 0")
        .selectExpr("stream_id", "channel", "ts AS started_at")
        .distinct()
    )
    return start_events.join(complete_streams, "stream_id").selectExpr(
        "stream_id",
        "channel",
        "started_at",
        "unix_micros(ended_at) - unix_micros(started_at) AS duration_us",
    )


def estimate_latency_quantiles(durations: DataFrame) -> DataFrame:
    """Estimate duration quantiles by channel and UTC start day. Each is an observed value, not interpolated."""
    grouped = durations.groupBy(
        "channel", to_utc_date("started_at").alias("start_day")
    ).agg(
        F.count("*").alias("streams"),
        F.percentile_approx("duration_us", list(LATENCY_QUANTILES.values())).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.get("quantiles", position).alias(name)
        for position, name in enumerate(LATENCY_QUANTILES)
    )
    return grouped.select("channel", "start_day", "streams", *quantiles)
