"""Windowed request counts checked against the service's rate limits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.lists import build_struct
from clausegrid.streaming.id_sets import deduplicate_by_id


@dataclass(frozen=True)
class Quota:
    """A per-client limit on requests per window. Applies to the listed `actions`, or to all if none are listed."""

    name: str
    limit: int
    window_minutes: int
    actions: Sequence[str] = ()


DEFAULT_QUOTAS = (
    Quota("general", 300, 15),
    Quota("chat", 30, 15, ("send_message", "generate_review")),
    Quota("chat_create", 60, 15, ("create_chat", "generate_title")),
    Quota("upload", 50, 60, ("upload_document", "upload_version")),
)


def quota_windows(
    request_log: DataFrame,
    quotas: Sequence[Quota] = DEFAULT_QUOTAS,
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Count distinct requests per client, quota and epoch-aligned window, from batch or streaming input.

    State consists of one count per result row and a few compressed sets of request ids per hour. Without `max_delay`,
    requests are counted no matter how late they arrive. With it, older state is evicted.
    """
    requests = request_log.filter(F.isnotnull("client_ip")).select(
        "request_id", "ts", "client_ip", "action"
    )
    deduplicated = deduplicate_by_id(requests, "request_id", max_delay)
    charges = deduplicated.select(
        "client_ip", "ts", F.inline(F.array(*map(_build_quota_charge, quotas)))
    ).filter("applies")
    # Every quota window falls within one window of this length, which lets the watermark evict its state.
    enclosing_window = F.window(
        "ts", f"{lcm(*(quota.window_minutes for quota in quotas))} minutes"
    )
    counts = charges.groupBy(
        enclosing_window, "client_ip", "quota", "window_start", "allowed"
    ).count()
    return counts.selectExpr(
        "client_ip",
        "quota",
        "window_start",
        "count AS requests",
        "count > allowed AS over_limit",
    )


def _build_quota_charge(quota: Quota) -> Column:
    epoch_seconds = F.unix_seconds("ts")
    return build_struct(
        applies=F.col("action").isin(*quota.actions) if quota.actions else F.lit(True),
        quota=F.lit(quota.name),
        allowed=F.lit(quota.limit),
        window_start=F.timestamp_seconds(
            epoch_seconds - F.pmod(epoch_seconds, F.lit(quota.window_minutes * 60))
        ),
    )
