"""Watermarking and idle state eviction shared by the stateful operators."""

from abc import abstractmethod
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)


def with_max_delay(df: DataFrame, max_delay: timedelta | None) -> DataFrame:
    """Add a watermark on `ts` if `max_delay` is set."""
    return (
        df.withWatermark("ts", f"{max_delay.total_seconds():.0f} seconds")
        if max_delay
        else df
    )


class ExpiringStateProcessor(StatefulProcessor):
    """Evicts a group's state once the watermark is `max_delay` past its latest row. If unset, state never expires."""

    def __init__(self, max_delay: timedelta | None):
        self._delay_ms = max_delay // timedelta(milliseconds=1) if max_delay else None
        self.time_mode = "EventTime" if max_delay else "None"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle

    def keep_after(self, latest_ms: int, timer_values: TimerValues) -> None:
        """Extend the current group's expiry timer after receiving a row with event time `latest_ms`."""
        if self._delay_ms is None:
            return
        expiry_ms = (
            max(latest_ms, timer_values.getCurrentWatermarkInMs()) + self._delay_ms
        )
        for timer_ms in list(self._handle.listTimers()):
            self._handle.deleteTimer(timer_ms)
            expiry_ms = max(expiry_ms, timer_ms)
        self._handle.registerTimer(expiry_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self.forget()
        return iter(())

    @abstractmethod
    def forget(self) -> None:
        """Clear the current group's state."""
