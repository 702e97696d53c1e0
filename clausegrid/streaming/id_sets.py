"""Exact deduplication of log rows using compressed id sets.

Spark's built-in deduplication keeps one state row per id. Duplicate rows have the same timestamp, so this module
instead keeps the ids of a time bucket in a sorted set, delta-encoded and compressed. Consecutive ids take less than
a bit each. Time buckets are sharded by id rather than by client, so a high-volume client cannot cause skew.
"""

import zlib
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessorHandle,
    TimerValues,
)

from clausegrid.streaming.state import ExpiringStateProcessor, with_max_delay

# These determine the state keys, so changing them requires a new checkpoint.
NUM_SHARDS = 64
_TIME_BUCKET_MICROS = 3600 * 10**6
_ID_BLOCK_BITS = 16


def pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode and compress sorted 64-bit ids. Bytes are grouped by significance to make the zeros contiguous."""
    deltas = np.diff(ids, prepend=np.int64(0)).astype("<i8")
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_ids(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .cumsum()
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str, max_delay: timedelta | None = None
) -> DataFrame:
    """Deduplicate batch or streaming rows by integer id. Rows with the same id must be identical, including `ts`."""
    if not df.isStreaming:
        return df.dropDuplicates([id_column])
    timestamped = with_max_delay(df, max_delay).withColumn(
        "micros", F.unix_micros("ts")
    )
    shard_expr = (
        f"pmod(shiftright({id_column}, {_ID_BLOCK_BITS}), {NUM_SHARDS}) AS lane"
    )
    grouped = timestamped.selectExpr(
        "*", f"micros DIV {_TIME_BUCKET_MICROS} AS stretch", shard_expr
    ).groupBy("stretch", "lane")
    processor = _DeduplicationProcessor(id_column, timestamped.columns, max_delay)
    event_time_column = "ts" if max_delay else ""
    deduplicated = grouped.transformWithStateInPandas(
        processor,
        timestamped.schema,
        "append",
        processor.time_mode,
        None,
        event_time_column,
    )
    return deduplicated.drop("micros")


class _DeduplicationProcessor(ExpiringStateProcessor):
    def __init__(self, id_column: str, columns: list[str], max_delay: timedelta | None):
        super().__init__(max_delay)
        self._id, self._columns = id_column, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._seen = handle.getValueState("seen", "ids binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        state, max_times_ms = self._seen.get(), []
        seen_ids = unpack_ids(state[0]) if state else np.empty(0, np.int64)
        for batch in rows:
            ids, first_indices = np.unique(
                batch[self._id].to_numpy(np.int64), return_index=True
            )
            positions = np.searchsorted(seen_ids, ids)
            is_new = positions == np.searchsorted(seen_ids, ids, side="right")
            seen_ids = np.insert(seen_ids, positions[is_new], ids[is_new])
            new_rows = batch.iloc[first_indices[is_new]][self._columns]
            max_times_ms.append(int(batch["micros"].max()) // 1000)
            # Rebuild `ts` in UTC: pandas receives local timestamps, which are ambiguous when DST ends.
            yield new_rows.assign(
                ts=new_rows["micros"].astype("datetime64[us]").dt.tz_localize("UTC")
            )
        self._seen.update((pack_ids(seen_ids),))
        self.keep_after(max(max_times_ms), timerValues)

    def forget(self) -> None:
        self._seen.clear()
