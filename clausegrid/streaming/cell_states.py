"""Derive the latest state of each cell from the updates sent to browsers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_int, json_string
from clausegrid.functions.text import trim
from clausegrid.operators.common.keyed import last_per_key
from clausegrid.operators.common.parsing import with_parsed_json
from clausegrid.operators.reviews.grid import POSITION_KEY

_DATA_PREFIX = "data:"


def get_latest_cell_states(events: DataFrame) -> DataFrame:
    """Return the update with the highest (stream_id, seq) for each cell, from batch or streaming input.

    Taking the maximum is unaffected by duplicate, out-of-order or late events, and needs one state row per cell.
    """
    lines = events.filter(
        f"channel = 'grid' AND event_type = 'line' AND startswith(text, '{_DATA_PREFIX}')"
    )
    parsed = with_parsed_json(
        lines, "update", trim(F.substr("text", F.lit(len(_DATA_PREFIX) + 1)))
    )
    state = F.struct(
        json_string("update", "status").alias("status"),
        json_string("update", "content.summary").alias("summary"),
        json_string("update", "content.flag").alias("flag"),
    )
    updates = parsed.filter(json_string("update", "type") == "cell_update").select(
        F.col("target_id").alias("review_id"),
        json_string("update", "document_id").alias("document_id"),
        json_int("update", "column_index").alias("column_index"),
        "stream_id",
        "seq",
        state.alias("state"),
    )
    return last_per_key(
        updates.dropna(subset=POSITION_KEY), POSITION_KEY, ["stream_id", "seq"]
    ).select(*POSITION_KEY, "state.*")
