"""ID and date helpers for rows created by jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName


def stable_id(namespace: str, *keys: ColumnOrName) -> Column:
    """Derive a deterministic UUID from a namespace and keys, so task and job retries produce the same ID."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(namespace), *keys), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
