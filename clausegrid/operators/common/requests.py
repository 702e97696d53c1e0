"""Request log parsing and aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import is_json_object
from clausegrid.operators.common.parsing import with_parsed_json

REQUEST_ORDER = ("ts", "request_id")


def parse_requests(
    request_log: DataFrame, *actions: str, target: str = "target_id"
) -> DataFrame:
    """Return deduplicated requests for the given actions, with `body` parsed and `target_id` renamed to `target`.

    Requests with a non-null body that is not a JSON object are dropped, because the service rejected them as malformed.
    """
    deduplicated = request_log.filter(F.col("action").isin(*actions)).dropDuplicates(
        ["request_id"]
    )
    parsed = with_parsed_json(
        deduplicated.withColumnsRenamed({"body": "_body", "target_id": target}),
        "body",
        "_body",
    )
    return parsed.filter(F.isnull("_body") | is_json_object("body")).drop("_body")


def last_non_null(col_name: str) -> Column:
    """Aggregate a group of requests to the last non-null value of a column."""
    return F.max_by(col_name, F.when(F.isnotnull(col_name), F.struct(*REQUEST_ORDER)))
