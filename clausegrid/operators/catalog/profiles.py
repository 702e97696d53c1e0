"""User profiles and their message credits."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import (
    is_json_null,
    json_field,
    json_members,
    json_string,
)
from clausegrid.functions.lists import build_struct
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import trim_to_null
from clausegrid.operators.common.requests import (
    REQUEST_ORDER,
    last_non_null,
    parse_requests,
)

DEFAULT_TIER = "Free"
CREDIT_LIMIT = 999_999
CREDIT_PERIOD = timedelta(days=30)
# Maps each field allowed in an update request to the column it sets.
PROFILE_FIELDS = {"displayName": "display_name", "organisation": "organisation"}


def get_requester_profiles(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile of every user in the log.

    Users without one get a default profile, flagged `is_new` and created at the time of their first request.
    """
    requesters = log.groupBy("user_id").agg(F.min("ts").alias("first_request_at"))
    joined = requesters.join(profiles, "user_id", "left").withColumn(
        "is_new", F.isnull("created_at")
    )
    return joined.withColumns(_profile_defaults(F.col("first_request_at")))


def validate_profile_updates(log: DataFrame) -> DataFrame:
    """Return each update with the values it sets and its outcome: no_body, unknown_field, wrong_type or applied.

    Values are wrapped in a struct to distinguish "set to null" from "not set": a blank string or a JSON null
    clears the field.
    """
    body_fields = json_members("body")
    outcome = first_matching_condition(
        no_body=F.isnull("body"),
        unknown_field=F.exists(
            F.map_keys(body_fields), lambda name: ~name.isin(*PROFILE_FIELDS)
        ),
        wrong_type=F.exists(
            F.map_values(body_fields),
            lambda value: json_string(value).isNull() & ~is_json_null(value),
        ),
        otherwise="applied",
    )

    def parse_field_update(field: str) -> Column:
        is_set = (F.col("outcome") == "applied") & json_field("body", field).isNotNull()
        return F.when(
            is_set, build_struct(value=trim_to_null(json_string("body", field)))
        ).alias(PROFILE_FIELDS[field])

    updates = parse_requests(log, "update_profile").withColumn("outcome", outcome)
    return updates.select(
        *REQUEST_ORDER, "user_id", "outcome", *map(parse_field_update, PROFILE_FIELDS)
    )


def apply_profile_updates(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert accepted updates and return all profiles with an `inserted` flag and `applied` and `refused` counts."""
    is_applied = F.col("outcome") == "applied"
    columns = PROFILE_FIELDS.values()
    patches = updates.groupBy("user_id").agg(
        *(last_non_null(name).alias(f"new_{name}") for name in columns),
        F.min(F.when(is_applied, F.col("ts"))).alias("first_applied_at"),
        F.count_if(is_applied).cast("int").alias("applied"),
        F.count_if(~is_applied).cast("int").alias("refused"),
    )
    merged = profiles.join(patches, "user_id", "full").withColumn(
        "inserted", F.isnull("created_at")
    )
    updated_cols = {
        name: F.nvl2(f"new_{name}", f"new_{name}.value", name) for name in columns
    }
    upserted = merged.filter("NOT inserted OR applied > 0").withColumns(
        updated_cols | _profile_defaults(F.col("first_applied_at"))
    )
    return upserted.select(*profiles.columns, "inserted", "applied", "refused").fillna(
        0, ["applied", "refused"]
    )


def reset_expired_credit_periods(profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Reset credit periods that ended before `as_of`, and add `was_reset` and `credits_remaining`."""
    is_expired = F.col("was_reset")
    updated = profiles.withColumn(
        "was_reset", F.col("credits_reset_date") < as_of
    ).withColumns(
        {
            "message_credits_used": F.when(is_expired, 0).otherwise(
                F.col("message_credits_used")
            ),
            "credits_reset_date": F.when(is_expired, as_of + CREDIT_PERIOD).otherwise(
                F.col("credits_reset_date")
            ),
        }
    )
    remaining = CREDIT_LIMIT - F.col("message_credits_used").cast("bigint")
    return updated.withColumn("credits_remaining", F.greatest(remaining, F.lit(0)))


def _profile_defaults(created_at: Column) -> dict[str, Column]:
    """Return expressions that fill nulls in required columns with defaults for a profile created at `created_at`."""
    return {
        "tier": F.coalesce("tier", F.lit(DEFAULT_TIER)),
        "message_credits_used": F.zeroifnull("message_credits_used"),
        "credits_reset_date": F.coalesce(
            "credits_reset_date", created_at + CREDIT_PERIOD
        ),
        "created_at": F.coalesce("created_at", created_at),
    }
