"""Validate and apply partial updates to projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.emails import clean_emails
from clausegrid.functions.json_values import json_string, json_strings
from clausegrid.functions.logic import first_matching_condition
from clausegrid.operators.catalog.sharing import flag_self_shares
from clausegrid.operators.common.keyed import with_match_flag
from clausegrid.operators.common.requests import last_non_null, parse_requests

UPDATABLE_FIELDS = ("name", "cm_number", "shared_with")


def validate_project_updates(
    log: DataFrame, projects: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each update with the fields it supplies and its outcome: denied, self_share or applied."""
    updates = parse_requests(log, "update_project", target="project_id").select(
        "request_id",
        "ts",
        "user_id",
        "project_id",
        json_string("body", "name").alias("name"),
        json_string("body", "cm_number").alias("cm_number"),
        clean_emails(json_strings("body", "shared_with")).alias("shared_with"),
    )
    updates = with_match_flag(
        updates, projects.select("project_id", "user_id"), "is_owner"
    )
    outcome = first_matching_condition(
        denied=~F.col("is_owner"), self_share=F.col("self_share"), otherwise="applied"
    )
    return flag_self_shares(updates, "shared_with", profiles).withColumn(
        "outcome", outcome
    )


def apply_project_updates(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all projects with the latest accepted value of each field and the number of updates `applied`."""
    patches = (
        updates.filter("outcome = 'applied'")
        .groupBy("project_id")
        .agg(
            *(last_non_null(field).alias(f"new_{field}") for field in UPDATABLE_FIELDS),
            F.max("ts").alias("new_updated_at"),
            F.count("*").cast("int").alias("applied"),
        )
    )
    updated_cols = {
        field: F.coalesce(f"new_{field}", field)
        for field in (*UPDATABLE_FIELDS, "updated_at")
    }
    merged = projects.join(patches, "project_id", "left").withColumns(updated_cols)
    return merged.select(*projects.columns, F.zeroifnull("applied").alias("applied"))
