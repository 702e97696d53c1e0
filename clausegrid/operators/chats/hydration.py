"""Refresh stale edit statuses and version numbers embedded in stored messages.

They appear in three places: a message's annotations, its doc_edited events, and those events' nested annotations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import (
    is_json_object,
    json_int,
    json_list,
    json_members,
    json_string,
)
from clausegrid.functions.lists import build_struct
from clausegrid.operators.common.parsing import with_parsed_json
from clausegrid.sources.schemas import EDIT_STATUSES

# Sentinel index: marks a message-level annotation in event_no, and the event itself in note_no.
_NO_INDEX = -1


def refresh_annotations(
    messages: DataFrame, edits: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the current status and version number of each annotation and edit event, by (event_no, note_no).

    `patch` is a JSON object of the fields that differ from the stored values, or null if nothing changed.
    """
    stored = _explode_annotations(messages).withColumns(
        {
            "edit_id": json_string("note", "edit_id"),
            "version_id": json_string("note", "version_id"),
            "old_status": json_string("note", "status"),
            "old_number": json_int("note", "version_number"),
        }
    )
    current = (
        stored.join(
            edits.filter(F.col("status").isin(*EDIT_STATUSES)).select(
                "edit_id", "status"
            ),
            "edit_id",
            "left",
        )
        .join(
            versions.selectExpr("version_id", "version_number", "true AS has_version"),
            "version_id",
            "left",
        )
        .withColumn("status", F.coalesce("status", "old_status"))
        .withColumn(
            "version_number", F.expr("IF(has_version, version_number, old_number)")
        )
    )
    patch_sql = """'{' || nullif(concat_ws(',',
        IF(status <=> old_status, NULL, '"status":"' || status || '"'),
        IF(version_number <=> old_number, NULL, '"version_number":' || coalesce(string(version_number), 'null'))
    ), '') || '}' AS patch"""
    return current.selectExpr(
        "message_id",
        "event_no",
        "note_no",
        "edit_id",
        "version_id",
        "status",
        "version_number",
        patch_sql,
    )


def patch_stale_messages(
    messages: DataFrame, refreshed_annotations: DataFrame
) -> DataFrame:
    """Return only the stale messages, with their patches applied. Other fields and array order are preserved."""
    patch_map = F.map_from_entries(
        F.collect_list(F.struct(F.array("event_no", "note_no"), "patch"))
    )
    patches = (
        refreshed_annotations.filter(F.isnotnull("patch"))
        .groupBy("message_id")
        .agg(patch_map.alias("patches"))
    )

    def patch_object(value: Column, event_no: Column, note_no: Column) -> Column:
        return _merge_json_fields(
            value,
            json_members(
                F.parse_json(F.try_element_at("patches", F.array(event_no, note_no)))
            ),
        )

    def patch_array(values: Column, event_no: Column) -> Column:
        return F.transform(values, lambda value, i: patch_object(value, event_no, i))

    def patch_event(event: Column, event_no: Column) -> Column:
        annotations = json_list(event, "annotations")
        updates = F.create_map(
            F.lit("annotations"),
            F.to_variant_object(patch_array(annotations, event_no)),
        )
        return _merge_json_fields(
            patch_object(event, event_no, F.lit(_NO_INDEX)),
            F.when(annotations.isNotNull(), updates),
        )

    patched_cols = {
        "annotations": F.coalesce(
            F.to_json(patch_array(F.col("notes"), F.lit(_NO_INDEX))), "annotations"
        ),
        "content": F.coalesce(F.to_json(F.transform("events", patch_event)), "content"),
    }
    return (
        _parse_messages(messages.join(patches, "message_id"))
        .withColumns(patched_cols)
        .select(*messages.columns)
    )


def _explode_annotations(messages: DataFrame) -> DataFrame:
    def index_annotations(event_no: Column, annotations: Column, offset: int) -> Column:
        return F.transform(
            annotations,
            lambda x, i: build_struct(event_no=event_no, note_no=i + offset, note=x),
        )

    def index_event(event: Column, event_no: Column) -> Column:
        annotations = F.concat(
            F.array(event), F.coalesce(json_list(event, "annotations"), F.array())
        )
        return F.when(
            json_string(event, "type") == "doc_edited",
            index_annotations(event_no, annotations, _NO_INDEX),
        )

    event_entries = F.coalesce(F.transform("events", index_event), F.array())
    entries = F.flatten(
        F.array_compact(
            F.concat(
                F.array(index_annotations(F.lit(_NO_INDEX), F.col("notes"), 0)),
                event_entries,
            )
        )
    )
    return (
        _parse_messages(messages)
        .select("message_id", F.inline(entries))
        .filter(is_json_object("note"))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    parsed = with_parsed_json(
        with_parsed_json(messages, "events", "content"), "notes", "annotations"
    )
    return parsed.withColumns(
        {"events": json_list("events"), "notes": json_list("notes")}
    )


def _merge_json_fields(value: Column, fields: Column) -> Column:
    """Merge `fields` into a JSON object, overwriting existing keys. Return it unchanged if `fields` is null."""
    merged = F.map_zip_with(
        fields, json_members(value), lambda _, new, old: F.coalesce(new, old)
    )
    return F.coalesce(F.to_variant_object(merged), value)
