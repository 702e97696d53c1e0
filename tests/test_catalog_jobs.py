"""Tests for the output of the catalog jobs."""

import json
from datetime import datetime, timezone

from clausegrid.operators.catalog import projects, workflows
from clausegrid.plans.catalog.jobs import (
    cascade_delete,
    load_catalog,
    move_into_folders,
    roll_credits,
)
from clausegrid.plans.search.queries import search_titles
from clausegrid.sources import schemas
from clausegrid.sources.schemas import DOCUMENTS, FOLDERS, PROFILES, PROJECTS, WORKFLOWS
from clausegrid.sources.tables import Tables
from tests.support.compare import rows_of


def test_delete_cascades_through_folder_cycles_and_across_projects(spark, data):
    data.add(PROJECTS, "p")
    data.add(FOLDERS, "a", parent_folder_id="b")
    data.add(FOLDERS, "b", parent_folder_id="a")
    data.add(FOLDERS, "foreign", parent_folder_id="b", project_id="q")
    data.add(DOCUMENTS, "d", project_id="q", folder_id="foreign")
    data.request("delete_folder", "a")
    assert dict(
        rows_of(cascade_delete(spark, data.write()), "record_id", "effect")
    ) == {
        **dict.fromkeys(("a", "b", "foreign"), "deleted"),
        "d": "unlinked",
    }


def test_individually_valid_moves_cannot_create_a_cycle(spark, data, output):
    data.add(PROJECTS, "p")
    for folder_id, parent in {"a": None, "b": None, "below_a": "a"}.items():
        data.add(FOLDERS, folder_id, parent_folder_id=parent)
    moves = [("a", "b"), ("b", "below_a"), ("a", None), ("b", "below_a")]
    requests = [
        data.request("move_folder", folder_id, {"parent_folder_id": parent})
        for folder_id, parent in moves
    ]
    outcomes = dict(
        rows_of(move_into_folders(spark, data.write(), output), "request_id", "outcome")
    )
    assert [outcomes[request] for request in requests] == [
        "moved",
        "cycle",
        "moved",
        "moved",
    ]
    parents = dict(
        rows_of(Tables(spark, output).folders, "folder_id", "parent_folder_id")
    )
    assert parents == {"a": None, "b": "below_a", "below_a": "a"}


def test_title_search_filters_by_facets(spark, data):
    data.add(PROFILES, "ann")
    data.add(WORKFLOWS, "wanted", title="Lease terms", practice="Property")
    data.add(WORKFLOWS, "other practice", title="Lease tax", practice="Tax")
    data.add(
        schemas.REVIEWS,
        "in a project",
        title="Leases",
        practice="Property",
        project_id="p",
    )
    data.request("search_directory", body={"query": " LEASE"})
    matches = search_titles(
        spark,
        data.write(),
        facets={"practice": "Property", "project_id": None, "is_own": True},
    )
    assert rows_of(matches, "item_id") == [("wanted",)]


def test_credits_reset_once_and_only_after_reset_date(spark, data, output):
    as_of = datetime(2026, 3, 1, tzinfo=timezone.utc)
    data.add(PROFILES, "due", message_credits_used=9)
    data.add(PROFILES, "on the dot", message_credits_used=9, credits_reset_date=as_of)
    first_run = roll_credits(spark, data.write(), output, as_of=as_of)
    assert rows_of(first_run, "user_id", "was_reset", "credits_used") == [
        ("due", True, 0),
        ("on the dot", False, 9),
    ]
    assert rows_of(
        roll_credits(spark, data.path, output, as_of=as_of), "was_reset"
    ) == [(False,), (False,)]


def test_invalid_dump_lines_are_quarantined_and_reload_overwrites(
    spark, tmp_path, output
):
    ts = "2025-05-01T12:00:00.123456+02:00"
    valid_row = {
        "project_id": "p",
        "user_id": "u",
        "name": "",
        "shared_with": "[]",
        "created_at": ts,
        "updated_at": ts,
    }
    # These malformed lines are synthetic test data.
    bad_lines = {
        json.dumps(valid_row) + ",": "unreadable_line",
        json.dumps(valid_row | {"shared_with": '["a'}): "bad_shared_with",
        json.dumps(valid_row | {"created_at": "yesterday"}): "bad_created_at",
        json.dumps(valid_row | {"name": None}): "missing_name",
    }
    (tmp_path / "projects.jsonl").write_text(
        "\n".join([json.dumps(valid_row), "", *bad_lines])
    )
    for _ in range(2):
        load_catalog(spark, str(tmp_path), output)
    loaded = Tables(spark, output)
    assert rows_of(loaded.projects, "name", "shared_with", "created_at") == [
        ("", [], datetime.fromisoformat(ts))
    ]
    assert dict(rows_of(loaded.read(schemas.QUARANTINE), "line", "reason")) == bad_lines
