"""Tests for creating projects, creating and updating folders and workflows, and revoking shares.

The email addresses and malformed requests are synthetic test data.
"""

import pytest

from clausegrid.plans.catalog import jobs
from clausegrid.sources.schemas import (
    CHANGE_LOG,
    FOLDERS,
    PROFILES,
    PROJECTS,
    WORKFLOWS,
)
from clausegrid.sources.tables import Tables
from tests.support.compare import assert_same_rows, rows_of
from tests.support.dataset import at_minute


@pytest.fixture
def tables_after(spark, data, output):
    """Return a helper that runs a job on a duplicated change log and checks its outcomes and idempotency."""

    def run_and_verify(job, expected_outcomes):
        data.rows[CHANGE_LOG] *= 2
        assert_same_rows(
            rows_of(job(spark, data.write(), output), "request_id", "outcome"),
            expected_outcomes.items(),
        )
        assert job(spark, data.path, output).isEmpty()
        return Tables(spark, output)

    for user in ("ann", "bob"):
        data.add(PROFILES, user, email=f"{user}@example.com")
    data.add(PROJECTS, "p", shared_with=["BOB@example.com"])
    data.add(FOLDERS, "f")
    return run_and_verify


def test_create_projects_trims_name_and_normalizes_share_list(data, tables_after):
    def request_create(body, **overrides):
        return data.change("create_project", None, body, **overrides)

    raw_emails = [" Bob@example.com", 7, "", None, "bob@example.com"]
    request_create('{"name": "Cut off')
    expected_outcomes = {
        request_create(
            {"name": " Sale\n", "cm_number": "12", "shared_with": raw_emails}
        ): "created",
        request_create(
            {"name": "Sale", "cm_number": 12, "shared_with": "bob"}
        ): "created",
        request_create(
            {"name": "Mine", "shared_with": ["ANN@example.com "]}
        ): "self_share",
        request_create({"name": "Nobody's"}, user_id=None): "denied",
        **{
            request_create(body): "blank" for body in ({"name": " "}, {"name": 7}, None)
        },
    }
    projects_df = tables_after(jobs.create_projects, expected_outcomes).projects.filter(
        "project_id <> 'p'"
    )
    assert rows_of(projects_df, "user_id", "name", "cm_number", "shared_with") == [
        ("ann", "Sale", "12", ["bob@example.com"]),
        ("ann", "Sale", None, []),
    ]


def test_create_folders_requires_membership_and_parent_in_same_project(
    data, tables_after
):
    def request_create(name, parent=None, project="p", **overrides):
        return data.change(
            "create_folder",
            project,
            {"name": name, "parent_folder_id": parent},
            **overrides,
        )

    data.add(FOLDERS, "foreign", project_id="q")
    expected_outcomes = {
        request_create(" Top "): "created",
        request_create("Inner", "f", user_id="bob"): "created",
        request_create("\t", "f"): "blank",
        request_create("Stranger", user_id="eve"): "denied",
        **{
            request_create("Lost", project=project): "denied"
            for project in ("gone", None)
        },
        **{
            request_create("Orphan", parent): "no_parent"
            for parent in ("gone", "foreign")
        },
    }
    folders_df = tables_after(jobs.create_folders, expected_outcomes).folders.filter(
        "name <> 'Folder'"
    )
    actual_rows = rows_of(
        folders_df, "project_id", "name", "user_id", "parent_folder_id"
    )
    assert actual_rows == [("p", "Inner", "bob", "f"), ("p", "Top", "ann", None)]


def test_create_workflows_preserves_columns_and_forces_is_system_false(
    data, tables_after
):
    def request_create(**body):
        return data.change("create_workflow", None, body)

    expected_outcomes = {
        request_create(
            title=" Leases ",
            type="tabular",
            columns_config=[{"index": 3, "name": "Term"}],
        ): "created",
        request_create(
            title="Summary", type="assistant", prompt_md="Sum up.", is_system=True
        ): "created",
        request_create(title="", type="tabular"): "blank",
        **{
            request_create(title="Odd", type=invalid_type): "unknown_type"
            for invalid_type in ("Tabular", None, 1)
        },
    }
    workflows_df = tables_after(jobs.create_workflows, expected_outcomes).workflows
    assert rows_of(
        workflows_df, "title", "prompt_md", "columns_config.name", "is_system", "shares"
    ) == [
        ("Leases", None, ["Term"], False, []),
        ("Summary", "Sum up.", None, False, []),
    ]


def test_patch_workflows_applies_latest_valid_columns_from_editor(spark, data, output):
    for workflow_id in ("changed", "emptied", "kept"):
        data.add(WORKFLOWS, workflow_id, columns_config=[{"index": 0, "name": "Old"}])
    data.request(
        "update_workflow", "changed", {"columns_config": [{"index": 1, "name": "New"}]}
    )
    data.request(
        "update_workflow", "changed", {"columns_config": None, "title": "Retitled"}
    )
    data.request("update_workflow", "emptied", {"columns_config": []})
    data.request("update_workflow", "kept", {"columns_config": "none"})
    data.request("update_workflow", "kept", {"columns_config": []}, user_id="eve")
    jobs.patch_workflows(spark, data.write(), output)
    column_names = rows_of(
        Tables(spark, output).workflows, "workflow_id", "columns_config.name"
    )
    assert column_names == [("changed", ["New"]), ("emptied", []), ("kept", ["Old"])]


def test_rename_folders_applies_latest_valid_name_from_member(data, tables_after):
    def request_folder_rename(name, folder_id="f", **overrides):
        return data.change("rename_folder", folder_id, {"name": name}, **overrides)

    data.add(FOLDERS, "g", parent_folder_id="f")
    expected_outcomes = {
        request_folder_rename(" Last ", user_id="bob", ts=at_minute(900)): "renamed",
        request_folder_rename("Earlier"): "renamed",
        request_folder_rename("Stranger", user_id="eve", ts=at_minute(901)): "denied",
        request_folder_rename(" ", ts=at_minute(902)): "blank",
        **{
            request_folder_rename("Lost", folder_id): "denied"
            for folder_id in ("gone", None)
        },
    }
    folders_df = tables_after(jobs.rename_folders, expected_outcomes).folders
    assert rows_of(folders_df, "folder_id", "name", "parent_folder_id") == [
        ("f", "Last", None),
        ("g", "Folder", "f"),
    ]


def test_share_workflows_applies_latest_owner_request_per_recipient(
    spark, data, output
):
    def request_share_changes(action, workflow_id, *recipients, **overrides):
        for email in (f"{recipient}@example.com" for recipient in recipients):
            body = (
                {"emails": [email]}
                if action == "share_workflow"
                else {"shared_with_email": email}
            )
            data.request(action, workflow_id, body, **overrides)

    existing_share = {
        "shared_with_email": "bob@example.com",
        "shared_by_user_id": "ann",
        "allow_edit": True,
    }
    for workflow_id in ("emptied", "mixed"):
        data.add(WORKFLOWS, workflow_id, shares=[existing_share])
    request_share_changes("unshare_workflow", "emptied", " BOB", "unknown")
    request_share_changes("unshare_workflow", "mixed", "bob", user_id="bob")
    request_share_changes("share_workflow", "mixed", "cy", "di")
    request_share_changes("unshare_workflow", "mixed", "cy", "di")
    request_share_changes("share_workflow", "mixed", "di")
    expected_emails = ["bob@example.com", "di@example.com"]
    shares_df = jobs.share_workflows(spark, data.write(), output)
    assert rows_of(shares_df, "workflow_id", "shared_with_email") == [
        ("mixed", email) for email in expected_emails
    ]
    share_lists = rows_of(
        Tables(spark, output).workflows, "workflow_id", "shares.shared_with_email"
    )
    assert share_lists == [("emptied", []), ("mixed", expected_emails)]
