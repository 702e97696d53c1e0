"""Jobs that load the catalog and apply logged changes to it."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.operators.catalog import (
    creation,
    deletion,
    folders,
    moves,
    profiles,
    projects,
    workflows,
)
from clausegrid.operators.common.keyed import union_all
from clausegrid.sources import dumps, schemas
from clausegrid.sources.contents import build_content_addressed_tables
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import Table
from clausegrid.sources.scratch import materialize, run_concurrently

DEFAULT_AS_OF = datetime(2026, 1, 8, tzinfo=timezone.utc)


def load_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of database dumps into typed tables, overwriting previous loads.

    Malformed lines and invalid rows go to the quarantine table with a reason. Returns a load report covering every
    row that has an id.
    """
    job = Job(spark, "load_catalog", input_dir, output_dir)
    tables = dumps.list_dumped_tables(spark, input_dir)
    if not tables:
        raise FileNotFoundError(f"No <table>.jsonl dumps in {input_dir}")

    def load_table(table: Table) -> DataFrame:
        return materialize(
            dumps.read_dump(spark, table, input_dir).withColumn(
                "table_name", F.lit(table.name)
            )
        )

    loaded = dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(load_table, table) for table in tables)),
        )
    )
    quarantined = union_all(
        df.select("table_name", "reason", "line").dropna() for df in loaded.values()
    )
    valid = {table: df.filter(F.isnull("reason")) for table, df in loaded.items()}
    job.commit(replace={**valid, schemas.QUARANTINE: quarantined})
    return union_all(dumps.build_load_report(df, table) for table, df in loaded.items())


def snapshot_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str,
    as_dump: bool = False,
    inline_files: bool = False,
) -> DataFrame:
    """Write the current state of the tables to a new `folder`, as plain Parquet or as database dumps.

    A Parquet snapshot is a storage location with no history, so older locations can be retired. File contents are
    deduplicated into file_contents. For external readers, `inline_files` embeds the content in each version row, as a
    dump does, which can shuffle all files. Returns the row count of each table.
    """
    job = Job(spark, "snapshot_tables", input_dir, output_dir)
    row_counts = []
    for table in filter(
        job.has, schemas.STORED_TABLES if as_dump else schemas.ALL_TABLES
    ):
        df = job.read(table)
        if table is schemas.VERSIONS and not (as_dump or inline_files):
            df, contents = build_content_addressed_tables(job.files)
            contents.write.parquet(f"{folder}/{schemas.FILE_CONTENTS.name}.parquet")
        if as_dump:
            dumps.write_dump(df, table, folder)
        else:
            df.write.parquet(f"{folder}/{table.name}.parquet")
        row_counts.append(
            df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        )
    return union_all(row_counts)


def cascade_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade the requested deletes to all dependent tables and record the stored files to purge.

    Returns each deleted or unlinked row and each file to purge. The files themselves are not modified. For tables
    that already exist in the output location, only the deleted keys and unlinked rows, if any, are written.
    """
    job = Job(spark, "cascade_delete", input_dir, output_dir)
    catalog = {table: job.read(table) for table in deletion.CASCADES}
    requests = materialize(
        deletion.judge_deletions(job.new_requests, catalog, job.rights)
    )
    targets = deletion.doomed_things(
        requests.filter("outcome = 'deleted'").select("kind", "id"), catalog
    )
    effects = materialize(deletion.deletion_effects(targets, catalog))
    table_effects = set(
        map(tuple, effects.select("table_name", "effect").distinct().collect())
    )
    # Upserting into a table that must first be copied would compute the unlinked rows twice, once for their keys.
    to_replace = [
        table
        for table in catalog
        if (table.name, "unlinked") in table_effects and not job.holds(table)
    ]
    remaining = [table for table in catalog if table not in to_replace]
    to_delete_from = [
        table
        for table in remaining
        if (table.name, "deleted") in table_effects or not job.holds(table)
    ]
    to_upsert = [
        table for table in remaining if (table.name, "unlinked") in table_effects
    ]
    deleted_keys = {
        table: deletion.affected_keys(effects, table, "deleted")
        for table in to_delete_from
    }
    if schemas.VERSIONS in deleted_keys and job.has(schemas.DOCUMENT_TEXTS):
        deleted_keys[schemas.DOCUMENT_TEXTS] = deleted_keys[schemas.VERSIONS]
    job.commit(
        remove=deleted_keys,
        upsert={
            table: deletion.unlinked_rows(targets, effects, table, catalog[table])
            for table in to_upsert
        },
        replace={
            table: deletion.surviving_rows(targets, effects, table, catalog[table])
            for table in to_replace
        },
        insert={
            schemas.FILES_TO_PURGE: effects.filter("effect = 'purge'").selectExpr(
                "record_id AS storage_path"
            )
        },
        handled=requests,
    )
    return effects


def create_projects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create projects with trimmed names and normalized share lists. Returns each request's outcome and new id."""
    job = Job(spark, "create_projects", input_dir, output_dir)
    return _create_resources(
        job,
        schemas.PROJECTS,
        creation.validate_project_creations(job.new_changes, job.profiles),
    )


def create_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the folders requested by project members. Returns each request's outcome and new id."""
    job = Job(spark, "create_folders", input_dir, output_dir)
    return _create_resources(
        job,
        schemas.FOLDERS,
        creation.validate_folder_creations(job.new_changes, job.folders, job.rights),
    )


def create_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create user-defined workflow templates. Returns each request's outcome and new id."""
    job = Job(spark, "create_workflows", input_dir, output_dir)
    return _create_resources(
        job, schemas.WORKFLOWS, creation.validate_workflow_creations(job.new_changes)
    )


def _create_resources(job: Job, table: Table, requests: DataFrame) -> DataFrame:
    validated, is_created, (key,) = (
        materialize(requests),
        F.expr("outcome = 'created'"),
        table.key,
    )
    job.commit(insert={table: validated.filter(is_created)}, handled=validated)
    return validated.select(
        "request_id", "outcome", F.when(is_created, F.col(key)).alias(key)
    )


def rename_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest rename requested by a project member to each folder. Returns each request's outcome."""
    job = Job(spark, "rename_folders", input_dir, output_dir)
    renames = materialize(
        folders.validate_folder_renames(job.new_changes, job.folders, job.rights)
    )
    job.commit(
        upsert={schemas.FOLDERS: folders.apply_folder_renames(job.folders, renames)},
        handled=renames,
    )
    return renames.select("request_id", "folder_id", "name", "outcome")


def move_into_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move folders and documents in request order, rejecting moves that would cross projects or create a cycle."""
    job = Job(spark, "move_into_folders", input_dir, output_dir)
    validated = materialize(
        moves.validate_moves(job.new_requests, job.folders, job.documents, job.rights)
    )
    upserts = {
        schemas.FOLDERS: moves.apply_folder_moves(job.folders, validated),
        schemas.DOCUMENTS: moves.apply_document_moves(job.documents, validated),
    }
    job.commit(upsert=upserts, handled=validated)
    return moves.with_parent_after_move(validated).select(
        "request_id", "outcome", "parent_after"
    )


def patch_projects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply owners' partial updates to project names, matter numbers and share lists."""
    job = Job(spark, "patch_projects", input_dir, output_dir)
    updates = materialize(
        projects.validate_project_updates(job.new_requests, job.projects, job.profiles)
    )
    patched = projects.apply_project_updates(job.projects, updates)
    job.commit(
        upsert={schemas.PROJECTS: patched.filter("applied > 0")}, handled=updates
    )
    return patched.select(
        "project_id", "name", "cm_number", "shared_with", "updated_at", "applied"
    )


def patch_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates from owners and authorized editors to workflows."""
    job = Job(spark, "patch_workflows", input_dir, output_dir)
    updates = materialize(
        workflows.validate_workflow_updates(
            job.new_requests, job.workflows, job.profiles
        )
    )
    patched = workflows.apply_workflow_updates(job.workflows, updates)
    job.commit(
        upsert={schemas.WORKFLOWS: patched.filter("applied > 0")}, handled=updates
    )
    return patched.select(
        "workflow_id", "title", "prompt_md", "practice", "applied", "refused"
    )


def share_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert or revoke shares, keyed by workflow and email. Returns each active share and whether it changed."""
    job = Job(spark, "share_workflows", input_dir, output_dir)
    return _merge_shares(job, job.new_requests).filter("change <> 'withdrawn'")


def unshare_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revoke the workflow shares cancelled by their owners. Returns each existing share as kept or withdrawn."""
    job = Job(spark, "unshare_workflows", input_dir, output_dir)
    existing = workflows.get_stored_shares(job.workflows).select(*workflows.SHARE_KEY)
    return existing.join(_merge_shares(job, job.new_changes), existing.columns).select(
        *existing.columns, "change"
    )


def _merge_shares(job: Job, request_log: DataFrame) -> DataFrame:
    requests = materialize(
        workflows.validate_share_requests(request_log, job.workflows, job.profiles)
    )
    merged = materialize(workflows.merge_shares(job.workflows, requests))
    job.commit(
        replace={schemas.WORKFLOW_SHARES: merged.filter("change <> 'withdrawn'")},
        upsert={
            schemas.WORKFLOWS: workflows.apply_share_changes(job.workflows, merged)
        },
        handled=requests,
    )
    return merged


def hide_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hide or unhide workflows per user. Writes and returns each hidden user-workflow pair and when it was hidden."""
    job = Job(spark, "hide_workflows", input_dir, output_dir)
    requests = materialize(workflows.validate_hide_requests(job.new_requests))
    existing = (
        job.read(schemas.HIDDEN_WORKFLOWS)
        if job.has(schemas.HIDDEN_WORKFLOWS)
        else None
    )
    hidden = materialize(
        workflows.hidden_workflows(
            workflows.get_stored_hidden_workflows(job.profiles, existing), requests
        )
    )
    job.commit(
        replace={schemas.HIDDEN_WORKFLOWS: hidden},
        upsert={
            schemas.PROFILES: workflows.apply_hide_requests(
                job.profiles, requests, hidden
            )
        },
        handled=requests,
    )
    return hidden


def ensure_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create missing profiles for users who have made a request, leaving existing profiles unchanged."""
    job = Job(spark, "ensure_profiles", input_dir, output_dir)
    requesters = materialize(
        profiles.get_requester_profiles(
            union_all([job.request_log, job.change_log]), job.profiles
        )
    )
    job.commit(insert={schemas.PROFILES: requesters.filter("is_new")})
    return requesters.select(
        "user_id", "is_new", "tier", "first_request_at", "credits_reset_date"
    )


def patch_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid display name and organisation updates into profiles, creating any that are missing."""
    job = Job(spark, "patch_profiles", input_dir, output_dir)
    updates = materialize(profiles.validate_profile_updates(job.new_changes))
    patched = profiles.apply_profile_updates(job.profiles, updates)
    job.commit(
        upsert={schemas.PROFILES: patched.filter("applied > 0")}, handled=updates
    )
    credit_cols = "tier", "message_credits_used", "credits_reset_date"
    return patched.select(
        "user_id",
        "display_name",
        "organisation",
        *credit_cols,
        "inserted",
        "applied",
        "refused",
    )


def roll_credits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reset message credits whose period ended before `as_of` and return each user's remaining credits.

    The job never reads the system clock, so reruns are deterministic. Scheduled runs should pass their own `as_of`.
    """
    job = Job(spark, "roll_credits", input_dir, output_dir)
    updated_profiles = profiles.reset_expired_credit_periods(job.profiles, as_of)
    job.commit(replace={schemas.PROFILES: updated_profiles})
    return updated_profiles.selectExpr(
        "user_id",
        "was_reset",
        "message_credits_used AS credits_used",
        "credits_reset_date AS reset_date",
        "credits_remaining",
    )
