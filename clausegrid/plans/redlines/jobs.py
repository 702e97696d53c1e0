"""Jobs that rewrite Word files. If the document text table exists, it is updated in the same commit."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.documents.text_table import build_rewritten_texts
from clausegrid.operators.redlines import decisions, saving
from clausegrid.operators.redlines.anchors import (
    resolve_edit_anchors,
    get_editable_files,
    read_editing_views,
    parse_edit_requests,
)
from clausegrid.operators.redlines.planning import build_edit_plan
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import (
    DOCUMENT_TEXTS,
    DOCUMENTS,
    EDIT_OUTCOMES,
    EDITS,
    VERSIONS,
    Table,
)
from clausegrid.sources.scratch import materialize


def redline_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    author: str = saving.DEFAULT_AUTHOR
) -> DataFrame:
    """Write the requested edits to Word files as tracked changes, creating one new version per document.

    Each applied edit is inserted into the edits table as pending; edit_outcomes records why others were rejected.
    """
    job = Job(spark, "redline_documents", input_dir, output_dir)
    edit_requests = materialize(parse_edit_requests(job.new_requests))
    files = get_editable_files(edit_requests, job.documents, job.files)
    views = materialize(read_editing_views(files, with_runs=True))
    edit_plan = materialize(build_edit_plan(resolve_edit_anchors(edit_requests, views)))
    applied_edits = edit_plan.filter("outcome = 'applied'")
    versions = saving.build_next_versions(applied_edits, job.documents, job.versions)
    redlined = materialize(
        saving.with_redlined_files(
            versions, saving.build_file_rewrites(applied_edits, views), files, author
        )
    )
    edits = saving.build_edit_records(edit_plan, redlined)
    job.commit(
        insert={
            VERSIONS: redlined,
            EDITS: edits.filter("outcome = 'applied'"),
            EDIT_OUTCOMES: edits,
        },
        upsert={
            DOCUMENTS: saving.update_current_versions(job.documents, redlined),
            **_build_text_upserts(job, redlined),
        },
        files=redlined,
        handled=saving.get_edit_request_outcomes(edits),
    )
    return redlined.select(
        "document_id", "version_number", "display_name", "applied", "new_text"
    )


def resolve_edits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject pending edits, rewriting each current Word file without creating a new version."""
    job = Job(spark, "resolve_edits", input_dir, output_dir)
    validated = materialize(
        decisions.validate_decision_requests(
            job.new_requests, job.edits, job.documents, job.rights
        )
    )
    updated_versions = materialize(
        decisions.apply_decisions_to_versions(
            validated.filter("outcome = 'decided'"), job.documents, job.files
        )
    )
    requests = decisions.finalize_decision_outcomes(validated, updated_versions)
    decided = requests.filter("outcome = 'decided'")
    upserts = {
        VERSIONS: updated_versions,
        EDITS: decisions.apply_decisions_to_edits(job.edits, decided),
        **_build_text_upserts(job, updated_versions),
    }
    job.commit(upsert=upserts, files=updated_versions, handled=requests)
    return decisions.summarize_resolutions(updated_versions, decided, job.edits)


def _build_text_upserts(job: Job, versions: DataFrame) -> dict[Table, DataFrame]:
    return (
        {DOCUMENT_TEXTS: build_rewritten_texts(versions)}
        if job.has(DOCUMENT_TEXTS)
        else {}
    )
