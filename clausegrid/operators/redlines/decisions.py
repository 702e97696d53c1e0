"""Match stored edits to Word revisions, count them by status, and apply accept or reject decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.lists import build_struct
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import (
    ColumnOrName,
    collapse_spaces,
    trim_to_null,
    null_if_empty,
    count_occurrences,
)
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    first_per_key,
    semi_join,
    prepare_for_skew_join,
    with_match_flag,
)
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests
from clausegrid.operators.documents.stored import FILE_COLUMNS, StoredFiles
from clausegrid.operators.documents.texts import with_text
from clausegrid.operators.documents.versions import (
    get_current_version_ids,
    get_current_versions,
)
from clausegrid.sources.schemas import EDIT_STATUSES
from clausegrid.sources.scratch import materialize
from clausegrid.sources.word.reading import word_revisions
from clausegrid.sources.word.rewriting import settle_revisions


def validate_decision_requests(
    log: DataFrame,
    edits: DataFrame,
    documents: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each accept or reject request with its edit, requested `status` and outcome.

    The outcome is denied without read access, decided for the first authorized request on a pending edit,
    and already_resolved otherwise.
    """
    requests = parse_requests(
        log, "accept_edit", "reject_edit", target="edit_id"
    ).selectExpr(
        *REQUEST_ORDER,
        "user_id",
        "edit_id",
        "IF(action = 'accept_edit', 'accepted', 'rejected') AS status",
    )
    stored_edits = edits.selectExpr(
        "edit_id",
        "document_id",
        "del_w_id",
        "ins_w_id",
        "status = 'pending' AS is_pending",
    )
    checked_requests = materialize(
        access_control.mark_document_readers(
            requests.join(stored_edits, "edit_id", "left"), documents
        )
    )
    first_request_id = F.min_by("request_id", F.struct(*REQUEST_ORDER)).alias(
        "deciding"
    )
    first_requests = (
        checked_requests.filter("is_reader AND is_pending")
        .groupBy("edit_id")
        .agg(first_request_id)
    )
    outcome = first_matching_condition(
        denied=~F.col("is_reader"),
        decided=F.expr("request_id = deciding"),
        otherwise="already_resolved",
    )
    return checked_requests.join(
        prepare_for_skew_join(first_requests), "edit_id", "left"
    ).withColumn("outcome", outcome)


def apply_decisions_to_versions(
    decisions: DataFrame, documents: DataFrame, stored_files: StoredFiles
) -> DataFrame:
    """Apply decisions to the current version of each affected Word document and return the rewritten versions.

    Adds `new_text`, `revisions_left` and `matched`, the number of decisions that matched a revision. Each revision
    is resolved by the first decision referencing its id, unless an earlier decision removed an enclosing revision.
    """
    current_versions = get_current_versions(
        semi_join(documents, decisions, "document_id"),
        stored_files.versions.drop(*FILE_COLUMNS),
    )
    files = materialize(stored_files.of(current_versions, *FILE_COLUMNS))
    revision_decisions = decisions.selectExpr(
        "document_id",
        "status",
        *REQUEST_ORDER,
        "explode(array(del_w_id, ins_w_id)) AS w_id",
    )
    resolution_sql = "struct(ordinal, nested, struct(ts, request_id) AS turn, (kind = 'ins') = (status = 'accepted') AS stays)"
    resolutions = (
        files.select("document_id", F.inline(word_revisions("content")))
        .join(
            first_per_key(
                revision_decisions.filter("w_id <> ''"),
                ["document_id", "w_id"],
                REQUEST_ORDER,
            ),
            ["document_id", "w_id"],
        )
        .groupBy("document_id")
        .agg(F.expr(f"collect_list({resolution_sql}) AS verdicts"))
    )
    files_with_resolutions = repartition_by_key(files, "document_id").join(
        resolutions, "document_id", "left"
    )
    rewritten_files = with_columns_computed_once(
        files_with_resolutions.withColumn(
            "verdicts", F.coalesce("verdicts", F.array())
        ),
        file=settle_revisions("content", "verdicts.ordinal", "verdicts.stays"),
        removals=F.expr(
            "filter(verdicts, verdict -> verdict.nested > 0 AND NOT verdict.stays)"
        ),
    )
    effective_resolutions_sql = """filter(verdicts, verdict -> NOT exists(removals, around -> around.turn < verdict.turn
        AND verdict.ordinal > around.ordinal AND verdict.ordinal <= around.ordinal + around.nested))"""
    return rewritten_files.filter(F.isnotnull("file.content")).selectExpr(
        *(name for name in files.columns if name != "content"),
        "file.content",
        "file.text AS new_text",
        "file.revision_count AS revisions_left",
        f"size(array_distinct({effective_resolutions_sql}.turn.request_id)) AS matched",
    )


def finalize_decision_outcomes(
    requests: DataFrame, rewritten_versions: DataFrame
) -> DataFrame:
    """Change the outcome from decided to no_file for requests whose document has no Word file."""
    flagged_requests = with_match_flag(
        requests, rewritten_versions.select("document_id"), "has_file"
    )
    return flagged_requests.withColumn(
        "outcome",
        F.expr("IF(outcome = 'decided' AND NOT has_file, 'no_file', outcome)"),
    )


def apply_decisions_to_edits(edits: DataFrame, decisions: DataFrame) -> DataFrame:
    return get_updated_rows(
        edits,
        decisions.selectExpr("edit_id", "status", "ts AS resolved_at"),
        ["edit_id"],
    )


def summarize_resolutions(
    rewritten_versions: DataFrame, decisions: DataFrame, edits: DataFrame
) -> DataFrame:
    """Summarize decision results per document. `edits` must be the state before the decisions were applied."""
    decision_counts = decisions.groupBy("document_id").agg(
        F.expr("int(count_if(status = 'accepted')) AS accepted"),
        F.expr("int(count_if(status = 'rejected')) AS rejected"),
    )
    document_counts = decision_counts.join(
        edits.filter("status = 'pending'").groupBy("document_id").count(), "document_id"
    )
    return rewritten_versions.join(document_counts, "document_id").selectExpr(
        "document_id",
        "accepted",
        "rejected",
        "accepted + rejected - matched AS unmatched",
        "int(count) - accepted - rejected AS remaining_pending",
        "revisions_left",
        "new_text",
    )


def match_edits_to_revisions(
    edits: DataFrame, documents: DataFrame, stored_files: StoredFiles
) -> DataFrame:
    """Match each pending edit's insertion and deletion to a revision of the same kind.

    Tries the revision id first, then an exact text match, then a revision that contains the edit's text.
    """
    pending_edits = edits.filter("status = 'pending'")
    unpivot_sql = "stack(2, 'ins', ins_w_id, inserted_text, 'del', del_w_id, deleted_text) AS (kind, own_id, text)"
    edit_operations = (
        pending_edits.selectExpr("edit_id", "document_id", unpivot_sql)
        .filter("text <> ''")
        .withColumns(
            {"own_id": null_if_empty("own_id"), "text": _normalise_for_matching("text")}
        )
    )
    files = stored_files.of(
        get_current_version_ids(semi_join(documents, pending_edits, "document_id")),
        "content",
    )
    # Normalized texts contain no newlines, so the line number of a match is the ordinal of the containing revision.
    containing_ordinal = count_occurrences(
        F.expr("left(lines, instr(lines, text))"), F.lit("\n")
    )
    ordinals_by_strategy = {
        "id": F.expr("int(nullif(array_position(ids, own_id), 0)) - 1"),
        "equal": F.expr("int(nullif(array_position(texts, text), 0)) - 1"),
        "contains": F.when(F.contains("lines", "text"), containing_ordinal),
    }
    with_candidates = (
        with_text(
            edit_operations,
            _group_revisions_by_kind(files),
            ["edit_id"],
            load=pending_edits,
        )
        .withColumn("candidates", F.expr("IF(kind = 'ins', ins, del)"))
        .select(*edit_operations.columns, "candidates.*")
    )
    matched_by = first_matching_condition(
        **{strategy: F.isnotnull(strategy) for strategy in ordinals_by_strategy},
        otherwise="none",
    )
    ordinal = F.coalesce(*ordinals_by_strategy)
    return with_candidates.withColumns(ordinals_by_strategy).select(
        "edit_id",
        "kind",
        matched_by.alias("matched_by"),
        ordinal.alias("ordinal"),
        F.get("ids", ordinal).alias("w_id"),
    )


def count_edits_by_status(edits: DataFrame) -> DataFrame:
    """Count edits by status for each document and each chat message in a single pass."""
    unpivot_sql = "stack(2, 'document', document_id, 'message', chat_message_id) AS (scope_kind, scope_id)"
    scoped_edits = edits.selectExpr("status", "resolved_at", unpivot_sql).filter(
        F.isnotnull("scope_id")
    )
    return scoped_edits.groupBy("scope_kind", "scope_id").agg(
        *(
            F.expr(f"count_if(status = '{status}') AS {status}")
            for status in EDIT_STATUSES
        ),
        F.expr("count_if(status <> 'pending') AS resolved"),
        F.max("resolved_at").alias("last_resolved_at"),
    )


def _group_revisions_by_kind(files: DataFrame) -> DataFrame:
    """Return each file's match candidates as `ins` and `del` structs.

    Each struct holds `ids` and `texts` indexed by revision ordinal, with nulls for revisions of the other kind,
    and `lines`, the texts joined by newlines.
    """

    def build_candidates(kind: str) -> Column:
        revisions_of_kind = F.transform(
            "revisions", lambda revision: F.when(revision["kind"] == kind, revision)
        )
        return build_struct(
            ids=revisions_of_kind["w_id"],
            texts=revisions_of_kind["text"],
            lines=F.array_join(revisions_of_kind["text"], "\n", ""),
        )

    revisions = F.transform(
        word_revisions("content"),
        lambda revision: revision.withField(
            "text", _normalise_for_matching(revision["text"])
        ),
    )
    parsed_files = with_columns_computed_once(files, revisions=revisions)
    return parsed_files.select(
        "document_id", *(build_candidates(kind).alias(kind) for kind in ("ins", "del"))
    )


def _normalise_for_matching(text: ColumnOrName) -> Column:
    return trim_to_null(collapse_spaces(text))
