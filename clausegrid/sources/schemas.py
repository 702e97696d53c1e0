"""The name, schema and primary key of every table that jobs read or write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    schema: str

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema, filling missing columns with nulls."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
                f" AS {field.name}"
                for field in StructType.fromDDL(self.schema)
            )
        )


COLUMNS_CONFIG = "array<struct<index:int, name:string, prompt:string, format:string, tags:array<string>>>"
SHARES = "array<struct<shared_with_email:string, shared_by_user_id:string, allow_edit:boolean>>"
EDIT_STATUSES = ("pending", "accepted", "rejected")
WORKFLOW_TYPES = ("assistant", "tabular")

# Service state tables.

PROFILES = Table(
    "user_profiles",
    ("user_id",),
    """user_id string, email string, display_name string, organisation string, tier string,
    message_credits_used int, credits_reset_date timestamp, hidden_workflow_ids array<string>,
    created_at timestamp""",
)
PROJECTS = Table(
    "projects",
    ("project_id",),
    """project_id string, user_id string, name string, cm_number string, shared_with array<string>,
    created_at timestamp, updated_at timestamp""",
)
FOLDERS = Table(
    "project_subfolders",
    ("folder_id",),
    """folder_id string, project_id string, user_id string, name string, parent_folder_id string,
    created_at timestamp""",
)
DOCUMENTS = Table(
    "matter_documents",
    ("document_id",),
    """document_id string, project_id string, user_id string, filename string, file_type string,
    size_bytes bigint, status string, folder_id string, current_version_id string, created_at timestamp,
    updated_at timestamp""",
)
VERSIONS = Table(
    "document_versions",
    ("version_id",),
    """version_id string, document_id string, storage_path string, pdf_storage_path string, source string,
    version_number int, display_name string, created_at timestamp, content binary,
    page_items array<array<string>>, bookmarks array<string>""",
)
EDITS = Table(
    "document_edits",
    ("edit_id",),
    """edit_id string, document_id string, version_id string, chat_message_id string, change_id string,
    del_w_id string, ins_w_id string, deleted_text string, inserted_text string, context_before string,
    context_after string, status string, created_at timestamp, resolved_at timestamp""",
)
WORKFLOWS = Table(
    "workflows",
    ("workflow_id",),
    f"""workflow_id string, user_id string, title string, type string, prompt_md string,
    columns_config {COLUMNS_CONFIG}, practice string, is_system boolean, shares {SHARES}, created_at timestamp""",
)
REVIEWS = Table(
    "tabular_reviews",
    ("review_id",),
    f"""review_id string, project_id string, user_id string, title string, columns_config {COLUMNS_CONFIG},
    document_ids array<string>, workflow_id string, practice string, shared_with array<string>,
    created_at timestamp, updated_at timestamp""",
)
CELLS = Table(
    "tabular_cells",
    ("cell_id",),
    """cell_id string, review_id string, document_id string, column_index int, content string, status string,
    created_at timestamp""",
)
MESSAGES = Table(
    "chat_messages",
    ("message_id",),
    """message_id string, chat_id string, user_id string, project_id string, review_id string,
    chat_title string, role string, content string, files array<struct<filename:string, document_id:string>>,
    workflow struct<id:string, title:string>, annotations string, created_at timestamp""",
)

REQUIRED_COLUMNS = {
    PROFILES: (
        "user_id",
        "tier",
        "message_credits_used",
        "credits_reset_date",
        "created_at",
    ),
    PROJECTS: (
        "project_id",
        "user_id",
        "name",
        "shared_with",
        "created_at",
        "updated_at",
    ),
    FOLDERS: ("folder_id", "project_id", "user_id", "name", "created_at"),
    DOCUMENTS: (
        "document_id",
        "user_id",
        "filename",
        "size_bytes",
        "status",
        "created_at",
        "updated_at",
    ),
    VERSIONS: ("version_id", "document_id", "storage_path", "source", "created_at"),
    EDITS: (
        "edit_id",
        "document_id",
        "version_id",
        "change_id",
        "deleted_text",
        "inserted_text",
        "status",
        "created_at",
    ),
    WORKFLOWS: ("workflow_id", "title", "type", "is_system", "created_at"),
    REVIEWS: ("review_id", "user_id", "shared_with", "created_at", "updated_at"),
    CELLS: (
        "cell_id",
        "review_id",
        "document_id",
        "column_index",
        "status",
        "created_at",
    ),
    MESSAGES: ("message_id", "chat_id", "user_id", "role", "created_at"),
}
ALLOWED_VALUES = {
    DOCUMENTS: {"status": ("pending", "processing", "ready", "error")},
    VERSIONS: {
        "source": (
            "upload",
            "user_upload",
            "assistant_edit",
            "user_accept",
            "user_reject",
            "generated",
        )
    },
    EDITS: {"status": EDIT_STATUSES},
    WORKFLOWS: {"type": WORKFLOW_TYPES},
    CELLS: {"status": ("pending", "generating", "done", "error")},
}
STORED_TABLES = tuple(REQUIRED_COLUMNS)

# Service log tables. Rows with the same key are duplicates.

REQUEST_LOG = Table(
    "request_log",
    ("request_id",),
    """request_id bigint, ts timestamp, user_id string, client_ip string, action string, target_id string,
    body string, filename string, size_bytes bigint, content binary""",
)
STREAM_EVENTS = Table(
    "stream_events",
    ("stream_id", "seq"),
    """stream_id bigint, seq int, ts timestamp, channel string, target_id string, document_id string,
    column_index int, event_type string, text string, filename string, query string""",
)
CHANGE_LOG = Table(
    "change_log",
    ("request_id",),
    "request_id bigint, ts timestamp, user_id string, action string, target_id string, body string",
)
TOOL_RESULTS = Table(
    "tool_results",
    ("stream_id", "seq"),
    """stream_id bigint, seq int, document_id string, version_id string, version_number int,
    annotations array<struct<edit_id:string, deleted_text:string, inserted_text:string, reason:string>>""",
)
LIST_SEARCHES = Table(
    "list_searches",
    ("search_id",),
    """search_id bigint, ts timestamp, user_id string, list_name string, query string, tab string,
    project_id string, practice string, workflow_type string""",
)
HTML_PAGES = Table("pages", ("page_id",), "page_id bigint, url string, html string")

# Derived tables produced by jobs.

REQUEST_OUTCOMES = Table(
    "request_outcomes", ("request_id",), "request_id bigint, job string, outcome string"
)
EDIT_OUTCOMES = Table(
    "edit_outcomes",
    ("request_id", "edit_no"),
    "request_id bigint, edit_no int, document_id string, outcome string",
)
REFUSED_FILES = Table(
    "refused_files", ("path",), "path string, size_bytes bigint, outcome string"
)
FILES_TO_PURGE = Table("files_to_purge", ("storage_path",), "storage_path string")
PURGED_FILES = Table(
    "purged_files",
    ("storage_path",),
    "storage_path string, outcome string, freed_bytes bigint",
)
RENDITIONS_TO_COPY = Table(
    "renditions_to_copy",
    ("destination_path",),
    "source_path string, destination_path string",
)
DOCUMENT_TEXTS = Table(
    "document_texts",
    ("version_id",),
    """version_id string, document_id string, digest string, kind string, pages array<string>,
    chat_pages array<string>, bookmarks array<string>""",
)
VERSION_COMPARISONS = Table(
    "version_comparisons",
    ("version_id",),
    """version_id string, document_id string, previous_version_id string, digests array<string>, outcome string,
    words_kept int, words_removed int, words_added int""",
)
CHANGED_PASSAGES = Table(
    "changed_passages",
    ("version_id", "passage_no"),
    """version_id string, passage_no int, previous_version_id string, old_position int, new_position int,
    removed array<string>, added array<string>""",
)
QUARANTINE = Table("quarantine", (), "table_name string, reason string, line string")
RESOURCE_ACCESS = Table(
    "resource_access",
    ("kind", "resource_id", "user_id"),
    "kind string, resource_id string, user_id string, route string",
)
WORKFLOW_SHARES = Table(
    "workflow_shares",
    ("workflow_id", "shared_with_email"),
    "workflow_id string, shared_with_email string, shared_by_user_id string, allow_edit boolean",
)
HIDDEN_WORKFLOWS = Table(
    "hidden_workflows",
    ("user_id", "workflow_id"),
    "user_id string, workflow_id string, hidden_at timestamp",
)
DOWNLOADS = Table(
    "downloads",
    ("request_id", "document_id"),
    """request_id bigint, document_id string, entry_name string, download_name string, size_bytes bigint,
    sha256 string, content binary""",
)
WORD_RUNS = Table(
    "word_runs",
    ("version_id", "para_idx", "run_idx"),
    """version_id string, para_idx int, run_idx int, kind string, w_id string, author string, text string,
    bold boolean, italic boolean""",
)
CELL_EVIDENCE = Table(
    "cell_evidence",
    ("cell_id", "field", "ordinal"),
    """cell_id string, field string, ordinal int, review_id string, document_id string, column_index int,
    page bigint, quote string, verdict string, found_page int, start_offset int, is_exact boolean""",
)
FLAG_ACCURACY = Table(
    "flag_accuracy",
    (),
    "training_cells bigint, held_out_cells bigint, accuracy double, baseline_flag string, baseline_accuracy double",
)
SCOPE_DOCUMENTS = Table(
    "scope_documents",
    ("scope_kind", "scope_id", "document_id"),
    """scope_kind string, scope_id string, document_id string, label string, version_id string,
    folder_path string, filename string, listed_as string""",
)
REVIEW_ROWS = Table(
    "review_rows",
    ("review_id", "row_position"),
    "review_id string, row_position int, document_id string, filename string",
)
BROKEN_TURNS = Table(
    "broken_turns",
    ("stream_id",),
    "stream_id bigint, chat_id string, reason string, event_count int",
)
CHOSEN_TITLES = Table(
    "chosen_titles", ("chat_id",), "chat_id string, title string, renamed_at timestamp"
)
DOCUMENT_ANSWERS = Table(
    "document_answers",
    ("task_id", "document_id"),
    """task_id string, document_id string, task string, status string, answer string,
    citations array<struct<ref:int, page:int, quote:string, verdict:string, is_exact:boolean>>""",
)
COLUMN_PROMPTS = Table(
    "column_prompts",
    ("kind", "resource_id", "column_index"),
    "kind string, resource_id string, column_index int, name string, format string, prompt string, origin string",
)
REVIEWED_ARRIVALS = Table(
    "reviewed_arrivals",
    ("review_id", "document_id"),
    "review_id string, document_id string, requested int, answered int, failed int, red_flags int",
)
CELL_STATES = Table(
    "cell_states",
    ("review_id", "document_id", "column_index"),
    "review_id string, document_id string, column_index int, status string, summary string, flag string",
)
RESULT_LINES = Table(
    "result_lines",
    ("stream_id", "line_no"),
    """stream_id bigint, line_no int, review_id string, document_id string, column_index int, summary string,
    flag string, reasoning string""",
)
VISIBLE_TEXT = Table(
    "visible_text",
    ("stream_id", "last_seq"),
    "stream_id bigint, last_seq int, chat_id string, text string, hidden_segments int, is_complete boolean",
)
TURN_BLOCKS = Table(
    "turn_blocks",
    ("stream_id", "block_no"),
    """stream_id bigint, block_no int, kind string, text string, filename string, query string, first_seq int,
    last_seq int""",
)
QUOTA_WINDOWS = Table(
    "quota_windows",
    ("client_ip", "quota", "window_start"),
    "client_ip string, quota string, window_start timestamp, requests bigint, over_limit boolean",
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)

# Jobs store version metadata and file contents separately, so updating a version never rewrites its file.

VERSION_RECORDS = Table(
    VERSIONS.name,
    VERSIONS.key,
    """version_id string, document_id string, storage_path string, pdf_storage_path string, source string,
    version_number int, display_name string, created_at timestamp, file_id string""",
)
FILE_CONTENTS = Table(
    "file_contents",
    ("file_id",),
    """file_id string, digest string, file_bytes bigint, content binary, page_items array<array<string>>,
    bookmarks array<string>""",
)
