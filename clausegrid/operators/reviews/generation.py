"""Parse model replies into answers and merge them into the review grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.answers import (
    ANSWER_FIELDS,
    NOT_ADDRESSED,
    NOT_FOUND,
    serialize_cell_content,
    extract_summary,
    extract_answer_fields,
)
from clausegrid.functions.ids import stable_id
from clausegrid.functions.json_values import (
    is_json_null,
    json_int,
    json_string,
    json_string_or_digits,
)
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import trim
from clausegrid.operators.catalog.rights import AccessControl
from clausegrid.operators.common.keyed import last_per_key, with_match_flag
from clausegrid.operators.common.parsing import with_parsed_json
from clausegrid.operators.common.requests import parse_requests
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.models.calls import ModelCalls
from clausegrid.operators.models.combining import combine_replies
from clausegrid.operators.models.prompts import (
    column_question,
    extraction_prompt,
    build_extraction_tasks,
    with_text_chunks,
)
from clausegrid.operators.models.recordings import (
    assemble_streams,
    get_latest_attempts,
    get_recorded_lines,
    split_reply_lines,
    get_stream_headers,
)
from clausegrid.operators.reviews.grid import (
    GRID_COLUMN_KEY,
    GRID_ROW_KEY,
    POSITION_KEY,
    explode_review_columns,
)
from clausegrid.sources.scratch import materialize_and_count

PROSE_SUMMARY_CHARS = 500


def parse_answer_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into answer fields, keeping only JSON objects with an integer column_index."""
    answer_fields = extract_answer_fields(
        "parsed", json_string_or_digits("parsed", "summary")
    )
    parsed_lines = with_parsed_json(lines, "parsed", trim("line")).withColumn(
        "column_index", json_int("parsed", "column_index")
    )
    return (
        parsed_lines.filter(F.isnotnull("column_index"))
        .withColumns(answer_fields)
        .drop("line", "parsed")
    )


def recorded_answers(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the answers from the latest recorded extraction for each review and document in `positions`.

    Only the last line for each column is kept. Recordings for other documents are never assembled.
    """
    latest_attempts = get_latest_attempts(
        _get_matching_stream_heads(events, "extract", positions.select(*GRID_ROW_KEY)),
        "document_id",
    )
    lines = get_recorded_lines(events, latest_attempts, target="review_id")
    return last_per_key(parse_answer_lines(lines), POSITION_KEY, ["line_no"]).drop(
        "line_no"
    )


def generate_model_answers(
    positions: DataFrame,
    documents: DataFrame,
    files: StoredFiles,
    model_calls: ModelCalls,
) -> DataFrame:
    """Generate answers for the given positions, batching all columns of a document into one model call.

    Long texts are sent in chunks. A column is answered only if every chunk returns an answer for it. If several
    chunks have findings, an additional call combines them. Documents without text are skipped.
    """
    chunks = with_text_chunks(
        build_extraction_tasks(positions), "review_id", documents, files
    )
    replies = model_calls.with_replies(
        chunks.select(
            *GRID_ROW_KEY, "part_no", "part_count", extraction_prompt().alias("prompt")
        )
    )
    answers, multi_chunk_answer_count = materialize_and_count(
        _get_latest_answers(replies), F.col("part_count") > 1
    )
    single_chunk_answers = answers.filter("part_count = 1").select(
        *POSITION_KEY, *ANSWER_FIELDS
    )
    if not multi_chunk_answer_count:
        return single_chunk_answers

    questions = positions.select(*POSITION_KEY, column_question().alias("questions"))
    findings = _select_part_findings(answers.filter("part_count > 1")).join(
        questions, POSITION_KEY
    )
    findings = findings.join(documents.select("document_id", "filename"), "document_id")
    combined_replies = combine_replies(findings, extraction_prompt(), model_calls)
    combined_answers = _get_latest_answers(
        combined_replies.selectExpr(*GRID_ROW_KEY, "column_index AS asked", "reply")
    )
    return single_chunk_answers.unionByName(
        combined_answers.filter("column_index = asked").drop("asked")
    )


def merge_answers(positions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each position's `outcome` and, for unfinished positions, the new cell.

    Finished positions have outcome kept. The rest are done if answered, with the new summary, flag and reasoning
    as their content, and error otherwise.
    """
    current_cells = positions.select(*POSITION_KEY, "cell_id", "created_at", "finished")
    cells_with_answers = current_cells.join(answers, POSITION_KEY, "left").withColumns(
        {field: F.when(~F.col("finished"), F.col(field)) for field in ANSWER_FIELDS}
    )
    return cells_with_answers.withColumns(
        {
            "outcome": first_matching_condition(
                kept=F.col("finished"), done=F.isnotnull("summary"), otherwise="error"
            ),
            "cell_id": F.coalesce("cell_id", stable_id("cell", *POSITION_KEY)),
            "created_at": F.coalesce("created_at", F.current_timestamp()),
            **_build_cell_columns(),
        }
    )


def validate_regeneration_requests(
    log: DataFrame,
    reviews: DataFrame,
    documents: DataFrame,
    access_control: AccessControl,
) -> DataFrame:
    """Return each cell regeneration request with its position and outcome: denied, no_column or accepted."""
    requests = parse_requests(log, "regenerate_cell", target="review_id").select(
        "request_id",
        "user_id",
        "review_id",
        json_string("body", "document_id").alias("document_id"),
        json_int("body", "column_index").alias("column_index"),
    )
    checked_requests = access_control.mark_review_readers(
        requests, reviews
    ).withColumnRenamed("is_reader", "reads_review")
    checked_requests = access_control.mark_document_readers(checked_requests, documents)
    checked_requests = with_match_flag(
        checked_requests,
        explode_review_columns(reviews).select(*GRID_COLUMN_KEY),
        "has_column",
    )
    outcome = first_matching_condition(
        denied=F.expr("NOT (reads_review AND is_reader)"),
        no_column=~F.col("has_column"),
        otherwise="accepted",
    )
    return checked_requests.select(
        "request_id", *POSITION_KEY, outcome.alias("outcome")
    )


def parse_recorded_cell_answers(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Parse the answer from each position's latest single-cell recording, if it is complete and not blank.

    Expects one JSON object, optionally in a code fence. A plain-text reply is truncated and used as the summary.
    """
    latest_attempts = get_latest_attempts(
        _get_matching_stream_heads(events, "cell", positions.select(*POSITION_KEY)),
        "document_id",
        "column_index",
    )
    streams = assemble_streams(events, latest_attempts, target="review_id").filter(
        F.col("is_complete") & (trim("reply") != "")
    )
    parsed_replies = with_parsed_json(
        streams,
        "parsed",
        trim(F.regexp_replace("reply", r"(?i)\A`{3}(?:json)?|`{3}\z", "")),
    )
    answer_fields = extract_answer_fields("parsed", extract_summary("parsed"))
    prose_summary = F.when(
        F.isnull("parsed") | is_json_null("parsed"),
        F.substring(trim("reply"), 1, PROSE_SUMMARY_CHARS),
    )
    answer_fields["summary"] = F.coalesce(prose_summary, answer_fields["summary"])
    return parsed_replies.withColumns(answer_fields).select(
        *POSITION_KEY, *ANSWER_FIELDS
    )


def apply_regenerated_answers(positions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the positions with their new status, answer and cell content. Unanswered positions get status error."""
    return (
        positions.select(*POSITION_KEY)
        .join(answers, POSITION_KEY, "left")
        .withColumns(_build_cell_columns())
    )


def _get_matching_stream_heads(
    events: DataFrame, channel: str, target_keys: DataFrame
) -> DataFrame:
    target_keys = target_keys.withColumnRenamed("review_id", "target_id").distinct()
    return get_stream_headers(events, channel).join(
        target_keys, target_keys.columns, "left_semi"
    )


def _get_latest_answers(replies: DataFrame) -> DataFrame:
    """Return the last answer per review column in each `reply`, preserving the other input columns."""
    passthrough_columns = [name for name in replies.columns if name != "reply"]
    answers = parse_answer_lines(
        split_reply_lines(
            replies.withColumn("is_closed", F.lit(True)), *passthrough_columns
        )
    )
    return last_per_key(
        answers, [*passthrough_columns, "column_index"], ["line_no"]
    ).drop("line_no")


def _select_part_findings(answers: DataFrame) -> DataFrame:
    """Return each chunk's finding as a JSON `reply`, for positions answered by every chunk.

    Falls back to the first chunk's answer if no chunk has a finding.
    """
    has_finding = ~F.col("summary").isin(NOT_FOUND, NOT_ADDRESSED)
    position_stats = answers.groupBy(*POSITION_KEY).agg(
        F.count("*").alias("answered"), F.bool_or(has_finding).alias("any_found")
    )
    fully_answered = answers.join(position_stats, POSITION_KEY).filter(
        "answered = part_count"
    )
    reply_json = F.to_json(F.struct("column_index", *ANSWER_FIELDS)).alias("reply")
    return fully_answered.filter(
        has_finding | F.expr("part_no = 0 AND NOT any_found")
    ).select(*POSITION_KEY, "part_no", reply_json)


def _build_cell_columns() -> dict[str, Column]:
    return {
        "status": first_matching_condition(
            done=F.isnotnull("summary"), otherwise="error"
        ),
        "content": serialize_cell_content(),
    }
