"""Build model prompts as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.answers import NOT_FOUND
from clausegrid.functions.citations import BLOCK_END, BLOCK_START
from clausegrid.functions.formats import FORMAT_HINTS, resolve_format
from clausegrid.functions.lists import collect_in_order, lookup, build_struct
from clausegrid.functions.text import joined, null_if_empty, empty_if_null, trim
from clausegrid.operators.common.keyed import semi_join
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_current_texts, with_text
from clausegrid.operators.models.parts import chunk_texts
from clausegrid.operators.reviews.grid import GRID_ROW_KEY
from clausegrid.sources.scratch import materialize

# Maximum number of document characters per request.
MAX_REQUEST_CHARS = 120_000
# Consecutive chunks overlap so that any short passage appears intact in at least one chunk.
PART_OVERLAP_CHARS = 2_000

_EXTRACTION_INSTRUCTIONS = f"""\
Answer every question below from the document alone.
Write one line of JSON per question and nothing else, shaped like this:
{{"column_index": <the question's index>, "summary": "...", "flag": "...", "reasoning": "..."}}
The summary holds only the answer, in the format asked for. If the document is silent, it is "{NOT_FOUND}".
Follow each statement with its evidence, copied exactly: [[page:<number>||quote:<a few words>]]
The flag is green (favourable), yellow (needs attention), red (a problem) or grey (neutral or not found).
"""
_QUESTION_INSTRUCTIONS = f"""\
Carry out the task below on the document alone. Mark each statement with a number in brackets, such as [1].
End with the evidence for those numbers, each quote copied exactly:
{BLOCK_START}[{{"ref": 1, "doc_id": "doc-0", "page": <number>, "quote": "..."}}]{BLOCK_END}
"""
_COMBINING_NOTE = """\
This document was too long for one request and was read in parts. In place of its text you get, in order, what was
found in each part. Give one answer for the whole document: keep every distinct finding with its evidence, and where
parts disagree, a part that found a provision outweighs one that did not see it.
"""
_COLUMN_INSTRUCTIONS = """\
A table compares legal documents, one per row. Write the instruction by which the column below is filled in.
Say what to look for in a document; the answer format is given separately.
Reply with JSON shaped like {"prompt": "..."} and nothing else.
"""
_TITLE_INSTRUCTIONS = "Reply with a title of a few words for the conversation that opens with the message below.\n"


def build_extraction_tasks(positions: DataFrame) -> DataFrame:
    """Materialize one row per review and document in `positions`, with its `column_indexes` and `questions`."""
    questions = collect_in_order(
        build_struct(index="column_index", question=column_question()), "list_position"
    )
    agg_exprs = questions["index"].alias("column_indexes"), F.array_join(
        questions["question"], ""
    ).alias("questions")
    return materialize(positions.groupBy(*GRID_ROW_KEY).agg(*agg_exprs))


def build_single_requests(
    tasks: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Build exactly one request per extraction task, flagged as `truncated` if its text exceeds the size limit."""
    truncation_exprs = (
        f"length(review_text) > {MAX_REQUEST_CHARS} AS truncated",
        f"left(review_text, {MAX_REQUEST_CHARS}) AS text",
    )
    texts = _get_task_texts(tasks, documents, files).selectExpr(
        "document_id", *truncation_exprs
    )
    return _with_document(tasks, "review_id", documents, texts).select(
        *GRID_ROW_KEY,
        "column_indexes",
        F.length("text").alias("sent_chars"),
        F.sha2("text", 256).alias("sent_sha256"),
        F.expr("truncated IS TRUE AS truncated"),
        extraction_prompt().alias("prompt"),
    )


def build_chunked_requests(
    tasks: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Build one or more requests per extraction task, covering its full text in ordered, non-overlapping chunks."""
    chunks = chunk_texts(_get_task_texts(tasks, documents, files), MAX_REQUEST_CHARS)
    requests = _with_document(tasks, "review_id", documents, chunks).fillna(
        {"part_no": 0, "part_count": 1}
    )
    return requests.select(
        *GRID_ROW_KEY,
        "part_no",
        "part_count",
        "column_indexes",
        F.expr(f"part_no * {MAX_REQUEST_CHARS}L AS start_offset"),
        F.length("text").alias("sent_chars"),
        F.sha2("text", 256).alias("sent_sha256"),
        extraction_prompt().alias("prompt"),
    )


def with_text_chunks(
    tasks: DataFrame, task_id_col: str, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    """Join each task to its document's `filename` and numbered `text` chunks. Blank texts produce no rows.

    Each document is chunked once, regardless of its number of tasks. A chunk that starts mid-page is prefixed with
    that page's heading so that it can still be cited.
    """
    texts = _get_task_texts(tasks, documents, files).filter(
        F.exists("pages", lambda page: trim(page) != "")
    )
    chunks = chunk_texts(texts, MAX_REQUEST_CHARS, PART_OVERLAP_CHARS).withColumn(
        "text", F.concat_ws("", "heading", "text")
    )
    return _with_document(tasks, task_id_col, documents, chunks.drop("heading")).filter(
        F.isnotnull("part_no")
    )


def column_question() -> Column:
    """Format the row's review column as a `<question>` block."""
    format_args = empty_if_null("name"), empty_if_null("prompt"), _format_guidance()
    return F.format_string(
        '<question index="%d">\nName: %s\nAsk: %s\n%s\n</question>\n',
        "column_index",
        *format_args,
    )


def to_combining_prompt(prompt: Column) -> Column:
    """Prefix a prompt with instructions to treat its `text` as per-chunk findings and combine them."""
    return joined(_COMBINING_NOTE, prompt)


def extraction_prompt() -> Column:
    """Build the prompt for answering the row's `questions` about its `filename` and `text`."""
    return joined(_EXTRACTION_INSTRUCTIONS, F.col("questions"), _format_document())


def question_prompt() -> Column:
    """Build the prompt for applying the row's `instruction` to its `filename` and `text`."""
    return joined(
        _QUESTION_INSTRUCTIONS,
        "<task>\n",
        F.col("instruction"),
        "\n</task>\n",
        _format_document(),
    )


def column_prompt() -> Column:
    """Build the prompt for generating a review column's extraction instruction from `name`, `format` and `tags`."""
    return joined(
        _COLUMN_INSTRUCTIONS,
        "<column>\nName: ",
        F.col("name"),
        "\n",
        _format_guidance(),
        "\n</column>\n",
    )


def title_prompt() -> Column:
    """Build the prompt for generating a chat title from the row's `opening` message."""
    return joined(
        _TITLE_INSTRUCTIONS, "<message>\n", F.col("opening"), "\n</message>\n"
    )


def _get_task_texts(
    tasks: DataFrame, documents: DataFrame, files: StoredFiles
) -> DataFrame:
    return get_current_texts(semi_join(documents, tasks, "document_id"), files)


def _with_document(
    tasks: DataFrame, task_id_col: str, documents: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each task to its document's filename and rows in `texts`. `text` is empty if no row in `texts` matches."""
    tasks_with_filename = tasks.join(
        documents.select("document_id", "filename"), "document_id"
    )
    return with_text(tasks_with_filename, texts, [task_id_col], load=tasks).withColumn(
        "text", empty_if_null("text")
    )


def _format_guidance() -> Column:
    tags = joined("\nTags: ", null_if_empty(F.array_join("tags", ", ")))
    return F.concat_ws(
        "", F.lit("Format: "), lookup(FORMAT_HINTS, resolve_format("format")), tags
    )


def _format_document() -> Column:
    return joined(
        "<filename>",
        F.col("filename"),
        "</filename>\n<document>\n",
        F.col("text"),
        "\n</document>\n",
    )
