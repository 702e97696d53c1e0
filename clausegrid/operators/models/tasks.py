"""Batch inference outside review extraction: document question answering with citations, and column prompt generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.citations import text_before_citation_block
from clausegrid.functions.json_values import json_string
from clausegrid.functions.lists import collect_in_order
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import joined, trim_to_null, trim
from clausegrid.operators.catalog.workflows import with_workflow_permissions
from clausegrid.operators.chats.citations import (
    parse_citations,
    split_citations_by_page,
)
from clausegrid.operators.chats.messages import with_message_text
from clausegrid.operators.common.keyed import semi_join, union_all
from clausegrid.operators.common.parsing import with_parsed_json
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_current_texts
from clausegrid.operators.evidence import located_quotes
from clausegrid.operators.models.calls import ModelCalls
from clausegrid.operators.models.combining import combine_replies
from clausegrid.operators.models.prompts import (
    column_prompt,
    with_text_chunks,
    question_prompt,
)
from clausegrid.operators.reviews.grid import explode_review_columns
from clausegrid.operators.reviews.presets import with_presets
from clausegrid.sources.scratch import materialize

DEFAULT_CORPUS_QUESTIONS = {
    "summary": "Summarise the document: its parties, its purpose and its main obligations."
}

_ANSWER_KEY = ["task_id", "document_id"]


def build_corpus_tasks(
    documents: DataFrame, task_name: str, instruction: str
) -> DataFrame:
    """Return one (task_id, task, document_id, instruction) row per document for the given named instruction."""
    task_cols = {
        "task_id": F.lit(task_name),
        "task": F.lit(task_name),
        "instruction": F.lit(instruction),
    }
    return documents.select("document_id").withColumns(task_cols)


def build_message_tasks(
    messages: DataFrame, workflows: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build one task per user message and attached document that belongs to the user or to the message's project.

    The instruction is the message's workflow prompt, if the user has permission to use it, followed by the message text.
    """
    attachments = with_message_text(
        messages.filter("role = 'user' AND array_size(files) > 0")
    ).selectExpr(
        "message_id",
        "user_id",
        "project_id",
        "text",
        "workflow.id AS workflow_id",
        "explode(array_distinct(files.document_id)) AS document_id",
    )
    document_owners = documents.selectExpr(
        "document_id", "user_id AS owner", "project_id AS home"
    )
    authorised = attachments.join(document_owners, "document_id").filter(
        "owner = user_id OR home = project_id"
    )
    templates = workflows.filter("type = 'assistant'").select(
        "workflow_id", trim_to_null("prompt_md").alias("template")
    )
    with_permissions = with_workflow_permissions(authorised, workflows, profiles)
    tasks = with_permissions.join(
        templates.withColumn("can_use", F.lit(True)), ["workflow_id", "can_use"], "left"
    ).select(
        F.col("message_id").alias("task_id"),
        first_matching_condition(
            template=F.isnotnull("template"), otherwise="question"
        ).alias("task"),
        "document_id",
        trim_to_null(F.concat_ws("\n\n", "template", "text")).alias("instruction"),
    )
    return tasks.dropna()


def answer_tasks(
    tasks: DataFrame, documents: DataFrame, files: StoredFiles, model_calls: ModelCalls
) -> DataFrame:
    """Return one model answer per task and document, with each citation verified against the document's pages.

    Long texts are processed in chunks, and the per-chunk answers are then combined. A failed call or a document
    without text produces a row with status `error`.
    """
    tasks = materialize(tasks)
    chunks = with_text_chunks(tasks, "task_id", documents, files)
    prompts = chunks.select(
        *_ANSWER_KEY,
        "instruction",
        "filename",
        "part_no",
        question_prompt().alias("prompt"),
    )
    replies = combine_replies(
        model_calls.with_replies(prompts), question_prompt(), model_calls
    ).select(*_ANSWER_KEY, "reply")

    page_citations = split_citations_by_page(parse_citations(replies, *_ANSWER_KEY))
    texts = get_current_texts(semi_join(documents, tasks, "document_id"), files)
    citations_agg = collect_in_order(
        F.struct("ref", "page", "quote", "verdict", "is_exact"), "entry_no", "piece_no"
    )
    checked_citations = located_quotes(page_citations, texts, ["task_id"], load=tasks)
    evidence = checked_citations.groupBy(*_ANSWER_KEY).agg(
        citations_agg.alias("citations")
    )

    answers = tasks.join(
        replies.join(evidence, _ANSWER_KEY, "left"), _ANSWER_KEY, "left"
    )
    return answers.select(
        *_ANSWER_KEY,
        "task",
        first_matching_condition(error=F.isnull("reply"), otherwise="done").alias(
            "status"
        ),
        trim(text_before_citation_block("reply")).alias("answer"),
        F.coalesce("citations", F.array()).alias("citations"),
    )


def generate_column_prompts(
    reviews: DataFrame, workflows: DataFrame, model_calls: ModelCalls
) -> DataFrame:
    """Generate an extraction prompt for each named column of a review or template. Identical columns share one call.

    `origin` is `model` if the reply is usable, otherwise `preset` if one matches, otherwise `fallback`.
    """
    columns = union_all(
        explode_review_columns(df, f"{kind}_id").selectExpr(
            "*", f"'{kind}' AS kind", f"{kind}_id AS resource_id"
        )
        for kind, df in (("review", reviews), ("workflow", workflows))
    )
    metadata_cols = ("kind", "resource_id", "column_index", "name", "format")
    replies = model_calls.with_replies(
        columns.filter(trim("name") != "").select(
            *metadata_cols, column_prompt().alias("prompt")
        )
    )
    parsed = with_parsed_json(
        replies, "parsed", F.regexp_extract("reply", r"(?s)\{.*\}", 0)
    )
    generated_prompt = trim_to_null(json_string("parsed", "prompt"))
    prompt = F.coalesce(
        generated_prompt,
        "preset_prompt",
        joined("State what the document says about: ", trim("name"), "."),
    )
    origin = first_matching_condition(
        model=generated_prompt.isNotNull(),
        preset=F.isnotnull("preset_prompt"),
        otherwise="fallback",
    )
    return with_presets(parsed).select(
        *metadata_cols, prompt.alias("prompt"), origin.alias("origin")
    )
