"""Jobs that store chats, refresh them and build their model context."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clausegrid.functions.lists import size_or_zero
from clausegrid.operators.chats import (
    annotations,
    citations,
    context,
    hydration,
    scopes,
    titles,
    turns,
)
from clausegrid.operators.chats.messages import extract_review_chats
from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.models import tasks
from clausegrid.operators.models.calls import Model
from clausegrid.operators.reviews.grid import get_grid_columns, get_grid_rows
from clausegrid.plans.chats.labels import (
    label_all_documents,
    compute_document_numbers_and_folder_paths,
)
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import (
    BROKEN_TURNS,
    CHOSEN_TITLES,
    DOCUMENT_ANSWERS,
    MESSAGES,
    REVIEW_ROWS,
    SCOPE_DOCUMENTS,
    TOOL_RESULTS,
)
from clausegrid.sources.scratch import materialize, run_concurrently


def answer_chats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each complete recorded assistant turn as a message, resolving citations and hiding the citation block.

    Incomplete turns produce no message and are listed in the broken_turns table. Returns the newly stored turns.
    """
    job = Job(spark, "answer_chats", input_dir, output_dir)
    new_messages, _ = _store_turns(job)
    report = citations.with_citation_block(new_messages).withColumn(
        "block_entries", size_or_zero("block")
    )
    return turns.with_turn_number(report, job.messages).select(
        "stream_id",
        "chat_id",
        "turn_number",
        "answer",
        "reasoning",
        "tool_calls",
        "block_entries",
    )


def annotate_turns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store recorded turns as `answer_chats` does, and return each turn's cited versions and proposed edits."""
    _, turn_annotations = _store_turns(
        Job(spark, "annotate_turns", input_dir, output_dir)
    )
    return turn_annotations.selectExpr(
        "stream_id", "entry_no AS note_no", *annotations.ANNOTATION_COLUMNS
    )


def _store_turns(job: Job) -> tuple[DataFrame, DataFrame]:
    """Commit the unsaved turns of document chats. Returns their messages and annotations."""
    unsaved = turns.get_unsaved_turns(
        job.stream_events, scopes.get_scoped_chats(job.messages), job.messages
    )
    recorded, labelled_docs = run_concurrently(
        job.spark, lambda: materialize(unsaved), lambda: label_all_documents(job)
    )
    complete_turns = recorded.filter("is_complete")
    tool_results = materialize(
        annotations.get_turn_results(complete_turns, job.read_or_empty(TOOL_RESULTS))
    )
    turn_annotations = materialize(
        annotations.build_turn_annotations(
            citations.resolve_citations(complete_turns, labelled_docs),
            tool_results,
            job.versions,
        )
    )
    new_messages = materialize(
        turns.build_assistant_messages(complete_turns, turn_annotations, tool_results)
    )
    job.commit(
        insert={MESSAGES: new_messages},
        replace={BROKEN_TURNS: turns.broken_turns(recorded)},
    )
    return new_messages, turn_annotations


def answer_review_chats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each complete recorded reply in a review chat. Returns its citations with column and document names."""
    job = Job(spark, "answer_review_chats", input_dir, output_dir)
    chats = extract_review_chats(job.messages).join(
        job.reviews, "review_id", "left_semi"
    )
    complete_turns, grid_rows = run_concurrently(
        spark,
        lambda: materialize(
            turns.get_unsaved_turns(job.stream_events, chats, job.messages).filter(
                "is_complete"
            )
        ),
        lambda: get_grid_rows(job.reviews, job.cells, job.documents),
    )
    grid_citations = materialize(
        citations.resolve_grid_citations(
            complete_turns, get_grid_columns(job.reviews), grid_rows
        )
    )
    tool_results = annotations.get_turn_results(
        complete_turns, job.read_or_empty(TOOL_RESULTS)
    )
    job.commit(
        insert={
            MESSAGES: turns.build_assistant_messages(
                complete_turns, grid_citations, tool_results
            )
        }
    )
    return grid_citations.drop("annotation")


def title_chats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Set chat titles from recorded proposals, or generate them for untitled chats if `model` is given.

    Falls back to the chat's opening message. Titles set by the owner through `rename_chats` are preserved.
    """
    job = Job(spark, "title_chats", input_dir, output_dir)
    if model is None:
        proposals = titles.get_recorded_title_proposals(job.stream_events)
    else:
        proposals = titles.generate_title_proposals(
            job.messages, job.model_calls(model)
        )
    if job.has(CHOSEN_TITLES):
        proposals = proposals.join(job.read(CHOSEN_TITLES), "chat_id", "left_anti")
    resolved_titles = materialize(titles.resolve_chat_titles(job.messages, proposals))
    job.commit(
        upsert={
            MESSAGES: titles.apply_chat_titles(
                job.messages, resolved_titles.filter("origin <> 'stored'")
            )
        }
    )
    return resolved_titles


def rename_chats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest title requested by each chat's owner. Returns each request's outcome."""
    job = Job(spark, "rename_chats", input_dir, output_dir)
    renames = materialize(titles.validate_chat_renames(job.new_changes, job.messages))
    owner_titles = titles.chosen_titles(renames)
    upserts = {
        MESSAGES: titles.apply_chat_titles(job.messages, owner_titles),
        CHOSEN_TITLES: owner_titles,
    }
    job.commit(upsert=upserts, handled=renames)
    return renames.select("request_id", "chat_id", "title", "outcome")


def hydrate_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the edit statuses and version numbers embedded in stored messages. Returns one row per occurrence."""
    job = Job(spark, "hydrate_messages", input_dir, output_dir)
    refreshed_annotations = materialize(
        hydration.refresh_annotations(job.messages, job.edits, job.versions)
    )
    job.commit(
        upsert={
            MESSAGES: hydration.patch_stale_messages(
                job.messages, refreshed_annotations
            )
        }
    )
    return refreshed_annotations.drop("patch")


def build_chat_context(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the context for each chat's next model call: write its scope's document list and return its turns."""
    job = Job(spark, "build_chat_context", input_dir, output_dir)
    numbered_docs, folder_paths = compute_document_numbers_and_folder_paths(job)
    job.commit(
        replace={
            SCOPE_DOCUMENTS: scopes.build_document_lists(numbered_docs, folder_paths)
        }
    )
    return context.build_model_turns(
        job.messages,
        scopes.get_scoped_chats(job.messages),
        numbered_docs.filter("label IS NOT NULL"),
    )


def build_review_chat_context(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the context for each review chat's next model call: write each grid's row list and return the turns."""
    job = Job(spark, "build_review_chat_context", input_dir, output_dir)
    grid_rows = job.commit(
        replace={REVIEW_ROWS: get_grid_rows(job.reviews, job.cells, job.documents)}
    ).read(REVIEW_ROWS)
    return context.build_review_turns(
        job.messages, extract_review_chats(job.messages), job.reviews, grid_rows
    )


def model_answer_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    corpus_questions: Mapping[str, str] = tasks.DEFAULT_CORPUS_QUESTIONS,
) -> DataFrame:
    """Answer questions about documents with a model, verify the citations and store the answers.

    Each user message, with its prompt template, is run against its attached documents. Each of the named
    `corpus_questions` (a summary by default) is run against every ready document. Subsequent runs call a NamedModel
    only for new or changed questions and documents.
    """
    job = Job(spark, "model_answer_documents", input_dir, output_dir)
    ready_docs = job.documents.filter("status = 'ready'")
    task_dfs = [
        tasks.build_corpus_tasks(ready_docs, name, question)
        for name, question in corpus_questions.items()
    ]
    task_dfs.append(
        tasks.build_message_tasks(job.messages, job.workflows, job.profiles, ready_docs)
    )
    answers = tasks.answer_tasks(
        union_all(task_dfs), ready_docs, job.files, job.model_calls(model, lasting=True)
    )
    return job.commit(replace={DOCUMENT_ANSWERS: answers}).read(DOCUMENT_ANSWERS)
