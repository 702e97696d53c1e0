"""Build the conversation context for each chat's next model call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.columns import sort_columns
from clausegrid.functions.json_values import is_json_object, json_list, json_string
from clausegrid.functions.lists import collect_in_order, lookup, build_struct
from clausegrid.functions.text import joined, empty_if_null
from clausegrid.operators.chats.messages import MESSAGE_ORDER, with_message_text
from clausegrid.operators.chats.scopes import SCOPE_KEY
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.operators.common.keyed import last_per_key, prepare_for_skew_join
from clausegrid.sources.scratch import materialize

# Maps each tool event type to its name in the activity summary.
ACTIVITIES = {
    "doc_created": "created",
    "doc_edited": "edited",
    "doc_read": "read",
    "doc_replicated": "copied",
    "workflow_applied": "workflow",
}

_GRID_INTRODUCTION = 'This chat is about the review "%s", which has %d rows. Cite its cells by position, from 0.'


def get_last_turn_activity(
    messages: DataFrame, chats: DataFrame, labelled_docs: DataFrame
) -> DataFrame:
    """Return one row per tool action in each scoped chat's last assistant message, using current document labels."""
    replies = messages.filter("role = 'assistant'").select(
        "chat_id", "role", "content", *MESSAGE_ORDER
    )
    latest = last_per_key(replies, ["chat_id"], MESSAGE_ORDER).join(
        chats.select("chat_id", *SCOPE_KEY), "chat_id"
    )
    lines = F.posexplode(
        F.flatten(F.array_compact(F.transform("events", _activity_lines)))
    )
    exploded = with_message_text(latest).select(
        "chat_id", "message_id", *SCOPE_KEY, lines.alias("line_no", "line")
    )

    is_copy, is_workflow = (
        F.col("line.activity") == activity for activity in ("copied", "workflow")
    )
    name = (
        F.when(is_copy, json_string("line.subject", "new_filename"))
        .when(is_workflow, json_string("line.subject", "title"))
        .otherwise(F.col("line.filename"))
    )
    activities = exploded.withColumns(
        {
            "activity": F.col("line.activity"),
            "name": name,
            "copy_of": F.when(is_copy, F.col("line.filename")),
            "document_id": F.when(
                ~is_workflow, json_string("line.subject", "document_id")
            ),
        }
    )
    return _with_label(activities, labelled_docs).select(
        "chat_id", "message_id", "line_no", "activity", "name", "label", "copy_of"
    )


def build_model_turns(
    messages: DataFrame, chats: DataFrame, labelled_docs: DataFrame
) -> DataFrame:
    """Return every message of the scoped chats with its turn number and the `prompt` text sent to the model.

    User turns are prefixed with their attachments and workflow. The last assistant turn ends with its activity summary.
    """
    scopes = materialize(chats.select("chat_id", *SCOPE_KEY))
    doc_counts = prepare_for_skew_join(
        labelled_docs.groupBy(*SCOPE_KEY).agg(F.count("*").alias("document_count"))
    )
    turns = (
        number_turns(messages)
        .withColumn("workflow", F.expr("IF(role = 'user', workflow, NULL)"))
        .join(scopes.join(doc_counts, SCOPE_KEY, "left"), "chat_id")
        .join(
            _format_attachments(messages.join(scopes, "chat_id"), labelled_docs),
            "message_id",
            "left",
        )
        .join(
            _summarize_activity(
                get_last_turn_activity(messages, scopes, labelled_docs)
            ),
            "message_id",
            "left",
        )
    )
    workflow = joined(
        "Follow the workflow ",
        empty_if_null("workflow.title"),
        " (id ",
        empty_if_null("workflow.id"),
        ").",
    )
    prompt = F.concat_ws(
        "\n\n",
        joined("Attached documents:\n", F.col("attachments")),
        F.when(F.isnotnull(F.coalesce("workflow.id", "workflow.title")), workflow),
        "text",
        joined("Done in this turn:\n", F.col("digest")),
    )
    return turns.select(
        "chat_id",
        "turn_no",
        "message_id",
        "role",
        "attachments",
        F.col("workflow.title").alias("workflow_title"),
        F.zeroifnull("document_count").alias("document_count"),
        prompt.alias("prompt"),
    )


def build_review_turns(
    messages: DataFrame, chats: DataFrame, reviews: DataFrame, grid_rows: DataFrame
) -> DataFrame:
    """Return (chat_id, turn_no, role, prompt) for chats about existing reviews. Turn 0 is the system prompt.

    It lists the grid's columns but only counts `grid_rows`, since there can be too many for one prompt.
    """
    column_lines = F.transform(
        sort_columns("columns_config"),
        lambda c, i: joined("Col ", i, ": ", empty_if_null(c["name"])),
    )
    heading = F.format_string(
        _GRID_INTRODUCTION, empty_if_null("title"), F.zeroifnull("count")
    )
    grids = reviews.join(grid_rows.groupBy("review_id").count(), "review_id", "left")
    system_prompts = prepare_for_skew_join(
        grids.select(
            "review_id", F.concat_ws("\n", heading, column_lines).alias("prompt")
        )
    )
    system_turns = materialize(
        chats.select("chat_id", "review_id").join(system_prompts, "review_id")
    )
    turns = number_turns(messages.join(system_turns, "chat_id", "left_semi"))
    return system_turns.selectExpr(
        "chat_id", "0 AS turn_no", "'system' AS role", "prompt"
    ).unionByName(
        turns.selectExpr("chat_id", "turn_no + 1 AS turn_no", "role", "text AS prompt")
    )


def number_turns(messages: DataFrame) -> DataFrame:
    """Return each message's text and workflow with its zero-based `turn_no` within the chat."""
    turns = messages.select("chat_id", "role", "content", "workflow", *MESSAGE_ORDER)
    return with_message_text(
        with_row_number(turns, "rank", ["chat_id"], MESSAGE_ORDER)
    ).selectExpr(
        "chat_id", "rank - 1 AS turn_no", "message_id", "role", "text", "workflow"
    )


def _activity_lines(event: Column) -> Column:
    """Build an event's activity lines. Each `subject` is a JSON object: the event itself or an entry of its `copies`."""
    activity = lookup(ACTIVITIES, json_string(event, "type"))
    filename = json_string(event, "filename")
    copies = F.filter(json_list(event, "copies"), is_json_object)
    subjects = F.when(activity == "copied", copies).when(
        activity.isNotNull(), F.array(event)
    )
    return F.transform(
        subjects,
        lambda subject: build_struct(
            activity=activity, filename=filename, subject=subject
        ),
    )


def _with_label(df: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    return df.join(
        labelled_docs.select(*SCOPE_KEY, "document_id", "label"),
        [*SCOPE_KEY, "document_id"],
        "left",
    )


def _format_attachments(messages: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    entries = F.posexplode(F.array_compact("files")).alias("line_no", "file")
    files = (
        messages.filter("role = 'user'")
        .select("message_id", *SCOPE_KEY, entries)
        .select("*", "file.*")
    )
    line = F.concat_ws("", F.lit("- "), joined(F.col("label"), ": "), "filename")
    return _concat_lines_per_message(
        _with_label(files, labelled_docs), line, "attachments"
    )


def _summarize_activity(activity: DataFrame) -> DataFrame:
    label = joined("(", F.col("label"), ")")
    origin = joined("from ", F.col("copy_of"))
    return _concat_lines_per_message(
        activity,
        F.concat_ws(" ", F.lit("-"), "activity", "name", label, origin),
        "digest",
    )


def _concat_lines_per_message(
    df: DataFrame, line: Column, output_col: str
) -> DataFrame:
    return df.groupBy("message_id").agg(
        F.array_join(collect_in_order(line, "line_no"), "\n").alias(output_col)
    )
