"""Generate, resolve and update chat titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import trim_to_null, null_if_empty, empty_if_null, trim
from clausegrid.operators.chats.messages import (
    MESSAGE_ORDER,
    extract_chats,
    document_chats,
    with_message_text,
)
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    first_per_key,
    prepare_for_skew_join,
    with_match_flag,
)
from clausegrid.operators.common.requests import last_non_null, parse_requests
from clausegrid.operators.models.calls import ModelCalls
from clausegrid.operators.models.prompts import title_prompt
from clausegrid.operators.models.recordings import assemble_streams, get_stream_headers

REVIEW_CHAT_TITLE_CHARS = 80
# Maximum length of the fallback title, taken from the opening message when the model's proposal is empty or missing.
EMPTY_PROPOSAL_FALLBACK_CHARS = 60
NO_PROPOSAL_FALLBACK_CHARS = 120


def get_opening_messages(messages: DataFrame) -> DataFrame:
    """Return (chat_id, opening) with the text of each chat's first user message."""
    user_messages = messages.filter("role = 'user'").select(
        "chat_id", "role", "content", *MESSAGE_ORDER
    )
    first_messages = first_per_key(user_messages, ["chat_id"], MESSAGE_ORDER)
    return with_message_text(first_messages).selectExpr("chat_id", "text AS opening")


def get_recorded_title_proposals(events: DataFrame) -> DataFrame:
    """Return (chat_id, reply) from each chat's last complete title stream."""
    streams = assemble_streams(
        events, get_stream_headers(events, "title"), "chat_id"
    ).filter("is_complete")
    return streams.groupBy("chat_id").agg(F.max_by("reply", "stream_id").alias("reply"))


def generate_title_proposals(messages: DataFrame, model_calls: ModelCalls) -> DataFrame:
    """Return (chat_id, reply) with a model-generated title for each untitled chat with a non-blank opening message."""
    untitled = (
        extract_chats(messages)
        .filter(empty_if_null("title") == "")
        .join(get_opening_messages(messages), "chat_id")
    )
    return model_calls.with_replies(
        untitled.filter(trim("opening") != "").select(
            "chat_id", title_prompt().alias("prompt")
        )
    )


def resolve_chat_titles(messages: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return each chat's title and its `origin`: the model, the opening message or the stored title.

    A review chat uses a proposal only if it is untitled, and never falls back to its opening message.
    """
    proposal = trim("reply")
    is_untitled = empty_if_null("title") == ""
    is_review_chat = F.isnotnull("review_id")
    proposed = F.when(~is_review_chat, proposal).when(
        is_untitled, F.substring(proposal, 1, REVIEW_CHAT_TITLE_CHARS)
    )
    fallback = (
        F.when(is_review_chat, None)
        .when(
            proposal == "",
            F.substring(trim("opening"), 1, EMPTY_PROPOSAL_FALLBACK_CHARS),
        )
        .when(is_untitled, F.substring("opening", 1, NO_PROPOSAL_FALLBACK_CHARS))
    )
    candidates = (
        extract_chats(messages)
        .join(get_opening_messages(messages), "chat_id", "left")
        .join(proposals, "chat_id", "left")
        .withColumns(
            {"proposed": null_if_empty(proposed), "fallback": null_if_empty(fallback)}
        )
    )
    origin = first_matching_condition(
        model=F.isnotnull("proposed"),
        message=F.isnotnull("fallback"),
        otherwise="stored",
    )
    title = F.coalesce("proposed", "fallback", "title")
    return candidates.select("chat_id", title.alias("title"), origin.alias("origin"))


def validate_chat_renames(request_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each rename request with its trimmed `title` and its outcome: blank, denied or renamed.

    Only the owner may rename a chat, even in a shared project. Review chats cannot be renamed.
    """
    title = trim_to_null(json_string("body", "title")).alias("title")
    requests = parse_requests(request_log, "rename_chat", target="chat_id")
    owners = document_chats(messages).select("chat_id", "user_id")
    renames = with_match_flag(
        requests.select("request_id", "ts", "user_id", "chat_id", title),
        owners,
        "is_owner",
    )
    outcome = first_matching_condition(
        blank=F.isnull("title"), denied=~F.col("is_owner"), otherwise="renamed"
    )
    return renames.withColumn("outcome", outcome)


def chosen_titles(renames: DataFrame) -> DataFrame:
    """Return (chat_id, title, renamed_at) from each chat's latest accepted rename."""
    accepted = renames.filter("outcome = 'renamed'").groupBy("chat_id")
    return prepare_for_skew_join(
        accepted.agg(
            last_non_null("title").alias("title"), F.max("ts").alias("renamed_at")
        )
    )


def apply_chat_titles(messages: DataFrame, titles: DataFrame) -> DataFrame:
    """Return all messages of the chats in `titles` (chat_id, title), with the denormalized `chat_title` updated."""
    return get_updated_rows(
        messages, titles.selectExpr("chat_id", "title AS chat_title"), ["chat_id"]
    )
