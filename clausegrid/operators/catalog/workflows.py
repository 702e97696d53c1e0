"""Resolve workflow template permissions and process update, share and hide requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.columns import parse_columns_config
from clausegrid.functions.emails import canonical_email, clean_emails
from clausegrid.functions.json_values import (
    is_json_null,
    is_json_true,
    json_string,
    json_strings,
)
from clausegrid.functions.lists import collect_in_order, build_struct
from clausegrid.functions.logic import first_matching_condition, holds
from clausegrid.functions.text import trim_to_null, null_if_empty
from clausegrid.operators.catalog.sharing import flag_self_shares
from clausegrid.operators.common.keyed import (
    get_updated_rows,
    first_per_key,
    last_per_key,
    prepare_for_skew_join,
    union_all,
)
from clausegrid.operators.common.parallelism import get_task_count
from clausegrid.operators.common.requests import (
    REQUEST_ORDER,
    last_non_null,
    parse_requests,
)

SHARE_KEY = ("workflow_id", "shared_with_email")
SHARE_FIELDS = ("shared_with_email", "shared_by_user_id", "allow_edit")


def get_stored_shares(workflows: DataFrame) -> DataFrame:
    """Return stored shares deduplicated by workflow and email, keeping the first entry in the list."""
    exploded = workflows.select(
        "workflow_id", F.posexplode("shares").alias("position", "share")
    )
    shares = exploded.select("workflow_id", "position", "share.*").filter(
        F.isnotnull("shared_with_email")
    )
    return first_per_key(shares, SHARE_KEY, ["position"]).drop("position")


def resolve_user_shares(workflows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (workflow_id, user_id, shared_by_user_id, allow_edit) for shares that match a registered user."""
    user_emails = profiles.select(
        "user_id", canonical_email("email").alias("shared_with_email")
    )
    shares = get_stored_shares(workflows).join(user_emails, "shared_with_email")
    return shares.select(
        "workflow_id",
        "user_id",
        "shared_by_user_id",
        holds("allow_edit").alias("allow_edit"),
    )


def with_workflow_permissions(
    df: DataFrame, workflows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add `can_use` and `can_edit` for each row's user and workflow. Built-in workflows are read-only."""
    owners = workflows.selectExpr(
        "workflow_id", "user_id AS _owner", "is_system AS _builtin"
    )
    shares = resolve_user_shares(workflows, profiles).selectExpr(
        "workflow_id", "user_id", "allow_edit AS _editor"
    )
    permissions = {
        "can_use": holds(F.expr("_builtin OR _owner = user_id OR _editor IS NOT NULL")),
        "can_edit": holds(F.expr("NOT _builtin AND (_owner = user_id OR _editor)")),
    }
    joined = df.join(owners, "workflow_id", "left").join(
        shares, ["workflow_id", "user_id"], "left"
    )
    return joined.withColumns(permissions).drop("_owner", "_builtin", "_editor")


def list_available_workflows(workflows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per user and template they can use: built-in, owned or shared with them."""
    details = workflows.select(
        "workflow_id",
        "is_system",
        "practice",
        F.col("user_id").alias("owner"),
        holds(F.expr("type = 'assistant' AND prompt_md <> ''")).alias(
            "usable_as_prompt"
        ),
    )
    custom = details.filter("NOT is_system").withColumn("listed", F.lit(True))
    owned = custom.withColumns({"user_id": F.col("owner"), "allow_edit": F.lit(True)})
    sharer_names = profiles.select(
        F.col("user_id").alias("shared_by_user_id"),
        F.coalesce(null_if_empty("display_name"), null_if_empty("email")).alias(
            "shared_by_name"
        ),
    )
    shared = custom.join(
        resolve_user_shares(workflows, profiles), "workflow_id"
    ).filter("NOT owner <=> user_id")
    workflows_by_origin = {
        "builtin": _cross_join_builtins(details.filter("is_system"), profiles),
        "own": owned.join(profiles, "user_id", "left_semi"),
        "shared": shared.join(sharer_names, "shared_by_user_id", "left"),
    }
    return union_all(
        df.withColumn("origin", F.lit(origin))
        for origin, df in workflows_by_origin.items()
    ).select(
        "user_id",
        "workflow_id",
        "origin",
        "allow_edit",
        "shared_by_name",
        "listed",
        "usable_as_prompt",
        "practice",
    )


def _cross_join_builtins(builtins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cross join users with built-in templates.

    Users are hashed into buckets and templates are replicated to every bucket, so neither side has to be small.
    """
    num_buckets = get_task_count(profiles.sparkSession)
    users = profiles.select(
        "user_id",
        "hidden_workflow_ids",
        F.pmod(F.hash("user_id"), F.lit(num_buckets)).alias("bucket"),
    )
    replicated = builtins.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    is_hidden = holds(F.array_contains("hidden_workflow_ids", F.col("workflow_id")))
    return users.join(replicated, "bucket").withColumns(
        {"allow_edit": F.lit(False), "listed": ~is_hidden}
    )


def count_practice_facets(available_workflows: DataFrame) -> DataFrame:
    """Count each user's listed templates, total and editable, by practice area for use as filter facets."""
    listed = available_workflows.filter("listed AND practice <> ''")
    return listed.groupBy("user_id", "practice").agg(
        F.count("*").alias("workflow_count"),
        F.count_if("allow_edit").alias("editable_count"),
    )


def validate_workflow_updates(
    log: DataFrame, workflows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each update with the fields it supplies and its outcome: denied or applied.

    `practice` is wrapped in a struct to distinguish an explicit null, which clears the field, from an omitted value.
    """
    practice = json_string("body", "practice")
    sets_practice = practice.isNotNull() | is_json_null("body", "practice")
    updates = parse_requests(log, "update_workflow", target="workflow_id").select(
        "request_id",
        "ts",
        "user_id",
        "workflow_id",
        json_string("body", "title").alias("title"),
        json_string("body", "prompt_md").alias("prompt_md"),
        parse_columns_config("body").alias("columns_config"),
        F.when(sets_practice, build_struct(value=practice)).alias("practice"),
    )
    outcome = first_matching_condition(applied=F.col("can_edit"), otherwise="denied")
    return with_workflow_permissions(updates, workflows, profiles).withColumn(
        "outcome", outcome
    )


def apply_workflow_updates(workflows: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all workflows with the latest accepted value of each field and their `applied` and `refused` counts."""
    fields = ("title", "prompt_md", "columns_config", "practice")
    patches = (
        updates.withColumns(
            {field: F.when(F.col("can_edit"), F.col(field)) for field in fields}
        )
        .groupBy("workflow_id")
        .agg(
            *(last_non_null(field).alias(f"new_{field}") for field in fields),
            F.count_if("can_edit").cast("int").alias("applied"),
            F.count_if(~F.col("can_edit")).cast("int").alias("refused"),
        )
    )
    updated_cols = {
        "title": F.coalesce("new_title", "title"),
        "prompt_md": F.coalesce("new_prompt_md", "prompt_md"),
        "columns_config": F.coalesce("new_columns_config", "columns_config"),
        "practice": F.nvl2("new_practice", "new_practice.value", "practice"),
    }
    merged = workflows.join(patches, "workflow_id", "left").withColumns(updated_cols)
    return merged.select(*workflows.columns, "applied", "refused").fillna(
        0, ["applied", "refused"]
    )


def validate_share_requests(
    log: DataFrame, workflows: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each request with normalized `emails` and an outcome: denied, withdrawn, builtin, self_share or shared."""
    is_unshare = F.col("action") == "unshare_workflow"
    unshare_emails = F.array(json_string("body", "shared_with_email"))
    requests = parse_requests(
        log, "share_workflow", "unshare_workflow", target="workflow_id"
    ).select(
        "request_id",
        "ts",
        "action",
        "user_id",
        "workflow_id",
        clean_emails(
            F.when(is_unshare, unshare_emails).otherwise(json_strings("body", "emails"))
        ).alias("emails"),
        is_json_true("body", "allow_edit").alias("allow_edit"),
    )
    joined = requests.join(
        workflows.selectExpr("workflow_id", "user_id AS owner", "is_system"),
        "workflow_id",
        "left",
    )
    outcome = first_matching_condition(
        denied=F.expr("NOT owner <=> user_id"),
        withdrawn=is_unshare,
        builtin=F.col("is_system"),
        self_share=F.col("self_share"),
        otherwise="shared",
    )
    return flag_self_shares(joined, "emails", profiles).withColumn("outcome", outcome)


def merge_shares(workflows: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge the latest accepted request per workflow and email into the stored shares.

    `change` is kept, replaced, inserted or withdrawn.
    """
    accepted = requests.filter("outcome IN ('shared', 'withdrawn')").withColumn(
        "shared_with_email", F.explode("emails")
    )
    updates = accepted.selectExpr(
        *REQUEST_ORDER, *SHARE_KEY, "user_id", "outcome", "allow_edit AS new_allow_edit"
    )
    stored = get_stored_shares(workflows).withColumn("was_stored", F.lit(True))
    change_type = first_matching_condition(
        kept=F.isnull("request_id"),
        withdrawn=F.expr("outcome = 'withdrawn'"),
        replaced=F.col("was_stored"),
        otherwise="inserted",
    )
    return stored.join(
        last_per_key(updates, SHARE_KEY, REQUEST_ORDER), list(SHARE_KEY), "full"
    ).select(
        *SHARE_KEY,
        F.coalesce("user_id", "shared_by_user_id").alias("shared_by_user_id"),
        F.coalesce("new_allow_edit", "allow_edit").alias("allow_edit"),
        change_type.alias("change"),
    )


def apply_share_changes(workflows: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the workflows whose shares changed, each with its merged share list."""
    affected = shares.join(
        shares.filter("change <> 'kept'").select("workflow_id").distinct(),
        "workflow_id",
    )
    active_share = F.when(F.col("change") != "withdrawn", F.struct(*SHARE_FIELDS))
    share_list = F.array_compact(collect_in_order(active_share, "shared_with_email"))
    return get_updated_rows(
        workflows,
        affected.groupBy("workflow_id").agg(share_list.alias("shares")),
        ["workflow_id"],
    )


def validate_hide_requests(log: DataFrame) -> DataFrame:
    """Return each request to hide or unhide a template with its outcome: no_target, hidden or shown."""
    outcome = first_matching_condition(
        no_target=trim_to_null("workflow_id").isNull(),
        hidden=F.expr("action = 'hide_workflow'"),
        otherwise="shown",
    )
    requests = parse_requests(
        log, "hide_workflow", "unhide_workflow", target="workflow_id"
    )
    return requests.select(
        *REQUEST_ORDER, "user_id", "workflow_id", outcome.alias("outcome")
    )


def get_stored_hidden_workflows(
    profiles: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return (user_id, workflow_id) for the hidden templates stored in profiles.

    `previous` is an optional earlier result of `hidden_workflows`. It adds what profiles do not record: `hidden_at`
    and the templates hidden by users without a profile.
    """
    pairs = profiles.selectExpr(
        "user_id", "explode(hidden_workflow_ids) AS workflow_id"
    ).dropna()
    if previous is None:
        return pairs
    return pairs.join(previous, pairs.columns, "left").unionByName(
        previous.join(profiles, "user_id", "left_anti")
    )


def hidden_workflows(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the (user_id, workflow_id) pairs that are hidden after applying the requests.

    `hidden_at` is the time of the first hide since the most recent unhide.
    """
    keys = ["user_id", "workflow_id"]
    # Stored pairs have no request, so their sort key is a struct of nulls, which sorts before all others.
    sort_key = F.struct(*REQUEST_ORDER)
    hide_events = union_all(
        [
            requests.filter("outcome = 'hidden'").withColumn("hidden_at", F.col("ts")),
            stored,
        ]
    )
    latest_unhides = (
        requests.filter("outcome = 'shown'")
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("last_shown"))
    )
    is_active = F.isnull("last_shown") | (sort_key > F.col("last_shown"))
    active_hides = hide_events.join(
        prepare_for_skew_join(latest_unhides), keys, "left"
    ).filter(is_active)
    return active_hides.groupBy(*keys).agg(
        F.min_by("hidden_at", sort_key).alias("hidden_at")
    )


def apply_hide_requests(
    profiles: DataFrame, requests: DataFrame, hidden: DataFrame
) -> DataFrame:
    """Return the requesting users' profiles with updated `hidden_workflow_ids`."""
    hidden_ids_by_user = (
        requests.select("user_id")
        .distinct()
        .join(hidden, "user_id", "left")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("workflow_id")).alias("hidden_workflow_ids"))
    )
    return get_updated_rows(profiles, hidden_ids_by_user, ["user_id"])
