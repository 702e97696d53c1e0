"""Merge the per-chunk model replies for a long document into a single reply."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.lists import collect_in_order
from clausegrid.operators.models.calls import ModelCalls
from clausegrid.operators.models.prompts import to_combining_prompt
from clausegrid.sources.scratch import materialize

PARTS_PER_CALL = 16


def combine_replies(
    replies: DataFrame, prompt: Column, model_calls: ModelCalls
) -> DataFrame:
    """Tree-reduce chunk replies to one reply per group, grouping by all columns except `part_no` and `reply`.

    Batches of adjacent replies are sent to the model as the `text` of the task's prompt until one reply remains.
    A single reply needs no call. Any null input or intermediate reply makes the result null, so findings are never
    silently dropped.
    """
    group_cols = [name for name in replies.columns if name not in ("part_no", "reply")]
    replies = materialize(replies)
    max_part_no = replies.agg(F.max("part_no")).first()[0]
    while max_part_no:
        grouped = replies.groupBy(
            *group_cols, F.expr(f"part_no DIV {PARTS_PER_CALL} AS part_no")
        )
        batches = grouped.agg(collect_in_order("reply", "part_no").alias("replies"))
        should_merge = F.expr(
            "size(replies) > 1 AND forall(replies, reply -> reply IS NOT NULL)"
        )
        merge_inputs = batches.filter(should_merge).withColumn(
            "text", F.array_join("replies", "\n\n")
        )
        merged = model_calls.with_replies(
            merge_inputs.select(
                *group_cols, "part_no", to_combining_prompt(prompt).alias("prompt")
            )
        )
        single_reply_expr = "IF(size(replies) = 1, replies[0], NULL) AS reply"
        unmerged = batches.filter(~should_merge).selectExpr(
            *group_cols, "part_no", single_reply_expr
        )
        replies, max_part_no = (
            materialize(merged.unionByName(unmerged)),
            max_part_no // PARTS_PER_CALL,
        )
    return replies.drop("part_no")
