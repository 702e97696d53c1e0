"""Block-level mixing of data sources to target weights, in pure Spark SQL.

Each source's documents are concatenated in pseudorandom order and packed into blocks with a fixed number of
words. Each output shard samples its per-source block counts from a multinomial distribution. A source's draws are
numbered across shards, and a per-epoch pseudorandom permutation maps each draw to a block index, the join key between
blocks and output slots. All randomness comes from seeded hashes, so reruns and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import text_of, extract_words
from clausegrid.llm.common.frames import KeyedRows, save, total
from clausegrid.operators.common.hot_groups import with_row_number, with_running_sum
from clausegrid.operators.common.parallelism import (
    repartition_if_small,
    repartition_by_key,
    get_task_count,
)
from clausegrid.operators.common.parsing import with_columns_computed_once

Weights = Mapping[str | None, float] | Sequence[float]

_RANGES_PER_TASK = 8
_SHUFFLE_ROUNDS = 48


class Mix:
    """A weighted mix of documents by `source`. The constructor plans the mix and the methods return its results.

    `weights` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order. The sources split a budget of `budget` times the total word count. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed by weight. Each source yields its target,
    rounded to a whole word: surplus draws are discarded, and undersampled sources are topped up in the last shards.

    For tokenized input, set `tokens` to the name of an array column of token ids, including the EOS token. Tokens
    then replace words in all sizes and blocks, `text` is not read, and a null array is treated as empty.

    A null source is treated as a separate source and sorts last. Null and blank texts have size 0 and appear in no
    block; long texts span multiple blocks. Duplicate rows and rows with a null id are treated as regular documents,
    and ties in the packing order go to the lower id. Other columns are not read, and empty input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 2,
        block_words: int = 2048,
        shard_blocks: int = 1024,
        seed: int = 0,
        tokens: str | None = None,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(*weight_values, budget) < 0
            or min(max_epochs, block_words, shard_blocks) < 1
        ):
            raise ValueError(
                "Give some weights. They and the budget cannot be negative, and lengths must be positive."
            )
        self._block_words = block_words
        self._tokenized = tokens is not None
        self._content = (
            F.coalesce(tokens, F.array()) if self._tokenized else text_of()
        ).alias("content")
        self._keyed = KeyedRows(docs, self._content)
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct(F.col("source").cast("string").alias("name")).alias(
            "origin"
        )
        sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("order")
        contents = repartition_if_small(
            self._keyed.select(source_key, sort_key, self._content)
        )
        doc_sizes = save(
            contents.withColumn("size", F.size(self._words()).cast("long")).drop(
                "content"
            )
        )

        sources = save(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        sources = _with_targets(
            save(_with_weights(sources, weights)), budget, max_epochs
        )
        sources = _with_quotas(sources, block_words)
        self._placed = save(_with_offsets(doc_sizes, sources))
        self._slots = save(
            _assign_blocks(
                repartition_by_key(
                    _assign_draws_to_shards(sources, shard_blocks, seed), "shard"
                ),
                block_words,
                seed,
            )
        )

    def usage(self) -> DataFrame:
        """Return the documents with word counts: `size`, `source_size`, the source's `target`, and `taken` (sampled)."""
        block_start = F.col("block") * self._block_words
        overlap = F.least(
            F.col("offset") + F.col("size"), block_start + F.col("n_words")
        ) - F.greatest("offset", block_start)
        segments = self._placed.filter("size > 0").withColumn(
            "block", F.explode(self._blocks_touched())
        )
        sampled_segments = segments.join(self._slots, ["origin", "block"]).filter(
            overlap > 0
        )
        sampled_counts = sampled_segments.groupBy("row").agg(
            F.sum(overlap).alias("taken")
        )
        doc_usage = self._placed.join(sampled_counts, "row", "left").withColumn(
            "taken", F.zeroifnull("taken")
        )
        return self._keyed.attach(
            doc_usage.select("row", "size", "source_size", "target", "taken")
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks as (shard, position, source, epoch, block, n_words, doc_ids, doc_starts, text).

        `text` is the block's words joined with spaces, and `doc_starts` holds the word offset of each of `doc_ids`.
        A tokenized mix has a `tokens` array instead of `text`. Only a source's last block and its last draw can be
        partial.
        """

        def build_segment(block: Column) -> Column:
            relative_offset = F.col("offset") - block * self._block_words
            start_in_block = F.greatest(relative_offset, F.lit(0))
            start_in_doc = F.greatest(-relative_offset, F.lit(0))
            words = F.slice(
                "words",
                (start_in_doc + 1).cast("int"),
                (self._block_words - start_in_block).cast("int"),
            )
            content = words if self._tokenized else F.array_join(words, " ")
            return F.struct(
                block.alias("block"),
                start_in_block.alias("start"),
                content.alias("content"),
            )

        doc_offsets = self._placed.filter("size > 0 AND target > 0").select(
            "row", "origin", "offset", "size"
        )
        docs = (
            self._keyed.select("doc_id", self._content)
            .join(doc_offsets, "row")
            .withColumn("words", self._words())
        )
        segments = docs.select(
            "origin",
            "doc_id",
            F.inline(F.transform(self._blocks_touched(), build_segment)),
        )
        packed = segments.repartition("origin", "block").groupBy("origin", "block")
        packed = packed.agg(
            F.sort_array(F.collect_list(F.struct("start", "doc_id", "content"))).alias(
                "pieces"
            )
        )
        sampled_segments = F.filter(
            "pieces", lambda segment: segment["start"] < F.col("n_words")
        )
        tokens_expr = F.expr(
            "slice(flatten(pieces.content), 1, int(n_words)) AS tokens"
        )
        text_expr = F.expr(
            "substring_index(array_join(pieces.content, ' '), ' ', int(n_words)) AS text"
        )
        return packed.join(self._slots, ["origin", "block"]).select(
            "shard",
            "position",
            F.col("origin.name").alias("source"),
            "epoch",
            "block",
            "n_words",
            sampled_segments["doc_id"].alias("doc_ids"),
            sampled_segments["start"].alias("doc_starts"),
            tokens_expr if self._tokenized else text_expr,
        )

    def _words(self) -> Column:
        return F.col("content") if self._tokenized else extract_words(F.col("content"))

    def _blocks_touched(self) -> Column:
        return F.expr(
            f"sequence(offset DIV {self._block_words}, (offset + size - 1) DIV {self._block_words})"
        )


def write_shards(blocks: DataFrame, path: str) -> None:
    """Write the mixed blocks as Parquet, partitioned by shard and sorted by position."""
    blocks.repartition("shard").sortWithinPartitions(
        "shard", "position"
    ).write.partitionBy("shard").parquet(path)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("origin.name")
    if isinstance(weights, Mapping):
        weight_map = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        } or {"": 0.0}
        mapped_weight = F.try_element_at(
            F.map_from_arrays(
                F.lit(list(weight_map)), F.lit(list(weight_map.values()))
            ),
            source_name,
        )
        weight = F.when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    ranked = with_row_number(
        sources.withColumn("all", F.lit(0)),
        "rank",
        ["all"],
        [source_name.asc_nulls_last()],
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]), (F.col("rank") - 1) % len(weights)
    )
    return ranked.withColumn("weight", weight).drop("all", "rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until the uncapped sources absorb the excess."""
    word_budget = budget * total(sources, "source_size")
    source_cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight > source_cap
        uncapped_weight_expr = F.sum(F.when(~is_capped, F.col("weight")))
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, source_cap)),
            uncapped_weight_expr,
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, source_cap.cast("double")),
            )
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add `wanted`, the target rounded to whole words, and `quota`, the number of draws needed to reach it."""
    blocks_per_epoch = f"(source_size + {block_words - 1}) DIV {block_words}"
    remainder_blocks = f"(wanted % source_size + {block_words - 1}) DIV {block_words}"
    quota = F.expr(
        f"IF(wanted > 0, wanted DIV source_size * ({blocks_per_epoch}) + {remainder_blocks}, 0)"
    )
    return sources.withColumn("wanted", F.round("target").cast("long")).withColumn(
        "quota", quota
    )


def _with_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's word `offset` within its concatenated source, along with the source's size and target.

    Each source is range-partitioned by packing order. Running sums are computed across ranges and within each one,
    so no window partition holds more than one range's documents. The offsets do not depend on the number of ranges.
    """
    range_bits = (
        _RANGES_PER_TASK * get_task_count(doc_sizes.sparkSession)
    ).bit_length()
    doc_sizes = doc_sizes.withColumn("range", F.shiftright("order", 64 - range_bits))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = doc_sizes.groupBy("origin", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn(
        "before",
        F.sum("words").over(preceding_window.partitionBy("origin").orderBy("range")),
    )
    offset_in_range = F.sum("size").over(
        preceding_window.partitionBy("origin", "range").orderBy("order", "row")
    )
    offset = (F.zeroifnull("before") + F.zeroifnull(offset_in_range)).alias("offset")
    joined = doc_sizes.join(ranges.join(sources, "origin"), ["origin", "range"])
    return joined.select("row", "origin", "size", "source_size", "target", offset)


def _assign_draws_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Distribute each source's draws 0 to quota - 1 across shards. Returns (origin, source_size, wanted, shard, draw)."""
    spark = sources.sparkSession
    num_slots = total(sources, "quota")
    num_shards = max(-(-num_slots // shard_blocks), 1)
    sources = sources.filter("quota > 0").select(
        "origin", "source_size", "wanted", "quota", F.lit(0).alias("all")
    )
    sources = save(
        with_running_sum(sources, "end", F.col("quota"), ["all"], ["origin"])
    )

    # Weighted sampling: each slot draws a `ticket` in [0, num_slots), and each source covers a range the size of its quota.
    bucket_width = num_slots // (_RANGES_PER_TASK * get_task_count(spark)) + 1
    source_buckets = sources.withColumn(
        "cell",
        F.expr(
            f"explode(sequence((end - quota) DIV {bucket_width}, (end - 1) DIV {bucket_width}))"
        ),
    )
    samples = spark.range(num_slots).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {max(num_slots, 1)}) AS ticket",
    )
    candidates = samples.withColumn("cell", F.expr(f"ticket DIV {bucket_width}")).join(
        source_buckets, "cell"
    )
    source_columns = ["origin", "source_size", "wanted"]
    counts = save(
        candidates.filter("ticket BETWEEN end - quota AND end - 1")
        .groupBy(*source_columns, "quota", "shard")
        .count()
    )

    cumulative_counts = with_running_sum(
        counts, "through", F.col("count"), ["origin"], ["shard"]
    )
    capped_draws_expr = (
        "explode(sequence(through - count, least(through, quota) - 1)) AS draw"
    )
    sampled_draws = cumulative_counts.filter("through - count < quota").selectExpr(
        *source_columns, "shard", capped_draws_expr
    )
    draw_totals = counts.groupBy("origin").agg(F.sum("count").alias("reached"))
    undersampled = (
        sources.join(draw_totals, "origin", "left")
        .fillna({"reached": 0})
        .filter("reached < quota")
    )
    top_up_draws = undersampled.withColumn(
        "draw", F.expr("explode(sequence(reached, quota - 1))")
    )
    top_up_draws = top_up_draws.selectExpr(
        *source_columns,
        f"{num_shards - 1} - (quota - 1 - draw) % {num_shards} AS shard",
        "draw",
    )
    return sampled_draws.unionByName(top_up_draws)


def _assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map draws to (shard, position, origin, epoch, block, n_words). A source's partial block is last in each epoch."""
    blocks_per_epoch = f"((source_size + {block_words - 1}) DIV {block_words})"
    num_full_blocks = f"source_size DIV {block_words}"
    epoch_draws = draws.selectExpr(
        "*",
        f"draw DIV {blocks_per_epoch} AS epoch",
        f"draw % {blocks_per_epoch} AS turn",
    )
    epoch_draws = with_columns_computed_once(
        epoch_draws, key=F.xxhash64(F.lit(seed), "origin", "epoch")
    )
    permuted_index = permute(F.col("turn"), F.expr(num_full_blocks), F.col("key"))
    assignments = epoch_draws.withColumn(
        "block",
        F.when(F.expr(f"turn < {num_full_blocks}"), permuted_index).otherwise(
            F.col("turn")
        ),
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "origin", "draw"), "origin", "draw"
    )
    remaining_words = F.expr(
        f"least(source_size, wanted - epoch * source_size) - turn * {block_words}"
    )
    return assignments.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
        "origin",
        "epoch",
        "block",
        F.least(remaining_words, F.lit(block_words)).alias("n_words"),
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of 0 to size - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all indexes and swaps each
    pair based on a pseudorandom bit, so it is a permutation for any size and needs no lookup table.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - current, size)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
