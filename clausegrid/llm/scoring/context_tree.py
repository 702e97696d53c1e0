"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

A byte is decomposed into eight binary decisions. Each decision, identified by its bit prefix, has a tree whose nodes
are contexts of 0 to `depth` preceding bytes. A node holds the Krichevsky-Trofimov probability Pe of its training
bits, and the weighted probability Pw = (Pe + the product of its children's Pw) / 2. Both depend only on counts, so
the trees are built from the distinct n-grams of the corpus, in any order. A bit is predicted by mixing the estimates
along its context path: each node gives its own estimate the weight Pe / (2 Pw) and deeper nodes the remainder.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common import batches
from clausegrid.llm.common.frames import save
from clausegrid.llm.common.words import NEWLINE, Words

MAX_DEPTH = 6

_STIRLING_SHIFT = 8


def byte_grams(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the texts, packed into integers, and their per-text offsets.

    Each n-gram is a byte plus the `depth` preceding bytes, with the most recent in the low bits. A text is encoded
    as its words, each followed by a space, and a terminating newline. The initial context is padded with newlines.
    """
    data, word_bounds = words.spaced()
    text_bounds = word_bounds[words.bounds]
    padded = np.insert(data, np.repeat(text_bounds, depth + 1), NEWLINE)
    byte_windows = np.ndarray(
        len(padded),
        ">i8",
        np.concatenate((np.zeros(7, np.uint8), padded)),
        strides=(1,),
    )
    sizes = np.diff(text_bounds) + 1
    starts = text_bounds[:-1] + (depth + 1) * np.arange(1, len(sizes) + 1)
    ngrams = byte_windows & (1 << 8 * (depth + 1)) - 1
    return ngrams[batches.concat_ranges(starts, sizes)], batches.sizes_to_bounds(sizes)


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Return (key, uses, bits), where `bits` is the code length of each n-gram's last byte.

    `ngram_counts` is a materialized DataFrame of (key, trained, uses). N-grams unseen in training have empty nodes,
    which do not affect other nodes. Every group size and join fan-out is bounded by the 256 children of a node.
    """
    decisions = ngram_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).selectExpr(
        "key",
        "uses",
        "trained",
        # The high bits hold the context. The low byte holds a sentinel 1 followed by the current byte's bit prefix.
        "(key & -256) | shiftright(256 | (key & 255), place + 1) AS node",
        "shiftright(key, place) & 1 AS bit",
    )
    leaves = decisions.groupBy("node").agg(
        F.sum("trained").alias("seen"), F.expr("sum(trained * bit) AS ones")
    )
    levels = [
        save(
            leaves.withColumns(
                {"log_weighted": _log_kt_estimate(), "share": F.lit(1.0)}
            )
        )
    ]
    for length in reversed(range(depth)):
        levels.append(save(_aggregate_parent_nodes(levels[-1], length)))

    def mix_level(
        nodes: DataFrame, accumulated_prob: Column, remaining_weight: Column
    ) -> DataFrame:
        estimate = (F.col("ones") + 0.5) / (F.col("seen") + 1)
        mixed_prob = accumulated_prob + remaining_weight * F.col("share") * estimate
        child_weight = remaining_weight * (1 - F.col("share"))
        return nodes.select(
            "node", mixed_prob.alias("chance_of_one"), child_weight.alias("passed_on")
        )

    predictions = mix_level(levels.pop(), F.lit(0.0), F.lit(1.0))
    for length in range(depth):
        children = levels.pop().withColumn("parent", _truncate_context(length))
        joined = children.join(
            predictions.withColumnRenamed("node", "parent"), "parent"
        )
        predictions = mix_level(joined, F.col("chance_of_one"), F.col("passed_on"))
    bits = F.expr("-log2(IF(bit = 1, chance_of_one, 1 - chance_of_one))")
    return (
        decisions.join(predictions, "node")
        .groupBy("key", "uses")
        .agg(F.sum(bits).alias("bits"))
    )


def _truncate_context(length: int) -> Column:
    """Return the node id for the same decision with its context truncated to the last `length` bytes."""
    return F.col("node").bitwiseAND((1 << 8 * (length + 1)) - 1)


def _aggregate_parent_nodes(children: DataFrame, length: int) -> DataFrame:
    parents = children.groupBy(_truncate_context(length).alias("node")).agg(
        F.sum("seen").alias("seen"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    log_estimate = F.col("own")
    log_children = F.col("split")
    log_sum = F.greatest(log_estimate, log_children) + F.log1p(
        F.exp(-F.abs(log_estimate - log_children))
    )
    return parents.withColumn("own", _log_kt_estimate()).select(
        "node",
        "seen",
        "ones",
        (log_sum - math.log(2)).alias("log_weighted"),
        F.exp(log_estimate - log_sum).alias("share"),
    )


def _log_kt_estimate() -> Column:
    """Return the natural logarithm of the Krichevsky-Trofimov probability of a node's bits."""
    n_bits, n_ones = F.col("seen"), F.col("ones")
    log_estimate = (
        _log_gamma(n_ones + 0.5)
        + _log_gamma(n_bits - n_ones + 0.5)
        - _log_gamma(n_bits + 1.0)
        - math.log(math.pi)
    )
    return F.when(n_bits > 0, log_estimate).otherwise(0.0)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up for nine-digit accuracy."""
    shifted = x + _STIRLING_SHIFT
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    series = (
        1 / 12 - (1 / 360 - 1 / (1260 * shifted * shifted)) / (shifted * shifted)
    ) / shifted
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
