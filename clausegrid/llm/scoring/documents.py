"""Language-model scores for documents: code length under context-tree weighting, and a word unigram baseline."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.frames import KeyedRows, save
from clausegrid.llm.common.words import Words
from clausegrid.llm.scoring.context_tree import (
    MAX_DEPTH,
    byte_grams,
    compute_code_lengths,
)
from clausegrid.llm.scoring.tallies import MAX_BROADCAST_KEYS, count_keys, sum_values
from clausegrid.operators.common.parallelism import repartition_if_small

_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    depth: int = 4,
    baseline: bool = False,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train a context-tree model on the rows matching `train_filter` (all by default) and score every row with it.

    Adds `score` (the log10 probability of the text), `n_bytes` and `bits_per_byte`. The model input is a text's
    words with ASCII letters lowercased, followed by an end marker; contexts are up to `depth` bytes long. `baseline`
    adds a word unigram model with add-one smoothing over the same tokens: `n_tokens`, `n_known`, `train_tokens` and
    its log10 probability `base_score`. Words are identified by 64-bit hashes. `max_broadcast_keys` affects only the
    join strategy. The texts are scanned twice, once to count and once to score, with or without the baseline.

    A null or blank text consists of only the end marker. Rows where `train_filter` is null are excluded from
    training, and with no training rows every byte costs 8 bits. Duplicate rows each count and get identical scores,
    and null ids have no effect. Texts are never truncated, and empty input returns an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be between 0 and {MAX_DEPTH} bytes.")
    keyed = KeyedRows(docs)
    train_filter = (
        F.lit(True) if train_filter is None else train_filter.eqNullSafe(True)
    )
    texts = repartition_if_small(keyed.select(text_of(), train_filter.alias("train")))

    key_extractors = {"bytes": partial(byte_grams, depth=depth)} | (
        {"tokens": _tokenize} if baseline else {}
    )
    counts = count_keys(texts, key_extractors)
    lookup_tables = {"bytes": save(compute_code_lengths(counts["bytes"], depth))}
    output_columns = [
        F.expr("-bits * log10(2) AS score"),
        "n_bytes",
        F.expr("bits / n_bytes AS bits_per_byte"),
    ]
    if baseline:
        lookup_tables["tokens"], baseline_columns = _word_baseline(counts["tokens"])
        output_columns += baseline_columns
    return keyed.attach(
        sum_values(texts, key_extractors, lookup_tables, max_broadcast_keys).select(
            "row", *output_columns
        )
    )


def _word_baseline(counts: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the per-token values to sum for each text, and the output columns derived from those sums."""
    n_train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("trained")), F.count_if(F.col("trained") > 0)
    ).first()
    token_values = counts.selectExpr(
        "key", "uses", "double(trained > 0) AS known", "log10(trained + 1) AS log_count"
    )
    return token_values, [
        F.col("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_tokens") * math.log10(n_train_tokens + vocab_size + 1)
        ).alias("base_score"),
    ]


def _tokenize(words: Words) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
