"""Count the keys of a corpus, such as words or byte n-grams, and sum per-key values for each document.

Each of the two steps reads and tokenizes the texts once, regardless of the number of key kinds.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common import batches
from clausegrid.llm.common.frames import save
from clausegrid.llm.common.words import Words, mix_bits

MAX_BROADCAST_KEYS = 1_000_000

_COUNT_BATCH_SIZE = 4 << 20

# Maps the ASCII-lowercased words of a batch of texts to 64-bit keys and their per-text offsets.
KeyExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def count_keys(
    texts: DataFrame, extractors: Mapping[str, KeyExtractor]
) -> dict[str, DataFrame]:
    """Count key occurrences in `texts` (text, train) and return a materialized (key, trained, uses) table per kind.

    `trained` counts occurrences in training texts, and `uses` counts occurrences in all texts.
    """

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers: dict[tuple[str, bool], list[np.ndarray]] = {}

        def flush(kind: str, train: bool) -> pa.RecordBatch:
            keys, counts = np.unique(
                np.concatenate(buffers.pop((kind, train))), return_counts=True
            )
            columns = {
                "kind": pa.repeat(kind, len(keys)),
                "key": keys,
                "trained": counts * train,
                "uses": counts,
            }
            return pa.record_batch(columns)

        for chunk in batches.iter_chunks(record_batches):
            for train in chunk["train"].unique().to_pylist():
                words = _lowercase_words(
                    chunk["text"].filter(pc.equal(chunk["train"], train))
                )
                for kind, extract_keys in extractors.items():
                    buffer = buffers.setdefault((kind, train), [])
                    buffer.append(extract_keys(words)[0])
                    if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                        yield flush(kind, train)
        yield from (flush(kind, train) for kind, train in list(buffers))

    partial_counts = texts.select("text", "train").mapInArrow(
        count_partition, "kind string, key long, trained long, uses long"
    )
    counts = save(
        partial_counts.groupBy("kind", "key").agg(
            *(F.sum(name).alias(name) for name in ("trained", "uses"))
        )
    )
    return {
        kind: counts.where(F.col("kind") == kind).drop("kind") for kind in extractors
    }


def sum_values(
    texts: DataFrame,
    extractors: Mapping[str, KeyExtractor],
    tables: Mapping[str, DataFrame],
    max_broadcast_keys: int,
) -> DataFrame:
    """For each text in `texts` (row, text), count its keys as `n_<kind>` and sum their values from `tables`.

    Each kind's materialized table has `key`, `uses` and the value columns for every key in the texts. Up to
    `max_broadcast_keys` of the most frequent keys are broadcast and looked up during the scan. The rest are joined,
    once per text that contains them, so the join has no hot keys.
    """
    value_columns = {
        kind: [name for name in tables[kind].columns if name not in ("key", "uses")]
        for kind in extractors
    }
    hot_keys = {
        kind: _select_hot_keys(tables[kind], max_broadcast_keys).drop("uses").toArrow()
        for kind in extractors
    }
    hot_keys_broadcast = texts.sparkSession.sparkContext.broadcast(hot_keys)

    def sum_hot_key_values(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = {
            kind: _HotKeyLookup(kind, table)
            for kind, table in hot_keys_broadcast.value.items()
        }
        for chunk in batches.iter_chunks(record_batches):
            words = _lowercase_words(chunk["text"])
            columns = {"row": chunk["row"]}
            for kind, extract_keys in extractors.items():
                columns |= lookups[kind].sums(*extract_keys(words))
            yield pa.record_batch(columns)

    fields, sum_columns = ["row long"], []
    for kind in extractors:
        fields += [
            f"n_{kind} long",
            f"rare_{kind} array<struct<key: long, times: long>>",
        ]
        fields += [f"{name} double" for name in value_columns[kind]]
        sum_columns += [f"n_{kind}", *value_columns[kind]]
    partial_sums = save(
        texts.select("row", "text").mapInArrow(sum_hot_key_values, ", ".join(fields))
    )
    hot_keys_broadcast.destroy()

    contributions = partial_sums.select("row", *sum_columns)
    for kind in extractors:
        rare_keys = partial_sums.select("row", F.inline(f"rare_{kind}")).join(
            tables[kind], "key"
        )
        rare_values = rare_keys.select(
            "row",
            *(
                (F.col(name) * F.col("times")).alias(name)
                for name in value_columns[kind]
            ),
        )
        contributions = contributions.unionByName(rare_values, allowMissingColumns=True)
    return contributions.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


class _HotKeyLookup:
    """Task-local lookup table for the values of one kind's most frequent keys."""

    def __init__(self, kind: str, table: pa.Table):
        self._kind = kind
        self._index = pd.Index(mix_bits(table["key"].to_numpy().astype(np.uint64)))
        # The trailing zero in each column is the default for missing keys (index -1).
        self._values = {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in table.column_names
            if name != "key"
        }

    def sums(
        self, keys: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's key count, its unmatched keys, and the value sums over its matched keys."""
        indices = self._index.get_indexer(mix_bits(keys.view(np.uint64)))
        missing = np.flatnonzero(indices < 0)
        return {
            f"n_{self._kind}": np.diff(bounds),
            f"rare_{self._kind}": _count_keys_per_text(
                keys[missing], np.searchsorted(missing, bounds)
            ),
            **{
                name: batches.group_sums(column[indices], bounds)
                for name, column in self._values.items()
            },
        }


def _count_keys_per_text(keys: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return each text's distinct keys and their counts as (key, times) structs."""
    text_indices = batches.group_indices(bounds)
    keys = keys[np.lexsort((keys, text_indices))]
    run_starts = np.flatnonzero(
        batches.run_starts(keys) | batches.run_starts(text_indices)
    )
    key_counts = pa.StructArray.from_arrays(
        [keys[run_starts], np.diff(run_starts, append=len(keys))], ["key", "times"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(run_starts, bounds), key_counts)


def _lowercase_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def _select_hot_keys(table: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent keys, using a cutoff from a log-scale histogram of `uses`."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    cumulative_count = 0
    for bin_id, count in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return table.where(frequency_bin > bin_id)
    return table
