"""Word-level diffs between consecutive versions of a document.

Spark pairs the versions and extracts their words. Only changed texts are sent to Python, which computes an exact
longest common subsequence (LCS) in linear memory. Myers' algorithm (1986) handles a few edits in linear time. With many
edits, Hirschberg's algorithm first splits the texts, using bit-parallel LCS rows (Crochemore et al., 2001).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import collapse_spaces
from clausegrid.operators.common.hot_groups import with_row_number
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_version_texts
from clausegrid.operators.documents.versions import VERSION_KEY
from clausegrid.sources.scratch import materialize

# Cache key for a stored comparison, which stays valid while both version IDs and their file digests match.
PAIR_KEY = ["version_id", "previous_version_id", "digests"]

_SEARCH_STEPS_PER_WORD = 3
_LCS_BLOCK_WORDS = 16_384
_DIFF_RANGES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(
            ("old_position", "old_end", "new_position", "new_end"), pa.int32()
        )
    )
)


def get_version_pairs(documents: DataFrame, files: StoredFiles) -> DataFrame:
    """Return the `document_id` and PAIR_KEY of each version that has a predecessor."""
    versions = files.described.select(*VERSION_KEY, "created_at", "digest").join(
        documents, "document_id", "left_semi"
    )
    ranked = with_row_number(
        materialize(versions), "rank", ["document_id"], ["created_at", "version_id"]
    )
    previous = ranked.selectExpr(
        "document_id",
        "rank + 1 AS rank",
        "version_id AS previous_version_id",
        "digest AS old",
    )
    pairs = ranked.join(previous, ["document_id", "rank"]).withColumn(
        "digests", F.array("old", "digest")
    )
    return pairs.select("document_id", *PAIR_KEY)


def compare_versions(version_pairs: DataFrame, files: StoredFiles) -> DataFrame:
    """Diff each pair from `get_version_pairs`, adding `outcome` (no_text, same or changed), word counts and `passages`.

    Each passage replaces the words `removed` at `old_position` with those `added` at `new_position` (both zero-based).
    """
    version_ids = version_pairs.selectExpr(
        "explode(array(version_id, previous_version_id)) AS version_id"
    ).distinct()
    text = F.when(
        F.array_size("pages") > 0, F.trim(collapse_spaces(F.array_join("pages", " ")))
    )
    texts = materialize(
        get_version_texts(version_ids, files).select("version_id", text.alias("new"))
    )

    with_old_text = version_pairs.join(
        texts.toDF("previous_version_id", "old"), "previous_version_id"
    )
    text_pairs = repartition_by_key(texts, "version_id").join(
        with_old_text.hint("merge"), "version_id"
    )
    outcome = first_matching_condition(
        same=F.expr("old = new"), changed=F.expr("old <> new"), otherwise="no_text"
    )
    diff_inputs = (
        F.expr(f"IF(outcome = 'changed', {side}, '')") for side in ("old", "new")
    )
    diffs = with_columns_computed_once(
        text_pairs.withColumn("outcome", outcome),
        gaps=F.arrow_udf(_diff_text_pairs, from_arrow_type(_DIFF_RANGES_TYPE))(
            *diff_inputs
        ),
        **{side: F.array_remove(F.split(side, " "), "") for side in ("old", "new")},
    )
    unchanged_count = F.expr(
        "size(old) - aggregate(gaps, 0, (removed, gap) -> removed + gap.old_end - gap.old_position)"
    )
    return diffs.withColumn(
        "words_kept", F.when(F.col("outcome") != "no_text", unchanged_count)
    ).selectExpr(
        "version_id",
        "document_id",
        "previous_version_id",
        "digests",
        "outcome",
        "words_kept",
        "size(old) - words_kept AS words_removed",
        "size(new) - words_kept AS words_added",
        """transform(gaps, gap -> struct(
            gap.old_position AS old_position, gap.new_position AS new_position,
            slice(old, gap.old_position + 1, gap.old_end - gap.old_position) AS removed,
            slice(new, gap.new_position + 1, gap.new_end - gap.new_position) AS added)) AS passages""",
    )


def changed_passages(comparisons: DataFrame) -> DataFrame:
    exploded = comparisons.select(
        "*", F.posexplode("passages").alias("passage_no", "passage")
    )
    return exploded.select(
        "version_id", "passage_no", "previous_version_id", "passage.*"
    )


def find_diff_ranges(old: list[str], new: list[str]) -> list[tuple[int, int, int, int]]:
    """Return (old_start, old_end, new_start, new_end) for each range outside a longest common subsequence."""
    merged: list[tuple[int, int, int, int]] = []
    for old_start, old_end, new_start, new_end in _hirschberg_diff(old, new, 0, 0):
        if merged and merged[-1][1] == old_start:
            old_start, _, new_start, _ = merged.pop()
        merged.append((old_start, old_end, new_start, new_end))
    return merged


def _diff_text_pairs(older: pa.Array, newer: pa.Array) -> pa.Array:
    def tokenize(text: pa.Scalar) -> list[str]:
        return list(filter(None, text.as_py().split(" ")))

    return pa.array(
        [
            find_diff_ranges(tokenize(old), tokenize(new))
            for old, new in zip(older, newer)
        ],
        _DIFF_RANGES_TYPE,
    )


def _hirschberg_diff(
    old: list[str], new: list[str], old_offset: int, new_offset: int
) -> Iterator[tuple[int, int, int, int]]:
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    old, new, old_offset, new_offset = (
        old[prefix_len : len(old) - suffix_len],
        new[prefix_len : len(new) - suffix_len],
        old_offset + prefix_len,
        new_offset + prefix_len,
    )
    if set(old).isdisjoint(new):
        if old or new:
            yield old_offset, old_offset + len(old), new_offset, new_offset + len(new)
        return
    if (edits := _find_shortest_edit_script(old, new)) is not None:
        yield from (
            (
                old_offset + x,
                old_offset + x + is_deletion,
                new_offset + y,
                new_offset + y + 1 - is_deletion,
            )
            for x, y, is_deletion in edits
        )
        return
    old_split = len(old) // 2
    if old_split:
        new_split = int(
            np.argmax(
                _lcs_prefix_lengths(old[:old_split], new)
                + _lcs_prefix_lengths(old[old_split:][::-1], new[::-1])[::-1]
            )
        )
    else:
        new_split = new.index(old[0])
    yield from _hirschberg_diff(
        old[:old_split], new[:new_split], old_offset, new_offset
    )
    yield from _hirschberg_diff(
        old[old_split:], new[new_split:], old_offset + old_split, new_offset + new_split
    )


def _find_shortest_edit_script(
    old: list[str], new: list[str]
) -> list[tuple[int, int, bool]] | None:
    """Return Myers' minimal word edits as (old position, new position, is_deletion), or None if over the step limit."""
    steps_left = _SEARCH_STEPS_PER_WORD * (len(old) + len(new))
    furthest = {1: (0, None)}
    for edit_distance in count():
        for diagonal in range(-edit_distance, edit_distance + 1, 2):
            delete_from = furthest.get(diagonal - 1, (-1, None))
            insert_from = furthest.get(diagonal + 1, (-1, None))
            is_deletion = delete_from[0] >= insert_from[0]
            x, path = delete_from if is_deletion else insert_from
            path = (
                (path, (x, x + 2 * is_deletion - 1 - diagonal, is_deletion))
                if edit_distance
                else None
            )
            x = start = x + is_deletion
            while (
                x < len(old) and x - diagonal < len(new) and old[x] == new[x - diagonal]
            ):
                x += 1
            if (steps_left := steps_left - 1 - (x - start)) < 0:
                return None
            if (x, x - diagonal) == (len(old), len(new)):
                return _backtrack(path)
            furthest[diagonal] = x, path


def _backtrack(path: tuple | None) -> list:
    edits = []
    while path:
        path, edit = path
        edits.append(edit)
    return edits[::-1]


def _common_prefix_length(left: list[str], right: list[str]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _lcs_prefix_lengths(old: list[str], new: list[str]) -> np.ndarray:
    """Return the LCS length between `old` and each prefix of `new`.

    Each block of a dynamic programming row is packed into one integer, with a zero bit wherever the length increases.
    """
    carries = [0] * len(old)
    increments = [np.zeros(1, np.uint8)]
    for start in range(0, len(new), _LCS_BLOCK_WORDS):
        block = new[start : start + _LCS_BLOCK_WORDS]
        match_masks = defaultdict(int)
        for position, word in enumerate(block):
            match_masks[word] |= 1 << position
        row = full_mask = (1 << len(block)) - 1
        for row_index, word in enumerate(old):
            matches = row & match_masks.get(word, 0)
            summed = row + matches + carries[row_index]
            carries[row_index], row = (
                summed >> len(block),
                (summed | row - matches) & full_mask,
            )
        bits = np.frombuffer(
            (row ^ full_mask).to_bytes(len(block) // 8 + 1, "little"), np.uint8
        )
        increments.append(np.unpackbits(bits, count=len(block), bitorder="little"))
    return np.concatenate(increments).cumsum()
