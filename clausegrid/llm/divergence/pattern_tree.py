"""A frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000) for aggregating pairwise distance corrections.

A term row lists the sources that contain a term, in source order, each with its nonzero count. Rows with a common
prefix share nodes, and a node's multiplicity is the number of terms that pass through it. The correction for a pair
of sources is therefore computed once per (ancestor, node) pair rather than once per term.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clausegrid.llm.common import batches

_COMBINATIONS_AT_ONCE = 1 << 20


class PatternTree:
    """A prefix tree of non-empty paths, given as flat `items` (one row of values each) and their `bounds`.

    Each path shares its common prefix with the previous path, so sorted input maximizes sharing. For each node,
    `nodes` holds the index of the item that created it, `paths` that item's path index, and `multiplicities` the
    summed `weights` of all paths through it. A node's ancestors are the preceding items in its path.
    """

    def __init__(self, items: np.ndarray, bounds: np.ndarray, weights: np.ndarray):
        path_indices = batches.group_indices(bounds)
        lengths = np.diff(bounds)
        item_indices = np.arange(len(items))
        depths = item_indices - bounds[path_indices]
        prev_path_lengths = np.append(0, lengths)[path_indices]
        is_mismatch = (depths >= prev_path_lengths) | (
            items != items[item_indices - prev_path_lengths]
        ).any(axis=1)
        cumulative_mismatches = batches.sizes_to_bounds(is_mismatch)
        is_new_node = (
            cumulative_mismatches[1:] > cumulative_mismatches[bounds[path_indices]]
        )

        # A stable sort by depth makes the items of each node contiguous.
        depth_order = np.argsort(depths, kind="stable")
        node_starts = np.flatnonzero(is_new_node[depth_order])
        self.nodes = depth_order[node_starts]
        self.paths, self.depths = path_indices[self.nodes], depths[self.nodes]
        self.multiplicities = np.add.reduceat(
            weights[path_indices[depth_order]], node_starts
        )

    def combinations(
        self, ancestor_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (ancestor, node, multiplicity) for each node's top `ancestor_counts` ancestors, in bounded chunks."""
        chunk_ids = (
            batches.sizes_to_bounds(ancestor_counts)[:-1] // _COMBINATIONS_AT_ONCE
        )
        for chunk in np.split(
            np.arange(len(ancestor_counts)),
            np.flatnonzero(batches.run_starts(chunk_ids))[1:],
        ):
            nodes = self.nodes[chunk]
            counts = ancestor_counts[chunk]
            ancestors = batches.concat_ranges(nodes - self.depths[chunk], counts)
            yield ancestors, np.repeat(nodes, counts), np.repeat(
                self.multiplicities[chunk], counts
            )


def pair_corrections(term_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted term rows (lang, tile, path, split, multiplicity) into partial sums (lang, low, high, value).

    Path items are (place, count, share, unseen). For two sources that both contain a term, the correction replaces
    each one's distance from the other's `unseen` frequency with the distance between their actual frequencies. If a
    row has a `split`, only pairs that span that position are counted. One tree is built per batch to bound memory use.
    """
    for batch in filter(len, term_rows):
        bounds = batches.sizes_to_bounds(batch["path"].value_lengths().to_numpy())
        encoded_langs = batch["lang"].dictionary_encode()
        lang, tile = (
            np.repeat(values.to_numpy(), np.diff(bounds))
            for values in (encoded_langs.indices, batch["tile"])
        )
        source_index, count, freq, unseen_freq = (
            field.to_numpy() for field in batch["path"].flatten().flatten()
        )
        tree = PatternTree(
            np.column_stack([lang, tile, source_index, count]),
            bounds,
            batch["multiplicity"].to_numpy(),
        )

        split = batch["split"].fill_null(-1).to_numpy()[tree.paths]
        ancestor_counts = np.where(
            split < 0, tree.depths, split * (tree.depths >= split)
        )
        for a, b, multiplicity in tree.combinations(ancestor_counts):
            disjoint_distance = (
                abs(freq[a] - unseen_freq[b])
                + abs(unseen_freq[a] - freq[b])
                - abs(unseen_freq[a] - unseen_freq[b])
            )
            corrections = multiplicity * (abs(freq[a] - freq[b]) - disjoint_distance)
            pairs = pa.table(
                {
                    "lang": lang[a],
                    "low": source_index[a],
                    "high": source_index[b],
                    "value": corrections,
                }
            )
            sums = pairs.group_by(["lang", "low", "high"], use_threads=False).aggregate(
                [("value", "sum")]
            )
            output_columns = [
                encoded_langs.dictionary.take(sums["lang"]),
                sums["low"],
                sums["high"],
                sums["value_sum"],
            ]
            yield from pa.table(output_columns, pairs.column_names).to_batches()
