"""Fuzzy filename matching using the Dice coefficient of character bigrams.

Filenames are normalized and deduplicated first (the `form` column), so a thousand files called "scan.pdf" are
compared once. Two names become a candidate pair only if their lengths are compatible and they share one of their
rarest bigrams, or two in a large project. Candidates are scored only if enough bigrams follow the shared ones and
their bit sketches are close (prefix and positional filtering; Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). None of the filters produces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName, keep_alphanumeric
from clausegrid.operators.common.graphs import connected_sets
from clausegrid.operators.common.hot_groups import (
    has_skewed_group,
    get_max_group_rows,
    salted_join,
)
from clausegrid.operators.common.keyed import (
    first_per_key,
    prepare_for_skew_join,
    with_match_flag,
)
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7

_POSSIBLE_BIGRAMS = 36 * 36
_NAMES_PER_TASK = 2_000
_MIN_HOT_BUCKET_SIZE = 200
# Indexing by token pairs produces ten times the rows. The saved comparisons outweigh that from about this size.
_LARGE_PROJECT_NAME_COUNT = 15_000
# Names with 2^6 or more tokens have too many token pairs, so they are indexed by single tokens.
_FIRST_UNPAIRED_BAND = 6
_BUCKET_KEY = ["project_id", "signature"]


def normalize_filename(filename: ColumnOrName) -> Column:
    return keep_alphanumeric(F.lower(filename))


def find_similar_names(
    documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return (project_id, name_a, name_b, score) for pairs of distinct filenames in a project that meet the threshold."""
    filenames = documents.filter("project_id IS NOT NULL AND filename <> ''").select(
        "project_id", "filename"
    )
    names = materialize(
        filenames.distinct().withColumn("form", normalize_filename("filename"))
    )
    name_counts = names.groupBy("project_id", "form").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "project_id", "form AS form_a", "form AS form_b", "1D AS score"
    )
    pairs = (
        _NameSimilarityIndex(name_counts.drop("count"), threshold)
        .all_links()
        .unionByName(exact_matches)
    )
    distinct_pairs = _join_both_sides(pairs, names, "filename").filter(
        "form_a <> form_b OR a < b"
    )
    return distinct_pairs.selectExpr(
        "project_id", "least(a, b) AS name_a", "greatest(a, b) AS name_b", "score"
    )


def cluster_by_filename(
    documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster each project's documents into connected components of similar filenames.

    `family_id` is the earliest document in the cluster and `family_size` is its document count.
    """
    normalized_name = F.when(
        F.col("filename") != "", normalize_filename("filename")
    ).alias("form")
    project_docs = documents.filter(F.isnotnull("project_id")).select(
        "document_id", "project_id", "created_at", normalized_name
    )
    edges = _NameSimilarityIndex(
        project_docs.select("project_id", "form").distinct(), threshold
    ).connecting_links()
    # A document without a filename is a singleton cluster. No label starts with "#", so the ids cannot collide.
    cluster_id = F.expr("coalesce(label, '#' || document_id) AS family")
    members = materialize(
        _with_component_label(
            project_docs, "form", _find_name_components(edges)
        ).select(*project_docs.columns, cluster_id)
    )
    clusters = members.groupBy("family").agg(
        F.min_by("document_id", F.struct("created_at", "document_id")).alias(
            "family_id"
        ),
        F.count("*").alias("family_size"),
    )
    clustered = members.join(prepare_for_skew_join(clusters), "family")
    return clustered.select("document_id", "project_id", "family_id", "family_size")


class _NameSimilarityIndex:
    """Index of distinct normalized names, bucketed by rarest tokens. Edges are (project_id, form_a, form_b, score).

    Side a of a pair is the shorter name. It must share a larger fraction of its tokens, so it needs fewer index
    entries. Bounds use integer arithmetic so that a score exactly at the threshold is kept.
    """

    def __init__(self, names: DataFrame, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._top, self._bottom = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        names = materialize(names.filter("length(form) >= 2"))
        size_limit = get_max_group_rows(names.sparkSession, _LARGE_PROJECT_NAME_COUNT)
        large_projects = (
            names.groupBy("project_id")
            .count()
            .filter(f"count > {size_limit}")
            .drop("count")
        )
        self._sets = materialize(
            _with_token_sets(with_match_flag(names, large_projects, "in_large_project"))
        )
        self._smaller = self._filed("a", self._bottom)
        self._larger = self._filed("b", 2 * self._bottom - self._top)

    def all_links(self) -> DataFrame:
        """Return one edge for each pair of names in a project that meets the threshold."""
        return self._scored(self._candidates(self._smaller, self._larger, _BUCKET_KEY))

    def connecting_links(self) -> DataFrame:
        """Return edges with the same connected components as `all_links`, without listing all pairs in dense clusters.

        Comparing each name with one representative per bucket already connects most of a dense cluster. After that,
        only names in different components are paired, and pairs within a bucket's largest component are never generated.
        """
        if not has_skewed_group(self._smaller, _BUCKET_KEY, _NAMES_PER_TASK):
            return self.all_links()
        star_edges = materialize(self._links_to_leaders())
        if not has_skewed_group(
            star_edges, ["project_id", "form_b"], _MIN_HOT_BUCKET_SIZE
        ):
            return self.all_links()
        labels = materialize(_find_name_components(star_edges))
        smaller = _with_component_label(self._smaller, "form_a", labels)
        larger = _with_component_label(self._larger, "form_b", labels)
        component_sizes = larger.groupBy(*_BUCKET_KEY, "label").count()
        largest_components = prepare_for_skew_join(
            component_sizes.groupBy(*_BUCKET_KEY).agg(
                F.max_by("label", F.struct("count", "label")).alias("crowd")
            )
        )
        # Side a names outside the bucket's largest component (lane 0) join all of side b.
        # Those inside it (lane 1) join only the side b names outside it.
        smaller = smaller.join(largest_components, _BUCKET_KEY).selectExpr(
            "* EXCEPT (crowd)", "int(label = crowd) AS lane"
        )
        larger = larger.join(largest_components, _BUCKET_KEY).selectExpr(
            "*", "explode(sequence(0, int(label <> crowd))) AS lane"
        )
        candidates = self._candidates(
            smaller.withColumnRenamed("label", "label_a"),
            larger,
            [*_BUCKET_KEY, "lane"],
        )
        return star_edges.unionByName(
            self._scored(candidates.filter("label_a <> label"))
        )

    def _links_to_leaders(self) -> DataFrame:
        """Return the edges between each bucket's names and its representative, which is chosen by hash."""
        as_side_b = self._smaller.toDF(*self._larger.columns)
        representatives = first_per_key(
            as_side_b, _BUCKET_KEY, [F.xxhash64("signature", "form_b"), "form_b"]
        )
        return self._scored(
            self._smaller.join(
                prepare_for_skew_join(representatives), _BUCKET_KEY
            ).filter(self._may_qualify())
        )

    def _may_qualify(self) -> str:
        min_distance = "greatest(bit_count(sketch_0_a ^ sketch_0_b) + bit_count(sketch_1_a ^ sketch_1_b), size_b - size_a)"
        return f"{min_distance} * {self._bottom}L <= (size_a + size_b) * {self._bottom - self._top}L"

    def _filed(self, side: str, divisor: int) -> DataFrame:
        """Index each name under enough signatures that any match sharing size * _top / divisor tokens has one of them.

        A signature hashes the length band of a pair's shorter name and the first one or two tokens the names share.
        `reach` is the upper bound on their token overlap given that signature.
        """
        min_overlap = f"int((bigint(size) * {self._top} + {divisor - 1}) DIV {divisor})"
        min_size = "size" if side == "a" else min_overlap
        # From the first of these bands onwards, a qualifying pair is guaranteed to share two tokens.
        paired_bands = (
            f"{(self._bottom // self._top).bit_length()} AND {_FIRST_UNPAIRED_BAND - 1}"
        )
        signature = "xxhash64(band, tokens[first], tokens[last]) AS signature"
        side_columns = (
            f"{name} AS {name}_{side}"
            for name in ("form", "size", "sketch_0", "sketch_1")
        )
        return (
            self._sets.selectExpr(
                "*",
                f"explode(sequence(length(bin({min_size})) - 1, length(bin(size)) - 1)) AS band",
            )
            .selectExpr(
                "*", f"int(in_large_project AND band BETWEEN {paired_bands}) AS extra"
            )
            .selectExpr(
                "*",
                f"explode(sequence(extra, least(size - {min_overlap} + extra, size - 1))) AS last",
            )
            .selectExpr(
                "*",
                "explode(IF(extra = 1, sequence(0, last - 1), array(last))) AS first",
            )
            .selectExpr(
                "project_id",
                signature,
                *side_columns,
                f"extra + size - last AS reach_{side}",
            )
        )

    def _candidates(
        self, smaller: DataFrame, larger: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        pairs = salted_join(
            larger,
            smaller,
            join_keys,
            item_id=["form_b"],
            items_per_task=_NAMES_PER_TASK,
        )
        positional_filter = f"least(reach_a, reach_b) * {2 * self._bottom}L >= (size_a + size_b) * {self._top}L"
        is_ordered = "size_a < size_b OR size_a = size_b AND form_a < form_b"
        return (
            pairs.filter(positional_filter)
            .filter(self._may_qualify())
            .filter(is_ordered)
        )

    def _scored(self, candidates: DataFrame) -> DataFrame:
        pairs = _join_both_sides(
            candidates.select("project_id", "form_a", "form_b").distinct(),
            self._sets,
            "tokens",
        )
        return (
            with_columns_computed_once(
                pairs,
                shared=F.expr("2L * size(array_intersect(a, b))"),
                total=F.expr("size(a) + size(b)"),
            )
            .filter(f"shared * {self._bottom} >= total * {self._top}L")
            .selectExpr("project_id", "form_a", "form_b", "shared / total AS score")
        )


def _with_token_sets(names: DataFrame) -> DataFrame:
    """Add each normalized name's `tokens` (rarest first), their count `size`, and a 128-bit sketch of them.

    Each repeated occurrence of a bigram becomes a distinct token, which turns multisets into sets. Every token
    flips one bit, so the Hamming distance of two sketches is at most the size of the sets' symmetric difference.
    """
    bigram_codes = "transform(sequence(1, length(form) - 1), n -> int(conv(substring(form, n, 2), 36, 10)))"
    repartitioned = repartition_by_key(names, "project_id", "form")
    # Safe to collect: at most one row per possible bigram of ASCII letters and digits.
    frequencies = dict(
        repartitioned.selectExpr(f"explode({bigram_codes}) AS code")
        .groupBy("code")
        .count()
        .collect()
    )
    codes_by_frequency = sorted(
        range(_POSSIBLE_BIGRAMS), key=lambda code: frequencies.get(code, 0)
    )
    rank_by_code = ", ".join(
        map(str, sorted(range(_POSSIBLE_BIGRAMS), key=codes_by_frequency.__getitem__))
    )

    ranked = with_columns_computed_once(
        repartitioned,
        ranks=F.expr(
            f"sort_array(transform({bigram_codes}, code -> array({rank_by_code})[code]))"
        ),
    )
    prior_occurrences = "int(n + 1 - array_position(ranks, rank))"
    tokens = F.expr(
        f"sort_array(transform(ranks, (rank, n) -> rank - {_POSSIBLE_BIGRAMS} * {prior_occurrences}))"
    )
    flip_bit = "bits ^ shiftleft(1L, token >> 1)"
    sketches = (
        f"aggregate(tokens, 0L, (bits, token) -> IF(token & 1 = {parity}, {flip_bit}, bits)) AS sketch_{parity}"
        for parity in (0, 1)
    )
    return with_columns_computed_once(ranked, tokens=tokens).selectExpr(
        *names.columns, "tokens", "size(tokens) AS size", *sketches
    )


def _join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Look up `column` for both normalized names of each pair and add the values as `a` and `b`."""
    for side in "ab":
        side_lookup = lookup.selectExpr(
            "project_id", f"form AS form_{side}", f"{column} AS {side}"
        )
        pairs = pairs.join(side_lookup, ["project_id", f"form_{side}"])
    return pairs


def _find_name_components(edges: DataFrame) -> DataFrame:
    return connected_sets(
        edges.select("project_id", _node_id("form_a"), _node_id("form_b")).toDF(
            "region", "a", "b"
        )
    )


def _with_component_label(
    df: DataFrame, name_column: str, labels: DataFrame
) -> DataFrame:
    labelled = df.withColumn("node", _node_id(name_column)).join(labels, "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node")).drop("node")


def _node_id(name_column: str) -> Column:
    return F.concat(name_column, F.lit(" "), "project_id")
