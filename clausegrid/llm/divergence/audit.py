"""Pairwise distances between the sources of each language, and each source's most distinctive terms.

Relative term frequencies (`share`) are integers in parts per billion, so all results are exact. The distance between
two sources is the L1 distance between their term frequencies. It is computed without a dense term-by-source matrix:
each source is first compared with the other's unseen-term frequency, which requires only a histogram, and an FP-tree
then corrects the result for terms that occur in both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.frames import lookup, save
from clausegrid.llm.divergence.pattern_tree import pair_corrections
from clausegrid.llm.divergence.terms import count_terms
from clausegrid.operators.common.hot_groups import many_to_many_join, with_row_number
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.parallelism import repartition_if_small
from clausegrid.session import apply_runtime_defaults

SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    block_sources: int = 512,
) -> DataFrame:
    """Compare the term distributions of sources within each language, given documents (lang, source, text).

    A language's vocabulary is the V terms that appear in at least `min_documents` of its documents. If these occur
    N times in total in a source or language, a term with count c has the smoothed frequency
    1 + floor(SCALE * (c + smoothing) / (N + smoothing * V)).

    Returns (lang, source, part, item, value, rank), ranked within source and part by descending value, then by item:

    - part "pair": every other source in the language, with the L1 distance between their term frequencies;
    - part "term": the source's `top_terms` terms whose frequency most exceeds the language's, with that excess.

    Sources are compared in blocks of `block_sources`, which limits the size of a term row without affecting results.

    A null text, language or source is treated as an empty string. Duplicate rows are all counted, texts are never
    truncated, and other columns are not read. A source with no terms is still compared, a language with an empty
    vocabulary has distances of 0, and empty input produces an empty result.
    """
    if smoothing < 1 or block_sources < 1:
        raise ValueError("The smoothing and the block size must be at least 1.")
    apply_runtime_defaults(docs.sparkSession)
    texts = docs.select(*map(text_of, _GROUP_KEYS), text_of())
    term_counts = save(count_terms(repartition_if_small(texts), min_documents))
    source_stats = save(
        _source_stats(texts, term_counts).withColumn(
            "unseen", _smoothed_frequency("0", "total", smoothing)
        )
    )

    source_lookup = source_stats.select(
        F.struct(*_GROUP_KEYS).alias("group"), "*"
    ).drop(*_GROUP_KEYS)
    frequencies = lookup(
        term_counts.withColumn("group", F.struct(*_GROUP_KEYS)), source_lookup, "group"
    )
    frequencies = save(
        frequencies.withColumn(
            "share", _smoothed_frequency("count", "total", smoothing)
        ).drop("group")
    )

    excess = F.col("share") - _smoothed_frequency("lang_count", "lang_total", smoothing)
    terms = frequencies.select(
        *_GROUP_KEYS, F.col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")
    pairs = _pairwise_distances(
        _disjoint_distance_contributions(frequencies, source_stats),
        _overlap_corrections(frequencies, block_sources),
    )
    return _rank_items(pairs, "pair").unionByName(
        _rank_items(terms, "term").filter(F.col("rank") <= top_terms)
    )


def _smoothed_frequency(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return the additively smoothed term frequency, scaled by SCALE.

    Uses decimal arithmetic because multiplying a count above about nine billion by SCALE overflows a long.
    """
    numerator = f"CAST({count_expr} + {smoothing} AS decimal(19, 0)) * {SCALE}"
    return F.expr(
        f"1 + {numerator} DIV greatest({total_expr} + {smoothing} * vocabulary, 1)"
    )


def _source_stats(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Count each source's vocabulary terms (`uses`) and their occurrences (`total`), and likewise for its language.

    `place` is the source's zero-based index within its language. Sources with the most terms come first, to maximize
    prefix sharing in the FP-tree.
    """
    placeholder_rows = texts.selectExpr(
        *_GROUP_KEYS, "bigint(NULL) AS count", "false AS is_first"
    )
    counts_by_source = (
        term_counts.select(*placeholder_rows.columns)
        .union(placeholder_rows)
        .groupBy(*_GROUP_KEYS)
    )
    aggregates = F.count("count").alias("uses"), F.expr(
        "coalesce(sum(count), 0) AS total"
    )
    source_stats = save(
        counts_by_source.agg(*aggregates, F.count_if("is_first").alias("firsts"))
    )
    lang_stats = source_stats.groupBy("lang").agg(
        F.sum("firsts").alias("vocabulary"),
        F.sum("total").alias("lang_total"),
        F.count("*").alias("lang_sources"),
    )
    ranked_sources = with_row_number(
        source_stats, "place", ["lang"], [F.desc("uses"), "source"]
    ).withColumn("place", F.col("place") - 1)
    return ranked_sources.drop("firsts").join(prepare_for_skew_join(lang_stats), "lang")


def _disjoint_distance_contributions(
    frequencies: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Compute each source's contribution (`value`) to each pairwise distance, assuming the pair shares no terms.

    The other source's unseen-term frequency is sorted into this source's frequency histogram, where cumulative sums
    give its total absolute difference from all entries.
    """
    observed_histogram = frequencies.groupBy("lang", "place", "share").agg(
        F.count("*").alias("terms")
    )
    histogram = observed_histogram.union(
        source_stats.selectExpr("lang", "place", "unseen", "vocabulary - uses")
    )
    other_sources = source_stats.selectExpr("lang", "place AS other", "unseen AS share")
    sources = source_stats.select(*_GROUP_KEYS, "place", "unseen", "vocabulary")
    probes = (
        many_to_many_join(sources, other_sources, ["lang"])
        .filter("place <> other")
        .withColumn("terms", F.lit(0))
    )

    source_window = Window.partitionBy("lang", "place")
    cumulative_window = source_window.orderBy("share").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def prefix_minus_suffix(value: Column) -> Column:
        return 2 * F.sum(value).over(cumulative_window) - F.sum(value).over(
            source_window
        )

    distance = F.col("share") * prefix_minus_suffix(
        F.col("terms")
    ) - prefix_minus_suffix(F.expr("terms * share"))
    with_distances = histogram.unionByName(probes, allowMissingColumns=True).withColumn(
        "value", distance
    )
    # Both sources in a pair count the difference between their unseen-term frequencies for every term, so subtract it once.
    return with_distances.filter(F.isnotnull("other")).selectExpr(
        "lang",
        "least(place, other) AS low",
        "greatest(place, other) AS high",
        "value - IF(place < other, vocabulary * abs(unseen - share), 0) AS value",
        "IF(place < other, source, NULL) AS low_source",
        "IF(place > other, source, NULL) AS high_source",
    )


def _overlap_corrections(frequencies: DataFrame, block_sources: int) -> DataFrame:
    """Compute distance corrections (lang, low, high, value) for shared terms using FP-trees.

    Each term has one row per tile, where a tile is a pair of source blocks.
    """
    tiled = frequencies.selectExpr(
        "lang",
        "term",
        "struct(place, count, share, unseen) AS item",
        f"place DIV {block_sources} AS block",
        f"explode(sequence(0, (lang_sources - 1) DIV {block_sources})) AS partner",
    )
    tile = F.expr(
        "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile"
    )
    term_rows = tiled.groupBy("lang", tile, "term").agg(
        F.sort_array(F.collect_list("item")).alias("path"),
        F.expr("sum(IF(block = partner, NULL, int(block < partner))) AS split"),
    )
    rows_with_pairs = term_rows.filter(
        "coalesce(split, 1) BETWEEN 1 AND size(path) - 1"
    )
    distinct_paths = rows_with_pairs.groupBy("lang", "tile", "path", "split").agg(
        F.count("*").alias("multiplicity")
    )
    sorted_paths = distinct_paths.sortWithinPartitions("lang", "tile", "path")
    return sorted_paths.mapInArrow(
        pair_corrections, "lang string, low int, high int, value long"
    )


def _pairwise_distances(
    disjoint_contributions: DataFrame, corrections: DataFrame
) -> DataFrame:
    pairs = disjoint_contributions.unionByName(
        corrections, allowMissingColumns=True
    ).groupBy("lang", "low", "high")
    distances = pairs.agg(
        F.sum("value").alias("value"),
        F.max("low_source").alias("a"),
        F.max("high_source").alias("b"),
    )
    return distances.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
