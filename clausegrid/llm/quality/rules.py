"""Quality rules: base thresholds on length and repetition, followed by tolerance bands on tokenizer fertility.

Typical values vary by language, so the bands are fitted to the corpus. Each is centred on the median of a metric
over all documents of the same language and script that pass the base rules. The fewer documents a language has,
the more its bands are shrunk towards those of its script, which are in turn shrunk towards fixed per-script limits.
To evaluate a small batch exactly like a large corpus, fit the bands to the corpus once and pass them in.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of, flatten_struct
from clausegrid.llm.common.frames import KeyedRows, lookup, save
from clausegrid.llm.common.words import Windows, Words, byte_lookup_table, count_lines
from clausegrid.llm.quality.fertility import (
    MEASURES,
    FertilityMeter,
    detect_dominant_scripts,
    read_vocabulary,
)
from clausegrid.operators.common.parallelism import repartition_if_small

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bounds on characters per token for prose in any language, under its best-fitting vocabulary.
MIN_CHARS_PER_TOKEN = {
    "Latin": 1.55,
    "Cyrillic": 1.0,
    "Greek": 0.8,
    "Hebrew": 0.8,
    "Arabic": 0.8,
}
LEAST_CHARS_PER_TOKEN_ELSEWHERE = 0.25
MOST_CHARS_PER_TOKEN = 8.0

# Larger chunks have proportionally fewer distinct words to encode. Memory usage is 35 times the chunk size.
_CHUNK_BYTES = 2 << 20

Vocabularies = Sequence[str | Path] | None


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality rules.

    A document needs at least `min_words` words, with at most `max_repeat_percent` percent of them in repeated
    n-grams of `repeat_window` words. A band extends `spreads` interquartile ranges from the median, and at least the
    metric's tolerance, which is relative for characters per token. Bands widen for texts under `steady_words` words,
    whose metrics are noisier. A group's own bands get full weight at `min_group_docs` documents or more, and
    proportional weight below that. `min_entropy` and `max_latin_fallback` apply regardless of the bands.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    spreads: float = 3.0
    chars_per_token_tolerance: float = 0.25
    fallback_share_tolerance: float = 0.1
    token_entropy_tolerance: float = 0.07
    steady_words: int = 100
    min_group_docs: int = 50
    min_entropy: float = 0.4
    max_latin_fallback: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Vocabularies = None,
    thresholds: QualityThresholds = QualityThresholds(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Compute metrics and evaluate the quality rules for every document. `lang` is used if the column exists.

    Adds the COUNT_COLUMNS, `script`, the three MEASURES as arrays with one value per vocabulary, `base_failed`,
    `kept`, and `reason`, the first rule that failed. Entropy has only a lower bound, byte fallback only an upper one.
    `vocabularies` are tokenizer file paths and default to DEFAULT_VOCABULARIES in the TOKENIZER_DIR directory.
    `bands` must come from `fit_bands` with the same vocabularies. By default they are fitted to `docs`.

    Null and blank texts have no words and fail as too short. A null language uses the bands of its script.
    Thresholds are inclusive. Duplicate rows and rows with a null id are each evaluated, but identical texts count
    once when fitting the bands. Texts are never truncated, and empty input returns an empty result.
    """
    keyed = KeyedRows(docs)
    return keyed.attach(
        _evaluate_rules(keyed, "lang" in docs.columns, vocabularies, thresholds, bands)
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Vocabularies = None,
    thresholds: QualityThresholds = QualityThresholds(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that pass `apply_quality_rules`, with their columns unchanged."""
    keyed = KeyedRows(docs)
    results = _evaluate_rules(
        keyed, "lang" in docs.columns, vocabularies, thresholds, bands
    )
    return keyed.without(save(results.filter("NOT kept").select("row")))


def fit_bands(
    docs: DataFrame,
    vocabularies: Vocabularies = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Fit reusable bands to a corpus and return (lang, script, bands). Rows with a null `lang` are script-level."""
    return _compute_bands(
        _measure_documents(
            KeyedRows(docs), "lang" in docs.columns, vocabularies, thresholds
        ),
        vocabularies,
        thresholds,
    )


def _base_rules(thresholds: QualityThresholds) -> tuple[Column, Column]:
    too_short = F.col("n_words") < thresholds.min_words
    return too_short, 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")


def _measure_documents(
    keyed: KeyedRows, has_lang: bool, paths: Vocabularies, thresholds: QualityThresholds
) -> DataFrame:
    if not paths and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass vocabularies, or set TOKENIZER_DIR to a folder with {', '.join(DEFAULT_VOCABULARIES)}."
        )
    paths = paths or [
        Path(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_VOCABULARIES
    ]
    lang = (F.col("lang") if has_lang else F.lit(None)).cast("string").alias("lang")
    doc_metrics = _with_text_metrics(
        repartition_if_small(keyed.select(lang, text_of())), paths, thresholds
    )
    too_short, repetitive = _base_rules(thresholds)
    return save(
        doc_metrics.withColumns(
            {"base_failed": too_short | repetitive, "group": F.struct("lang", "script")}
        )
    )


def _evaluate_rules(
    keyed: KeyedRows,
    has_lang: bool,
    paths: Vocabularies,
    thresholds: QualityThresholds,
    bands: DataFrame | None,
) -> DataFrame:
    doc_metrics, (too_short, repetitive) = _measure_documents(
        keyed, has_lang, paths, thresholds
    ), _base_rules(thresholds)
    bands = (
        save(_compute_bands(doc_metrics, paths, thresholds)) if bands is None else bands
    )
    width_scale = F.sqrt(
        F.greatest(
            thresholds.steady_words / F.greatest("n_words", F.lit(1)), F.lit(1.0)
        )
    )
    min_by_script = F.map_from_arrays(
        F.lit([*MIN_CHARS_PER_TOKEN]), F.lit([*MIN_CHARS_PER_TOKEN.values()])
    )
    fixed_limits = {
        ("chars_per_token", -1): F.nvl(
            F.try_element_at(min_by_script, "script"),
            F.lit(LEAST_CHARS_PER_TOKEN_ELSEWHERE),
        ),
        ("chars_per_token", 1): F.lit(MOST_CHARS_PER_TOKEN),
        ("fallback_share", 1): F.when(
            F.col("script") == "Latin", thresholds.max_latin_fallback
        ).otherwise(1.0),
        ("token_entropy", -1): F.lit(thresholds.min_entropy),
    }

    def is_outlier(metric: str, direction: int) -> Column:
        limit_excess = direction * (
            (F.array_min if direction > 0 else F.array_max)(metric)
            - fixed_limits[metric, direction]
        )
        weight = F.col("bands.weight")

        def is_outside_band(value: Column, band: Column) -> Column:
            return (
                direction * (weight * value - band["median"])
                + (1 - weight) * limit_excess
                > band["reach"] * width_scale
            )

        return F.nvl(
            F.array_contains(
                F.zip_with(metric, F.col("bands")[metric], is_outside_band), True
            ),
            limit_excess > 0,
        )

    garbled = (F.col("script") == "Latin") & (
        F.array_min("fallback_share") > thresholds.max_latin_fallback
    )
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(is_outlier("fallback_share", 1) | garbled, "fallback_share")
        .when(
            is_outlier("chars_per_token", -1) | is_outlier("chars_per_token", 1),
            "chars_per_token",
        )
        .when(
            is_outlier("token_entropy", -1)
            | (F.array_max("token_entropy") < thresholds.min_entropy),
            "token_entropy",
        )
    )
    results = lookup(
        doc_metrics, save(_bands_by_group(doc_metrics, bands)), "group"
    ).withColumn("reason", reason)
    return results.select(
        "row",
        *COUNT_COLUMNS,
        "script",
        *MEASURES,
        "base_failed",
        F.isnull("reason").alias("kept"),
        "reason",
    )


def _with_text_metrics(
    texts: DataFrame, paths: Sequence[str | Path], thresholds: QualityThresholds
) -> DataFrame:
    # Read the files on the driver and broadcast them, so executors need no local copy.
    vocabularies = texts.sparkSession.sparkContext.broadcast(
        [tuple(read_vocabulary(path)) for path in paths]
    )

    def make_measure_fn() -> batches.MeasureFn:
        meter = FertilityMeter(vocabularies.value)
        return lambda chunk: _measure_chunk(chunk, meter, thresholds.repeat_window)

    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} array<double>" for name in MEASURES),
    ]
    metrics = batches.measure_texts(
        F.col("text"), make_measure_fn, ", ".join(fields), _CHUNK_BYTES
    )
    return flatten_struct(texts.withColumn("text", metrics), "text")


def _measure_chunk(
    texts: pa.Array, meter: FertilityMeter, repeat_window: int
) -> dict[str, object]:
    words = Words(texts)
    fertility = meter.measure(words)
    return {
        "n_words": words.counts,
        "word_chars": words.count_characters(),
        "n_symbols": words.count_bytes(byte_lookup_table(SYMBOLS).take(words.data)),
        "n_dup_lines": count_lines(texts)[1],
        "n_repeat_words": Windows(words, repeat_window).count_repeated_words(),
        "script": detect_dominant_scripts(words),
        **{name: fertility[:, index].tolist() for index, name in enumerate(MEASURES)},
    }


def _bands_by_group(doc_metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """Return (group, uses, bands), using language-level bands and falling back to script-level bands, then null."""
    groups = doc_metrics.groupBy("group", "lang", "script").agg(
        F.count("*").alias("uses")
    )
    script_bands = bands.filter("lang IS NULL").selectExpr(
        "script", "bands AS of_script"
    )
    joined = groups.join(bands, ["lang", "script"], "left").join(
        script_bands, "script", "left"
    )
    return joined.select(
        "group", "uses", F.coalesce("bands", "of_script").alias("bands")
    )


def _compute_bands(
    doc_metrics: DataFrame, vocabularies: Vocabularies, thresholds: QualityThresholds
) -> DataFrame:
    """Return (lang, script, bands), where `bands` has a median and a half-width (`reach`) per metric and vocabulary.

    Both are premultiplied by `weight`, the weight of the fitted bands. The fixed limits get the remaining weight.
    """

    def fit_band(metric: str, vocab_index: int) -> Column:
        # Rounding bounds the number of distinct values, so exact quartiles need little memory at any scale.
        quartiles = F.percentile(
            F.rint(F.col(metric)[vocab_index] * 1000) / 1000, [0.25, 0.5, 0.75]
        )
        tolerance = F.lit(getattr(thresholds, f"{metric}_tolerance")) * (
            quartiles[1] if metric == MEASURES[0] else 1
        )
        half_width = F.greatest(
            thresholds.spreads * (quartiles[2] - quartiles[0]), tolerance
        )
        return F.struct(quartiles[1].alias("median"), half_width.alias("reach"))

    def blend_bands(prior_col: str | None) -> Column:
        """Weight the group's `own` bands by `trust` and give the remaining weight to those in `prior_col`, if set."""

        def blend_field(field: str) -> Column:
            return F.expr(
                f"trust * own.{field}"
                + (f" + (1 - trust) * {prior_col}.{field}" if prior_col else "")
            )

        def blend_metric_band(metric: str, vocab_index: int) -> Column:
            return F.struct(
                *(
                    blend_field(f"{metric}[{vocab_index}].{stat}").alias(stat)
                    for stat in ("median", "reach")
                )
            )

        return build_bands_struct(blend_field("weight"), blend_metric_band).alias(
            "bands"
        )

    def build_bands_struct(
        weight: Column, band_fn: Callable[[str, int], Column]
    ) -> Column:
        vocab_indices = range(len(vocabularies or DEFAULT_VOCABULARIES))
        metric_bands = (
            F.array(*(band_fn(name, i) for i in vocab_indices)).alias(name)
            for name in MEASURES
        )
        return F.struct(weight.alias("weight"), *metric_bands)

    valid_docs = (
        doc_metrics.filter("NOT base_failed")
        .select("lang", "script", "word_chars", *MEASURES)
        .distinct()
    )
    group_weight = F.least(F.count("*") / thresholds.min_group_docs, F.lit(1.0)).alias(
        "trust"
    )
    group_bands = build_bands_struct(F.lit(1.0), fit_band).alias("own")
    script_bands = (
        valid_docs.groupBy("script")
        .agg(group_weight, group_bands)
        .select("script", blend_bands(None))
    )
    language_stats = (
        valid_docs.filter("lang IS NOT NULL")
        .groupBy("lang", "script")
        .agg(group_weight, group_bands)
        .join(script_bands, "script")
    )
    language_bands = language_stats.select("lang", "script", blend_bands("bands"))
    return language_bands.unionByName(script_bands, allowMissingColumns=True)
