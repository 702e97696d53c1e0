"""A document quality classifier: an additive model that uses only text statistics as features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.frames import save
from clausegrid.llm.common.words import Windows, Words, byte_lookup_table, count_lines
from clausegrid.llm.quality import additive_model
from clausegrid.llm.quality.additive_model import AdditiveModel
from clausegrid.operators.common.parallelism import repartition_if_small

# Each byte class yields one feature: its count divided by the number of characters.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 15

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "line_length",
    "repeated_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    pairs: int = 8,
    seed: int = 0,
) -> AdditiveModel:
    """Fit a binary classifier with `pairs` interaction terms to labels (doc_id, quality) and their documents.

    The model is fitted on the driver on at most `max_training_rows` labelled documents, sampled by a hash of their
    id. Its terms index into FEATURES. Labels that are null, neither 0 nor 1, or have no matching document are
    ignored, and multiple labels for one id are averaged. Duplicate documents count once. With no valid labels,
    every score is 0.5.
    """
    valid_labels = labels.filter(
        F.isnotnull("doc_id") & F.col("quality").cast("double").isin(0, 1)
    )
    targets = save(
        valid_labels.groupBy("doc_id").agg(
            F.avg(F.col("quality").cast("double")).alias("target")
        )
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    # Downsample first so the top-k below does not collect `max_training_rows` rows from every partition.
    candidates = targets.filter(
        sample_key * targets.count() < 1.1 * max_training_rows + 100
    )
    sampled_targets = save(
        candidates.orderBy(sample_key, "doc_id").limit(max_training_rows)
    )

    labelled_texts = repartition_if_small(docs.select("doc_id", text_of())).join(
        F.broadcast(sampled_targets), "doc_id"
    )
    examples = labelled_texts.select(
        "doc_id", "target", text_features(F.col("text")).alias("values")
    ).distinct()
    sample = (
        examples.orderBy(sample_key, "doc_id", "values")
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return additive_model.fit(features, sample["target"].to_numpy(), pairs)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that quality is 1, and `predicted`, which is 1 if `score` is at least `threshold`.

    Scoring reads only the text, untruncated, in one scan with no shuffle, so identical texts get identical scores.
    A null text is treated as an empty string, whose features are all 0. Empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": model.probabilities(_compute_features(texts))}

    scored = docs.withColumn(
        "score",
        batches.measure_texts(text_of(), lambda: score_batch, "score double")["score"],
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def explain_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `contributions`, a map from each feature or feature pair ("digits x words") to its log-odds contribution.

    The contributions and the intercept sum to the log-odds of the score, so the most negative entry is the main
    reason for a rejection. Edge cases are handled as in `score_quality`. A model with no terms gives empty maps.
    """

    def explain_batch(texts: pa.Array) -> dict[str, pa.Array]:
        features = _compute_features(texts)
        term_log_odds = np.array(
            [term.log_odds(features) for term in model.terms]
        ).reshape(-1, len(texts))
        return {"parts": _matrix_to_list_array(term_log_odds.T)}

    term_names = F.array(
        *(
            F.lit(" x ".join(FEATURES[index] for index in term.features))
            for term in model.terms
        )
    )
    contributions = batches.measure_texts(
        text_of(), lambda: explain_batch, "parts array<double>"
    )["parts"]
    return docs.withColumn(
        "contributions",
        F.map_from_arrays(term_names.cast("array<string>"), contributions),
    )


def text_features(text: Column) -> Column:
    """Return the FEATURES of a non-null text as an array column."""

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"values": _matrix_to_list_array(_compute_features(texts))}

    return batches.measure_texts(text, lambda: featurize_batch, "values array<float>")[
        "values"
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    hashes = words.hashes()
    word_sizes = words.ends - words.starts
    char_counts = words.count_characters()
    line_counts, repeated_lines = count_lines(texts)
    per_character, per_word, per_line = (
        1 / np.maximum(count, 1) for count in (char_counts, words.counts, line_counts)
    )
    repeats_previous = ~batches.run_starts(
        hashes + batches.group_indices(words.bounds).astype(np.uint64)
    )
    features = {
        **{
            name: words.count_bytes(byte_lookup_table(byte_class).take(words.data))
            * per_character
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "words": words.counts,
        "word_length": char_counts * per_word,
        "short_words": batches.group_sums(word_sizes <= _SHORT_WORD_BYTES, words.bounds)
        * per_word,
        "long_words": batches.group_sums(word_sizes >= _LONG_WORD_BYTES, words.bounds)
        * per_word,
        "doubled_words": batches.group_sums(repeats_previous, words.bounds) * per_word,
        "repeated_words": Windows(words, 1, hashes).count_repeated_words() * per_word,
        "repeated_phrases": Windows(words, 5, hashes).count_repeated_words() * per_word,
        "line_length": words.counts * per_line,
        "repeated_lines": repeated_lines * per_line,
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
