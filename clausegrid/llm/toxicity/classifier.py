"""Train a sentence-level toxicity classifier on labelled texts, and score each text by its most toxic sentence.

A label may apply to one sentence or a whole document. Every sentence in a clean text is clean, but a toxic text may
contain only a few toxic sentences, known as witnesses (multiple-instance learning; Andrews et al., 2002). Training
therefore alternates between selecting each labelled text's top-scoring sentences in Spark and fitting the SVM to them.
"""

import random
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clausegrid.llm.common import batches
from clausegrid.llm.common.columns import text_of, unique_column_name, flatten_struct
from clausegrid.llm.common.frames import save
from clausegrid.llm.toxicity.kernel import SubsequenceKernel
from clausegrid.llm.toxicity.model import (
    ToxicityModel,
    WordScorer,
    generate_obfuscated_examples,
)
from clausegrid.llm.toxicity.sentences import Sentences, split_sentences
from clausegrid.llm.toxicity.svm import fit_platt_slope
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.sources.scratch import scratch_scope

# Cap the sentences per text in each round so that many near-duplicates cannot dominate the landmarks.
SENTENCES_PER_TEXT = 3

_MAX_CANDIDATE_WORDS = 20_000
# Threshold for a word to count as discriminative. About one word in 100,000 reaches it by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_TEXTS_PER_BATCH = 512
_TOP_SENTENCES_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "sign": pa.int32(),
        "rank": pa.int64(),
        "words": pa.list_(pa.string()),
        "value": pa.float64(),
        "word": pa.string(),
        "word_value": pa.float64(),
    }
)
_IN_TOXIC_TEXT = pc.field("sign") > 0
_IS_WORST = pc.field("rank") == 0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 10_000,
    landmarks: int = 512,
    rounds: int = 3,
    cost: float = 5.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model that predicts `toxic` (0 or 1), using `labels` (doc_id, toxic) and the full texts they reference.

    At most `max_training_rows` labelled texts are sampled by a hash of their id, and each of the `rounds` collects a
    few sentences per text to the driver. The initial `landmarks` are the words that best discriminate toxic texts
    from clean ones; later rounds add words from hard negatives. The training data is augmented with obfuscated
    variants of the discriminative words.

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. Identical texts are deduplicated
    and count as toxic if at least half of their labels are toxic. Null texts and texts with no words are skipped.
    If either class is missing, as with empty input, the model classifies every text as clean.
    """
    with scratch_scope(docs.sparkSession):
        texts = save(
            _split_into_sentences(
                _sample_training_texts(docs, labels, max_training_rows, seed)
            )
        )
        if not (word_scores := _score_word_associations(texts)):
            return ToxicityModel(kernel)

        def score_words(words: list[str]) -> np.ndarray:
            return np.array([word_scores.get(word, 0.0) for word in words])

        top_sentences = _select_top_sentences(texts, lambda: score_words, np.maximum)
        is_discriminative = pc.field("value") >= _MIN_LOG_LIKELIHOOD_RATIO
        witnesses = top_sentences.filter(
            _IN_TOXIC_TEXT & (_IS_WORST | is_discriminative)
        )
        hard_negatives = top_sentences.filter(~_IN_TOXIC_TEXT & _IS_WORST)
        toxic_words = witnesses.filter(is_discriminative)["word"].to_pylist()
        obfuscated = generate_obfuscated_examples(
            toxic_words, hard_negatives["words"].to_pylist(), random.Random(seed)
        )
        landmark_words, negatives = (
            _extend_landmarks([], witnesses, -(-landmarks // 2)),
            {},
        )

        for rounds_left in reversed(range(max(rounds, 1))):
            positives = witnesses["words"].to_pylist() + obfuscated
            negatives |= dict.fromkeys(map(tuple, hard_negatives["words"].to_pylist()))
            signs = np.repeat([1, -1], [len(positives), len(negatives)])
            model = ToxicityModel.fit(
                kernel, landmark_words, pa.array([*positives, *negatives]), signs, cost
            )

            top_sentences, margin = (
                _select_top_sentences(texts, model.word_valuer, np.add),
                pc.field("value") + model.bias,
            )
            witnesses = top_sentences.filter(
                _IN_TOXIC_TEXT & (_IS_WORST | (margin > 0))
            )
            hard_negatives = top_sentences.filter(~_IN_TOXIC_TEXT & (margin > -1))
            landmark_words = _extend_landmarks(
                landmark_words,
                hard_negatives,
                (landmarks - len(landmark_words)) // max(rounds_left, 1),
            )
        worst = top_sentences.filter(_IS_WORST)
        return replace(
            model,
            slope=fit_platt_slope(
                model.bias + worst["value"].to_numpy(), worst["sign"].to_numpy()
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`, which is 1 if `score` >= `threshold`.

    The score comes from the most toxic sentence (the first on a tie), whose normalized words are added as
    `worst_sentence`. Scoring reads only the text, in full, in one scan without a shuffle, so duplicate rows get the
    same score. Null texts and texts with no words score 0 and have no worst sentence. Empty input returns an empty
    result.
    """

    def make_scorer() -> batches.MeasureFn:
        score_words = model.word_valuer()

        def score_batch(texts: pa.Array) -> dict[str, object]:
            sentences, bounds = split_sentences(texts)
            margins = model.margins(sentences, score_words(sentences.vocabulary))
            worst = pa.array(_argsort_desc_by_group(margins, bounds)).take(
                pa.array(bounds[:-1], mask=np.diff(bounds) == 0)
            )
            scores = pa.array(model.probabilities(margins)).take(worst).fill_null(0.0)
            return {
                "score": scores,
                "worst_sentence": pc.binary_join(sentences.to_lists().take(worst), " "),
            }

        return score_batch

    result_col = unique_column_name(docs, "_scored")
    scored = docs.withColumn(
        result_col,
        batches.measure_texts(
            text_of(), make_scorer, "score double, worst_sentence string"
        ),
    )
    return flatten_struct(scored, result_col).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return (text_id, sign, text) for the distinct sampled texts. `sign` is 1 for toxic and -1 for clean."""
    label = F.col("toxic").try_cast("double")
    valid_labels = labels.where(F.isnotnull("doc_id") & label.isin(0, 1))
    targets = save(valid_labels.groupBy("doc_id").agg(F.avg(label).alias("target")))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    # Downsample first so that the top-k does not collect `max_rows` rows from every partition.
    sampled = (
        targets.where(sample_key * targets.count() < 1.1 * max_rows + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    texts = docs.select("doc_id", text_of()).join(F.broadcast(sampled), "doc_id")
    # If an id has several texts, keep the lexicographically largest so that the sample stays within `max_rows`.
    texts_by_id = texts.groupBy("doc_id", "target").agg(F.max("text").alias("text"))
    distinct = texts_by_id.groupBy("text").agg(
        F.expr("IF(avg(target) >= 0.5, 1, -1) AS sign")
    )
    return repartition_by_key(
        distinct.select(F.xxhash64("text").alias("text_id"), "sign", "text"), "text_id"
    )


def _split_into_sentences(texts: DataFrame) -> DataFrame:
    def split_texts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(record_batches):
            sentences, bounds = split_sentences(chunk["text"])
            sentences_by_text = pa.ListArray.from_arrays(bounds, sentences.to_lists())
            yield chunk.drop_columns("text").append_column(
                "sentences", sentences_by_text
            ).filter(np.diff(bounds) > 0)

    return texts.mapInArrow(
        split_texts, "text_id long, sign int, sentences array<array<string>>"
    )


def _score_word_associations(texts: DataFrame) -> dict[str, float]:
    """Return the log-likelihood ratio against independence for the words most associated with toxic texts."""
    prior = texts.selectExpr("avg(int(sign > 0))").first()[0]
    if prior in (None, 0, 1):
        return {}
    occurrences = texts.select(
        "sign", F.explode(F.array_distinct(F.flatten("sentences"))).alias("word")
    )
    rates = occurrences.groupBy("word").agg(
        F.expr("avg(int(sign > 0)) AS rate"), F.count("*").alias("texts")
    )
    rate = F.col("rate")
    kl_divergence = rate * F.log(rate / prior) + F.zeroifnull(
        (1 - rate) * F.log((1 - rate) / (1 - prior))
    )
    candidates = rates.where(rate > prior).select(
        "word", (F.col("texts") * kl_divergence).alias("suspicion")
    )
    words, scores = (
        candidates.orderBy(F.desc("suspicion"), "word")
        .limit(_MAX_CANDIDATE_WORDS)
        .toArrow()
        .columns
    )
    return dict(zip(words.to_pylist(), scores.to_pylist()))


def _select_top_sentences(
    texts: DataFrame, make_scorer: Callable[[], WordScorer], pool_fn: np.ufunc
) -> pa.Table:
    """Collect each text's top sentences by pooled word score (`value`), each with its highest-scoring `word`."""

    def rank_sentences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        score_words = make_scorer()
        for chunk in (
            batch.slice(start, _TEXTS_PER_BATCH)
            for batch in record_batches
            for start in range(0, len(batch), _TEXTS_PER_BATCH)
        ):
            sentences = chunk["sentences"].flatten()
            text_bounds = batches.sizes_to_bounds(
                chunk["sentences"].value_lengths().to_numpy()
            )
            vocabulary, word_ids, bounds = Sentences.from_lists(sentences)
            word_scores = score_words(vocabulary)[word_ids]
            sentence_scores = pool_fn.reduceat(word_scores, bounds[:-1])
            text_indices = batches.group_indices(text_bounds)
            ranks = np.arange(len(text_indices)) - text_bounds[text_indices]
            in_top_k = ranks < SENTENCES_PER_TEXT
            top_indices = _argsort_desc_by_group(sentence_scores, text_bounds)[in_top_k]

            sizes = np.diff(bounds)[top_indices]
            word_indices = batches.concat_ranges(bounds[top_indices], sizes)
            top_bounds = batches.sizes_to_bounds(sizes)
            top_words = word_indices[
                _argsort_desc_by_group(word_scores[word_indices], top_bounds)[
                    top_bounds[:-1]
                ]
            ]
            text_columns = [
                chunk["text_id"].take(text_indices[in_top_k]),
                chunk["sign"].take(text_indices[in_top_k]),
                ranks[in_top_k],
            ]
            sentence_columns = [
                sentences.take(top_indices),
                sentence_scores[top_indices],
                sentences.flatten().take(top_words),
                word_scores[top_words],
            ]
            yield pa.record_batch(
                text_columns + sentence_columns, _TOP_SENTENCES_SCHEMA
            )

    top_sentences = texts.mapInArrow(
        rank_sentences, from_arrow_schema(_TOP_SENTENCES_SCHEMA)
    ).toArrow()
    return top_sentences.sort_by([("text_id", "ascending"), ("rank", "ascending")])


def _extend_landmarks(
    landmarks: list[str], sentences: pa.Table, count: int
) -> list[str]:
    """Return `landmarks` plus up to `count` new words, taken from the sentences' top words by descending score."""
    ranked = sentences.sort_by([("word_value", "descending"), ("word", "ascending")])[
        "word"
    ]
    return list(dict.fromkeys(landmarks + ranked.to_pylist()))[: len(landmarks) + count]


def _argsort_desc_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices that sort the values in descending order within each group."""
    return np.lexsort((-values, batches.group_indices(bounds)))
