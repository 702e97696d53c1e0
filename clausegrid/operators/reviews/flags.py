"""Train and evaluate a risk flag classifier on answers that are already flagged."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.answers import FLAGS, NEUTRAL_FLAG
from clausegrid.functions.citations import strip_citations
from clausegrid.functions.json_values import is_json_object
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.reviews.answers import with_parsed_answers
from clausegrid.operators.reviews.grid import GRID_COLUMN_KEY, explode_review_columns

# Feature hashing bounds the model size regardless of vocabulary size.
FEATURE_COUNT = 2**18
# Hold out whole documents (about 3/16) to prevent leakage between the training and test sets.
HELD_OUT_IDS = "^[012]"


def build_flag_examples(cells: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return (cell_id, stored_flag, is_training, terms) for each completed JSON answer.

    The flag is never used as a feature. Risk depends on the question, so the answer's value and words are crossed
    with the column name.
    """
    json_answers = with_parsed_answers(cells.filter("status = 'done'")).filter(
        is_json_object("parsed")
    )
    answers = with_columns_computed_once(
        json_answers, summary=F.lower("summary")
    ).filter("summary <> ''")
    feature_inputs = answers.join(
        explode_review_columns(reviews), GRID_COLUMN_KEY, "left"
    ).withColumns(
        {
            "name": F.lower("name"),
            "value": strip_citations("summary"),
            "words": F.split("summary", r"\P{L}+"),
        }
    )
    terms_sql = """array_distinct(concat(
        array(concat_ws('=', name, value), concat_ws('=', format, value), '=' || value),
        array(concat_ws('~', name, translate(value, '012345678', '999999999'))),
        transform(words, word -> concat_ws(':', name, word)),
        words)) AS terms"""
    is_training_sql = (
        f"flag IS NOT NULL AND document_id NOT RLIKE '{HELD_OUT_IDS}' AS is_training"
    )
    return feature_inputs.selectExpr(
        "cell_id", "flag AS stored_flag", is_training_sql, terms_sql
    )


def count_training_labels(examples: DataFrame) -> dict[str, int]:
    """Count the training examples for each flag, omitting flags with no examples."""
    label_counts = (
        examples.filter("is_training")
        .agg(*(F.count_if(F.col("stored_flag") == flag) for flag in FLAGS))
        .first()
    )
    return {flag: count for flag, count in zip(FLAGS, label_counts) if count}


def train_and_predict_flags(
    examples: DataFrame, label_counts: dict[str, int]
) -> DataFrame:
    """Train naive Bayes on the training examples and predict a flag and confidence for all other examples.

    Naive Bayes tends to be overconfident, so its probability is scaled by the predicted class's precision on the
    training set, where identical answers can have different flags.
    """
    inference_examples = examples.filter("NOT is_training")
    if len(label_counts) < 2:
        fallback_prediction = {
            "predicted_flag": F.lit(next(iter(label_counts), NEUTRAL_FLAG)),
            "confidence": F.lit(1 / len(FLAGS)),
        }
        return inference_examples.select("cell_id", "stored_flag").withColumns(
            fallback_prediction
        )

    flags = F.lit(list(label_counts))
    predicted_index = F.col("prediction").cast("int")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    training_examples = examples.filter("is_training").withColumn(
        "label", F.array_position(flags, F.col("stored_flag")) - 1
    )
    training_features = hashing_tf.transform(training_examples)
    model = NaiveBayes(smoothing=0.01).fit(training_features)
    precisions = model.transform(training_features).selectExpr(
        *(
            f"coalesce(avg(int(label = {n})) FILTER (WHERE prediction = {n}), 0)"
            for n in range(len(label_counts))
        )
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))) * F.get(
        F.lit(list(precisions.first())), predicted_index
    )
    return model.transform(hashing_tf.transform(inference_examples)).select(
        "cell_id",
        "stored_flag",
        F.get(flags, predicted_index).alias("predicted_flag"),
        confidence.alias("confidence"),
    )


def flag_accuracy(predictions: DataFrame, label_counts: dict[str, int]) -> DataFrame:
    """Return one row comparing held-out accuracy with a baseline that predicts the training set's majority class."""
    baseline_flag = max(label_counts, key=label_counts.get, default=NEUTRAL_FLAG)
    return predictions.selectExpr(
        f"{sum(label_counts.values())}L AS training_cells",
        "count(stored_flag) AS held_out_cells",
        "avg(int(stored_flag = predicted_flag)) AS accuracy",
        f"'{baseline_flag}' AS baseline_flag",
        f"avg(int(stored_flag = '{baseline_flag}')) AS baseline_accuracy",
    )
