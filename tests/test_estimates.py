"""Tests that estimates stay within their error bounds and flag predictions beat the majority-class baseline."""

import math
from collections import Counter

import pytest

from clausegrid.plans.reviews.jobs import predict_cell_flags
from clausegrid.plans.usage.queries import reply_latency_quantiles
from clausegrid.sources.schemas import CELLS, FLAG_ACCURACY, STREAM_EVENTS
from clausegrid.sources.tables import Tables
from tests.brute_force.values import FLAGS, decode, parse
from tests.brute_force.world import World
from tests.support.compare import rows_of
from tests.support.dataset import Dataset


@pytest.fixture(params=["odd", "sample"])
def runs(request):
    return request.getfixturevalue(request.param)


def test_any_missing_event_makes_a_stream_incomplete(spark, data):
    for length in (1, 63, 64, 65, 128, 129):
        for missing_seq in (None, 0, length // 2, max(length - 2, 0)):
            rows = data.stream(
                "chat",
                "c",
                *["x"] * (length - 1),
                {"event_type": "end"},
                "after the end",
            )
            if missing_seq is not None:
                data.rows[STREAM_EVENTS].remove(rows[missing_seq])
    assert rows_of(reply_latency_quantiles(spark, data.write()), "streams") == [(6,)]


def test_flag_predictions_outperform_majority_class_baseline(spark, test_data, output):
    input_dir = test_data / "sf0.1"
    answers = [
        (cell, *decode(cell.content)[1:3])
        for cell in World(input_dir).cells.values()
        if cell.status == "done"
    ]
    flags = [
        (cell, flag)
        for cell, summary, flag in answers
        if summary and isinstance(parse(cell.content), dict)
    ]
    to_predict = {
        cell.cell_id: flag
        for cell, flag in flags
        if flag is None or cell.document_id[0] in "012"
    }
    ((majority, _),) = Counter(
        flag for cell, flag in flags if cell.cell_id not in to_predict
    ).most_common(1)

    rows = rows_of(predict_cell_flags(spark, str(input_dir), output))
    assert {cell_id: label for cell_id, label, _, _ in rows} == to_predict
    assert all(
        predicted in FLAGS and 0 <= confidence <= 1
        for _, _, predicted, confidence in rows
    )
    held_out = [(label, predicted) for _, label, predicted, _ in rows if label]
    errors = sum(a != b for a, b in held_out)
    baseline_errors = sum(label != majority for label, _ in held_out)
    assert errors <= baseline_errors * 2 / 3
    (metrics,) = rows_of(
        Tables(spark, output).read(FLAG_ACCURACY), "accuracy", "baseline_accuracy"
    )
    assert metrics == pytest.approx(
        (1 - errors / len(held_out), 1 - baseline_errors / len(held_out))
    )


def test_held_out_flags_never_influence_predictions(spark, tmp_path):
    def predict(held_out_flag):
        data = Dataset(tmp_path / held_out_flag)
        cells = [
            ("a", "capped", "green"),
            ("b", "open", "red"),
            ("0", "open", held_out_flag),
        ]
        for document_id, summary, flag in cells:
            content = f'{{"summary": "{summary}", "flag": "{flag}"}}'
            data.add(
                CELLS,
                document_id,
                document_id=document_id,
                status="done",
                content=content,
            )
        return rows_of(
            predict_cell_flags(spark, data.write()),
            "cell_id",
            "predicted_flag",
            "confidence",
        )

    assert [row[:2] for row in predict("green")] == [("0", "red")]
    assert predict("yellow") == predict("red")


def test_predictions_default_to_grey_without_training_data(spark, data):
    data.add(CELLS, status="done", content='{"summary": "no flag"}')
    assert rows_of(predict_cell_flags(spark, data.write()), "predicted_flag") == [
        ("grey",)
    ]
