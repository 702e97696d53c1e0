"""Helpers for running the predefined plans concurrently against one input, once each."""

import inspect
from pathlib import Path
from types import SimpleNamespace
from tests.support.models import constant_model, quoting_model

_MODELS = {
    "model_answer_documents": constant_model("It says so."),
    "model_column_prompts": constant_model('{"prompt": "Find it."}'),
    "model_extract_cells": quoting_model(),
}


def added_rows(after, before):
    """Return the rows a job inserted, asserting that existing rows are unchanged."""
    assert {key: after.get(key) for key in before} == before
    return {key: row for key, row in after.items() if key not in before}


def copy_row_with(row, **overrides):
    return SimpleNamespace(**{**vars(row), **overrides})
