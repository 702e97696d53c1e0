"""Tests for query plan structure, empty inputs and the CLI."""

import json

import pytest

from clausegrid import cli
from clausegrid.operators.reviews.rules import Rule
from clausegrid.sources.schemas import PROJECTS
from tests.support.compare import rows_of


@pytest.fixture
def explain(capsys):
    def explain_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def test_cli_options_match_function_signature(tmp_path):
    (tmp_path / "rules.json").write_text(
        json.dumps([{"question": "Q", "pattern": "p", "flag": "red"}])
    )
    parse = cli.build_parser().parse_args
    options = parse(
        ["rule_review", "--input-dir", "in", "--rules", str(tmp_path / "rules.json")]
    )
    assert options.rules == [Rule("Q", "p", "red")] and not hasattr(
        options, "output_dir"
    )
    options = parse(["generate_reviews", "--input-dir", "in", "--model", "json:dumps"])
    assert options.model is json.dumps
    for name in (
        "model_answer_documents",
        "model_column_prompts",
        "model_extract_cells",
    ):
        with pytest.raises(SystemExit):
            parse([name, "--input-dir", "in"])
    assert (
        parse(
            ["stream_turn_blocks", "--input-dir", "in", "--max-delay", "90"]
        ).max_delay.total_seconds()
        == 90
    )


def test_cli_writes_output_to_result_dir(spark, data, output):
    data.add(PROJECTS, "p")
    cli.main(
        [
            "recent_projects",
            "--input-dir",
            data.write(),
            "--limit",
            "1",
            "--result-dir",
            output,
        ]
    )
    assert rows_of(spark.read.parquet(output), "user_id", "project_id") == [
        ("ann", "p")
    ]
