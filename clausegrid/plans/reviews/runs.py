"""Steps shared by the jobs that run reviews."""

from pyspark.sql import DataFrame

from clausegrid.operators.models.calls import Model
from clausegrid.operators.reviews import generation, grid
from clausegrid.sources.job import Job
from clausegrid.sources.scratch import materialize
from clausegrid.sources.tables import Tables


def get_run_positions(tables: Tables, *cell_columns: str) -> DataFrame:
    """Return every grid position in a run of all reviews, finished or not, with `cell_columns` from its latest cell."""
    rows = grid.get_rows_to_run(
        tables.reviews, tables.cells, tables.documents, tables.rights
    )
    return grid.expand_rows_to_positions(
        rows, tables.reviews, grid.get_latest_cells(tables.cells, *cell_columns)
    )


def answer_positions(job: Job, positions: DataFrame, model: Model | None) -> DataFrame:
    """Return a cell for each position, answering unfinished ones with `model`, or recorded replies if it is None."""
    positions = materialize(positions)
    unfinished = positions.filter("NOT finished")
    if model is None:
        answers = generation.recorded_answers(job.stream_events, unfinished)
    else:
        answers = generation.generate_model_answers(
            unfinished, job.documents, job.files, job.model_calls(model)
        )
    return materialize(generation.merge_answers(positions, answers))
