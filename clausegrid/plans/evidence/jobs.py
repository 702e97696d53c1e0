"""Jobs that run reviews and verify their citations in a single run."""

from pyspark.sql import DataFrame, SparkSession

from clausegrid.operators.common.keyed import upsert_rows
from clausegrid.operators.evidence import cell_evidence, cited_answers
from clausegrid.operators.models.calls import Model
from clausegrid.operators.reviews.summaries import compute_review_scores
from clausegrid.plans.reviews.runs import answer_positions, get_run_positions
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import CELL_EVIDENCE, CELLS


def review_and_verify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None
) -> DataFrame:
    """Fill all unfinished cells, verify every citation in existing and new answers, and score each review.

    Upserts the cells and writes one verification result per citation. Uses recorded replies if no model is given.
    """
    job = Job(spark, "review_and_verify", input_dir, output_dir)
    positions = answer_positions(job, get_run_positions(job), model)
    updated_cells = positions.filter("outcome <> 'kept'").select(*job.cells.columns)
    answers = cited_answers(upsert_rows(job.cells, updated_cells, CELLS.key))
    evidence = cell_evidence(answers, job.documents, job.files)
    committed_tables = job.commit(
        upsert={CELLS: updated_cells}, replace={CELL_EVIDENCE: evidence}
    )
    return compute_review_scores(
        job.reviews, positions, answers, committed_tables.read(CELL_EVIDENCE)
    )
