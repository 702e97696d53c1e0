"""Jobs that create, populate and export reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clausegrid.functions.answers import ANSWER_FIELDS
from clausegrid.operators.common.keyed import get_updated_rows
from clausegrid.operators.models.calls import Model
from clausegrid.operators.models.tasks import generate_column_prompts
from clausegrid.operators.reviews import flags, generation, patches, setup, sheets
from clausegrid.operators.reviews.grid import POSITION_KEY, explode_review_columns
from clausegrid.operators.reviews.rules import (
    DEFAULT_RULES,
    Rule,
    extract_rule_answers,
    build_rule_cells,
    build_rule_review_row,
)
from clausegrid.plans.reviews.runs import answer_positions, get_run_positions
from clausegrid.sources.csv_sheets import build_csv_sheets
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import CELLS, COLUMN_PROMPTS, FLAG_ACCURACY, REVIEWS
from clausegrid.sources.scratch import materialize, materialize_concurrently


def create_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the requested reviews over the documents each requester can read, and return their pending cells."""
    job = Job(spark, "create_reviews", input_dir, output_dir)
    requests = materialize(
        setup.build_requested_reviews(job.new_requests, job.documents, job.rights)
    )
    cells = _commit_new_reviews(job, requests)
    return cells.select(
        "request_id",
        "document_id",
        "column_index",
        "column_name",
        "status",
        "review_id",
    )


def apply_workflows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create reviews by copying template columns, and return each request with its grid size."""
    job = Job(spark, "apply_workflows", input_dir, output_dir)
    requests = materialize(
        setup.build_reviews_from_templates(
            job.new_requests, job.workflows, job.documents, job.rights
        )
    )
    _commit_new_reviews(job, requests)
    return setup.summarize_new_reviews(requests)


def reconcile_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile grids with updated document and column lists, preserving existing answers."""
    job = Job(spark, "reconcile_reviews", input_dir, output_dir)
    updates = materialize(
        setup.validate_review_updates(job.new_requests, job.reviews, job.rights)
    )
    target_grids = materialize(
        setup.build_target_grids(
            updates, job.reviews, job.cells, job.documents, job.rights
        )
    )
    changes = materialize(setup.diff_grids(target_grids, job.cells))
    job.commit(
        upsert={REVIEWS: setup.apply_review_updates(job.reviews, target_grids)},
        replace={CELLS: setup.apply_grid_changes(job.cells, changes)},
        handled=updates,
    )
    return changes.select(*POSITION_KEY, "change", "status")


def patch_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply patches to reviews. Readers can change the title and project; only owners can change the share list."""
    job = Job(spark, "patch_reviews", input_dir, output_dir)
    requests = materialize(
        patches.validate_review_patches(job.new_changes, job.reviews, job.rights)
    )
    patched = patches.apply_review_patches(job.reviews, requests)
    job.commit(upsert={REVIEWS: patched.filter("applied > 0")}, handled=requests)
    return patched.select(
        "review_id",
        "title",
        "project_id",
        "shared_with",
        "updated_at",
        "applied",
        "refused",
    )


def clear_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the selected documents' cells to pending so that the next run recomputes them."""
    job = Job(spark, "clear_cells", input_dir, output_dir)
    requests = materialize(
        setup.validate_clear_requests(job.new_requests, job.reviews, job.rights)
    )
    cells = setup.apply_clear_requests(job.cells, requests)
    job.commit(upsert={CELLS: cells.filter("cleared")}, handled=requests)
    return cells.select("cell_id", "cleared", "status", "content")


def generate_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Populate every review's unfinished cells using `model`, or recorded replies if no model is given.

    Finished cells are left unchanged. Unanswered cells are marked as errors and retried on the next run. Returns the
    outcome for every grid position.
    """
    job = Job(spark, "generate_reviews", input_dir, output_dir)
    cells = answer_positions(job, get_run_positions(job), model)
    job.commit(upsert={CELLS: cells.filter("outcome <> 'kept'")})
    return cells.select(*POSITION_KEY, "outcome", *ANSWER_FIELDS)


def model_extract_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, model: Model
) -> DataFrame:
    """Populate all unfinished cells by calling a model on each document's full text, and return the new cells.

    Replies are persisted as they arrive, so saved calls are not repeated after a restart.
    """
    return generate_reviews(spark, input_dir, output_dir, model=model).filter(
        "outcome <> 'kept'"
    )


def regenerate_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Recompute the requested cells, including finished ones, using a model or recorded single-cell replies."""
    job = Job(spark, "regenerate_cells", input_dir, output_dir)
    requests = materialize(
        generation.validate_regeneration_requests(
            job.new_requests, job.reviews, job.documents, job.rights
        )
    )
    positions = requests.filter("outcome = 'accepted'").select(*POSITION_KEY).distinct()
    if model is None:
        answers = generation.parse_recorded_cell_answers(job.stream_events, positions)
    else:
        questions = positions.join(
            explode_review_columns(job.reviews), ["review_id", "column_index"]
        )
        answers = generation.generate_model_answers(
            questions, job.documents, job.files, job.model_calls(model)
        )
    results = materialize(generation.apply_regenerated_answers(positions, answers))
    updated_cells = get_updated_rows(
        job.cells, results.select(*POSITION_KEY, "status", "content"), POSITION_KEY
    )
    job.commit(upsert={CELLS: updated_cells}, handled=requests)
    return results.select(*POSITION_KEY, "status", *ANSWER_FIELDS)


def rule_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[Rule] = DEFAULT_RULES,
    review_id: str = "rule-review",
    owner_id: str = "system",
) -> DataFrame:
    """Apply pattern rules to all ready documents, without a model, and store the answers as one review's cells."""
    job = Job(spark, "rule_review", input_dir, output_dir)
    ready_documents = job.documents.filter("status = 'ready'")
    answers, review = materialize_concurrently(
        extract_rule_answers(ready_documents, job.files, rules),
        build_rule_review_row(ready_documents, rules, review_id, owner_id),
    )
    cells = build_rule_cells(answers, ready_documents, job.versions, review_id)
    job.commit(upsert={REVIEWS: review, CELLS: cells})
    return answers


def export_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every review as CSV, one row per document. Use `csv_sheets.list_sheet_paths` to find a review's files."""
    job = Job(spark, "export_reviews", input_dir, output_dir)
    sheet_rows = materialize(
        sheets.build_sheet_rows(job.reviews, job.cells, job.documents)
    )
    job.commit(exports=build_csv_sheets(sheet_rows))
    return sheet_rows


def predict_cell_flags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on flagged answers and predict flags for held-out and unflagged answers.

    Writes the holdout accuracy and the majority-class baseline to the flag_accuracy table.
    """
    job = Job(spark, "predict_cell_flags", input_dir, output_dir)
    examples = materialize(flags.build_flag_examples(job.cells, job.reviews))
    label_counts = flags.count_training_labels(examples)
    predictions = materialize(flags.train_and_predict_flags(examples, label_counts))
    job.commit(replace={FLAG_ACCURACY: flags.flag_accuracy(predictions, label_counts)})
    return predictions


def model_column_prompts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, model: Model
) -> DataFrame:
    """Use a model to generate an extraction prompt for every review and template column from its title and format."""
    job = Job(spark, "model_column_prompts", input_dir, output_dir)
    prompts = generate_column_prompts(
        job.reviews, job.workflows, job.model_calls(model, lasting=True)
    )
    return job.commit(replace={COLUMN_PROMPTS: prompts}).read(COLUMN_PROMPTS)


def _commit_new_reviews(job: Job, requests: DataFrame) -> DataFrame:
    reviews = requests.filter("outcome = 'created'")
    cells = setup.build_pending_cells(reviews)
    job.commit(insert={REVIEWS: reviews, CELLS: cells}, handled=requests)
    return cells
