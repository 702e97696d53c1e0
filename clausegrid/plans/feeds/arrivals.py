"""Review a micro-batch of documents without full scans of documents, cells, reviews, permissions or past outcomes.

The unfinished positions of all reviews and their recorded answers are precomputed into lookup tables keyed by
document. Project members are keyed by project and user. A lookup is rebuilt only when another writer has changed its
source tables. The positions lookup is also rebuilt if a run stopped before recording its last commit.
"""

from pyspark.sql import DataFrame

from clausegrid.operators.common.keyed import union_all, with_match_flag
from clausegrid.operators.models.calls import Model
from clausegrid.operators.reviews import generation, grid
from clausegrid.operators.reviews.summaries import summarize_row_outcomes
from clausegrid.sources.job import Job
from clausegrid.sources.schemas import (
    CELLS,
    DOCUMENTS,
    PROFILES,
    PROJECTS,
    REVIEWED_ARRIVALS,
    REVIEWS,
    STREAM_EVENTS,
)
from clausegrid.sources.scratch import materialize
from clausegrid.streaming.feed import Feed

_POSITION_SCHEMA = "review_id string, document_id string, column_index int"
# The lookup also holds marker rows: `finished` for a completed position, `reported` for a grid row's written outcome.
_UNFINISHED_POSITIONS_SCHEMA = f"""{_POSITION_SCHEMA}, user_id string, list_position int, name string, prompt string, format string,
    tags array<string>, cell_id string, created_at timestamp, finished boolean, reported boolean"""
_ANSWERS_SCHEMA = f"{_POSITION_SCHEMA}, summary string, flag string, reasoning string"
_MEMBERS_SCHEMA = "project_id string, user_id string"
_BY_DOCUMENT = ["document_id"]
_BY_MEMBER = ["project_id", "user_id"]


class ArrivalReviewer:
    """Micro-batch handler for a single streaming run. Uses recorded replies if no model is given."""

    def __init__(self, feed: Feed, model: Model | None):
        self._feed = feed
        self._model = model
        self._is_first_batch = True

    def __call__(self, job: Job, batch_df: DataFrame) -> None:
        lookup = self._feed.lookup(
            job,
            "open_positions",
            _UNFINISHED_POSITIONS_SCHEMA,
            _BY_DOCUMENT,
            (CELLS, REVIEWS, REVIEWED_ARRIVALS),
            advancing=True,
        )
        if not lookup.is_built:
            lookup.build(
                union_all(
                    [
                        _get_unfinished_positions(job),
                        _mark_reported(job.read_or_empty(REVIEWED_ARRIVALS)),
                    ]
                )
            )
        documents = materialize(job.still_current(DOCUMENTS, batch_df))
        ownership = documents.selectExpr(
            "document_id", "project_id", "user_id AS document_owner"
        )
        lookup_rows = materialize(
            lookup.rows_of(documents).join(ownership, "document_id")
        )
        positions = materialize(
            self._readable(job, lookup_rows).join(
                lookup_rows.filter("finished"), grid.POSITION_KEY, "left_anti"
            )
        )

        answered = materialize(
            generation.merge_answers(
                positions, self._answers(job, positions, documents)
            )
        )
        outcomes = summarize_row_outcomes(answered).join(
            lookup_rows.filter("reported"), grid.GRID_ROW_KEY, "left_anti"
        )
        job.commit(upsert={CELLS: answered}, append={REVIEWED_ARRIVALS: outcomes})
        finished_markers = answered.filter("outcome = 'done'").selectExpr(
            *grid.POSITION_KEY, "true AS finished"
        )
        lookup.advance(union_all([finished_markers, _mark_reported(outcomes)]))
        self._is_first_batch = False

    def _readable(self, job: Job, lookup_rows: DataFrame) -> DataFrame:
        """Return the unfinished positions where the review owner owns the document or is a member of its project."""
        members = self._feed.lookup(
            job, "members", _MEMBERS_SCHEMA, _BY_MEMBER, (PROJECTS, PROFILES)
        )
        if not members.is_built:
            members.build(job.rights.members.select(*_BY_MEMBER))
        positions = lookup_rows.filter("NOT finished")
        with_membership = with_match_flag(
            positions, members.rows_of(positions), "is_member"
        )
        authorized = with_membership.filter("is_member OR document_owner = user_id")
        return authorized.drop("is_member", "document_owner", "project_id", "reported")

    def _answers(
        self, job: Job, positions: DataFrame, documents: DataFrame
    ) -> DataFrame:
        if self._model is not None:
            return generation.generate_model_answers(
                positions, documents, job.files, job.model_calls(self._model)
            )
        lookup = self._feed.lookup(
            job,
            "recorded_answers",
            _ANSWERS_SCHEMA,
            _BY_DOCUMENT,
            (CELLS, REVIEWS, STREAM_EVENTS),
        )
        if not lookup.is_built:
            # New events may invalidate the lookup before the next run, so parse the full log only on a second batch.
            if self._is_first_batch:
                return generation.recorded_answers(job.stream_events, positions)
            lookup.build(
                generation.recorded_answers(
                    job.stream_events, _get_unfinished_positions(job)
                )
            )
        return lookup.rows_of(documents)


def _get_unfinished_positions(job: Job) -> DataFrame:
    """Return the unfinished positions of all documents that have cells, with the review owner as `user_id`."""
    grid_rows = (
        job.cells.select(*grid.GRID_ROW_KEY)
        .distinct()
        .join(job.reviews.select("review_id", "user_id"), "review_id")
    )
    return grid.expand_rows_to_positions(
        grid_rows, job.reviews, grid.get_latest_cells(job.cells)
    ).filter("NOT finished")


def _mark_reported(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(*grid.GRID_ROW_KEY, "true AS reported")
