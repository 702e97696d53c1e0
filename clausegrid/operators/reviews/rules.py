"""Answer review questions offline using regex rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.answers import NEUTRAL_FLAG, NOT_FOUND, serialize_cell_content
from clausegrid.functions.ids import stable_id
from clausegrid.functions.lists import build_struct
from clausegrid.functions.text import joined
from clausegrid.operators.documents.stored import StoredFiles
from clausegrid.operators.documents.texts import get_current_texts
from clausegrid.operators.documents.versions import get_current_versions
from clausegrid.operators.reviews.grid import POSITION_KEY


@dataclass(frozen=True)
class Rule:
    """A rule that answers `question` when the Java regex `pattern` matches, using `value` or else the matched text."""

    question: str
    pattern: str
    flag: str
    value: str | None = None


DEFAULT_RULES = (
    Rule("Governing law", r"laws of [A-Z][a-z]+", "grey"),
    Rule("Liability cap", r"liability is unlimited", "red", "Unlimited"),
    Rule("Liability cap", r"[$€£¥][0-9][0-9,]*(\.[0-9]+)?", "green"),
    Rule("Automatic renewal", r"renews automatically", "yellow", "[[Yes]]"),
    Rule("Automatic renewal", r"does not renew", "green", "[[No]]"),
)


def get_rule_questions(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct questions in order of first appearance, which determines their column indexes."""
    if not rules:
        raise ValueError("A rule review needs at least one rule.")
    return list(dict.fromkeys(rule.question for rule in rules))


def extract_rule_answers(
    documents: DataFrame, files: StoredFiles, rules: Sequence[Rule]
) -> DataFrame:
    """Extract one cited answer per document and question, without exploding the document's pages.

    Matches are prioritized by lowest page, then rule order, then leftmost position. A document without pages
    gets an error status for every question.
    """
    questions = get_rule_questions(rules)
    findings = F.array(
        *(
            _find_first_rule_match(
                [rule for rule in rules if rule.question == question]
            )
            for question in questions
        )
    )
    document_findings = get_current_texts(documents, files).select(
        "document_id", F.when(F.array_size("pages") > 0, findings).alias("findings")
    )
    cells = (
        documents.select("document_id")
        .join(document_findings, "document_id", "left")
        .selectExpr("*", f"explode(sequence(0, {len(questions) - 1})) AS column_index")
        .selectExpr(
            "*",
            "IF(findings IS NULL, 'error', 'done') AS status",
            "findings[column_index] AS finding",
        )
    )
    return cells.select("document_id", "column_index", "status", "finding.*")


def build_rule_cells(
    answers: DataFrame, documents: DataFrame, versions: DataFrame, review_id: str
) -> DataFrame:
    """Convert rule answers to the cells of one review. `created_at` comes from the source file, not the run time."""
    timestamps = documents.select("document_id", "updated_at").join(
        get_current_versions(documents, versions).select("document_id", "created_at"),
        "document_id",
        "left",
    )
    cells = answers.join(timestamps, "document_id").withColumns(
        {"review_id": F.lit(review_id), "reasoning": F.lit("")}
    )
    return cells.withColumns(
        {
            "cell_id": stable_id("cell", *POSITION_KEY),
            "content": serialize_cell_content(),
            "created_at": F.coalesce("created_at", "updated_at"),
        }
    )


def build_rule_review_row(
    documents: DataFrame, rules: Sequence[Rule], review_id: str, owner_id: str
) -> DataFrame:
    """Build the review record for the documents' rule answers, with one grid column per question."""
    time_range = documents.selectExpr(
        "coalesce(min(created_at), now()) AS created_at",
        "coalesce(max(updated_at), now()) AS updated_at",
    )
    columns = F.transform(
        F.lit(get_rule_questions(rules)),
        lambda name, index: build_struct(
            index=index, name=name, prompt=name, format=F.lit("text"), tags=F.lit(None)
        ),
    )
    return time_range.withColumns(
        {
            "review_id": F.lit(review_id),
            "user_id": F.lit(owner_id),
            "title": F.lit("Rule review"),
            "columns_config": columns,
            "shared_with": F.array(),
        }
    )


def _find_first_rule_match(rules: Sequence[Rule]) -> Column:
    def match_page(text: Column, index: Column) -> Column:
        page, answers = index + 1, []
        for rule in rules:
            match = F.regexp_substr(text, F.lit(rule.pattern))
            summary = joined(
                match if rule.value is None else rule.value,
                " [[page:",
                page,
                "||quote:",
                match,
                "]]",
            )
            answers.append(
                F.when(
                    match.isNotNull(),
                    build_struct(summary=summary, flag=F.lit(rule.flag), page=page),
                )
            )
        return F.coalesce(*answers)

    default_answer = build_struct(
        summary=F.lit(NOT_FOUND), flag=F.lit(NEUTRAL_FLAG), page=F.lit(None)
    )
    return F.coalesce(
        F.get(F.array_compact(F.transform("pages", match_page)), 0), default_answer
    )
