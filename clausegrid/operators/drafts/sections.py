"""Parse draft headings, clause levels and tables. Each draft is a single request, so window partitions are small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.functions import clauses
from clausegrid.functions.json_values import (
    is_json_true,
    json_field,
    json_list,
    json_long,
    json_string,
    json_strings,
)
from clausegrid.functions.logic import first_matching_condition
from clausegrid.functions.text import ColumnOrName, null_if_empty, empty_if_null, trim
from clausegrid.operators.common.parsing import with_columns_computed_once
from clausegrid.operators.common.requests import REQUEST_ORDER, parse_requests

MAX_HEADING_LEVEL = 3
# A first heading that is a substring of the title counts as a duplicate if it contains one of these words.
DOCUMENT_KINDS = (
    "agreement",
    "contract",
    "deed",
    "terms",
    "policy",
    "notice",
    "nda",
    "disclosure",
)
# First headings that name the document rather than a clause.
GENERIC_TITLES = (
    "agreement",
    "contract",
    "non disclosure agreement",
    "mutual non disclosure agreement",
    "employment agreement",
    "service level agreement",
)
SIGNATURE_HEADINGS = ("signature", "signatures")
# A section is a signature block if at least two lines start with one of these fields followed by a colon.
SIGNATURE_FIELDS = ("By", "Name", "Title", "Date")

LINE_ORDER = ("section_no", "line_no")


def parse_draft_requests(request_log: DataFrame) -> DataFrame:
    """Return one row per generate_docx request with its title, `landscape` flag and parsed `sections` array."""
    return parse_requests(request_log, "generate_docx", target="project_id").select(
        *REQUEST_ORDER,
        "user_id",
        "project_id",
        json_string("body", "title").alias("title"),
        is_json_true("body", "landscape").alias("landscape"),
        json_list("body", "sections").alias("sections"),
    )


def parse_draft_sections(drafts: DataFrame) -> DataFrame:
    """Return one row per section with its heading, level, page_break, trimmed non-blank `lines` and table.

    Blank table `headers` are dropped, and `rows` are truncated or padded to match the remaining header count.
    """

    def pad_or_truncate(row: Column) -> Column:
        return F.transform(
            "headers", lambda _, i: empty_if_null(json_string(F.get(row, i)))
        )

    table = json_field("section", "table")
    parsed = drafts.select(
        "request_id", "title", F.posexplode("sections").alias("section_no", "section")
    ).withColumns(
        {
            "heading": null_if_empty(json_string("section", "heading")),
            "level": json_long("section", "level"),
            "page_break": is_json_true("section", "pageBreak"),
            "lines": _non_blank_entries(
                F.split(json_string("section", "content"), "\n")
            ),
            "headers": _non_blank_entries(json_strings(table, "headers")),
            "rows": F.array_compact(
                F.transform(json_list(table, "rows"), lambda row: json_list(row))
            ),
        }
    )
    return parsed.withColumn(
        "rows", F.coalesce(F.transform("rows", pad_or_truncate), F.array())
    ).drop("section")


def with_headings(sections: DataFrame) -> DataFrame:
    """Add each heading's `treatment` (dropped, unnumbered or numbered), `clause_level` and `text`, or nulls if absent.

    A manually typed clause number sets the level and is stripped from the text. Top-level headings are upper-cased.
    """
    heading = trim("heading")
    stripped = F.regexp_replace(heading, clauses.NUMBER_MARKER, "")
    parsed = with_columns_computed_once(
        sections,
        text=stripped,
        words=_words(stripped),
        typed_level=clauses.typed_level(heading),
    )

    words = F.col("words")
    title = _words(empty_if_null("title"))
    is_first = F.col("section_no") == 0
    has_document_kind = F.arrays_overlap(
        F.split(words, " "), F.lit(list(DOCUMENT_KINDS))
    )
    treatment = first_matching_condition(
        dropped=is_first
        & (words != "")
        & ((words == title) | (title.contains(words) & has_document_kind)),
        unnumbered=words.isin("", *SIGNATURE_HEADINGS)
        | (is_first & words.isin(*GENERIC_TITLES)),
        numbered=words.isNotNull(),
    )
    level = clauses.clamp_level(
        F.expr("coalesce(typed_level, greatest(level, 1) - 1)"), MAX_HEADING_LEVEL
    )
    return (
        parsed.withColumn("treatment", treatment)
        .withColumn("clause_level", F.when(F.col("treatment") == "numbered", level))
        .withColumn("text", F.expr("IF(clause_level = 0, upper(text), text)"))
        .drop("words", "typed_level")
    )


def number_lines(sections: DataFrame) -> DataFrame:
    """Return retained headings (line 0) and content lines with `clause_level`, `number`, `label` and marker-free text."""
    level = F.col("clause_level")
    running_window = Window.partitionBy("request_id").orderBy(*LINE_ORDER)
    # Numbering restarts whenever the running count of lines at shallower levels changes.
    shallower_counts = F.array(
        *(
            F.count_if(level < depth).over(running_window)
            for depth in range(clauses.MAX_CLAUSE_LEVEL + 1)
        )
    )
    sibling_window = Window.partitionBy(
        "request_id", level, F.get("shallower", level)
    ).orderBy(*LINE_ORDER)
    lines = _assign_line_levels(sections).withColumn("shallower", shallower_counts)
    label = clauses.clause_label(
        level, F.col("number"), article=F.expr("greatest(shallower[1], 1)")
    )
    numbered = lines.withColumn("number", F.row_number().over(sibling_window))
    return numbered.select(
        "request_id",
        *LINE_ORDER,
        "clause_level",
        "number",
        label.alias("label"),
        "text",
    )


def explode_table_cells(sections: DataFrame) -> DataFrame:
    """Return one row per table cell. Row 0 is the header row."""
    return (
        sections.selectExpr(
            "*", "posexplode(array_prepend(rows, headers)) AS (row_no, cells)"
        )
        .selectExpr("*", "posexplode(cells) AS (col_no, text)")
        .selectExpr(
            "request_id",
            "section_no",
            "row_no",
            "col_no",
            "headers[col_no] AS header",
            "text",
        )
    )


def _assign_line_levels(sections: DataFrame) -> DataFrame:
    """Nest each line under the preceding heading based on its marker or position. Signature blocks are not numbered."""
    heading_struct = F.when(F.isnotnull("treatment"), F.struct("clause_level"))
    last_heading = F.last(heading_struct, ignorenulls=True).over(
        Window.partitionBy("request_id").orderBy("section_no")
    )
    signature_lines = F.filter(
        "lines", lambda line: line.rlike(rf"(?i)\A(?:{'|'.join(SIGNATURE_FIELDS)}):")
    )
    is_signature_block = F.lower(empty_if_null("heading")).contains("signature") | (
        F.size(signature_lines) >= 2
    )
    lines = (
        with_headings(sections)
        .withColumn("base", F.when(~is_signature_block, last_heading["clause_level"]))
        .selectExpr(
            "*",
            "posexplode(array_prepend(lines, IF(treatment = 'dropped', NULL, text))) AS (line_no, line)",
        )
        .filter(F.isnotnull("line"))
    )

    line, base_level = F.col("line"), F.col("base")
    content_level = (
        F.when(base_level.isNull(), None)
        .when(line.rlike(clauses.BULLET), base_level + 2)
        .when(
            line.rlike(clauses.LETTER_MARKER),
            base_level + F.when(line.rlike(clauses.ROMAN_MARKER), 3).otherwise(2),
        )
        .otherwise(
            F.coalesce(
                clauses.typed_level(line), F.expr("base + IF(line_no = 1, 1, 2)")
            )
        )
    )
    stripped = F.regexp_replace(
        line,
        "|".join((clauses.BULLET, clauses.LETTER_MARKER, clauses.NUMBER_MARKER)),
        "",
    )
    is_heading = F.col("line_no") == 0
    level = F.when(is_heading, F.col("clause_level")).otherwise(content_level)
    return lines.withColumn("depth", level).select(
        "request_id",
        *LINE_ORDER,
        clauses.clamp_level(F.col("depth"), clauses.MAX_CLAUSE_LEVEL).alias(
            "clause_level"
        ),
        F.when(is_heading, line).otherwise(stripped).alias("text"),
    )


def _non_blank_entries(texts: Column) -> Column:
    return F.coalesce(F.array_remove(F.transform(texts, trim), ""), F.array())


def _words(text: ColumnOrName) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\P{Alnum}+", " ")))
