"""Extract and serialize the summary, flag and reasoning of stored cell answers and model responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.json_values import json_string, json_string_or_digits
from clausegrid.functions.text import ColumnOrName, trim_to_null, empty_if_null

# green = favourable, grey = neutral or not found, yellow = needs attention, red = problematic.
FLAGS = ("green", "grey", "yellow", "red")
NEUTRAL_FLAG = "grey"
NOT_FOUND = "Not Found"
NOT_ADDRESSED = "Not addressed"
ANSWER_FIELDS = ("summary", "flag", "reasoning")


def extract_flag(answer: ColumnOrName) -> Column:
    """Return the flag of a parsed answer, or null unless it exactly matches one of `FLAGS`."""
    flag = F.try_variant_get(answer, "$.flag", "string")
    return F.when(flag.isin(*FLAGS), flag)


def extract_summary(answer: ColumnOrName) -> Column:
    """Return the summary of a parsed answer, falling back to the legacy `value` field."""
    return F.coalesce(
        json_string_or_digits(answer, "summary"), json_string_or_digits(answer, "value")
    )


def extract_answer_fields(answer: ColumnOrName, summary: Column) -> dict[str, Column]:
    """Return the summary, flag and reasoning of a parsed model answer, with defaults for missing values."""
    return {
        "summary": F.coalesce(trim_to_null(summary), F.lit(NOT_ADDRESSED)),
        "flag": F.coalesce(extract_flag(answer), F.lit(NEUTRAL_FLAG)),
        "reasoning": empty_if_null(json_string(answer, "reasoning")),
    }


def serialize_cell_content() -> Column:
    """Serialize a row's answer to the JSON stored in a cell. Return null if the summary is null."""
    return F.when(F.isnotnull("summary"), F.to_json(F.struct(*ANSWER_FIELDS)))
