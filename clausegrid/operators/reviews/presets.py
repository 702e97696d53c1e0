"""Preset prompts and answer formats for common column names."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Preset:
    """A prompt and format for columns whose name contains one of the phrases as whole words."""

    name: str
    phrases: Sequence[str]
    format: str = "text"
    prompt: str | None = None

    @property
    def pattern(self) -> str:
        return rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, self.phrases))})(?!\w)"


# The standard presets in order of precedence, each with its matching phrases and answer format.
DEFAULT_PRESETS = (
    Preset(
        "Parties",
        ("party", "parties"),
        "bulleted_list",
        "Who is bound by the document, and in which role?",
    ),
    Preset(
        "Governing Law",
        ("governing law", "jurisdiction"),
        "text",
        "Which law applies, and where are disputes heard?",
    ),
    Preset(
        "Effective Date",
        ("effective date",),
        "date",
        "From which day does the document apply?",
    ),
    Preset(
        "Term",
        ("term", "duration"),
        "text",
        "How long does the document last, and does it renew?",
    ),
    Preset(
        "Termination",
        ("terminate", "termination", "terminating"),
        "text",
        "Who can end the document early, on what grounds and with how much notice?",
    ),
    Preset(
        "Change of Control",
        ("change of control",),
        "text",
        "What follows if a party changes hands?",
    ),
    Preset(
        "Confidentiality",
        ("confidential", "confidentiality", "nondisclosure", "non-disclosure"),
        "text",
        "What must be kept secret, by whom and for how long?",
    ),
    Preset(
        "Assignment",
        ("assign", "assignment", "assignability"),
        "yes_no",
        "May a party pass its rights to someone else?",
    ),
    Preset(
        "Payment & Fees",
        ("payment", "fee", "fees"),
        "text",
        "What must be paid, by whom and when?",
    ),
    Preset(
        "Amendment",
        ("amendment", "variation"),
        "text",
        "What does it take to change the document?",
    ),
    Preset(
        "Indemnity",
        ("indemnity", "indemnities", "indemnification"),
        "text",
        "Who makes good whose losses, and within which limits?",
    ),
    Preset(
        "Warranties",
        ("warranty", "warranties", "warranting", "representation", "representations"),
        "text",
        "What does each party promise to be true?",
    ),
    Preset(
        "Force Majeure",
        ("force majeure",),
        "yes_no",
        "Is a party excused by events beyond its control?",
    ),
)


def with_presets(
    columns: DataFrame, presets: Sequence[Preset] = DEFAULT_PRESETS
) -> DataFrame:
    """Add preset, preset_format and preset_prompt from the first preset that matches each column's name, if any."""
    matches = (
        F.when(
            F.col("name").rlike(preset.pattern),
            F.lit([preset.name, preset.format, preset.prompt]),
        )
        for preset in presets
    )
    matched = columns.withColumn(
        "_preset", F.coalesce(*matches, F.array().cast("array<string>"))
    )
    fields = enumerate(("preset", "preset_format", "preset_prompt"))
    return matched.withColumns(
        {name: F.get("_preset", position) for position, name in fields}
    ).drop("_preset")
