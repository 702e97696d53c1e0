"""Normalize and validate email addresses in share lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import SPACE, ColumnOrName, as_column, trim

_ADDRESS_CHARACTER = rf"[^@{SPACE}]"


def canonical_email(email: ColumnOrName) -> Column:
    return F.lower(trim(email))


def clean_emails(emails: ColumnOrName) -> Column:
    """Normalize and deduplicate addresses in first-seen order, dropping nulls and blanks."""
    return F.array_distinct(
        F.filter(F.transform(emails, canonical_email), lambda email: email != "")
    )


def is_valid_email(email: ColumnOrName) -> Column:
    """Check whether an address matches the pattern X@Y.Z."""
    return as_column(email).rlike(
        rf"\A{_ADDRESS_CHARACTER}++@{_ADDRESS_CHARACTER}+\.{_ADDRESS_CHARACTER}++\z"
    )
