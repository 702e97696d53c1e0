"""Filename rules for uploads, renames, copies, drafts and downloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import (
    ColumnOrName,
    as_column,
    joined,
    trim_to_null,
    null_if_empty,
)

MAX_NAME_CHARS = 200
MAX_DRAFT_STEM_CHARS = 64

# The definition of a file extension differs by operation.
_SHORT_EXTENSION = r"\.[A-Za-z0-9]{1,6}\z"
_COPY_EXTENSION = r"\.[^./\\]+\z"
_DOWNLOAD_EXTENSION = r"(?!\A)\.[^.]*\z"


def file_suffix(filename: ColumnOrName) -> Column:
    """Return the lowercased text after the last dot, or an empty string if there is no dot."""
    return F.lower(F.regexp_extract(filename, r"\.([^.]*)\z", 1))


def short_extension(filename: ColumnOrName) -> Column:
    """Return the extension (a dot and one to six ASCII letters or digits), or null if there is none."""
    return F.regexp_substr(filename, F.lit(_SHORT_EXTENSION))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim a user-supplied name and truncate it to `MAX_NAME_CHARS`. Return null if it is blank."""
    return F.substring(trim_to_null(name), 1, MAX_NAME_CHARS)


def ensure_extension(name: ColumnOrName, extension: ColumnOrName) -> Column:
    """Append `extension` unless the name already has one. A null `extension` is ignored."""
    return F.concat_ws(
        "", name, F.when(short_extension(name).isNull(), as_column(extension))
    )


def build_copy_name(
    filename: Column, new_name: Column, copy_number: Column, copy_count: Column
) -> Column:
    """Build a copy's name from the requested or original stem, a copy suffix if needed and the original extension."""
    requested_name = trim_to_null(new_name)
    stem = F.regexp_replace(F.coalesce(requested_name, filename), _COPY_EXTENSION, "")
    copy_suffix = F.when(copy_count > 1, joined(" (", copy_number, ")")).when(
        requested_name.isNull(), " (copy)"
    )
    return F.concat_ws(
        "", stem, copy_suffix, F.regexp_extract(filename, _COPY_EXTENSION, 0)
    )


def download_name(
    filename: Column, display_name: Column, version_number: Column
) -> Column:
    """Build a sanitized download name from the display name, falling back to the filename and version number."""
    extension = F.regexp_extract(filename, _DOWNLOAD_EXTENSION, 0)
    stem = F.regexp_replace(filename, _DOWNLOAD_EXTENSION, "")
    trimmed_display_name = trim_to_null(display_name)
    versioned_name = joined(
        stem,
        " [Edited V",
        version_number,
        "]",
        F.coalesce(null_if_empty(extension), F.lit(".docx")),
    )
    name = (
        F.when(
            trimmed_display_name.rlike(rf"(?!\A){_SHORT_EXTENSION}"),
            trimmed_display_name,
        )
        .when(
            trimmed_display_name.isNotNull(), F.concat(trimmed_display_name, extension)
        )
        .when(version_number >= 1, versioned_name)
        .otherwise(filename)
    )
    return F.regexp_replace(
        F.coalesce(trim_to_null(name), F.lit("download")), r"[\x00-\x1f\x7f/\\]", "_"
    )


def draft_filename(title: ColumnOrName) -> Column:
    stem = F.substring(
        trim_to_null(F.regexp_replace(title, "[^A-Za-z0-9 -]", "")),
        1,
        MAX_DRAFT_STEM_CHARS,
    )
    return joined(F.coalesce(stem, F.lit("document")), ".docx")


def storage_key(
    prefix: str, stem: Column | str, filename: ColumnOrName = "filename"
) -> Column:
    """Build the storage key PREFIX/USER/DOCUMENT/STEM.SUFFIX from the row's `user_id` and `document_id`."""
    suffix = F.coalesce(
        F.regexp_substr(file_suffix(filename), F.lit(r"\A[a-z0-9]{1,16}\z")),
        F.lit("bin"),
    )
    return joined(
        f"{prefix}/",
        F.col("user_id"),
        "/",
        F.col("document_id"),
        "/",
        stem,
        ".",
        suffix,
    )
