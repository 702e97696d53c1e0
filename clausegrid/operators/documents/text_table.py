"""Incrementally sync the extracted text table with the versions, without parsing any file twice."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausegrid.functions.logic import first_matching_condition
from clausegrid.operators.common.hot_groups import has_skewed_group
from clausegrid.operators.common.keyed import (
    semi_join,
    prepare_for_skew_join,
    union_all,
)
from clausegrid.operators.documents.stored import StoredFiles, file_digest
from clausegrid.operators.documents.texts import (
    TEXT_COLUMNS,
    extract_texts,
    extract_inline_texts,
    text_columns,
)
from clausegrid.operators.documents.versions import VERSION_KEY
from clausegrid.sources.schemas import VERSIONS
from clausegrid.sources.scratch import materialize


def has_one_row_per_version(files: StoredFiles) -> bool:
    """Return whether files are stored inline and `version_id` is unique."""
    return files.contents is None and not has_skewed_group(
        files.versions, ["version_id"], at_most=1
    )


def extract_all_texts(files: StoredFiles) -> DataFrame:
    """Build text rows for versions with inline files. A single scan hashes and parses each file, with no join."""
    return extract_inline_texts(
        files.all_contents.dropna(subset=VERSION_KEY), *VERSION_KEY, "digest"
    )


def find_outdated_versions(files: StoredFiles, cached_texts: DataFrame) -> DataFrame:
    """Return (version_id, document_id, digest, state) for versions whose state is new, rewritten or vanished.

    Only ids and digests are compared. Unreadable files also have a row in `cached_texts`, so they are not retried.
    """
    cached_digests = cached_texts.selectExpr(
        "version_id", "document_id AS kept_document", "digest AS kept_digest"
    )
    comparison = files.described.select(*VERSION_KEY, "digest").join(
        cached_digests, "version_id", "full"
    )
    state = first_matching_condition(
        new=F.isnull("kept_digest"),
        vanished=F.isnull("digest"),
        rewritten=F.expr("digest <> kept_digest OR NOT document_id <=> kept_document"),
    )
    outdated = comparison.withColumn("state", state).filter(F.isnotnull("state"))
    return outdated.selectExpr(
        "version_id",
        "coalesce(document_id, kept_document) AS document_id",
        "digest",
        "state",
    )


def build_missing_texts(
    outdated: DataFrame, files: StoredFiles, cached_texts: DataFrame
) -> DataFrame:
    """Build text rows for new and rewritten versions, reusing cached text where the file digest matches."""
    pending = outdated.filter("state <> 'vanished'").drop("state")
    reusable_texts = (
        semi_join(cached_texts, pending, "digest")
        .select("digest", *TEXT_COLUMNS)
        .dropDuplicates(["digest"])
    )
    lookup_results = materialize(
        pending.join(
            prepare_for_skew_join(reusable_texts).withColumn("is_known", F.lit(True)),
            "digest",
            "left",
        )
    )
    cache_misses = lookup_results.filter(F.isnull("is_known")).select(*pending.columns)
    return extract_texts(cache_misses, files).unionByName(
        lookup_results.filter("is_known").drop("is_known")
    )


def build_rewritten_texts(versions: DataFrame) -> DataFrame:
    """Build text rows from versions that contain a newly written Word file and its text in `new_text`."""
    conformed = replace(VERSIONS, schema=f"{VERSIONS.schema}, new_text string").conform(
        versions
    )
    word_text = F.when(F.isnull("page_items"), F.col("new_text"))
    return conformed.withColumns({**text_columns(word_text), "digest": file_digest()})


def classify_text_changes(
    outdated: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each version in either table with its `change` (added, removed, changed or same) and updated `pages`."""
    old_pages = before.selectExpr("version_id", "pages AS old_pages")
    outdated_pages = outdated.select("version_id", "state").join(
        old_pages, "version_id", "left"
    )
    change = first_matching_condition(
        added=F.expr("state = 'new'"),
        changed=F.expr("pages <> old_pages"),
        otherwise="same",
    )
    classified = after.join(outdated_pages, "version_id", "left").select(
        *reversed(VERSION_KEY), change.alias("change"), "pages"
    )
    return union_all(
        [
            classified,
            outdated.filter("state = 'vanished'").selectExpr(
                *VERSION_KEY, "'removed' AS change"
            ),
        ]
    )
