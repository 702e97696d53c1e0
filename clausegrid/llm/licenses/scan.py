"""License scanning by canonical digest lookup, in pure Spark SQL.

The SHA-256 of a text's canonical form is joined to the digests of known licenses, so a license whose terms differ by
even one word does not match the original. Only holder names may differ, and those are reported in the output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import text_of
from clausegrid.llm.common.frames import KeyedRows, save
from clausegrid.llm.licenses.canonical import (
    RIGHTS_RESERVED,
    canonicalize_lines,
    compute_digest,
    extract_holder_names,
    reserves_rights,
)
from clausegrid.llm.licenses.catalog import CATEGORIES, builtin_catalog
from clausegrid.operators.common.parallelism import repartition_if_small, get_task_count

MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    max_broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Match each document against a catalog (license_id, category, text), defaulting to the built-in one.

    Adds `digest`, the hex digest of the full canonical text, and `license_id`, the license matching the full text.
    Each paragraph and line is also looked up to detect embedded notices: `licenses` is the sorted list of all
    matched licenses, and `category` is their most restrictive category, or "unknown". A catalog entry with no text
    may supply the `digest` from an earlier scan instead.

    `filled_in` lists the matched holder names that differ from the catalog's, and `exact` is true if there are none.
    "All rights reserved" after a copyright statement counts only if the document matches no other license.

    Null, empty and punctuation-only texts get the digest of the empty string and match nothing. If several licenses
    share a text, the lowest id is used. Duplicate rows and rows with a null id are scanned individually, texts are
    never truncated, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    keyed_docs = KeyedRows(docs)
    lookup = save(
        _build_digest_lookup(builtin_catalog(spark) if catalog is None else catalog)
    )

    lines = canonicalize_lines(F.col("text")).alias("lines")
    has_rights_reserved = reserves_rights(F.col("text")).alias("reserves")
    texts = repartition_if_small(keyed_docs.select(text_of())).select(
        "row", lines, has_rights_reserved
    )
    full_text = F.array("lines")
    rights_notice = F.array(F.when(F.col("reserves"), RIGHTS_RESERVED))
    segment_array = F.concat(
        full_text, rights_notice, F.split("lines", "\n *\n"), F.split("lines", "\n")
    )
    segments = texts.select(
        "row", F.posexplode(segment_array).alias("place", "unit")
    ).dropna()
    segment = F.col("unit")
    segments = segments.select(
        "row",
        "place",
        compute_digest(segment).alias("digest"),
        extract_holder_names(segment).alias("names"),
    )
    if lookup.count() <= max_broadcast_digests:
        joined = segments.join(F.broadcast(lookup), "digest", "left")
    else:
        # Blank lines and boilerplate skew the join toward a few digests, so salt the join key.
        num_salts = F.lit(min(get_task_count(spark), 64))
        lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = segments.withColumn("salt", F.pmod(F.hash("row"), num_salts)).join(
            lookup, ["digest", "salt"], "left"
        )

    is_full_text = F.col("place") == 0
    is_rights_notice = F.col("place") == 1

    def aggregate_with_rights_fallback(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        has_other_license = F.bool_or(F.isnotnull("license_id") & ~is_rights_notice)
        return F.when(
            has_other_license, agg_func(F.when(~is_rights_notice, value))
        ).otherwise(agg_func(value))

    strictest = aggregate_with_rights_fallback(
        F.max, F.struct("strictness", "category")
    )
    custom_names = F.array_distinct(
        F.flatten(F.collect_set(F.array_except("names", "known_names")))
    )
    results = joined.filter(is_full_text | F.isnotnull("license_id")).groupBy("row")
    results = results.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.max(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
        F.sort_array(
            aggregate_with_rights_fallback(F.collect_set, F.col("license_id"))
        ).alias("licenses"),
        F.coalesce(strictest["category"], F.lit("unknown")).alias("category"),
        F.sort_array(F.transform(custom_names, lambda name: F.trim(name))).alias(
            "filled_in"
        ),
    )
    return keyed_docs.attach(results.withColumn("exact", F.size("filled_in") == 0))


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    """Return (digest, license_id, category, known_names, strictness). Custom categories rank as the most restrictive."""
    precomputed_digest = F.when(
        F.isnull("text"), F.col("digest") if "digest" in catalog.columns else None
    )
    derived_columns = {
        "digest": F.coalesce(precomputed_digest, compute_digest(F.col("lines"))),
        "known_names": extract_holder_names(F.col("lines")),
    }
    canonicalized = catalog.filter("license_id IS NOT NULL").withColumn(
        "lines", F.explode(F.array(canonicalize_lines(text_of())))
    )
    entries = canonicalized.withColumns(derived_columns).filter(
        F.col("digest") != compute_digest(F.lit(""))
    )
    deduplicated = entries.groupBy("digest").agg(
        F.min(F.struct("license_id", "category", "known_names")).alias("entry")
    )
    rank = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    return deduplicated.select("digest", "entry.*").withColumn(
        "strictness", F.coalesce(rank, F.lit(len(CATEGORIES) + 1))
    )
