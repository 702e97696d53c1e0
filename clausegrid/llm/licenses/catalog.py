"""License catalogs for scans: a small built-in catalog and a reader for directories of license files."""

import csv
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import union_all

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category and the aliases used in license notices.
LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    ),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    "Artistic-1.0-Perl": ("copyleft", ["Perl Artistic License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "New BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": ("copyleft", ["GNU Free Documentation License, version 1.2"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-1.0": ("copyleft", ["GNU General Public License, version 1"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GNU GPL v2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GNU GPL v3"]),
    "ISC": ("permissive", ["ISC License"]),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    ),
    "LicenseRef-All-Rights-Reserved": ("proprietary", []),
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)", "Expat License"]),
    "MPL-1.1": (
        "copyleft",
        ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public_domain", []),
}
# Current SPDX identifiers for the GNU licenses also specify whether later versions apply.
LICENSES |= {
    f"{license_id}-{scope}": ("copyleft", [])
    for license_id in LICENSES
    if "GPL" in license_id or "GFDL" in license_id
    for scope in ("only", "or-later")
}
# A one-sentence notice has the form "<subject> <verb> under [the] <license name>".
_NOTICE_SUBJECTS = (
    "",
    "This code is",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "published", "released")


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return (license_id, category) with `text` for short licenses and standard notices, or `digest` for long licenses.

    Includes each file in `texts`, both untitled and titled with each of its names, plus the SPDX tag and common
    one-sentence notices for every entry in LICENSES. `digests.csv` holds precomputed scan digests for each long
    license in Debian's common-licenses directory: the full text, the text up to "END OF TERMS AND CONDITIONS"
    (where copies are often truncated), and the source file header suggested in its appendix.
    """
    files = sorted(resources.files(__package__).joinpath("texts").iterdir(), key=str)
    texts = _build_literal_df(
        spark,
        "text",
        [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files],
    )
    names = _build_literal_df(
        spark,
        "name",
        [
            (spdx_id, name)
            for spdx_id, (_, aliases) in LICENSES.items()
            for name in (spdx_id, *aliases)
        ],
    )
    notice_prefixes = map(
        " ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, ("under", "under the"))
    )
    notices = names.withColumn(
        "opening", F.explode(F.lit(["SPDX-License-Identifier:", *notice_prefixes]))
    )
    notices = notices.selectExpr("license_id", "concat_ws(' ', opening, name) AS text")
    titled_texts = names.join(texts, "license_id").withColumn(
        "article", F.explode(F.lit(["", "The"]))
    )
    titled_texts = titled_texts.select(
        "license_id", F.concat_ws("\n", "article", "name", "text")
    )
    digest_rows = csv.DictReader(
        resources.files(__package__)
        .joinpath("digests.csv")
        .read_text("utf-8")
        .splitlines()
    )
    digests = _build_literal_df(
        spark, "digest", [(row["license_id"], row["digest"]) for row in digest_rows]
    )
    return union_all([texts.union(titled_texts).union(notices), digests]).withColumn(
        "category", _category()
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a directory of full license texts named `<license_id>.txt`, such as the SPDX license list.

    Licenses missing from LICENSES get the category "unclassified".
    """
    files = spark.read.text(folder, wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt\z", "").alias(
        "license_id"
    )
    return files.select(license_id, F.col("value").alias("text")).withColumn(
        "category", _category()
    )


def _build_literal_df(
    spark: SparkSession, value_column: str, rows: list[tuple[str, str]]
) -> DataFrame:
    pairs = F.arrays_zip(*(F.lit(list(values)) for values in zip(*rows)))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(pairs))
        .toDF("license_id", value_column)
    )


def _category() -> Column:
    categories = F.map_from_arrays(
        F.lit(list(LICENSES)), F.lit([category for category, _ in LICENSES.values()])
    )
    return F.coalesce(
        F.try_element_at(categories, F.col("license_id")), F.lit("unclassified")
    )
