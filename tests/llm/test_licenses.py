"""Test license scanning. The copyright holders and the in-house license are fictional."""

import hashlib
import re
import textwrap
from importlib import resources
from pathlib import Path

import pytest

from clausegrid.llm.licenses.canonical import SPELLINGS
from clausegrid.llm.licenses.catalog import builtin_catalog, read_catalog
from clausegrid.llm.licenses.scan import scan_licenses
from clausegrid.llm.queries import license_report
from tests.llm import support
from tests.llm.support import make_df, prose, collect_records

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def body(license_id):
    file = resources.files("clausegrid.llm.licenses").joinpath(
        f"texts/{license_id}.txt"
    )
    return file.read_text().partition("\n\n")[2]


def test_report_matches_notice_lines_exactly(spark, corpus_dir, table):
    expected = {
        row["doc_id"]: sorted(
            {NOTICES[line] for line in row["text"].split("\n") if line in NOTICES}
        )
        for row in table("documents")
    }
    assert {
        license_id for licenses in expected.values() for license_id in licenses
    } == set(NOTICES.values())
    assert {
        row["doc_id"]: row["licenses"]
        for row in collect_records(license_report(spark, corpus_dir))
    } == expected


def test_variants_match_and_changed_terms_do_not(spark):
    mit, bsd = body("MIT"), body("BSD-3-Clause")
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2031 Ada Example\n\n{mit}",
            "MIT",
            ["MIT"],
            "permissive",
        ),
        (
            textwrap.indent(f"© Example\n{textwrap.fill(mit.upper(), 30)}", " * "),
            "MIT",
            ["MIT"],
            "permissive",
        ),
        (
            mit.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace("\n", "\r\n"),
            "MIT",
            ["MIT"],
            "permissive",
        ),
        (
            f"Copyright 1999 X.\nAll rights reserved.\n\n{bsd.replace('HOLDER', 'OWNER')}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (mit.replace("free of charge", "for a fee"), None, [], "unknown"),
        (f"{mit}\nNot for use on Sundays.", None, [], "unknown"),
        ("This is not released under the MIT License.", None, [], "unknown"),
        (
            f"{prose(1, 40)}\n\n# Released under the\n# MIT licence\n\n{prose(2, 40)}",
            None,
            ["MIT"],
            "permissive",
        ),
        (
            "// SPDX-License-Identifier: GPL-2.0\nLicensed under ISC\nint x;",
            None,
            ["GPL-2.0", "ISC"],
            "copyleft",
        ),
    ]
    scanned_df = scan_licenses(
        make_df(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    ).orderBy("doc_id")
    assert (
        list(
            map(
                tuple,
                scanned_df.select(
                    "text", "license_id", "licenses", "category"
                ).collect(),
            )
        )
        == cases
    )


def test_matching_ignores_holder_names_and_list_markers(spark):
    mit, isc, bsd2, bsd3 = map(body, ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"))
    bsd3_with_holder = re.sub(
        "(?i)the copyright holders?( (and|or) contributors)?",
        "Example Works,\nInc.",
        bsd3,
    )
    advertising_clause = "3. All advertising must name Example Works.\n\n4. Neither"
    cases = [
        (bsd3_with_holder, "BSD-3-Clause"),
        (re.sub(r"(?m)^\d\.", "  *", bsd3_with_holder), "BSD-3-Clause"),
        (bsd2.replace("1.", "(i)").replace("2.", "(ii)"), "BSD-2-Clause"),
        (
            f"The MIT License (MIT)\n\n{mit.replace('AUTHORS OR COPYRIGHT HOLDERS', 'EXAMPLE TEAM')}",
            "MIT",
        ),
        (isc.replace("THE AUTHOR", "ADA EXAMPLE"), "ISC"),
        (bsd3_with_holder.replace("3. Neither", advertising_clause), None),
        (bsd3_with_holder.replace("without specific", "with specific"), None),
        (mit.replace("AUTHORS OR COPYRIGHT HOLDERS", prose("further terms", 40)), None),
    ]
    scanned_df = scan_licenses(
        make_df(spark, enumerate(text for text, _ in cases))
    ).orderBy("doc_id")
    assert [row["license_id"] for row in collect_records(scanned_df)] == [
        license_id for _, license_id in cases
    ]


def test_terms_in_holder_names_or_after_copyright_notices_are_not_ignored(spark):
    mit = " ".join(body("MIT").split())
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    cases = [
        (
            mit.replace(
                "EVENT SHALL",
                "EVENT SHALL THE SOFTWARE BE USED COMMERCIALLY, NOR SHALL",
            ),
            None,
            [],
            [],
        ),
        (
            mit.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "A. Marshall"),
            "MIT",
            ["MIT"],
            ["a marshall"],
        ),
        (f"Copyright (c) 2020 Acme {mit}", "MIT", ["MIT"], []),
        (
            f"MIT License Copyright (c) 2020 J. Doe <no.use@example.com> {mit}",
            "MIT",
            ["MIT"],
            [],
        ),
        (f"Copyright 2020 Acme Inc. All rights reserved.\n{mit}", "MIT", ["MIT"], []),
        (f"Copyright 2020 Acme, for non-commercial use. {mit}", None, [], []),
        (f"Copyright 2020 Acme. Armies keep out. {mit}", None, [], []),
        ("Copyright 2020 Acme. All rights reserved.", None, [rights_reserved_id], []),
        (
            f"{prose(1, 30)}\n© Acme\nAll rights reserved",
            None,
            [rights_reserved_id],
            [],
        ),
        ("Copyright 2020 Acme. Licensed under the MIT License.", "MIT", ["MIT"], []),
        (
            "SPDX-License-Identifier: GPL-3.0-or-later",
            "GPL-3.0-or-later",
            ["GPL-3.0-or-later"],
            [],
        ),
        ("# SPDX-License-Identifier: GPL-2.0-only\nx = 1", None, ["GPL-2.0-only"], []),
    ]
    results = (
        scan_licenses(make_df(spark, enumerate(case[0] for case in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, row.license_id, row.licenses, row.filled_in) for row in results
    ] == cases
    assert all(row.exact == (not row.filled_in) for row in results)


def test_digests_and_full_text_matches_agree_with_reference_canonicalizer(spark, table):
    def compute_digest(text):
        lines = [
            line
            for line in (text or "").lower().split("\n")
            if not re.match(r"copyright (\(c\)|\d)", line)
        ]
        text = "\n".join(lines)
        for variant, spelling in SPELLINGS.items():
            text = text.replace(variant, spelling)
        return hashlib.sha256("".join(filter(str.isalnum, text)).encode()).hexdigest()

    texts = [row["text"] for row in table("documents")] + [
        row[1] for row in support.make_edge_case_documents()
    ]
    texts += [
        f"Copyright 2031 Example\n* {notice.upper().replace('LICENSE', 'licence')}"
        for notice in [*NOTICES][1:]
    ]
    license_by_digest = {
        compute_digest(row["text"]): row["license_id"]
        for row in collect_records(builtin_catalog(spark))
        if row["text"]
    }
    results = (
        scan_licenses(make_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("digest", "license_id")
        .collect()
    )
    assert (
        results
        == [
            (compute_digest(text), license_by_digest.get(compute_digest(text)))
            for text in texts
        ]
        and results[-1].license_id
    )


@pytest.mark.parametrize("max_broadcast_digests", [100, 0])
def test_catalog_directory_with_duplicate_and_blank_licenses(
    spark, tmp_path, max_broadcast_digests
):
    for name, text in {
        "House-2": "Use it\nwisely.",
        "House-1": "USE IT, WISELY",
        "Blank": "---",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_df(spark, [(1, "use it wisely"), (2, "***\n\n"), (3, "use it")])
    scanned_df = scan_licenses(
        docs, read_catalog(spark, str(tmp_path)), max_broadcast_digests
    )
    actual = {
        row["doc_id"]: (row["license_id"], row["category"])
        for row in collect_records(scanned_df)
    }
    assert actual == {
        1: ("House-1", "unclassified"),
        2: (None, "unknown"),
        3: (None, "unknown"),
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no folder of published licence texts.",
)
def test_identifies_long_licenses_by_digest(spark):
    apache, gpl, mozilla = (
        (SYSTEM_LICENSES_DIR / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    cases = [
        (apache, "Apache-2.0"),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ada Example"),
            "Apache-2.0",
        ),
        ("".join(apache.partition("END OF TERMS AND CONDITIONS")[:2]), "Apache-2.0"),
        (
            textwrap.indent(
                gpl.replace("License", "LICENCE").replace("https:", "http:"), "# "
            ),
            "GPL-3.0",
        ),
        (
            f"Copyright 2031 Ada Example\n\n{apache[apache.index('Licensed under the Apache') :]}",
            "Apache-2.0",
        ),
        (
            gpl[
                gpl.index("This program is free software") : gpl.index(
                    "Also add information"
                )
            ],
            "GPL-3.0",
        ),
        (mozilla.replace("\n", "\r\n"), "MPL-2.0"),
        (apache.replace("royalty-free", "royalty-bearing"), None),
    ]
    scanned_df = scan_licenses(
        make_df(spark, enumerate(text for text, _ in cases))
    ).orderBy("doc_id")
    assert [row["license_id"] for row in collect_records(scanned_df)] == [
        license_id for _, license_id in cases
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no folder of published licence texts.",
)
def test_identifies_all_system_licenses(spark):
    texts = [file.read_text() for file in sorted(SYSTEM_LICENSES_DIR.iterdir())]
    assert all(
        row["license_id"]
        for row in collect_records(scan_licenses(make_df(spark, enumerate(texts))))
    )


def test_scan_digest_can_be_used_as_catalog_entry(spark):
    catalog_exprs = (
        "'House' AS license_id",
        "'proprietary' AS category",
        "string(NULL) AS text",
        "digest",
    )
    catalog = scan_licenses(make_df(spark, [(1, "Use it wisely.")])).selectExpr(
        *catalog_exprs
    )
    scanned_df = scan_licenses(
        make_df(spark, [(1, "USE IT\nWISELY"), (2, None)]), catalog
    )
    assert {
        row["doc_id"]: row["license_id"] for row in collect_records(scanned_df)
    } == {1: "House", 2: None}


def test_edge_case_rows(spark):
    notice_row = (None, f"{prose('long', 30_000)}\nAll rights reserved.")
    docs = support.with_conflicting_columns(
        make_df(spark, [*support.make_edge_case_documents(), notice_row, notice_row]),
        "digest",
        "lines",
    )
    results = collect_records(scan_licenses(docs))
    support.assert_conflicting_columns_preserved(results)
    assert len(results) == docs.count()
    for row in results:
        assert row["category"] == (
            "proprietary" if row["text"] == notice_row[1] else "unknown"
        )
        assert (row["digest"] == hashlib.sha256().hexdigest()) == (
            not support.words(row["text"])
        )


def test_empty_table(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []
