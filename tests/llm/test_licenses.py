import hashlib
import textwrap
from pathlib import Path

import pytest

from gamesift.llm.known_licenses import license_text
from gamesift.llm.licenses import scan_licenses
from gamesift.llm.queries import license_scan
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import to_multiset, documents, edge_case_rows, random_text

# The copyright holders and the custom license in these tests are fictional.
MIT = f"MIT License\n\nCopyright (c) 2021 Jo Example\n\n{license_text('MIT')}"
BSD = f"Copyright 1999-2004, Example Inc.\nAll rights reserved.\n\n{license_text('BSD-3-Clause')}"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def scan(spark, texts: list[str], custom_licenses_df=None) -> list:
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), custom_licenses_df).collect()
    )


def test_full_text_match_ignores_formatting_holder_and_spelling_variants(spark):
    british_mit = (
        MIT.replace("icense", "icence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    cases = {
        MIT: "MIT",
        MIT.upper().replace("\n", "\r\n"): "MIT",
        british_mit.replace("sublicence", "sub-licence").replace(
            '"Software"', "“Software”"
        ): "MIT",
        "© 2020 Someone Else\n" + textwrap.fill(license_text("MIT"), 17): "MIT",
        f"/*\n{textwrap.indent(BSD, ' * ')} */": "BSD-3-Clause",
        BSD.replace("1.", "*").replace("2.", "(b)"): "BSD-3-Clause",
        license_text("BSD-2-Clause"): "BSD-2-Clause",
        license_text("Apache-2.0").replace("http:", "https:"): "Apache-2.0",
        MIT.replace("without restriction", "with restriction"): None,
        MIT + "The software shall be used for good.": None,
    }
    assert [row.license_id for row in scan(spark, list(cases))] == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="only Debian and its derivatives keep these license texts",
)
def test_long_licenses_match_with_completed_or_missing_appendix(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES_DIR / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    cases = [
        (apache, "Apache-2.0"),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2021 Jo Example"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX:")[0].replace("icense", "icence"), "Apache-2.0"),
        (textwrap.indent(gpl, "# "), "GPL-3.0"),
        (mpl.replace("\n", "\r\n"), "MPL-2.0"),
        (apache.replace("irrevocable", "revocable", 1), None),
    ]
    other_licenses = (
        "CC0-1.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-2",
        "LGPL-2.1",
        "LGPL-3",
        "MPL-1.1",
    )
    cases += [
        ((SYSTEM_LICENSES_DIR / name).read_text(), name if "." in name else f"{name}.0")
        for name in other_licenses
    ]
    rows = scan(spark, [text for text, _ in cases])
    assert [row.license_id for row in rows] == [license_id for _, license_id in cases]
    assert [row.category for row in rows[2:5]] == ["permissive", "copyleft", "copyleft"]


def test_detects_notice_lines_and_paragraphs_but_ignores_mentions(spark):
    rows = scan(
        spark,
        [
            f"Released under the MIT License.\n{random_text(1, 30)}\nLicensed under CC BY-NC 4.0.",
            f"{random_text(2, 30)}\n\nThis work is licensed under the GNU\nGeneral Public Licence, version 3.\n\nmore",
            f"{random_text(3, 50_000)}\n// SPDX-License-Identifier: Apache-2.0",
            f"{random_text(4, 30)}\nAll rights reserved.",
            "It is not released under the MIT License.",
        ],
    )
    assert [(row.license_id, row.licenses, row.category) for row in rows] == [
        (None, ["CC-BY-NC-4.0", "MIT"], "noncommercial"),
        (None, ["GPL-3.0"], "copyleft"),
        (None, ["Apache-2.0"], "permissive"),
        (None, ["LicenseRef-All-Rights-Reserved"], "reserved"),
        (None, [], "unknown"),
    ]


def test_full_text_match_determines_category(spark):
    assert [(row.licenses, row.category) for row in scan(spark, [BSD])] == [
        (["BSD-3-Clause"], "permissive")
    ]


def test_ignores_undated_copyright_lines_and_detects_source_headers(spark):
    code = "import os\n\nprint(os.name)\n"
    apache = textwrap.indent(
        f"Copyright The Example Authors\n{license_text('Apache-2.0')}", "# "
    )
    cases = {
        MIT.replace("(c) 2021 ", ""): ("MIT", ["MIT"], "permissive"),
        f"/*\n{textwrap.indent(BSD, ' * ')} */\n{code}": (
            None,
            ["BSD-3-Clause"],
            "permissive",
        ),
        textwrap.indent(MIT, "// ") + code: (None, ["MIT"], "permissive"),
        apache + code: (None, ["Apache-2.0"], "permissive"),
        f"{apache}{code}# Licensed under GPL 3": (
            None,
            ["Apache-2.0", "GPL-3.0"],
            "copyleft",
        ),
        MIT.replace("without restriction", "with restriction")
        + code: (None, [], "unknown"),
    }
    assert [
        (row.license_id, row.licenses, row.category) for row in scan(spark, list(cases))
    ] == list(cases.values())


def test_digest_is_sha256_of_canonical_text(spark):
    text = "# Copyright Jo Example\r\n# 1. This LICENCE & its\n# copyright notice: see https://é.example/2!"
    canonical = "thislicenseanditscopyrightnoticeseehttpéexample2"
    assert (
        scan(spark, [text])[0].digest == hashlib.sha256(canonical.encode()).hexdigest()
    )


def test_supports_custom_licenses(spark):
    custom_licenses = [
        ("House-1", None, "Use it only at home."),
        ("Blank", "permissive", "..."),
    ]
    custom_licenses += [(None, None, "x"), ("No-Text", "", None)]
    custom_licenses_df = create_literal_df(
        spark, custom_licenses * 2, "license_id string, category string, text string"
    )
    rows = scan(spark, ["USE IT, only at home!", "", "x"], custom_licenses_df)
    assert [(row.license_id, row.category) for row in rows] == [
        ("House-1", "reserved"),
        *[(None, "unknown")] * 2,
    ]


def test_edge_cases_produce_one_output_row_per_input_row(spark):
    rows = scan_licenses(documents(spark, edge_case_rows())).collect()
    assert to_multiset((row.doc_id, row.category) for row in rows) == to_multiset(
        (doc_id, "unknown") for doc_id, _ in edge_case_rows()
    )
    assert {row.digest for row in rows if row.doc_id in (9001, 9002, 9003)} == {
        hashlib.sha256().hexdigest()
    }
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_detects_sample_notices_without_python_udfs(spark, sample_dir):
    report_df = license_scan(spark, sample_dir)
    assert {"MIT", "Apache-2.0", "GPL-3.0"} <= {
        license_id for row in report_df.collect() for license_id in row.licenses
    }
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
