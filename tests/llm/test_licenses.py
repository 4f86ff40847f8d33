from __future__ import annotations

import textwrap
from importlib.resources import files

import pytest

from rollcall.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS, known_licenses
from rollcall.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, get_executed_plan


def rewrap_text(text: str, width: int, prefix: str) -> str:
    return "\r\n".join(prefix + line for line in textwrap.wrap(text, width))


MIT_SPELLING_VARIANT = (
    TEXTS["MIT"].upper().replace("SUBLICENSE", "SUB-LICENCE").replace(" AND ", " & ")
)
FILE_HEADER = textwrap.indent(TEXTS["Apache-2.0"].replace("http", "https"), "# ")

# Each case is (text, expected licenses, expected match scope). The copyright holders are fictitious.
CASES = [
    (
        f"The MIT Licence\n\nCopyright (c) 2019 Example Widgets\n\n{TEXTS['MIT']}",
        ["MIT"],
        "text",
    ),
    (rewrap_text(MIT_SPELLING_VARIANT, 30, " * "), ["MIT"], "text"),
    (TEXTS["MIT"].replace("The above ", "The above\n"), ["MIT"], "text"),
    (
        "© 2001 Ann Example. All rights reserved.\n"
        + TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("T HOLDER OR", "T\nOWNER OR"),
        ["BSD-3-Clause"],
        "text",
    ),
    (FILE_HEADER + "\n\nimport ka\n", ["Apache-2.0"], "paragraph"),
    (LONG_TEXT + "\nReleased under the MIT License.", ["MIT"], "line"),
    (
        "ka\nThis work is licensed under the GNU General Public License, version 3.\nri",
        ["GPL-3.0-only"],
        "line",
    ),
    ("// SPDX-License-Identifier: GPL-2.0-or-later\nka", ["GPL-2.0-or-later"], "line"),
    (
        "Licensed under CC BY-NC 4.0.\nka\nAll rights reserved.",
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        "line",
    ),
    (TEXTS["MIT"].replace("free of charge", "for a fee"), [], None),
    ("This is not released under the MIT License.", [], None),
    ("Copyright 2020 Example Widgets", [], None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    license_rows = [(1000 + n, text) for n, (_, text) in enumerate(known_licenses())]
    return scan_licenses(
        documents(
            spark,
            [*enumerate(case[0] for case in CASES), *license_rows, *EDGE_CASE_ROWS],
        )
    ).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_matches_license_variants_but_not_modified_terms(scanned, number):
    _, licenses, scope = CASES[number]
    (row,) = (row for row in scanned if row.doc_id == number)
    assert (row.licenses, row.is_license) == (licenses, scope == "text")
    assert all(match.scope == scope for match in row.matches)


def test_matches_full_text_of_long_licenses(spark):
    names = "Apache-2.0 CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0".split()
    texts = [
        (files("rollcall.llm") / "long_licenses" / f"{name}.txt").read_text(
            encoding="utf-8"
        )
        for name in names
    ]
    cases = [
        (text.upper().replace("\n", "\r\n# "), [name])
        for text, name in zip(texts, names, strict=True)
    ]
    # The copyright holder and the modified term are fictitious.
    cases += [
        (texts[0].partition("APPENDIX")[0], ["Apache-2.0"]),
        (
            texts[0].replace(
                "[yyyy] [name of copyright owner]", "2020 Example Widgets"
            ),
            ["Apache-2.0"],
        ),
        (texts[0].replace("royalty-free", "paid"), []),
    ]
    actual = (
        scan_licenses(
            documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.licenses, row.is_license) for row in actual] == [
        (licenses, bool(licenses)) for _, licenses in cases
    ]


def test_known_licenses_have_unique_digests(scanned):
    licenses_by_id = {row.doc_id: row.licenses for row in scanned}
    assert all(
        licenses_by_id[1000 + n] == [name]
        for n, (name, _) in enumerate(known_licenses())
    )


def test_edge_case_rows_are_returned_once_without_a_license(scanned):
    edge_case_results = [
        row for row in scanned if row.doc_id is None or row.doc_id > 9000
    ]
    assert len(edge_case_results) == len(set(EDGE_CASE_ROWS))
    assert all(
        row[1:4] == ([], False, []) and len(row.canonical_sha256) == 64
        for row in edge_case_results
    )


def test_reads_custom_licenses_from_files(spark, tmp_path):
    # A fictitious license, and a file with no license text to match.
    (tmp_path / "Kite-1.0.txt").write_text("You may fly it,\nwhilst the wind holds.")
    (tmp_path / "Blank.txt").write_text("Copyright 2020 Example Widgets\n")
    docs = documents(spark, [(1, "YOU MAY FLY IT WHILE THE WIND HOLDS"), (2, "")])
    actual = scan_licenses(docs, read_licenses(spark, str(tmp_path))).collect()
    assert {row.doc_id: row.licenses for row in actual} == {1: ["Kite-1.0"], 2: []}


def test_scan_uses_broadcast_join_without_python_udfs_and_handles_empty_input(spark):
    plan = get_executed_plan(scan_licenses(documents(spark, [(1, "ka")])))
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert scan_licenses(documents(spark, [])).collect() == []
