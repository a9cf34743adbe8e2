"""Licence lookups survive restyling and nothing else. The copyright holders are made up for the tests."""

import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    load_recorded_rows,
)
from tests.support import collect_sorted_tuples
from vesselflow.llm import licenses, queries
from vesselflow.llm.license_texts import FULL_TEXTS, LONG_TEXT_DIGESTS

RESULT_COLUMNS = ("doc_id", "whole_license", "licenses", "reserves_rights")

# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def format_as_source_header(text: str) -> str:
    variant_text = (
        text.lower()
        .replace("license", "licence")
        .replace("copyright holder", "copyright owner")
    )
    paragraphs = (
        variant_text.replace(" and ", " & ")
        .replace("http:", "https:")
        .replace('"', "“")
        .split("\n\n")
    )
    lines = [
        line
        for paragraph in paragraphs
        for line in textwrap.wrap(paragraph.lstrip("123. "), 43)
    ]
    return "\r\n".join(
        f" * {line}"
        for line in ["Copyright (c) 2019 Ann Example", "© Bo Example", *lines]
    )


def test_matches_reformatted_but_not_reworded_licenses(spark):
    mit_text = FULL_TEXTS["MIT"]
    cases = [
        (format_as_source_header(text), name, [name], False)
        for name, text in FULL_TEXTS.items()
    ] + [
        (
            f"The MIT License (MIT)\nCopyright <year> <owner>\nAll rights reserved.\n{mit_text}",
            "MIT",
            ["MIT"],
            True,
        ),
        (mit_text.replace("free of charge", "for a fee"), None, [], False),
        (f"{mit_text} Not for commercial use.", None, [], False),
        ("This is not released under the MIT License.", None, [], False),
        (
            f"{generate_text(1, 90_000)}\n\n{FULL_TEXTS['MPL-2.0']}\n\ncode",
            None,
            ["MPL-2.0"],
            False,
        ),
        (
            "// SPDX-License-Identifier: ISC\ncode\nLicenced under CC BY 4.0!",
            None,
            ["CC-BY-4.0", "ISC"],
            False,
        ),
    ]
    rows = EDGE_CASE_ROWS + [(doc_id, case[0]) for doc_id, case in enumerate(cases)] * 2
    expected = [(doc_id, None, [], False) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)] * 2
    assert collect_sorted_tuples(
        licenses.scan(create_docs_df(spark, rows)), *RESULT_COLUMNS
    ) == sort_rows(expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system has no folder of licence texts"
)
def test_long_licenses_match_when_reformatted_or_missing_appendix(spark):
    cases = []
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ):
        text = (
            SYSTEM_LICENSES_DIR / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        text_with_owner = text.replace(
            "[yyyy] [name of copyright owner]", "2019 Ann Example"
        )
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (textwrap.indent(text_with_owner.upper(), "# "), name),
            (terms, name),
            (f"{text} Not for sale.", None),
        ]
    result_df = licenses.scan(
        create_docs_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "whole_license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]
    assert len({digest for _, digest in LONG_TEXT_DIGESTS}) == len(LONG_TEXT_DIGESTS)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system has no folder of licence texts"
)
def test_long_licenses_match_regardless_of_line_wrapping(spark):
    def rewrap_paragraph(paragraph: str, width: int) -> str:
        if re.search(r"(?m)^\s*Copyright [(\[]", paragraph):
            return paragraph
        return textwrap.fill(" ".join(paragraph.split()), width)

    cases = []
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "MPL-1.1",
        "MPL-2.0",
    ):
        paragraphs = (
            (SYSTEM_LICENSES_DIR / (name.removesuffix(".0") if "GPL" in name else name))
            .read_text()
            .split("\n\n")
        )
        cases += [
            (
                "\n\n".join(
                    rewrap_paragraph(paragraph, width) for paragraph in paragraphs
                ),
                name,
            )
            for width in (37, 60, 100, 10_000)
        ]
    result_df = licenses.scan(
        create_docs_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "whole_license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_matches_trailing_version_number_in_all_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(licenses, "COPIES_PER_RUN", 2)
    rows = [
        (n, f"1. Licensed under the GNU General Public License, version {n}.\nMore")
        for n in (2, 3, 4)
    ] * 5
    expected = [(2, ["GPL-2.0"]), (3, ["GPL-3.0"]), (4, [])] * 5
    assert collect_sorted_tuples(
        licenses.scan(create_docs_df(spark, rows)), "doc_id", "licenses"
    ) == sort_rows(expected)


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0+.txt").write_text("Use it.\n\nKeep this notice.")
    (tmp_path / "House rules").write_text("Ask first.")
    docs = create_docs_df(
        spark, [(1, "use it; keep this notice"), (2, "ASK FIRST"), (3, "Use it.")]
    )
    result_df = licenses.scan(docs, licenses.read_catalogue(spark, str(tmp_path)))
    assert collect_sorted_tuples(result_df, "doc_id", "whole_license") == [
        (1, "Own-1.0+"),
        (2, "House rules"),
        (3, None),
    ]


def test_custom_catalogue_with_ties_and_blank_entries(spark):
    entries = [
        ("B", "Use it."),
        ("A", "USE IT"),
        ("A", "USE IT"),
        ("blank", "..."),
        ("none", None),
        (None, "x"),
    ]
    catalogue = spark.createDataFrame(entries, "license_id string, text string")
    result_df = licenses.scan(
        create_docs_df(spark, [(1, "use\nit"), (2, ""), (3, "x")]), catalogue
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS[:3]) == [
        (1, "A", ["A", "B"]),
        (2, None, []),
        (3, None, []),
    ]


def test_query_detects_license_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, notice in notices.items() if notice in text.split("\n")
            ),
        )
        for doc_id, text in load_recorded_rows()
    ]
    result_df = queries.document_licenses(spark, data_dir)
    assert collect_sorted_tuples(result_df, "doc_id", "licenses") == expected
    assert any(license_ids for _, license_ids in expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert licenses.scan(create_docs_df(spark, [])).count() == 0
