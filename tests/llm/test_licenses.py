"""Tests for license detection. The copyright holders and the custom catalogue are fictional."""

import textwrap

from ratewell.llm import licenses, queries
from ratewell.llm.license_texts import FULL_TEXTS
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def classify_texts(spark, texts, catalogue_df=None):
    rows = sorted(
        collect_rows(licenses.scan_licenses(documents(spark, texts), catalogue_df))
    )
    return [row[2:] for row in rows]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    variants = {
        **{text: name for name, text in FULL_TEXTS.items()},
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019 Ann Example\r\n\r\n{MIT.upper()}": "MIT",
        f"/*\n * © 2020 Example Ltd.\n{textwrap.indent(textwrap.fill(MIT, 30), ' * ')}\n */": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("NONINF", "NON–INF"): "MIT",
        MIT.replace("above copyright", "above\ncopyright"): "MIT",
        f"Copyright 1999 Example\nAll rights reserved.\n{BSD.replace('right holder', 'right\n owner')}": "BSD-3-Clause",
        BSD.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("3. ", "3) "): "BSD-3-Clause",
    }
    assert [full_match for full_match, _ in classify_texts(spark, variants)] == list(
        variants.values()
    )


def test_modified_license_text_does_not_match(spark):
    texts = [MIT.replace("free of charge", "for a fee"), f"{MIT} Use it for good."]
    assert (
        classify_texts(spark, [*texts, "Not released under the MIT License."])
        == [(None, [])] * 3
    )


def test_notices_are_found_inside_long_documents(spark):
    texts = [
        f"{generate_text(200_000, 1)}\nLicenced under CC-BY-NC 4.0\nSPDX-License-Identifier: ISC",
        f"{generate_text(50, 1)}\n  \n{FULL_TEXTS['MPL-2.0']}\n\n{generate_text(50, 2)}",
    ]
    assert classify_texts(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "ISC"]),
        (None, ["MPL-2.0"]),
    ]


def test_query_finds_notices_in_sample_data(spark, sample_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    rows = collect_rows(
        queries.read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    expected = {
        doc_id: sorted({notices[line] for line in text.split("\n") if line in notices})
        for doc_id, text in rows
    }
    assert (
        dict(
            collect_rows(
                queries.document_licenses(spark, sample_dir)["doc_id", "licenses"]
            )
        )
        == expected
    )
    assert any(expected.values())


def test_custom_catalogue_with_ties_and_nulls(spark):
    rows = [("B", "Do as you like."), ("A", "do as you like"), ("A", "DO AS YOU LIKE")]
    rows += [(None, "x"), ("C", None), ("D", "")]
    catalogue_df = with_conflicting_columns(
        create_df(spark, "license string, text string", rows)
    )
    assert classify_texts(spark, ["Do, as you like!", "x", ""], catalogue_df) == [
        ("A", ["A", "B"]),
        (None, []),
        (None, []),
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Copyright 2020 Example\n---"),
        (None, MIT),
        (4, MIT),
        (4, MIT),
    ]
    result = collect_rows(
        licenses.scan_licenses(
            with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
        ).orderBy("doc_id")
    )
    actual = [
        (doc_id, digest is not None, full_match)
        for doc_id, digest, full_match, _ in result
    ]
    assert actual == [
        (None, True, "MIT"),
        (1, False, None),
        (2, False, None),
        (3, False, None),
        (4, True, "MIT"),
    ]


def test_empty_tables(spark):
    assert classify_texts(spark, []) == []
    assert classify_texts(
        spark, [MIT], create_df(spark, "license string, text string", [])
    ) == [(None, [])]
