"""Tests for licence detection. The notices are test data and do not grant any rights."""

import re
from collections import Counter

import duckdb
import pytest

from caretrail.llm.license_rules import RULES, Rule
from caretrail.llm.licenses import Scanner, scan_licenses
from caretrail.llm.queries import license_labels
from caretrail.llm.statements import BASE_LICENSE_PHRASES_SQL
from tests.llm.corpus import TextGenerator, make_edge_case_rows, make_documents_df
from tests.support import collect_tuples

NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "See https://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "The Apache Software License, Version 1.1": "apache-1.1",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License as published by the Free Software Foundation; either"
    " version 2.1": "lgpl-2.1",
    "the GNU Affero General Public Licence v3": "agpl-3",
    "Dual: GPLv2 or the Mozilla Public License, v. 2.0": "gpl-2 mpl-2",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "CC BY 4.0": "cc-by",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted. No names may be used to endorse or promote products.": "bsd-3-clause",
    "Redistribution and use in source and binary forms, with or without modification, is permitted"
    " if this notice is provided with the distribution. THIS SOFTWARE IS PROVIDED": "bsd-2-clause",
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Affero'
    " General Public License, Version 3.0, or any later versions of those licenses.": "mpl-2",
    "You may copy this software and its documentation for any purpose and without fee.": "",
    "Permission to copy this software and its documentation for any purpose and without fee is"
    " hereby granted.": "hpnd",
    "Creative Commons Legal Code. Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
    "Modify it under the terms of the Artistic License 2.0.": "artistic-2",
    "The zlib license is GPL-compatible.": "zlib",
    "For a library, use the GNU Lesser General Public License instead.": "",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Tous droits réservés. Alle Rechte vorbehalten.": "all-rights-reserved all-rights-reserved",
    "It is not licensed under the GNU General Public License version 2.": "",
    "This file is not in the public domain.": "",
    "Wir fahren mit dem Zug, and the poet took artistic license with the Apache trail.": "",
    "submit licenses; unlimit license; gplx": "",
}


def labels(scanner: Scanner, text: str) -> str:
    _, detections = scanner.scan(text.encode())
    return " ".join(label for _, _, label, _, is_base in detections if not is_base)


def generate_matching_texts(parsed_pattern) -> list[str]:
    """Generate strings that match a parsed regex and together cover every branch and option."""
    texts = [""]
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                options = [chr(value)]
            case "IN":
                options = [
                    chr(item) if item_opcode.name == "LITERAL" else "1"
                    for item_opcode, item in value
                ]
            case "BRANCH":
                options = [
                    text
                    for branch in value[1]
                    for text in generate_matching_texts(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                options = [""] * (value[0] == 0) + generate_matching_texts(value[2])
            case _:
                options = [""]
        texts = [text + options[0] for text in texts] + [
            texts[0] + option for option in options[1:]
        ]
    return texts


@pytest.mark.parametrize("text", NOTICES)
def test_detects_most_specific_license(text):
    assert labels(Scanner(RULES), text) == NOTICES[text]


def test_prefilter_has_no_false_negatives():
    assert len(RULES) > 200
    for rule in RULES:
        single_rule_scanner = Scanner([rule._replace(label="found")])
        for text in generate_matching_texts(re._parser.parse(rule.pattern)):
            assert text.endswith(" ") or single_rule_scanner.scan(text.encode())[1], (
                rule,
                text,
            )


def test_resolves_overlapping_matches_by_containment_then_priority_then_order():
    rules = [
        Rule("low", 10, "b", "a b"),
        Rule("high", 90, "b", "b c"),
        Rule("tie", 90, "c", "c d"),
    ]
    assert labels(Scanner(rules), "a b c d, then a b") == "high low"
    assert (
        labels(Scanner([*rules, Rule("wide", 5, "a", "a b c d")]), "a b c d") == "wide"
    )


def test_base_phrases_match_reference_sql(spark, sample, tmp_path):
    rows = [
        *make_edge_case_rows()[:12],
        (
            100,
            "UNDER the\nMIT-license; cc by nc cc_by_nc (Apache License, Version 2.0)",
        ),
        (101, "cc by ncé, cc by nc, under the mit licenses, apache license version 20"),
        (102, f"{TextGenerator(1).text(50_000)} not licensed under CC BY-NC-SA"),
    ]
    make_documents_df(spark, rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    for folder in (sample, tmp_path):
        connection = duckdb.connect()
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(BASE_LICENSE_PHRASES_SQL)
        result = license_labels(spark, folder)
        assert Counter(collect_tuples(result, *expected.columns)) == Counter(
            expected.fetchall()
        )
        for row in result.collect():
            assert set(filter(None, row.base_labels.split(","))) <= set(
                row.labels.split(",")
            )
            assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(100)])
def test_scan_preserves_all_input_rows(spark, rows):
    result = collect_tuples(
        scan_licenses(make_documents_df(spark, rows)).where("size(detections) = 0"),
        "doc_id",
    )
    assert Counter(result) == Counter((doc_id,) for doc_id, _ in rows)
