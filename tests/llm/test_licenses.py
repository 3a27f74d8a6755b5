"""License rules match the expected notices, and overlapping matches are resolved by precedence."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal
from wardtally.llm.licenses import BASE_RULES, Rule, read_rules, scan_licenses
from wardtally.llm.queries import license_findings

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"

NOTICES = [
    ("Released under the MIT License.", "mit", 0.75),
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0", 0.75),
    ("under the GNU General Public License, version 3.", "gpl,gpl-3.0", 0.75),
    ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1", 0.75),
    (
        "the GNU General Public License as published by\n * the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
        "gpl,gpl-2.0-or-later",
        0.75,
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause", 1.0),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa", 0.75),
    ("See https://creativecommons.org/licenses/by-nd/4.0/", "cc-by-nd", 1.0),
    ("Dual: ISC license or MPL-2.0", "isc,mpl-2.0", 0.75),
    ("Copyright (c) 2020. All rights reserved.", "all-rights-reserved,copyright", 0.5),
    ("TOUS DROITS RÉSERVÉS", "all-rights-reserved", 0.5),
    ("We talked about the GPL.", "gpl", 0.25),
    ("This is not released under the BSD license.", "", 0.0),
    ("Her MIT license plate", "mit", 0.0),
    ("Ich fahre mit dem Apache nach Hause; permit licenses.", "", 0.0),
]


def test_known_notices_get_expected_labels_and_scores(spark):
    scanned = scan_licenses(
        documents(spark, [(n, text) for n, (text, *_) in enumerate(NOTICES)])
    )
    expected = [(n, labels, score) for n, (_, labels, score) in enumerate(NOTICES)]
    assert_rows_equal(scanned.select("doc_id", "labels", "score"), expected)
    assert_native_plan(scanned)


def test_matches_base_phrases_in_edge_case_rows(spark):
    rows = [
        (20, "MIT_license; the apache\n\tLICENSE, mit-license mit license"),
        (20, "MIT_license; the apache\n\tLICENSE, mit-license mit license"),
        (20, "general public general public license"),
        (21, "émit license, mit\u00a0license, MİT license, mit licenses"),
        (None, "x " * 200_000 + "mit license " * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS[:4], *rows]))
    assert_rows_equal(
        scan_licenses(docs).select(*BASE_COLUMNS),
        [
            *[(doc_id, int(doc_id == 4), 0, None, None, "") for doc_id in (1, 2, 3, 4)],
            *[(20, 9, 4, 0, 7, "apache,mit")] * 2,
            (20, 5, 1, 2, 2, "gpl"),
            (21, 7, 0, None, None, ""),
            (None, 240_000, 20_000, 200_000, 239_998, "mit"),
        ],
    )


def test_overlap_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)] * 2
    rules = [Rule(f"r{n}", rng.randint(1, 3), [p[0]], p) for n, p in enumerate(phrases)]
    texts = [" ".join(rng.choices("abcd", k=40)) for _ in range(60)]

    def find_unsuppressed_matches(text):
        line = f" {text} "
        matches = [
            (
                line.count(" ", 0, m.start()),
                line.count(" ", 0, m.end()),
                rule.label,
                rule.priority,
            )
            for rule in rules
            for m in re.finditer(f" {rule.pattern}(?= )", line)
        ]
        for index, (start, end, _, priority) in enumerate(matches):
            overlaps_higher_priority = any(
                p > priority and s < end and start < e for s, e, _, p in matches
            )
            is_contained = any(
                p == priority
                and s <= start
                and end <= e
                and ((s, e) != (start, end) or n < index)
                for n, (s, e, _, p) in enumerate(matches)
            )
            if not overlaps_higher_priority and not is_contained:
                yield matches[index]

    for row in scan_licenses(documents(spark, enumerate(texts)), rules).collect():
        assert [tuple(detection) for detection in row.detections] == sorted(
            find_unsuppressed_matches(texts[row.doc_id])
        )


def test_keyword_prefilter_has_no_false_negatives():
    rules = [*BASE_RULES, *read_rules()]
    assert len({rule.pattern for rule in rules}) == len(rules) > 300

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.data())
    def assert_matches_contain_keyword(rule_batch, data):
        for rule in rule_batch:
            text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
            assert set(text.split(" ")) & set(rule.keywords), rule

    for start in range(0, len(rules), 25):
        assert_matches_contain_keyword(rules[start : start + 25])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])


def test_sample_matches_reference_sql(spark, sample_dir):
    base_findings = license_findings(spark, sample_dir).select(*BASE_COLUMNS)
    assert_matches_sql(base_findings, "base_license_phrases", sample_dir)
