from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, get_executed_plan, collect_rows
from tidemill.llm import jobs, licenses

# Held-out examples that don't appear in the training data.
UNSEEN_NOTICES = {
    "This project is provided under the MIT licence; see the file COPYING.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except': "Apache",
    "RELEASED UNDER THE MIT LICENCE": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "you can redistribute it and/or modify it under the terms of the GNU General\nPublic License as published": "GPL",
    "The library is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "See the GNU Affero General Public License for more details.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo: A. Person, CC BY 4.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
    "Shared as CC BY-NC-SA 3.0": "CC-BY-NC",
    "© 2031 Example GmbH. ALLE RECHTE VORBEHALTEN": "proprietary",
    "She renewed her driving license in public.": "unknown",
    "Researchers at MIT studied the Apache language.": "unknown",
    "All tables are reserved, and the rights of guests come first.": "unknown",
    "Licensed under the Example Community License, Version 2.0.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return licenses.fit(spark)


def test_corpus_scan_has_high_recall_and_no_false_positives(spark, large_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in read_texts_by_id(large_dir).items()
    ]
    actual = dict(
        collect_rows(jobs.license_scan(spark, large_dir).select("doc_id", "families"))
    )
    assert len(actual) == len(expected)
    assert all(set(actual[doc_id]) <= set(families) for doc_id, families in expected)
    # Allow a few misses: near duplicates in the corpus have words replaced, sometimes within a licence name.
    assert sum(
        actual[doc_id] != families for doc_id, families in expected
    ) <= 0.02 * sum(bool(f) for _, f in expected)


def test_classifies_unseen_notices(spark, classifier):
    result_df = licenses.scan_documents(
        documents(spark, enumerate(UNSEEN_NOTICES)), classifier
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"), enumerate(UNSEEN_NOTICES.values())
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "UDF", "ExistingRDD")
    )


def test_detects_exactly_the_license_families_named_in_a_paragraph(spark, classifier):
    # These notices are synthetic.
    base_url = "creativecommons.org/licenses"
    cases = {
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache",
            "proprietary",
        ],
        f"MIT License {generate_text('a', 3000)} GNU GPL {generate_text('b', 3000)} CC BY-NC 4.0": [
            "CC-BY-NC",
            "GPL",
            "MIT",
        ],
        "GNU Lesser General Public License or GNU General Public License": [
            "GPL",
            "LGPL",
        ],
        "Creative Commons Attribution-ShareAlike 4.0": ["CC-BY-SA"],
        f"{base_url}/by-sa {base_url}/by-sa/4.0": ["CC-BY-SA"],
        f"{base_url}/by/4.0": ["CC-BY"],
        f"{base_url}/by/4.0 and {base_url}/by-nd/4.0": ["CC-BY", "CC-BY-ND"],
        f"{base_url}/by-nothing": [],
        " and ".join(templates[0] for templates in licenses.TEMPLATES.values()): sorted(
            licenses.TEMPLATES
        ),
    }
    notices = [
        (family, notice)
        for family, templates in licenses.TEMPLATES.items()
        for notice in templates
    ]
    for (family_a, notice_a), (family_b, notice_b) in combinations(notices, 2):
        cases[f"Code: {notice_a}; pictures: {notice_b}"] = sorted({family_a, family_b})
    actual = dict(
        collect_rows(
            licenses.scan_documents(
                documents(spark, enumerate(cases)), classifier
            ).select("doc_id", "families")
        )
    )
    mismatches = {
        text[:200]: actual[i]
        for i, (text, families) in enumerate(cases.items())
        if actual[i] != families
    }
    assert not mismatches, f"{len(mismatches)} of {len(cases)} wrong"


def test_paragraph_prefilter_does_not_change_results(spark, classifier):
    docs = documents(
        spark,
        enumerate(
            text
            for _, text in licenses.generate_training_paragraphs(licenses.TEMPLATES, 20)
        ),
    )
    full_scan_df = licenses.find_notices(docs, classifier, min_overlap=0).filter(
        f"overlap >= {licenses.MIN_OVERLAP}"
    )
    assert_rows_equal(
        licenses.find_notices(docs, classifier), collect_rows(full_scan_df)
    )


def test_supports_custom_templates(spark):
    classifier = licenses.fit(spark, {"house": ["Example Community License"]})
    notices_df = licenses.find_notices(
        documents(spark, enumerate(UNSEEN_NOTICES)), classifier
    )
    assert_rows_equal(
        notices_df.select("doc_id", "family"), [(len(UNSEEN_NOTICES) - 1, "house")]
    )


def test_handles_edge_case_rows(spark, classifier):
    multi_license_text = f"{generate_text('long', 50_000)}.\nReleased under the MIT License.\n\nAll rights reserved"
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (None, multi_license_text), (None, multi_license_text)],
        )
    )
    expected = [(doc_id, [], 0) for doc_id, _ in EDGE_CASE_ROWS] + 2 * [
        (None, ["MIT", "proprietary"], 2)
    ]
    assert_rows_equal(
        licenses.scan_documents(docs, classifier).select(
            "doc_id", "families", "n_notices"
        ),
        expected,
    )


def test_handles_empty_input(no_docs, classifier):
    assert licenses.scan_documents(no_docs, classifier).collect() == []
