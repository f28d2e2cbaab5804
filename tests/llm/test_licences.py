"""Tests for licence detection on synthetic notices whose wording differs from the templates."""

import re

import numpy as np

from shoptrail.llm import licences, tables
from tests.llm.made_up import documents, generate_text

LICENCE_BY_NOTICE = {
    "This library is released under the MIT license, see the file LICENSE.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it': "apache",
    "Our game is available under the GNU General Public Licence v2 or later.": "gpl",
    "The codec is licensed under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Photos are licensed under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Text is licensed under a Creative Commons Attribution-NonCommercial 4.0 licence.": "cc-by-nc",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The pilots were licensed under the rules of the general public authority.": None,
    "She studied at MIT before the Apache trail was released for hiking.": None,
    "Licensed under the Example Shared Source License.": None,
    "Seats are reserved for all who know their rights.": None,
}


def collect_licence_results(spark, model, texts, **options):
    result_df = licences.scan_licences(documents(spark, texts), model, **options)
    return result_df.orderBy("doc_id").collect()


def test_classifies_licence_families_without_false_positives(spark, licence_model):
    rows = collect_licence_results(spark, licence_model, list(LICENCE_BY_NOTICE))
    expected = {
        text: [family] if family else [] for text, family in LICENCE_BY_NOTICE.items()
    }
    assert {row.text: row.licences for row in rows} == expected


def test_locates_notices_anywhere_in_long_text(spark, licence_model, chance):
    lines = [generate_text(chance, 50) for _ in range(2000)]
    lines[7] += " All rights reserved. " + generate_text(chance, 200)
    lines[-1] = "Released under the MIT License."
    (row,) = collect_licence_results(spark, licence_model, ["\n".join(lines)])
    assert [(n.paragraph_no, n.family) for n in row.notices] == [
        (7, "proprietary"),
        (1999, "mit"),
    ]
    assert all(
        n.confirmed and n.similarity == 1 and 0.9 < n.probability <= 1
        for n in row.notices
    )


def test_prediction_without_template_match_reports_no_licence(spark, licence_model):
    (row,) = collect_licence_results(
        spark, licence_model, ["Mozilla Public MPL, the Mozilla source code form"]
    )
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("mpl", False)
    ]
    assert row.licences == []


def test_splits_wrapped_text_on_blank_lines(spark, licence_model):
    text = "Read me\n\nPermission is hereby granted, free of\ncharge, to any person obtaining a\n"
    text += "copy of this software and associated\ndocumentation files, to deal in it."
    (row,) = collect_licence_results(
        spark, licence_model, [text], separator=licences.BLANK_LINE
    )
    assert [(n.paragraph_no, n.family, n.similarity) for n in row.notices] == [
        (1, "mit", 1.0)
    ]


def test_calibration_reduces_overconfidence_and_boosts_underpredicted_unknown_class():
    logits = np.array([[0.0, 4.0, 0.0]] * 10)
    labels = np.array([1] * 6 + [0] * 3 + [2])
    temperature, unknown_offset = licences._calibrate(logits, labels)
    assert 2 <= temperature <= 2.5 and unknown_offset == 1


def test_detects_licences_in_held_out_documents(spark, licence_model, large_corpus):
    family_by_pattern = {
        "GNU": "gpl",
        "MIT Lic": "mit",
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
    }
    family_by_pattern["rights reserved"] = "proprietary"
    docs_df = tables.documents(spark, large_corpus).filter("doc_id >= 8000")
    rows = (
        licences.scan_licences(docs_df, licence_model)
        .select("text", "licences")
        .collect()
    )
    expected = [
        sorted(
            family
            for pattern, family in family_by_pattern.items()
            if re.search(pattern, row.text)
        )
        for row in rows
    ]
    assert sum(map(bool, expected)) > 40
    assert sum(row.licences != families for row, families in zip(rows, expected)) <= 1
