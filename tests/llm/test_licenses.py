"""Tests for the license classifier, including notices not seen in training."""

import pytest

from kerbwatt.llm import queries
from kerbwatt.llm.license_notices import NOTICES
from kerbwatt.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    documents,
    assert_preserved_and_collect,
    edge_case_documents,
    text,
)
from tests.support import sample_dir, collect_sorted

# Synthetic notices and sentences that do not appear in the training templates.
HELD_OUT = {
    "This library is free software, released under the MIT licence.": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY": "MIT",
    "# The code is licensed under the Apache License, Version 2.0 (the 'License')": "Apache",
    "Distributed under the GNU General Public License as published by the foundation.": "GPL",
    "See the GNU Lesser General Public License for more details.": "LGPL",
    "You should have received a copy of the GNU Affero General Public License.": "AGPL",
    "Photo by a neighbour, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "This article is licensed under CC BY-NC 4.0": "CC-BY-NC",
    "The data are licensed under CC BY 4.0.": "CC-BY",
    "Copyright 2020 Example Ltd. All Rights Reserved": "proprietary",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Redistribution and use in source and binary forms are permitted, with or without modification.": "BSD",
    "He lost his license after the general meeting of the public.": "unknown",
    "All tables are reserved tonight.": "unknown",
    "She studied at MIT and was released from her duties.": "unknown",
    "Licensed under the Frobnicator Shared Source License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(queries.read_table(spark, sample_dir("sf0.01")))


def test_classifies_training_and_held_out_notices(spark, model):
    cases = HELD_OUT | {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    docs = documents(
        spark, [f"{text(n, 30)}\n{case}\n{text(-n, 9)}" for n, case in enumerate(cases)]
    )
    actual = collect_sorted(scan_licenses(docs, model), "doc_id", "license", "findings")
    assert dict(zip(cases, (license for _, license, _ in actual))) == cases
    assert all(
        finding.paragraph == 1 and 0.5 <= finding.probability <= 1
        for _, _, findings in actual
        for finding in findings
    )


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, model):
    family_by_phrase = {
        "mit license": "MIT",
        "apache": "Apache",
        "gnu ": "GPL",
        "by-nc": "CC-BY-NC",
        "rights": "proprietary",
    }
    scanned_df = scan_licenses(queries.read_table(spark, sample_dir("sf0.01")), model)
    for doc_text, families in collect_sorted(
        scanned_df, "lower(text)", "filter(findings, f -> f.confirmed).family"
    ):
        assert set(families) == {
            family for phrase, family in family_by_phrase.items() if phrase in doc_text
        }
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = edge_case_documents(spark).selectExpr("*", "'old' AS license")
    assert (
        assert_preserved_and_collect(
            scan_licenses(docs, train_license_model(docs)), "license"
        )
        == ["unknown"] * 12
    )
    empty_df = edge_case_documents(spark, [])
    assert scan_licenses(empty_df, train_license_model(empty_df)).collect() == []
    trailing_notice_df = documents(spark, [f"{text(1, 120_000)} All rights reserved."])
    assert collect_sorted(scan_licenses(trailing_notice_df, model), "license") == [
        ("proprietary",)
    ]
