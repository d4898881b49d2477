"""Test the license scanner on notices not seen in training. All texts and copyright holders are fictional."""

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import get_data_dir, get_physical_plan, rows_of
from tillwatch.llm import queries
from tillwatch.llm.licenses import UNKNOWN, scan_licenses, train_license_model

EXPECTED_LICENSES_BY_TEXT = {
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");\n# you may not use this file': [
        "Apache"
    ],
    "Copyright 2031 Quill & Sons. ALL RIGHTS RESERVED": ["Proprietary"],
    "Quillkit is released under the MIT license, see the file COPYING.": ["MIT"],
    "Permission is hereby granted, free of charge, to any person obtaining\n"
    "a copy of this software and its docs": ["MIT"],
    "Quillkit is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public"
    " License as published by\nthe Free Software Foundation, either version 3 or any later one.": [
        "GPL"
    ],
    "The parser is licensed under the GNU Lesser General Public License.": ["LGPL"],
    "The server is licensed under the GNU Affero General Public License.": ["AGPL"],
    "Photos are licensed under CC BY 4.0.\r\nThe text is licensed under CC BY-SA 4.0.": [
        "CC-BY",
        "CC-BY-SA",
    ],
    f"{random_text(0, 20_000)}.\nLicensed under CC BY-NC 3.0.": ["CC-BY-NC"],
    "His fishing license expired, so the boat was not released under any terms.": [],
    "MIT researchers released a general study of public software.": [],
    "Licensed under the Quill Community Agreement.": [],
    "Reserved rights, all of them, were discussed under the Apache flag.": [],
}
# Phrases used in the sample corpus's license notices.
SAMPLE_LICENSE_PHRASES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public License",
    "MIT": "MIT License",
    "Proprietary": "All rights reserved",
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def test_classifies_notices_and_marks_lookalikes_unknown(spark, model):
    results = (
        scan_licenses(
            create_documents_df(spark, enumerate(EXPECTED_LICENSES_BY_TEXT)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in results] == list(EXPECTED_LICENSES_BY_TEXT.values())
    assert all(row.license in (row.licenses or [UNKNOWN]) for row in results)


def test_prediction_requires_template_match(spark, model):
    docs_df = create_documents_df(spark, [(1, "Intro.\nLicensed under CC BY-NC 3.0.")])
    [row] = scan_licenses(docs_df, model, least_match=1).collect()
    assert [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ] == [(1, "CC-BY-NC", False)]
    assert row.license == UNKNOWN


def test_sample_corpus_scan_agrees_with_phrase_search(spark):
    scanned_df = queries.license_scan(spark, get_data_dir("sf0.01"))
    assert_native_plan(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    expected = {
        (doc_id, family)
        for doc_id, text in rows
        for family, phrase in SAMPLE_LICENSE_PHRASES.items()
        if phrase in text
    }
    license_rows = rows_of(scanned_df.select("doc_id", "licenses"))
    actual = {
        (doc_id, family)
        for doc_id, families in license_rows
        for family in families.split(",")
        if family
    }
    assert len(actual ^ expected) <= 0.05 * len(expected)


def test_handles_edge_cases_and_empty_input(spark, model):
    assert [
        row.findings
        for row in scan_licenses(
            create_documents_df(spark, EDGE_CASE_ROWS), model
        ).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert scan_licenses(create_documents_df(spark, []), model).collect() == []
