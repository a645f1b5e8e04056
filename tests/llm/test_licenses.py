"""Test license detection on notices injected into synthetic text."""

import random
import textwrap

import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, random_text
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate
from tillroll.llm.licenses import scan_licenses


def scan(spark, texts, **kwargs):
    results = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), **kwargs
    ).collect()
    return sorted(results, key=lambda row: row.doc_id)


@pytest.mark.parametrize("surrounding_words", [0, 12, 400])
def test_each_template_matches_only_its_own_license(spark, surrounding_words):
    rng = random.Random(1)
    texts = [
        "\n# ".join(
            [random_text(rng, surrounding_words), *textwrap.wrap(template.text, 50)]
        )
        + f"\n{random_text(rng, surrounding_words)}"
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, scan(spark, texts), strict=True):
        assert [(f.license, f.similarity) for f in row.findings] == [
            (template.license, 1)
        ]
        (finding,) = row.findings
        assert finding.saved_bytes > 0 and finding.differences == []
        assert row.text[finding.start : finding.end].startswith(template.text[:8])


@pytest.mark.parametrize(
    ("license", "notice"),
    [
        ("MIT", "Released under the MIT License"),
        ("All-Rights-Reserved", "All rights reserved"),
    ],
)
def test_detects_short_notices_in_any_document(
    spark, larger_sample_dir, license, notice
):
    docs = spark.read.parquet(f"{larger_sample_dir}/documents.parquet").dropna(
        subset="text"
    )
    texts, starts = [], []
    for row in docs.collect():
        lines = row.text.split("\n")
        for position in (len(lines) // 2, len(lines)):
            texts.append(
                "\n".join([*lines[:position], f"{notice}.", *lines[position:]])
            )
            starts.append(sum(len(line) + 1 for line in lines[:position]))
    missed_ids = [
        row.doc_id
        for start, row in zip(starts, scan(spark, texts), strict=True)
        if (license, start, 1)
        not in [(f.license, f.start, f.similarity) for f in row.findings]
    ]
    assert texts and missed_ids == []


def test_reports_differences_from_template(spark):
    modified_text = (
        TEMPLATES[0]
        .text.replace("free of charge", "for a fee")
        .replace("sublicense, ", "")
    )
    (row,) = scan(spark, [modified_text.replace("any person", "any natural person")])
    (finding,) = row.findings
    assert finding.license == "MIT" and 0.9 < finding.similarity < 1
    assert list(map(tuple, finding.differences)) == [
        ("free of charge", "for a fee"),
        ("", "natural"),
        ("sublicense", ""),
    ]


def test_edge_cases(spark):
    two_notices = "İ Released under the MIT Licence. All rights reserved."
    cases = [
        *(
            (None, []),
            ("", []),
            ("All animal rights groups want a fishing license.", []),
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        (two_notices, ["Released under the MIT Licence", "All rights reserved"]),
        (two_notices, ["Released under the MIT Licence", "All rights reserved"]),
        (
            f"{random_text(random.Random(2), 300_000)} ALL RIGHTS RESERVED",
            ["ALL RIGHTS RESERVED"],
        ),
        ("All rights reserved. " * 300, ["All rights reserved"] * 300),
    ]
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text, _ in cases])
    )
    results = scan_licenses(docs).collect()
    actual = [
        (row.text, [row.text[f.start : f.end] for f in row.findings]) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    assert ["All-Rights-Reserved", "MIT"] in [row.licenses for row in results]
    corpus.assert_conflicting_columns_preserved(results)


def test_custom_templates_require_a_cue_keyword(spark):
    custom_templates = [
        LicenseTemplate(
            "House", "Shared under the house terms of Balaro, edition 7.", "Balaro 7"
        )
    ]
    with pytest.raises(ValueError, match="no cue"):
        scan(spark, [], templates=custom_templates)
    assert scan(
        spark, [custom_templates[0].text], templates=custom_templates, cues=["terms"]
    )[0].licenses == ["House"]


def test_empty_table(spark):
    assert scan(spark, []) == []
