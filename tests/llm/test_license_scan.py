"""Tests for the license scan against a naive phrase search and on paraphrased notices."""

import re

from lakeferry.llm.license_scan import scan_licenses
from lakeferry.llm.license_templates import NOTICES
from lakeferry.llm.queries import document_licenses
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    read_records,
)
from tests.support import get_executed_plan, to_sorted_tuples

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
TRICKY_TEXTS = [
    "CC BY cc-by\ncc_BY cc cc by by",
    "All... RIGHTS\treserved; general public license",
    "general public licenses; all rights are reserved; reserved rights all; by cc",
    "cc\N{NO-BREAK SPACE}by, écc by, cc byé, general publİc license",
    "by",
    "rights reserved",
    "general public",
    "cc by " * 3000,
]

# Synthetic notice variants mapped to their expected labels.
LICENSE_PARAPHRASES = {
    "This code is published under the MIT license.": ["mit"],
    "Apache License 2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 1.1": [],
    "Permission is hereby granted, free of charge, to any person or firm obtaining a copy of this library and "
    'associated documentation files (the "Library"), to deal in the Library without restriction': [
        "mit"
    ],
    "Permission is hereby granted, for a fee, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction': [],
    "mit dem Rad, and much later a word on the license that was released": [],
}


def plain_scan(record: dict) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (record["text"] or "").encode().lower().decode(),
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        record["doc_id"],
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_naive_search_for_base_phrases(spark, sample_dir, tmp_path):
    records = [
        *read_records(sample_dir),
        *make_records(TRICKY_TEXTS, 5000),
        *make_edge_case_records(),
    ]
    make_documents_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_licenses(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in rows), key=repr) == sorted(
        map(plain_scan, records), key=repr
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_locates_every_notice_in_separate_and_combined_documents(spark):
    texts = [
        f"{generate_text(index, 30)} {notice.text} {generate_text(0, 5)}"
        for index, notice in enumerate(NOTICES)
    ]
    *single_notice_rows, combined_row = scan_licenses(
        make_documents_df(spark, make_records([*texts, " ".join(texts)])), NOTICES
    ).collect()
    for index, row in enumerate(single_notice_rows):
        assert (30, index, NOTICES[index].label, 1) in row.matches
    assert {match.template for match in combined_row.matches} == set(
        range(len(NOTICES))
    )


def test_matches_paraphrased_notice_only_if_key_phrases_are_intact(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, make_records(list(LICENSE_PARAPHRASES)))
    )
    assert [
        labels for _, labels in to_sorted_tuples(scanned_df, "doc_id", "matches.label")
    ] == list(LICENSE_PARAPHRASES.values())
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
