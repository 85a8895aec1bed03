"""Tests for language identification: codewords, decoding and accuracy on unseen documents."""

import zlib

import numpy as np
import pytest

from lakeferry.llm.language_id import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from lakeferry.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    read_records,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    labelled_records = [
        record
        for index, language in enumerate(SYLLABLES)
        for record in make_records(
            [generate_text(seed, 80, language) for seed in range(40)],
            100 * index,
            lang=language,
        )
    ]
    return fit_language_model(
        make_documents_df(spark, labelled_records + make_edge_case_records()),
        rows_per_language=20,
    )


@pytest.mark.parametrize(
    ("languages", "wrong_bits"), [(4, 1), (6, 7), (30, 6), (200, 9)]
)
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codebook = codewords(languages)
    model = LanguageModel([], codebook, np.zeros(0), np.ones(codebook.shape))
    flip_mask = np.random.default_rng(1).permuted(
        np.tile(np.arange(codebook.shape[1]) < wrong_bits, (languages, 1)), axis=1
    )
    assert model.distances(np.where(flip_mask, -codebook, codebook)).argmin(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_weights_bits_by_per_language_reliability():
    codebook = np.array([[1, 1, 1], [-1, -1, -1]])
    outputs = np.array([[1, -1, -1]])
    for bit_weights, expected_index in ([1 / 3] * 3, 1), ([0.9, 0.05, 0.05], 0):
        model = LanguageModel(
            [], codebook, np.zeros(0), np.array([bit_weights, [1 / 3] * 3])
        )
        assert model.distances(outputs).argmin() == expected_index


def test_classifies_unseen_texts_and_flags_mixed_language_as_ambiguous(spark, model):
    texts = [
        *(generate_text(99, 6, language).upper() for language in SYLLABLES),
        f"{generate_text(99, 55)} {generate_text(99, 50, 'south')}",
    ]
    *monolingual_rows, mixed_row = (
        identify_languages(
            make_documents_df(spark, make_records(texts, lang="wrong")), model
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in monolingual_rows] == [
        (language, False) for language in SYLLABLES
    ]
    assert mixed_row.ambiguous and {mixed_row.lang_pred, mixed_row.runner_up} == {
        "north",
        "south",
    }


def test_edge_cases_yield_one_row_per_input_row(spark, model):
    rows = identify_languages(
        make_documents_df(spark, make_edge_case_records()), model
    ).collect()
    assert len(rows) == len(make_edge_case_records())
    assert sorted(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    ) == [(doc_id, 0) for doc_id in (9000, 9001, 9002, 9003)]
    assert {
        row.lang_pred for row in rows if row.doc_id is None or row.doc_id >= 9009
    } == {"north"}
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_fewer_than_two_training_languages(spark):
    single_doc_df = make_documents_df(spark, make_records(["word"]))
    empty_df = make_documents_df(spark, [])
    assert to_sorted_tuples(
        identify_languages(single_doc_df, fit_language_model(single_doc_df)),
        "lang_pred",
        "score",
    ) == [("north", 1)]
    assert to_sorted_tuples(
        identify_languages(single_doc_df, fit_language_model(empty_df)),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(empty_df, fit_language_model(empty_df)).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        record["doc_id"]: record["lang"] for record in read_records(sample_dir)
    }
    rows = document_languages(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels)
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )
