"""Tests for individual corpus pipeline stages on edge-case input, and for the end-to-end run."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
)
from tests.support import count_rows_by_value

ORIGINAL_TEXT = generate_text(0, 200)
RECORDS = [
    *make_records(
        [ORIGINAL_TEXT, ORIGINAL_TEXT.replace(" ", "  ", 1), f"{ORIGINAL_TEXT} ka"]
    ),
    *make_records([generate_text(seed) for seed in range(1, 41)], 10),
    *make_edge_case_records(),
]
ALL_IDS = Counter(record["doc_id"] for record in RECORDS)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_low_quality, range(9000, 9009)),
        (corpus_pipeline.drop_exact_copies, [0, 9000, 9001, 9101]),
        (corpus_pipeline.drop_near_copies, [1, 2, 9001, 9002, 9101]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(spark, stage, dropped):
    docs = make_documents_df(spark, RECORDS)
    filtered = stage(spark, docs, "").toArrow()
    assert filtered.column_names == docs.columns and count_rows_by_value(
        filtered
    ) <= count_rows_by_value(docs)
    assert ALL_IDS - Counter(filtered["doc_id"].to_pylist()) == Counter(dropped)


def test_mix_sources_downsamples_dominant_source(spark):
    texts = [generate_text(seed, 5) for seed in range(1000)]
    docs = make_documents_df(
        spark,
        make_records(texts[:900], source="hot")
        + make_records(texts[900:], 900, source=None),
    )
    sampled = corpus_pipeline.mix_sources(spark, docs, "").toArrow()
    source_counts = Counter(sampled["source"].to_pylist())
    assert count_rows_by_value(sampled) <= count_rows_by_value(docs)
    assert source_counts["hot"] / source_counts[None] == pytest.approx(9**0.7, rel=0.15)


@pytest.mark.parametrize("records", [RECORDS, []], ids=["odd rows", "no rows"])
def test_run_packs_complete_documents_that_pass_all_stages(
    spark, tmp_path, encode, records
):
    make_documents_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    token_counts = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert (
        not token_counts.keys() & {0, 2, *range(9000, 9009)}
        and len(token_counts) >= len(records) / 2
    )
    for record in records:
        if record["doc_id"] in token_counts.keys() - {9102}:
            assert token_counts[record["doc_id"]] == len(encode(record["text"])) + 1
