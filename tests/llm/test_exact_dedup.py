"""Tests for exact deduplication: chunking, duplicate verification and canonical row selection."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from lakeferry.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    content_defined_chunks,
    find_exact_duplicates,
)
from lakeferry.llm.queries import EXACT_COPIES_SQL, exact_duplicates
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, to_sorted_tuples


def collect_chunks(spark, *texts: str) -> list[list[str]]:
    chunks = content_defined_chunks(col("text").cast("binary"))
    return [
        doc_chunks
        for (doc_chunks,) in make_documents_df(spark, make_records(texts))
        .select(chunks)
        .collect()
    ]


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = "".join(random.Random(1).choices("abcdefghijklmnopé漢", k=40_000))
    texts = [text, f"inserted{text}", "a" * 20_000, ""]
    chunk_lists = collect_chunks(spark, *texts)
    assert [
        "".join(chunks).encode("latin-1").decode() for chunks in chunk_lists
    ] == texts
    assert (
        len(chunk_lists[0]) > 30 and len(set(chunk_lists[0]) - set(chunk_lists[1])) <= 2
    )
    assert max(map(len, chunk_lists[2])) == MAX_CHUNK_BYTES


@pytest.mark.parametrize(
    "fingerprint_bits", [64, 1], ids=["no collisions", "nothing but collisions"]
)
def test_duplicates_require_same_chunks_in_same_order(
    spark, like_a_large_lake, fingerprint_bits
):
    ((first, second, *_),) = collect_chunks(
        spark, "".join(random.Random(2).choices("abcdefgh", k=9000))
    )
    texts = [
        first + second,
        second + first,
        f"{first} {second}",
        first + second * 2,
        f"{first}\n{second}",
        "A",
        "a",
    ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, make_records(texts)), fingerprint_bits=fingerprint_bits
    )
    assert to_sorted_tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (0, 2, 3, False),
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 2, 3, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_handles_edge_case_records_and_empty_input(spark):
    records = [*make_edge_case_records(), *make_records([generate_text(-6)], 9200)]
    rows = find_exact_duplicates(make_documents_df(spark, records)).collect()
    assert {
        (row.doc_id, row.keep_id, row.group_size, row.n_rows)
        for row in rows
        if row.group_size > 1
    } == {
        (9000, 9002, 3, 1),
        (9001, 9002, 3, 1),
        (9002, 9002, 3, 1),
        (9101, 9101, 2, 2),
        (9200, 9200, 2, 1),
        (None, 9200, 2, 1),
    }
    assert {(row.doc_id, row.text_sha256) for row in rows} == {
        (
            record["doc_id"],
            hashlib.sha256(
                "".join(split_on_whitespace(record["text"])).encode()
            ).hexdigest(),
        )
        for record in records
    }
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), sample_dir, EXACT_COPIES_SQL
    )
