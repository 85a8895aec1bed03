"""Tests for sequence packing: patterns built from length histograms and the text-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.pack_patterns import shortest_pack_first, slots
from lakeferry.llm.packing import assemble_sequences, pack_documents
from lakeferry.llm.queries import packed_pieces
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    read_records,
)
from tests.support import count_rows_by_value


def count_layouts(patterns) -> Counter:
    layout_counts = Counter()
    for pattern in patterns:
        layout_counts[tuple(part.length for part in pattern.parts)] += pattern.count
    return layout_counts


def sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's length, asserting that IDs are consecutive from 0 and pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    assert all(
        piece.sequence_length == end_offsets[piece.sequence_id] for piece in pieces
    )
    return list(end_offsets.values())


def test_assigns_longest_chunks_first_to_shortest_pack():
    patterns = shortest_pack_first(
        {7: 100, 6: 100, 3: 150, 1: 20}, capacity=10, max_padding=0.5
    )
    assert count_layouts(patterns) == {(6, 3): 100, (7, 3): 50, (7, 1): 20, (7,): 30}


def test_splits_chunks_only_when_padding_exceeds_limit():
    assert count_layouts(shortest_pack_first({6: 1000}, 10, max_padding=0.5)) == {
        (6,): 1000
    }
    assert count_layouts(shortest_pack_first({6: 1000}, 10, max_padding=0)) == {
        (6, 4): 400,
        (6, 2, 2): 200,
    }


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 12)),
    st.sampled_from([0, 0.1, 0.9]),
)
def test_assigns_every_token_a_unique_position(histogram, max_padding):
    placements = [
        (
            (
                slot["chunk_length"],
                slot["first_rank"] + sequence_index,
                slot["skip"] + token,
            ),
            slot,
            sequence_index,
            token,
        )
        for slot in slots(shortest_pack_first(histogram, 16, max_padding))
        for sequence_index in range(slot["sequences"])
        for token in range(slot["length"])
    ]
    expected = [
        (size, rank, token)
        for size in histogram
        for rank in range(histogram[size])
        for token in range(size)
    ]
    positions = {
        (slot["first_sequence"] + sequence_index, slot["offset"] + token)
        for _, slot, sequence_index, token in placements
    }
    assert sorted(token for token, *_ in placements) == sorted(expected)
    assert len(positions) == len(expected) and all(
        offset < 16 for _, offset in positions
    )


def test_pattern_count_stays_bounded_as_chunk_count_grows():
    histograms = (
        np.random.default_rng(1).integers(1, max_count, 2048).tolist()
        for max_count in (10**6, 10**12)
    )
    n_patterns_small, n_patterns_large = (
        len(shortest_pack_first(dict(enumerate(counts, 1)), 2048, max_padding=0))
        for counts in histograms
    )
    assert n_patterns_large < 1.1 * n_patterns_small < 10_000


def test_packs_every_token_of_edge_case_rows_exactly_once(
    spark, tokenizer_path, encode
):
    pieces = pack_documents(
        make_documents_df(spark, make_edge_case_records()),
        tokenizer_path,
        end_id=1,
        capacity=300,
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (record["doc_id"], [*encode(record["text"]), 1])
        for record in make_edge_case_records()
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) <= 300


def test_splits_equal_length_documents_to_fit_regardless_of_row_order(
    spark, tokenizer_path, like_a_large_lake
):
    records = make_records(["a b c d e"] * 100)
    forward_df, reversed_df = (
        pack_documents(
            make_documents_df(spark, rows), tokenizer_path, end_id=1, capacity=10
        )
        for rows in (records, records[::-1])
    )
    assert sequence_lengths(forward_df.collect()) == [10] * 60
    assert count_rows_by_value(forward_df) == count_rows_by_value(reversed_df)


def test_pads_sequence_unless_length_is_power_of_two(spark, tokenizer_path, encode):
    texts = ["a b c d e f g", "h i j k l m", "n o p q"]
    pieces_df = pack_documents(
        make_documents_df(spark, make_records(texts)),
        tokenizer_path,
        end_id=1,
        capacity=13,
        max_padding=0.5,
    )
    short_sequence, long_sequence = (
        assemble_sequences(pieces_df, pad_id=7, capacity=13)
        .sort("sequence_length")
        .collect()
    )
    first_ids, second_ids, third_ids = ([*encode(text), 1] for text in texts)
    assert (
        np.frombuffer(short_sequence.ids, "<u4").tolist(),
        short_sequence.offsets,
        long_sequence.offsets,
    ) == (first_ids, [0], [0, 7])
    assert np.frombuffer(long_sequence.ids, "<u4").tolist() == [
        *second_ids,
        *third_ids,
        7,
    ]


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16, 2**32 - 1])
def test_token_ids_round_trip_across_uint16_boundary(
    spark, tokenizer_path, encode, end_id
):
    text = "zebra <|endoftext|>"
    (piece,) = pack_documents(
        make_documents_df(spark, make_records([text])), tokenizer_path, end_id=end_id
    ).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*encode(text), end_id]


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert pack_documents(
        make_documents_df(spark, []), tokenizer_path, end_id=1
    ).isEmpty()


def test_job_packs_every_document_with_low_padding(spark, sample_dir, encode):
    token_ids_by_doc = {
        record["doc_id"]: [*encode(record["text"]), 1]
        for record in read_records(sample_dir)
    }
    pieces = packed_pieces(spark, sample_dir).sort("doc_id", "start").collect()
    packed_lengths = Counter()
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_lengths[piece.doc_id],
            zlib.crc32(expected_ids),
        )
        packed_lengths[piece.doc_id] += piece.length
    lengths = sequence_lengths(pieces)
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(lengths) <= 2048 and sum(lengths) >= 0.995 * 2048 * len(lengths)
