"""Tests for the array helpers against pure Python references, and for per-task key counting."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import tasks, tokens
from lakeferry.llm.arrays import EncodedWords, byte_ngrams, window_hashes
from lakeferry.llm.tokens import Encoder, resolve_tokenizer_path
from lakeferry.sources.literals import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_on_whitespace

given_short_texts = given(
    st.lists(st.text("abA é\n\t\x85", max_size=20), min_size=1, max_size=5)
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def split_by_offsets(values, offsets) -> list[list]:
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


def reference_ngrams(text: str, order: int) -> list[int]:
    padded = b"\xff" * (order - 1) + text.encode() + b"\xff" * (order - 1)
    return [
        int.from_bytes(padded[start : start + order], "little")
        for start in range(len(padded) - order + 1)
    ]


@deterministic_settings
@given_short_texts
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = EncodedWords.of(pa.array(["left out", *texts])[1:])
    assert split_by_offsets(words.each(words.vocabulary), words.offsets) == [
        split_on_whitespace(text) for text in texts
    ]


@deterministic_settings
@given_short_texts
def test_byte_ngrams_are_independent_of_part_size(texts):
    parts = [
        split_by_offsets(*part) for part in byte_ngrams(pa.array(texts), 3, part_size=7)
    ]
    assert [sum(text_parts, []) for text_parts in zip(*parts)] == [
        reference_ngrams(text, 3) for text in texts
    ]


@deterministic_settings
@given_short_texts
def test_window_hashes_match_iff_windows_are_equal(texts):
    words = EncodedWords.of(pa.array(texts))
    hashes, _ = window_hashes(words.hashes(), words.offsets, 2)
    word_lists = [split_on_whitespace(text.lower()) for text in texts]
    windows = [
        tuple(word_list[start : start + 2])
        for word_list in word_lists
        for start in range(max(len(word_list) - 1, 1))
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_TOKENS", 400)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [""],
        [generate_text(1)],
        [generate_text(2), generate_text(1).upper()],
        EDGE_CASE_TEXTS[1:],
        [generate_text(3, 500, "east")],
        [generate_text(1)],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert split_by_offsets(*encoder.encode(pa.array(texts))) == expected


def test_count_keys_is_exact_when_tasks_flush_early(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_HELD_COUNTS", 300)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1000)
    records = [{"label": seed % 2, "text": generate_text(seed)} for seed in range(20)]
    df = local_rows(spark, records, "label int, text string").coalesce(2)
    counts_df = tasks.count_keys(
        df, lambda texts: (ngrams for ngrams, _ in byte_ngrams(texts, 3))
    )
    expected = Counter(
        (record["label"], key)
        for record in records
        for key in reference_ngrams(record["text"], 3)
    )
    assert {
        (label, key): count for label, key, count in counts_df.collect()
    } == expected
