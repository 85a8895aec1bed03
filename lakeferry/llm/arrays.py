"""Vectorized word and n-gram helpers that represent batches of texts as flat arrays. These run on executors.

Each flat array is paired with ``offsets``: the values for text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Sentinel marking the start and end of each text. This byte never occurs in valid UTF-8.
BOUNDARY_BYTE = b"\xff"

# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into a ``vocabulary`` of distinct words."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Dictionary-encode the non-empty strings in each list."""
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, deterministic across tasks."""
        lowercase_vocab = pc.utf8_lower(self.vocabulary).to_numpy(zero_copy_only=False)
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(word.encode()) for word in lowercase_vocab),
            np.uint64,
        )[self.ids]

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up the value for each word occurrence, given one value per vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.ids]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's values along the first axis. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_segments = np.flatnonzero(np.diff(offsets))
    result[non_empty_segments] = np.add.reduceat(
        values, offsets[non_empty_segments], dtype=dtype
    )
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    for _ in range(2):
        values = values * GOLDEN_RATIO_64
        values ^= values >> np.uint64(32)
    return values


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sliding-window hashes, with offsets. A text shorter than ``window_size`` yields one window."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, window_size))
    padded = np.zeros(padded_offsets[-1] + window_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    combined = np.full(padded_offsets[-1], window_size, np.uint64)
    for shift in range(window_size):
        combined = mix64(combined + padded[shift : shift - window_size])
    window_counts = np.maximum(lengths - window_size + 1, 1)
    return combined[
        concat_ranges(padded_offsets[:-1], window_counts)
    ], lengths_to_offsets(window_counts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, with offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each text's values."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_ngrams(
    texts: pa.Array, ngram_size: int, part_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all byte n-grams (1 to 7 bytes) as little-endian integers, padding each text with ``BOUNDARY_BYTE``.

    N-grams are yielded in chunks of ``part_size`` to limit memory use on long texts, each with offsets for all texts.
    """
    padding = BOUNDARY_BYTE * (ngram_size - 1)
    data, offsets = flatten_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, padding)
    )
    data = np.concatenate([data, np.frombuffer(BOUNDARY_BYTE * 8, np.uint8)])
    sliding_windows = np.ndarray(offsets[-1], "<u8", data, strides=(1,))
    for start in range(0, len(sliding_windows), part_size):
        ngrams = sliding_windows[start : start + part_size] & np.uint64(
            256**ngram_size - 1
        )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))
