"""Encode texts to token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakeferry.llm.arrays import EncodedWords, lengths_to_offsets, concat_ranges

# Size limit of an encoder's word cache, in tokens (about 90 MB).
MAX_REMEMBERED_TOKENS = 2_400_000

# Covers words at the start of a text, after every kind of whitespace, and next to digits and punctuation.
PROBE = " It's  Two\twords,\n\n12 3 .\r\n! CAFÉ?!\x0bx'\x0c'll "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def get_max_token_id(path: str) -> int:
    return max(Tokenizer.from_file(path).get_vocab().values())


def make_broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Wrap ``Encoder.encode`` for use in tasks. The tokenizer file is broadcast, so executors need no local copy."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A worker process reuses its broadcast value across tasks, which preserves the encoder's word cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)

    return encode


class Encoder:
    """Encodes texts without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently, which is verified on
    a probe string. In that case results are cached per word, giving the same ids many times faster. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spellings = self._tokenizer.model, _CharNormalizationTable(
            self._tokenizer
        )
        self._ids_of_ending = lru_cache(4096)(self._ids_of)
        self._entries: dict[str, int] = {}
        self._ids = array("I")
        self._offsets = array("q", [0])

        probe = PROBE + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        marks_word_ends = (
            getattr(self._model, "end_of_word_suffix", None)
            and self._tokenizer.pre_tokenizer
        )
        self._by_word = marks_word_ends and self._ids_of(probe) == [
            *chain(*map(self._ids_of_word, probe.split()))
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with offsets."""
        if not self._by_word:
            ids = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        words = EncodedWords.of(texts)
        cache_indices = self._entries_of(
            words.vocabulary.to_numpy(zero_copy_only=False)
        )
        starts, ends = np.asarray(self._offsets)[[cache_indices, cache_indices + 1]]
        lengths = (ends - starts)[words.ids]
        return (
            np.asarray(self._ids)[concat_ranges(starts[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _entries_of(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, encoding cache misses first. ``words`` must be distinct."""
        if max(len(self._ids), len(self._entries)) > MAX_REMEMBERED_TOKENS:
            self._forget_later_half()
        cache_indices = np.fromiter(map(self._entries.get, words, repeat(-1)), np.int64)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._entries) + np.arange(len(misses))
        self._entries.update(zip(words[misses], cache_indices[misses].tolist()))
        for word in words[misses]:
            self._ids.extend(self._ids_of_word(word))
            self._offsets.append(len(self._ids))
        return cache_indices

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode one word. Alphabetic words go straight to the model, skipping the much slower preprocessing steps."""
        stripped = word.rstrip(string.punctuation)
        normalized = stripped.translate(self._spellings)
        if " " in normalized or not unicodedata.is_normalized("NFC", stripped):
            return self._ids_of(word)
        return [
            token.id for token in self._model.tokenize(normalized)
        ] + self._ids_of_ending(word[len(stripped) :])

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since the words seen first tend to be the most frequent."""
        num_retained = min(
            np.searchsorted(self._offsets, MAX_REMEMBERED_TOKENS // 2) - 1,
            len(self._entries) // 2,
        )
        while len(self._entries) > num_retained:
            self._entries.popitem()
        del self._ids[self._offsets[num_retained] :], self._offsets[num_retained + 1 :]


class _CharNormalizationTable(dict):
    """Maps a code point to its normalized form within a word, or to a space if it is a non-letter or splits words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        normalizer = self._tokenizer.normalizer
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(word) if normalizer else word
        )
        self[code_point] = (
            parts[0][0][1:-1] if word.isalpha() and len(parts) == 1 else " "
        )
        return self[code_point]
