"""Quality filters: count-based rules reject short or repetitive documents, and perplexity bands reject outliers.

Perplexity is computed with a per-language n-gram model trained on all distinct texts. Values far above the language's
median indicate gibberish or symbol-heavy text; values far below it indicate machine-generated filler.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm.arrays import (
    EncodedWords,
    flatten_bytes,
    segment_ids,
    mix64,
    segment_sums,
    window_hashes,
)
from lakeferry.llm.documents import ROW_KEY, row_key, sanitize_text
from lakeferry.llm.kneser_ney import NgramModel, fit_kneser_ney
from lakeferry.llm.tasks import map_texts
from lakeferry.operators.skew import LookupTable, lookup_join
from lakeferry.workspace import materialize

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The "marks" column holds the MinHash values of a text's word shingles. Near-duplicates almost always share one.
NUM_MINHASHES = 4
SHINGLE_WORDS = 5

# A MinHash value is frequent when at least this fraction of a language's distinct texts share it.
FREQUENT_MINHASH_FRACTION = 0.01


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    A language's lower bound is ``lowest_ratio`` times its median bits per word. On a log scale, the upper bound is
    the median plus ``spreads`` times the distance to the nearer quartile, so outliers on one side cannot widen it.
    The upper bound is clamped between ``highest_ratio`` and ``widest_ratio`` times the median.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 4.0
    lowest_ratio: float = 0.4
    highest_ratio: float = 1.25
    widest_ratio: float = 2.0


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), **model_options: int
) -> DataFrame:
    """Return each input row's counts, perplexity, per-language perplexity band and ``kept`` flag.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` words in repeated trigrams. ``base_failed`` flags too few words or too many repeated words.
    ``bits_per_word`` is the log2 perplexity per word containing a letter or digit; it must be between ``lower_bits``
    and ``upper_bits``. The bands are computed from all documents that pass the count-based rules.
    The model memorises large near-duplicate clusters, so their low perplexity does not reflect quality. Their
    ``lower_bits`` is set to 0, which leaves them to deduplication instead of rejecting the whole cluster.

    Null text is treated as empty and fails. Rows with a null ``lang`` are treated as a separate language. Duplicate
    texts count once in their language's model and band, and get the same result; ids may be null or duplicated.
    ``model_options`` are passed to ``fit_kneser_ney``.
    """
    source = xxhash64("source" if "source" in docs.columns else lit(None)).alias(
        "source"
    )
    df = docs.select(
        row_key(docs), xxhash64("lang").alias("label"), source, sanitize_text()
    )
    df = df.withColumn("digest", xxhash64("label", "text"))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = _score_texts(df, fit_kneser_ney(_deduplicate_texts(df), **model_options))
    scored = materialize(
        scored.withColumn(
            "base_failed", (col("n_words") < rules.min_words) | too_repetitive
        )
    )
    with_bands = lookup_join(
        scored,
        _compute_perplexity_bands(scored.filter(~col("base_failed")), rules),
        ["label"],
        "left",
    )
    lower_bits = when(arrays_overlap("marks", "crowd_marks"), 0.0).otherwise(
        col("lower_bits")
    )
    in_band = col("bits_per_word").between(col("lower_bits"), col("upper_bits"))
    return with_bands.withColumn("lower_bits", lower_bits).select(
        f"{ROW_KEY}.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        "bits_per_word",
        "lower_bits",
        "upper_bits",
        ROW_KEY,
    )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate on ``label`` and ``text``. Only texts with a duplicate ``digest`` are shuffled and compared."""
    duplicate_digests = LookupTable(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique, duplicates = (
        duplicate_digests.join(df, ["digest"], how).select("label", "text")
        for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct())


def _score_texts(df: DataFrame, model: NgramModel) -> DataFrame:
    """Compute counts and perplexity for every text in one pass, adding the bits for rare n-grams with a join."""
    frequent_ngrams = model.frequent

    def score_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        words = EncodedWords.of(batch["text"])
        return [
            *_compute_text_stats(texts, words),
            _compute_minhashes(words),
            *frequent_ngrams.look_up(texts, batch["label"].to_numpy()),
        ]

    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema += ", n_spelled long, marks array<long>, bits double, rare array<long>"
    stats = materialize(
        map_texts(df, score_batch, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_ngrams = stats.select("row", "label", explode("rare").alias("key")).join(
        model.rare, ["label", "key"]
    )
    rare_bits = rare_ngrams.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    bits_per_word = (col("bits") + coalesce("rare_bits", lit(0))) / greatest(
        "n_spelled", lit(1)
    )
    scored = stats.join(rare_bits, "row", "left").withColumn(
        "bits_per_word", bits_per_word
    )
    return scored.select(
        ROW_KEY, "label", "source", "digest", "marks", *COUNT_COLUMNS, "bits_per_word"
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's band, counting exact and near-duplicates once, and its frequent MinHash values."""
    deduplicated = texts = materialize(_deduplicate_by_key(scored, col("digest")))
    for minhash_idx in range(NUM_MINHASHES):
        deduplicated = _deduplicate_by_key(deduplicated, col("marks")[minhash_idx])
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    margin = rules.spreads * least(median - q1, q3 - median)
    clamped_margin = greatest(
        least(margin, lit(math.log(rules.widest_ratio))),
        lit(math.log(rules.highest_ratio)),
    )
    bounds = {
        "lower_bits": rules.lowest_ratio * exp(median),
        "upper_bits": exp(median + clamped_margin),
    }
    return (
        _compute_weighted_quartiles(deduplicated)
        .withColumns(bounds)
        .drop("quartiles")
        .join(_find_frequent_minhashes(texts), "label", "left")
    )


def _deduplicate_by_key(texts: DataFrame, key: Column) -> DataFrame:
    """Keep the text with the smallest ``digest`` per language and ``key``, so the score does not bias the choice."""
    first = F.min(struct("digest", "source", "marks", "bits_per_word")).alias("first")
    return texts.groupBy("label", key).agg(first).select("label", "first.*")


def _compute_weighted_quartiles(texts: DataFrame) -> DataFrame:
    """Compute each language's ``quartiles`` of log bits per word.

    Each source is weighted by the square root of its text count to limit the influence of high-volume sources.
    """
    # Rounded logarithms have low cardinality, so exact quantiles need only a small histogram per language.
    histogram = texts.groupBy(
        "label", "source", F.round(log("bits_per_word"), 3).alias("log_bits")
    ).count()
    source_total = F.sum("count").over(Window.partitionBy("label", "source"))
    weighted = histogram.withColumn(
        "thousandths", ceil(1000 * col("count") / sqrt(source_total))
    )
    quartiles = percentile("log_bits", [0.25, 0.5, 0.75], col("thousandths"))
    return weighted.groupBy("label").agg(quartiles.alias("quartiles"))


def _find_frequent_minhashes(texts: DataFrame) -> DataFrame:
    """Return the frequent MinHash values (``crowd_marks``) of each language that has any.

    There are at most ``NUM_MINHASHES / FREQUENT_MINHASH_FRACTION`` per language.
    """
    shared = (
        texts.select("label", explode("marks").alias("mark"))
        .groupBy("label", "mark")
        .count()
        .filter("count > 1")
    )
    with_totals = lookup_join(
        shared, texts.groupBy("label").agg(count("*").alias("texts")), ["label"]
    )
    frequent = with_totals.filter(
        col("count") >= FREQUENT_MINHASH_FRACTION * col("texts")
    )
    return frequent.groupBy("label").agg(collect_list("mark").alias("crowd_marks"))


def _compute_minhashes(words: EncodedWords) -> pa.ListArray:
    shingles, offsets = window_hashes(words.hashes(), words.offsets, SHINGLE_WORDS)
    minhashes = [
        np.minimum.reduceat(mix64(shingles + np.uint64(seed)), offsets[:-1])
        for seed in range(NUM_MINHASHES)
    ]
    return pa.ListArray.from_arrays(
        NUM_MINHASHES * np.arange(len(offsets)),
        np.column_stack(minhashes).ravel().view(np.int64),
    )


def _compute_text_stats(texts: pa.Array, words: EncodedWords) -> list[np.ndarray]:
    """Compute each text's ``COUNT_COLUMNS`` and its number of words containing a letter or digit."""
    data, byte_offsets = flatten_bytes(texts)
    return [
        np.diff(words.offsets),
        segment_sums(words.each(pc.utf8_length(words.vocabulary)), words.offsets),
        np.diff(np.searchsorted(np.flatnonzero(IS_SYMBOL[data]), byte_offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        segment_sums(
            words.each(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]")),
            words.offsets,
        ),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    has_word = ~lines.each(pc.ascii_is_space(lines.vocabulary))
    keys = np.sort((lines.ids * len(texts) + segment_ids(lines.offsets))[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count each text's words in repeated trigrams. Bigrams are encoded first to get collision-free trigram ids."""
    vocab_size = len(words.vocabulary)
    doc_idx = segment_ids(words.offsets)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    bigrams = _dictionary_encode(words.ids[starts] * vocab_size + words.ids[starts + 1])
    trigrams = _dictionary_encode(
        _dictionary_encode(doc_idx[starts] * len(starts) + bigrams) * vocab_size
        + words.ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(doc_idx), bool)
    for shift in range(3):
        is_repeated[repeated_starts + shift] = True
    return segment_sums(is_repeated, words.offsets)


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
