"""Tests for the quality rules against pure-Python counts and a reference Kneser-Ney model."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from statistics import median

import pytest

from lakeferry.llm.quality_rules import COUNT_COLUMNS, QualityRules, apply_quality_rules
from lakeferry.llm.queries import quality_rule_results
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    read_records,
    split_on_whitespace,
)

# These low-quality examples are synthetic.
LOW_QUALITY_TEXTS = [
    " ".join(
        f"{word}{'#*$%&'[len(word) % 5] * 3}{index}"
        for index, word in enumerate(generate_text(500).split())
    ),
    generate_text(501, 120, "south"),
    "ka ri to " * 40,
    generate_text(502, 49),
]
COUNTING_TEXTS = [
    "a b c a b c",
    "a a a a",
    "a b\nc\n \n \nc\nc\r\na b\nc",
    "a b",
    "c a b",
    "é|<>漢 #",
]
RECORDS = [
    *make_records([generate_text(seed, 50 + seed) for seed in range(100)]),
    *make_records(
        [generate_text(seed, 60, "east") for seed in range(30)], 100, lang="east"
    ),
    *make_records(LOW_QUALITY_TEXTS, 200),
    *make_records(COUNTING_TEXTS, 300),
    *make_edge_case_records(),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    """Apply the rules with a low ``max_array_entries`` so that many n-grams are scored through the join."""
    return apply_quality_rules(
        make_documents_df(spark, RECORDS), order=3, max_array_entries=500
    ).collect()


def plain_counts(record: dict) -> tuple:
    text = record["text"] or ""
    words = split_on_whitespace(record["text"])
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    word_trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(word_trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(word_trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        record["doc_id"],
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def trigrams(text: str | None) -> list[bytes]:
    padded = b"\xff\xff" + (text or "").encode() + b"\xff\xff"
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def build_reference_model(texts: list[str | None]):
    """Return a function giving the interpolated probability of an n-gram's last byte, per the recursive definition."""
    counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        count_of_counts, estimates = Counter(ngram_counts.values()), [0]
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                count
                - (count + 1)
                * ratio
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
        discounts[order] = estimates if min(estimates) > 0 else [0.5, 1, 1.5]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        count = counts[len(ngram)][ngram]
        context_counts = counts_by_context[ngram[:-1]]
        discount, *context_discounts = (
            discounts[len(ngram)][min(n, 3) - 1] for n in (count, *context_counts)
        )
        return (
            count - discount + sum(context_discounts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_counts_match_reference(verdicts):
    actual = Counter(
        tuple(row[name] for name in ("doc_id", *COUNT_COLUMNS, "base_failed"))
        for row in verdicts
    )
    assert actual == Counter(map(plain_counts, RECORDS))


def test_perplexities_match_per_language_reference_model(verdicts):
    models = {
        lang: build_reference_model(
            list({record["text"] or "" for record in RECORDS if record["lang"] == lang})
        )
        for lang in ("north", "east", None)
    }

    def compute_bits_per_word(record: dict) -> float:
        bits = -sum(
            math.log2(models[record["lang"]](ngram))
            for ngram in trigrams(record["text"])
        )
        return bits / max(
            sum(
                any(map(str.isalnum, word))
                for word in split_on_whitespace(record["text"])
            ),
            1,
        )

    expected = sorted(
        (str(record["doc_id"]), compute_bits_per_word(record)) for record in RECORDS
    )
    actual = sorted((str(row.doc_id), row.bits_per_word) for row in verdicts)
    assert [bits for _, bits in actual] == pytest.approx(
        [bits for _, bits in expected], rel=1e-5
    )


def test_keeps_clean_texts_and_rejects_low_quality_texts(verdicts):
    rows_by_id = {row.doc_id: row for row in verdicts}
    assert all(rows_by_id[doc_id].kept for doc_id in (*range(130), 9100, 9101, None))
    assert [
        (rows_by_id[doc_id].base_failed, rows_by_id[doc_id].kept)
        for doc_id in range(200, 204)
    ] == [
        (False, False),
        (False, False),
        (True, False),
        (True, False),
    ]


def test_rejects_text_below_lower_perplexity_bound(spark):
    long_word_texts = [
        " ".join(
            generate_text(seed * 100 + word_index, 4).replace(" ", "")
            for word_index in range(60)
        )
        for seed in range(40)
    ]
    short_word_text = " ".join(
        word for word in generate_text(7, 180).split() if len(word) <= 3
    )
    *clean_rows, outlier_row = (
        apply_quality_rules(
            make_documents_df(spark, make_records([*long_word_texts, short_word_text])),
            order=2,
        )
        .sort("doc_id")
        .collect()
    )
    assert all(row.kept for row in clean_rows)
    assert (
        not outlier_row.base_failed
        and not outlier_row.kept
        and outlier_row.bits_per_word < outlier_row.lower_bits
    )


def test_keeps_clean_text_memorized_by_model(spark, sample_dir):
    records = [record for record in read_records(sample_dir) if record["lang"] == "en"][
        :300
    ]
    near_duplicates = make_records(
        [f"{generate_text(1, 60)} {index}" for index in range(60)], 5000, lang="en"
    )
    rows = apply_quality_rules(
        make_documents_df(spark, records + near_duplicates)
    ).collect()
    duplicate_rows = [row for row in rows if row.doc_id >= 5000]
    median_bits = median(row.bits_per_word for row in rows)
    assert all(
        row.kept and row.bits_per_word < QualityRules.lowest_ratio * median_bits
        for row in duplicate_rows
    )


def verdicts_by_id(spark, records: list[dict]) -> dict:
    return {
        row.doc_id: row
        for row in apply_quality_rules(make_documents_df(spark, records)).collect()
    }


@pytest.fixture(scope="module")
def undisturbed(spark, sample_dir):
    return verdicts_by_id(spark, read_records(sample_dir))


@pytest.fixture(scope="module")
def with_copies(spark, sample_dir, undisturbed):
    """The verdicts when a third of all rows are exact or near copies of one clean text of a small language."""
    records = read_records(sample_dir)
    text = next(
        record["text"]
        for record in records
        if record["lang"] == "es" and undisturbed[record["doc_id"]].kept
    )
    indices = range(len(records) // 2)
    duplicates_by_kind = {
        "exact": [text for _ in indices],
        "near": [f"{text} {index}" for index in indices],
    }
    return {
        kind: verdicts_by_id(spark, records + make_records(texts, 5000, lang="es"))
        for kind, texts in duplicates_by_kind.items()
    }


XFAIL_NEAR_DUPLICATE_BIAS = pytest.mark.xfail(
    strict=True, reason="Near copies all count in the model: borderline junk stays"
)


@pytest.mark.parametrize(
    "kind", ["exact", pytest.param("near", marks=XFAIL_NEAR_DUPLICATE_BIAS)]
)
def test_heavy_duplication_in_low_resource_language_does_not_change_verdicts(
    undisturbed, with_copies, kind
):
    assert [
        doc_id
        for doc_id, row in undisturbed.items()
        if with_copies[kind][doc_id].kept != row.kept
    ] == []


def test_exact_duplicates_do_not_change_perplexities_or_bounds(
    undisturbed, with_copies
):
    for column in ("bits_per_word", "lower_bits", "upper_bits"):
        assert all(
            with_copies["exact"][doc_id][column] == pytest.approx(row[column])
            for doc_id, row in undisturbed.items()
        )


@pytest.mark.parametrize("kind", ["exact", "near"])
def test_keeps_duplicates_without_rejecting_clean_texts(undisturbed, with_copies, kind):
    rejected_ids = {doc_id for doc_id, row in undisturbed.items() if not row.kept}
    assert all(
        row.kept
        for doc_id, row in with_copies[kind].items()
        if doc_id not in rejected_ids
    )


@pytest.mark.parametrize(
    "langs",
    [("en", "de", "fr", "es"), ("es",)],
    ids=["all languages", "a small language"],
)
def test_rejects_single_source_spam_making_up_a_third_of_rows(
    spark, sample_dir, undisturbed, langs
):
    records = read_records(sample_dir)
    rng = random.Random(0)
    clean_records = [record for record in records if undisturbed[record["doc_id"]].kept]
    template_records = rng.choices(
        [record for record in clean_records if record["lang"] in langs],
        k=len(records) // 2,
    )

    # The spam is synthetic: words sampled at random from a clean text, interspersed with symbols.
    def corrupt_text(text: str) -> str:
        words = rng.choices(split_on_whitespace(text), k=100)
        return " ".join(
            f"{word} {''.join(rng.choices('#*$%&|<>', k=rng.randint(0, 3)))}"
            for word in words
        )

    spam_records = [
        record
        | {"doc_id": doc_id, "text": corrupt_text(record["text"]), "source": "flood"}
        for doc_id, record in enumerate(template_records, 5000)
    ]
    rows_by_id = verdicts_by_id(spark, records + spam_records)
    assert not any(rows_by_id[record["doc_id"]].base_failed for record in spam_records)
    assert sum(
        rows_by_id[record["doc_id"]].kept for record in spam_records
    ) <= 0.01 * len(spam_records)
    assert sum(
        rows_by_id[record["doc_id"]].kept for record in clean_records
    ) >= 0.99 * len(clean_records)


def test_perplexity_bounds_are_clamped_to_fixed_ratios_under_high_variance(spark):
    texts = [
        " ".join(
            generate_text(seed * 100 + word_index, 1 + seed % 8).replace(" ", "")
            for word_index in range(60)
        )
        for seed in range(40)
    ]
    row = apply_quality_rules(
        make_documents_df(spark, make_records(texts)).drop("source"), order=2
    ).first()
    assert row.upper_bits / row.lower_bits == pytest.approx(2 / 0.4)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()


def test_job_verdicts_agree_with_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_rule_results(spark, sample_dir).collect()
    }
    assert {row[:7] for row in rows_by_id.values()} == set(
        map(plain_counts, read_records(sample_dir))
    )
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_records(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if row.n_words >= 50
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
