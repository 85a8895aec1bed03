"""Tests for domain posteriors and for sampling rates that jointly meet source and domain targets."""

from collections import Counter

import numpy as np
import pytest

from lakeferry.llm import domain_classifier, mixing
from lakeferry.llm.documents import apply_copy_counts
from lakeferry.llm.domain_classifier import predict_domain_posteriors, fit_domain_model
from lakeferry.llm.mixing import MixPlan, mix_to_targets
from lakeferry.llm.queries import mixing_rates
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    split_on_whitespace,
)

CORPUS = [
    *make_records(
        [generate_text(seed, 20 + seed % 9) for seed in range(300)], 0, source="web"
    ),
    *make_records(
        [generate_text(seed, 30) for seed in range(300, 360)], 300, source="books"
    ),
    *make_records(
        [generate_text(seed, 25, "south") for seed in range(80)],
        400,
        lang="south",
        source="web",
    ),
    *make_records(
        [generate_text(seed, 2 + seed % 40, "south") for seed in range(80, 140)],
        500,
        lang="south",
        source="books",
    ),
    *make_records(
        [
            f"{generate_text(seed, 3)} {generate_text(seed, 3, 'south')}"
            for seed in range(40)
        ],
        600,
        lang=None,
        source="books",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_domain_model(
        make_documents_df(spark, CORPUS), "lang", rows_per_domain=100
    )


def expected_tokens(rates: list) -> Counter:
    totals = Counter()
    for row in rates:
        for name, share in {**row.posteriors, row.source: 1}.items():
            totals[name] += row.rate * row.n_tokens * share
    return totals


def test_posteriors_reflect_text_and_are_uncertain_for_mixed_text(spark, model):
    texts = [
        generate_text(999, 40),
        generate_text(999, 40, "south"),
        "ka be ri zo",
        None,
    ]
    rows = (
        predict_domain_posteriors(
            make_documents_df(spark, make_records(texts, lang="wrong")), model
        )
        .sort("row_key")
        .collect()
    )
    north, south, mixed, empty = (row.posteriors[0] for row in rows)
    assert north > 0.99 and south < 0.01 and 0.2 < mixed < 0.9
    assert empty == pytest.approx(360 / 500)


def test_labels_beyond_max_domains_are_pooled_into_one_domain(spark, monkeypatch):
    monkeypatch.setattr(domain_classifier, "MAX_DOMAINS", 2)
    pooled_model = fit_domain_model(
        make_documents_df(spark, CORPUS + make_records(["да"] * 100, 700, lang="east")),
        "lang",
    )
    assert dict(
        zip(pooled_model.domains, np.exp(pooled_model.log_priors))
    ) == pytest.approx({"north": 0.6, "": 0.4})


def test_rates_meet_explicit_weights_and_copy_counts_match_rates(spark, model):
    plan = MixPlan(
        {"web": 1, "books": 3, "absent": 5},
        {"north": 1, "south": 1},
        total_tokens=12_000,
        max_rate=9,
    )
    docs_df = make_documents_df(spark, CORPUS)
    mix = mix_to_targets(docs_df, model, plan)
    rates = mix.rates.collect()
    target_tokens = {"web": 3000, "books": 9000, "north": 6000, "south": 6000}
    assert expected_tokens(rates) == pytest.approx(target_tokens, rel=plan.tolerance)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies * row.n_tokens for row in rates) == pytest.approx(
        12_000, rel=0.06
    )
    mixed_df = apply_copy_counts(docs_df, mix.rates)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rates}
    )


def test_infeasible_targets_converge_to_least_squares_optimum(spark, model):
    plan = MixPlan(
        {"books": 1}, {"north": 1, "south": 9}, total_tokens=6000, tolerance=0.01
    )
    mix = mix_to_targets(make_documents_df(spark, CORPUS), model, plan)
    residuals = {
        group.name: (group.expected - group.target) / group.available
        for group in mix.groups
        if group.available
    }
    assert residuals["books"] < -0.5
    for row in mix.rates.collect():
        gradient = residuals.get(row.source, residuals[None]) + sum(
            residuals[name] * share for name, share in row.posteriors.items()
        )
        assert np.clip(row.rate - gradient, 0, 1) == pytest.approx(row.rate, abs=0.02)


@pytest.mark.parametrize(
    ("sources", "share"), [(["a", "b"] * 50, 1), (["a"] * 99 + ["tiny"], 0.6)]
)
def test_retains_balanced_corpus_and_limits_downsampling_caused_by_tiny_source(
    spark, sources, share
):
    docs_df = make_documents_df(
        spark,
        [
            {"doc_id": doc_id, "text": "ka " * 9, "source": source}
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = mix_to_targets(docs_df, fit_domain_model(docs_df, "lang"))
    assert mix.groups[0].expected == pytest.approx(900 * share, rel=0.002)
    assert all(
        group.expected == pytest.approx(group.target, rel=0.002) for group in mix.groups
    )


def collect_source_totals(spark, data_dir, n_large: int, n_small: int) -> list:
    records = make_records(["ka " * 9] * n_large, source="large") + make_records(
        ["ka " * 9] * n_small, n_large, source="small"
    )
    make_documents_df(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    return (
        mixing_rates(spark, str(data_dir))
        .dropDuplicates(["source"])
        .sort("source")
        .collect()
    )


def test_small_source_gets_full_derived_weight(spark, tmp_path):
    large, small = collect_source_totals(spark, tmp_path, 900, 100)
    assert large.source_expected_tokens / small.source_expected_tokens == pytest.approx(
        9**0.7, rel=0.004
    )
    assert small.source_target_tokens == pytest.approx(small.source_wanted_tokens)


def test_reports_token_shortfall_for_tiny_source(spark, tmp_path):
    large, tiny = collect_source_totals(spark, tmp_path, 99, 1)
    assert large.source_wanted_tokens / tiny.source_wanted_tokens == pytest.approx(
        99**0.7
    )
    assert tiny.source_expected_tokens < 0.5 * tiny.source_wanted_tokens


def test_handles_edge_cases_and_pools_sources_beyond_max_sources(
    spark, model, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    records = CORPUS + make_edge_case_records()
    mix = mix_to_targets(make_documents_df(spark, records), model, MixPlan(max_steps=3))
    distinct_docs = {(record["doc_id"], record["text"]) for record in records}
    rates = mix.rates.collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rates) == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in distinct_docs
    )
    assert all(0 <= row.rate <= 1 for row in rates)
    pooled_group = next(group for group in mix.groups if group.name is None)
    assert pooled_group.available == pytest.approx(
        sum(row.n_tokens for row in rates if row.source != "web")
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["some words"]], ids=["no rows", "no tokens", "no labels"]
)
def test_handles_corpus_without_training_data(spark, texts):
    docs_df = make_documents_df(spark, make_records(texts, lang=None, source=None))
    assert mix_to_targets(
        docs_df, fit_domain_model(docs_df, "lang")
    ).rates.count() == len(texts)


def test_job_rebalances_domains_and_meets_targets(spark, sample_dir):
    rates = mixing_rates(spark, sample_dir).collect()
    totals = expected_tokens(rates)
    for row in rates:
        assert totals[row.source] == pytest.approx(row.source_target_tokens, rel=0.002)
        assert totals[row.domain] == pytest.approx(row.domain_target_tokens, rel=0.002)
    (largest, _), *_, (smallest, _) = Counter(row.domain for row in rates).most_common()
    mean_rate = {
        name: np.mean([row.rate for row in rates if row.domain == name])
        for name in (largest, smallest)
    }
    assert mean_rate[largest] < 0.7 * mean_rate[smallest]
