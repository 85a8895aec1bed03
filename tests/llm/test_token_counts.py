"""Compare token totals, quantiles and truncated totals with reference values computed from a list of lengths."""

import numpy as np

from lakeferry.llm.queries import CONTEXT_LIMITS, token_totals
from lakeferry.llm.token_counts import (
    context_limit_table,
    length_histogram,
    length_quantiles,
)
from tests.llm.corpus import make_documents_df, make_edge_case_records, read_records
from tests.support import to_sorted_tuples


def reference_length_table(lengths: list[int], limits) -> list[tuple]:
    sizes = np.array(lengths)
    return [
        (
            limit,
            sum(sizes == limit),
            sum(sizes > limit),
            retained_tokens,
            sizes.sum() - retained_tokens,
            len(sizes),
            sizes.sum(),
        )
        for limit in sorted({*lengths, *limits})
        for retained_tokens in [np.minimum(sizes, limit).sum()]
    ]


def test_unioned_histograms_of_edge_case_records_match_reference(
    spark, tokenizer_path, encode
):
    lengths = [len(encode(record["text"])) for record in make_edge_case_records()] * 2
    histogram_df = length_histogram(
        make_documents_df(spark, make_edge_case_records()), tokenizer_path
    )
    limits = [1, 50, 10**7]
    probabilities = [0, 0.5, 1]
    limits_df = context_limit_table(histogram_df.union(histogram_df), limits)
    assert to_sorted_tuples(limits_df) == reference_length_table(lengths, limits)
    assert (
        length_quantiles(limits_df, probabilities)
        == np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    )


def test_empty_corpus_returns_no_rows_and_null_quantiles(spark, tokenizer_path):
    limits_df = context_limit_table(
        length_histogram(make_documents_df(spark, []), tokenizer_path), [8]
    )
    assert (limits_df.count(), length_quantiles(limits_df, [0.5])) == (0, [None])


def test_token_totals_counts_every_document(spark, sample_dir, encode):
    lengths = [len(encode(record["text"])) for record in read_records(sample_dir)]
    percentiles = [
        sorted(lengths)[-(-len(lengths) * percent // 100) - 1]
        for percent in (50, 90, 99)
    ]
    expected = [
        (*row, *percentiles) for row in reference_length_table(lengths, CONTEXT_LIMITS)
    ]
    assert to_sorted_tuples(token_totals(spark, sample_dir)) == expected
