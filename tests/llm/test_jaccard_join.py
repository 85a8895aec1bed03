"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import jaccard_join
from lakeferry.llm.jaccard_join import find_near_duplicates
from lakeferry.llm.minhash import (
    SimilarityConfig,
    prune_pairs,
    compute_shingle_sets,
    compute_signatures,
)
from lakeferry.llm.queries import near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    read_records,
    split_on_whitespace,
)
from tests.support import to_sorted_tuples


def shingles(text: str | None) -> set[tuple]:
    words = [word.lower() for word in split_on_whitespace(text)]
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compare_all_pairs(records: list[dict]) -> Counter:
    """Compute ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each distinct row by brute force."""
    shingle_sets = [shingles(record["text"]) for record in records]
    link_counts = Counter()
    clusters = [{index} for index in range(len(records))]
    for left, right in combinations(range(len(records)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 5 * intersection_size >= 4 * union_size:
            for index in (merged := clusters[left] | clusters[right]):
                clusters[index] = merged
            link_counts.update([left, right])
    rows = {}
    for row_index, (record, members) in enumerate(zip(records, clusters)):
        class_id = min(
            {records[index]["doc_id"] for index in members} - {None}, default=None
        )
        rows[repr(record)] = (
            record["doc_id"],
            class_id,
            len(members),
            link_counts[row_index],
        )
    return Counter(rows.values())


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_links_and_clusters_match_brute_force_with_small_blocks(
    spark, like_a_large_lake
):
    words = generate_text(1, 400).split()
    shared_prefix = generate_text(2, 60)
    texts = [
        *(
            replace_words(generate_text(3, 100), seed, seed * 7 % 100)
            for seed in range(60)
        ),
        *(replace_words(generate_text(3, 100), seed) for seed in range(0, 100, 2)),
        *(" ".join(words[start : start + 100]) for start in range(0, 120, 8)),
        *(f"{shared_prefix} {generate_text(seed, 40)}" for seed in range(100, 130)),
        *[generate_text(3, 100)] * 20,
        generate_text(3, 100).upper().replace(" ", "\n"),
        # The shorter texts share 80 and 79 of the first text's 100 shingles: at the threshold and just below it.
        *(generate_text(4, n_words) for n_words in (104, 84, 83)),
        "One",
        replace_words(generate_text(-1, 200_000), 5),
        replace_words(generate_text(-3), 0),
        replace_words(generate_text(-6), 0),
    ]
    records = make_records(texts) + make_edge_case_records()
    rows = find_near_duplicates(
        make_documents_df(spark, records), block_nodes=16
    ).collect()
    assert Counter(row[:4] for row in rows) == compare_all_pairs(records)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    docs_df = make_documents_df(
        spark,
        make_records(
            [
                f"{replace_words(generate_text(1, 150), index % 150)} {index}"
                for index in range(2000)
            ]
        ),
    )
    with mock.patch.object(
        jaccard_join, "_prune", wraps=jaccard_join._prune
    ) as prune_spy:
        result_df = find_near_duplicates(docs_df)
    assert to_sorted_tuples(result_df.groupBy("class_id", "n_links").count()) == [
        (0, 1999, 2000)
    ]
    assert prune_spy.call_args.args[0].isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-4
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = [
        generate_text(seed, n_words) for seed in range(300) for n_words in (104, 84, 44)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 5))
    base_indices = np.arange(0, len(texts), 3)
    min_matches = [
        SimilarityConfig().min_matches(n_hashes) for n_hashes in (32, 64, 96, 128)
    ]
    assert (
        signatures[base_indices] == signatures[base_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        len(
            prune_pairs(
                signatures,
                np.column_stack([base_indices, base_indices + 1]),
                min_matches,
            )
        )
        == 300
    )
    assert (
        len(
            prune_pairs(
                signatures,
                np.column_stack([base_indices, base_indices + 2]),
                min_matches,
            )
        )
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    rows = near_duplicates(spark, sample_dir).collect()
    assert Counter(row[:4] for row in rows) == compare_all_pairs(
        read_records(sample_dir)
    )
