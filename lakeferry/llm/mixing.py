"""Corpus resampling to match source and domain target weights jointly, using only DataFrame functions.

Each document belongs to exactly one source and has a soft assignment to each domain, given by a classifier's
posterior. Because the groups overlap, one sampling rate per group cannot meet the targets, so rates are fitted per
document. Projected gradient descent minimises the squared error between each group's expected and target token counts.
Each step is one aggregation over a DataFrame without the text column, and only group totals are collected.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from lakeferry.llm.documents import ROW_KEY, get_largest_groups, deterministic_uniform
from lakeferry.llm.domain_classifier import DomainModel, predict_domain_posteriors
from lakeferry.workspace import materialize

# Without explicit weights, this many of the largest sources get their own target and the rest share one.
MAX_SOURCES = 1000

# A document's group memberships sum to 2, which bounds the curvature by 2, so any step size below 1 converges.
STEP = 0.85
STEPS_BETWEEN_STORES = 8

# Source and domain targets draw on the same documents, so the scarcest group needs headroom: a mix that samples a
# fraction s of the corpus samples at most s ** SCARCEST_POWER of any group.
SCARCEST_POWER = 1 / 3

# Below this fraction of all tokens, enforcing a group's full derived weight could discard most of the corpus.
TINY_SHARE = 0.05


@dataclass(frozen=True)
class MixPlan:
    """Configuration of the target mix. Weights are relative, and groups missing from explicit weights get 0.

    If weights are omitted, they are derived as each group's token count raised to ``exponent``, favouring small groups.
    ``max_rate`` caps each document's sampling rate. Without ``total_tokens``, the mix is as large as the weights allow.
    The ``min_share`` floor applies only to groups under ``TINY_SHARE`` with a derived weight: they cannot shrink the
    mix below that fraction of the corpus, and their weight is met only as far as their available tokens allow.
    Fitting stops when every group is within ``tolerance`` of its target.
    """

    source_weights: Mapping[str, float] | None = None
    domain_weights: Mapping[str, float] | None = None
    exponent: float = 0.7
    total_tokens: float | None = None
    min_share: float = 0.6
    max_rate: float = 1.0
    tolerance: float = 0.002
    max_steps: int = 100


class GroupTotal(NamedTuple):
    """Token totals for a 'domain' or 'source'. The source named None covers all sources without their own target.

    ``wanted`` is the count implied by the group's weight, and ``expected`` the count under the fitted rates. Rates are
    fitted to ``target``, which differs from ``wanted`` if any group has too few tokens for its derived weight.
    """

    kind: str
    name: str | None
    available: float
    wanted: float
    target: float
    expected: float


class MixResult(NamedTuple):
    rates: DataFrame
    groups: list[GroupTotal]

    def of_group(self, kind: str, metric: str, name: Column) -> Column:
        """Look up the ``GroupTotal`` field ``metric`` for the source or domain group that ``name`` belongs to."""
        totals = {
            group.name: float(getattr(group, metric))
            for group in self.groups
            if group.kind == kind
        }
        fallback = lit(totals.pop(None, None))
        return coalesce(
            from_json(lit(json.dumps(totals)), "map<string, double>")[name], fallback
        )


def mix_to_targets(
    docs: DataFrame, model: DomainModel, plan: MixPlan = MixPlan(), *, seed: int = 0
) -> MixResult:
    """Fit each document's sampling ``rate`` and sample its ``copies``, from which ``apply_copy_counts`` builds the mix.

    ``rates`` also contains ``doc_id``, ``source``, ``n_tokens`` (word count) and the domain ``posteriors``. Copy counts
    come from seeded stochastic rounding of the rate. Null or empty texts have no tokens and do not affect totals. Null
    sources form one group. Duplicate rows are counted and sampled once, as a single document. The weight of a group
    with no tokens is redistributed. Infeasible targets are approximated as closely as possible, as ``groups`` reports.
    """
    rows = materialize(predict_domain_posteriors(docs, model))
    sources = list(
        plan.source_weights
        or get_largest_groups(rows, "source", F.sum("n_tokens"), MAX_SOURCES)
    )
    source_index = array_position(
        lit(sources).cast("array<string>"), col("source")
    ).cast("int")
    rows = rows.withColumns(
        {"group": len(model.domains) + coalesce(source_index, lit(0)), "rate": lit(1.0)}
    )
    group_keys = [("domain", name) for name in model.domains] + [
        ("source", name) for name in (None, *sources)
    ]

    num_domains = len(model.domains)
    available = _expected_tokens(rows, num_domains, len(group_keys))
    by_domain = _GroupWeights.of(
        model.domains, available[:num_domains], plan.domain_weights, plan
    )
    by_source = _GroupWeights.of(
        [None, *sources], available[num_domains:], plan.source_weights, plan
    )
    mix_size = (
        min(by_domain.largest_mix(), by_source.largest_mix())
        if plan.total_tokens is None
        else plan.total_tokens
    )
    requested = by_domain.wanted(mix_size) + by_source.wanted(mix_size)
    targets = by_domain.targets(mix_size) + by_source.targets(mix_size)

    rows = rows.withColumn(
        "rate", lit(min(mix_size / (by_domain.corpus or 1), float(plan.max_rate)))
    )
    rows, expected = _fit_rates(rows, num_domains, available, targets, plan)
    rates_df = rows.select(
        f"{ROW_KEY}.doc_id",
        "source",
        "n_tokens",
        map_from_arrays(lit(model.domains), "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + deterministic_uniform(ROW_KEY, lit(seed))).alias("copies"),
        "n_rows",
        ROW_KEY,
    )
    groups = [
        GroupTotal(*key, *totals)
        for key, *totals in zip(group_keys, available, requested, targets, expected)
    ]
    return MixResult(rates_df, groups)


@dataclass(frozen=True)
class _GroupWeights:
    """Available ``tokens`` and normalised weights (``shares``) for either all domains or all sources."""

    tokens: list[float]
    shares: list[float]
    are_given: bool
    plan: MixPlan

    @classmethod
    def of(
        cls,
        names: Sequence,
        tokens: list[float],
        explicit: Mapping[str, float] | None,
        plan: MixPlan,
    ) -> _GroupWeights:
        raw = (
            [size**plan.exponent for size in tokens]
            if explicit is None
            else [explicit.get(name, 0) for name in names]
        )
        if min(raw) < 0:
            raise ValueError("Weights must not be negative")
        weights = [weight if size >= 1 else 0 for weight, size in zip(raw, tokens)]
        return cls(
            tokens,
            [weight / (sum(weights) or 1) for weight in weights],
            explicit is not None,
            plan,
        )

    @property
    def corpus(self) -> float:
        return sum(self.tokens)

    def largest_mix(self) -> float:
        limits = (
            self._largest_share(size, share)
            for size, share in zip(self.tokens, self.shares)
            if share
        )
        return self.corpus * min(limits, default=0)

    def _largest_share(self, size: float, share: float) -> float:
        """Return the largest corpus fraction to sample if a group of ``size`` tokens is to be ``share`` of the mix."""
        corpus_share = size / self.corpus
        limit = min(
            self.plan.max_rate * (corpus_share / share) ** (1 / (1 - SCARCEST_POWER)), 1
        )
        return (
            limit
            if self.are_given or corpus_share >= TINY_SHARE
            else max(limit, self.plan.min_share)
        )

    def wanted(self, size: float) -> list[float]:
        return [share * size for share in self.shares]

    def targets(self, size: float) -> list[float]:
        """Allocate ``size`` tokens across groups. With derived weights, larger groups cover small groups' shortfalls."""
        targets = self.wanted(size)
        if self.are_given or not self.corpus:
            return targets
        max_group_rate = (
            self.plan.max_rate
            * (size / self.corpus / self.plan.max_rate) ** SCARCEST_POWER
        )
        active_groups = [group for group, share in enumerate(self.shares) if share]
        remaining_share = 1.0
        for group in sorted(
            active_groups, key=lambda group: self.tokens[group] / self.shares[group]
        ):
            targets[group] = min(
                size * self.shares[group] / remaining_share,
                max_group_rate * self.tokens[group],
            )
            size = size - targets[group]
            remaining_share = remaining_share - self.shares[group]
        return targets


def _expected_tokens(rows: DataFrame, num_domains: int, groups: int) -> list[float]:
    """Return each group's expected token count under the current rates, domains first and then sources."""
    tokens_df = rows.select(
        "group", "posteriors", (col("rate") * col("n_tokens")).alias("tokens")
    )
    domain_sums = [
        F.sum(col("tokens") * col("posteriors")[domain])
        for domain in range(num_domains)
    ]
    totals = [0.0] * groups
    for source, *domain_tokens in sorted(
        tokens_df.groupBy("group").agg(*domain_sums).collect()
    ):
        totals[source] = sum(domain_tokens)
        totals[:num_domains] = [
            total + tokens for total, tokens in zip(totals, domain_tokens)
        ]
    return totals


def _fit_rates(
    rows: DataFrame,
    num_domains: int,
    available: list[float],
    targets: list[float],
    plan: MixPlan,
) -> tuple[DataFrame, list[float]]:
    """Fit rates by projected gradient descent on the sum over groups of squared error divided by available tokens.

    Rates are recomputed from the last checkpoint and the residuals of the steps since, so the DataFrame only needs to
    be materialized periodically.
    """
    checkpoint_df = rows
    pending_steps = []
    previous = targets
    expected = _expected_tokens(rows, num_domains, len(targets))
    scales = [max(target or tokens, 1) for target, tokens in zip(targets, available)]

    def is_within_tolerance(reference: list[float], tolerance: float) -> bool:
        return all(
            abs(total - ref) <= tolerance * scale
            for total, ref, scale in zip(expected, reference, scales)
        )

    for _ in range(plan.max_steps):
        if is_within_tolerance(targets, plan.tolerance) or is_within_tolerance(
            previous, plan.tolerance / plan.max_steps
        ):
            break
        pending_steps.append(
            [
                (total - target) / max(tokens, 1)
                for total, target, tokens in zip(expected, targets, available)
            ]
        )
        rows = checkpoint_df.withColumn(
            "rate", _apply_gradient_steps(pending_steps, num_domains, plan.max_rate)
        )
        if len(pending_steps) == STEPS_BETWEEN_STORES:
            rows = materialize(rows)
            checkpoint_df, pending_steps = rows, []
        previous, expected = expected, _expected_tokens(rows, num_domains, len(targets))
    return rows, expected


def _apply_gradient_steps(
    steps: list[list[float]], num_domains: int, max_rate: float
) -> Column:
    def apply_step(rate: Column, residuals: Column) -> Column:
        gradient = residuals[col("group")] + sum(
            col("posteriors")[i] * residuals[i] for i in range(num_domains)
        )
        return least(greatest(rate - STEP * gradient, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        from_json(lit(json.dumps(steps)), "array<array<double>>"),
        col("rate"),
        apply_step,
    )
