"""Resample a corpus to target domain weights using soft domain assignments.

A classifier assigns each document a posterior per domain, so a sampled document contributes tokens to every domain
proportionally. Sampling rates are fitted by projected gradient descent on the squared error between expected and
target token counts. Each step runs one aggregation and collects only one value per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from staygauge.functions.expressions import (
    sum_columns,
    constant_array,
    hash_to_unit_interval,
)
from staygauge.llm.corpus import DOC_KEY, ROW, keyed_rows
from staygauge.llm.domain_classifier import DomainClassifier, word_features
from staygauge.sources.workspace import materialize

logger = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 12


@dataclass(frozen=True)
class MixingOptions:
    """Options for fitting sampling rates.

    ``max_rate`` caps each document's sampling rate. If ``total_tokens`` is unset, the token budget is the combined
    size of the requested domains, limited by what the scarcest one can supply. Fitting stops when no domain's token
    count changes by more than ``tolerance`` times the total in one step, or after ``max_steps``.
    """

    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with its target and expected token counts per domain.

    ``plan`` holds each row's ``doc_key``, ``doc_id``, ``n_tokens``, ``posteriors``, most likely ``domain``, sampling
    ``rate`` and number of sampled ``copies``.
    """

    plan: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row by its planned number of copies, preserving all columns regardless of their names."""
        copy_counts = (
            self.plan.where("copies > 0")
            .groupBy(DOC_KEY)
            .agg(F.max("copies").alias("copies"))
        )
        copies = explode(sequence(lit(1), "copies"))
        return (
            keyed_rows(docs)
            .join(copy_counts, DOC_KEY)
            .select(ROW, copies)
            .select(f"{ROW}.*")
        )


def _expected_tokens(
    predictions: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted = predictions.select(
        (rate * col("n_tokens")).alias("tokens"), "posteriors"
    )
    totals = array(
        *(F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains))
    )
    return np.array([total or 0.0 for total in weighted.agg(totals).first()[0]])


def _target_tokens(
    weights: np.ndarray, available: np.ndarray, options: MixingOptions
) -> np.ndarray:
    active = (weights > 0) & (available > 0)
    if not active.any():
        return np.zeros(len(weights))
    shares = np.where(active, weights, 0) / weights[active].sum()
    if options.total_tokens is not None:
        return shares * options.total_tokens
    return shares * min(
        available[active].sum(),
        options.max_rate * (available[active] / shares[active]).min(),
    )


def fit_rates(
    predictions: DataFrame,
    available: np.ndarray,
    targets: np.ndarray,
    options: MixingOptions = MixingOptions(),
) -> tuple[DataFrame, np.ndarray]:
    """Return ``predictions`` (``n_tokens``, ``posteriors``) with a fitted ``rate``, and expected tokens per domain.

    The loss is the sum of (expected - target)^2 / available, and distances between rates are weighted by token count.
    Posteriors sum to 1, so the curvature of the loss is at most 1 and a step size of 1 never overshoots.
    """
    capped_targets = np.minimum(targets, options.max_rate * available)
    rate = lit(
        min(options.max_rate, float(capped_targets.sum() / max(available.sum(), 1)))
    )
    expected = _expected_tokens(predictions, rate, len(available))
    for step in range(1, options.max_steps + 1 if capped_targets.any() else 0):
        residuals = np.divide(
            expected - capped_targets,
            available,
            out=np.zeros(len(available)),
            where=available > 0,
        )
        gradient = sum_columns(
            col("posteriors")[i] * float(residual)
            for i, residual in enumerate(residuals)
        )
        rate = least(greatest(rate - gradient, lit(0.0)), lit(float(options.max_rate)))
        if step % _CHECKPOINT_INTERVAL == 0:
            predictions = materialize(predictions.withColumn("rate", rate), "rates")
            rate = col("rate")
        previous = expected
        expected = _expected_tokens(predictions, rate, len(available))
        if (
            np.abs(expected - previous).max()
            <= options.tolerance * capped_targets.sum()
        ):
            break
    return predictions.withColumn("rate", rate), expected


def _build_sampling_plan(
    doc_rates: DataFrame, domains: Sequence[str], seed: int
) -> DataFrame:
    names = constant_array(domains)
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    uniform_draw = hash_to_unit_interval(xxhash64(DOC_KEY, lit(seed)))
    return doc_rates.select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "n_tokens",
        arrays_zip(names.alias("domain"), col("posteriors").alias("share")).alias(
            "posteriors"
        ),
        get(
            names, array_position("posteriors", array_max("posteriors")).cast("int") - 1
        ).alias("domain"),
        rate.alias("rate"),
        (floor(rate) + (uniform_draw < rate % 1).cast("int"))
        .cast("int")
        .alias("copies"),
    )


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    options: MixingOptions = MixingOptions(),
) -> Mixture:
    """Fit per-document sampling rates so that expected tokens per domain are proportional to ``weights``.

    ``labels`` (``doc_id``, ``domain``) assigns a domain, such as source or language, to a subset of the documents.
    Domains missing from ``weights`` get weight 0. The weight of a domain with no labeled documents is redistributed
    proportionally. If no domain with positive weight remains, every rate is 0. A rate of 2.3 yields two copies, plus
    a third with probability 0.3, determined by a hash of the document.

    Null or empty text has no tokens and rate 0, and long text is never truncated. Ties for the most likely domain are
    broken by name, in ascending order. Rows with null IDs and duplicate rows are preserved, and duplicates share the
    same sampling outcome. Empty input yields an empty plan, and extra columns are ignored.
    """
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError(
            "Weights can't be negative, and at least one has to be positive"
        )
    features = word_features(docs)
    classifier = DomainClassifier.fit(features, labels)
    domains = classifier.domains
    predictions = materialize(classifier.predict(features), "posteriors")
    if missing_domains := [
        domain for domain, weight in weights.items() if weight and domain not in domains
    ]:
        logger.warning(
            "No document is labelled %s, so the mixture has none of that",
            " or ".join(missing_domains),
        )
    available = _expected_tokens(predictions, lit(1.0), len(domains))
    targets = _target_tokens(
        np.array([weights.get(domain, 0.0) for domain in domains]), available, options
    )
    doc_rates, expected = fit_rates(predictions, available, targets, options)
    by_domain = (dict(zip(domains, tokens.tolist())) for tokens in (targets, expected))
    return Mixture(_build_sampling_plan(doc_rates, domains, options.seed), *by_domain)
