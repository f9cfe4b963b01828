from collections import Counter

import numpy as np
import pytest

from staygauge.llm import queries
from staygauge.llm.mixing import MixingOptions, fit_rates, plan_mixture
from staygauge.sources.tables import create_small_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_text,
    count_values,
    make_vocabulary,
)

WORDS = {
    "news": make_vocabulary("ka ko ku ki"),
    "code": make_vocabulary("xa xo xu xi"),
    "spam": make_vocabulary("za zo zu zi"),
}
DOMAINS = ["news"] * 400 + ["code"] * 100 + ["spam"] * 100
ROWS = [
    (doc_id, make_text(doc_id, 40 + doc_id % 60, WORDS[domain]))
    for doc_id, domain in enumerate(DOMAINS)
]


def labelled(spark, labels=tuple(enumerate(DOMAINS))[::3]):
    return create_small_table(spark, labels, "doc_id bigint, domain string")


def test_classifies_unlabelled_documents_and_samples_to_target_weights(spark):
    docs = make_corpus(spark, ROWS)
    mixture = plan_mixture(
        docs,
        labelled(spark),
        {"news": 1, "code": 1, "absent": 5},
        MixingOptions(30_000),
    )
    assert mixture.target_tokens == {"code": 15_000, "news": 15_000, "spam": 0}
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, abs=150)
    assert count_values(mixture.plan, "doc_id", "domain") == Counter(enumerate(DOMAINS))

    mixed_df = mixture.apply(docs)
    sampled_tokens = Counter()
    for row in mixed_df.collect():
        sampled_tokens[DOMAINS[row.doc_id]] += len(row.text.split())
    assert mixed_df.columns == docs.columns
    assert sampled_tokens == pytest.approx({"code": 15_000, "news": 15_000}, rel=0.12)


def test_soft_membership_rates_match_numpy_projected_gradient_descent(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 200)
    available_tokens = tokens @ posteriors
    targets = tokens.sum() * np.array([0.2, 0.3, 0.3])
    rows = zip(range(200), tokens.tolist(), posteriors.tolist())
    memberships_df = create_small_table(
        spark, rows, "doc_id bigint, n_tokens bigint, posteriors array<double>"
    )
    rates_df, expected_tokens = fit_rates(
        memberships_df,
        available_tokens,
        targets,
        MixingOptions(max_rate=2.5, tolerance=0, max_steps=30),
    )

    rates = np.full(200, 0.8)
    for _ in range(30):
        rates = np.clip(
            rates
            - posteriors
            @ (((rates * tokens) @ posteriors - targets) / available_tokens),
            0,
            2.5,
        )
    assert [row.rate for row in rates_df.orderBy("doc_id").collect()] == pytest.approx(
        rates, abs=1e-9
    )
    assert rates.min() == 0 and expected_tokens == pytest.approx(targets, rel=0.01)


def test_assigns_rates_with_edge_case_rows_and_labels(spark):
    labels = labelled(
        spark,
        [
            (907, "news"),
            (907, "news"),
            (908, "news"),
            (None, "code"),
            (906, None),
            (1, "code"),
        ],
    )
    plan = plan_mixture(
        make_corpus(spark, EDGE_CASE_ROWS), labels, {"news": 1, "code": 1}
    ).plan
    expected = Counter(
        (doc_id, "news", int(bool((text or "").split())))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_values(plan, "doc_id", "domain", "copies") == expected
    unlabelled_plan = plan_mixture(
        make_corpus(spark, EDGE_CASE_ROWS), labelled(spark, []), {"news": 1}
    ).plan
    assert count_values(unlabelled_plan, "domain", "rate", "copies") == {
        (None, 0, 0): len(EDGE_CASE_ROWS)
    }
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(make_corpus(spark, EDGE_CASE_ROWS), labels, {"news": -1})


def test_query_meets_target_weights_and_predicts_language_of_unlabelled_documents(
    spark, data_dir
):
    plan = queries.mixing_rates(spark, data_dir)
    totals = Counter()
    for row in plan.collect():
        totals.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.posteriors
            }
        )
    shares = {
        domain: totals[domain] / totals.total() for domain in queries.TARGET_WEIGHTS
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=0.02)

    unlabelled_df = plan.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "anti"
    )
    classified_df = unlabelled_df.join(
        queries.documents(spark, data_dir), "doc_id"
    ).where(plan.domain.isin(*shares))
    assert (
        classified_df.where("domain = lang").count() >= 0.97 * classified_df.count() > 0
    )
