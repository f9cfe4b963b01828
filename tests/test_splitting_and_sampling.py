"""Test random splits and samples for exact sizes, balanced proportions and independence from partitioning."""

import math

import numpy as np
import pytest

from staygauge.operators.sampling import sample_rows
from staygauge.operators.splitting import (
    contiguous_fold_id,
    assign_contiguous_folds,
    assign_splits,
)
from staygauge.plans import exploration, features
from staygauge.plans.sql_fragments import RATED_LISTINGS, amount, present
from tests.support import collect_as_pandas, run_sql


def _make_numbered_rows(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id * 7 - 20 AS row_id", "int(id % 10 < 3) AS kind"
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 15, 1003])
def test_stratified_split_and_folds_have_exact_sizes(spark, n_rows):
    split = collect_as_pandas(
        assign_splits(_make_numbered_rows(spark, n_rows), folds=5, stratify_by="kind")
    )
    is_test = split.data_split == "test"
    n_test = math.ceil(n_rows / 5)
    assert (len(split), is_test.sum()) == (n_rows, n_test)
    assert split.cv_fold.isna().equals(is_test)
    for subset in (split, *(group for _, group in split.groupby("kind"))):
        assert abs(
            (subset.data_split == "test").sum() * n_rows - n_test * len(subset)
        ) < max(n_rows, 1)
        assert (
            np.ptp(np.bincount(subset.cv_fold.dropna().astype(int), minlength=5)) <= 1
        )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = _make_numbered_rows(spark, 500)
    baseline = collect_as_pandas(assign_splits(df, 0.07), "row_id")
    assert (baseline.data_split == "test").sum() == 35
    assert baseline.equals(
        collect_as_pandas(assign_splits(df.repartition(7, "kind"), 0.07), "row_id")
    )
    assert not baseline.equals(
        collect_as_pandas(assign_splits(df, 0.07, seed=1), "row_id")
    )


def test_out_of_range_test_fraction_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        assign_splits(_make_numbered_rows(spark, 5), test_share=1.5)


@pytest.mark.parametrize("n_rows", [3, 13])
def test_contiguous_fold_methods_agree_and_put_larger_folds_first(spark, n_rows):
    df = _make_numbered_rows(spark, n_rows)
    actual = collect_as_pandas(
        assign_contiguous_folds(df).withColumn("by_cuts", contiguous_fold_id(df)),
        "row_id",
    )
    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(n_rows), 5))
        for _ in indices
    ]
    assert actual.fold.tolist() == actual.by_cuts.tolist() == expected


@pytest.mark.parametrize(
    "query", [features.train_test_split, features.stratified_split]
)
def test_split_is_roughly_proportional_per_source_file(spark, data_dir, query):
    rated = run_sql(
        data_dir, f"SELECT row_id, source_file FROM {RATED_LISTINGS}"
    ).to_pandas()
    split = collect_as_pandas(query(spark, data_dir)).merge(
        rated, on="row_id", how="outer", validate="1:1"
    )
    assert (len(split), (split.data_split == "test").sum()) == (
        len(rated),
        math.ceil(len(rated) / 5),
    )
    for _, group in split.groupby("source_file"):
        assert abs((group.data_split == "test").mean() - 0.2) < 2 / math.sqrt(
            len(group)
        )


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = _make_numbered_rows(spark, 50_000)
    sample = collect_as_pandas(sample_rows(df, 2_000, "row_id"), "row_id")
    assert sample.row_id.nunique() == len(sample) == 2_000
    assert np.abs(sample.row_id / 350_000 - np.arange(2_000) / 2_000).max() < 0.04
    assert sample.equals(
        collect_as_pandas(sample_rows(df.repartition(3), 2_000, "row_id"), "row_id")
    )


def test_groups_are_sampled_independently(spark):
    sample = collect_as_pandas(
        sample_rows(_make_numbered_rows(spark, 2_000), 700, "row_id", by=["kind"])
    )
    assert sample.kind.value_counts().to_dict() == {0: 700, 1: 600}


@pytest.mark.parametrize(
    ("query", "eligible"),
    [
        (
            exploration.price_rating_sample,
            f"""SELECT * FROM (
                SELECT row_id, {present("city")} AS city, {amount("price")} AS price, rating FROM {RATED_LISTINGS})
            WHERE price <= 500""",
        ),
        (
            exploration.map_sample,
            f"SELECT row_id, latitude, longitude, rating FROM {RATED_LISTINGS} WHERE isfinite(latitude + longitude)",
        ),
    ],
    ids=["price", "map"],
)
def test_plot_samples_contain_only_eligible_rows(spark, odd_dir, query, eligible):
    expected = (
        run_sql(odd_dir, eligible).to_pandas().sort_values("row_id", ignore_index=True)
    )
    assert collect_as_pandas(query(spark, odd_dir), "row_id").equals(expected)
