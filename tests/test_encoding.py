"""Test encoders and target transforms with pandas references and round-trip checks."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staygauge.columns import RATING, feature_columns
from staygauge.operators import encoder_fitting, encoding
from staygauge.operators.encoder_fitting import (
    FeatureSpec,
    fit_encoding,
    fit_fold_encodings,
)
from staygauge.operators.encoding import Encoding
from staygauge.operators.target_transforms import TRANSFORM_NAMES, fit_transform
from staygauge.plans import features
from tests import brute_force
from tests.support import apply_column_function, collect_as_pandas

LISTINGS = brute_force.make_synthetic_listings(200).assign(
    property_type=pd.Series([None] * 200, dtype="string")
)
NEW_LISTINGS = pd.DataFrame(
    {
        "row_id": [1, 2],
        "city": ["Elsewhere", None],
        "neighbourhood_cleansed": [None, "new"],
        "price": [np.nan, 9.0],
    }
)


def _to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def _make_feature_spec(spark) -> FeatureSpec:
    return FeatureSpec.by_type(
        _to_spark_df(spark, LISTINGS), feature_columns(LISTINGS.columns)
    )


def _assert_encodes_like_pandas(
    spark, fitted: Encoding, train_pdf: pd.DataFrame, input_pdf: pd.DataFrame
):
    expected = brute_force.encode(train_pdf.drop(columns="property_type"), input_pdf)
    long_pdf = collect_as_pandas(
        fitted.feature_rows(_to_spark_df(spark, input_pdf), "row_id")
    )
    actual = long_pdf.pivot(
        index="row_id", columns="feature", values="encoded"
    ).reindex(columns=expected.columns)
    assert sorted(fitted.feature_names) == sorted(expected.columns)
    np.testing.assert_allclose(actual.fillna(0), expected, atol=1e-10)


def test_fold_encodings_are_fitted_without_held_out_rows(spark):
    folds = np.arange(len(LISTINGS)) % 3
    fitted = fit_fold_encodings(
        _to_spark_df(spark, LISTINGS.assign(cv_fold=folds)),
        _make_feature_spec(spark),
        RATING,
        folds=3,
    )
    for fold, fold_encoding in enumerate(fitted):
        _assert_encodes_like_pandas(
            spark, fold_encoding, LISTINGS[folds != fold], LISTINGS
        )


@pytest.mark.parametrize("inline_limit", [1_000, 1])
def test_saved_encoding_handles_unseen_values_and_missing_columns(
    spark, tmp_path, monkeypatch, inline_limit
):
    for module in (encoding, encoder_fitting):
        monkeypatch.setattr(module, "MAX_INLINE_CATEGORIES", inline_limit)
    fit_encoding(_to_spark_df(spark, LISTINGS), _make_feature_spec(spark), RATING).save(
        spark, str(tmp_path)
    )
    loaded = Encoding.load(spark, str(tmp_path))
    assert [name[:3] for name in loaded.feature_names] == ["num"] * 6 + ["tar"] + [
        "cat"
    ] * 2
    assert isinstance(loaded.targets[0].means, dict) == (inline_limit > 1)
    for pdf in (LISTINGS, NEW_LISTINGS):
        _assert_encodes_like_pandas(spark, loaded, LISTINGS, pdf)


def test_rejects_too_many_one_hot_indicators(spark, monkeypatch):
    monkeypatch.setattr(encoder_fitting, "MAX_INDICATORS", 10)
    with pytest.raises(ValueError, match="target-encode"):
        fit_encoding(
            _to_spark_df(spark, LISTINGS),
            FeatureSpec(one_hot=["neighbourhood_cleansed"]),
        )


@pytest.mark.parametrize("name", TRANSFORM_NAMES)
def test_transform_round_trips_unseen_ratings(spark, name):
    transform = fit_transform(name, _to_spark_df(spark, LISTINGS), RATING)
    ratings = [LISTINGS[RATING].min(), 4.3333, 4.805, 5.0]
    restored = apply_column_function(
        spark,
        lambda rating: transform.inverse(transform.forward(rating)),
        [*ratings, None],
        "double",
    )
    assert restored == pytest.approx([*ratings, None], abs=1e-6)


def test_rejects_unknown_transform(spark):
    with pytest.raises(ValueError, match="Unknown target transform"):
        fit_transform("square", spark.range(1), "id")


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_quantile_levels_are_mid_ranks(spark, request, folder):
    actual = collect_as_pandas(
        features.transform_target(spark, request.getfixturevalue(folder)), "rating"
    )
    ratings = actual.rating
    mid_ranks = (ratings.rank() - 1) / (len(actual) - 1)
    expected = mid_ranks.mask(ratings == ratings.max(), 1).mask(
        ratings == ratings.min(), 0
    )
    np.testing.assert_allclose(actual.quantile_level, expected, atol=0.0005)
    assert actual.quantile_level.is_monotonic_increasing
    np.testing.assert_allclose(
        actual.normal_target,
        actual.quantile_level.clip(1e-7, 1 - 1e-7).map(NormalDist().inv_cdf),
    )
    np.testing.assert_allclose(actual.restored, ratings, atol=1e-6)
    np.testing.assert_allclose(actual.log_target, np.log1p(ratings))
    np.testing.assert_allclose(actual.reflected_target, -np.log(5.01 - ratings))
