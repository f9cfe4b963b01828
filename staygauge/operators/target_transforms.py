"""Target transforms for training on ratings, which cluster near 5. Each has an inverse for predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expm1, ln, log1p, pandas_udf

from staygauge.functions.expressions import ColumnOrName, as_column
from staygauge.operators import quantiles

# Just above the maximum rating, so that the reflected logarithm is defined for every rating.
_REFLECTION_POINT = 5.01

_FORMULAS = {
    "none": (lambda rating: rating, lambda target: target),
    "log1p": (log1p, expm1),
    "reflected_log": (
        lambda rating: -ln(_REFLECTION_POINT - rating),
        lambda target: _REFLECTION_POINT - exp(-target),
    ),
}
TRANSFORM_NAMES = ("none", "log1p", "quantile_normal", "reflected_log")

_GRID_STEPS = 2_000
_QUANTILE_EPSILON = 1e-7


@dataclass(frozen=True)
class FormulaTransform:
    """A stateless transform that needs no fitting. Returns null for inputs outside its domain."""

    name: str = "none"

    def forward(self, rating: ColumnOrName) -> Column:
        return _FORMULAS[self.name][0](as_column(rating))

    def inverse(self, target: ColumnOrName) -> Column:
        return _FORMULAS[self.name][1](as_column(target))


def _map_distinct_values(func, values: np.ndarray) -> np.ndarray:
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    return np.array(
        [value if np.isnan(value) else func(value) for value in distinct], dtype=float
    )[inverse_indices]


def _apply_vectorised_udf(func, column: ColumnOrName) -> Column:
    @pandas_udf("double")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series(func(values.to_numpy(dtype=float)))

    return apply(column)


@dataclass(frozen=True)
class QuantileTransform:
    """Maps a rating to its quantile level in the fitted distribution, and then to a standard normal score.

    ``ratings`` holds the exact quantiles on a fine grid. A tied rating spans the levels from its ``first_levels``
    entry to its ``last_levels`` entry. Ratings between grid points are interpolated.
    """

    ratings: Sequence[float]
    first_levels: Sequence[float]
    last_levels: Sequence[float]
    name: str = "quantile_normal"

    def _curve(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(self.ratings, 2),
            np.column_stack([self.first_levels, self.last_levels]).ravel(),
        )

    def _levels(self, values: np.ndarray) -> np.ndarray:
        ratings, levels = self._curve()
        upper_levels = np.interp(values, ratings, levels)
        lower_levels = np.interp(-values, -ratings[::-1], levels[::-1])
        return np.select(
            [values <= ratings[0], values >= ratings[-1]],
            [0.0, 1.0],
            (lower_levels + upper_levels) / 2,
        )

    def _scores(self, values: np.ndarray) -> np.ndarray:
        levels = np.clip(self._levels(values), _QUANTILE_EPSILON, 1 - _QUANTILE_EPSILON)
        return _map_distinct_values(NormalDist().inv_cdf, levels)

    def _restored(self, scores: np.ndarray) -> np.ndarray:
        ratings, levels = self._curve()
        probabilities = _map_distinct_values(NormalDist().cdf, scores)
        # Map clipped scores back to the minimum and maximum fitted ratings.
        is_clipped = (
            np.minimum(probabilities, 1 - probabilities) < 1.001 * _QUANTILE_EPSILON
        )
        return np.interp(
            np.where(is_clipped, np.rint(probabilities), probabilities), levels, ratings
        )

    def level(self, rating: ColumnOrName) -> Column:
        """Return the quantile level, from 0 (lowest fitted rating) to 1 (highest); ties get their midpoint level."""
        return _apply_vectorised_udf(self._levels, rating)

    def forward(self, rating: ColumnOrName) -> Column:
        return _apply_vectorised_udf(self._scores, rating)

    def inverse(self, target: ColumnOrName) -> Column:
        return _apply_vectorised_udf(self._restored, target)


TargetTransform = FormulaTransform | QuantileTransform


def fit_transform(name: str, rated_df: DataFrame, rating_col: str) -> TargetTransform:
    """Return the named transform, fitting it on ``rating_col`` if required. Ratings must be finite."""
    if name not in TRANSFORM_NAMES:
        raise ValueError(
            f"Unknown target transform {name!r}; choose from {', '.join(TRANSFORM_NAMES)}"
        )
    if name in _FORMULAS:
        return FormulaTransform(name)
    grid = (
        quantiles.rank_values(rated_df, [], rating_col)
        .agg(quantiles.quantile_grid(_GRID_STEPS))
        .first()[0]
    )
    ratings, first_steps, last_steps = (
        zip(*grid) if grid else ([0.0], [0], [_GRID_STEPS])
    )
    return QuantileTransform(
        list(ratings),
        [step / _GRID_STEPS for step in first_steps],
        [step / _GRID_STEPS for step in last_steps],
    )


def transform_from_document(document: dict) -> TargetTransform:
    """Deserialize a transform from its ``dataclasses.asdict`` representation."""
    return (FormulaTransform if document["name"] in _FORMULAS else QuantileTransform)(
        **document
    )
