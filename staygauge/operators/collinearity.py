"""Multicollinearity diagnostics for numeric columns: correlations and variance inflation factors (VIF).

Both are derived from sums of products. Tasks compute those by matrix multiplication on Arrow batches, and only one
small matrix per task is shuffled, regardless of the row count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, get, row_number, when

from staygauge.functions.expressions import constant_array, quoted
from staygauge.operators.array_sums import as_matrix, sum_over_partitions
from staygauge.operators.encoder_fitting import FeatureSpec, fit_encoding
from staygauge.sources.tables import create_small_table

HIGH_CORRELATION = 0.9
MODERATE_CORRELATION = 0.7

SEVERE_VIF = 10
CONCERNING_VIF = 5

# Above this VIF a column is a linear combination of the others, up to rounding error.
_PERFECT_FIT_VIF = 1e9

_PAIR_STATISTICS = (
    "n",
    "mean_1",
    "mean_2",
    "squares_1",
    "squares_2",
    "products",
    "low_1",
    "low_2",
    "high_1",
    "high_2",
)


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's pairwise moments. Entry (i, j) describes column i on rows where j is also present."""
    shift = None
    n = sums = squares = products = 0.0
    low, high = np.inf, -np.inf
    for batch in filter(len, batches):
        values = as_matrix(batch.columns)
        present = np.isfinite(values)
        values[~present] = np.nan
        if shift is None:
            # Shift by the first batch's median to avoid catastrophic cancellation in the sums of squares.
            median = np.sort(values, axis=0)[
                present.sum(axis=0) // 2, np.arange(values.shape[1])
            ]
            shift = np.nan_to_num(median)
        shifted = np.where(present, values - shift, 0.0)
        mask = present.astype(float)
        n = n + mask.T @ mask
        sums = sums + shifted.T @ mask
        squares = squares + (shifted * shifted).T @ mask
        products = products + shifted.T @ shifted
        pairwise_rows = [values[has_other] for has_other in present.T]
        low = np.fmin(
            low,
            np.column_stack(
                [np.fmin.reduce(rows, initial=np.inf) for rows in pairwise_rows]
            ),
        )
        high = np.fmax(
            high,
            np.column_stack(
                [np.fmax.reduce(rows, initial=-np.inf) for rows in pairwise_rows]
            ),
        )
    if shift is None:
        return
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift[:, None] + shifted_mean
    squares = squares - sums * shifted_mean
    products = products - sums * shifted_mean.T
    upper = np.triu_indices(len(shift))
    stats = (n, mean, mean.T, squares, squares.T, products, low, low.T, high, high.T)
    pair_stats = {name: stat[upper] for name, stat in zip(_PAIR_STATISTICS, stats)}
    yield pa.record_batch({"place_1": upper[0], "place_2": upper[1], **pair_stats})


def _upper_triangle_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for the column indices ``place_1 <= place_2``."""
    schema = "place_1 bigint, place_2 bigint, " + ", ".join(
        f"{name} double" for name in _PAIR_STATISTICS
    )
    partial_moments = df.selectExpr(
        *(f"double({quoted(name)})" for name in columns)
    ).mapInArrow(_pair_moments, schema)
    all_pairs = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id AS place_1",
        f"explode(sequence(id, {len(columns) - 1})) AS place_2",
        "0D AS n",
    )
    window = "(PARTITION BY place_1, place_2)"
    mean_deltas = (
        f"mean_{k} - try_divide(sum(n * mean_{k}) OVER {window}, sum(n) OVER {window}) AS gap_{k}"
        for k in (1, 2)
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{k} + n * gap_{k} * gap_{k}))" for k in (1, 2)
    )
    correlation = f"""
        CASE WHEN min(low_1) < max(high_1) AND min(low_2) < max(high_2) THEN
            if(place_1 = place_2, 1, greatest(-1, least(1, try_divide(sum(products + n * gap_1 * gap_2), {denominator}))))
        END"""
    return (
        partial_moments.unionByName(all_pairs, allowMissingColumns=True)
        .selectExpr("*", *mean_deltas)
        .groupBy("place_1", "place_2")
        .agg(expr("sum(bigint(n)) AS n_pairs"), expr(correlation).alias("correlation"))
    )


def _with_column_names(
    pairs: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    names = (
        get(constant_array(columns), expr(f"int(place_{k})")).alias(f"feature_{k}")
        for k in (1, 2)
    )
    return pairs.select(*names, *extra_cols)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise-complete Pearson correlation of every ordered pair; null if either column is constant."""
    mirror_expr = "explode(array_distinct(array(array(place_1, place_2), array(place_2, place_1)))) AS places"
    mirrored = _upper_triangle_correlations(df, columns).selectExpr(
        mirror_expr, "n_pairs", "correlation"
    )
    indexed = mirrored.selectExpr(
        "places[0] AS place_1", "places[1] AS place_2", "n_pairs", "correlation"
    )
    return _with_column_names(indexed, columns, "n_pairs", "correlation")


def correlated_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return pairs of distinct columns with 'high' or 'moderate' correlation, ranked from 1 within each band."""
    abs_corr = F.abs("correlation")
    band_window = Window.partitionBy("band").orderBy(
        abs_corr.desc(), "place_1", "place_2"
    )
    pairs = (
        _upper_triangle_correlations(df, columns)
        .where((col("place_1") < col("place_2")) & (abs_corr > MODERATE_CORRELATION))
        .withColumn(
            "band", when(abs_corr > HIGH_CORRELATION, "high").otherwise("moderate")
        )
        .withColumn("correlation", bround("correlation", 4))
        .withColumn("place", row_number().over(band_window))
    )
    return _with_column_names(pairs, columns, "correlation", "band", "place")


def _gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix: the dot product of every pair of columns."""
    shape = (len(df.columns), len(df.columns))

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (as_matrix(batch.columns) for batch in batches)
        return sum((matrix.T @ matrix for matrix in matrices), np.zeros(shape))

    return sum_over_partitions(df, compute_partial_gram, shape)


def _variance_inflation_factor(gram: np.ndarray, col_idx: int) -> float:
    """Return a column's sum of squares divided by its residual sum of squares when regressed on the other columns."""
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms)
    predictors = np.arange(len(gram)) != col_idx
    weights = np.linalg.lstsq(
        cosines[np.ix_(predictors, predictors)],
        cosines[predictors, col_idx],
        rcond=1e-14,
    )[0]
    unexplained = 1 - weights @ cosines[predictors, col_idx]
    return (
        math.inf
        if unexplained < 1 / _PERFECT_FIT_VIF
        else round(float(1 / unexplained), 2)
    )


def _vif_band(vif: float | None) -> str:
    if vif is None:
        return "constant"
    if vif > SEVERE_VIF:
        return "severe"
    return "concerning" if vif > CONCERNING_VIF else "acceptable"


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each median-imputed column's VIF without an intercept. Constant columns are excluded from the fit."""
    encoding = fit_encoding(df, FeatureSpec(numeric=columns, standardise=False))
    non_constant = encoding.restricted_to(
        encoder.column for encoder in encoding.numbers if encoder.varies
    )
    vifs = {}
    if non_constant.columns:
        gram = _gram_matrix(non_constant.encode(df).select(*non_constant.code_columns))
        vifs = {
            name: _variance_inflation_factor(gram, col_idx)
            for col_idx, name in enumerate(non_constant.columns)
        }
    records = ((name, vifs.get(name), _vif_band(vifs.get(name))) for name in columns)
    return create_small_table(
        df.sparkSession, records, "feature string, vif double, band string"
    )
