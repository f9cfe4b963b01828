"""Fit feature encoders: medians, scaling parameters, modes and smoothed target means.

Each column is scanned once and aggregated into counts per value and fold. All statistics are derived from those
counts, so fitting encodings for every cross-validation fold costs little more than fitting a single one.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    exp,
    get,
    ifnull,
    lit,
    stddev_pop,
    try_divide,
)
from pyspark.sql.types import NumericType

from staygauge.columns import TARGET_ENCODED_COLUMNS
from staygauge.concurrency import run_concurrently
from staygauge.functions import aggregates
from staygauge.functions.expressions import (
    ColumnOrName,
    as_column,
    constant_array,
    quoted,
)
from staygauge.operators import quantiles
from staygauge.operators.encoding import (
    MAX_INLINE_CATEGORIES,
    Encoding,
    LabelSummary,
    NumericEncoder,
    OneHotCode,
    TargetEncoder,
)
from staygauge.operators.splitting import FOLD_COLUMN
from staygauge.sources.workspace import truncate_lineage, materialize

# Row count at which a category's mean and the prior are weighted equally. SMOOTHING sets the width of the sigmoid.
HALF_WEIGHT_ROWS = 20
SMOOTHING = 10

# Each one-hot indicator adds a model parameter, so columns above this cardinality must be target-encoded.
MAX_INDICATORS = 100_000

_GRID_STEPS_PER_BIN = 8


@dataclass(frozen=True)
class FeatureSpec:
    """Encoding configuration for the input columns. If ``bins`` is set, quantile bin edges are also fitted."""

    numeric: Sequence[str] = ()
    target_encoded: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    standardise: bool = True
    bins: int = 0

    @classmethod
    def by_type(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target_encode: Sequence[str] = TARGET_ENCODED_COLUMNS,
        **options,
    ) -> "FeatureSpec":
        """Infer a spec from the schema. Non-numeric columns are one-hot encoded unless listed in ``target_encode``."""
        numeric = [
            name
            for name in features
            if isinstance(rows.schema[name].dataType, NumericType)
        ]
        categorical = [name for name in features if name not in numeric]
        target_encoded = [name for name in categorical if name in target_encode]
        return cls(
            numeric,
            target_encoded,
            [name for name in categorical if name not in target_encode],
            **options,
        )


def smoothed_mean(
    n_rows: ColumnOrName, label_sum: ColumnOrName, prior: Column
) -> Column:
    """Return a group's mean label, shrunk towards the prior. Smaller groups shrink more; empty ones get the prior."""
    weight = 1 / (1 + exp((HALF_WEIGHT_ROWS - as_column(n_rows)) / SMOOTHING))
    return ifnull(weight * try_divide(label_sum, n_rows) + (1 - weight) * prior, prior)


def fit_encoding(
    rows: DataFrame, spec: FeatureSpec, label: str | None = None
) -> Encoding:
    """Fit an encoding on all rows. ``label`` is only required for target encoding."""
    if label is None:
        rows = rows.withColumn("_no_label", lit(0.0))
        label = "_no_label"
    return fit_fold_encodings(rows, spec, label, folds=0)[0]


def fit_fold_encodings(
    rows: DataFrame, spec: FeatureSpec, label: str, folds: int
) -> list[Encoding]:
    """Return one encoding per ``cv_fold``, fitted with that fold held out, followed by one fitted on all rows."""
    rows = rows if folds else rows.withColumn(FOLD_COLUMN, lit(-1))

    def fit_labels_and_categories():
        labels = _summarise_labels(rows, label, folds)
        return labels, _fit_categorical_encoders(rows, spec, label, labels)

    statistics, (labels, encoders) = run_concurrently(
        rows.sparkSession,
        lambda: _numeric_statistics(rows, spec, folds),
        fit_labels_and_categories,
    )
    return [
        Encoding(
            [
                _fit_numeric_encoder(
                    name, statistics.get((fit, name)), summary.n_rows, spec
                )
                for name in spec.numeric
            ],
            [
                encoders.get((fit, name), TargetEncoder(name, None, {}))
                for name in spec.target_encoded
            ],
            [
                encoders.get((fit, name), OneHotCode(name, None, []))
                for name in spec.one_hot
            ],
            summary,
        )
        for fit, summary in enumerate(labels)
    ]


def compute_medians_and_modes(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, float], dict[str, str]]:
    """Return exact medians of numeric columns and modes of the others, omitting columns with no values."""
    spec = FeatureSpec.by_type(rows, columns, target_encode=())

    def compute_modes() -> dict[str, str]:
        if not spec.one_hot:
            return {}
        unpivoted = rows.selectExpr(_unpivot_sql(spec.one_hot, "string")).where(
            "value IS NOT NULL"
        )
        counts = unpivoted.groupBy("place", "value").agg(count("*").alias("n"))
        mode_rows = counts.groupBy("place").agg(_mode_from_counts()).collect()
        return {
            spec.one_hot[column_index]: mode for column_index, mode in sorted(mode_rows)
        }

    statistics, modes = run_concurrently(
        rows.sparkSession,
        lambda: _numeric_statistics(
            rows.withColumn(FOLD_COLUMN, lit(-1)), spec, folds=0
        ),
        compute_modes,
    )
    return {
        name: statistics[0, name].median
        for name in spec.numeric
        if (0, name) in statistics
    }, modes


def summarise_label(rows: DataFrame, label: str) -> LabelSummary:
    return _summarise_labels(rows.withColumn(FOLD_COLUMN, lit(-1)), label, folds=0)[0]


def _replicate_per_fit(rows: DataFrame, folds: int) -> DataFrame:
    """Replicate each row for every fit that includes its fold. Fit ``k`` holds out fold ``k``; the last uses all."""
    return rows.withColumn(
        "fit", F.expr(f"explode(array_remove(sequence(0, {folds}), {FOLD_COLUMN}))")
    ).drop(FOLD_COLUMN)


def _unpivot_sql(columns: Sequence[str], kind: str) -> str:
    return f"posexplode(array({', '.join(f'{kind}({quoted(name)})' for name in columns)})) AS (place, value)"


def _mode_from_counts() -> Column:
    """Return an aggregate expression for the mode of value counts, breaking ties by the smallest value."""
    return F.expr("min(struct(-n, value)).value")


def _summarise_labels(rows: DataFrame, label: str, folds: int) -> list[LabelSummary]:
    labels = _replicate_per_fit(
        rows.selectExpr(FOLD_COLUMN, f"double({quoted(label)}) AS label"), folds
    )
    agg_exprs = (
        count("*"),
        aggregates.mean("label"),
        F.min("label"),
        F.max("label"),
        stddev_pop("label"),
    )
    summaries = {
        fit: LabelSummary(*summary)
        for fit, *summary in labels.groupBy("fit").agg(*agg_exprs).collect()
    }
    return [summaries.get(fit, LabelSummary()) for fit in range(folds + 1)]


def _bin_edges(values: Sequence[float], bins: int) -> list[float]:
    """Return edges that split the distinct values evenly into at most ``bins`` bins."""
    distinct = np.unique(values)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > bins:
        midpoints = midpoints[np.arange(1, bins) * len(distinct) // bins - 1]
    return midpoints.tolist()


def _numeric_statistics(
    rows: DataFrame, spec: FeatureSpec, folds: int
) -> dict[tuple[int, str], Row]:
    """Compute summary statistics over finite values, keyed by fit and column."""
    if not spec.numeric:
        return {}
    unpivoted = rows.selectExpr(
        FOLD_COLUMN, _unpivot_sql(spec.numeric, "double")
    ).where("abs(value) < double('inf')")
    agg_exprs = {
        "n_present": F.sum("n"),
        "median": quantiles.quantile(0.5),
        "varies": ~aggregates.is_constant("value"),
        "mean": quantiles.ranked_mean(),
        "squares": quantiles.ranked_squared_deviations(),
    }
    if spec.bins:
        agg_exprs["grid"] = quantiles.quantile_grid(_GRID_STEPS_PER_BIN * spec.bins)[
            "value"
        ]
    counts = truncate_lineage(
        unpivoted.groupBy(FOLD_COLUMN, "place", "value").agg(count("*").alias("n"))
    )
    ranked = quantiles.rank_counts(
        _replicate_per_fit(counts, folds), ["fit", "place"], sketch_from=counts
    )
    statistics = ranked.groupBy("fit", "place").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return {(row.fit, spec.numeric[row.place]): row for row in statistics.collect()}


def _fit_numeric_encoder(
    column: str, statistics: Row | None, n_rows: int, spec: FeatureSpec
) -> NumericEncoder:
    """Fit a numeric encoder, deriving the mean and scale after median imputation from the finite values' statistics."""
    if statistics is None:
        return NumericEncoder(column)
    bin_edges = _bin_edges(statistics.grid, spec.bins) if spec.bins else []
    if not spec.standardise:
        return NumericEncoder(column, statistics.median, statistics.varies, bin_edges)
    missing_rate = 1 - statistics.n_present / n_rows
    median_offset = statistics.median - statistics.mean
    variance = (
        statistics.squares / n_rows
        + missing_rate * (1 - missing_rate) * median_offset * median_offset
    )
    mean = statistics.mean + missing_rate * median_offset
    scale = math.sqrt(variance) or 1.0
    return NumericEncoder(
        column, statistics.median, statistics.varies, bin_edges, mean, scale
    )


def _sum_counts(counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("label_sum").alias("label_sum")
    )


def _category_counts(
    rows: DataFrame, columns: Sequence[str], label: str, folds: int
) -> DataFrame:
    """Aggregate ``n`` and ``label_sum`` by ``value`` (including null) and ``slot``, the flat (fit, column) index."""
    unpivoted = rows.selectExpr(
        FOLD_COLUMN,
        "1 AS n",
        f"double({quoted(label)}) AS label_sum",
        _unpivot_sql(columns, "string"),
    )
    by_fit = _replicate_per_fit(
        _sum_counts(unpivoted, FOLD_COLUMN, "place", "value"), folds
    )
    return truncate_lineage(
        _sum_counts(by_fit, F.expr(f"fit * {len(columns)} + place AS slot"), "value")
    )


def _smoothed_means(
    counts: DataFrame, modes: Sequence[str | None], priors: Sequence[float | None]
) -> DataFrame:
    """Compute the smoothed target mean (``code``) per slot and value, after imputing nulls with the slot's mode."""
    value = ifnull("value", get(constant_array(modes), "slot")).alias("value")
    mean = smoothed_mean(
        "n", "label_sum", get(constant_array(priors, "double"), "slot")
    )
    imputed = _sum_counts(counts, "slot", value).where("value IS NOT NULL")
    # Round off floating-point noise from summation order, so equivalent categories get equal codes on every run.
    return imputed.select("slot", "value", F.round(mean, 13).alias("code"))


def _collect_means(
    means: DataFrame, large_slots: Sequence[int]
) -> dict[int, dict[str, float] | DataFrame]:
    """Return the means per slot: a materialized DataFrame for large slots, otherwise a dict sorted by category."""
    is_large = array_contains(constant_array(large_slots, "int"), col("slot"))
    means_by_slot = defaultdict(dict)
    for slot, value, code in sorted(means.where(~is_large).collect()):
        means_by_slot[slot][value] = code
    if large_slots:
        materialized = materialize(means.where(is_large), "category-means")
        means_by_slot |= {
            slot: materialized.where(col("slot") == slot).drop("slot")
            for slot in large_slots
        }
    return means_by_slot


def _needs_lookup_table(column: str, cardinality: int, spec: FeatureSpec) -> bool:
    if column in spec.one_hot and cardinality > MAX_INDICATORS:
        raise ValueError(
            f"{column} has {cardinality} values, too many for indicators; target-encode it instead"
        )
    return column in spec.target_encoded and cardinality > MAX_INLINE_CATEGORIES


def _fit_categorical_encoders(
    rows: DataFrame, spec: FeatureSpec, label: str, labels: Sequence[LabelSummary]
) -> dict[tuple[int, str], TargetEncoder | OneHotCode]:
    """Fit categorical encoders, keyed by fit and column. All-null columns are omitted."""
    columns = [*spec.target_encoded, *spec.one_hot]
    if not columns:
        return {}
    slots = [(fit, column) for fit in range(len(labels)) for column in columns]
    counts = _category_counts(rows, columns, label, folds=len(labels) - 1)
    slot_stats = (
        counts.where("value IS NOT NULL")
        .groupBy("slot")
        .agg(_mode_from_counts(), count("*"))
        .collect()
    )
    modes = {slot: mode for slot, mode, _ in slot_stats}
    large_slots = [
        slot
        for slot, _, cardinality in slot_stats
        if _needs_lookup_table(slots[slot][1], cardinality, spec)
    ]
    priors = [labels[fit].mean for fit, _ in slots]
    means = _collect_means(
        _smoothed_means(
            counts, [modes.get(slot) for slot in range(len(slots))], priors
        ),
        large_slots,
    )

    def build_encoder(slot: int) -> TargetEncoder | OneHotCode:
        column = slots[slot][1]
        if column in spec.one_hot:
            return OneHotCode(column, modes[slot], list(means[slot]))
        return TargetEncoder(
            column, modes[slot], means[slot], _target_bin_edges(means[slot], spec.bins)
        )

    return {slots[slot]: build_encoder(slot) for slot in modes}


def _target_bin_edges(means: dict[str, float] | DataFrame, bins: int) -> list[float]:
    if not bins:
        return []
    if isinstance(means, DataFrame):
        return _bin_edges(
            means.approxQuantile("code", np.linspace(0, 1, bins).tolist(), 1e-4), bins
        )
    return _bin_edges(list(means.values()), bins)
