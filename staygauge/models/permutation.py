"""Permutation importance: the drop in a rating model's R2 when one input column is permuted.

Rows are indexed once. Each permutation ranks only those indices by a hash, so it spans the whole table. Columns are
encoded independently, so permuting an encoded column is equivalent to permuting its input, and one set of row pairs
can be reused for every column. Linear models need no rescoring: permuting a column only changes that column's term.
Forests traverse their trees once per row pair for all columns.
"""

import statistics
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, ifnull, lit, xxhash64

from staygauge.columns import RATING, ROW_ID
from staygauge.functions import aggregates
from staygauge.functions.expressions import constant_array
from staygauge.models.forest_scoring import ForestPredictor
from staygauge.models.linear import LinearPredictor
from staygauge.models.model import Model
from staygauge.operators.encoding import Encoding, code_column
from staygauge.operators.ordering import add_row_numbers, with_hash_blocks
from staygauge.operators.partitioning import shuffle_partitions
from staygauge.operators.target_transforms import FormulaTransform
from staygauge.sources.tables import create_small_table
from staygauge.sources.workspace import materialize

_SCHEMA = "feature string, base_r2 double, importance_mean double, importance_std double, removable boolean"


def _with_random_rank(rows: DataFrame, key: str, output: str, seed: int) -> DataFrame:
    hashed_df = rows.withColumn(
        "draw", xxhash64(lit("permutation"), lit(seed), "repeat", key)
    )
    return add_row_numbers(
        with_hash_blocks(hashed_df, "draw"), ["repeat"], ["draw", key], output
    ).drop("draw")


def _permuted_pairs(scored: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Join each row to its donor row in each repeat's permutation, adding the donor's codes as ``donated``."""
    n_partitions = shuffle_partitions(scored.sparkSession)
    indexed_df = materialize(
        _with_random_rank(scored.withColumn("repeat", lit(-1)), ROW_ID, "seat", seed),
        "seated",
    )
    repeated_df = indexed_df.selectExpr(
        "seat AS donor", f"explode(sequence(0, {repeats - 1})) AS repeat"
    )
    donors_df = indexed_df.selectExpr("seat AS donor", "codes AS donated")
    permuted_df = _with_random_rank(repeated_df, "donor", "seat", seed).join(
        donors_df, "donor"
    )
    # Scoring multiplies the work per joined row, so keep the full partition count even when the shuffle is small.
    return permuted_df.repartition(n_partitions, "seat").join(
        indexed_df.drop("repeat"), "seat"
    )


def _is_additive_model(model: Model) -> bool:
    is_linear = (
        isinstance(model.predictor, LinearPredictor) and not model.predictor.logistic
    )
    return is_linear and model.transform == FormulaTransform()


def _linear_terms(predictor: LinearPredictor, encoding: Encoding) -> list[Column]:
    """Return each used column's contribution to a linear prediction."""
    weights = iter(predictor.coefficients)
    scalar_terms = [
        col(code_column(encoder.column)) * next(weights) for encoder in encoding.scalars
    ]
    indicator_terms = (
        encoder.pick(constant_array(islice(weights, len(encoder.values)), "double"))
        for encoder in encoding.indicators
    )
    return scalar_terms + [ifnull(term, lit(0.0)) for term in indicator_terms]


def _donor_codes(model: Model) -> Column:
    """Return the values to permute, in the form best suited to the model: bins, linear terms or encoded values."""
    if isinstance(model.predictor, ForestPredictor):
        return model.predictor.cells(model.encoding)
    codes = (
        _linear_terms(model.predictor, model.encoding)
        if _is_additive_model(model)
        else model.encoding.code_columns
    )
    return array(*codes).cast("array<double>")


def _error_increase_by_terms(
    model: Model, pairs: DataFrame
) -> dict[tuple[str, int], float]:
    """Return the increase in the sum of squared errors (SSE) per column and repeat. Codes must be linear terms."""
    columns = model.encoding.used_columns
    deltas = (f"(codes[{i}] - donated[{i}])" for i in range(len(columns)))
    increase_df = pairs.groupBy("repeat").agg(
        *(expr(f"sum({delta} * ({delta} + 2 * residual))") for delta in deltas)
    )
    return {
        (column, repeat): increase
        for repeat, *sums in increase_df.collect()
        for column, increase in zip(columns, sums)
    }


def _score_permutations(model: Model, pairs: DataFrame) -> DataFrame:
    """Compute ``prediction`` with the donor's code at each column index (``place``), skipping no-op swaps."""
    encoding = model.encoding
    passthrough_cols = ("repeat", "label", "residual")
    if isinstance(model.predictor, ForestPredictor):
        pairs = pairs.select(*passthrough_cols, "codes", "donated")
        swapped_df = model.predictor.apply_with_swaps(
            pairs, encoding, "codes", "donated", "prediction"
        )
        return swapped_df.withColumn(
            "prediction", model.transform.inverse("prediction")
        )
    changed_df = pairs.selectExpr(
        *passthrough_cols, "codes", "posexplode(donated) AS (place, value)"
    ).where("value != codes[place]")
    code_exprs = (
        f"if(place = {i}, value, codes[{i}]) AS {name}"
        for i, name in enumerate(encoding.code_columns)
    )
    return model.predict_encoded(
        changed_df.selectExpr(*passthrough_cols, "place", *code_exprs), "prediction"
    )


def _error_increase_by_scoring(
    model: Model, pairs: DataFrame
) -> dict[tuple[str, int], float]:
    """Return the SSE increase per column and repeat for any model, rescoring only rows whose value changed."""
    encoding = model.encoding
    rescored_df = _score_permutations(model, pairs)
    increase_df = rescored_df.groupBy("place", "repeat").agg(
        expr("sum(pow(label - prediction, 2) - pow(residual, 2))")
    )
    return {
        (encoding.used_columns[index], repeat): increase
        for index, repeat, increase in increase_df.collect()
    }


def permutation_importance(
    model: Model,
    labelled_df: DataFrame,
    label: str = RATING,
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return each input column's drop in R2 (mean and population standard deviation) and whether it is removable.

    All metrics are null if the label is constant, because R2 is then undefined.
    """
    spark = labelled_df.sparkSession
    encoding = model.encoding
    predictions_df = model.predict_encoded(encoding.encode(labelled_df), "_prediction")
    is_linear = _is_additive_model(model)
    scored_df = predictions_df.select(
        ROW_ID,
        col(label).alias("label"),
        (col(label) - col("_prediction")).alias("residual"),
        _donor_codes(model).alias("codes"),
    )
    scored_df = materialize(scored_df, "scored")
    sse_expr = expr("sum(residual * residual)")
    sse, total_sum_squares = scored_df.agg(
        sse_expr, count("*") * aggregates.population_variance("label")
    ).first()
    if not total_sum_squares or sse is None:
        return create_small_table(
            spark,
            [(column, None, None, None, None) for column in encoding.columns],
            _SCHEMA,
        )

    sse_increases = {}
    if encoding.used_columns:
        pairs_df = _permuted_pairs(scored_df, repeats, seed)
        sse_increases = (
            _error_increase_by_terms if is_linear else _error_increase_by_scoring
        )(model, pairs_df)
    results = []
    for column in encoding.columns:
        r2_drops = [
            sse_increases.get((column, repeat), 0.0) / total_sum_squares
            for repeat in range(repeats)
        ]
        mean = statistics.fmean(r2_drops)
        results.append(
            (
                column,
                1 - sse / total_sum_squares,
                mean,
                statistics.pstdev(r2_drops),
                mean <= 0,
            )
        )
    return create_small_table(spark, results, _SCHEMA)
