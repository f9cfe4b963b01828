"""Fitted feature encoders and the transformations that apply them.

Each input column maps to one *code* column: an imputed and scaled number, a smoothed target mean, or a one-hot
category index. Models expand these codes into features. See ``encoder_fitting`` for how encoders are fitted.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    col,
    concat,
    expr,
    get,
    ifnull,
    inline,
    lit,
    size,
)

from staygauge.functions.expressions import (
    constant_array,
    constant_lookup,
    double_literal,
    quoted,
)
from staygauge.operators.lookup import join_lookup
from staygauge.sources import storage
from staygauge.sources.sinks import write_table
from staygauge.sources.tables import create_small_table

# Lookups with up to this many categories are inlined as literals in the query plan; larger ones use a join.
MAX_INLINE_CATEGORIES = 1_000

CATEGORY_CODES_SCHEMA = "value string, code double"


def code_column(column: str) -> str:
    """Return the code column name for an input column, escaping characters that MLlib does not support."""
    return "_code_" + re.sub(
        r"[^A-Za-z0-9_]", lambda match: f"x{ord(match[0]):x}", column
    )


@dataclass(frozen=True)
class LabelSummary:
    """Summary statistics of the label over the training rows."""

    n_rows: int = 0
    mean: float | None = None
    low: float | None = None
    high: float | None = None
    deviation: float | None = None


@dataclass(frozen=True)
class NumericEncoder:
    """Imputes with ``median`` (0 if the column had no values) and scales. ``cuts`` are the bin edges for forests."""

    column: str
    median: float | None = None
    varies: bool = False
    cuts: Sequence[float] = ()
    mean: float = 0.0
    scale: float = 1.0

    @property
    def features(self) -> list[str]:
        return [f"num__{self.column}"]


@dataclass(frozen=True)
class TargetEncoder:
    """Imputes with ``mode`` and maps categories to smoothed target ``means`` (a DataFrame at high cardinality)."""

    column: str
    mode: str | None
    means: Mapping[str, float] | DataFrame
    cuts: Sequence[float] = ()

    @property
    def features(self) -> list[str]:
        return [] if self.mode is None else [f"target__{self.column}"]


@dataclass(frozen=True)
class OneHotCode:
    """Imputes with ``mode`` and maps categories to their index in the sorted ``values`` (``len(values)`` if unseen)."""

    column: str
    mode: str | None
    values: Sequence[str]

    @property
    def features(self) -> list[str]:
        return [f"cat__{self.column}_{value}" for value in self.values]

    def pick(self, lookup_array: Column) -> Column:
        """Return the element of ``lookup_array`` at an encoded row's category index, or null for an unseen category."""
        return get(lookup_array, expr(f"int({code_column(self.column)})"))


@dataclass(frozen=True)
class Encoding:
    """Everything learned from the fitting rows. Features are ordered: numbers, target-encoded, indicators."""

    numbers: Sequence[NumericEncoder]
    targets: Sequence[TargetEncoder]
    one_hots: Sequence[OneHotCode]
    label: LabelSummary

    @property
    def columns(self) -> list[str]:
        """All input columns, including those that produce no features because they had no values."""
        return [
            encoder.column for encoder in (*self.numbers, *self.targets, *self.one_hots)
        ]

    @property
    def scalars(self) -> list[NumericEncoder | TargetEncoder]:
        """The encoders whose output is used directly as a single feature."""
        return [
            encoder for encoder in (*self.numbers, *self.targets) if encoder.features
        ]

    @property
    def indicators(self) -> list[OneHotCode]:
        return [encoder for encoder in self.one_hots if encoder.values]

    @property
    def indicator_counts(self) -> list[int]:
        return [len(encoder.values) for encoder in self.indicators]

    @property
    def used_columns(self) -> list[str]:
        """The input columns that produce features, in feature order."""
        return [encoder.column for encoder in (*self.scalars, *self.indicators)]

    @property
    def code_columns(self) -> list[str]:
        return [code_column(column) for column in self.used_columns]

    @property
    def feature_names(self) -> list[str]:
        return [
            name
            for encoder in (*self.scalars, *self.indicators)
            for name in encoder.features
        ]

    @property
    def feature_sources(self) -> list[str]:
        """The source column of each feature."""
        return [
            encoder.column
            for encoder in (*self.scalars, *self.indicators)
            for _ in encoder.features
        ]

    def restricted_to(self, columns: Iterable[str]) -> "Encoding":
        """Return the encoding for a subset of columns. Columns are fitted independently, so no refit is needed."""
        selected = set(columns)
        groups = (self.numbers, self.targets, self.one_hots)
        return Encoding(
            *(
                [encoder for encoder in group if encoder.column in selected]
                for group in groups
            ),
            self.label,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a code column for every input column. Columns missing from ``rows`` are treated as all null."""
        available = set(rows.columns)

        def cast_sql(column: str, data_type: str) -> str:
            return f"try_cast({quoted(column) if column in available else 'null'} AS {data_type})"

        codes = {}
        for encoder in self.numbers:
            value = cast_sql(encoder.column, "double")
            imputed = f"if(abs({value}) < double('inf'), {value}, {double_literal(encoder.median or 0.0)})"
            codes[encoder.column] = expr(
                f"({imputed} - {double_literal(encoder.mean)}) / {double_literal(encoder.scale)}"
            )

        lookups = [
            (encoder, encoder.means, self.label.mean) for encoder in self.targets
        ]
        for encoder in self.one_hots:
            lookups.append(
                (
                    encoder,
                    {value: float(i) for i, value in enumerate(encoder.values)},
                    len(encoder.values),
                )
            )
        for encoder, lookup, default in lookups:
            category = ifnull(
                expr(cast_sql(encoder.column, "string")), lit(encoder.mode)
            )
            rows, category_code = _lookup_category_code(
                rows, category, lookup, code_column(encoder.column)
            )
            codes[encoder.column] = ifnull(category_code, lit(default))
        return rows.withColumns(
            {code_column(column): code for column, code in codes.items()}
        )

    def indicator_array(self) -> Column:
        """Return all one-hot indicators of an encoded row as a 0/1 array, concatenated in column order."""
        array_exprs = (
            f"transform(sequence(0, {len(encoder.values) - 1}), place -> int(place = {code_column(encoder.column)}))"
            for encoder in self.indicators
        )
        return expr(
            f"concat({', '.join(['cast(array() AS array<int>)', *array_exprs])})"
        )

    def active_indicators(self) -> Column:
        """Return the names of the one-hot indicators set to 1 in an encoded row."""
        names = (
            encoder.pick(constant_array(encoder.features))
            for encoder in self.indicators
        )
        return array_compact(array(*names).cast("array<string>"))

    def feature_rows(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the sparse feature matrix as ``(key, feature, encoded)`` rows, omitting zero-valued indicators."""
        names = concat(
            constant_array(encoder.features[0] for encoder in self.scalars), "_active"
        )
        scalars = array(
            *(code_column(encoder.column) for encoder in self.scalars)
        ).cast("array<double>")
        values = concat(scalars, array_repeat(lit(1.0), size("_active")))
        encoded = self.encode(rows).withColumn("_active", self.active_indicators())
        return encoded.select(
            key, inline(arrays_zip(names, values)).alias("feature", "encoded")
        )

    def with_vector(self, encoded: DataFrame, output: str) -> DataFrame:
        """Add an MLlib feature vector to encoded rows. The vector is sparse when one-hot indicators dominate."""
        one_hot_columns = {
            code_column(encoder.column): f"_sparse{i}"
            for i, encoder in enumerate(self.indicators)
        }
        if one_hot_columns:
            for name, count in zip(one_hot_columns, self.indicator_counts):
                encoded = encoded.withMetadata(
                    name, {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
                )
            # Category sizes come from the metadata, so fit() scans no data. dropLast drops the unseen-category index.
            one_hot_encoder = OneHotEncoder(
                inputCols=list(one_hot_columns),
                outputCols=list(one_hot_columns.values()),
                dropLast=True,
            )
            encoded = one_hot_encoder.fit(encoded).transform(encoded)
        input_columns = [
            *(code_column(encoder.column) for encoder in self.scalars),
            *one_hot_columns.values(),
        ]
        return (
            VectorAssembler(inputCols=input_columns, outputCol=output)
            .transform(encoded)
            .drop(*one_hot_columns.values())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        targets = []
        for encoder in self.targets:
            if isinstance(encoder.means, DataFrame):
                write_table(encoder.means, _means_path(folder, encoder.column))
                encoder = replace(encoder, means=None)
            targets.append(encoder)
        groups = {
            "numbers": self.numbers,
            "targets": targets,
            "one_hots": self.one_hots,
        }
        document = {
            group: [_to_dict(encoder) for encoder in encoders]
            for group, encoders in groups.items()
        }
        document |= {"label": _to_dict(self.label), "feature_names": self.feature_names}
        storage.write_json(spark, f"{folder}/encoding.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        document = storage.read_json(spark, f"{folder}/encoding.json", "saved encoding")
        for params in document["targets"]:
            if params["means"] is None:
                params["means"] = spark.read.schema(CATEGORY_CODES_SCHEMA).parquet(
                    _means_path(folder, params["column"])
                )
        return cls(
            [NumericEncoder(**params) for params in document["numbers"]],
            [TargetEncoder(**params) for params in document["targets"]],
            [OneHotCode(**params) for params in document["one_hots"]],
            LabelSummary(**document["label"]),
        )


def _lookup_category_code(
    rows: DataFrame,
    category: Column,
    lookup: Mapping[str, float] | DataFrame,
    output: str,
) -> tuple[DataFrame, Column]:
    """Return ``rows``, joined to the lookup if needed, and an expression for the category code (null if unseen)."""
    if not isinstance(lookup, DataFrame):
        if len(lookup) <= MAX_INLINE_CATEGORIES:
            return rows, constant_lookup(lookup, "double", category)
        lookup = create_small_table(
            rows.sparkSession, lookup.items(), CATEGORY_CODES_SCHEMA
        )
    joined = join_lookup(
        rows.withColumn("_category", category),
        lookup.toDF("_category", output),
        ["_category"],
    )
    return joined.drop("_category"), col(output)


def _means_path(folder: str, column: str) -> str:
    return f"{folder}/means{code_column(column)}"


def _to_dict(record) -> dict:
    return {field.name: getattr(record, field.name) for field in fields(record)}
