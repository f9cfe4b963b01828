"""The feature template: the columns a model expects in raw user rows, and their defaults for missing values."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from staygauge.columns import CATEGORY_COLUMNS, feature_columns
from staygauge.operators.encoder_fitting import compute_medians_and_modes
from staygauge.sources import storage
from staygauge.sources.tables import create_small_table

_TABLE_SCHEMA = (
    "feature string, feature_no int, default_number double, default_text string"
)


@dataclass(frozen=True)
class FeatureTemplate:
    columns: Sequence[str]
    medians: Mapping[str, float]
    modes: Mapping[str, str]

    def is_category(self, column: str) -> bool:
        return column in CATEGORY_COLUMNS or (
            column in self.modes and column not in self.medians
        )

    def default(self, column: str) -> Column:
        """Return the column's mode or median, falling back to null if categorical and 0 if numeric."""
        if self.is_category(column):
            return lit(self.modes.get(column)).cast("string")
        return lit(float(self.medians.get(column, 0)))

    @classmethod
    def learn(cls, processed_df: DataFrame) -> "FeatureTemplate":
        """Fit a template on a processed table, using exact numeric medians and categorical modes."""
        features = feature_columns(processed_df.columns)
        return cls(features, *compute_medians_and_modes(processed_df, features))

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureTemplate":
        """Build a template from a DataFrame with one row per feature, as produced by ``to_table``."""
        rows = sorted(df.collect(), key=lambda row: (row.feature_no, row.feature))
        numeric_defaults = {
            row.feature: row.default_number
            for row in rows
            if row.default_number is not None
        }
        return cls(
            [row.feature for row in rows],
            {
                feature: value
                for feature, value in numeric_defaults.items()
                if math.isfinite(value)
            },
            {
                row.feature: row.default_text
                for row in rows
                if row.default_text is not None
            },
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (name, i, self.medians.get(name), self.modes.get(name))
            for i, name in enumerate(self.columns, 1)
        )
        return create_small_table(spark, rows, _TABLE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTemplate":
        document = storage.read_json(spark, path, "feature template")
        return cls(document["columns"], document["medians"], document["modes"])
