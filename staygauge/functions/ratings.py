"""Rating categories and the binary "excellent" label."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from staygauge.functions.expressions import ColumnOrName, as_column, indicator

EXCELLENT_THRESHOLD = 4.8

# Minimum rating for each category, in descending order.
CATEGORY_THRESHOLDS = {"Excellent": EXCELLENT_THRESHOLD, "Very Good": 4.5, "Good": 4.0}
LOWEST_CATEGORY = "Below Average"


def rating_category(rating: ColumnOrName) -> Column:
    rating = as_column(rating)
    category_exprs = (
        when(rating >= threshold, name)
        for name, threshold in CATEGORY_THRESHOLDS.items()
    )
    return coalesce(*category_exprs, lit(LOWEST_CATEGORY))


def is_excellent(
    rating: ColumnOrName, threshold: float = EXCELLENT_THRESHOLD
) -> Column:
    """Return the class label: 1 if the rating is at or above the threshold, otherwise 0."""
    return indicator(as_column(rating) >= threshold)


def predicted_class(probability: ColumnOrName) -> Column:
    """Return 1 (excellent) if the probability is greater than 0.5, or 0 if it is 0.5 or less."""
    return (as_column(probability) > 0.5).cast("int")
