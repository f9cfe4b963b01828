"""Descriptive statistics of cleaned listings for exploratory reports and charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc,
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    ifnull,
    isnotnull,
    least,
    lit,
    ln,
    map_from_arrays,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from staygauge.columns import RATING
from staygauge.functions import listing
from staygauge.functions.aggregates import percent
from staygauge.functions.expressions import constant_array, quoted
from staygauge.functions.ratings import is_excellent, rating_category
from staygauge.operators import quantiles
from staygauge.operators.lookup import materialize_lookup, join_lookup

# Prevents floating-point error from misclassifying a value that lies on a bin edge or an outlier threshold.
_EDGE_TOLERANCE = 1e-9


def summary_statistics(processed_df: DataFrame) -> DataFrame:
    """Return one row with the listing count, mean rating, mean price and percentage of superhost listings."""

    def mean_or_null(name: str) -> Column:
        return avg(name if name in processed_df.columns else lit(None).cast("double"))

    return processed_df.agg(
        count("*").alias("total_listings"),
        mean_or_null(RATING).alias("avg_rating"),
        mean_or_null("price").alias("avg_price"),
        (100 * mean_or_null("host_is_superhost")).alias("superhost_pct"),
    )


def rating_statistics(rated_df: DataFrame, by: str) -> DataFrame:
    """Return each group's rating count, mean, exact median, sample standard deviation and percentage excellent."""
    return (
        quantiles.rank_values(rated_df, [by], RATING)
        .groupBy(by)
        .agg(
            F.sum("n").alias("n_rated"),
            quantiles.ranked_mean().alias("rating_mean"),
            quantiles.quantile(0.5).alias("rating_median"),
            quantiles.ranked_sample_stddev().alias("rating_std"),
            percent(F.sum(col("n") * is_excellent("value")), F.sum("n")).alias(
                "excellent_pct"
            ),
        )
    )


def city_statistics(rated_df: DataFrame) -> DataFrame:
    """Return rating statistics for each non-null city, rounded half to even to three decimal places."""
    metrics = (
        bround(F.round(name, 10), 3).alias(name)
        for name in ("rating_mean", "rating_median", "rating_std")
    )
    return rating_statistics(rated_df.dropna(subset="city"), "city").select(
        "city", "n_rated", *metrics
    )


def rating_boxplot(rated_df: DataFrame, by: str) -> DataFrame:
    """Return exact rating quartiles, whiskers (1.5 * IQR rule) and outlier counts for each non-null group."""
    ranked_df = quantiles.rank_values(rated_df.dropna(subset=by), [by], RATING)
    quartiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    quartiles_df = ranked_df.groupBy(by).agg(
        *(quantiles.quantile(q).alias(name) for name, q in quartiles.items())
    )
    max_whisker_length = 1.5 * (col("q3") - col("q1"))
    is_low_outlier = col(RATING) < col("q1") - max_whisker_length - _EDGE_TOLERANCE
    is_high_outlier = col(RATING) > col("q3") + max_whisker_length + _EDGE_TOLERANCE
    inlier_rating = when(~is_low_outlier & ~is_high_outlier, col(RATING))
    counts_df = rated_df.groupBy(by, RATING).agg(count("*").alias("n"))
    return (
        join_lookup(counts_df, quartiles_df, [by], "inner")
        .groupBy(by)
        .agg(
            F.sum("n").alias("n_rated"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(inlier_rating).alias("whisker_low"),
            F.max(inlier_rating).alias("whisker_high"),
            F.sum(col("n") * is_low_outlier.cast("int")).alias("n_low_outliers"),
            F.sum(col("n") * is_high_outlier.cast("int")).alias("n_high_outliers"),
        )
    )


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based ``histogram`` bin index of a value between ``low`` and ``high``."""
    position = ifnull(try_divide(bins * (value - low), high - low), lit(0.0))
    return least(floor(position + _EDGE_TOLERANCE), lit(bins - 1)).cast("int")


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    extremes_from: DataFrame | None = None,
) -> DataFrame:
    """Count a column of finite values in equal-width bins between each group's min and max, including empty bins.

    Bins are left-inclusive, and the last bin also includes the maximum. A group of identical values has one bin.
    Pass ``extremes_from`` to compute the bounds from a cheaper DataFrame with the same values, such as the input
    before deduplication.
    """
    values_df = df.select(*by, col(column).alias("value")).where(isnotnull("value"))
    bounds_source_df = df if extremes_from is None else extremes_from
    bounds_df = bounds_source_df.groupBy(*by).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    bounds_df = materialize_lookup(bounds_df.where(isnotnull("low")))
    if by:
        with_bounds_df = join_lookup(values_df, bounds_df, by, "inner")
    else:
        low, high = bounds_df.first() or (0.0, 0.0)
        with_bounds_df = values_df.withColumns({"low": lit(low), "high": lit(high)})

    value_range = col("high") - col("low")
    binned_df = with_bounds_df.select(
        *by,
        "low",
        "high",
        bin_index(col("value"), col("low"), col("high"), bins).alias("bin_no"),
        lit(1).alias("n"),
    )
    all_bins = explode(
        sequence(lit(0), when(value_range > 0, bins - 1).otherwise(0))
    ).alias("bin_no")
    counts_df = (
        binned_df.unionByName(
            bounds_df.select(*by, "low", "high", all_bins, lit(0).alias("n"))
        )
        .groupBy(*by, "low", "high", "bin_no")
        .agg(F.sum("n").alias("n_rows"))
    )
    return counts_df.select(
        *by,
        "bin_no",
        (col("low") + col("bin_no") * value_range / bins).alias("bin_low"),
        (col("low") + (col("bin_no") + 1) * value_range / bins).alias("bin_high"),
        "n_rows",
    )


def combination_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of non-null values in ``columns``."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("n_rows"))
    )


def most_frequent(df: DataFrame, column: str, top: int) -> DataFrame:
    """Return the ``top`` most frequent non-null values, ranked from 1 in ``place``; smaller values win ties."""
    order_by = (desc("n_rows"), asc(column))
    top_values_df = combination_counts(df, [column]).orderBy(*order_by).limit(top)
    return top_values_df.withColumn(
        "place", row_number().over(Window.orderBy(*order_by))
    )


def class_balance(rated_df: DataFrame, by: str) -> DataFrame:
    """Return each group's rating distribution across the four categories and the two classes."""
    counts_df = rated_df.groupBy(
        by,
        rating_category(RATING).alias("rating_category"),
        is_excellent(RATING).alias("excellent"),
    ).agg(count("*").alias("n_rows"))
    n_group = F.sum("n_rows").over(Window.partitionBy(by))
    n_class = F.sum("n_rows").over(Window.partitionBy(by, "excellent"))
    return counts_df.withColumns(
        {
            "category_pct": percent("n_rows", n_group),
            "class_pct": percent(n_class, n_group),
        }
    )


def host_portfolios(cleaned_df: DataFrame) -> DataFrame:
    """Return the row count, distinct listing count, rating statistics and mean price for each non-null host."""
    with_host_df = cleaned_df.dropna(subset="host_id")
    hosts_df = with_host_df.groupBy("host_id").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_listings"),
        avg("price").alias("avg_price"),
    )
    return hosts_df.join(
        rating_statistics(with_host_df.dropna(subset=RATING), "host_id"),
        "host_id",
        "left",
    ).select(
        "host_id",
        "n_rows",
        "n_listings",
        ifnull("n_rated", lit(0)).alias("n_rated"),
        "rating_mean",
        "rating_median",
        "rating_std",
        "excellent_pct",
        "avg_price",
    )


def amenity_profile(rated_df: DataFrame) -> DataFrame:
    """Return each amenity's frequency among rated listings, mean rating and percentage of excellent ratings."""
    return (
        rated_df.select(
            RATING, explode(listing.amenity_names("amenities")).alias("amenity")
        )
        .groupBy("amenity")
        .agg(
            count("*").alias("n_rows"),
            percent(count("*"), lit(rated_df.count())).alias("share_pct"),
            avg(RATING).alias("rating_mean"),
            percent(F.sum(is_excellent(RATING)), count("*")).alias("excellent_pct"),
        )
    )


def word_profile(
    rated_df: DataFrame, text_col: str, top_cutoff: float = 4.9, low_cutoff: float = 4.5
) -> DataFrame:
    """Return each word's document frequency in top-rated and low-rated listings, and the log odds ratio.

    Counts are smoothed by adding 0.5, so a word that appears in only one class still has a finite ratio.
    """
    top_or_low_df = rated_df.where(
        (col(RATING) >= top_cutoff) | (col(RATING) < low_cutoff)
    )
    labelled_df = top_or_low_df.select(
        text_col, (col(RATING) >= top_cutoff).alias("is_top")
    )
    counts = (
        count_if("is_top").alias("n_top"),
        count_if(~col("is_top")).alias("n_low"),
    )
    totals = labelled_df.agg(*counts).first()

    def log_odds(count_col: str) -> Column:
        return ln((col(count_col) + 0.5) / (totals[count_col] - col(count_col) + 0.5))

    words_df = labelled_df.select(
        "is_top", explode(listing.distinct_words(text_col)).alias("word")
    )
    return (
        words_df.groupBy("word")
        .agg(*counts)
        .withColumn("log_odds_ratio", log_odds("n_top") - log_odds("n_low"))
    )


def approximate_quartiles(
    cleaned_df: DataFrame, columns: Sequence[str], by: str, accuracy: int = 2_000
) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles for each group and column.

    The quartiles have a relative rank error of at most ``1 / accuracy``. A single scan builds a fixed-size sketch
    per column, and only the sketches are shuffled.
    """
    summary_template = (
        "struct(count({0}) AS n_values, min({0}) AS min_value, max({0}) AS max_value, "
        f"percentile_approx({{0}}, array(0.25, 0.5, 0.75), {int(accuracy)}) AS quartiles)"
    )
    summaries = expr(
        f"array({', '.join(summary_template.format(quoted(name)) for name in columns)})"
    )
    return (
        cleaned_df.groupBy(by)
        .agg(map_from_arrays(constant_array(columns), summaries).alias("summaries"))
        .select(by, explode("summaries").alias("feature", "summary"))
        .where("summary.n_values > 0")
        .selectExpr(
            by,
            "feature",
            "summary.n_values",
            "summary.min_value",
            *(f"summary.quartiles[{index}] AS q{index + 1}" for index in range(3)),
            "summary.max_value",
        )
    )


def approximate_cardinality(
    cleaned_df: DataFrame, columns: Sequence[str], relative_error: float = 0.0125
) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count for each column."""
    hashes = array(
        *(when(isnotnull(quoted(name)), xxhash64(quoted(name))) for name in columns)
    )
    hashes_df = cleaned_df.select(posexplode(hashes).alias("place", "hash")).where(
        isnotnull("hash")
    )
    column_indices_df = cleaned_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS place")
    return (
        hashes_df.unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            count("hash").alias("n_present"),
            approx_count_distinct("hash", relative_error).alias("n_distinct"),
        )
        .select(
            get(constant_array(columns), "place").alias("column_name"),
            "n_present",
            "n_distinct",
        )
    )
