"""Convert user-uploaded rows with missing columns or values into complete model input."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    greatest,
    ifnull,
    isnotnull,
    lit,
    log1p,
    lower,
    nullif,
    nvl2,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from staygauge.columns import OFTEN_MISSING_COLUMNS, PER_GUEST_COLUMNS
from staygauge.functions import listing, values
from staygauge.functions.expressions import (
    sum_columns,
    constant_array,
    indicator,
    quoted,
)
from staygauge.functions.prompts import (
    PROMPT_TEXTS,
    TEXT_SCORE_NAMES,
    TEXT_SCORES,
    ReplyField,
)
from staygauge.operators.lookup import join_lookup
from staygauge.operators.template import FeatureTemplate
from staygauge.operators.text_scores import with_reply_fields

# Boolean columns and the lowercase values parsed as true; any other non-missing value is false.
BOOLEAN_COLUMNS = ("host_is_superhost", "instant_bookable")
TRUTHY_VALUES = ("true", "t", "yes", "1")

# Replacements for 0 when deriving features; in these columns a 0 can only mean a missing value.
ZERO_REPLACEMENTS = {
    "price": 100,
    "accommodates": 2,
    "bedrooms": 1,
    "beds": 1,
    "bathrooms": 1,
    "minimum_nights": 2,
}

# Safety amenity flags expected in uploads.
UPLOAD_SAFETY_FLAGS = ("has_smoke_alarm", "has_first_aid")

# The single-listing form has no maximum nights field, and offers an "Unknown" option for the response time.
FORM_MAXIMUM_NIGHTS = 365
FORM_UNKNOWN_RESPONSE_TIME = "Unknown"


@cache
def _clean_uploaded_value(
    name: str, is_category: bool = False, is_numeric: bool = False
) -> Column:
    """Parse an uploaded column, returning null for missing or invalid values."""
    if is_numeric and not is_category:
        return values.finite(expr(f"double({quoted(name)})"))
    text = expr(f"string({quoted(name)})")
    if is_category:
        return values.present_text(text)
    if name in BOOLEAN_COLUMNS:
        return array_contains(
            constant_array(TRUTHY_VALUES), lower(values.present_text(text))
        ).cast("double")
    return values.to_number(text)


@cache
def _build_derived_columns() -> dict[str, Column]:
    amounts = {
        name: listing.replace_zero(name, replacement)
        for name, replacement in ZERO_REPLACEMENTS.items()
    }
    guests = greatest(amounts["accommodates"], lit(1.0))
    return {
        **{f"{name}_per_person": amounts[name] / guests for name in PER_GUEST_COLUMNS},
        **{f"log_{name}": log1p(amounts[name]) for name in ("price", "minimum_nights")},
        **{f"{name}_missing": lit(0.0) for name in OFTEN_MISSING_COLUMNS},
        "min_stay_cost": amounts["price"] * amounts["minimum_nights"],
        "response_time_score": listing.response_time_score("host_response_time").cast(
            "double"
        ),
        "safety_amenities_count": sum_columns(
            indicator(col(flag) == 1) for flag in UPLOAD_SAFETY_FLAGS
        ).cast("double"),
    }


def prepare_features(
    uploads: DataFrame, template: FeatureTemplate, keep: Sequence[str] = ()
) -> DataFrame:
    """Impute missing or invalid values, derive features, and select ``keep`` followed by the template's columns."""
    column_types = {field.name: field.dataType for field in uploads.schema}
    imputed = {}
    for name in (
        *template.columns,
        *ZERO_REPLACEMENTS,
        *UPLOAD_SAFETY_FLAGS,
        "host_response_time",
    ):
        imputed[name] = template.default(name)
        if name in column_types:
            cleaned = _clean_uploaded_value(
                name,
                template.is_category(name),
                isinstance(column_types[name], NumericType),
            )
            imputed[name] = ifnull(cleaned, imputed[name])
    return (
        uploads.withColumns(imputed)
        .withColumns(_build_derived_columns())
        .selectExpr(*map(quoted, (*keep, *template.columns)))
    )


def with_reply_scores(uploads: DataFrame) -> DataFrame:
    """Overwrite uploaded scores with those parsed from the LLM reply, for rows that have one."""
    if "response_text" not in uploads.columns:
        return uploads
    uploaded_scores = {
        f"_typed_{name}": (
            _clean_uploaded_value(name) if name in uploads.columns else lit(None)
        )
        for name in TEXT_SCORE_NAMES
    }
    resolved_scores = {
        name: nvl2("response_text", name, f"_typed_{name}") for name in TEXT_SCORE_NAMES
    }
    return (
        with_reply_fields(uploads.withColumns(uploaded_scores))
        .withColumns(resolved_scores)
        .drop("parsed", *uploaded_scores)
    )


def has_text(uploads: DataFrame) -> Column:
    """Return whether a row has a value in any of the text columns scored by the LLM."""
    texts = (
        values.present_text(name) for name in PROMPT_TEXTS if name in uploads.columns
    )
    return isnotnull(coalesce(*texts, lit(None)))


def with_extracted_scores(
    uploads: DataFrame, reply_col: str, is_form: Column
) -> DataFrame:
    """Extract scores from the ``reply_col`` struct where present, and add ``sent``, ``listing_block`` and ``parsed``.

    Without a reply, form submissions get the default scores and other rows keep their uploaded scores.
    """

    def resolve_score(field: ReplyField) -> Column:
        uploaded_score = (
            _clean_uploaded_value(field.name)
            if field.name in uploads.columns
            else lit(None)
        )
        return coalesce(
            col(reply_col)[field.name],
            when(is_form, float(field.default)).otherwise(uploaded_score),
        )

    metadata_cols = {
        "sent": isnotnull(reply_col),
        "listing_block": col(reply_col)["listing_block"],
        "parsed": col(reply_col)["parsed"].eqNullSafe(True),
    }
    return uploads.withColumns(
        metadata_cols | {field.name: resolve_score(field) for field in TEXT_SCORES}
    )


def with_form_defaults(
    requests: DataFrame, city_centers: DataFrame, only: Column | None = None
) -> DataFrame:
    """Fill in the fields the form omits. Coordinates are set to the city center, or null for unmatched cities.

    If some requests are not form submissions, pass ``only`` as a predicate that selects those that are.
    """

    def string_col_or_null(name: str) -> Column:
        return (
            col(name).cast("string")
            if name in requests.columns
            else lit(None).cast("string")
        )

    center_lookup = city_centers.select(
        col("city").alias("_city"), struct("latitude", "longitude").alias("_centre")
    )
    form_cols = {
        "latitude": col("_centre.latitude"),
        "longitude": col("_centre.longitude"),
        "maximum_nights": lit(FORM_MAXIMUM_NIGHTS),
        "host_response_time": nullif(
            string_col_or_null("host_response_time"), lit(FORM_UNKNOWN_RESPONSE_TIME)
        ),
    }
    if only is not None:
        form_cols = {
            name: when(only, value.cast("string")).otherwise(string_col_or_null(name))
            for name, value in form_cols.items()
        }
    joined = join_lookup(
        requests.withColumn("_city", string_col_or_null("city")),
        center_lookup,
        ["_city"],
    )
    return joined.withColumns(form_cols).drop("_city", "_centre")
