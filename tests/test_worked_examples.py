"""Test named queries on small synthetic inputs against hand-computed results that use no library constants."""

import json
import math
from decimal import Decimal

import pytest

from staygauge.plans import cleaning, enrichment, evaluation, exploration, scoring
from tests import odd_tables


@pytest.fixture
def answer(spark, data_dir, tmp_path):
    def run_query(query, **tables: list[dict]) -> list:
        return sorted(
            query(spark, odd_tables.write(data_dir, tmp_path, tables)).collect()
        )

    return run_query


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


FLAGS_BY_AMENITY = {
    "Wifi": "wifi",
    "Wireless Internet": "wifi",
    "Kitchen": "kitchen",
    "Air conditioning": "ac",
    "Central air conditioning": "ac",
    "Heating": "heating",
    "Central heating": "heating",
    "Washer": "washer",
    "Dryer": "dryer",
    "Washer / Dryer": "washer dryer",
    "Free parking": "free_parking",
    "Free parking on premises": "free_parking",
    "Free street parking": "free_parking",
    "Dedicated workspace": "workspace",
    "TV": "tv",
    "HDTV": "tv",
    "Hot water": "hot_water",
    "Self check-in": "self_checkin",
    "Lockbox": "self_checkin",
    "Keypad": "self_checkin",
    "Smart lock": "self_checkin",
    "Smoke alarm": "smoke_alarm",
    "Smoke detector": "smoke_alarm",
    "Carbon monoxide alarm": "carbon_alarm",
    "Carbon monoxide detector": "carbon_alarm",
    "Fire extinguisher": "fire_extinguisher",
    "First aid kit": "first_aid",
    "Pool": "pool",
    "Private pool": "pool",
    "Shared pool": "pool",
    "Hot tub": "hot_tub",
    "Jacuzzi": "hot_tub",
    "Gym": "gym",
    "Fitness center": "gym",
    "Pets allowed": "pets_allowed",
    "Pool table": "",
    " Wifi": "",
    "Workspace": "",
    "AC": "",
    "First aid": "",
}


def test_each_amenity_sets_exactly_its_own_flags(answer):
    amenity_lists = [[name] for name in FLAGS_BY_AMENITY] + [list(FLAGS_BY_AMENITY)]
    listings = records(
        "row_id amenities", *enumerate([*map(json.dumps, amenity_lists), "Wifi, Pool"])
    )
    *single_amenity_rows, all_amenities_row, malformed_row = answer(
        cleaning.amenity_features, raw_listings=listings
    )
    flags = [
        " ".join(
            name[4:]
            for name, is_set in row.asDict().items()
            if name[:4] == "has_" and is_set
        )
        for row in single_amenity_rows
    ]
    assert flags == list(FLAGS_BY_AMENITY.values())
    assert all_amenities_row[1:] == (40, *[1] * 19, 4)
    assert malformed_row[1:] == (2, *[0] * 20)


PRICES = records("model_name input_price output_price", ("m", Decimal(2), Decimal(4)))
CALLS = records(
    "call_id run_id model_name input_tokens output_tokens",
    (3, 1, "m", 1_000_000, None),
    (1, 1, "m", 2_000_000, 1_000_000),
    (1, 1, "m", 2_000_000, 1_000_000),
    (4, 1, "unlisted", 20_000_000, 5_000_000),
    (2, 2, None, 9_000_000, 0),
)


def test_run_stops_at_call_that_reaches_budget(answer):
    runs = records("run_id max_cost", (1, Decimal(10)), (2, Decimal(0)))
    assert answer(
        enrichment.budget_cutoff, llm_calls=CALLS, llm_runs=runs, llm_prices=PRICES
    ) == [
        (1, 1, 8, 8, "kept"),
        (2, 2, 9, 9, "kept"),
        (3, 1, 2, 10, "stop"),
        (4, 1, 25, 35, "over"),
    ]


def test_call_crossing_multiple_spend_thresholds_emits_one_notification(answer):
    assert answer(
        enrichment.spend_notifications, llm_calls=CALLS, llm_prices=PRICES
    ) == [
        (3, 1, 10, 10, 2, 3_000_000, 1_000_000),
        (4, 1, 30, 35, 3, 23_000_000, 6_000_000),
    ]


def test_backlog_contains_rows_without_response_in_same_run(answer):
    listings = records(
        "row_id source_file id",
        *(
            (10 * i, "f", listing_id)
            for i, listing_id in enumerate([5, 6, 7, None, 8, 9])
        ),
    )
    runs = records(
        "run_id source_file start_row max_rows", (1, "f", 1, 4), (2, "lost", None, None)
    )
    calls = records(
        "call_id run_id listing_id response_text",
        (1, 1, 6, "junk"),
        (2, 1, 7, None),
        (3, 1, 7, None),
        (4, 2, 8, "{}"),
    )
    assert answer(
        enrichment.enrichment_backlog,
        raw_listings=listings,
        llm_runs=runs,
        llm_calls=calls * 2,
    ) == [
        (1, 2, 20, 7, 2),
        (1, 3, 30, None, 0),
        (1, 4, 40, 8, 0),
    ]


def test_classification_metrics(answer):
    test_pairs = [
        (4.8, 0.9),
        (5.0, 0.6),
        (4.9, 0.51),
        (4.8, 0.5),
        (5.0, 0.1),
        (4.79, 0.7),
        (3.0, 0.2),
        (4.0, 0.5),
    ]
    log_rows = [
        *(("test", *pair) for pair in test_pairs),
        ("test", 5.0, None),
        ("train", 5.0, 0.9),
        ("train", 4.0, 0.9),
    ]
    columns = "prediction_id model_id data_split review_scores_rating probability"
    prediction_log = records(columns, *((i, 7, *row) for i, row in enumerate(log_rows)))
    (actual,) = answer(evaluation.classification_metrics, prediction_log=prediction_log)
    assert tuple(actual) == pytest.approx(
        (7, 2, 1, 2, 3, 5 / 8, 3 / 4, 3 / 5, 2 / 3, 0, 3 / 8, 200 / 3)
    )


def test_missing_upload_values_use_template_defaults(answer):
    uploads = records(
        "request_id price accommodates beds minimum_nights host_is_superhost host_response_time has_first_aid",
        (1, "90", "3", "0", "0", "YES", "within a day", "1"),
        (2, "$120.00", "0", None, "4", "maybe", "N/A", None),
    )
    features = [
        ("price", 150.0, None),
        ("host_is_superhost", 1.0, None),
        ("host_response_time", None, "within an hour"),
        ("has_smoke_alarm", 1.0, None),
        ("price_missing", 1.0, None),
        *(
            (name, None, None)
            for name in (
                "price_per_person",
                "beds_per_person",
                "min_stay_cost",
                "log_price",
            )
        ),
        *(
            (name, None, None)
            for name in ("response_time_score", "safety_amenities_count")
        ),
    ]
    indexed_features = ((i, *feature) for i, feature in enumerate(features))
    template = records(
        "feature_no feature default_number default_text", *indexed_features
    )
    complete_row, sparse_row = map(
        tuple,
        answer(
            scoring.prepare_uploads, listing_uploads=uploads, feature_template=template
        ),
    )
    assert complete_row == pytest.approx(
        (1, 90, 1, "within a day", 1, 0, 30, 1 / 3, 180, math.log(91), 3, 2)
    )
    assert sparse_row == pytest.approx(
        (2, 150, 0, "within an hour", 1, 0, 75, 0.5, 600, math.log(151), 1, 1)
    )


def test_words_are_counted_once_per_top_or_low_rated_listing(answer):
    description_ratings = [
        ("Bright, bright loft", 5.0),
        ("bright", 4.9),
        ("Noisy loft", 4.49),
        ("middling", 4.5),
        ("new", None),
    ]
    listings = records(
        "row_id description review_scores_rating",
        *((i, *row) for i, row in enumerate(description_ratings)),
    )
    assert list(
        map(tuple, answer(exploration.description_word_profile, raw_listings=listings))
    ) == [
        ("bright", 2, 0, pytest.approx(math.log(15))),
        ("loft", 1, 1, pytest.approx(-math.log(3))),
        ("noisy", 0, 1, pytest.approx(-math.log(15))),
    ]
