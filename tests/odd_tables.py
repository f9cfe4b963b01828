"""A small test dataset of edge cases. All listings, LLM responses and reports are synthetic."""

import math
from datetime import datetime
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staygauge.columns import MEASURE_COLUMNS

_NOON = datetime(2025, 3, 1, 12)


def _make_cyclic_rows(n_rows: int, **columns: list) -> list[dict]:
    """Build rows by cycling through each column's values, so lists of different lengths yield varied combinations."""
    return [
        dict(zip(columns, values))
        for _, *values in zip(range(n_rows), *map(cycle, columns.values()))
    ]


_LISTINGS = _make_cyclic_rows(
    60,
    **{
        name: [float(i * column_index % 7) for i in range(11)] + [None]
        for column_index, name in enumerate(MEASURE_COLUMNS)
    }
    | {
        "row_id": [-(2**62), *range(-3, 55), 2**62 + 1],
        "source_file": ["big.csv", "big.csv", "None", "small file.csv"],
        "id": [1, 2, 3, None, 2, 4, 5],
        "host_id": [9, 9, None, 8, 9, 7],
        "city": ["Aville", "aville", "Aville ", "N/A", None, "\xd6lby", "Aville"],
        "neighbourhood_cleansed": ["North", "South", "", None, "Pier"],
        "property_type": ["Hut", "Loft", "null", "Boat"],
        "room_type": ["Entire home/apt", "Private room", "private room", None, "NA"],
        "name": ["Hut \N{HOUSE BUILDING}", None, " ", "nan", "{0} 100%"],
        "description": [
            "An OVERVIEW of the old street",
            "thin  walls\N{NO-BREAK SPACE}and\N{EM SPACE}thin walls\n",
            None,
            "None",
            "quiet " * 4000 + "boutique",
            "<b>Modern</b> \N{OCTOPUS}",
        ],
        "host_about": [" ", None, "NULL", "Hello"],
        "host_since": [
            "2020-02-29",
            "2019-02-30",
            "2021-1-5",
            None,
            "2024-12-31",
            "0000-01-01",
            "2022-03-04 ",
        ],
        "host_response_time": [
            "within an hour",
            "Within a day",
            None,
            "a few days or more",
            "N/A",
        ],
        "host_response_rate": ["95%", " 9 5%", "%", "high", "1e2%", None, "-5 %"],
        "host_is_superhost": ["t", "T", "0", " t", "TRUE", None, "n/a"],
        "host_verifications": [
            "['a', 'b']",
            "a, b, c",
            " ",
            "None",
            "{'a': 1, 'a': 2}",
            "['it's', 'x']",
            "[]",
            "7",
        ],
        "price": [
            "$1,234.56",
            "-$20.00",
            "$",
            "ask",
            "1e999",
            "1d",
            " $.5 ",
            None,
            "$0.00",
            "Infinity",
            "500",
        ],
        "amenities": [
            '["Wifi", "WIFI", "Smoke alarm", "\\u0054V"]',
            '["Pool"] x',
            '["Pool"]] x',
            '["Pool"],["Gym"]',
            "['Wifi']",
            '["Kitchen",]',
            '{"Gym": 1, "Gym": {"a": 1, "a": 2}}',
            '["Gym", 7, "7", null, ["Pool"], true]',
            ' [ " wifi" , "say \\"hi\\", ok" ] ',
            "[NaN]",
            "[]",
            '"Wifi, Pool"',
            "  ",
            None,
        ],
        "accommodates": [0.0, 2.0, -1.0, None, math.nan],
        "beds": [math.inf, 1.0, -0.0],
        "bathrooms": [None],
        "maximum_nights": [0.1],
        "review_scores_rating": [
            4.8,
            4.5,
            None,
            4.0,
            5.0,
            math.nan,
            1.0,
            4.79,
            -math.inf,
            5.0,
            4.9,
            3.3,
            4.8,
        ],
    },
)
_LISTINGS += [
    _LISTINGS[0] | {"row_id": 100, "picture_url": "other"},
    _LISTINGS[1] | {"row_id": -100, "availability_30": 29.0},
    _LISTINGS[3] | {"row_id": -101, "city": "NaN"},
]

_CALLS = _make_cyclic_rows(
    45,
    call_id=list(range(90, 0, -2)),
    run_id=[1, 2, 1, 3, 1, 99, 4],
    listing_id=[1, 2, None, 3, 77],
    model_name=["dear", "free", "Dear", None],
    called_at=[_NOON, None, datetime(2025, 3, 9)],
    input_tokens=[10_000, None, 25_000, -12_000, 1, 5_000],
    output_tokens=[0, 100, None],
    error_text=[None, None, "timeout", ""],
    response_text=[
        '{"sentiment_score": 0.5, "sentiment_score": -0.25, "accuracy_risk": " 4 ", "target_audience": "7"}',
        '\N{NO-BREAK SPACE}```json\r\n{"hospitality_score": 9e0, "target_audience": 7}\r\n```\n',
        '```\n{"hospitality_score": 1}',
        '```{"hospitality_score": 1}```',
        '{"inner": {"sentiment_score": 1, "x": 1, "x": 2}, "accuracy_risk": [2], "location_quality_mentions": "2"}',
        '{"sentiment_score": 1} thanks',
        '{"sentiment_score": 1},{"a": 2}',
        '[{"sentiment_score": 1}]',
        '{"sentiment_score": NaN}',
        '{"Sentiment_Score": 1, "cleanliness_emphasis": true, "accuracy_risk": 1, "accuracy_risk": null}',
        "{}",
        "",
        None,
    ],
)

_PREDICTIONS = _make_cyclic_rows(
    90,
    prediction_id=list(range(90)),
    model_id=[1, 1, 2],
    city=["Aville", None, "N/A", "Aville"],
    data_split=["test", "train", "test", None, "Test", "live", "test"],
    scored_at=[_NOON, None, datetime(2025, 3, 1, 23, 59, 59), datetime(2025, 3, 2)],
    review_scores_rating=[4.8, 4.5, None, 5.0, math.nan, 4.0, 3.9, 4.9],
    prediction=[4.8, 4.61, math.inf, None, 4.5],
    probability=[0.5, 0.5, 0.9, None, 0.0, -0.0, math.nan, 0.51, 1.0, 0.25, 0.9],
) + _make_cyclic_rows(
    12,
    prediction_id=list(range(100, 112)),
    model_id=[3, 3, 3, 3, 3, 4],
    data_split=["train", "test"],
    review_scores_rating=[4.8],
    prediction=[4.7],
    probability=[0.1],
)

_UPLOADS = _make_cyclic_rows(
    14,
    request_id=list(range(14)),
    upload_id=[1, 1, 2],
    channel=["file", "form", "file", "File"],
    submitted_at=[_NOON, None],
    city=["Quenbay", "quenbay", None],
    property_type=["Hut", "Castle", "N/A", None],
    host_response_time=["within a day", "Unknown", None, "", "Unknown"],
    host_is_superhost=["YES", " true", "n/a", None, "2"],
    price=["0", "$120.00", "-1", " 99.5 ", "-5", None, "1e2"],
    accommodates=["0", "-2", "4+", "3", "0.5"],
    minimum_nights=["0", None, "3"],
    has_smoke_alarm=["1.0", "0", None],
    sentiment_score=["0.9", None, "good"],
    response_text=[None, '{"sentiment_score": -1}', "no", None, None],
)

_HEADER = "id,price,review_scores_rating,name"

ROWS = {
    "raw_listings": _LISTINGS,
    "listing_uploads": [
        *_UPLOADS,
        _UPLOADS[0],
        _UPLOADS[1],
        {"request_id": 50, "upload_id": 3, "channel": "file"},
    ],
    "llm_calls": _CALLS + _CALLS[:5],
    "prediction_log": _PREDICTIONS + _PREDICTIONS[:7],
    "llm_prices": [
        {
            "model_name": "dear",
            "provider": "p",
            "input_price": Decimal("1000.00"),
            "output_price": Decimal("0.10"),
        },
        {
            "model_name": "free",
            "provider": "q",
            "input_price": Decimal(0),
            "output_price": Decimal(0),
        },
    ],
    "llm_runs": _make_cyclic_rows(
        8,
        run_id=list(range(1, 9)),
        source_file=["big.csv", "big.csv", "None", "small file.csv", "never loaded"],
        model_name=["dear", "dear", "unlisted", "free"],
        started_at=[_NOON],
        start_row=[None, 3, -2, 1, 0, 500, 5, 2],
        max_rows=[None, 20, 6, 2**63 - 1, 5, 5, 0, None],
        max_cost=[Decimal(35), Decimal(0), None, Decimal("0.0001")],
    ),
    "experiment_reports": _make_cyclic_rows(
        12,
        experiment_id=list(range(12, 0, -1)),
        finished_at=[_NOON],
        target_transform=["none", None],
        feature_set=["lean"],
        report_json=[
            '{"metrics": {"model_type": "mlp", "test_rmse": 0.9, "test_rmse": 0.5, "test_mae": "0.2"}}',
            '{"metrics": {"model_type": 7, "test_rmse": 1, "dummy_rmse": 2}, "feature_importance": []}',
            '{"metrics": {"test_rmse": "0.1"}, "feature_importance": {"num__b": 1, "cat__a": 1, "target__0": "2"}}',
            '{"metrics": "{\\"test_rmse\\": 0.1}", "feature_importance": {"a": 5, "b": 0, "a": -1, "c": null}}',
            '{"metrics": {"test_rmse": 0.1}',
            "[]",
            None,
        ],
    ),
    "listing_files": _make_cyclic_rows(
        8,
        file_id=[2**40, 7, -1, 3, 4, 5, 6, 8],
        file_name=["a file.csv"],
        csv_text=[
            f'{_HEADER}\n1,"$1,000.00",4.5,"two\nlines, ""quoted"""\n\n2,$5,new\n3,$5,4,x,too many\n',
            f'\N{ZERO WIDTH NO-BREAK SPACE}name,note,review_scores_rating,id\r\n5" tv,,5,9007199254740993\r\n,,,\r\n',
            None,
            "",
            "\r\n\n",
            _HEADER,
            "\nprice\nask\n$7",
            f'{_HEADER}\n1,"$1,000.00",4.5,"two\nlines, ""quoted"""\n12.0,N/A,3.5e0,N/A',
        ],
    ),
}


def write(
    schema_dir: str, output_dir: Path, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write the rows as Parquet using the schemas in `schema_dir`, and copy its small static lookup tables."""
    for name in ("feature_template", "city_centers"):
        pq.write_table(
            pq.read_table(f"{schema_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    for name, records in rows_by_table.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
