"""Test prompts, live extraction, budgets and resumed runs. Listings, replies and the API key are synthetic."""

import json
import time
import urllib.error
from collections import Counter
from dataclasses import dataclass

import pandas as pd
import pytest

from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.functions.values import MISSING_MARKERS
from staygauge.jobs.enrich import EnrichmentOptions, enrich, make_extractor
from staygauge.operators.extractors import (
    Extractor,
    FunctionExtractor,
    Reply,
    ExtractionRequest,
)
from staygauge.plans.enrichment import render_prompts
from staygauge.sources.chat_endpoint import ChatEndpoint
from tests.support import collect_as_pandas


def test_prompts_contain_truncated_text(spark, odd_dir):
    listings = pd.read_parquet(f"{odd_dir}/raw_listings.parquet").sort_values("row_id")
    texts = (
        listings[["name", "description", "host_about"]]
        .replace(list(MISSING_MARKERS), "N/A")
        .fillna("N/A")
    )
    actual = collect_as_pandas(render_prompts(spark, odd_dir), "row_id")
    assert actual.listing_block.tolist() == [
        f"Listing Name: {name}\nDescription: {description[:2000]}\nHost About: {about[:500]}"
        for name, description, about in texts.to_numpy()
    ]
    assert actual.truncated.tolist() == (texts.description.str.len() > 2000).tolist()
    (template,) = {
        prompt.replace(block, "")
        for prompt, block in zip(actual.prompt, actual.listing_block)
    }
    assert all(word in template for word in ("JSON only", *TEXT_SCORE_NAMES))


@dataclass
class CrashingExtractor(Extractor):
    """Extractor that simulates a cluster failure after ``waves_left`` request batches."""

    inner: Extractor
    waves_left: int

    is_live = True

    def answer(self, requests):
        if not self.waves_left:
            raise ConnectionError("cluster lost")
        self.waves_left -= 1
        return self.inner.answer(requests)


@pytest.fixture
def asked(tmp_path):
    return tmp_path / "asked.txt"


@pytest.fixture
def extractor(asked):
    """Return a fake extractor that fails for listing 2 and charges one dollar for each other call."""

    def fake_extract(request):
        with open(asked, "a") as log:
            log.write(f"{request.name}\n")
        if request.name == "2":
            raise TimeoutError("too slow")
        scores = {
            "sentiment_score": len(request.description),
            "accuracy_risk": len(request.host_about),
        }
        return Reply(json.dumps(scores), 1_000, 0)

    return FunctionExtractor(fake_extract, tasks=2)


def _enrich(
    spark,
    output_dir,
    extractor,
    max_cost,
    start_row=1,
    max_rows="null",
    model="m",
    letter="x",
    **options,
):
    listings_df = spark.range(12).selectExpr(
        "id * 2 AS row_id",
        "'f' AS source_file",
        "id",
        "string(id) AS name",
        f"repeat('{letter}', 3000) AS description",
    )
    runs_df = spark.range(1).selectExpr(
        "id AS run_id",
        "'f' AS source_file",
        f"'{model}' AS model_name",
        f"{start_row}L AS start_row",
        f"bigint({max_rows}) AS max_rows",
        f"cast({max_cost} AS decimal(14,4)) AS max_cost",
    )
    prices_df = spark.range(1).selectExpr(
        "'m' AS model_name", "1000.00 AS input_price", "0.00 AS output_price"
    )
    return enrich(
        spark,
        listings_df,
        runs_df,
        prices_df,
        extractor,
        str(output_dir),
        EnrichmentOptions(**options),
    )


def test_live_run_stops_at_budget_and_resumes_when_budget_is_raised(
    spark, tmp_path, extractor, asked
):
    result = _enrich(spark, tmp_path, extractor, max_cost=3)
    scores = collect_as_pandas(result.scores, "original_index")
    assert sorted(asked.read_text().split()) == ["1", "2", "3", "4"]
    assert scores[
        ["listing_id", "parsed", "sentiment_score", "accuracy_risk", "running_cost"]
    ].to_numpy().tolist() == [
        [1, True, 2000, 0, 1],
        [2, False, 0, 3, 1],
        [3, True, 2000, 0, 2],
    ]
    assert (
        result.report["n_calls"],
        result.report["n_failed"],
        result.report["total_cost"],
    ) == (4, 1, 3)
    resumed = _enrich(spark, tmp_path, extractor, max_cost=100)
    assert (resumed.scores.count(), resumed.report["scores_path"]) == (
        11,
        f"{tmp_path}/scores-2.csv",
    )
    assert [
        spark.read.csv(run.report["scores_path"], header=True).count()
        for run in (result, resumed)
    ] == [3, 11]
    assert set(Counter(asked.read_text().split()).values()) == {1}


def test_restart_does_not_duplicate_or_drop_rows(spark, tmp_path, extractor, asked):
    with pytest.raises(ConnectionError):
        _enrich(
            spark,
            tmp_path,
            CrashingExtractor(extractor, waves_left=1),
            max_cost=0,
            wave_rows=6,
            confirmed=True,
        )
    assert len(asked.read_text().split()) == 6
    scores = _enrich(
        spark, tmp_path, extractor, max_cost=0, wave_rows=6, confirmed=True
    ).scores
    assert collect_as_pandas(scores, "original_index").running_cost.tolist() == [
        1,
        *range(1, 11),
    ]
    assert sorted(map(int, asked.read_text().split())) == list(range(1, 12))


def test_changed_row_range_returns_exact_range_and_requests_only_new_rows(
    spark, tmp_path, extractor, asked
):
    for start_row, max_rows in ((9, 2), (3, 3), (4, 8)):
        result = _enrich(
            spark, tmp_path, extractor, 0, start_row, max_rows, confirmed=True
        )
        scores = collect_as_pandas(result.scores, "original_index")
        assert scores.listing_id.tolist() == list(
            range(start_row, start_row + max_rows)
        )
        assert scores.running_cost.tolist() == list(range(1, max_rows + 1))
    assert sorted(map(int, asked.read_text().split())) == list(range(3, 12))


def test_resume_rejects_changed_model_or_input(spark, tmp_path, extractor, asked):
    _enrich(spark, tmp_path, extractor, 0, max_rows=1, confirmed=True)
    for changed_field, overrides in (
        ("model", {"model": "other"}),
        ("input", {"letter": "y"}),
    ):
        with pytest.raises(
            ValueError, match=f"The {changed_field} of run 0 has changed"
        ):
            _enrich(spark, tmp_path, extractor, 0, confirmed=True, **overrides)
    assert asked.read_text().split() == ["1"]


def test_retries_only_failed_rows_once_per_call(spark, tmp_path, extractor, asked):
    for retry_failed in (False, True):
        _enrich(
            spark,
            tmp_path,
            extractor,
            0,
            max_rows=4,
            confirmed=True,
            wave_rows=2,
            retry_failed=retry_failed,
        )
    assert sorted(asked.read_text().split()) == ["1", "2", "2", "3", "4"]
    healthy_extractor = FunctionExtractor(
        lambda request: Reply("{}", 1_000, 0), tasks=1
    )
    scores = _enrich(
        spark,
        tmp_path,
        healthy_extractor,
        0,
        max_rows=4,
        confirmed=True,
        retry_failed=True,
    ).scores
    assert sorted(scores.select("running_cost", "parsed").collect()) == [
        (cost, True) for cost in (1, 2, 3, 4)
    ]


def test_notices_are_emitted_during_run_and_unchanged_by_restart(
    spark, tmp_path, extractor, asked, caplog
):
    received = []

    def record_notices(notices):
        n_requests = len(asked.read_text().split())
        received.extend(
            (notice.original_index, notice.kind, n_requests)
            for notice in notices.collect()
        )

    with pytest.raises(ConnectionError):
        _enrich(
            spark,
            tmp_path,
            CrashingExtractor(extractor, waves_left=3),
            7,
            wave_rows=2,
            spend_interval=3,
            notify=record_notices,
        )
    assert received == [(4, "spend", 5)]
    assert sorted(
        _enrich(spark, tmp_path, extractor, 7, spend_interval=3).notices.collect()
    ) == [
        (0, 4, "spend", 4, 3_000, 0, 3),
        (0, 7, "spend", 7, 6_000, 0, 6),
        (0, 8, "budget_stop", 8, 7_000, 0, 7),
        (0, 8, "summary", 8, 7_000, 0, 7),
    ]
    assert "spend: $6.00 after 7 rows" in caplog.text and "$3.00" not in caplog.text


def test_expensive_run_without_budget_requires_confirmation(
    spark, tmp_path, extractor, asked
):
    with pytest.raises(ValueError, match="give it a budget or confirm"):
        _enrich(spark, tmp_path, extractor, max_cost=0)
    assert not asked.exists()


def test_rejects_unknown_extractor(spark):
    with pytest.raises(ValueError, match="Unknown extractor"):
        make_extractor(spark, "guess", "nowhere")


def test_rate_limit_applies_across_tasks(spark):
    throttled = FunctionExtractor(
        lambda request: Reply(str(time.time())), tasks=2, requests_per_second=10
    )
    times = collect_as_pandas(
        throttled.answer(spark.range(12).selectExpr("string(id) AS prompt"))
    ).response_text.astype(float)
    assert times.max() - times.min() >= 0.95


def _make_endpoint(error_statuses: list[int], sent: list) -> ChatEndpoint:
    def send(request, timeout):
        sent.append(request)
        if error_statuses:
            raise urllib.error.HTTPError(
                request.full_url, error_statuses.pop(0), "refused", None, None
            )
        response = {
            "choices": [{"message": {"content": "{}"}}],
            "usage": {"prompt_tokens": 7, "completion_tokens": 2},
        }
        return json.dumps(response).encode()

    return ChatEndpoint("https://models.invalid/v1/", first_pause_seconds=0, send=send)


def test_endpoint_retries_transient_errors_but_not_auth_errors(monkeypatch):
    monkeypatch.setenv("STAYGAUGE_API_KEY", "made-up")
    sent = []
    request = ExtractionRequest("small-model", "", "", "", "Rate this")
    assert _make_endpoint([429, 503], sent)(request) == Reply("{}", 7, 2)
    assert (len(sent), sent[0].full_url) == (
        3,
        "https://models.invalid/v1/chat/completions",
    )
    assert sent[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(sent[0].data)["messages"] == [
        {"role": "user", "content": "Rate this"}
    ]
    with pytest.raises(urllib.error.HTTPError):
        _make_endpoint([401], sent)(request)
    assert len(sent) == 4
