"""Pluggable extractors that fetch a model response for each listing's prompt."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from staygauge.operators.lookup import join_lookup_on_non_null_keys


class ExtractionRequest(NamedTuple):
    """Input to an extractor function. Text fields are already truncated, and missing values are empty strings."""

    model_name: str
    name: str
    description: str
    host_about: str
    prompt: str


class Reply(NamedTuple):
    response_text: str | None
    input_tokens: int | None = None
    output_tokens: int | None = None
    error_text: str | None = None


_RESPONSE_SCHEMA = (
    "response_text string, input_tokens bigint, output_tokens bigint, error_text string"
)
_RESPONSE_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.string())


class Extractor(ABC):
    """Base class for extractors. ``is_live`` marks those that make billable calls and require the listing text."""

    is_live: ClassVar[bool]

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the ``Reply`` fields to every request, with nulls where there is no response."""

    def narrowed_to(self, requests: DataFrame) -> "Extractor":
        """Return an extractor that gives the same responses for this small set of requests, at lower cost if possible."""
        return self


@dataclass(frozen=True)
class RecordedExtractor(Extractor):
    """Looks up recorded responses in ``replies`` by ``key``. A null response is treated as a failed call."""

    replies: DataFrame
    key: str = "request_id"

    is_live = False

    def answer(self, requests: DataFrame) -> DataFrame:
        responses = self.replies.select(self.key, "response_text").dropna().distinct()
        null_token_counts = dict.fromkeys(
            ("input_tokens", "output_tokens"), lit(None).cast("bigint")
        )
        error_text = when(isnull("response_text"), "No reply was recorded")
        return join_lookup_on_non_null_keys(
            requests, responses, [self.key]
        ).withColumns(null_token_counts | {"error_text": error_text})


@dataclass(frozen=True)
class ReplayExtractor(Extractor):
    """Replays responses from a call log, using the call with the highest ``call_id`` that matches on ``keys``."""

    calls: DataFrame
    keys: Sequence[str] = ("run_id", "listing_id")

    is_live = False

    def answer(self, requests: DataFrame) -> DataFrame:
        latest = max_by(struct(*Reply._fields), "call_id").alias("reply")
        responses = (
            self.calls.dropna(subset=list(self.keys)).groupBy(*self.keys).agg(latest)
        )
        return join_lookup_on_non_null_keys(
            requests, responses.select(*self.keys, "reply.*"), self.keys
        )

    def narrowed_to(self, requests: DataFrame) -> "ReplayExtractor":
        return replace(
            self,
            calls=self.calls.join(requests.select(*self.keys), list(self.keys), "semi"),
        )


@dataclass(frozen=True)
class FunctionExtractor(Extractor):
    """Calls ``ask`` once per request across ``tasks`` Spark tasks, rate-limited to ``requests_per_second`` in total.

    Exceptions are recorded in the request's ``error_text`` and do not fail the job. If Spark reruns a task, its
    requests are sent again, so keep speculative execution disabled.
    """

    ask: Callable[[ExtractionRequest], Reply]
    tasks: int = 8
    requests_per_second: float | None = None

    is_live = True

    def _reply_to(self, request: ExtractionRequest) -> Reply:
        start_time = time.monotonic()
        try:
            return self.ask(request)
        except Exception as error:
            return Reply(None, error_text=f"{type(error).__name__}: {error}")
        finally:
            if self.requests_per_second:
                time.sleep(
                    max(
                        0.0,
                        start_time
                        + self.tasks / self.requests_per_second
                        - time.monotonic(),
                    )
                )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = batch.select(
                [
                    name
                    for name in ExtractionRequest._fields
                    if name in batch.column_names
                ]
            ).to_pylist()
            responses = [
                self._reply_to(
                    ExtractionRequest(
                        *(row.get(name) or "" for name in ExtractionRequest._fields)
                    )
                )
                for row in rows
            ]
            for name, data_type, column in zip(
                Reply._fields, _RESPONSE_TYPES, zip(*responses)
            ):
                batch = batch.append_column(name, pa.array(column, data_type))
            yield batch

    def answer(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        return requests.repartition(self.tasks).mapInArrow(self._answer_batches, schema)
