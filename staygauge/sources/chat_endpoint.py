"""Client for hosted language models, using the chat completions API that most providers support."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from staygauge.operators.extractors import Reply, ExtractionRequest


def _send(request: urllib.request.Request, timeout: float) -> bytes:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


def _is_retryable(error: OSError) -> bool:
    """Return True for rate limiting (429), server errors (5xx) and network errors."""
    if isinstance(error, urllib.error.HTTPError):
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return True


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat completions client to use as the ``ask`` callable of ``FunctionExtractor``.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never appears
    in a query plan, log or checkpoint.
    """

    base_url: str
    key_variable: str = "STAYGAUGE_API_KEY"
    max_tokens: int = 200
    timeout_seconds: float = 60.0
    retries: int = 3
    first_pause_seconds: float = 1.0
    send: Callable[[urllib.request.Request, float], bytes] = _send

    def _post(self, body: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        request = urllib.request.Request(url, json.dumps(body).encode(), headers)
        for attempt in range(self.retries):
            try:
                return json.loads(self.send(request, self.timeout_seconds))
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return json.loads(self.send(request, self.timeout_seconds))

    def __call__(self, request: ExtractionRequest) -> Reply:
        message = {"role": "user", "content": request.prompt}
        response = self._post(
            {
                "model": request.model_name,
                "max_tokens": self.max_tokens,
                "messages": [message],
            }
        )
        text = response["choices"][0]["message"]["content"]
        usage = response.get("usage") or {}
        return Reply(text, usage.get("prompt_tokens"), usage.get("completion_tokens"))
